import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, octet_length, xxhash64

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.operators.hot_keys import MAX_GROUP_ROWS_SETTING
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows, settings


def reference_shard_assignments(
    items: list[tuple[int, str, int]], limit: int, prefix=""
) -> dict:
    """Assign each ``(id, hash bits, bytes)`` a shard by recursively splitting oversized buckets."""
    if len(items) <= 1 or sum(size for *_, size in items) <= limit:
        return {doc_id: f"h{prefix}" for doc_id, *_ in items}
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        shards |= reference_shard_assignments(
            [i for i in items if i[1].startswith(child_prefix)], limit, child_prefix
        )
    return shards


def skewed_documents(spark, count: int):
    rng = random.Random(0)
    sizes = [rng.choice([0, 5, 40, 40, 300, 700]) for _ in range(count)]
    return documents(
        spark, ((doc_id, "é" * size or None) for doc_id, size in enumerate(sizes))
    )


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_shard_assignments_match_recursive_reference(spark, limit):
    docs = skewed_documents(spark, 600)
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    items = rows(
        docs.select("doc_id", hash_bits, coalesce(octet_length("text"), lit(0)))
    )
    shards = collect_by_key(assign_shards(docs, limit), "doc_id", "shard")
    assert shards == reference_shard_assignments(items, limit)


def test_corpus_growth_only_moves_documents_to_child_shards(spark):
    before = collect_by_key(
        assign_shards(skewed_documents(spark, 500), 12_000), "doc_id", "shard"
    )
    after = collect_by_key(
        assign_shards(skewed_documents(spark, 560), 12_000), "doc_id", "shard"
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 250


def test_duplicate_and_null_ids_overflow_into_shards_within_size_limit(spark):
    oversized_groups = [
        *[(7, "x" * 30)] * 100,
        *[(None, "y" * 10)] * 50,
        (None, None),
        (8, "z" * 500),
    ]
    regular_records = [(doc_id, "w" * 20) for doc_id in range(100, 200)]
    docs = with_clashing_columns(documents(spark, oversized_groups + regular_records))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 60}):
        sharded = assign_shards(docs.withColumn("shard", lit(1)), 100)
    assert sharded.columns == [*docs.columns, "shard"]
    assert rows(sharded, "doc_id", "text") == rows(docs, "doc_id", "text")
    shard_sizes = Counter()
    for shard, text in rows(sharded, "shard", "text"):
        shard_sizes[shard] += len(text or "")
    assert [size for size in shard_sizes.values() if size > 100] == [500]
    assert_clashing_columns_intact(sharded)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = skewed_documents(spark, 200)
    stored = write_shards(docs, str(tmp_path / "shards"), 10_000)
    assert rows(stored.drop("shard")) == rows(docs)
    shard_count = stored.select("shard").distinct().count()
    assert len(list(tmp_path.glob("shards/shard=h*/*.parquet"))) == shard_count > 4


def test_empty_corpus_has_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0


def test_document_shards_job_lists_every_sample_document(spark):
    docs = read_extract_with_inferred_schema(spark, data_dir("sf0.001"), "documents")
    result = jobs.document_shards(spark, data_dir("sf0.001"))
    assert rows(result, "doc_id", "n_bytes") == rows(
        docs.select("doc_id", octet_length("text"))
    )
