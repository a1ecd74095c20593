import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.pigeonring import find_hamming_edges
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows, settings


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_hamming_pairs(fingerprints: dict, distance: int) -> list[tuple]:
    keys = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (key, keys[match_index])
        for key, value in zip(keys, values, strict=True)
        for match_index in np.flatnonzero(np.bitwise_count(value ^ values) <= distance)
    ]


def run_hamming_links(
    spark, fingerprints, distance: int, **options
) -> tuple[list[int], list[tuple]]:
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    df = create_literal_df(spark, zip(signed), "fingerprint long")
    return signed, rows(find_hamming_edges(df, distance, **options))


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_simhash_matches_reference(spark):
    long_texts = [
        generate_text(1, 70_000),
        "a " * 70_000,
        "a" + " " * 200_000 + "b",
        "c" * 70_000 + " d e",
    ]
    texts = [*EDGE_CASE_TEXTS, "One TWO three four", "x y z x y z x y z", *long_texts]
    result = documents(spark, enumerate(texts)).withColumn("print", simhash("text"))
    assert {
        key: value % 2**64
        for key, value in collect_by_key(result, "doc_id", "print").items()
    } == {doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(3, 4096), (3, 1), (0, 1), (1, 1), (5, 64)]
)
def test_connects_pairs_within_distance_regardless_of_bit_positions(
    spark, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(400):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_bits(base, rng.sample(range(64), distance + rng.randint(0, 1))),
        }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 333}):
        nodes, edges = run_hamming_links(
            spark, fingerprints, distance, max_bucket_rows=bucket_rows
        )
    expected = brute_force_hamming_pairs(dict(zip(nodes, nodes, strict=True)), distance)
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected)


def test_dense_cluster_yields_exact_components_with_far_fewer_edges_than_pairs(spark):
    rng = random.Random(0)
    base = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), 13)
    cluster = {
        flip_bits(base, bits)
        for n in range(5)
        for bits in combinations(varying_bits, n)
    }
    outliers = {flip_bits(base, rng.sample(range(64), 5)) for _ in range(200)}
    nodes, edges = run_hamming_links(spark, cluster | outliers, 3, max_bucket_rows=100)
    pairs = brute_force_hamming_pairs(dict(zip(nodes, nodes, strict=True)), 3)
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert len(set(edges)) < len(pairs) / 10


def test_simhash_components_job_matches_brute_force(spark):
    texts = collect_by_key(
        read_extract_with_inferred_schema(spark, data_dir("sf0.1"), "documents"),
        "doc_id",
        "text",
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 3)
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert rows(jobs.simhash_components(spark, data_dir("sf0.1"))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    long_text = generate_text(1, 4000)
    duplicate_text = generate_text(2)
    unique_text = generate_text(3)
    records = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, duplicate_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*records, (9, None), (8, " "), (None, unique_text)])
    )
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        *[(3, 3), (5, 3), (7, 7), (7, 7), (7, 7), (8, 8), (9, 8)],
        *[(None, 3), (None, None)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (3, f"{long_text} more"),
        (7, duplicate_text),
        (8, " "),
        (None, unique_text),
    ]
    assert_clashing_columns_intact(deduplicated)


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_max_distance_too_large_for_chain_filter(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_edges(spark.range(1).select(col("id").alias("fingerprint")), 16)
