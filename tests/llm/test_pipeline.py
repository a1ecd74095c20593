from itertools import pairwise

import pytest

import corpus_pipeline
from tallyhouse.llm.line_dedup import remove_boilerplate
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows


def ids(docs) -> set[int]:
    return {doc_id for (doc_id,) in rows(docs, "doc_id")}


def source_folder(tmp_path, docs) -> str:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_literal_df(
        docs.sparkSession, [(1, 0), (None, 1)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.fixture(scope="module")
def stages(spark) -> dict:
    """Map each stage name to its (input, output) DataFrames for the sample documents."""
    dfs = [read_extract_with_inferred_schema(spark, data_dir("sf0.01"), "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        dfs.append(materialise(stage(spark, dfs[-1], data_dir("sf0.01"))))
    return dict(zip(dict(corpus_pipeline.PIPELINE_STAGES), pairwise(dfs), strict=True))


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        before.dtypes == after.dtypes for before, after in list(stages.values())[:-1]
    )


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(spark, stages):
    labels = read_extract_with_inferred_schema(spark, data_dir("sf0.01"), "labels")
    toxic_ids = ids(labels.filter("toxic = 1"))
    clean_ids = ids(labels.filter("toxic = 0"))
    retained_ids = ids(stages["toxicity"][1])
    assert len(toxic_ids & retained_ids) <= 0.15 * len(toxic_ids)
    assert len(clean_ids & retained_ids) >= 0.99 * len(clean_ids)


def test_line_dedup_removes_boilerplate_and_updates_n_chars(stages):
    before, after = stages["line_dedup"]
    assert remove_boilerplate(after).filter("lines_removed > 0").count() == 0
    changed = after.join(before, ["doc_id", "text"], "left_anti")
    assert changed.filter("n_chars = length(text)").count() == changed.count() > 0


def test_near_dedup_keeps_one_document_per_group(stages):
    before, after = stages["simhash_near_dedup"]
    groups = collect_by_key(near_duplicate_groups(before), "doc_id", "component_id")
    assert ids(after) == set(groups.values()) < set(groups)


def test_mixing_downsamples_dominant_language(stages):
    before, after = stages["mixing"]
    english_shares = [
        docs.filter("lang = 'en'").count() / docs.count() for docs in (before, after)
    ]
    assert set(rows(after)) < set(rows(before))
    assert english_shares[1] < english_shares[0] - 0.05


def test_remaining_documents_are_tokenized_losslessly(stages):
    before, after = stages["byte_level_bpe"]
    assert ids(after.filter("round_trips AND n_tokens = size(token_ids)")) == ids(
        before
    )


def test_drops_boilerplate_only_documents_and_keeps_null_text(spark):
    pages = [(n, "Menu\n" + "own" * (n == 0), "en", f"site {n}") for n in range(10)]
    cleaned = corpus_pipeline.strip_boilerplate(
        spark, documents(spark, [*pages, (10, None)]), ""
    )
    assert rows(cleaned, "doc_id", "text", "n_chars") == [
        (0, "own", 3),
        (10, None, None),
    ]


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(spark, tmp_path):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 50_000), None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*edge_cases * 2, *((n, generate_text(n)) for n in range(20))])
    )
    result = corpus_pipeline.run(spark, source_folder(tmp_path, docs))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "round_trips"]
    assert (
        result.filter("round_trips").count()
        == result.select("text").distinct().count()
        > 0
    )
    assert_clashing_columns_intact(result)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, source_folder(tmp_path, documents(spark, []))
        ).count()
        == 0
    )
