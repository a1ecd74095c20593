from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    sequence,
    xxhash64,
)

from tallyhouse.llm import jobs
from tallyhouse.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tallyhouse.reference_sql import reference_sql
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    sql_rows,
    with_clashing_columns,
)
from tests.support import data_dir, rows


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    pages = [
        (1, "Menu\nfirst\n\nTwo sites\n  Menu\r\n", "en", "a"),
        (2, "Own footer\n\nMenu\nOwn footer", "en", "b"),
        (2, "Own footer\n\nMenu\nOwn footer", "en", "b"),
        (2, "Two sites\nOwn footer", "en", "b"),
        (3, "Menu", None, "c"),
        (4, None, "en", "c"),
        (5, "\n", "en", "c"),
        (None, "Two sites\nMenu\nmenu", "en", None),
    ]
    docs_df = with_clashing_columns(documents(spark, pages))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "lines_removed"]
    assert rows(cleaned_df, "doc_id", "text", "lines_removed") == [
        (1, "first\n\nTwo sites\n", 2),
        (2, "Own footer\n\nOwn footer", 1),
        (2, "Own footer\n\nOwn footer", 1),
        (2, "Two sites\nOwn footer", 0),
        (3, "", 1),
        (4, None, 0),
        (5, "\n", 0),
        (None, "Two sites\nmenu", 1),
    ]
    assert_clashing_columns_intact(cleaned_df)


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines_df = spark.range(1, 700).select(
        col("id").alias("line_hash"),
        explode(sequence(col("id") * 1000 + 1, col("id") * 1001)).alias("site"),
    )
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), 6))
    approx_df = (
        lines_df.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter("sites >= 200")
    )
    expected = [(site_count,) for site_count in range(200, 700)]
    assert rows(approx_df, "line_hash") != expected
    assert (
        rows(find_boilerplate_lines(lines_df, min_sites=200, sketch_bits=6)) == expected
    )


def test_preserves_line_order_in_very_long_document(spark):
    content_lines = [f"line {i}" for i in range(60_000)]
    pages = [(1, "\nMenu\n".join(content_lines), "en", "a"), (2, "Menu", "en", "b")]
    # Spark pushes this predicate down into boilerplate removal, which must not become quadratic.
    cleaned_df = remove_boilerplate(documents(spark, pages), min_sites=2).filter(
        "text <> 'Menu'"
    )
    assert rows(cleaned_df, "text", "lines_removed") == [
        ("", 1),
        ("\n".join(content_lines), 59_999),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_cleaned_sample_documents_match_reference_sql(spark):
    docs_df = read_extract_with_inferred_schema(spark, data_dir("sf0.01"), "documents")
    cleaned_rows = rows(jobs.texts_without_boilerplate(spark, data_dir("sf0.01")))
    assert cleaned_rows == sql_rows(
        reference_sql("texts_without_boilerplate"), documents=docs_df
    )
    assert (
        0
        < sum(lines_removed > 0 for *_, lines_removed in cleaned_rows)
        < len(cleaned_rows)
    )
