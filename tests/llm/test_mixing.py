import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs, mixing
from tallyhouse.llm.mixing import (
    Marginal,
    keyword_topic,
    rake,
    sample_to_targets,
    with_keep_probability,
    word_count,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
)
from tests.support import collect_by_key, data_dir, rows

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "wiki": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"news": 0.5, "science": 0.5},
}
MARGINALS = [Marginal(column, weights) for column, weights in TARGETS.items()]


@pytest.fixture
def corpus(spark):
    """Build a corpus of mostly web pages, which are more likely to be English and about news."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'wiki' END AS source",
        "IF(id % 7 < IF(id % 10 < 7, 6, 4), 'en', 'de') AS lang",
        "IF(id % 11 < IF(id % 10 < 7, 8, 3), 'news', 'science') AS topic",
        "10 + id % 13 AS tokens",
    )


def sum_by_column(df, group_col: str, value_col) -> dict:
    return dict(rows(df.groupBy(group_col).agg(F.sum(value_col))))


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    classes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    cell_totals = np.array([400.0, 100, 100, 100])
    row_factors, column_factors = rake(
        classes, cell_totals, [np.array([30.0, 30])] * 2, [np.ones(2)] * 2
    )
    assert cell_totals * np.outer(row_factors, column_factors).ravel() == pytest.approx(
        [20, 10, 10, 20]
    )


def test_expected_tokens_match_all_three_marginals(corpus):
    token_budget = 0.2 * corpus.agg(F.sum("tokens")).first()[0]
    calibrated_df = with_keep_probability(corpus, MARGINALS, "tokens", keep_share=0.2)
    expected_tokens = col("keep_probability") * col("tokens")
    for column, weights in TARGETS.items():
        target_tokens = {
            value: weight * token_budget for value, weight in weights.items()
        }
        assert sum_by_column(calibrated_df, column, expected_tokens) == pytest.approx(
            target_tokens, rel=1e-6
        )


def test_sample_approximates_targets_regardless_of_partitioning(corpus):
    sample_df = sample_to_targets(corpus, MARGINALS, "tokens", 0.2, ["doc_id"])
    for column, weights in TARGETS.items():
        tokens = sum_by_column(sample_df, column, "tokens")
        shares = {
            value: count / sum(tokens.values()) for value, count in tokens.items()
        }
        assert shares == pytest.approx(weights, abs=0.015)
    repartitioned_sample_df = sample_to_targets(
        corpus.repartition(5), MARGINALS, "tokens", 0.2, ["doc_id"]
    )
    assert rows(repartitioned_sample_df, "doc_id") == rows(sample_df, "doc_id")


def test_rare_category_is_fully_retained_and_unlisted_category_is_dropped(corpus):
    marginal = Marginal("source", {"web": 1, "wiki": 1, "absent": 1})
    calibrated_df = with_keep_probability(corpus, [marginal], lit(1), keep_share=0.5)
    assert sum_by_column(calibrated_df, "source", "keep_probability") == pytest.approx(
        {"wiki": 6000, "web": 24_000, "books": 0}
    )


def test_unlisted_categories_share_one_target(corpus):
    marginal = Marginal("source", {"web": 1}, others=1)
    calibrated_df = with_keep_probability(corpus, [marginal], lit(1), keep_share=0.3)
    assert sum_by_column(calibrated_df, "source", "keep_probability") == pytest.approx(
        {"web": 9000, "books": 6000, "wiki": 3000}
    )


def test_each_source_meets_its_target_at_high_cardinality(spark, tmp_path):
    long_tail = [
        (n, "word " * (10 + n % 5), "en", f"site{n}" if n else None) for n in range(999)
    ]
    docs_df = documents(spark, [*long_tail, (999, "word " * 6000, "en", "hot")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    mixture_df = jobs.raked_mixture(spark, str(tmp_path))
    available_tokens = sum_by_column(mixture_df, "source", "n_tokens")
    scale = (
        0.6
        * sum(available_tokens.values())
        / sum(tokens**0.7 for tokens in available_tokens.values())
    )
    expected_tokens = sum_by_column(
        mixture_df, "source", col("n_tokens") * col("keep_probability")
    )
    assert expected_tokens["hot"] / 6000 == pytest.approx(scale * 6000**-0.3)
    assert expected_tokens == pytest.approx(
        {name: scale * tokens**0.7 for name, tokens in available_tokens.items()}
    )


def test_join_based_raking_matches_in_memory_raking(spark, monkeypatch):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 2000 THEN 'hot' WHEN id < 5900 THEN string(id DIV 12) END AS source",
        "CASE WHEN id % 4 < 2 OR id < 200 THEN 'en' WHEN id % 4 = 2 THEN 'de' END AS lang",
        "IF(id DIV 12 = 300, 0, 10 + id % 13) AS tokens",
    )
    tempered_marginals = [Marginal("lang"), Marginal("source")]
    rare_category_marginals = [Marginal("source", {"hot": 1, "200": 1, "absent": 1})]

    def collect_probabilities(marginals):
        calibrated_df = with_keep_probability(
            docs_df, marginals, "tokens", keep_share=0.2
        )
        return collect_by_key(calibrated_df, "doc_id", "keep_probability")

    in_memory = collect_probabilities(tempered_marginals), collect_probabilities(
        rare_category_marginals
    )
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    assert collect_probabilities(tempered_marginals) == pytest.approx(
        in_memory[0], rel=1e-9
    )
    assert collect_probabilities(rare_category_marginals) == pytest.approx(
        in_memory[1], rel=1e-9
    )


def test_full_sample_retains_all_edge_case_rows(spark):
    edge_cases = [
        (1, None, None, None),
        (None, "", "de", "b"),
        (2, "a b"),
        (2, "a b"),
        (3, "c " * 10**5),
    ]
    docs_df = with_clashing_columns(documents(spark, edge_cases))
    sample_df = sample_to_targets(
        docs_df, [Marginal("source"), Marginal("lang")], word_count("text"), 1.0
    )
    assert rows(sample_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert_clashing_columns_intact(sample_df)


def test_empty_corpus_returns_empty_sample(spark):
    assert (
        sample_to_targets(documents(spark, []), [Marginal("lang")], "n_chars").count()
        == 0
    )


def test_word_count_and_keyword_topic(spark):
    docs_df = documents(spark, enumerate([None, " ", "a  goal\nvote", "vote"]))
    topic = keyword_topic(
        "text", {"sport": ["goal"], "politics": ["law", "vote"]}, "other"
    )
    annotated_df = docs_df.withColumns({"words": word_count("text"), "topic": topic})
    assert collect_by_key(annotated_df, "doc_id", "words", "topic") == {
        0: (0, "other"),
        1: (0, "other"),
        2: (3, "sport"),
        3: (1, "politics"),
    }


def test_mixture_job_applies_temperature_sampling_to_languages(spark):
    mixture_df = jobs.raked_mixture(spark, data_dir("sf0.01"))
    available_tokens = sum_by_column(mixture_df, "lang", "n_tokens")
    scale = (
        0.6
        * sum(available_tokens.values())
        / sum(tokens**0.7 for tokens in available_tokens.values())
    )
    assert sum_by_column(
        mixture_df, "lang", col("n_tokens") * col("keep_probability")
    ) == pytest.approx(
        {lang: scale * tokens**0.7 for lang, tokens in available_tokens.items()},
        rel=1e-4,
    )
