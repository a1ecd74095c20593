"""Pipeline that cleans, balances and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm import jobs
from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.llm.line_dedup import remove_boilerplate
from tallyhouse.llm.mixing import Marginal, sample_to_targets, word_count
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tasks import to_utf8_bytes
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import materialise, release_materialised
from tallyhouse.sources.extracts import read_extract_with_inferred_schema


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the source labels. Null texts are kept."""
    return drop_toxic(docs, jobs.train_toxicity_lexicon(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified text. Documents with no lines removed are kept
    unchanged, even if their text is null.
    """
    removed_count_col = unique_column_name(docs, "lines_removed")
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    cleaned = remove_boilerplate(docs, count_col=removed_count_col).withColumn(
        "n_chars", n_chars
    )
    return cleaned.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def balance_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance topic, language and source. Null is its own category."""
    marginals = [Marginal(jobs.document_topic()), Marginal("lang"), Marginal("source")]
    return sample_to_targets(docs, marginals, word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the original text. Null text has no token ids.
    """
    tokenizer = BytePairTokenizer(spark, jobs.tokenizer_path(jobs.RANKS_FILE))
    temp_col = unique_column_name(docs, "coded")
    tokenized = col(temp_col)
    token_columns = {
        "token_ids": tokenized["token_ids"],
        "n_tokens": size(tokenized["token_ids"]).cast("long"),
        "round_trips": tokenized["decoded"] == to_utf8_bytes("text"),
    }
    return (
        docs.withColumn(temp_col, tokenizer.round_trip("text"))
        .withColumns(token_columns)
        .drop(temp_col)
    )


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mixing", balance_mixture),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialised as Parquet in the shared directory and released once the
    next stage's output has been written.
    """
    docs = source = read_extract_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        result = materialise(stage(spark, docs, sf_dir))
        if docs is not source:
            release_materialised(docs)
        docs = result
    return docs
