"""Jobs that apply each corpus operator to a full table in a source directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.llm.ball_tree import quantise, top_inner_products
from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.hilbert import nearest_neighbours
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.line_dedup import remove_boilerplate
from tallyhouse.llm.mixing import (
    Marginal,
    is_sampled,
    keyword_topic,
    with_keep_probability,
    word_count,
)
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.llm.toxicity import Lexicon, score_toxicity
from tallyhouse.session import new_scratch_dir
from tallyhouse.sources.extracts import read_extract_with_inferred_schema

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 0

# Documents have no topic column, so data mixing infers the topic from keywords in the text.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright"),
    "code": (" = ", "();"),
    "contact": ("@",),
    "tables": (" | ",),
}


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_extract_with_inferred_schema(spark, source_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact top 20 inner products for every 20th embedding, quantised to 1/64 steps."""
    embeddings = read_extract_with_inferred_schema(spark, source_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantise("embedding", 64))
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find 5 approximate cosine neighbours for every 50th embedding using Hilbert curves."""
    vectors = read_extract_with_inferred_schema(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def document_shards(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, then read back each document's shard and size in bytes."""
    docs = read_extract_with_inferred_schema(spark, source_dir, "documents")
    sharded_docs = write_shards(docs, out_dir or new_scratch_dir(spark, "shards"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_docs.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. A third are ``held_out`` from training for evaluation."""
    docs = read_extract_with_inferred_schema(spark, source_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_lexicon(docs, source_dir))
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=_is_toxicity_holdout(),
            score="toxicity",
            predicted=col("is_toxic").cast("int"),
        ),
    )


def packed_token_ids(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write bit-packed token ids, then read back each document's offset, length and checksum."""
    token_files = write_token_files(
        read_extract_with_inferred_schema(spark, source_dir, "documents"),
        out_dir or new_scratch_dir(spark, "tokens"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def raked_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return keep probabilities and flags for a sample balanced by source, language and topic."""
    docs = read_documents(spark, source_dir)
    enriched = docs.withColumns(
        {"topic": document_topic(), "n_tokens": word_count("text")}
    )
    marginals = [Marginal("topic"), Marginal("lang"), Marginal("source")]
    calibrated = with_keep_probability(enriched, marginals, "n_tokens")
    return calibrated.withColumn("kept", is_sampled("keep_probability")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "keep_probability", "kept"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path(RANKS_FILE, tokenizer_dir))
    docs = read_documents(spark, source_dir)
    tokenized = docs.select("doc_id", tokenizer.round_trip("text").alias("coded"))
    ids_csv = concat_ws(",", col("coded.token_ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        *alias_columns(
            n_tokens=size("coded.token_ids").cast("long"),
            ids_sha256=sha2(ids_csv, 256),
            decoded_sha256=sha2("coded.decoded", 256),
        ),
    )


def texts_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document's text."""
    cleaned = remove_boilerplate(
        read_extract_with_inferred_schema(spark, source_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "lines_removed")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, source_dir)
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def train_toxicity_lexicon(docs: DataFrame, source_dir: str) -> Lexicon:
    """Train a lexicon on the labels in ``source_dir``, excluding the holdout set."""
    labels = read_extract_with_inferred_schema(docs.sparkSession, source_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_is_toxicity_holdout()))


def document_topic() -> Column:
    """Infer a document's topic using ``TOPIC_KEYWORDS``."""
    return keyword_topic("text", TOPIC_KEYWORDS, other="general")


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using only a hash of ``doc_id``. Null ids belong to no fold."""
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % of == fold)
