"""Learn a toxicity lexicon, its exception phrases and its calibration from labelled documents.

Each word is counted by its number of distinct preceding words rather than its raw frequency. A
thousand near-duplicates of one toxic page therefore count roughly once, and do not inflate the
toxicity of its benign words.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    size,
    split,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.toxicity import STEM_WILDCARD, Lexicon, normalise_text_column
from tallyhouse.session import materialise

MAX_EXAMPLES = 20_000
MAX_TERMS = 10_000
MIN_RATE_RATIO = 10.0

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_WORD_LENGTH = 64
# Pseudocount added to both classes before comparing their rates, to down-weight rare words.
_PRIOR_COUNT = 4.0
_MIN_EXCEPTION_COUNT = 3
_NEWTON_STEPS = 100
_RIDGE_PENALTY = 1e-6


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    min_rate_ratio: float = MIN_RATE_RATIO,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Fit a lexicon on a deterministic sample of at most ``max_examples`` labelled documents.

    Terms are the words and stems that occur at least ``min_rate_ratio`` times as often in toxic
    texts as in clean ones, weighted by the log of that ratio. Exceptions are bigrams that contain
    a term and occur repeatedly in clean texts but never in toxic ones. Terms and exceptions are
    each limited to ``max_terms``.

    Null ids and labels are ignored. Duplicate ids collapse to one example, which uses the text that
    sorts first and is toxic if any of its labels is. A term must occur in two distinct toxic texts.
    If either class has no examples, the lexicon is empty and flags nothing as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples, id_col, text_col, label_col)
    word_counts = examples.groupBy("toxic").agg(F.sum(size(split("words", " "))))
    words_by_class = dict(word_counts.collect())
    if len(words_by_class) < 2:
        return Lexicon({})

    bigrams = materialise(_compute_bigram_stats(examples))
    toxic_fraction = words_by_class[True] / sum(words_by_class.values())
    lexicon = Lexicon(
        _learn_term_weights(bigrams, toxic_fraction, min_rate_ratio, max_terms)
    )
    if not lexicon.weights:
        return lexicon
    lexicon = replace(
        lexicon, exceptions=_find_exception_phrases(bigrams, lexicon, max_terms)
    )

    scored = np.array(
        sorted(examples.select(lexicon.density("words"), "toxic").collect()), float
    )
    intercept, slope = _fit_platt_scaling(np.sqrt(scored[:, 0]), scored[:, 1] > 0)
    return replace(lexicon, intercept=intercept, slope=slope)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample ``(example, toxic, words)`` rows, picking ids first to shuffle only sampled texts."""
    texts = docs.select(*alias_columns(doc_id=id_col, text=text_col))
    doc_labels = (
        labels.select(
            *alias_columns(doc_id=id_col, toxic=col(label_col).cast("boolean"))
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = materialise(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialise(
        sample.select(
            "toxic",
            *alias_columns(
                example=xxhash64("text"), words=normalise_text_column("text")
            ),
        )
    )


def _compute_bigram_stats(examples: DataFrame) -> DataFrame:
    """Return the clean count and min/max toxic example hash per ``(previous, word)`` bigram."""
    bigrams = arrays_zip(
        split(concat(lit(" "), "words"), " ").alias("previous"),
        split("words", " ").alias("word"),
    )
    return (
        examples.select("example", "toxic", inline(bigrams))
        .filter(length("word").between(1, _MAX_WORD_LENGTH))
        .groupBy("previous", "word")
        .agg(
            *alias_columns(
                clean_uses=count_if(~col("toxic")),
                first_toxic=F.min(when(col("toxic"), col("example"))),
                last_toxic=F.max(when(col("toxic"), col("example"))),
            )
        )
    )


def _learn_term_weights(
    bigrams: DataFrame, toxic_fraction: float, min_ratio: float, limit: int
) -> dict:
    aggregations = alias_columns(
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
        first_toxic=F.min("first_toxic"),
        last_toxic=F.max("last_toxic"),
    )
    contexts = bigrams.withColumns(
        {
            "toxic": col("first_toxic").isNotNull().cast("long"),
            "clean": (col("clean_uses") > 0).cast("long"),
        }
    )
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    ratio = (col("toxic") / toxic_fraction + _PRIOR_COUNT) / (
        col("clean") / (1 - toxic_fraction) + _PRIOR_COUNT
    )
    terms = (
        contexts.groupBy("word")
        .agg(*aggregations)
        .withColumn("term", explode(array("word", *stems)))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(*aggregations)
        .filter((ratio >= min_ratio) & (col("first_toxic") != col("last_toxic")))
    )
    return dict(
        terms.orderBy(ratio.desc(), "term").select("term", log(ratio)).take(limit)
    )


def _find_exception_phrases(
    bigrams: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[str, ...]:
    clean_bigrams = bigrams.filter(
        col("first_toxic").isNull()
        & (col("clean_uses") >= _MIN_EXCEPTION_COUNT)
        & length("previous").between(1, _MAX_WORD_LENGTH)
    ).withColumn("phrase", concat_ws(" ", "previous", "word"))
    matching = clean_bigrams.filter(lexicon.density("phrase") > 0)
    return tuple(
        row.phrase for row in matching.orderBy(desc("clean_uses"), "phrase").take(limit)
    )


def _fit_platt_scaling(scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope. Label smoothing keeps them finite (Platt, 1999)."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([np.ones(len(scores)), scores])

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < _RIDGE_PENALTY:
            break
    return float(params[0]), float(params[1])
