"""Fuzzy-match free text to the best catalogue entry that shares at least one token with it.

Texts are compared by their normalised ``form``: their distinct tokens, sorted and joined by spaces.
Each distinct form is matched once, in two passes. The first probes an inverted index with only the
rarest known token, which usually finds the right entry and sets a high score threshold (``bar``).
The second probes the remaining tokens, pruning only candidates that provably cannot reach the
threshold, so the result is exact. It joins on the token and the feasible size bands, and scores a
pair only for its rarest shared token. Candidates are filtered in the join condition and only the
best are shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import edit_similarity, tokens
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions

# Prevents floating-point rounding from excluding values that lie exactly on a bound.
_TOLERANCE = 1e-9
# Maximum occurrences counted per letter. The cap only loosens the edit distance lower bound.
_LETTER_REPEATS = 6
# Modulus that maps digits and Latin letters to bit positions without collisions.
_LETTER_BITS = 39
# Ratio of each size band's upper bound to its lower bound.
_BAND_RATIO = 1.15


@dataclass(frozen=True)
class _Scorer:
    """A similarity score and the filters used to prune candidates before scoring.

    Attributes:
        score: The similarity expression over the text's columns and the ``entry_`` columns.
        floor: The minimum score for a match.
        token_may_reach: False if no entry first found via this token can reach the threshold.
        entry_sizes: The minimum and maximum ``entry_size`` that can reach the threshold.
        entry_may_reach: A cheap prefilter that never rejects an entry that reaches the threshold.
        entry_reaches: Whether the score reaches the threshold.
        traits: Feature columns derived from ``form`` on both sides, including ``size``.
    """

    score: Column
    floor: float
    token_may_reach: Column
    entry_sizes: tuple[Column, Column]
    entry_may_reach: Column
    entry_reaches: Column
    traits: Mapping[str, Column]


def best_by_token_overlap(
    rows: DataFrame, text: str, catalogue: DataFrame, key: str, name: str
) -> DataFrame:
    """Add ``best_key`` and ``best_score``, scoring by the fraction of a name's tokens in the text.

    Ties go to the smallest key. Both columns are null if no entry shares a token.
    """
    score = F.size(array_intersect("tokens", "entry_tokens")) / col("entry_size")
    max_size = F.floor(try_divide("tokens_left", "bar") + _TOLERANCE)
    scorer = _Scorer(
        score,
        floor=0.0,
        token_may_reach=lit(True),
        entry_sizes=(lit(1), max_size),
        entry_may_reach=col("size") + _TOLERANCE >= col("bar") * col("entry_size"),
        entry_reaches=score >= col("bar"),
        traits={"size": F.size(split("form", " "))},
    )
    return _join_best_match(
        rows, text, _build_inverted_index(catalogue, key, name, scorer), scorer
    )


def best_by_edit_similarity(
    rows: DataFrame, text: str, catalogue: DataFrame, key: str, name: str, floor: float
) -> DataFrame:
    """Add ``best_key`` and ``best_score``, scoring by the edit similarity of the normalised forms.

    Ties go to the smallest key. Both columns are null if no entry scores at least ``floor``.
    """
    max_edits = F.floor(
        (1 - col("bar")) * greatest("size", "entry_size") + _TOLERANCE
    ).cast("int")
    # One edit changes the letter counts and the length by at most 2 in total. Checking this bound
    # on bitmasks first avoids the far more expensive edit distance for most candidates.
    differences = sum(
        (
            bit_count(col("letters")[level].bitwiseXOR(col("entry_letters")[level]))
            for level in range(_LETTER_REPEATS)
        ),
        start=F.abs(col("size") - col("entry_size")),
    )
    within_max_edits = (
        call_function("levenshtein", col("form"), col("entry_form"), max_edits) >= 0
    )
    scorer = _Scorer(
        edit_similarity("form", "entry_form"),
        floor,
        token_may_reach=col("bar") < 1,
        entry_sizes=(
            ceil(col("size") * col("bar") - _TOLERANCE),
            F.floor(try_divide("size", "bar") + _TOLERANCE),
        ),
        entry_may_reach=differences <= 2 * max_edits,
        entry_reaches=within_max_edits,
        traits={"size": length("form"), "letters": _letter_bitmasks("form")},
    )
    return _join_best_match(
        rows, text, _build_inverted_index(catalogue, key, name, scorer), scorer
    )


def _letter_bitmasks(text: str) -> Column:
    """Return bitmasks of the letters that occur in the text at least once, twice and so on."""

    def count_letter(masks: Column, bit: Column) -> Column:
        levels = [masks[level] for level in range(_LETTER_REPEATS)]
        carries = [bit, *(level.bitwiseAND(bit) for level in levels[:-1])]
        return array(
            *(
                level.bitwiseOR(carry)
                for level, carry in zip(levels, carries, strict=True)
            )
        )

    def letter_to_bit(letter: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), F.ascii(letter) % _LETTER_BITS
        )

    empty_masks = array_repeat(lit(0).cast("long"), _LETTER_REPEATS)
    return aggregate(
        transform(split(text, ""), letter_to_bit), empty_masks, count_letter
    )


def _normalise_text(text: str) -> Column:
    return array_join(tokens(text), " ")


def _with_match_features(forms: DataFrame, scorer: _Scorer) -> DataFrame:
    return forms.withColumns(
        {"tokens": array_remove(split("form", " "), ""), **scorer.traits}
    )


def _build_inverted_index(
    catalogue: DataFrame, key: str, name: str, scorer: _Scorer
) -> DataFrame:
    """Return one row per ``token`` of each distinct normalised name, keeping its smallest key."""
    forms = catalogue.groupBy(_normalise_text(name).alias("form")).agg(
        F.min(key).alias("key")
    )
    entries = _with_match_features(forms, scorer)
    entries = entries.toDF(*(f"entry_{column}" for column in entries.columns))
    return entries.withColumn("token", explode_outer("entry_tokens"))


def _size_band(size: Column) -> Column:
    return F.floor(log(_BAND_RATIO, size))


def _join_best_match(
    rows: DataFrame, text: str, postings: DataFrame, scorer: _Scorer
) -> DataFrame:
    normalised = rows.withColumn("_form", _normalise_text(text))
    vocabulary = postings.groupBy("token").agg(
        *alias_columns(
            entries=count("*"),
            smallest=F.min("entry_size"),
            largest=F.max("entry_size"),
        )
    )
    rarest_first = sort_array(
        collect_list(struct("entries", "token", "smallest", "largest"))
    )
    queries = (
        _with_match_features(
            normalised.select(col("_form").alias("form")).distinct(), scorer
        )
        .withColumn("token", explode_outer("tokens"))
        .transform(lookup, vocabulary, "token", "inner")
        .groupBy("form")
        .agg(rarest_first.alias("known"))
        # These partitions are small but compute-heavy, so fix the count to stop AQE coalescing them.
        .repartition(shuffle_partitions(rows.sparkSession), "form", "known")
    )

    # Negate the score so that the minimum struct has the highest score, then the smallest key.
    candidate = when(
        col("entry_key").isNotNull(),
        struct(*alias_columns(cost=-scorer.score, key="entry_key")),
    )
    initial_matches = (
        _with_match_features(queries, scorer)
        .withColumns({"token": col("known")[0]["token"], "bar": lit(scorer.floor)})
        .transform(
            lookup,
            postings,
            "token",
            where=scorer.entry_may_reach & scorer.entry_reaches,
        )
        .groupBy("form", "known")
        .agg(F.min(candidate).alias("seed"))
        .withColumn("bar", coalesce(-col("seed.cost"), lit(scorer.floor)))
    )
    min_size = greatest(scorer.entry_sizes[0], "smallest")
    max_size = least(scorer.entry_sizes[1], "largest")
    should_probe = (col("rank") > 0) & scorer.token_may_reach & (min_size <= max_size)
    bands = when(should_probe, sequence(_size_band(min_size), _size_band(max_size)))
    is_unseen = ~arrays_overlap(
        "entry_tokens", F.slice(col("known")["token"], 1, col("rank"))
    )
    is_candidate = scorer.entry_may_reach & is_unseen & scorer.entry_reaches
    banded_postings = postings.withColumn("band", _size_band(col("entry_size")))
    best_matches = (
        _with_match_features(initial_matches, scorer)
        .select("*", posexplode("known").alias("rank", "probe"))
        .select("*", "probe.*", (F.size("known") - col("rank")).alias("tokens_left"))
        .withColumn("band", explode_outer(bands))
        .transform(lookup, banded_postings, ["token", "band"], where=is_candidate)
        .groupBy("form")
        .agg(F.min(least("seed", candidate)).alias("best"))
        .select(
            *alias_columns(
                _form="form", best_key="best.key", best_score=-col("best.cost")
            )
        )
    )
    return lookup(normalised, best_matches, "_form").drop("_form")
