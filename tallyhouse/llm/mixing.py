"""Sample a corpus to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Targets are marginal token distributions, for example by source, language and topic. Raking fits a
factor for every value such that sampling each document with probability equal to the product of
its factors satisfies all marginals at once.

One aggregation counts the tokens per cell (combination of values). A small cell table is raked on
the driver and broadcast, so documents are sampled without a shuffle. A large one is raked by the
same algorithm using grouped sums and joins, and is then joined to the documents.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, first_match
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, release_materialised

KEEP_FRACTION = 0.6
SAMPLING_KEY_COLUMNS = ("doc_id", "text")
# Threshold between in-memory and distributed raking. It does not affect the result.
CELLS_IN_MEMORY = 200_000

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-9
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Marginal:
    """The target distribution of tokens over the values of ``column``.

    ``weights`` maps values to relative weights; all other values, including null, form one class
    with weight ``others``. Without ``weights``, every value, including null, is weighted by its
    token count to the power ``exponent``, which upweights rare values.
    """

    column: ColumnOrName
    weights: Mapping[str, float] | None = None
    others: float = 0.0
    exponent: float = 0.7


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-separated words in a text, returning 0 for null."""
    return null_to_zero(regexp_count(text, lit(r"\S+"))).cast("long")


def keyword_topic(
    text: ColumnOrName, keywords: Mapping[str, Sequence[str]], other: str
) -> Column:
    """Return the first topic with a keyword in the text (exact substring match), or ``other``."""

    def contains_any(words: Sequence[str]) -> Column:
        return reduce(operator.or_, map(as_column(text).contains, words), lit(False))

    return first_match(
        ((contains_any(words), topic) for topic, words in keywords.items()), other
    )


def sample_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: ColumnOrName,
    keep_share: float = KEEP_FRACTION,
    key_cols: Sequence[str] = SAMPLING_KEY_COLUMNS,
    seed: int = 0,
) -> DataFrame:
    """Sample rows, unchanged, using the probabilities from :func:`with_keep_probability`."""
    probability_col = unique_column_name(docs, "probability")
    calibrated = with_keep_probability(
        docs, marginals, tokens, keep_share, probability_col
    )
    return calibrated.filter(is_sampled(probability_col, key_cols, seed)).drop(
        probability_col
    )


def is_sampled(
    probability: ColumnOrName,
    key_cols: Sequence[str] = SAMPLING_KEY_COLUMNS,
    seed: int = 0,
) -> Column:
    """Return a boolean column that is true with the given probability.

    Sampling uses a hash of ``key_cols``, which may contain nulls. It is therefore deterministic
    across runs and retries, and duplicate rows are kept or dropped together.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / 2.0**53
    return uniform_hash < as_column(probability)


def with_keep_probability(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: ColumnOrName,
    keep_share: float = KEEP_FRACTION,
    probability_col: str = "keep_probability",
) -> DataFrame:
    """Add ``probability_col`` with each document's calibrated sampling probability.

    In expectation the sample contains ``keep_share`` of all ``tokens`` and matches every marginal.
    Documents are never oversampled: a value with fewer tokens than its target is kept in full,
    and the shortfall is redistributed to the others. Conflicting marginals are approximated as
    closely as raking allows, with the last one fitted best.

    Null token counts are treated as zero, and a document without tokens is sampled like others in
    its cell. Duplicate rows are each counted. The input may be empty.
    """
    cell_key = array(*map(_marginal_class, marginals))
    cells = materialise(
        docs.select(cell_key, null_to_zero(tokens))
        .toDF("cell", "tokens")
        .groupBy("cell")
        .agg(F.sum("tokens").cast("double").alias("tokens"))
    )
    calibrate = _rake_in_memory if cells.count() <= CELLS_IN_MEMORY else _rake_by_joins
    cell_col = unique_column_name(docs, "cell")
    cell_prob_col = unique_column_name(docs, "chance")
    cell_probs = calibrate(cells, marginals, keep_share).toDF(cell_col, cell_prob_col)
    joined = lookup(docs.withColumn(cell_col, cell_key), cell_probs, cell_col)
    return joined.withColumn(probability_col, col(cell_prob_col)).drop(
        cell_col, cell_prob_col
    )


def rake(
    classes: np.ndarray,
    cell_tokens: np.ndarray,
    targets: Sequence[np.ndarray],
    start: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Fit one factor per class of each marginal so their products, capped at 1, meet the targets.

    Cell ``i`` has ``cell_tokens[i]`` tokens and is in class ``classes[m, i]`` of marginal ``m``.
    """
    factors = list(start)
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for dim, target in enumerate(targets):
            products = np.prod(
                [f[c] for f, c in zip(factors, classes, strict=True)], axis=0
            )
            expected = np.bincount(
                classes[dim], cell_tokens * np.minimum(products, 1), len(target)
            )
            ratio = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            factors[dim] = np.minimum(factors[dim] * ratio, _MAX_FACTOR)
            max_error = max(max_error, np.abs(ratio - 1).max(initial=0))
        if max_error < _TOLERANCE:
            break
    return factors


def _marginal_class(marginal: Marginal) -> Column:
    """Return a row's value, or null if the marginal has explicit weights that omit it."""
    value = as_column(marginal.column).cast("string")
    return (
        value
        if marginal.weights is None
        else when(value.isin(list(marginal.weights)), value)
    )


def _aggregate_classes(cells: DataFrame, dim: int, marginal: Marginal) -> DataFrame:
    """Return ``(value, supply, weight)`` per class of the marginal at cell key index ``dim``."""
    if marginal.weights is None:
        weight = greatest("supply", lit(1.0)) ** marginal.exponent
    else:
        names = lit(list(marginal.weights)).cast("array<string>")
        weights = lit(
            [float(weight) for weight in (marginal.others, *marginal.weights.values())]
        )
        weight = weights[null_to_zero(array_position(names, col("value"))).cast("int")]
    by_value = cells.groupBy(col("cell")[dim].alias("value"))
    return by_value.agg(F.sum("tokens").alias("supply")).withColumn("weight", weight)


def _rake_in_memory(
    cells: DataFrame, marginals: Sequence[Marginal], keep_share: float
) -> DataFrame:
    """Rake a small cell table on the driver and return ``(cell, probability)`` for broadcast."""
    table = cells.coalesce(1).sortWithinPartitions("cell").toArrow()
    cell_tokens = table["tokens"].to_numpy()
    classes, class_tokens, weights = [], [], []
    for dim, marginal in enumerate(marginals):
        class_stats = _aggregate_classes(cells, dim, marginal).toArrow()
        values = pc.list_element(table["cell"], dim)
        classes.append(
            pc.index_in(values, class_stats["value"].combine_chunks()).to_numpy()
        )
        class_tokens.append(class_stats["supply"].to_numpy())
        weights.append(class_stats["weight"].to_numpy())

    eligible_tokens = [
        tokens[weight > 0].sum()
        for tokens, weight in zip(class_tokens, weights, strict=True)
    ]
    budget = min(keep_share * cell_tokens.sum(), *eligible_tokens)
    targets = [
        _allocate_budget(budget, *pair)
        for pair in zip(weights, class_tokens, strict=True)
    ]
    factors = rake(
        np.array(classes),
        cell_tokens,
        targets,
        [(weight > 0) * 1.0 for weight in weights],
    )
    products = np.prod([f[c] for f, c in zip(factors, classes, strict=True)], axis=0)
    raked = pa.table({"cell": table["cell"], "probability": np.minimum(products, 1)})
    return broadcast(cells.sparkSession.createDataFrame(raked))


def _rake_by_joins(
    cells: DataFrame, marginals: Sequence[Marginal], keep_share: float
) -> DataFrame:
    """Compute ``(cell, probability)`` with a distributed :func:`rake`, collecting only scalars."""
    dims = range(len(marginals))
    product = reduce(operator.mul, (col(f"factor_{dim}") for dim in dims))
    probability = least(product, lit(1.0))
    state = materialise(_with_targets(cells, marginals, keep_share))
    for _ in range(_MAX_ITERATIONS):
        for dim in dims:
            class_col = f"class_{dim}"
            factor_col = f"factor_{dim}"
            expected = F.sum(col("tokens") * probability)
            ratio = when(expected > 0, F.max(f"target_{dim}") / expected).otherwise(1.0)
            ratios = state.groupBy(class_col).agg(ratio.alias("ratio"))
            updates = {
                factor_col: least(col(factor_col) * col("ratio"), lit(_MAX_FACTOR)),
                "worst": greatest(
                    F.abs(col("ratio") - 1), "worst" if dim else lit(0.0)
                ),
            }
            previous_state = state
            state = materialise(
                lookup(state, ratios, class_col).withColumns(updates).drop("ratio")
            )
            release_materialised(previous_state)
        if state.agg(F.max("worst")).first()[0] < _TOLERANCE:
            break
    return state.select("cell", probability.alias("probability"))


def _with_targets(
    cells: DataFrame, marginals: Sequence[Marginal], keep_share: float
) -> DataFrame:
    """Add each cell's class, class target and initial factor for every marginal."""
    tables = [
        materialise(_aggregate_classes(cells, *pair)) for pair in enumerate(marginals)
    ]
    eligible_tokens = [
        t.filter(col("weight") > 0).agg(null_to_zero(F.sum("supply"))).first()[0]
        for t in tables
    ]
    budget = min(keep_share * cells.agg(F.sum("tokens")).first()[0], *eligible_tokens)
    for dim, classes in enumerate(tables):
        class_col = f"class_{dim}"
        # Wrap the join key in an array to make the join null-safe.
        targets = classes.select(
            array("value").alias(class_col),
            _allocate_budget_column(budget, classes).alias(f"target_{dim}"),
            (col("weight") > 0).cast("double").alias(f"factor_{dim}"),
        )
        cells = lookup(
            cells.withColumn(class_col, array(col("cell")[dim])), targets, class_col
        )
    return cells


def _allocate_budget(
    budget: float, weights: np.ndarray, class_tokens: np.ndarray
) -> np.ndarray:
    """Allocate a token budget by weight, capping each class at its available tokens."""

    def compute_totals(rate: float) -> tuple[float, float]:
        is_capped = class_tokens <= rate * weights
        return math.fsum(class_tokens[is_capped]), math.fsum(weights[~is_capped])

    return np.minimum(
        class_tokens, _solve_tokens_per_weight(budget, compute_totals) * weights
    )


def _allocate_budget_column(budget: float, classes: DataFrame) -> Column:
    """Return the equivalent of :func:`_allocate_budget` as a column expression on ``classes``."""
    class_tokens = col("supply")
    weight = col("weight")

    def compute_totals(rate: float) -> tuple[float, float]:
        is_capped = class_tokens <= rate * weight
        columns = when(is_capped, class_tokens), when(~is_capped, weight)
        return classes.agg(*(null_to_zero(F.sum(column)) for column in columns)).first()

    return least(
        class_tokens, _solve_tokens_per_weight(budget, compute_totals) * weight
    )


def _solve_tokens_per_weight(
    budget: float, compute_totals: Callable[[float], tuple[float, float]]
) -> float:
    """Find the rate that exhausts the budget, increasing it until no more classes are capped.

    ``compute_totals`` maps a rate to the total tokens of capped classes and the weight of the rest.
    """
    rate = 0.0
    while True:
        capped_tokens, uncapped_weight = compute_totals(rate)
        if (
            not uncapped_weight
            or (next_rate := (budget - capped_tokens) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate
