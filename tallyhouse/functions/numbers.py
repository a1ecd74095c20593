"""Column expressions for monetary amounts, ratios and weighted scores."""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, try_divide

from tallyhouse.functions.columns import ColumnOrName, as_column, first_match

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
ONE_CENT = Decimal("0.01")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts and round the total to cents, returning null for empty or all-null input."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts and round the total to cents, returning 0 for empty or all-null input."""
    return null_to_zero(sum_money(amount))


def rounded_mean(integer_col: ColumnOrName, per: int = 1) -> Column:
    """Return the mean divided by ``per``, to two decimals, or null for empty or all-null input.

    Uses decimal division so that exact halves always round away from zero.
    """
    exact_sum = F.sum(as_column(integer_col).cast("decimal(14,0)"))
    return try_divide(exact_sum, count(integer_col) * per).cast("decimal(18,2)")


def clamped_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio clamped to [0, 1], or 0 if it is undefined."""
    return least(greatest(try_divide(numerator, denominator), lit(0.0)), lit(1.0))


def weighted_sum(components: Iterable[tuple[ColumnOrName, float]]) -> Column:
    """Sum the products of ``(component, weight)`` pairs in the order given."""
    return reduce(
        operator.add,
        (as_column(component) * weight for component, weight in components),
    )


def assign_band(
    score: ColumnOrName, bands: Iterable[tuple[str, float]], otherwise: str
) -> Column:
    """Assign the first matching ``(name, min_score)`` band; a null score gets ``otherwise``."""
    return first_match(
        ((as_column(score) >= min_score, name) for name, min_score in bands), otherwise
    )
