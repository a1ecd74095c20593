"""Skew-tolerant row numbers, lag/lead values and running totals within ordered groups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null, alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.hot_keys import HotKeys, find_hot_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, shuffle_partitions

_SLICE = "_slice"


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    position: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add lag, lead, running total and row number columns, partitioned by ``keys``.

    Each column in ``before`` gets the previous non-null value of its expression, each in ``after``
    the next non-null value, and each in ``running`` the cumulative sum including the current row.
    ``position`` names a 1-based row number. Rows with a null key belong to no group and get nulls.

    Non-skewed groups use a single window. Rows with ``hot_keys`` (detected if not provided) are
    range-partitioned by ``order`` into equal slices that are scanned in parallel and then merged.
    """
    before, after = before or {}, after or {}
    running = {name: null_to_zero(amount) for name, amount in (running or {}).items()}
    if position:
        running[position] = lit(1)
    scan = _ScanColumns(keys, order, list(before), list(after), list(running))
    windowed = (hot_keys or find_hot_keys(df, keys)).route(
        df.withColumns({**before, **after, **running}),
        ordinary=scan.whole,
        hot=scan.in_slices,
    )
    return (
        windowed.withColumn(position, col(position).cast("int"))
        if position
        else windowed
    )


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and ``count`` of non-null values for each key.

    No single task has to hold an entire group.
    """
    value_counts = materialise(
        df.dropna(subset=[*keys, column])
        .groupBy(*keys, column)
        .agg(count("*").alias("repeats"))
    )
    group_counts = value_counts.groupBy(*keys).agg(F.sum("repeats").alias("count"))
    ranked = with_neighbours(
        value_counts, keys, [column], running={"reached": col("repeats")}
    )
    twice_running_count = 2 * col("reached")
    lower_median = F.min(when(twice_running_count >= col("count"), col(column)))
    upper_median = F.min(when(twice_running_count > col("count"), col(column)))
    grouped = lookup(ranked, group_counts, keys, "inner").groupBy(*keys, "count")
    return grouped.agg(*alias_columns(median=(lower_median + upper_median) / 2))


@dataclass(frozen=True)
class _ScanColumns:
    """The columns to replace with their previous value, next value or running total."""

    keys: Sequence[str]
    order: Sequence[str]
    before: list[str]
    after: list[str]
    running: list[str]

    def whole(self, df: DataFrame) -> DataFrame:
        has_key = all_not_null(self.keys)
        # Salt null-key rows instead of handling them separately, so the input is read only once.
        salt = when(~has_key, xxhash64(*self.order))
        exprs = self._over(Window.partitionBy(*self.keys, salt).orderBy(*self.order))
        return df.withColumns(
            {name: when(has_key, value) for name, value in exprs.items()}
        )

    def in_slices(self, df: DataFrame) -> DataFrame:
        ranges = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        # Each query plan resamples the range bounds, so materialise the slices before using them.
        sliced = materialise(ranges.withColumn(_SLICE, spark_partition_id()))
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        merged_columns = {
            **{
                name: coalesce(name, f"_carried_{name}")
                for name in self.before + self.after
            },
            **{
                name: col(name) + null_to_zero(f"_carried_{name}")
                for name in self.running
            },
        }
        return (
            sliced.withColumns(self._over(window))
            .join(broadcast(self._carry_across(sliced)), [*self.keys, _SLICE], "left")
            .withColumns(merged_columns)
            .select(*df.columns)
        )

    def _over(self, window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        return {
            **{
                name: last(name, ignorenulls=True).over(preceding)
                for name in self.before
            },
            **{
                name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in self.after
            },
            **{name: F.sum(name).over(cumulative) for name in self.running},
        }

    def _carry_across(self, sliced: DataFrame) -> DataFrame:
        """Compute the values carried into each slice of a split group from its other slices.

        A group can span slices only if it is the first key in one of them, so the result has at
        most two rows per slice regardless of table size.
        """
        keys = list(self.keys)
        first_keys = (
            sliced.groupBy(_SLICE)
            .agg(F.min(struct(*keys)).alias("key"))
            .select("key.*")
        )

        def sort_key_if_not_null(name: str) -> Column:
            return when(col(name).isNotNull(), struct(*self.order))

        slice_summaries = (
            sliced.join(broadcast(first_keys), keys, "left_semi")
            .groupBy(*keys, _SLICE)
            .agg(
                *(
                    max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in self.before
                ),
                *(
                    min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in self.after
                ),
                *(F.sum(name).alias(name) for name in self.running),
            )
        )
        carry_exprs = self._over(Window.partitionBy(*keys).orderBy(_SLICE))
        carry_exprs |= {name: carry_exprs[name] - col(name) for name in self.running}
        carry_columns = (
            value.alias(f"_carried_{name}") for name, value in carry_exprs.items()
        )
        return slice_summaries.select(*keys, _SLICE, *carry_columns)
