"""Gap filling, consecutive run detection and rollups for daily snapshots.

Inputs have one row per key and date, so a window partitioned by key is bounded by the number of
calendar days regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.columns import alias_columns


def fill_snapshot_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    interpolate: Sequence[str] = (),
) -> DataFrame:
    """Add a row for every missing date between two snapshots of a key.

    Added rows are forward-filled from the previous snapshot and have ``is_reconstructed`` set to
    true. ``previous_date`` and ``next_date`` hold the dates of the surrounding snapshots. Each
    measure in ``interpolate`` also gets a linearly interpolated ``<measure>_interpolated`` column.
    """
    window = Window.partitionBy(*keys).orderBy(date_column)
    spans = df.withColumns(
        {
            "previous_date": col(date_column),
            "next_date": lead(date_column).over(window),
            **{
                f"_rise_{name}": lead(name).over(window) - col(name)
                for name in interpolate
            },
        }
    )
    span_days = coalesce(datediff("next_date", "previous_date"), lit(1))
    offset = col("_offset")
    interpolated = {
        f"{name}_interpolated": col(name)
        + when(offset > 0, col(f"_rise_{name}") * offset / span_days).otherwise(0.0)
        for name in interpolate
    }
    return (
        spans.withColumn("_offset", explode(sequence(lit(0), span_days - 1, lit(1))))
        .withColumns(
            {
                date_column: date_add(date_column, offset),
                "is_reconstructed": offset > 0,
                **interpolated,
            }
        )
        .drop("_offset", *(f"_rise_{name}" for name in interpolate))
    )


def find_consecutive_date_runs(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``measures`` per key and consecutive date run."""
    window = Window.partitionBy(*keys).orderBy(date_column)
    return (
        df.withColumn("_run", unix_date(date_column) - row_number().over(window))
        .groupBy(*keys, "_run")
        .agg(
            *alias_columns(first_date=F.min(date_column), last_date=F.max(date_column)),
            *measures,
        )
        .drop("_run")
    )


def rollup_semi_additive(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measure: str,
    period: str = "month",
) -> DataFrame:
    """Roll up a semi-additive measure by ``keys`` and week, month, quarter or year.

    A measure such as a stock level can be summed within a date but not across dates. Each period
    therefore gets the opening, closing, minimum and average of its daily totals instead of a sum.
    """
    daily_totals = df.groupBy(*keys, date_column).agg(F.sum(measure).alias(measure))
    return daily_totals.groupBy(
        *keys, trunc(date_column, period).alias(f"{period}_start")
    ).agg(
        count("*").alias("day_count"),
        min_by(measure, date_column).alias(f"opening_{measure}"),
        max_by(measure, date_column).alias(f"closing_{measure}"),
        F.min(measure).alias(f"lowest_{measure}"),
        avg(measure).alias(f"average_{measure}"),
    )
