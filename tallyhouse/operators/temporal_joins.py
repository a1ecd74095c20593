"""Temporal joins that avoid a per-key Cartesian product of rows and events.

All are left joins: each row keeps its columns and gains those of its single matching event, or
nulls if there is no match. Apart from ``keys``, the two sides must not share a column name.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct, unix_micros, when, xxhash64

from tallyhouse.functions.columns import all_not_null, is_true, alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours

# Comparing a row against this many intervals costs about as much as shuffling and sorting it.
MAX_VERSIONS_TO_COMPARE = 1000

_MICROSECOND = timedelta(microseconds=1)


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    *,
    ties: Sequence[str] = (),
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the latest event at or before its timestamp, within ``tolerance``.

    If several events share a timestamp, the one with the greatest ``ties`` values is selected.
    """
    timeline_df = _with_adjacent_events(
        rows, events, keys, row_time, event_time, ties, look_ahead=False
    )
    return _attach_event_within_tolerance(
        timeline_df, col("_earlier"), event_time, tolerance, rows.columns
    )


def nearest_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    *,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the event nearest in time, preferring the earlier event on a tie.

    ``events`` must be unique by key and timestamp.
    """
    timeline_df = _with_adjacent_events(
        rows, events, keys, row_time, event_time, (), look_ahead=True
    )
    earlier = col("_earlier")
    later = col("_later")
    later_is_nearer = is_true(
        _time_distance_micros(later, event_time)
        < _time_distance_micros(earlier, event_time)
    )
    nearest = when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    return _attach_event_within_tolerance(
        timeline_df, nearest, event_time, tolerance, rows.columns
    )


def point_in_time_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    row_time: str,
    changed_at: str,
    sequence: str,
) -> DataFrame:
    """Join each row to the change feed record that was effective at its timestamp.

    Most keys use a range join on their validity intervals, and a small feed is broadcast to avoid
    shuffling the rows. That would be quadratic for hot keys with many versions, so their rows use
    :func:`asof_join` instead.
    """
    hot_keys = find_hot_keys(changes, [key], MAX_VERSIONS_TO_COMPARE)

    def join_by_interval(df: DataFrame) -> DataFrame:
        valid_to = lead(changed_at).over(
            Window.partitionBy(key).orderBy(changed_at, sequence)
        )
        versions_df = hot_keys.ordinary_rows(changes).withColumn("_until", valid_to)
        row_ts = col(row_time)
        is_effective = (row_ts >= col(changed_at)) & ~is_true(row_ts >= col("_until"))
        return lookup(
            df, versions_df, key, where=is_effective, scatter_by=[row_time]
        ).drop("_until")

    def join_asof(df: DataFrame) -> DataFrame:
        versions_df = hot_keys.hot_rows(changes)
        return asof_join(df, versions_df, [key], row_time, changed_at, ties=[sequence])

    joined_df = hot_keys.route(rows, ordinary=join_by_interval, hot=join_asof)
    return joined_df.drop(changed_at, sequence)


def _with_adjacent_events(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    ties: Sequence[str],
    look_ahead: bool,
) -> DataFrame:
    """Union and sort both sides per key, adding each row's previous and optionally next event."""
    payload = struct(*(name for name in events.columns if name not in keys))
    event_side_df = events.filter(all_not_null([*keys, event_time])).select(
        *keys, *ties, *alias_columns(_at=event_time, _is_row=lit(False), _event=payload)
    )
    # The hash acts as a salt, so that many rows with the same key and timestamp can still be split.
    row_side_df = rows.select(
        "*",
        *alias_columns(
            _at=row_time, _is_row=lit(True), _spread=xxhash64(*rows.columns)
        ),
    )
    timeline_df = with_neighbours(
        union_by_name([event_side_df, row_side_df]),
        keys,
        ["_at", "_is_row", *ties, "_spread"],
        before={"_earlier": col("_event")},
        after={"_later": col("_event")} if look_ahead else None,
    )
    return timeline_df.filter("_is_row")


def _time_distance_micros(event: Column, event_time: str) -> Column:
    return F.abs(unix_micros("_at") - unix_micros(event[event_time]))


def _attach_event_within_tolerance(
    timeline_df: DataFrame,
    event: Column,
    event_time: str,
    tolerance: timedelta | None,
    row_columns: Sequence[str],
) -> DataFrame:
    distance = _time_distance_micros(col("_match"), event_time)
    within_tolerance = (
        distance.isNotNull()
        if tolerance is None
        else distance <= tolerance // _MICROSECOND
    )
    return (
        timeline_df.withColumn("_match", event)
        .withColumn("_match", when(within_tolerance, col("_match")))
        .select(*row_columns, "_match.*")
    )
