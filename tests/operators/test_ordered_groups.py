"""Test sequence operators, temporal joins and SCD logic against brute-force implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.history import scd1, scd2
from tallyhouse.operators.hot_keys import MAX_GROUP_ROWS_SETTING, find_hot_keys
from tallyhouse.operators.sequences import exact_medians, with_neighbours
from tallyhouse.operators.temporal_joins import (
    asof_join,
    nearest_join,
    point_in_time_join,
)
from tests.support import collect_by_key, rows, settings

# Skewed distribution: one key accounts for a third of the rows, and some rows have a null key.
KEYS = [*["hot"] * 8, *["warm"] * 5, None, *"abcdefghij"]


def make_timestamped_df(spark, records, columns):
    """Build a DataFrame from ``(id, key, second, value)``, converting seconds to timestamps."""
    df = create_literal_df(
        spark, records, "id int, key string, second int, value string"
    )
    return df.withColumn("second", timestamp_seconds("second")).toDF(*columns)


def random_records(seed, count, seconds):
    choose = random.Random(seed).choice
    values = [None, None, "x", "y"]
    return [
        (row_id, choose(KEYS), choose(seconds), choose(values))
        for row_id in range(count)
    ]


def test_find_hot_keys_returns_only_frequent_non_null_keys(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 1000)
    df = spark.range(900_000).withColumn("key", key)
    assert rows(find_hot_keys(df, ["key"]).values) == [(-1,)]
    assert find_hot_keys(df.filter("key >= 0"), ["key"]).values is None
    assert find_hot_keys(df, ["key"], max_rows=200).values.count() == 1001


def test_with_neighbours_adds_nearest_non_null_values_and_row_numbers(
    spark, either_plan
):
    records = [
        (row_id, key, second, f"v{row_id}" if row_id % 37 == 0 else None)
        for row_id, key, second, _ in random_records(1, 400, range(50))
    ]
    result_df = with_neighbours(
        make_timestamped_df(spark, records, ["id", "key", "at", "value"]),
        ["key"],
        ["at", "id"],
        before={"last_value": col("value")},
        after={"next_value": col("value"), "next_id": col("id")},
        position="place",
    )

    expected = {}
    for row_id, key, second, _ in records:
        group = sorted((s, n, v) for n, k, s, v in records if k == key)
        preceding = [row for row in group if row[:2] < (second, row_id)]
        following = group[len(preceding) + 1 :]
        neighbours = (
            len(preceding) + 1,
            next((v for _, _, v in reversed(preceding) if v), None),
            next((v for _, _, v in following if v), None),
            following[0][1] if following else None,
        )
        expected[row_id] = neighbours if key else (None,) * 4
    assert (
        collect_by_key(result_df, "id", "place", "last_value", "next_value", "next_id")
        == expected
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(30_000).select(
        "id", lit("hot").alias("key"), lit(0).alias("at")
    )
    conf = {
        MAX_GROUP_ROWS_SETTING: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        numbered_df = with_neighbours(
            skewed_df, ["key"], ["at", "id"], position="place"
        )
        actual = rows(numbered_df.select("id", "place", spark_partition_id()))
    assert [position for _, position, _ in actual] == list(range(1, 30_001))
    assert len({partition_id for _, _, partition_id in actual}) >= 4


@pytest.mark.parametrize("tolerance", [None, 3])
def test_asof_join(spark, either_plan, tolerance):
    left = random_records(2, 300, [None, *range(100)])
    right = random_records(3, 200, [None, *range(100)])
    joined_df = asof_join(
        make_timestamped_df(spark, left, ["id", "key", "at", "value"]),
        make_timestamped_df(
            spark, right, ["event_id", "key", "event_at", "event_value"]
        ),
        ["key"],
        "at",
        "event_at",
        ties=["event_id"],
        tolerance=tolerance and timedelta(seconds=tolerance),
    )

    def find_latest_event_id(key, second):
        if key is None or second is None:
            return None
        events = [(s, n) for n, k, s, _ in right if k == key and s is not None]
        candidates = [
            (s, n) for s, n in events if 0 <= second - s <= (tolerance or second)
        ]
        return max(candidates)[1] if candidates else None

    assert collect_by_key(joined_df, "id", "event_id") == {
        n: find_latest_event_id(k, s) for n, k, s, _ in left
    }


@pytest.mark.parametrize("tolerance", [None, 4])
def test_nearest_join(spark, either_plan, tolerance):
    left = random_records(4, 300, [None, *range(100)])
    right = list({row[1:3]: row for row in random_records(5, 90, range(100))}.values())
    joined_df = nearest_join(
        make_timestamped_df(spark, left, ["id", "key", "at", "value"]),
        make_timestamped_df(
            spark, right, ["event_id", "key", "event_at", "event_value"]
        ),
        ["key"],
        "at",
        "event_at",
        tolerance=tolerance and timedelta(seconds=tolerance),
    )

    def find_nearest_event_id(key, second):
        if key is None or second is None:
            return None
        events = [(abs(s - second), s, n) for n, k, s, _ in right if k == key]
        candidates = [event for event in events if event[0] <= (tolerance or 100)]
        return min(candidates)[2] if candidates else None

    assert collect_by_key(joined_df, "id", "event_id") == {
        n: find_nearest_event_id(k, s) for n, k, s, _ in left
    }


def test_point_in_time_join_with_short_and_long_histories(spark, either_plan):
    sales = random_records(6, 300, [None, *range(100)])
    changes = random_records(7, 400, range(10, 100))
    joined_df = point_in_time_join(
        make_timestamped_df(spark, sales, ["id", "key", "at", "value"]),
        make_timestamped_df(
            spark, changes, ["change_id", "key", "changed_at", "state"]
        ),
        "key",
        "at",
        "changed_at",
        "change_id",
    )

    def get_state_as_of(key, second):
        versions = [
            (s, n, v)
            for n, k, s, v in changes
            if key and k == key and s <= (second or 0)
        ]
        return max(versions)[2] if versions else None

    assert joined_df.columns == ["id", "key", "at", "value", "state"]
    assert collect_by_key(joined_df, "id", "state") == {
        n: get_state_as_of(k, s) for n, k, s, _ in sales
    }


def test_point_in_time_join_avoids_range_join_for_long_history(spark, capsys):
    changes_df = spark.range(50_000).select(
        lit("hot").alias("key"),
        timestamp_seconds(col("id") * 2).alias("changed_at"),
        col("id").alias("change_id"),
        col("id").alias("state"),
    )
    sales_df = spark.range(60_000).select(
        "id", lit("hot").alias("key"), timestamp_seconds("id").alias("at")
    )
    joined_df = point_in_time_join(
        sales_df, changes_df, "key", "at", "changed_at", "change_id"
    )
    assert rows(joined_df, "id", "state") == [
        (second, second // 2) for second in range(60_000)
    ]
    joined_df.explain()
    assert "_earlier" in capsys.readouterr().out


def test_scd2_creates_versions_only_when_tracked_values_change(spark, either_plan):
    changes = [record for record in random_records(8, 400, range(80)) if record[1]]
    changes_df = make_timestamped_df(
        spark, changes, ["id", "key", "changed_at", "state"]
    )

    def to_datetime(second):
        return (
            None if second is None else datetime(1970, 1, 1) + timedelta(seconds=second)
        )

    expected = []
    for key in sorted({record[1] for record in changes}):
        states = sorted({s: v for _, k, s, v in changes if k == key}.items())
        versions = [next(run) for _, run in groupby(states, key=lambda state: state[1])]
        ends = [second for second, _ in versions[1:]] + [None]
        for version, ((start, state), end) in enumerate(
            zip(versions, ends, strict=True), start=1
        ):
            expected.append(
                (key, version, state, to_datetime(start), to_datetime(end), end is None)
            )
    assert rows(scd2(changes_df, "key", ["state"], "changed_at", "id")) == expected


def test_scd1_upsert_applies_newer_nulls_and_ignores_stale_updates(spark):
    schema = "key string, version int, name string"
    current_df = create_literal_df(
        spark, [("a", 2, "kept"), ("b", 1, "cleared")], schema
    )
    updates_df = create_literal_df(
        spark, [("a", 1, "stale"), ("b", 2, None), ("c", 1, "new")], schema
    )
    merged_df = scd1(current_df, updates_df, "key", ["version"])
    assert rows(merged_df) == [("a", 2, "kept"), ("b", 2, None), ("c", 1, "new")]


def test_running_totals_and_medians_match_brute_force(spark, either_plan):
    rng = random.Random(7)
    groups = {
        key: rng.choices(range(200), k=size)
        for key, size in enumerate([300, 301, 2, 1])
    }
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    df = create_literal_df(
        spark, [*records, (None, 0, 5)], "key int, place int, value int"
    )

    totals_df = with_neighbours(df, ["key"], ["place"], running={"total": col("value")})
    assert rows(totals_df, "key", "place", "total") == [
        *(
            (key, position, sum(groups[key][: position + 1]))
            for key, position, _ in records
        ),
        (None, 0, None),
    ]
    assert rows(exact_medians(df, ["key"], "value")) == [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
