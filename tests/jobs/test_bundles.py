"""Tests for bundled deduplication, which co-locates the rows of a stock series or session."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators import frames
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import clickstream, inventory
from tests.support import rows, settings


def test_distinct_in_bundles_matches_distinct(spark):
    values = [
        (n, key, text)
        for n in (1, 2, None)
        for key in ("a", None)
        for text in ("", None)
    ]
    df = frames.create_literal_df(
        spark, values * 3, "n int, key string, text string"
    ).repartition(5)
    for split_exprs in ([], [col("n") % 2]):
        deduplicated = frames.distinct_in_bundles(df, ["key"], split_exprs)
        assert deduplicated.dtypes == df.dtypes
        assert rows(deduplicated) == rows(df.distinct())


def test_store_stock_is_deduplicated_and_forward_filled_in_one_shuffle(
    spark, extracts, capsys
):
    snapshots = [
        dict(snapshot_date=date(2024, 8, day), physical_qty=day) for day in (3, 1, 3, 1)
    ]
    stock = Warehouse(spark, extracts(inventory_snapshots=snapshots))[
        inventory.store_inventory
    ]
    stock.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(stock, F.day("snapshot_date"), "physical_qty") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_short_session_stays_in_one_partition_and_long_session_is_split(
    spark, extracts
):
    short_session = [dict(event_id=i, session_id="visit") for i in range(1, 41)]
    long_session = [
        dict(event_id=i * 50_000, session_id="endless") for i in range(1, 41)
    ]
    source = extracts(web_events=[*short_session, *long_session] * 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        events = Warehouse(spark, source)[clickstream.page_events]
        actual = rows(events, "event_id", "session_id", spark_partition_id())
    assert [row[:2] for row in actual] == [
        tuple(event.values()) for event in (*short_session, *long_session)
    ]
    assert (
        len({partition_id for _, session, partition_id in actual if session == "visit"})
        == 1
    )
    assert (
        len(
            {
                partition_id
                for _, session, partition_id in actual
                if session == "endless"
            }
        )
        > 4
    )
