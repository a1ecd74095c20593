"""Tests that streaming matches batch output regardless of arrival order, batching or failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.job_index import JOBS
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.reference_sql import reference_sql
from tallyhouse.sources.buckets import BUCKET_COLUMN, collect_bucket_ids
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.attribution import stream_campaign_attribution
from tallyhouse.streaming.jobs import (
    stream_abandoned_carts,
    stream_inventory_ledger,
    stream_order_milestones,
)
from tallyhouse.streaming.upserts import UpsertTable
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_utc,
    build_source_table,
    rows,
    run_sql,
)

# Side output directory for each job, and the SQL for its expected row count.
SIDE_OUTPUTS = {
    "stream_inventory_ledger": ("bronze", "SELECT count(*) FROM inventory_movements"),
    "stream_order_milestones": (
        "quarantine",
        f"""SELECT count(*) FROM order_events JOIN ({reference_sql("order_scans")}) USING (event_id)
            WHERE ts IS NULL OR coalesce(ref, '') = ''""",
    ),
    "stream_daily_revenue": (
        "quarantine",
        f"""SELECT count(*) FROM ({reference_sql("standardise_timestamps")})
            WHERE ts_utc IS NULL AND source_column SIMILAR TO '.*(placed|txn)_time'""",
    ),
}


@pytest.fixture
def source(tmp_path) -> Path:
    for name in SOURCE_SCHEMAS:
        (tmp_path / "source" / f"{name}.parquet").mkdir(parents=True)
    return tmp_path / "source"


def append_source_file(source: Path, name: str, table) -> None:
    table_dir = source / f"{name}.parquet"
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def after_arrival(spark, source, tmp_path):
    """Return a function that appends source records, resumes a job and collects its output."""

    def run(job, **tables):
        for name, records in tables.items():
            append_source_file(source, name, build_source_table(name, records))
        return rows(job(spark, str(source), warehouse_dir=str(tmp_path / "warehouse")))

    return run


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_matches_reference_sql_after_out_of_order_input_and_crash(
    spark, source, tmp_path, monkeypatch, name
):
    splits_by_table = {}
    for table_name, records in generate_edge_case_tables(seed=3).items():
        table = build_source_table(table_name, records)
        permutation = random.Random(0).sample(range(len(records)), len(records))
        is_static = table_name == "ref_codes"
        splits_by_table[table_name] = (
            [table] if is_static else [table.take(permutation[n::3]) for n in range(3)]
        )
    options = dict(warehouse_dir=str(tmp_path / "warehouse"), files_per_batch=1)

    for table_name, splits in splits_by_table.items():
        for table in splits[:2]:
            append_source_file(source, table_name, table)
    original_upsert = UpsertTable.upsert

    def crash_after_second_batch_upsert(self, batch, batch_id):
        result = original_upsert(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "upsert", crash_after_second_batch_upsert)
        JOBS[name](spark, str(source), **options)

    for table_name, splits in splits_by_table.items():
        for table in splits[2:]:
            append_source_file(source, table_name, table)
    assert_matches_sql(
        JOBS[name](spark, str(source), **options), reference_sql(name), str(source)
    )

    if name in SIDE_OUTPUTS:
        output_dir, count_sql = SIDE_OUTPUTS[name]
        side_output_df = spark.read.parquet(
            str(
                tmp_path
                / "warehouse"
                / "streams"
                / name.removeprefix("stream_")
                / output_dir
            )
        ).dropna(subset=["_ingest_timestamp", "_source_file"])
        assert (
            side_output_df.count() == run_sql(count_sql, str(source))[0][0].as_py() > 0
        )


def test_late_purchase_removes_abandoned_cart(after_arrival):
    cart = dict(event_id=1, session_id="s", event_type_code="ADD_TO_CART")
    assert after_arrival(stream_abandoned_carts) == []
    assert len(after_arrival(stream_abandoned_carts, web_events=[cart])) == 1
    purchase = dict(event_id=2, session_id="s", event_type_code="PURCHASE")
    assert after_arrival(stream_abandoned_carts, web_events=[purchase]) == []


def test_movement_resent_after_type_is_mapped_is_deduplicated(after_arrival):
    movement = dict(
        movement_type="PCK", quantity=2, sku="A", moved_at=parse_utc("2024-08-10")
    )
    mapping = dict(code_set="STORE_MOVEMENT", code="PCK", canonical_code="PICK")
    totals = [
        after_arrival(
            stream_inventory_ledger, ref_codes=codes, inventory_movements=[movement]
        )
        for codes in ([], [mapping])
    ]
    assert (
        totals == [[("STORE", "S1", "A", parse_utc("2024-08-10").date(), 1, 0, 0)]] * 2
    )


def test_late_arriving_earlier_pickup_reverts_inferred_delivery_time(after_arrival):
    def make_scan(event_id, event_type, day):
        event_time = f"{day}-Aug-2024"
        return dict(
            event_id=event_id,
            order_ref="EC-1",
            event_type=event_type,
            event_time=event_time,
        )

    scans = [make_scan(1, "PICKED_UP", 12), make_scan(2, "DELIVERED", 11)]
    (corrected,) = after_arrival(stream_order_milestones, order_events=scans)
    assert corrected[3:] == (parse_utc("2024-08-13 12:00"), "INFERRED")
    (restored,) = after_arrival(
        stream_order_milestones, order_events=[make_scan(3, "PICKED_UP", 10)]
    )
    assert restored[3:] == (parse_utc("2024-08-11"), "CONFIRMED")


def test_late_arriving_first_event_reassigns_attribution_to_another_visitor(
    after_arrival,
):
    def make_click(event_id, visitor_id, time):
        event_fields = dict(
            session_id="s",
            utm_campaign="BTS2024",
            event_ts=parse_utc(f"2024-08-10 {time}"),
        )
        return dict(event_id=event_id, visitor_id=visitor_id, **event_fields)

    orders = [
        dict(visitor_id=visitor_id, placed_time="2024-08-10T12:00:00Z")
        for visitor_id in "ab"
    ]
    assert after_arrival(stream_campaign_attribution, ec_orders=orders) == []
    (initial,) = after_arrival(
        stream_campaign_attribution, web_events=[make_click(1, "a", "11:00")]
    )
    (revised,) = after_arrival(
        stream_campaign_attribution, web_events=[make_click(2, "b", "10:30")]
    )
    assert (initial[0], revised[0]) == (1, 2)


@pytest.mark.parametrize(
    ("combiners", "before_the_fourth", "at_the_end"),
    [
        (None, [0, 1, 2, 2], [3, 4, 2, 4]),
        ({"value": F.sum}, [0, 1, 2, 3], [3, 5, 2, 10]),
    ],
    ids=["latest wins", "summed"],
)
def test_upserts_are_correct_after_compaction_and_replay(
    spark, tmp_path, combiners, before_the_fourth, at_the_end
):
    def make_batch(batch_id):
        return create_literal_df(
            spark, [(batch_id % 3, batch_id), (3, batch_id)], "key int, value bigint"
        )

    store = TableStore(spark, str(tmp_path))
    table = UpsertTable(
        store, "t", make_batch(0).schema, ["key"], combiners, compact_every=2
    )
    for batch_id in (0, 0, 1, 1, 2, 3, 4):
        table.upsert(make_batch(batch_id), batch_id)
    assert rows(table.read()) == list(enumerate(at_the_end))
    assert rows(table.read(before_batch=3)) == list(enumerate(before_the_fourth))


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(200).withColumn("value", lit(batch_id))

    store = TableStore(spark, str(tmp_path))
    table = UpsertTable(store, "t", make_batch(0).schema, ["id"], bucketed_by="id")
    for batch_id in range(2):
        table.upsert(make_batch(batch_id), batch_id)
    (bucket_id,) = collect_bucket_ids(spark.range(7, 8), "id")
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != f"{BUCKET_COLUMN}={bucket_id}":
            file.write_text("deliberately corrupted for the test")
    assert rows(table.read(of=spark.range(7, 8))) == [(7, 1)]
