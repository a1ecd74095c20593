"""Test jobs against warehouse state persisted by earlier jobs or from earlier extracts."""

from dataclasses import replace

import pytest

from tallyhouse.errors import GrainError, ParityError
from tallyhouse.job_index import JOBS
from tallyhouse.plans.full_run import run_stages
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import sales
from tallyhouse.sources.store import TableStore
from tests.support import collect_by_key, rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, extracts, store):
    """Return a function that overwrites the extracts and runs a job on the test's warehouse."""
    return lambda name, **tables: JOBS[name](
        spark, extracts(**tables), warehouse_dir=store.root
    )


def make_orders(*ids: int) -> list[dict]:
    lines = [dict(sku="A", quantity=1, line_subtotal_excl_tax=10.0)]
    return [
        dict(order_id=order_id, placed_time="10-Aug-2024", order_lines=lines)
        for order_id in ids
    ]


def test_silver_is_compared_with_stored_bronze_and_not_with_newer_extracts(run):
    for orders in (make_orders(1, 2), make_orders(1, 2, 3)):
        report = run("silver_quality_report", ec_orders=orders).filter(
            "check_type = 'COMPLETENESS'"
        )
        assert (
            collect_by_key(report, "table_name", "metric_value")["silver_ec_orders"]
            == "TRUE (2)"
        )


def test_resolution_run_does_not_roll_back_newer_silver_table(run, store):
    run("anomaly_discovery_summary", ec_orders=make_orders(1))
    run("silver_ec_orders", ec_orders=make_orders(1, 2, 3))
    run("anomaly_resolution_run")
    assert rows(store.read("silver/ec_orders"), "order_id") == [(1,), (2,), (3,)]


def test_no_corrections_are_published_on_row_count_mismatch(spark, extracts, store):
    warehouse = Warehouse(spark, extracts(ec_orders=make_orders(1, 2)), store.root)
    valid_tables = [sales.pos_transactions, sales.ec_orders]
    lossy_table = replace(
        sales.ec_orders, build=lambda flagged: flagged.filter("order_id = 1")
    )
    with pytest.raises(ParityError, match="silver/ec_orders has 1 rows instead of 2"):
        warehouse.correct([sales.pos_transactions, lossy_table])
    assert [store.location(table.path) for table in valid_tables] == [None, None]

    warehouse.correct(valid_tables)
    assert [store.read(table.path).count() for table in valid_tables] == [0, 2]


def test_load_recovers_from_grain_violation_after_extract_is_fixed(run):
    with pytest.raises(GrainError):
        run("warehouse_full_run", ec_orders=make_orders(1, 1))
    metrics = run("warehouse_full_run", ec_orders=make_orders(1, 2))
    assert collect_by_key(metrics, "metric", "amount")["NCR"] == 20


def test_restart_reruns_completed_stages(spark, extracts, store):
    source = extracts()
    executed_stages = [
        run_stages(Warehouse(spark, source, store.root), "bronze", restart)
        for restart in (False, False, True)
    ]
    assert executed_stages == [["bronze"], [], ["bronze"]]


def test_partial_rebuild_propagates_corrections_to_transitively_dependent_facts(
    spark, run, store
):
    def make_event(event_type, day):
        return dict(
            order_ref="EC-1", event_type=event_type, event_time=f"{day}-Aug-2024"
        )

    # The raw delivery time is 96 hours, a day before pickup; the corrected time is 156 hours.
    report = run(
        "gold_partial_rebuild",
        ec_orders=[dict(seller_id="s", placed_time="10-Aug-2024")],
        order_events=[make_event("DELIVERED", 14), make_event("PICKED_UP", 15)],
    )
    assert report.filter("rebuilt").count() == 10
    for fact, column, expected in [
        ("gold/fact_order_fulfilment", "total_lifecycle_hours", [96, 156]),
        ("gold/fact_seller_performance_snapshot", "late_count", [0, 1]),
    ]:
        versions = spark.read.parquet(*store.superseded(fact)), store.read(fact)
        assert [df.first()[column] for df in versions] == expected
    for unaffected_table in ("gold/fact_store_sale_line", "gold/dim_product"):
        assert store.superseded(unaffected_table) == []
