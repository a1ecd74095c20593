"""End-to-end load tests: resuming, rerunning, rejecting bad data and validation failures."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.bronze import tables as bronze
from tallyhouse.errors import CertaintyError, GrainError, ParityError
from tallyhouse.gold import (
    dimensions,
    incremental,
    inventory_facts,
    lookups,
    sales_facts,
)
from tallyhouse.gold.star import MODEL_FACTS, STAR_TABLES, rebuild_facts
from tallyhouse.job_index import JOBS
from tallyhouse.marts import finance, marketplace, stock
from tallyhouse.marts.publish import VIEWS, publish_views
from tallyhouse.plans.full_run import run_stages
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import validation
from tallyhouse.quality.anomalies import GOVERNED_TABLES
from tallyhouse.reference_sql import reference_sql
from tallyhouse.silver import customers, sales, sellers
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_utc,
    collect_by_key,
    data_dir,
    rows,
    write_extracts,
)

# The views each scorecard reports on, and the view-to-scorecard column name mapping.
SCORECARDS = {
    "kpi_revenue_by_channel_phase": "gsv ncr confirmed_gmv",
    "kpi_revenue_leakage": "revenue_leakage",
    "kpi_margin_by_channel": "gross_margin_by_channel net_margin_after_fulfilment",
    "kpi_estimated_classified_gmv": "estimated_classified_gmv",
    "kpi_campaign_incremental_revenue": "campaign_incremental_revenue",
    "kpi_available_to_promise": "atp_sku_loc_date",
    "kpi_stockout_and_oversell": "stockout_rate oversell_count",
    "kpi_inventory_accuracy": "inventory_accuracy_rate",
    "kpi_returns": "return_to_restock_cycle_time open_box_conversion_rate boris_count",
    "kpi_cart_and_checkout": "cart_abandonment_rate checkout_conversion_rate",
    "kpi_browse_online_buy_in_store": "browse_online_buy_in_store_rate",
    "kpi_browse_then_contact_seller": "browse_online_contact_classified_rate",
    "kpi_fulfilment": "bopis_pickup_readiness_time on_time_delivery_rate payment_failure_rate",
    "kpi_classified_health": "active_listing_count listing_contact_rate relisting_rate "
    "duplicate_listing_inflation_factor validated_report_rate",
    "kpi_seller_risk_distribution": "seller_risk_score_distribution",
}
SCORECARD_NAMES = {
    "confirmed_gmv": "ncr",
    "gross_margin_numerator": "margin_numerator",
    "net_margin_numerator": "margin_numerator",
    "active_listing_denominator": "active_listings",
    "listing_denominator": "total_listings",
}


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    """Run a load that stops and resumes twice; return its directories and each attempt's stages."""
    base_dir = tmp_path_factory.mktemp("load")
    dirs = write_extracts(
        base_dir / "source", **generate_edge_case_tables(seed=2)
    ), str(base_dir / "warehouse")
    stop_stages = ("flag", "marts", None)
    return dirs, [
        run_stages(Warehouse(spark.newSession(), *dirs), stop_after)
        for stop_after in stop_stages
    ]


@pytest.fixture
def loaded(spark, load) -> Warehouse:
    warehouse = Warehouse(spark, *load[0])
    assert warehouse.attach([*GOVERNED_TABLES, *STAR_TABLES, *VIEWS]) == []
    publish_views(warehouse)
    return warehouse


def test_stopped_load_resumes_and_completed_load_restarts(spark, load):
    dirs, attempts = load
    assert attempts == [["bronze", "flag"], ["resolve", "gold", "marts"], ["validate"]]
    results_df = (
        Warehouse(spark, *dirs).store.read("reports/validation").drop("check_name")
    )
    assert_matches_sql(results_df, reference_sql("gold_validation_suite"), dirs[0])

    rerun = Warehouse(spark, *dirs)
    assert run_stages(rerun, stop_after="bronze") == ["bronze"]
    assert rows(rerun[bronze.web_events]) == rows(
        Warehouse(spark, dirs[0])[bronze.web_events]
    )
    assert (
        rerun.store.read("bronze/web_events")
        .select("_ingest_timestamp")
        .distinct()
        .count()
        == 1
    )


def test_validates_stored_warehouse_without_source_extracts(spark, load, tmp_path):
    source, warehouse_dir = load[0]
    results_df = JOBS["gold_validation_suite"](
        spark, str(tmp_path / "gone"), warehouse_dir=warehouse_dir
    )
    assert_matches_sql(results_df, reference_sql("gold_validation_suite"), source)


def test_load_fails_on_row_count_mismatch(spark, extracts):
    source = extracts()
    (Path(source) / "row_counts.json").write_text(
        json.dumps({"EC_ORDERS": 1, "listings": 0})
    )
    with pytest.raises(ParityError, match="for ec_orders$"):
        run_stages(Warehouse(spark, source))


def test_silver_corrections_are_idempotent(loaded):
    for table in GOVERNED_TABLES:
        assert table.compute([loaded[table]]).exceptAll(loaded[table]).isEmpty(), table


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.name)
def test_stored_view_matches_scorecard_metrics(spark, load, view):
    name = view.name.removeprefix("vw_")
    (scorecard,) = (
        scorecard
        for scorecard, view_names in SCORECARDS.items()
        if name in view_names.split()
    )
    warehouse = Warehouse(spark, *load[0])
    metrics_df = warehouse.store.read(view.path).drop("metric_certainty_level")
    columns = ", ".join(
        f"{SCORECARD_NAMES.get(c, c)} AS {c}" for c in metrics_df.columns
    )
    sql = f"SELECT {columns} FROM ({reference_sql(scorecard)})"
    if "channel" in scorecard:
        sql += (
            " WHERE channel <> 'ALL'"
            if "channel" in columns
            else " WHERE channel = 'ALL'"
        )
    assert_matches_sql(metrics_df, sql, warehouse.source_dir)


def test_each_validation_check_detects_its_injected_fault(spark, loaded):
    broken_warehouse = Warehouse(spark, loaded.source_dir)
    for table in STAR_TABLES:
        broken_warehouse.provide(table, loaded[table])
    lines_df = loaded[sales_facts.fact_store_sale_line].withColumn(
        "net_amount", lit(-1)
    )
    broken_warehouse.provide(sales_facts.fact_store_sale_line, lines_df.union(lines_df))
    orders_df = loaded[sales_facts.fact_order_fulfilment].withColumns(
        {"picked_to_delivered_hours": lit(-72), "metric_certainty_level": lit(None)}
    )
    broken_warehouse.provide(sales_facts.fact_order_fulfilment, orders_df)
    empty_fact = sales_facts.fact_ecommerce_order_line
    broken_warehouse.provide(empty_fact, loaded[empty_fact].limit(0))
    loaded[stock.atp_sku_loc_date].groupBy("sku").agg(
        F.sum("atp_qty").alias("atp_qty")
    ).createOrReplaceTempView(stock.atp_sku_loc_date.name)
    loaded[finance.estimated_classified_gmv].withColumn(
        "is_confirmed_transaction", lit(True)
    ).createOrReplaceTempView(finance.estimated_classified_gmv.name)

    results = collect_by_key(
        validation.validate(broken_warehouse), "check_no", "passed"
    )
    assert results == dict.fromkeys(range(1, 11), False)
    violations_df = broken_warehouse.store.read("reports/validation_offenders")
    ((violation_json,),) = rows(violations_df.filter("check_no = 1"), "offending_row")
    assert json.loads(violation_json) == {"table_name": empty_fact.name, "row_count": 0}


@pytest.mark.parametrize("view", [stock.atp_sku_loc_date, stock.stockout_rate], ids=str)
def test_detects_aliased_stock_sum_across_dates(loaded, view):
    snapshot_df = loaded[inventory_facts.fact_warehouse_inventory_snapshot]
    summed_df = snapshot_df.groupBy("sku").agg(F.sum("atp_qty").alias("total_atp"))
    summed_df.createOrReplaceTempView(view.name)
    violations = validation.stock_is_not_summed_across_dates(loaded)
    assert [name for name, df in violations.items() if not df.isEmpty()] == [view.name]


def test_marts_published_with_schema_prefix_persist_across_sessions(spark, load):
    source, warehouse_dir = load[0]
    published_df = JOBS["publish_kpi_marts"](
        spark, source, warehouse_dir=warehouse_dir, schema_prefix="lasting"
    )
    new_session = spark.newSession()
    assert collect_by_key(published_df, "view_name", "row_count") == {
        view.name: len(new_session.table(f"lasting_marts.{view.name}").collect())
        for view in VIEWS
    }


def test_rebuild_replaces_only_facts_downstream_of_corrected_tables(loaded):
    original_locations = {
        table: loaded.store.location(table.path) for table in STAR_TABLES
    }
    rebuild_facts(loaded, [sales.ec_orders])
    replaced = [
        table
        for table in STAR_TABLES
        if loaded.store.location(table.path) != original_locations[table]
    ]
    assert replaced == [sales_facts.fact_ecommerce_order_line]


def test_fact_with_missing_rows_or_grain_violation_is_not_published(loaded):
    fact = sales_facts.fact_ecommerce_order_line
    orders_df = loaded[sales.ec_orders]
    published_location = loaded.store.location(fact.path)
    loaded.provide(sales.ec_orders, orders_df.filter("order_id > 20"))
    with pytest.raises(ParityError):
        rebuild_facts(loaded, [sales.ec_orders])
    loaded.provide(sales.ec_orders, orders_df.union(orders_df))
    with pytest.raises(GrainError):
        loaded.refresh_all([finance.gsv, fact])
    assert loaded.store.location(fact.path) == published_location


def test_movements_join_to_movement_type_dimension(loaded):
    movements_df = loaded[inventory_facts.fact_inventory_transaction]
    matched_types_df = loaded[lookups.dim_movement_type].join(
        movements_df, "movement_type_key", "left_semi"
    )
    assert rows(
        matched_types_df, "node_type", "code", "movement_type", "direction"
    ) == [
        ("STORE", "PICK", "PICK", -1),
        ("WAREHOUSE", "PCK", "PICK", -1),
    ]


def test_lookup_dimensions_cover_all_members(spark):
    warehouse = Warehouse(spark, data_dir("sf0.001"))
    row_counts = warehouse.count_rows(lookups.LOOKUP_DIMENSIONS)
    assert min(row_counts.values()) > 0
    assert sum(row_counts.values()) == warehouse[lookups.dim_lookups].count()


def test_key_coverage_matches_python_reference_counts(spark, load, loaded):
    source, warehouse_dir = load[0]
    coverage = rows(
        JOBS["gold_key_coverage"](spark, source, warehouse_dir=warehouse_dir)
    )
    assert len({fact for fact, *_ in coverage}) == 20

    dimension_keys = defaultdict(set)
    for entity in ("product", "customer"):
        dimension_df = loaded.store.read(f"gold/dim_{entity}_member")
        column = f"{entity}_version_key"
        dimension_keys[column] = {key for (key,) in rows(dimension_df, column)}
    for dimension, key in rows(
        loaded[lookups.dim_lookups], "dimension_name", "member_key"
    ):
        dimension_keys[f"{dimension.removeprefix('dim_')}_key"].add(key)
    for entity in ("date", "product", "customer", "seller"):
        dimension_df = loaded.store.read(f"gold/dim_{entity}")
        dimension_keys[f"{entity}_key"] = {
            key for (key,) in rows(dimension_df, f"{entity}_key")
        }
    dimension_keys["node_key"] = (
        dimension_keys["store_key"] | dimension_keys["warehouse_key"]
    )

    expected = []
    for fact in MODEL_FACTS:
        for column, values in (
            loaded.store.read(fact.path).toArrow().to_pydict().items()
        ):
            if column.endswith("_key"):
                valid_keys = dimension_keys[
                    "date_key" if column.endswith("date_key") else column
                ]
                orphan_keys = [
                    value for value in values if value and value not in valid_keys
                ]
                counts = (
                    len(values),
                    values.count(None),
                    len(orphan_keys),
                    len(set(orphan_keys)),
                )
                expected.append((fact.name, column, *counts))
    assert coverage == sorted(expected)
    assert {row[3:] for row in coverage if row[1].endswith("version_key")} == {
        (0, 0, 0)
    }


@pytest.mark.parametrize(
    "label", ["metric_certainty_level", "is_confirmed_transaction"]
)
def test_rejects_finance_view_without_certainty_label(spark, loaded, label):
    view = replace(finance.gsv, name="vw_unlabelled")
    loaded.provide(view, loaded[finance.gsv].drop(label))
    with pytest.raises(CertaintyError, match=label):
        publish_views(loaded, [view])
    assert not spark.catalog.tableExists(view.name)


def test_late_record_splits_scd2_history_and_merge_is_idempotent(spark, extracts):
    def make_record(tier, changed_day, received_month):
        timestamps = dict(
            changed_at=parse_utc(f"2024-01-0{changed_day}"),
            received_at=parse_utc(f"2024-0{received_month}-01"),
        )
        return dict(account_id="c", loyalty_tier=tier, **timestamps)

    source = extracts(
        account_records=[
            make_record("A", 1, 2),
            make_record("A", 3, 2),
            make_record("B", 2, 8),
        ]
    )
    warehouse = Warehouse(spark, source)
    records_df = warehouse[customers.customer_records]
    on_time_df, late_df = incremental.split_batches_by_arrival(
        records_df, [date(2024, 7, 1)]
    )
    histories = [
        rows(
            incremental.merge_customer_batch(warehouse.store, batch_df),
            "version_no",
            "loyalty_tier",
        )
        for batch_df in (on_time_df, late_df, late_df)
    ]
    assert histories == [[(1, "A")], *[[(1, "A"), (2, "B"), (3, "A")]] * 2]


def test_out_of_order_seller_upserts_preserve_stored_rows_and_scores(spark, loaded):
    expected = rows(loaded[dimensions.dim_seller])
    batches = incremental.split_batches_by_arrival(
        loaded[sellers.seller_records], [date(2024, 7, 1)]
    )
    for batch_df in reversed(batches):
        assert rows(incremental.upsert_seller_batch(loaded.store, batch_df)) == expected


def test_upserted_sellers_without_scores_default_to_low_risk(spark, extracts):
    source = extracts(account_records=[dict(account_id="s", source_system="TS")])
    warehouse = Warehouse(spark, source)
    upserted_df = incremental.upsert_seller_batch(
        warehouse.store, warehouse[sellers.seller_records]
    )
    assert rows(marketplace.seller_risk_score_distribution(upserted_df)) == [
        ("LOW", 1, "CONFIRMED")
    ]


def test_incremental_customer_merge_matches_full_load(spark, load):
    source, warehouse_dir = load[0]
    merged_df = JOBS["dim_customer_history_merge"](
        spark, source, warehouse_dir=warehouse_dir
    )
    assert_matches_sql(merged_df, reference_sql("dim_customer_history_merge"), source)


def test_empty_extracts_produce_zero_totals(spark, extracts):
    summary_df = JOBS["warehouse_full_run"](spark, extracts(ref_codes=[]))
    assert rows(summary_df, "amount") == [(0,)] * 4
