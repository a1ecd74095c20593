"""Scalability regression tests for physical plans."""

import re

import pytest

from tallyhouse.gold.engagement_facts import fact_web_session
from tallyhouse.gold.star import MEMBER_DIMENSIONS, MODEL_DIMENSIONS, MODEL_FACTS
from tallyhouse.job_index import JOBS
from tallyhouse.marts import finance
from tallyhouse.marts.publish import VIEWS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.anomalies import GOVERNED_TABLES
from tallyhouse.sources.store import TableStore
from tests.support import data_dir, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_plans_avoid_cross_joins_python_udfs_broadcasts_and_global_windows(
    spark, plan_of
):
    unscalable_operators = (
        r"CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange"
    )
    unpartitioned_window = r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warehouse = Warehouse(spark, data_dir("sf0.001"))
        for table in (
            *GOVERNED_TABLES,
            *MODEL_DIMENSIONS,
            *MEMBER_DIMENSIONS,
            *MODEL_FACTS,
            *VIEWS,
        ):
            plan = plan_of(warehouse[table])
            assert not re.search(
                f"{unscalable_operators}|{unpartitioned_window}", plan
            ), table


def test_revenue_prunes_unused_columns_and_parses_each_timestamp_once(spark, plan_of):
    plan = plan_of(JOBS["kpi_revenue_by_channel_phase"](spark, data_dir("sf0.001")))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "order_lines" in read_schemas
    assert not re.search("customer_id|status_history|total_incl_tax", read_schemas)
    assert plan.count("dd-MMM-yyyy") == 2


def test_site_filter_is_pushed_down(spark, plan_of):
    plan = plan_of(JOBS["kpi_cart_and_checkout"](spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*EqualTo\(site,SHOP\)", plan)


def test_reconciliation_pushes_down_movement_time_range(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(JOBS["inventory_reconciliation"](spark, data_dir("sf0.001")))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(moved_at,.*LessThan\(moved_at,", plan
    )


def test_page_event_ordering_scans_deduplicated_events_once(
    spark, plan_of, monkeypatch
):
    plans = []

    def capture_plan(store, name, df, *layout):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(TableStore, "replace", capture_plan)
    JOBS["fact_web_page_event"](spark, data_dir("sf0.001"))
    (plan,) = plans
    assert "web_events" not in plan
    assert len(re.findall("ReadSchema: .*event_ts", plan)) == 1


def test_materialised_sales_views_share_one_daily_aggregate(spark):
    warehouse = Warehouse(spark, data_dir("sf0.001"))
    warehouse.refresh_all([finance.gsv, finance.gross_margin_by_channel])
    assert all("daily_sales" in file for file in warehouse[finance.ncr].inputFiles())


def test_fact_writes_one_file_per_month_regardless_of_shuffle_partitions(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        sessions = Warehouse(spark, data_dir("sf0.01")).refresh(fact_web_session)
    assert (
        len(sessions.inputFiles())
        == sessions.select("partition_month").distinct().count()
    )
