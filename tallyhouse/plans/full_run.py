"""The full load pipeline, which runs in stages and resumes after the last completed one."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.bronze.landing import ingest_extracts
from tallyhouse.bronze.tables import SOURCE_TABLES
from tallyhouse.errors import ParityError
from tallyhouse.functions.numbers import sum_money_or_zero
from tallyhouse.gold.star import STAR_TABLES, describe_star, get_upstream_tables
from tallyhouse.marts import finance
from tallyhouse.marts.publish import VIEWS, describe_views, publish_views
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.governance import certainty_literal
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.anomalies import (
    FLAGGED,
    GOVERNED_TABLES,
    discover_anomalies,
    resolve_all_anomalies,
)
from tallyhouse.quality.validation import validate
from tallyhouse.sources import files
from tallyhouse.sources.extracts import extracts_fingerprint

log = logging.getLogger(__name__)

UNGOVERNED_SILVER_TABLES = tuple(
    table for table in get_upstream_tables(STAR_TABLES) if table not in GOVERNED_TABLES
)


class Stage(NamedTuple):
    """A pipeline stage and the tables it materialises for downstream stages."""

    name: str
    run: Callable[[Warehouse], object]
    stores: Sequence[Table]


def _ingest_and_verify_bronze(warehouse: Warehouse) -> None:
    failures = (
        ingest_extracts(warehouse).filter(col("validation_status") == "FAIL").collect()
    )
    if failures:
        table_names = ", ".join(sorted(row.table_name for row in failures))
        raise ParityError(
            f"Bronze row counts differ from the manifest for {table_names}"
        )


def _flag_silver(warehouse: Warehouse) -> None:
    discover_anomalies(warehouse, also_store=UNGOVERNED_SILVER_TABLES)


def _store_gold(warehouse: Warehouse) -> None:
    warehouse.refresh_all(STAR_TABLES)
    describe_star(warehouse)


def _store_marts(warehouse: Warehouse) -> None:
    warehouse.refresh_all(VIEWS)
    publish_views(warehouse)
    warehouse.save_report("kpi_views", describe_views(warehouse))


def _validate(warehouse: Warehouse) -> None:
    # Views are session-scoped, and a resumed run may be in a new session.
    publish_views(warehouse)
    validate(warehouse)


STAGES = (
    Stage("bronze", _ingest_and_verify_bronze, SOURCE_TABLES),
    Stage("flag", _flag_silver, (*FLAGGED, *UNGOVERNED_SILVER_TABLES)),
    Stage("resolve", resolve_all_anomalies, GOVERNED_TABLES),
    Stage("gold", _store_gold, STAR_TABLES),
    Stage("marts", _store_marts, VIEWS),
    Stage("validate", _validate, ()),
)


def run_stages(
    warehouse: Warehouse, stop_after: str | None = None, restart: bool = False
) -> list[str]:
    """Run the stages, through ``stop_after`` if given, and return the names of those executed.

    If the warehouse's latest run is incomplete and used the same source files and policy, the
    outputs of its completed stages are reused. Otherwise, or if ``restart`` is set, a new run
    starts.
    """
    if stop_after not in (None, *(stage.name for stage in STAGES)):
        raise ValueError(f"There is no stage {stop_after}")
    run_dir = _resume_or_start_run(warehouse, restart)
    completed_stages = files.list_names(warehouse.spark, run_dir)
    executed_stages = []
    for stage in STAGES:
        if stage.name in completed_stages:
            log.info("Stage %s is already finished", stage.name)
            warehouse.require(stage.stores)
        else:
            log.info("Running stage %s", stage.name)
            stage.run(warehouse)
            files.write_text_atomically(warehouse.spark, f"{run_dir}/{stage.name}", "")
            executed_stages.append(stage.name)
        if stage.name == stop_after:
            break
    return executed_stages


def _resume_or_start_run(warehouse: Warehouse, restart: bool) -> str:
    """Return the resumed or new run's directory, which holds a marker file per completed stage."""
    spark = warehouse.spark
    runs_root = f"{warehouse.store.root}/runs"
    fingerprint = extracts_fingerprint(spark, warehouse.source_dir)
    settings = f"{warehouse.source_dir}\n{fingerprint}\n{warehouse.policy!r}"
    latest_run_id = max(
        (int(name) for name in files.list_names(spark, runs_root) if name.isdigit()),
        default=0,
    )
    latest_run_dir = f"{runs_root}/{latest_run_id:06d}"
    markers = files.list_names(spark, latest_run_dir)
    can_resume = (
        "settings" in markers and STAGES[-1].name not in markers and not restart
    )
    if can_resume and files.read_text(spark, f"{latest_run_dir}/settings") == settings:
        return latest_run_dir
    new_run_dir = f"{runs_root}/{latest_run_id + 1:06d}"
    files.write_text_atomically(spark, f"{new_run_dir}/settings", settings)
    return new_run_dir


def read_headline_kpis(spark: SparkSession) -> DataFrame:
    """Read the four headline KPI amounts from the published views."""
    is_refund = col("leakage_type") == "RETURN_REFUND"
    kpi_sources = {
        "GSV": (finance.gsv, col("gsv")),
        "NCR": (finance.ncr, col("ncr")),
        "RETURN_REFUND": (
            finance.revenue_leakage,
            when(is_refund, col("leakage_amount")),
        ),
        "ESTIMATED_CLASSIFIED_GMV": (
            finance.estimated_classified_gmv,
            col("gmv_point"),
        ),
    }
    kpi_dfs = {
        metric: spark.table(view.name).agg(
            sum_money_or_zero(amount).alias("amount"), certainty_literal(view.level)
        )
        for metric, (view, amount) in kpi_sources.items()
    }
    return union_with_label(kpi_dfs, "metric")
