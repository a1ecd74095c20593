"""Jobs that detect, resolve and measure data quality issues."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.times import timestamp_in_phase
from tallyhouse.operators.checks import find_amount_mismatches
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.quality import anomalies, silver_report
from tallyhouse.quality.reconciliation import reconcile_inventory
from tallyhouse.silver import inventory, sales


def anomaly_discovery_summary(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Flag all 24 anomaly types across Silver without deleting rows, and count rows per type."""
    return anomalies.discover_anomalies(Warehouse(spark, source_dir, **options))


def anomaly_resolution_run(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Correct stored flagged Silver tables with an audit trail; count flagged and resolved rows."""
    warehouse = Warehouse(spark, source_dir, **options)
    warehouse.require(anomalies.FLAGGED)
    return anomalies.resolve_all_anomalies(warehouse)


def anomaly_impact(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare each measure before and after correction, to explain differences in teams' totals."""
    return anomalies.measure_impact(Warehouse(spark, source_dir, **options))


def silver_quality_report(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Profile six stored Silver tables: reason codes, completeness against Bronze and null keys."""
    warehouse = Warehouse(spark, source_dir, **options)
    warehouse.require(silver_report.BRONZE_INPUTS)
    warehouse.require(silver_report.BRONZE_SOURCE_BY_TABLE)
    return silver_report.profile_silver(warehouse)


def inventory_reconciliation(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the store and SKU pairs whose stock counts and ledger disagree over the campaign."""
    warehouse = Warehouse(spark, source_dir, **options)
    campaign = warehouse.policy.calendar.campaign
    counts = inventory.store_counts_for_window(
        warehouse[bronze.inventory_snapshots], campaign
    )
    stock = inventory.store_inventory(counts, policy=warehouse.policy)
    movements = warehouse[inventory.signed_movements].filter(
        timestamp_in_phase("moved_at", campaign)
    )
    return reconcile_inventory(stock, movements, campaign)


def receipt_arithmetic_check(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return receipt lines whose printed total differs from gross minus discount by over a cent."""
    lines = Warehouse(spark, source_dir, **options)[sales.receipt_lines].select(
        "txn_id",
        "line_id",
        "store_id",
        "line_total",
        col("net_amount").alias("expected_net"),
    )
    return find_amount_mismatches(lines, col("line_total"), col("expected_net"))
