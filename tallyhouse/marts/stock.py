"""Inventory and returns KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero, rounded_mean
from tallyhouse.gold.inventory_facts import (
    fact_store_inventory_snapshot,
    fact_warehouse_inventory_snapshot,
)
from tallyhouse.gold.sales_facts import fact_return_line
from tallyhouse.marts.views import kpi_view, shared_aggregate
from tallyhouse.operators.governance import INFERRED, has_reason
from tallyhouse.silver import inventory, reasons


@shared_aggregate(reads=[fact_warehouse_inventory_snapshot])
def daily_availability(warehouse_stock: DataFrame) -> DataFrame:
    """Count stockouts (zero ATP) and oversell risks (ATP reported with no stock on hand) per date."""
    return warehouse_stock.groupBy("snapshot_date").agg(
        *alias_columns(
            stockout_numerator=count_if(col("atp_qty") == 0),
            sku_day_denominator=count("*"),
            oversell_risk_snapshots=count_if(has_reason(reasons.PHANTOM_ATP)),
        )
    )


@shared_aggregate(reads=[fact_return_line])
def return_figures(returns: DataFrame) -> DataFrame:
    """Summarise returns in one row: count, cycle time, in-store returns and later-month refunds."""
    cycle_days = datediff("receipt_date", "request_date")
    return returns.agg(
        *alias_columns(
            returns_denominator=count("*"),
            restocked_returns=count(cycle_days),
            avg_cycle_days=rounded_mean(cycle_days),
            boris_returns=count_if("is_boris_return"),
            converted_numerator=count_if(col("revenue_impact_return_period") > 0),
        )
    )


def compute_inventory_accuracy(snapshots: DataFrame) -> DataFrame:
    """Compute the :func:`inventory_accuracy_rate` metrics without gap-filling missing dates."""
    days = datediff(F.max("snapshot_date"), F.min("snapshot_date")) + 1
    store_sku_counts = snapshots.groupBy("store_id", "sku").agg(
        *alias_columns(
            days=days,
            sent=count("*"),
            negative=count_if(inventory.has_negative_count()),
        )
    )
    days, reported, negative = (
        null_to_zero(F.sum(name)) for name in ("days", "sent", "negative")
    )
    return store_sku_counts.agg(
        *alias_columns(
            accurate_numerator=reported - negative,
            snapshot_denominator=days,
            negative_snapshots=negative,
            reconstructed_snapshots=days - reported,
        )
    )


@kpi_view(reads=[fact_warehouse_inventory_snapshot], atp_measures=["atp_qty"])
def atp_sku_loc_date(stock: DataFrame) -> DataFrame:
    """Return available-to-promise stock at snapshot grain, as it is not additive across dates."""
    return stock.select(
        "sku", *alias_columns(location_id="warehouse_id"), "snapshot_date", "atp_qty"
    )


@kpi_view(
    reads=[daily_availability], counts=["stockout_numerator", "sku_day_denominator"]
)
def stockout_rate(daily: DataFrame) -> DataFrame:
    """Return daily counts of zero-ATP (numerator) and all (denominator) warehouse snapshots."""
    return daily.drop("oversell_risk_snapshots")


@kpi_view(reads=[daily_availability], counts=["oversell_risk_snapshots"])
def oversell_count(daily: DataFrame) -> DataFrame:
    """Return daily counts of snapshots that reported ATP without stock, including corrected ones."""
    return daily.select("snapshot_date", "oversell_risk_snapshots")


@kpi_view(
    reads=[fact_store_inventory_snapshot],
    counts=[
        "accurate_numerator",
        "snapshot_denominator",
        "negative_snapshots",
        "reconstructed_snapshots",
    ],
)
def inventory_accuracy_rate(stock: DataFrame) -> DataFrame:
    """Count all store snapshots and those that needed neither correction nor reconstruction."""
    return stock.agg(
        *alias_columns(
            accurate_numerator=count_if(~col("anomaly_flag")),
            snapshot_denominator=count("*"),
            negative_snapshots=count_if(has_reason(reasons.NEGATIVE_STOCK)),
            reconstructed_snapshots=count_if(has_reason(reasons.MISSING_SNAPSHOT)),
        )
    )


@kpi_view(reads=[return_figures])
def return_to_restock_cycle_time(figures: DataFrame) -> DataFrame:
    """Report the mean number of days from return request to receipt of the goods."""
    return figures.select("avg_cycle_days", "restocked_returns")


@kpi_view(reads=[return_figures], level=INFERRED)
def open_box_conversion_rate(figures: DataFrame) -> DataFrame:
    """Report returns with a later-period revenue impact as a proxy for resale, which is untracked."""
    return figures.select("converted_numerator", "returns_denominator")


@kpi_view(reads=[return_figures])
def boris_count(figures: DataFrame) -> DataFrame:
    """Report the number of buy online, return in store (BORIS) returns."""
    return figures.select("boris_returns")


VIEWS = (
    atp_sku_loc_date,
    stockout_rate,
    oversell_count,
    inventory_accuracy_rate,
    return_to_restock_cycle_time,
    open_box_conversion_rate,
    boris_count,
)
