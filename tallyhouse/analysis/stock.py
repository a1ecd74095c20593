"""Daily stock snapshot analyses: gaps, outages, stockouts, stock levels and oversold orders."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.governance import INFERRED, certainty_literal
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours
from tallyhouse.operators.snapshots import (
    fill_snapshot_gaps,
    find_consecutive_date_runs,
    rollup_semi_additive,
)
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver import inventory, sales

STORE_SKU_KEYS = ("store_id", "sku")


def interpolate_snapshot_gaps(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate store stock on missing days by linear interpolation between adjacent snapshots."""
    snapshots = Warehouse(spark, source_dir, **options)[inventory.store_counts]
    observations = snapshots.dropna(subset="physical_qty").select(
        *STORE_SKU_KEYS,
        "snapshot_date",
        inventory.clamp_to_zero("physical_qty").alias("qty"),
    )
    filled = fill_snapshot_gaps(
        observations, STORE_SKU_KEYS, "snapshot_date", interpolate=["qty"]
    )
    return filled.filter("is_reconstructed").select(
        *STORE_SKU_KEYS,
        "snapshot_date",
        "previous_date",
        "next_date",
        *alias_columns(last_known_qty="qty", interpolated_qty="qty_interpolated"),
        certainty_literal(INFERRED),
    )


def store_snapshot_outages(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find runs of consecutive days with no snapshot from a store within the feed's date range.

    ``skus_affected`` counts the SKUs that the store reported both before and after an outage,
    computed as the cumulative number of SKU time series started minus those ended.
    """
    snapshots = Warehouse(spark, source_dir, **options)[inventory.store_counts]
    day = col("snapshot_date")
    sku_dates = snapshots.groupBy(*STORE_SKU_KEYS).agg(
        sort_array(collect_set(day)).alias("dates")
    )
    is_series_start = col("place") == 0
    is_series_end = col("place") == col("length") - 1
    reporting_days = (
        sku_dates.select(
            "store_id",
            size("dates").alias("length"),
            posexplode("dates").alias("place", "snapshot_date"),
        )
        .groupBy("store_id", "snapshot_date")
        .agg(
            (count_if(is_series_start) - count_if(is_series_end)).alias("series_change")
        )
    )

    store_window = Window.partitionBy("store_id").orderBy(day)
    feed_start = snapshots.agg(F.min(day)).scalar()
    feed_end = snapshots.agg(F.max(day)).scalar()
    leading_gap = alias_columns(
        first_date=when(lag(day).over(store_window).isNull(), feed_start),
        last_date=date_sub(day, 1),
        skus_affected=lit(0).cast("long"),
    )
    following_gap = alias_columns(
        first_date=date_add(day, 1),
        last_date=coalesce(date_sub(lead(day).over(store_window), 1), feed_end),
        skus_affected=F.sum("series_change").over(store_window),
    )
    candidate_gaps = array(struct(*leading_gap), struct(*following_gap))
    return (
        reporting_days.withColumn("silences", candidate_gaps)
        .select("store_id", inline_outer("silences"))
        .withColumn("outage_days", datediff("last_date", "first_date") + 1)
        .filter(col("outage_days") > 0)
        .select("store_id", "first_date", "last_date", "outage_days", "skus_affected")
    )


def store_stockout_episodes(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find runs of stockout days per store and SKU, with the number of reconstructed days."""
    stock = Warehouse(spark, source_dir, **options)[inventory.store_inventory.flagged]
    next_date = lead("snapshot_date").over(
        Window.partitionBy(*STORE_SKU_KEYS).orderBy("snapshot_date")
    )
    stockouts = stock.withColumn("is_latest", next_date.isNull()).filter(
        col("sellable_qty") <= 0
    )
    measures = alias_columns(
        stockout_days=count("*").cast("int"),
        reconstructed_days=count_if("is_reconstructed").cast("int"),
        is_open=bool_or("is_latest"),
    )
    return find_consecutive_date_runs(
        stockouts, STORE_SKU_KEYS, "snapshot_date", measures
    )


def atp_semi_additive_rollup(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Roll up first-party available-to-promise stock by warehouse and month.

    Stock is semi-additive, so it is never summed across dates.
    """
    stock = Warehouse(spark, source_dir, **options)[inventory.warehouse_inventory]
    first_party_stock = stock.filter(col("owner_seller_id").isNull()).withColumn(
        "atp", null_to_zero("atp_qty")
    )
    return rollup_semi_additive(
        first_party_stock, ["warehouse_id"], "snapshot_date", "atp"
    )


def oversold_order_lines(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find first-party web order lines that the last known warehouse stock could not cover.

    For each SKU and day, available-to-promise stock is allocated to lines FIFO by order time.
    SKUs with no warehouse snapshot before the order date are skipped.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    sku_date_keys = ["sku", "order_date"]
    lines = materialise(
        sales.explode_order_lines(
            warehouse[sales.placed_orders].filter(col("seller_id").isNull())
        )
        .filter(col("quantity") > 0)
        .select("order_id", "line_id", *sku_date_keys, "placed_ts", "quantity")
    )
    demand = (
        lines.dropna(subset=sku_date_keys)
        .groupBy(*sku_date_keys)
        .agg(F.sum("quantity").alias("ordered"))
    )
    oversold_days = _find_oversold_days(
        demand, warehouse[inventory.warehouse_inventory]
    )
    lines_with_demand = with_neighbours(
        materialise(lookup(lines, oversold_days, sku_date_keys, "inner")),
        sku_date_keys,
        ["placed_ts", "order_id", "line_id"],
        running={"demand_qty": col("quantity")},
    )
    shortfall = col("demand_qty") - col("available_qty")
    return (
        lines_with_demand.filter(shortfall > 0)
        .drop("placed_ts")
        .select(
            "*",
            least(shortfall, "quantity").alias("short_qty"),
            certainty_literal(INFERRED),
        )
    )


def _find_oversold_days(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Return ``available_qty`` for each ``sku`` and ``order_date`` where demand exceeds it.

    Each snapshot is converted to a delta from its warehouse's previous snapshot, effective the
    next day. A single running sum per SKU then combines snapshots taken on different dates.
    """
    atp_qty = greatest("core_atp_qty", lit(0))
    snapshot_window = Window.partitionBy("sku", "warehouse_id").orderBy("snapshot_date")
    delta = atp_qty - null_to_zero(lag(atp_qty).over(snapshot_window))
    stock_deltas = stock.select(
        "sku", *alias_columns(order_date=date_add("snapshot_date", 1), change=delta)
    )
    available_qty = F.sum("change").over(
        Window.partitionBy("sku").orderBy("order_date")
    )
    return (
        union_by_name([stock_deltas, demand])
        .groupBy("sku", "order_date")
        .agg(*alias_columns(change=F.sum("change"), ordered=F.sum("ordered")))
        .withColumn("available_qty", available_qty)
        .filter(col("ordered") > col("available_qty"))
        .select("sku", "order_date", "available_qty")
    )
