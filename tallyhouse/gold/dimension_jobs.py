"""Jobs that each write one dimension and return the main columns of the stored table."""

from collections.abc import Sequence
from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.gold import dimensions, incremental, lookups
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import clickstream, customers, inventory, sales, sellers


def dim_date_coverage(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the date dimension and count orders, receipts, snapshots and sessions per day."""
    warehouse = Warehouse(spark, source_dir, **options)
    date_dfs = {
        "order_count": warehouse[sales.placed_orders].select("order_date"),
        "receipt_count": warehouse[sales.timed_receipts].select("sale_date"),
        "snapshot_count": warehouse[inventory.store_counts].select("snapshot_date"),
        "session_count": warehouse[clickstream.sessions].select("session_date"),
    }
    daily_counts = (
        union_with_label(
            {name: df.toDF("date_iso") for name, df in date_dfs.items()}, "process"
        )
        .groupBy("date_iso")
        .agg(*(count_if(col("process") == name).alias(name) for name in date_dfs))
    )
    date_dim = warehouse.refresh(dimensions.dim_date)
    dates = date_dim.select("date_iso", "date_key", "campaign_phase", "fiscal_period")
    return dates.join(daily_counts, "date_iso", "left").fillna(0, list(date_dfs))


def dim_lookups(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the conformed lookup dimensions, such as stores, promotions and movement types."""
    return Warehouse(spark, source_dir, **options).refresh(lookups.dim_lookups)


def dim_product_history(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the SCD Type 2 product dimension, with standard cost and the category hierarchy."""
    products = Warehouse(spark, source_dir, **options).refresh(dimensions.dim_product)
    return products.select(
        "sku",
        "version_no",
        "product_key",
        "product_name",
        "brand",
        "category_code",
        "category_group",
        "department",
        "standard_cost",
        "valid_from",
        "valid_to",
        "is_current",
    )


def dim_customer_history_merge(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[date] = (date(2024, 7, 1),),
    **options: Unpack[JobOptions],
) -> DataFrame:
    """Merge customer changes into the SCD Type 2 dimension, batched by arrival time."""
    warehouse = Warehouse(spark, source_dir, **options)
    for batch in incremental.split_batches_by_arrival(
        warehouse[customers.customer_records], cutoffs
    ):
        merged_df = incremental.merge_customer_batch(warehouse.store, batch)
    return merged_df.select(
        "customer_id",
        "valid_from",
        "customer_key",
        "account_name",
        "loyalty_tier",
        "valid_to",
        "is_current",
    )


def dim_master_customer(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build one row per resolved customer, with the best available name and identity confidence."""
    return Warehouse(spark, source_dir, **options).refresh(
        dimensions.dim_master_customer
    )


def dim_seller_upsert(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[date] = (date(2024, 4, 1), date(2024, 7, 1)),
    **options: Unpack[JobOptions],
) -> DataFrame:
    """Upsert seller changes into the SCD Type 1 dimension, batched by arrival time."""
    warehouse = Warehouse(spark, source_dir, **options)
    for batch in incremental.split_batches_by_arrival(
        warehouse[sellers.seller_records], cutoffs
    ):
        merged_df = incremental.upsert_seller_batch(warehouse.store, batch)
    return merged_df.select(
        "seller_id",
        "seller_key",
        "seller_type",
        "account_name",
        "is_flagged",
        "changed_at",
    )
