"""Jobs that profile the standardisation of source timestamps, codes and contact details."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import normalise_code
from tallyhouse.operators import standardise
from tallyhouse.operators.frames import union_by_name, union_with_label
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import customers, inventory

TIME_COLUMNS = (
    (bronze.ec_orders, "placed_time"),
    (bronze.pos_transactions, "txn_time"),
    (bronze.order_events, "event_time"),
    (bronze.rr_returns, "request_time"),
    (bronze.rr_returns, "receipt_time"),
    (bronze.customer_feedback, "created_time"),
)


def standardise_timestamps(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Parse source timestamp strings to UTC, flagging missing or unparseable values."""
    warehouse = Warehouse(spark, source_dir, **options)
    raw_timestamp_dfs = {}
    for table, column in TIME_COLUMNS:
        df = warehouse[table].select(*alias_columns(row_id=table.grain[0], text=column))
        raw_timestamp_dfs[f"{table.name}.{column}"] = (
            df.distinct() if table in bronze.TABLES_WITH_DUPLICATES else df
        )
    parsed_df = standardise.standardise_timestamps(
        union_with_label(raw_timestamp_dfs, "source_column"),
        "text",
        "ts_utc",
        warehouse.policy.time_formats,
    )
    return parsed_df.drop("text")


def normalise_status_codes(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """List each source status and movement code, its canonical form and whether it is mapped."""
    warehouse = Warehouse(spark, source_dir, **options)
    movements_table = bronze.inventory_movements
    movements_df = (
        warehouse[movements_table]
        .select(*movements_table.grain, "movement_type")
        .distinct()
    )
    raw_code_dfs = [
        warehouse[bronze.ec_orders].select(lit("EC_STATUS"), "order_status"),
        warehouse[bronze.pos_transactions].select(lit("POS_STATUS"), "status_code"),
        movements_df.select(inventory.movement_code_set(), "movement_type"),
    ]
    code_counts_df = (
        union_by_name(df.toDF("code_set", "spelling") for df in raw_code_dfs)
        .groupBy("code_set", "spelling")
        .count()
        .groupBy(
            "code_set",
            coalesce(normalise_code("spelling"), lit("")).alias("source_code"),
        )
        .agg(*alias_columns(row_count=F.sum("count"), spelling_count=count("spelling")))
        .withColumn("canonical_code", col("source_code"))
    )
    mapped_df = standardise.normalise_codes(
        code_counts_df, "canonical_code", warehouse[bronze.ref_codes], col("code_set")
    )
    return mapped_df.select(
        "code_set",
        "source_code",
        "canonical_code",
        col("canonical_code_is_mapped").alias("is_mapped"),
        "row_count",
        "spelling_count",
    )


def normalise_contacts(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return each customer record's normalised email and E.164 phone, flagging rejected values."""
    records_df = Warehouse(spark, source_dir, **options)[customers.customer_records]
    return records_df.select(
        "record_id", "account_id", "email", "phone", "email_rejected", "phone_rejected"
    )
