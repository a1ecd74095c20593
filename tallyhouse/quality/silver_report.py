"""Silver data profiling: anomaly counts, completeness against Bronze and null key counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, lit, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.checks import check_row_count_parity, count_table_rows
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.anomalies import count_by_reason
from tallyhouse.silver import classifieds, fulfilment, returns, sales

# Maps each profiled table to its Bronze source and the predicate that selects its source rows.
BRONZE_SOURCE_BY_TABLE = {
    sales.ec_orders: (bronze.ec_orders, "true"),
    sales.pos_transactions: (bronze.pos_transactions, "true"),
    fulfilment.payments: (
        bronze.order_events,
        f"source_system = '{fulfilment.PAYMENT_GATEWAY}'",
    ),
    returns.return_receipts: (bronze.rr_returns, "true"),
    classifieds.classified_listings: (
        bronze.listings,
        f"site = '{classifieds.CLASSIFIEDS_SITE}'",
    ),
    classifieds.listing_events: (
        bronze.web_events,
        f"site = '{classifieds.CLASSIFIEDS_SITE}'",
    ),
}
BRONZE_INPUTS = (
    bronze.ref_codes,
    *(source for source, _ in BRONZE_SOURCE_BY_TABLE.values()),
)

# Columns to count nulls in for each table, keyed by metric name.
NULL_CHECK_COLUMNS = {
    sales.ec_orders: {
        "null_customer_id": "customer_id",
        "null_order_status": "order_status",
    },
    sales.pos_transactions: {
        "null_loyalty_card": "loyalty_card_number",
        "null_status_code": "status_code",
    },
}


def count_nulls_by_column(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Return each listed column's null count as a ``metric_name`` and ``metric_value`` row."""
    null_counts = [
        count_if(col(column).isNull()).alias(name) for name, column in metrics.items()
    ]
    return df.agg(*null_counts).unpivot(
        [], list(metrics), "metric_name", "metric_value"
    )


def profile_silver(warehouse: Warehouse) -> DataFrame:
    """Return rows of ``check_type``, ``table_name``, ``metric_name`` and string ``metric_value``."""
    silver_dfs = {
        f"silver_{table.name}": warehouse[table] for table in BRONZE_SOURCE_BY_TABLE
    }
    source_keys = {
        f"silver_{table.name}": warehouse[source]
        .filter(predicate)
        .select(*source.grain)
        .distinct()
        for table, (source, predicate) in BRONZE_SOURCE_BY_TABLE.items()
    }
    expected_counts = count_table_rows(source_keys).withColumnRenamed(
        "row_count", "expected_rows"
    )
    parity_label = when(col("validation_status") == "PASS", "TRUE").otherwise("FALSE")
    null_counts = {
        f"silver_{table.name}": count_nulls_by_column(warehouse[table], metrics)
        for table, metrics in NULL_CHECK_COLUMNS.items()
    }
    checks = {
        "ANOMALY_DISTRIBUTION": count_by_reason(silver_dfs).select(
            "table_name", *alias_columns(metric_name="reason", metric_value="flagged")
        ),
        "COMPLETENESS": check_row_count_parity(
            count_table_rows(silver_dfs), expected_counts
        ).select(
            "table_name",
            lit("silver_matches_bronze").alias("metric_name"),
            format_string("%s (%d)", parity_label, "actual_rows").alias("metric_value"),
        ),
        "NULL_DISTRIBUTION": union_with_label(null_counts, "table_name"),
    }
    string_value = col("metric_value").cast("string")
    return union_with_label(
        {
            name: df.withColumn("metric_value", string_value)
            for name, df in checks.items()
        },
        "check_type",
    )
