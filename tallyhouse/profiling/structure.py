"""Jobs that profile the structure of the extracts: columns, keys, foreign keys and grains."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, lit, posexplode

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import normalise_code
from tallyhouse.operators import profiles
from tallyhouse.operators.checks import count_grain_violations
from tallyhouse.operators.frames import union_by_name, union_with_label
from tallyhouse.operators.joins import find_orphans
from tallyhouse.operators.profiles import ColumnRef
from tallyhouse.plans.warehouse import JobOptions, Warehouse

ORDER_ID = ColumnRef("ec_orders", "order_id")
ORDER_NUMBER = ColumnRef("ec_orders", "order_number")
RECEIPT_ID = ColumnRef("pos_transactions", "txn_id")
LISTING_ID = ColumnRef("listings", "listing_id")
SESSION_ID = ColumnRef("web_events", "session_id")
SKU = ColumnRef("pc_products", "sku")
ACCOUNT_ID = ColumnRef("account_records", "account_id")
PARENT_KEYS = (
    ORDER_ID,
    ORDER_NUMBER,
    RECEIPT_ID,
    LISTING_ID,
    SESSION_ID,
    SKU,
    ACCOUNT_ID,
)

# Alternative column names that the source systems use for a parent key.
KEY_SYNONYMS = {
    "order_ref": "order_number",
    "customer_id": "account_id",
    "seller_id": "account_id",
    "owner_seller_id": "account_id",
}

# Cross-system foreign keys, by parent key. A dotted name is a field in an array of structs.
REFERENCES = {
    ORDER_ID: [
        ColumnRef("rr_returns", "order_id"),
        ColumnRef("customer_feedback", "order_id"),
    ],
    ORDER_NUMBER: [ColumnRef("order_events", "order_ref")],
    RECEIPT_ID: [ColumnRef("rr_returns", "txn_id")],
    LISTING_ID: [ColumnRef("web_events", "listing_id")],
    ACCOUNT_ID: [
        ColumnRef("ec_orders", "customer_id"),
        ColumnRef("listings", "seller_id"),
    ],
    SKU: [
        ColumnRef("listings", "sku"),
        ColumnRef("ec_orders", "order_lines.sku"),
        ColumnRef("pos_transactions", "txn_lines.sku"),
    ],
}

LARGE_FEEDS = (
    bronze.inventory_movements,
    bronze.inventory_snapshots,
    bronze.web_events,
    bronze.order_events,
)

# The columns expected to uniquely identify a row in each feed.
INTENDED_GRAINS = {
    bronze.inventory_movements: ("movement_id", "node_type"),
    bronze.inventory_snapshots: ("node_id", "sku", "snapshot_date"),
    bronze.web_events: ("session_id", "event_id"),
    bronze.order_events: ("event_id",),
    bronze.account_records: ("account_id", "changed_at"),
    bronze.pc_products: ("sku", "changed_at"),
}

_SOURCES_BY_NAME = {table.name: table for table in bronze.SOURCE_TABLES}


def profile_source_columns(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Profile each source column's exact null and distinct counts, range and key candidacy."""
    warehouse = Warehouse(spark, source_dir, **options)
    return profiles.profile_columns(
        {name: warehouse[table] for name, table in _SOURCES_BY_NAME.items()}
    )


def approx_key_profile(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate distinct counts per column for feeds that are too large to count exactly."""
    warehouse = Warehouse(spark, source_dir, **options)
    profile_dfs = {
        feed.name: profiles.estimate_column_profile(warehouse[feed])
        for feed in LARGE_FEEDS
    }
    return union_with_label(profile_dfs, "table_name")


def discover_foreign_keys(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Infer foreign keys from column names, validate them against data and report cardinality."""
    warehouse = Warehouse(spark, source_dir, **options)
    feeds = [table for table in bronze.SOURCE_TABLES if table is not bronze.ref_codes]
    table_dfs = {table.name: warehouse[table] for table in feeds}
    row_keys = {table.name: table.grain for table in feeds}
    candidates = profiles.propose_foreign_keys(table_dfs, PARENT_KEYS, KEY_SYNONYMS)
    return profiles.confirm_foreign_keys(table_dfs, candidates, row_keys)


def find_orphan_rows(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find rows with orphaned cross-system foreign keys, and count the orphan values per row."""
    warehouse = Warehouse(spark, source_dir, **options)

    def select_foreign_key_values(child: ColumnRef, parent: ColumnRef) -> DataFrame:
        table, (column, _, field) = _SOURCES_BY_NAME[
            child.table
        ], child.column.partition(".")
        value = (
            normalise_code(child.column)
            if parent == ORDER_NUMBER
            else col(child.column)
        )
        return warehouse[table].select(
            *alias_columns(
                child_table=lit(child.table),
                child_column=lit(column),
                child_id=table.grain[0],
            ),
            posexplode(value if field else array(value)).alias("position", "value"),
        )

    orphans_df = union_by_name(
        find_orphans(
            union_by_name(
                select_foreign_key_values(child, parent) for child in children
            ),
            warehouse[_SOURCES_BY_NAME[parent.table]],
            "value",
            parent.column,
        ).drop("value")
        for parent, children in REFERENCES.items()
    )
    return orphans_df.groupBy("child_table", "child_column", "child_id").agg(
        count_distinct("position").alias("orphan_values")
    )


def source_grain_violations(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Check each feed's intended grain, distinguishing exact duplicates from conflicting rows."""
    warehouse = Warehouse(spark, source_dir, **options)
    violation_dfs = {
        feed.name: count_grain_violations(warehouse[feed], grain)
        for feed, grain in INTENDED_GRAINS.items()
    }
    return union_with_label(violation_dfs, "table_name")
