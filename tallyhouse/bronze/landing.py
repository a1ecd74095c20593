"""Ingest the Parquet extracts into Bronze and reconcile their row counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.bronze.tables import SOURCE_TABLES
from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.checks import check_row_count_parity, count_table_rows
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import (
    LINEAGE_COLUMNS,
    read_extract_with_inferred_schema,
    read_manifest,
    with_lineage,
)

# Tables that are always empty in the source systems and therefore have no extract.
EMPTY_SOURCE_TABLES = ("pc_price_history",)

_MANIFEST_SCHEMA = "table_name string, expected_rows bigint"


def ingest_extracts(warehouse: Warehouse) -> DataFrame:
    """Overwrite each Bronze table with its extract, then save and return the row parity report.

    Expected row counts come from the manifest in the source directory, or from the extracts
    themselves if there is no manifest. Failed checks are sorted first.
    """
    spark = warehouse.spark
    ingested_at = datetime.now(UTC)
    extract_dfs, bronze_dfs = {}, {}

    def ingest_table(table: Table) -> None:
        extract_dfs[table.name] = read_extract_with_inferred_schema(
            spark, warehouse.source_dir, table.name
        )
        df = with_lineage(extract_dfs[table.name], ingested_at)
        bronze_dfs[table.name] = warehouse.store.replace(table.path, df)
        warehouse.provide(table, bronze_dfs[table.name])

    run_concurrently(spark, ingest_table, SOURCE_TABLES)

    manifest = read_manifest(spark, warehouse.source_dir)
    if manifest is None:
        empty_counts = create_literal_df(
            spark, [(name, 0) for name in EMPTY_SOURCE_TABLES], _MANIFEST_SCHEMA
        )
        expected_counts = empty_counts.union(count_table_rows(extract_dfs))
    else:
        expected_counts = create_literal_df(spark, manifest.items(), _MANIFEST_SCHEMA)
    actual_counts = count_table_rows(
        bronze_dfs, rows_with_lineage=all_not_null(LINEAGE_COLUMNS)
    )
    report = warehouse.save_report(
        "bronze_parity", check_row_count_parity(actual_counts, expected_counts)
    )
    return report.orderBy("validation_status", "table_name")
