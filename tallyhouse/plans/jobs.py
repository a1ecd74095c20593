"""Cross-layer jobs. Each reads its stored upstream layer and builds any missing tables."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold import links, star
from tallyhouse.marts.publish import (
    UPSTREAM_GOLD_TABLES,
    VIEWS,
    validate_certainty_labels,
    describe_views,
    publish_views,
)
from tallyhouse.plans.catalog import (
    DEFAULT_SCHEMA_PREFIX,
    describe_catalog,
    publish_model,
)
from tallyhouse.plans.full_run import read_headline_kpis, run_stages
from tallyhouse.plans.tables import GovernedTable
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.quality.coverage import DIMENSION_BY_KEY, model_key_coverage
from tallyhouse.quality.validation import validate


def warehouse_full_run(
    spark: SparkSession,
    source_dir: str,
    restart: bool = False,
    **options: Unpack[JobOptions]
) -> DataFrame:
    """Load Bronze, Silver, Gold and the marts, validate them and return the headline KPIs.

    Each stage reads its stored upstream layer. Rerun with the same ``warehouse_dir`` to resume an
    interrupted run. A new run starts if the extracts have changed or ``restart`` is set.
    """
    run_stages(Warehouse(spark, source_dir, **options), restart=restart)
    return read_headline_kpis(spark)


def gold_star_schema_build(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the star schema from stored Silver, and count each table's rows and grain keys."""
    warehouse = Warehouse(spark, source_dir, **options)
    star.build_from_silver(warehouse, star.STAR_TABLES)
    return star.describe_star(warehouse)


def gold_partial_rebuild(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Correct flagged Silver, rebuild only its downstream facts and verify row count parity.

    Facts that are not stored yet are first built from the uncorrected Silver tables.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    upstream = star.get_upstream_tables(star.FACTS)
    governed = [table for table in upstream if isinstance(table, GovernedTable)]
    # A table that depends on a governed table is not stored until that table has been corrected.
    independent = [
        table for table in upstream if table.ancestors().isdisjoint(governed)
    ]
    warehouse.require(
        table.flagged if table in governed else table for table in independent
    )
    for table in sorted(governed, key=lambda table: table not in independent):
        warehouse.provide(table, warehouse[table.flagged])
    warehouse.require([*star.SCD2_DIMENSIONS, *star.FACTS])

    warehouse.correct([table for table in governed if table in independent])
    return star.rebuild_facts(warehouse, governed)


def gold_point_in_time_joins(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Join each sale line to its product version, customer version and master customer."""
    warehouse = Warehouse(spark, source_dir, **options)
    star.build_from_silver(warehouse, links.SALES_STAR)
    return links.join_sale_lines_to_dimensions(warehouse)


def gold_bus_matrix_links(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the facts with foreign keys derived from another source, and count rows per member."""
    warehouse = Warehouse(spark, source_dir, **options)
    star.build_from_silver(
        warehouse, [*star.SCD2_DIMENSIONS, *links.DERIVED_FOREIGN_KEYS]
    )
    return links.count_rows_by_derived_key(warehouse)


def warehouse_catalog_publish(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Publish the full model from stored Silver to the catalog, and count rows in a new session.

    Gold goes to the schema ``<schema_prefix>_gold`` and the marts to ``<schema_prefix>_marts``.
    """
    options["schema_prefix"] = options.get("schema_prefix") or DEFAULT_SCHEMA_PREFIX
    warehouse = Warehouse(spark, source_dir, **options)
    publish_model(warehouse)
    return describe_catalog(warehouse)


def publish_kpi_marts(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Publish the 28 KPI views over stored Gold, and list them with their labels and row counts.

    With a ``schema_prefix`` they are also materialised, for any session to read from the catalog.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    warehouse.require([*star.SCD2_DIMENSIONS, *UPSTREAM_GOLD_TABLES])
    if options.get("schema_prefix"):
        validate_certainty_labels(warehouse)
        warehouse.refresh_all(VIEWS)
    publish_views(warehouse)
    return describe_views(warehouse)


def gold_validation_suite(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Run the ten checks on stored Gold and its marts, and report each as passed or failed."""
    warehouse = Warehouse(spark, source_dir, **options)
    warehouse.require(star.STAR_TABLES)
    publish_views(warehouse)
    return validate(warehouse).drop("check_name")


def gold_key_coverage(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count rows with no matching dimension member, for each foreign key of each stored fact."""
    warehouse = Warehouse(spark, source_dir, **options)
    warehouse.require([*DIMENSION_BY_KEY.values(), *star.MODEL_FACTS])
    report_df = warehouse.save_report("key_coverage", model_key_coverage(warehouse))
    return report_df.orderBy("fact", "key_column")
