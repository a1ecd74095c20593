"""Publish the dimensional model to the catalog so that it persists across Spark sessions."""

from pyspark.sql import DataFrame

from tallyhouse.gold.dimensions import bridge_account_master
from tallyhouse.gold.star import (
    MEMBER_DIMENSIONS,
    MODEL_DIMENSIONS,
    MODEL_FACTS,
    build_from_silver,
)
from tallyhouse.marts.publish import VIEWS, validate_certainty_labels
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently

DEFAULT_SCHEMA_PREFIX = "tallyhouse"

OBJECT_KINDS = {
    **dict.fromkeys(MODEL_DIMENSIONS, "DIMENSION"),
    bridge_account_master: "BRIDGE",
    **dict.fromkeys(MODEL_FACTS, "FACT"),
    **dict.fromkeys(VIEWS, "VIEW"),
}


def publish_model(warehouse: Warehouse) -> None:
    """Materialise every dimension, bridge, fact and mart, and register each in the catalog."""
    gold_tables = [table for table in OBJECT_KINDS if table not in VIEWS]
    build_from_silver(warehouse, [*gold_tables, *MEMBER_DIMENSIONS])
    validate_certainty_labels(warehouse)
    warehouse.refresh_all(VIEWS)


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return each published object's name, kind and row count, as read from a new session."""
    new_session = warehouse.spark.newSession()

    def describe_table(table: Table) -> tuple[str, str, int]:
        row_count = new_session.table(warehouse.store.catalog_name(table.path)).count()
        return table.name, OBJECT_KINDS[table], row_count

    return create_literal_df(
        warehouse.spark,
        run_concurrently(new_session, describe_table, OBJECT_KINDS),
        "object_name string, object_kind string, row_count bigint",
    )
