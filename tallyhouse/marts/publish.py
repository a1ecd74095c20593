"""Publish the KPI views as named temporary views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.errors import CertaintyError
from tallyhouse.gold.star import get_upstream_tables
from tallyhouse.marts import commerce, finance, marketplace, stock
from tallyhouse.marts.views import CONFIRMED_TRANSACTION, KpiView
from tallyhouse.operators.checks import count_table_rows
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.governance import CERTAINTY_COLUMN, ESTIMATED
from tallyhouse.plans.warehouse import Warehouse

VIEWS = (*finance.VIEWS, *stock.VIEWS, *commerce.VIEWS, *marketplace.VIEWS)
UPSTREAM_GOLD_TABLES = tuple(get_upstream_tables(VIEWS))


def validate_certainty_labels(
    warehouse: Warehouse, views: Sequence[KpiView] = VIEWS
) -> None:
    """Raise :class:`CertaintyError` if a view is missing a required certainty column."""
    for view in views:
        required = (
            {CERTAINTY_COLUMN, CONFIRMED_TRANSACTION}
            if view.is_finance
            else {CERTAINTY_COLUMN}
        )
        if missing := required - set(warehouse[view].columns):
            raise CertaintyError(f"{view.name} lacks {', '.join(sorted(missing))}")


def publish_views(warehouse: Warehouse, views: Sequence[KpiView] = VIEWS) -> None:
    """Create or replace the temporary views. None is published if any lacks its certainty labels."""
    validate_certainty_labels(warehouse, views)
    for view in views:
        warehouse[view].createOrReplaceTempView(view.name)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return each published view's certainty labels and its row count when queried by name."""
    spark = warehouse.spark
    view_metadata = create_literal_df(
        spark,
        [
            (
                view.name,
                view.level,
                view.level != ESTIMATED if view.is_finance else None,
            )
            for view in VIEWS
        ],
        f"view_name string, {CERTAINTY_COLUMN} string, {CONFIRMED_TRANSACTION} boolean",
    )
    row_counts = count_table_rows({view.name: spark.table(view.name) for view in VIEWS})
    return view_metadata.join(
        row_counts.withColumnRenamed("table_name", "view_name"), "view_name"
    )
