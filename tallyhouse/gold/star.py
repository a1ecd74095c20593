"""Star schema tables, with helpers for full builds and partial rebuilds."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tallyhouse.gold import (
    dimensions,
    engagement_facts,
    inventory_facts,
    lookups,
    members,
    sales_facts,
)
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse

SCD2_DIMENSIONS = (dimensions.dim_product, dimensions.dim_customer)
DIMENSIONS = (
    dimensions.dim_date,
    lookups.dim_lookups,
    *SCD2_DIMENSIONS,
    dimensions.dim_seller,
)
FACTS = (
    sales_facts.fact_store_sale_line,
    sales_facts.fact_ecommerce_order_line,
    sales_facts.fact_return_line,
    sales_facts.fact_order_fulfilment,
    inventory_facts.fact_store_inventory_snapshot,
    inventory_facts.fact_warehouse_inventory_snapshot,
    inventory_facts.fact_inventory_transaction,
    engagement_facts.fact_web_session,
    engagement_facts.fact_web_page_event,
    engagement_facts.fact_classified_listing_event,
    engagement_facts.fact_classified_listing_snapshot,
    engagement_facts.fact_seller_performance_snapshot,
    engagement_facts.fact_customer_review,
    engagement_facts.fact_customer_complaint,
)
STAR_TABLES = (*DIMENSIONS, *FACTS)

# The full model adds tables the marts do not need and exposes each lookup dimension separately.
MODEL_DIMENSIONS = (
    *(dimension for dimension in DIMENSIONS if dimension is not lookups.dim_lookups),
    *lookups.LOOKUP_DIMENSIONS,
    dimensions.dim_master_customer,
)
MODEL_FACTS = (
    *FACTS,
    sales_facts.fact_ec_order,
    sales_facts.fact_pos_transaction,
    sales_facts.fact_payment,
    sales_facts.fact_delivery,
    sales_facts.fact_refund,
    engagement_facts.fact_listing_daily_snapshot,
)
MEMBER_DIMENSIONS = (members.dim_product_member, members.dim_customer_member)


def get_upstream_tables(tables: Iterable[Table]) -> list[Table]:
    """Return the previous-layer inputs of ``tables``, read directly or via same-layer tables."""
    upstream_tables = (
        upstream
        for table in tables
        for parent in table.reads
        for upstream in (
            get_upstream_tables([parent]) if parent.layer == table.layer else [parent]
        )
    )
    return list(dict.fromkeys(upstream_tables))


def build_from_silver(warehouse: Warehouse, tables: Collection[Table]) -> None:
    """Rebuild Gold tables from stored Silver tables, building any missing Silver tables first."""
    missing = warehouse.attach(get_upstream_tables(tables))
    warehouse.refresh_all([*missing, *tables])


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Save and return a report of the row and grain counts recorded when each table was written."""
    tables_by_kind = {"DIMENSION": DIMENSIONS, "FACT": FACTS}
    counts = create_literal_df(
        warehouse.spark,
        [
            (table.name, kind, *warehouse.grain_counts[table])
            for kind, tables in tables_by_kind.items()
            for table in tables
        ],
        "gold_table string, table_kind string, row_count bigint, grain_count bigint",
    )
    return warehouse.save_report("gold_tables", counts)


def rebuild_facts(
    warehouse: Warehouse, corrected_tables: Collection[Table]
) -> DataFrame:
    """Rebuild only the facts downstream of ``corrected_tables`` and report all facts' row counts.

    Intermediate Silver tables are rebuilt first, so no fact is left stale. Corrections only change
    values, so a rebuild that would change a fact's row count is rejected.
    """
    before = warehouse.count_rows(FACTS)
    candidates = (*get_upstream_tables(FACTS), *FACTS)
    affected = [
        table
        for table in candidates
        if not table.ancestors().isdisjoint(corrected_tables)
    ]
    warehouse.refresh_all(affected, expected_rows=before)
    after = warehouse.count_rows(FACTS)
    deltas = create_literal_df(
        warehouse.spark,
        [
            (
                fact.name,
                fact in affected,
                before[fact],
                after[fact],
                after[fact] - before[fact],
            )
            for fact in FACTS
        ],
        "fact string, rebuilt boolean, rows_before bigint, rows_after bigint, row_delta bigint",
    )
    return warehouse.save_report("fact_rebuild", deltas)
