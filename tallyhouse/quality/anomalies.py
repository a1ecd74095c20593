"""Registry of known anomalies, with their detection, resolution and impact reports."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    split,
    struct,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    sum_money_or_zero,
)
from tallyhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.governance import (
    CONFIRMED,
    ESTIMATED,
    OPEN_REASON_COLUMN,
    REASON_COLUMN,
    certainty_literal,
    has_reason,
    original_column_name,
)
from tallyhouse.plans.tables import GovernedTable, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import (
    catalogue,
    classifieds,
    clickstream,
    customers,
    feedback,
    fulfilment,
    inventory,
    reasons,
    returns,
    sales,
    sellers,
)


class Anomaly(NamedTuple):
    """An anomaly type: its report code, its reason code and the tables it is counted in.

    Category A covers structural anomalies and category B ambiguous ones.
    """

    code: str
    reason: str
    tables: Sequence[GovernedTable]

    @property
    def category(self) -> str:
        return self.code[0]


_INVENTORY_TABLES = [inventory.store_inventory, inventory.warehouse_inventory]
_CLASSIFIEDS_TABLES = [classifieds.classified_listings, classifieds.listing_events]

ANOMALIES = (
    Anomaly(
        "A1", reasons.CANCELLED_IN_REVENUE, [sales.ec_orders, sales.pos_transactions]
    ),
    Anomaly("A2", reasons.CAPTURED_AFTER_CANCELLATION, [fulfilment.payments]),
    Anomaly("A3", reasons.TAX_BASIS_MISMATCH, [sales.pos_transactions]),
    Anomaly("A4", reasons.SELLER_DECLARED_SALE, [classifieds.listing_events]),
    Anomaly("A5", reasons.PHANTOM_ATP, [inventory.warehouse_inventory]),
    Anomaly("A6", reasons.NEGATIVE_STOCK, _INVENTORY_TABLES),
    Anomaly("A7", reasons.UNINSPECTED_RESTOCK, [returns.return_receipts]),
    Anomaly("A8", reasons.MISSING_SNAPSHOT, [inventory.store_inventory]),
    Anomaly("A9", reasons.WRONG_PRODUCT, [catalogue.product_master]),
    Anomaly("A10", reasons.OPEN_BOX_AS_NEW, [returns.return_receipts]),
    Anomaly("A11", reasons.PLACEHOLDER_CUSTOMER, [sales.ec_orders]),
    Anomaly("A12", reasons.RELISTED, _CLASSIFIEDS_TABLES),
    Anomaly(
        "A13", reasons.LISTING_RING, [*_CLASSIFIEDS_TABLES, classifieds.ring_sellers]
    ),
    Anomaly("A14", reasons.DELIVERED_BEFORE_SHIPPED, [fulfilment.shipments]),
    Anomaly("A15", reasons.EARLY_REVIEW, [feedback.reviews]),
    Anomaly("A16", reasons.DUPLICATE_CASE, [feedback.support_cases]),
    Anomaly("B1", reasons.CAMPAIGN_ATTRIBUTION, [clickstream.campaign_orders]),
    Anomaly("B2", reasons.REFUND_PERIOD, [returns.refunds]),
    Anomaly("B3", reasons.UNREFERENCED_PICK, [inventory.inventory_movements]),
    Anomaly("B4", reasons.PRODUCT_IDENTITY, [catalogue.title_matches]),
    Anomaly("B5", reasons.CUSTOMER_IDENTITY, [customers.customer_master]),
    Anomaly("B6", reasons.ESTIMATED_VALUE, [classifieds.listing_events]),
    Anomaly("B7", reasons.PICKUP_UNCONFIRMED, [fulfilment.order_fulfilment]),
    Anomaly("B8", reasons.SELLER_TRUST, [sellers.seller_trust]),
)

GOVERNED_TABLES = tuple(
    dict.fromkeys(table for anomaly in ANOMALIES for table in anomaly.tables)
)
FLAGGED = tuple(table.flagged for table in GOVERNED_TABLES)


def count_by_reason(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``flagged`` and ``resolved`` rows per ``table_name`` and ``reason``.

    A row counts under each of its reason codes, or under CLEAN if it has none. Each table is
    scanned once and pre-aggregated by combination of codes, so only a few rows are exploded.
    """
    reason_dfs = {
        name: df.select(REASON_COLUMN, OPEN_REASON_COLUMN)
        for name, df in tables.items()
    }
    resolved_count = when(has_reason(col("reason"), OPEN_REASON_COLUMN), 0).otherwise(
        col("count")
    )
    return (
        union_with_label(reason_dfs, "table_name")
        .groupBy("table_name", REASON_COLUMN, OPEN_REASON_COLUMN)
        .count()
        .withColumn(
            "reason", explode(split(coalesce(REASON_COLUMN, lit("CLEAN")), ","))
        )
        .groupBy("table_name", "reason")
        .agg(*alias_columns(flagged=F.sum("count"), resolved=F.sum(resolved_count)))
    )


def summarise_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count flagged and resolved rows per known anomaly. Resolved is null if no row is flagged."""
    counts = count_by_reason(tables)
    anomaly_tables = create_literal_df(
        counts.sparkSession,
        [
            (anomaly.code, anomaly.category, anomaly.reason, table.name)
            for anomaly in ANOMALIES
            for table in anomaly.tables
        ],
        "anomaly_code string, category string, reason string, table_name string",
    )
    return (
        anomaly_tables.join(counts, ["table_name", "reason"], "left")
        .groupBy("anomaly_code", col("reason").alias("anomaly_name"), "category")
        .agg(
            *alias_columns(
                total_flagged=null_to_zero(F.sum("flagged")),
                successfully_resolved=F.sum("resolved"),
            )
        )
    )


def _save_summary(warehouse: Warehouse, name: str, summary: DataFrame) -> DataFrame:
    report = warehouse.save_report(name, summary)
    return report.orderBy("category", length("anomaly_code"), "anomaly_code")


def discover_anomalies(
    warehouse: Warehouse, also_store: Sequence[Table] = ()
) -> DataFrame:
    """Write every governed table flagged but uncorrected, then save and return anomaly counts."""
    warehouse.refresh_all([*FLAGGED, *also_store])
    summary = summarise_anomalies({table.name: warehouse[table] for table in FLAGGED})
    affected_counts = summary.withColumnRenamed("total_flagged", "affected_rows")
    return _save_summary(
        warehouse, "anomaly_discovery", affected_counts.drop("successfully_resolved")
    )


def resolve_all_anomalies(warehouse: Warehouse) -> DataFrame:
    """Correct every flagged table, then save and return the flagged and resolved row counts."""
    warehouse.correct(GOVERNED_TABLES)
    summary = summarise_anomalies(
        {table.name: warehouse[table] for table in GOVERNED_TABLES}
    )
    return _save_summary(warehouse, "anomaly_resolution", summary)


def _aggregate_impact(
    reason: str, before: str, after: Column, certainty: str = CONFIRMED
) -> Column:
    """Build an aggregate of a measure before and after correction, over rows with ``reason``."""
    is_affected = has_reason(reason)
    value_before = sum_money_or_zero(when(is_affected, col(before)))
    value_after = sum_money_or_zero(when(is_affected, after))
    metrics = alias_columns(
        anomaly_code=lit(
            next(anomaly.code for anomaly in ANOMALIES if anomaly.reason == reason)
        ),
        affected_rows=count_if(is_affected),
        value_before=value_before,
        value_after=value_after,
        impact=(value_after - value_before).cast(MONEY_TOTAL_TYPE),
    )
    return struct(*metrics, certainty_literal(certainty))


def measure_impact(warehouse: Warehouse) -> DataFrame:
    """Return the impact of each amount or quantity correction. Units differ, so do not sum rows."""
    remaining_revenue = col("amount") - col("reversal_liability")
    impacts = {
        sales.ec_orders: _aggregate_impact(
            reasons.CANCELLED_IN_REVENUE, "subtotal_excl_tax", col("confirmed_subtotal")
        ),
        fulfilment.payments: _aggregate_impact(
            reasons.CAPTURED_AFTER_CANCELLATION, "amount", remaining_revenue
        ),
        sales.pos_transactions: _aggregate_impact(
            reasons.TAX_BASIS_MISMATCH, "total_incl_tax", col("amount_excl_tax")
        ),
        classifieds.listing_events: _aggregate_impact(
            reasons.SELLER_DECLARED_SALE,
            "asking_price",
            col("estimated_value"),
            ESTIMATED,
        ),
        inventory.warehouse_inventory: _aggregate_impact(
            reasons.PHANTOM_ATP, original_column_name("atp_qty"), col("atp_qty")
        ),
        inventory.store_inventory: _aggregate_impact(
            reasons.NEGATIVE_STOCK,
            original_column_name("physical_qty"),
            col("physical_qty"),
        ),
        returns.return_receipts: _aggregate_impact(
            reasons.UNINSPECTED_RESTOCK,
            original_column_name("restocked_qty"),
            col("restocked_qty"),
        ),
    }
    impact_rows = union_by_name(
        warehouse[table].agg(impact.alias("row")) for table, impact in impacts.items()
    )
    return impact_rows.select("row.*")
