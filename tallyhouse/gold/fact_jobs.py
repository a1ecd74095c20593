"""Jobs that each build a fact table, validate its grain, overwrite it and return the stored rows.

Some jobs return only the main columns; their stored tables have additional dimension keys.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold import engagement_facts, inventory_facts, sales_facts
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    REASON_COLUMN,
)
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import MONTH_PARTITION, JobOptions, Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver.clickstream import SESSION_ATTRIBUTES, page_events
from tallyhouse.silver.sellers import ACTIVITY_COUNTS


def _refresh_fact(
    fact: Table, spark: SparkSession, source_dir: str, options: JobOptions
) -> DataFrame:
    return Warehouse(spark, source_dir, **options).refresh(fact).drop(MONTH_PARTITION)


def fact_store_sale_line(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load store sales by receipt line, with gross, discount, net and cost at the time of sale."""
    return _refresh_fact(
        sales_facts.fact_store_sale_line, spark, source_dir, options
    ).select(
        "txn_id",
        "line_id",
        "sale_date",
        "date_key",
        "store_key",
        "product_key",
        "customer_key",
        "quantity",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "cogs_amount",
        CERTAINTY_COLUMN,
    )


def fact_pos_transaction(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load store sales by receipt, with the total split into tax and revenue."""
    return _refresh_fact(sales_facts.fact_pos_transaction, spark, source_dir, options)


def fact_ecommerce_order_line(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load web sales by order line, with both gross value and confirmed revenue."""
    return _refresh_fact(
        sales_facts.fact_ecommerce_order_line, spark, source_dir, options
    ).select(
        "order_id",
        "line_id",
        "order_date",
        "date_key",
        "product_key",
        "promotion_key",
        "customer_key",
        "order_status",
        "quantity",
        "line_subtotal_excl_tax",
        "confirmed_revenue_excl_tax",
        CERTAINTY_COLUMN,
    )


def fact_ec_order(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load web sales by order, with tax, confirmed revenue and campaign attribution."""
    return _refresh_fact(sales_facts.fact_ec_order, spark, source_dir, options)


def fact_payment(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load payment gateway events, with charged, refunded and outstanding amounts."""
    return _refresh_fact(sales_facts.fact_payment, spark, source_dir, options)


def fact_return_line(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load product returns, with dates, refund amount, fault and a cross-channel flag."""
    return _refresh_fact(
        sales_facts.fact_return_line, spark, source_dir, options
    ).select(
        "return_id",
        "original_channel",
        "is_boris_return",
        "request_date",
        "receipt_date",
        "return_request_date_key",
        "return_receipt_date_key",
        "product_key",
        "quantity",
        "refund_amount",
        "fault",
        CERTAINTY_COLUMN,
    )


def fact_refund(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load refunds, recognised in the month paid, with sale and return period revenue impact."""
    return _refresh_fact(sales_facts.fact_refund, spark, source_dir, options).select(
        "return_id",
        "refund_no",
        "refund_amount",
        "sale_month",
        "recognised_month",
        "revenue_impact_original_period",
        "revenue_impact_return_period",
        REASON_COLUMN,
        CLASSIFICATION_COLUMN,
    )


def fact_order_fulfilment(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load web orders, with payment, pickup and delivery milestones and the hours between them."""
    return _refresh_fact(
        sales_facts.fact_order_fulfilment, spark, source_dir, options
    ).select(
        "order_id",
        "placed_ts",
        "captured_ts",
        "picked_ts",
        "delivered_ts",
        "placed_to_captured_hours",
        "picked_to_delivered_hours",
        "total_lifecycle_hours",
        "collection_unconfirmed",
        REASON_COLUMN,
        CLASSIFICATION_COLUMN,
        CERTAINTY_COLUMN,
    )


def fact_delivery(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load shipments, with delivery days measured against the delivery method's SLA."""
    return _refresh_fact(sales_facts.fact_delivery, spark, source_dir, options).select(
        "shipment_id",
        "order_id",
        "carrier_code",
        "delivery_days",
        "sla_max_days",
        "delta_days",
        "sla_met",
    )


def fact_store_inventory_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load gap-filled end-of-day stock by store and product."""
    return _refresh_fact(
        inventory_facts.fact_store_inventory_snapshot, spark, source_dir, options
    )


def fact_warehouse_inventory_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load end-of-day stock by warehouse and product, split into first-party and seller-owned."""
    return _refresh_fact(
        inventory_facts.fact_warehouse_inventory_snapshot, spark, source_dir, options
    )


def fact_inventory_transaction(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load the store and warehouse ledgers into one table of signed inventory movements."""
    movements = _refresh_fact(
        inventory_facts.fact_inventory_transaction, spark, source_dir, options
    )
    return movements.drop("node_key", "movement_type_key")


def fact_web_session(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Shop sessions, with their start, duration, pages, campaign tag and cart abandonment."""
    return _refresh_fact(
        engagement_facts.fact_web_session, spark, source_dir, options
    ).select(
        "session_id",
        "started_ts",
        "date_key",
        *SESSION_ATTRIBUTES,
        "duration_seconds",
        "page_count",
        "has_purchase",
        "cart_abandoned",
        CERTAINTY_COLUMN,
    )


def fact_web_page_event(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load page events, with their position in the session, time on page and funnel stage."""
    warehouse = Warehouse(spark, source_dir, **options)
    # Events are scanned for crawlers before ordering, so materialise them to deduplicate only once.
    warehouse.provide(page_events, materialise(warehouse[page_events]))
    return warehouse.refresh(engagement_facts.fact_web_page_event).select(
        "event_id",
        "session_id",
        "event_no",
        "event_type_code",
        "funnel_stage",
        "utm_campaign",
        "date_key",
        "product_key",
        "seconds_on_page",
        CERTAINTY_COLUMN,
    )


def fact_classified_listing_event(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load classified ad events, with date, product, seller, risk tier and customer keys."""
    return _refresh_fact(
        engagement_facts.fact_classified_listing_event, spark, source_dir, options
    )


def fact_classified_listing_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load each classified ad's latest state, with product, seller, risk tier and customer keys."""
    return _refresh_fact(
        engagement_facts.fact_classified_listing_snapshot, spark, source_dir, options
    )


def fact_listing_daily_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load daily snapshots of open classified ads, with age and engagement to date."""
    snapshots = _refresh_fact(
        engagement_facts.fact_listing_daily_snapshot, spark, source_dir, options
    )
    return snapshots.drop("seller_key", "date_key", CERTAINTY_COLUMN)


def fact_seller_performance_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load the weekly counts used to calculate the eight seller risk signals."""
    snapshots = _refresh_fact(
        engagement_facts.fact_seller_performance_snapshot, spark, source_dir, options
    )
    return snapshots.select("seller_id", "week_start", *ACTIVITY_COUNTS)


def fact_customer_review(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load reviews with corrected verified flags and product, customer, seller and channel keys."""
    return _refresh_fact(
        engagement_facts.fact_customer_review, spark, source_dir, options
    )


def fact_customer_complaint(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Load support cases, with canonical case IDs and date, customer, seller and channel keys."""
    return _refresh_fact(
        engagement_facts.fact_customer_complaint, spark, source_dir, options
    )
