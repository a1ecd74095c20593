"""Jobs that each overwrite one Silver table and return its main columns as stored.

The stored table also has the remaining audit columns: ``anomaly_flag``, ``data_quality_status``,
``resolution_applied`` and a ``<column>_original`` for every column that a rule corrects.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    REASON_COLUMN,
)
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import (
    catalogue,
    classifieds,
    customers,
    feedback,
    fulfilment,
    inventory,
    returns,
    sales,
    sellers,
)

_AUDIT_COLUMNS = (REASON_COLUMN, "resolution_method")


def silver_ec_orders(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Standardise web orders, zero cancelled revenue and rekey placeholder guest customer ids."""
    orders = Warehouse(spark, source_dir, **options).refresh(sales.ec_orders)
    return orders.select(
        "order_id",
        "placed_ts",
        "order_status",
        "customer_id",
        "subtotal_excl_tax",
        "confirmed_subtotal",
        "anomaly_flag",
        *_AUDIT_COLUMNS,
    )


def silver_pos_transactions(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Convert POS amounts to the web shop's tax-exclusive basis and zero cancelled revenue."""
    transactions = Warehouse(spark, source_dir, **options).refresh(
        sales.pos_transactions
    )
    return transactions.select(
        "txn_id",
        "txn_ts",
        "store_id",
        "loyalty_card_number",
        "status_code",
        "total_incl_tax",
        "amount_excl_tax",
        "confirmed_excl_tax",
        *_AUDIT_COLUMNS,
    )


def silver_payments(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Join gateway payments to orders and flag captures on cancelled orders as a liability."""
    payments = Warehouse(spark, source_dir, **options).refresh(fulfilment.payments)
    return payments.select(
        "event_id",
        "order_id",
        "event_type",
        "event_ts",
        "amount",
        "cancelled_ts",
        "reversal_liability",
        "strictly_after_cancel",
        *_AUDIT_COLUMNS,
    )


def silver_shipments(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate courier scans by shipment and correct delivery timestamps that precede pickup."""
    shipments = Warehouse(spark, source_dir, **options).refresh(fulfilment.shipments)
    return shipments.select(
        "shipment_id",
        "order_ref",
        "carrier_code",
        col("picked_ts").alias("pickup_ts"),
        "delivered_ts_original",
        "delivered_ts",
        *_AUDIT_COLUMNS,
        CERTAINTY_COLUMN,
    )


def silver_return_receipts(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Exclude uninspected returns from stock and reclassify open-box items restocked as new."""
    receipts = Warehouse(spark, source_dir, **options).refresh(returns.return_receipts)
    return receipts.select(
        "return_id",
        "receipt_ts",
        "restocked_qty",
        "restocked_qty_original",
        "restocked_as_condition",
        "restocked_as_condition_original",
        *_AUDIT_COLUMNS,
    )


def silver_store_inventory(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build daily store inventory, correcting negative counts and forward-filling missing days."""
    stock = Warehouse(spark, source_dir, **options).refresh(inventory.store_inventory)
    return stock.select(
        "store_id",
        "sku",
        "snapshot_date",
        *inventory.QUANTITY_COLUMNS,
        "oversell_flag",
        *_AUDIT_COLUMNS,
        CERTAINTY_COLUMN,
    )


def silver_warehouse_inventory(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Correct invalid warehouse quantities and exclude seller-owned stock from core ATP."""
    stock = Warehouse(spark, source_dir, **options).refresh(
        inventory.warehouse_inventory
    )
    return stock.select(
        "warehouse_id",
        "sku",
        "snapshot_date",
        *inventory.QUANTITY_COLUMNS,
        "atp_qty",
        "core_atp_qty",
        "third_party_atp_qty",
        *_AUDIT_COLUMNS,
    )


def silver_customer_master(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Resolve loyalty, web and store accounts into master customers."""
    master = Warehouse(spark, source_dir, **options).refresh(customers.customer_master)
    return master.select(
        "account_id",
        "master_id",
        "group_size",
        "best_name",
        REASON_COLUMN,
        CLASSIFICATION_COLUMN,
    )


def silver_product_master(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Link marketplace offers to the catalogue, which takes precedence on title/SKU conflicts."""
    offers = Warehouse(spark, source_dir, **options).refresh(catalogue.product_master)
    return offers.select(
        "listing_id",
        "claimed_sku",
        "best_sku",
        "best_overlap",
        "title",
        *_AUDIT_COLUMNS,
    )


def silver_classified_listings(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Flag classified listings relisted after closing or sharing a photo with another seller."""
    listings = Warehouse(spark, source_dir, **options).refresh(
        classifieds.classified_listings
    )
    return listings.select(
        "listing_id",
        "seller_id",
        "status_code",
        "asking_price",
        "relist_count",
        "original_listing_id",
        "reliability",
        *_AUDIT_COLUMNS,
    )


def silver_listing_events(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Record listing event values as estimates, so seller-declared sales never count as revenue."""
    events = Warehouse(spark, source_dir, **options).refresh(classifieds.listing_events)
    return events.select(
        "event_id",
        "listing_id",
        "event_type_code",
        "event_ts",
        "estimated_value",
        REASON_COLUMN,
        CERTAINTY_COLUMN,
    )


def silver_seller_trust(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Score each seller on eight weighted behaviour signals and assign a trust tier."""
    trust_scores = Warehouse(spark, source_dir, **options).refresh(sellers.seller_trust)
    return trust_scores.select(
        "seller_id", "seller_risk_score", "trust_score", "trust_tier", REASON_COLUMN
    )


def silver_reviews(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Clear the verified-purchase flag on reviews written before the delivery date."""
    reviews = Warehouse(spark, source_dir, **options).refresh(feedback.reviews)
    return reviews.select(
        "review_id",
        "order_id",
        "sku",
        "stars",
        "review_ts",
        "days_post_delivery",
        "is_verified_purchase",
        *_AUDIT_COLUMNS,
    )


def silver_support_cases(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Map duplicate support cases to a canonical case, so that each incident is counted once."""
    cases = Warehouse(spark, source_dir, **options).refresh(feedback.support_cases)
    return cases.select(
        "case_id",
        "canonical_case_id",
        "opened_ts",
        "category",
        "channel",
        "outcome",
        *_AUDIT_COLUMNS,
    )
