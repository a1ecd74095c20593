"""Record linkage jobs for data with no shared key: accounts, titles, sellers, sessions, picks."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    REASON_COLUMN,
)
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import (
    catalogue,
    classifieds,
    clickstream,
    customers,
    inventory,
    sales,
    sellers,
)


def match_customer_identities(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Find each account's best match by loyalty card, email, phone or fuzzy name and address."""
    return Warehouse(spark, source_dir, **options)[customers.identity_matches]


def link_hashed_accounts(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Link classifieds accounts, which store only hashed contact details, to known customers."""
    return Warehouse(spark, source_dir, **options)[customers.hashed_account_links]


def match_listing_titles(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Match listing titles to the catalogue and classify as matched, manual review or unmatched."""
    matches = Warehouse(spark, source_dir, **options)[catalogue.title_matches]
    return matches.select(
        "listing_id", "sku", "score", CLASSIFICATION_COLUMN, REASON_COLUMN
    )


def listing_confidence_score(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Score how likely each classified listing is to be genuine, using five weighted components."""
    return Warehouse(spark, source_dir, **options)[sellers.listing_confidence]


def listing_fraud_rings(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Group classifieds sellers connected by shared photos into fraud rings."""
    rings = Warehouse(spark, source_dir, **options)[classifieds.ring_sellers.flagged]
    return rings.select(
        "seller_id", "ring_id", "ring_sellers", "shared_listings", "closest_seconds"
    )


def session_order_bridge(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Link each web order to its visitor's latest session started in the preceding two hours."""
    warehouse = Warehouse(spark, source_dir, **options)
    orders = warehouse[sales.placed_orders].select(
        "order_id", "visitor_id", "placed_ts"
    )
    sessions = warehouse[clickstream.session_starts]
    attributed_orders = clickstream.attribute_orders_to_sessions(
        orders, sessions, warehouse.policy
    )
    lag_seconds = seconds_between("started_ts", "placed_ts").alias("lag_seconds")
    return attributed_orders.select(
        "order_id", "bridged_session_id", "utm_campaign", lag_seconds
    )


def campaign_attribution(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Attribute orders without a promo code to the campaign if they followed a tagged session."""
    orders = Warehouse(spark, source_dir, **options)[clickstream.campaign_orders]
    return orders.select(
        "order_id",
        "attributed_session_id",
        CLASSIFICATION_COLUMN,
        "confidence",
        "confirmed_subtotal",
        REASON_COLUMN,
        CERTAINTY_COLUMN,
    )


def match_unreferenced_picks(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Suggest an order for each unreferenced pick: the nearest in time for the same SKU."""
    picks = Warehouse(spark, source_dir, **options)[inventory.pick_matches]
    return picks.select(
        "movement_id",
        "node_type",
        "sku",
        "order_id",
        "offset_seconds",
        CLASSIFICATION_COLUMN,
    )
