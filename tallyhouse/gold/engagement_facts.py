"""Fact tables for clickstream, classified ads, sellers and customer feedback.

Joins use natural keys. Surrogate keys are added after the last join, as hashes compress poorly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    when,
)

from tallyhouse.functions.columns import first_match, alias_columns
from tallyhouse.functions.keys import surrogate_key, surrogate_keys
from tallyhouse.functions.times import seconds_between, utc_date
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CONFIRMED,
    REASON_COLUMN,
    certainty_literal,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours
from tallyhouse.operators.snapshots import fill_snapshot_gaps
from tallyhouse.operators.standardise import with_code_attributes
from tallyhouse.plans.tables import gold_table
from tallyhouse.policy import Policy
from tallyhouse.silver import (
    catalogue,
    classifieds,
    clickstream,
    customers,
    feedback,
    fulfilment,
    sales,
    sellers,
)


def _promotion_key(codes: DataFrame, policy: Policy) -> Column:
    """Attribute campaign-tagged traffic to the campaign promo code that sorts first."""
    is_campaign_promo = (col("code_set") == "PROMOTION") & (
        col("parent_code") == "CAMPAIGN"
    )
    key = codes.filter(is_campaign_promo).agg(surrogate_key(F.min("code"))).scalar()
    return when(col("utm_campaign") == policy.campaign_tag, key).alias("promotion_key")


def _with_product(ads: DataFrame, matches: DataFrame) -> DataFrame:
    products = catalogue.matched_products(matches).withColumnRenamed(
        "sku", "matched_sku"
    )
    return lookup(ads, products, "listing_id")


def _with_risk_tier(df: DataFrame, trust: DataFrame) -> DataFrame:
    return lookup(df, trust.select("seller_id", "trust_tier"), "seller_id")


def _with_channel_and_seller(feedback_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's seller key and sales channel key (not the feedback's submission channel)."""
    channel_rules = [
        (col("delivery_method") == "BOPIS", "BOPIS"),
        (col("seller_id").isNotNull(), "MARKETPLACE"),
    ]
    channel = first_match(channel_rules, sales.WEB_CHANNEL)
    order_lookup = orders.select(
        "order_id", *alias_columns(order_channel=channel, order_seller="seller_id")
    )
    keys = surrogate_keys(channel_key="order_channel", seller_key="order_seller")
    return lookup(feedback_df, order_lookup, "order_id").select("*", *keys)


@gold_table(
    reads=[clickstream.page_events, catalogue.code_lists],
    grain=["session_id"],
    dated_by="session_date",
)
def fact_web_session(events: DataFrame, codes: DataFrame, policy: Policy) -> DataFrame:
    """Build one row per web session, with entry attributes, duration and cart abandonment."""
    sessions = clickstream.summarise_sessions(
        events, policy, page_count=count("*"), ended_ts=F.max("event_ts")
    )
    return sessions.select(
        "session_id",
        "session_date",
        "started_ts",
        *clickstream.SESSION_ATTRIBUTES,
        *surrogate_keys(
            date_key="session_date",
            customer_key="customer_id",
            channel_key=lit(sales.WEB_CHANNEL),
        ),
        _promotion_key(codes, policy),
        seconds_between("started_ts", "ended_ts").alias("duration_seconds"),
        "page_count",
        "has_cart",
        "has_checkout",
        "has_purchase",
        (col("has_cart") & ~col("has_purchase")).alias("cart_abandoned"),
        certainty_literal(CONFIRMED),
    )


@gold_table(
    reads=[clickstream.page_events, catalogue.code_lists],
    grain=["event_id"],
    dated_by="event_date",
)
def fact_web_page_event(
    events: DataFrame, codes: DataFrame, policy: Policy
) -> DataFrame:
    """Build one row per page event, with position in session, time on page and funnel stage."""
    sequenced_events = with_neighbours(
        events.drop("visitor_id", "device_type"),
        ["session_id"],
        clickstream.EVENT_ORDER,
        after={"next_event_ts": col("event_ts")},
        position="event_no",
    )
    funnel_events = with_code_attributes(
        sequenced_events, "event_type_code", codes, "STEP", funnel_stage="parent_code"
    )
    return funnel_events.select(
        "event_id",
        "session_id",
        "event_no",
        "event_date",
        "event_type_code",
        "funnel_stage",
        "utm_campaign",
        "sku",
        *surrogate_keys(
            date_key="event_date",
            product_key="sku",
            customer_key="customer_id",
            step_key="event_type_code",
            channel_key=lit(sales.WEB_CHANNEL),
        ),
        _promotion_key(codes, policy),
        seconds_between("event_ts", "next_event_ts").alias("seconds_on_page"),
        certainty_literal(CONFIRMED),
    )


@gold_table(
    reads=[classifieds.listing_events, catalogue.title_matches, sellers.seller_trust],
    grain=["event_id"],
    dated_by="event_date",
)
def fact_classified_listing_event(
    events: DataFrame, matches: DataFrame, trust: DataFrame
) -> DataFrame:
    """Build one row per classified ad engagement event. Any monetary value is an estimate."""
    return _with_risk_tier(_with_product(events, matches), trust).select(
        "event_id",
        "listing_id",
        "event_type_code",
        "event_ts",
        "event_date",
        *surrogate_keys(
            date_key="event_date",
            seller_key="seller_id",
            customer_key="customer_id",
            listing_condition_key="condition_code",
            channel_key=lit(classifieds.CLASSIFIEDS_SITE),
            product_key="matched_sku",
            seller_risk_tier_key="trust_tier",
        ),
        "estimated_value",
        REASON_COLUMN,
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[
        classifieds.classified_listings,
        catalogue.title_matches,
        sellers.seller_trust,
        customers.hashed_account_links,
    ],
    grain=["listing_id"],
    dated_by="created_date",
)
def fact_classified_listing_snapshot(
    listings: DataFrame, matches: DataFrame, trust: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the latest snapshot of each classified ad, keyed to the seller's linked customer."""
    seller_customers = accounts.select(
        col("account_id").alias("seller_id"), "customer_id"
    )
    enriched_listings = _with_risk_tier(_with_product(listings, matches), trust)
    return lookup(enriched_listings, seller_customers, "seller_id").select(
        "listing_id",
        "seller_id",
        "created_date",
        *surrogate_keys(
            date_key="created_date",
            seller_key="seller_id",
            listing_condition_key="condition_code",
            product_key="matched_sku",
            seller_risk_tier_key="trust_tier",
            customer_key="customer_id",
        ),
        "status_code",
        "asking_price",
        "relist_count",
        "original_listing_id",
        "reliability",
        "anomaly_flag",
        REASON_COLUMN,
        "resolution_method",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[classifieds.ads, classifieds.ad_events],
    grain=["listing_id", "snapshot_date"],
    dated_by="snapshot_date",
)
def fact_listing_daily_snapshot(
    ads: DataFrame, events: DataFrame, policy: Policy
) -> DataFrame:
    """Build one row per open ad per day, with age and engagement counts.

    Only an ad's first date, last date and event dates are shuffled, each aggregated to one row
    regardless of event volume. The many days without events are gap-filled afterwards.
    """
    last_date = least(utc_date("closed_at"), lit(policy.calendar.last_trading_day))
    date_ranges = ads.select(
        "listing_id",
        "created_date",
        last_date.alias("last_date"),
        "asking_price",
        "seller_id",
    )
    boundary_dates = explode(array("created_date", "last_date")).alias("event_date")
    cumulative_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    sparse_snapshots = (
        union_by_name([events, date_ranges.select("listing_id", boundary_dates)])
        .groupBy("listing_id", col("event_date").alias("snapshot_date"))
        .agg(
            count_if(clickstream.is_event("VIEW")).alias("view_count"),
            count_if(clickstream.is_event(*policy.events.contact)).alias(
                "contact_count"
            ),
        )
        .join(date_ranges, "listing_id")
        .filter(col("snapshot_date").between(col("created_date"), col("last_date")))
        .withColumn("contacts_to_date", F.sum("contact_count").over(cumulative_window))
        .withColumn("seller_key", surrogate_key("seller_id"))
    )
    return fill_snapshot_gaps(sparse_snapshots, ["listing_id"], "snapshot_date").select(
        "listing_id",
        "snapshot_date",
        *surrogate_keys(date_key="snapshot_date"),
        "seller_key",
        datediff("snapshot_date", "created_date").alias("age_days"),
        "asking_price",
        *(
            when(col("is_reconstructed"), 0).otherwise(col(count_col)).alias(count_col)
            for count_col in ("view_count", "contact_count")
        ),
        "contacts_to_date",
        certainty_literal(CONFIRMED),
    )


@gold_table(
    reads=[sellers.seller_activity, sellers.seller_trust],
    grain=["seller_id", "week_start"],
    dated_by="week_start",
)
def fact_seller_performance_snapshot(
    activity: DataFrame, trust: DataFrame
) -> DataFrame:
    """Build one row per seller per week, with the risk signal numerators and denominators."""
    keys = surrogate_keys(
        seller_risk_tier_key="trust_tier", date_key="week_start", seller_key="seller_id"
    )
    return _with_risk_tier(activity, trust).select(
        *activity.columns, *keys, certainty_literal(CONFIRMED)
    )


@gold_table(
    reads=[feedback.reviews, fulfilment.order_fulfilment],
    grain=["review_id"],
    dated_by="review_date",
)
def fact_customer_review(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per review. Reviews written before delivery do not count as verified."""
    return _with_channel_and_seller(reviews, orders).select(
        "review_id",
        "order_id",
        "sku",
        "review_ts",
        "review_date",
        *surrogate_keys(
            date_key="review_date", product_key="sku", customer_key="customer_id"
        ),
        "seller_key",
        "channel_key",
        "stars",
        "days_post_delivery",
        "is_verified_purchase",
        REASON_COLUMN,
        "resolution_method",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[feedback.support_cases, fulfilment.order_fulfilment],
    grain=["case_id"],
    dated_by="opened_date",
)
def fact_customer_complaint(cases: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per support case. Count incidents by distinct ``canonical_case_id``."""
    return _with_channel_and_seller(cases, orders).select(
        "case_id",
        "canonical_case_id",
        "order_id",
        "opened_ts",
        "opened_date",
        *surrogate_keys(date_key="opened_date", customer_key="customer_id"),
        "seller_key",
        "channel_key",
        "category",
        "channel",
        "outcome",
        REASON_COLUMN,
        "resolution_method",
        CERTAINTY_COLUMN,
    )
