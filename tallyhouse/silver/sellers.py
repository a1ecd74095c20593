"""Silver tables for business and private sellers: activity, trust and listing confidence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, trunc, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import first_match, is_true, alias_columns
from tallyhouse.functions.numbers import (
    assign_band,
    null_to_zero,
    clamped_ratio,
    weighted_sum,
)
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    ESTIMATED,
    Rule,
)
from tallyhouse.operators.history import latest_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.silver import classifieds, customers, fulfilment, reasons, sales
from tallyhouse.silver.clickstream import is_event

SELLER_TYPES = {"TS": "BUSINESS", "NL": "PRIVATE"}
TRUSTED_TIERS = ("VERIFIED_TRUSTED", "STANDARD")
ORDER_COUNTS = (
    "order_count",
    "cancelled_count",
    "delivered_count",
    "late_count",
    "complaint_count",
    "return_count",
)
# Maps each count column to the ad event type that it counts.
EVENT_COUNTS = {
    "report_count": "REPORTED",
    "moderation_count": "MODERATED",
    "chat_count": "CHAT_START",
    "reply_count": "SELLER_REPLY",
}
ACTIVITY_COUNTS = (*ORDER_COUNTS, "listing_count", "duplicate_count", *EVENT_COUNTS)

# Round scores before banding so that floating-point error cannot push them across a threshold.
SCORE_DECIMALS = 6


def review_untrusted_sellers() -> Rule:
    """Record a low trust tier as a classification, since it depends on business-defined weights."""
    return Rule(
        reasons.SELLER_TRUST,
        matches=~col("trust_tier").isin(*TRUSTED_TIERS),
        method="ASSIGNED_TRUST_TIER",
        marks={CLASSIFICATION_COLUMN: col("trust_tier")},
    )


@silver_table(reads=[bronze.account_records], grain=["record_id"])
def seller_records(records: DataFrame) -> DataFrame:
    """Return the full version history of each seller account."""
    source_system = col("source_system")
    contact_details = concat_ws("", "email", "phone", "email_hash", "phone_hash")
    return records.filter(source_system.isin(*SELLER_TYPES)).select(
        *alias_columns(
            seller_id="account_id",
            seller_type=first_match(
                (source_system == code, label) for code, label in SELLER_TYPES.items()
            ),
            has_contact=~is_blank(contact_details),
        ),
        "account_name",
        "is_flagged",
        *customers.RECORD_ORDER,
        "received_at",
    )


@silver_table(reads=[seller_records], grain=["seller_id"])
def current_sellers(records: DataFrame) -> DataFrame:
    """Return the latest record for each seller."""
    return latest_per_key(records, ["seller_id"], customers.RECORD_ORDER)


def _indicator(condition: Column) -> Column:
    return condition.cast("long")


@silver_table(reads=[bronze.customer_feedback, bronze.rr_returns], grain=["order_id"])
def order_grievances(feedback: DataFrame, returns: DataFrame) -> DataFrame:
    """Count complaints and returns per web order, excluding duplicate complaints."""
    complaints = feedback.filter(
        (col("kind") == "CASE") & ~is_true("is_duplicate_flag")
    )
    complaints_and_returns = union_by_name(
        [
            complaints.select("order_id", lit(1).alias("complaint")),
            returns.select("order_id", lit(1).alias("return")),
        ]
    )
    return complaints_and_returns.groupBy("order_id").agg(
        *alias_columns(complaint_count=count("complaint"), return_count=count("return"))
    )


@silver_table(reads=[classifieds.ad_events], grain=["listing_id"])
def ad_engagement(events: DataFrame, policy: Policy) -> DataFrame:
    """Count contact, chat, reply, report and moderation events per ad."""
    return (
        events.filter(is_event(*EVENT_COUNTS.values(), *policy.events.contact))
        .groupBy("listing_id")
        .agg(
            *(
                count_if(is_event(event_type)).alias(name)
                for name, event_type in EVENT_COUNTS.items()
            ),
            count_if(is_event(*policy.events.contact)).alias("contact_count"),
        )
    )


@silver_table(
    reads=[
        fulfilment.order_fulfilment,
        order_grievances,
        classifieds.classified_listings.flagged,
        ad_engagement,
    ],
    grain=["seller_id", "week_start"],
)
def seller_activity(
    orders: DataFrame,
    grievances: DataFrame,
    listings: DataFrame,
    engagement: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Aggregate the counts used for risk signals by seller and week of order or ad creation."""
    order_activity = (
        fulfilment.with_milestone_durations(orders)
        .join(grievances, "order_id", "left")
        .select(
            "seller_id",
            *alias_columns(
                day="order_date",
                order_count=lit(1),
                cancelled_count=_indicator(sales.is_cancelled()),
                delivered_count=_indicator(col("delivered_ts").isNotNull()),
                late_count=_indicator(
                    col("total_lifecycle_hours") > policy.delivery_promise_hours
                ),
            ),
            "complaint_count",
            "return_count",
        )
    )
    ad_activity = listings.join(engagement, "listing_id", "left").select(
        "seller_id",
        *alias_columns(
            day="created_date",
            listing_count=lit(1),
            duplicate_count=_indicator(col("anomaly_flag")),
        ),
        *EVENT_COUNTS,
    )
    return (
        union_by_name([order_activity, ad_activity])
        .filter(col("seller_id").isNotNull() & col("day").isNotNull())
        .groupBy("seller_id", trunc("day", "week").alias("week_start"))
        .agg(
            *(
                null_to_zero(F.sum(count_col)).alias(count_col)
                for count_col in ACTIVITY_COUNTS
            )
        )
    )


def risk_signals() -> dict[str, Column]:
    """Return eight risk signals based on seller activity counts, each from 0 (no risk) to 1."""
    return {
        "cancellation_rate": clamped_ratio("cancelled_count", "order_count"),
        "late_rate": clamped_ratio("late_count", "delivered_count"),
        "complaint_rate": clamped_ratio("complaint_count", "order_count"),
        "duplicate_rate": clamped_ratio("duplicate_count", "listing_count"),
        "report_rate": clamped_ratio("report_count", "listing_count"),
        "return_rate": clamped_ratio("return_count", "order_count"),
        "moderation_rate": clamped_ratio("moderation_count", "listing_count"),
        "unanswered_rate": clamped_ratio(
            col("chat_count") - col("reply_count"), "chat_count"
        ),
    }


@governed_table(
    reads=[current_sellers, seller_activity],
    grain=["seller_id"],
    rules=[review_untrusted_sellers],
)
def seller_trust(sellers: DataFrame, activity: DataFrame, policy: Policy) -> DataFrame:
    """Compute each seller's signals, risk score and trust tier. A staff flag forces a review."""
    totals = activity.groupBy("seller_id").agg(
        *(F.sum(count_col).alias(count_col) for count_col in ACTIVITY_COUNTS)
    )
    score_tier = assign_band(
        F.round("trust_score", SCORE_DECIMALS), policy.trust_tiers, "SUSPENDED"
    )
    needs_review = col("is_flagged") & score_tier.isin(*TRUSTED_TIERS)
    return (
        sellers.join(totals, "seller_id", "left")
        .select("seller_id", "is_flagged", *alias_columns(**risk_signals()))
        .withColumn("seller_risk_score", weighted_sum(policy.seller_risk_weights))
        .withColumn("trust_score", 1 - col("seller_risk_score"))
        .withColumn(
            "trust_tier", when(needs_review, "UNDER_REVIEW").otherwise(score_tier)
        )
    )


def confidence_components(policy: Policy) -> dict[str, Column]:
    """Return the five components of the confidence that an ad is genuine, each from 0 to 1."""
    field_checks = [
        col("asking_price") > 0,
        *(
            ~is_blank(name)
            for name in ("title", "description", "condition_code", "image_hash")
        ),
    ]
    is_duplicate = col("original_listing_id").isNotNull()
    penalty = null_to_zero("report_count") + 2 * null_to_zero("moderation_count")
    return {
        "originality": first_match(
            [
                (col("shares_photo"), 0.0),
                (is_duplicate, 0.25),
                (col("relist_count") > 0, 0.75),
            ],
            1.0,
        ),
        "seller_standing": first_match(
            [
                (col("seller_type").isNull() | col("is_flagged"), 0.0),
                (col("has_contact"), 1.0),
            ],
            0.5,
        ),
        "completeness": sum(_indicator(is_true(check)) for check in field_checks)
        / len(field_checks),
        "engagement": clamped_ratio(
            "contact_count", lit(policy.contacts_for_full_engagement)
        ),
        "clean_record": 1 / (1 + penalty),
    }


@silver_table(
    reads=[
        classifieds.ads,
        classifieds.classified_listings,
        ad_engagement,
        current_sellers,
    ],
    grain=["listing_id"],
)
def listing_confidence(
    ads: DataFrame,
    listings: DataFrame,
    engagement: DataFrame,
    sellers: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compute each ad's weighted confidence score and its five components."""
    duplicate_signals = listings.select(
        "listing_id", "original_listing_id", "shares_photo"
    )
    seller_attributes = sellers.select(
        "seller_id", "seller_type", "is_flagged", "has_contact"
    )
    score = clamped_ratio(weighted_sum(policy.listing_confidence_weights), lit(1))
    return (
        ads.join(duplicate_signals, "listing_id")
        .join(engagement, "listing_id", "left")
        .transform(lookup, seller_attributes, "seller_id")
        .select("listing_id", *alias_columns(**confidence_components(policy)))
        .withColumns(
            {
                "confidence": F.round(score, SCORE_DECIMALS),
                CERTAINTY_COLUMN: lit(ESTIMATED),
            }
        )
    )
