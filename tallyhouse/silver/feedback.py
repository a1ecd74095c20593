"""Silver tables for customer feedback: product reviews and support cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, min_by, struct

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.times import parse_time_text, utc_date
from tallyhouse.operators.governance import Rule
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import governed_table
from tallyhouse.policy import Policy
from tallyhouse.silver import fulfilment, reasons

INCIDENT_KEY = ("order_id", "customer_id", "category")


def unverify_early_reviews() -> Rule:
    """Clear the verified-purchase flag on reviews written before the delivery date."""
    return Rule(
        reasons.EARLY_REVIEW,
        matches=col("days_post_delivery") < 0,
        method="SET_VERIFIED_PURCHASE_FALSE",
        corrects={"is_verified_purchase": False},
    )


def canonicalise_cases() -> Rule:
    """Map each duplicate to the case the agent referenced, or else to its incident's first case."""
    canonical_case_id = coalesce("canonical_case_ref", "first_case_id", "case_id")
    return Rule(
        reasons.DUPLICATE_CASE,
        matches=col("is_duplicate_flag"),
        method="DEDUPED_CANONICAL_CASE",
        corrects={"canonical_case_id": canonical_case_id},
    )


@governed_table(
    reads=[bronze.customer_feedback, fulfilment.order_deliveries],
    grain=["review_id"],
    rules=[unverify_early_reviews],
)
def reviews(feedback: DataFrame, orders: DataFrame, policy: Policy) -> DataFrame:
    """Return reviews with the number of days from order delivery to review."""
    parsed_reviews = feedback.filter(col("kind") == "REVIEW").select(
        col("feedback_id").alias("review_id"),
        "order_id",
        "customer_id",
        "sku",
        "channel",
        "stars",
        "is_verified_purchase",
        parse_time_text("created_time", policy.time_formats).alias("review_ts"),
    )
    return (
        lookup(
            parsed_reviews,
            orders.select("order_id", "seller_id", "delivered_ts"),
            "order_id",
        )
        .withColumn("review_date", utc_date("review_ts"))
        .withColumn(
            "days_post_delivery", datediff("review_date", utc_date("delivered_ts"))
        )
    )


@governed_table(
    reads=[bronze.customer_feedback], grain=["case_id"], rules=[canonicalise_cases]
)
def support_cases(feedback: DataFrame, policy: Policy) -> DataFrame:
    """Return support cases with the earliest case for the same customer, order and category."""
    cases = feedback.filter(col("kind") == "CASE").select(
        col("feedback_id").alias("case_id"),
        *INCIDENT_KEY,
        "channel",
        "outcome",
        "is_duplicate_flag",
        "canonical_case_ref",
        parse_time_text("created_time", policy.time_formats).alias("opened_ts"),
    )
    nulls_last_sort_key = struct(col("opened_ts").isNull(), "opened_ts", "case_id")
    first_cases = cases.groupBy(*INCIDENT_KEY).agg(
        min_by("case_id", nulls_last_sort_key).alias("first_case_id")
    )
    return lookup(cases, first_cases, INCIDENT_KEY).withColumns(
        {"canonical_case_id": col("case_id"), "opened_date": utc_date("opened_ts")}
    )
