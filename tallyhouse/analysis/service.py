"""Customer service metrics for delivery, pickup, reviews and complaints."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import null_to_unknown
from tallyhouse.functions.times import hours_between, phase_name
from tallyhouse.operators.governance import CERTAINTY_COLUMN, UNRELIABLE
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import feedback, fulfilment

DELIVERY_PERCENTILES = (50, 90, 99)
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_delivery_percentiles(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate percentiles of order-to-delivery hours by delivery method and campaign phase."""
    warehouse = Warehouse(spark, source_dir, **options)
    delivered_orders = warehouse[fulfilment.order_deliveries].filter(
        col("delivered_ts").isNotNull() & (col(CERTAINTY_COLUMN) != UNRELIABLE)
    )
    quantiles = [percentile / 100 for percentile in DELIVERY_PERCENTILES]
    hours = percentile_approx("total_lifecycle_hours", quantiles, PERCENTILE_ACCURACY)
    return (
        filter_to_phases(
            delivered_orders, "order_date", warehouse.policy.calendar.phases
        )
        .groupBy(
            null_to_unknown("delivery_method").alias("delivery_method"),
            "campaign_phase",
        )
        .agg(
            count("*").alias("order_count"),
            *(
                hours[index].alias(f"p{pct}_hours")
                for index, pct in enumerate(DELIVERY_PERCENTILES)
            ),
        )
    )


def bopis_pickup_sla(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute average order-to-ready and ready-to-collection hours for store pickups by phase.

    Orders without a collection scan are excluded from both averages.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    pickups = warehouse[fulfilment.order_fulfilment.flagged].filter(
        fulfilment.is_fulfilled_pickup()
    )
    is_scanned = col("has_collection_scan")
    return (
        filter_to_phases(pickups, "order_date", warehouse.policy.calendar.phases)
        .groupBy("campaign_phase")
        .agg(
            *alias_columns(
                fulfilled_orders=count("*"),
                unconfirmed_orders=count_if(~is_scanned),
                avg_ready_hours=avg(
                    when(is_scanned, hours_between("placed_ts", "ready_ts"))
                ),
                avg_wait_hours=avg(
                    when(is_scanned, hours_between("ready_ts", "collected_ts"))
                ),
            )
        )
    )


def verified_review_score(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return each product's review count and the count and sum of its verified star ratings."""
    reviews = Warehouse(spark, source_dir, **options)[feedback.reviews]
    verified_stars = when(col("is_verified_purchase"), col("stars"))
    return (
        reviews.filter(col("sku").isNotNull() & col("stars").between(1, 5))
        .groupBy("sku")
        .agg(
            *alias_columns(
                review_count=count("*"),
                verified_count=count(verified_stars),
                verified_star_sum=null_to_zero(F.sum(verified_stars)),
            )
        )
    )


def complaint_volume(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count raw support cases, duplicates and distinct incidents by campaign phase and category."""
    warehouse = Warehouse(spark, source_dir, **options)
    phase = phase_name("opened_date", warehouse.policy.calendar.phases)
    return (
        warehouse[feedback.support_cases]
        .groupBy(
            *alias_columns(
                campaign_phase=null_to_unknown(phase),
                category=null_to_unknown("category"),
            )
        )
        .agg(
            *alias_columns(
                case_count=count("*"),
                duplicate_count=count_if("anomaly_flag"),
                incident_count=count_distinct("canonical_case_id"),
            )
        )
    )
