"""Jobs that fit a model on the baseline phase and apply it to later data."""

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    unix_seconds,
    weekday,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero, sum_money_or_zero
from tallyhouse.functions.text import is_blank, null_to_unknown
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    date_in_phase,
    seconds_between,
    utc_midnight,
)
from tallyhouse.learning.classifier import fit_and_score
from tallyhouse.operators.governance import ESTIMATED, certainty_literal
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver import clickstream, fulfilment, sales

# Sessions that browse for longer than this before their first cart event behave alike.


def _quarter_of_day(timestamp_col: str) -> Column:
    return floor(
        pmod(unix_seconds(timestamp_col), lit(SECONDS_PER_DAY)) * 4 / SECONDS_PER_DAY
    )


def _log2_bucket(amount: Column) -> Column:
    """Bucket ``amount`` on a log2 scale, treating negative and null values as zero."""
    return floor(log2(1 + greatest(amount, lit(0))))


def learn_campaign_baseline(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare each store's campaign revenue with a linear trend fitted to its baseline days.

    This separates campaign lift from pre-existing growth. With the day index centred on the
    baseline midpoint, least squares needs only two sums per store. Days without sales contribute
    nothing to either sum, so there is no need to cross join stores with the calendar.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    baseline = warehouse.policy.calendar.baseline
    campaign = warehouse.policy.calendar.campaign
    baseline_midpoint = (baseline.days - 1) / 2
    sum_of_squares = sum((day - baseline_midpoint) ** 2 for day in range(baseline.days))
    campaign_midpoint = (campaign.first - baseline.first).days + (campaign.days - 1) / 2

    lines = sales.explode_receipt_lines(
        warehouse[sales.timed_receipts], keep_empty=True
    )
    baseline_net = when(date_in_phase("sale_date", baseline), col("net_amount"))
    # Measure the offset from the midpoint in half days so it is an integer and the sum stays exact.
    half_day_offset = 2 * datediff("sale_date", lit(baseline.first)) - (
        baseline.days - 1
    )
    intercept = null_to_zero(F.sum(baseline_net)).cast("double") / baseline.days
    slope = null_to_zero(F.sum(baseline_net * half_day_offset)).cast("double") / (
        2 * sum_of_squares
    )
    expected = (
        intercept + slope * (campaign_midpoint - baseline_midpoint)
    ) * campaign.days
    actual = sum_money_or_zero(
        when(date_in_phase("sale_date", campaign), col("net_amount"))
    )
    return (
        lines.dropna(subset="store_id")
        .groupBy("store_id")
        .agg(
            *alias_columns(
                daily_trend=slope,
                expected_ncr=expected,
                actual_ncr=actual,
                incremental_ncr=actual.cast("double") - expected,
                has_baseline=bool_or(date_in_phase("sale_date", baseline)),
            ),
            certainty_literal(ESTIMATED),
        )
        .filter("has_baseline")
        .drop("has_baseline")
    )


def learn_late_delivery_risk(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Predict the probability that an order misses the delivery SLA, from dispatch-time features.

    The model is trained on orders delivered within the baseline and scores those placed after it.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    cutoff = utc_midnight(warehouse.policy.calendar.ramp_start)
    outcomes = warehouse[fulfilment.order_deliveries].select(
        "order_id", "carrier_code", "delivered_ts", "total_lifecycle_hours"
    )
    method = null_to_unknown("delivery_method")
    carrier = null_to_unknown("carrier_code")
    features = {
        "method": method,
        "carrier": carrier,
        "lane": concat_ws("/", method, carrier),
        "from_seller": col("seller_id").isNotNull(),
        "has_promo": ~is_blank("promo_code"),
        "weekday": weekday("order_date"),
        "time_of_day": _quarter_of_day("placed_ts"),
        "basket_size": _log2_bucket(array_size("order_lines")),
    }
    examples = materialise(
        warehouse[sales.placed_orders]
        .join(outcomes, "order_id")
        .select(
            "order_id",
            *alias_columns(
                is_late=col("total_lifecycle_hours")
                > warehouse.policy.delivery_promise_hours,
                placed_after=col("placed_ts") >= cutoff,
                delivered_after=col("delivered_ts") >= cutoff,
                **features,
            ),
        )
    ).dropna(subset="is_late")
    training = examples.filter(~col("placed_after") & ~col("delivered_after"))
    scored = fit_and_score(
        training,
        examples.filter("placed_after"),
        list(features),
        "is_late",
        "late_probability",
    )
    return scored.select("order_id", "is_late", "late_probability")


def learn_cart_abandonment(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Predict the probability of cart abandonment from features known at the first cart event.

    The model is trained on sessions that started within the baseline and scores later sessions.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    policy = warehouse.policy
    events = warehouse[clickstream.page_events]
    event_sort_key = struct(*clickstream.EVENT_ORDER)
    first_cart = F.min(when(clickstream.is_event(*policy.events.cart), event_sort_key))
    sessions = clickstream.summarise_sessions(events, policy, first_cart=first_cart)
    cart_sessions = materialise(sessions.filter("has_cart"))
    step_counts = (
        lookup(
            events,
            cart_sessions.select("session_id", "first_cart"),
            "session_id",
            "inner",
        )
        .filter(event_sort_key <= col("first_cart"))
        .groupBy("session_id")
        .agg(*alias_columns(steps=count("*"), signed_in_steps=count("customer_id")))
    )
    features = {
        "device": null_to_unknown("device_type"),
        "campaign": null_to_unknown("utm_campaign"),
        "is_signed_in": col("signed_in_steps") > 0,
        "steps_to_cart": _log2_bucket(col("steps")),
        "time_to_cart": _log2_bucket(
            seconds_between("started_ts", "first_cart.event_ts")
        ),
        "time_of_day": _quarter_of_day("started_ts"),
    }
    examples = materialise(
        cart_sessions.join(step_counts, "session_id").select(
            "session_id",
            *alias_columns(
                is_abandoned=~col("has_purchase"),
                began_after=col("session_date") >= policy.calendar.ramp_start,
                **features,
            ),
        )
    )
    training = examples.filter(~col("began_after"))
    scoring = examples.filter("began_after")
    scored = fit_and_score(
        training, scoring, list(features), "is_abandoned", "abandon_probability"
    )
    return scored.select("session_id", "is_abandoned", "abandon_probability")
