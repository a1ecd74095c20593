"""Funnel KPIs from browsing to delivery, within and across channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import rounded_mean
from tallyhouse.functions.times import SECONDS_PER_HOUR, add_hours, seconds_between
from tallyhouse.gold.engagement_facts import (
    fact_classified_listing_event,
    fact_web_page_event,
    fact_web_session,
)
from tallyhouse.gold.sales_facts import fact_order_fulfilment, fact_store_sale_line
from tallyhouse.marts.views import kpi_view, shared_aggregate
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.governance import INFERRED
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.policy import Policy
from tallyhouse.silver.clickstream import is_event

MAX_DAYS_FROM_VIEW_TO_PURCHASE = 2


@shared_aggregate(reads=[fact_web_session])
def cart_figures(sessions: DataFrame) -> DataFrame:
    """Return one row of session counts. Steps are counted independently due to tracking gaps."""
    return sessions.agg(
        *alias_columns(
            abandoned_numerator=count_if(col("has_cart") & ~col("has_purchase")),
            cart_sessions_denominator=count_if("has_cart"),
            purchase_numerator=count_if("has_purchase"),
            checkout_init_denominator=count_if("has_checkout"),
        )
    )


@shared_aggregate(reads=[fact_order_fulfilment])
def fulfilment_figures(orders: DataFrame, policy: Policy) -> DataFrame:
    """Return one row of fulfilment metrics. Pre-filter orders to report on one delivery method."""
    seconds_to_capture = seconds_between("placed_ts", "captured_ts")
    is_on_time = col("total_lifecycle_hours") <= policy.delivery_promise_hours
    return orders.agg(
        *alias_columns(
            avg_readiness_hours=rounded_mean(seconds_to_capture, per=SECONDS_PER_HOUR),
            readiness_orders=count(seconds_to_capture),
            on_time_numerator=count_if(is_on_time),
            delivered_denominator=count("delivered_ts"),
            failed_numerator=count_if(col("captured_ts").isNull()),
            attempts_denominator=count("*"),
        )
    )


def compute_contact_day_metrics(
    page_events: DataFrame, ad_events: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row counting dates with a product view, and those also with any seller contact."""
    dates = {
        True: page_events.dropna(subset="sku").select("event_date"),
        False: ad_events.filter(is_event(*policy.events.follow_up)).select(
            "event_date"
        ),
    }
    return (
        union_with_label(dates, "is_view")
        .groupBy("event_date")
        .agg(*alias_columns(has_view=F.max("is_view"), has_contact=~F.min("is_view")))
        .agg(
            *alias_columns(
                contact_followup_numerator=count_if(
                    col("has_view") & col("has_contact")
                ),
                product_view_days_denominator=count_if("has_view"),
            )
        )
    )


def compute_follow_up_metrics(
    page_events: DataFrame, ad_events: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row counting product-view sessions, and those with a contact within 24 hours.

    A view has a follow-up if and only if the visitor's last contact that day is at or after the
    view, or their first contact the next day is within 24 hours of it. Two timestamps per visitor
    and date are therefore enough, which avoids a view-to-contact join explosion for crawlers.
    """
    same_and_previous_date = array("event_date", date_sub("event_date", 1))
    contact_bounds = (
        ad_events.filter(is_event(*policy.events.follow_up))
        .select("visitor_id", "event_ts", posexplode(same_and_previous_date))
        .groupBy("visitor_id", col("col").alias("event_date"))
        .agg(
            F.max(when(col("pos") == 0, col("event_ts"))).alias("last_that_date"),
            F.min(when(col("pos") == 1, col("event_ts"))).alias("first_next_date"),
        )
    )
    has_follow_up = (col("last_that_date") >= col("event_ts")) | (
        col("first_next_date") <= add_hours("event_ts", 24)
    )
    product_views = page_events.dropna(subset=["sku", "session_id"])
    return (
        lookup(product_views, contact_bounds, ["visitor_id", "event_date"])
        .groupBy("session_id")
        .agg(bool_or(has_follow_up).alias("is_followed"))
        .agg(
            *alias_columns(
                followed_sessions=count_if("is_followed"), view_sessions=count("*")
            )
        )
    )


@kpi_view(reads=[cart_figures])
def cart_abandonment_rate(figures: DataFrame) -> DataFrame:
    """Sessions with a cart but no purchase, out of all sessions with a cart."""
    return figures.select("abandoned_numerator", "cart_sessions_denominator")


@kpi_view(reads=[cart_figures])
def checkout_conversion_rate(figures: DataFrame) -> DataFrame:
    """Sessions with a purchase, relative to sessions with a tracked checkout start."""
    return figures.select("purchase_numerator", "checkout_init_denominator")


@kpi_view(
    reads=[fact_web_page_event, fact_web_session, fact_store_sale_line], level=INFERRED
)
def browse_online_buy_in_store_rate(
    events: DataFrame, sessions: DataFrame, store_lines: DataFrame, policy: Policy
) -> DataFrame:
    """Products a signed-in customer viewed and bought in store that day or within two days."""
    join_keys = ["customer_id", "sku"]
    phases = policy.calendar.phases
    product_views = events.select("session_id", "sku", "event_date").dropna().distinct()
    customer_sessions = sessions.select("session_id", "customer_id").dropna()
    customer_views = lookup(
        filter_to_phases(product_views, "event_date", phases),
        customer_sessions,
        "session_id",
        "inner",
    )

    purchases = store_lines.dropna(subset=join_keys).select(*join_keys, "sale_date")
    lag_days = explode(lit(list(range(MAX_DAYS_FROM_VIEW_TO_PURCHASE + 1))))
    min_purchase_lags = (
        filter_to_phases(purchases, "sale_date", phases)
        .withColumn("wait", lag_days)
        .groupBy(*join_keys, date_sub("sale_date", col("wait")).alias("event_date"))
        .agg(F.min("wait").alias("wait"))
    )
    return (
        lookup(customer_views, min_purchase_lags, [*join_keys, "event_date"])
        .groupBy(*join_keys)
        .agg(F.min("wait").alias("wait"))
        .agg(
            *alias_columns(
                browse_buy_numerator=count_if(col("wait") == 0),
                browse_buy_within_two_days=count("wait"),
                browse_denominator=count("*"),
            )
        )
    )


@kpi_view(reads=[fact_web_page_event, fact_classified_listing_event], level=INFERRED)
def browse_online_contact_classified_rate(
    page_events: DataFrame, ad_events: DataFrame, policy: Policy
) -> DataFrame:
    """Dates with a product view and a classifieds seller contact, out of all dates with a view."""
    return compute_contact_day_metrics(page_events, ad_events, policy)


@kpi_view(reads=[fulfilment_figures])
def bopis_pickup_readiness_time(figures: DataFrame) -> DataFrame:
    """Mean hours from placement to payment capture, when an order of any type can be prepared."""
    return figures.select("avg_readiness_hours", "readiness_orders")


@kpi_view(reads=[fulfilment_figures])
def on_time_delivery_rate(figures: DataFrame) -> DataFrame:
    """Orders delivered within the promised time, out of all delivered orders."""
    return figures.select("on_time_numerator", "delivered_denominator")


@kpi_view(reads=[fulfilment_figures])
def payment_failure_rate(figures: DataFrame) -> DataFrame:
    """Orders whose payment was never captured, out of all orders."""
    return figures.select("failed_numerator", "attempts_denominator")


VIEWS = (
    cart_abandonment_rate,
    checkout_conversion_rate,
    browse_online_buy_in_store_rate,
    browse_online_contact_classified_rate,
    bopis_pickup_readiness_time,
    on_time_delivery_rate,
    payment_failure_rate,
)
