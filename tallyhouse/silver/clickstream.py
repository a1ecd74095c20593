"""Silver tables for web shop clickstream events, sessions and order attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, shiftright, struct, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.frames import distinct_in_bundles
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    CONFIRMED,
    INFERRED,
    Rule,
)
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.operators.temporal_joins import asof_join
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.session import materialise
from tallyhouse.silver import reasons, sales

# Session-level columns, taken from the session's first event.
SESSION_ATTRIBUTES = ("visitor_id", "customer_id", "utm_campaign", "device_type")
EVENT_ORDER = ("event_ts", "event_id")

# Deduplicate each session in buckets of 16,384 event ids to limit skew, e.g. from crawlers.
_ID_BITS_PER_BUCKET = 14


def is_event(*event_types: str) -> Column:
    """Return whether a clickstream event has one of the given types."""
    return col("event_type_code").isin(*event_types)


def any_event(*event_types: str) -> Column:
    """Return an aggregate that is true if any event in the group has one of the given types."""
    return is_true(bool_or(is_event(*event_types)))


def in_shop_session() -> Column:
    """Return whether a raw clickstream event belongs to a web shop session."""
    return (col("site") == "SHOP") & col("session_id").isNotNull()


def attribute_to_campaign(policy: Policy) -> Rule:
    """Attribute an order with no promo code to the campaign only if it follows a tagged session."""
    is_attributed = col("attributed_session_id").isNotNull()
    classification = when(is_attributed, "ATTRIBUTED").otherwise("UNATTRIBUTED")
    return Rule(
        reasons.CAMPAIGN_ATTRIBUTION,
        matches=lit(True),
        method=classification,
        marks={
            CLASSIFICATION_COLUMN: classification,
            CERTAINTY_COLUMN: when(is_attributed, INFERRED).otherwise(CONFIRMED),
            "confidence": when(is_attributed, policy.attribution_confidence),
        },
        settles=is_attributed,
    )


@silver_table(reads=[bronze.web_events], grain=["event_id"], is_costly=True)
def page_events(events: DataFrame) -> DataFrame:
    """Return deduplicated web shop events."""
    id_bucket = shiftright("event_id", _ID_BITS_PER_BUCKET)
    return (
        events.filter(col("site") == "SHOP")
        .select(
            "session_id", *EVENT_ORDER, "event_type_code", "sku", *SESSION_ATTRIBUTES
        )
        .transform(
            distinct_in_bundles, ["session_id", *SESSION_ATTRIBUTES], cut_by=[id_bucket]
        )
        .withColumn("event_date", utc_date("event_ts"))
    )


@silver_table(reads=[bronze.web_events], grain=["session_id"])
def sessions(events: DataFrame, policy: Policy) -> DataFrame:
    """Return each session's start attributes and funnel flags. Duplicate events have no effect."""
    return summarise_sessions(events.filter(in_shop_session()), policy)


def summarise_sessions(
    events: DataFrame, policy: Policy, **measures: Column
) -> DataFrame:
    """Aggregate shop events to one row per session, including any additional ``measures``."""
    sort_columns = alias_columns(started_ts="event_ts", first_event_id="event_id")
    aggregations = alias_columns(
        first_event=F.min(struct(*sort_columns, *SESSION_ATTRIBUTES)),
        has_cart=any_event(*policy.events.cart),
        has_checkout=any_event(*policy.events.checkout),
        has_purchase=any_event(*policy.events.purchase),
        **measures,
    )
    return (
        events.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(*aggregations)
        .select(
            "*",
            "first_event.*",
            utc_date("first_event.started_ts").alias("session_date"),
        )
        .drop("first_event")
    )


@silver_table(reads=[sessions], grain=["session_id"])
def session_starts(sessions: DataFrame) -> DataFrame:
    """Materialise each session's visitor, start time and UTM tag, which attribution reads twice."""
    return materialise(
        sessions.select("session_id", "visitor_id", "started_ts", "utm_campaign")
    )


@silver_table(reads=[sessions], grain=["session_id"])
def campaign_session_starts(sessions: DataFrame, policy: Policy) -> DataFrame:
    """Return :func:`session_starts` for sessions that started with the campaign's UTM tag."""
    return session_starts(sessions.filter(col("utm_campaign") == policy.campaign_tag))


def attribute_orders_to_sessions(
    orders: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Join each order to its visitor's latest session started within the attribution window."""
    candidate_sessions = sessions.select(
        "visitor_id",
        col("session_id").alias("bridged_session_id"),
        "started_ts",
        "utm_campaign",
    )
    return asof_join(
        orders,
        candidate_sessions,
        ["visitor_id"],
        "placed_ts",
        "started_ts",
        ties=["bridged_session_id"],
        tolerance=policy.attribution_window,
    )


def orders_to_attribute(orders: DataFrame, policy: Policy) -> DataFrame:
    """Return orders placed during the campaign without a promo code."""
    orders_without_promo = orders.filter(is_blank("promo_code"))
    return filter_to_phases(
        orders_without_promo, "order_date", [policy.calendar.campaign]
    )


def attribute_orders_to_campaign(
    orders: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Apply :func:`attribute_orders_to_sessions` to campaign-tagged sessions only.

    Filtering first prevents a later session without the campaign tag from taking precedence.
    """
    campaign_sessions = sessions.filter(col("utm_campaign") == policy.campaign_tag)
    return attribute_orders_to_sessions(
        orders, campaign_sessions, policy
    ).withColumnsRenamed(
        {"bridged_session_id": "attributed_session_id", "started_ts": "session_start"}
    )


@governed_table(
    reads=[sales.coded_orders, campaign_session_starts],
    grain=["order_id"],
    rules=[attribute_to_campaign],
)
def campaign_orders(
    orders: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Join campaign-period orders without a promo code to the preceding tagged session, if any."""
    eligible_orders = orders_to_attribute(orders, policy).select(
        "order_id",
        "visitor_id",
        "placed_ts",
        sales.zero_if_cancelled("subtotal_excl_tax").alias("confirmed_subtotal"),
    )
    attributed_orders = attribute_orders_to_campaign(eligible_orders, sessions, policy)
    return attributed_orders.withColumn("confidence", lit(None).cast("double"))
