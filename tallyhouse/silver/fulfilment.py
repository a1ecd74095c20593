"""Silver tables for web order fulfilment: payments, shipments and milestones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    inline,
    lit,
    min_by,
    timestamp_seconds,
    when,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.functions.text import normalise_code
from tallyhouse.functions.times import add_hours, hours_between, parse_time_text
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    INFERRED,
    UNRELIABLE,
    Rule,
    apply_rules,
)
from tallyhouse.operators.joins import join_on_business_key
from tallyhouse.operators.standardise import normalise_codes
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.silver import reasons, sales

PAYMENT_GATEWAY = "PG"
COURIER = "DC"

# Each order milestone is the earliest valid timestamp among its event types.
MILESTONES = {
    "captured_ts": ("CAPTURED",),
    "picked_ts": ("PICKED_UP",),
    "delivered_ts": ("DELIVERED", "BOPIS_COLLECTED"),
    "ready_ts": ("BOPIS_READY",),
    "collected_ts": ("BOPIS_COLLECTED",),
}


def earliest_event_time(*event_types: str) -> Column:
    """Return an aggregate for the earliest non-null timestamp among the given event types."""
    return F.min(when(col("event_type").isin(*event_types), col("event_ts")))


def milestone_time(name: str) -> Column:
    """Return an aggregate that computes one of :data:`MILESTONES` from an order's events."""
    return earliest_event_time(*MILESTONES[name]).alias(name)


def is_fulfilled_pickup() -> Column:
    """Return whether an order is an in-store pickup (BOPIS) with a delivered status."""
    return (col("delivery_method") == "BOPIS") & (col("order_status") == "DELIVERED")


def with_milestone_durations(orders: DataFrame) -> DataFrame:
    """Add the signed durations between an order's milestones, in hours."""
    return orders.withColumns(
        {
            "placed_to_captured_hours": hours_between("placed_ts", "captured_ts"),
            "picked_to_delivered_hours": hours_between("picked_ts", "delivered_ts"),
            "total_lifecycle_hours": hours_between("placed_ts", "delivered_ts"),
        }
    )


def hold_captures_on_cancelled_orders(policy: Policy) -> Rule:
    """Flag payments captured on cancelled orders as a reversal liability rather than revenue."""
    is_after_cancel = is_true(col("event_ts") > col("cancelled_ts"))
    condition = (col("event_type") == "CAPTURED") & sales.is_cancelled()
    return Rule(
        reasons.CAPTURED_AFTER_CANCELLATION,
        matches=(
            condition & is_after_cancel
            if policy.only_captures_after_cancellation
            else condition
        ),
        method="FLAGGED_REVERSAL_REQUIRED",
        marks={
            "reversal_liability": col("amount"),
            "strictly_after_cancel": is_after_cancel,
        },
    )


def fix_clock_drift(policy: Policy) -> Rule:
    """Correct delivery timestamps that precede pickup because of scanner clock drift.

    For drift within tolerance, delivery is imputed as pickup plus the assumed transit time.
    Larger drift is escalated for manual review.
    """
    within_tolerance = (
        hours_between("delivered_ts", "picked_ts") <= policy.max_clock_drift_hours
    )
    imputed_ts = add_hours("picked_ts", policy.assumed_transit_hours)
    return Rule(
        reasons.DELIVERED_BEFORE_SHIPPED,
        matches=col("delivered_ts") < col("picked_ts"),
        method=when(within_tolerance, "CORRECTED_DELIVERY_TS").otherwise(
            "ESCALATED_MANUAL_REVIEW"
        ),
        corrects={
            "delivered_ts": when(within_tolerance, imputed_ts).otherwise(
                col("delivered_ts")
            )
        },
        marks={
            CERTAINTY_COLUMN: when(within_tolerance, INFERRED).otherwise(UNRELIABLE)
        },
        settles=within_tolerance,
    )


def trust_unscanned_pickups() -> Rule:
    """Treat delivered pickups with no collection scan as fulfilled, as stores often miss it."""
    return Rule(
        reasons.PICKUP_UNCONFIRMED,
        matches=is_fulfilled_pickup() & ~col("has_collection_scan"),
        method="TREAT_AS_FULFILLED",
        marks={
            CLASSIFICATION_COLUMN: "TREAT_AS_FULFILLED",
            "collection_unconfirmed": True,
        },
    )


@silver_table(reads=[bronze.order_events])
def timed_events(events: DataFrame, policy: Policy) -> DataFrame:
    """Normalise order references and parse timestamps for gateway and courier events.

    Duplicate events are retained.
    """
    return events.withColumns(
        {
            "order_ref": normalise_code("order_ref"),
            "event_ts": parse_time_text("event_time", policy.time_formats),
        }
    )


@governed_table(
    reads=[timed_events, sales.coded_orders, bronze.ref_codes],
    grain=["event_id"],
    rules=[hold_captures_on_cancelled_orders],
)
def payments(events: DataFrame, orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Join deduplicated gateway events to orders by order reference, keeping unmatched events."""
    status_history = orders.select("order_number", inline("status_history"))
    cancellations = (
        normalise_codes(status_history, "status", codes, "EC_STATUS")
        .filter(sales.is_cancelled("status"))
        .groupBy("order_number")
        .agg(timestamp_seconds(F.min("status_epoch")).alias("cancelled_ts"))
    )
    order_headers = orders.select("order_number", "order_id", "order_status").join(
        cancellations, "order_number", "left"
    )
    return (
        events.filter(col("source_system") == PAYMENT_GATEWAY)
        .select(
            "event_id",
            "order_ref",
            "event_type",
            "event_ts",
            "payment_method",
            "amount",
        )
        .distinct()
        .transform(join_on_business_key, order_headers, "order_ref", "order_number")
        .withColumns(
            {
                "reversal_liability": lit(0).cast(MONEY_TYPE),
                "strictly_after_cancel": lit(False),
            }
        )
        .drop("order_number")
    )


@governed_table(reads=[timed_events], grain=["shipment_id"], rules=[fix_clock_drift])
def shipments(events: DataFrame) -> DataFrame:
    """Aggregate courier scans to one row per shipment."""
    return (
        events.filter(
            (col("source_system") == COURIER) & col("shipment_id").isNotNull()
        )
        .groupBy("shipment_id")
        .agg(
            *alias_columns(
                order_ref=F.min("order_ref"),
                carrier_code=F.min("carrier_code"),
                picked_ts=earliest_event_time("PICKED_UP"),
                delivered_ts=earliest_event_time("DELIVERED"),
            )
        )
    )


@silver_table(
    reads=[sales.placed_orders, timed_events], grain=["order_id"], is_costly=True
)
def order_timeline(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return web orders with uncorrected milestones and the first capture's payment method."""
    capture_id = when(col("event_type") == "CAPTURED", col("event_id"))
    milestones = events.groupBy(col("order_ref").alias("order_number")).agg(
        *(milestone_time(name) for name in MILESTONES),
        F.min("carrier_code").alias("carrier_code"),
        min_by("payment_method", capture_id).alias("payment_method"),
        bool_or(col("event_type") == "BOPIS_COLLECTED").alias("has_collection_scan"),
    )
    order_headers = orders.select(
        "order_number",
        "order_id",
        "seller_id",
        "order_status",
        "delivery_method",
        "placed_ts",
        "order_date",
        "customer_id",
        "session_id",
    )
    joined = order_headers.join(milestones, "order_number", "left")
    return joined.withColumn("has_collection_scan", is_true("has_collection_scan"))


@silver_table(reads=[order_timeline], grain=["order_id"])
def order_deliveries(timeline: DataFrame, policy: Policy) -> DataFrame:
    """Return order milestones and the durations between them, corrected for clock drift."""
    return with_milestone_durations(apply_rules(timeline, [fix_clock_drift(policy)]))


@governed_table(
    reads=[order_timeline, bronze.ref_codes],
    grain=["order_id"],
    rules=[sales.rekey_guests, fix_clock_drift, trust_unscanned_pickups],
)
def order_fulfilment(timeline: DataFrame, codes: DataFrame) -> DataFrame:
    """Return order milestones with the canonical order status and an audit trail of corrections."""
    normalised = normalise_codes(timeline, "order_status", codes, "EC_STATUS")
    return normalised.withColumn("collection_unconfirmed", lit(False))
