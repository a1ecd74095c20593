"""Streaming jobs. They reuse the Silver transformations, so their results match a batch build."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import first_match, is_true, alias_columns
from tallyhouse.functions.numbers import null_to_zero, sum_money_or_zero
from tallyhouse.functions.text import is_blank, null_to_unknown
from tallyhouse.operators.frames import union_by_name, union_with_label
from tallyhouse.operators.governance import CERTAINTY_COLUMN, apply_rules
from tallyhouse.silver import fulfilment, inventory, sales
from tallyhouse.silver.clickstream import in_shop_session, is_event
from tallyhouse.streaming.repeats import deduplicate_stream
from tallyhouse.streaming.runner import StreamingJob, StreamOptions


def stream_inventory_ledger(
    spark: SparkSession, source_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Append raw stock movements to Bronze and maintain deduplicated daily totals."""
    keys = ["node_type", "node_id", "sku", "movement_date"]
    with StreamingJob("inventory_ledger", spark, source_dir, **options) as job:
        ledger = bronze.inventory_movements
        job.append("bronze", job.read_with_lineage(ledger))
        deduplicated = deduplicate_stream(job.read(ledger), ledger.grain)
        movements = inventory.standardise_movements(
            deduplicated, job.warehouse[bronze.ref_codes]
        )
        measures = {
            "movement_count": lit(1).cast("long"),
            "net_quantity": null_to_zero("quantity_delta"),
            "unreferenced_picks": is_true(inventory.is_unreferenced_pick()).cast(
                "long"
            ),
        }
        entries = movements.withColumns(
            {"sku": null_to_unknown("sku"), **measures}
        ).select(*keys, *measures)
        table = job.upsert(
            "daily_totals", entries, keys, dict.fromkeys(measures, F.sum)
        )
    return table.read()


def stream_order_milestones(
    spark: SparkSession, source_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Upsert each order's payment, pickup and delivery times, quarantining invalid events.

    The streaming state holds uncorrected timestamps. Clock drift is corrected only in the output,
    so a late-arriving event can undo a correction.
    """
    milestones = ["captured_ts", "picked_ts", "delivered_ts"]
    quarantine_rules = [
        (is_blank("order_ref"), "BLANK_REFERENCE"),
        (col("event_ts").isNull(), "UNREADABLE_TIME"),
    ]
    with StreamingJob("order_milestones", spark, source_dir, **options) as job:
        events = fulfilment.timed_events(
            job.read_with_lineage(bronze.order_events), policy=job.policy
        )
        flagged_events = events.withColumn(
            "quarantine_reason", first_match(quarantine_rules)
        )
        job.append("quarantine", flagged_events.dropna(subset="quarantine_reason"))

        raw_milestones = (
            events.filter(~is_blank("order_ref"))
            .groupBy("order_ref")
            .agg(*(fulfilment.milestone_time(name) for name in milestones))
        )
        corrected = apply_rules(
            raw_milestones, [fulfilment.fix_clock_drift(job.policy)]
        )
        table = job.upsert(
            "milestones",
            corrected.select("order_ref", *milestones, CERTAINTY_COLUMN),
            ["order_ref"],
        )
    return table.read()


def stream_abandoned_carts(
    spark: SparkSession, source_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Track sessions with cart events but no purchase, allowing for arbitrarily late purchases."""
    with StreamingJob("abandoned_carts", spark, source_dir, **options) as job:
        event_types = job.policy.events
        events = job.read(bronze.web_events).filter(in_shop_session())
        events = events.select("session_id", "event_id", "event_type_code", "event_ts")
        is_cart = is_true(is_event(*event_types.cart))
        # Only cart events are counted, so other event types do not need deduplication.
        deduplicated = union_by_name(
            [
                deduplicate_stream(events.filter(is_cart), ["event_id"]),
                events.filter(~is_cart),
            ]
        )
        aggregations = {
            "first_cart_ts": (F.min, when(is_cart, col("event_ts"))),
            "last_event_ts": (F.max, col("event_ts")),
            "cart_events": (F.sum, is_cart.cast("long")),
            "reached_checkout": (bool_or, is_true(is_event(*event_types.checkout))),
            "has_purchase": (bool_or, is_true(is_event(*event_types.purchase))),
        }
        table = job.upsert(
            "sessions",
            deduplicated.select(
                "session_id",
                *(expr.alias(name) for name, (_, expr) in aggregations.items())
            ),
            ["session_id"],
            {name: agg_func for name, (agg_func, _) in aggregations.items()},
        )
    is_abandoned = (col("cart_events") > 0) & ~col("has_purchase")
    return table.read().filter(is_abandoned).drop("has_purchase")


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain daily gross and confirmed revenue per channel, quarantining undated sales."""
    keys = ["channel", "sale_date"]
    with StreamingJob("daily_revenue", spark, source_dir, **options) as job:
        orders = sales.placed_orders(
            job.read_with_lineage(bronze.ec_orders), policy=job.policy
        )
        receipts = sales.timed_receipts(
            job.read_with_lineage(bronze.pos_transactions), policy=job.policy
        )
        undated_sales = {
            sales.WEB_CHANNEL: orders.filter(col("placed_ts").isNull()),
            sales.STORE_CHANNEL: receipts.filter(col("txn_ts").isNull()),
        }
        job.append("quarantine", union_with_label(undated_sales, "channel"))

        coded_orders = sales.coded_orders(orders, job.warehouse[bronze.ref_codes])
        lines = sales.conform_lines(
            sales.explode_order_lines(coded_orders, keep_empty=True),
            sales.explode_receipt_lines(receipts, keep_empty=True),
            keep=["line_id"],
        )
        is_first_line = null_to_zero("line_id") <= 1
        totals = (
            lines.dropna(subset="sale_date")
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    sale_count=count_if(is_first_line),
                    gsv=sum_money_or_zero("gross"),
                    ncr=sum_money_or_zero("net"),
                )
            )
        )
        table = job.upsert("daily_totals", totals, keys)
    return table.read()
