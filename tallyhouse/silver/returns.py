"""Silver tables for product returns: return requests, goods received and refunds paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    lit,
    trunc,
    when,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import first_match, is_true, alias_columns
from tallyhouse.functions.numbers import MONEY_TYPE, null_to_zero
from tallyhouse.functions.times import parse_time_text, utc_date
from tallyhouse.operators.frames import explode_with_position, union_with_label
from tallyhouse.operators.governance import CLASSIFICATION_COLUMN, Rule
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.silver import reasons, sales


def zero_uninspected_restock() -> Rule:
    """Zero the restocked quantity of goods pending inspection, as they are not yet sellable."""
    return Rule(
        reasons.UNINSPECTED_RESTOCK,
        matches=(col("inspection_status") == "PENDING") & (col("restocked_qty") > 0),
        method="ZEROED_RESTOCK_PRE_INSPECTION",
        corrects={"restocked_qty": 0},
    )


def relabel_open_boxes() -> Rule:
    """Correct the condition to ``OPEN_BOX`` for opened goods that were restocked as new."""
    was_opened = col("condition_on_receipt") == "OPENED"
    return Rule(
        reasons.OPEN_BOX_AS_NEW,
        matches=was_opened & (col("restocked_as_condition") == "NEW"),
        method="CORRECTED_CONDITION_OPEN_BOX",
        corrects={"restocked_as_condition": "OPEN_BOX"},
    )


def recognise_refund_period() -> Rule:
    """Recognise a later partial refund in the month paid, to avoid restating the sale month."""
    is_after_sale_month = col("recognised_month") > col("sale_month")
    return Rule(
        reasons.REFUND_PERIOD,
        matches=is_after_sale_month & (col("refund_amount") < col("paid_amount")),
        method="RECOGNISE_IN_RETURN_PERIOD",
        marks={CLASSIFICATION_COLUMN: "RECOGNISE_IN_RETURN_PERIOD"},
    )


def _utc_month(timestamp: Column) -> Column:
    return trunc(utc_date(timestamp), "month")


def _sum_refunds(refunds: Column) -> Column:
    return aggregate(
        array_compact(refunds["refund_amount"]),
        lit(None).cast(MONEY_TYPE),
        lambda acc, amount: (null_to_zero(acc) + amount).cast(MONEY_TYPE),
    )


@silver_table(reads=[bronze.rr_returns], grain=["return_id"])
def return_requests(returns: DataFrame, policy: Policy) -> DataFrame:
    """Add request and receipt dates, the original sales channel and the total refund to returns."""
    sold_online = col("order_id").isNotNull()
    sold_in_store = col("txn_id").isNotNull()
    return returns.withColumns(
        {
            "request_date": utc_date(
                parse_time_text("request_time", policy.time_formats)
            ),
            "receipt_ts": parse_time_text("receipt_time", policy.time_formats),
            "original_channel": first_match(
                [(sold_online, sales.WEB_CHANNEL), (sold_in_store, sales.STORE_CHANNEL)]
            ),
            "is_boris_return": is_true(
                sold_online & (col("return_channel") == "STORE")
            ),
            "refund_amount": _sum_refunds(col("refunds")),
        }
    ).withColumn("receipt_date", utc_date("receipt_ts"))


@governed_table(
    reads=[return_requests],
    grain=["return_id"],
    rules=[zero_uninspected_restock, relabel_open_boxes],
)
def return_receipts(returns: DataFrame) -> DataFrame:
    """Select the receipt, inspection and restocking details of each return."""
    return returns.select(
        "return_id",
        "sku",
        "receipt_ts",
        "inspection_status",
        "condition_on_receipt",
        "restocked_as_condition",
        "restocked_qty",
    )


@silver_table(
    reads=[return_requests, sales.placed_orders, sales.timed_receipts],
    grain=["return_id"],
)
def returned_sales(
    returns: DataFrame, orders: DataFrame, receipts: DataFrame, policy: Policy
) -> DataFrame:
    """Join each return to its sale and split its revenue impact between sale and return periods."""
    customer_id = when(sales.is_guest(policy), sales.guest_id()).otherwise(
        col("customer_id")
    )
    web_sale_cols = alias_columns(
        sale_id="order_id",
        sale_date="order_date",
        customer_id=customer_id,
        is_guest=sales.is_guest(policy),
    )
    store_sale_cols = alias_columns(sale_id="txn_id", is_guest=lit(False))
    sales_by_channel = {
        sales.WEB_CHANNEL: orders.select(*web_sale_cols, "delivery_method"),
        sales.STORE_CHANNEL: receipts.select(
            *store_sale_cols, "sale_date", "customer_id"
        ),
    }
    keyed_returns = returns.withColumn("sale_id", coalesce("order_id", "txn_id"))
    later_refunds = F.filter(
        "refunds", lambda refund: _utc_month(refund["refunded_at"]) > col("sale_month")
    )
    original_period_impact = null_to_zero("refund_amount") - col(
        "revenue_impact_return_period"
    )
    return (
        lookup(
            keyed_returns,
            union_with_label(sales_by_channel, "original_channel"),
            ["sale_id", "original_channel"],
        )
        .withColumn("sale_month", trunc("sale_date", "month"))
        .withColumn(
            "revenue_impact_return_period", null_to_zero(_sum_refunds(later_refunds))
        )
        .withColumn(
            "revenue_impact_original_period", original_period_impact.cast(MONEY_TYPE)
        )
    )


@governed_table(
    reads=[returned_sales],
    grain=["return_id", "refund_no"],
    rules=[recognise_refund_period],
)
def refunds(returns: DataFrame) -> DataFrame:
    """Explode refunds and allocate each to its sale month or, if paid later, its payment month."""
    detail_cols = [
        "return_id",
        "original_channel",
        "sale_id",
        "sale_month",
        "sku",
        "paid_amount",
    ]
    is_after_sale_month = col("recognised_month") > col("sale_month")
    amount = null_to_zero("refund_amount")
    return (
        explode_with_position(
            returns.select(*detail_cols, "refunds"), "refunds", "refund_no"
        )
        .withColumn("refund_date", utc_date("refunded_at"))
        .withColumn("recognised_month", _utc_month(col("refunded_at")))
        .withColumns(
            {
                "revenue_impact_original_period": when(
                    is_after_sale_month, 0
                ).otherwise(amount),
                "revenue_impact_return_period": when(
                    is_after_sale_month, amount
                ).otherwise(0),
            }
        )
    )
