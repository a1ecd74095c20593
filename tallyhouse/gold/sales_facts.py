"""Fact tables for sales, payments, deliveries and returns.

Dimension keys are hashed from natural keys instead of looked up; only the version keys of sale
lines require a dimension join. Facts also retain the natural keys and the Silver measure names, so
an analysis can run on either layer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.keys import surrogate_keys
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.times import utc_date
from tallyhouse.gold.dimensions import dim_customer, dim_product
from tallyhouse.gold.members import version_keys, version_start, with_version
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    CONFIRMED,
    REASON_COLUMN,
    UNRELIABLE,
    certainty_literal,
    has_reason,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.standardise import with_code_attributes
from tallyhouse.plans.tables import gold_table
from tallyhouse.policy import Policy
from tallyhouse.silver import (
    catalogue,
    clickstream,
    fulfilment,
    reasons,
    returns,
    sales,
)


def _web_order_keys() -> list[Column]:
    return surrogate_keys(
        date_key="order_date",
        customer_key="customer_id",
        seller_key="seller_id",
        promotion_key=when(~is_blank("promo_code"), col("promo_code")),
        delivery_method_key="delivery_method",
        channel_key=lit(sales.WEB_CHANNEL),
    )


def _receipt_keys() -> list[Column]:
    return surrogate_keys(
        date_key="sale_date",
        store_key="store_id",
        customer_key="customer_id",
        payment_method_key="payment_method",
        channel_key=lit(sales.STORE_CHANNEL),
    )


def _select_attributions(campaign_orders: DataFrame) -> DataFrame:
    attribution_cols = alias_columns(
        campaign_attribution=CLASSIFICATION_COLUMN, attribution_confidence="confidence"
    )
    return campaign_orders.select("order_id", *attribution_cols)


def with_cost_of_goods(
    lines: DataFrame, products: DataFrame, *attributes: Column
) -> DataFrame:
    """Add ``cogs_amount`` to receipt lines using the product version valid at the time of sale."""
    with_unit_cost = with_version(
        lines, products, "sku", "txn_ts", "standard_cost", *attributes
    )
    cost = col("quantity") * col("standard_cost")
    return with_unit_cost.withColumn("cogs_amount", cost.cast(MONEY_TYPE))


@gold_table(
    reads=[sales.receipt_lines, dim_product, dim_customer],
    grain=["txn_id", "line_id"],
    dated_by="sale_date",
)
def fact_store_sale_line(
    lines: DataFrame, products: DataFrame, customers: DataFrame, policy: Policy
) -> DataFrame:
    """One row per receipt line, with standard-rate tax and cost of goods at the time of sale."""
    with_cogs = with_cost_of_goods(lines, products, version_start("product"))
    versioned = with_version(
        with_cogs, customers, "customer_id", "txn_ts", version_start("customer")
    )
    return versioned.select(
        "txn_id",
        "line_id",
        "sale_date",
        col("txn_ts").alias("sale_ts"),
        "store_id",
        "customer_id",
        "sku",
        *_receipt_keys(),
        *surrogate_keys(product_key="sku"),
        *version_keys(is_guest=lit(False)),
        "quantity",
        "gross_amount",
        "discount_amount",
        "net_amount",
        (col("net_amount") * lit(policy.tax_rate)).cast(MONEY_TYPE).alias("tax_amount"),
        "cogs_amount",
        certainty_literal(CONFIRMED),
    )


@gold_table(reads=[sales.pos_transactions], grain=["txn_id"], dated_by="sale_date")
def fact_pos_transaction(receipts: DataFrame) -> DataFrame:
    """One row per receipt, with its total, tax, tax-exclusive amount and confirmed revenue."""
    return receipts.select(
        "txn_id",
        "sale_date",
        *_receipt_keys(),
        "status_code",
        "total_incl_tax",
        (col("total_incl_tax") - col("amount_excl_tax"))
        .cast(MONEY_TYPE)
        .alias("tax_amount"),
        "amount_excl_tax",
        "confirmed_excl_tax",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[
        sales.ec_orders,
        fulfilment.order_fulfilment,
        clickstream.campaign_orders,
        dim_product,
        dim_customer,
    ],
    grain=["order_id", "line_id"],
    dated_by="order_date",
)
def fact_ecommerce_order_line(
    orders: DataFrame,
    fulfilled: DataFrame,
    campaign_orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per web order line, with both gross value and confirmed revenue."""
    headers = (
        with_version(
            orders, customers, "customer_id", "placed_ts", version_start("customer")
        )
        .join(fulfilled.select("order_id", "payment_method"), "order_id", "left")
        .join(_select_attributions(campaign_orders), "order_id", "left")
    )
    lines = (
        sales.explode_order_lines(headers)
        .transform(with_version, products, "sku", "placed_ts", version_start("product"))
        .select(
            "*",
            *_web_order_keys(),
            *surrogate_keys(payment_method_key="payment_method"),
        )
    )
    return lines.select(
        "order_id",
        "line_id",
        "order_date",
        col("placed_ts").alias("sale_ts"),
        "sku",
        "date_key",
        *surrogate_keys(product_key="sku"),
        "customer_key",
        "seller_key",
        "promotion_key",
        "delivery_method_key",
        "channel_key",
        "payment_method_key",
        *version_keys(is_guest=has_reason(reasons.PLACEHOLDER_CUSTOMER)),
        "order_status",
        "quantity",
        "line_subtotal_excl_tax",
        "confirmed_revenue_excl_tax",
        "campaign_attribution",
        "attribution_confidence",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[sales.ec_orders, clickstream.campaign_orders],
    grain=["order_id"],
    dated_by="order_date",
)
def fact_ec_order(orders: DataFrame, campaign_orders: DataFrame) -> DataFrame:
    """One row per web order, with tax, confirmed revenue and any campaign attribution."""
    return orders.join(
        _select_attributions(campaign_orders), "order_id", "left"
    ).select(
        "order_id",
        "order_date",
        *_web_order_keys(),
        "order_status",
        "subtotal_excl_tax",
        "tax_amount",
        "confirmed_subtotal",
        "campaign_attribution",
        "attribution_confidence",
        CERTAINTY_COLUMN,
    )


@gold_table(reads=[fulfilment.payments], grain=["event_id"], dated_by="payment_date")
def fact_payment(payments: DataFrame) -> DataFrame:
    """One row per gateway event, with charged and refunded amounts and reversal liability."""

    def amount_if(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("amount")).otherwise(0)

    return payments.withColumn("payment_date", utc_date("event_ts")).select(
        "event_id",
        "order_id",
        "payment_date",
        *surrogate_keys(date_key="payment_date", payment_method_key="payment_method"),
        *alias_columns(
            payment_status="event_type",
            charged_amount=amount_if("CAPTURED"),
            refunded_amount=amount_if("REFUNDED"),
        ),
        "reversal_liability",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[fulfilment.order_fulfilment], grain=["order_id"], dated_by="order_date"
)
def fact_order_fulfilment(orders: DataFrame) -> DataFrame:
    """Accumulating snapshot: one row per web order, with milestones and the hours between them.

    A corrected delivery time is reflected in the certainty column. The reason code only covers
    unconfirmed pickups.
    """
    is_unconfirmed = has_reason(reasons.PICKUP_UNCONFIRMED)
    return fulfilment.with_milestone_durations(orders).select(
        "order_id",
        "order_date",
        "delivery_method",
        *surrogate_keys(
            placed_date_key="order_date",
            captured_date_key=utc_date("captured_ts"),
            picked_date_key=utc_date("picked_ts"),
            delivered_date_key=utc_date("delivered_ts"),
            customer_key="customer_id",
            delivery_method_key="delivery_method",
            channel_key=lit(sales.WEB_CHANNEL),
        ),
        "placed_ts",
        "captured_ts",
        "picked_ts",
        "delivered_ts",
        "placed_to_captured_hours",
        "picked_to_delivered_hours",
        "total_lifecycle_hours",
        "collection_unconfirmed",
        when(is_unconfirmed, reasons.PICKUP_UNCONFIRMED).alias(REASON_COLUMN),
        CLASSIFICATION_COLUMN,
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[fulfilment.shipments, sales.placed_orders, catalogue.code_lists],
    grain=["shipment_id"],
    dated_by="order_date",
)
def fact_delivery(
    shipments: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """One row per shipment, with SLA metrics. Unreliable delivery times are treated as null."""
    order_lookup = orders.select(
        col("order_number").alias("order_ref"),
        "order_id",
        "order_date",
        "delivery_method",
    )
    delivery_date = when(col(CERTAINTY_COLUMN) != UNRELIABLE, utc_date("delivered_ts"))
    delivery_days = datediff(delivery_date, "order_date")
    delta_days = delivery_days - col("sla_max_days")
    shipments_with_sla = with_code_attributes(
        lookup(shipments, order_lookup, "order_ref"),
        "delivery_method",
        codes,
        "DELIVERY_METHOD",
        sla_max_days="sla_max_days",
    )
    return shipments_with_sla.select(
        "shipment_id",
        "order_id",
        "order_date",
        *surrogate_keys(
            placed_date_key="order_date",
            delivered_date_key=delivery_date,
            delivery_method_key="delivery_method",
        ),
        "carrier_code",
        "sla_max_days",
        *alias_columns(
            delivery_days=delivery_days, delta_days=delta_days, sla_met=delta_days <= 0
        ),
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[returns.returned_sales, catalogue.code_lists],
    grain=["return_id"],
    dated_by="request_date",
)
def fact_return_line(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per returned product, with refunds split by period and the party at fault."""
    requests_with_fault = with_code_attributes(
        requests, "reason_code", codes, "RETURN_REASON", fault="parent_code"
    )
    return requests_with_fault.select(
        "return_id",
        "original_channel",
        "is_boris_return",
        "request_date",
        "receipt_date",
        *surrogate_keys(
            return_request_date_key="request_date",
            return_receipt_date_key="receipt_date",
            product_key="sku",
            store_key="store_id",
            channel_key="original_channel",
            return_reason_key="reason_code",
            listing_condition_key="condition_on_receipt",
            customer_key="customer_id",
            delivery_method_key="delivery_method",
        ),
        "quantity",
        "refund_amount",
        "revenue_impact_original_period",
        "revenue_impact_return_period",
        "fault",
        certainty_literal(CONFIRMED),
    )


@gold_table(
    reads=[returns.refunds], grain=["return_id", "refund_no"], dated_by="refund_date"
)
def fact_refund(refunds: DataFrame) -> DataFrame:
    """One row per refund, with its revenue impact on the sale period and the return period."""
    return refunds.select(
        "return_id",
        "refund_no",
        "refund_date",
        *surrogate_keys(
            date_key="refund_date", product_key="sku", channel_key="original_channel"
        ),
        "refund_amount",
        "sale_month",
        "recognised_month",
        "revenue_impact_original_period",
        "revenue_impact_return_period",
        REASON_COLUMN,
        CLASSIFICATION_COLUMN,
        CERTAINTY_COLUMN,
    )
