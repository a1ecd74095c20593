"""Silver tables for web orders, store receipts and their lines, normalised to exclude tax."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.functions.numbers import MONEY_TYPE, null_to_zero
from tallyhouse.functions.times import parse_time_text, utc_date
from tallyhouse.operators.frames import explode_with_position, union_with_label
from tallyhouse.operators.governance import Rule
from tallyhouse.operators.standardise import normalise_codes
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import Policy
from tallyhouse.silver import reasons

WEB_CHANNEL = "EC"
STORE_CHANNEL = "STORE"


def is_cancelled(status_col: str = "order_status") -> Column:
    """Return whether the canonical status of a sale is ``CANCELLED``."""
    return col(status_col) == "CANCELLED"


def zero_if_cancelled(amount_col: str) -> Column:
    """Return the given web order amount, or 0 if the order was cancelled."""
    return when(is_cancelled(), 0).otherwise(col(amount_col))


def _zero_cancelled_revenue(status_col: str, revenue_col: str) -> Rule:
    return Rule(
        reasons.CANCELLED_IN_REVENUE,
        matches=is_cancelled(status_col) & (col(revenue_col) > 0),
        method="ZEROED_CANCELLED_REVENUE",
        corrects={revenue_col: 0},
    )


def zero_cancelled_orders() -> Rule:
    """Zero cancelled orders' revenue, which the source does not reverse. Gross value is kept."""
    return _zero_cancelled_revenue("order_status", "confirmed_subtotal")


def zero_cancelled_receipts() -> Rule:
    """Zero voided receipts' revenue, which the source does not reverse."""
    return _zero_cancelled_revenue("status_code", "confirmed_excl_tax")


def is_guest(policy: Policy) -> Column:
    """Return whether a raw web order or support case uses the shared guest placeholder ID."""
    return is_true(col("customer_id") == policy.guest_placeholder)


def guest_id() -> Column:
    """Build a guest customer ID from the session ID, falling back to the order number."""
    return concat(lit("GUEST-"), coalesce("session_id", "order_number"))


def rekey_guests(policy: Policy) -> Rule:
    """Assign a customer ID per guest session, as guest checkouts all share a real customer's ID."""
    return Rule(
        reasons.PLACEHOLDER_CUSTOMER,
        matches=is_guest(policy),
        method="REKEYED_GUEST_BUCKET",
        corrects={"customer_id": guest_id()},
    )


def normalise_tax_basis() -> Rule:
    """Flag tax-inclusive POS totals. Only ``amount_excl_tax`` can be summed with web amounts."""
    return Rule(
        reasons.TAX_BASIS_MISMATCH,
        matches=col("amount_excl_tax") != col("total_incl_tax"),
        method="NORMALISED_TAX_EXCLUSIVE",
    )


@silver_table(reads=[bronze.ec_orders], grain=["order_id"])
def placed_orders(orders: DataFrame, policy: Policy) -> DataFrame:
    """Add the parsed order timestamp and UTC order date to raw web orders."""
    parsed_orders = orders.withColumn(
        "placed_ts", parse_time_text("placed_time", policy.time_formats)
    )
    return parsed_orders.withColumn("order_date", utc_date("placed_ts"))


@silver_table(reads=[placed_orders, bronze.ref_codes], grain=["order_id"])
def coded_orders(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Map the status of each placed order to its canonical code."""
    return normalise_codes(orders, "order_status", codes, "EC_STATUS")


@governed_table(
    reads=[coded_orders],
    grain=["order_id"],
    rules=[zero_cancelled_orders, rekey_guests],
)
def ec_orders(orders: DataFrame) -> DataFrame:
    """Add confirmed revenue to web orders alongside their gross value."""
    return orders.withColumn("confirmed_subtotal", col("subtotal_excl_tax"))


def explode_order_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode web orders to one row per line, with the order columns and confirmed line revenue."""
    lines = explode_with_position(orders, "order_lines", "line_id", keep_empty)
    confirmed_revenue = zero_if_cancelled("line_subtotal_excl_tax")
    return lines.withColumn("confirmed_revenue_excl_tax", confirmed_revenue)


@silver_table(reads=[coded_orders], grain=["order_id", "line_id"])
def order_lines(orders: DataFrame) -> DataFrame:
    """Return the lines of all web orders, regardless of status."""
    return explode_order_lines(orders)


@silver_table(reads=[bronze.pos_transactions], grain=["txn_id"])
def timed_receipts(receipts: DataFrame, policy: Policy) -> DataFrame:
    """Add the parsed transaction timestamp and UTC sale date to raw store receipts."""
    parsed_receipts = receipts.withColumn(
        "txn_ts", parse_time_text("txn_time", policy.time_formats)
    )
    return parsed_receipts.withColumn("sale_date", utc_date("txn_ts"))


@governed_table(
    reads=[timed_receipts, bronze.ref_codes],
    grain=["txn_id"],
    rules=[zero_cancelled_receipts, normalise_tax_basis],
)
def pos_transactions(
    receipts: DataFrame, codes: DataFrame, policy: Policy
) -> DataFrame:
    """Build tax-exclusive receipt headers, using the standard rate where the tax amount is null."""
    total = col("total_incl_tax")
    fallback_excl_tax = (total / lit(1 + policy.tax_rate)).cast(MONEY_TYPE)
    excl_tax = coalesce((total - col("tax_amount")).cast(MONEY_TYPE), fallback_excl_tax)
    return (
        normalise_codes(receipts.drop("txn_lines"), "status_code", codes, "POS_STATUS")
        .withColumn("amount_excl_tax", excl_tax)
        .withColumn("confirmed_excl_tax", col("amount_excl_tax"))
    )


def explode_receipt_lines(receipts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode receipts to one row per line. Net is recomputed, as source totals can be wrong."""
    gross = (col("quantity") * col("unit_price")).cast(MONEY_TYPE)
    return (
        explode_with_position(receipts, "txn_lines", "line_id", keep_empty)
        .withColumns(
            {"gross_amount": gross, "discount_amount": null_to_zero("discount_amount")}
        )
        .withColumn(
            "net_amount",
            (col("gross_amount") - col("discount_amount")).cast(MONEY_TYPE),
        )
    )


@silver_table(reads=[timed_receipts], grain=["txn_id", "line_id"])
def receipt_lines(receipts: DataFrame) -> DataFrame:
    """Return the lines of all store receipts, regardless of status."""
    return explode_receipt_lines(
        receipts.drop("txn_time", "total_incl_tax", "tax_amount")
    )


def conform_lines(
    web: DataFrame, store: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union web and store lines as ``channel``, ``sale_date``, ``gross``, ``net`` plus ``keep``."""
    web_measures = alias_columns(
        sale_date="order_date",
        gross="line_subtotal_excl_tax",
        net="confirmed_revenue_excl_tax",
    )
    store_measures = alias_columns(
        sale_date="sale_date", gross="gross_amount", net="net_amount"
    )
    lines_by_channel = {
        WEB_CHANNEL: web.select(*web_measures, *keep),
        STORE_CHANNEL: store.select(*store_measures, *keep),
    }
    return union_with_label(lines_by_channel, "channel")


@silver_table(reads=[order_lines, receipt_lines])
def sale_lines(web: DataFrame, store: DataFrame) -> DataFrame:
    """Return all web and store sales lines in a common schema."""
    return conform_lines(web, store)
