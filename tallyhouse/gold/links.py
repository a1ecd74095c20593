"""Foreign key counts and joins between stored fact tables and their dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.columns import alias_columns
from tallyhouse.gold import engagement_facts, members, sales_facts
from tallyhouse.gold.dimensions import bridge_account_master, dim_customer, dim_product
from tallyhouse.gold.star import MEMBER_DIMENSIONS
from tallyhouse.operators.checks import assert_same_rows
from tallyhouse.operators.frames import union_by_name, union_with_label
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver import sales

SALES_STAR = (
    dim_product,
    dim_customer,
    *MEMBER_DIMENSIONS,
    bridge_account_master,
    sales_facts.fact_ecommerce_order_line,
    sales_facts.fact_store_sale_line,
)

KEY_COLUMNS = {
    "CHANNEL": "channel_key",
    "CUSTOMER": "customer_key",
    "DELIVERY": "delivery_method_key",
    "PAYMENT": "payment_method_key",
    "PRODUCT": "product_key",
    "PROMOTION": "promotion_key",
    "RISK_TIER": "seller_risk_tier_key",
    "SELLER": "seller_key",
}
# Dimensions whose keys are absent from a fact's own source and are derived from another source.
DERIVED_FOREIGN_KEYS = {
    sales_facts.fact_ecommerce_order_line: ["PAYMENT"],
    sales_facts.fact_return_line: ["CUSTOMER", "DELIVERY"],
    engagement_facts.fact_web_session: ["PROMOTION"],
    engagement_facts.fact_web_page_event: ["PROMOTION"],
    engagement_facts.fact_classified_listing_snapshot: [
        "PRODUCT",
        "RISK_TIER",
        "CUSTOMER",
    ],
    engagement_facts.fact_classified_listing_event: ["PRODUCT", "RISK_TIER"],
    engagement_facts.fact_seller_performance_snapshot: ["RISK_TIER"],
    engagement_facts.fact_customer_review: ["CHANNEL"],
    engagement_facts.fact_customer_complaint: ["CHANNEL", "SELLER"],
}


def count_rows_by_derived_key(warehouse: Warehouse) -> DataFrame:
    """Count each fact's rows per derived foreign key value, reporting null keys as NONE."""
    keys_by_fact = {
        fact.name: warehouse[fact]
        .select(
            *(col(KEY_COLUMNS[dimension]).alias(dimension) for dimension in dimensions)
        )
        .unpivot([], dimensions, "dimension", "member_key")
        for fact, dimensions in DERIVED_FOREIGN_KEYS.items()
    }
    member_keys = union_with_label(keys_by_fact, "fact").fillna("NONE", "member_key")
    return member_keys.groupBy(*member_keys.columns).agg(count("*").alias("row_count"))


def join_sale_lines_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join both sales facts to their dimension members and master customer on surrogate keys only.

    Raises :class:`ParityError` if the joins drop, duplicate or change a line or its revenue.
    """
    common_cols = [
        "line_id",
        "product_version_key",
        "customer_version_key",
        "customer_key",
    ]
    lines_by_channel = {
        sales.WEB_CHANNEL: warehouse[sales_facts.fact_ecommerce_order_line].select(
            *common_cols,
            *alias_columns(sale_id="order_id", revenue="confirmed_revenue_excl_tax"),
        ),
        sales.STORE_CHANNEL: warehouse[sales_facts.fact_store_sale_line].select(
            *common_cols, *alias_columns(sale_id="txn_id", revenue="net_amount")
        ),
    }
    lines = union_with_label(lines_by_channel, "channel")

    def dimension_columns(entity: str, attribute: str) -> list[str | Column]:
        valid_from = col("valid_from").alias(f"{entity}_valid_from")
        return [f"{entity}_version_key", f"{entity}_member", valid_from, attribute]

    products = warehouse[members.dim_product_member].select(
        dimension_columns("product", "category_code")
    )
    bridge = warehouse[bridge_account_master].select("customer_key", "master_id")
    customer_members = warehouse[members.dim_customer_member]
    customer_cols = dimension_columns("customer", "loyalty_tier")
    customers = lookup(customer_members, bridge, "customer_key").select(
        *customer_cols, "master_id"
    )

    # Customer versions already carry master_id, so only lines with a placeholder need the bridge.
    # Either way, each line joins to just one table whose size scales with the customer count.
    is_placeholder = col("customer_version_key").isin(
        *(
            members.placeholder_key("customer", kind)
            for kind in (members.GUEST, members.UNKNOWN)
        )
    )
    versioned_lines = lookup(
        lines.filter(~is_placeholder), customers, "customer_version_key", "inner"
    )
    placeholder_lines = lookup(
        lookup(
            lines.filter(is_placeholder), bridge, "customer_key", scatter_by=["sale_id"]
        ),
        customer_members.filter(is_placeholder).select(customer_cols),
        "customer_version_key",
        "inner",
    )
    line_key_cols = ["channel", "sale_id", "line_id"]
    joined = materialise(
        union_by_name([versioned_lines, placeholder_lines])
        .transform(lookup, products, "product_version_key", "inner")
        .select(*line_key_cols, *products.columns, *customers.columns, "revenue")
    )
    assert_same_rows(
        joined, lines.select(*line_key_cols, "revenue"), "The star join of sale lines"
    )
    return joined
