"""Campaign lift, attribution and reconciliation of the revenue reported by different teams."""

from datetime import timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.columns import first_match, alias_columns
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money_or_zero
from tallyhouse.functions.text import normalise_code
from tallyhouse.functions.times import date_in_phase
from tallyhouse.operators.frames import aggregate_into_rows, union_by_name
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    CONFIRMED,
    INFERRED,
    certainty_literal,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.standardise import with_code_attributes, filter_to_phases
from tallyhouse.operators.temporal_joins import asof_join
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver import catalogue, classifieds, clickstream, customers, sales

STORE_VISIT_WINDOW = timedelta(hours=48)


def campaign_lift(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute each phase's confirmed revenue per calendar day and its lift over the baseline."""
    warehouse = Warehouse(spark, source_dir, **options)
    phases = warehouse.policy.calendar.trading_phases
    revenues = [
        sum_money_or_zero(when(date_in_phase("sale_date", p), col("net")))
        for p in phases
    ]
    daily_rates = [
        try_divide(revenue.cast("double"), lit(phase.days))
        for phase, revenue in zip(phases, revenues, strict=True)
    ]
    return aggregate_into_rows(
        warehouse[sales.sale_lines],
        [
            alias_columns(
                campaign_phase=lit(phase.name),
                calendar_days=lit(phase.days),
                ncr=revenue,
                ncr_per_day=daily_rate,
                lift_ratio=try_divide(daily_rate, daily_rates[0]),
            )
            for phase, revenue, daily_rate in zip(
                phases, revenues, daily_rates, strict=True
            )
        ],
    )


def claimed_revenue_bridge(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Reconcile raw source-system revenue to confirmed revenue for each phase.

    Summing order subtotals, POS totals and the prices of ads marked as sold overstates revenue by
    including store tax, cancelled sales and seller-declared sales with no payment record. Like
    that sum, the bridge uses header totals, so it can differ from the KPIs, which sum line items.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    web_sales = warehouse[sales.ec_orders].select(
        *alias_columns(
            day="order_date",
            cancelled_web_orders=col("subtotal_excl_tax") - col("confirmed_subtotal"),
            confirmed_revenue="confirmed_subtotal",
        )
    )
    store_sales = warehouse[sales.pos_transactions].select(
        *alias_columns(
            day="sale_date",
            cancelled_receipts=col("amount_excl_tax") - col("confirmed_excl_tax"),
            store_tax=col("total_incl_tax") - col("amount_excl_tax"),
            confirmed_revenue="confirmed_excl_tax",
        )
    )
    declared_sales = lookup(
        warehouse[classifieds.ad_events].filter(clickstream.is_event("SELLER_SOLD")),
        warehouse[classifieds.ads].select("listing_id", "asking_price"),
        "listing_id",
        "inner",
    ).select(*alias_columns(day="event_date", seller_declared_sales="asking_price"))

    deduction_cols = [
        "seller_declared_sales",
        "store_tax",
        "cancelled_web_orders",
        "cancelled_receipts",
    ]
    totals = {
        name: sum_money_or_zero(name) for name in [*deduction_cols, "confirmed_revenue"]
    }
    return (
        filter_to_phases(
            union_by_name([web_sales, store_sales, declared_sales]),
            "day",
            warehouse.policy.calendar.phases,
        )
        .groupBy("campaign_phase")
        .agg(
            *alias_columns(
                claimed_revenue=sum(totals.values()).cast(MONEY_TOTAL_TYPE), **totals
            )
        )
    )


def campaign_revenue_by_attribution(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate campaign web revenue by attribution method: promo code, tagged session or none."""
    warehouse = Warehouse(spark, source_dir, **options)
    orders = filter_to_phases(
        warehouse[sales.coded_orders],
        "order_date",
        [warehouse.policy.calendar.campaign],
    ).withColumn("promo_code", normalise_code("promo_code"))
    orders_with_promo_type = with_code_attributes(
        orders,
        "promo_code",
        warehouse[catalogue.code_lists],
        "PROMOTION",
        promo_type="parent_code",
    )
    classifications = warehouse[clickstream.campaign_orders].select(
        "order_id", CLASSIFICATION_COLUMN, CERTAINTY_COLUMN
    )
    attribution_rules = [
        (col("promo_type") == "CAMPAIGN", "CAMPAIGN_CODE"),
        (col(CLASSIFICATION_COLUMN) == "ATTRIBUTED", "TAGGED_SESSION"),
        (col(CLASSIFICATION_COLUMN).isNull(), "OTHER_CODE"),
    ]
    return (
        orders_with_promo_type.join(classifications, "order_id", "left")
        .groupBy(first_match(attribution_rules, "NONE").alias("attribution"))
        .agg(
            *alias_columns(
                order_count=count("*"),
                gross_value=sum_money_or_zero("subtotal_excl_tax"),
                confirmed_revenue=sum_money_or_zero(
                    sales.zero_if_cancelled("subtotal_excl_tax")
                ),
            ),
            coalesce(F.max(CERTAINTY_COLUMN), lit(CONFIRMED)).alias(CERTAINTY_COLUMN),
        )
    )


def store_sales_after_web_visits(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate store revenue within 48 hours after a customer's web visit, by phase and UTM tag.

    Customers often use different accounts online and in store, so both sides are first resolved
    to the master customer. Each receipt is attributed to the most recent preceding visit.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    master_ids = warehouse[customers.customer_master.flagged].select(
        col("account_id").alias("customer_id"), "master_id"
    )

    def resolve_master_id(df: DataFrame, *columns: str) -> DataFrame:
        resolved = lookup(
            df.select("customer_id", *columns), master_ids, "customer_id", "inner"
        )
        return materialise(resolved.drop("customer_id"))

    visits = resolve_master_id(
        warehouse[clickstream.sessions], "session_id", "started_ts", "utm_campaign"
    )
    receipts = resolve_master_id(
        warehouse[sales.pos_transactions],
        "txn_id",
        "txn_ts",
        "sale_date",
        "confirmed_excl_tax",
    )
    attributed_receipts = asof_join(
        receipts,
        visits,
        ["master_id"],
        "txn_ts",
        "started_ts",
        ties=["session_id"],
        tolerance=STORE_VISIT_WINDOW,
    ).dropna(subset="session_id")
    return (
        filter_to_phases(
            attributed_receipts, "sale_date", warehouse.policy.calendar.phases
        )
        .groupBy(
            "campaign_phase",
            coalesce("utm_campaign", lit("NONE")).alias("utm_campaign"),
        )
        .agg(
            *alias_columns(
                receipt_count=count("*"),
                customer_count=count_distinct("master_id"),
                store_revenue=sum_money_or_zero("confirmed_excl_tax"),
            ),
            certainty_literal(INFERRED),
        )
    )
