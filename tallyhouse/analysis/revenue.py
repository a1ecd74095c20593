"""Revenue waterfall and breakdowns, with classified GMV and open-box premium estimates."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    sum_money,
    sum_money_or_zero,
)
from tallyhouse.functions.text import null_to_unknown
from tallyhouse.functions.times import phase_name
from tallyhouse.marts.finance import daily_revenue
from tallyhouse.marts.views import with_certainty_labels
from tallyhouse.operators.frames import aggregate_into_rows
from tallyhouse.operators.governance import ESTIMATED, certainty_literal, has_reason
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import exact_medians
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.operators.temporal_joins import point_in_time_join
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.session import materialise
from tallyhouse.silver import (
    catalogue,
    classifieds,
    customers,
    reasons,
    returns,
    sales,
    sellers,
)


def revenue_waterfall(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the annual waterfall from gross sale value to net confirmed revenue.

    The only deductions are cancellations on web lines and discounts on store lines. Refunds and
    the estimated value of classified ads are excluded.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    daily = daily_revenue(warehouse[sales.sale_lines])
    deduction = col("gross") - col("net")
    steps = {
        "GSV": col("gross"),
        "CANCELLED_EC_REVENUE": when(col("channel") == sales.WEB_CHANNEL, deduction),
        "POS_DISCOUNTS": when(col("channel") == sales.STORE_CHANNEL, deduction),
        "NCR": col("net"),
    }
    return aggregate_into_rows(
        filter_to_phases(daily, "sale_date", warehouse.policy.calendar.phases),
        [
            alias_columns(
                step_no=lit(step_no),
                step_name=lit(name),
                amount=sum_money_or_zero(amount),
            )
            for step_no, (name, amount) in enumerate(steps.items(), start=1)
        ],
    )


def revenue_by_category_and_tier(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate confirmed revenue by product category and loyalty tier as of the time of sale."""
    warehouse = Warehouse(spark, source_dir, **options)
    policy = warehouse.policy
    lines = sales.conform_lines(
        warehouse[sales.order_lines].withColumnRenamed("placed_ts", "sale_ts"),
        warehouse[sales.receipt_lines].withColumnRenamed("txn_ts", "sale_ts"),
        keep=["sale_ts", "sku", "customer_id"],
    )
    category_history = warehouse[catalogue.product_changes].select(
        "sku", "changed_at", "change_id", "category_code"
    )
    tier_history = warehouse[customers.customer_records].select(
        col("account_id").alias("customer_id"),
        "changed_at",
        "record_id",
        "loyalty_tier",
    )
    is_guest = (col("channel") == sales.WEB_CHANNEL) & (
        col("customer_id") == policy.guest_placeholder
    )
    return (
        filter_to_phases(lines, "sale_date", policy.calendar.phases)
        .transform(
            point_in_time_join,
            category_history,
            "sku",
            "sale_ts",
            "changed_at",
            "change_id",
        )
        .transform(
            point_in_time_join,
            tier_history,
            "customer_id",
            "sale_ts",
            "changed_at",
            "record_id",
        )
        .groupBy(
            "channel",
            "campaign_phase",
            *alias_columns(
                category_code=null_to_unknown("category_code"),
                loyalty_tier=when(is_guest, "GUEST").otherwise(
                    null_to_unknown("loyalty_tier")
                ),
            ),
        )
        .agg(*alias_columns(line_count=count("*"), ncr=sum_money("net")))
    )


def confidence_weighted_classified_gmv(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute a conservative offline GMV estimate per campaign phase alongside the published one.

    Each signal is weighted by its listing's confidence score. Relisted ads get zero weight.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    policy = warehouse.policy
    signals = warehouse[classifieds.listing_events].dropna(subset="estimated_value")
    confidence = warehouse[sellers.listing_confidence].select(
        "listing_id", col("confidence").cast(f"decimal(7,{sellers.SCORE_DECIMALS})")
    )
    weighted_value = col("estimated_value") * col("confidence")
    weighted_gmv = F.sum(
        when(has_reason(reasons.RELISTED), 0).otherwise(weighted_value)
    )
    phase = null_to_unknown(phase_name("event_date", policy.calendar.phases))
    gmv_by_phase = (
        lookup(signals, confidence, "listing_id", "inner")
        .groupBy(phase.alias("campaign_phase"))
        .agg(
            *alias_columns(
                signal_count=count("*"),
                gmv_unweighted=sum_money("estimated_value"),
                gmv_point=weighted_gmv.cast(MONEY_TOTAL_TYPE),
                gmv_lower=(weighted_gmv * lit(1 - policy.estimate_band)).cast(
                    MONEY_TOTAL_TYPE
                ),
                gmv_upper=(weighted_gmv * lit(1 + policy.estimate_band)).cast(
                    MONEY_TOTAL_TYPE
                ),
            )
        )
    )
    return with_certainty_labels(gmv_by_phase, ESTIMATED, is_finance=True)


def open_box_price_premium(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate the price premium on each open-box return that was restocked as new.

    Open-box value is based on the median ratio of asking price to list price in the product's
    open-box classified ads. Products without such ads fall back to the median across all products.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    prices = warehouse[catalogue.current_products].select(
        "sku", *alias_columns(new_price="list_price")
    )
    new_price = col("new_price").cast("double")
    open_box_ads = warehouse[classifieds.ads].filter(
        (col("condition_code") == "OPEN_BOX") & (col("asking_price") > 0)
    )
    matches = catalogue.title_matches(
        open_box_ads, warehouse[catalogue.current_products], policy=warehouse.policy
    )
    comparables = materialise(
        catalogue.matched_products(matches)
        .join(open_box_ads.select("listing_id", "asking_price"), "listing_id")
        .transform(lookup, prices.filter(new_price > 0), "sku", "inner")
        .select("sku", (col("asking_price").cast("double") / new_price).alias("share"))
    )
    global_median = exact_medians(
        comparables.withColumn("sku", lit("")), ["sku"], "share"
    )
    price_ratio = coalesce("median", global_median.select("median").scalar())
    restocked = (
        warehouse[returns.return_receipts.flagged]
        .filter(has_reason(reasons.OPEN_BOX_AS_NEW))
        .select("return_id", "sku", *alias_columns(shelved_qty="restocked_qty"))
        .transform(lookup, prices, "sku")
    )
    premium = col("shelved_qty") * new_price * (1 - col("open_box_share"))
    return (
        lookup(restocked, exact_medians(comparables, ["sku"], "share"), "sku")
        .select(
            *restocked.columns,
            *alias_columns(
                comparable_count=null_to_zero("count"), open_box_share=price_ratio
            ),
        )
        .select("*", premium.alias("price_premium"), certainty_literal(ESTIMATED))
    )
