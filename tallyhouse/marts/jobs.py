"""On-demand KPI scorecards that compute the metrics of related views directly from the extracts.

These jobs reuse the published view definitions but persist nothing. Where a fact table only adds
keys to its Silver table, they read the Silver table instead.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.gold.sales_facts import with_cost_of_goods
from tallyhouse.marts import commerce, finance, marketplace, stock
from tallyhouse.marts.views import with_certainty_labels
from tallyhouse.operators.frames import combine_metrics
from tallyhouse.operators.governance import INFERRED
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import (
    catalogue,
    classifieds,
    clickstream,
    fulfilment,
    inventory,
    returns,
    sales,
    sellers,
)


def kpi_revenue_by_channel_phase(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return gross sale value and net confirmed revenue by channel and campaign phase."""
    warehouse = Warehouse(spark, source_dir, **options)
    daily = finance.daily_revenue(warehouse[sales.sale_lines])
    return with_certainty_labels(
        finance.revenue_by_phase(daily, warehouse.policy), is_finance=True
    )


def kpi_revenue_leakage(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return revenue lost to cancellations and refunds."""
    warehouse = Warehouse(spark, source_dir, **options)
    cancelled_lines = warehouse[sales.order_lines].filter(sales.is_cancelled())
    cancelled_amounts = cancelled_lines.select(
        col("line_subtotal_excl_tax").alias("cancelled")
    )
    return finance.revenue_leakage(
        cancelled_amounts, warehouse[returns.return_requests]
    )


def kpi_margin_by_channel(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return margin (numerator) and revenue (denominator), per channel and overall."""
    warehouse = Warehouse(spark, source_dir, **options)
    cost_history = warehouse[catalogue.product_changes].withColumnsRenamed(
        {"changed_at": "valid_from", "change_id": "version_no"}
    )
    store_lines = with_cost_of_goods(warehouse[sales.receipt_lines], cost_history)
    daily = finance.daily_sales(warehouse[sales.order_lines], store_lines)
    return with_certainty_labels(finance.margin_by_channel(daily), is_finance=True)


def kpi_estimated_classified_gmv(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate offline GMV from classified listings, with lower and upper bounds."""
    warehouse = Warehouse(spark, source_dir, **options)
    events = warehouse[classifieds.listing_events]
    return finance.estimated_classified_gmv(events, policy=warehouse.policy)


def kpi_campaign_incremental_revenue(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return campaign web revenue in excess of the baseline run rate."""
    warehouse = Warehouse(spark, source_dir, **options)
    daily = finance.daily_revenue(warehouse[sales.sale_lines])
    return finance.campaign_incremental_revenue(daily, policy=warehouse.policy)


def kpi_available_to_promise(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return corrected available-to-promise stock by product, warehouse and date."""
    return Warehouse(spark, source_dir, **options)[stock.atp_sku_loc_date]


def kpi_stockout_and_oversell(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count warehouse stockouts and oversell risks per day."""
    snapshots = Warehouse(spark, source_dir, **options)[inventory.warehouse_inventory]
    return with_certainty_labels(stock.daily_availability(snapshots))


def kpi_inventory_accuracy(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count daily store inventory snapshots that needed neither correction nor reconstruction."""
    snapshots = Warehouse(spark, source_dir, **options)[inventory.store_counts]
    return with_certainty_labels(stock.compute_inventory_accuracy(snapshots))


def kpi_returns(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute return cycle time and counts of cross-month and cross-channel returns."""
    metrics = stock.return_figures(
        Warehouse(spark, source_dir, **options)[returns.returned_sales]
    )
    return with_certainty_labels(
        metrics.withColumn("conversion_certainty", lit(INFERRED))
    )


def kpi_cart_and_checkout(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return session counts for cart abandonment and checkout conversion."""
    sessions = Warehouse(spark, source_dir, **options)[clickstream.sessions]
    return with_certainty_labels(commerce.cart_figures(sessions))


def kpi_browse_online_buy_in_store(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Measure how often customers buy products in store that they viewed online."""
    warehouse = Warehouse(spark, source_dir, **options)
    return commerce.browse_online_buy_in_store_rate(
        warehouse[clickstream.page_events],
        warehouse[clickstream.sessions],
        warehouse[sales.receipt_lines],
        policy=warehouse.policy,
    )


def kpi_browse_then_contact_seller(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Measure how often shop browsing co-occurs with contacting a seller, by date and by session."""
    warehouse = Warehouse(spark, source_dir, **options)
    page_events = warehouse[clickstream.page_events]
    ad_events = warehouse[classifieds.ad_events]
    metrics = combine_metrics(
        commerce.compute_contact_day_metrics(page_events, ad_events, warehouse.policy),
        commerce.compute_follow_up_metrics(page_events, ad_events, warehouse.policy),
    )
    return with_certainty_labels(metrics, INFERRED)


def kpi_fulfilment(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return readiness time, on-time delivery and payment failure metrics for all web orders."""
    warehouse = Warehouse(spark, source_dir, **options)
    orders = warehouse[fulfilment.order_deliveries]
    return with_certainty_labels(
        commerce.fulfilment_figures(orders, policy=warehouse.policy)
    )


def kpi_classified_health(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return supply, engagement and duplication metrics for the classifieds site."""
    warehouse = Warehouse(spark, source_dir, **options)
    metrics = combine_metrics(
        marketplace.listing_figures(warehouse[classifieds.classified_listings.flagged]),
        marketplace.compute_contact_metrics(
            warehouse[classifieds.ad_events], warehouse.policy
        ),
    )
    return with_certainty_labels(
        metrics.select(
            "total_listings",
            "active_listings",
            "contact_numerator",
            "relisted_numerator",
            "deduplicated_listings",
            "corroborated_numerator",
            "flagged_denominator",
            lit(INFERRED).alias("corroboration_certainty"),
        )
    )


def kpi_seller_risk_distribution(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count sellers in the high, medium and low risk tiers."""
    warehouse = Warehouse(spark, source_dir, **options)
    scored_sellers = warehouse[sellers.seller_trust.flagged]
    return marketplace.seller_risk_score_distribution(
        scored_sellers, policy=warehouse.policy
    )
