"""Finance KPIs. Amounts exclude tax and are rounded to cents only in the final step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    sum_money,
    sum_money_or_zero,
)
from tallyhouse.functions.times import date_in_phase
from tallyhouse.gold.engagement_facts import fact_classified_listing_event
from tallyhouse.gold.sales_facts import (
    fact_ecommerce_order_line,
    fact_return_line,
    fact_store_sale_line,
)
from tallyhouse.marts.views import kpi_view, shared_aggregate
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.governance import ESTIMATED, has_reason
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.policy import Phase, Policy
from tallyhouse.silver import reasons, sales

ALL_CHANNELS = "ALL"


def _with_all_channels_rows(df: DataFrame) -> DataFrame:
    """Duplicate each row under the ALL channel so that aggregations include an overall total."""
    return df.withColumn("channel", explode(array("channel", lit(ALL_CHANNELS))))


def _is_all_channels() -> Column:
    return col("channel") == ALL_CHANNELS


def daily_revenue(lines: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate conformed sale lines to ``gross``, ``net`` and ``measures`` by channel and date."""
    aggregations = alias_columns(gross=F.sum("gross"), net=F.sum("net"), **measures)
    return lines.groupBy("channel", "sale_date").agg(*aggregations)


@shared_aggregate(reads=[fact_ecommerce_order_line, fact_store_sale_line])
def daily_sales(web: DataFrame, store: DataFrame) -> DataFrame:
    """Aggregate sales by channel and date for all sales views. Web COGS is unknown and set to 0."""
    lines = sales.conform_lines(
        web.withColumns({"cogs_amount": lit(0), "is_cancelled": sales.is_cancelled()}),
        store.withColumn("is_cancelled", lit(False)),
        keep=["cogs_amount", "is_cancelled"],
    )
    return daily_revenue(
        lines,
        margin=F.sum(col("net") - null_to_zero("cogs_amount")),
        cancelled=F.sum(when(col("is_cancelled"), col("gross"))),
    )


def revenue_by_phase(daily: DataFrame, policy: Policy) -> DataFrame:
    """Return gross sale value and net confirmed revenue by phase, per channel and overall."""
    return (
        _with_all_channels_rows(
            filter_to_phases(daily, "sale_date", policy.calendar.phases)
        )
        .groupBy("channel", "campaign_phase")
        .agg(*alias_columns(gsv=sum_money("gross"), ncr=sum_money("net")))
    )


def margin_by_channel(daily: DataFrame) -> DataFrame:
    """Return revenue and margin (revenue minus known cost), per channel and overall."""
    aggregations = alias_columns(
        revenue_denominator=sum_money("net"), margin_numerator=sum_money("margin")
    )
    return _with_all_channels_rows(daily).groupBy("channel").agg(*aggregations)


@kpi_view(reads=[daily_sales], is_finance=True)
def gsv(daily: DataFrame, policy: Policy) -> DataFrame:
    """Return gross sale value: sales before cancellations and discounts."""
    return revenue_by_phase(daily, policy).filter(~_is_all_channels()).drop("ncr")


@kpi_view(reads=[daily_sales], is_finance=True)
def ncr(daily: DataFrame, policy: Policy) -> DataFrame:
    """Return net confirmed revenue: sales after cancellations and discounts, but before refunds."""
    return revenue_by_phase(daily, policy).filter(~_is_all_channels()).drop("gsv")


@kpi_view(reads=[daily_sales], is_finance=True)
def confirmed_gmv(daily: DataFrame, policy: Policy) -> DataFrame:
    """Return payment-confirmed GMV across both channels. Classifieds are always excluded."""
    overall = revenue_by_phase(daily, policy).filter(_is_all_channels())
    return overall.select("campaign_phase", col("ncr").alias("confirmed_gmv"))


@kpi_view(reads=[daily_sales, fact_return_line], is_finance=True)
def revenue_leakage(daily: DataFrame, returns: DataFrame) -> DataFrame:
    """Return revenue lost to cancelled web orders and refunds."""
    leakage_by_type = {
        "CANCELLATION": daily.agg(
            sum_money_or_zero("cancelled").alias("leakage_amount")
        ),
        "RETURN_REFUND": returns.agg(
            sum_money_or_zero("refund_amount").alias("leakage_amount")
        ),
    }
    return union_with_label(leakage_by_type, "leakage_type")


@kpi_view(reads=[daily_sales], is_finance=True)
def gross_margin_by_channel(daily: DataFrame) -> DataFrame:
    """Return gross margin and revenue per channel."""
    channel_margins = margin_by_channel(daily).filter(~_is_all_channels())
    return channel_margins.withColumnRenamed(
        "margin_numerator", "gross_margin_numerator"
    )


@kpi_view(reads=[daily_sales], is_finance=True)
def net_margin_after_fulfilment(daily: DataFrame) -> DataFrame:
    """Return overall margin and revenue. No source reports fulfilment cost, so none is deducted."""
    overall = margin_by_channel(daily).filter(_is_all_channels())
    return overall.select(
        *alias_columns(net_margin_numerator="margin_numerator"), "revenue_denominator"
    )


@kpi_view(reads=[fact_classified_listing_event], level=ESTIMATED, is_finance=True)
def estimated_classified_gmv(events: DataFrame, policy: Policy) -> DataFrame:
    """Estimate offline GMV with lower and upper bounds, plus an estimate excluding relistings."""
    point_estimate = null_to_zero(F.sum("estimated_value"))
    value_excl_relists = when(~has_reason(reasons.RELISTED), col("estimated_value"))
    return events.agg(
        *alias_columns(
            gmv_point=point_estimate.cast(MONEY_TOTAL_TYPE),
            gmv_lower=(point_estimate * lit(1 - policy.estimate_band)).cast(
                MONEY_TOTAL_TYPE
            ),
            gmv_upper=(point_estimate * lit(1 + policy.estimate_band)).cast(
                MONEY_TOTAL_TYPE
            ),
            gmv_point_excl_relists=sum_money_or_zero(value_excl_relists),
        )
    )


@kpi_view(reads=[daily_sales], is_finance=True)
def campaign_incremental_revenue(daily: DataFrame, policy: Policy) -> DataFrame:
    """Return campaign web revenue minus the baseline, scaled to the same number of trading days."""

    def aggregate_revenue_and_days(phase: Phase) -> tuple[Column, Column]:
        is_in_phase = date_in_phase("sale_date", phase)
        return sum_money(when(is_in_phase, col("net"))), F.sum(
            when(is_in_phase, 1)
        ).cast("int")

    campaign_revenue, campaign_days = aggregate_revenue_and_days(
        policy.calendar.campaign
    )
    baseline_revenue, baseline_days = aggregate_revenue_and_days(
        policy.calendar.baseline
    )
    expected_revenue = baseline_revenue * campaign_days / baseline_days
    return daily.filter(col("channel") == sales.WEB_CHANNEL).agg(
        *alias_columns(
            campaign_ncr=campaign_revenue,
            baseline_normalised_ncr=expected_revenue.cast(MONEY_TOTAL_TYPE),
            incremental_revenue=(campaign_revenue - expected_revenue).cast(
                MONEY_TOTAL_TYPE
            ),
        )
    )


VIEWS = (
    gsv,
    ncr,
    confirmed_gmv,
    revenue_leakage,
    gross_margin_by_channel,
    net_margin_after_fulfilment,
    estimated_classified_gmv,
    campaign_incremental_revenue,
)
