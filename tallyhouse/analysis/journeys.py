"""Web shop conversion funnel and campaign reach analyses."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.frames import aggregate_into_rows
from tallyhouse.operators.profiles import distinct_sketch
from tallyhouse.operators.standardise import with_code_attributes, filter_to_phases
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver.clickstream import in_shop_session

FUNNEL_STAGES = ("VISIT", "PRODUCT", "CART", "CHECKOUT", "PURCHASE")


def journey_funnel(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count sessions by phase and funnel stage, with the conversion rate from the previous stage.

    Every session counts as a visit. Tracking can drop events, so a stage is counted even if
    earlier stages are missing.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    events = with_code_attributes(
        warehouse[bronze.web_events].filter(in_shop_session()),
        "event_type_code",
        warehouse[bronze.ref_codes],
        "STEP",
        stage="parent_code",
    )
    sessions = events.groupBy("session_id").agg(
        utc_date(F.min("event_ts")).alias("session_date"),
        *(bool_or(col("stage") == stage).alias(stage) for stage in FUNNEL_STAGES[1:]),
    )
    stage_counts = [count("*"), *(count_if(stage) for stage in FUNNEL_STAGES[1:])]
    previous_stage_counts = [lit(0), *stage_counts]
    return aggregate_into_rows(
        filter_to_phases(sessions, "session_date", warehouse.policy.calendar.phases),
        [
            alias_columns(
                stage_no=lit(index + 1),
                funnel_stage=lit(stage),
                session_count=stage_counts[index],
                conversion=try_divide(
                    stage_counts[index], previous_stage_counts[index]
                ),
            )
            for index, stage in enumerate(FUNNEL_STAGES)
        ],
        by=["campaign_phase"],
    )


def approx_campaign_reach(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Estimate distinct visitors per UTM campaign by day, by week and overall.

    Scans the clickstream once to build daily HyperLogLog sketches, then merges them for longer
    periods.
    """
    events = Warehouse(spark, source_dir, **options)[bronze.web_events]
    daily_sketches = (
        events.filter((col("site") == "SHOP") & col("visitor_id").isNotNull())
        .groupBy(
            *alias_columns(
                utm_campaign=coalesce("utm_campaign", lit("NONE")),
                day=utc_date("event_ts"),
            )
        )
        .agg(distinct_sketch("visitor_id").alias("visitors"))
    )
    period_labels = {"DAY": col("day"), "WEEK": trunc("day", "week"), "ALL": lit("ALL")}
    periods = [
        struct(
            *alias_columns(period_kind=lit(grain), period_label=label.cast("string"))
        )
        for grain, label in period_labels.items()
    ]
    return (
        daily_sketches.select("utm_campaign", inline(array(*periods)), "visitors")
        .groupBy("utm_campaign", "period_kind", "period_label")
        .agg(hll_sketch_estimate(hll_union_agg("visitors")).alias("visitor_estimate"))
    )
