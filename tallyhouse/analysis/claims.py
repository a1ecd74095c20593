"""Compare raw and corrected metrics, and measure the impact of alternative interpretations."""

from dataclasses import replace
from decimal import Decimal
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    sum_money_or_zero,
)
from tallyhouse.functions.times import hours_between
from tallyhouse.marts import commerce, finance, marketplace, stock
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import (
    aggregate_into_rows,
    combine_metrics,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.governance import (
    CLASSIFICATION_COLUMN,
    CONFIRMED,
    ESTIMATED,
    certainty_literal,
    has_reason,
    original_column_name,
)
from tallyhouse.operators.standardise import filter_to_phases
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.policy import Policy
from tallyhouse.session import materialise
from tallyhouse.silver import (
    catalogue,
    classifieds,
    clickstream,
    customers,
    feedback,
    fulfilment,
    inventory,
    reasons,
    returns,
    sales,
    sellers,
)


def team_claims_reconciliation(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the raw and corrected values of each team's headline metrics.

    Metrics unaffected by corrections have identical values. Rates include their denominator.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    builders = (
        _build_revenue_metrics,
        _build_marketplace_metrics,
        _build_inventory_metrics,
        _build_ecommerce_metrics,
        _build_store_and_support_metrics,
    )
    return union_by_name(
        metrics for builder in builders for metrics in builder(warehouse)
    )


def ambiguity_alternatives_impact(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compare a metric under the chosen and alternative interpretations of each ambiguous pattern.

    Varies one assumption at a time and writes no warehouse tables.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    policy = warehouse.policy
    zero, score = lit(0), col("score")
    is_attributed = col(CLASSIFICATION_COLUMN) == "ATTRIBUTED"
    comparisons = {
        "B1": warehouse[clickstream.campaign_orders].agg(
            _sum_if(is_attributed, "confirmed_subtotal"), zero
        ),
        "B2": warehouse[returns.refunds.flagged].agg(
            zero, _sum_if(has_reason(reasons.REFUND_PERIOD), "refund_amount")
        ),
        "B3": _compute_shrinkage_units(warehouse),
        "B4": warehouse[catalogue.title_matches.flagged].agg(
            count_if(score >= policy.title_match_score),
            count_if(score >= policy.title_review_score),
        ),
        "B5": _compare_customer_counts_by_threshold(warehouse),
        "B6": _compare_offline_value_by_weights(warehouse),
        "B7": _get_fulfilled_pickups(warehouse).agg(
            count("*"), count_if("has_collection_scan")
        ),
        "B8": _compare_untrusted_sellers_by_weights(warehouse),
    }
    value_cols = ("chosen_value", "alternative_value")
    casts = [col(name).cast(MONEY_TOTAL_TYPE) for name in value_cols]
    conformed = {
        code: df.toDF(*value_cols).select(*casts) for code, df in comparisons.items()
    }
    difference = (col("alternative_value") - col("chosen_value")).cast(MONEY_TOTAL_TYPE)
    return union_with_label(conformed, "anomaly_code").withColumn(
        "difference", difference
    )


def _sum_if(condition: Column, amount: str) -> Column:
    return sum_money_or_zero(when(condition, col(amount)))


def _team_metric_columns(
    team: str,
    metric: str,
    raw: Column | str,
    corrected: Column | str,
    denominator: Column | str | None = None,
    level: str = CONFIRMED,
) -> list[Column]:
    columns = alias_columns(
        team=lit(team),
        metric=lit(metric),
        raw_value=null_to_zero(raw).cast(MONEY_TOTAL_TYPE),
        corrected_value=null_to_zero(corrected).cast(MONEY_TOTAL_TYPE),
        denominator=lit(None).cast("long") if denominator is None else denominator,
    )
    return [*columns, certainty_literal(level)]


def _unadjusted_metric_columns(
    team: str, metric: str, value_col: str, denominator: str | None = None
) -> list[Column]:
    return _team_metric_columns(team, metric, value_col, value_col, denominator)


def _build_revenue_metrics(warehouse: Warehouse) -> list[DataFrame]:
    """Build the Sales, Finance and Marketplace revenue metrics.

    Raw Sales revenue includes cancelled orders and seller-declared sales; Finance excludes both.
    """
    daily = finance.daily_revenue(warehouse[sales.sale_lines])
    cancelled = when(col("channel") == sales.WEB_CHANNEL, col("gross") - col("net"))
    declared = _sum_if(has_reason(reasons.SELLER_DECLARED_SALE), "asking_price")
    totals = combine_metrics(
        filter_to_phases(daily, "sale_date", warehouse.policy.calendar.phases).agg(
            *alias_columns(
                ncr=sum_money_or_zero("net"), cancelled=sum_money_or_zero(cancelled)
            )
        ),
        warehouse[classifieds.listing_events].agg(
            *alias_columns(
                declared=declared, estimated=sum_money_or_zero("estimated_value")
            )
        ),
    )
    metrics = [
        _team_metric_columns(
            "SALES", "REVENUE", col("ncr") + col("cancelled") + col("declared"), "ncr"
        ),
        _unadjusted_metric_columns("FINANCE", "NCR", "ncr"),
        _team_metric_columns(
            "MARKETPLACE", "CLASSIFIED_GMV", "declared", "estimated", level=ESTIMATED
        ),
    ]
    return [totals.select(inline(array(*(struct(*metric) for metric in metrics))))]


def _build_marketplace_metrics(warehouse: Warehouse) -> list[DataFrame]:
    listing_stats = marketplace.listing_figures(
        warehouse[classifieds.classified_listings.flagged]
    )
    columns = _team_metric_columns(
        "MARKETPLACE", "LISTINGS", "total_listings", "deduplicated_listings"
    )
    return [listing_stats.select(*columns)]


def _build_inventory_metrics(warehouse: Warehouse) -> list[DataFrame]:
    stockout_counts = (
        count_if(col(atp_col) == 0)
        for atp_col in (original_column_name("atp_qty"), "atp_qty")
    )
    return [
        warehouse[inventory.warehouse_inventory].agg(
            *_team_metric_columns(
                "INVENTORY", "STOCKOUTS", *stockout_counts, count("*")
            )
        ),
        stock.compute_inventory_accuracy(warehouse[inventory.store_counts]).select(
            *_unadjusted_metric_columns(
                "INVENTORY", "ACCURACY", "accurate_numerator", "snapshot_denominator"
            )
        ),
    ]


def _build_ecommerce_metrics(warehouse: Warehouse) -> list[DataFrame]:
    sla_hours = warehouse.policy.delivery_promise_hours
    on_time_counts = (
        count_if(hours_between("placed_ts", delivered_col) <= sla_hours)
        for delivered_col in (original_column_name("delivered_ts"), "delivered_ts")
    )
    unpaid_count = count_if(col("captured_ts").isNull())
    metrics = [
        _team_metric_columns(
            "ECOMMERCE", "PAYMENT_FAILURE", unpaid_count, unpaid_count, count("*")
        ),
        _team_metric_columns(
            "ECOMMERCE", "ON_TIME", *on_time_counts, count("delivered_ts")
        ),
    ]
    abandonment = _unadjusted_metric_columns(
        "ECOMMERCE", "ABANDONMENT", "abandoned_numerator", "cart_sessions_denominator"
    )
    return [
        commerce.cart_figures(warehouse[clickstream.sessions]).select(*abandonment),
        aggregate_into_rows(warehouse[fulfilment.order_deliveries], metrics),
    ]


def _build_store_and_support_metrics(warehouse: Warehouse) -> list[DataFrame]:
    phases = warehouse.policy.calendar.phases
    boris_count = count_if("is_boris_return")
    return [
        filter_to_phases(_get_fulfilled_pickups(warehouse), "order_date", phases).agg(
            *_team_metric_columns(
                "STORE_OPS", "PICKUPS", count_if("has_collection_scan"), count("*")
            )
        ),
        warehouse[returns.return_requests].agg(
            *_team_metric_columns("STORE_OPS", "BORIS", boris_count, boris_count)
        ),
        warehouse[feedback.support_cases].agg(
            *_team_metric_columns(
                "SUPPORT", "COMPLAINTS", count("*"), count_distinct("canonical_case_id")
            )
        ),
    ]


def _get_fulfilled_pickups(warehouse: Warehouse) -> DataFrame:
    return warehouse[fulfilment.order_fulfilment.flagged].filter(
        fulfilment.is_fulfilled_pickup()
    )


def _compute_shrinkage_units(warehouse: Warehouse) -> DataFrame:
    """Compute shrinkage as damaged units only, and as damaged units plus picks with no order.

    Duplicates of a movement share its type, so filtering before deduplication is safe and limits
    the shuffle to these movements.
    """
    movements = warehouse[bronze.inventory_movements]
    codes = warehouse[bronze.ref_codes]
    is_damage = col("movement_type") == "DMG"
    is_potential_loss = is_damage | inventory.is_unreferenced_pick()
    standardised = inventory.standardise_movements(
        movements.withColumn("as_sent", struct("*")), codes
    )
    losses = inventory.signed_movements(
        standardised.filter(is_potential_loss).select("as_sent.*"), codes
    )
    return losses.agg(
        _sum_if(is_damage, "quantity"), _sum_if(is_potential_loss, "quantity")
    )


def _compare_customer_counts_by_threshold(warehouse: Warehouse) -> DataFrame:
    """Compare master customer counts when merging at the merge and review score thresholds.

    Accounts unmatched at the lower threshold cannot match at the higher one, so they are pruned
    from the second pass.
    """
    accounts = warehouse[customers.current_customers]
    policy = warehouse.policy
    thresholds = (policy.identity_merge_score, policy.identity_review_score)
    join_condition = col("account_id") == col("node")
    masters_by_threshold, candidates = {}, accounts
    for min_score in sorted(set(thresholds)):
        edges = customers.link_accounts(candidates, min_score, policy)
        components = connected_components(edges, "left_id", "right_id")
        duplicates = components.filter(col("node") != col("component"))
        masters_by_threshold[min_score] = accounts.join(
            duplicates, join_condition, "left_anti"
        )
        if min_score < max(thresholds):
            candidates = materialise(
                accounts.join(components, join_condition, "left_semi")
            )
    return _compare_scenarios(
        count("*"), *(masters_by_threshold[min_score] for min_score in thresholds)
    )


def _compare_offline_value_by_weights(warehouse: Warehouse) -> DataFrame:
    """Compare offline value from weighted signals with seller-declared sales at full value."""
    events = warehouse[classifieds.listing_events.flagged]
    policy = warehouse.policy
    seller_declared_policy = replace(
        policy, signal_weights=(("SELLER_SOLD", Decimal(1)),)
    )
    rules = map(classifieds.estimate_signal_value, (policy, seller_declared_policy))
    return events.agg(
        *(sum_money_or_zero(rule.marks["estimated_value"]) for rule in rules)
    )


def _compare_untrusted_sellers_by_weights(warehouse: Warehouse) -> DataFrame:
    """Count sellers below the trusted tiers under the configured risk weights and equal weights."""
    activity = materialise(warehouse[sellers.seller_activity])
    policy = warehouse.policy
    risk_weights = dict(policy.seller_risk_weights)
    equal_weights = tuple((signal, 1 / len(risk_weights)) for signal in risk_weights)

    def compute_trust_tiers(scenario_policy: Policy) -> DataFrame:
        return sellers.seller_trust(
            warehouse[sellers.current_sellers], activity, policy=scenario_policy
        )

    equal_weight_policy = replace(policy, seller_risk_weights=equal_weights)
    return _compare_scenarios(
        count_if("anomaly_flag"),
        compute_trust_tiers(policy),
        compute_trust_tiers(equal_weight_policy),
    )


def _compare_scenarios(
    agg_expr: Column, chosen: DataFrame, alternative: DataFrame
) -> DataFrame:
    return combine_metrics(
        chosen.agg(agg_expr.alias("chosen")),
        alternative.agg(agg_expr.alias("alternative")),
    )
