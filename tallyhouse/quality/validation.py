"""The ten checks that Gold and the published marts must pass.

Each check gives its offending rows by the table they were found in, and passes if there are none.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json
from pyspark.sql.types import NumericType

from tallyhouse.functions.columns import is_true
from tallyhouse.gold import engagement_facts, inventory_facts, sales_facts
from tallyhouse.gold.dimensions import dim_date
from tallyhouse.gold.star import FACTS, STAR_TABLES
from tallyhouse.marts.publish import VIEWS
from tallyhouse.marts.views import CONFIRMED_TRANSACTION
from tallyhouse.operators.checks import (
    find_amount_mismatches,
    count_grain,
    find_duplicate_keys,
    count_table_rows,
)
from tallyhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.governance import CERTAINTY_COLUMN, ESTIMATED, UNRELIABLE
from tallyhouse.operators.joins import find_orphans
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse, filter_by_phase_dates
from tallyhouse.quality.reconciliation import reconcile_inventory
from tallyhouse.session import materialise, run_concurrently

Violations = Mapping[str, DataFrame]

# The date key by which each of these facts must be reachable from the calendar.
DATE_REFERENCES = {
    sales_facts.fact_ecommerce_order_line: "date_key",
    sales_facts.fact_order_fulfilment: "placed_date_key",
    inventory_facts.fact_store_inventory_snapshot: "date_key",
    inventory_facts.fact_inventory_transaction: "date_key",
    engagement_facts.fact_web_page_event: "date_key",
    engagement_facts.fact_customer_complaint: "date_key",
}
CAMPAIGN_FACTS = (
    sales_facts.fact_ecommerce_order_line,
    sales_facts.fact_order_fulfilment,
    inventory_facts.fact_store_inventory_snapshot,
    engagement_facts.fact_web_session,
)
STOCK_SNAPSHOTS = {
    inventory_facts.fact_store_inventory_snapshot,
    inventory_facts.fact_warehouse_inventory_snapshot,
}


def _find_empty_tables(tables: Mapping[str, DataFrame]) -> Violations:
    return {"gold": count_table_rows(tables).filter(col("row_count") == 0)}


def tables_are_filled(warehouse: Warehouse) -> Violations:
    """No Gold table is empty."""
    return _find_empty_tables({table.name: warehouse[table] for table in STAR_TABLES})


def dates_are_in_the_calendar(warehouse: Warehouse) -> Violations:
    """Every date key has its row in the date dimension."""
    calendar = warehouse[dim_date]
    return {
        fact.name: find_orphans(warehouse[fact], calendar, key, "date_key").select(
            *dict.fromkeys([*fact.grain, fact.dated_by])
        )
        for fact, key in DATE_REFERENCES.items()
    }


def grains_are_unique(warehouse: Warehouse) -> Violations:
    """No fact has two rows for one value of its grain.

    Counting the values shuffles far less than listing them, so only a fact with repeats is listed.
    """

    def repeats_in(fact: Table) -> tuple[str, DataFrame]:
        rows, distinct = count_grain(warehouse[fact], fact.grain)
        repeats = find_duplicate_keys(warehouse[fact], fact.grain)
        return fact.name, repeats if rows > distinct else repeats.limit(0)

    return dict(run_concurrently(warehouse.spark, repeats_in, FACTS))


def store_lines_add_up(warehouse: Warehouse) -> Violations:
    """Net is gross minus discount on every store line."""
    fact = sales_facts.fact_store_sale_line
    lines = warehouse[fact].select(
        *fact.grain, "gross_amount", "discount_amount", "net_amount"
    )
    expected = col("gross_amount") - col("discount_amount")
    return {fact.name: find_amount_mismatches(lines, col("net_amount"), expected)}


def stock_is_not_summed_across_dates(warehouse: Warehouse) -> Violations:
    """A view that shows available-to-promise stock has, on every date, just that date's total.

    A view over a stock snapshot must declare each of its numbers, as such stock or as a count. One
    whose numbers differ from those declared is an offender, so renaming a sum does not hide it.
    """
    stock = warehouse[inventory_facts.fact_warehouse_inventory_snapshot]
    offenders = {}
    for view in (view for view in VIEWS if view.ancestors() & STOCK_SNAPSHOTS):
        published = warehouse.spark.table(view.name)
        numbers = {
            f.name for f in published.schema if isinstance(f.dataType, NumericType)
        }
        if undeclared := numbers ^ {*view.atp_measures, *view.counts}:
            offenders[view.name] = create_literal_df(
                warehouse.spark,
                [(sorted(undeclared),)],
                "not_as_declared array<string>",
            )
        elif view.atp_measures:
            deducted = stock.withColumns(
                dict.fromkeys(view.atp_measures, -col("atp_qty"))
            )
            balance = union_by_name(
                [published, deducted.select("snapshot_date", *view.atp_measures)]
            )
            excess = sum(F.abs(F.sum(measure)) for measure in view.atp_measures)
            daily = balance.groupBy("snapshot_date").agg(excess.alias("excess"))
            wrong = daily.agg(count_if(col("excess") != 0).alias("dates_off"))
            offenders[view.name] = wrong.filter(col("dates_off") > 0)
    return offenders


def facts_state_their_certainty(warehouse: Warehouse) -> Violations:
    """Every fact row has a certainty level."""
    return {
        fact.name: warehouse[fact]
        .filter(col(CERTAINTY_COLUMN).isNull())
        .select(*fact.grain)
        for fact in FACTS
    }


def campaign_is_covered(warehouse: Warehouse) -> Violations:
    """The facts that the campaign is judged by have rows from it."""
    campaign = warehouse.policy.calendar.campaign
    return _find_empty_tables(
        {
            fact.name: filter_by_phase_dates(warehouse[fact], fact.dated_by, campaign)
            for fact in CAMPAIGN_FACTS
        }
    )


def stock_agrees_with_the_ledger(warehouse: Warehouse) -> Violations:
    """Store stock changed over the campaign by just what was moved."""
    fact = inventory_facts.fact_store_inventory_snapshot
    movements = warehouse[inventory_facts.fact_inventory_transaction]
    campaign = warehouse.policy.calendar.campaign
    return {fact.name: reconcile_inventory(warehouse[fact], movements, campaign)}


def estimates_stay_apart(warehouse: Warehouse) -> Violations:
    """No finance row passes an estimate off as paid, and the estimated view says what it is."""
    is_estimate = is_true(col(CERTAINTY_COLUMN) == ESTIMATED)
    is_passed_off = is_estimate & col(CONFIRMED_TRANSACTION)
    return {
        view.name: warehouse.spark.table(view.name).filter(
            is_passed_off | ~is_estimate if view.level == ESTIMATED else is_passed_off
        )
        for view in VIEWS
        if view.is_finance
    }


def deliveries_follow_pickups(warehouse: Warehouse) -> Violations:
    """No correctable clock drift is left on an order that claims to be reliable."""
    fact = sales_facts.fact_order_fulfilment
    lag = col("picked_to_delivered_hours")
    is_correctable = (lag < 0) & (lag >= -warehouse.policy.max_clock_drift_hours)
    drifting = warehouse[fact].filter(
        is_correctable & ~is_true(col(CERTAINTY_COLUMN) == UNRELIABLE)
    )
    return {fact.name: drifting.select(*fact.grain, lag)}


CHECKS = (
    tables_are_filled,
    dates_are_in_the_calendar,
    grains_are_unique,
    store_lines_add_up,
    stock_is_not_summed_across_dates,
    facts_state_their_certainty,
    campaign_is_covered,
    stock_agrees_with_the_ledger,
    estimates_stay_apart,
    deliveries_follow_pickups,
)


def validate(warehouse: Warehouse) -> DataFrame:
    """Run every check, then store and return how many ``offenders`` each has.

    The offending rows themselves are stored, as JSON, in the report ``validation_offenders``.
    """
    numbered = dict(enumerate(CHECKS, start=1))
    as_json = to_json(struct("*"), {"timeZone": "UTC"}).alias("offending_row")

    def run(check: Callable[[Warehouse], Violations]) -> DataFrame:
        by_subject = {
            subject: rows.select(as_json) for subject, rows in check(warehouse).items()
        }
        return materialise(union_with_label(by_subject, "subject"))

    # As one query, all the checks would be planned anew whenever a shuffle of one of them ended.
    found = dict(
        zip(numbered, run_concurrently(warehouse.spark, run, CHECKS), strict=True)
    )
    offenders = warehouse.save_report(
        "validation_offenders", union_with_label(found, "check_no")
    )

    names = [(number, check.__name__) for number, check in numbered.items()]
    counts = offenders.groupBy("check_no").agg(count("*").alias("offenders"))
    results = (
        create_literal_df(warehouse.spark, names, "check_no int, check_name string")
        .join(counts, "check_no", "left")
        .fillna(0, "offenders")
        .withColumn("passed", col("offenders") == 0)
    )
    return warehouse.save_report("validation", results)
