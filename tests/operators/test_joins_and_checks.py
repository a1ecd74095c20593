from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, when

from tallyhouse.errors import GrainError, ParityError
from tallyhouse.operators import checks
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.operators.governance import (
    Rule,
    apply_rules,
    flag_anomalies,
    has_reason,
)
from tallyhouse.operators.joins import find_orphans, join_on_business_key, lookup
from tallyhouse.operators.profiles import estimate_column_profile, profile_columns
from tallyhouse.operators.snapshots import fill_snapshot_gaps, rollup_semi_additive
from tests.support import collect_by_key, rows, settings


def test_union_by_name_orders_columns_by_first_appearance(spark):
    column_layouts = ["a", "ba", "c", "a", "db"]
    union_df = union_by_name(
        spark.range(1).select(*(lit(i).alias(name) for name in names))
        for i, names in enumerate(column_layouts)
    )
    assert union_df.columns == ["a", "b", "c", "d"]
    assert rows(union_df) == [
        (0, None, None, None),
        (1, 1, None, None),
        (3, None, None, None),
        (None, 4, None, 4),
        (None, None, 2, None),
    ]


def test_lookup_uses_skew_join_with_aggregated_lookup_table(spark, capsys):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts_df = spark.range(0, 60_000, numPartitions=8).withColumn("key", key)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        total_df = lookup(facts_df, facts_df.groupBy("key").count(), "key").agg(
            F.sum("count")
        )
        assert total_df.collect()[0][0] == 20_000**2 + 40_000
        total_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_keys_match_across_int_types_and_formats_but_not_on_null(spark):
    child_df = create_literal_df(
        spark,
        [(1, " ec-1 "), (2, "EC-9"), (None, None)],
        "parent_id int, reference string",
    )
    parent_df = create_literal_df(
        spark, [(1, "EC-1"), (None, None)], "id bigint, number string"
    )
    assert rows(find_orphans(child_df, parent_df, "parent_id", "id"), "parent_id") == [
        (2,)
    ]
    joined_df = join_on_business_key(child_df, parent_df, "reference", "number")
    assert collect_by_key(joined_df, "parent_id", "is_matched") == {
        1: True,
        2: False,
        None: False,
    }


@pytest.fixture
def overlapping_rules():
    amount = col("amount")
    return [
        Rule("LARGE", amount > 10, "HALVED", corrects={"amount": floor(amount / 2)}),
        Rule("VERY_LARGE", amount > 100, "REFERRED", settles=amount < 1000),
    ]


@pytest.fixture
def amounts(spark):
    return create_literal_df(
        spark, enumerate([5, None, 50, 500, 1500]), "id int, amount bigint"
    )


def test_flag_anomalies_leaves_values_unchanged(amounts, overlapping_rules):
    flagged_df = flag_anomalies(amounts, overlapping_rules)
    flag_cols = ["anomaly_flag", "anomaly_reason_code", "data_quality_status"]
    assert rows(flagged_df, "amount", *flag_cols) == [
        (5, False, None, "CLEAN"),
        (50, True, "LARGE", "FLAGGED"),
        (500, True, "LARGE,VERY_LARGE", "FLAGGED"),
        (1500, True, "LARGE,VERY_LARGE", "FLAGGED"),
        (None, False, None, "CLEAN"),
    ]


def test_apply_rules_preserves_originals_and_is_idempotent(amounts, overlapping_rules):
    resolved_df = apply_rules(amounts, overlapping_rules)
    audit_cols = [
        "amount_original",
        "amount",
        "resolution_method",
        "data_quality_status",
    ]
    assert rows(resolved_df, *audit_cols) == [
        (5, 5, None, "CLEAN"),
        (50, 25, "HALVED", "RESOLVED"),
        (500, 250, "HALVED,REFERRED", "RESOLVED"),
        (1500, 750, "HALVED,REFERRED", "FLAGGED"),
        (None, None, None, "CLEAN"),
    ]
    assert rows(
        resolved_df.dropna(subset="open_reason_code"), "id", "open_reason_code"
    ) == [(4, "VERY_LARGE")]
    assert rows(apply_rules(resolved_df, overlapping_rules)) == rows(resolved_df)


def test_has_reason_does_not_match_substrings(amounts, overlapping_rules):
    flagged_df = flag_anomalies(amounts, overlapping_rules[1:])
    assert flagged_df.filter(has_reason("LARGE")).count() == 0
    assert flagged_df.filter(has_reason("VERY_LARGE")).count() == 2


def test_snapshot_gaps_are_forward_filled_and_interpolated(spark):
    snapshots = [
        ("a", date(2024, 2, 28), 10),
        ("a", date(2024, 3, 2), 16),
        ("b", date(2024, 3, 9), 1),
    ]
    df = create_literal_df(spark, snapshots, "key string, day date, qty bigint")
    filled_df = fill_snapshot_gaps(df, ["key"], "day", interpolate=["qty"])
    assert rows(filled_df, "day", "qty", "qty_interpolated", "is_reconstructed") == [
        (date(2024, 2, 28), 10, 10.0, False),
        (date(2024, 2, 29), 10, 12.0, True),
        (date(2024, 3, 1), 10, 14.0, True),
        (date(2024, 3, 2), 16, 16.0, False),
        (date(2024, 3, 9), 1, 1.0, False),
    ]


def test_semi_additive_rollup_sums_within_but_not_across_dates(spark):
    balances = [(1, 4), (1, 6), (2, 2), (31, 6)]
    df = create_literal_df(
        spark, [(date(2024, 7, d), qty) for d, qty in balances], "day date, qty int"
    )
    assert rows(rollup_semi_additive(df, [], "day", "qty")) == [
        (date(2024, 7, 1), 3, 10, 6, 2, 6.0)
    ]


def test_row_count_parity_treats_missing_tables_as_empty_and_ignores_unlisted(spark):
    counts_df = checks.count_table_rows(
        {"full": spark.range(3), "unlisted": spark.range(1)}
    )
    manifest_df = create_literal_df(
        spark,
        [("full", 3), ("unused", 0), ("lost", 5)],
        "table_name string, expected_rows bigint",
    )
    statuses = collect_by_key(
        checks.check_row_count_parity(counts_df, manifest_df),
        "table_name",
        "validation_status",
    )
    assert statuses == {"full": "PASS", "unused": "PASS", "lost": "FAIL"}


def test_grain_violations_are_counted_by_group(spark):
    records = [(1, "a"), (1, "a"), (1, "a"), (None, "a"), (None, None), (2, "a")]
    df = create_literal_df(spark, records, "id int, value string")
    assert rows(checks.count_grain_violations(df, ["id"])) == [(6, 2, 3, 1, False)]
    with pytest.raises(GrainError, match="6 rows for 3 values"):
        checks.assert_grain(df, ["id"])


def test_assert_same_rows_rejects_swapped_columns_and_missing_rows(spark):
    source_df = create_literal_df(
        spark, [("x", None), ("y", "y")], "a string, b string"
    )
    checks.assert_same_rows(source_df.orderBy(desc("a")), source_df)
    with pytest.raises(ParityError):
        checks.assert_same_rows(source_df.toDF("b", "a"), source_df)
    with pytest.raises(ParityError, match="-1 rows"):
        checks.assert_same_rows(source_df.limit(1), source_df)


def test_amount_check_tolerates_one_cent_difference(spark):
    printed_amounts = [(Decimal("1.01"),), (Decimal("0.98"),), (None,)]
    df = create_literal_df(spark, printed_amounts, "printed decimal(18,2)")
    mismatches_df = checks.find_amount_mismatches(df, col("printed"), lit(1))
    assert rows(mismatches_df, "difference") == [(Decimal("-0.02"),)]


def test_profiles_use_native_type_ordering_and_count_empty_strings(spark):
    df = create_literal_df(
        spark,
        [(9, "", None, [1]), (10, "", None, None)],
        "id int, text string, flag boolean, list array<int>",
    )
    profile = rows(profile_columns({"full": df, "void": df.select("id").limit(0)}))
    assert profile == [
        ("full", "flag", 2, 2, 0, False, None, None),
        ("full", "id", 2, 0, 2, True, "9", "10"),
        ("full", "text", 2, 0, 1, False, "", ""),
        ("void", "id", 0, 0, 0, False, None, None),
    ]
    assert rows(estimate_column_profile(df)) == [row[1:5] for row in profile[:3]]
