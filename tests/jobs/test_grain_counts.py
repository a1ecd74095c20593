"""Test that grain counts are exact without shuffling one row per distinct key."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.gold.engagement_facts import fact_web_page_event
from tallyhouse.gold.star import FACTS
from tallyhouse.operators import checks
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.validation import grains_are_unique
from tests.support import rows

VALUES_BY_TYPE = {
    "bigint": [-(2**63), 2**63 - 1, 2**32, *range(-130, 130)],
    "int": [-(2**31), 2**31 - 1, -64, -1, 0, 31, 32, 63, 64],
    "date": [date(1969, 12, 31), date(1970, 1, 1), date(1970, 3, 6), date(2024, 8, 8)],
    "string": ["", "0", "00"],
}


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_count_grain_returns_exact_total_and_distinct_counts(spark, kind):
    keys = [
        (value, node) for value in [*VALUES_BY_TYPE[kind], None] for node in ("a", None)
    ]
    df = create_literal_df(spark, [*keys, *keys[::3]], f"id {kind}, node string")
    assert checks.count_grain(df, ["id", "node"]) == (
        len(keys) + len(keys[::3]),
        len(keys),
    )
    assert checks.count_grain(df.limit(0), ["id", "node"]) == (0, 0)


def test_listing_duplicates_shuffles_only_facts_with_duplicate_keys(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path)
    for fact in FACTS:
        value = col("id") % (2 if fact is fact_web_page_event else 3)
        warehouse.provide(
            fact, spark.range(3).withColumns(dict.fromkeys(fact.grain, value))
        )
    duplicates_by_fact = grains_are_unique(warehouse)
    assert list(duplicates_by_fact) == [fact.name for fact in FACTS]
    for name, duplicates in duplicates_by_fact.items():
        has_duplicates = name == fact_web_page_event.name
        duplicates.explain()
        assert ("Exchange" in capsys.readouterr().out) == has_duplicates
        assert rows(duplicates) == ([(0, 2)] if has_duplicates else [])
