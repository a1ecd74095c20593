"""Test that key coverage is exact for any key and uses one compact shuffle per dimension."""

import re
from hashlib import sha256

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.quality.coverage import key_coverage
from tallyhouse.session import materialise
from tests.support import rows, settings


def test_fact_and_dimension_keys_are_matched_in_one_shuffle_of_digests(spark, capsys):
    known, unknown = (
        sha256(natural_key).hexdigest() for natural_key in (b"known", b"unknown")
    )
    # Synthetic malformed keys. Some collide with another key once decoded, or yield no bytes.
    malformed_keys = [known.upper(), "0a", "a", "", "not hex"]
    facts = {
        name: materialise(create_literal_df(spark, zip(keys), "customer_key string"))
        for name, keys in {
            "sales": [known, known, unknown, unknown, None],
            "visits": [known, unknown, *malformed_keys],
            "nothing": [],
        }.items()
    }
    dim_keys = {
        "customer_key": create_literal_df(
            spark, zip([known, known, None]), "key string"
        )
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        coverage = key_coverage(facts, dim_keys)
        coverage.explain()
        assert rows(coverage) == [
            ("sales", "customer_key", 5, 1, 2, 1),
            ("visits", "customer_key", 7, 0, 6, 6),
        ]
    plan = capsys.readouterr().out
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
    assert "unhex" in plan


def test_role_playing_date_uses_date_dimension_and_key_without_dimension_is_orphan(
    spark,
):
    fact = create_literal_df(
        spark,
        [("d1", "x"), ("d2", "x"), (None, None)],
        "placed_date_key string, odd_key string",
    )
    dim_keys = {"date_key": create_literal_df(spark, [("d1",)], "date_key string")}
    assert rows(key_coverage({"orders": fact}, dim_keys)) == [
        ("orders", "odd_key", 3, 1, 2, 1),
        ("orders", "placed_date_key", 3, 1, 1, 1),
    ]
