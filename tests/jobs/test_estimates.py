"""Compare sketches with exact results, and model scores with a baseline on held-out rows."""

from datetime import timedelta

import pandas as pd
import pytest

from tallyhouse.analysis.journeys import approx_campaign_reach
from tallyhouse.analysis.service import approx_delivery_percentiles
from tallyhouse.learning.jobs import learn_cart_abandonment, learn_late_delivery_risk
from tallyhouse.profiling.structure import approx_key_profile
from tallyhouse.reference_sql import reference_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    parse_utc,
    collect_by_key,
    data_dir,
    rows,
    run_sql,
    write_extracts,
)


@pytest.fixture(scope="module", params=["odd rows", "sample"])
def source(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir("sf0.1")
    return write_extracts(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=4)
    )


def query_rows(sql: str, source: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, source).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, source):
    profile = rows(approx_key_profile(spark, source))
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count({column}), count(DISTINCT {column}) "
        f"FROM {table}"
        for table, column, *_ in profile
    )
    assert len(profile) == 40
    for actual, (_, _, total, non_null, distinct) in zip(
        profile, sorted(query_rows(counts_sql, source)), strict=True
    ):
        assert actual[2:] == (
            total,
            total - non_null,
            pytest.approx(distinct, rel=0.05),
        )
        assert actual[4] <= non_null


def test_campaign_reach_is_within_five_percent(spark, source):
    exact_rows = sorted(query_rows(reference_sql("exact_campaign_reach"), source))
    expected = [
        (*period, pytest.approx(visitors, rel=0.05)) for *period, visitors in exact_rows
    ]
    assert rows(approx_campaign_reach(spark, source)) == expected


def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    exact_rows = sorted(query_rows(reference_sql("exact_delivery_hours"), source))
    for actual, (*group, hours) in zip(
        rows(approx_delivery_percentiles(spark, source)), exact_rows, strict=True
    ):
        assert actual[:3] == (*group, len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            assert value in hours
            assert sum(other < value for other in hours) <= (quantile + 0.005) * len(
                hours
            )
            assert sum(other <= value for other in hours) >= (quantile - 0.005) * len(
                hours
            )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.mark.parametrize(
    ("job", "examples_sql"),
    [
        (
            learn_late_delivery_risk,
            f"""SELECT order_id AS id, lifecycle_hours > 120 AS outcome, delivery_method AS segment,
                       placed_ts >= '2024-08-01' AS held_out
                FROM ({reference_sql("delivered_orders")})
                WHERE outcome IS NOT NULL AND (held_out OR delivered_ts < '2024-08-01')""",
        ),
        (
            learn_cart_abandonment,
            f"""SELECT session_id AS id, purchases = 0 AS outcome, device_type AS segment,
                       started_ts >= '2024-08-01' AS held_out
                FROM ({reference_sql("shop_sessions")}) WHERE carts > 0""",
        ),
    ],
    ids=["late delivery", "cart abandonment"],
)
def test_model_is_deterministic_and_beats_segment_baseline(spark, job, examples_sql):
    sample_dir = data_dir("sf0.1")
    examples = (
        run_sql(examples_sql, sample_dir).to_pandas().set_index("id").sort_index()
    )
    training = examples[~examples.held_out]
    held_out = examples[examples.held_out]
    segment_rates = training.groupby("segment").outcome.mean()
    baseline = held_out.segment.map(segment_rates).fillna(training.outcome.mean())

    predictions = rows(job(spark, sample_dir))
    assert [row[:2] for row in predictions] == list(held_out.outcome.items())
    scores = pd.Series([row[2] for row in predictions], held_out.index)
    assert scores.between(0, 1).all()
    assert area_under_curve(held_out.outcome, scores) > area_under_curve(
        held_out.outcome, baseline
    )
    assert rows(job(spark, sample_dir)) == predictions


def test_events_after_first_cart_event_do_not_affect_scores(spark, tmp_path):
    cart_event = dict(
        session_id="watched",
        event_type_code="ADD_TO_CART",
        event_ts=parse_utc("2024-08-20"),
    )
    events = [
        *generate_edge_case_tables(seed=5)["web_events"],
        cart_event | {"event_id": 1000},
    ]
    later_event = cart_event | dict(
        event_ts=parse_utc("2024-08-20") + timedelta(minutes=1), customer_id="C1"
    )
    subsequent_events = [
        later_event | dict(event_id=1001),
        later_event | dict(event_id=1002, event_type_code="PURCHASE"),
    ]

    def score_sessions(source_dir, web_events):
        predictions = learn_cart_abandonment(
            spark, write_extracts(source_dir, web_events=web_events)
        )
        return collect_by_key(predictions, "session_id", "abandon_probability")

    assert score_sessions(tmp_path / "before", events) == score_sessions(
        tmp_path / "after", events + subsequent_events
    )


def test_score_defaults_to_half_without_training_data(spark, extracts):
    cart_event = dict(
        session_id="s", event_type_code="ADD_TO_CART", event_ts=parse_utc("2024-08-20")
    )
    assert rows(learn_cart_abandonment(spark, extracts(web_events=[cart_event]))) == [
        ("s", True, 0.5)
    ]
