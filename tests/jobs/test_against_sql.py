"""Check that every job with reference SQL exactly matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyhouse.job_index import JOBS
from tallyhouse.operators.hot_keys import MAX_GROUP_ROWS_SETTING
from tallyhouse.reference_sql import has_reference_sql, reference_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, data_dir, settings, write_extracts

EXACT_JOBS = [name for name in JOBS if has_reference_sql(name)]
JOBS_THAT_ORDER_GROUPS = [
    "silver_classified_listings",
    "listing_fraud_rings",
    "session_order_bridge",
    "match_unreferenced_picks",
    "dim_product_history",
    "fact_web_page_event",
    "revenue_by_category_and_tier",
    "oversold_order_lines",
]


def compare(spark: SparkSession, name: str, source: str) -> None:
    assert_matches_sql(JOBS[name](spark, source), reference_sql(name), source)


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_extracts(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )
    return {"odd_rows": edge_case_dir, "sample": data_dir("sf0.01")}


@pytest.fixture(scope="module")
def comparisons(request, spark, sources):
    """Run the selected comparisons concurrently in separate sessions and yield their futures."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, source): pool.submit(compare, spark.newSession(), name, sources[source])
        for name, source in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("source", ["odd_rows", "sample"])
def test_job_matches_reference_sql(comparisons, name, source):
    comparisons[name, source].result()


@pytest.mark.parametrize("name", JOBS_THAT_ORDER_GROUPS)
def test_job_matches_reference_sql_with_hot_keys(spark, sources, name):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 3}):
        compare(spark, name, sources["odd_rows"])
