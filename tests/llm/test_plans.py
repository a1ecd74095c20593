"""Scalability regression tests for the physical plans of the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.job_index import discover_jobs
from tallyhouse.llm import jobs
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.support import data_dir, settings

JOBS = discover_jobs(jobs)
JOBS_WITHOUT_PYTHON_UDFS = {
    "document_shards",
    "raked_mixture",
    "texts_without_boilerplate",
}
SHUFFLE_FREE_JOBS = {"bpe_round_trip", "predicted_languages", "toxicity_scores"}


@pytest.mark.parametrize("name", JOBS)
def test_job_plans_avoid_expensive_operators(spark, capsys, monkeypatch, name):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        JOBS[name](spark, data_dir("sf0.001")).explain()
    plans = capsys.readouterr().out
    last_plan = plans.rpartition("== Physical Plan ==")[2]

    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    if name in JOBS_WITHOUT_PYTHON_UDFS:
        assert not re.search("Python|Pandas|Arrow", plans)
    if name in SHUFFLE_FREE_JOBS:
        assert "Exchange" not in last_plan
        assert last_plan.count("ArrowEvalPython") == 1


def test_drop_near_duplicates_shuffles_text_once(spark, capsys):
    docs = read_extract_with_inferred_schema(spark, data_dir("sf0.001"), "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(docs).explain("formatted")
    assert (
        len(re.findall(r"Exchange\nInput.*(?:text|first)#", capsys.readouterr().out))
        == 1
    )
