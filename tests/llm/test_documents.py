import pytest

from tallyhouse.llm import documents as reading
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows


@pytest.fixture
def corpus(spark):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, None, None, None)]
    return documents(
        spark,
        [*edge_cases * 2, *((doc_id, generate_text(doc_id)) for doc_id in range(200))],
    )


def round_trip_documents(docs_df, source_dir):
    docs_df.coalesce(1).write.parquet(str(source_dir / "documents.parquet"))
    return reading.read_documents(docs_df.sparkSession, str(source_dir))


def test_single_file_corpus_is_repartitioned_without_data_loss(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(reading, "MIN_TASK_BYTES", 1)
    result_df = round_trip_documents(corpus, tmp_path)
    assert result_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism / 2
    assert rows(result_df) == rows(corpus)


@pytest.mark.parametrize(
    "limits", [{}, {"MIN_TASK_BYTES": 1, "ROW_GROUP_BYTES": 1}], ids=["tiny", "large"]
)
def test_tiny_or_large_corpus_is_not_shuffled(
    corpus, tmp_path, monkeypatch, capsys, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(reading, name, value)
    round_trip_documents(corpus, tmp_path).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_reading_empty_corpus_returns_no_rows(spark, tmp_path):
    assert round_trip_documents(documents(spark, []), tmp_path).count() == 0
