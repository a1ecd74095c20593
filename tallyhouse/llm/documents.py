"""Corpus loading for compute-heavy jobs, where processing costs far more than the read."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.extracts import read_extract_with_inferred_schema

# Minimum input size that justifies the overhead of starting a task and its Python worker.
MIN_TASK_BYTES = 1 << 20
# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the full ``documents`` table with enough partitions to keep the cluster busy.

    The corpus is repartitioned only if its file layout would leave over half the cores idle.
    Otherwise it keeps its input partitioning, so large corpora are never shuffled.
    """
    docs = read_extract_with_inferred_schema(spark, source_dir, "documents")
    size_bytes = files.total_bytes(spark, f"{source_dir}/documents.parquet")
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    needs_repartition = (
        size_bytes / ROW_GROUP_BYTES < num_tasks / 2
        and len(docs.inputFiles()) < num_tasks / 2
    )
    return docs.repartition(num_tasks) if needs_repartition else docs
