"""Shared source, sink and checkpoint handling for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.session import SHUFFLE_PARTITIONS, apply_defaults, is_local
from tallyhouse.sources.extracts import stream_extract, with_lineage
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.upserts import Combiners, UpsertTable

STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs an extra lookup for every key that is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily default a local session to one state partition per core instead of 200.

    An explicitly configured partition count is left unchanged. Adaptive query execution cannot
    coalesce the partitions of a stateful query.
    """
    if not is_local(spark) or spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


class StreamOptions(JobOptions, total=False):
    """Optional arguments for a streaming job, including the micro-batch size."""

    files_per_batch: int


class StreamingJob:
    """Manage a job's streaming queries, with output and checkpoints under ``streams/<name>``.

    Exiting the ``with`` block waits until every query has processed all available data. On
    failure, all queries are stopped so that the job can be restarted.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source_dir: str,
        files_per_batch: int = 1000,
        **options: Unpack[JobOptions],
    ):
        apply_defaults(spark, STREAMING_SETTINGS)
        self.warehouse = Warehouse(spark, source_dir, **options)
        self.policy = self.warehouse.policy
        self._folder = f"{self.warehouse.store.root}/streams/{name}"
        self._files_per_batch = files_per_batch
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        try:
            if exc_type is None:
                for query in self._queries:
                    query.awaitTermination()
        finally:
            for query in self._queries:
                query.stop()

    def read(self, source: Table) -> DataFrame:
        """Read a source table as a stream using its declared schema."""
        warehouse = self.warehouse
        return stream_extract(
            warehouse.spark, warehouse.source_dir, source.name, self._files_per_batch
        )

    def read_with_lineage(self, source: Table) -> DataFrame:
        """Like :meth:`read`, but add each row's micro-batch timestamp and source file."""
        return with_lineage(self.read(source), current_timestamp())

    def table(
        self,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        **table_options: Any,
    ) -> UpsertTable:
        """Return an :class:`UpsertTable` for this job with the schema of ``template_df``."""
        store = TableStore(self.warehouse.spark, self._folder)
        return UpsertTable(store, name, template_df.schema, keys, **table_options)

    def append(self, name: str, stream: DataFrame) -> None:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        path = f"{self._folder}/{name}"
        self._start(name, stream.writeStream.format("parquet").option("path", path))

    def upsert(
        self,
        name: str,
        stream: DataFrame,
        keys: Sequence[str],
        combiners: Combiners | None = None,
    ) -> UpsertTable:
        """Upsert a streaming aggregate into a table, or aggregate a stream using ``combiners``."""
        table = self.table(name, stream, keys, combiners=combiners)
        self.on_updates(name, stream, table.upsert)
        return table

    def on_updates(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        self._start(
            name, stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpointed = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        )
        with _local_state_partitions(self.warehouse.spark):
            self._queries.append(checkpointed.trigger(availableNow=True).start())
