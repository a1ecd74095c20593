"""Per-job interface for reading, building and materialising warehouse tables."""

import logging
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future
from datetime import UTC, datetime
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tallyhouse.errors import ParityError
from tallyhouse.functions.times import date_in_phase
from tallyhouse.operators.checks import GrainCount, assert_grain, count_table_rows
from tallyhouse.plans.tables import BRONZE, GOLD, GovernedTable, Table
from tallyhouse.policy import DEFAULT_POLICY, Phase, Policy
from tallyhouse.session import apply_defaults, new_scratch_dir, run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.extracts import (
    LINEAGE_COLUMNS,
    read_extract_with_inferred_schema,
    read_extract,
    with_lineage,
)
from tallyhouse.sources.store import StagedTable, TableStore

log = logging.getLogger(__name__)

MONTH_PARTITION = "partition_month"
# Dimension keys inflate a fact's shuffle to 10x its input or more, so this size fills one task.
MAX_INPUT_BYTES_TO_GATHER = 4 * 2**20


def filter_by_phase_dates(df: DataFrame, date_column: str, phase: Phase) -> DataFrame:
    """Filter rows to a phase's date range, pruning partitions if partitioned by that date."""
    if MONTH_PARTITION in df.columns:
        df = df.filter(
            col(MONTH_PARTITION).between(phase.first.replace(day=1), phase.last)
        )
    return df.filter(date_in_phase(date_column, phase))


class JobOptions(TypedDict, total=False):
    """Optional arguments accepted by every job; see :class:`Warehouse`."""

    warehouse_dir: str | None
    schema_prefix: str | None
    policy: Policy


class Warehouse:
    """Resolves declared tables to DataFrames and materialises them on request.

    ``warehouse[table]`` reads a table that was stored or attached through this instance. Any other
    table resolves to a lazy plan over its inputs, back to the source extracts, so an ad hoc report
    writes nothing and never reads a stale table.

    Args:
        spark: The SparkSession to use.
        source_dir: The directory of Parquet extracts.
        warehouse_dir: The storage root; defaults to a new directory in ``spark.checkpoint.dir``.
        schema_prefix: If given, stored tables can be queried as ``<prefix>_<layer>.<table>``.
        policy: The business settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        schema_prefix: str | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.source_dir = str(source_dir)
        self.policy = policy
        self.grain_counts: dict[Table, GrainCount] = {}
        self._root = warehouse_dir
        self._root_lock = threading.Lock()
        self._schema_prefix = schema_prefix
        self._provided: dict[Table, DataFrame] = {}
        self._plans: dict[tuple[Table, tuple], DataFrame] = {}

    @property
    def store(self) -> TableStore:
        with self._root_lock:
            self._root = self._root or new_scratch_dir(self.spark, "warehouse")
        return TableStore(self.spark, self._root, self._schema_prefix)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._provided[table] if table in self._provided else self._plan(table)

    def provide(self, table: Table, df: DataFrame) -> None:
        """Use ``df`` for subsequent reads of ``table``."""
        self._provided[table] = (
            df.drop(*LINEAGE_COLUMNS) if table.layer == BRONZE else df
        )

    def attach(self, tables: Iterable[Table]) -> list[Table]:
        """Use each table's latest stored version for later reads, and return any missing tables."""
        missing = []
        for table in tables:
            if self.store.location(table.path):
                self.provide(table, self.store.read(table.path))
            else:
                missing.append(table)
        return missing

    def require(self, tables: Iterable[Table]) -> None:
        """Attach each table's latest stored version, materialising any missing tables."""
        self.refresh_all(self.attach(tables))

    def refresh(self, table: Table, expected_rows: int | None = None) -> DataFrame:
        """Compute a table, replace its stored version and return the stored DataFrame.

        The write is rejected if a Gold table violates its grain, or if any table's row count
        differs from ``expected_rows``. The previous version then stays in place.

        Refreshing a governed table also refreshes its stored flagged table; otherwise a later
        anomaly resolution would start from stale rows.
        """
        audit = partial(self._audit, table, expected_rows)
        return self._adopt(
            table, self.store.replace(table.path, *self._laid_out(table), audit)
        )

    def refresh_all(
        self, tables: Iterable[Table], expected_rows: Mapping[Table, int] | None = None
    ) -> None:
        """Refresh tables concurrently, with each waiting for its upstream dependencies.

        Costly tables start first. Costly intermediates shared by several are also materialised.
        """
        targets = list(tables)
        consumer_counts = Counter(
            dep for table in targets for dep in self._steps_of(table, targets)
        )
        shared_deps = [
            dep for dep, count in consumer_counts.items() if dep.is_costly and count > 1
        ]
        futures = {table: Future() for table in [*shared_deps, *targets]}

        def refresh_when_ready(table: Table) -> None:
            try:
                for ancestor in table.ancestors() & futures.keys():
                    futures[ancestor].result()
                futures[table].set_result(
                    self.refresh(table, (expected_rows or {}).get(table))
                )
            except BaseException as error:
                futures[table].set_exception(error)
                raise

        def get_priority(table: Table) -> tuple[bool, int]:
            downstream = [other for other in futures if table in other.ancestors()]
            return any(node.is_costly for node in (table, *downstream)), len(downstream)

        # A table has higher priority than its dependents, so it starts before they block on it.
        run_concurrently(
            self.spark,
            refresh_when_ready,
            sorted(futures, key=get_priority, reverse=True),
        )

    def correct(self, tables: Sequence[GovernedTable]) -> None:
        """Publish corrected versions of flagged tables. If any row count changes, publish none.

        All are staged first, so that a single query counts both the corrected and flagged tables.
        """
        staged_tables = dict(
            zip(tables, run_concurrently(self.spark, self._draft, tables), strict=True)
        )
        flagged_dfs = {table.flagged: self[table.flagged] for table in tables}
        counts = _count_rows(
            flagged_dfs
            | {table: staged.rows for table, staged in staged_tables.items()}
        )
        for table in tables:
            _check_parity(table, counts[table], counts[table.flagged])
        run_concurrently(
            self.spark, lambda table: self._publish(table, staged_tables[table]), tables
        )

    def count_rows(self, tables: Iterable[Table]) -> dict[Table, int]:
        """Return the row count of each table, computed in a single job."""
        return _count_rows({table: self[table] for table in tables})

    def save_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the report of a stage or check, and return the stored DataFrame."""
        return self.store.replace(f"reports/{name}", report_df)

    def _draft(self, table: Table) -> StagedTable:
        return self.store.draft(table.path, *self._laid_out(table))

    def _laid_out(self, table: Table) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame to write for a table, and its partition columns."""
        if isinstance(table, GovernedTable) and self._is_stored_but_not_read(
            table.flagged
        ):
            self.refresh(table.flagged)
        if table.layer == BRONZE:
            extract_df = read_extract_with_inferred_schema(
                self.spark, self.source_dir, table.name
            )
            df = with_lineage(extract_df, datetime.now(UTC))
        else:
            df = self._plan(table)
        if not table.dated_by:
            return df, []
        output_df = df.withColumn(MONTH_PARTITION, trunc(table.dated_by, "month"))
        # Each task writes a file per month, so rebalance small tables to avoid many small files.
        # Large tables already produce well-sized files, so they skip shuffling every key.
        if files.fits_size_limit(
            self.spark, df.inputFiles(), MAX_INPUT_BYTES_TO_GATHER
        ):
            output_df = output_df.hint("rebalance", MONTH_PARTITION)
        return output_df, [MONTH_PARTITION]

    def _publish(self, table: Table, staged: StagedTable) -> DataFrame:
        return self._adopt(table, self.store.publish(staged))

    def _adopt(self, table: Table, stored_df: DataFrame) -> DataFrame:
        self.provide(table, stored_df)
        log.info("Replaced %s", table.path)
        return self[table]

    def _audit(
        self, table: Table, expected_rows: int | None, written_df: DataFrame
    ) -> None:
        if table.layer == GOLD:
            self.grain_counts[table] = assert_grain(written_df, table.grain, table.name)
        if expected_rows is None:
            return
        actual_rows = (
            self.grain_counts[table].rows if table.layer == GOLD else written_df.count()
        )
        _check_parity(table, actual_rows, expected_rows)

    def _is_stored_but_not_read(self, table: Table) -> bool:
        return (
            table not in self._provided and self.store.location(table.path) is not None
        )

    def _steps_of(self, table: Table, stored: Collection[Table]) -> set[Table]:
        """Return the upstream tables that must be computed, rather than read, to build a table."""
        computed_deps = (
            dep for dep in table.reads if not (dep in stored or dep in self._provided)
        )
        return {
            dep
            for parent in computed_deps
            for dep in (parent, *self._steps_of(parent, stored))
        }

    def _plan(self, table: Table) -> DataFrame:
        inputs = tuple(self[parent] for parent in table.reads) or (self.spark,)
        if (table, inputs) not in self._plans:
            if table.layer == BRONZE:
                plan = read_extract(self.spark, self.source_dir, table.name)
            else:
                plan = table.compute(inputs, self.policy)
            self._plans.setdefault((table, inputs), plan)
        return self._plans[table, inputs]


def _count_rows(table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
    if not table_dfs:
        return {}
    counts = dict(
        count_table_rows({table.path: df for table, df in table_dfs.items()}).collect()
    )
    return {table: counts[table.path] for table in table_dfs}


def _check_parity(table: Table, actual_rows: int, expected_rows: int) -> None:
    if actual_rows != expected_rows:
        raise ParityError(
            f"{table.path} has {actual_rows} rows instead of {expected_rows}"
        )
