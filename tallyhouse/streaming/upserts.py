"""A merge-on-read table that supports micro-batch upserts without a full rewrite per batch."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_literal_df, union_with_label
from tallyhouse.operators.history import latest_per_key, filter_to_batch_keys
from tallyhouse.sources import files
from tallyhouse.sources.buckets import (
    BUCKET_COLUMN,
    collect_bucket_ids,
    repartition_by_bucket,
)
from tallyhouse.sources.store import TableStore

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"

Combiners = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class UpsertTable:
    """A table that stores only each batch's changed rows and merges them on read.

    The latest row per key is kept, unless ``combiners`` maps each non-key column to an aggregate
    such as ``sum`` or ``min``. Changes are compacted into a snapshot every ``compact_every``
    batches to bound the read cost. Writes are idempotent: a replayed batch overwrites its own
    earlier changes.

    Setting ``bucketed_by`` to a key column lets reads be restricted to given values of that key.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    combiners: Combiners | None = None
    bucketed_by: str | None = None
    compact_every: int = 20

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of changes. Requires ``combiners`` if it has multiple rows per key."""
        changes = self._combined(batch_df) if self.combiners else batch_df
        stored = self._write(_CHANGES, batch_id, changes)
        if (batch_id + 1) % self.compact_every == 0:
            self._write(_SNAPSHOTS, batch_id, self.read())
        return stored

    def read(
        self, before_batch: float = float("inf"), of: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's current rows, or its rows before ``before_batch`` was applied.

        If ``of`` is given, only rows whose ``bucketed_by`` value appears in it are read and merged.
        """
        snapshot_ids = self._batches(_SNAPSHOTS, -1, before_batch)[-1:]
        change_ids = self._batches(
            _CHANGES, max(snapshot_ids, default=-1), before_batch
        )
        parts = [
            self.store.read(self._part(kind, batch_id))
            for kind, batch_ids in ((_SNAPSHOTS, snapshot_ids), (_CHANGES, change_ids))
            for batch_id in batch_ids
        ]
        if not parts:
            return create_literal_df(self.store.spark, [], self.schema.toDDL())
        df = union_with_label(dict(enumerate(parts)), "_revision")
        if of is not None:
            pruned = df.filter(
                col(BUCKET_COLUMN).isin(collect_bucket_ids(of, self.bucketed_by))
            )
            df = filter_to_batch_keys(pruned, of, [self.bucketed_by])
        if len(parts) > 1 and self.combiners:
            df = self._combined(df)
        elif len(parts) > 1:
            df = latest_per_key(df, self.keys, ["_revision"])
        return df.select(*self.schema.names)

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> DataFrame:
        name = self._part(kind, batch_id)
        if self.bucketed_by is None:
            return self.store.replace(name, df)
        return self.store.replace(
            name, repartition_by_bucket(df, self.bucketed_by), [BUCKET_COLUMN]
        ).drop(BUCKET_COLUMN)

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.combiners.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _part(self, kind: str, batch_id: int) -> str:
        return f"{self.name}/{kind}/{batch_id:09d}"

    def _batches(self, kind: str, after: int, before: float) -> list[int]:
        batch_dirs = files.list_names(
            self.store.spark, f"{self.store.root}/{self.name}/{kind}"
        )
        ids_in_range = (int(name) for name in batch_dirs if after < int(name) < before)
        return [
            batch_id
            for batch_id in ids_in_range
            if self.store.location(self._part(kind, batch_id))
        ]
