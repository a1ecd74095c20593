"""Versioned Parquet tables using the write-audit-publish pattern.

``<root>/<layer>/<table>/v000007/`` holds a full snapshot of a table. The marker ``v000007.json``
beside it publishes that version and records its schema. Readers use the latest published version,
so an interrupted write or a failed audit leaves the table unchanged, and a table can be rebuilt
from its own contents. This module never deletes data; see :meth:`TableStore.superseded`.

An incremental update writes only the affected hash buckets. Its marker maps every bucket to the
version that contains it.
"""

import json
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.buckets import (
    BUCKET_COLUMN,
    collect_bucket_ids,
    repartition_by_bucket,
)

# Tables are published in parallel, but the metastore rejects concurrent creation of a schema.
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class StagedTable:
    """A table version that has been written but is not yet visible to readers."""

    name: str
    folder: str
    schema: StructType
    rows: DataFrame


@dataclass(frozen=True)
class TableStore:
    """The tables under one root folder, each named like ``silver/ec_orders``.

    With a ``schema_prefix``, publishing also points the catalog view ``<prefix>_silver.ec_orders``
    at the new copy, so that SQL users never deal with folders.
    """

    spark: SparkSession
    root: str
    schema_prefix: str | None = None

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored data.

        ``audit`` runs on the staged data before it is published and can raise to reject it.
        """
        staged = self.draft(name, df, partition_by)
        if audit:
            audit(staged.rows)
        return self.publish(staged)

    def draft(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedTable:
        """Stage ``df`` as the table's next version without publishing it."""
        version_dir = self._folder(name, self._next_version(name))
        df.write.partitionBy(*partition_by).parquet(version_dir)
        return StagedTable(
            name,
            version_dir,
            df.schema,
            self.spark.read.schema(df.schema).parquet(version_dir),
        )

    def publish(self, staged: StagedTable) -> DataFrame:
        """Publish a staged version and return its data."""
        files.write_text_atomically(
            self.spark, f"{staged.folder}.json", staged.schema.json()
        )
        self._point_view_at(staged.name, staged.folder, staged.rows)
        return staged.rows

    def update(
        self,
        name: str,
        key_col: str,
        batch_df: DataFrame,
        merge: Callable[[DataFrame | None], DataFrame],
    ) -> DataFrame:
        """Rewrite the buckets that the batch's ``key_col`` values hash to and return their rows.

        ``merge`` receives the existing rows of those buckets, or None for a new table, and returns
        their new contents. An unbucketed table is passed in full and rewritten as buckets.
        """
        unchanged_buckets, existing_df = {}, None
        if self.location(name):
            schema, bucket_versions = self._marker(name)
            if bucket_versions is None:
                existing_df = self.read(name)
            else:
                affected_buckets = {
                    f"{BUCKET_COLUMN}={bucket}"
                    for bucket in collect_bucket_ids(batch_df, key_col)
                }
                unchanged_buckets = {
                    partition: v
                    for partition, v in bucket_versions.items()
                    if partition not in affected_buckets
                }
                existing_df = self._read_buckets(
                    name,
                    schema,
                    dict(bucket_versions.items() - unchanged_buckets.items()),
                )

        merged_df = merge(existing_df)
        version = self._next_version(name)
        version_dir = self._folder(name, version)
        repartition_by_bucket(merged_df, key_col).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(version_dir)
        partitions = [
            entry
            for entry in files.list_names(self.spark, version_dir)
            if entry.startswith(BUCKET_COLUMN)
        ]
        written_buckets = dict.fromkeys(partitions, version)
        marker = {
            **merged_df.schema.jsonValue(),
            "buckets": unchanged_buckets | written_buckets,
        }
        files.write_text_atomically(
            self.spark, f"{version_dir}.json", json.dumps(marker)
        )
        if self.schema_prefix:
            pattern = ",".join(
                f"v{v:06d}/{partition}/*" for partition, v in marker["buckets"].items()
            )
            self._point_view_at(
                name, f"{self.root}/{name}/{{{pattern}}}", self.read(name)
            )
        return self._read_buckets(name, merged_df.schema, written_buckets)

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of the table."""
        schema, bucket_versions = self._marker(name)
        if bucket_versions is None:
            return self.spark.read.schema(schema).parquet(self.location(name))
        return self._read_buckets(name, schema, bucket_versions)

    def location(self, name: str) -> str | None:
        """Return the directory of the latest published version, or None if there is none."""
        published_versions = self._versions(name, ".json")
        return (
            self._folder(name, max(published_versions)) if published_versions else None
        )

    def superseded(self, name: str) -> list[str]:
        """List superseded version directories, which a retention job may delete once unused."""
        if self.location(name) is None:
            return []
        current_version = max(self._versions(name, ".json"))
        bucket_versions = self._marker(name)[1] or {}
        unused_versions = (
            v for v in self._versions(name) if v not in bucket_versions.values()
        )
        return [self._folder(name, v) for v in unused_versions if v < current_version]

    def catalog_name(self, name: str) -> str:
        """Return the qualified name of the table's catalog view. Requires a ``schema_prefix``."""
        layer, _, table = name.partition("/")
        return f"`{self.schema_prefix}_{layer}`.`{table}`"

    def _marker(self, name: str) -> tuple[StructType, dict[str, int] | None]:
        """Read the published schema and, for a bucketed table, the bucket-to-version mapping."""
        version_dir = self.location(name)
        if version_dir is None:
            raise FileNotFoundError(f"No table {name} is stored under {self.root}")
        marker = json.loads(files.read_text(self.spark, f"{version_dir}.json"))
        return StructType.fromJson(marker), marker.get("buckets")

    def _read_buckets(
        self, name: str, schema: StructType, bucket_versions: dict[str, int]
    ) -> DataFrame:
        paths = (
            f"{self._folder(name, v)}/{partition}"
            for partition, v in bucket_versions.items()
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _point_view_at(self, name: str, path: str, published_df: DataFrame) -> None:
        if not self.schema_prefix:
            return
        view = self.catalog_name(name)
        schema = view.partition(".")[0]
        schema_location = f"{self.root}/catalog/{name.partition('/')[0]}"
        if published_df.inputFiles():
            query = f"SELECT * FROM parquet.`{path}`"
        else:
            query = f"SELECT inline(CAST(array() AS array<{published_df.schema.simpleString()}>))"
        with _catalog_lock:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location!r}"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _next_version(self, name: str) -> int:
        return max(self._versions(name), default=0) + 1

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _versions(self, name: str, suffix: str = "") -> list[int]:
        entries = files.list_names(self.spark, f"{self.root}/{name}")
        matches = (
            re.fullmatch(rf"v(\d+){re.escape(suffix)}", entry) for entry in entries
        )
        return [int(match[1]) for match in matches if match]
