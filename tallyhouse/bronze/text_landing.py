"""Ingest CSV and JSON exports into Bronze and quarantine malformed records."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.tables import Table
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import LINEAGE_COLUMNS, with_lineage
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.text_files import RAW_RECORD, read_text_export


class IngestionResult(NamedTuple):
    """The Bronze and quarantine tables written for an export. Each record is in exactly one."""

    landed: DataFrame
    quarantined: DataFrame


def ingest_text_export(
    store: TableStore, table: Table, path: str, file_format: str, ingested_at: datetime
) -> IngestionResult:
    """Overwrite a Bronze table with valid records and its quarantine table with malformed ones."""
    raw_df = read_text_export(
        store.spark, path, file_format, SOURCE_SCHEMAS[table.name]
    )
    # Materialise first: with column pruning, Spark would miss parse errors in unused columns.
    records = materialise(with_lineage(raw_df, ingested_at))
    is_malformed = col(RAW_RECORD).isNotNull()
    return IngestionResult(
        store.replace(table.path, records.filter(~is_malformed).drop(RAW_RECORD)),
        store.replace(
            f"quarantine/{table.name}",
            records.filter(is_malformed).select(RAW_RECORD, *LINEAGE_COLUMNS),
        ),
    )
