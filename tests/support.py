"""Helpers for building small inputs and comparing results. All test records are synthetic."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SOURCE_SCHEMAS

_CODE_ENTRIES = [
    ("EC_STATUS", "CNL", "CANCELLED", None),
    ("EC_STATUS", "DLV", "DELIVERED", None),
    ("EC_STATUS", "NEW", "PLACED", None),
    ("POS_STATUS", "VOID", "CANCELLED", None),
    ("POS_STATUS", "NEW", "PARKED", None),
    ("STORE_MOVEMENT", "PICK", "PICK", None),
    ("WAREHOUSE_MOVEMENT", "PCK", "PICK", None),
    ("STEP", "PRODUCT_VIEW", "PRODUCT_VIEW", "PRODUCT"),
    ("STEP", "ADD_TO_CART", "ADD_TO_CART", "CART"),
    ("STEP", "PURCHASE", "PURCHASE", "PURCHASE"),
    ("CATEGORY", "KETTLE", "KETTLE", "KITCHEN"),
    ("CATEGORY", "KITCHEN", "KITCHEN", "HOME"),
    ("STORE", "S1", "S1", "WEST"),
]
CODES = [
    dict(
        code_id=code_id,
        code_set=code_set,
        code=code,
        canonical_code=canonical,
        parent_code=parent,
    )
    for code_id, (code_set, code, canonical, parent) in enumerate(_CODE_ENTRIES)
]

_NEW_YEAR = datetime(2024, 1, 1)
# Defaults for non-nullable columns, used when a test does not set them.
_COLUMN_DEFAULTS = {
    "pc_products": {"changed_at": _NEW_YEAR},
    "account_records": {
        "source_system": "EC",
        "changed_at": _NEW_YEAR,
        "received_at": _NEW_YEAR,
    },
    "order_events": {"source_system": "DC", "received_at": _NEW_YEAR},
    "inventory_movements": {
        "node_type": "STORE",
        "node_id": "S1",
        "received_at": _NEW_YEAR,
    },
    "inventory_snapshots": {"node_type": "STORE", "node_id": "S1", "sku": "A"},
    "listings": {"site": "CLASSIFIED", "created_at": _NEW_YEAR},
    "web_events": {"site": "SHOP", "event_ts": _NEW_YEAR, "received_at": _NEW_YEAR},
}


def data_dir(scale: str) -> str:
    """Return the directory of sample extracts for a scale factor such as ``sf0.01``."""
    root_dir = os.environ.get("TEST_DATA_DIR")
    if not root_dir:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root_dir) / scale)


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp without an offset into a naive datetime, as :func:`rows` returns."""
    return datetime.fromisoformat(text)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_indices = {
        i for i, field in enumerate(table.schema) if pa.types.is_floating(field.type)
    }
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    sort_order = sorted(range(table.num_columns), key=float_indices.__contains__)
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(row[i] is None, row[i]) for i in sort_order],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in ``source_dir``."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_rows_equal(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that sorted rows are equal, allowing a small tolerance for floating-point values."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(sql, source_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} instead of {expected.column_names}"
    assert_rows_equal(rows(df), _sorted_rows(expected))


def _to_storage_value(value: Any) -> Any:
    """Recursively convert floats to Decimal so tests can write amounts as plain numbers."""
    if isinstance(value, float):
        return Decimal(str(value))
    if isinstance(value, list):
        return [_to_storage_value(element) for element in value]
    if isinstance(value, dict):
        return {name: _to_storage_value(field) for name, field in value.items()}
    return value


def build_source_table(name: str, records: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build a source table. Omitted IDs count from 1; other omitted columns get a default or null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))
    unknown_cols = {column for record in records for column in record} - set(
        schema.names
    )
    assert not unknown_cols, f"{name} has no {unknown_cols}"
    defaults = _COLUMN_DEFAULTS.get(name, {})
    records_with_defaults = [
        {schema.names[0]: row_id, "order_number": f"EC-{row_id}", **defaults, **record}
        for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(_to_storage_value(records_with_defaults), schema)


def write_extracts(output_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write a Parquet extract for every source table, leaving unspecified tables empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            build_source_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
