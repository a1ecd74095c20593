"""Data quality checks for row counts, grain uniqueness and amount reconciliation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from tallyhouse.errors import GrainError, ParityError
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.keys import row_fingerprint
from tallyhouse.functions.numbers import MONEY_TYPE, ONE_CENT, null_to_zero
from tallyhouse.operators.frames import create_literal_df, union_by_name


class GrainCount(NamedTuple):
    """A table's row count and number of distinct grain keys."""

    rows: int
    distinct: int


def count_table_rows(
    tables: Mapping[str, DataFrame], **conditions: Column
) -> DataFrame:
    """Return each table's ``table_name`` and ``row_count`` in one shuffle, including empty tables.

    Each keyword argument adds a column counting the rows that meet its condition.
    """
    spark = next(iter(tables.values())).sparkSession
    predicates = {"row_count": lit(True), **conditions}
    flag_dfs = [
        df.select(*alias_columns(table_name=lit(name), **predicates))
        for name, df in tables.items()
    ]
    table_names = create_literal_df(
        spark, [(name,) for name in tables], "table_name string"
    )
    return (
        union_by_name([*flag_dfs, table_names])
        .groupBy("table_name")
        .agg(*(count_if(name).alias(name) for name in predicates))
    )


def check_row_count_parity(counts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare :func:`count_table_rows` output with a manifest of ``table_name`` and ``expected_rows``.

    Missing tables count as empty. Tables not listed in the manifest are ignored.
    """
    measures = [name for name in counts.columns if name != "table_name"]
    is_equal = col("expected_rows") == col("actual_rows")
    return (
        manifest.join(counts, "table_name", "left")
        .fillna(0, measures)
        .withColumnRenamed("row_count", "actual_rows")
        .withColumn("validation_status", when(is_equal, "PASS").otherwise("FAIL"))
    )


def assert_same_rows(
    target: DataFrame, source: DataFrame, name: str = "The table"
) -> None:
    """Raise :class:`ParityError` unless both tables have the same row count and row checksum."""

    def to_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = row_fingerprint(source.columns).cast("decimal(20,0)")
        return df.select(*alias_columns(rows=lit(sign), checksum=row_hash * sign))

    signed_hashes = union_by_name(
        [to_signed_hashes(target, 1), to_signed_hashes(source, -1)]
    )
    count_diff, checksum_diff = signed_hashes.agg(
        F.sum("rows"), F.sum("checksum")
    ).first()
    if count_diff or checksum_diff:
        raise ParityError(
            f"{name} differs from its source, and has {count_diff:+d} rows against it"
        )


def find_duplicate_keys(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the grain keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*grain)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def count_grain(df: DataFrame, grain: Sequence[str]) -> GrainCount:
    """Return exact counts of rows and distinct grain keys, treating null as a regular value.

    The last integer or date column of the grain is encoded as a bitmap, so that up to 64
    consecutive ids or dates are shuffled as one row.
    """
    group_cols, bitmap_key = list(grain), lit(0)
    for name, field in zip(grain, df.select(*grain).schema, strict=True):
        if isinstance(field.dataType, IntegralType | DateType):
            group_cols = [other for other in grain if other != name]
            bitmap_key = (
                unix_date(name) if isinstance(field.dataType, DateType) else col(name)
            )
    bit_position = null_to_zero(pmod(bitmap_key, lit(64))).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    bitmaps = df.groupBy(*group_cols, shiftright(bitmap_key, 6)).agg(
        *alias_columns(_rows=count("*"), _mask=bit_or(bit))
    )
    totals = bitmaps.agg(
        null_to_zero(F.sum("_rows")), null_to_zero(F.sum(bit_count("_mask")))
    )
    return GrainCount(*totals.first())


def assert_grain(
    df: DataFrame, grain: Sequence[str], name: str = "The table"
) -> GrainCount:
    """Count rows and distinct grain keys, and raise :class:`GrainError` if the counts differ."""
    counts = count_grain(df, grain)
    if counts.rows != counts.distinct:
        raise GrainError(
            f"{name} has {counts.rows} rows for {counts.distinct} values of {', '.join(grain)}"
        )
    return counts


def count_grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Summarise grain violations in one row, distinguishing exact duplicates from conflicting rows."""
    row_hash = row_fingerprint(df.columns)
    groups = df.groupBy(*grain).agg(
        *alias_columns(
            _rows=count("*"), _in_conflict=F.min(row_hash) != F.max(row_hash)
        )
    )
    duplicate_groups = count_if(col("_rows") > 1)
    return groups.agg(
        *alias_columns(
            row_count=null_to_zero(F.sum("_rows")),
            duplicate_groups=duplicate_groups,
            excess_rows=null_to_zero(F.sum(col("_rows") - 1)),
            conflicting_groups=count_if("_in_conflict"),
            passed=duplicate_groups == 0,
        )
    )


def find_amount_mismatches(
    df: DataFrame, actual: Column, expected: Column
) -> DataFrame:
    """Return rows where two amounts differ by more than a cent, adding a ``difference`` column.

    Rows where either amount is null are not reported.
    """
    compared = df.withColumn("difference", (actual - expected).cast(MONEY_TYPE))
    return compared.filter(F.abs("difference") > lit(ONE_CENT))
