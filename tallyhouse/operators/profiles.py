"""Column profiling and foreign key discovery across all columns of a table at once."""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    named_struct,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType, StructField, TimestampType

from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.functions.keys import row_fingerprint
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import normalise_code
from tallyhouse.operators.frames import (
    aggregate_into_rows,
    create_literal_df,
    union_by_name,
)
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.session import run_concurrently

# 2**14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
# Columns with up to this many distinct values are pre-aggregated map-side.
MAX_VALUES_TO_PREAGGREGATE = 100_000
# Higher-cardinality columns are repartitioned first, to about this many values per task.
VALUES_PER_TASK = 1_000_000


class ColumnRef(NamedTuple):
    """A reference to a column in a named table."""

    table: str
    column: str


def _scalar_fields(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if isinstance(field.dataType, AtomicType)]


def _cast_to_common_type(field: StructField) -> tuple[str, Column]:
    """Return ``(type name, column)``, cast to a common, order-preserving type where possible."""
    if isinstance(field.dataType, TimestampType):
        return "bigint", unix_micros(field.name)
    if isinstance(field.dataType, IntegralType):
        return "bigint", col(field.name).cast("bigint")
    return field.dataType.simpleString(), col(field.name)


def _value_counts(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    """Count the occurrences of each value in each column, keyed by column id.

    Columns of the same type are unpivoted into one ``slot_`` column to keep shuffled rows narrow.
    Map-side aggregation holds a counter per distinct value, so high-cardinality columns are
    repartitioned before counting. Their hot values skip the repartition to avoid skew.
    """
    columns = {field.name: _cast_to_common_type(field) for field in _scalar_fields(df)}
    typed_nulls = {dtype: lit(None).cast(dtype) for dtype, _ in columns.values()}
    slots = ["slot_" + re.sub(r"\W", "_", dtype) for dtype in typed_nulls]
    field_names = [lit(name) for name in ("column_no", *slots)]

    def build_cell(name: str, dtype: str, value: Column) -> Column:
        field_values = [lit(column_ids[name]), *(typed_nulls | {dtype: value}).values()]
        return named_struct(
            *chain.from_iterable(zip(field_names, field_values, strict=True))
        )

    def unpivot(names: Sequence[str]) -> DataFrame:
        return df.select(
            inline(array(*(build_cell(name, *columns[name]) for name in names)))
        )

    def count_values(cells: DataFrame) -> DataFrame:
        return cells.groupBy("column_no", *slots).count()

    cardinality = df.agg(
        *(approx_count_distinct(name).alias(name) for name in columns)
    ).first()
    high_cardinality = [
        name for name in columns if cardinality[name] > MAX_VALUES_TO_PREAGGREGATE
    ]
    low_cardinality = [name for name in columns if name not in high_cardinality]
    counts = [count_values(unpivot(low_cardinality))] if low_cardinality else []
    if high_cardinality:
        cells = unpivot(high_cardinality).withColumn(
            "cell", xxhash64("column_no", *slots)
        )
        hot_keys = find_hot_keys(cells, ["cell"])
        num_partitions = math.ceil(df.count() * len(high_cardinality) / VALUES_PER_TASK)
        partitioned = hot_keys.ordinary_rows(cells).repartition(
            num_partitions, "column_no", *slots
        )
        counts += [count_values(partitioned), count_values(hot_keys.hot_rows(cells))]
    return union_by_name(counts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null and distinct counts, min, max and a candidate key flag per scalar column.

    Min and max use the column's native ordering and are then cast to strings, with timestamps as
    epoch microseconds.
    """
    counter = count()
    column_ids = {
        table: {field.name: next(counter) for field in _scalar_fields(df)}
        for table, df in tables.items()
    }
    counts = union_by_name(
        _value_counts(df, column_ids[table]) for table, df in tables.items()
    )
    slots = [name for name in counts.columns if name.startswith("slot_")]
    has_value = array_max(array(*map(isnotnull, slots)))
    stats = counts.groupBy("column_no").agg(
        *alias_columns(
            row_count=F.sum("count"),
            null_count=F.sum(when(~has_value, col("count"))),
            distinct_count=count_if(has_value),
            min_value=coalesce(*(F.min(slot).cast("string") for slot in slots)),
            max_value=coalesce(*(F.max(slot).cast("string") for slot in slots)),
        )
    )
    columns = create_literal_df(
        counts.sparkSession,
        [(table, *column) for table in tables for column in column_ids[table].items()],
        "table_name string, column_name string, column_no int",
    )
    return columns.join(stats, "column_no", "left").select(
        "table_name",
        "column_name",
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        is_true(col("distinct_count") == col("row_count")).alias("is_candidate_key"),
        "min_value",
        "max_value",
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, SKETCH_PRECISION)


def estimate_column_profile(df: DataFrame) -> DataFrame:
    """Count nulls and estimate distinct values per scalar column. Only sketches are shuffled."""

    def build_aggregates(name: str) -> list[Column]:
        return alias_columns(
            column_name=lit(name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(name),
            distinct_estimate=least(
                hll_sketch_estimate(distinct_sketch(name)), F.count(name)
            ),
        )

    return aggregate_into_rows(
        df, (build_aggregates(field.name) for field in _scalar_fields(df))
    )


def propose_foreign_keys(
    tables: Mapping[str, DataFrame],
    parent_keys: Sequence[ColumnRef],
    synonyms: Mapping[str, str],
) -> dict[ColumnRef, ColumnRef]:
    """Map columns to parent keys in other tables, matching by name or synonym."""
    parents_by_name = {parent.column: parent for parent in parent_keys}
    candidates = {}
    for table, df in tables.items():
        for column in df.columns:
            parent = parents_by_name.get(synonyms.get(column, column))
            if parent and parent.table != table:
                candidates[ColumnRef(table, column)] = parent
    return candidates


def confirm_foreign_keys(
    tables: Mapping[str, DataFrame],
    candidates: Mapping[ColumnRef, ColumnRef],
    row_keys: Mapping[str, Sequence[str]],
    min_containment: float = 0.9,
) -> DataFrame:
    """Validate each candidate by the fraction of distinct child values found in the parent column.

    Values are compared as trimmed, upper-cased strings. ``cardinality`` is ``child:parent``, where
    a side is N if any value appears in two rows that differ in the table's ``row_keys``.
    """
    parent_keys = list(dict.fromkeys(candidates.values()))
    column_ids = {
        ref: column_id for column_id, ref in enumerate([*parent_keys, *candidates])
    }

    def get_key_values(table: str) -> DataFrame:
        """Return the table's distinct key values, flagging those found in multiple distinct rows."""
        cells = [
            struct(
                *alias_columns(
                    column_no=lit(column_id),
                    parent_no=lit(column_ids[candidates.get(ref, ref)]),
                    value=normalise_code(col(ref.column).cast("string")),
                )
            )
            for ref, column_id in column_ids.items()
            if ref.table == table
        ]
        return (
            tables[table]
            .select(
                row_fingerprint(row_keys[table]).alias("row"), inline(array(*cells))
            )
            .dropna(subset="value")
            .groupBy("column_no", "parent_no", "value")
            .agg((F.min("row") != F.max("row")).alias("is_repeated"))
        )

    # Each value has at most one entry per key column, so the collected lists stay small.
    is_parent = col("column_no") == col("parent_no")
    stats = (
        union_by_name(
            get_key_values(table)
            for table in dict.fromkeys(ref.table for ref in column_ids)
        )
        .groupBy("parent_no", "value")
        .agg(
            bool_or(is_parent).alias("in_parent"),
            collect_list(struct("column_no", "is_repeated")).alias("holders"),
        )
        .select("in_parent", inline_outer("holders"))
        .groupBy("column_no")
        .agg(
            *alias_columns(
                values=F.count("*"),
                matched=count_if("in_parent"),
                is_repeated=bool_or("is_repeated"),
            )
        )
    )
    pairs = create_literal_df(
        stats.sparkSession,
        [
            (column_ids[child], column_ids[parent], *child, *parent)
            for child, parent in candidates.items()
        ],
        "column_no int, parent_no int, child_table string, child_column string, "
        "parent_table string, parent_column string",
    )
    parent_stats = stats.select(
        *alias_columns(parent_no="column_no", parent_is_repeated="is_repeated")
    )
    containment = try_divide("matched", "values")
    sides = (
        when(col(n), "N").otherwise("1") for n in ("is_repeated", "parent_is_repeated")
    )
    return (
        pairs.join(stats, "column_no", "left")
        .join(parent_stats, "parent_no", "left")
        .select(
            *pairs.columns[2:],
            *alias_columns(
                child_values=null_to_zero("values"),
                matched_values=null_to_zero("matched"),
                containment=containment,
                confirmed=is_true(containment >= min_containment),
                cardinality=concat_ws(":", *sides),
            ),
        )
    )
