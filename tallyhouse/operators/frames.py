"""DataFrame reshaping helpers for unions, exploding arrays and arranging metrics."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
)
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Each union re-analyses its whole plan, so adding one DataFrame at a time would be quadratic.
    middle = (len(dfs) + 1) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding each DataFrame's key as a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_by_name(metric_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def aggregate_into_rows(
    df: DataFrame, row_exprs: Iterable[Sequence[Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate once and unpivot the results into several rows, such as the steps of a funnel."""
    aggregated = df.groupBy(*by).agg(
        array(*(F.struct(*row) for row in row_exprs)).alias("_rows")
    )
    return aggregated.select(*by, inline_outer("_rows"))


def distinct_in_bundles(
    df: DataFrame, shared: Sequence[str], cut_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate like ``distinct``, shuffling rows with the same ``shared`` values as one array.

    Each group's rows are adjacent in the output, which makes storage and later shuffles cheaper.
    A group is held in memory, so ``shared`` and ``cut_by`` together must bound its distinct rows.
    """
    payload = F.struct(*(name for name in df.columns if name not in shared))
    grouped = df.groupBy(*shared, *cut_by).agg(
        sort_array(collect_set(payload)).alias("_rows")
    )
    return grouped.select(*shared, inline_outer("_rows")).select(*df.columns)


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and 1-based position.

    With ``keep_empty``, a row with a null or empty array is kept with a null position.
    """
    other_cols = [name for name in df.columns if name != array_col]
    explode = posexplode_outer if keep_empty else posexplode
    exploded = df.select(*other_cols, explode(array_col).alias("_index", "_element"))
    return exploded.select(
        *other_cols, (col("_index") + 1).alias(position_col), "_element.*"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame, such as a manifest, using Arrow to avoid a Python worker."""
    rows = list(rows)
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
