"""Helpers for adding temporary columns to caller-supplied DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null key that distinguishes rows even with duplicate or null ids."""
    hashes = struct(xxhash64(id_col), xxhash64(text_col))
    # Match the type read back from Parquet, so joins to stored keys avoid a cast and extra shuffle.
    return hashes.cast("struct<id_hash: long, text_hash: long>")
