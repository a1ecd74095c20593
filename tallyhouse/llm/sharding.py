"""Assign documents to size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A bucket holds the documents whose hash starts with its prefix, and splits on one more bit only
while it exceeds the byte limit. As a corpus grows, a document either stays in its shard or moves to
one of that shard's children. This module uses only built-in Spark expressions.

The directory maps fixed-length hash prefixes to buckets. The few buckets that must split deeper,
such as those with very long documents, get an extra level instead of doubling the directory.
A prefix is stored as an integer with a leading 1 bit, so ``0b101`` is the prefix ``01``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours
from tallyhouse.session import materialise

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_SPARE_BITS = 3
_BITS_PER_EXTRA_LEVEL = 8


@dataclass(frozen=True)
class _DirectoryLevel:
    """Maps each slot (a ``depth``-bit prefix) that needs no deeper level to its bucket."""

    depth: int
    slots: DataFrame
    has_overflow: bool


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``shard`` column: ``h`` followed by the bucket's hash prefix, such as ``h0110``.

    A shard holds at most ``max_bytes`` of UTF-8 text, except that a larger text gets its own
    shard. Null texts count as zero bytes. The hash key is the id, or the text if the id is null.
    Every row is kept: rows with the same id share a shard if they fit, and otherwise fill numbered
    overflow shards such as ``h0110-2``. An empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    raw_hash = xxhash64(id_col, when(col(id_col).isNull(), col(text_col)))
    hash_code = shiftrightunsigned(raw_hash, 64 - _HASH_BITS) + (1 << _HASH_BITS)
    sizes = docs.select(
        *alias_columns(
            code=hash_code, bytes=null_to_zero(octet_length(text_col)).cast("long")
        )
    )
    levels = _build_hash_directory(materialise(sizes), max_bytes)

    slot_col, match_col, bucket_col = (
        unique_column_name(docs, name) for name in ("slot", "found", "bucket")
    )
    bucketed = docs.withColumn(bucket_col, lit(None))
    for level in levels:
        with_slot = bucketed.withColumn(slot_col, _hash_prefix(hash_code, level.depth))
        bucketed = lookup(with_slot, level.slots.toDF(slot_col, match_col), slot_col)
        bucketed = bucketed.withColumn(
            bucket_col, coalesce(bucket_col, match_col)
        ).drop(slot_col, match_col)

    name = concat(lit("h"), substr(F.bin(col(bucket_col)["prefix"]), lit(2)))
    sharded = bucketed.withColumn("shard", name)
    if any(level.has_overflow for level in levels):
        sharded = _assign_overflow_shards(sharded, bucket_col)
    return sharded.drop(bucket_col)


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each shard from :func:`assign_shards` as one Parquet file in a new directory.

    Returns the written rows, read back from ``path``.
    """
    sharded = assign_shards(docs, max_bytes, id_col, text_col)
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", id_col)
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_prefix(hash_code: Column, depth: int) -> Column:
    return shiftright(hash_code, _HASH_BITS - depth)


def _build_hash_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = math.ceil(total_bytes / max_bytes).bit_length() + _SPARE_BITS
    levels = []
    while True:
        buckets = materialise(
            _split_oversized_buckets(sizes, min_depth, depth, max_bytes)
        )
        num_to_split, num_overflowing = buckets.agg(
            count_if("must_split"), count("rows_per_shard")
        ).first()
        first_slot = expr("shiftleft(prefix, spare_bits)")
        last_slot = expr(
            "shiftleft(prefix, spare_bits) + (shiftleft(1L, spare_bits) - 1)"
        )
        slots = buckets.filter(~col("must_split")).select(
            explode(sequence(first_slot, last_slot)), struct("prefix", "rows_per_shard")
        )
        levels.append(_DirectoryLevel(depth, slots, num_overflowing > 0))
        if num_to_split == 0:
            return levels
        prefixes_to_split = buckets.filter("must_split").select("prefix")
        with_prefix = sizes.withColumn("prefix", _hash_prefix(col("code"), depth))
        sizes = materialise(
            lookup(with_prefix, prefixes_to_split, "prefix", "left_semi").drop("prefix")
        )
        min_depth = depth + 1
        depth = min(_HASH_BITS, depth + _BITS_PER_EXTRA_LEVEL)


def _split_oversized_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets after splitting every oversized bucket, up to ``max_depth``.

    A single pass computes sizes at ``max_depth``, which are then rolled up to shorter prefixes.
    """
    aggregations = alias_columns(
        bytes=F.sum("bytes"),
        rows=F.sum("rows"),
        longest=F.max("longest"),
        low=F.min("low"),
        high=F.max("high"),
    )
    row_stats = sizes.select(
        "bytes", *alias_columns(rows=lit(1), longest="bytes", low="code", high="code")
    )
    prefix_stats = (
        row_stats.groupBy(_hash_prefix(col("low"), max_depth).alias("slot"))
        .agg(*aggregations)
        .withColumn("spare_bits", explode(sequence(lit(0), lit(max_depth - min_depth))))
        .groupBy("spare_bits", expr("shiftright(slot, spare_bits)").alias("prefix"))
        .agg(*aggregations)
    )
    parent_window = Window.partitionBy(shiftright("prefix", 1))
    is_parent_split = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("low").over(parent_window) < F.max("high").over(parent_window)
    )
    is_oversized = col("bytes") > max_bytes
    has_one_hash = col("low") == col("high")
    row_capacity = greatest(floor(max_bytes / col("longest")), lit(1))
    candidates = prefix_stats.select(
        "prefix",
        "spare_bits",
        *alias_columns(
            exists=is_parent_split | (col("spare_bits") == max_depth - min_depth),
            must_split=is_oversized & ~has_one_hash,
            rows_per_shard=when(
                is_oversized & has_one_hash & (col("rows") > 1), row_capacity
            ),
        ),
    )
    return candidates.filter(
        col("exists") & (~col("must_split") | (col("spare_bits") == 0))
    )


def _assign_overflow_shards(sharded: DataFrame, bucket_col: str) -> DataFrame:
    """Distribute the rows of each oversized single-hash bucket across numbered overflow shards."""
    row_id_col = unique_column_name(sharded, "serial")
    position_col = unique_column_name(sharded, "position")
    rows_per_shard = col(bucket_col)["rows_per_shard"]
    overflow_rows = materialise(
        sharded.filter(rows_per_shard.isNotNull()).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    positions = with_neighbours(
        overflow_rows.select("shard", row_id_col),
        ["shard"],
        [row_id_col],
        position=position_col,
    )
    shard_index = floor((col(position_col) - 1) / rows_per_shard)
    reassigned = lookup(overflow_rows, positions.drop("shard"), row_id_col).withColumn(
        "shard", concat_ws("-", "shard", shard_index)
    )
    return sharded.filter(rows_per_shard.isNull()).union(
        reassigned.drop(row_id_col, position_col)
    )
