"""Store a corpus as one stream of token ids, bit-packed to the width its vocabulary requires.

A token directory contains:

``blocks/``
    Parquet files with one row per block of whole documents. ``packed`` holds the token ids,
    ``bits`` bits each, least significant bit first. ``doc_ids`` and ``doc_ends`` map them to
    documents, and ``offset`` is the number of tokens before the block in its ``part``.
``manifest.json``
    ``bits``, ``end_id`` and each part's start offset in the stream. It is written last, so a
    directory without it is incomplete.

Parts are range partitions by document id. Offsets start at zero in each part, so parts are
tokenized and written in parallel in a single pass. The fixed bit width allows random access to
any token id without unpacking the others.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.library_encoder import encoder_for
from tallyhouse.llm.tasks import (
    Batches,
    map_arrow_batches,
    run_bounds,
    iter_text_chunks,
    to_utf8_bytes,
)
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources import files

BLOCK_IDS = 1 << 15

_BLOCK_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "packed binary"
)
_ROW_GROUP_BYTES = 8 << 20
# A multiple of eight, so that every batch but the last ends on a byte boundary.
_ID_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Manifest:
    """Stream metadata. ``part_starts`` lists each part's start offset, then the stream length."""

    bits: int
    end_id: int
    part_starts: list[int]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` bits of each id into contiguous bytes."""
    chunks = []
    for start in range(0, len(ids), _ID_BATCH_SIZE):
        id_bytes = ids[start : start + _ID_BATCH_SIZE].astype("<u4").view(np.uint8)
        all_bits = np.unpackbits(id_bytes, bitorder="little").reshape(-1, 32)
        chunks.append(np.packbits(all_bits[:, :bits], bitorder="little").tobytes())
    return b"".join(chunks)


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)`` as little-endian unsigned 32-bit integers."""
    word_at_byte = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
    ids = np.empty(stop - start, "<u4")
    for batch_start in range(start, stop, _ID_BATCH_SIZE):
        bit_offsets = (
            np.arange(batch_start, min(stop, batch_start + _ID_BATCH_SIZE)) * bits
        )
        unpacked = (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << bits) - 1
        )
        ids[batch_start - start :][: len(bit_offsets)] = unpacked
    return ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> "TokenFiles":
    """Tokenize full texts into a new directory in ascending id order, appending ``end_id`` to each.

    ``tokenizer_file`` is a ``tokenizers`` file that only the driver needs to read. No special
    tokens are added, and any that appear in a text are encoded as ordinary text. A null or empty
    text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Empty input produces a valid, empty token directory.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(
        1, end_id, *Tokenizer.from_str(definition).get_vocab().values()
    ).bit_length()
    if end_id < 0 or bits > 32:
        raise ValueError("Token ids must be unsigned 32-bit integers")

    # The two tie-breakers avoid skew by letting duplicate ids or rows span range partitions.
    sort_columns = alias_columns(
        doc_id=col(id_col).cast("long"),
        text_hash=xxhash64(text_col),
        origin=spark_partition_id(),
    )
    keyed_docs = docs.select(*sort_columns, to_utf8_bytes(text_col).alias("text"))
    keys = keyed_docs.columns[:-1]
    sorted_docs = (
        keyed_docs.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )
    pack = partial(
        _pack_part,
        definition=spark.sparkContext.broadcast(definition),
        bits=bits,
        end_id=end_id,
        block_ids=block_ids,
    )
    blocks = map_arrow_batches(sorted_docs, pack, _BLOCK_SCHEMA).select(
        "*",
        *alias_columns(
            first_doc_id=array_min("doc_ids"), last_doc_id=array_max("doc_ids")
        ),
    )
    writer = blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{path}/blocks", compression="zstd"
    )

    tokens_by_part = dict(
        spark.read.parquet(f"{path}/blocks").groupBy("part").sum("n_tokens").collect()
    )
    part_sizes = (
        tokens_by_part.get(part, 0)
        for part in range(max(tokens_by_part, default=-1) + 1)
    )
    manifest = Manifest(bits, end_id, list(accumulate(part_sizes, initial=0)))
    files.write_text_atomically(
        spark, f"{path}/manifest.json", json.dumps(asdict(manifest))
    )
    return TokenFiles(spark, path)


class TokenFiles:
    """Token directory reader. Returns ids as bytes for ``numpy.frombuffer(ids, "<u4")``."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = Manifest(
            **json.loads(files.read_text(spark, f"{path}/manifest.json"))
        )
        parts = create_literal_df(
            spark, enumerate(self.manifest.part_starts), "part long, start long"
        )
        blocks = spark.read.parquet(f"{path}/blocks").join(broadcast(parts), "part")
        self._blocks = blocks.withColumn("start", col("start") + col("offset"))

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for all documents or an inclusive id range."""
        unpack = partial(_unpack_documents, bits=self.manifest.bits)
        schema = "doc_id long, start long, n_tokens long, ids binary"
        if between is None:
            return map_arrow_batches(self._blocks, unpack, schema)
        min_id, max_id = between
        blocks = self._blocks.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        return map_arrow_batches(blocks, unpack, schema).filter(
            col("doc_id").between(min_id, max_id)
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return stream positions ``[start, stop)`` as one ``(start, ids)`` row per block."""
        part_starts = self.manifest.part_starts
        overlap_start = greatest("start", lit(start))
        overlap_end = least(col("start") + col("n_tokens"), lit(stop))
        part_filter = col("part").between(
            bisect_right(part_starts, start) - 1, bisect_left(part_starts, stop)
        )
        overlapping_blocks = self._blocks.filter(
            part_filter & (overlap_start < overlap_end)
        )
        return map_arrow_batches(
            overlapping_blocks.select(
                "start", "packed", *alias_columns(first=overlap_start, end=overlap_end)
            ),
            partial(_unpack_spans, bits=self.manifest.bits),
            "start long, ids binary",
        )


def _pack_part(
    batches: Batches, definition: Broadcast, bits: int, end_id: int, block_ids: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, id_lists in _tokenize_batches(batches, definition):
        text_bounds = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().view(np.uint32), text_bounds[1:], end_id
        )
        doc_bounds = text_bounds + np.arange(len(text_bounds))
        first_doc_indices = run_bounds(doc_bounds[:-1] // block_ids).astype(np.int32)
        block_bounds = doc_bounds[first_doc_indices]
        doc_ends = doc_bounds[1:] - np.repeat(
            block_bounds[:-1], np.diff(first_doc_indices)
        )
        yield pa.record_batch(
            {
                "part": np.full(len(first_doc_indices) - 1, partition_id),
                "offset": offset + block_bounds[:-1],
                "n_tokens": np.diff(block_bounds),
                "doc_ids": pa.ListArray.from_arrays(first_doc_indices, doc_ids),
                "doc_ends": pa.ListArray.from_arrays(first_doc_indices, doc_ends),
                "packed": [
                    pack_ids(ids[start:end], bits)
                    for start, end in pairwise(block_bounds)
                ],
            }
        )
        offset += len(ids)


def _tokenize_batches(
    batches: Batches, definition: Broadcast
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    for batch in batches:
        offset = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch["doc_id"][offset : offset + len(texts)], encoder_for(
                definition.value
            )(texts)
            offset += len(texts)


def _unpack_documents(batches: Batches, bits: int) -> Batches:
    for batch in batches:
        for block in batch.to_struct_array():
            bounds = np.append(0, block["doc_ends"].values.to_numpy())
            ids = unpack_ids(block["packed"].as_py(), bits, 0, bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [
                        ids[start:end].tobytes() for start, end in pairwise(bounds)
                    ],
                }
            )


def _unpack_spans(batches: Batches, bits: int) -> Batches:
    for batch in batches:
        for block in batch.to_pylist():
            start = block["first"] - block["start"]
            end = block["end"] - block["start"]
            ids = unpack_ids(block["packed"], bits, start, end)
            yield pa.record_batch({"start": [block["first"]], "ids": [ids.tobytes()]})
