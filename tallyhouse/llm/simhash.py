"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Grouping shuffles fingerprints rather than texts, and identical fingerprints are deduplicated
before any pairwise comparison.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName, alias_columns
from tallyhouse.llm.frames import row_key, unique_column_name
from tallyhouse.llm.pigeonring import find_hamming_edges
from tallyhouse.llm.tasks import Texts, map_text_chunks
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
# Matches a chunk of whole words, small enough that 16-bit counts cannot overflow.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, duplicates included. A text with fewer than
    ``shingle_words`` words forms one shingle; a null text or one without words has fingerprint 0.
    """
    return map_text_chunks(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts
    without words all share a component. Duplicate rows are preserved. Rows with a null id are
    grouped like any other; a component containing only such rows has a null id. Empty input
    returns no rows.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "group", "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are deduplicated.
    """
    key_col = unique_column_name(docs, "row_key")
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key")
    retained_keys = (
        members.groupBy("group")
        .agg(min_by("row_key", sort_key).alias(key_col))
        .select(key_col)
    )
    distinct_rows = docs.withColumn(key_col, row_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return distinct_rows.join(retained_keys, key_col, "left_semi").drop(key_col)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's keys, fingerprint and ``group`` (its component's smallest fingerprint)."""
    fingerprint = simhash(text_col, shingle_words)
    fingerprints = materialise(
        docs.select(
            *alias_columns(
                doc_id=id_col,
                row_key=row_key(id_col, text_col),
                fingerprint=fingerprint,
            )
        )
    )
    edges = find_hamming_edges(fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    return lookup(fingerprints, components, "fingerprint").select(
        *fingerprints.columns, coalesce("component", "fingerprint").alias("group")
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    bits = np.array([_majority_bits(text, shingle_words) for text in texts])
    return pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return 2 * bit_counts > shingle_count


def _iter_shingles_by_chunk(
    text: bytes, width: int
) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield shingles chunk by chunk to avoid holding every word of a long text in memory."""
    words, has_shingles = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - width + 1, 0) :] + chunk[0].lower().split()
        has_shingles |= len(words) >= width
        yield zip(*(words[offset:] for offset in range(width)), strict=False)
    if words and not has_shingles:
        yield iter([tuple(words)])
