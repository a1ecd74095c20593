"""Byte-level BPE as a tree reduction: encode each half, then re-encode around the boundary.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. To see why, consider the first merge that crosses a boundary between two
tokens when encoding the full sequence. Until then, their bytes merged in the same order as they
would in isolation, so encoding the pair alone would also cross that boundary.

Two encodings can therefore be joined by re-encoding a window around the boundary. If the window's
outer tokens are unchanged, every adjacent pair occurs in a valid encoding and nothing outside the
window can change. Otherwise the window is expanded. The join is associative, with the empty
sequence as its identity, so the input can be split anywhere. Repeated halves are encoded once, and
a megabyte of text without spaces does not take quadratic time.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.tasks import Texts, map_arrow_arrays, map_text_chunks
from tallyhouse.llm.word_cache import ID_LIST_TYPE, WordCache

# The pre-tokenization pattern used to build the rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_BYTES = 8
LEAF_IDS = 1024

_MAX_CACHED_WINDOWS = 1 << 16
_MAX_CACHED_WINDOW_BYTES = 64

TokenIds = tuple[int, ...]


class BytePairTokenizer:
    """Builds BPE column expressions from a rank file, which only the driver needs to read.

    Each line of the file holds a base64-encoded token and its rank, which is also its id. There are
    no special tokens. Rows are processed independently, so there is no shuffle and duplicate rows
    do not affect each other.
    """

    def __init__(self, spark: SparkSession, ranks_file: str):
        self._ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text to token ids as ``array<int>``. Null or empty text yields no ids."""
        ranks = self._ranks
        return map_text_chunks(
            text,
            lambda texts: _get_cached_codec(ranks.value).encode_all(texts),
            "array<int>",
        )

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode ids to bytes. Return null if the list is null or contains a null or unknown id."""
        ranks = self._ranks

        def decode_batch(batch: pa.Array) -> Iterator[pa.Array]:
            yield _get_cached_codec(ranks.value).decode_all(batch)

        return map_arrow_arrays(as_column(token_ids), decode_batch, "binary")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass. Return a struct of ``token_ids`` and ``decoded`` bytes."""
        ranks = self._ranks

        def encode_and_decode(texts: Texts) -> pa.Array:
            codec = _get_cached_codec(ranks.value)
            ids = codec.encode_all(texts)
            return pc.make_struct(
                ids, codec.decode_all(ids), field_names=["token_ids", "decoded"]
            )

        return map_text_chunks(
            text, encode_and_decode, "token_ids array<int>, decoded binary"
        )


class TreeCodec:
    """BPE encoder and decoder. ``ranks`` must include every single-byte token."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._tokens = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for out-of-range ids.
        self._spellings = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 2)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merge_short = lru_cache(_MAX_CACHED_WINDOWS)(self._merge)
        self._words = WordCache(
            lambda words: pa.array(map(self.encode_text, words), ID_LIST_TYPE)
        )

    def encode_all(self, texts: Texts) -> pa.ListArray:
        """Return the token ids for each text."""
        return self._words.encode(texts)

    def encode_text(self, text: bytes) -> TokenIds:
        """Encode one text. Split-pattern matches found in the vocabulary become single tokens."""
        ids = []
        for match in self._split(text.decode(errors="surrogateescape")):
            piece = match.encode(errors="surrogateescape")
            ids += (
                (self._ranks[piece],)
                if piece in self._ranks
                else self.encode_bytes(piece)
            )
        return tuple(ids)

    def encode_bytes(self, piece: bytes) -> TokenIds:
        """Compute the BPE encoding by recursively encoding and joining the two halves."""
        if len(piece) <= self._leaf_bytes:
            return self._merge_short(piece)
        middle = len(piece) // 2
        return self.join(
            self.encode_bytes(piece[:middle]), self.encode_bytes(piece[middle:])
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        num_left = num_right = 1
        while True:
            window = b"".join(
                [self._tokens[token] for token in left[-num_left:] + right[:num_right]]
            )
            is_cacheable = len(window) <= _MAX_CACHED_WINDOW_BYTES
            window_ids = (
                self._merge_short(window) if is_cacheable else self._merge(window)
            )
            left_stable = num_left >= len(left) or window_ids[0] == left[-num_left]
            right_stable = (
                num_right >= len(right) or window_ids[-1] == right[num_right - 1]
            )
            if left_stable and right_stable:
                return left[:-num_left] + window_ids + right[num_right:]
            if not left_stable:
                num_left *= 2
            if not right_stable:
                num_right *= 2

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list by looking up token bytes and concatenating by tree reduction."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        nodes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        fan_in = LEAF_IDS
        while True:
            nodes, counts = _merge_tree_level(nodes, counts, fan_in)
            if len(nodes) == len(id_lists):
                return pc.if_else(id_lists.is_valid(), nodes, None)
            fan_in = 2

    def _merge(self, piece: bytes) -> TokenIds:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
        get_rank, size = self._ranks.get, len(piece)
        # Per byte offset: the token's end (0 if none starts there) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        merges = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, end = heappop(merges)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(piece[previous[start] : end])) is not None
            ):
                heappush(merges, (rank, previous[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(merges, (rank, start, ends[end]))
        return tuple(
            [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    entries = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


@lru_cache(maxsize=1)
def _get_cached_codec(ranks_content: bytes) -> TreeCodec:
    """Return one codec per worker so that its word cache is reused across tasks."""
    return TreeCodec(parse_ranks(ranks_content))


def _merge_tree_level(
    nodes: pa.Array, counts: np.ndarray, fan_in: int
) -> tuple[pa.Array, np.ndarray]:
    """Reduce a batch of trees by one level, where tree ``i`` has ``counts[i]`` of the ``nodes``."""
    parent_counts = np.maximum(1, -(-counts // fan_in))
    parent_idx = np.arange(parent_counts.sum()) - np.repeat(
        np.cumsum(parent_counts) - parent_counts, parent_counts
    )
    offsets = np.repeat(np.cumsum(counts) - counts, parent_counts) + fan_in * parent_idx
    siblings = pa.LargeListArray.from_arrays(np.append(offsets, len(nodes)), nodes)
    return pc.binary_join(siblings, b""), parent_counts
