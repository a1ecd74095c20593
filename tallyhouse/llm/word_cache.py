"""Cache token ids per distinct word, since most words in a corpus are repeats.

The standard byte-level split pattern has no lookbehind, and its matches never continue from a
non-whitespace character into whitespace. A text can therefore be split wherever whitespace follows
non-whitespace, and concatenating the token ids of the pieces gives exactly those of the full text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import Texts

CACHE_BYTES = 40 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

Encoder = Callable[[Texts], pa.ListArray]

# Marks the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class WordCache:
    """Tokenizes texts with ``encode_words``, caching up to about ``max_bytes`` of results."""

    def __init__(self, encode_words: Encoder, max_bytes: int = CACHE_BYTES):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text."""
        is_split_point = find_safe_split_points(texts.data)
        is_split_point[texts.offsets] = True
        word_offsets = np.flatnonzero(is_split_point)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        text_starts = ids_per_word.offsets.take(
            np.searchsorted(word_offsets, texts.offsets)
        )
        return pa.ListArray.from_arrays(text_starts, ids_per_word.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, appending misses to the cache without copying it."""
        cache = self._known
        match_indices = pc.index_in(cache["word"], value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(Texts.of(new_words))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )

        while len(cache) and cache.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so evict the newest quarter.
            cache = cache[: len(cache) * 3 // 4]
        self._known = pa.concat_tables(
            [cache, pa.table({"word": new_words, "ids": new_ids})]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets (end included) marking spaces or newlines after non-whitespace."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[space_offsets - 1]
    second_prev_byte = data[space_offsets - 2]
    may_be_multibyte_space = (prev_byte >= 0x80) & _MULTIBYTE_SPACE_PENULTIMATE_MASK[
        second_prev_byte
    ]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[space_offsets[(prev_byte > ord(" ")) & ~may_be_multibyte_space]] = True
    return is_safe
