"""Compute exact code lengths under prediction by partial matching (PPM) with static counts.

A byte is coded in the longest context in which it was observed. Each longer context with only
other bytes costs an escape, weighted by its number of distinct bytes (method C; Moffat, 1990), and
those bytes are then excluded from the shorter contexts.

Since the model is static, a byte's cost depends only on its n-gram: the byte and its context. An
n-gram is packed into an integer as a leading 1 followed by its bytes, so the empty context is 1.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tasks import CHUNK_BYTES, Texts, run_bounds

MAX_ORDER = 6
# Slightly larger than a chunk, so that only very long texts need multiple windows.
WINDOW_BYTES = CHUNK_BYTES * 5 // 4

_NGRAM_SENTINEL = np.iinfo(np.int64).max


class ContextTree:
    """N-gram counts for one language. Every suffix of each n-gram must also be present."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(ngrams)
        ngrams = ngrams[sort_order]
        counts = counts[sort_order]
        bounds = run_bounds(ngrams >> 8)
        lengths = _ngram_lengths(ngrams)
        suffix_idx = np.searchsorted(
            ngrams, _suffixes(ngrams, np.maximum(lengths - 1, 1))
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.append(np.diff(np.append(0, np.cumsum(values))[bounds]), 0)

        # Each array ends in a sentinel that matches nothing, keeping failed searches in bounds.
        self._grams = np.append(ngrams, _NGRAM_SENTINEL)
        self._uses = np.append(counts, 0)
        self._contexts = np.append(ngrams[bounds[:-1]] >> 8, _NGRAM_SENTINEL)
        self._kinds = np.append(np.diff(bounds), 0)
        self._totals = sum_by_context(counts)
        self._totals_one_shorter = sum_by_context(counts[suffix_idx])

    def __len__(self) -> int:
        return len(self._grams) - 1

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        lengths = _ngram_lengths(ngrams)
        bits = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        excluded_distinct, excluded_counts = np.zeros((2, len(ngrams)), np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            active = np.flatnonzero(is_pending & (lengths >= length))
            keys = _suffixes(ngrams[active], length)
            context_idx = np.searchsorted(self._contexts, keys >> 8)
            is_known = self._contexts[context_idx] == keys >> 8
            active = active[is_known]
            keys = keys[is_known]
            context_idx = context_idx[is_known]

            ngram_idx = np.searchsorted(self._grams, keys)
            is_seen = self._grams[ngram_idx] == keys
            escapes = self._kinds[context_idx] - excluded_distinct[active]
            total = self._totals[context_idx] - excluded_counts[active] + escapes
            weight = np.where(is_seen, self._uses[ngram_idx], escapes)
            # A context whose bytes are all excluded has no weights, so escaping it costs 0 bits.
            bits[active] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
            is_pending[active] = ~is_seen
            excluded_distinct[active] = self._kinds[context_idx]
            excluded_counts[active] = self._totals_one_shorter[context_idx]
        bits[is_pending] += np.log2(256 - excluded_distinct[is_pending])
        return bits


def code_lengths(texts: Texts, trees: Sequence[ContextTree], order: int) -> np.ndarray:
    """Return code lengths in bits, with one row per tree and one column per text."""
    totals = np.zeros((len(trees), len(texts)))
    for start, ngrams in iter_ngram_windows(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bounds = np.clip(texts.offsets - start, 0, len(ngrams))
        text_idx = np.flatnonzero(np.diff(bounds))
        for total, tree in zip(totals, trees, strict=True):
            total[text_idx] += np.add.reduceat(
                tree.bits(distinct).take(indices), bounds[text_idx]
            )
    return totals


def iter_ngram_windows(texts: Texts, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and per-byte n-grams of each bounded-size window.

    A byte's context is the preceding ``order`` bytes, or fewer at the start of a text.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    rolling_int64 = np.ndarray(len(texts.data), ">i8", padded, strides=1)
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    for start in range(0, len(texts.data), WINDOW_BYTES):
        ngrams = _suffixes(rolling_int64[start : start + WINDOW_BYTES], order + 1)
        for length in range(1, order + 1):
            truncated_idx = starts[starts + length <= ends] + length - 1 - start
            truncated_idx = truncated_idx[
                (truncated_idx >= 0) & (truncated_idx < len(ngrams))
            ]
            ngrams[truncated_idx] = _suffixes(ngrams[truncated_idx], length)
        yield start, ngrams


def _suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * length
    return (ngrams & (marker - 1)) | marker


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << 8 * np.arange(1, MAX_ORDER + 2), ngrams, side="right")
