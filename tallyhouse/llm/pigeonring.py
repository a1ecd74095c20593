"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

A fingerprint is a ring of 16 segments. If two differ in at most ``d`` bits, there is a start on
the ring from which every chain of ``n`` consecutive segments differs in at most ``n * d / 16``
bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", VLDB 2018).
For ``d = 3``: no bits in the first 5 segments, one in the first 10 and two in the first 15.

The chain with a distance budget of zero is the shuffle key, and longer chains prune the candidates
in each bucket. A hot bucket is re-keyed on the next longer chain, once for each combination of
segments that may differ in it. On the full ring only ``d`` segments are unconstrained, so a bucket
never needs to exceed ``16 ** d`` fingerprints, and the work stays linear regardless of the number
of near-duplicates.
"""

from collections import defaultdict
from functools import partial
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from tallyhouse.llm.tasks import Batches, map_arrow_batches, run_bounds
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.session import materialise

SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
MAX_BUCKET_ROWS = 4096

_BUCKET_KEYS = ("start", "mask", "masked")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return ``(left, right)`` edges between similar values of the ``fingerprint`` column.

    Each bucket emits only a spanning forest, but the connected components match those of all pairs
    within ``max_distance``. ``max_bucket_rows`` affects the query plan, not the components.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    lengths = _chain_lengths(max_distance)
    rotations = array(
        *(_rotate_fingerprint(SEGMENT_BITS * start) for start in range(SEGMENTS))
    )
    masked = col("turned").bitwiseAND(col("mask"))
    entries = (
        materialise(fingerprints.select("fingerprint").dropna().distinct())
        .select("fingerprint", posexplode(rotations).alias("start", "turned"))
        .withColumn("mask", _long_literal(_chain_mask(lengths[0])))
        .withColumn("masked", masked)
    )
    non_hot_entries = []
    for length, next_length in pairwise(lengths):
        hot_keys = find_hot_keys(entries, _BUCKET_KEYS, max_bucket_rows)
        if hot_keys.values is None:
            break
        non_hot_entries.append(hot_keys.ordinary_rows(entries))
        entries = (
            materialise(hot_keys.hot_rows(entries))
            .withColumn(
                "mask", explode(_extend_masks(length, next_length, max_distance))
            )
            .withColumn("masked", masked)
        )
    buckets = (
        union_by_name([*non_hot_entries, entries])
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return map_arrow_batches(
        buckets,
        partial(_find_partition_edges, max_distance=max_distance),
        "left long, right long",
    )


def _distance_budget(length: int, max_distance: int) -> int:
    return length * max_distance // SEGMENTS


def _chain_lengths(max_distance: int) -> list[int]:
    """Return the longest chain length per budget. If these are within budget, so is every chain."""
    return list(
        {_distance_budget(n, max_distance): n for n in range(1, SEGMENTS + 1)}.values()
    )


def _chain_mask(length: int, excluded: tuple[int, ...] = ()) -> int:
    """Return a bitmask of the first ``length`` segments, omitting those in ``excluded``."""
    segment_mask = (1 << SEGMENT_BITS) - 1
    return sum(
        segment_mask << SEGMENT_BITS * i for i in range(length) if i not in excluded
    )


def _long_literal(bits: int) -> Column:
    return lit(int(np.uint64(bits).view(np.int64))).cast("long")


def _rotate_fingerprint(bits: int) -> Column:
    return shiftrightunsigned("fingerprint", bits).bitwiseOR(
        shiftleft("fingerprint", -bits)
    )


def _extend_masks(length: int, next_length: int, max_distance: int) -> Column:
    """Return every extension of a row's ``mask`` to a longer chain that the budgets allow."""
    extensions = defaultdict(set)
    for excluded in combinations(range(SEGMENTS), max_distance):
        if all(
            distance <= _distance_budget(i + 1, max_distance)
            for distance, i in enumerate(excluded, 1)
        ):
            extensions[_chain_mask(length, excluded)].add(
                _chain_mask(next_length, excluded)
            )
    entries = (
        (_long_literal(old), array(*map(_long_literal, sorted(new))))
        for old, new in extensions.items()
    )
    return create_map(*chain.from_iterable(entries))[col("mask")]


def _find_partition_edges(batches: Batches, max_distance: int) -> Batches:
    """Yield edges for complete buckets, buffering the last one in case it spans batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = _bucket_bounds(rows)[-2]
        yield _find_bucket_edges(rows[:last_bucket_start], max_distance)
        pending = [rows[last_bucket_start:]]
    for rows in pending:
        yield _find_bucket_edges(rows, max_distance)


def _bucket_bounds(rows: pa.RecordBatch) -> np.ndarray:
    return run_bounds(*(rows[key].to_numpy() for key in _BUCKET_KEYS))


def _find_bucket_edges(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    bounds = _bucket_bounds(rows)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    rotated = rows["turned"].to_numpy().view(np.uint64)
    # The last chain covers the whole ring, so it checks the full Hamming distance.
    chains = [
        (_chain_mask(n), _distance_budget(n, max_distance))
        for n in _chain_lengths(max_distance)[1:]
    ]

    nodes, node_ids = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    indices, offset = np.arange(len(rows)), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        candidates = indices
        diff_bits = rotated[indices] ^ rotated[indices + offset]
        for mask, budget in chains:
            within_budget = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        roots = _union_components(
            roots, node_ids[candidates], node_ids[candidates + offset]
        )
        offset += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the smallest id in each node's component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
