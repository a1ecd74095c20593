"""Exact top-k inner product search using branch and bound on one ball tree per shard.

The score of any point in a ball is at most ``query . centre + |query| * radius`` (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", KDD 2012). Each query visits the child with the
higher upper bound first and prunes nodes whose bound is below its current kth score.

This pruning threshold is shared across shards. A query searches one shard in the first round, and
the number of shards covered grows eightfold per round. Each tree search is initialised with the
kth score from all previous rounds.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns
from tallyhouse.llm.vector_search import (
    SearchSpace,
    as_matrix,
    top_k_hits,
    top_k_indices,
    is_finite,
    search_groups,
    select_valid_vectors,
)
from tallyhouse.session import materialise

SHARD_ROWS = 32_768
LEAF_ROWS = 256

_SEARCH_BATCH_GROWTH_FACTOR = 8
_LOWEST_SCORE = -np.iinfo(np.int64).max
_MAX_SQUARED_NORM = 2.0**62
_FLOAT64_EXACT_LIMIT = 2.0**52
# Bounds are computed in floating point, so pad them by far more than the possible rounding error.
_BOUND_TOLERANCE = 1e-9


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null for a non-finite vector."""
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantised)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``(query_id, rank, vec_id, score)``.

    Ties are broken by the smaller id, and matches on the query's own id are excluded. A row is
    ignored if its id, its vector or a component is null, or if its norm is 2**31 or more, since its
    scores could overflow a long. Short vectors are zero-padded. Duplicate ids are deduplicated,
    keeping the best score. The result is empty if there are no vectors or no queries.
    """
    space = SearchSpace.of(
        *(
            _prepare_integer_vectors(df, id_col, vector_col)
            for df in (vectors, queries)
        ),
        k,
    )
    num_shards = max(1, math.ceil(space.point_count / shard_rows))
    shard_id = pmod(xxhash64("id", "vector"), lit(num_shards))
    points = space.points.withColumn("group", shard_id)
    build_index = partial(
        BallTree, width=space.width, k=space.depth, leaf_rows=leaf_rows
    )

    probes = space.probes.withColumn("kth_score", lit(None).cast("long"))
    top_hits, num_searched = None, 0
    while num_searched < num_shards:
        round_end = min(num_shards, max(1, num_searched * _SEARCH_BATCH_GROWTH_FACTOR))
        shards = explode(sequence(shard_id + num_searched, shard_id + round_end - 1))
        routed = probes.withColumn("group", shards).withColumn(
            "group", col("group") % num_shards
        )
        hits = search_groups(points, routed, build_index, "long")
        if top_hits is not None:
            hits = hits.unionByName(top_hits.drop("rank"))
        top_hits = materialise(top_k_hits(hits, "probe_id", space.depth))
        kth_hits = top_hits.filter(col("rank") == space.depth)
        kth_scores = kth_hits.select(*alias_columns(id="probe_id", kth_score="score"))
        probes = space.probes.join(kth_scores, "id", "left")
        num_searched = round_end
    return space.answers(top_hits)


def _prepare_integer_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    valid_df = select_valid_vectors(df, id_col, vector_col)
    if not valid_df.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(f"{vector_col} must hold integers; see quantise")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return valid_df.filter(squared_norm < _MAX_SQUARED_NORM)


@dataclass(frozen=True)
class _Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["_Ball", ...]


@dataclass(frozen=True)
class _QueryBlock:
    """A batch of queries and their running top-k. Empty slots hold the shared kth score."""

    vectors: np.ndarray
    lengths: np.ndarray
    best_scores: np.ndarray
    best_ranks: np.ndarray


class BallTree:
    """Ball tree index for one shard. Call it on a batch of probes to get their top ``k`` points."""

    def __init__(self, points: pa.RecordBatch, width: int, k: int, leaf_rows: int):
        self._width = width
        self._k = k
        self._leaf_rows = leaf_rows
        self._ids, self._id_ranks = np.unique(
            points["id"].to_numpy(), return_inverse=True
        )
        self._vectors = as_matrix(points["vector"], width)
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        self._root = self._ball(np.arange(len(points)))
        self.pairs_scored = 0

    def __call__(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        vectors = as_matrix(probes["vector"], self._width)
        kth_scores = probes["kth_score"].fill_null(_LOWEST_SCORE).to_numpy()
        block = _QueryBlock(
            vectors,
            np.linalg.norm(vectors, axis=1),
            best_scores=np.repeat(kth_scores[:, None], self._k, axis=1),
            best_ranks=np.full((len(probes), self._k), len(self._ids)),
        )
        query_idx = np.arange(len(probes))
        self._visit(
            self._root, block, query_idx, self._bounds(self._root, block, query_idx)
        )
        is_hit = block.best_ranks < len(self._ids)
        return pa.record_batch(
            {
                "probe_id": np.repeat(probes["id"].to_numpy(), is_hit.sum(axis=1)),
                "vec_id": self._ids[block.best_ranks[is_hit]],
                "score": block.best_scores[is_hit],
            }
        )

    def _ball(self, rows: np.ndarray) -> _Ball:
        """Build a subtree by recursive median splits along the axis between two distant points."""
        vectors = self._vectors[rows]
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * self._longest
        if len(rows) <= self._leaf_rows:
            return _Ball(centre, radius, rows, ())
        pivot_a = vectors[distances.argmax()]
        pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
        halves = np.array_split(rows[np.argsort(vectors @ (pivot_a - pivot_b))], 2)
        return _Ball(centre, radius, rows, tuple(map(self._ball, halves)))

    @staticmethod
    def _bounds(ball: _Ball, block: _QueryBlock, query_idx: np.ndarray) -> np.ndarray:
        return (
            block.vectors[query_idx] @ ball.centre
            + block.lengths[query_idx] * ball.radius
        )

    def _visit(
        self, ball: _Ball, block: _QueryBlock, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_idx = query_idx[bounds >= block.best_scores[query_idx, -1]]
        if len(query_idx) == 0:
            return
        if not ball.children:
            self._scan(ball.rows, block, query_idx)
            return
        left, right = ball.children
        left_bounds = self._bounds(left, block, query_idx)
        right_bounds = self._bounds(right, block, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, block, query_idx[left_first], left_bounds[left_first])
        self._visit(right, block, query_idx, right_bounds)
        self._visit(left, block, query_idx[~left_first], left_bounds[~left_first])

    def _scan(
        self, rows: np.ndarray, block: _QueryBlock, query_idx: np.ndarray
    ) -> None:
        """Score a leaf exactly and merge hits at or above each query's kth score into its top-k."""
        fits_float64 = (
            block.lengths[query_idx].max() * self._longest < _FLOAT64_EXACT_LIMIT
        )
        dtype = np.float64 if fits_float64 else np.int64
        scores = (
            block.vectors[query_idx].astype(dtype) @ self._vectors[rows].astype(dtype).T
        )
        scores = scores.astype(np.int64)
        self.pairs_scored += scores.size

        hit_queries, hit_points = np.nonzero(
            scores >= block.best_scores[query_idx, -1:]
        )
        updated = np.unique(query_idx[hit_queries])
        group_keys = np.concatenate(
            [np.repeat(updated, self._k), query_idx[hit_queries]]
        )
        ranks = np.concatenate(
            [block.best_ranks[updated].ravel(), self._id_ranks[rows[hit_points]]]
        )
        merged_scores = np.concatenate(
            [block.best_scores[updated].ravel(), scores[hit_queries, hit_points]]
        )
        # Give each empty slot a unique key so that deduplication does not collapse them.
        dedup_keys = ranks + (ranks == len(self._ids)) * np.arange(len(ranks))
        top_idx = top_k_indices(group_keys, dedup_keys, merged_scores, self._k).reshape(
            -1, self._k
        )
        block.best_scores[updated], block.best_ranks[updated] = (
            merged_scores[top_idx],
            ranks[top_idx],
        )
