"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Each curve orders a different shifted projection of the vectors (Liao, Lopez and Leutenegger, "High
Dimensional Similarity Search with Space Filling Curves", ICDE 2001). A query's candidates are the
vectors within a window around its own key on any curve; they are merged and ranked by exact cosine.

The required window size depends on the data, so it is calibrated by running a brute-force search
for a bounded sample of the vectors and choosing a window that meets the target recall. Clustered
embeddings get narrow windows, while unclustered ones cost more to search instead of losing recall.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.tasks import map_arrow_arrays, map_arrow_batches
from tallyhouse.llm.vector_search import (
    SearchSpace,
    as_matrix,
    top_k_hits,
    top_k_indices,
    search_groups,
    select_valid_vectors,
)
from tallyhouse.operators.frames import create_literal_df, union_with_label
from tallyhouse.session import materialise

CURVES = 16
TARGET_RECALL = 0.98
SAMPLE_ROWS = 256
PAGE_ROWS = 2048

_AXES = 12
_BITS_PER_AXIS = 5
# The grid's span and its maximum shift per curve, both in standard deviations.
_GRID_SPAN = 8.0
_MAX_SHIFT = 0.5
# Matrix products are only used to select candidates, as their rounding depends on row batching.
_CANDIDATE_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 16_384


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    curves: int = CURVES,
    target_recall: float = TARGET_RECALL,
    window: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    page_rows: int = PAGE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine as ``(query_id, rank, vec_id, score)``.

    The grid is fitted on at most ``sample_rows`` vectors, as is ``window`` (the number of vectors
    on each side of a key) unless provided. All vectors are indexed. Ties are broken by the smaller
    id, and matches on the query's own id are excluded. A row is ignored if its id is null or its
    vector is null, zero, or has a null or non-finite component. Short vectors are zero-padded.
    Duplicate ids are deduplicated, keeping the best score. The result is empty if there are no
    vectors or no queries.
    """
    is_nonzero = exists("vector", lambda x: x != 0)
    space = SearchSpace.of(
        *(
            select_valid_vectors(df, id_col, vector_col).filter(is_nonzero)
            for df in (vectors, queries)
        ),
        k,
    )
    if space.point_count == 0:
        schema = "query_id long, rank int, vec_id long, score double"
        return create_literal_df(vectors.sparkSession, [], schema)

    sample_df = space.points.orderBy(xxhash64("id", "vector", lit(seed))).limit(
        sample_rows
    )
    sample = pa.concat_batches(sample_df.toArrow().to_batches())
    grids = _Grids.fit(as_matrix(sample["vector"], space.width), curves, seed)
    positions = _compute_curve_positions(space, grids)
    if window is None:
        window = _window_for_recall(space, positions, sample, target_recall)
    hits = _search_windows(space, positions, max(window, space.depth), page_rows)
    return space.answers(top_k_hits(hits, "probe_id", space.depth))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. ``cells[i]`` holds the coordinates on axis i.

    Uses the transform from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = ((axes[0] ^ axis) & lower_bits) * (1 - is_set)
            axes[0] ^= swap_mask | (is_set * lower_bits)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Grids:
    """An affine map from unit vectors to a unit cube for each curve."""

    projection: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, seed: int) -> "_Grids":
        rng = np.random.default_rng(seed)
        width, num_axes = sample.shape[1], curves * _AXES
        gaussians = rng.normal(
            size=(math.ceil(num_axes / width), width, min(width, num_axes))
        )
        projection = np.hstack(list(np.linalg.qr(gaussians).Q))[:, :num_axes]
        projected = _directions(sample) @ projection
        stddev = np.maximum(projected.std(axis=0), 1e-9)
        shift = (
            rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, num_axes)
            - projected.mean(axis=0) / stddev
        )
        return cls(projection / stddev / _GRID_SPAN, 0.5 + shift / _GRID_SPAN)

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return a list of Hilbert keys for each vector, one per curve."""
        grid_size = 1 << _BITS_PER_AXIS
        unit_vectors = _directions(as_matrix(vectors, len(self.projection)))
        cells = np.clip(
            (unit_vectors @ self.projection + self.offset) * grid_size, 0, grid_size - 1
        )
        cells_by_axis = cells.astype(np.uint8).reshape(-1, _AXES).T
        keys = hilbert_keys(cells_by_axis, _BITS_PER_AXIS)
        curves = len(self.offset) // _AXES
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, curves, np.int32), keys
        )


def _build_index_entries(space: SearchSpace) -> DataFrame:
    entries = union_with_label({False: space.points, True: space.probes}, "is_probe")
    return entries.withColumn("vector_hash", xxhash64("vector"))


def _compute_curve_positions(space: SearchSpace, grids: _Grids) -> DataFrame:
    """Compute ``places``, the position of each point and probe on every curve.

    A position is the number of preceding points, with the curves concatenated in order. Only keys
    are sorted: they are range-partitioned, and the partitions are counted and numbered in parallel.

    Ties between keys are broken by a hash of the vector. This gives a probe the same position as a
    point with the same vector, matching how windows are calibrated, and orders colliding keys
    differently on each curve.
    """
    entry_cols = ["is_probe", "id", "vector_hash"]
    sort_cols = [
        "curve",
        "key",
        xxhash64("curve", "vector_hash"),
        desc("is_probe"),
        "id",
    ]
    keys = map_arrow_arrays(
        col("vector"), lambda batch: [grids.keys(batch)], "array<long>"
    )
    keyed = _build_index_entries(space).select(*entry_cols, keys.alias("keys"))
    # Every query plan resamples the range bounds, so materialise the partitions before using them.
    ranges = materialise(
        keyed.select(*entry_cols, posexplode_outer("keys").alias("curve", "key"))
        .repartitionByRange(*sort_cols)
        .withColumn("range", spark_partition_id())
    )
    is_point = ~col("is_probe")
    sizes = dict(sorted(ranges.groupBy("range").agg(count_if(is_point)).collect()))
    offsets = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    range_offsets = create_literal_df(
        ranges.sparkSession, offsets, "range int, start long"
    )

    preceding = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = col("start") + count_if(is_point).over(preceding)
    positions = ranges.join(broadcast(range_offsets), "range").withColumn(
        "place", position
    )
    return materialise(
        positions.groupBy(*entry_cols).agg(
            sort_array(collect_list("place")).alias("places")
        )
    )


def _window_for_recall(
    space: SearchSpace, positions: DataFrame, sample: pa.RecordBatch, recall: float
) -> int:
    """Return the smallest window that achieves the target ``recall`` on the sample."""
    build_index = partial(_PageIndex, width=space.width, k=space.depth)
    hits = map_arrow_batches(
        space.points,
        lambda batches: (build_index(batch)(sample) for batch in batches),
        "probe_id long, vec_id long, score double",
    )
    ground_truth = top_k_hits(
        hits.filter(col("probe_id") != col("vec_id")), "probe_id", space.k
    )
    endpoints = ground_truth.select(
        "probe_id", "vec_id", explode(array("probe_id", "vec_id")).alias("id")
    )
    pair_positions = positions.filter(~col("is_probe")).join(broadcast(endpoints), "id")
    gaps = (
        pair_positions.select(
            "probe_id", "vec_id", posexplode("places").alias("curve", "place")
        )
        .repartition("probe_id")
        .groupBy("probe_id", "vec_id", "curve")
        .agg((F.max("place") - F.min("place")).alias("gap"))
        .groupBy("probe_id", "vec_id")
        .agg(F.min("gap").alias("gap"))
    )
    min_gaps = [row.gap for row in gaps.collect()]
    return int(np.quantile(min_gaps or [0], recall, method="higher"))


def _search_windows(
    space: SearchSpace, positions: DataFrame, window: int, page_rows: int
) -> DataFrame:
    """Partition the curves into pages and search the pages that overlap each probe's windows."""
    entries = (
        _build_index_entries(space)
        .join(positions, ["is_probe", "id", "vector_hash"])
        .select(
            "is_probe", "id", "vector", posexplode("places").alias("curve", "place")
        )
    )
    curve_start = col("curve").cast("long") * space.point_count
    first = greatest(col("place") - window, curve_start)
    last = least(col("place") + window, curve_start + space.point_count - 1)
    pages = explode(sequence(floor(first / page_rows), floor(last / page_rows)))
    points = entries.filter(~col("is_probe")).select(
        "id", "vector", "place", floor(col("place") / page_rows).alias("group")
    )
    probes = entries.filter("is_probe").select(
        "id", "vector", *alias_columns(first=first, last=last, group=pages)
    )
    return search_groups(
        points, probes, partial(_PageIndex, width=space.width, k=space.depth), "double"
    )


class _PageIndex:
    """Brute-force index that ranks a batch of points for each probe, within its window if set."""

    def __init__(self, points: pa.RecordBatch, width: int, k: int):
        self._points = points
        self._width = width
        self._k = k
        self._vectors = _rescale_vectors(as_matrix(points["vector"], width))
        self._directions = _directions(self._vectors)
        num_duplicate_ids = len(points) - len(points["id"].unique())
        self._shortlist_rows = min(len(points), k + num_duplicate_ids)

    def __call__(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _rescale_vectors(as_matrix(probes["vector"], self._width))
        approx_scores = _directions(vectors) @ self._directions.T
        if "first" in probes.column_names:
            positions = self._points["place"].to_numpy()
            first, last = (
                probes[bound].to_numpy()[:, None] for bound in ("first", "last")
            )
            approx_scores[(positions < first) | (positions > last)] = -np.inf
        threshold = np.partition(approx_scores, -self._shortlist_rows, axis=1)[
            :, [-self._shortlist_rows]
        ]
        probe_idx, point_idx = np.nonzero(
            approx_scores > threshold - _CANDIDATE_TOLERANCE
        )

        scores = np.empty(len(point_idx))
        for start in range(0, len(point_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = _cosine_similarities(
                vectors[probe_idx[batch]], self._vectors[point_idx[batch]]
            )
        ids = self._points["id"].to_numpy()[point_idx]
        top_idx = top_k_indices(probe_idx, ids, scores, self._k)
        probe_ids = probes["id"].to_numpy()[probe_idx[top_idx]]
        return pa.record_batch(
            {"probe_id": probe_ids, "vec_id": ids[top_idx], "score": scores[top_idx]}
        )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products
