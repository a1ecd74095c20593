"""Shared helpers for exact and approximate vector search.

Neither the vectors nor the queries are broadcast. Vectors are partitioned into groups of bounded
size, and the queries routed to each group are streamed against it in blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, forall, size, transform, when

from tallyhouse.functions.columns import ColumnOrName, is_true, alias_columns
from tallyhouse.llm.tasks import Batches, map_arrow_batches, run_bounds
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, run_concurrently

QUERY_BLOCK_ROWS = 1024

SearchFn = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class SearchSpace:
    """Deduplicated vectors and queries for a ``k``-nearest-neighbour search.

    Identical queries share one row in ``probes`` and are searched once. Identical vectors tie for
    every query, so only their ``depth`` smallest ids can be returned; ``points`` keeps just those.
    """

    k: int
    points: DataFrame
    probes: DataFrame
    queries: DataFrame
    point_count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, queries: DataFrame, k: int) -> "SearchSpace":
        """Build a search space from two ``(id, vector)`` DataFrames."""
        if k < 1:
            raise ValueError("k must be at least 1")
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            vectors.distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= k + 1)
        )
        without_negative_zeros = transform(
            "vector", lambda x: when(x == 0, F.abs(x)).otherwise(x)
        )
        queries = queries.withColumn("vector", without_negative_zeros)
        points, probes = run_concurrently(
            vectors.sparkSession,
            materialise,
            [
                candidates.drop("place"),
                queries.groupBy("vector").agg(F.min("id").alias("id")),
            ],
        )
        combined = union_with_label({True: points, False: probes}, "is_point")
        point_count, width = combined.agg(
            count_if("is_point"), F.max(size("vector"))
        ).first()
        return cls(k, points, probes, queries, point_count, width or 1)

    @property
    def depth(self) -> int:
        """Number of neighbours to fetch per probe, including one extra for a self-match."""
        return self.k + 1

    def answers(self, probe_hits: DataFrame) -> DataFrame:
        """Join probe hits back to their queries and return ``(query_id, rank, vec_id, score)``."""
        probes = self.probes.withColumnRenamed("id", "probe_id")
        query_probes = lookup(self.queries, probes, "vector", "inner")
        query_probes = query_probes.select("probe_id", col("id").alias("query_id"))
        hits = lookup(
            query_probes,
            probe_hits.select("probe_id", "vec_id", "score"),
            "probe_id",
            "inner",
        )
        non_self_hits = hits.filter(col("query_id") != col("vec_id"))
        return top_k_hits(non_self_hits, "query_id", self.k).select(
            "query_id", "rank", "vec_id", "score"
        )


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return is_true(forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")))


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``(id, vector)`` from rows with a non-null id and a finite vector."""
    vectors = df.select(*alias_columns(id=col(id_col).cast("long"), vector=vector_col))
    return vectors.filter(col("id").isNotNull() & is_finite("vector"))


def top_k_hits(hits: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each group's top ``k`` distinct hits by score, with ``rank``; lower ids win ties."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(desc("score"), "vec_id")
    )
    unique_hits = (
        hits.repartition(group_col)
        .groupBy(group_col, "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return unique_hits.withColumn("rank", rank).filter(col("rank") <= k)


def search_groups(
    points: DataFrame,
    probes: DataFrame,
    build_index: Callable[[pa.RecordBatch], SearchFn],
    score_type: str,
) -> DataFrame:
    """Search the points in each probe's ``group`` and return ``(probe_id, vec_id, score)``.

    ``build_index`` is called once per group with its points sorted by id. It returns a search
    function, which is called on each block of the group's probes.
    """

    def search_partition(batches: Batches) -> Batches:
        for _, group_batches in groupby(
            _split_batches_by_group(batches), key=lambda batch: batch["group"][0]
        ):
            point_batches, search = [], None
            for batch in group_batches:
                if not batch["is_probe"][0].as_py():
                    point_batches.append(batch)
                elif point_batches:
                    search = search or build_index(pa.concat_batches(point_batches))
                    for start in range(0, len(batch), QUERY_BLOCK_ROWS):
                        yield search(batch[start : start + QUERY_BLOCK_ROWS])

    combined = union_with_label({False: points, True: probes}, "is_probe")
    sorted_rows = combined.repartition("group").sortWithinPartitions(
        "group", "is_probe", "id"
    )
    schema = f"probe_id long, vec_id long, score {score_type}"
    return map_arrow_batches(sorted_rows, search_partition, schema)


def _split_batches_by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = (
            batch[key].to_numpy(zero_copy_only=False) for key in ("group", "is_probe")
        )
        for start, end in pairwise(run_bounds(*keys)):
            yield batch[start:end]


def as_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def top_k_indices(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` entries, ordered as in :func:`top_k_hits`."""
    sorted_indices = np.lexsort((-scores, ids, group_ids))
    unique_indices = sorted_indices[
        run_bounds(group_ids[sorted_indices], ids[sorted_indices])[:-1]
    ]
    ranked = unique_indices[
        np.lexsort((-scores[unique_indices], group_ids[unique_indices]))
    ]
    bounds = run_bounds(group_ids[ranked])
    return ranked[np.arange(len(ranked)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]
