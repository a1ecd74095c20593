import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.ball_tree import BallTree, quantise, top_inner_products
from tallyhouse.llm.hilbert import hilbert_keys, nearest_neighbours
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.reference_sql import reference_sql
from tallyhouse.sources.extracts import read_extract_with_inferred_schema
from tests.llm.support import sql_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_by_key, data_dir, rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
]


def vectors(spark, records, element="float"):
    return create_literal_df(
        spark, records, f"vec_id long, embedding array<{element}>"
    ).repartition(3)


def dot(left, right):
    return sum(x * y for x, y in zip(left, right, strict=False))


def cosine(left, right):
    return dot(left, right) / (math.hypot(*left) * math.hypot(*right))


def brute_force_knn(records, queries, k, similarity) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-similarity(query, vector), key)
            for key, vector in records
            if key != query_id
        )
        neighbours += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in hits}
        for hits in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def make_clustered_vectors(count: int, width: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, width))
    return centres[rng.integers(40, size=count)] + spread * rng.normal(
        size=(count, width)
    )


def test_top_inner_products_match_brute_force_over_three_search_rounds(spark):
    points = np.random.default_rng(0).integers(-2, 3, (600, 4))
    points[::3] = [2, 2, -1, 0]
    records = list(enumerate(points.tolist(), start=-300))
    result = top_inner_products(
        vectors(spark, records, "int"),
        vectors(spark, records[::7], "int"),
        k=10,
        shard_rows=30,
        leaf_rows=4,
    )
    assert rows(result) == brute_force_knn(records, records[::7], 10, dot)


def test_highest_inner_products_job_matches_reference_sql(spark):
    embeddings = read_extract_with_inferred_schema(
        spark, data_dir("sf0.01"), "embeddings"
    )
    expected = sql_rows(reference_sql("highest_inner_products"), embeddings=embeddings)
    assert rows(jobs.highest_inner_products(spark, data_dir("sf0.01"))) == expected


def test_ball_tree_prunes_most_points_and_shared_kth_score_prunes_more():
    points = (100 * make_clustered_vectors(4000, 8, 0.05)).astype(int)
    shard = pa.record_batch({"id": np.arange(4000), "vector": points.tolist()})
    pair_counts = []
    for kth_scores in ([None] * 50, (points[:50] @ points.T).max(axis=1) + 2000):
        tree = BallTree(shard, width=8, k=5, leaf_rows=32)
        tree(shard[:50].append_column("kth_score", pa.array(kth_scores, pa.int64())))
        pair_counts.append(tree.pairs_scored)
    assert pair_counts[1] < pair_counts[0] < 50 * 4000 / 4


def test_inner_products_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    records = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, [-large_value, 1]),
    ]
    df = vectors(spark, [*records, (5, [2**62, 1])], "long")
    assert rows(top_inner_products(df, df, 3)) == brute_force_knn(
        records, records, 3, dot
    )


def test_top_inner_products_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (3, []),
        (None, [1.0]),
        (94, [3e38]),
    ]
    df = with_clashing_columns(vectors(spark, [*edge_cases, *INVALID_VECTORS]))
    df = df.withColumn("embedding", quantise("embedding", 64))
    valid_records = [(1, [32, -1]), (2, [64]), (3, [])]
    assert rows(top_inner_products(df, df, 20)) == brute_force_knn(
        valid_records, valid_records, 20, dot
    )


@pytest.mark.parametrize(
    ("search", "element"), [(top_inner_products, "int"), (nearest_neighbours, "float")]
)
def test_empty_vectors_or_queries_return_no_results(spark, search, element):
    non_empty_df = vectors(spark, [(1, [1, 2])], element)
    empty_df = vectors(spark, [], element)
    assert (
        search(empty_df, non_empty_df, 3).count()
        == search(non_empty_df, empty_df, 3).count()
        == 0
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes, np.uint8).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (
        np.abs(np.diff(cells[:, np.argsort(keys)].astype(int))).sum(axis=0) == 1
    ).all()


def test_nearest_embeddings_job_has_high_recall_and_exact_cosine_scores(spark):
    embeddings = read_extract_with_inferred_schema(
        spark, data_dir("sf0.1"), "embeddings"
    )
    records = collect_by_key(embeddings, "vec_id", "embedding")
    queries = [(key, vector) for key, vector in records.items() if key % 50 == 0]
    result = rows(jobs.nearest_embeddings(spark, data_dir("sf0.1")))
    assert [hit[:2] for hit in result] == [
        (key, rank) for key, _ in queries for rank in range(1, 6)
    ]
    assert recall(result, brute_force_knn(records.items(), queries, 5, cosine)) >= 0.93
    for query_id, _, vec_id, score in result:
        assert score == pytest.approx(
            cosine(records[query_id], records[vec_id]), abs=1e-12
        )


def test_narrow_windows_across_page_boundaries_keep_high_recall_on_clustered_vectors(
    spark,
):
    records = list(enumerate(make_clustered_vectors(3000, 24, 0.15).tolist()))
    dfs = vectors(spark, records, "double"), vectors(spark, records[::60], "double")
    result = rows(nearest_neighbours(*dfs, 5, curves=6, window=40, page_rows=50))
    assert recall(result, brute_force_knn(records, records[::60], 5, cosine)) >= 0.9
    assert rows(nearest_neighbours(*dfs, 5, curves=6, window=40)) == result


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    points = make_clustered_vectors(900, 8, 0.3)
    points[1::3] = points[1]
    records = list(enumerate(points.tolist()))
    result = nearest_neighbours(
        vectors(spark, records), vectors(spark, records[1::150]), 5
    )
    assert [hit[:3] for hit in rows(result)] == [
        hit[:3] for hit in brute_force_knn(records, records[1::150], 5, cosine)
    ]


@pytest.mark.parametrize("noise", [1e-3, 1e-5])
def test_recall_stays_high_with_many_near_duplicates(spark, noise):
    points = make_clustered_vectors(3000, 24, 0.15)
    points[::3] = points[0] + noise * np.random.default_rng(1).normal(size=(1000, 24))
    records = list(enumerate(points.tolist()))
    dfs = vectors(spark, records, "double"), vectors(spark, records[::30], "double")
    result = rows(nearest_neighbours(*dfs, 5))
    assert recall(result, brute_force_knn(records, records[::30], 5, cosine)) >= 0.9


def test_nearest_neighbours_handles_edge_case_rows(spark):
    valid_records = [
        (1, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (3, [2.0]),
        (4, [-1.0, 1.0]),
        (5, [3.0, 4.0]),
    ]
    edge_cases = [
        *valid_records[:4],
        valid_records[0],
        (5, [3e200, 4e200]),
        (6, [0.0, 0.0]),
        (7, []),
        (None, [1.0]),
    ]
    df = with_clashing_columns(
        vectors(spark, [*edge_cases, *INVALID_VECTORS], "double")
    )
    assert_rows_equal(
        rows(nearest_neighbours(df, df, 5)),
        brute_force_knn(valid_records, valid_records, 5, cosine),
    )
