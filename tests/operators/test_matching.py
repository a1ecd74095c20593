"""Test connected components and similarity joins against brute-force implementations."""

import random
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_append, col, lit, sort_array

from tallyhouse.operators.catalogue_match import (
    best_by_edit_similarity,
    best_by_token_overlap,
)
from tallyhouse.operators.components import MIN_NODES_TO_PRUNE, connected_components
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.set_similarity import LARGE_BLOCK_SIZE, link_similar_sets
from tallyhouse.session import get_checkpoint_dir
from tests.support import collect_by_key, rows


def reference_connected_components(edges) -> dict:
    components = {}
    for left, right in edges:
        if right not in components.get(left, {left}):
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_best_matches(links) -> dict:
    best_matches = {}
    for left, right, score in links:
        for node, neighbour in ((left, right), (right, left)):
            best_matches[node] = min(
                best_matches.get(node, (0, 0)), (-score, neighbour)
            )
    return best_matches


def edit_distance(left: str, right: str) -> int:
    prev_row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("min_nodes_to_retire", [MIN_NODES_TO_PRUNE, 0])
def test_connected_components_handles_chains_stars_and_pairs(
    spark, min_nodes_to_retire
):
    rng = random.Random(1)
    nodes = rng.sample(range(3000), 3000)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[200], leaf) for leaf in nodes[201:500]),
        *(rng.choices(nodes[500:], k=2) for _ in range(700)),
        (-1, -1),
    ]
    edges_df = create_literal_df(spark, [*edges, *edges[:9], (5, None)], "a int, b int")
    components_df = connected_components(edges_df, "a", "b", min_nodes_to_retire)
    assert collect_by_key(
        components_df, "node", "component"
    ) == reference_connected_components(edges)


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    connected_components(
        create_literal_df(spark, pairwise(range(20)), "a int, b int"), "a", "b"
    )
    assert len(set(checkpoint_dir.glob("step-*")) - existing_checkpoints) == 1


def test_empty_graph_has_no_components(spark):
    assert (
        rows(
            connected_components(create_literal_df(spark, [], "a int, b int"), "a", "b")
        )
        == []
    )


@pytest.mark.parametrize(
    ("threshold", "crowded_block_size"),
    [(0.7, LARGE_BLOCK_SIZE), (0.7, 2), (0.9, 1), (0.55, 3)],
)
def test_link_similar_sets_preserves_best_matches_and_connectivity(
    spark, threshold, crowded_block_size
):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(120)]
    sets = [set(), {"alone"}, {"twin"}, {"twin"}]
    for size in (2, 3, 4, 7, 10, 11, 16, 20, 31, 33, 40, 60):
        base_tokens = rng.sample(words, size)
        for _ in range(20):
            subset = rng.sample(base_tokens, size - rng.randint(0, max(size // 5, 1)))
            sets.append(
                {*subset, *rng.sample([*words, f"own{len(sets)}"], rng.randint(0, 2))}
            )
    rng.shuffle(sets)

    expected_scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }
    records = [*enumerate(map(sorted, sets)), (-1, None)]
    df = create_literal_df(spark, records, "id int, tokens array<string>")
    links = rows(link_similar_sets(df, "id", "tokens", threshold, crowded_block_size))

    assert all(expected_scores[min(a, b), max(a, b)] == score for a, b, score in links)
    assert reference_best_matches(links) == reference_best_matches(
        (*pair, score) for pair, score in expected_scores.items()
    )
    assert reference_connected_components(
        link[:2] for link in links
    ) == reference_connected_components(expected_scores)


@pytest.mark.parametrize("threshold", [0.7, 0.9])
@pytest.mark.parametrize("size", [11, 17, 30, 60])
def test_near_duplicates_are_linked_without_emitting_all_pairs(spark, size, threshold):
    rng = random.Random(size)
    base_tokens = [f"w{i}" for i in range(size)]
    # Each set replaces one base token with either a unique token or one shared by a few other sets.
    replacements = [
        rng.choice([f"own{n}", f"flat{rng.randrange(200)}"]) for n in range(2000)
    ]
    sets = [
        {*rng.sample(base_tokens, size - 1), replacement}
        for replacement in replacements
    ]
    df = create_literal_df(
        spark, enumerate(map(sorted, sets)), "id int, tokens array<string>"
    )
    links = rows(link_similar_sets(df, "id", "tokens", threshold))
    assert len(links) < 8 * len(sets)

    token_matrix = np.array(
        [
            [token in tokens for token in {*base_tokens, *replacements}]
            for tokens in sets
        ],
        float,
    )
    overlaps = token_matrix @ token_matrix.T
    scores = overlaps / (2 * size - overlaps) - np.eye(len(sets))
    is_similar = scores >= threshold
    matched_ids = np.flatnonzero(is_similar.any(axis=1))
    assert reference_best_matches(links) == {
        n: (-scores[n].max(), scores[n].argmax()) for n in matched_ids
    }
    assert all(is_similar[left, right] for left, right, _ in links)
    component_by_node = reference_connected_components(link[:2] for link in links)
    component_ids = np.array(
        [component_by_node.get(node, node) for node in range(len(sets))]
    )
    assert not (is_similar & (component_ids[:, None] != component_ids)).any()


@pytest.mark.parametrize("shared_tokens", [10, 15, 16, 59, 300])
def test_sets_differing_by_one_unique_token_link_only_to_lowest_id(
    spark, shared_tokens
):
    base_tokens = lit([f"w{i}" for i in range(shared_tokens)])
    near_duplicates_df = spark.range(3000).withColumn(
        "tokens", sort_array(array_append(base_tokens, col("id").cast("string")))
    )
    links = rows(
        link_similar_sets(near_duplicates_df, "id", "tokens", 0.7),
        "left_id",
        "right_id",
    )
    assert links == [(set_id, 0) for set_id in range(1, 3000)]


def test_link_similar_sets_rejects_threshold_too_low_for_blocking(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        link_similar_sets(spark.range(1), "id", "tokens", 0.5)


@pytest.fixture
def titles_and_names():
    rng = random.Random(3)
    words = [
        "red",
        "crème",
        "pro",
        "mini",
        "k1",
        "k12",
        "самовар",
        "木椅",
        "kettle",
        "a" * 9,
        "lamp",
    ]
    names = [" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(60)]
    titles = ["", "nothing known"]
    for _ in range(250):
        title = rng.choice(names) + rng.choice(["", " used", f" {rng.choice(words)}"])
        drop_index = rng.randrange(2 * len(title))
        titles.append(title[:drop_index] + title[drop_index + 1 :])
    return titles, names


def run_matcher(spark, matcher, titles, names, **options) -> dict:
    uppercase_titles = [*map(str.upper, titles), None]
    listings_df = create_literal_df(
        spark, enumerate(uppercase_titles), "id int, title string"
    )
    catalogue_df = create_literal_df(
        spark, enumerate([*names, None]), "sku int, name string"
    )
    matches_df = matcher(listings_df, "title", catalogue_df, "sku", "name", **options)
    return collect_by_key(matches_df, "id", "best_key", "best_score")


def brute_force_best_matches(score_fn, titles, names, min_score) -> dict:
    best_matches = {}
    for listing_id, title in enumerate([*titles, ""]):
        candidates = [
            (-score_fn(set(title.split()), set(name.split())), sku)
            for sku, name in enumerate(names)
            if set(title.split()) & set(name.split())
        ]
        neg_score, sku = min(candidates, default=(1, None))
        best_matches[listing_id] = (
            (sku, -neg_score) if -neg_score >= min_score else (None, None)
        )
    return best_matches


def test_best_by_token_overlap_matches_brute_force(spark, titles_and_names):
    expected = brute_force_best_matches(
        lambda title, name: len(title & name) / len(name), *titles_and_names, 0
    )
    assert run_matcher(spark, best_by_token_overlap, *titles_and_names) == expected


def test_best_by_edit_similarity_matches_brute_force(spark, titles_and_names):
    def edit_similarity(title_tokens, name_tokens):
        normalised = [
            " ".join(sorted(tokens)) for tokens in (title_tokens, name_tokens)
        ]
        return 1 - edit_distance(*normalised) / max(map(len, normalised))

    expected = brute_force_best_matches(edit_similarity, *titles_and_names, 0.65)
    assert (
        run_matcher(spark, best_by_edit_similarity, *titles_and_names, floor=0.65)
        == expected
    )
