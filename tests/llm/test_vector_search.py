import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.rows import assert_rows
from wardlake.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from wardlake.llm.vector_search import quantize, top_inner_products
from wardlake.operators.frames import create_local_df


def generate_clustered_vectors(
    count: int, dim: int, spread: int, scale: int = 1
) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centres = rng.integers(-1000, 1000, (30, dim)) * scale
    return centres[rng.integers(30, size=count)] + rng.integers(
        -spread, spread + 1, (count, dim)
    )


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scored = [
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(2000), generate_clustered_vectors(2000, 3, 40), 8)
    tree = CoverTree.from_bytes(tree.to_bytes())
    assert np.array_equal(
        tree.points, generate_clustered_vectors(2000, 3, 40)[tree.ids]
    )
    for start, count, radius, first_child, num_children in zip(*tree[2:]):
        members = tree.points[start : start + count]
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            radius
        )
        if num_children:
            child_slice = slice(first_child, first_child + num_children)
            assert (
                tree.first[first_child] == start
                and tree.count[child_slice].sum() == count
            )
            centres = tree.points[tree.first[child_slice]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[~np.eye(num_children, dtype=bool)].min() > radius / BASE


@pytest.mark.parametrize(
    ("width", "spread", "scale", "most_scored"),
    [
        (3, 20, 1, 0.15),
        (16, 20, 1, 0.2),
        (4, 0, 1, 0.15),
        (64, 3000, 1, 1),
        (4, 2, 10**6, 0.15),
    ],
)
def test_search_is_exact_and_prunes_clustered_data(width, spread, scale, most_scored):
    points = generate_clustered_vectors(6000, width, spread, scale)
    ids = np.arange(6000)
    search = DualTreeSearch(CoverTree.build(ids[::10], points[::10], 16), 5)
    for block in range(2):
        search.visit(CoverTree.build(ids[block::2], points[block::2], 16))

    scores = search.queries.points @ points.T
    scores[np.arange(600), search.queries.ids] = -(2**62)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert np.array_equal(search.matches, expected)
    assert np.array_equal(search.scores, np.take_along_axis(scores, expected, 1))
    assert search.scored <= most_scored * scores.size


def test_blockwise_search_matches_brute_force_with_one_third_duplicates(spark):
    vectors = dict(enumerate(generate_clustered_vectors(300, 5, 30).tolist(), -100))
    vectors |= dict.fromkeys(range(200, 350), vectors[0]) | {
        400: [0] * 5,
        410: [900],
        420: [],
    }
    queries = {i: vector for i, vector in vectors.items() if i % 10 == 0}
    invalid_rows = [(None, [1] * 5), (500, None), (510, [1, None]), (520, [2**40] * 5)]
    rows = [*vectors.items(), *invalid_rows, (0, vectors[0]), (410, [901])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>"), "score"
    )

    matches_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 7, 30, 4, leaf_size=4
    )
    assert_rows(matches_df, brute_force_top_k(queries, vectors, 7))


def test_search_handles_small_inputs_and_non_finite_components(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1]),
        (3, [math.inf, 1]),
        (4, None),
    ]
    embeddings_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("embedding"), 64))
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        [(0, 1, 1, 31 * 64), (1, 1, 0, 31 * 64)],
    )
    assert_rows(top_inner_products(vectors_df, vectors_df.limit(0), 20), [])
    assert_rows(top_inner_products(vectors_df.limit(0), vectors_df, 20), [])
