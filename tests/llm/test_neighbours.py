"""Tests for nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from landloom.llm import queries
from landloom.llm.kd_tree import KdTree
from landloom.llm.neighbours import (
    IndexSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()))
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(
            zip(ids.tolist(), unit_vectors @ unit_vectors[ids == query_id][0])
        )
        del cosines[query_id]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in neighbours)
        kth_score = sorted(cosines.values())[-k]
        hits += len({row.vec_id for row in neighbours if row.score > kth_score - 1e-12})
    return hits / (k * len(query_ids))


def test_recall_with_many_cells_query_blocks_and_duplicate_vectors(spark):
    values = np.random.default_rng(0).normal(size=(1500, 24))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = table(spark, vectors.items(), SCHEMA)
    settings = IndexSettings(cell_rows=150, block_queries=30, sample_rows=400)
    result = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5, settings).collect()
    assert recall(result, vectors, range(0, 1500, 20)) >= 0.95
    assert [row.vec_id for row in sorted(result) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_query_recall_on_sample_embeddings(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    vectors = dict(
        queries.read_table(spark, input_dir, "embeddings")[
            "vec_id", "embedding"
        ].collect()
    )
    result = queries.similar_embeddings(spark, input_dir).collect()
    assert recall(result, vectors, [n for n in vectors if n % 50 == 0]) >= 0.95


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-2.0]),
        (4, [3.0, 0.0]),
        (4, [3.0, 0.0]),
    ]
    vectors = table(spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid, 10)], SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert [row[:3] for row in sorted(result)] == [(1, 1, 4), (1, 2, 2), (1, 3, 3)]
    assert [row.score for row in sorted(result)] == pytest.approx(
        [1, math.sqrt(0.5), -1]
    )


def test_empty_table_returns_no_neighbours(spark):
    result = nearest_neighbours(
        table(spark, [], SCHEMA), table(spark, [(1, [1.0])], SCHEMA)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.count() == 0
    )


@pytest.mark.parametrize(
    "freedom, value", [(1, 3.8415), (2, 5.9915), (7, 14.0671), (10, 18.307)]
)
def test_chi_square_quantiles(freedom, value):
    assert chi_square_quantile(0.95, freedom) == pytest.approx(value, abs=1e-3)


def test_kd_tree_prunes_leaves_without_missing_points_in_radius():
    points = np.random.default_rng(0).random((2000, 3))
    tree = KdTree(points, 20)
    visited = {leaf for leaf, _ in tree.regions_within(points[:1], np.array([0.02]))}
    in_radius = ((points - points[0]) ** 2).sum(axis=1) < 0.02
    assert {n for n, leaf in enumerate(tree.leaves) if in_radius[leaf].any()} <= visited
    assert len(visited) < len(tree.leaves) / 4
