"""Tests for multi-probe LSH nearest-neighbour search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, collect_sorted
from tillwright.llm import queries
from tillwright.llm.neighbours import nearest_neighbours
from tillwright.llm.stable_hashing import StableHash
from tillwright.session import create_local_dataframe

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Validate the scores and ranking, and return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        scores, rows = (unit_vectors * unit_vectors[query_id]).sum(axis=1), [
            row for row in neighbours if row[0] == query_id
        ]
        assert [row[1] for row in rows] == [1, 2, 3, 4, 5] and rows == sorted(
            rows, key=lambda row: (-row[3], row[2])
        )
        assert [row[3] for row in rows] == pytest.approx(
            [scores[row[2]] for row in rows], abs=1e-14
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        hits += len({row[2] for row in rows} & set(ground_truth))
    assert len(neighbours) == 5 * len(query_ids)
    return hits / len(neighbours)


def test_query_recall_is_at_least_90_percent(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(
                spark.read.parquet(f"{data_dir}/embeddings.parquet")
            )
        ]
    )
    neighbours = collect_sorted(queries.embedding_neighbours(spark, data_dir))
    assert (
        validate_and_compute_recall(neighbours, vectors, range(0, len(vectors), 50))
        >= 0.9
    )


def test_handles_skew_from_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    neighbours = collect_sorted(nearest_neighbours(df, col("vec_id") % 5 == 0, 5))
    assert validate_and_compute_recall(neighbours, vectors, range(0, 3000, 5)) >= 0.9
    assert [row[2] for row in neighbours if row[0] == 2985] == [0, 3, 6, 9, 12]


def test_outlier_queries_still_return_k_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 32)).repeat(10, axis=0) + rng.normal(
        0, 1e-3, (400, 32)
    )
    vectors[:20] = rng.normal(size=(20, 32))
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    neighbours = collect_sorted(
        nearest_neighbours(df, lit(True), 5, recall=0.85, tables=2, probes=1)
    )
    assert validate_and_compute_recall(neighbours, vectors, range(400)) >= 0.9


def test_probes_are_ordered_by_cost():
    lsh = StableHash.draw(6, tables=1, functions=5, probes=30, seed=0)
    vector = np.arange(6.0)[None]
    projection = (
        lsh.directions[0] @ vector[0] / np.linalg.norm(vector) / lsh.width
        + lsh.shifts[0]
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.where(perturbations < 0, projection % 1, 1 - projection % 1) ** 2
        * (perturbations != 0)
    ).sum(axis=1)
    expected = (
        lsh.buckets(vector)[0]
        + perturbations[np.argsort(costs)[:30]] @ lsh.multipliers[0]
    )
    assert lsh.probe_sequences(vector)[0, 0].tolist() == expected.tolist()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(
            spark, rows + list(enumerate(invalid_vectors, 3)), EMBEDDING_SCHEMA
        )
    )
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1.0),
    ]
    assert_same_rows(nearest_neighbours(df, lit(True), 5).collect(), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_local_dataframe(spark, rows, EMBEDDING_SCHEMA), col("vec_id") == 0, 5
        ).count()
        == 0
    )
