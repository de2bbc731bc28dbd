"""Test approximate nearest neighbour search with ``PrefixForest`` against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from tallyward.llm.jobs import similar_embeddings
from tallyward.llm.neighbours import (
    PrefixForest,
    compute_recall,
    find_nearest_neighbours,
)
from tallyward.llm.tables import read_corpus
from tallyward.schemas import BIGINT
from tests.llm.corpus import with_clashing_columns
from tests.support import table, collect_sorted_tuples

DISTRIBUTIONS = {
    "sphere": lambda points, _: points / np.linalg.norm(points, axis=1, keepdims=True),
    "uneven_lengths_off_centre": lambda points, rng: points
    * rng.lognormal(size=(len(points), 1))
    + 50,
    "clusters": lambda points, rng: points * 0.05
    + rng.normal(size=(50, 32))[rng.integers(50, size=len(points))],
}


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, vec_id=BIGINT, embedding=ArrayType(FloatType()))
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_meets_recall_target_across_distributions(shape):
    rng = np.random.default_rng(0)
    points = DISTRIBUTIONS[shape](rng.normal(size=(5_000, 32)), rng)
    forest = PrefixForest(np.arange(len(points)), points, trees=64, seed=0)
    hits = 0
    for query_id in range(100):
        exact_ids = np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11]
        hits += np.isin(
            forest.search(points[query_id], query_id, 10, 0.92)[0], exact_ids
        ).sum()
    assert hits >= 920


def test_job_meets_recall_target_and_returns_exact_distances(spark, larger_dir):
    points = {
        vec_id: np.array(embedding)
        for vec_id, embedding in collect_sorted_tuples(
            read_corpus(spark, larger_dir, "embeddings")
        )
    }
    exact_pairs = [
        (query_id, neighbour_id)
        for query_id in range(0, len(points), 100)
        for neighbour_id in sorted(
            points, key=lambda vec_id: math.dist(points[query_id], points[vec_id])
        )[1:11]
    ]
    result_df = similar_embeddings(spark, larger_dir)
    assert (
        compute_recall(
            result_df, table(spark, exact_pairs, query_id=BIGINT, vec_id=BIGINT)
        )
        >= 0.9
    )
    rows = collect_sorted_tuples(result_df)
    assert [rank for _, rank, *_ in rows] == list(range(1, 11)) * (
        len(exact_pairs) // 10
    )
    assert all(
        math.isclose(score, math.dist(points[a], points[b]), rel_tol=1e-12)
        for a, _, b, score in rows
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    tied_rows = [(n, [4.0, 4.0]) for n in range(100, 400)]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    input_df = create_embeddings_df(
        spark,
        [*rows, (3, [1.0]), (4, [3.0]), *enumerate(invalid_vectors, 10), *tied_rows],
    )
    result_df = find_nearest_neighbours(
        input_df,
        input_df.filter("vec_id IN (1, 3) OR vec_id BETWEEN 10 AND 20"),
        k=3,
        block_queries=1,
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 100, 5.0),
        (1, 3, 101, 5.0),
        (3, 1, 4, 2.0),
    ]


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            create_embeddings_df(spark, []), create_embeddings_df(spark, [(1, [1.0])])
        ).count()
        == 0
    )
