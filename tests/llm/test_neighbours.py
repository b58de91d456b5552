"""Test cross-polytope LSH nearest neighbour search against brute force."""

import numpy as np
import pytest

from tests.llm.corpora import create_df, add_conflicting_columns
from tests.support.compare import values
from wattledger.llm.cross_polytope import CrossPolytopeLSH, hadamard
from wattledger.llm.neighbours import SearchConfig, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert np.allclose(hadamard(np.eye(8)), np.kron(h2, np.kron(h2, h2)))


def test_multiprobe_expands_from_query_buckets_to_all_buckets():
    vector = np.random.default_rng(0).normal(size=13)
    lsh = CrossPolytopeLSH.around(np.zeros(13), tables=3)
    query_buckets, narrow_probes, wide_probes, all_buckets = (
        set(lsh.probes(vector, count)) for count in (1, 9, 70, 32 * 32)
    )
    assert (
        set(lsh.keys(5 * vector[None])[0])
        == query_buckets
        < narrow_probes
        < wide_probes
        < all_buckets
    )
    assert len(all_buckets) == 3 * lsh.buckets


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_against_brute_force_with_exact_scores(spark, clustered):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 48))
    if clustered:
        centres = 50 + 3 * points[rng.integers(30, size=4000)]
        points = centres + points * rng.uniform(0.5, 2, (4000, 1))
    vectors = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    config = SearchConfig(tuning_queries=30, block_numbers=400_000)
    actual = values(
        find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), config)
    )
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 4000, 20) for r in range(1, 11)
    ]
    hits = 0
    for rows in np.array(actual).reshape(-1, 10, 4):
        distances = np.linalg.norm(points - points[int(rows[0, 0])], axis=1)
        ids = rows[:, 2]
        assert np.allclose(rows[:, 3], np.sort(distances[ids.astype(int)]), rtol=1e-14)
        hits += np.isin(ids, distances.argsort()[1:11]).sum()
    assert hits >= 0.9 * len(actual)


def test_self_join_returns_neighbours_from_same_cluster(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 32)).repeat(4, axis=0) + 0.01 * rng.normal(
        size=(8000, 32)
    )
    vectors = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    actual = values(
        find_nearest_neighbours(vectors, vectors, SearchConfig(neighbours=3)),
        "query_id",
        "vec_id",
    )
    assert actual == sorted(
        (query_id, query_id ^ mask) for query_id in range(8000) for mask in (1, 2, 3)
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (3, [1, 2.0]),
        *[(2, [1, -2.0])] * 2,
        (1, [-9.0, 0]),
        (3, [1, 7.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [np.nan, 1],
        [-np.inf, 1],
        [1.0, 2, 3],
    ]
    rows = [*valid_rows, (None, [1.0, 0]), *enumerate(invalid_embeddings, start=10)]
    vectors = add_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert values(neighbours_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 10.0)]


def test_breaks_ties_by_lowest_id(spark):
    vectors = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1F, float(id % 3)) AS embedding"
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 3"), SearchConfig(neighbours=3)
    )
    assert values(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors, queries).isEmpty()
