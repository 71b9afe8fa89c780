import numpy as np
import pytest

from tallystream.llm import neighbours, queries
from tallystream.llm.neighbours import HashIndex, SubstringTables, recall
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_rows, fetch_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors: np.ndarray, k: int) -> set[tuple[int, int]]:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:k]
    }


@pytest.mark.parametrize("radius", [0, 7, 19, 20, 63, 105, neighbours.CODE_BITS])
def test_probe_returns_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = (
        rng.random((3000, neighbours.SUBSTRINGS, neighbours.SUBSTRING_BITS))
        < rng.random((3000, 1, 1)) ** 2
    )
    query = rng.integers(1 << neighbours.SUBSTRING_BITS, size=neighbours.SUBSTRINGS)
    codes = bit_flips @ (1 << np.arange(neighbours.SUBSTRING_BITS)) ^ query
    within_radius = set(np.flatnonzero(bit_flips.sum(axis=(1, 2)) <= radius))
    assert within_radius and within_radius <= set(
        SubstringTables(codes).probe(query, -1, radius)
    )


def test_learned_rotation_is_orthogonal_and_quantizes_better_than_random():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((12, 24))[
        rng.integers(12, size=600)
    ] + 0.2 * rng.standard_normal((600, 24))
    learned_rotation, random_rotation = (
        neighbours.fit_rotation(rows)[:, :24] for rows in (sample, sample[:0])
    )
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(24))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.05 * np.abs(sample @ random_rotation).sum()
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, larger_tables):
    vectors = np.array(
        [
            vector
            for (vector,) in fetch_rows(
                larger_tables, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    results = queries.nearest_neighbours(spark, larger_tables).collect()
    exact_pairs = brute_force_knn(vectors, 20)
    assert len(results) == len(exact_pairs)
    assert len(
        {(row.query_id, row.vec_id) for row in results} & exact_pairs
    ) >= 0.9 * len(exact_pairs)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in results
    )


def test_recall_holds_across_shards_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9, 16))[
        rng.integers(9, size=900)
    ] + 0.4 * rng.standard_normal((900, 16))
    vectors *= rng.uniform(0.5, 2, (900, 1))
    embeddings_df = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = HashIndex.build(embeddings_df, shard_rows=300, fit_rows=200)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = index.search_exactly(queries_df, 10)
    assert {
        (row.query_id, row.vec_id) for row in exact_df.collect()
    } == brute_force_knn(vectors, 10)
    assert recall(index.search(queries_df, 10), exact_df) >= 0.9


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0]),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(
            spark, rows + [(vec_id, [2.0, 1.0]) for vec_id in range(10, 40)], SCHEMA
        )
    )
    result_df = HashIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id IN (0, 1, 10, 39) OR vec_id >= 100"), 2
    )
    expected = [(0, 1, 10, 2.0), (0, 2, 11, 2.0), (1, 1, 0, -1.0), (1, 2, 10, -2.0)]
    assert_rows(
        result_df,
        expected
        + [(10, 1, 11, 5.0), (10, 2, 12, 5.0), (39, 1, 10, 5.0), (39, 2, 11, 5.0)],
    )


def test_empty_table_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert HashIndex.build(empty_df).search(empty_df, 3).collect() == []
