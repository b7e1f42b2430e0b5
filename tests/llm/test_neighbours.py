"""Tests for cross-polytope hashing and nearest neighbour search, checked against brute force."""

import math
import re

import numpy as np
import pytest

from ratewright.llm import neighbours, queries
from ratewright.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, collect_rows, settings
from tests.work import recorded_plans

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_embeddings(spark, rows):
    padded_rows = [(*row, None, None) for row in rows]
    schema = "vec_id long, embedding array<float>, buckets string, score string"
    return create_small_table(spark, padded_rows, schema).coalesce(2)


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(nearest, 1)
        ]
    return results


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash.draw(dimensions=3, tables=2, buckets=30, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    size = hasher.buckets_per_table
    all_probes = hasher.probes(vectors, 1000)
    assert hasher.axes == (4, 2) and sorted(all_probes[0].ravel()) == list(
        range(2 * size)
    )
    for count in (1, 5):
        assert np.array_equal(
            hasher.probes(2.0**600 * vectors, count), all_probes[:, :, :count]
        )
    assert np.array_equal(hasher.first(1).probes(vectors, 5), all_probes[:, :1, :5])


def test_recall_is_high_for_random_vectors_with_varying_norms(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    approx_df = queries.nearest_neighbours(spark, str(tmp_path))
    exact_df = create_small_table(
        spark, brute_force_neighbours(vectors, range(0, 3000, 20), 20), approx_df.schema
    )
    assert neighbours.recall(approx_df, exact_df) >= 0.95

    result_pdf = approx_df.toPandas().sort_values(
        ["query_id", "score"], ascending=[True, False]
    )
    assert result_pdf["rank"].tolist() == list(range(1, 21)) * 150
    products = vectors[result_pdf.query_id].astype(float) * vectors[result_pdf.vec_id]
    assert np.allclose(result_pdf.score, products.sum(axis=1), rtol=1e-12)


def test_uses_more_hash_tables_only_when_probe_savings_outweigh_cost(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 16)).astype(np.float32)
    index = neighbours.NeighbourIndex(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert index.cheapest({2: 18, 4: 8, 8: 4}, queries=100) == (2, 18)
    assert index.cheapest({2: 30, 4: 8, 8: 2}, queries=2000) == (8, 2)
    assert index.cheapest({2: 18, 4: 8, 8: 3}, queries=1) == (8, 3)


def test_exact_search_breaks_ties_by_smallest_id_across_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(150, 10)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = neighbours.clean_vectors(make_embeddings(spark, enumerate(vectors.tolist())))
    result_df = neighbours.exact_neighbours(
        df, df.where("vec_id % 2 = 0"), 7, block_rows=32
    )
    assert sorted(collect_rows(result_df)) == brute_force_neighbours(
        vectors, range(0, 150, 2), 7
    )
    query_table = df.where("vec_id % 2 = 0").toArrow()
    broadcast_result_df = neighbours.broadcast_exact_neighbours(
        df, query_table, 7, block_rows=32
    )
    assert sorted(collect_rows(broadcast_result_df)) == brute_force_neighbours(
        vectors, range(0, 150, 2), 7
    )
    assert neighbours.broadcast_exact_neighbours(df, query_table[:0], 7).isEmpty()


def test_pruning_duplicate_vectors_preserves_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 10)).astype(np.float32)
    vectors[::3], vectors[1:24:3] = 4 * vectors[0], vectors[1]
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.NeighbourIndex(df)
    with recorded_plans() as get_plans:
        candidate_ids = {
            row.vec_id
            for row in neighbours.prune_duplicate_vectors(index.entries, 7).collect()
        }
        assert re.search("WindowGroupLimit.*Partial", "".join(get_plans()))
    assert index.entries.count() == 300
    assert candidate_ids == set(range(300)) - set(range(24, 300, 3))
    result_df = index.search(df.where("vec_id % 2 = 0"), 7, target_recall=1.0)
    assert sorted(collect_rows(result_df)) == brute_force_neighbours(
        vectors, range(0, 300, 2), 7
    )


def test_search_is_independent_of_partitioning_block_size_and_broadcast(
    spark, monkeypatch
):
    vectors = np.random.default_rng(4).normal(size=(600, 12)).astype(np.float32)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    query_df = df.where("vec_id % 50 = 0")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        baseline_rows = collect_rows(
            neighbours.NeighbourIndex(df).search(query_df, 5, 0.7)
        )
    monkeypatch.setattr(neighbours, "_COMPONENTS_PER_BLOCK", 1)
    monkeypatch.setattr(neighbours, "_BROADCAST_KEYS", 0)
    per_bucket_df = neighbours.NeighbourIndex(df, block_rows=16).search(
        query_df, 5, 0.7
    )
    assert len(baseline_rows) == 60 and sorted(collect_rows(per_bucket_df)) == sorted(
        baseline_rows
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [-1.0]),
        (3, [0.0, 2.0, 5.0]),
    ]
    df = make_embeddings(
        spark, [*valid, (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    expected = [(1, 1, 3, 0.0), (1, 2, 2, -1.0), (2, 1, 3, 0.0), (2, 2, 1, -1.0)]
    expected += [(3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert_same_rows(
        neighbours.NeighbourIndex(df).search(df, 20, target_recall=0.1), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    df = make_embeddings(spark, rows)
    assert neighbours.NeighbourIndex(df).search(df, 5).isEmpty()
