import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import read_sample_rows
from tidemark.llm import pruned_graph, queries
from tidemark.llm.exact_search import exact_top_k, quantize, route_to_groups
from tidemark.llm.graph_search import build_index, recall, search_index

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_top_k(vectors: dict, k: int, every: int = 1) -> list[tuple]:
    results = []
    for query_id in sorted(i for i in vectors if i % every == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def table(spark, rows, element_type: str):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def clusters(count: int, dim: int, stddev: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(12, size=count)] + stddev * rng.normal(
        size=(count, dim)
    )


@pytest.fixture(scope="module")
def sample_vectors(sample_dir) -> dict:
    return {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }


def test_exact_search_matches_brute_force_on_sample(spark, sample_dir, sample_vectors):
    vectors = {
        i: [math.floor(64 * x) for x in vector] for i, vector in sample_vectors.items()
    }
    actual = queries.exact_neighbours(spark, sample_dir).collect()
    assert sorted(actual) == brute_force_top_k(vectors, 20, every=20)


def test_bound_pruning_reduces_replication_without_changing_results(spark):
    vectors = dict(enumerate((100 * clusters(2_000, 8, 0.02)).astype(int).tolist()))
    df = table(spark, vectors.items(), "int")
    query_df = df.filter("vec_id % 10 = 0")
    grouped, replicated = route_to_groups(query_df, df, answers=6, group_queries=16)
    assert (
        replicated.count()
        < 0.3 * len(vectors) * grouped.select("group").distinct().count()
    )
    actual = exact_top_k(query_df, df, 5, block_rows=16).collect()
    assert sorted(actual) == brute_force_top_k(vectors, 5, every=10)


def test_exact_search_handles_ties_mixed_dimensions_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate((rng.integers(-2, 3, (150, 3)) ** 3).tolist(), -10))
    vectors |= {i: [1, 1, 0] for i in range(200, 280)} | {
        300: [],
        301: [5],
        302: [0, 0, 0, 7],
    }
    edge_cases = [
        (None, [1, 2, 3]),
        (400, None),
        (401, [1, None]),
        (402, [2**62]),
        (301, [5]),
        (301, [4]),
    ]
    df = table(spark, [*vectors.items(), *edge_cases], "long").withColumn(
        "group", lit("clash")
    )
    assert sorted(exact_top_k(df, df, 4, block_rows=50).collect()) == brute_force_top_k(
        vectors, 4
    )
    assert exact_top_k(df, df.limit(0), 4).collect() == []


@pytest.mark.parametrize(
    "vectors", [[[2**30 + 1, 1], [2**30 + 1, 2], [2**30 + 1, 3]], [[0], [0]]]
)
def test_exact_search_with_fewer_rows_than_k(spark, vectors):
    df = table(spark, enumerate(vectors), "long")
    actual = exact_top_k(df, df, 20).collect()
    assert sorted(actual) == brute_force_top_k(dict(enumerate(vectors)), 20)


def test_quantization(spark):
    vectors = [[0.5, -0.001], None, [None], [math.nan], [-math.inf]]
    actual = (
        table(spark, enumerate(vectors), "float")
        .select(quantize("embedding", 64))
        .collect()
    )
    assert [row[0] for row in actual] == [[32, -1], None, None, None, None]


def test_graph_search_recall_and_ranking_on_sample(spark, sample_dir, sample_vectors):
    result_df = queries.approximate_neighbours(spark, sample_dir)
    exact = brute_force_top_k(sample_vectors, 20, every=20)
    assert recall(result_df, spark.createDataFrame(exact, RESULT_SCHEMA)) > 0.98
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        dot_product = np.dot(sample_vectors[row.query_id], sample_vectors[row.vec_id])
        assert row.score == pytest.approx(dot_product, abs=1e-14)


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters", "one crowd"])
def test_recall_on_full_shards(spark, shape):
    rng = np.random.default_rng(2)
    vectors = (
        clusters(8_000, 64, 0.03)
        if shape == "clusters"
        else rng.normal(size=(8_000, 64))
    )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.5, size=(8_000, 1))
    if shape == "one crowd":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    scores = vectors[::20] @ vectors.T
    scores[np.arange(400), np.arange(400) * 20] = -np.inf
    nearest = np.argsort(-scores)[:, :20].tolist()
    exact = [
        (20 * query, i)
        for query, neighbour_ids in enumerate(nearest)
        for i in neighbour_ids
    ]
    df = table(spark, enumerate(vectors.tolist()), "double")
    result_df = search_index(build_index(df), df.filter("vec_id % 20 = 0"), 20)
    assert (
        recall(result_df, spark.createDataFrame(exact, "query_id long, vec_id long"))
        > 0.93
    )


def test_saved_index_handles_ties_and_edge_cases(spark, tmp_path):
    vectors = dict(
        enumerate(np.random.default_rng(3).choice([1.0, 2, 3], (60, 3)).tolist())
    )
    vectors |= {i: [3.0, 3.0, 3.0] for i in range(100, 140)} | {
        200: [-1.0],
        201: [0.0] * 4 + [2.0],
    }
    invalid = [None, [], [0.0], [1.0, None], [math.nan], [math.inf]]
    rows = [
        *vectors.items(),
        *enumerate(invalid, 300),
        (None, [1.0]),
        (200, [-1.0]),
        (200, [-2.0]),
    ]
    rows = table(spark, rows, "float").withColumn("shard", lit("clash"))
    build_index(rows, shard_rows=20).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(i for row in index.collect() for i in row.vec_ids) == sorted(vectors)
    actual = search_index(index, rows, 5, block_queries=30).collect()
    assert sorted(actual) == brute_force_top_k(vectors, 5)
    for small_df in (rows.limit(0), rows.limit(1)):
        assert search_index(build_index(small_df), small_df, 5).collect() == []


def test_robust_prune_keeps_one_edge_per_direction_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0], [0, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, 5]])
    assert pruned_graph.robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 3, 5, 5]
    ]
    assert pruned_graph.robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, 5]
    ]
