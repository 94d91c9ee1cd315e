import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, connect_duckdb
from tidestar.llm import jobs, neighbours
from tidestar.llm.collision_index import CollisionIndex, LshConfig
from tidestar.llm.neighbours import exact_neighbours, nearest_neighbours, recall

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_ids, k):
    vectors = dict(rows)
    for query_id in query_ids:
        scores = {
            vec_id: float(np.cumsum(np.multiply(vector, vectors[query_id]))[-1])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_job_has_high_recall_and_exact_scores(spark, data_root):
    rows = (
        connect_duckdb(data_root / "sf0.01")
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    expected = list(
        brute_force_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
    )
    actual = jobs.embedding_neighbours(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    assert len(hits) >= 0.95 * len(expected)


def test_recall_holds_across_shards_with_varying_norms_and_skew(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_PART", 400)
    monkeypatch.setattr(neighbours, "_QUERIES_WORTH_AN_INDEX", 10)
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((1500, 24)) * rng.uniform(0.3, 3, (1500, 1))
    matrix[::3] = matrix[0] * 3
    rows = list(enumerate(matrix.tolist()))
    vectors_df = frame(VECTORS_SCHEMA, *rows)
    queries_df = vectors_df.filter("vec_id % 50 = 0")

    exact_df = exact_neighbours(vectors_df, queries_df)
    approx_df = nearest_neighbours(vectors_df, queries_df)
    assert_rows_equal(exact_df, brute_force_neighbours(rows, range(0, 1500, 50), 20))
    assert recall(approx_df, exact_df) >= 0.95
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.25
    assert_rows_equal(
        approx_df.filter("query_id = 0"), brute_force_neighbours(rows, [0], 20)
    )


@pytest.mark.parametrize(
    "dimensions, spread, most_verified", [(64, 100, 0.25), (32, 0.1, 0.03)]
)
def test_index_scores_few_candidates(dimensions, spread, most_verified, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((100, dimensions)).repeat(80, axis=0)
    vectors = centres + spread * rng.standard_normal(centres.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(8000), vectors, 20, LshConfig())
    scored_rows = []
    score_fn = index._scores
    monkeypatch.setattr(
        index, "_scores", lambda rows, q: scored_rows.extend(rows) or score_fn(rows, q)
    )

    query_ids = range(0, 8000, 160)
    ground_truth = np.argsort(vectors[query_ids] @ vectors.T)[:, -21:]
    hits = [
        np.isin(index.search(q, vectors[q])[0], true_ids)
        for q, true_ids in zip(query_ids, ground_truth)
    ]
    assert np.mean(hits) >= 0.95
    assert len(scored_rows) < most_verified * len(query_ids) * len(vectors)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        *(
            (1, [1.0, 0.0]),
            (3, [2.0, 1.0]),
            (2, [2.0, -1.0]),
            (2, [2.0, -1.0]),
            (2, [9.0, 9.0]),
        ),
        *((4, [-1e-200, 0.0]), (5, [1.0, 1.0, 1.0]), (None, [5.0, 5.0])),
        *enumerate(invalid_vectors, 10),
    ).withColumns({name: F.lit("other") for name in ("shard", "score", "rank")})
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e-200)])
    assert_rows_equal(nearest_neighbours(frame(VECTORS_SCHEMA), vectors_df), [])
    assert_rows_equal(
        nearest_neighbours(frame(VECTORS_SCHEMA), frame(VECTORS_SCHEMA)), []
    )
