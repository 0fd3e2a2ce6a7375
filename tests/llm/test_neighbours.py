from dataclasses import replace

import numpy as np
import pytest

from wearwatch.llm.neighbours import GraphConfig, build_index, search, usable


def table(spark, vectors):
    return usable(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"), "vec_id", "embedding")


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        far = [(float(np.sqrt(np.sum((np.float32(v).astype(float) - np.float32(vectors[q]).astype(float))**2))), i)
               for i, v in enumerate(vectors) if i != q]
        out[q] = sorted(far)[:k]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(0, 1, (20, 16))
    vectors = [(middles[i % 20] + rng.normal(0, 0.4, 16)).tolist() for i in range(1500)] + [[0.5] * 16] * 300
    rows, config = table(spark, vectors), replace(GraphConfig(), shard_rows=500, query_block=40)
    got = search(build_index(rows, config), rows.where("id % 20 = 0"), 10, config).collect()
    expected = brute_force(vectors, range(0, len(vectors), 20), 10)
    assert len(got) == 10 * len(expected)
    hits = 0
    for r in got:
        hits += r.id in {i for _, i in expected[r.query_id]}
        assert r.score == pytest.approx(np.linalg.norm(np.float32(vectors[r.id]).astype(float) - np.float32(vectors[r.query_id])))
    assert hits >= 0.97 * len(got)
    copies = [r.id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 1600]
    assert copies == list(range(1500, 1510))


def test_odd_vectors_take_no_part(spark):
    vectors = [[1.0, 0.0], None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1.0, 1.0], [1.0, 0.0]]
    rows = table(spark, vectors)
    got = search(build_index(rows), rows).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.id, r.score) for r in got] == [
        (0, 1, 7, 0.0), (0, 2, 6, 1.0), (6, 1, 0, 1.0), (6, 2, 7, 1.0), (7, 1, 0, 0.0), (7, 2, 6, 1.0)]


def test_shorter_vectors_end_in_zeros(spark):
    rows = table(spark, [[3.0], [3.0, 4.0], [0.0, 4.0, 0.0], []])
    got = search(build_index(rows), rows, 1).orderBy("query_id").collect()
    assert [(r.query_id, r.id, r.score) for r in got] == [(0, 1, 4.0), (1, 2, 3.0), (2, 1, 3.0)]


def test_empty_table(spark):
    rows = table(spark, [None])
    assert search(build_index(rows), rows).count() == 0


def test_visits_do_not_pass_through_the_driver(spark):
    rows = table(spark, [[float(i), 1.0] for i in range(50)])
    found = search(build_index(rows), rows, 1)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
