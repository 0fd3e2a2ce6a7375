from dataclasses import replace

import numpy as np
import pytest

from wearwatch.llm.top_scores import TopScoreConfig, top_scores, whole_vectors


def table(spark, vectors):
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    return whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string"), "vec_id", "embedding")


def brute_force(vectors, queries, k):
    whole = {}
    for i, v in enumerate(vectors):
        if v is not None and all(x is not None and np.isfinite(np.float32(x)) for x in v):
            whole[i] = [int(np.floor(1024 * float(np.float32(x)))) for x in v]
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("config", [TopScoreConfig(partitions=8), TopScoreConfig(3, 60, 50, 4)])
def test_equals_brute_force(spark, config):
    """Made-up vectors: clusters, a large group of copies, opposite and zero vectors, odd rows."""
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 1, (12, 16))
    vectors = [(middles[i % 12] + rng.normal(0, 0.3, 16)).tolist() for i in range(500)] + [[0.5] * 16] * 250
    vectors += [[0.0] * 16, [-0.5] * 16, None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [], [1.5, 2.0], [9000.0] * 16]
    rows = table(spark, vectors)
    got = top_scores(rows, rows.where("id % 7 = 0"), 10, config).collect()
    assert sorted(tuple(r) for r in got) == brute_force(vectors, range(0, len(vectors), 7), 10)


def test_few_rows_and_repeated_ids(spark):
    rows = whole_vectors(spark.createDataFrame([(1, [1.0]), (1, [0.5]), (2, [3.0]), (None, [9.0])], "id long, v array<double>"), "id", "v")
    assert sorted(tuple(r) for r in top_scores(rows, rows).collect()) == [(1, 1, 2, 512 * 3072), (2, 1, 1, 512 * 3072)]


def test_large_components_stay_exact(spark):
    vectors = [[60000.0 + i, -1.0, 60000.0] for i in range(40)]
    rows = table(spark, vectors)
    got = top_scores(rows, rows, 3, replace(TopScoreConfig(), partitions=3)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(vectors, range(40), 3)


def test_empty_table(spark):
    rows = table(spark, [None])
    assert top_scores(rows, rows).count() == 0
