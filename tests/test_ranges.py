"""Ranged running sums and row numbers equal a direct per-key scan, with ties, NULLs and skewed keys."""

import numpy as np
import pytest

from wearwatch.operators.ranges import ranged_row_number, running_sums_desc


# min_rows 100 splits only the large key; 0 splits every key; the default keeps each in one range
@pytest.mark.parametrize("min_rows", [100, 0, None])
def test_running_sums_match_direct_scan(spark, min_rows):
    rng = np.random.default_rng(7)
    rows = []
    for key, n in ((1, 900), (2, 40), (3, 1)):
        for _ in range(n):
            score = None if rng.random() < 0.02 else float(rng.integers(0, 300)) / 7.0
            rows.append((key, score, int(rng.integers(0, 2)), int(rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "k int, s double, a long, b long")
    kw = {} if min_rows is None else {"min_rows": min_rows}
    out = {(r["k"], r["s"]): (r["a_run"], r["b_run"])
           for r in running_sums_desc(df, "k", "s", ["a", "b"], ranges=5, **kw).collect()}
    want = {}
    for k, s, _, _ in rows:
        if s is None:
            continue
        above = [(a, b) for k2, s2, a, b in rows if k2 == k and s2 is not None and s2 >= s]
        want[(k, s)] = (sum(a for a, _ in above), sum(b for _, b in above))
    assert out == want
    assert running_sums_desc(df, "k", "s", ["a"], ranges=5, **kw).count() == sum(1 for r in rows if r[1] is not None)


@pytest.mark.parametrize("min_rows", [100, 0, None])
def test_ranged_row_number_matches_sorting(spark, min_rows):
    import datetime as dt

    rng = np.random.default_rng(11)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1200):
        key = 1 if i < 1000 else int(rng.integers(2, 5))
        ts = None if rng.random() < 0.03 else t0 + dt.timedelta(seconds=int(rng.integers(0, 400)))
        rows.append((key, ts, i))
    df = spark.createDataFrame(rows, "k int, ts timestamp, id long")
    kw = {} if min_rows is None else {"min_rows": min_rows}
    got = {(r["k"], r["id"]): r["n"] for r in ranged_row_number(df, "k", ["ts", "id"], "n", ranges=6, **kw).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or t0, r[2]))
        want.update({(key, r[2]): n for n, r in enumerate(mine, 1)})
    assert got == want
