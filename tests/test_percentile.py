"""Exact percentiles: bracketed selection equals sorting, for any input order."""

import math
import random

import numpy as np

from wearwatch.operators.percentile import exact_percentile, exact_percentiles


def reference(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    h = (len(v) - 1) * p / 100
    i = math.floor(h)
    if h == i or v[i] == v[i + 1]:
        return v[i]
    return v[i] + (h - i) * (v[i + 1] - v[i])


def test_exact_percentile_matches_sorting(spark):
    rng = random.Random(3)
    rows = []
    for g in range(4):
        n = [5, 1000, 3000, 1][g]
        for _ in range(n):
            x = rng.gauss(0, 1)
            if g == 2:
                x = round(x, 1)  # many ties
            rows.append((g, x))
    rows.append((2, float("inf")))
    rows.append((1, None))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    for p in (50.0, 95.0, 99.0, 99.9, 100.0, 0.0):
        # a tiny sketch accuracy forces the bracketed path for the larger groups
        got = {r["g"]: (r["n"], r["threshold"]) for r in exact_percentile(df, ["g"], "v", p, accuracy=50).collect()}
        for g in range(4):
            vals = [v for k, v in rows if k == g]
            exp = reference(vals, p)
            n, t = got[g]
            assert n == sum(v is not None for v in vals)
            assert (t == exp) if math.isinf(exp) else abs(t - exp) <= 1e-12 * max(1, abs(exp)), (g, p, t, exp)


def test_numpy_agrees_with_definition():
    v = [1.0, 2.0, 3.0, 10.0]
    assert abs(reference(v, 99) - np.percentile(v, 99)) < 1e-12
    assert abs(reference(v, 99) - 9.79) < 1e-12


def test_several_percentiles_at_once(spark):
    values = [math.sin(i) for i in range(3000)]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)] + [(2, 1.5)], "g int, v double")
    got = {(r["g"], r["percentile"]): (r["n"], r["threshold"]) for r in exact_percentiles(df, ["g"], "v", [50.0, 99.9], accuracy=50).collect()}
    assert len(got) == 6 and got[2, 50.0] == got[2, 99.9] == (1, 1.5)
    for g in (0, 1):
        for p in (50.0, 99.9):
            assert got[g, p][0] == 1500 and abs(got[g, p][1] - reference(values[g::2], p)) < 1e-12
