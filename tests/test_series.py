"""Per-unit series operators: hand-checked values, and segmented layout equal to per-unit windows."""

import random

from pyspark.sql import functions as F

from wearwatch.operators.features import add_deltas, add_rolling_means, healthy_rows, sliding_windows
from wearwatch.operators.series import SeriesLayout

WHOLE = SeriesLayout(segment_cycles=1 << 40)


def hand_table(spark):
    rows = [(1, c, v) for c, v in zip([1, 2, 3, 4, 5, 6], [1.0, 2.0, 4.0, 7.0, 11.0, 16.0])]
    rows += [(2, 1, 10.0), (2, 2, None), (2, 5, 30.0)]
    # shuffled on purpose: operators order by cycle, never by arrival
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "unit long, cycle long, sensor_2 double").withColumn("split", F.lit("train"))


def by_key(df, col):
    return {(r["unit"], r["cycle"]): r[col] for r in df.collect()}


def test_deltas_by_hand(spark):
    d = by_key(add_deltas(hand_table(spark), ["sensor_2"]), "d_sensor_2")
    assert [d[(1, c)] for c in range(1, 7)] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert [d[(2, c)] for c in (1, 2, 5)] == [0.0, 0.0, 0.0]


def test_rolling_mean_by_hand(spark):
    r = by_key(add_rolling_means(hand_table(spark), ["sensor_2"], 3), "sensor_2")
    expected = [1, 3 / 2, 7 / 3, 13 / 3, 22 / 3, 34 / 3]
    assert all(abs(r[(1, c)] - e) < 1e-12 for c, e in zip(range(1, 7), expected))
    assert [r[(2, c)] for c in (1, 2, 5)] == [10.0, 10.0, 20.0]


def test_healthy_cut_and_windows_by_hand(spark):
    h = healthy_rows(hand_table(spark), 2)
    assert sorted((r["unit"], r["cycle"]) for r in h.collect()) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)]
    w = sliding_windows(hand_table(spark), 4)
    assert sorted((r["unit"], r["start_cycle"], r["end_cycle"]) for r in w.collect()) == [(1, 1, 4), (1, 2, 5), (1, 3, 6)]


def long_series(spark):
    rng = random.Random(7)
    rows = []
    # unit 1 is long and gappy, with one stretch of 200 missing cycles; unit 2 is short
    cycle = 0
    for _ in range(600):
        cycle += 1 + (rng.random() < 0.1) * rng.randint(1, 5)
        if cycle == 301:
            cycle += 200
        rows.append((1, cycle, rng.random() if rng.random() > 0.05 else None))
    rows += [(2, c, float(c)) for c in range(1, 20)]
    return spark.createDataFrame(rows, "unit long, cycle long, sensor_2 double")


import pytest


@pytest.mark.parametrize("limit", [500_000, 0])
def test_segmented_layout_equals_whole_units(spark, limit):
    df = long_series(spark)
    # limit 0 forces the distributed halo plan instead of the collected one
    small = SeriesLayout(segment_cycles=32, tail_cycles=8, broadcast_limit=limit)
    for f in (lambda lay: add_rolling_means(df, ["sensor_2"], 5, lay),
              lambda lay: add_deltas(df, ["sensor_2"], lay)):
        a, b = f(small), f(WHOLE)
        assert a.count() == b.count() == df.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    a, b = sliding_windows(df, 30, small), sliding_windows(df, 30, WHOLE)
    assert a.count() == b.count() == 600 - 30 + 1
    assert a.exceptAll(b).count() == 0
