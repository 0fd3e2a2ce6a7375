"""Gaussian detectors on small tables whose statistics are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from wearwatch.functions import abs_zscore
from wearwatch.operators.gaussian import GaussianDetector
from wearwatch.schema import SENSORS


@pytest.fixture
def two_engines(spark):
    """Two engines of five cycles. sensor_2 has mean 5 and sample deviation 3, all others are flat."""
    values = {1: [2.0, 2.0, 2.0, 5.0, 5.0], 2: [5.0, 5.0, 8.0, 8.0, 8.0]}
    rows = [(unit, cycle, 9, "train", value) for unit, series in values.items() for cycle, value in enumerate(series, 1)]
    table = spark.createDataFrame(rows, "unit long, cycle long, fd_id int, split string, sensor_2 double")
    return table.select("*", *[F.lit(7.0).alias(s) for s in SENSORS if s != "sensor_2"])


def deviation():
    return (6 * 9.0 / 9) ** 0.5  # six values lie 3 from the mean, over ten rows


def test_fit_keeps_the_one_moving_sensor(two_engines):
    fleet = GaussianDetector(tail_cycles=0).fit(two_engines).fleets[9]
    assert fleet.sensors == ["sensor_2"] and len(fleet.dropped) == len(SENSORS) - 1
    assert fleet.mean["sensor_2"] == pytest.approx(5.0) and fleet.std["sensor_2"] == pytest.approx(deviation())
    assert fleet.threshold == pytest.approx(3 / deviation())


def test_flags_only_scores_above_the_threshold(two_engines):
    model = GaussianDetector(tail_cycles=0).fit(two_engines)
    assert model.flag(model.score(two_engines)).where("is_anomaly").count() == 0
    worn = two_engines.withColumn("sensor_2", F.when(F.col("cycle") == 5, 11.0).otherwise(F.col("sensor_2")))
    flagged = model.flag(model.score(worn)).where("is_anomaly").select("unit", "cycle").collect()
    assert sorted(map(tuple, flagged)) == [(1, 5), (2, 5)]


def test_smoothing_averages_before_scoring(two_engines):
    model = GaussianDetector(tail_cycles=0, smoothing=5).fit(two_engines)
    mean, std = model.fleets[9].mean["sensor_2"], model.fleets[9].std["sensor_2"]
    last = model.score(two_engines).where("unit = 1 AND cycle = 5").first()["score"]
    assert last == pytest.approx(abs(3.2 - mean) / std)  # (2 + 2 + 2 + 5 + 5) / 5


def test_flat_sensor_rules(spark):
    df = spark.createDataFrame([(5.0, 5.0, 0.0), (6.0, 5.0, 0.0), (None, 5.0, 0.0), (7.0, 5.0, 2.0)],
                               "x double, m double, s double")
    got = [r[0] for r in df.select(abs_zscore(F.col("x"), F.col("m"), F.col("s"))).collect()]
    assert got == [None, float("inf"), None, 1.0]


def test_score_looks_statistics_up_once(two_engines):
    model = GaussianDetector(tail_cycles=0, variance_threshold=0.0).fit(two_engines)
    assert len(model.sensors) == len(SENSORS)
    assert str(model.score_expr()).count("fd_id") == 1
