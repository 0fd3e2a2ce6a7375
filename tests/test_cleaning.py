"""Cleaning the reading feed: replays, resends, ties, NaN, incremental merging and late arrivals."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from wearwatch.operators.features import with_last_cycle
from wearwatch.plans import detection, features, sweeps
from wearwatch.plans.quality import late_flags
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import CLEAN_COLUMNS, READINGS_SCHEMA, SENSORS
from wearwatch.sources.readings import (
    CleanTable,
    clean_readings,
    merge_rows,
    merge_states,
    normalise,
    quarantine,
    state_to_clean,
    states_as_of,
    to_state,
)

T0 = dt.datetime(2025, 1, 1)


def reading(unit, cycle, t, s2=1.0, split="train", fd=1):
    vals = [0.0, 0.0, 0.0] + [s2 if s == "sensor_2" else 5.0 for s in SENSORS]
    return (unit, cycle, fd, split, *vals, T0 + dt.timedelta(hours=t))


def feed(spark):
    rows = [
        reading(1, 1, 1), reading(1, 1, 1),          # exact replay: counts once
        reading(1, 2, 2, 2.0), reading(1, 2, 5, 2.5),  # corrected resend wins
        reading(1, 3, 3, 3.0), reading(1, 3, 3, 3.1),  # tie at the latest time: quarantined
        reading(1, None, 4),                            # no cycle: quarantined
        reading(2, 1, 1, float("nan")),                 # NaN becomes NULL
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_clean_rules(spark):
    c = {(r["unit"], r["cycle"]): r for r in clean_readings(feed(spark)).collect()}
    assert set(c) == {(1, 1), (1, 2), (2, 1)}
    assert c[(1, 2)]["sensor_2"] == 2.5
    assert c[(2, 1)]["sensor_2"] is None
    q = {(r["unit"], r["cycle"], r["reason"]) for r in quarantine(feed(spark)).collect()}
    assert q == {(1, None, "null_cycle"), (1, 3, "tied_conflicting_rows")}


def test_jobs_keep_a_merged_table_and_its_quarantine(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "readings.parquet"))
    found = features.clean_readings(spark, str(tmp_path))
    assert found.columns == CLEAN_COLUMNS and found.exceptAll(clean_readings(feed(spark))).isEmpty() and found.count() == 3
    left_out = features.reading_quarantine(spark, str(tmp_path))
    assert left_out.exceptAll(quarantine(feed(spark))).isEmpty() and left_out.count() == 2
    table = Workspace.of(spark, str(tmp_path)).merged
    table.merge(spark, spark.createDataFrame([reading(1, 3, 9, 3.2)], READINGS_SCHEMA))
    assert table.clean(spark).count() == 4


def test_incremental_merge_equals_batch(spark):
    df = feed(spark)
    later = spark.createDataFrame([reading(1, 3, 9, 3.2), reading(3, 1, 2)], READINGS_SCHEMA)
    table = CleanTable(os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean"))
    # three merges in arrival order, one batch per merge
    table.merge(spark, df.where(F.col("ingested_at") <= T0 + dt.timedelta(hours=2)))
    table.merge(spark, df.where(F.col("ingested_at") > T0 + dt.timedelta(hours=2)))
    table.merge(spark, later)
    got = table.clean(spark)
    exp = clean_readings(df.unionByName(later))
    assert got.count() == exp.count() == 5
    assert got.exceptAll(exp.select(*got.columns)).count() == 0
    # the late row released the tied key
    assert got.where("unit = 1 AND cycle = 3").first()["sensor_2"] == 3.2


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    """A unit with readings far apart and many small ones; then one late reading, and a batch without any."""
    table = CleanTable(str(tmp_path / "clean"), buckets=16)
    rows = [reading(1, c, 1) for c in range(1, 60_000, 1500)] + [reading(u, 1, 1) for u in range(2, 40)] + [reading(5, None, 1)]
    table.merge(spark, spark.createDataFrame(rows, READINGS_SCHEMA))
    before = set(table._read(spark, table._placed(spark)).inputFiles())
    table.merge(spark, spark.createDataFrame([reading(1, 3001, 5, 7.0), reading(1, 3002, 5)], READINGS_SCHEMA))
    after = set(table._read(spark, table._placed(spark)).inputFiles())
    assert len(before) == 16 and len(before & after) == 15
    found = {(r["unit"], r["cycle"]): r["sensor_2"] for r in table.clean(spark).collect()}
    assert len(found) == len(rows) and found[1, 3001] == 7.0 and found[1, 1501] == 1.0
    assert [r["reason"] for r in table.quarantine(spark).collect()] == ["null_cycle"]
    table.merge(spark, spark.createDataFrame([], READINGS_SCHEMA))
    assert table.clean(spark).count() == len(rows)


def test_merge_after_a_half_written_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean")
    table = CleanTable(root)
    table.merge(spark, spark.createDataFrame([reading(1, 1, 1)], READINGS_SCHEMA))
    os.makedirs(f"{root}/data/v=1/bucket=1")  # what a merge that died leaves: no version that lists it
    table.merge(spark, spark.createDataFrame([reading(1, 2, 2)], READINGS_SCHEMA))
    assert sorted(r["cycle"] for r in table.clean(spark).collect()) == [1, 2]


def test_late_flags_match_direct_scan(spark):
    rng = np.random.default_rng(3)
    rows = []
    for unit, n in ((1, 300), (2, 25)):
        for _ in range(n):
            cycle = None if rng.random() < 0.03 else int(rng.integers(0, 60))
            rows.append((unit, cycle, T0 + dt.timedelta(minutes=int(rng.integers(0, 500)))))
    df = spark.createDataFrame(rows, "unit long, cycle long, ingested_at timestamp")
    got = sorted((r["unit"], r["cycle"], r["ingested_at"], r["late"])
                 for r in late_flags(df, segment_cycles=8).collect())
    want = sorted((u, c, t, any(u2 == u and c2 is not None and c2 > c and t2 < t for u2, c2, t2 in rows))
                  for u, c, t in rows if c is not None)
    assert got == want


def test_clean_readings_of_a_unit_lie_together(spark):
    df = spark.createDataFrame([reading(u, c, c) for u in range(5) for c in range(1, 30)], READINGS_SCHEMA)
    former = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put this little into one partition
    try:
        found = clean_readings(df).select("unit", F.spark_partition_id().alias("p")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", former)
    assert len(found) == 5


def test_table_as_of_each_month(spark):
    rows = normalise(feed(spark)).where("cycle IS NOT NULL").withColumn("h", F.hour("ingested_at"))
    arrived = merge_rows(rows, ("h",))
    found = state_to_clean(states_as_of(arrived, "h", list(range(1, 6))), ("h",))
    later = F.explode(F.filter(F.array(*[F.lit(h) for h in range(1, 6)]), lambda h: h >= F.col("h")))
    expected = state_to_clean(merge_states(to_state(rows.withColumn("h", later), ("h",)), ("h",)), ("h",))
    assert found.count() == expected.count() == 14 and found.exceptAll(expected).isEmpty()


def test_last_cycle_reaches_a_long_unit_without_a_shuffle(spark):
    rows = spark.range(2_000_000).selectExpr("id % 3 AS unit", "id AS cycle")
    found = with_last_cycle(rows)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("unit").agg(F.max("last_cycle")).count() == 3


def test_sweeps_score_the_readings_once(spark, tmp_path):
    train = [reading(1, c, c, float(c % 7)) for c in range(1, 90)]
    test = [reading(u, c, c, float(c * u), "test") for u in (2, 3) for c in range(1, 9)]
    spark.createDataFrame(train + test, READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    spark.createDataFrame([(2, 1, 10), (3, 1, 99)], "unit long, fd_id int, rul long").write.parquet(str(tmp_path / "rul_truth.parquet"))
    by_score = detection.threshold_sweep(spark, str(tmp_path))
    assert all("wearwatch-cut" in f for f in by_score.inputFiles())  # unit scores, not readings
    assert sorted((r.tp, r.fp) for r in by_score.collect()) == [(0, 1), (1, 1)]
    grid = sweeps.detector_sweep(spark, str(tmp_path))
    assert "Union" not in grid._jdf.queryExecution().optimizedPlan().toString() and grid.count() == 27
