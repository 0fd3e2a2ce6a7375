"""Jobs that clean the feed and prepare features: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.features import (
    FLEET,
    add_deltas,
    add_rolling_means,
    column_variance,
    feature_moments,
    sensor_selection,
    sliding_windows as windows_of,
    standardized,
    with_last_cycle,
)
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import MEASURES, SENSORS, delta_name, sensor_number
from wearwatch.sources.readings import quarantine


def kept_map(ws: Workspace) -> dict[int, list[str]]:
    """Kept sensors of each fleet that has training rows, in sensor-number order."""
    return {k: kept for k, (kept, _dropped) in ws._selection().items()}


def kept_flag(kept: dict[int, list[str]], sensor: str):
    fleets = [k for k, names in kept.items() if sensor in names]
    return F.col(FLEET).isin(fleets) if fleets else F.lit(False)


def long_by_sensor(rows: DataFrame, ids: list[str], kept: dict[int, list[str]],
                   value_of, name: str = "sensor", sensors: list[str] = SENSORS,
                   feature_name=lambda s: s) -> DataFrame:
    """One row per input row and kept sensor of its fleet (a filtered unpivot)."""
    arr = F.array(*[F.struct(F.lit(feature_name(s)).alias(name), value_of(s).cast("double").alias("value"),
                             kept_flag(kept, s).alias("_keep")) for s in sensors])
    out = rows.select(*ids, F.explode(F.filter(arr, lambda x: x["_keep"])).alias("_r"))
    return out.select(*ids, F.col(f"_r.{name}").alias(name), F.col("_r.value").alias("value"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per (unit, cycle): latest arrival wins, NaN is NULL, ambiguous keys
    and rows without a cycle are quarantined. The feed is merged into a ``CleanTable``, which
    takes later batches."""
    return Workspace.of(spark, data_dir).merged_clean()


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor columns of the telemetry table, in table order."""
    cols = Workspace.of(spark, data_dir).table("readings").columns
    names = [c for c in cols if c.startswith("sensor_")]
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")


def sensor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of every setting and sensor per fleet and split over clean rows."""
    ws = Workspace.of(spark, data_dir)
    v = column_variance(ws.clean, MEASURES, [FLEET, "split"])
    return v.select(FLEET, "split", "column_name", F.col("n").cast("long"), "variance")


def drop_low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and sensor: variance over all training rows and whether it is dropped."""
    return sensor_selection(Workspace.of(spark, data_dir).train)


def apply_sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readings restricted to the sensors their fleet kept at training time."""
    ws = Workspace.of(spark, data_dir)
    return long_by_sensor(ws.test, [FLEET, "unit", "cycle"], kept_map(ws), F.col)


def healthy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows at least 30 cycles before their unit's last cycle."""
    return Workspace.of(spark, data_dir).healthy(30).select(FLEET, "unit", "cycle", "last_cycle")


def unit_last_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with its unit's last cycle and the cycles remaining until it."""
    ws = Workspace.of(spark, data_dir)
    return with_last_cycle(ws.clean).select(
        "unit", "cycle", "split", "last_cycle", (F.col("last_cycle") - F.col("cycle")).alias("remaining"))


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean row and kept sensor, the change since the unit's previous reading."""
    ws = Workspace.of(spark, data_dir)
    kept = kept_map(ws)
    sensors = sorted({s for v in kept.values() for s in v}, key=sensor_number)
    d = add_deltas(ws.clean.select(FLEET, "unit", "cycle", *sensors), sensors, ws.layout)
    return long_by_sensor(d, [FLEET, "unit", "cycle"], kept, lambda s: F.col(delta_name(s)),
                          name="feature", sensors=sensors, feature_name=delta_name)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean row and kept sensor, the mean of the unit's last five readings."""
    ws = Workspace.of(spark, data_dir)
    kept = kept_map(ws)
    sensors = sorted({s for v in kept.values() for s in v}, key=sensor_number)
    r = add_rolling_means(ws.clean.select(FLEET, "unit", "cycle", *sensors), sensors, 5, ws.layout)
    return long_by_sensor(r, [FLEET, "unit", "cycle"], kept, F.col, sensors=sensors)


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of 30 consecutive healthy readings of each training unit."""
    ws = Workspace.of(spark, data_dir)
    w = windows_of(ws.healthy(30).select(FLEET, "unit", "cycle"), 30, ws.layout)
    return w.select(FLEET, "unit", "start_cycle", "end_cycle", F.col("n_rows").cast("int"))


def healthy_with_deltas(ws: Workspace, tail_cycles: int = 30) -> tuple[DataFrame, list[str]]:
    kept = kept_map(ws)
    sensors = sorted({s for v in kept.values() for s in v}, key=sensor_number)
    h = ws.healthy(tail_cycles).select(FLEET, "unit", "cycle", *sensors)
    return add_deltas(h, sensors, ws.layout), sensors


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: mean and sample deviation of each kept sensor and of its delta over healthy
    rows (deltas taken within the healthy rows)."""
    ws = Workspace.of(spark, data_dir)
    kept = kept_map(ws)
    d, sensors = healthy_with_deltas(ws)
    feats = sensors + [delta_name(s) for s in sensors]
    m = feature_moments(d, feats)
    keep = F.lit(False)
    for k, names in kept.items():
        allowed = names + [delta_name(s) for s in names]
        keep = keep | ((F.col(FLEET) == k) & F.col("feature").isin(allowed))
    return m.where(keep).select(FLEET, "feature", F.col("n").cast("long"), "mean", "std")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy rows standardised per kept sensor with statistics fitted on those rows."""
    ws = Workspace.of(spark, data_dir)
    model = ws._base(30)
    h = ws.healthy(30)
    return long_by_sensor(
        h, [FLEET, "unit", "cycle"], kept_map(ws),
        lambda s: standardized(F.col(s), model.mean_of(s), model.std_of(s)), name="feature")


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings cleaning leaves out, with the reason: no cycle, or tied conflicting rows."""
    ws = Workspace.of(spark, data_dir)
    return ws.merged.quarantine(spark) if ws.merged else quarantine(ws.table("readings"))
