"""Data-quality and coverage jobs over the reading feed and the label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.operators.features import FLEET
from wearwatch.plans.detection import unit_fleet, unit_split
from wearwatch.plans.features import kept_map
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import MEASURES, SENSORS

LATE_SEGMENT_CYCLES = 8192


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units where test readings and remaining-life labels do not match up, with one status:
    no_readings, train_unit, fleet_mismatch or no_label (first that applies)."""
    ws = Workspace.of(spark, data_dir)
    units = ws.clean.groupBy("unit").agg(
        unit_fleet().alias("u_fd"), F.max((F.col("split") == "test").cast("int")).alias("has_test"),
        F.min((F.col("split") == "train").cast("int")).alias("all_train"))
    lab = ws.table("rul_truth").select(F.col("unit").cast("long"), F.col(FLEET).cast("int").alias("l_fd"),
                                       F.lit(True).alias("labelled"))
    j = units.join(lab, "unit", "full")
    status = (F.when(F.col("labelled") & F.col("u_fd").isNull(), "no_readings")
              .when(F.col("labelled") & (F.col("all_train") == 1), "train_unit")
              .when(F.col("labelled") & (F.col("l_fd") != F.col("u_fd")), "fleet_mismatch")
              .when(F.col("labelled").isNull() & (F.col("has_test") == 1), "no_label"))
    return j.select("unit", F.coalesce("u_fd", "l_fd").alias(FLEET), status.alias("status")).where(
        F.col("status").isNotNull())


def unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: extent in cycles and arrival time, missing cycles, healthy rows and windows."""
    ws = Workspace.of(spark, data_dir)
    c = ws.clean
    # A unit's cycles are unique, so at most 30 of its rows lie in its last 30 cycles. Spark cuts
    # each unit to its 30 latest rows before the shuffle, so a long unit stays small in every task.
    latest = Window.partitionBy("unit").orderBy(F.col("cycle").desc())
    tail = (c.select("unit", "cycle", F.row_number().over(latest).alias("_n")).where("_n <= 30")
            .groupBy("unit").agg(F.collect_list("cycle").alias("_c"))
            .select("unit", F.size(F.filter("_c", lambda x: x > F.array_max("_c") - 30)).alias("_tail")))
    j = c.groupBy("unit").agg(
        unit_fleet(), unit_split(), F.count(F.lit(1)).alias("rows"),
        F.min("cycle").alias("first_cycle"), F.max("cycle").alias("last_cycle"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")).join(tail, "unit")
    healthy = F.when(F.col("split") == "train", F.col("rows") - F.col("_tail"))
    return j.select(
        "unit", FLEET, "split", "rows", "first_cycle", "last_cycle",
        (F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("rows")).alias("missing_cycles"),
        healthy.cast("long").alias("healthy_rows"),
        F.greatest(F.col("rows") - 29, F.lit(0)).cast("long").alias("windows"),
        "first_ingested_at", "last_ingested_at")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet with training rows: row, unit, sensor, window and feature counts."""
    ws = Workspace.of(spark, data_dir)
    c = ws.clean.groupBy(FLEET).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("unit"))).alias("train_units"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("unit"))).alias("test_units"))
    hu = ws.healthy(30).groupBy(FLEET, "unit").agg(F.count(F.lit(1)).alias("h"))
    h = hu.groupBy(FLEET).agg(F.sum("h").alias("healthy_rows"),
                             F.sum(F.greatest(F.col("h") - 29, F.lit(0))).alias("windows"))
    kept = kept_map(ws)
    sel = spark.createDataFrame([(k, len(v), len(SENSORS) - len(v)) for k, v in kept.items()],
                                "fd_id int, kept_sensors int, dropped_sensors int")
    j = c.where(F.col("train_rows") > 0).join(h, FLEET, "left").join(sel, FLEET, "left")
    return j.select(FLEET, "train_rows", F.coalesce("healthy_rows", F.lit(0)).cast("long").alias("healthy_rows"),
                    "test_rows", "train_units", "test_units", "kept_sensors", "dropped_sensors",
                    F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                    (2 * F.col("kept_sensors")).cast("int").alias("features"))


def late_flags(rows: DataFrame, segment_cycles: int = LATE_SEGMENT_CYCLES) -> DataFrame:
    """Mark rows (with a cycle) that arrived after some higher cycle of their unit.

    Needs, per row, the earliest arrival among the unit's higher cycles: a suffix minimum over
    the whole unit. It is split in two so that no unit lands in a single task: the minimum over
    later cycle segments comes from a small per-segment aggregate, the minimum within the
    row's own segment from a window over that segment."""
    r = rows.where(F.col("cycle").isNotNull()).withColumn(
        "_seg", F.floor(F.col("cycle") / F.lit(segment_cycles)).cast("long"))
    seg = r.groupBy("unit", "_seg").agg(F.min("ingested_at").alias("_m"))
    ws = Window.partitionBy("unit").orderBy(F.col("_seg").desc()).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("unit", "_seg", F.min("_m").over(ws).alias("_after_segments"))
    j = r.join(seg, ["unit", "_seg"])
    # higher cycles as a growing frame in descending order: Spark adds each row once, where a
    # frame ending at UNBOUNDED FOLLOWING is re-aggregated for every row
    wr = Window.partitionBy("unit", "_seg").orderBy(F.col("cycle").desc()).rangeBetween(Window.unboundedPreceding, -1)
    after = F.least(F.min("ingested_at").over(wr), F.col("_after_segments"))
    return j.withColumn("late", F.coalesce(after < F.col("ingested_at"), F.lit(False))).drop("_seg", "_after_segments")


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and split, defects of the raw feed: replays, conflicting keys, missing cycles,
    null and NaN cells, late arrivals and gaps in the cycle sequence."""
    ws = Workspace.of(spark, data_dir)
    raw = ws.table("readings")
    g = [FLEET, "split"]
    base = raw.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cycle").isNull()).alias("null_cycle_rows"),
        sum(F.count_if(F.col(c).isNull()) for c in MEASURES).alias("null_cells"),
        sum(F.count_if(F.isnan(c)) for c in MEASURES).alias("nan_cells"))
    distinct = raw.distinct()
    dc = distinct.groupBy(*g).agg(F.count(F.lit(1)).alias("_distinct"))
    conf = (distinct.groupBy(*g, "unit", "cycle").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
            .groupBy(*g).agg(F.count(F.lit(1)).alias("conflict_keys")))
    late = late_flags(raw.select(*g, "unit", "cycle", "ingested_at")).groupBy(*g).agg(
        F.count_if("late").alias("late_rows"))
    per_unit = (raw.where(F.col("cycle").isNotNull()).select(*g, "unit", "cycle").distinct()
                .groupBy(*g, "unit").agg(F.min("cycle").alias("lo"), F.max("cycle").alias("hi"),
                                         F.count(F.lit(1)).alias("nd")))
    gaps = per_unit.groupBy(*g).agg(F.sum(F.col("hi") - F.col("lo") + 1 - F.col("nd")).alias("gap_cycles"))
    j = base.join(dc, g).join(conf, g, "left").join(late, g, "left").join(gaps, g, "left")
    return j.select(*g, "rows", (F.col("rows") - F.col("_distinct")).alias("replay_rows"),
                    F.coalesce("conflict_keys", F.lit(0)).cast("long").alias("conflict_keys"),
                    "null_cycle_rows", F.col("null_cells").cast("long"), F.col("nan_cells").cast("long"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                    F.coalesce("gap_cycles", F.lit(0)).cast("long").alias("gap_cycles"))
