"""Gaussian detector jobs: fitting, scoring, flagging and the flagship evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.evaluation import (
    class_overlap as overlap_of,
    class_score_distribution as distribution_of,
    classification_report as report_of,
    confusion,
    ratio,
    with_rates,
)
from wearwatch.operators.features import FLEET, with_last_cycle
from wearwatch.operators.lineage import cut_lineage
from wearwatch.operators.percentile import approx_quantiles, group_percentiles
from wearwatch.operators.ranges import running_sums_desc
from wearwatch.plans.workspace import Workspace

POINTWISE = 1
ROLLING = 5


def _fleets_with_train(ws: Workspace) -> DataFrame:
    return ws.train.select(FLEET).distinct()


def pointwise_scores(ws: Workspace) -> DataFrame:
    return ws.detector(POINTWISE).score(ws.clean)


def gaussian_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading scored by its largest absolute z-score over the fleet's kept sensors."""
    ws = Workspace.of(spark, data_dir)
    return pointwise_scores(ws).select(FLEET, "unit", "cycle", "split", "score")


def rolling_gaussian_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading scored after a trailing five-reading mean per unit."""
    ws = Workspace.of(spark, data_dir)
    return ws.detector(ROLLING).score(ws.clean).select(FLEET, "unit", "cycle", "split", "score")


def percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet with training rows: the exact 99th percentile of healthy pointwise scores."""
    ws = Workspace.of(spark, data_dir)
    scored = ws.detector(POINTWISE).score(ws.healthy(30))
    return group_percentiles(scored, _fleets_with_train(ws), [FLEET], "score", 99.0)


def fit_gaussian_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and kept sensor: healthy mean and deviation, and the fleet threshold."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(POINTWISE)
    rows = [(k, s, p.mean.get(s), p.std.get(s), p.threshold)
            for k, p in sorted(m.fleets.items()) for s in p.sensors]
    return spark.createDataFrame(rows, "fd_id int, sensor string, mu double, sigma double, threshold double")


def recalibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each fleet's statistics, recalibrate the threshold on early test rows (at least 30
    cycles before the unit's last test cycle)."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(POINTWISE)
    early = with_last_cycle(ws.test).where(F.col("cycle") <= F.col("last_cycle") - 30)
    scored = m.score(early)
    res = group_percentiles(scored, _fleets_with_train(ws), [FLEET], "score", 99.0)
    old = m.thresholds_frame(spark).select(FLEET, F.col("threshold").alias("old_threshold"))
    return res.join(old, FLEET, "left").select(FLEET, "n", "old_threshold", "threshold")


def flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readings whose pointwise score exceeds the fleet threshold."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(POINTWISE)
    scored = m.flag(m.score(ws.test))
    return scored.select(FLEET, "unit", "cycle", "score", m.threshold_col().alias("threshold"), "is_anomaly")


def unit_fleet():
    """Aggregate giving a unit's fleet: that of its highest-cycle row among the rows grouped
    (a unit normally never changes fleet; this makes the choice deterministic if it does)."""
    return F.max_by(F.col(FLEET), F.col("cycle")).alias(FLEET)


def unit_split():
    return F.max(F.struct(F.col("cycle"), F.col("split"))).getField("split").alias("split")


def rolling_unit_scores(ws: Workspace, smoothing: int = ROLLING) -> DataFrame:
    """Worst rolling score of every test unit, with its fleet threshold and flag. Rows are
    scored with their own fleet's statistics."""
    m = ws.detector(smoothing)
    units = m.score(ws.test).groupBy("unit").agg(unit_fleet(), F.max("score").alias("score"))
    return m.flag(units).withColumn("threshold", m.threshold_col())


def flag_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test units whose worst rolling score exceeds the fleet's rolling threshold."""
    ws = Workspace.of(spark, data_dir)
    return rolling_unit_scores(ws).select(FLEET, "unit", "score", "threshold", "is_anomaly")


def unit_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst pointwise score of every unit and the first cycle where it occurs."""
    ws = Workspace.of(spark, data_dir)
    s = pointwise_scores(ws)
    best = F.max(F.struct(F.col("score"), (-F.col("cycle")).alias("nc")))
    agg = s.groupBy("unit").agg(unit_fleet(), unit_split(), best.alias("_b"))
    return agg.select(FLEET, "unit", "split", F.col("_b.score").alias("score"),
                      F.when(F.col("_b.score").isNotNull(), -F.col("_b.nc")).alias("cycle"))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and split: rows, score range, flagged rows and rows without a score."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(POINTWISE)
    s = m.flag(pointwise_scores(ws))
    return s.groupBy(FLEET, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count_if("is_anomaly").alias("flagged_rows"), F.count_if(F.col("score").isNull()).alias("null_scores"))


def gaussian_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pointwise detector per fleet, score all training rows and summarise."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(POINTWISE)
    scored = m.flag(m.score(ws.train))
    train = scored.groupBy(FLEET).agg(
        F.count(F.lit(1)).alias("train_rows"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.count_if("is_anomaly").alias("flagged_rows"))
    healthy = ws.healthy(30).groupBy(FLEET).agg(F.count(F.lit(1)).alias("healthy_rows"))
    params = spark.createDataFrame(
        [(k, len(p.sensors), p.dropped, p.threshold) for k, p in m.fleets.items()],
        "fd_id int, kept_sensors int, dropped_sensors array<string>, threshold double")
    out = train.join(healthy, FLEET, "left").join(params, FLEET, "left")
    return out.select(FLEET, "train_rows", F.coalesce("healthy_rows", F.lit(0)).cast("long").alias("healthy_rows"),
                      "kept_sensors", "dropped_sensors", "threshold", "min_score", "max_score", "flagged_rows")


def near_failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining-life labels as near-failure classes (within 30 cycles, inclusive)."""
    return Workspace.of(spark, data_dir).labels.select("unit", FLEET, "rul", "label")


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit scores and labels paired by unit, units on both sides only."""
    ws = Workspace.of(spark, data_dir)
    u = rolling_unit_scores(ws)
    return u.join(ws.labels.select("unit", "label"), "unit").select(
        FLEET, "unit", "score", F.col("is_anomaly").cast("int").alias("prediction"), "label")


def align_labels_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row with its unit's rolling score, 0.0 where the unit has none."""
    ws = Workspace.of(spark, data_dir)
    return labelled_with_default(ws)


def labelled_with_default(ws: Workspace) -> DataFrame:
    m = ws.detector(ROLLING)
    u = rolling_unit_scores(ws).select("unit", F.col("score").alias("_s"))
    j = ws.labels.join(u, "unit", "left").withColumn("score", F.coalesce(F.col("_s"), F.lit(0.0)))
    pred = F.coalesce(F.col("score") > m.threshold_col(), F.lit(False)).cast("int")
    return j.select(FLEET, "unit", "score", pred.alias("prediction"), "label")


def evaluation_rows(ws: Workspace) -> DataFrame:
    """The flagship rows: labelled test units with their worst rolling score and flag."""
    u = rolling_unit_scores(ws)
    j = u.join(ws.labels.select("unit", "label"), "unit")
    return j.select(FLEET, "unit", "score", "threshold",
                    F.col("is_anomaly").cast("int").alias("prediction"), "label")


def rolling_gaussian_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: fit the rolling detector per fleet on healthy training rows, flag each test unit
    by its worst rolling score and put its near-failure label beside it."""
    return evaluation_rows(Workspace.of(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: precision, recall, F1 and support per class, accuracy and averages."""
    return report_of(evaluation_rows(Workspace.of(spark, data_dir)), [FLEET])


def fleet_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: confusion counts and near-failure precision, recall and F1."""
    c = with_rates(confusion(evaluation_rows(Workspace.of(spark, data_dir)), [FLEET]))
    return c.select(FLEET, "units", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def class_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and class: units, mean and maximum score (0.0 for unscored units)."""
    return distribution_of(labelled_with_default(Workspace.of(spark, data_dir)), [FLEET])


def class_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: share of near-failure units scoring below the best normal unit."""
    return overlap_of(labelled_with_default(Workspace.of(spark, data_dir)), [FLEET]).select(
        FLEET, "max_normal", "overlapping", "anomalous", "overlap_ratio")


def approx_percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: a sketch 99th percentile of healthy pointwise scores (rank error <= 0.01%)."""
    ws = Workspace.of(spark, data_dir)
    scored = ws.detector(POINTWISE).score(ws.healthy(30))
    q = approx_quantiles(scored, [FLEET], "score", [0.99])
    return _fleets_with_train(ws).join(q, FLEET, "left").select(
        FLEET, F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.col("_q")[0].alias("threshold"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and split: sketch median, 90th and 99th percentiles of pointwise scores."""
    ws = Workspace.of(spark, data_dir)
    s = pointwise_scores(ws)
    groups = ws.clean.select(FLEET, "split").distinct()
    q = approx_quantiles(s, [FLEET, "split"], "score", [0.5, 0.9, 0.99])
    return groups.join(q, [FLEET, "split"], "left").select(
        FLEET, "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))


def alarm_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test unit: first cycle whose rolling score crosses the threshold, and warning time."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(ROLLING)
    s = m.flag(m.score(ws.test))
    u = s.groupBy("unit").agg(
        unit_fleet(),
        F.min(F.when(F.col("is_anomaly"), F.col("cycle"))).alias("onset_cycle"),
        F.max("cycle").alias("last_cycle"))
    j = u.join(ws.labels.select("unit", "rul"), "unit", "left")
    return j.select(FLEET, "unit", "onset_cycle", "last_cycle", "rul",
                    (F.col("last_cycle") + F.col("rul") - F.col("onset_cycle")).alias("warning_cycles"))


def top_sensor_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test unit: the kept sensor and cycle of its worst rolling z-score (ties: lowest
    sensor number, then lowest cycle)."""
    from wearwatch.operators.features import add_rolling_means
    from wearwatch.schema import sensor_number

    ws = Workspace.of(spark, data_dir)
    m = ws.detector(ROLLING)
    r = add_rolling_means(ws.test.select(FLEET, "unit", "cycle", *m.sensors), m.sensors, ROLLING, ws.layout)
    cands = [F.when(z.isNotNull(), F.struct(z.alias("z"), F.lit(-sensor_number(s)).alias("ns")))
             for s, z in m.z_terms().items()]
    best = F.greatest(*cands) if len(cands) > 1 else cands[0]
    worst = F.max(F.when(F.col("_b").isNotNull(), F.struct("_b.z", "_b.ns", (-F.col("cycle")).alias("nc")))).alias("_t")
    agg = r.withColumn("_b", best).groupBy("unit").agg(unit_fleet(), worst).where(F.col("_t").isNotNull())
    return agg.select(FLEET, "unit", F.concat(F.lit("sensor_"), (-F.col("_t.ns")).cast("string")).alias("sensor"),
                      (-F.col("_t.nc")).alias("cycle"), F.col("_t.z").alias("z"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: confusion counts when each distinct unit score is used as the threshold."""
    rows = cut_lineage(evaluation_rows(Workspace.of(spark, data_dir)))  # one row per unit, read several times
    tot = rows.groupBy(FLEET).agg(F.count_if(F.col("label") == 1).alias("P"),
                                  F.count_if(F.col("label") == 0).alias("N"))
    by_score = rows.where(F.col("score").isNotNull()).groupBy(FLEET, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    c = running_sums_desc(by_score, FLEET, "score", ["pos", "neg"]).withColumnsRenamed(
        {"pos_run": "tp", "neg_run": "fp"}).join(tot, FLEET)
    c = c.withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    return c.select(FLEET, F.col("score").alias("threshold"), "tp", "fp", "fn", "tn",
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
