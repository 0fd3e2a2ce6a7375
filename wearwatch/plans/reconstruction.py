"""Reconstruction-detector jobs: restore saved detectors, score windows of readings with the network,
flag units and evaluate them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.evaluation import classification_report as report_of
from wearwatch.operators.evaluation import confusion, with_rates
from wearwatch.operators.lineage import cut_lineage
from wearwatch.operators.percentile import exact_percentile
from wearwatch.operators.reconstruction import ReconstructionModel
from wearwatch.operators.series import HALO
from wearwatch.plans.workspace import Workspace, checkpoint_root
from wearwatch.sources import detectors as store


def saved_model(ws: Workspace) -> ReconstructionModel:
    """The workspace's valid detectors; invalid ones are refused."""
    if not hasattr(ws, "_saved_model"):
        ws._saved_model = ReconstructionModel(
            store.load_valid(ws.spark, ws.table("detectors"), ws.table("detector_weights")), ws.layout)
    return ws._saved_model


def sampled_errors(ws: Workspace, split: str) -> DataFrame:
    """Sampled errors of all test windows, or of all windows of healthy training rows; computed once."""
    if ("sampled", split) not in ws._frames:
        rows = ws.test if split == "test" else ws.healthy(30)
        ws._frames["sampled", split] = cut_lineage(saved_model(ws).windows(rows, sample=True))
    return ws._frames["sampled", split]


# --- jobs -----------------------------------------------------------------------------------

def load_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved detector with its shape, feature and parameter counts and validity."""
    ws = Workspace.of(spark, data_dir)
    return store.validate(ws.table("detectors"), ws.table("detector_weights"))


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for tables a job writes: the checkpoint folder, else the warehouse."""
    return checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")


def save_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detector tables to a new folder and read them back unchanged."""
    ws = Workspace.of(spark, data_dir)
    folder = f"{scratch_root(spark).rstrip('/')}/wearwatch-detectors-{uuid.uuid4().hex}"
    store.save(ws.table("detectors"), ws.table("detector_weights"), folder)
    _meta, weights = store.load(spark, folder)
    return weights.select("detector_id", "name", "shape", "values")


def standardize_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean test readings as each valid detector's standardised features (long form)."""
    ws = Workspace.of(spark, data_dir)
    fr = saved_model(ws).features(ws.test, 1).where(~F.col(HALO))
    z = F.arrays_zip(F.col("_names").alias("feature"), F.col("x").alias("value"))
    return fr.select("detector_id", "unit", "cycle", F.explode(z).alias("_f")).select(
        "detector_id", "unit", "cycle", "_f.feature", "_f.value")


def encode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent mean and log-variance of every test window under each valid detector."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).windows(ws.test, "encode").select(
        "detector_id", "unit", "end_cycle", "mu", "log_var")


def decode_latents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete test window's latent mean decoded back to a window."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).windows(ws.test, "decode").where(F.col("recon").isNotNull()).select(
        "detector_id", "unit", "end_cycle", "recon")


def sample_latents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latent draw per test window from its encoded distribution (clamped log-variance)."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).windows(ws.test, "sample", sample=True).select("detector_id", "unit", "end_cycle", "z")


def reconstruct_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, clamp, sample and decode every test window."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).windows(ws.test, "reconstruct", sample=True).select(
        "detector_id", "unit", "end_cycle", "recon", "mu", "log_var")


def sampled_window_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled reconstruction error of every test window and every window of healthy training rows. The
    noise is fixed by seed, unit and end cycle, so that any run can be checked."""
    ws = Workspace.of(spark, data_dir)
    both = [sampled_errors(ws, split).withColumn("split", F.lit(split)) for split in ("test", "train")]
    return both[0].unionByName(both[1]).select("detector_id", "split", "unit", "start_cycle", "end_cycle", "error")


def window_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of every test window against its sampled reconstruction."""
    return sampled_errors(Workspace.of(spark, data_dir), "test")


def mean_latent_window_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of every test window against the decoding of its latent mean."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).windows(ws.test)


def mean_latent_unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst mean-latent window error of every test unit, flagged against the stored threshold."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).score_units(ws.test).select("detector_id", "unit", "score", "threshold", "is_anomaly")


def vae_unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst sampled window error of every test unit, flagged against the stored threshold."""
    ws = Workspace.of(spark, data_dir)
    return saved_model(ws).flag_units(sampled_errors(ws, "test")).select(
        "detector_id", "unit", "score", "threshold", "is_anomaly")


def reconstruction_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each detector and scored test unit, how much every feature adds to the error of its worst
    window (mean-latent errors, ties to the earliest window), and whether the unit is flagged."""
    ws = Workspace.of(spark, data_dir)
    model = saved_model(ws)
    worst = F.max(F.struct("error", (-F.col("end_cycle")).alias("back"), "feature_error")).alias("w")
    units = model.windows(ws.test, "feature_error").where("error IS NOT NULL").groupBy("detector_id", "unit").agg(worst)
    names = spark.createDataFrame([(d.detector_id, d.threshold, d.features) for d in model.detectors],
                                  "detector_id long, threshold double, feature array<string>")
    parts = F.arrays_zip("feature", F.col("w.feature_error").alias("error"))
    return units.join(F.broadcast(names), "detector_id").select(
        "detector_id", "unit", (-F.col("w.back")).alias("end_cycle"), F.explode(parts).alias("part"),
        (F.col("w.error") > F.col("threshold")).alias("is_anomaly"),
    ).select("detector_id", "unit", "end_cycle", "part.feature", "part.error", "is_anomaly")


def _labelled(ws: Workspace, units: DataFrame) -> DataFrame:
    """Every label row of each detector's fleet with the unit's score, 0.0 when unscored."""
    meta = saved_model(ws).thresholds(ws.spark)
    # a detector whose fleet has no labels keeps one row without a unit or label
    lab = meta.join(ws.labels, "fd_id", "left")
    j = lab.join(units.select("detector_id", "unit", F.col("score").alias("_s")), ["detector_id", "unit"], "left")
    score = F.coalesce(F.col("_s"), F.lit(0.0))
    return j.select("detector_id", "fd_id", "unit", score.alias("score"),
                    F.coalesce(score > F.col("threshold"), F.lit(False)).cast("int").alias("prediction"), "label")


def mean_latent_vae_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of each detector on its fleet's labels, without sampling."""
    ws = Workspace.of(spark, data_dir)
    units = saved_model(ws).score_units(ws.test)
    return report_of(_labelled(ws, units), ["detector_id"])


def vae_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of each detector on its fleet's labels with sampled scores."""
    ws = Workspace.of(spark, data_dir)
    units = saved_model(ws).flag_units(sampled_errors(ws, "test"))
    return report_of(_labelled(ws, units), ["detector_id"])


def vae_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: training loss over its fleet's healthy windows (sampled reconstruction
    error plus the latent-averaged KL term)."""
    ws = Workspace.of(spark, data_dir)
    per = saved_model(ws).windows(ws.healthy(30), "loss", sample=True)
    return per.where(F.col("error").isNotNull()).groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("windows"), F.avg("error").alias("reconstruction"), F.avg("kl").alias("kl"),
        (F.avg("error") + F.avg("kl")).alias("loss"))


def calibrate_vae_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: the 99th percentile of sampled window errors over its fleet's healthy
    training windows, beside the stored threshold."""
    ws = Workspace.of(spark, data_dir)
    thr = exact_percentile(sampled_errors(ws, "train"), ["detector_id"], "error", 99.0)
    stored = saved_model(ws).thresholds(spark).withColumnRenamed("threshold", "stored_threshold")
    out = stored.join(thr, "detector_id", "left")
    return out.select("detector_id", "fd_id", F.coalesce("n", F.lit(0)).cast("long").alias("windows"),
                      "threshold", "stored_threshold")


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: confusion counts, precision, recall and F1 of the rolling Gaussian detector and
    of each reconstruction detector, on the same labelled test units."""
    from wearwatch.plans.detection import evaluation_rows

    ws = Workspace.of(spark, data_dir)
    gauss = evaluation_rows(ws).select("fd_id", "unit", "prediction", "label", F.lit("rolling_gaussian").alias("detector"))
    units = saved_model(ws).flag_units(sampled_errors(ws, "test"))
    lab = _labelled(ws, units).join(gauss.select("unit"), "unit", "left_semi")
    recon = lab.select("fd_id", "unit", "prediction", "label",
                       F.concat(F.lit("reconstruction_"), F.col("detector_id").cast("string")).alias("detector"))
    c = with_rates(confusion(gauss.unionByName(recon), ["fd_id", "detector"]))
    return c.select("fd_id", "detector", "units", "tp", "fp", "fn", "tn", "precision", "recall", "f1")
