"""Jobs over the landed text files: parse them, and judge each folder's engines from its own files."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.evaluation import classification_report
from wearwatch.operators.grouped_gaussian import GroupedGaussian
from wearwatch.operators.percentile import exact_percentile
from wearwatch.operators.reconstruction import ReconstructionModel
from wearwatch.plans.reconstruction import saved_model
from wearwatch.plans.workspace import Workspace, checkpoint_root
from wearwatch.sources.landing import first_lines, landed_folder, parse_rul_labels, parse_telemetry

TABLES = ("readings", "labels", "telemetry_quarantine", "label_quarantine")


def written(ws: Workspace, name: str, df: DataFrame, *partitions: str) -> DataFrame:
    """``df`` as a table in a new folder under the checkpoint folder, written once per session.
    Without a checkpoint folder nothing is written."""
    if name not in ws._frames:
        if root := checkpoint_root(ws.spark):
            path = f"{root.rstrip('/')}/wearwatch-{name}-{uuid.uuid4().hex}"
            df.write.partitionBy(*partitions).parquet(path)
            df = ws.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        ws._frames[name] = df
    return ws._frames[name]


def landed(ws: Workspace, name: str) -> DataFrame:
    """One of ``TABLES``: what parsing gave, and the lines that are not valid records."""
    parse = parse_telemetry if name in ("readings", "telemetry_quarantine") else parse_rul_labels
    table = parse(ws.table("raw_lines"))[name.endswith("quarantine")]
    return written(ws, f"landed-{name}", table, *(("fd_id", "split") if name == "readings" else ()))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading rows from landed telemetry lines, as a table partitioned by fleet and split. Invalid
    lines go to a quarantine table."""
    ws = Workspace.of(spark, data_dir)
    landed(ws, "telemetry_quarantine")
    return landed(ws, "readings")


def read_rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One remaining-life label per test unit from landed label files, numbered by position. Invalid
    lines go to a quarantine table."""
    ws = Workspace.of(spark, data_dir)
    landed(ws, "label_quarantine")
    return landed(ws, "labels")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are not valid records: telemetry lines with a bad token or field count,
    and numbered label lines that are not one unsigned integer."""
    ws = Workspace.of(spark, data_dir)
    kinds = [landed(ws, f"{kind}_quarantine").select("file", "line_no", "text", F.lit(kind).alias("kind"))
             for kind in ("telemetry", "label")]
    return kinds[0].unionByName(kinds[1])


# --- from landed files to a verdict -------------------------------------------------------------

def _engine(df: DataFrame) -> DataFrame:
    """Adds folder and engine: units are numbered per file, so a unit is known by folder, fleet and number."""
    df = df.withColumn("folder", landed_folder())
    return df.withColumn("engine", F.concat_ws("/", "folder", "fd_id", "unit"))


def _landed_rows(ws: Workspace, split: str) -> DataFrame:
    return _engine(first_lines(landed(ws, "readings"))).where(F.col("split") == split)


def _healthy(train: DataFrame, tail_cycles: int = 30) -> DataFrame:
    last = train.groupBy("engine").agg(F.max("cycle").alias("last_cycle"))
    return train.join(last, "engine").where(F.col("cycle") <= F.col("last_cycle") - tail_cycles)


def _landed_labels(ws: Workspace) -> DataFrame:
    labels = _engine(landed(ws, "labels"))
    return labels.select("folder", "engine", "fd_id", "unit", _near().alias("label"))


def _near(horizon: int = 30) -> Column:
    return (F.col("rul") <= horizon).cast("int")


def landed_fleet_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder and fleet: fit the rolling detector on the train file, judge the test file's units
    and put their labels beside them. Nothing is shared between folders or fleets.

    The parsed readings, both quarantines, the units without a match and a report per folder and
    fleet are written as tables.
    """
    ws = Workspace.of(spark, data_dir)
    if "landed-report" in ws._frames:
        return ws._frames["landed-evaluation"]
    train = _landed_rows(ws, "train")
    model = GroupedGaussian(["folder", "fd_id"], layout=replace(ws.layout, key="engine")).fit(train, _healthy(train))
    rows = model.judge(_landed_rows(ws, "test")).join(_landed_labels(ws).drop("engine"), ["folder", "fd_id", "unit"])
    rows = written(ws, "landed-evaluation", rows.select("folder", "fd_id", "unit", "score", "threshold", "prediction", "label"))
    landing_quarantine(spark, data_dir)
    landed_label_coverage(spark, data_dir)
    written(ws, "landed-report", classification_report(rows, ["folder", "fd_id"]))
    return rows


def landed_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per folder, fleet and class, from the landed files alone."""
    landed_fleet_evaluation(spark, data_dir)
    return Workspace.of(spark, data_dir)._frames["landed-report"]


def landed_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed test units without a label (no_label) and labels without a test unit (no_readings)."""
    ws = Workspace.of(spark, data_dir)
    keys = ["folder", "fd_id", "unit"]
    units = _landed_rows(ws, "test").select(*keys).distinct().withColumn("read", F.lit(True))
    both = units.join(_landed_labels(ws).select(*keys, F.lit(True).alias("labelled")), keys, "full")
    status = F.when(F.col("labelled").isNull(), "no_label").when(F.col("read").isNull(), "no_readings")
    return written(ws, "landed-coverage", both.select(*keys, status.alias("status")).where("status IS NOT NULL"))


def _landed_errors(ws: Workspace, rows: DataFrame) -> DataFrame:
    model = ReconstructionModel(saved_model(ws).detectors, replace(ws.layout, key="engine"),
                                {"engine": "string", "folder": "string", "unit": "long"})
    return model.windows(rows)


def landed_reconstruction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved reconstruction detectors on newly landed files: the threshold comes from the healthy
    windows of the folder's train file, and the test file's units are scored and flagged.

    Detectors and folders without such windows have no rows here; ``landed_calibration_errors``
    lists them.
    """
    ws = Workspace.of(spark, data_dir)
    limits = _landed_thresholds(ws)
    units = _landed_errors(ws, _landed_rows(ws, "test")).groupBy("detector_id", "folder", "unit").agg(F.max("error").alias("score"))
    landed_calibration_errors(spark, data_dir)
    return units.join(limits, ["detector_id", "folder"]).select(
        "detector_id", "folder", "unit", "score", "threshold",
        F.coalesce(F.col("score") > F.col("threshold"), F.lit(False)).alias("is_anomaly"))


def _landed_thresholds(ws: Workspace) -> DataFrame:
    if "landed-thresholds" not in ws._frames:
        errors = _landed_errors(ws, _healthy(_landed_rows(ws, "train")))
        written(ws, "landed-thresholds", exact_percentile(errors, ["detector_id", "folder"], "error", 99.0))
    return ws._frames["landed-thresholds"].select("detector_id", "folder", "threshold")


def landed_calibration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectors and folders with a test file of the detector's fleet, but without a complete healthy
    window in its train file to calibrate the threshold on."""
    ws = Workspace.of(spark, data_dir)
    wanted = (_landed_rows(ws, "test").select("fd_id", "folder").distinct()
              .join(F.broadcast(saved_model(ws).thresholds(spark).select("detector_id", "fd_id")), "fd_id"))
    missing = wanted.join(_landed_thresholds(ws), ["detector_id", "folder"], "left_anti")
    return written(ws, "landed-calibration-errors", missing.select("detector_id", "folder", "fd_id"))
