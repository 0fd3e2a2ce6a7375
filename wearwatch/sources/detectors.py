"""Saved reconstruction detectors: a metadata table and a tensor table.

``detectors`` holds one row per detector (fleet, model shape F/L/W, kept sensors, feature
statistics as maps, alarm threshold, delta switch); ``detector_weights`` one row per detector
and tensor (name, shape, values in row-major order). Validation checks every tensor against
the shape the network needs for the detector's F, L and W before anything is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 50_000_000


def tensor_shapes(f: Column, l: Column, w: Column) -> list[tuple[str, list[Column]]]:
    """The 14 tensors of the network with their shapes for F features, L latents, window W."""
    c = F.lit
    return [
        ("encoder.conv.0.weight", [c(32), f, c(3)]), ("encoder.conv.0.bias", [c(32)]),
        ("encoder.conv.2.weight", [c(64), c(32), c(3)]), ("encoder.conv.2.bias", [c(64)]),
        ("encoder.mu_head.weight", [l, c(64)]), ("encoder.mu_head.bias", [l]),
        ("encoder.log_var_head.weight", [l, c(64)]), ("encoder.log_var_head.bias", [l]),
        ("decoder.fc.weight", [c(64) * w, l]), ("decoder.fc.bias", [c(64) * w]),
        ("decoder.deconv.0.weight", [c(32), c(64), c(3)]), ("decoder.deconv.0.bias", [c(32)]),
        ("decoder.deconv.2.weight", [f, c(32), c(3)]), ("decoder.deconv.2.bias", [f]),
    ]


def expected_parameters(f, l, w):
    return 193 * f + 130 * l + 64 * w * (l + 1) + 12416


def weights_table(weights: DataFrame) -> DataFrame:
    """Tensor rows with copies of the same (detector, name) counted once."""
    return weights.dropDuplicates(["detector_id", "name"])


def validate(detectors: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per detector with its shape, feature and parameter counts and ``valid``."""
    d = detectors.select(
        "detector_id", "fd_id",
        F.col("model_config.input_dim").alias("input_dim"), F.col("model_config.latent_dim").alias("latent_dim"),
        F.col("model_config.window_size").alias("window_size"),
        F.coalesce(F.col("use_delta_features"), F.lit(False)).alias("use_delta"),
        (F.size("sensor_cols") * F.when(F.coalesce(F.col("use_delta_features"), F.lit(False)), 2).otherwise(1))
        .cast("int").alias("n_features"))
    f, l, w = F.col("input_dim"), F.col("latent_dim"), F.col("window_size")
    exp = d.select("detector_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.array(*[x.cast("int") for x in shape]).alias("exp_shape"))
        for name, shape in tensor_shapes(f, l, w)])).alias("_t")).select("detector_id", "_t.*")
    wt = weights_table(weights).select("detector_id", "name", "shape", F.size("values").alias("n_values"))
    prod = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))
    chk = exp.join(wt, ["detector_id", "name"], "left").select(
        "detector_id",
        (F.col("shape").isNotNull() & (F.col("shape") == F.col("exp_shape"))
         & (F.col("n_values").cast("long") == prod)).alias("_ok"))
    ok = chk.groupBy("detector_id").agg(F.bool_and("_ok").alias("_all"))
    n = wt.groupBy("detector_id").agg(F.sum("n_values").cast("long").alias("n_parameters"))
    out = d.join(ok, "detector_id", "left").join(n, "detector_id", "left")
    return out.select(
        "detector_id", "fd_id", "input_dim", "latent_dim", "window_size", "use_delta", "n_features",
        F.coalesce("n_parameters", F.lit(0)).cast("long").alias("n_parameters"),
        expected_parameters(f, l, w).cast("long").alias("expected_parameters"),
        (F.coalesce(F.col("_all"), F.lit(False)) & (F.col("n_features") == f)).alias("valid"))


@dataclass
class Detector:
    """A valid detector ready for scoring."""

    detector_id: int
    fd_id: int
    input_dim: int
    latent_dim: int
    window_size: int
    sensors: list[str]
    use_delta: bool
    mean: dict[str, float]
    std: dict[str, float]
    threshold: float
    weights: dict[str, np.ndarray]

    @property
    def features(self) -> list[str]:
        return self.sensors + ([f"d_{s}" for s in self.sensors] if self.use_delta else [])


def load_valid(spark: SparkSession, detectors: DataFrame, weights: DataFrame) -> list[Detector]:
    """Restore every valid detector with its tensors; invalid ones are refused (left out).

    Detectors are a fixed-size catalogue, so their parameters are brought to the driver once
    and shipped to executors with the scoring code; the total size is checked first."""
    v = validate(detectors, weights).where("valid")
    meta = detectors.join(v.select("detector_id"), "detector_id", "left_semi")
    total = v.agg(F.sum("n_parameters")).first()[0] or 0
    if total > MAX_BROADCAST_VALUES:
        raise ValueError(f"detector parameters too large to ship to executors: {total} values")
    tensors: dict[int, dict[str, np.ndarray]] = {}
    for r in weights_table(weights).join(v.select("detector_id"), "detector_id", "left_semi").collect():
        tensors.setdefault(r["detector_id"], {})[r["name"]] = np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
    out = []
    for r in meta.collect():
        cfg = r["model_config"]
        out.append(Detector(
            detector_id=int(r["detector_id"]), fd_id=int(r["fd_id"]), input_dim=int(cfg["input_dim"]),
            latent_dim=int(cfg["latent_dim"]), window_size=int(cfg["window_size"]),
            sensors=list(r["sensor_cols"]), use_delta=bool(r["use_delta_features"] or False),
            mean=dict(r["mean"]), std=dict(r["std"]), threshold=float(r["threshold"]),
            weights=tensors[int(r["detector_id"])]))
    return sorted(out, key=lambda d: d.detector_id)


def save(detectors: DataFrame, weights: DataFrame, folder: str) -> None:
    """Write both tables, every row and column, to ``folder`` (which must not exist yet)."""
    detectors.write.mode("errorifexists").parquet(f"{folder}/detectors")
    weights.write.mode("errorifexists").parquet(f"{folder}/detector_weights")


def load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/detectors"), spark.read.parquet(f"{folder}/detector_weights")
