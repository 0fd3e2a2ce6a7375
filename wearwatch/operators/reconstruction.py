"""Reconstruction detectors applied to any table of readings.

Each reading of a detector's fleet gets the detector's sensors, and their changes since the
series' previous reading where the detector uses them, standardised with the detector's
statistics as ``(x - mean) / (std + 1e-8)``. Rows are laid out in (series, segment) partitions
that carry the readings each segment's first windows look back on, so the windows of a long
unit are spread over many tasks. The network then runs in ``applyInPandas`` per detector,
series and segment: the task forms windows as strided views over its sorted rows and
evaluates them in batches, so Arrow carries readings, not W copies of each of them.

Changes are taken over all rows of a series, whichever fleet they name; a detector's windows are
runs of the rows of its own fleet.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.functions.shipping import ship_package_by_value
from wearwatch.operators import vae
from wearwatch.operators.percentile import exact_percentile
from wearwatch.operators.series import DEFAULT_LAYOUT, HALO, SEG, SeriesLayout
from wearwatch.schema import SENSORS
from wearwatch.sources.detectors import Detector

SCORING_EPS = 1e-8
BATCH = 2048

RESULTS = {
    "encode": "mu array<double>, log_var array<double>",
    "decode": "recon array<array<double>>",
    "sample": "z array<double>",
    "reconstruct": "recon array<array<double>>, mu array<double>, log_var array<double>",
    "error": "error double",
    "feature_error": "error double, feature_error array<double>",
    "loss": "error double, kl double",
}


def _params_frame(spark: SparkSession, dets: list[Detector]) -> DataFrame:
    place = {s: i for i, s in enumerate(SENSORS)}
    rows = [(d.detector_id, d.fd_id, [place.get(s, -1) for s in d.sensors], d.use_delta, d.features,
             [d.mean.get(f) for f in d.features], [d.std.get(f) for f in d.features]) for d in dets]
    return spark.createDataFrame(rows, "detector_id long, fd_id int, _sensors array<int>, _delta boolean, "
                                       "_names array<string>, _mean array<double>, _std array<double>")


def _matrix(col: pd.Series, f: int) -> np.ndarray:
    return np.array([np.asarray(r, dtype=float) if r is not None else np.full(f, np.nan) for r in col])


def _window_scorer(dets: list[Detector], ids: list[str], mode: str, sample: bool, seed: int):
    nets = {d.detector_id: (d.weights, d.window_size, d.latent_dim, len(d.features)) for d in dets}
    results = [c.split()[0] for c in RESULTS[mode].split(", ")]
    cols = ["detector_id", *ids, "start_cycle", "end_cycle", *results]

    def frame(out: dict[str, list]) -> pd.DataFrame:
        # object columns: pandas types an empty list as float64, which Arrow cannot turn into an array
        return pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in out.items()})

    def evaluate(p: dict, good: np.ndarray, eps: np.ndarray | None) -> dict[str, np.ndarray]:
        if mode in ("encode", "sample"):
            mu, lv = vae.encode(p, good)
            if mode == "encode":
                return {"mu": mu, "log_var": lv}
            return {"z": mu + np.exp(0.5 * np.clip(lv, -vae.LOG_VAR_CLAMP, vae.LOG_VAR_CLAMP)) * eps}
        recon, mu, lvc = vae.forward(p, good, eps)
        return {"recon": recon, "mu": mu, "log_var": lvc, "error": vae.window_errors(good, recon),
                "feature_error": ((good - recon) ** 2).mean(axis=1), "kl": vae.kl_terms(mu, lvc)}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cycle")
        first = pdf.iloc[0]
        p, w, latent, f = nets[int(first["detector_id"])]
        out: dict[str, list] = {c: [] for c in cols}
        if len(pdf) < w:
            return frame(out)
        x = _matrix(pdf["x"], f)
        cycles = pdf["cycle"].to_numpy()
        ends = np.arange(w - 1, len(pdf))
        ends = ends[~pdf[HALO].to_numpy()[ends]]
        views = np.lib.stride_tricks.sliding_window_view(x, (w, f))[:, 0]
        for b in range(0, len(ends), BATCH):
            e = ends[b:b + BATCH]
            win = views[e - w + 1]
            ok = np.flatnonzero(~np.isnan(win).any(axis=(1, 2)))
            for c in ("detector_id", *ids):
                out[c] += [first[c]] * len(e)
            out["start_cycle"] += cycles[e - w + 1].tolist()
            out["end_cycle"] += cycles[e].tolist()
            res = {}
            if len(ok):
                eps = None
                if sample:
                    eps = vae.window_noise(np.stack([np.full(len(ok), first["unit"]), cycles[e[ok]]], axis=1), latent, seed)
                res = evaluate(p, win[ok], eps)
            for c in results:
                vals = [None] * len(e)
                for j, v in zip(ok, res.get(c, ())):
                    vals[j] = v.tolist() if isinstance(v, np.ndarray) else float(v)
                out[c] += vals
        return frame(out)

    return run


@dataclass
class ReconstructionModel:
    """Saved detectors, ready to score the windows of any readings.

    ``ids`` names the columns that tell series apart, with their types; ``unit`` is one of them.
    Where that takes more than the unit, ``layout.key`` names a column that combines them.
    """

    detectors: list[Detector]
    layout: SeriesLayout = field(default=DEFAULT_LAYOUT)
    ids: dict[str, str] = field(default_factory=lambda: {"unit": "long"})

    def features(self, rows: DataFrame, lookback: int) -> DataFrame:
        """Segmented rows (own and halo) with each detector's standardised feature vector ``x``."""
        key = self.layout.key
        names = list(dict.fromkeys([key, *self.ids]))
        slim = rows.select("fd_id", *names, "cycle", F.array(*SENSORS).alias("_v"))
        seg = self.layout.segmented(slim, lookback)
        before = F.lag("_v").over(Window.partitionBy(key, SEG).orderBy("cycle"))
        change = F.zip_with("_v", "_before", lambda a, b: F.coalesce(a - b, F.lit(0.0)))
        zeros = F.array(*[F.lit(0.0)] * len(SENSORS))
        seg = seg.withColumn("_before", before).withColumn("_change", F.coalesce(change, zeros))
        # the detector catalogue is a handful of rows (checked when loaded), so it is broadcast
        j = seg.join(F.broadcast(_params_frame(rows.sparkSession, self.detectors)), "fd_id")
        values = F.transform("_sensors", lambda i: F.get(F.col("_v"), i))
        changes = F.transform("_sensors", lambda i: F.get(F.col("_change"), i))
        feats = F.when(F.col("_delta"), F.concat(values, changes)).otherwise(values)
        stats = F.arrays_zip(F.col("_mean").alias("m"), F.col("_std").alias("s"))
        x = F.zip_with(feats, stats, lambda v, ms: (v - ms["m"]) / (ms["s"] + F.lit(SCORING_EPS)))
        return j.select("detector_id", "fd_id", *names, "cycle", SEG, HALO, "_names", x.alias("x"))

    def windows(self, rows: DataFrame, result: str = "error", sample: bool = False,
                seed: int = vae.NOISE_SEED) -> DataFrame:
        """One row per detector and window of W consecutive rows of a series of its fleet, with
        the columns that ``RESULTS`` lists for ``result``: NULL where the window has a NULL cell.
        With ``sample`` latents are drawn with noise fixed by seed, unit and end cycle."""
        ids = "".join(f"{c} {t}, " for c, t in self.ids.items())
        schema = f"detector_id long, {ids}start_cycle long, end_cycle long, {RESULTS[result]}"
        if not self.detectors:
            return rows.sparkSession.createDataFrame([], schema)
        ship_package_by_value()
        frame = self.features(rows, max(d.window_size for d in self.detectors))
        scorer = _window_scorer(self.detectors, list(self.ids), result, sample, seed)
        return frame.drop("_names").groupBy("detector_id", self.layout.key, SEG).applyInPandas(scorer, schema)

    def thresholds(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(d.detector_id, d.fd_id, d.threshold) for d in self.detectors],
                                     "detector_id long, fd_id int, threshold double")

    def flag_units(self, errors: DataFrame) -> DataFrame:
        """Each series' worst window error, flagged when it exceeds the detector's threshold."""
        worst = errors.groupBy("detector_id", *self.ids).agg(F.max("error").alias("score"))
        flag = F.coalesce(F.col("score") > F.col("threshold"), F.lit(False))
        return (worst.join(F.broadcast(self.thresholds(errors.sparkSession).drop("fd_id")), "detector_id")
                .withColumn("is_anomaly", flag))

    def score_units(self, rows: DataFrame, sample: bool = False) -> DataFrame:
        """Score and flag the units of any table of readings (fd_id, unit, cycle and the sensors)."""
        return self.flag_units(self.windows(rows, sample=sample))

    def calibrate(self, healthy: DataFrame, percentile: float = 99.0, sample: bool = False) -> ReconstructionModel:
        """The same detectors with thresholds at this percentile of their window errors on healthy
        readings. A detector whose fleet has no complete window there can't be calibrated."""
        errors = self.windows(healthy, sample=sample)
        found = {r["detector_id"]: r["threshold"] for r in exact_percentile(errors, ["detector_id"], "error", percentile).collect()}
        if missing := [d.detector_id for d in self.detectors if d.detector_id not in found]:
            raise ValueError(f"no healthy windows to calibrate detectors {missing}")
        return replace(self, detectors=[replace(d, threshold=found[d.detector_id]) for d in self.detectors])
