"""Gaussian z-score detectors, pointwise and rolling.

A reading's score is its largest absolute z-score over the fleet's kept sensors; the rolling
detector first replaces each sensor by its trailing mean over the unit's last ``smoothing``
rows. Fitting is per fleet: sensors too flat over all training rows are dropped, means and
sample deviations come from the healthy rows (unsmoothed), and the alarm threshold is the exact
interpolated percentile of healthy scores (smoothed within healthy rows).

The fitted parameters are a handful of numbers per fleet, so the model carries them to the
executors as literals in the plan; scoring is then a projection with no join and no shuffle
(besides the series layout when smoothing).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions import abs_zscore, signed_ratio, table_lookup
from wearwatch.operators.features import (
    FLEET,
    add_rolling_means,
    feature_moments,
    healthy_rows,
    sensor_selection,
)
from wearwatch.operators.percentile import exact_percentile
from wearwatch.operators.series import DEFAULT_LAYOUT, SeriesLayout
from wearwatch.schema import SENSORS, sensor_number

MAX_FLEETS = 10_000
DEFAULT_THRESHOLD = 3.0


@dataclass
class FleetParams:
    """What a detector knows about one fleet. Given statistics alone, it flags scores above 3."""

    fd_id: int
    sensors: list[str]
    dropped: list[str]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    threshold: float | None = DEFAULT_THRESHOLD
    calibration_n: int = 0


@dataclass
class GaussianModel:
    fleets: dict[int, FleetParams]
    smoothing: int = 1
    layout: SeriesLayout = field(default=DEFAULT_LAYOUT)

    @property
    def sensors(self) -> list[str]:
        names = {s for p in self.fleets.values() for s in p.sensors}
        return sorted(names, key=sensor_number)

    def mean_of(self, sensor: str, key: str = FLEET) -> Column:
        """The fitted mean of ``sensor`` for the fleet named by column ``key``; NULL if dropped."""
        return table_lookup(F.col(key), {k: p.mean.get(sensor) if sensor in p.sensors else None
                                         for k, p in self.fleets.items()})

    def std_of(self, sensor: str, key: str = FLEET) -> Column:
        return table_lookup(F.col(key), {k: p.std.get(sensor) if sensor in p.sensors else None
                                         for k, p in self.fleets.items()})

    def threshold_col(self, key: str = FLEET) -> Column:
        return table_lookup(F.col(key), {k: p.threshold for k, p in self.fleets.items()})

    def has_zero_std(self, sensor: str) -> bool:
        return any(p.std.get(sensor) == 0 for p in self.fleets.values() if sensor in p.sensors)

    def z_terms(self, prefix: str = "", key: str = FLEET) -> dict[str, Column]:
        return {s: abs_zscore(F.col(f"{prefix}{s}"), self.mean_of(s, key), self.std_of(s, key),
                              self.has_zero_std(s))
                for s in self.sensors}

    def score_expr(self, prefix: str = "", key: str = FLEET) -> Column:
        """Score of already-smoothed columns ``<prefix><sensor>`` under the fleet in ``key``.

        A row looks its fleet's statistics up once, as one array for all sensors. An expression per
        sensor, each with lookups of its own, grows beyond what the JVM compiles and is then slow."""
        if not self.sensors:
            return F.lit(None).cast("double")

        def value(of: dict[str, float | None], p: FleetParams, s: str) -> Column:
            return F.lit(of.get(s) if s in p.sensors else None).cast("double")

        fitted = F.create_map(*[part for k, p in self.fleets.items() for part in (F.lit(k), F.array(*[
            F.struct(value(p.mean, p, s).alias("mean"), value(p.std, p, s).alias("std")) for s in self.sensors]))])
        terms = F.zip_with(F.array(*[F.col(f"{prefix}{s}") for s in self.sensors]), fitted[F.col(key)],
                           lambda x, p: signed_ratio(F.abs(x - p["mean"]), p["std"]))
        return F.array_max(terms)

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the detector score; smoothing happens within each unit of ``rows``."""
        if self.smoothing > 1:
            smoothed = add_rolling_means(rows, self.sensors, self.smoothing, self.layout, prefix="_rm_")
            out = smoothed.withColumn(name, self.score_expr("_rm_"))
            return out.drop(*[f"_rm_{s}" for s in self.sensors])
        return rows.withColumn(name, self.score_expr())

    def flag(self, scored: DataFrame, score: str = "score", name: str = "is_anomaly") -> DataFrame:
        """Strictly above the fleet threshold; a NULL score or threshold flags nothing."""
        return scored.withColumn(name, F.coalesce(F.col(score) > self.threshold_col(), F.lit(False)))

    def with_thresholds(self, thresholds: dict[int, tuple[float | None, int]]) -> GaussianModel:
        fleets = {k: replace(p, threshold=thresholds.get(k, (None, 0))[0],
                             calibration_n=thresholds.get(k, (None, 0))[1])
                  for k, p in self.fleets.items()}
        return replace(self, fleets=fleets)

    def with_smoothing(self, smoothing: int) -> GaussianModel:
        return replace(self, smoothing=smoothing)

    def thresholds_frame(self, spark) -> DataFrame:
        rows = [(int(k), p.threshold, int(p.calibration_n)) for k, p in sorted(self.fleets.items())]
        return spark.createDataFrame(rows, "fd_id int, threshold double, n bigint")

    def calibrate(self, rows: DataFrame, percentile: float = 99.0) -> GaussianModel:
        """New thresholds from the scores of ``rows``, keeping the statistics."""
        scored = self.score(rows.where(F.col(FLEET).isin(list(self.fleets))))
        res = exact_percentile(scored, [FLEET], "score", percentile).collect()
        return self.with_thresholds({r[FLEET]: (r["threshold"], r["n"]) for r in res})


@dataclass
class GaussianDetector:
    """Estimator for ``GaussianModel`` over clean training rows of one or more fleets."""

    tail_cycles: int = 30
    smoothing: int = 1
    percentile: float = 99.0
    variance_threshold: float = 1e-4
    layout: SeriesLayout = field(default=DEFAULT_LAYOUT)
    sensors: list[str] = field(default_factory=lambda: list(SENSORS))

    def select_sensors(self, train: DataFrame) -> dict[int, tuple[list[str], list[str]]]:
        rows = sensor_selection(train, self.variance_threshold, self.sensors).collect()
        if len(rows) > MAX_FLEETS * len(self.sensors):
            raise ValueError("too many fleets to carry fitted parameters as literals")
        out: dict[int, tuple[list[str], list[str]]] = {}
        for r in rows:
            kept, dropped = out.setdefault(r[FLEET], ([], []))
            (dropped if r["dropped"] else kept).append(r["sensor"])
        return {k: (sorted(a, key=sensor_number), sorted(b, key=sensor_number)) for k, (a, b) in out.items()}

    def fit_statistics(self, healthy: DataFrame, selection: dict[int, tuple[list[str], list[str]]]) -> GaussianModel:
        stats = feature_moments(healthy, self.sensors).collect()
        mean: dict[int, dict[str, float | None]] = {}
        std: dict[int, dict[str, float | None]] = {}
        for r in stats:
            mean.setdefault(r[FLEET], {})[r["feature"]] = r["mean"]
            std.setdefault(r[FLEET], {})[r["feature"]] = r["std"]
        fleets = {k: FleetParams(k, kept, dropped, mean.get(k, {}), std.get(k, {}))
                  for k, (kept, dropped) in selection.items()}
        return GaussianModel(fleets, self.smoothing, self.layout)

    def fit(self, clean: DataFrame, healthy: DataFrame | None = None) -> GaussianModel:
        train = clean.where(F.col("split") == "train")
        selection = self.select_sensors(train)
        if healthy is None:
            healthy = healthy_rows(train, self.tail_cycles)
        model = self.fit_statistics(healthy, selection)
        return model.calibrate(healthy, self.percentile)
