"""Parameter and fleet sweeps of the Gaussian detector.

Both sweeps score many detector variants without re-running the series work per variant:
trailing means for every smoothing width are computed in one windowed pass, and every
variant's score is one more column of the same projection.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.evaluation import confusion, with_rates
from wearwatch.operators.lineage import cut_lineage
from wearwatch.operators.features import FLEET, add_rolling_means, healthy_rows
from wearwatch.operators.percentile import exact_percentiles
from wearwatch.operators.series import with_frames
from wearwatch.plans.detection import unit_fleet
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import sensor_number

TAILS = (20, 30, 40)
SMOOTHINGS = (1, 5, 10)
PERCENTILES = (95.0, 99.0, 99.9)


def _smoothed(rows: DataFrame, sensors: list[str], widths: tuple[int, ...], ws: Workspace) -> DataFrame:
    """Add ``_rm<w>_<sensor>`` trailing means for every width (width 1 is the raw value)."""
    means = {f"_rm{w}_{s}": F.avg(s).over(ws.layout.window(1 - w)) if w > 1 else F.col(s) for w in widths for s in sensors}
    return with_frames(rows, means, max(widths) - 1, ws.layout)


def detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Gaussian detector per fleet over tail length {20, 30, 40}, smoothing
    {1, 5, 10} and calibration percentile {95, 99, 99.9}, horizon 30."""
    ws = Workspace.of(spark, data_dir)
    models = {t: ws._base(t) for t in TAILS}
    sensors = sorted({s for m in models.values() for s in m.sensors}, key=sensor_number)
    combos = list(product(TAILS, SMOOTHINGS))
    # Healthy rows of a longer tail are a prefix of each unit's healthy rows of a shorter one,
    # so trailing means over the shortest-tail healthy rows serve every tail.
    h = healthy_rows(ws.train.select(FLEET, "unit", "cycle", *sensors), min(TAILS))
    hs = _smoothed(h, sensors, SMOOTHINGS, ws)
    ts = _smoothed(ws.test.select(FLEET, "unit", "cycle", *sensors), sensors, SMOOTHINGS, ws)
    scores = {(t, k): models[t].score_expr(f"_rm{k}_").alias(f"_s{t}_{k}") for t, k in combos}

    def variants(value) -> F.Column:
        return F.explode(F.array(*[F.struct(F.lit(t).alias("tail_cycles"), F.lit(k).alias("smoothing"),
                                            value(t, k).alias("score")) for t, k in combos])).alias("_v")

    calib = hs.select(FLEET, "cycle", "last_cycle", *scores.values()).select(FLEET, variants(
        lambda t, k: F.when(F.col("cycle") <= F.col("last_cycle") - t, F.col(f"_s{t}_{k}")))).select(FLEET, "_v.*")
    units = ts.select(FLEET, "unit", "cycle", *scores.values()).groupBy("unit").agg(
        unit_fleet(), *[F.max(f"_s{t}_{k}").alias(f"_s{t}_{k}") for t, k in combos])
    units = units.select(FLEET, "unit", variants(lambda t, k: F.col(f"_s{t}_{k}"))).select(FLEET, "unit", "_v.*")
    keys = [FLEET, "tail_cycles", "smoothing", "percentile"]
    thr = exact_percentiles(calib, [FLEET, "tail_cycles", "smoothing"], "score", list(PERCENTILES))
    thr = cut_lineage(thr.select(*keys, "threshold"))
    per = units.join(ws.labels.select("unit", "label"), "unit")
    grid = per.withColumn("percentile", F.explode(F.array(*[F.lit(p) for p in PERCENTILES])))
    j = grid.join(thr, keys, "left")
    j = j.withColumn("prediction", F.coalesce(F.col("score") > F.col("threshold"), F.lit(False)).cast("int"))
    c = with_rates(confusion(j, keys)).join(thr, keys, "left")
    return c.select(FLEET, F.col("tail_cycles").cast("int"), F.col("smoothing").cast("int"),
                    F.col("percentile").cast("double"), "threshold", "tp", "fp", "fn", "tn", "f1")


def cross_fleet_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rolling detector on one fleet and evaluate it on another fleet's labelled test
    units, for every ordered pair of fleets (the diagonal is the ordinary evaluation)."""
    ws = Workspace.of(spark, data_dir)
    m = ws.detector(5)
    healthy_fleets = [r[FLEET] for r in ws.healthy(30).select(FLEET).distinct().collect()]
    sources = sorted(k for k in m.fleets if k in healthy_fleets)
    sensors = m.sensors
    ts = add_rolling_means(ws.test.select(FLEET, "unit", "cycle", *sensors), sensors, 5, ws.layout, prefix="_rm_")
    # One copy of each smoothed test row per source fleet: the fleet count is small and fixed.
    x = ts.withColumn("source_fd", F.explode(F.array(*[F.lit(s) for s in sources])))
    scored = x.select("source_fd", FLEET, "unit", "cycle", m.score_expr("_rm_", key="source_fd").alias("score"))
    units = scored.groupBy("source_fd", "unit").agg(unit_fleet(), F.max("score").alias("score"))
    units = units.withColumn("prediction", F.coalesce(F.col("score") > m.threshold_col("source_fd"),
                                                      F.lit(False)).cast("int"))
    j = units.join(ws.labels.select("unit", "label"), "unit")
    c = with_rates(confusion(j, ["source_fd", FLEET]))
    return c.select(F.col("source_fd").cast("int"), F.col(FLEET).alias("target_fd"), "units",
                    "tp", "fp", "fn", "tn", "f1")
