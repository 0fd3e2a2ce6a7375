"""Operating conditions: which sensors are flat in each, and a detector that knows about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions import row_max, signed_ratio
from wearwatch.operators.features import FLEET
from wearwatch.operators.grouped_gaussian import exact_moments, fit_statistics
from wearwatch.operators.percentile import exact_percentile
from wearwatch.operators.series import with_frames
from wearwatch.plans.detection import unit_fleet
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import SENSORS, SETTINGS

SMOOTHING = 5


def with_condition(rows: DataFrame) -> DataFrame:
    """Replaces the settings by the nearest whole numbers (halves away from zero); NULL stays NULL."""
    return rows.withColumns({s: F.round(s) + F.lit(0.0) for s in SETTINGS})  # adding 0 turns -0 into 0


def operating_condition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, split, operating condition and sensor: rows, values, variance and whether it is flat."""
    by = [FLEET, "split", *SETTINGS]
    found = exact_moments(with_condition(Workspace.of(spark, data_dir).clean), by, SENSORS)
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"n_{s}").alias("n"), F.col(f"var_{s}").alias("variance"))
                               for s in SENSORS])).alias("s")
    return found.select(*by, "rows", each).select(
        *by, "s.sensor", "rows", "s.n", "s.variance", F.coalesce(F.col("s.variance") < 1e-4, F.lit(False)).alias("flat"))


def _scored(ws: Workspace, rows: DataFrame, statistics: DataFrame) -> DataFrame:
    """Largest mean, over a unit's last rows, of signed z-scores within each row's condition."""
    def smooth(z: Column, w) -> Column:
        # opposite infinities would average to NaN; any infinite score makes the mean infinite
        return F.when(F.max(F.abs(z)).over(w) == float("inf"), F.lit(float("inf"))).otherwise(F.abs(F.avg(z).over(w)))

    names = [FLEET, "unit", "cycle"]
    joined = with_condition(rows).join(statistics, [FLEET, *SETTINGS], "left")
    z = joined.select(*names, *[signed_ratio(F.col(s) - F.col(f"mean_{s}"), F.col(f"std_{s}")).alias(s) for s in SENSORS])
    w = ws.layout.window(1 - SMOOTHING)
    means = with_frames(z, {s: smooth(F.col(s), w) for s in SENSORS}, SMOOTHING - 1, ws.layout)
    return means.select(*names, row_max([F.col(s) for s in SENSORS]).alias("score"))


def condition_aware_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test units judged by a rolling detector whose statistics belong to operating conditions, so that
    wear isn't hidden by changes of flight regime, with their labels."""
    ws = Workspace.of(spark, data_dir)
    statistics = fit_statistics(with_condition(ws.train), with_condition(ws.healthy(30)), [FLEET, *SETTINGS], SENSORS)
    limits = exact_percentile(_scored(ws, ws.healthy(30), statistics), [FLEET], "score", 99.0).select(FLEET, "threshold")
    units = _scored(ws, ws.test, statistics).groupBy("unit").agg(unit_fleet(), F.max("score").alias("score"))
    above = F.coalesce(F.col("score") > F.col("threshold"), F.lit(False)).cast("int")
    return (units.join(limits, FLEET, "left").join(ws.labels.select("unit", "label"), "unit")
            .select(FLEET, "unit", "score", "threshold", above.alias("prediction"), "label"))
