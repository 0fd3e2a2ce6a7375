"""Feature preparation over clean readings.

Sensor selection and statistics are fitted per fleet (``fd_id``) with one grouped aggregate and
returned as small DataFrames; row-level features are window expressions over the segmented
series layout, so long units spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions import signed_ratio
from wearwatch.operators.lineage import cut_lineage
from wearwatch.operators.series import DEFAULT_LAYOUT, SeriesLayout, with_frames
from wearwatch.schema import SENSORS, delta_name

FLEET = "fd_id"


def _unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str, fields: dict[str, str]) -> DataFrame:
    """Wide per-column aggregates (``<field>__<column>``) to one row per column."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), *[F.col(f"{f}__{c}").alias(out) for f, out in fields.items()])
        for c in columns
    ])).alias("_r")
    return df.select(*ids, rows).select(*ids, "_r.*")


def column_variance(rows: DataFrame, columns: list[str], by: list[str], name: str = "column_name") -> DataFrame:
    """Sample variance (divisor n - 1, NULL below two values) and non-null count of each column,
    per group, as one row per group and column. One pass with map-side partial aggregation."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.var_samp(c).alias(f"v__{c}")]
    wide = rows.groupBy(*by).agg(*aggs)
    return _unpivot(wide, by, columns, name, {"n": "n", "v": "variance"})


def sensor_selection(train: DataFrame, threshold: float = 1e-4, sensors: list[str] = SENSORS) -> DataFrame:
    """Per fleet and sensor: variance over all training rows and whether the sensor is dropped
    (variance strictly below ``threshold``; an undefined variance keeps it)."""
    v = column_variance(train, sensors, [FLEET], name="sensor")
    return v.select(FLEET, "sensor", "variance",
                    F.coalesce(F.col("variance") < F.lit(threshold), F.lit(False)).alias("dropped"))


def with_last_cycle(rows: DataFrame) -> DataFrame:
    """Each row with its unit's largest cycle: a per-unit aggregate joined back. The aggregate is
    written first, so that Spark knows how small it is and sends it to the rows; these then stay
    where they are, however many of them one unit has."""
    last = cut_lineage(rows.groupBy("unit").agg(F.max("cycle").alias("last_cycle")))
    return rows.join(last, "unit")


def healthy_rows(train: DataFrame, tail_cycles: int = 30) -> DataFrame:
    """Training rows at least ``tail_cycles`` cycles before the unit's last cycle (by value)."""
    return with_last_cycle(train).where(F.col("cycle") <= F.col("last_cycle") - F.lit(tail_cycles))


def add_deltas(rows: DataFrame, sensors: list[str], layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``d_<sensor>``: change since the unit's previous row in cycle order (gaps ignored);
    0.0 on the first row and wherever either value is NULL."""
    w = layout.ordered()
    cols = {delta_name(s): F.coalesce(F.col(s) - F.lag(s, 1).over(w), F.lit(0.0)) for s in sensors}
    return with_frames(rows, cols, lookback=1, layout=layout)


def add_rolling_means(rows: DataFrame, sensors: list[str], window: int = 5,
                      layout: SeriesLayout = DEFAULT_LAYOUT, prefix: str = "") -> DataFrame:
    """Trailing mean of the non-NULL values among the unit's current and ``window - 1`` previous
    rows (rows, not cycle values). With an empty prefix the sensor columns are replaced."""
    if window <= 1:
        return rows if not prefix else rows.withColumns({f"{prefix}{s}": F.col(s) for s in sensors})
    w = layout.window(-(window - 1), 0)
    cols = {f"{prefix}{s}": F.avg(s).over(w) for s in sensors}
    return with_frames(rows, cols, lookback=window - 1, layout=layout)


def add_window_bounds(rows: DataFrame, size: int, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``start_cycle`` and ``n_rows`` of the window of ``size`` rows ending at each row."""
    w = layout.window(-(size - 1), 0)
    cols = {"start_cycle": F.first("cycle").over(w), "n_rows": F.count(F.lit(1)).over(w)}
    return with_frames(rows, cols, lookback=size - 1, layout=layout)


def sliding_windows(rows: DataFrame, size: int = 30, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every run of ``size`` consecutive rows of a unit, stride one: (start_cycle, end_cycle)."""
    b = add_window_bounds(rows, size, layout).where(F.col("n_rows") == size)
    return b.withColumnRenamed("cycle", "end_cycle")


def window_arrays(rows: DataFrame, features: list[str], size: int,
                  layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Windows as time-major arrays of feature vectors. Whole feature vectors are collected
    (never bare values, which ``collect_list`` would skip when NULL), so cells stay aligned."""
    w = layout.window(-(size - 1), 0)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    cols = {"start_cycle": F.first("cycle").over(w), "window": F.collect_list(vec).over(w)}
    out = with_frames(rows, cols, lookback=size - 1, layout=layout)
    return out.where(F.size("window") == size).withColumnRenamed("cycle", "end_cycle")


def has_null_cell(window_col: str = "window"):
    return F.exists(F.col(window_col), lambda v: F.exists(v, lambda x: x.isNull()))


def feature_moments(rows: DataFrame, features: list[str], by: list[str] = [FLEET]) -> DataFrame:
    """Per group and feature: non-null count, mean and sample deviation (NULL below two)."""
    aggs = []
    for c in features:
        aggs += [F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"m__{c}"), F.stddev_samp(c).alias(f"s__{c}")]
    wide = rows.groupBy(*by).agg(*aggs)
    return _unpivot(wide, by, features, "feature", {"n": "n", "m": "mean", "s": "std"})


def standardized(x, mean, std, eps: float = 0.0):
    """(x - mean) / (std + eps); with eps 0 a zero deviation gives NULL or signed infinity."""
    if eps:
        return (x - mean) / (std + F.lit(eps))
    return signed_ratio(x - mean, std)
