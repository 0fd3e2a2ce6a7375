"""Per-key ordered computations split into ranges of the ordering value.

A window over a whole key (a fleet's scores, a user's events, a file's lines) holds all of that
key's rows in one task. Here each key's ordering values are cut into contiguous ranges at
approximate quantiles; the ordered computation runs within each range in parallel and is then
shifted by the totals of the earlier ranges, a table of at most ``ranges`` rows per key. Keys of
at most ``min_rows`` rows form one range, so only keys that would crowd a task pay for the
quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# a key with up to this many rows is ordered within one task; larger keys are split into ranges
MIN_ROWS = 1_000_000


def quantile_ranges(df: DataFrame, key: str, order: str, ranges: int = 64, descending: bool = False,
                    min_rows: int = MIN_ROWS) -> DataFrame:
    """Tag rows with ``_g``, the index of the range their ``order`` value falls in among ``ranges``
    contiguous ranges of that value per ``key``, cut at approximate quantiles. Equal values share
    a range, and ranges follow the order (range 0 holds the smallest values, or the largest when
    ``descending``). Keys of at most ``min_rows`` rows are one range (0). Rows with a NULL
    ``order`` are left out.

    This splits a key whose rows would otherwise meet in one task (a window over the whole key)
    into ranges of roughly equal size that run in parallel. Only the large keys are sketched:
    their count is at most the row count over ``min_rows``, so the key and cut tables stay small."""
    rows = df.where(F.col(order).isNotNull())
    v = F.col(order).cast("double")
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows).select(key)
    cuts = rows.join(large, key, "left_semi").groupBy(key).agg(F.percentile_approx(
        v, [i / ranges for i in range(1, ranges)], 10_000).alias("_cuts"))
    before = (lambda c: c >= v) if descending else (lambda c: c < v)
    g = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.size(F.filter(F.col("_cuts"), before)))
    return rows.join(cuts, key, "left").withColumn("_g", g).drop("_cuts")


def _range_offsets(tagged: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """Per (key, range): the sum of each total over the key's earlier ranges (a table of at most
    ``ranges`` rows per key)."""
    tot = tagged.groupBy(key, "_g").agg(*[c.alias(f"_t_{n}") for n, c in totals.items()])
    above = Window.partitionBy(key).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    return tot.select(key, "_g", *[F.coalesce(F.sum(f"_t_{n}").over(above), F.lit(0)).alias(f"_o_{n}")
                                   for n in totals])


def running_sums_desc(df: DataFrame, key: str, order: str, values: list[str], ranges: int = 64,
                      min_rows: int = MIN_ROWS) -> DataFrame:
    """Add, per ``key``, running sums of ``values`` over rows in descending ``order`` (rows with
    the same ``order`` value count together), as ``<value>_run`` columns.

    Running sums are taken within each of ``quantile_ranges`` in parallel and shifted by the
    totals of the ranges above. Rows with a NULL ``order`` are left out."""
    tagged = quantile_ranges(df, key, order, ranges, descending=True, min_rows=min_rows)
    offs = _range_offsets(tagged, key, {v: F.sum(v) for v in values})
    inside = Window.partitionBy(key, "_g").orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offs, [key, "_g"])
    for v in values:
        out = out.withColumn(f"{v}_run", F.sum(v).over(inside) + F.col(f"_o_{v}"))
    return out.drop("_g", *[f"_o_{v}" for v in values])


def ranged_row_number(df: DataFrame, key: str, order: list[str], name: str, ranges: int = 64,
                      min_rows: int = MIN_ROWS) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` in the ascending order of the ``order`` columns (the
    first one numeric or a timestamp, NULLs first; the rest break its ties). Numbered within
    ``quantile_ranges`` of the first column in parallel (NULLs form a range before the others),
    then shifted by the row counts of the earlier ranges."""
    first = order[0]
    kind = dict(df.dtypes)[first]
    o = F.col(first)
    if kind == "timestamp":
        o = F.unix_micros(o)
    elif kind == "timestamp_ntz":
        o = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), o)
    base = df.withColumn("_o", o)
    tagged = quantile_ranges(base, key, "_o", ranges, min_rows=min_rows).unionByName(
        base.where(F.col("_o").isNull()).withColumn("_g", F.lit(-1)))
    offs = _range_offsets(tagged, key, {"n": F.count(F.lit(1))})
    inside = Window.partitionBy(key, "_g").orderBy(*order)
    out = tagged.join(offs, [key, "_g"]).withColumn(name, (F.row_number().over(inside) + F.col("_o_n")).cast("long"))
    return out.drop("_g", "_o", "_o_n")
