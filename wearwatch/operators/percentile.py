"""Per-group percentiles of a score column, exact or within a stated rank error.

Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer, so a
fleet's healthy scores would all land in one task. The exact operator here selects in two
passes instead: a mergeable quantile sketch (``percentile_approx``) brackets the target ranks,
one more aggregate counts the values below the bracket and the distinct values inside it, and
the interpolated percentile is read off those counts. Only the bracket, a small fraction of the
values, is ever held together. If a bracket misses its rank (the sketch guarantees it will not),
that group falls back to Spark's exact aggregate.

Definition (linear interpolation on a 0 to 100 scale): with s_0 <= ... <= s_(n-1) the non-null
values, h = (n - 1) * p / 100 and i = floor(h), the result is s_i + (h - i) * (s_(i+1) - s_i),
or s_i when h is whole; NULL for an empty group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.operators.lineage import cut_lineage

DEFAULT_ACCURACY = 20_000
MAX_LARGE_GROUPS = 1_000_000


def exact_percentile(df: DataFrame, by: list[str], value: str, p: float,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows ``(*by, n, threshold)`` with the exact interpolated ``p``-th percentile (0 to 100)
    of the non-null ``value`` of each group that has any.

    Group sizes are counted first. Groups of at most ``2 * accuracy`` values (a bounded buffer)
    use Spark's exact aggregate; larger groups select inside a sketch bracket."""
    return exact_percentiles(df, by, value, [p], accuracy).drop("percentile")


def exact_percentiles(df: DataFrame, by: list[str], value: str, ps: list[float],
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows ``(*by, n, threshold, percentile)``: several percentiles of the same values, which are
    computed once."""
    v = F.col(value)
    src = cut_lineage(df.where(v.isNotNull()).select(*by, v.cast("double").alias("_v")))
    small = 2 * accuracy
    large = src.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > small)
    large_keys = large.select(*by).limit(MAX_LARGE_GROUPS + 1).collect()
    if not large_keys:
        found = src.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[
            F.expr(f"percentile(_v, {float(p) / 100.0!r}D)").alias(f"_t{i}") for i, p in enumerate(ps)])
        each = F.explode(F.array(*[F.struct(F.col(f"_t{i}").alias("threshold"), F.lit(float(p)).alias("percentile"))
                                   for i, p in enumerate(ps)])).alias("_r")
        return found.select(*by, "n", each).select(*by, "n", "_r.*")
    margin = 3.0 / accuracy
    edges = [q for p in ps for q in (max(p / 100.0 - margin, 0.0), min(p / 100.0 + margin, 1.0))]
    # one row per group: written, so that the values meet it without being shuffled by group
    stats = cut_lineage(src.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(q) for q in edges]), accuracy).alias("_all")))
    out = None
    for i, p in enumerate(ps):
        bracket = stats.select(*by, "n", F.slice("_all", 2 * i + 1, 2).alias("_br"), F.lit(float(p)).alias("_p"))
        part = _select_in_bracket(src.withColumn("_p", F.lit(float(p))), bracket, by, p, small=small)
        out = part if out is None else out.unionByName(part)
    return out


def _select_in_bracket(src: DataFrame, stats: DataFrame, by: list[str], p: float, small: int) -> DataFrame:
    """Groups of at most ``small`` values are answered by Spark's exact aggregate directly (their
    buffer is bounded and a sketch bracket there is narrower than one rank); larger groups
    select inside their bracket."""
    keys = [*by, "_p"]
    st = stats.select(*keys, "n",
                      F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"),
                      ((F.col("n") - 1) * F.col("_p") / F.lit(100.0)).alias("_h"))
    st = st.withColumn("_i", F.floor("_h").cast("long"))
    j = src.join(st.where(F.col("n") > F.lit(small)).select(*keys, "_lo", "_hi"), keys)
    bucket = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
    counts = j.where(F.col("_v") <= F.col("_hi")).groupBy(*keys, bucket.alias("_k")).agg(
        F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*keys).orderBy(F.col("_k").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumn("_cum", F.sum("_c").over(w)).join(st.select(*keys, "_i", "n"), keys)
    lo_pick = F.when(F.col("_cum") >= F.col("_i") + 1, F.struct(F.col("_cum"), F.col("_k").isNull().alias("miss"), F.col("_k")))
    hi_rank = F.least(F.col("_i") + 1, F.col("n") - 1)
    hi_pick = F.when(F.col("_cum") >= hi_rank + 1, F.struct(F.col("_cum"), F.col("_k").isNull().alias("miss"), F.col("_k")))
    picked = counts.groupBy(*keys).agg(F.min(lo_pick).alias("_a"), F.min(hi_pick).alias("_b"))
    res = st.join(picked, keys, "left")
    ok = ((F.col("n") > F.lit(small)) & F.col("_a").isNotNull() & F.col("_b").isNotNull() & ~F.col("_a.miss") & ~F.col("_b.miss"))
    s_i, s_j = F.col("_a._k"), F.col("_b._k")
    frac = F.col("_h") - F.col("_i")
    interp = F.when((frac == 0) | (s_i == s_j), s_i).otherwise(s_i + frac * (s_j - s_i))
    res = cut_lineage(res.select(*keys, "n", ok.alias("_ok"), interp.alias("threshold")))
    good = res.where(F.col("_ok"))
    bad = res.where(~F.col("_ok")).select(*keys)
    fallback = (src.join(bad, keys, "left_semi").groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n"), F.expr(f"percentile(_v, {float(p) / 100.0!r}D)").alias("threshold")))
    return good.select(*keys, "n", "threshold").unionByName(fallback).withColumnRenamed("_p", "percentile")


def group_percentiles(df: DataFrame, groups: DataFrame, by: list[str], value: str, p: float,
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``exact_percentile`` for every row of ``groups`` (keys ``by``), with n 0 and a NULL
    threshold for groups that have no values."""
    res = exact_percentile(df, by, value, p, accuracy)
    return groups.select(*by).join(res, by, "left").select(
        *by, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("threshold"))


def approx_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and sketch quantiles (fractions ``qs``) of ``value`` per group; each answer is
    an actual value whose rank is within n / accuracy of the target."""
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_q"),
    )
