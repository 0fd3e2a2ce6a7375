"""Near-failure labels, score/label alignment and detection-quality reports.

All reports are small grouped aggregates over one row per labelled unit; undefined ratios are
0.0 and both classes are always reported, even when a fleet has no unit of one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASS_NAMES = {0: "Normal", 1: "Anomalous"}


def near_failure_labels(rul: DataFrame, horizon: int = 30) -> DataFrame:
    """label 1 when the remaining life is at most ``horizon`` cycles (inclusive)."""
    return rul.select(F.col("unit").cast("long"), F.col("fd_id").cast("int"), F.col("rul").cast("long"),
                      (F.col("rul") <= horizon).cast("int").alias("label"))


def unit_max(scored: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """Worst (largest non-null) score per group; +infinity wins; NULL when all are NULL."""
    return scored.groupBy(*by).agg(F.max(score).alias(score))


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the ratio is undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1(p: Column, r: Column) -> Column:
    return ratio(2 * p * r, p + r)


def confusion(rows: DataFrame, by: list[str], pred: str = "prediction", label: str = "label") -> DataFrame:
    """tp, fp, fn, tn and count of labelled units per group."""
    p, y = F.col(pred), F.col(label)
    return rows.groupBy(*by).agg(
        F.count(y).alias("units"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def with_rates(conf: DataFrame) -> DataFrame:
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return conf.withColumn("precision", prec).withColumn("recall", rec).withColumn(
        "f1", f1(F.col("precision"), F.col("recall")))


def classification_report(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group: 'Normal', 'Anomalous', 'accuracy', 'macro avg' and 'weighted avg' rows with
    precision, recall, f1 and support, as in the usual classification report."""
    c = confusion(rows, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "units"))
    # class 1 (Anomalous): positives; class 0 (Normal): negatives
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    m = c.select(*by, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), n.alias("n"), ratio(tp + tn, n).alias("acc"))
    f0, f1_ = f1(F.col("p0"), F.col("r0")), f1(F.col("p1"), F.col("r1"))
    m = m.withColumn("f0", f0).withColumn("f1c", f1_)

    def wavg(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name: str, p: Column, r: Column, f: Column, n: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        n.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows_ = F.array(
        row("Normal", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Anomalous", F.col("p1"), F.col("r1"), F.col("f1c"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1c")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1c"), F.col("n")),
    )
    out = m.select(*by, F.explode(rows_).alias("r")).select(*by, "r.*")
    return out.select(*by, "row_name", "precision", "recall", "f1", F.col("support").cast("long"))


def class_score_distribution(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class: units, mean and max score; empty classes appear with n 0."""
    agg = rows.groupBy(*by).agg(*[
        e for k in (0, 1) for e in (
            F.count_if(F.col("label") == k).alias(f"n{k}"),
            F.avg(F.when(F.col("label") == k, F.col("score"))).alias(f"m{k}"),
            F.max(F.when(F.col("label") == k, F.col("score"))).alias(f"x{k}"),
        )])
    arr = F.array(*[F.struct(F.lit(CLASS_NAMES[k]).alias("class_name"), F.col(f"n{k}").alias("n"),
                             F.col(f"m{k}").alias("mean_score"), F.col(f"x{k}").alias("max_score"))
                    for k in (0, 1)])
    return agg.select(*by, F.explode(arr).alias("r")).select(*by, "r.*")


def class_overlap(rows: DataFrame, by: list[str]) -> DataFrame:
    """Share of near-failure units scoring strictly below the best-scoring normal unit. The
    normal maximum is a per-group aggregate joined back, not a cross join."""
    mx = rows.groupBy(*by).agg(F.max(F.when(F.col("label") == 0, F.col("score"))).alias("max_normal"))
    j = rows.join(mx, by)
    agg = j.groupBy(*by).agg(
        F.first("max_normal").alias("max_normal"),
        F.count_if((F.col("label") == 1) & (F.col("score") < F.col("max_normal"))).alias("overlapping"),
        F.count_if(F.col("label") == 1).alias("anomalous"),
    )
    return agg.withColumn("overlap_ratio", ratio(F.col("overlapping"), F.col("anomalous")))

