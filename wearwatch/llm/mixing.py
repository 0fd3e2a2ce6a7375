"""Mix sources to target weights by entropy balancing.

Every source gets a share of the wanted words by its weight, but at most `max_copies` times its own
size; what a full source cannot take goes to the others by weight. Within a source, documents get
rates exp(tilt * size), at most `max_copies`: of all rates that meet the target, these stay closest
to one copy each in relative entropy. The tilt solves a convex problem of one unknown per source.
Newton steps find it, each a grouped sum over a table of how many documents have which size.

Rates become whole copies by rounding their running total, in order of size, so a source's words
stay near its target however skewed its sizes are. Copies depend on ids and sizes alone: reruns
agree. Everything is DataFrame expressions.

A null source is a source of its own, last in order. Documents without words keep one copy. Rows
with the same id are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.tables import stored

_WORD = r"[^\x20\x09-\x0D]+"

#: Documents of one source and size are numbered within this many parts, not all in one task.
_PARTS = 256

#: Starting points tried for the rounding of each source.
_PHASES = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Targets per source (columns src, source_size, ...) from a table of src, size, n.

    Sources are ordered by how soon they fill up; the first level that leaves the rest below their
    limits is the common one.
    """
    per_source = sizes.groupBy("src").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("n_sized"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(Window.orderBy("src")) - 1) % len(weights) + 1)
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy("full_at", "src")
    limit = F.col("source_size") * float(max_copies)
    return (per_source.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything)
                                  - F.sum("limit").over(filling) + F.col("limit"))
                        / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
            .withColumn("common", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "src", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.col("limit")))
            .select("src", "source_size", "target", "least",
                    (F.col("source_size") / F.col("n_sized")).alias("mean")))


def _tilts(sizes: DataFrame, targets: DataFrame, max_copies: int, steps: int, tolerance: float) -> DataFrame:
    """Add to `targets` the tilt at which each source's expected words meet its target.

    Newton steps on the logarithm of the expected words; a step that leaves the bracket known to
    hold the solution is replaced by halving it.
    """
    ratio = F.log(F.col("target") / F.col("source_size"))
    state = stored(targets.where("target > 0").withColumns({
        "tilt": F.lit(0.0), "low": F.least(F.lit(0.0), ratio * F.col("mean") / F.col("least")),
        "high": F.lit(float(max_copies)), "gap": F.lit(1.0)})
        .withColumn("high", F.log("high") * F.col("mean") / F.col("least")))
    x = F.col("size") / F.col("mean")
    rate = F.least(F.exp(F.col("tilt") * x), F.lit(float(max_copies)))
    for _ in range(steps):
        sums = (sizes.where("size > 0").join(state, "src").groupBy("src").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.when(rate < max_copies, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("slope")))
        gap = F.log(F.col("words") / F.col("target"))
        newton = F.col("tilt") - gap * F.col("words") / F.col("slope")
        state = stored(state.drop("gap").join(sums, "src").withColumn("gap", gap)
                       .withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
                       .withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
                       .withColumn("tilt", F.when(F.abs("gap") < tolerance, F.col("tilt"))
                                   .when((F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high")), newton)
                                   .otherwise((F.col("low") + F.col("high")) / 2))
                       .drop("words", "slope"))
        if (state.agg(F.max(F.abs("gap"))).first()[0] or 0.0) < tolerance:
            break
    return targets.join(state.select("src", "tilt"), "src", "left")


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_copies: int = 2, into: str = "mix", steps: int = 40, tolerance: float = 1e-6) -> DataFrame:
    """Add to each document how often the mix takes it.

    Sources in order of their names get the `weights`, repeating. The mix holds `share` times all
    words. `docs` keeps its rows and columns and gains the struct `into` (a column of that name is
    replaced): size, source_size, target and copies (0 to `max_copies`).
    """
    src = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    columns = [c for c in docs.columns if c.lower() != into.lower()]
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), src.alias("src"), size.cast("long").alias("size"),
                       F.xxhash64("doc_id").alias("order")).withColumn("part", F.pmod("order", F.lit(_PARTS)))
    cells = stored(rows.groupBy("src", "size", "part").agg(F.count("*").alias("n")))
    sizes = stored(cells.groupBy("src", "size").agg(F.sum("n").alias("n")))
    tilts = _tilts(sizes, source_targets(sizes, weights, share, max_copies), max_copies, steps, tolerance)

    x = F.col("size") / F.col("mean")
    rate = (F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), 0.0)
            .otherwise(F.least(F.exp(F.col("tilt") * x), F.lit(float(max_copies)))))
    by_size = Window.partitionBy("src").orderBy("size")
    rates = (sizes.join(tilts, "src").withColumn("rate", rate)
             .withColumn("end", F.sum(F.col("n") * F.col("rate")).over(by_size))
             .withColumn("start", F.col("end") - F.col("n") * F.col("rate")))
    words = [F.sum(F.col("size") * (F.floor(F.col("end") + k / _PHASES) - F.floor(F.col("start") + k / _PHASES)))
             for k in range(_PHASES)]
    phases = (rates.groupBy("src").agg(F.first("target").alias("target"), F.array(*words).alias("words"))
              .select("src", F.array_min(F.transform("words", lambda w, k: F.struct(
                  F.abs(w - F.col("target")).alias("off"), (k / _PHASES).alias("phase"))))["phase"].alias("phase")))
    before = F.sum("n").over(Window.partitionBy("src", "size").orderBy("part")) - F.col("n")
    placed = (cells.withColumn("before", before).drop("n")
              .join(rates.drop("n", "end", "mean", "least", "tilt").join(phases, "src"), ["src", "size"]))
    rank = F.row_number().over(Window.partitionBy("src", "size", "part").orderBy("order")) + F.col("before")
    at = F.col("start") + F.col("phase")
    copies = F.floor(at + F.col("rate") * F.col("rank")) - F.floor(at + F.col("rate") * (F.col("rank") - 1))
    return (rows.join(placed, ["src", "size", "part"]).withColumn("rank", rank)
            .withColumn("copies", F.least(F.greatest(copies, F.lit(0)), F.lit(max_copies)).cast("int"))
            .select("row.*", F.struct("size", "source_size", "target", "copies").alias(into)))
