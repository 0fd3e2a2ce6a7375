"""Ordered per-unit series with row frames, without putting a whole long unit into one task.

Row-frame operators (previous reading, trailing mean, sliding window) need each unit's rows in
cycle order. Partitioning by unit alone sends a unit to one task, and one unit may hold a
large share of all readings. Instead rows are partitioned by (unit, segment), a segment being a
fixed range of ``segment_cycles`` cycle values, and each segment also receives the rows of
earlier segments that its first rows look back on ("halo" rows). Frames are evaluated per
segment and halo rows are dropped afterwards, so the result equals a per-unit window exactly.

Gaps in ``cycle`` make the row count of a cycle range unknown in advance. A small aggregate,
rows per (unit, segment) and rows in each segment's last ``tail_cycles`` cycles, says
for every segment which earlier segments feed it and whether their tail suffices. Only units
spanning more than one segment appear in that plan, so it is tiny and is broadcast after its
size is checked; beyond the limit it is joined normally. Units that fit in one segment (all of
them, usually) need no plan at all, which one small aggregate establishes first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
HALO = "_halo"
_CHUNK = "_chunk"


@dataclass(frozen=True)
class SeriesLayout:
    key: str = "unit"
    order: str = "cycle"
    segment_cycles: int = 8192
    tail_cycles: int = 256
    broadcast_limit: int = 500_000
    partitions: int | None = None  # how many partitions the segments lie in; the session's number if not set

    def ordered(self) -> Window:
        """One unit's segment in cycle order, no frame (for lag and ranking functions)."""
        return Window.partitionBy(self.key, SEG).orderBy(self.order)

    def window(self, lo: int, hi: int = 0) -> Window:
        """Row frame ``lo`` .. ``hi`` over one unit's segment in cycle order."""
        return self.ordered().rowsBetween(lo, hi)

    def _halo_plan(self, d: DataFrame, lookback: int) -> DataFrame:
        key, order = self.key, self.order
        tail_start = (F.col(_CHUNK) + 1) * self.segment_cycles - self.tail_cycles
        s = d.groupBy(key, _CHUNK).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(order) >= tail_start).alias("nt"),
        )
        multi = (s.groupBy(key).agg(F.count(F.lit(1)).alias("segments"))
                 .where(F.col("segments") > 1).select(key))
        s = s.join(multi, key, "left_semi")
        w = Window.partitionBy(key).orderBy(_CHUNK)
        s = (s.withColumn("idx", F.row_number().over(w))
             .withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("cum") - F.col("n")))
        # For target segment k, the first row it needs is at position before_k - lookback + 1;
        # find the segment holding that position by sorting segment starts and queries together.
        starts = s.select(key, (F.col("before") + 1).alias("pos"), F.lit(0).alias("kind"),
                          F.col("idx").alias("src"), F.lit(None).cast("int").alias("tgt"))
        queries = s.where(F.col("idx") > 1).select(
            key, F.greatest(F.col("before") - lookback + 1, F.lit(1)).alias("pos"),
            F.lit(1).alias("kind"), F.lit(None).cast("int").alias("src"), F.col("idx").alias("tgt"))
        wu = (Window.partitionBy(key).orderBy("pos", "kind")
              .rowsBetween(Window.unboundedPreceding, 0))
        first = (starts.unionByName(queries)
                 .withColumn("first_src", F.last("src", ignorenulls=True).over(wu))
                 .where(F.col("kind") == 1)
                 .select(key, "tgt", "first_src"))
        pairs = first.select(key, "tgt", F.explode(F.sequence("first_src", F.col("tgt") - 1)).alias("src"))
        src = s.select(key, F.col("idx").alias("src"), F.col(_CHUNK).alias("src_chunk"),
                       F.col("n").alias("src_n"), F.col("nt").alias("src_nt"), F.col("cum").alias("src_cum"))
        tgt = s.select(key, F.col("idx").alias("tgt"), F.col(_CHUNK).alias("tgt_chunk"),
                       F.col("before").alias("tgt_before"))
        p = pairs.join(src, [key, "src"]).join(tgt, [key, "tgt"])
        needed = F.least(F.col("src_n"), F.col("src_cum") - F.col("tgt_before") + lookback)
        return (p.select(key, F.col("src_chunk").alias(_CHUNK),
                         F.struct(F.col("tgt_chunk").alias("seg"), (needed > F.col("src_nt")).alias("whole")).alias("t"))
                .groupBy(key, _CHUNK).agg(F.collect_list("t").alias("_targets")))

    def segmented(self, df: DataFrame, lookback: int) -> DataFrame:
        """Rows tagged with their segment, plus halo copies of the ``lookback`` rows that precede
        each segment (``_halo`` true). Evaluate frames over ``window()``, then drop halo rows."""
        out = self._tagged(df, lookback)
        return out.repartition(self.partitions, self.key, SEG) if self.partitions else out

    def _tagged(self, df: DataFrame, lookback: int) -> DataFrame:
        d = df.withColumn(_CHUNK, F.floor(F.col(self.order) / F.lit(self.segment_cycles)).cast("long"))
        plain = d.withColumn(SEG, F.col(_CHUNK)).withColumn(HALO, F.lit(False)).drop(_CHUNK)
        if lookback <= 0:
            return plain
        # Units spanning several segments: at most rows / segment_cycles of them, usually none.
        spans = (d.groupBy(self.key).agg(F.min(_CHUNK).alias("_lo"), F.max(_CHUNK).alias("_hi"))
                 .where(F.col("_hi") > F.col("_lo")).select(self.key))
        long_units = spans.limit(self.broadcast_limit + 1).collect()
        if not long_units:
            return plain
        spark = df.sparkSession
        plan = None
        if len(long_units) <= self.broadcast_limit:
            units = F.broadcast(spark.createDataFrame(long_units, spans.schema))
            tail_start = (F.col(_CHUNK) + 1) * self.segment_cycles - self.tail_cycles
            counts = (d.join(units, self.key, "left_semi").groupBy(self.key, _CHUNK)
                      .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(self.order) >= tail_start).alias("nt"))
                      .limit(self.broadcast_limit + 1).collect())
            if len(counts) <= self.broadcast_limit:
                schema = f"{self.key} {dict(d.dtypes)[self.key]}, {_CHUNK} bigint, " \
                         "_targets array<struct<seg:bigint,whole:boolean>>"
                rows = halo_targets([(r[self.key], r[_CHUNK], r["n"], r["nt"]) for r in counts], lookback)
                plan = F.broadcast(spark.createDataFrame(rows, schema))
        if plan is None:
            plan = self._halo_plan(d, lookback)
        tail_start = (F.col(_CHUNK) + 1) * self.segment_cycles - self.tail_cycles
        j = d.join(plan, [self.key, _CHUNK], "left")
        own = F.array(F.struct(F.col(_CHUNK).alias("seg"), F.lit(False).alias("halo")))
        sent = F.transform(
            F.filter(F.coalesce(F.col("_targets"), F.array().cast("array<struct<seg:bigint,whole:boolean>>")),
                     lambda t: t["whole"] | (F.col(self.order) >= tail_start)),
            lambda t: F.struct(t["seg"].alias("seg"), F.lit(True).alias("halo")),
        )
        out = j.withColumn("_copy", F.explode(F.concat(own, sent)))
        return (out.withColumn(SEG, F.col("_copy.seg")).withColumn(HALO, F.col("_copy.halo"))
                .drop("_copy", "_targets", _CHUNK))


def halo_targets(counts: list[tuple], lookback: int) -> list[tuple]:
    """The halo plan from per-segment counts ``(key, segment, rows, tail rows)`` of units that
    span several segments (a bounded summary, a few entries per long unit): for each source
    segment, the later segments it feeds and whether they need all of its rows or its tail."""
    by_key: dict = {}
    for key, seg, n, nt in counts:
        by_key.setdefault(key, []).append((seg, n, nt))
    out = []
    for key, segs in by_key.items():
        segs.sort()
        cum, total = [], 0
        for _seg, n, _nt in segs:
            total += n
            cum.append(total)
        targets: dict[int, list] = {}
        for k in range(1, len(segs)):
            before = cum[k] - segs[k][1]
            first_needed = max(before - lookback + 1, 1)
            j = k - 1
            while j >= 0 and cum[j] >= first_needed:
                needed = min(segs[j][1], cum[j] - before + lookback)
                targets.setdefault(j, []).append((segs[k][0], needed > segs[j][2]))
                j -= 1
        out += [(key, segs[j][0], t) for j, t in targets.items()]
    return out


DEFAULT_LAYOUT = SeriesLayout()


def with_frames(df: DataFrame, columns: dict[str, Column], lookback: int,
                layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add window-derived columns whose frames reach at most ``lookback`` rows back.

    ``columns`` maps output names to expressions that use ``layout.window(...)`` frames; they
    are evaluated on the segmented layout and the halo copies are removed afterwards."""
    seg = layout.segmented(df, lookback)
    return seg.withColumns(columns).where(~F.col(HALO)).drop(SEG, HALO)
