"""The telemetry feed: validation, deduplication and the clean reading table.

A reading is keyed by (unit, cycle). The feed repeats rows (replays), resends corrected rows
later, and sometimes has no cycle. Cleaning keeps, for each key, the row with the latest
``ingested_at``; exact replays count once; when different rows share the latest arrival time
the key is ambiguous and is quarantined rather than guessed.

The rule is written as one grouped aggregate whose partial state is mergeable: per key the
latest arrival time together with the smallest and the largest row at that time. Merging two
states is the same aggregate again, so a batch run, an incremental merge of later batches and
a streaming state store all give the same table. Readings are few per key, so they are first
brought together by unit and range of cycles, one copy of each, and merged where they then lie. The
clean table keeps that order: a file holds whole units, and what is later summed up per unit
shrinks before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions import nan_to_null
from wearwatch.schema import CLEAN_COLUMNS, MEASURES, READINGS_SCHEMA

PAYLOAD = ["fd_id", "split", *MEASURES]
STATE_COLUMNS = ["unit", "cycle", "t", "lo", "hi", "ingested_at"]
SEGMENT_CYCLES = 4096


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The raw reading feed as received (a parquet table)."""
    return spark.read.parquet(path)


def normalise(readings: DataFrame) -> DataFrame:
    """Typed columns with NaN turned to NULL; the row shape of the clean table."""
    cols = [
        F.col("unit").cast("long").alias("unit"),
        F.col("cycle").cast("long").alias("cycle"),
        F.col("fd_id").cast("int").alias("fd_id"),
        F.col("split").cast("string").alias("split"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in MEASURES],
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    ]
    return readings.select(*cols)


def null_cycle_rows(readings: DataFrame) -> DataFrame:
    """Readings that cannot be placed in a series because their cycle is missing."""
    return normalise(readings).where(F.col("cycle").isNull())


def _payload() -> Column:
    return F.struct(*[F.col(c) for c in PAYLOAD])


def to_state(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One merge state per normalised row: its arrival time and itself as both extremes."""
    t = F.unix_micros(F.col("ingested_at"))
    return rows.where(F.col("cycle").isNotNull()).select(
        "unit", "cycle", t.alias("t"), _payload().alias("lo"), _payload().alias("hi"),
        F.col("ingested_at"), *by,
    )


def cycle_segment(segment_cycles: int = SEGMENT_CYCLES) -> Column:
    """The range of cycles a reading lies in, so that a unit with very many readings can be split."""
    return F.floor(F.col("cycle") / segment_cycles)


def merge_states(states: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine merge states per (unit, cycle): latest arrival time, and the smallest and largest
    row seen at that time. ``by`` names further columns to keep apart, such as the moment at which
    the table is viewed."""
    return _merged(states, F.col("t"), F.col("lo"), F.col("hi"), by)


def merge_rows(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The merge states of normalised rows. Where the rows are already partitioned by columns among
    unit, cycle and ``by``, they are merged in place."""
    return _merged(rows.where(F.col("cycle").isNotNull()), F.unix_micros(F.col("ingested_at")), _payload(), _payload(), by)


def _merged(df: DataFrame, t: Column, lo: Column, hi: Column, by: tuple[str, ...]) -> DataFrame:
    """``lo`` is found as the minimum of (-time, row), ``hi`` as the maximum of (time, row), so both
    are one pass of ordinary min/max aggregation."""
    agg = df.groupBy("unit", "cycle", *by).agg(
        F.max(F.struct(t.alias("t"), hi.alias("hi"), F.col("ingested_at"))).alias("_hi"),
        F.min(F.struct((-t).alias("nt"), lo.alias("lo"))).alias("_lo"),
    )
    return agg.select(
        "unit", "cycle",
        F.col("_hi.t").alias("t"),
        F.col("_lo.lo").alias("lo"),
        F.col("_hi.hi").alias("hi"),
        F.col("_hi.ingested_at").alias("ingested_at"), *by,
    )


def states_as_of(arrived: DataFrame, period: str, periods: list) -> DataFrame:
    """What the table held at the end of each of ``periods``: merge states (with ``period`` as a
    further column) from those of the readings that arrived in each period.

    A key has few such states. They are brought together once, and each period merges those up to its
    end by the rule of ``merge_states``, within the row."""
    each = F.struct(period, "t", "lo", "hi", "ingested_at")
    keys = [c for c in arrived.columns if c not in (period, "t", "lo", "hi", "ingested_at")]
    held = arrived.groupBy(*keys).agg(F.collect_list(each).alias("_all"), F.min(period).alias("_first"))
    later = F.filter(F.array(*[F.lit(p) for p in periods]), lambda p: p >= F.col("_first"))
    until = F.filter("_all", lambda s: s[period] <= F.col(period))
    last = F.array_max(F.transform(until, lambda s: F.struct(s["t"].alias("t"), s["hi"].alias("hi"), s["ingested_at"].alias("ingested_at"))))
    least = F.array_min(F.transform(until, lambda s: F.struct((-s["t"]).alias("nt"), s["lo"].alias("lo"))))
    return (held.withColumn(period, F.explode(later)).select(*keys, period, last.alias("_hi"), least.alias("_lo"))
            .select(*keys, period, "_hi.t", "_lo.lo", "_hi.hi", "_hi.ingested_at"))


def state_to_clean(states: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unambiguous keys as clean rows (all 29 columns)."""
    ok = states.where(F.col("lo").eqNullSafe(F.col("hi")))
    return ok.select(
        "unit", "cycle", *[F.col(f"hi.{c}").alias(c) for c in PAYLOAD], "ingested_at", *by
    ).select(*CLEAN_COLUMNS, *by)


def state_conflicts(states: DataFrame) -> DataFrame:
    """Keys whose latest arrival time holds two different rows."""
    return states.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "unit", "cycle", F.col("hi.fd_id").alias("fd_id"), F.col("hi.split").alias("split"),
        "ingested_at", F.lit("tied_conflicting_rows").alias("reason"),
    )


def clean_readings(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """One current reading per (unit, cycle): latest arrival wins, replays count once, NaN is
    NULL, rows without a cycle and keys with tied conflicting rows are left out.

    Merging sorts each partition. ``partitions`` keeps them small where the session's number of
    shuffle partitions is too low for the feed."""
    rows = normalise(readings).where(F.col("cycle").isNotNull()).withColumn("_segment", cycle_segment())
    by = ("unit", "_segment")
    placed = rows.repartition(partitions, *by) if partitions else rows.repartition(*by)
    return state_to_clean(merge_rows(placed, ("_segment",)))


def quarantine(readings: DataFrame) -> DataFrame:
    """Everything cleaning leaves out, with a reason: null-cycle rows and tied keys."""
    n = normalise(readings)
    nulls = n.where(F.col("cycle").isNull()).select(
        "unit", "cycle", "fd_id", "split", "ingested_at", F.lit("null_cycle").alias("reason")
    )
    return nulls.unionByName(state_conflicts(merge_rows(n)))


@dataclass
class CleanTable:
    """The clean reading table, kept up to date by merging batches of raw readings.

    Readings lie in buckets by unit and range of cycles, so a unit with very many readings spreads over
    all of them. A merge reads and writes the buckets that its batch touches. ``data/v=<n>`` holds the
    buckets that merge n wrote, and ``versions/v=<n>`` lists for every bucket the merge that wrote it
    last, so files of other buckets stay as they are. That list is written last: a merge that
    dies half way leaves the previous version in place and runs again under the next free number.

    Buckets hold merge states rather than the winning rows alone. That makes later batches merge
    exactly: a quarantined key is released when a later row arrives. The smallest row of a state is
    stored only where it differs from the largest. Readings without a cycle go to
    ``without_cycle/v=<n>``.
    """

    root: str
    buckets: int = 256
    segment_cycles: int = SEGMENT_CYCLES

    def _numbers(self, spark: SparkSession, part: str, complete: bool) -> list[int]:
        """Numbers of the merges under ``part``; half-written ones only if asked for."""
        make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = make(f"{self.root}/{part}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith("v=")]
        return sorted(int(p.getName()[2:]) for p in found if not complete or fs.exists(make(p, "_SUCCESS")))

    def _placed(self, spark: SparkSession) -> dict[int, int]:
        """The merge that wrote each bucket last (at most one entry per bucket)."""
        versions = self._numbers(spark, "versions", complete=True)
        if not versions:
            return {}
        return {r["bucket"]: r["merge"] for r in spark.read.parquet(f"{self.root}/versions/v={versions[-1]}").collect()}

    def _read(self, spark: SparkSession, placed: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/data/v={n}/bucket={b}" for b, n in sorted(placed.items())]
        if not paths:
            return None
        return spark.read.parquet(*paths).withColumn("lo", F.coalesce("lo", "hi")).select(*STATE_COLUMNS)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("unit", cycle_segment(self.segment_cycles)), F.lit(self.buckets)).cast("int").alias("bucket")

    def merge(self, spark: SparkSession, batch: DataFrame) -> int:
        """Merge a batch of raw readings; returns the new version number."""
        rows = normalise(batch)
        placed_rows = rows.where(F.col("cycle").isNotNull()).withColumn("bucket", self._bucket())
        touched = [r["bucket"] for r in placed_rows.select("bucket").distinct().collect()]
        taken = self._numbers(spark, "data", complete=False) + self._numbers(spark, "versions", complete=False)
        version = max(taken, default=-1) + 1
        placed = self._placed(spark)
        current = self._read(spark, {b: n for b, n in placed.items() if b in touched})
        states = merge_rows(placed_rows.repartition("bucket"), ("bucket",))
        if current is not None:
            both = current.withColumn("bucket", self._bucket()).unionByName(states)
            states = merge_states(both.repartition("bucket"), ("bucket",))
        (states.withColumn("lo", F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.col("lo")))
         .write.partitionBy("bucket").parquet(f"{self.root}/data/v={version}"))
        rows.where(F.col("cycle").isNull()).write.mode("overwrite").parquet(f"{self.root}/without_cycle/v={version}")
        listed = sorted((placed | dict.fromkeys(touched, version)).items())
        spark.createDataFrame(listed, "bucket int, merge int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/versions/v={version}")
        return version

    def clean(self, spark: SparkSession) -> DataFrame:
        """One current reading per unit and cycle."""
        return state_to_clean(self._states(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Keys whose latest rows conflict, and readings without a cycle, with the reason."""
        done = self._numbers(spark, "versions", complete=True)
        lost = spark.read.parquet(*[f"{self.root}/without_cycle/v={n}" for n in done])
        return state_conflicts(self._states(spark)).unionByName(
            lost.select("unit", "cycle", "fd_id", "split", "ingested_at", F.lit("null_cycle").alias("reason")))

    def _states(self, spark: SparkSession) -> DataFrame:
        if not self._numbers(spark, "versions", complete=True):
            raise FileNotFoundError(f"no clean table version under {self.root}")
        states = self._read(spark, self._placed(spark))
        return to_state(spark.createDataFrame([], READINGS_SCHEMA)) if states is None else states
