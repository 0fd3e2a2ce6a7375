"""Exact top k by inner product, with a uniform threshold in three phases.

The columns of all vectors are cut into groups, and a score is the sum of one local score per
group. Queries go out in blocks of bounded size; for each block:

1. Every task lists, per query and group, the rows with the best local scores and the least local
   score that it met. Adding up what these lists say about a row gives totals that are surely
   reached, and the k-th best of them is a safe cutoff for the whole score.
2. The cutoffs are broadcast with the block. A row whose total reaches the cutoff has at least one
   group in which its local score reaches an equal share of it, so rows without such an entry are out.
3. The missing local scores of the rows collected are added, which resolves their totals exactly,
   and the best k of every task are merged.

Local scores count from the least one in their group, so that none is negative. Components are
whole numbers and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import stored


@dataclass(frozen=True)
class TopScoreConfig:
    groups: int = 4
    query_block: int = 4096
    row_block: int = 4096
    partitions: int = 32
    scale: int = 1024


#: Queries whose scores against a block of rows are held at a time.
_STRIPE = 256


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """Columns id and vector: floor(scale * x) of every component x, of the rows that take part.

    Rows without an id, null vectors and those with null or non-finite components take no part. An
    id held by several rows stands for the smallest of their vectors. Components are held within
    2^26 in either direction, so that sums of up to 1,000 products fit in 63 bits.
    """
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = float(1 << 26)
    whole = F.transform(v, lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(-bound)), F.lit(bound))).cast("int"))
    return (vectors.where(F.col(id_column).isNotNull() & v.isNotNull() & finite)
            .groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(whole).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _exact(queries: np.ndarray, rows: np.ndarray) -> type:
    """Doubles where they hold every sum exactly, else whole numbers of 64 bits."""
    most = [float(np.abs(x).max(initial=0)) for x in (queries, rows)]
    return np.float64 if most[0] * most[1] * queries.shape[1] < 2**50 else np.int64


def _blocks(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray,
            config: TopScoreConfig) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
    """For blocks of rows and stripes of queries: the stripe, the rows' ids, the local scores of each group
    and where a row is the query itself."""
    for batch in batches:
        for first in range(0, len(batch), config.row_block):
            part = batch.slice(first, config.row_block)
            own, rows = part.column("id").to_numpy(), _matrix(part.column("vector"), queries.shape[1])
            kind = _exact(queries, rows)
            cuts = list(zip(np.array_split(queries.astype(kind), config.groups, axis=1),
                            np.array_split(rows.astype(kind), config.groups, axis=1)))
            for k in range(0, len(ids), _STRIPE):
                stripe = slice(k, min(k + _STRIPE, len(ids)))
                yield stripe, own, [q[stripe] @ r.T for q, r in cuts], ids[stripe, None] == own


def _lists(ids: np.ndarray, queries: np.ndarray, k: int, config: TopScoreConfig):
    """Phase 1: the best k local scores of each query and group among a task's rows, and the least one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.iinfo(np.int64).min
        best = np.full((config.groups, len(ids), k), low)
        rows = np.zeros((config.groups, len(ids), k), np.int64)
        least = np.full((config.groups, len(ids)), np.iinfo(np.int64).max)
        for stripe, own, local, itself in _blocks(batches, ids, queries, config):
            for g, scores in enumerate(local):
                scores = scores.astype(np.int64)
                least[g, stripe] = np.minimum(least[g, stripe], scores.min(axis=1))
                scores[itself] = low
                top = np.argpartition(scores, -k, axis=1)[:, -k:] if k < len(own) else np.tile(np.arange(len(own)), (len(scores), 1))
                both = np.concatenate([best[g, stripe], np.take_along_axis(scores, top, axis=1)], axis=1)
                who = np.concatenate([rows[g, stripe], own[top]], axis=1)
                keep = np.argpartition(both, -k, axis=1)[:, -k:]
                best[g, stripe] = np.take_along_axis(both, keep, axis=1)
                rows[g, stripe] = np.take_along_axis(who, keep, axis=1)
        if (best == low).all() and (least == np.iinfo(np.int64).max).all():
            return
        size = (best > low).sum(axis=2).ravel()
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        entries = pa.StructArray.from_arrays([pa.array(best[best > low]), pa.array(rows[best > low])], ["score", "id"])
        yield pa.record_batch([pa.array(np.tile(ids, config.groups)), pa.array(np.repeat(np.arange(config.groups), len(ids))),
                               pa.array(least.ravel()), pa.ListArray.from_arrays(offsets, entries)],
                              ["query_id", "part", "least", "best"])
    return run


def _cutoffs(lists: DataFrame, k: int, groups: int) -> DataFrame:
    """Per query: the least local score of each group, and the k-th best total that the lists prove."""
    merged = stored(lists.groupBy("query_id", "part").agg(
        F.min("least").alias("least"), F.slice(F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k).alias("best")))
    known = (merged.select("query_id", "least", F.explode("best").alias("b"))
             .groupBy("query_id", "b.id").agg(F.sum(F.col("b.score") - F.col("least")).alias("total")))
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("total")))
    cutoff = known.withColumn("n", nth).where(F.col("n") == k).select("query_id", F.col("total").alias("cutoff"))
    least = merged.groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "least"))).alias("least"))
    return least.join(cutoff, "query_id", "left").select(
        "query_id", "cutoff", *[F.col("least")[g].alias(f"least_{g}") for g in range(groups)])


def _resolve(ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, least: np.ndarray, k: int, config: TopScoreConfig):
    """Phases 2 and 3: collect rows with a sufficient entry, add their other local scores, keep the best k."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, who, total = (np.zeros(0, np.int64) for _ in range(3))
        bar = cutoff.copy()  # rises as better rows turn up
        for stripe, own, local, itself in _blocks(batches, ids, queries, config):
            share = -(-cutoff[stripe] // config.groups)
            sufficient = np.zeros(itself.shape, bool)
            for g, scores in enumerate(local):
                sufficient |= scores >= (least[stripe, g] + share)[:, None]
            totals = reduce(np.add, local)
            sufficient &= (totals >= (bar[stripe] + least[stripe].sum(axis=1))[:, None]) & ~itself
            i, j = np.nonzero(sufficient)
            if not len(i):
                continue
            q = np.concatenate([q, i + stripe.start])
            who, total = np.concatenate([who, own[j]]), np.concatenate([total, totals[i, j].astype(np.int64)])
            order = np.lexsort((who, -total, q))
            q, who, total = q[order], who[order], total[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            last = rank == k - 1
            bar[q[last]] = np.maximum(bar[q[last]], total[last] - least[q[last]].sum(axis=1))
            q, who, total = q[rank < k], who[rank < k], total[rank < k]
        yield pa.record_batch([pa.array(ids[q]), pa.array(who), pa.array(total)], ["query_id", "id", "score"])
    return run


def _search_block(rows: DataFrame, block: DataFrame, width: int, k: int, config: TopScoreConfig) -> DataFrame:
    asked = block.toArrow().combine_chunks()
    ids = asked.column("id").to_numpy()
    queries = _matrix(asked.column("vector").combine_chunks(), width)
    lists = rows.mapInArrow(_lists(ids, queries, k, config),
                            "query_id long, part long, least long, best array<struct<score:bigint,id:bigint>>")
    found = _cutoffs(lists, k, config.groups).toPandas().set_index("query_id").reindex(ids)
    cutoff = found["cutoff"].fillna(0).to_numpy(np.int64)  # fewer than k rows: every total reaches 0
    least = found.drop(columns="cutoff").fillna(0).to_numpy(np.int64)
    return stored(rows.mapInArrow(_resolve(ids, queries, cutoff, least, k, config), "query_id long, id long, score long"))


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 10, config: TopScoreConfig = TopScoreConfig()) -> DataFrame:
    """The k rows with the greatest inner product with each query, other than the query's own.

    `rows` and `queries` hold id and vector as `whole_vectors` makes them. Returns query_id, rank (from
    1), id and score; equal scores go to the smaller id. With fewer than k other rows a query gets
    all of them. Of two vectors, the shorter one counts as if it ended in zeros. Queries are collected and
    broadcast in blocks of about `query_block` vectors; every block is scored against all rows.
    """
    spark: SparkSession = rows.sparkSession
    ship_package(spark)
    rows = stored(rows.select("id", "vector").repartition(config.partitions, "id"))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    n = queries.count()
    if not n or not width:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    blocks = -(-n // config.query_block)
    queries = stored(queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")))
    results = [_search_block(rows, queries.where(F.col("block") == b).drop("block"), width, k, config) for b in range(blocks)]
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (reduce(DataFrame.unionAll, results).withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
