"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Vectors are dealt to shards of bounded size. In each shard a graph is grown in batches: a greedy
search from the middle of the shard proposes neighbours for every new vector, and pruning keeps a
neighbour only if no kept one is closer to it by a relaxed factor, which leaves edges in diverse
directions. Queries run a beam search in every shard and merge what the shards return.

All vectors are indexed. Equal vectors of a shard share a node, so large groups of copies neither
fill neighbour lists nor hide one another. Vectors that are null, all zero, or hold null or
non-finite components take no part, nor do rows without an id. The returned distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import stored


@dataclass(frozen=True)
class GraphConfig:
    shard_rows: int = 4096
    degree: int = 32
    beam: int = 96
    relax: float = 1.2
    query_block: int = 1024


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    d = x - y
    return np.einsum("...i,...i->...", d, d)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For all queries at once: (nodes, squared distances) of the best `beam` found, nearest first.

    edges: neighbours per node, -1 where there are fewer. Missing results are -1 at infinity.
    """
    n = len(queries)
    nodes = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    nodes[:, 0], far[:, 0] = start, _squared(queries, vectors[start])
    done = np.zeros((n, beam), bool)
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active] | (nodes[active] < 0), np.inf, far[active])
        pick = waiting.argmin(axis=1)
        going = np.isfinite(waiting[np.arange(len(active)), pick])
        active, pick = active[going], pick[going]
        if not len(active):
            break
        done[active, pick] = True
        near = edges[nodes[active, pick]]
        distance = np.where(near < 0, np.inf, _squared(vectors[near], queries[active][:, None]))
        distance[(near[:, :, None] == nodes[active][:, None]).any(axis=2)] = np.inf
        all_far = np.concatenate([far[active], distance], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, axis=1)
        nodes[active] = np.where(np.isinf(far[active]), -1, np.take_along_axis(np.concatenate([nodes[active], near], axis=1), order, axis=1))
        done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros_like(near, bool)], axis=1), order, axis=1)
    return nodes, far


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to `degree` neighbours for each point from its candidates (-1: none).

    The nearest candidate is kept and removes those to which it is closer, by the factor `relax`,
    than the point is; then the next nearest, and so on.
    """
    far = np.where((candidates < 0) | (candidates == points[:, None]), np.inf, _squared(vectors[candidates], vectors[points][:, None]))
    kept = np.full((len(points), degree), -1)
    rows = np.arange(len(points))
    for k in range(degree):
        best = far.argmin(axis=1)
        found = np.isfinite(far[rows, best])
        if not found.any():
            break
        chosen = candidates[rows, best]
        kept[found, k] = chosen[found]
        between = _squared(vectors[candidates], vectors[chosen][:, None])
        far[found[:, None] & (relax**2 * between <= far)] = np.inf
        far[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, config: GraphConfig) -> tuple[np.ndarray, int]:
    """(neighbours per node, start node) of distinct vectors."""
    n = len(vectors)
    edges = np.full((n, config.degree), -1)
    start = int(_squared(vectors, vectors.mean(axis=0)).argmin())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        new = order[done:done + min(done, 512)]
        found, _ = beam_search(vectors, edges, start, vectors[new], config.beam)
        edges[new] = robust_prune(vectors, new, found, config.degree, config.relax)
        source, target = np.repeat(new, config.degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), count.max()), -1)
        back[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        edges[touched] = robust_prune(vectors, touched, np.concatenate([edges[touched], back], axis=1), config.degree, config.relax)
        done += len(new)
    return edges, start


_GRAPH = "shard int, ids binary, members binary, vectors binary, edges binary, start int, width int"


def _build(config: GraphConfig):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        vectors = np.stack(table.column("vector").to_numpy())
        distinct, node = np.unique(vectors, axis=0, return_inverse=True)
        edges, start = build_graph(distinct.astype(np.float32), config)
        row = [key[0].as_py(), ids.tobytes(), node.astype(np.int64).tobytes(), distinct.tobytes(), edges.tobytes(), start, vectors.shape[1]]
        types = [pa.int32(), *[pa.binary()] * 4, pa.int32(), pa.int32()]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], ["shard", "ids", "members", "vectors", "edges", "start", "width"])
    return run


def _search(config: GraphConfig, k: int):
    def one(row: dict) -> pa.RecordBatch:
        width = row["width"]
        ids, node = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["members"], np.int64)
        vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
        queries = np.array(row["queries"], np.float64)
        asked = np.array(row["query_ids"], np.int64)
        found, _ = beam_search(vectors.astype(np.float32), np.frombuffer(row["edges"], np.int64).reshape(len(vectors), -1), row["start"],
                               queries.astype(np.float32), config.beam)
        by_node = np.argsort(node, kind="stable")  # ids ascend within a node
        first = np.searchsorted(node[by_node], np.arange(len(vectors)))
        size = np.minimum(np.bincount(node, minlength=len(vectors)), k + 1)
        out = []
        for q in range(len(asked)):
            nodes = found[q][found[q] >= 0]
            exact = np.sqrt(_squared(vectors[nodes], queries[q]))
            own = np.concatenate([ids[by_node[first[i]:first[i] + size[i]]] for i in nodes])
            score = np.repeat(exact, size[nodes])
            keep = own != asked[q]
            own, score = own[keep], score[keep]
            best = np.lexsort((own, score))[:k]
            out.append((np.full(len(best), asked[q]), own[best], score[best]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield one(batch.slice(i, 1).to_pylist()[0])
    return run


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns id and vector (doubles) of the rows that take part. Where lengths differ, shorter vectors
    count as if they ended in zeros."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.size(vector_column)
    least, most = vectors.where(F.col(vector_column).isNotNull()).agg(F.min(size), F.max(size)).first()
    full = v if least == most else F.concat(v, F.array_repeat(F.lit(0.0), F.lit(most) - size))
    return (vectors.where(F.col(id_column).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("id"), full.alias("vector")))


def build_index(rows: DataFrame, config: GraphConfig = GraphConfig()) -> DataFrame:
    """One graph per shard for a table of id and vector, written to the shared folder."""
    ship_package(rows.sparkSession)
    shards = max(1, -(-rows.count() // config.shard_rows))
    return stored(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                  .groupBy("shard").applyInArrow(_build(config), _GRAPH))


def search(index: DataFrame, queries: DataFrame, k: int = 10, config: GraphConfig = GraphConfig()) -> DataFrame:
    """The k nearest indexed rows of each query row (id, vector), other than itself.

    Queries travel in blocks, and every block visits every shard. Each visit carries its block, so visits
    are shuffled to the shards; a broadcast would pass all of them through the driver. Returns query_id, rank (from 1),
    id and score, the Euclidean distance; equal distances go to the smaller id.
    """
    blocks = -(-max(queries.count(), 1) // config.query_block)
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
              .groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("q")))
    shards = F.sequence(F.lit(0), F.lit(index.agg(F.max("shard")).first()[0] or 0))
    visits = packed.select(F.explode(shards).alias("shard"), F.col("q.id").alias("query_ids"), F.col("q.vector").alias("queries"))
    found = (index.join(visits.hint("merge"), "shard").repartition("shard", F.xxhash64("query_ids"))
             .mapInArrow(_search(config, k), "query_id long, id long, score double"))
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", nearest).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
