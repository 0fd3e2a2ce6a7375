"""Near-duplicate documents: an exact similarity join on word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at least `percent`. The
join finds every such link or proves it unneeded for the components, without comparing all pairs:

1. Documents with equal sets form a class, and one of them stands for it.
2. N-grams are ordered rare ones first. Two sets of that similarity share one of the first few
   n-grams of both, so documents meet only under those keys. One whose neighbours there, by set
   size, are too small and too large to link with it can link with nothing under that key.
3. Under each key, documents are first compared with one centre there, in a few rounds with
   other centres. That settles large groups of near copies in few comparisons each.
4. Keys where several components still meet are cut into tiles of bounded size, by set size. Within
   a tile, hashed bitmaps bound the overlap of two sets from above, and only pairs from different
   components that could reach the similarity go on.
5. What remains is decided by intersecting the sorted arrays of n-grams.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer words
than an n-gram has its whole word sequence as its one element; null and blank texts have none and
link with nothing. A null id has no component. Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.components import components
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import briefly_stored, stored
from wearwatch.llm.workers import lean

#: Occurrences of n-grams are counted in so many slots, sent in so many slices.
_SLOT_BITS, _SLICES = 19, 32

#: Documents per block of a tile, and 64-bit words per bitmap.
_BLOCK, _BITMAP = 1024, 8

#: Rounds in which each key's documents are compared with one centre.
_STAR_ROUNDS = 3

#: Sets of more than so many elements fill that bitmap; they are compared by a wider one as well.
_WIDE_FROM, _WIDE = 384, 128


@dataclass(frozen=True)
class JoinConfig:
    words: int = 5
    percent: int = 80

    def prefix(self, n: np.ndarray) -> np.ndarray:
        """How many of a set's first elements a similar set must share one of."""
        return np.where(n > 0, n + self.percent * n // -100 + 1, 0)


def ngrams(block: tb.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word n-gram in a block."""
    w = tb.words(block)
    word = tb.Hashes(tb.LOWER[block.data]).of(w.starts, w.ends)
    n_words = tb.counts(w.text, len(block))
    first = np.cumsum(n_words) - n_words

    def combined(i: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(i), length, np.uint64)
        for k in range(length):
            out = tb.mix(out * np.uint64(3) + word[i + k])
        return out

    i = np.flatnonzero(tb.following(w.text, words))
    texts, hashes = [w.text[i]], [combined(i, words)]
    for length in range(1, words):
        short = np.flatnonzero(n_words == length)
        texts.append(short)
        hashes.append(combined(first[short], length))
    return np.concatenate(texts), np.concatenate(hashes)


def _frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """A coarse frequency class for each slot of n-grams, from counts over all documents."""
    size = (1 << _SLOT_BITS) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                slot = ngrams(block, words)[1] >> np.uint64(64 - _SLOT_BITS)
                total += np.bincount(slot.astype(np.int64), minlength=1 << _SLOT_BITS)
        if total.any():
            yield pa.record_batch([pa.array(range(_SLICES), pa.int32()),
                                   pa.array([x.tobytes() for x in np.split(total, _SLICES)], pa.binary())],
                                  ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                  ["slice", "counts"])

    schema = "slice int, counts binary"
    slices = docs.select("text").mapInArrow(lean(count), schema).repartition(_SLICES, "slice").mapInArrow(lean(add), schema).collect()
    total = np.zeros(1 << _SLOT_BITS)
    for row in slices:
        total[row.slice * size:(row.slice + 1) * size] += np.frombuffer(row.counts, np.int64)
    # Rare n-grams fill all slots alike; a common one shows by what its slot has beyond their spread.
    usual = max(np.median(total), 1.0)
    return np.clip(2 * np.log2(np.maximum((total - usual) / np.sqrt(usual), 1)), 0, 63).astype(np.uint8)


def _ordered_sets(block: tb.Block, words: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(elements of every text's set, rare ones first; where each text's set starts and the end)"""
    text, h = ngrams(block, words)
    rank = classes[(h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)].astype(np.uint64)
    key = (rank << np.uint64(58)) | (tb.mix(h) >> np.uint64(6))
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def _signatures(docs: DataFrame, config: JoinConfig, classes: np.ndarray) -> DataFrame:
    """Per document: set size, two hashes of the set, its bitmap and its first elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                key, bounds = _ordered_sets(block, config.words, classes)
                n = np.diff(bounds)
                padded = np.append(key, np.uint64(0))
                filled = n > 0
                sums = [np.where(filled, np.add.reduceat(f(padded), bounds[:-1]), 0).astype(np.int64)
                        for f in (lambda x: x * np.uint64(0x9E3779B97F4A7C15), tb.mix)]
                maps = _bitmaps(np.repeat(np.arange(len(block)), n), key, len(block), _BITMAP).view(np.int64).reshape(-1)
                prefix = config.prefix(n)
                at = lambda ends: pa.array(np.concatenate([[0], ends]), pa.int32())
                yield pa.record_batch(
                    [batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()), pa.array(n), *map(pa.array, sums),
                     pa.ListArray.from_arrays(at(np.arange(1, len(block) + 1) * _BITMAP), pa.array(maps)),
                     pa.ListArray.from_arrays(at(np.cumsum(prefix)), pa.array(key[tb.gather(bounds[:-1], prefix)].view(np.int64)))],
                    ["doc_id", "n", "s1", "s2", "bits", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        lean(run), "doc_id long, n long, s1 long, s2 long, bits array<long>, prefix array<long>")


def _bitmaps(text: np.ndarray, key: np.ndarray, n: int, words: int) -> np.ndarray:
    """Per text, `words` 64-bit words in which every element flips one bit."""
    bits = np.zeros((n, 64 * words), np.uint8)
    slot = tb.mix(key) >> np.uint64(64 - (64 * words).bit_length() + 1)
    np.bitwise_xor.at(bits, (text, slot.astype(np.int64)), 1)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def _could_link(n_a: Column, n_b: Column, bits_a: Column, bits_b: Column, percent: int) -> Column:
    """Whether the overlap's upper bound from the bitmaps still allows the similarity."""
    apart = F.aggregate(F.zip_with(bits_a, bits_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return 100 * (n_a + n_b - apart) >= percent * (n_a + n_b + apart)


def _arrays(docs: DataFrame, ids: DataFrame, config: JoinConfig, classes: np.ndarray, wide: bool) -> DataFrame:
    """(id, n, data) of the documents in `ids`: the sorted set, or a wide bitmap of each large set."""

    def data(key: np.ndarray) -> bytes:
        if not wide:
            return key.tobytes()
        return _bitmaps(np.zeros(len(key), np.int64), key, 1, _WIDE).tobytes() if len(key) > _WIDE_FROM else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                key, bounds = _ordered_sets(block, config.words, classes)
                yield pa.record_batch([batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()), pa.array(np.diff(bounds)),
                                       pa.array([data(x) for x in np.split(key, bounds[1:-1])], pa.binary())], ["id", "n", "data"])

    rows = docs.select("doc_id", "text").join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    return rows.mapInArrow(lean(run), "id long, n long, data binary")


def _verified(pairs: DataFrame, docs: DataFrame, config: JoinConfig, classes: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity.

    Sets travel only for pairs that the wide bitmaps leave open.
    """

    def possible(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        total, out = n_a.to_numpy() + n_b.to_numpy(), np.ones(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if len(x) and len(y):
                apart = int(np.bitwise_count(x ^ y).sum(dtype=np.int64))
                out[i] = 100 * (total[i] - apart) >= config.percent * (total[i] + apart)
        return pa.array(out)

    def alike(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        total, out = n_a.to_numpy() + n_b.to_numpy(), np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            both = len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
            out[i] = 100 * both >= config.percent * (total[i] - both)
        return pa.array(out)

    for test, wide in ((possible, True), (alike, False)):
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        with briefly_stored(_arrays(docs, ids, config, classes, wide)) as held:
            a, b = (held.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("data").alias(f"data_{k}")) for k in "ab")
            pairs = stored(pairs.join(a, "a").join(b, "b")
                           .where(F.arrow_udf(test, "boolean")("n_a", "n_b", "data_a", "data_b")).select("a", "b"))
    return pairs


def _labelled(met: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows of a key with the component each document is in so far."""
    if known is None:
        return met.withColumn("component", F.col("id"))
    return met.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _stars(met: DataFrame, known: DataFrame | None, sets: DataFrame, percent: int, number: int) -> DataFrame:
    """Candidate pairs of each key's centre with the documents there that it isn't linked with yet.

    A text with many copies is likely the original of its near copies, so it is the first centre;
    later rounds try other documents.
    """
    rows = _labelled(met, known)
    first = F.lit(0) if number else F.col("copies")
    centres = rows.groupBy("key").agg(F.max(F.struct(first, F.xxhash64("id", F.lit(number)), "id", "n", "component")).alias("centre"))
    sizes = (F.least("n", "centre.n"), F.greatest("n", "centre.n"))
    pairs = (rows.join(centres, "key").where((F.col("component") != F.col("centre.component")) & (100 * sizes[0] >= percent * sizes[1]))
             .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())
    a, b = (sets.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}")) for k in "ab")
    return stored(pairs.join(a, "a").join(b, "b").where(
        _could_link(F.col("n_a"), F.col("n_b"), F.col("bits_a"), F.col("bits_b"), percent)).select("a", "b"))


def _tile_pairs(percent: int):
    """Candidate pairs within tiles: different components, sizes and bitmaps that allow a link."""

    def pairs(tile: dict[str, np.ndarray]) -> np.ndarray:
        n, component, block = tile["n"], tile["component"], tile["block"]
        out = []
        for i in range(len(n) - 1):
            j = np.arange(i + 1, len(n))
            j = j[(component[j] != component[i]) & (100 * np.minimum(n[j], n[i]) >= percent * np.maximum(n[j], n[i]))
                  & ((block[j] != block[i]) | (tile["low"][j] == tile["high"][j]))]
            if len(j):
                apart = np.bitwise_count(tile["bits"][j] ^ tile["bits"][i]).sum(axis=1, dtype=np.int64)
                j = j[100 * (n[j] + n[i] - apart) >= percent * (n[j] + n[i] + apart)]
                out.append(np.stack([np.full(len(j), tile["id"][i]), tile["id"][j]]))
        return np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ("key", "low", "high", "block", "id", "n", "component"), None
        for batch in _with_end(batches):
            rows = held
            if batch is not None:
                new = {k: batch.column(k).to_numpy().astype(np.int64) for k in names}
                new["bits"] = batch.column("bits").flatten().to_numpy().view(np.uint64).reshape(-1, _BITMAP)
                rows = new if held is None else {k: np.concatenate([held[k], new[k]]) for k in new}
            if rows is None or not len(rows["key"]):
                continue
            edge = np.flatnonzero(np.any([np.diff(rows[k]) != 0 for k in ("key", "low", "high")], axis=0)) + 1
            bounds = np.concatenate([[0], edge, [len(rows["key"])] if batch is None else []]).astype(int)
            found = [pairs({k: v[a:b] for k, v in rows.items()}) for a, b in zip(bounds[:-1], bounds[1:])]
            held = {k: v[bounds[-1]:] for k, v in rows.items()}
            if found:
                a, b = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, config: JoinConfig = JoinConfig()) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    component_id is the smallest id that links can reach from the document, itself included.
    """
    ship_package(docs.sparkSession)
    classes = _frequency_classes(docs, config.words)
    every = stored(_signatures(docs, config, classes))
    groups = stored(every.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "s1", "s2").agg(
        F.min(F.struct("doc_id", "bits", "prefix")).alias("first"), F.count("*").alias("copies"))
        .select("n", "s1", "s2", "first.*", "copies"))
    sets = groups.select(F.col("doc_id").alias("id"), "n", "bits")

    by_size = Window.partitionBy("key").orderBy("n", "id")
    met = stored(groups.select(F.explode("prefix").alias("key"), F.col("doc_id").alias("id"), "n", "copies")
                 .withColumns({"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size)})
                 .where((100 * F.col("before") >= config.percent * F.col("n")) | (100 * F.col("n") >= config.percent * F.col("after")))
                 .drop("before", "after"))
    links = known = None
    for number in range(_STAR_ROUNDS):
        stars = _stars(met, known, sets, config.percent, number)
        found = _verified(stars, docs, config, classes)
        links = found if links is None else links.union(found)
        known = components(links).select(F.col("node").alias("id"), "component")

    open_rows = stored(_labelled(met, known))
    split = open_rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("rows"))
    split = split.where("x <> y").select("key", F.ceil(F.col("rows") / _BLOCK).cast("int").alias("blocks"))
    place = F.floor((F.row_number().over(by_size) - 1) / _BLOCK).cast("int")
    tiles = (open_rows.join(split, "key").withColumn("block", place)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .join(sets.select("id", "bits"), "id")
             .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "n", "id"))
    rest = stored(tiles.select("key", "low", "high", "block", "id", "n", "component", "bits")
                  .mapInArrow(lean(_tile_pairs(config.percent)), "a long, b long").distinct())
    reached = components(links.union(_verified(rest, docs, config, classes)))

    found = (groups.select("n", "s1", "s2", F.col("doc_id").alias("node")).join(reached, "node", "left")
             .select("n", "s1", "s2", F.coalesce("component", "node").alias("component_id")))
    return (every.select("doc_id", "n", "s1", "s2").join(found, ["n", "s1", "s2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
