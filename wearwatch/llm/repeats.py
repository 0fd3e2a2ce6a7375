"""Remove passages that occur more than once, found with suffix arrays.

A passage is any string of `length` bytes; every byte that a passage covers is removed if the
passage also starts anywhere else, in the same document or another. A suffix array over the whole
corpus would not fit a task, so texts are cut where equal passages are cut alike:

1. Of the short grams in a passage, the one with the smallest hash is its anchor. Neighbouring
   passages with one anchor form a piece. Equal passages lie in pieces with equal anchors.
2. Pieces whose anchor occurs once hold nothing repeated and go. Equal pieces are folded into one
   that remembers it has copies.
3. Pieces are grouped by anchor, and each group of them gets a suffix array. Suffixes not greater
   than their successor by first byte are sorted directly; the others follow from them in one scan
   over the buckets of first bytes. Neighbours with a common prefix of a whole passage are repeats.

Texts count as UTF-8 bytes and null texts as empty; texts shorter than a passage lose nothing. A
repeated row is another place where its passages start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import stored


@dataclass(frozen=True)
class RepeatConfig:
    length: int = 200
    gram: int = 40
    group_bytes: int = 1 << 20


def _slide_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def cut_pieces(block: tb.Block, config: RepeatConfig) -> dict[str, np.ndarray]:
    """Pieces of a block's texts: text, first passage (in bytes), passages, and two hashes."""
    if len(block.data) < config.length:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "n", "anchor", "content")}
    hashes = tb.Hashes(block.data)
    at = np.arange(len(block.data) - config.gram + 1)
    gram = hashes.of(at, at + config.gram)
    anchor = _slide_min((gram & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), config.length - config.gram + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    usable = np.maximum(block.sizes - config.length + 1, 0)
    passage = tb.gather(block.offsets[:-1], usable)
    text = np.repeat(np.arange(len(block)), usable)
    new = np.ones(len(passage), bool)
    new[1:] = (anchor[passage[1:]] != anchor[passage[:-1]]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    start, n = passage[first], np.diff(np.append(first, len(passage)))
    content = hashes.of(start, start + n + config.length - 1) if len(start) else np.zeros(0, np.uint64)
    return {"text": text[first], "start": start - block.offsets[text[first]], "n": n,
            "anchor": gram[anchor[start]].view(np.int64), "content": content.view(np.int64)}


def _direct_sort(at: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes by their first `length` bytes, eight at a time, among those still equal."""
    at = at.copy()
    slots, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for k in range(0, length, 8):
        if not len(slots):
            break
        key = words[at[slots] + k].astype(np.uint64)
        order = np.lexsort((key, group))
        at[slots], key = at[slots][order], key[order]
        new = np.ones(len(slots), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(slots)))
        tied = np.repeat(size > 1, size)
        slots, group = slots[tied], np.repeat(first, size)[tied]
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """The wanted suffixes of `data` in order of their first `length` bytes.

    wanted: booleans per position. A suffix whose first byte exceeds the next one follows from its
    successor, which is taken along where it isn't wanted itself. `data` ends in a byte that starts
    no wanted suffix.
    """
    direct = np.ones(len(data), bool)
    direct[:-1] = data[:-1] <= data[1:]
    needed = wanted.copy()
    source = np.flatnonzero(direct)
    induced = np.flatnonzero(wanted & ~direct)
    until = source[np.searchsorted(source, induced)]
    needed[until] = True
    span = until - induced
    needed[tb.gather(induced, span)] = True
    ordered = _direct_sort(np.flatnonzero(needed & direct), words, length)
    cuts = np.searchsorted(data[ordered], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        suffixes = np.concatenate([*buckets[byte], ordered[cuts[byte]:cuts[byte + 1]]])
        if not len(suffixes):
            continue
        out.append(suffixes)
        before = suffixes[suffixes > 0] - 1
        before = before[needed[before] & (data[before] > byte)]
        first = data[before]
        order = np.argsort(first, kind="stable")
        bounds = np.searchsorted(first[order], np.arange(byte + 1, 257))
        for value in np.unique(first).tolist():
            buckets[value].append(before[order[bounds[value - byte - 1]:bounds[value - byte]]])
    everything = np.concatenate(out) if out else np.zeros(0, np.int64)
    return everything[wanted[everything]]


def common_prefix(a: np.ndarray, b: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at a and b share their first `length` bytes (a multiple of 8)."""
    alike = np.arange(len(a))
    for k in range(0, length, 8):
        alike = alike[words[a[alike] + k] == words[b[alike] + k]]
    out = np.zeros(len(a), bool)
    out[alike] = True
    return out


def repeated_passages(texts: list[bytes], n: np.ndarray, copied: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its n passages occur elsewhere in these pieces or in a copy."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join([*texts, bytes(length + 8)]), np.uint8)
    words = np.ndarray((len(data) - 7,), ">u8", data.tobytes(), 0, (1,))
    first = np.cumsum(sizes) - sizes
    wanted = np.zeros(len(data), bool)
    places = tb.gather(first, n)
    wanted[places] = True
    order = suffix_order(data, wanted, words, length)
    same = common_prefix(order[1:], order[:-1], words, length)
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    owner = np.repeat(np.arange(len(texts)), n)
    from_copy = np.zeros(len(data), bool)
    from_copy[places[copied[owner]]] = True
    run = np.concatenate([[0], np.cumsum(~same)])  # equal passages, one of which lies in a copied piece
    marked = np.bincount(run, from_copy[order]) > 0 if len(order) else np.zeros(0, bool)
    repeated[order[marked[run]]] = True
    return np.split(repeated[places], np.cumsum(n)[:-1])


_PIECES = "key long, start int, n int, anchor long, content long"


def _pieces(config: RepeatConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                p = cut_pieces(block, config)
                yield pa.record_batch([batch.column("key").slice(block.first, len(block)).take(pa.array(p["text"])),
                                       pa.array(p["start"].astype(np.int32)), pa.array(p["n"].astype(np.int32)),
                                       pa.array(p["anchor"]), pa.array(p["content"])], ["key", "start", "n", "anchor", "content"])
    return run


def _excerpts(config: RepeatConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces in zip(batch.column("text").to_pylist(), batch.column("pieces").to_pylist(), strict=True):
                data = text.encode()
                yield pa.record_batch(
                    [pa.array([p["anchor"] for p in pieces], pa.int64()), pa.array([p["content"] for p in pieces], pa.int64()),
                     pa.array([p["n"] for p in pieces], pa.int32()), pa.array([p["copied"] for p in pieces], pa.bool_()),
                     pa.array([data[p["start"]:p["start"] + p["n"] + config.length - 1] for p in pieces], pa.binary())],
                    ["anchor", "content", "n", "copied", "bytes"])
    return run


def _find(config: RepeatConfig):
    """Repeated ranges of passages in each piece, from suffix arrays over whole anchor groups."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        n, copied = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        contents, starts, ends = [], [], []
        for row, mask in zip(rows, repeated_passages([r[4] for r in rows], n, copied, config.length), strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
            contents += [row[1]] * (len(edges) // 2)
            starts += edges[::2].tolist()
            ends += edges[1::2].tolist()
        return pa.record_batch([pa.array(contents, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                               ["content", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if size > config.group_bytes and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield solve(held)
    return run


def _removal(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data, removed, kept, at = (text or "").encode(), [], [], 0
                for r in sorted((r["from"], r["to"] + length - 1) for r in ranges or ()):
                    if removed and r[0] <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], r[1])
                    else:
                        removed.append(list(r))
                for a, b in removed:
                    kept.append(data[at:a])
                    at = b
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), [{"from": a, "to": b} for a, b in removed], hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])), pa.string()]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                  ["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])
    return run


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, removed (byte ranges) and kept_sha256."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    met = Window.partitionBy("anchor").orderBy("content")
    places = stored(rows.select("key", "text").mapInArrow(_pieces(config), _PIECES)
                    .withColumns({"before": F.lag("n").over(met), "after": F.lead("n").over(met)})
                    .where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after"))
    distinct = (places.groupBy("anchor", "content").agg(F.min(F.struct("key", "start", "n")).alias("p"), (F.count("*") > 1).alias("copied"))
                .select("p.key", F.struct("anchor", "content", "p.start", "p.n", "copied").alias("piece"))
                .groupBy("key").agg(F.collect_list("piece").alias("pieces")))
    texts = rows.select("key", "text").join(distinct, "key").mapInArrow(
        _excerpts(config), "anchor long, content long, n int, copied boolean, bytes binary")
    ranges = stored(texts.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(
        _find(config), "content long, from int, to int").distinct())
    found = (places.join(ranges, "content").groupBy("key").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("ranges")))
    return rows.join(found, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _removal(config.length), "doc_id long, n_bytes long, n_removed long, removed array<struct<from: long, to: long>>, kept_sha256 string")
