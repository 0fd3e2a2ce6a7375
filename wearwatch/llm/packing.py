"""Pack documents into training sequences of bounded length, few of them left unfilled.

Documents become pieces of at most `capacity` tokens. Every partition packs its pieces best-fit,
largest first, and keeps the bins that are nearly full. The others go on as items to the next round,
where fewer partitions see the leftovers of several, and so on up a tree; a round reads a bounded
number of items per partition, and the last one keeps whatever is left.

Null and empty texts hold the end id alone and are packed like any other. Rows with the same id are
separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tables import stored
from wearwatch.llm.tokens import encode_texts, read_vocabulary

_PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")
PIECE_SCHEMA = ", ".join(f"{name} long" for name in _PIECE)
_BIN_SCHEMA = f"sequence_id long, pieces array<struct<{PIECE_SCHEMA}, offset long>>, done boolean"

#: Items that one task of a later round packs.
ITEMS_PER_TASK = 200_000


def pieces(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """Cut the token ids of every text into pieces of at most `capacity`, each with a checksum."""
    ship_package(docs.sparkSession)
    name, content = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, n_tokens in encode_texts(batch.column("text"), name, content):
                ids = ids.astype("<u4")
                n_pieces = -(-n_tokens // capacity)
                text = np.repeat(np.arange(len(block)), n_pieces)
                piece = tb.gather(np.zeros(len(block)), n_pieces)
                start = piece * capacity
                length = np.minimum(n_tokens[text] - start, capacity)
                at = (np.cumsum(n_tokens) - n_tokens)[text] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.record_batch([batch.column("doc_id").slice(block.first).take(pa.array(text)).cast(pa.int64()),
                                       *map(pa.array, (piece, start, length)), pa.array(sums, pa.int64())], list(_PIECE))

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, by best fit from the largest item to the smallest.

    Bins are found by the room they have left: bit r of `rooms` says whether one has exactly r.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    out = np.empty(len(sizes), np.int64)
    rooms = n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        out[item] = chosen
        left = room - size
        if left:
            if not open_bins[left]:
                rooms |= 1 << left
            open_bins[left].append(chosen)
    return out


def _round(items: DataFrame, number: int, capacity: int, full: int) -> DataFrame:
    """Pack each partition's items (arrays of pieces) into bins, marked done when nearly full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        members = pa.Table.from_batches(held).column("pieces").combine_chunks()
        offsets = members.offsets.to_numpy().astype(np.int64)
        flat = members.values
        length = flat.field("length").to_numpy()
        total = np.concatenate([[0], np.cumsum(length)])
        sizes = total[offsets[1:]] - total[offsets[:-1]]
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        counts = np.diff(offsets)[order]
        ends = np.cumsum(np.bincount(bins, np.diff(offsets))).astype(np.int32)
        filled = np.bincount(bins, sizes).astype(np.int64)
        ids = (number << 56) + (TaskContext.get().partitionId() << 32) + np.arange(len(filled))
        chosen = tb.gather(offsets[:-1][order], counts)
        ahead = np.cumsum(length[chosen]) - length[chosen]
        bounds = np.concatenate([[0], ends])
        offset = ahead - np.repeat(ahead[bounds[:-1]], np.diff(bounds))
        fields = [*(flat.field(name).take(pa.array(chosen)) for name in _PIECE), pa.array(offset)]
        packed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                          pa.StructArray.from_arrays(fields, [*_PIECE, "offset"]))
        for k in range(0, len(filled), 10_000):
            part = slice(k, k + 10_000)
            yield pa.record_batch([pa.array(ids[part]), packed[part], pa.array(filled[part] >= full)],
                                  ["sequence_id", "pieces", "done"])

    return items.select("pieces").mapInArrow(run, _BIN_SCHEMA)


def pack(cut: DataFrame, capacity: int = 4096, nearly_full: float = 0.995, rounds: int = 4) -> DataFrame:
    """Pack pieces (columns doc_id, piece, start, length, ids_crc32) into sequences.

    Returns the pieces with sequence_id and offset, their place in a sequence without gaps.
    """
    ship_package(cut.sparkSession)
    full = int(np.ceil(capacity * nearly_full))
    items = cut.select(F.array(F.struct(*_PIECE)).alias("pieces"))
    finished, before = [], None
    for number in range(rounds):
        bins = stored(_round(items, number, capacity, full))
        left = bins.where("NOT done").count()
        last = number == rounds - 1 or left <= 1 or (before is not None and left > 0.99 * before)
        finished.append(bins if last else bins.where("done"))
        if last:
            break
        items, before = bins.where("NOT done").coalesce(-(-left // ITEMS_PER_TASK)), left
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    return every.select("sequence_id", F.inline("pieces")).select(*_PIECE, "sequence_id", "offset")
