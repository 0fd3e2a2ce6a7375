"""Token files: ids of documents in id order, packed into 64-bit words.

A file is a Parquet table with one row per block of whole documents. Its words follow Simple-8b:
the top 4 bits select how many ids of equal width share the other 60 bits, from 60 ids of one bit
to one id of up to 60 bits, the escape for ids that no shared width holds. Ids are packed in runs
of 1024; `offsets` holds the word at which each run starts, so that any run can be decoded alone.

| column | meaning |
|---|---|
| part, block | place of the block: parts and blocks in ascending order hold ascending document ids |
| n_ids | ids in the block |
| doc_ids, n_tokens | documents of the block in order, and the number of ids of each |
| words, offsets | packed ids (little-endian 64-bit words), first word of each run (32-bit) |

Null texts count as empty and hold the end id alone; null document ids come first. Rows with the
same id are separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.tokens import encode_texts, read_vocabulary

RUN = 1024

#: Ids per word for each selector; each id gets the 60 payload bits divided by their number.
PER_WORD = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)

FILE_SCHEMA = ("part int, block int, n_ids long, doc_ids array<long>, n_tokens array<long>, "
               "words binary, offsets binary")


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids below 2**60: (words, index of the word at which each run of ids starts).

    Every run is packed greedily from its start; all runs of the input advance together.
    """
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = ids.astype(np.uint64)
    fits = np.zeros(n, np.int8)
    top, width = np.minimum(ids, np.uint64(0xFFFFFFFF)).astype(np.uint32), 1
    for selector, count in enumerate(PER_WORD.tolist()):
        while width < count:
            step = min(width, count - width)
            if step < n:
                top[:n - step] = np.maximum(top[:n - step], top[step:])
            width += step
        if width > 1:
            fits[top < (1 << (60 // count))] = selector
    most = np.searchsorted(PER_WORD, np.arange(RUN + 1), "right") - 1
    starts = np.arange(0, n, RUN)
    ends = np.minimum(starts + RUN, n)
    taken = np.full(n, -1, np.int8)
    at = starts.copy()
    while len(at):
        selector = np.minimum(fits[at], most[ends - at])
        taken[at] = selector
        at = at + PER_WORD[selector]
        going = at < ends
        at, ends = at[going], ends[going]
    first = np.flatnonzero(taken >= 0)
    selector = taken[first].astype(np.int64)
    count = PER_WORD[selector]
    shift = (np.arange(n) - np.repeat(first, count)) * np.repeat(60 // count, count)
    words = np.bitwise_or.reduceat(ids << shift.astype(np.uint64), first)
    return words | (selector.astype(np.uint64) << np.uint64(60)), np.searchsorted(first, starts)


def unpack_words(words: np.ndarray) -> np.ndarray:
    """The ids in packed words, in order."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = PER_WORD[selector]
    width = 60 // count
    place = tb.gather(np.zeros(len(words)), count)
    shift = (place * np.repeat(width, count)).astype(np.uint64)
    mask = (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)
    return (np.repeat(words, count) >> shift) & np.repeat(mask, count)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Tokenize the texts of `docs` (doc_id, text) and write them to `path` in order of doc_id."""
    ship_package(docs.sparkSession)
    name, content = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for block, ids, n_tokens in encode_texts(batch.column("text"), name, content):
                words, offsets = pack_words(ids)
                values = [part, number, len(ids), doc_ids.slice(block.first, len(block)).to_pylist(), n_tokens.tolist(),
                          words.astype("<u8").tobytes(), offsets.astype("<u4").tobytes()]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                      ["part", "block", "n_ids", "doc_ids", "n_tokens", "words", "offsets"])
                number += 1

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, FILE_SCHEMA).write.parquet(path))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Per document of token files: doc_id, start, n_tokens, ids_crc32 and, if wanted, ids.

    start: ids of all documents before it, over all files. ids_crc32: checksum of the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_words(np.frombuffer(row["words"], "<u8")).astype("<u4")
                n_tokens = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(n_tokens)
                starts = ends - n_tokens
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                columns = {"part": pa.array([row["part"]] * n, pa.int32()), "block": pa.array([row["block"]] * n, pa.int32()),
                           "doc_id": pa.array(row["doc_ids"], pa.int64()), "within": pa.array(starts),
                           "n_tokens": pa.array(n_tokens), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()),
                                                              pa.array(ids).cast(pa.int64()))
                yield pa.record_batch(columns)

    schema = "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"
    docs = files.mapInArrow(run, schema + ", ids array<long>" * with_ids)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    blocks = files.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block"))
                                            - F.col("n_ids")).alias("before"))
    start = F.col("before_part") + F.col("before") + F.col("within")
    return (docs.join(blocks.join(before_part, "part"), ["part", "block"])
            .select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))
