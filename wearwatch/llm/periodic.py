"""Periodic runs: stretches of a text that repeat a passage of words at least four times in a row.

Every power of two B has its catchers: once a block of B words that starts at a multiple of B is
complete, its catcher watches the words appended B to 2B - 1 places later. When the 2B words
appended there equal the 2B words from the block's start, a square with that distance as its
period has been caught. A run repeats its period p often enough that, for the B with
B <= p < 2B, it always holds such a block, so no run is missed. All catchers of one size look
at all appended words in one array operation; what they compare are hashes of words, built
from one size to the next, and each appended word costs a few steps per size.

A catch only names a period. Comparing the text word for word with itself, shifted by that period,
then gives the exact runs, in which all squares with the same period have merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunConfig:
    """A run has at least `min_words` words and `times` times its period; `times` is 4 or more."""

    min_words: int = 6
    times: int = 4

    def __post_init__(self):
        if self.times < 4:
            raise ValueError("catchers are sure to find runs of at least four periods")


def caught_periods(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) of the squares that the catchers report in a sequence of word numbers."""
    n, size = len(words), 1
    suffixes = tb.mix(words.astype(np.uint64) * _ODD + np.uint64(1))  # of the `size` words from each place
    places, periods = [], []
    while 4 * size <= n:
        suffixes = tb.mix(suffixes[:-size] * _ODD + suffixes[size:])
        now = np.arange(size, len(suffixes))
        block = (now - size) // size * size
        hit = np.flatnonzero(suffixes[now] == suffixes[block])
        now, block = now[hit], block[hit]
        # a block with two catches repeats a shorter passage, which smaller blocks catch
        single = np.ones(len(now), bool)
        same = block[1:] == block[:-1]
        single[1:] &= ~same
        single[:-1] &= ~same
        places.append(block[single])
        periods.append((now - block)[single])
        size *= 2
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, int), np.zeros(0, int))


def runs_of_period(words: np.ndarray, period: int, config: RunConfig) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of the maximal stretches in which words `period` apart are equal."""
    equal = np.zeros(len(words) - period + 2, np.int8)
    equal[1:-1] = words[period:] == words[:-period]
    edges = np.diff(equal)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long = ends - starts >= max(config.min_words, config.times * period)
    return starts[long], (ends - starts)[long]


def _runs_of_block(texts: list[list[bytes]], config: RunConfig) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text that has any, in order."""
    numbers = defaultdict(count(len(texts)).__next__)
    bounds = np.cumsum([0] + [len(words) + 1 for words in texts])
    sequence = np.empty(bounds[-1], np.int64)
    for k, words in enumerate(texts):
        sequence[bounds[k]:bounds[k + 1] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        sequence[bounds[k + 1] - 1] = k  # a number of its own ends each text, so that no run crosses it
    place, period = caught_periods(sequence)
    text = np.searchsorted(bounds, place, "right") - 1
    found: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
    for k, p in sorted(set(zip(text.tolist(), period.tolist()))):
        if p < len(texts[k]):
            starts, lengths = runs_of_period(sequence[bounds[k]:bounds[k + 1] - 1], p, config)
            for run in zip(starts.tolist(), lengths.tolist()):
                found[k].setdefault(run, p)  # periods ascend: a multiple of the smallest one is no new run
    return {k: sorted((s, n, p) for (s, n), p in runs.items()) for k, runs in found.items() if runs}


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(config: RunConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                data = block.data.tobytes()
                texts = [data[a:b].split() for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
                runs = _runs_of_block(texts, config)
                listed = [[dict(zip(("start", "length", "period"), r)) for r in runs.get(k, ())] for k in range(len(texts))]
                kept = [b" ".join(_collapsed(w, runs[k]) if k in runs else w).decode() for k, w in enumerate(texts)]
                yield pa.record_batch([batch.column("doc_id").slice(block.first, len(block)),
                                       pa.array(listed, pa.list_(_RUN)), pa.array(kept, pa.string())],
                                      ["doc_id", "runs", "text"])
    return run


def find_runs(docs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its runs and its text without their repetitions.

    Words are what white space separates, numbered from 0. `runs` lists start, length and smallest
    period of every run, by start and then period. `text` keeps a run's first period and drops the
    rest of it; the words left are joined by one space. A null or empty text has no runs and an
    empty result; repeated rows, null ids and ties are kept as they are; other columns are ignored.
    A text is always searched as a whole, in one task.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _find(config), f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
