"""Quality rules: word counts, repetition, and compression bands.

Text that compresses far better than prose repeats itself; text that hardly compresses is noise
such as encoded data. Both depend on length, because a compressor needs some text to learn from,
so every length class has its own band of accepted ratios. The whole document is held against the
band of its length, and so is each fixed chunk of it. Neighbouring chunks outside their band give
away a long junk section, however much ordinary text stands around it.

A null text counts as empty. Empty texts have no words and fail the base rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of size to compressed size, by the size in bytes.

    `limits` holds (up to this size, lowest ratio, highest ratio), by size; the last covers all
    longer texts. A document fails when its own ratio, those of more than `chunk_share` of its chunks,
    or those of `chunk_run` neighbouring chunks of full size lie outside. Ordinary documents have no
    such chunks, so two in a row are enough: any junk section of three chunks' length fills two.
    """

    limits: tuple[tuple[float, float, float], ...] = (
        (256, 0.0, 4.0), (1024, 1.15, 4.5), (4096, 1.4, 5.5), (16384, 1.4, 6.5), (float("inf"), 1.4, 8.0))
    chunk_bytes: int = 4096
    chunk_share: float = 0.5
    chunk_run: int = 2
    level: int = 1

    def outside(self, sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        row = np.searchsorted([x[0] for x in self.limits], sizes)
        low, high = np.array([x[1] for x in self.limits]), np.array([x[2] for x in self.limits])
        return (ratios < low[row]) | (ratios > high[row])


_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1

#: First bytes of code points that are not white space.
_WORD_POINTS = np.array([b & 0xC0 != 0x80 and not tb.SPACES[b] for b in range(256)], np.int64)

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(block: tb.Block, value: np.ndarray) -> np.ndarray:
    total = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(value[block.data], out=total[1:])
    return np.diff(total[block.offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def text_statistics(block: tb.Block) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines and words in repeats."""
    n, w, hashes = len(block), tb.words(block), tb.Hashes(block.data)
    salt = tb.mix(np.arange(1, n + 1, dtype=np.uint64))
    word = hashes.of(w.starts, w.ends)
    i = np.flatnonzero(tb.following(w.text, 3))
    window = tb.mix(tb.mix(word[i] * np.uint64(3) + word[i + 1]) * np.uint64(5) + word[i + 2]) ^ salt[w.text[i]]
    i = i[_repeated(window)]
    covered = np.zeros(len(word), bool)
    for k in range(3):
        covered[i + k] = True
    not_newline = np.ones(256, bool)
    not_newline[10] = False
    line = tb.runs(block, not_newline)
    with_word = np.searchsorted(w.starts, line.starts) < np.searchsorted(w.starts, line.ends)
    text = line.text[with_word]
    _, first = np.unique(hashes.of(line.starts[with_word], line.ends[with_word]) ^ salt[text], return_index=True)
    return dict(zip(_FIELDS, (tb.counts(w.text, n), _sums(block, _WORD_POINTS), _sums(block, _SYMBOLS),
                              tb.counts(text, n) - tb.counts(text[first], n), tb.counts(w.text[covered], n)), strict=True))


def _in_band(block: tb.Block, bands: CompressionBands) -> tuple[np.ndarray, np.ndarray]:
    """(ratio of each whole text, whether the text and its chunks are within the bands)."""
    packer = zstandard.ZstdCompressor(level=bands.level)
    data = block.data.tobytes()
    view = memoryview(data)

    def ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        packed = [len(packer.compress(view[a:b])) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        return (ends - starts) / np.maximum(packed, 1)

    whole = ratios(block.offsets[:-1], block.offsets[1:])
    bad = bands.outside(block.sizes, whole)
    n_chunks = np.where(block.sizes > bands.chunk_bytes, -(-block.sizes // bands.chunk_bytes), 0)
    text = np.repeat(np.arange(len(block)), n_chunks)
    start = block.offsets[text] + tb.gather(np.zeros(len(n_chunks)), n_chunks) * bands.chunk_bytes
    end = np.minimum(start + bands.chunk_bytes, block.offsets[text + 1])
    outside = bands.outside(end - start, ratios(start, end))
    full = outside & (end - start == bands.chunk_bytes)
    run = full.copy()
    for k in range(1, bands.chunk_run):
        run[:-k] &= full[k:] & (text[k:] == text[:-k])
        run[-k:] = False
    bad[text[run]] = True
    return whole, ~bad & (np.bincount(text, outside, len(block)) <= bands.chunk_share * n_chunks)


def quality_statistics(text: Column, bands: CompressionBands = CompressionBands()) -> Column:
    """A struct of the text's statistics, its compression ratio and whether that is in band."""
    fields = [pa.field(f, pa.int64()) for f in _FIELDS] + [pa.field("ratio", pa.float64()), pa.field("in_band", pa.bool_())]

    def run(column: pa.Array) -> pa.Array:
        parts: list[list[np.ndarray]] = [[np.zeros(0, f.type.to_pandas_dtype())] for f in fields]
        for block in tb.blocks(column):
            for part, values in zip(parts, [*text_statistics(block).values(), *_in_band(block, bands)], strict=True):
                part.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(p), f.type) for p, f in zip(parts, fields, strict=True)],
                                          fields=fields)

    return F.arrow_udf(run, ", ".join(f"{f} long" for f in _FIELDS) + ", ratio double, in_band boolean")(text)


def judge_quality(docs: DataFrame, bands: CompressionBands = CompressionBands(), min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, the statistics, base_failed, kept and the compression ratio.

    base_failed: fewer than `min_words` words, or more than `max_repeat_percent` of them in
    three-word windows that occur again. kept: neither base_failed nor outside the bands.
    """
    ship_package(docs.sparkSession)
    out = docs.select("doc_id", quality_statistics(F.col("text"), bands).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return out.select("doc_id", *_FIELDS, failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio")
