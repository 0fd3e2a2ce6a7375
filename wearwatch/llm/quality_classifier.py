"""Quality classifier: a byte-level convolutional network over whole documents.

Learned filters slide over a text's bytes. Each filter's strongest response is taken per chunk;
chunks overlap and cover the document from its first byte to its last. A document's features are
each filter's maximum and mean over the chunks, so both a single telling passage and the general
texture count, and a logistic layer combines them into one probability.

Null and empty texts are scored as padding alone. Scores depend on a text's bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.training import labelled_sample

#: A filter sees WIDTH bytes and moves by STEP; TILE positions form a tile, and a chunk spans four
#: tiles, the last of which it shares with the next chunk.
WIDTH, STEP, TILE = 8, 4, 64
_PAD = 256


@dataclass(frozen=True)
class ClassifierConfig:
    filters: int = 16
    steps: int = 2_500
    batch: int = 32
    rate: float = 0.01
    decay: float = 1e-5
    seed: int = 7
    max_training_rows: int = 8_000


def _layout(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """(bytes with every text padded to whole tiles, first tile of each text and the end)"""
    tiles = (block.sizes + STEP) // (TILE * STEP) + 1
    bounds = np.concatenate([[0], np.cumsum(tiles)])
    data = np.full(bounds[-1] * TILE * STEP + WIDTH, _PAD, np.int16)
    data[tb.gather(bounds[:-1] * TILE * STEP, block.sizes)] = block.data
    return data, bounds


def _chunks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the four tiles of each chunk, first chunk of each text)"""
    tiles = np.diff(bounds)
    n = np.maximum(1, -(-(tiles - 1) // 3))
    first = tb.gather(np.zeros(len(tiles)), n) * 3
    last = np.repeat(tiles - 1, n)
    return np.minimum(first[:, None] + np.arange(4), last[:, None]) + np.repeat(bounds[:-1], n)[:, None], np.cumsum(n) - n


def _responses(data: np.ndarray, filters: np.ndarray, bounds: np.ndarray, a: int, b: int) -> np.ndarray:
    """Every filter at every position of tiles a to b: (tiles, TILE, filters)."""
    start, n = a * TILE * STEP, (b - a) * TILE
    out = filters[0][data[start:start + n * STEP:STEP]]
    for k in range(1, WIDTH):
        out += filters[k][data[start + k:start + k + n * STEP:STEP]]
    last = bounds[(bounds > a) & (bounds <= b)] - a
    out[last * TILE - 1] = -1e3  # its window reaches into the next text
    return out.reshape(-1, TILE, filters.shape[2])


def _peaks(data: np.ndarray, filters: np.ndarray, bounds: np.ndarray, step: int = 256) -> np.ndarray:
    """Every filter's maximum per tile, a bounded number of tiles at a time."""
    return np.concatenate([_responses(data, filters, bounds, a, min(a + step, bounds[-1])).max(axis=1)
                           for a in range(0, bounds[-1], step)])


def _pool(peaks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(maxima per chunk, features per text, first chunk of each text) from maxima per tile."""
    tiles, first = _chunks(bounds)
    chunk = peaks[tiles].max(axis=1)
    n = np.diff(np.append(first, len(chunk)))[:, None]
    return chunk, np.hstack([np.maximum.reduceat(chunk, first), np.add.reduceat(chunk, first) / n]), first


def _probability(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def _gradients(block: tb.Block, labels: np.ndarray, filters: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean log loss. Only positions where a chunk has its maximum get any."""
    data, bounds = _layout(block)
    out = _responses(data, filters, bounds, 0, bounds[-1])
    at = out.argmax(axis=1)
    peaks = np.take_along_axis(out, at[:, None], axis=1)[:, 0]
    tiles, first = _chunks(bounds)
    chunk, features, _ = _pool(peaks, bounds)
    n_filters = filters.shape[2]
    error = (_probability(features @ top[:-1] + top[-1]) - labels) / len(labels)
    g_features = error[:, None] * top[None, :-1]
    n = np.diff(np.append(first, len(chunk)))
    text = np.repeat(np.arange(len(labels)), n)
    g_chunk = (g_features[:, n_filters:] / n[:, None])[text]
    highest = chunk == features[text, :n_filters]
    g_chunk += highest * g_features[text, :n_filters] / np.add.reduceat(highest, first)[text]
    columns = np.arange(n_filters)
    tile = np.take_along_axis(tiles, peaks[tiles].argmax(axis=1), axis=1)
    position = (tile * TILE + at[tile, columns]) * STEP
    g_filters = np.zeros_like(filters)
    for k in range(WIDTH):
        np.add.at(g_filters[k], (data[position + k], np.broadcast_to(columns, position.shape)), g_chunk)
    return g_filters, np.append(error @ features, error.sum())


def _train(config: ClassifierConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held).sort_by("key") if held else pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.float64())})
        labels = table.column("label").to_numpy()
        texts = table.column("text").combine_chunks()
        rng = np.random.default_rng(config.seed)
        weights = [rng.normal(0, 0.3, (WIDTH, _PAD + 1, config.filters)).astype(np.float32),
                   np.append(rng.normal(0, 0.1, 2 * config.filters), 0.0).astype(np.float32)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        order = np.zeros(0, np.int64)
        for step in range(1, config.steps + 1 if len(labels) else 1):
            if len(order) < config.batch:
                order = np.append(order, rng.permutation(len(labels)))
            rows, order = order[:config.batch], order[config.batch:]
            block = next(tb.blocks(texts.take(pa.array(rows)), 1 << 62))
            rate = config.rate * (1 - step / (config.steps + 1))
            for w, (m, v), g in zip(weights, moments, _gradients(block, labels[rows], *weights), strict=True):
                g = g + config.decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        yield pa.record_batch([pa.array([w.tobytes()], pa.binary()) for w in weights], ["filters", "top"])
    return run


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network; `score` gives the probability that a text has label 1."""

    filters: np.ndarray
    top: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
            config: ClassifierConfig = ClassifierConfig()) -> QualityClassifier:
        """Train on at most `config.max_training_rows` labelled texts, in one task.

        Without labelled rows the model scores every text 0.5.
        """
        ship_package(docs.sparkSession)
        sample = labelled_sample(docs, labels, label, config.max_training_rows)
        row = sample.repartition(1).mapInArrow(_train(config), "filters binary, top binary").first()
        if row is None:
            return QualityClassifier(np.zeros((WIDTH, _PAD + 1, 1), np.float32), np.zeros(3, np.float32))
        return QualityClassifier(np.frombuffer(row.filters, np.float32).reshape(WIDTH, _PAD + 1, config.filters),
                                 np.frombuffer(row.top, np.float32))

    def score(self, text: Column) -> Column:
        filters, top = self.filters, self.top

        def scores(column: pa.Array) -> pa.Array:
            out = [np.zeros(0)]
            for block in tb.blocks(column, 1 << 18):
                data, bounds = _layout(block)
                out.append(_probability(_pool(_peaks(data, filters, bounds), bounds)[1] @ top[:-1] + top[-1]))
            return pa.array(np.concatenate(out).astype(float))

        return F.arrow_udf(scores, "double")(text)


def score_quality(docs: DataFrame, model: QualityClassifier, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better), predicted (0 or 1)."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
