"""Toxic text: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text's features are its distinct words, word stems, pairs of neighbouring words and pairs with
one word between them, each hashed into a fixed number of slots. FTRL-proximal gives every slot
its own learning rate and, by its L1 term, keeps the weights of uninformative slots at exactly
zero, so that the model shipped to the executors holds few entries.

Nulls and empty texts have no features and score as the intercept alone. Repeated words count
once per text; equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.shipping import ship_package
from wearwatch.llm import textbytes as tb
from wearwatch.llm.training import labelled_sample
from wearwatch.llm.workers import lean

#: ASCII letters and digits and all bytes of other scripts form words.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class ToxicityConfig:
    hash_bits: int = 22
    stem_bytes: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 8
    max_training_rows: int = 16_000


def slots(block: tb.Block, config: ToxicityConfig) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every feature occurrence in a block."""
    data = tb.LOWER[block.data]
    w = tb.runs(block, _WORD_BYTES)
    hashes = tb.Hashes(data)
    word = hashes.of(w.starts, w.ends)
    stem = hashes.of(w.starts, np.minimum(w.ends, w.starts + config.stem_bytes))
    pair, skip = tb.following(w.text, 2), tb.following(w.text, 3)
    i, j = np.flatnonzero(pair), np.flatnonzero(skip)
    features = [word, tb.mix(stem ^ np.uint64(0xA5A5)), tb.mix(word[i] * np.uint64(3) + word[i + 1]),
                tb.mix(word[j] * np.uint64(5) + word[j + 2])]
    shift = np.uint64(64 - config.hash_bits)
    return np.concatenate([w.text, w.text, w.text[i], w.text[j]]), (np.concatenate(features) >> shift).astype(np.int64)


def _features(config: ToxicityConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for block in tb.blocks(batch.column("text")):
                text, slot = slots(block, config)
                keys = np.unique((text << config.hash_bits) | slot)
                cuts = np.searchsorted(keys, np.arange(1, len(block)) << config.hash_bits)
                sets += [x.astype(np.int32).tobytes() for x in np.split(keys & ((1 << config.hash_bits) - 1), cuts)]
            yield pa.record_batch([batch.column("key"), pa.array(sets, pa.binary()), batch.column("label")],
                                  ["key", "slots", "label"])
    return run


def _ftrl(examples: list[tuple[np.ndarray, float]], config: ToxicityConfig) -> tuple[np.ndarray, np.ndarray]:
    """Train on the examples in order; returns slots with a weight other than zero, and weights.

    The slot after the last hashed one is the intercept, which the L1 term spares.
    """
    bias = 1 << config.hash_bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    l1 = np.full(bias + 1, config.l1)
    l1[bias] = 0.0

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - l1[i], 0.0)
        return -shrunk / ((config.beta + np.sqrt(n[i])) / config.alpha + config.l2)

    for _ in range(config.passes):
        for features, label in examples:
            w = weights(features)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[features]
            after = before + g * g
            z[features] += g - (np.sqrt(after) - np.sqrt(before)) / config.alpha * w
            n[features] = after
    used = np.flatnonzero((np.abs(z) > l1) | (np.arange(bias + 1) == bias))
    return used, weights(used)


def _train(config: ToxicityConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, examples = np.array([1 << config.hash_bits], np.int32), []
        for batch in batches:
            for key, found, label in zip(*batch.columns, strict=True):
                features = np.concatenate([np.frombuffer(found.as_buffer(), np.int32), bias])
                examples.append((key.as_py(), features, label.as_py()))
        examples.sort(key=lambda e: (e[0], len(e[1]), e[2]))
        slot, weight = _ftrl([e[1:] for e in examples], config)
        yield pa.record_batch([pa.array(slot, pa.int64()), pa.array(weight, pa.float64())], ["slot", "weight"])
    return run


@dataclass(frozen=True)
class ToxicityModel:
    """Trained weights by slot; `score` gives the probability that a text is toxic."""

    config: ToxicityConfig
    slots: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic",
            config: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
        """Train on at most `config.max_training_rows` labelled texts, in one task.

        Without labelled rows the model scores every text 0.5.
        """
        ship_package(docs.sparkSession)
        sample = labelled_sample(docs, labels, label, config.max_training_rows)
        features = sample.mapInArrow(lean(_features(config)), "key long, slots binary, label double")
        fitted = features.repartition(1).mapInArrow(lean(_train(config)), "slot long, weight double").toPandas()
        return ToxicityModel(config, fitted.slot.to_numpy(np.int64), fitted.weight.to_numpy(np.float32))

    def score(self, text: Column) -> Column:
        config, used, weights = self.config, self.slots, self.weights
        dense: list[np.ndarray] = []

        def scores(column: pa.Array) -> pa.Array:
            if not dense:
                dense.append(np.zeros((1 << config.hash_bits) + 1, np.float32))
                dense[0][used] = weights
            table, out = dense[0], np.zeros(len(column))
            for block in tb.blocks(column):
                at, slot = slots(block, config)
                hit = np.flatnonzero(table[slot])
                keys = np.unique((at[hit] << config.hash_bits) | slot[hit])
                found = table[keys & ((1 << config.hash_bits) - 1)].astype(float)
                out[block.first:block.first + len(block)] = np.bincount(keys >> config.hash_bits, found, len(block))
            return pa.array(1.0 / (1.0 + np.exp(-np.clip(out + table[-1], -35, 35))))

        return F.arrow_udf(scores, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is likelier toxic), predicted (0 or 1)."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
