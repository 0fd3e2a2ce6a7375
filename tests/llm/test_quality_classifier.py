import random
from dataclasses import replace

import numpy as np
import pyarrow as pa

from wearwatch.llm import textbytes as tb
from wearwatch.llm.quality_classifier import ClassifierConfig, QualityClassifier, _gradients, _layout, _peaks, _pool, _probability, score_quality


def corpus(n, seed):
    """Made-up texts; every third one has marks strewn between its words."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 400))]
        texts.append((" " if i % 3 else " ~~ ").join(words))
        labels.append(int(i % 3 > 0))
    return texts, labels


def test_held_out_accuracy_and_odd_texts(spark, docs, odd_texts):
    texts, labels = corpus(240, 1)
    model = QualityClassifier.fit(docs(texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int"),
                                  config=replace(ClassifierConfig(), steps=300))
    fresh, truth = corpus(90, 2)
    got = score_quality(docs(fresh + odd_texts, score=fresh + odd_texts), model).orderBy("doc_id").collect()
    assert sum(r.predicted == y for r, y in zip(got, truth)) >= 86
    rest = got[len(fresh):]
    assert all(0 <= r.score <= 1 for r in rest) and rest[0].score == rest[1].score and rest[4].score == rest[5].score
    alone = score_quality(docs(fresh[5:6]), model).first().score
    assert abs(alone - got[5].score) < 1e-6


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    texts = ["".join(chr(rng.integers(97, 123)) for _ in range(n)) for n in (0, 3, 700, 2500)]
    block, labels = next(tb.blocks(pa.array(texts))), np.array([0.0, 1, 1, 0])
    filters, top = rng.normal(0, 0.3, (8, 257, 3)), rng.normal(0, 0.5, 7)

    def loss():
        data, bounds = _layout(block)
        p = _probability(_pool(_peaks(data, filters, bounds), bounds)[1] @ top[:-1] + top[-1])
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    g_filters, g_top = _gradients(block, labels, filters, top)
    places = [(filters, g_filters, i) for i in zip(*np.nonzero(np.abs(g_filters) > 1e-3))][:20] + [(top, g_top, i) for i in range(7)]
    for weights, gradient, i in places:
        kept, step = weights[i], 1e-6
        weights[i] = kept + step
        up = loss()
        weights[i] = kept - step
        assert abs((up - loss()) / (2 * step) - gradient[i]) < 1e-4
        weights[i] = kept


def test_without_labels_every_text_scores_half(spark, docs):
    model = QualityClassifier.fit(docs(["a b"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs(["a b", None]), model).collect()] == [0.5, 0.5]
