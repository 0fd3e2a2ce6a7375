from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wearwatch.llm.mixing import mix_sources, word_count


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, limit=2):
    """Share out by weight; cap full sources and share their excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(limit * sizes[s] for s in full)
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s for s in rest if target[s] > limit * sizes[s]}
        if not above:
            return target | {s: limit * sizes[s] for s in full}
        full |= above


@pytest.fixture
def table(docs):
    texts = [("w " * (1 + i * 37 % 50)) for i in range(900)] + [None, "", " \t"]
    sources = [None if i % 11 == 0 else "big" if i % 3 else f"s{i % 8}" for i in range(len(texts))]
    return docs(texts, source=sources, mix=sources, size=sources, target=sources)


def test_takes_meet_targets_and_limits(table):
    rows = mix_sources(table, word_count(F.col("text"))).collect()
    assert len(rows) == table.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.mix.size == len((r.text or "").split()) and 0 <= r.mix.copies <= 2
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        targets[r.source] = r.mix.target
    expected = expected_targets(sizes)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert taken[s] == pytest.approx(targets[s], rel=0.02, abs=10)
    again = mix_sources(table.repartition(7), word_count(F.col("text"))).collect()
    assert sorted((r.doc_id, r.mix.copies) for r in again) == sorted((r.doc_id, r.mix.copies) for r in rows)


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b c"], ["same text"] * 40])
def test_small_and_wordless_tables(docs, texts):
    rows = mix_sources(docs(texts, source=["s"] * len(texts)), word_count(F.col("text"))).collect()
    assert len(rows) == len(texts)
    words = sum(r.mix.size for r in rows)
    assert sum(r.mix.size * r.mix.copies for r in rows) == pytest.approx(1.5 * words, abs=3)
