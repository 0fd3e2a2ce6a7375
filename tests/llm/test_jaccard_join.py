import random
import re

import pytest

from wearwatch.llm import jaccard_join
from wearwatch.llm.jaccard_join import JoinConfig, near_duplicates


def brute_force(texts, config):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        k = min(config.words, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= config.percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [1024, 8])
def test_equals_brute_force(docs, odd_texts, monkeypatch, block):
    """Made-up texts: near copies by random edits, with a passage that many share."""
    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    monkeypatch.setattr(jaccard_join, "_WIDE_FROM", 100)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(12)]
    texts = list(odd_texts)
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.4:
                copy[3:3] = passage
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
    config = JoinConfig(words=4, percent=85)
    got = near_duplicates(docs(texts, n=texts, key=texts).repartition(5), config).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, config)


def test_empty_table(docs):
    assert near_duplicates(docs([])).count() == 0
