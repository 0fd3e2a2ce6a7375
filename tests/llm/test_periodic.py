import random
import time

import numpy as np
import pytest

from wearwatch.llm.periodic import RunConfig, caught_periods, find_runs


def brute_force(words):
    """All runs, from every period and every start, and the words left without repetitions."""
    n, runs = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                runs.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    gone = {k for (s, length), p in runs.items() for k in range(s + p, s + length)}
    return sorted((s, length, p) for (s, length), p in runs.items()), [w for i, w in enumerate(words) if i not in gone]


def made_up_texts():
    """Random words over small alphabets with planted repetitions, also nested and overlapping ones."""
    rng = random.Random(3)
    texts = []
    for _ in range(250):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            a, p, times = rng.randrange(len(words) + 1), rng.randrange(1, 40), rng.randrange(2, 9)
            words[a:a] = (words[a:a + p] or ["é"]) * times
        texts.append("\n ".join(words))
    return texts


def test_equals_brute_force(spark, docs, odd_texts):
    texts = odd_texts + made_up_texts()
    got = {r.doc_id: r for r in find_runs(docs(texts, runs=["clash"] * len(texts))).collect()}
    assert len(got) == len(texts)
    several = 0
    for i, text in enumerate(texts):
        runs, kept = brute_force([w.decode() for w in (text or "").encode().split()])
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == " ".join(kept)
        several += len(runs) > 1
    assert several > 20


def test_long_runs_take_few_steps():
    """A word repeated often would give squares of every period; catchers report few of them."""
    words = np.zeros(300_000, np.int64)
    start = time.monotonic()
    places, periods = caught_periods(words)
    assert 1 in periods and len(set(periods.tolist())) < 100
    assert time.monotonic() - start < 20


def test_fewer_than_four_times_is_refused():
    with pytest.raises(ValueError):
        RunConfig(times=3)


def test_empty_table(docs):
    assert find_runs(docs([])).count() == 0
