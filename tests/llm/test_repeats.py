import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from wearwatch.llm.repeats import RepeatConfig, remove_repeats, suffix_order


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(x for x, g in zip(d, gone[1:]) if not g)
        out.append((i, len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group_bytes", [1 << 20, 100])
def test_equals_brute_force(docs, odd_texts, group_bytes):
    """Made-up texts: shared passages of many lengths, copies, and repetition within a text."""
    rng = random.Random(6)
    letters = lambda n, of="abcdeé ": "".join(rng.choice(of) for _ in range(n))
    shared = [letters(n) for n in (15, 24, 30, 80, 200)]
    texts = list(odd_texts) + ["ab" * 60, "xyz" * 5 + letters(20) + "xyz" * 12]
    for _ in range(120):
        texts.append("".join(rng.choice([letters(rng.randrange(60)), rng.choice(shared)[rng.randrange(5):]]) for _ in range(rng.randrange(6))))
    texts += [texts[-1], texts[-1], texts[-2] + "!"]
    config = RepeatConfig(length=24, gram=8, group_bytes=group_bytes)
    got = remove_repeats(docs(texts, key=texts).repartition(4), config).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in got) == brute_force(texts, 24)


def test_suffix_order_sorts_suffixes():
    rng = np.random.default_rng(0)
    for size in (1, 5, 300):
        data = np.concatenate([rng.integers(97, 100, size), np.zeros(24, int)]).astype(np.uint8)
        words = np.ndarray((len(data) - 7,), ">u8", data.tobytes(), 0, (1,))
        wanted = np.zeros(len(data), bool)
        wanted[:size] = rng.random(size) < 0.6
        order = suffix_order(data, wanted, words, 16)
        keys = [data[i:i + 16].tobytes() for i in order]
        assert keys == sorted(keys) and sorted(order) == np.flatnonzero(wanted).tolist()


def test_empty_table(docs):
    assert remove_repeats(docs([])).count() == 0
