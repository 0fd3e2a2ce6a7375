import hashlib
import random

import pytest

from wearwatch.llm.prefix_trie import SpillingQueue, TrieConfig, prefix_trie


def brute_force(conversations):
    """Rows of the trie of {id: [(role, text), ...]}, from a dictionary of all prefixes."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        rows.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
                     sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
                     sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations():
    """Made-up turns: shared openings, equal conversations, one long one and a copy of it."""
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é", "hello"]))
    found = {c: [("user", "hi")] * (c % 3 > 0) + [turn() for _ in range(rng.randrange(5))] for c in range(0, 240, 2)}
    found |= {c: [("user", "same"), ("assistant", "again")] for c in range(5001, 14000, 150)}
    found |= {c: [("user", str(k % 7)) for k in range(60)] for c in (-3, 7)}
    return found


@pytest.mark.parametrize("config", [TrieConfig(), TrieConfig(shards=8, segment=7, queue_items=3)])
def test_equals_brute_force(spark, config):
    conversations = made_up_conversations()
    rows = [(c, None if k == 0 else k, role or None, text or None, 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", 0)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns, every, config).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(conversations)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_queue_returns_items_in_order():
    rng, queue, held, out = random.Random(2), SpillingQueue(5), [], []
    for _ in range(400):
        if held and rng.random() < 0.4:
            out.append((queue.smallest(), queue.pop(), min(held)))
            held.remove(min(held))
        else:
            held.append((rng.randrange(50), rng.randrange(9)))
            queue.push(held[-1])
    assert all(a == b == c for a, b, c in out) and len(out) > 100
    assert [queue.pop() for _ in held] == sorted(held) and queue.smallest() is None
