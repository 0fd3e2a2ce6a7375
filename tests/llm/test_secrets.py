"""All keys and passwords here are made up for the tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from wearwatch.llm.secrets import SecretTagger, find_secrets, redact, viterbi


def spans(rows):
    return [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows]


def test_patterns_and_redaction(docs, odd_texts):
    key, digest = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    texts = odd_texts + [f"é password = 'hunter22' {key}.", f"token:{digest}", "secret=abc AKIASHORT", "TOKEN = x1y2z3"]
    table = docs(texts, secrets=texts)
    tagger = SecretTagger.fit(table)
    found = find_secrets(table, tagger)
    got = spans(found.orderBy("doc_id").collect())
    n = len(odd_texts)
    assert got[:n] == [[]] * n
    base = [[s for s in x if s[0] != "tagged"] for x in got[n:]]
    assert base == [[("assign", 2, 22), ("access", 24, 44)], [("assign", 0, 38), ("hex", 6, 38)], [], [("assign", 0, 14)]]
    clean = [r[0] for r in table.select(redact(F.col("text"), tagger.spans(F.col("text")))).collect()]
    assert clean[:n] == odd_texts and clean[n + 1] == "[SECRET]" and clean[n].startswith("é [SECRET]' [SECRET]")


def test_tagger_finds_keys_that_no_pattern_names(docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8)))
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    text = lambda middle: " ".join([*(word() for _ in range(30)), middle, *(word() for _ in range(30))])
    tagger = SecretTagger.fit(docs([text(f'token = "{key(40)}"') if i % 3 == 0 else text("") for i in range(240)]))
    hidden = [text(f'salt = "{key(23)}"') for _ in range(40)]
    found = spans(find_secrets(docs(hidden + [text("") for _ in range(40)]), tagger).orderBy("doc_id").collect())
    assert sum(any(k == "tagged" and b - a == 23 for k, a, b in s) for i, s in enumerate(found[:40])) >= 36
    assert found[40:] == [[]] * 40


def test_viterbi_equals_trying_all_paths():
    rng = np.random.default_rng(0)
    for _ in range(60):
        moves, text = rng.normal(0, 1, (3, 3)), np.repeat([0, 1], 4)
        scores = rng.normal(0, 3, (8, 3)) + [4, 0, 0]
        got = viterbi(scores.copy(), text, moves)
        for half in (slice(0, 4), slice(4, 8)):
            total = lambda p: sum(scores[half][i, s] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip((0, *p), (*p, 0)))
            assert tuple(got[half]) == max(itertools.product(range(3), repeat=4), key=total)


def test_empty_table(docs):
    assert find_secrets(docs([]), SecretTagger.fit(docs([]))).count() == 0
