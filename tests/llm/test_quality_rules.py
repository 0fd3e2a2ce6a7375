import random
import re
from collections import Counter

from wearwatch.llm.quality_rules import judge_quality


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_python(docs, odd_texts):
    rng = random.Random(5)
    texts = odd_texts + ["".join(rng.choice(["a ", "b ", "é#", "\n", "c\n", "<d> "]) for _ in range(rng.randrange(200)))
                         for _ in range(60)]
    got = {r.doc_id: r for r in judge_quality(docs(texts, n_words=texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(t), t
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bands_reject_repetition_and_noise_but_keep_prose(docs):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choice(vocabulary) for _ in range(600))
    noise = " ".join("".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
                             for _ in range(60)) for _ in range(80))
    counted = " ".join(f"item{i % 7}{'-' * 60}{i}" for i in range(900))
    kept = [r.kept for r in judge_quality(docs([prose, noise, counted])).orderBy("doc_id").collect()]
    assert kept == [True, False, False]


def test_long_junk_sections_in_ordinary_text_are_found(docs):
    # made-up words and made-up encoded data
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda size: " ".join(rng.choice(vocabulary) for _ in range(size // 6))
    noise = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(33_000))
    repeated = "this sentence stands here again and again. " * 770
    texts = [prose(100_000)] + [f"{prose(a)} {junk} {prose(67_000 - a)}" for junk in (noise, repeated) for a in (0, 30_000, 67_000)]
    rows = judge_quality(docs(texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True] + [False] * 6


def test_junk_chunks_of_neighbouring_texts_are_no_run(docs):
    # made-up words; each text has one junk chunk, at its end or its start
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choice(vocabulary) for _ in range(4000))[:3 * 4096]
    junk = ("again and again " * 256)[:4096]
    assert [r.kept for r in judge_quality(docs([prose + junk, junk + prose]).coalesce(1)).collect()] == [True, True]


def test_empty_table(docs):
    assert judge_quality(docs([])).count() == 0
