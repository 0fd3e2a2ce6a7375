import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wearwatch.llm.packing import best_fit, pack, pieces
from wearwatch.llm.tables import new_path
from wearwatch.llm.token_files import pack_words, read_token_files, unpack_words, write_token_files
from wearwatch.llm.tokens import END_ID, encode_texts, read_vocabulary, word_tokens

ODD_WORDS = ["İstanbul ſ K Σας ΣΑΣ", "a\xa0b  c", "<|endoftext|>x", "don't it's 'S o'clock", "été ÉTÉ,", "12³4 x²",
             "ẞ ß STRASSE", "́abc a. ́b", '"quoted", (x) a,b.c... !?']


def plain_ids(texts):
    tokenizer = word_tokens(*read_vocabulary()).tokenizer
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in texts]


def test_word_cache_equals_tokenizer(odd_texts):
    texts, got = odd_texts + ODD_WORDS, []
    for _, ids, n in encode_texts(pa.array(texts, pa.string()), *read_vocabulary()):
        got += [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == plain_ids(texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=3000))
def test_packed_words_round_trip(ids):
    ids = np.array(ids, np.int64)
    words, offsets = pack_words(ids)
    assert unpack_words(words).tolist() == ids.tolist()
    for k, at in enumerate(offsets):
        assert unpack_words(words[at:]).tolist() == ids[k * 1024:].tolist()


def test_files_hold_all_ids_in_order(spark, docs, odd_texts):
    path, texts = new_path(spark), odd_texts + ODD_WORDS
    write_token_files(docs(texts, ids=texts).repartition(5), path)
    got = read_token_files(spark.read.parquet(path)).orderBy("doc_id").collect()
    expected = plain_ids(texts)
    assert [r.ids for r in got] == expected
    assert [r.start for r in got] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4")) for x in expected]


@pytest.mark.parametrize("sizes", [[], [5], [10] * 7, [6, 5, 4, 4, 1], list(range(1, 11)) * 20])
def test_best_fit_never_overfills(sizes):
    bins = best_fit(np.array(sizes, np.int64), 10)
    filled = np.bincount(bins, sizes)
    assert (filled <= 10).all() and (filled > 0).all()
    assert len(filled) <= -(-sum(sizes) // 10) + 1


def test_packing_places_every_piece_without_gaps(spark, docs, odd_texts):
    texts = odd_texts + [f"word{i} " * (i * 7 % 90) for i in range(300)]
    table = docs(texts, offset=texts)
    got = pack(pieces(table.union(table.limit(3)).repartition(6), 64), 64).collect()
    expected = plain_ids(texts)
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(
        (i, k // 64, k, len(x[k:k + 64]), zlib.crc32(np.array(x[k:k + 64], "<u4")))
        for i, x in [*enumerate(expected), *enumerate(expected[:3])] for k in range(0, len(x), 64))
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    # Each of the six small partitions may leave two bins that no later round can fill.
    assert len(sequences) <= sum(sequences.values()) / 64 + 2 * 6


def test_empty_tables(spark, docs):
    assert pack(pieces(docs([]), 64), 64).count() == 0
    path = new_path(spark)
    write_token_files(docs([]), path)
    assert read_token_files(spark.read.parquet(path)).count() == 0
