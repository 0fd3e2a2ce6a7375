"""Token ids of whole texts, through a word cache in front of the tokenizer.

The tokenizer drops white space and never joins what stands on its two sides, so a text's ids are
those of its words in order, and most words of a corpus have been seen before. Words new to a
worker are tokenized once; plain words of letters go straight to the vocabulary's merge model,
anything else through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wearwatch.llm import textbytes as tb
from wearwatch.llm.workers import worker_cache

VOCABULARY = "word_bpe_49k.json"

#: Id that closes every document.
END_ID = 1

#: A word cache starts anew beyond so many words, which bounds a worker's memory.
_MAX_WORDS = 500_000

#: Letters whose lower-case form is one letter and that no normalisation changes.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+")
_WITH_MARKS = re.compile("([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([.,;:!?#$%&*]+)")

_loaded: dict[str, "WordTokens"] = worker_cache()


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


class WordTokens(dict):
    """From a word's bytes to its place in the table of ids, filled as words turn up."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.ids, self.starts = array("I"), array("q", [0])

    def _tokenize(self, word: str) -> list[int]:
        if _LETTERS.fullmatch(word):
            coded = word.lower().encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(coded)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _known(self, word: str) -> array:
        k = self[word.encode()]
        return self.ids[self.starts[k]:self.starts[k + 1]]

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        parts = _WITH_MARKS.fullmatch(text)
        ids = self._known(parts[1].lower()) + self._known(parts[2]) if parts else self._tokenize(text)
        k = self[word] = len(self.starts) - 1
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        return k

    def encode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, each closed by END_ID; number of ids per text)"""
        if len(self) > _MAX_WORDS:
            self.clear()
            self.ids, self.starts = array("I"), array("q", [0])
        data = block.data.tobytes()
        place = self.__getitem__
        places, n_words = array("q"), []
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
            words = data[a:b].split()
            places.extend(map(place, words))
            n_words.append(len(words))
        starts, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        k = np.frombuffer(places, np.int64) if places else np.zeros(0, np.int64)
        size = starts[k + 1] - starts[k]
        total = np.zeros(len(k) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        ends = total[np.cumsum(n_words)]
        found = ids[tb.gather(starts[k], size)]
        return np.insert(found, ends, END_ID), np.diff(ends, prepend=0) + 1


def word_tokens(name: str, vocabulary: bytes) -> WordTokens:
    """The worker's word cache for a vocabulary, made on first use."""
    if name not in _loaded:
        _loaded[name] = WordTokens(vocabulary)
    return _loaded[name]


def read_vocabulary(path: str | None = None) -> tuple[str, bytes]:
    """A vocabulary file's path and content, which travel with the tasks (a few MB)."""
    path = vocabulary_path(path)
    with open(path, "rb") as file:
        return path, file.read()


def encode_texts(column: pa.Array, name: str, vocabulary: bytes):
    """For each block of texts: the block, its ids and the number of ids per text."""
    cache = word_tokens(name, vocabulary)
    for block in tb.blocks(column):
        yield block, *cache.encode(block)
