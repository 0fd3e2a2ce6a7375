"""Secret scans: fixed patterns, and a conditional random field that tags what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. A
linear-chain conditional random field then labels every token of a document as the beginning of a
secret, inside one, or outside. It sees the token's shape (length, digits, cases), the word before
it, the shapes and characters on both sides, and what kind of file the document looks like. It is
trained on a bounded sample of the corpus in which the patterns mark the secrets, and so finds
values of the same form without a telling name beside them.

Null and empty texts have no spans. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import textbytes as tb
from wearwatch.llm.shipping import ship_package
from wearwatch.llm.training import labelled_sample
from wearwatch.llm.workers import lean

#: Kinds in the order in which spans with one start are listed. `tagged` comes from the model.
KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Bytes that make up tokens: letters, digits, marks common in keys, and other scripts.
_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-", *range(128, 256)]] = True

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_WORDS = 1024


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of every pattern match, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _members(characters: bytes) -> np.ndarray:
    out = np.zeros(256, np.int32)
    out[list(characters)] = 1
    return out


_DIGIT, _UPPER = _members(b"0123456789"), _members(bytes(range(65, 91)))
_HEX_LETTER, _LOWER_LETTER = _members(b"abcdef"), _members(bytes(range(97, 123)))

#: Number of values of each feature: characters used, length, shape (both) of the tokens before and
#: after, word before, byte before, byte after, and file type with length.
SIZES = (32, 8, 256, 256, _WORDS, 256, 256, 64)


def token_features(block: tb.Block) -> tuple[tb.Runs, list[np.ndarray]]:
    """Tokens of a block and the value of each feature for each of them."""
    t, data = tb.runs(block, _TOKEN), block.data
    if not len(t.starts):
        return t, [np.zeros(0, np.int64)] * len(SIZES)
    sums = {}
    for name, member in (("digit", _DIGIT), ("upper", _UPPER), ("af", _HEX_LETTER), ("lower", _LOWER_LETTER)):
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(member[data], out=total[1:])
        sums[name] = total[t.ends] - total[t.starts]
    length = t.ends - t.starts
    long = np.searchsorted([4, 8, 12, 16, 20, 32, 48], length, "right")
    digits = np.where(sums["digit"] == 0, 0, np.where(5 * sums["digit"] < length, 1, np.where(sums["digit"] < length, 2, 3)))
    shape = ((long * 4 + digits) * 8 + 4 * (sums["upper"] > 0) + 2 * (sums["lower"] > 0)
             + (sums["digit"] + sums["af"] == length))
    same = np.concatenate([[False], t.text[1:] == t.text[:-1]])
    before = np.where(same, np.roll(shape, 1), 0)
    after = np.where(np.append(same[1:], False), np.roll(shape, -1), 0)
    word = (tb.Hashes(tb.LOWER[data]).of(t.starts, t.ends) >> np.uint64(54)).astype(np.int64)
    ahead = np.where(t.starts > block.offsets[t.text], data[t.starts - 1], 0).astype(np.int64)
    behind = np.where(t.ends < block.offsets[t.text + 1], data[np.minimum(t.ends, len(data) - 1)], 0).astype(np.int64)
    per_text = np.maximum(tb.counts(t.text, len(block)), 1)
    rare = [np.bincount(t.text, x, len(block)) * 20 > per_text for x in (digits > 0, sums["upper"] == length, (ahead == 61) | (behind == 61))]
    file = (rare[0] * 4 + rare[1] * 2 + rare[2]).astype(np.int64)
    return t, [shape % 32, long, before, after, np.where(same, np.roll(word, 1), 0), ahead, behind, file[t.text] * 8 + long]


def _scores(features: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    out = tables[0][features[0]]
    for f, table in zip(features[1:], tables[1:], strict=True):
        out += table[f]
    return out


def viterbi(scores: np.ndarray, text: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of every text's tokens; before and after a text all is outside.

    A token whose lead for `outside` exceeds anything that its two transitions can make up for is
    outside in the best path. Those tokens cut the texts into short stretches, solved together.
    """
    lead = scores[:, _OUTSIDE] - np.maximum(scores[:, _BEGIN], scores[:, _INSIDE])
    at = np.flatnonzero(lead <= 2 * (moves.max() - moves.min()))
    labels = np.zeros(len(scores), np.int8)
    if not len(at):
        return labels
    new = np.concatenate([[True], (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at)))
    order = np.argsort(-length, kind="stable")
    first, length = at[first[order]], length[order]
    best = moves[_OUTSIDE] + scores[first]
    back = []
    for step in range(1, length[0]):
        going = np.searchsorted(-length, -step, "left")
        ways = best[:going, :, None] + moves[None]
        back.append(ways.argmax(axis=1))
        best[:going] = ways.max(axis=1) + scores[first[:going] + step]
    state = (best + moves[:, _OUTSIDE]).argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        going = np.searchsorted(-length, -step, "left")
        labels[first[:going] + step] = state[:going]
        if step:
            inner = back[step - 1]
            state[:going] = inner[np.arange(going), state[:going]]
    return labels


@dataclass(frozen=True)
class TaggerConfig:
    max_training_rows: int = 8_000
    sequence: int = 24
    plain_sequences: int = 3_000
    steps: int = 120
    rate: float = 0.1
    decay: float = 1e-4


def _gold(text: str, t: tb.Runs, mine: slice, offset: int) -> np.ndarray:
    """Labels of one text's tokens by the patterns."""
    labels = np.zeros(mine.stop - mine.start, np.int8)
    for _, _, end, start in pattern_spans(text):
        a, b = (offset + len(text[:x].encode()) for x in (start, end))
        inside = np.flatnonzero((t.ends[mine] > a) & (t.starts[mine] < b))
        labels[inside] = _INSIDE
        labels[inside[:1]] = _BEGIN
    return labels


def _likelihood_gradient(scores: np.ndarray, gold: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed labels and transitions over sequences (n, length, 3)."""
    n, length, _ = scores.shape
    soft = lambda x, axis: (m := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - m).sum(axis=axis))
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + moves[_OUTSIDE]
    for k in range(1, length):
        ahead[:, k] = scores[:, k] + soft(ahead[:, k - 1, :, None] + moves, 1)
    behind[:, -1] = moves[:, _OUTSIDE]
    for k in range(length - 2, -1, -1):
        behind[:, k] = soft(moves + (scores[:, k + 1] + behind[:, k + 1])[:, None], 2)
    total = soft(ahead[:, -1] + behind[:, -1], 1)[:, None, None]
    labels = np.exp(ahead + behind - total) - np.eye(3)[gold]
    pair = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
    seen = np.bincount(gold[:, :-1].ravel().astype(int) * 3 + gold[:, 1:].ravel(), minlength=9).reshape(3, 3)
    return labels, pair - seen


def _train(config: TaggerConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        parts, golds, plain_left = [[] for _ in SIZES], [], config.plain_sequences
        if held:
            texts = pa.Table.from_batches(held).sort_by("key").column("text").combine_chunks()
            for block in tb.blocks(texts):
                t, features = token_features(block)
                cut = np.searchsorted(t.text, np.arange(len(block) + 1))
                gold = [_gold(texts[block.first + i].as_py() or "", t, slice(cut[i], cut[i + 1]), block.offsets[i])
                        for i in range(len(block))]
                whole = len(t.text) // config.sequence * config.sequence
                gold = np.concatenate(gold)[:whole].reshape(-1, config.sequence)
                # Only what trains is kept: sequences with a secret, and the first ones without.
                secret = gold.any(axis=1)
                plain = np.flatnonzero(~secret)[:plain_left]
                plain_left -= len(plain)
                chosen = np.sort(np.concatenate([np.flatnonzero(secret), plain]))
                golds.append(gold[chosen])
                for part, f in zip(parts, features, strict=True):
                    part.append(f[:whole].reshape(-1, config.sequence)[chosen])
        tables = [np.zeros((n, 3)) for n in SIZES]
        moves = np.zeros((3, 3))
        gold = np.concatenate(golds) if golds else np.zeros((0, config.sequence), np.int8)
        if len(gold):
            features = [np.concatenate(p) for p in parts]
            weights = [*tables, moves]
            squares = [np.zeros_like(w) for w in weights]
            for _ in range(config.steps):
                labels, pair = _likelihood_gradient(_scores(features, tables), gold, moves)
                flat = labels.reshape(-1, 3)
                gradients = [np.stack([np.bincount(f.ravel(), flat[:, k], len(w)) for k in range(3)], axis=1)
                             for f, w in zip(features, tables, strict=True)] + [pair]
                for w, s, g in zip(weights, squares, gradients, strict=True):
                    g = g + config.decay * len(gold) * w
                    s += g * g
                    w -= config.rate * g / (np.sqrt(s) + 1e-8)
        else:
            tables[0][:, _OUTSIDE] = 1.0
        yield pa.record_batch([pa.array([w.astype(np.float32).tobytes() for w in [*tables, moves]], pa.binary()),
                               pa.array(range(len(SIZES) + 1), pa.int32())], ["weights", "place"])
    return run


@dataclass(frozen=True)
class SecretTagger:
    """Trained feature tables and label transitions; `spans` lists a text's secrets."""

    tables: list[np.ndarray]
    moves: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, config: TaggerConfig = TaggerConfig()) -> SecretTagger:
        """Train on at most `config.max_training_rows` texts, in one task."""
        ship_package(docs.sparkSession)
        sample = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("any")), "any", config.max_training_rows)
        rows = sample.repartition(1).mapInArrow(lean(_train(config)), "weights binary, place int").collect()
        if not rows:
            return SecretTagger([np.zeros((n, 3), np.float32) + [1, 0, 0] for n in SIZES], np.zeros((3, 3), np.float32))
        *tables, moves = (np.frombuffer(r.weights, np.float32).reshape(-1, 3) for r in sorted(rows, key=lambda r: r.place))
        return SecretTagger(tables, moves)

    def _tagged(self, block: tb.Block) -> dict[int, list[tuple[int, int]]]:
        """Byte ranges of tagged secrets by text."""
        t, features = token_features(block)
        if not len(t.starts):
            return {}
        labels = viterbi(_scores(features, self.tables), t.text, self.moves)
        at = np.flatnonzero(labels)
        out: dict[int, list[tuple[int, int]]] = {}
        previous = -2
        for i in at.tolist():
            spans = out.setdefault(int(t.text[i]), [])
            if labels[i] == _INSIDE and spans and previous == i - 1:
                spans[-1] = (spans[-1][0], int(t.ends[i]))
            else:
                spans.append((int(t.starts[i]), int(t.ends[i])))
            previous = i
        return out

    def spans(self, text: Column) -> Column:
        """All spans in order of start: every pattern match, then tagged secrets beside them."""
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

        def run(column: pa.Array) -> pa.Array:
            out = []
            for block in tb.blocks(column):
                tagged = self._tagged(block)
                for i in range(len(block)):
                    content = column[block.first + i].as_py() or ""
                    found = [(start, k, end) for start, k, end, _ in pattern_spans(content)]
                    for a, b in tagged.get(i, ()):
                        lead = block.data[block.offsets[i]:b]
                        points = np.cumsum((lead & 0xC0) != 0x80)
                        start, end = int(points[a - block.offsets[i]]) - 1, int(points[-1])
                        if all(end <= x or start >= y for x, k, y in found if k < 3):
                            found.append((start, 3, end))
                    out.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in sorted(found)])
            return pa.array(out, pa.list_(kind))

        return F.arrow_udf(run, SPANS)(text)


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """One row per document: doc_id and secrets, its spans in order (kind, start, end)."""
    return docs.select("doc_id", tagger.spans(F.col("text")).alias("secrets"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced; overlapping spans leave one mark. Null stays null."""

    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i, secrets in enumerate(found.to_pylist()):
            if out[i] is None or not secrets:
                continue
            parts, at = [], 0
            for s in secrets:
                if s["start"] >= at:
                    parts += [out[i][at:s["start"]], mark]
                at = max(at, s["end"])
            out[i] = "".join([*parts, out[i][at:]])
        return pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(text, spans)
