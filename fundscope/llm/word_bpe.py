"""Encoding and decoding with a word-level BPE vocabulary file.

A text is normalised and split into words as the vocabulary file says, and each distinct
word is encoded once per batch of texts. There are two encoders of words: ``Speculative``
proposes the greedy longest match and verifies it, and ``Library`` asks the tokenizers
library. Both give the same ids.

Speculate and verify: byte-pair merges happen in the order of their ranks. A sequence of
vocabulary entries is what the merges would give exactly if no two neighbours would have
been joined across their border. That can be checked for each pair of neighbours alone, for
all words of a batch at once. Only words that fail the check are merged step by step.
"""

from __future__ import annotations

import json
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

NEVER = np.int32(2**31 - 1)
MAX_WORDS = 400_000  # distinct words that a Python worker remembers between batches
ENCODED_BYTES = 1 << 20  # text that is split into words and encoded at a time; its words take many times as much memory

_LETTERS = "".join(c for c in map(chr, range(0x80, 0x250)) if unicodedata.category(c)[0] == "L")
# Letters that stay below U+0250 in lower case; the others need the library's normaliser.
_PLAIN = "".join(c for c in map(chr, range(0xA0, 0x250)) if max(c.lower()) < "\u0250")
_DIGITS = "".join(c for c in map(chr, range(0x80, 0x250)) if unicodedata.category(c)[0] == "N")


def share_vocabulary(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


class Vocabulary:
    """The file's words, merges and splitting rules."""

    def __init__(self, path: str):
        import re

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = {token: i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        # By id: when a token is made by merging, and of which two. Single symbols are there from the start.
        self.rank = np.full(self.size, -1, dtype=np.int32)
        self.left, self.right = np.zeros(self.size, np.int32), np.zeros(self.size, np.int32)
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[a, b] = rank, made
            self.rank[made], self.left[made], self.right[made] = rank, a, b
        pairs = np.array([(a * self.size + b, rank) for (a, b), (rank, _) in self.merges.items()], dtype=np.int64)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pair_keys, self.pair_ranks = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.longest = max(map(len, self.ids))
        # Texts of these characters need no normaliser but lower case; others go through the library's.
        self.plain = re.compile(rf"[\t-\r\x20-\x7e{_PLAIN}‐-‧‰-⁞]*")
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.word = re.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LETTERS}]+|[0-9{_DIGITS}]|[^\sa-z0-9{_LETTERS}{_DIGITS}]+"
        )
        # Printable stand-ins for the 256 bytes, in which the vocabulary is written.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.byte_symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def symbols(self, word: str) -> str:
        return "".join(map(self.byte_symbol.__getitem__, word.encode()))

    def words(self, text: str) -> list[str]:
        """The text's words; a special token's text is a word of its own."""
        if self.special_text and "<|" in text:
            parts = self.special_text.split(text)
            return [w for part in parts for w in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if self.plain.fullmatch(text):
            return self.word.findall(text.lower())
        text = self.library.normalizer.normalize_str(text)
        back = {symbol: b for b, symbol in self.byte_symbol.items()}
        return [
            bytes(back[s] for s in word).decode() for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]


class Speculative:
    """Encodes words by greedy longest match, verified pair by pair."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = v = vocabulary
        n = len(v.suffix)
        # The word's end is one more symbol here, a space, which no word holds.
        self.entries = {(t[:-n] + " " if t.endswith(v.suffix) and len(t) > n else t): i for t, i in v.ids.items()}
        self.failed = 0
        # An entry that merging its own symbols would not give is never proposed.
        made = np.flatnonzero(v.rank >= 0)
        reachable = np.ones(v.size, dtype=bool)
        for at in made[np.argsort(v.rank[made])]:
            reachable[at] = reachable[v.left[at]] and reachable[v.right[at]]
        ok = self.compatible(v.left[made], v.right[made], v.rank[made])
        bad = made[~ok]
        reachable[bad] = False
        self.entries = {t: i for t, i in self.entries.items() if reachable[i]}

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of neighbours stays apart (before merge ``until``).

        Goes back in time from the finished pair: the younger of the two symbols at the border
        is undone into its parts, and at every stage the symbols then at the border must not
        have been merged before either was used up on its own side.
        """
        v = self.v
        a, b = a.astype(np.int64), b.astype(np.int64)
        apart = np.ones(len(a), dtype=bool)
        used_a = np.full(len(a), NEVER) if until is None else until.astype(np.int32)
        used_b = used_a.copy() if until is None else used_a - 1
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * v.size + y
            at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
            rank = np.where(v.pair_keys[at] == key, v.pair_ranks[at], NEVER)
            joined = (rank != NEVER) & (rank < used_a[open_]) & (rank <= used_b[open_])
            apart[open_[joined]] = False
            rx, ry = v.rank[x], v.rank[y]
            undo_a = rx > ry
            i = open_[undo_a]
            used_a[i], a[i] = rx[undo_a], v.right[x[undo_a]]
            undo_b = ~undo_a & (ry >= 0)
            i = open_[undo_b]
            used_b[i], b[i] = ry[undo_b], v.left[y[undo_b]]
            open_ = open_[~joined & (undo_a | undo_b)]
        return apart

    def propose(self, symbols: str) -> list[int]:
        """Greedy longest match; ``symbols`` ends in the space that marks the word's end."""
        out, at, n, entries = [], 0, len(symbols), self.entries
        while at < n:
            end = min(n, at + self.v.longest)
            while symbols[at:end] not in entries or end == n - 1:
                end -= 1
            out.append(entries[symbols[at:end]])
            at = end
        return out

    def merge(self, symbols: str) -> list[int]:
        """The merges themselves, lowest rank first and from the left."""
        last = symbols[-2:]
        ids = [self.v.ids[s] for s in symbols[:-2]] + [self.v.ids[last[0] + self.v.suffix]]
        # Neighbours by place; a merged symbol keeps the left one's place, and the right one's holds None.
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        merges = self.v.merges
        pairs = [(i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        waiting = [(merges[a, b][0], i, merges[a, b][1], a, b) for i, a, b in pairs]
        heapify(waiting)
        while waiting:
            _, i, made, a, b = heappop(waiting)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = made, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left], ids[right]) in merges:
                    rank, joined = merges[ids[left], ids[right]]
                    heappush(waiting, (rank, left, joined, ids[left], ids[right]))
        return [i for i in ids if i is not None]

    def encode(self, words: list[str]) -> list[list[int]]:
        spelled = [self.v.symbols(w) + " " for w in words]
        out = [self.propose(s) for s in spelled]
        counts = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((i for ids in out for i in ids), np.int64, int(counts.sum()))
        word = np.repeat(np.arange(len(out)), counts)
        inside = word[1:] == word[:-1]
        wrong = np.unique(word[1:][inside][~self.compatible(flat[:-1][inside], flat[1:][inside])])
        for i in wrong:
            out[i] = self.merge(spelled[i])
        self.failed += len(wrong)
        return out


class Library:
    """Encodes words with the tokenizers library's own merges."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary

    def encode(self, words: list[str]) -> list[list[int]]:
        tokenize, symbols = self.v.library.model.tokenize, self.v.symbols
        return [[token.id for token in tokenize(symbols(w))] for w in words]


class TextEncoder:
    """Encodes batches of texts, remembering the ids of the words it has met."""

    def __init__(self, vocabulary: Vocabulary, encoder):
        self.v, self.encoder = vocabulary, encoder
        self._forget()

    def _forget(self) -> None:
        encoder = self

        class Known(dict):
            def __missing__(self, word):
                self[word] = number = len(self)
                encoder.new.append(word)
                return number

        self.known, self.new = Known(), []
        self.flat, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the number of ids of each text."""
        if len(self.known) > MAX_WORDS:
            self._forget()
        numbers, per_text = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = self.v.words(text or "")
            per_text[i] = len(words)
            numbers.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        if self.new:
            plain = [w for w in self.new if w not in self.v.special]
            made = iter(self.encoder.encode(plain))
            ids = [[self.v.special[w]] if w in self.v.special else next(made) for w in self.new]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            made = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
            self.flat = np.concatenate([self.flat, made])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.new = []
        words = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        first, counts = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.arange(total) + np.repeat(first - ends + counts, counts)]
        word_ends = np.concatenate([[0], ends])
        return ids, np.diff(word_ends[np.concatenate([[0], np.cumsum(per_text)])])


_ENCODERS: dict = {}


def text_encoder(path: str, encoder: type) -> TextEncoder:
    """The worker's encoder for a vocabulary file; ``path`` may be a file that Spark has shared."""
    if (path, encoder) not in _ENCODERS:
        local = path if "/" in path else SparkFiles.get(path)
        vocabulary = Vocabulary(local)
        _ENCODERS[path, encoder] = TextEncoder(vocabulary, encoder(vocabulary))
    return _ENCODERS[path, encoder]


def text_slices(batch: pa.RecordBatch, text: str, most: int = 4 << 20):
    """Parts of a batch with about ``most`` bytes of text each, so that memory stays bounded."""
    sizes = np.nan_to_num(np.asarray(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False), dtype=float))
    part = (np.cumsum(sizes) // most).astype(np.int64)
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)
