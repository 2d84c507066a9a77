"""Finding benchmark passages in a collection with suffix arrays.

The collection is indexed shard by shard: a shard's suffix array holds the positions of its
words in the lexicographic order of what follows, as deep as a window is long. Every suffix
of every benchmark item is looked up in every shard by binary search, all of a block of
items at once. Hits that follow each other in both the item and the text are one match, so
the longest verbatim match of every item in every text is known with its place in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.clashes import put_back, set_aside
from fundscope.llm.words import ALPHANUMERIC, Words, split_words

WINDOW = 10
BLOCK_WORDS = 2_000_000  # benchmark words that a task holds at a time
MATCH = pa.struct([("item", pa.string()), ("item_word", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
ADDED = {"n_words", "passages", "matches"}


class SuffixArray:
    """The suffixes of a shard's words, sorted by their first ``depth`` words. A zero ends each text."""

    def __init__(self, words: Words, depth: int):
        texts = len(words.counts)
        self.words = np.zeros(len(words.hashes) + texts + depth, dtype=np.uint64)
        self.place = np.arange(len(words.hashes)) + words.rows()  # a word's position, counting the zeros before it
        self.words[self.place] = words.hashes | np.uint64(1)
        self.order = self._sorted(depth)

    def _sorted(self, depth: int) -> np.ndarray:
        order = self.place[np.argsort(self.words[self.place])]
        tied = np.arange(len(order))  # places in the order that are not settled yet
        group = np.zeros(len(order), dtype=np.int64)
        for k in range(1, depth + 1):
            # Suffixes tie while they agree in their first k words.
            own = order[tied]
            new = np.ones(len(tied), dtype=bool)
            new[1:] = (self.words[own[1:] + k - 1] != self.words[own[:-1] + k - 1]) | (group[tied[1:]] != group[tied[:-1]])
            run = np.cumsum(new)
            shared = np.bincount(run)[run] > 1
            tied, run = tied[shared], run[shared]
            if k == depth or not len(tied):
                break
            group[tied] = run
            own = order[tied]
            order[tied] = own[np.lexsort((self.words[own + k], run))]
        return order

    def ranges(self, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query, a row of words of which the first ``length`` count: where its matches
        begin and end in the order."""
        return self._bound(queries, lengths, False), self._bound(queries, lengths, True)

    def _bound(self, queries, lengths, after):
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, sign = self.order[middle], np.zeros(len(open_), np.int8)
            left = np.arange(len(open_))
            for k in range(queries.shape[1]):
                left = left[lengths[open_[left]] > k]
                if not left.size:
                    break
                a, b = self.words[at[left] + k], queries[open_[left], k]
                sign[left] = np.where(a < b, -1, a > b)
                left = left[a == b]
            right = sign <= 0 if after else sign < 0
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[tuple]:
    """The benchmark's windows, in blocks that fit a task: their words and lengths, their places in
    their items, and the items. An item's windows stand together, in order."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], ALPHANUMERIC):
                own = [h.tobytes() for h in np.split(words.hashes | np.uint64(1), words.offsets[1:-1])]
                part = batch["item"].slice(words.first_row, len(own))
                yield pa.RecordBatch.from_arrays([part, pa.array(own, pa.binary())], names=["item", "words"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    items = items.mapInArrow(hashes, "item string, words binary").filter(F.length("words") > 0)
    total = items.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.hash("words"), F.lit(blocks)) == block).collect()
        queries, lengths, places, names = [], [], [], []
        for row in rows:
            words = np.frombuffer(row["words"], np.uint64)
            size = min(window, len(words))
            own = np.zeros((len(words) - size + 1, window), np.uint64)
            own[:, :size] = np.lib.stride_tricks.sliding_window_view(words, size)
            queries.append(own)
            lengths += [size] * len(own)
            places.append(np.arange(len(own)))
            names += [row["item"]] * len(own)
        if rows:
            yield np.concatenate(queries), np.array(lengths), np.concatenate(places), np.array(names, dtype=object)


class LongestMatches:
    """The longest match of each item in each text of a shard. Hits of an item's windows come in from
    its last window to its first, so a hit extends the match that starts one word later in both."""

    def __init__(self, rows: np.ndarray, n_texts: int):
        self.rows = np.append(rows, -1)
        self.length = np.zeros(len(rows) + 1, np.int64)  # of the match from a word on, at the window before
        self.last = np.empty(0, np.int64)
        self.following = -1
        self.best = np.zeros((n_texts, 3), np.int64)  # length, word of the item, word of the shard
        self.found: list[dict[str, tuple]] = [{} for _ in range(n_texts)]

    def add(self, place: int, window: int, first: np.ndarray) -> None:
        """An item's window at ``place`` occurs from each of the words ``first`` on."""
        length = np.full(len(first), window)
        if self.following == place + 1:
            extends = (self.length[first + 1] > 0) & (self.rows[first + 1] == self.rows[first])
            length[extends] = self.length[first + 1][extends] + 1
        self.length[self.last] = 0
        self.length[first] = length
        self.last, self.following = first, place
        order = np.lexsort((-first, length))  # the last one written to a text's row is the longest, then the first
        order = order[length[order] >= self.best[self.rows[first[order]], 0]]
        self.best[self.rows[first[order]]] = np.column_stack([length[order], np.full(len(order), place), first[order]])

    def end_item(self, item: str) -> None:
        for row in np.flatnonzero(self.best[:, 0]).tolist():
            length, place, first = self.best[row].tolist()
            match = (-length, place, first)
            self.found[row][item] = min(match, self.found[row].get(item, match))
        self.length[self.last] = 0
        self.last, self.following = self.last[:0], -1
        self.best[:] = 0

    def of_text(self, row: int, offset: int) -> list[dict]:
        return [
            {"item": item, "item_word": place, "first_word": first - offset, "n_words": -length}
            for item, (length, place, first) in sorted(self.found[row].items())
        ]


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``documents`` with ``n_words``, ``passages`` (``first_word, n_words`` of all stretches of
    benchmark text, which do not overlap) and ``matches``: for each benchmark item with a window in
    the text, by item id, the longest verbatim match as ``item, item_word, first_word, n_words``.
    Of equally long matches the first in the item counts, then the first in the text.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole. A null or
    empty text has no words. Existing columns of these names are replaced. An empty benchmark
    finds nothing.
    """
    documents = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() not in ADDED])
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, window)]  # BLOCK_WORDS each at most

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch[text], ALPHANUMERIC):
                index = SuffixArray(words, window)
                n = len(words.counts)
                inside = np.zeros(len(words.hashes) + 1, np.int64)
                number = np.zeros(len(index.words), np.int64)
                number[index.place] = np.arange(len(index.place))
                rows = words.rows()
                longest = LongestMatches(rows, n)
                for block in blocks:
                    queries, lengths, places, names = block.value
                    low, high = index.ranges(queries, lengths)
                    hits = np.flatnonzero(low < high)[::-1]
                    for i, q in enumerate(hits):
                        first = number[index.order[low[q] : high[q]]]
                        np.add.at(inside, first, 1)
                        np.add.at(inside, first + lengths[q], -1)
                        longest.add(places[q], lengths[q], first)
                        # An item's first hit is the last before windows of another item.
                        if i + 1 == len(hits) or q - places[q] > hits[i + 1]:
                            longest.end_item(names[q])
                # Windows that touch or overlap join into one passage; a passage never leaves its text.
                hit = np.cumsum(inside[:-1]) > 0
                edge = np.ones(len(hit), dtype=bool)
                edge[1:] = rows[1:] != rows[:-1]
                before = np.concatenate([[False], hit[:-1]]) & ~edge
                starts = np.flatnonzero(hit & ~before)
                after = np.concatenate([hit[1:], [False]]) & ~np.concatenate([edge[1:], [True]])
                ends = np.flatnonzero(hit & ~after) + 1
                passages = [[] for _ in range(n)]
                for a, b in zip(starts.tolist(), ends.tolist()):
                    passages[rows[a]].append({"first_word": a - int(words.offsets[rows[a]]), "n_words": b - a})
                part = batch.slice(words.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(words.counts, pa.int64()),
                        pa.array(passages, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
                        pa.array([longest.of_text(i, int(words.offsets[i])) for i in range(n)], pa.list_(MATCH)),
                    ],
                    names=[*part.schema.names, "n_words", "passages", "matches"],
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema)
    passages = "passages array<struct<first_word:bigint,n_words:bigint>>"
    matches = "matches array<struct<item:string,item_word:bigint,first_word:bigint,n_words:bigint>>"
    return documents.mapInArrow(search, f"{fields}n_words bigint, {passages}, {matches}")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage. Columns of any name keep their values."""
    plain, moved = set_aside(documents, ADDED)
    found = benchmark_passages(plain, benchmark)
    return put_back(found.filter(F.size("matches") == 0), documents.columns, moved)
