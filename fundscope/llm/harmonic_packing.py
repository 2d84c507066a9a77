"""Packing documents into training sequences of fixed capacity, by harmonic classes.

A piece of text belongs to class k if k of such pieces fill a sequence but k + 1 could be too many:
its length lies between capacity / (k + 1) and capacity / k. A sequence of class k takes exactly k
pieces, so a worker fills sequences one after the other, knows each piece's place at once, and needs
no other worker for it. A document is cut into full sequences and a rest, and a rest whose class
would leave much padding is cut once more, at the length that the next class fills exactly.

When a worker is done, each class has one sequence at most that isn't full. Their pieces go on to
fewer workers, which fill sequences in the same way, and so on until one is left. It lays what remains
end to end: one sequence for each class at most, however large the collection is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fundscope.llm.word_bpe import ENCODED_BYTES, Library, share_vocabulary, text_encoder, text_slices
from fundscope.session import materialize

SPARE = 64  # a sequence of one class stays padded by a 64th of its capacity at most
FAN_IN = 64  # workers whose unfinished sequences one worker goes on with
OUT_IDS = 1 << 20  # ids of one batch of pieces, about
PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
NAMES = ["doc_id", *(field.split()[0] for field in PIECE.split(", "))]

# doc_id, start, ids (little-endian unsigned 32-bit numbers), number of the document's ids
Piece = tuple[object, int, bytes, int]


@lru_cache(maxsize=None)
def cuts(length: int, capacity: int) -> tuple[int, ...]:
    """Lengths of the pieces of a document's rest, which is shorter than a sequence."""
    if not length:
        return ()
    k = capacity // length
    if k * length >= capacity - capacity // SPARE:
        return (length,)
    fitting = capacity // (k + 1)
    return (fitting, *cuts(length - fitting, capacity))


def pieces_of(doc_id, ids: np.ndarray, capacity: int) -> Iterator[Piece]:
    """A document's pieces: full sequences first, then those of the rest."""
    raw, at = ids.astype("<u4").tobytes(), 0
    for length in [capacity] * (len(ids) // capacity) + [*cuts(len(ids) % capacity, capacity)]:
        yield doc_id, at, raw[4 * at : 4 * (at + length)], len(ids)
        at += length


def _placed(pieces: Iterable[Piece], number: int | None) -> Iterator[tuple]:
    """Pieces as rows of one sequence; without a number, of none yet."""
    offset = 0
    for doc_id, start, ids, tokens in pieces:
        yield doc_id, start, len(ids) // 4, ids, tokens, number, None if number is None else offset
        offset += len(ids) // 4


def fill(pieces: Iterable[Piece], capacity: int, first: int, last: bool) -> Iterator[tuple]:
    """Rows of ``PIECE`` for all ``pieces``. Sequences are numbered from ``first``; pieces of unfinished
    ones have no number, or are laid end to end if this worker is the ``last``."""
    open_: dict[int, list[Piece]] = {}
    for piece in pieces:
        k = capacity // (len(piece[2]) // 4)
        bin_ = open_.setdefault(k, [])
        bin_.append(piece)
        if len(bin_) == k:
            yield from _placed(open_.pop(k), first)
            first += 1
    rest = [piece for k in sorted(open_) for piece in open_[k]]
    if not last:
        yield from _placed(rest, None)
        return
    row, room = [], capacity
    for doc_id, start, ids, tokens in rest:
        while ids:
            part, ids = ids[: 4 * room], ids[4 * room :]
            row.append((doc_id, start, part, tokens))
            start, room = start + len(part) // 4, room - len(part) // 4
            if not room:
                yield from _placed(row, first)
                row, room, first = [], capacity, first + 1
    yield from _placed(row, first)


def _worker(read: Callable[[pa.RecordBatch], Iterator[Piece]], capacity: int, step: int, last: bool, key: pa.DataType):
    """The work of one task: its pieces in, rows of pieces out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every worker of every step has numbers of its own.
        first = step << 56 | TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for row in fill((piece for batch in batches for piece in read(batch)), capacity, first, last):
            rows.append(row)
            size += row[2]
            if size >= OUT_IDS:
                yield batch_of(rows)
                rows, size = [], 0
        yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [key, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=NAMES)

    return work


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text of ``documents`` (``doc_id``, ``text``), append ``end_id``, and pack all ids into
    sequences of at most ``capacity`` ids.

    Returns the pieces: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids`` as
    little-endian unsigned 32-bit numbers, ``doc_tokens`` (ids of the whole document), ``sequence_id`` and
    ``offset``, its place there. Each id lies in one piece, and pieces follow each other without a gap.

    A null text is empty and leaves the end alone. Rows may repeat, and a null ``doc_id`` is one like any
    other. Other columns are left out.
    """
    name = share_vocabulary(documents.sparkSession, vocabulary_path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    key = to_arrow_type(documents.schema["doc_id"].dataType)

    def encoded(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoder = text_encoder(name, Library)
        for part in text_slices(batch, "text", ENCODED_BYTES):
            ids, counts = encoder.encode(part["text"].to_pylist())
            ends = np.cumsum(counts)
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            for doc_id, end, n in zip(part["doc_id"].to_pylist(), ends.tolist(), (counts + 1).tolist()):
                yield from pieces_of(doc_id, ids[end - n : end], capacity)

    def again(batch: pa.RecordBatch) -> Iterator[Piece]:
        yield from zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")))

    schema = f"doc_id {kind}, {PIECE}"
    packed = materialize(documents.select("doc_id", "text").mapInArrow(_worker(encoded, capacity, 0, False, key), schema), "packed-0")
    steps, workers = [packed], packed.select(F.input_file_name()).distinct().count()
    while workers:
        workers = -(-workers // FAN_IN)
        left = steps[-1].filter(F.col("sequence_id").isNull()).coalesce(workers)
        work = _worker(again, capacity, len(steps), workers == 1, key)
        steps.append(materialize(left.mapInArrow(work, schema), f"packed-{len(steps)}"))
        workers = 0 if workers == 1 else workers
    whole = steps[0]
    for step in steps[1:]:
        whole = whole.unionByName(step)
    return whole.filter(F.col("sequence_id").isNotNull())
