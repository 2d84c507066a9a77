"""Sums by id over partitions, with the partial sums travelling as packed arrays.

Tasks that each know a part of many ids' sums send one row per receiving partition instead of
one row per id, and numpy adds them up there. Most sums are small counts. They travel as integers,
and ids as steps between them, with all lowest bytes first: the higher bytes are zeros, which
compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

PACKED_SUMS = "part int, n int, packed binary"
HELD_SUMS = 1 << 17  # partial sums that are unpacked before they are added up, at least


def _planes(column: np.ndarray) -> bytes:
    """Eight-byte numbers with all their lowest bytes first, then the next ones."""
    return np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(raw: bytes, n: int, at: int) -> np.ndarray:
    return np.frombuffer(raw, np.uint8, 8 * n, at).reshape(8, n).T.copy().view(np.int64).ravel()


def _pack_column(column: np.ndarray) -> bytes:
    """A column behind a byte that says whether it holds integers."""
    whole = column.astype(np.int64)
    return b"\1" + _planes(whole) if (whole == column).all() else b"\0" + _planes(column)


def pack_sums(ids: np.ndarray, values: np.ndarray, n_parts: int) -> pa.RecordBatch:
    """One row for each partition: its ids and their rows of ``values``."""
    zstd = pa.Codec("zstd", 1)
    part = (ids.view(np.uint64) >> np.uint64(7)) % np.uint64(n_parts)
    order = np.lexsort((ids, part))
    edges = np.searchsorted(part[order], np.arange(n_parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(edges)):
        at = order[edges[p] : edges[p + 1]]
        steps = np.diff(ids[at], prepend=0)  # wraps around, as the sum of the steps does
        raw = _planes(steps) + b"".join(map(_pack_column, values[at].astype(np.float64).T))
        rows.append((int(p), len(at), zstd.compress(raw, asbytes=True)))
    kinds = (pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["part", "n", "packed"])


def unpack(rows: Iterable[tuple[int, bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and values of packed rows, as they were sent."""
    zstd = pa.Codec("zstd", 1)
    ids, values = [np.empty(0, np.int64)], [np.empty((0, width))]
    for n, packed in rows:
        size = 8 * n + 1  # a column with its first byte
        raw = zstd.decompress(packed, 8 * n + size * width, asbytes=True)
        ids.append(np.cumsum(_from_planes(raw, n, 0)))
        starts = [8 * n + size * i for i in range(width)]
        columns = [_from_planes(raw, n, at + 1) for at in starts]
        columns = [c if raw[at] else c.view(np.float64) for c, at in zip(columns, starts)]
        values.append(np.column_stack(columns).astype(np.float64) if width else np.empty((n, 0)))
    return np.concatenate(ids), np.concatenate(values)


def unpack_sums(rows: Iterable[tuple[int, bytes]], width: int, tally: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of packed rows, in order, and the sums of their values, or of what ``tally`` makes of ids and values.

    Rows are added up as they come. An id arrives from many partitions, and more of them the larger the
    input is, so what is held unpacked follows the distinct ids only.
    """
    read = (lambda held: tally(*unpack(held, width))) if tally else (lambda held: unpack(held, width))
    ids, values = read([])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[0]
        if size >= max(HELD_SUMS, len(ids)):
            ids, values = _add_up(ids, values, *read(held))
            held, size = [], 0
    return _add_up(ids, values, *read(held))


def _add_up(ids: np.ndarray, values: np.ndarray, more_ids: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, values = np.concatenate([ids, more_ids]), np.concatenate([values, more])
    order = np.argsort(ids)
    ids = ids[order]
    starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.empty(0, np.int64)
    return ids[starts], np.add.reduceat(values[order], starts, axis=0) if len(starts) else values


def packed_rows(table: pa.Table) -> Iterator[tuple[int, bytes]]:
    for n, packed in zip(table["n"].to_pylist(), table["packed"]):
        yield n, packed.as_buffer()
