"""Vectorised word splitting and hashing over Arrow text columns.

Word separators are always ASCII bytes, so a text can be split on its UTF-8 bytes without
decoding it. Words are hashed with a rolling polynomial over the lower-cased bytes, which
numpy computes for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # texts are processed in slices of about this size; a longer text is a slice of its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _byte_classes(is_word) -> np.ndarray:
    """A value for each byte: 0 for a separator, else a random-looking odd number; A-Z equal a-z."""
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    values = mix(lowered + np.uint64(1)) | np.uint64(1)
    values[[not is_word(int(b)) for b in lowered]] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(32))


# Words are runs without white space, or runs of letters and digits (any non-ASCII byte counts as a letter).
SPACE_SEPARATED = _byte_classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALPHANUMERIC = _byte_classes(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    return _powers(n, _BASE), _powers(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))


_usual_tables = cache(_power_tables)  # made where texts are split, not on import


@dataclass
class Words:
    """The words of a slice of texts: hashes in text order, and where each text's words start."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray  # one more than there are texts
    stems: np.ndarray | None = None  # hashes of the words' first bytes, if asked for

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text's number within the slice, for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)


def split_words(column: pa.Array, classes: np.ndarray, stem_bytes: int = 0, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text of ``column``, in slices of consecutive texts; with
    ``stem_bytes``, also hashes of each word's first so many bytes."""
    starts, data = text_bytes(column)
    row = 0
    while row < len(starts) - 1:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + slice_bytes, side="right")) - 1)
        values = classes[data[starts[row] : starts[end]]]
        n = len(values)
        powers, inverses = _usual_tables(slice_bytes) if n <= slice_bytes else _power_tables(n)
        inside = np.zeros(n + 2, dtype=np.int8)
        inside[1:-1] = values != 0
        bounds = starts[row : end + 1] - starts[row]
        # A word starts after a separator or at the start of a text, and ends likewise.
        begins = inside[1:-1] > inside[:-2]
        ends = inside[1:-1] > inside[2:]
        edge = bounds[:-1][bounds[:-1] < n]
        begins[edge] = inside[edge + 1] == 1
        last = bounds[1:][bounds[1:] > 0] - 1
        ends[last] = inside[last + 1] == 1
        first, final = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers[:n], out=sums[1:])
        hashes = mix((sums[final + 1] - sums[first]) * inverses[first])
        stems = None
        if stem_bytes:
            stems = mix((sums[np.minimum(final + 1, first + stem_bytes)] - sums[first]) * inverses[first])
        yield Words(row, hashes, np.searchsorted(first, bounds), stems)
        row = end


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text each lies in; a text with fewer
    words, but not none, gives its whole sequence as one run."""
    h, counts = words.hashes, words.counts
    full = len(h) - size + 1
    rows = words.rows()
    if full > 0:
        runs = np.zeros(full, dtype=np.uint64)
        for k in range(size):
            runs = runs * _BASE + h[k : k + full]
        whole = rows[:full] == rows[size - 1 :]
        runs, owners = mix(runs[whole]), rows[:full][whole]
    else:
        runs, owners = np.empty(0, np.uint64), np.empty(0, np.int32)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            at = np.minimum(words.offsets[short] + k, len(h) - 1)
            extra = np.where(more, extra * _BASE + h[at], extra)
        extra = mix(extra + counts[short].astype(np.uint64) * _MIX)  # a short text never equals a full run
        runs, owners = np.concatenate([runs, extra]), np.concatenate([owners, short.astype(np.int32)])
    return runs, owners
