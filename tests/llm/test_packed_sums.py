"""Sums that arrive in many parts take no more memory than their distinct ids need."""

import tracemalloc

import numpy as np

from fundscope.llm.packed import pack_sums, unpack_sums


def _packed(ids, values):
    (row,) = pack_sums(ids, values, 1).to_pylist()
    return row["n"], row["packed"]


def test_sums_over_many_parts():
    rng = np.random.default_rng(5)
    expected = np.zeros((1000, 3))
    rows = []
    for _ in range(400):
        ids = np.sort(rng.choice(1000, 700, replace=False))
        values = rng.integers(0, 9, (700, 3))
        expected[ids] += values
        rows.append(_packed(ids, values))
    ids, sums = unpack_sums(rows, 3)
    assert ids.tolist() == list(range(1000)) and (sums == expected).all()


def test_memory_follows_the_distinct_ids():
    row = _packed(np.arange(20_000), np.ones((20_000, 12), np.int64))

    def peak(parts):
        tracemalloc.start()
        try:
            _, sums = unpack_sums((row for _ in range(parts)), 12)
            assert (sums == parts).all()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(160) < 1.5 * peak(20)
