"""Yield notifications against files decided one by one, over several micro-batches, a restart and a replay."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from fundscope.sources.store import HoldingsStore
from fundscope.sources.tables import holdings_table_path, read_table
from fundscope.streaming.ingest import IngestBatch, StreamTables
from tests.conftest import tables
from tests.test_streaming import land_in_waves, run


def plain_notifications(files, successes, history, appended):
    """Each loaded snapshot against the latest earlier one stored at that moment."""
    stored, out = set(history), {}
    for f in sorted(files, key=lambda f: (f.landed_at, f.file_path)):
        if f.file_path not in successes:
            continue
        dates = [d for code, d in stored if code == f.etf_code and d < f.date_of_pull]
        stored.add((f.etf_code, f.date_of_pull))
        if not dates:
            continue
        sides = []
        for day in (max(dates), f.date_of_pull):
            bonds = defaultdict(list)
            for r in appended.get((f.etf_code, day)) or history[f.etf_code, day]:
                if r.ticker is not None and r.name is not None:
                    bonds[r.ticker, r.name].append(r.ytm_pct)
            sides.append({k: v[0] for k, v in bonds.items() if len(v) == 1 and v[0] is not None})
        moves = {k: round(sides[1][k] - sides[0][k], 6) for k in sides[0].keys() & sides[1].keys()}
        moves = {k: m for k, m in moves.items() if abs(m) >= 0.1}
        if moves:
            rises, falls = [m for m in moves.values() if m > 0], [m for m in moves.values() if m < 0]
            names = sorted((name for _, name in moves), key=str.encode)
            out[f.etf_code, f.date_of_pull] = (max(dates), len(moves), max(rises, default=None), min(falls, default=None), names)
    return out


def by_snapshot(store):
    rows = defaultdict(list)
    for r in store.read().collect():
        rows[r.etf_code, r.date_of_pull].append(r)
    return dict(rows)


def test_notifications(spark, scratch):
    folder = tables("odd")
    registry, files = read_table(spark, folder, "fund_registry"), read_table(spark, folder, "feed_files")
    base = [holdings_table_path(folder)]
    history = by_snapshot(HoldingsStore(spark, f"{scratch}/none", base=base))
    stores = [HoldingsStore(spark, f"{scratch}/store-{i}", base=base) for i in range(2)]
    t = [StreamTables(report=f"{scratch}/report-{i}", notifications=f"{scratch}/notices-{i}") for i in range(2)]

    # Several micro-batches, with a stop and a restart.
    landing = f"{scratch}/landing"
    parts, names, cut = land_in_waves(folder, landing, waves=2)
    run(spark, landing, registry, stores[0], scratch, t[0])
    for i in range(cut, len(parts)):
        pq.write_table(parts[i], os.path.join(landing, names[i]))
    run(spark, landing, registry, stores[0], scratch, t[0])
    # One micro-batch, which is replayed as after a crash.
    body = IngestBatch(registry, stores[1], t[1])
    body(files, 0)
    body(files, 0)

    successes = {r.file_path for r in spark.read.parquet(t[1].report).filter("status = 'success'").collect()}
    expected = plain_notifications(files.collect(), successes, history, by_snapshot(stores[1]))
    assert expected
    for table in t:
        rows = spark.read.parquet(table.notifications).drop("batch_id").collect()
        assert {(r.etf_code, r.date_of_pull): tuple(r)[2:] for r in rows} == expected
        assert len(rows) == len(expected)
