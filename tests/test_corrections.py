"""Recovered files and late corrections against plain Python over whole tables."""

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pytest

from fundscope.operators.cleaning import CLEAN_VALUE_COLUMNS
from fundscope.plans import corrections, ingest
from fundscope.schema import FEED_FILES_SCHEMA, KNOWN_HEADERS, NULL_TOKENS, RAW_COLUMNS, REGISTRY_SCHEMA
from fundscope.sources.store import HoldingsStore
from fundscope.sources.tables import holdings_table_path, read_table
from tests.conftest import tables
from tests.test_cleaning_brute_force import python_clean

PLAIN = {re.sub(r"\s", "", h).lower(): h for h in KNOWN_HEADERS}


def backfilled(spark, folder, scratch):
    store = HoldingsStore(spark, f"{scratch}/store", base=[holdings_table_path(folder)])
    files, registry = read_table(spark, folder, "feed_files"), read_table(spark, folder, "fund_registry")
    return files, registry, store, ingest.backfill_ingest(files, registry, store, f"{scratch}/report", max_rows=1000)


def python_recover(content):
    """The header's place and the cleaned rows of a file, found with the csv module."""
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r]
    found = [[PLAIN.get(re.sub(r"\s", "", cell).lower()) for cell in r] for r in records]
    at = next((i for i, names in enumerate(found) if len({n for n in names if n}) >= 6), None)
    if at is None:
        return None, []
    header = [name or cell for name, cell in zip(found[at], records[at])]
    data = records[at + 1 :]
    if any(len(r) > len(header) for r in data) or "Weight (%)" not in header:
        return at, []
    rows = []
    for pos, record in enumerate(data, 1):
        cells = {h: record[header.index(h)] if h in header and header.index(h) < len(record) else None for h in KNOWN_HEADERS}
        rows.append({"row_pos": pos} | {RAW_COLUMNS[h]: None if v in NULL_TOKENS else v for h, v in cells.items()})
    kept, _ = python_clean(header, rows)
    return at, [values for _, values in kept.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovery_equals_plain_version(spark, scale, scratch):
    files, _, store, report = backfilled(spark, tables(scale), scratch)
    stored = {tuple(r) for r in store.snapshot_keys().collect()}
    before = store.read().count()
    failed = {r.file_path: r.reason for r in report.filter("status = 'failed' AND reason <> 'unknown_feed'").collect()}
    expected, added = {}, 0
    for f in sorted(files.collect(), key=lambda f: (f.landed_at, f.file_path)):
        if f.file_path not in failed:
            continue
        at, rows = python_recover(f.content)
        keys = [(r["ticker"], r["name"]) for r in rows if r["ticker"] is not None and r["name"] is not None]
        loads = bool(rows) and (f.etf_code, f.date_of_pull) not in stored and len(keys) == len(set(keys))
        if loads:
            stored.add((f.etf_code, f.date_of_pull))
            added += len(rows)
        expected[f.file_path] = (f.etf_code, f.date_of_pull, failed[f.file_path], at, len(rows), loads)
    found = corrections.recover_failed_files(files, report, store, f"{scratch}/recovered", 1000).collect()
    assert {r.file_path: tuple(r)[1:] for r in found} == expected
    assert any(r.loaded for r in found) and store.read().count() == before + added


def test_moved_and_respelled_headers(spark, scratch):
    line = "{0},Bond {0},2.5,5.1,100,99"
    texts = {  # made-up files of one fund, whose header should be the second record
        "moved.csv": ["Fund", "As of today", "", "More", "Ticker,Name,Weight (%),YTM (%),Market Value,Price", line.format("A")],
        "respelled.csv": ["Fund", "TICKER,name,Weight(%),ytm (%),MarketValue, Price ,weight (%)", line.format("B") + ",7"],
        "repeated.csv": ["Ticker,Name,Weight(%),YTM (%),Market Value,Price", line.format("C"), line.format("C")],
        "five.csv": ["Fund", "Ticker,Name,Weights,YTM (%),Market Value,Price", line.format("D")],
    }  # " " is a space that doesn't break
    days = {name: dt.date(2026, 1, i) for i, name in enumerate(texts, 5)}
    landed = dt.datetime(2026, 2, 1, 12)
    files = spark.createDataFrame([(n, "F", days[n], landed, "\r\n".join(t)) for n, t in texts.items()], FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("F", "Fund", "", 1)], REGISTRY_SCHEMA)
    store = HoldingsStore(spark, f"{scratch}/store")
    report = ingest.backfill_ingest(files, registry, store, f"{scratch}/report")
    assert report.filter("status = 'success'").isEmpty()
    found = {r.file_path: tuple(r)[4:] for r in corrections.recover_failed_files(files, report, store, f"{scratch}/recovered").collect()}
    assert found == {"moved.csv": (3, 1, True), "respelled.csv": (1, 1, True), "repeated.csv": (0, 2, False), "five.csv": (None, 0, False)}
    assert {(r.ticker, r.weight_pct, r.price) for r in store.read().collect()} == {("A", 2.5, 99.0), ("B", 2.5, 99.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_corrections_equal_plain_version(spark, scale, scratch):
    files, registry, store, report = backfilled(spark, tables(scale), scratch)
    late = {r.file_path: (r.etf_code, r.date_of_pull) for r in report.filter("reason = 'already_loaded'").collect()}
    values = [c for c in CLEAN_VALUE_COLUMNS if c not in ("ticker", "name")]

    def groups(rows):
        out = defaultdict(list)
        for r in rows:
            out[r["ticker"], r["name"]].append(tuple(r[c] for c in values))
        return out

    stored, sent = defaultdict(list), defaultdict(list)
    for r in store.read().collect():
        stored[r.etf_code, r.date_of_pull].append(r)
    outcomes = ingest.file_outcomes(files, registry, report.filter("reason = 'already_loaded'"), 1000, None)
    for r in outcomes.selectExpr("file_path", "inline(rows)").collect():
        sent[r.file_path].append(r)
    expected = {}
    at = values.index("weight_pct")
    for path, rows in sent.items():
        old, new = groups(stored[late[path]]), groups(rows)
        for key in {*old, *new}:
            if Counter(old[key]) != Counter(new[key]):
                change = "changed" if old[key] and new[key] else "added" if new[key] else "removed"
                weights = [[v[at] for v in side if v[at] is not None] for side in (old[key], new[key])]
                sums = [pytest.approx(sum(w)) if w else None for w in weights]
                expected[path, *key] = (change, len(old[key]), len(new[key]), *sums)
    found = corrections.late_corrections(files, registry, report, store, 1000).collect()
    assert {(r.file_path, r.ticker, r.name): tuple(r)[5:] for r in found} == expected
    assert expected and len(found) == len(expected)


def test_an_exact_copy_corrects_nothing(spark, scratch):
    text = "Ticker,Name,Weight (%),Price\nA,Bond,1.5,99\nA,Bond,1.5,99\n,Forward,-1,\n,Forward,-1,\n"  # made up
    rows = [(f"{i}.csv", "F", dt.date(2026, 1, 5), dt.datetime(2026, 1, 6 + i), t) for i, t in enumerate([text.replace("A,Bond,1.5,99\n", "", 1), text, text.replace("-1", "-2", 1)])]
    rows.append(("copy.csv", "F", dt.date(2026, 1, 5), dt.datetime(2026, 1, 20), rows[0][4]))
    files = spark.createDataFrame(rows, FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("F", "Fund", "", 0)], REGISTRY_SCHEMA)
    store = HoldingsStore(spark, f"{scratch}/store")
    report = ingest.backfill_ingest(files, registry, store, f"{scratch}/report")
    found = {(r.file_path, r.name): (r.change, r.stored_rows, r.file_rows) for r in corrections.late_corrections(files, registry, report, store).collect()}
    assert found == {("1.csv", "Bond"): ("changed", 1, 2), ("2.csv", "Bond"): ("changed", 1, 2), ("2.csv", "Forward"): ("changed", 2, 2)}
