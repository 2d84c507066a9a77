"""Numbers that vendors write with commas or a percent sign come back into the store, and nothing else changes."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from fundscope.functions.columns import hundredfold, parse_written_number, written_date
from fundscope.operators.cleaning import clean_holdings
from fundscope.plans import corrections, ingest
from fundscope.schema import FEED_FILES_SCHEMA, MEASURE_COLUMNS, MEASURE_HEADERS, RAW_COLUMNS, REGISTRY_SCHEMA
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.store import HoldingsStore
from tests.conftest import tables
from tests.test_corrections import backfilled


def python_number(text):
    """The number that a cell means, by splitting its digits at commas."""
    text = (text or "").removesuffix("%").strip(" ")
    whole, point, rest = text.partition(".")
    first, *threes = whole.lstrip("+-").split(",")
    if threes and not (1 <= len(first) <= 3 and all(re.fullmatch("[0-9]{3}", t) for t in threes)):
        return None
    plain = whole.replace(",", "") + point + rest
    return float(plain) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", plain) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_version(spark, scale, scratch):
    files, registry, store, report = backfilled(spark, tables(scale), scratch)
    before = {r.id: r for r in store.read().collect()}
    records = scan_feed_files(files, registry)
    raw = {(r.file_path, r.row_pos): r for r in records.collect()}
    sent = defaultdict(list)
    for r in sorted(clean_holdings(records, 1000).collect(), key=lambda r: r.row_pos):
        sent[r.file_path].append(r)
    source = {(r.etf_code, r.date_of_pull): r.file_path for r in report.filter("status = 'success'").collect()}
    for f in sorted(files.collect(), key=lambda f: (f.landed_at, f.file_path)):
        if sent[f.file_path]:
            source.setdefault((f.etf_code, f.date_of_pull), f.file_path)
    stored = defaultdict(list)
    for r in sorted(before.values(), key=lambda r: r.id):
        stored[r.etf_code, r.date_of_pull, r.ticker, r.name].append(r)
    expected, after, taken = {}, dict(before), defaultdict(int)
    for snapshot, path in source.items():
        for r in sent[path]:
            key = (*snapshot, r.ticker, r.name)
            taken[key] += 1
            if taken[key] > len(stored[key]):
                continue
            old = stored[key][taken[key] - 1]
            new = {c: python_number(raw[path, r.row_pos][RAW_COLUMNS[h]]) for h, c in MEASURE_HEADERS.items() if old[c] is None and r[c] is None}
            new = {c: v for c, v in new.items() if v is not None and (c != "weight_pct" or v != 0)}
            if new:
                values = {c: new.get(c, old[c]) for c in MEASURE_COLUMNS}
                expected[path, r.row_pos] = (*key, *values.values(), len(new))
                after[old.id] = tuple(values.get(c, old[c]) for c in old.asDict())
    found = corrections.restore_lost_numbers(files, registry, report, store, 1000).collect()
    assert {(r.file_path, r.row_pos): tuple(r)[2:] for r in found} == expected and expected
    assert {r.id: tuple(r) for r in store.read().collect()} == {i: tuple(r) for i, r in after.items()}
    assert corrections.restore_lost_numbers(files, registry, report, store, 1000).isEmpty()


def test_written_numbers(spark):
    cells = {
        "1,234.50": 1234.5, "5.1%": 5.1, "1,23": None, "-12,345,678": -12345678.0, "1234,567": None, "1,234,56": None, " 7 %": 7.0,
        "5%%": None, "%": None, "": None, "1,234.5,6": None, "12": 12.0, ",123": None, "1,234e2": 123400.0, "-": None, None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", parse_written_number("cell").alias("n")).collect()
    assert {r.cell: r.n for r in rows} == cells
    cells = {"0.05123": 5.123, "5e-3": 0.5, "-.07 ": -7.0, "inf": float("inf"), "a": None, "1.1.1": None, "0": 0.0}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", parse_written_number(hundredfold("cell")).alias("n")).collect()
    assert {r.cell: r.n for r in rows} == cells


def test_written_dates(spark):
    cells = {"Jan 04, 2033": dt.date(2033, 1, 4), "2033-12-04": dt.date(2033, 12, 4), "Feb 29, 2033": None, "anF 04, 2033": None, "Jan 4, 2033": None, "2033-1-4": None, "-": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", written_date("cell").alias("d")).collect()
    assert {r.cell: r.d for r in rows} == cells


def test_repeated_lines_are_paired_in_order(spark, scratch):
    # Made-up file: three lines without a ticker, of which the first and last can be read again.
    text = 'Ticker,Name,Weight (%),Market Value\n,Forward,1.5,"1,000"\n,Forward,2,-\n,Forward,0.0%,"-2,000.5"\n'
    files = spark.createDataFrame([("a.csv", "F", dt.date(2026, 1, 5), dt.datetime(2026, 1, 6), text)], FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("F", "Fund", "", 0)], REGISTRY_SCHEMA)
    store = HoldingsStore(spark, f"{scratch}/store")
    report = ingest.backfill_ingest(files, registry, store, f"{scratch}/report")
    found = corrections.restore_lost_numbers(files, registry, report, store).collect()
    assert {(r.row_pos, r.weight_pct, r.market_value, r.filled) for r in found} == {(1, 1.5, 1000.0, 1), (3, None, -2000.5, 1)}
    assert [r.market_value for r in store.read().orderBy("id").collect()] == [1000.0, None, -2000.5]
    # Keys and ids are found without the values filled in.
    for narrow in (store.snapshot_keys(), store.read().agg({"id": "max"})):
        assert "Join" not in narrow._jdf.queryExecution().optimizedPlan().toString()
