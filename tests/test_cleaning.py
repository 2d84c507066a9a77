"""Cleaning rules on a small invented feed, and the fused per-file path against the
row-level operators on the real tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundscope.functions.columns import parse_number
from fundscope.operators import cleaning
from fundscope.schema import FEED_FILES_SCHEMA, REGISTRY_SCHEMA
from fundscope.sources.feeds import parse_feed_files, scan_feed_files
from fundscope.sources.tables import read_table
from tests.conftest import tables

# A made-up vendor file: nine non-blank preamble records, a blank line, the header, seven
# holdings and a footer whose quoted text spans two lines.
FEED = """Example Bond Fund
Fund Holdings as of,"Sep 01, 2025"
Inception Date,"Dec 17, 2007"
Shares Outstanding,"1,000.00"

Stock,"-"
Bond,"-"
Cash,"-"
Other,"-"
Note,"synthetic"
Ticker,Name,Sector,Asset Class,Market Value,Weight (%),Notional Value,Shares,Price,Location,YTM (%),Maturity
MEX1,MEXICO 2030,Sovereign,Fixed Income,"1,500.00",2.5,1500,10,99.5,Mexico,6.0,"Jan 15, 2030"
BRA1,"BRAZIL ""A"", 2031",Sovereign,Fixed Income,900,1.5,900,9,100,Brazil,-,"Feb 01, 2031"
ZERO,ZERO WEIGHT,Sovereign,Fixed Income,1,0.00,1,1,1,Peru,5.0,"Mar 01, 2032"
-,USD CASH,Cash,Cash,-50,-0.25,-50,-50,1,United States,N/A,-
NA,NO WEIGHT,Agency,Fixed Income,10,-,10,1,10,Chile,4.0,"Apr 01, 2033"
S5,FIVE FIELDS,Agency,,,0.5,,,,Peru,,
S4,FOUR FIELDS,Agency,,,0.5,,,,,,
"Holdings are subject
to change."
"""

EXPECTED_NAMES = ["MEXICO 2030", 'BRAZIL "A", 2031', "USD CASH", "NO WEIGHT", "FIVE FIELDS"]


def _frames(spark, content, code="TEST", header_row=9):
    files = spark.createDataFrame(
        [("landing/a.csv", code, dt.date(2025, 9, 1), dt.datetime(2025, 9, 1, 20), content)], FEED_FILES_SCHEMA
    )
    registry = spark.createDataFrame([(code, "Test Fund", "https://feeds.example/test", header_row)], REGISTRY_SCHEMA)
    return files, registry


def _clean(spark, content, **kw):
    files, registry = _frames(spark, content)
    return cleaning.clean_holdings(scan_feed_files(files, registry), **kw).orderBy("row_pos").collect()


def test_scan_yields_every_record_after_the_header(spark):
    files, registry = _frames(spark, FEED)
    rows = scan_feed_files(files, registry).orderBy("row_pos").collect()
    assert len(rows) == 8
    assert rows[1].name_raw == 'BRAZIL "A", 2031'
    assert rows[3].ticker_raw == "-" and rows[3].ytm_raw is None
    assert rows[4].ticker_raw is None
    assert rows[7].ticker_raw == "Holdings are subject\nto change." and rows[7].name_raw is None


def test_clean_keeps_five_rows_with_parsed_numbers(spark):
    rows = _clean(spark, FEED)
    assert [r.name for r in rows] == EXPECTED_NAMES
    mex, bra, cash, noweight, five = rows
    assert (mex.weight_pct, mex.ytm_pct, mex.market_value) == (2.5, 6.0, None)
    assert (bra.ytm_pct, bra.market_value) == (None, 900.0)
    assert (cash.ticker, cash.weight_pct, cash.market_value) == ("-", -0.25, -50.0)
    assert (noweight.ticker, noweight.weight_pct, noweight.ytm_pct) == (None, None, 4.0)
    assert five.location == "Peru" and five.market_value is None


def test_cap_counts_only_nonzero_weights(spark):
    rows = _clean(spark, FEED, max_rows=3)
    assert [r.name for r in rows] == ["MEXICO 2030", 'BRAZIL "A", 2031', "USD CASH"]


def test_crlf_and_bom_read_the_same(spark):
    rows = _clean(spark, "﻿" + FEED.replace("\n", "\r\n"))
    assert [r.name for r in rows] == EXPECTED_NAMES


def test_renamed_ticker_header_lowers_the_threshold(spark):
    rows = _clean(spark, FEED.replace("Ticker,Name", "Other,Name", 1))
    assert [r.name for r in rows] == EXPECTED_NAMES
    assert all(r.ticker is None for r in rows)


def test_missing_weight_header_fails_the_file(spark):
    content = FEED.replace("Weight (%)", "Weight", 1)
    assert _clean(spark, content) == []
    files, registry = _frames(spark, content)
    out = cleaning.clean_feed_files(parse_feed_files(files, registry)).collect()
    assert out[0].problem == "missing_weight_column"


def test_fused_file_cleaning_statuses(spark):
    cases = {
        "ok": FEED,
        "dup": FEED.replace("S4,FOUR FIELDS", "MEX1,MEXICO 2030,Sovereign,,,1.0,,,,Mexico,,\nS4,FOUR FIELDS"),
        "nullkey_dup": FEED.replace("S4,FOUR FIELDS", "NA,NO WEIGHT,Agency,Fixed Income,10,-,10,1,10,Chile,4.0,x\nS4,FOUR FIELDS"),
        "allzero": FEED.replace(",2.5,", ",0,").replace(",1.5,", ",0,").replace(",-0.25,", ",0.0,").replace(",-,10,1,10", ",0,10,1,10").replace(",0.5,", ",0,"),
        "empty_file": "",
        "long_record": FEED.replace("S4,FOUR FIELDS,Agency,,,0.5,,,,,,", "S4,FOUR FIELDS,Agency,,,0.5,,,,,,,extra"),
    }
    rows = [(f"landing/{k}.csv", "TEST", dt.date(2025, 9, 1), dt.datetime(2025, 9, 1), v) for k, v in cases.items()]
    files = spark.createDataFrame(rows, FEED_FILES_SCHEMA)
    _, registry = _frames(spark, FEED)
    out = {r.file_path.split("/")[1][:-4]: r for r in cleaning.clean_feed_files(parse_feed_files(files, registry)).collect()}
    assert out["ok"].problem is None and out["ok"].n_rows == 5
    assert [x.id for x in out["ok"].rows] == [1, 2, 3, 4, 5]
    assert out["dup"].problem == "duplicate_key"
    assert out["nullkey_dup"].problem is None and out["nullkey_dup"].n_rows == 6
    assert out["allzero"].problem == "empty"
    assert out["empty_file"].problem == "unreadable"
    assert out["long_record"].problem == "unreadable"


@pytest.mark.parametrize(
    "text,value",
    [
        ("0", 0.0), ("0.00", 0.0), (" -0.0 ", -0.0), ("0e5", 0.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0),
        ("+2", 2.0), ("inf", float("inf")), ("-Infinity", float("-inf")), ("1,234.50", None), ("5%", None),
        ("-", None), ("NaN", None), ("1.5d", None), ("2f", None), ("0x1p3", None), ("0%", None), ("0,00", None),
        (None, None),
    ],
)
def test_number_rule(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_number("s").alias("v")).first().v
    assert got == value


def test_thousands_option(spark):
    df = spark.createDataFrame([("1,234.50",), ("12,5",), ("1,000,000",)], "s string")
    got = [r.v for r in df.select(parse_number("s", thousands=",").alias("v")).collect()]
    assert got == [1234.5, 125.0, 1000000.0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_cleaning_equals_row_operators(spark, scale):
    folder = tables(scale)
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    records = scan_feed_files(files, registry)
    row_level = cleaning.add_row_metadata(cleaning.clean_holdings(records, 1000)).drop("created_at", "etf_code", "date_of_pull")
    fused = cleaning.cleaned_rows(parse_feed_files(files, registry), 1000).drop("etf_code", "date_of_pull")
    a = sorted(tuple(r) for r in row_level.select(*fused.columns).collect())
    b = sorted(tuple(r) for r in fused.collect())
    assert a == b
    # Every weighted record is either kept or rejected, exactly once.
    weighted = cleaning.with_weight_header(records).select("file_path", "row_pos")
    kept = cleaning.clean_holdings(records, 1000).select("file_path", "row_pos")
    rejected = cleaning.rejected_feed_records(records, 1000).select("file_path", "row_pos")
    assert kept.join(rejected, ["file_path", "row_pos"]).count() == 0
    assert sorted(weighted.collect()) == sorted(kept.union(rejected).collect())
