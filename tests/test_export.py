"""CSV export reads back to the same rows, NULLs, empty strings, quotes, line breaks,
surrounding spaces and Unicode included."""

import datetime as dt
import os

import pytest

from fundscope.schema import HOLDINGS_SCHEMA
from fundscope.sources.store import export_csv, read_csv_export
from fundscope.sources.tables import read_table
from tests.conftest import tables


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_round_trip_of_the_history(spark, scratch, scale):
    h = read_table(spark, tables(scale), "fund_holdings")
    export_csv(h, f"{scratch}/out")
    assert _multiset(read_csv_export(spark, f"{scratch}/out", HOLDINGS_SCHEMA)) == _multiset(h)


def test_round_trip_of_awkward_text(spark, scratch):
    # Made-up values chosen to stress CSV quoting.
    names = ["", " lead", "trail ", 'say "hi"', "a,b", "two\nlines", "Türkiye – Côte d'Ivoire", None, "x" * 300]
    t = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    rows = [(i, "E", dt.date(2025, 1, 2), n, n, None, None, "-", 1.5, None, 1e-7, 123456789.125, None, 99.5, t) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, HOLDINGS_SCHEMA)
    export_csv(df, f"{scratch}/awkward")
    assert _multiset(read_csv_export(spark, f"{scratch}/awkward", HOLDINGS_SCHEMA)) == _multiset(df)
    first = sorted(f for f in os.listdir(f"{scratch}/awkward") if f.endswith(".csv"))[0]
    with open(os.path.join(scratch, "awkward", first), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(HOLDINGS_SCHEMA.fieldNames())


def test_fields_are_quoted_where_they_must_be(spark, scratch):
    df = spark.createDataFrame([(" lead",), ("trail ",), ("plain text",), ("",), (None,), ("a,b",), ('"q"',), ("1\r\n\n2\r3",)], "name string").selectExpr("1 AS n", "name")
    export_csv(df.coalesce(1), f"{scratch}/quoted")
    (part,) = [f for f in os.listdir(f"{scratch}/quoted") if f.startswith("part")]
    with open(os.path.join(scratch, "quoted", part), encoding="utf-8", newline="") as fh:
        text = fh.read()
    lines = ["n,name", '1," lead"', '1,"trail "', "1,plain text", '1,""', "1,", '1,"a,b"', '1,"""q"""', '1,"1\r\n\n2\r3"']
    assert text == "".join(f"{line}\n" for line in lines)


def test_a_result_without_rows_is_a_header(spark, scratch):
    df = spark.createDataFrame([], HOLDINGS_SCHEMA)
    export_csv(df, f"{scratch}/empty")
    assert read_csv_export(spark, f"{scratch}/empty", HOLDINGS_SCHEMA).count() == 0
    text = "".join(open(os.path.join(scratch, "empty", f), encoding="utf-8").read() for f in os.listdir(f"{scratch}/empty") if f.startswith("part"))
    assert text.strip() == ",".join(HOLDINGS_SCHEMA.fieldNames())


def test_timestamps_are_utc_whatever_the_session(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT 1 AS n, timestamp_micros(1736000000123456) AS t UNION ALL SELECT 2, timestamp_micros(-1) UNION ALL SELECT 3, NULL")
        export_csv(df.coalesce(1), f"{scratch}/times")
        assert _multiset(read_csv_export(spark, f"{scratch}/times", df.schema)) == _multiset(df)
        lines = {r.value for r in spark.read.text(f"{scratch}/times").collect()}
        assert lines == {"n,t", "1,2025-01-04T14:13:20.123456Z", "2,1969-12-31T23:59:59.999999Z", "3,"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_file_holds_a_bounded_number_of_records(spark, scratch, monkeypatch):
    monkeypatch.setattr("fundscope.sources.store.FILE_RECORDS", 10)
    df = spark.range(0, 45, 1, 2).selectExpr("id", "concat('a\n', id) AS name")
    export_csv(df, f"{scratch}/parts")
    counts = []
    for part in (f for f in os.listdir(f"{scratch}/parts") if f.startswith("part")):
        with open(os.path.join(scratch, "parts", part), encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith("id,name\n") and text.count("id,name\n") == 1
        counts.append(text.count('"a\n'))
    assert sorted(counts) == [2, 3, 10, 10, 10, 10]
    assert _multiset(read_csv_export(spark, f"{scratch}/parts", df.schema)) == _multiset(df)
