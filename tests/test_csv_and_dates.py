"""Fields, dates and numbers that are easy to read wrongly. All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fundscope.functions.columns import utc_date
from fundscope.operators import diff, quality
from fundscope.schema import FEED_FILES_SCHEMA, HOLDINGS_SCHEMA, RAW_COLUMNS, REGISTRY_SCHEMA
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.store import load_holdings
from fundscope.streaming.ingest import feed_table_stream


def holding(**values):
    return tuple(values.get(f.name) for f in HOLDINGS_SCHEMA)


def test_only_an_opening_quote_quotes_a_field(spark):
    text = 'Ticker,Name,Weight (%),Price\nA,5" PIPE CO,1.5,99\r\nB,"X, ""1"""Y,2,3\nC,a\rb,4,5\n'
    files = spark.createDataFrame([("f", "T", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1), text)], FEED_FILES_SCHEMA)
    registry = spark.createDataFrame([("T", "Test", "u", 0)], REGISTRY_SCHEMA)
    rows = scan_feed_files(files, registry).orderBy("row_pos").collect()
    assert [(r[RAW_COLUMNS["Name"]], r[RAW_COLUMNS["Weight (%)"]], r[RAW_COLUMNS["Price"]]) for r in rows] == [('5" PIPE CO', "1.5", "99"), ('X, "1"Y', "2", "3"), ("a\rb", "4", "5")]


def test_utc_date_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(utc_date(F.timestamp_seconds(F.lit(86400 * 3 - 1))).alias("d")).first()
        assert row.d == dt.date(1970, 1, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_constant_price_has_no_correlation(spark):
    rows = [
        holding(id=i, etf_code="T", date_of_pull=dt.date(2026, 1, i + 1), ticker="A", name="A 5%", price=100.0, ytm_pct=float(i))
        for i in range(5)
    ]
    found = diff.price_yield_correlation(spark.createDataFrame(rows, HOLDINGS_SCHEMA), 3).collect()
    assert [r.correlation for r in found] == [None]


def test_stored_nan_is_null(spark, scratch):
    spark.createDataFrame([holding(id=1, etf_code="T", price=float("nan"), shares=2.0)], HOLDINGS_SCHEMA).write.parquet(f"{scratch}/h")
    row = load_holdings(spark, f"{scratch}/h").first()
    assert row.price is None and row.shares == 2.0


def test_repeated_keys_are_conflicts(spark):
    day = dt.date(2026, 1, 1)
    rows = [holding(id=i, etf_code="T", date_of_pull=day, ticker="A", name=n) for i, n in enumerate(["x", "x", "y", None, None])]
    assert quality.key_conflicts(spark.createDataFrame(rows, HOLDINGS_SCHEMA)).count() == 1


def test_stream_reads_a_table_of_many_files(spark, scratch):
    rows = [(str(i), "T", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1), "x") for i in range(6)]
    spark.createDataFrame(rows, FEED_FILES_SCHEMA).repartition(3).write.parquet(f"{scratch}/feed_files.parquet")
    stream = feed_table_stream(spark, f"{scratch}/feed_files.parque[t]")
    stream.writeStream.format("memory").queryName("many_files").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("many_files").count() == 6
