"""Smaller behaviours: stamping a pull date, columns present per file, top-changes
limits, and codes that look like numbers staying text through the store."""

import datetime as dt

import pytest

from fundscope.operators import cleaning, diff
from fundscope.schema import FEED_FILES_SCHEMA, HOLDINGS_COLUMNS, HOLDINGS_SCHEMA, REGISTRY_SCHEMA
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.store import HoldingsStore, load_holdings
from tests.test_cleaning import FEED


def _records(spark, content, code="007"):
    files = spark.createDataFrame(
        [(f"landing/etf_code={code}/date_of_pull=2025-09-01/a.csv", code, dt.date(2025, 9, 1), dt.datetime(2025, 9, 1), content)],
        FEED_FILES_SCHEMA,
    )
    registry = spark.createDataFrame([(code, "Made-up Fund", "https://feeds.example/x", 9)], REGISTRY_SCHEMA)
    return scan_feed_files(files, registry)


def test_stamp_keeps_the_landing_date_unless_told(spark):
    records = _records(spark, FEED)
    assert {r.date_of_pull for r in cleaning.stamp_snapshot(records).collect()} == {dt.date(2025, 9, 1)}
    override = cleaning.stamp_snapshot(records, pull_date="2025-09-05").collect()
    assert {r.date_of_pull for r in override} == {dt.date(2025, 9, 5)}


def test_present_columns_follow_the_header(spark):
    records = _records(spark, FEED.replace("Notional Value", "Face", 1))
    present = cleaning.conform_schema(records).first().present_columns
    assert present == sorted(
        ["ticker", "name", "sector", "market_value", "weight_pct", "shares", "price", "location", "ytm_pct", "maturity"]
    )
    assert all(r.notional_value is None for r in cleaning.conform_schema(records).collect())


def test_top_changes_limits(spark):
    t = dt.datetime(2025, 10, 2)
    rows = [
        (i, "F", d, f"T{i % 5}", f"N{i % 5}", "X", None, None, float(i), None, None, None, None, None, t)
        for i, d in enumerate([dt.date(2025, 9, 1)] * 5 + [dt.date(2025, 10, 1)] * 5)
    ]
    h = spark.createDataFrame(rows, HOLDINGS_SCHEMA)
    assert diff.top_changes(h, "F", n=3).count() == 3
    assert diff.top_changes(h, "F", n=0).count() == 0
    with pytest.raises(ValueError):
        diff.top_changes(h, "F", n=-1)


def test_numeric_looking_codes_stay_text_through_the_store(spark, scratch):
    records = _records(spark, FEED, code="007")
    cleaned = cleaning.add_row_metadata(cleaning.clean_holdings(records))
    rows = cleaned.withColumnRenamed("id", "position").drop("file_path", "row_pos", "created_at")
    store = HoldingsStore(spark, f"{scratch}/store")
    written = store.append(rows).collect()
    assert [(r.etf_code, r.rows_written) for r in written] == [("007", 5)]
    back = load_holdings(spark, store.root)
    assert back.columns == HOLDINGS_COLUMNS and {r.etf_code for r in back.collect()} == {"007"}
    assert store.append(rows).count() == 0 and load_holdings(spark, store.root).count() == 5


def test_append_counts_stay_valid_after_the_write_and_ids_survive_gaps(spark, scratch):
    t = dt.datetime(2025, 10, 2)
    # Made-up rows of two snapshots whose positions have gaps.
    rows = [
        ("A", dt.date(2025, 9, 1), p, f"T{p}", f"N{p}", "X", None, None, 1.0, None, None, None, None, None)
        for p in (1, 5, 9)
    ] + [("B", dt.date(2025, 9, 1), p, f"T{p}", f"N{p}", "X", None, None, 1.0, None, None, None, None, None) for p in (2, 3)]
    schema = "etf_code string, date_of_pull date, position bigint, ticker string, name string, location string, sector string, maturity string, weight_pct double, ytm_pct double, market_value double, notional_value double, shares double, price double"
    df = spark.createDataFrame(rows, schema)
    store = HoldingsStore(spark, f"{scratch}/store")
    counts = store.append(df, staged=True)
    assert sorted((r.etf_code, r.rows_written) for r in counts.collect()) == [("A", 3), ("B", 2)]
    ids = [r.id for r in store.read().collect()]
    assert len(ids) == len(set(ids)) == 5
    assert all(r.created_at == t or r.created_at is not None for r in store.read().collect())
