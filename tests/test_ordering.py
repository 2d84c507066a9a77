"""Totals over a whole ordered table, and the results that build on them. Rows are made up."""

import datetime as dt

from fundscope.functions.ordering import sum_before
from fundscope.operators import history, landing
from fundscope.schema import FEED_FILES_SCHEMA, HOLDINGS_SCHEMA, REGISTRY_SCHEMA


def test_sum_before_equals_a_running_total(spark):
    values = [(i * 7919 % 1000, i % 5) for i in range(1000)]
    rows = sum_before(spark.createDataFrame(values, "k int, n int").repartition(7), ["k"], "n", "before").collect()
    total = 0
    for r in sorted(rows, key=lambda r: r["k"]):
        assert r["before"] == total
        total += r["n"]
    assert len(rows) == 1000
    assert sum_before(spark.createDataFrame([], "k int, n int"), ["k"], "n", "before").count() == 0


def test_snapshots_are_numbered_in_order_of_loading(spark):
    loads = [("B", 1, 5), ("A", 1, 5), ("A", 2, 3), ("A", 2, 4)]  # fund, pull day, load day
    rows = [
        {"id": i, "etf_code": fund, "date_of_pull": dt.date(2026, 1, day), "created_at": dt.datetime(2026, 1, load, tzinfo=dt.timezone.utc)}
        for i, (fund, day, load) in enumerate(loads)
    ]
    h = spark.createDataFrame([tuple(r.get(f.name) for f in HOLDINGS_SCHEMA) for r in rows], HOLDINGS_SCHEMA)
    found = history.load_latency(h)
    assert {(r.etf_code, r.date_of_pull.day, r.distinct_loads, r.days_late, r.load_order) for r in found.collect()} == {
        ("A", 2, 2, 1, 1),
        ("A", 1, 1, 4, 2),
        ("B", 1, 1, 4, 3),
    }


def test_header_report(spark):
    day = dt.date(2026, 1, 1)
    texts = ["Name,Note,Ticker,Weight (%)\na,b,c,1\n", "Price,Name\n1,a\n"]
    files = spark.createDataFrame([(str(i), "T", day, dt.datetime(2026, 1, 1), t) for i, t in enumerate(texts)], FEED_FILES_SCHEMA)
    report = landing.feed_schema_report(files, spark.createDataFrame([("T", "Test", "u", 0)], REGISTRY_SCHEMA))
    full, priced = report.orderBy("file_path").collect()
    assert (full["header"], full["extra"], full["has_weight"]) == (["Name", "Note", "Ticker", "Weight (%)"], ["Note"], True)
    assert (priced["extra"], priced["has_weight"]) == ([], False)
    assert "Price" in full["missing"] and not {"Name", "Ticker", "Weight (%)"} & set(full["missing"])
    assert {"Ticker", "Weight (%)"} < set(priced["missing"])
