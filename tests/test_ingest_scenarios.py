"""Ingest outcomes for single runs over made-up feed files: success, reruns, unknown
codes, missing files, missing weight column, all-zero weights and repeated keys."""

import datetime as dt

import pytest

from fundscope.plans import ingest
from fundscope.schema import FEED_FILES_SCHEMA, REGISTRY_SCHEMA
from fundscope.sources.store import HoldingsStore
from tests.test_cleaning import FEED

DAY = dt.date(2025, 9, 1)
LATER = dt.datetime(2025, 9, 1, 23)

VARIANTS = {
    "GOOD": FEED,
    "NOWT": FEED.replace("Weight (%)", "Weight", 1),
    "ZERO": "\n".join(
        line if not line.startswith(("MEX1", "BRA1", "-,", "NA,", "S5", "S4")) else line.replace(",2.5,", ",0,").replace(",1.5,", ",0,").replace(",-0.25,", ",0.0,").replace(",-,10,1,10", ",0,10,1,10").replace(",0.5,", ",0,")
        for line in FEED.split("\n")
    ),
    "DUPK": FEED.replace("S4,FOUR FIELDS", "MEX1,MEXICO 2030,Sovereign,,,1.0,,,,Mexico,,\nS4,FOUR FIELDS"),
    "NULK": FEED.replace("S4,FOUR FIELDS", "NA,NO WEIGHT,Agency,Fixed Income,10,-,10,1,10,Chile,4.0,x\nS4,FOUR FIELDS"),
    "MISS": None,
}


@pytest.fixture()
def setup(spark, scratch):
    codes = list(VARIANTS)
    registry = spark.createDataFrame([(c, f"Fund {c}", f"https://feeds.example/{c}", 9) for c in codes], REGISTRY_SCHEMA)
    rows = [
        (f"landing/etf_code={c}/date_of_pull={DAY}/{c}.csv", c, DAY, dt.datetime(2025, 9, 1, 20), text)
        for c, text in VARIANTS.items()
        if text is not None
    ]
    files = spark.createDataFrame(rows, FEED_FILES_SCHEMA)
    store = HoldingsStore(spark, f"{scratch}/store")
    return registry, files, store, scratch


def test_each_outcome(setup):
    registry, files, store, scratch = setup
    report = ingest.ingest_pull_date(
        registry, files, store, f"{scratch}/r1", DAY, [*VARIANTS, "NOPE"], requested_at=LATER
    ).collect()
    got = {r.etf_code: (r.status, r.reason, r.rows_written) for r in report}
    assert got == {
        "GOOD": ("success", None, 5),
        "NOWT": ("failed", "missing_weight_column", 0),
        "ZERO": ("failed", "empty", 0),
        "DUPK": ("skipped", "duplicate_key", 0),
        "NULK": ("success", None, 6),
        "MISS": ("failed", "unreadable", 0),
        "NOPE": ("failed", "unknown_feed", 0),
    }
    stored = {(r.etf_code, r["count"]) for r in store.read().groupBy("etf_code").count().collect()}
    assert stored == {("GOOD", 5), ("NULK", 6)}
    summary = {r.status: (r.fund_count, r.codes) for r in ingest.run_summary(ingest.ingest_pull_date(
        registry, files, store, f"{scratch}/r2", DAY, None, run_id=1, requested_at=LATER
    )).collect()}
    assert summary["skipped"] == (3, "DUPK, GOOD, NULK")
    assert summary["success"] == (0, "None")
    assert summary["failed"] == (3, "MISS, NOWT, ZERO")


def test_files_landed_after_the_run_are_not_seen(setup):
    registry, files, store, scratch = setup
    early = dt.datetime(2025, 9, 1, 19)
    report = ingest.ingest_pull_date(registry, files, store, f"{scratch}/r", DAY, ["GOOD"], requested_at=early).collect()
    assert [(r.status, r.reason) for r in report] == [("failed", "unreadable")]
    assert store.read().count() == 0
