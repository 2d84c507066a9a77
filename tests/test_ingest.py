"""Ingest decided declaratively by Spark against a sequential plain-Python simulation of
the same rules, plus store properties (whole snapshots, unique ids, idempotent reruns)."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundscope.operators import cleaning
from fundscope.plans import ingest
from fundscope.schema import HOLDINGS_COLUMNS
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.store import HoldingsStore, load_holdings
from fundscope.sources.tables import holdings_table_path, read_table
from tests.conftest import tables
from tests.test_feeds import python_scan


def file_outcomes(spark, folder):
    """Per registered file: (problem, rows) worked out without the fused cleaning path."""
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    header_rows = {r.etf_code: r.header_row for r in registry.collect()}
    clean = defaultdict(list)
    for r in cleaning.clean_holdings(scan_feed_files(files, registry), 1000).collect():
        clean[r.file_path].append(r)
    out = {}
    for f in files.collect():
        if f.etf_code not in header_rows:
            continue
        parsed = python_scan(f.content, header_rows[f.etf_code])
        rows = clean.get(f.file_path, [])
        keys = [(r.ticker, r.name) for r in rows if r.ticker is not None and r.name is not None]
        if parsed is None:
            problem = "unreadable"
        elif "Weight (%)" not in parsed[0]:
            problem = "missing_weight_column"
        elif not rows:
            problem = "empty"
        elif len(keys) != len(set(keys)):
            problem = "duplicate_key"
        else:
            problem = None
        out[f.file_path] = (problem, len(rows))
    return files.collect(), registry.collect(), out


def attempt(known, stored, problem, n):
    if not known:
        return ("failed", "unknown_feed", 0)
    if stored:
        return ("skipped", "already_loaded", 0)
    if problem is None:
        return ("success", None, n)
    return ("skipped" if problem == "duplicate_key" else "failed", problem, 0)


def simulate_daily(spark, folder):
    files, registry, outcomes = file_outcomes(spark, folder)
    codes = sorted(r.etf_code for r in registry)
    stored = {(r.etf_code, r.date_of_pull) for r in read_table(spark, folder, "fund_holdings").select("etf_code", "date_of_pull").distinct().collect()}
    runs = defaultdict(list)
    for r in read_table(spark, folder, "ingest_requests").collect():
        runs[(r.requested_at, r.run_id, r.pull_date)].append(r.etf_code)
    report = {}
    for (requested_at, run_id, pull_date), asked in sorted(runs.items()):
        wanted = set()
        for c in asked:
            wanted.update(codes if c is None else [c])
        for code in sorted(wanted):
            visible = sorted((f.landed_at, f.file_path) for f in files if f.etf_code == code and f.date_of_pull == pull_date and f.landed_at <= requested_at)
            problem, n = ("unreadable", 0) if not visible else outcomes[visible[0][1]]
            result = attempt(code in codes, (code, pull_date) in stored, problem, n)
            if result[0] == "success":
                stored.add((code, pull_date))
            report[(run_id, code)] = (pull_date, *result)
    return report


def simulate_backfill(spark, folder):
    files, registry, outcomes = file_outcomes(spark, folder)
    codes = {r.etf_code for r in registry}
    stored = {(r.etf_code, r.date_of_pull) for r in read_table(spark, folder, "fund_holdings").select("etf_code", "date_of_pull").distinct().collect()}
    report = {}
    for f in sorted(files, key=lambda f: (f.landed_at, f.file_path)):
        problem, n = outcomes.get(f.file_path, (None, 0))
        result = attempt(f.etf_code in codes, (f.etf_code, f.date_of_pull) in stored, problem, n)
        if result[0] == "success":
            stored.add((f.etf_code, f.date_of_pull))
        report[f.file_path] = (f.etf_code, f.date_of_pull, *result)
    return report


def new_store(spark, folder, scratch):
    return HoldingsStore(spark, f"{scratch}/store", base=[holdings_table_path(folder)])


def check_store(spark, folder, store, written):
    base = load_holdings(spark, holdings_table_path(folder))
    everything = store.read()
    assert everything.count() == base.count() + sum(written.values())
    assert everything.select("id").distinct().count() == everything.count()
    assert everything.filter(F.col("created_at").isNull()).count() == 0
    appended = load_holdings(spark, store.root)
    got = {(r.etf_code, r.date_of_pull): r["count"] for r in appended.groupBy("etf_code", "date_of_pull").count().collect()}
    assert got == {k: v for k, v in written.items() if v}
    # Base rows are untouched.
    assert base.subtract(everything.select(*HOLDINGS_COLUMNS)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_ingest_matches_sequential_runs(spark, scale, scratch):
    folder = tables(scale)
    store = new_store(spark, folder, scratch)
    report = ingest.daily_ingest(
        read_table(spark, folder, "ingest_requests"),
        read_table(spark, folder, "fund_registry"),
        read_table(spark, folder, "feed_files"),
        store,
        f"{scratch}/report",
        max_rows=1000,
    )
    got = {(r.run_id, r.etf_code): (r.date_of_pull, r.status, r.reason, r.rows_written) for r in report.collect()}
    expected = simulate_daily(spark, folder)
    assert got == expected
    written = defaultdict(int)
    for (run_id, code), (d, status, _, n) in got.items():
        if status == "success":
            written[(code, d)] += n
    check_store(spark, folder, store, written)
    summary = ingest.run_summary(report).collect()
    assert len(summary) == 3 * len({k[0] for k in got})
    assert sum(r.fund_count for r in summary) == len(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_sequential_files_and_reruns_are_noops(spark, scale, scratch):
    folder = tables(scale)
    store = new_store(spark, folder, scratch)
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    report = ingest.backfill_ingest(files, registry, store, f"{scratch}/report", max_rows=1000)
    got = {r.file_path: (r.etf_code, r.date_of_pull, r.status, r.reason, r.rows_written) for r in report.collect()}
    assert got == simulate_backfill(spark, folder)
    written = {(v[0], v[1]): v[4] for v in got.values() if v[2] == "success"}
    check_store(spark, folder, store, written)
    before = store.read().count()
    again = ingest.backfill_ingest(files, registry, store, max_rows=1000)
    assert again.filter("status = 'success'").count() == 0
    assert store.read().count() == before


def test_append_snapshots_is_idempotent(spark, scratch):
    folder = tables("sf0.001")
    store = new_store(spark, folder, scratch)
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    first = {(r.etf_code, r.date_of_pull): r.rows_written for r in ingest.append_snapshots(files, registry, store, max_rows=1000).collect()}
    all_files, reg, outcomes = file_outcomes(spark, folder)
    codes = {r.etf_code for r in reg}
    stored = {(r.etf_code, r.date_of_pull) for r in read_table(spark, folder, "fund_holdings").select("etf_code", "date_of_pull").distinct().collect()}
    earliest = {}
    for f in sorted(all_files, key=lambda f: (f.landed_at, f.file_path)):
        if f.etf_code in codes:
            earliest.setdefault((f.etf_code, f.date_of_pull), f.file_path)
    expected = {}
    for key, path in earliest.items():
        problem, n = outcomes[path]
        if key not in stored and problem is None:
            expected[key] = n
    assert first == expected
    check_store(spark, folder, store, first)
    assert ingest.append_snapshots(files, registry, store, max_rows=1000).count() == 0
    assert store.read().count() == read_table(spark, folder, "fund_holdings").count() + sum(first.values())


def test_resolve_feeds_expands_null_requests(spark):
    folder = tables("sf0.01")
    requests = read_table(spark, folder, "ingest_requests")
    registry = read_table(spark, folder, "fund_registry")
    resolved = ingest.resolve_feeds(requests, registry)
    codes = {r.etf_code for r in registry.collect()}
    rows = resolved.collect()
    assert len(rows) == len({(r.run_id, r.etf_code) for r in rows})
    null_runs = {r.run_id for r in requests.filter("etf_code IS NULL").collect()}
    for run in null_runs:
        assert codes <= {r.etf_code for r in rows if r.run_id == run}
    assert all(r.known == (r.etf_code in codes) for r in rows)
    assert all((r.header_row is None) != r.known for r in rows)


def test_missing_store_reads_empty(spark, scratch):
    df = load_holdings(spark, f"{scratch}/never-written")
    assert df.count() == 0 and df.columns == HOLDINGS_COLUMNS


def test_one_run_for_a_pull_date(spark, scratch):
    folder = tables("sf0.001")
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    landed = files.filter("etf_code = 'EMSV'").orderBy("landed_at").first()
    store = new_store(spark, folder, scratch)
    report = ingest.ingest_pull_date(
        registry, files, store, f"{scratch}/r1", landed.date_of_pull, ["EMSV", "NOPE", "EMSV"],
        requested_at=landed.landed_at,
    ).collect()
    outcome = {r.etf_code: (r.status, r.reason) for r in report}
    assert outcome["NOPE"] == ("failed", "unknown_feed")
    assert len(report) == 2 and outcome["EMSV"][0] in ("success", "skipped", "failed")
    everyone = ingest.ingest_pull_date(registry, files, store, f"{scratch}/r2", landed.date_of_pull).collect()
    assert {r.etf_code for r in everyone} == {r.etf_code for r in registry.collect()}
    if outcome["EMSV"][0] == "success":
        again = {r.etf_code: r.reason for r in everyone}
        assert again["EMSV"] == "already_loaded"
    assert ingest.ingest_pull_date(registry, files, store, f"{scratch}/r3", landed.date_of_pull, []).count() == 0


def test_large_files_are_stored_whole_unless_capped(spark, scratch):
    folder = tables("sf0.001")
    registry = read_table(spark, folder, "fund_registry")
    files = read_table(spark, folder, "feed_files")
    rows = cleaning.clean_holdings(scan_feed_files(files, registry), None).groupBy("file_path").count()
    large = rows.orderBy(F.desc("count")).first()
    assert large["count"] > 1000
    one = files.filter(F.col("file_path") == large.file_path)
    for max_rows, written in (({}, large["count"]), ({"max_rows": 1000}, 1000)):
        store = HoldingsStore(spark, f"{scratch}/store-{written}")
        report = ingest.backfill_ingest(one, registry, store, **max_rows).first()
        assert (report.status, report.rows_written) == ("success", written)
        assert store.read().count() == written


def test_default_date_is_the_sessions_own_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        days = []
        for name in ("Etc/GMT+12", "Pacific/Kiritimati"):  # 26 hours apart, so never on the same day
            spark.conf.set("spark.sql.session.timeZone", name)
            days.append(ingest.today(spark))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert 1 <= (days[1] - days[0]).days <= 2


def test_store_partitioned_by_fund_and_date(spark, scratch):
    folder = tables("sf0.001")
    files, registry = read_table(spark, folder, "feed_files"), read_table(spark, folder, "fund_registry")
    both = HoldingsStore(spark, f"{scratch}/both", partition_by=["etf_code", "date_of_pull"])
    plain = HoldingsStore(spark, f"{scratch}/plain")
    for store in (both, plain):
        ingest.append_snapshots(files, registry, store, max_rows=1000)
    snapshot = plain.snapshot_keys().first()
    rows = spark.read.parquet(f"{both.root}/etf_code={snapshot.etf_code}/date_of_pull={snapshot.date_of_pull}").count()
    assert rows == plain.read().filter((F.col("etf_code") == snapshot.etf_code) & (F.col("date_of_pull") == snapshot.date_of_pull)).count()
    same = [c for c in HOLDINGS_COLUMNS if c not in ("id", "created_at")]
    assert both.read().select(*same).exceptAll(plain.read().select(*same)).isEmpty() and both.read().count() == plain.read().count()
    with pytest.raises(ValueError):
        HoldingsStore(spark, scratch, partition_by=["ticker"])
