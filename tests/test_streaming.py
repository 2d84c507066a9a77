"""Streaming ingest: same outcomes as a backfill whatever the micro-batches, no double
loading after a restart or a replayed batch, and the derived tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundscope.operators.exposure import country_exposure_all
from fundscope.operators.snapshots import latest_holdings_all
from fundscope.plans import ingest
from fundscope.sources.store import HoldingsStore
from fundscope.sources.tables import holdings_table_path, read_table
from fundscope.streaming.ingest import (
    LATEST_COLUMNS,
    IngestBatch,
    StreamTables,
    feed_table_stream,
    landing_counts,
    read_latest_holdings,
    start_ingest_stream,
)
from fundscope.streaming import ingest as stream_ingest
from tests.conftest import tables


def land_in_waves(folder, target, waves):
    """Copy the landed-file table into ``target`` as one Parquet file per group of files,
    in landing order, and return the groups' file names per wave."""
    table = pq.read_table(os.path.join(folder, "feed_files.parquet")).sort_by([("landed_at", "ascending"), ("file_path", "ascending")])
    n = table.num_rows
    per = max(1, n // 6)
    parts = [table.slice(i, per) for i in range(0, n, per)]
    os.makedirs(target, exist_ok=True)
    names = []
    for i, part in enumerate(parts):
        names.append(f"part-{i:03d}.parquet")
    cut = len(parts) // 2 if waves == 2 else len(parts)
    for i in range(cut):
        pq.write_table(parts[i], os.path.join(target, names[i]))
    return parts, names, cut


def run(spark, landing, registry, store, run_dir, tables_):
    q = start_ingest_stream(
        feed_table_stream(spark, landing, max_files_per_trigger=1), registry, store, f"{run_dir}/checkpoint", tables_
    )
    q.awaitTermination()


def test_stream_with_restart_equals_backfill(spark, scratch):
    folder = tables("sf0.001")
    registry = read_table(spark, folder, "fund_registry")
    landing = f"{scratch}/landing"
    parts, names, cut = land_in_waves(folder, landing, waves=2)
    store = HoldingsStore(spark, f"{scratch}/store", base=[holdings_table_path(folder)])
    t = StreamTables(
        report=f"{scratch}/report",
        country_exposure=f"{scratch}/exposure",
        latest_holdings=f"{scratch}/latest",
        outcome_counts=f"{scratch}/counts",
    )
    run(spark, landing, registry, store, scratch, t)
    first_wave = spark.read.parquet(t.report).count()
    assert first_wave > 0
    # More files land while the stream is stopped; the restart picks up only those.
    for i in range(cut, len(parts)):
        pq.write_table(parts[i], os.path.join(landing, names[i]))
    run(spark, landing, registry, store, scratch, t)

    streamed = {tuple(r) for r in spark.read.parquet(t.report).select("file_path", "etf_code", "date_of_pull", "status", "reason", "rows_written").collect()}
    batch_store = HoldingsStore(spark, f"{scratch}/batch-store", base=[holdings_table_path(folder)])
    backfill = {tuple(r) for r in ingest.backfill_ingest(read_table(spark, folder, "feed_files"), registry, batch_store).collect()}
    assert streamed == backfill
    assert len(streamed) == read_table(spark, folder, "feed_files").count()

    everything = store.read()
    assert everything.count() == batch_store.read().count()
    assert everything.select("id").distinct().count() == everything.count()

    # Derived tables: latest snapshot per fund, exposure of appended snapshots, counts.
    latest = {tuple(r) for r in read_latest_holdings(spark, t.latest_holdings).collect()}
    assert latest == {tuple(r) for r in latest_holdings_all(everything).select(*LATEST_COLUMNS).collect()}
    appended = everything.join(spark.read.parquet(t.report).filter("status = 'success'").select("etf_code", "date_of_pull"), ["etf_code", "date_of_pull"], "left_semi")
    exposure = {tuple(r) for r in spark.read.parquet(t.country_exposure).drop("batch_id").collect()}
    assert exposure == {tuple(r) for r in country_exposure_all(appended).collect()}
    counts = spark.read.parquet(t.outcome_counts).groupBy("etf_code", "status").agg(F.sum("files").alias("n")).collect()
    assert sum(r.n for r in counts) == len(streamed)


def test_replayed_batch_writes_nothing_new(spark, scratch):
    folder = tables("sf0.001")
    registry = read_table(spark, folder, "fund_registry")
    files = read_table(spark, folder, "feed_files")
    store = HoldingsStore(spark, f"{scratch}/store", base=[holdings_table_path(folder)])
    t = StreamTables(report=f"{scratch}/report", country_exposure=f"{scratch}/exposure")
    body = IngestBatch(registry, store, t)
    body(files, 0)
    rows = store.read().count()
    report = sorted(tuple(r) for r in spark.read.parquet(t.report).collect())
    exposure = spark.read.parquet(t.country_exposure).count()
    body(files, 0)  # the same micro-batch again, as after a failure before its commit
    assert store.read().count() == rows
    assert sorted(tuple(r) for r in spark.read.parquet(t.report).collect()) == report
    assert spark.read.parquet(t.country_exposure).count() == exposure
    assert any(r[3] == "success" for r in report)


def test_latest_holdings_survive_a_crash_before_the_log_entry(spark, scratch, monkeypatch):
    folder = tables("sf0.001")
    store = HoldingsStore(spark, f"{scratch}/store", base=[holdings_table_path(folder)])
    t = StreamTables(report=f"{scratch}/report", latest_holdings=f"{scratch}/latest")
    body = IngestBatch(read_table(spark, folder, "fund_registry"), store, t)
    files = read_table(spark, folder, "feed_files")

    def latest():
        return {tuple(r) for r in read_latest_holdings(spark, t.latest_holdings).collect()}

    history = stream_ingest.fund_bucket(latest_holdings_all(store.read()).select(*LATEST_COLUMNS), t.latest_buckets)
    stream_ingest._add_latest_version(history, t.latest_holdings, -1)
    before = latest()
    whole = stream_ingest._add_latest_version

    def crash(rows, path, version):
        rows.limit(3).write.partitionBy("fund_bucket").parquet(f"{path}/v{version}-partial")
        raise OSError("stopped while writing")

    monkeypatch.setattr(stream_ingest, "_add_latest_version", crash)
    with pytest.raises(OSError):
        body(files, 0)
    assert latest() == before
    monkeypatch.setattr(stream_ingest, "_add_latest_version", whole)
    for _ in range(2):  # the replay, and a replay after its version was complete
        body(files, 0)
        assert latest() == {tuple(r) for r in latest_holdings_all(store.read()).select(*LATEST_COLUMNS).collect()} != before


def test_run_report_counts_every_outcome(spark):
    from fundscope.streaming import jobs as stream_jobs

    folder = tables("sf0.001")
    found = {(r.etf_code, r.status): (r.files, r.rows_written) for r in stream_jobs.stream_run_report(spark, folder).collect()}
    expected = {}
    for r in stream_jobs.ingest_stream(spark, folder).collect():
        files, rows = expected.get((r.etf_code, r.status), (0, 0))
        expected[r.etf_code, r.status] = (files + 1, rows + r.rows_written)
    assert found == expected


def test_landing_counts_match_batch_grouping(spark):
    folder = tables("sf0.01")
    files = read_table(spark, folder, "feed_files")
    got = {tuple(r) for r in landing_counts(files).collect()}
    expected = {}
    for f in files.collect():
        day = f.landed_at.replace(hour=0, minute=0, second=0, microsecond=0)
        k = (day, f.etf_code)
        n, c, late = expected.get(k, (0, 0, 0))
        expected[k] = (n + 1, c + len(f.content), late + ((day.date() - f.date_of_pull).days > 1))
    assert got == {(k[0], k[1], *v) for k, v in expected.items()}


def test_drained_landing_count_stream_has_every_day(spark):
    from fundscope.streaming import jobs as stream_jobs

    folder = tables("sf0.01")
    got = {tuple(r) for r in stream_jobs.stream_landing_counts(spark, folder).collect()}
    expected = {tuple(r) for r in landing_counts(read_table(spark, folder, "feed_files")).collect()}
    assert got == expected
