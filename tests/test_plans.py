"""Physical plans: partition pruning on a partitioned store, top-k without a full sort,
no nested-loop joins, no Python evaluation, and a feed scan that moves texts once."""

import re

import pytest

from fundscope.operators import diff, exposure, history, landing, quality, snapshots
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.store import load_holdings
from fundscope.sources.tables import read_table
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "holdings")
    # The store's own layout: partitioned by date, sorted by fund within files.
    (
        read_table(spark, tables("sf0.001"), "fund_holdings")
        .repartitionByRange("date_of_pull", "etf_code")
        .sortWithinPartitions("date_of_pull", "etf_code", "id")
        .write.partitionBy("date_of_pull")
        .parquet(path)
    )
    return load_holdings(spark, path)


def test_latest_snapshot_prunes_dates_and_skips_other_funds(store):
    p = plan(snapshots.latest_holdings(store, "EMSV"))
    scans = [line for line in p.split("\n") if "FileScan" in line and "weight_pct" in line]
    assert scans and all("PartitionFilters: [isnotnull(date_of_pull" in s and "Subquery" in s for s in scans)
    assert all("EqualTo(etf_code,EMSV)" in s for s in scans)


def test_as_of_uses_dynamic_partition_pruning(store):
    assert "dynamicpruning" in plan(snapshots.holdings_as_of(store, "2025-06-30"))


def test_top_k_per_snapshot_limits_before_the_shuffle(store):
    assert "WindowGroupLimit" in plan(snapshots.top_holdings_all(store))


def test_top_holdings_is_a_take_ordered(store):
    p = plan(snapshots.top_holdings(store, "EMSV", 10, "2025-01-02"))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda h: diff.consecutive_diffs(h),
        lambda h: diff.price_yield_correlation(h),
        lambda h: exposure.fund_overlap(h),
        lambda h: exposure.issuer_exposure(h),
        lambda h: history.holding_spells(h),
        lambda h: history.missing_pull_days(h),
        lambda h: quality.repeated_holdings(h),
        lambda h: snapshots.latest_holdings_all(h),
    ],
)
def test_no_nested_loops_or_python(store, build):
    p = plan(build(store))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_concentration_limits_ranks_before_the_shuffle(store):
    assert "WindowGroupLimit" in plan(exposure.concentration(store))


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_feed_scan_moves_texts_once(spark, broadcast):
    folder = tables("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        records = scan_feed_files(read_table(spark, folder, "feed_files"), read_table(spark, folder, "fund_registry"))
        records.collect()
        ran = plan(records).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert exchanges_below(records, "content") == 1
    assert "Python" not in ran and (broadcast == "-1" or "SortMergeJoin" not in ran)


def exchanges_below(df, column: str) -> int:
    """How many exchanges of the plan move ``column``."""
    found, open_ = 0, [df._jdf.queryExecution().executedPlan().initialPlan()]
    while open_:
        node = open_.pop()
        names = node.output().mkString(",")
        found += node.nodeName() == "Exchange" and f"{column}#" in names
        children = node.children()
        open_ += [children.apply(i) for i in range(children.size())]
    return found


def test_task_count_follows_the_bytes_to_parse(spark, monkeypatch):
    from fundscope.sources import feeds

    folder = tables("sf0.001")
    files, registry = read_table(spark, folder, "feed_files"), read_table(spark, folder, "fund_registry")
    texts = files.join(registry, "etf_code", "left_semi").select("content").collect()
    size = sum(len(r.content.encode()) for r in texts)
    monkeypatch.setattr(feeds, "TASK_BYTES", size // 50)
    tasks = re.search(r"hashpartitioning\(file_path#\d+, (\d+)\), REPARTITION_BY_NUM", plan(feeds.parse_feed_files(files, registry)))
    assert int(tasks[1]) == -(-size // (size // 50))


def test_landing_reports_have_no_python(spark):
    folder = tables("sf0.001")
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    assert "Python" not in plan(landing.feed_schema_report(files, registry))


def test_ingest_reads_only_the_wanted_snapshot_folders(spark, tmp_path_factory):
    from pyspark.sql import functions as F

    from fundscope.plans import ingest
    from fundscope.schema import FEED_FILES_SCHEMA

    folder = tables("sf0.001")
    path = str(tmp_path_factory.mktemp("landed") / "feed_files")
    read_table(spark, folder, "feed_files").write.partitionBy("etf_code", "date_of_pull").parquet(path)
    files = spark.read.schema(FEED_FILES_SCHEMA).parquet(path)
    registry = read_table(spark, folder, "fund_registry")
    wanted = files.select("file_path", "etf_code", "date_of_pull").filter(F.col("etf_code") == "EMSV")
    outcomes = ingest.file_outcomes(files, registry, wanted, 1000, None)
    outcomes.collect()
    scans = [line for line in plan(outcomes).split("\n") if "FileScan" in line and "content" in line]
    assert scans
    # Either a pruning filter found at run time or one inferred from the wanted side.
    filters = [s.split("PartitionFilters")[1].split("PushedFilters")[0] for s in scans]
    assert all("= EMSV)" in f or "dynamicpruningexpression" in f for f in filters)


def test_stored_snapshot_check_reads_only_candidate_dates(spark, store):
    from fundscope.sources.store import HoldingsStore

    holdings = HoldingsStore(spark, "unused-root")
    holdings.read = lambda: store
    dates = read_table(spark, tables("sf0.001"), "fund_holdings").filter("etf_code = 'EMSV'").select("date_of_pull")
    keys = holdings.snapshot_keys(dates)
    keys.collect()
    assert "dynamicpruningexpression(date_of_pull" in plan(keys)
