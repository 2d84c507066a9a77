"""Properties that hold whatever the data: totals add up, and no result depends on how
many partitions a shuffle uses."""

import pytest

from fundscope.operators import diff, exposure, history, snapshots
from fundscope.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_add_up_to_the_store_total(spark, scale):
    h = read_table(spark, tables(scale), "fund_holdings")
    total = snapshots.store_totals(h).first().total_records
    assert sum(r.num_holdings for r in snapshots.available_dates_all(h).collect()) == total
    assert sum(r.records for r in snapshots.fund_stats(h).collect()) == total
    assert sum(r.num_holdings for r in exposure.sector_exposure(h).collect()) == total
    assert sum(r.rows for r in exposure.snapshot_weight_totals(h).collect()) == total


@pytest.mark.parametrize(
    "build",
    [
        diff.consecutive_diffs,
        exposure.fund_overlap,
        exposure.issuer_exposure,
        exposure.concentration,
        history.holding_spells,
        history.missing_pull_days,
        snapshots.top_holdings_all,
    ],
)
def test_results_do_not_depend_on_partition_count(spark, build):
    h = read_table(spark, tables("sf0.001"), "fund_holdings")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            # Rounded, because sums of doubles depend on the order of their terms.
            results.append(sorted(spark_rows(build(h)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
