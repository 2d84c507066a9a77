"""Every query with a SQL statement of its result returns what the SQL states, on the regular tables
and on the odd ones (NULLs, repeated rows, repeated keys)."""

import pytest

from fundscope.operators import diff, exposure, history, landing, quality, snapshots
from fundscope.plans import jobs
from tests.conftest import tables
from tests.oracle import assert_same, duck

FUND = jobs.DEFAULT_FUND
COMPARE = diff.COMPARE_FIRST_LAST_SQL.format(etf_code=FUND)

CASES = {
    "load_holdings": (jobs.load_holdings, "SELECT * FROM fund_holdings", False),
    "holdings_by_date": (jobs.holdings_by_date, snapshots.HOLDINGS_BY_FIRST_DATE_SQL.format(etf_code=FUND), True),
    "latest_holdings": (jobs.latest_holdings, snapshots.LATEST_HOLDINGS_SQL.format(etf_code=jobs.EARLY_END_FUND), True),
    "top_holdings": (jobs.top_holdings, snapshots.TOP_HOLDINGS_SQL.format(etf_code=FUND, top_n=10), True),
    "track_bond": (jobs.track_bond, snapshots.TRACK_BOND_SQL.format(etf_code=FUND, name="mexico govt"), True),
    "track_bond_summary": (
        jobs.track_bond_summary,
        snapshots.TRACK_BOND_SUMMARY_SQL.format(etf_code=FUND, name="mexico govt"),
        True,
    ),
    "country_exposure": (
        jobs.country_exposure,
        snapshots.COUNTRY_EXPOSURE_SQL.format(etf_code="EMHI", location="Mexico"),
        True,
    ),
    "available_dates": (jobs.available_dates, snapshots.AVAILABLE_DATES_SQL.format(etf_code=FUND), True),
    "available_dates_all": (jobs.available_dates_all, snapshots.AVAILABLE_DATES_ALL_SQL, True),
    "store_totals": (jobs.store_totals, snapshots.STORE_TOTALS_SQL, True),
    "fund_stats": (jobs.fund_stats, snapshots.FUND_STATS_SQL, False),
    "holdings_as_of": (jobs.holdings_as_of, snapshots.HOLDINGS_AS_OF_SQL.format(as_of="2025-06-30"), False),
    "latest_holdings_all": (jobs.latest_holdings_all, snapshots.LATEST_HOLDINGS_ALL_SQL, False),
    "top_holdings_all": (jobs.top_holdings_all, snapshots.TOP_HOLDINGS_ALL_SQL.format(n=10), False),
    "compare_dates": (jobs.compare_dates, COMPARE, True),
    "top_changes": (jobs.top_changes, diff.TOP_CHANGES_SQL.format(etf_code=FUND, n=20), True),
    "compare_summary": (jobs.compare_summary, diff.COMPARE_SUMMARY_SQL.format(diff=COMPARE), True),
    "consecutive_diffs": (jobs.consecutive_diffs, diff.CONSECUTIVE_DIFFS_SQL, False),
    "fund_turnover": (jobs.fund_turnover, diff.FUND_TURNOVER_SQL, False),
    "yield_change_alerts": (jobs.yield_change_alerts, diff.YIELD_CHANGE_ALERTS_SQL.format(threshold=0.5), False),
    "price_yield_correlation": (
        jobs.price_yield_correlation,
        diff.PRICE_YIELD_CORRELATION_SQL.format(min_pairs=3),
        False,
    ),
    "holding_spells": (jobs.holding_spells, history.HOLDING_SPELLS_SQL, False),
    "security_first_last_seen": (jobs.security_first_last_seen, history.SECURITY_FIRST_LAST_SEEN_SQL, False),
    "missing_pull_days": (jobs.missing_pull_days, history.MISSING_PULL_DAYS_SQL, False),
    "load_latency": (jobs.load_latency, history.LOAD_LATENCY_SQL, False),
    "country_exposure_all": (jobs.country_exposure_all, exposure.COUNTRY_EXPOSURE_ALL_SQL, False),
    "sector_exposure": (jobs.sector_exposure, exposure.SECTOR_EXPOSURE_SQL, False),
    "issuer_exposure": (jobs.issuer_exposure, exposure.ISSUER_EXPOSURE_SQL, False),
    "portfolio_yield": (jobs.portfolio_yield, exposure.PORTFOLIO_YIELD_SQL, False),
    "concentration": (jobs.concentration, exposure.CONCENTRATION_SQL, False),
    "fund_overlap": (jobs.fund_overlap, exposure.FUND_OVERLAP_SQL, False),
    "security_breadth": (jobs.security_breadth, exposure.SECURITY_BREADTH_SQL, False),
    "snapshot_weight_totals": (jobs.snapshot_weight_totals, exposure.SNAPSHOT_WEIGHT_TOTALS_SQL, False),
    "key_conflicts": (jobs.key_conflicts, quality.KEY_CONFLICTS_SQL, False),
    "column_null_profile": (jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL, False),
    "location_variants": (jobs.location_variants, quality.LOCATION_VARIANTS_SQL, False),
    "repeated_holdings": (jobs.repeated_holdings, quality.REPEATED_HOLDINGS_SQL, False),
    "pending_snapshots": (jobs.pending_snapshots, landing.PENDING_SNAPSHOTS_SQL, False),
    "landing_inventory": (jobs.landing_inventory, landing.LANDING_INVENTORY_SQL, False),
    "feed_freshness": (jobs.feed_freshness, landing.FEED_FRESHNESS_SQL, False),
    "late_files": (jobs.late_files, landing.LATE_FILES_SQL.format(max_days=1), False),
    "maturity_ladder": (jobs.maturity_ladder, history.MATURITY_LADDER_SQL, False),
    "position_changes": (jobs.position_changes, diff.POSITION_CHANGES_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, scale, name):
    job, sql, ordered = CASES[name]
    folder = tables(scale)
    assert_same(job(spark, folder), duck(folder), sql, ordered)
