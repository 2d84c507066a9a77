"""Ready-to-run jobs over a folder of project tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters, reads the tables it needs
from ``<tables_dir>/<table>.parquet`` and returns the result DataFrame. Jobs that write
(ingest) work in a fresh folder under the session's shared checkpoint folder and start
from the folder's ``fund_holdings`` table, which they read but never modify.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import (
    approx, cleaning, diff, exposure, graph, history, landing, learn, market, performance, quality, snapshots,
)
from fundscope.plans import corrections, ingest
from fundscope.schema import HOLDINGS_SCHEMA, JOB_MAX_ROWS, SNAPSHOT_KEY
from fundscope.session import new_run_dir
from fundscope.sources import feeds
from fundscope.sources.store import HoldingsStore, export_csv as write_csv, load_holdings as read_store, read_csv_export
from fundscope.sources.tables import holdings_table_path, read_table

# Example parameters: the registry's flagship fund, and the fund whose history ended early.
DEFAULT_FUND = "EMSV"
EARLY_END_FUND = "EMFR"


def _h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fund_holdings")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- lookups --------------------------------------------------------------------------


def load_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store(spark, holdings_table_path(tables_dir))


def holdings_by_date(spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND, date=None) -> DataFrame:
    """One fund's snapshot on ``date`` (default: its earliest stored date)."""
    h = _h(spark, tables_dir)
    return snapshots.holdings_by_date(h, etf_code, snapshots.first_date(h, etf_code) if date is None else date)


def latest_holdings(spark: SparkSession, tables_dir: str, etf_code: str = EARLY_END_FUND) -> DataFrame:
    return snapshots.latest_holdings(_h(spark, tables_dir), etf_code)


def top_holdings(spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND, top_n: int = 10, date=None) -> DataFrame:
    return snapshots.top_holdings(_h(spark, tables_dir), etf_code, top_n, date)


def track_bond(
    spark: SparkSession, tables_dir: str, ticker=None, name="mexico govt", etf_code=DEFAULT_FUND
) -> DataFrame:
    return snapshots.track_bond(_h(spark, tables_dir), ticker, name, etf_code)


def track_bond_summary(
    spark: SparkSession, tables_dir: str, ticker=None, name="mexico govt", etf_code=DEFAULT_FUND
) -> DataFrame:
    return snapshots.track_bond_summary(track_bond(spark, tables_dir, ticker, name, etf_code))


def country_exposure(spark: SparkSession, tables_dir: str, etf_code: str = "EMHI", location: str = "Mexico") -> DataFrame:
    return snapshots.country_exposure(_h(spark, tables_dir), etf_code, location)


def available_dates(spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND) -> DataFrame:
    return snapshots.available_dates(_h(spark, tables_dir), etf_code)


def available_dates_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.available_dates_all(_h(spark, tables_dir))


def store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.store_totals(_h(spark, tables_dir))


def fund_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.fund_stats(_h(spark, tables_dir))


def holdings_as_of(spark: SparkSession, tables_dir: str, as_of=dt.date(2025, 6, 30)) -> DataFrame:
    return snapshots.holdings_as_of(_h(spark, tables_dir), as_of)


def latest_holdings_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_holdings_all(_h(spark, tables_dir))


def top_holdings_all(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return snapshots.top_holdings_all(_h(spark, tables_dir), n)


# ---- diffs ----------------------------------------------------------------------------


def compare_dates(spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND, date1=None, date2=None) -> DataFrame:
    """Diff of a fund between two dates (default: its first and last stored dates)."""
    return diff.compare_dates(_h(spark, tables_dir), etf_code, date1, date2)


def top_changes(
    spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND, date1=None, date2=None, n: int = 20
) -> DataFrame:
    return diff.top_changes(_h(spark, tables_dir), etf_code, date1, date2, n)


def compare_summary(spark: SparkSession, tables_dir: str, etf_code: str = DEFAULT_FUND, date1=None, date2=None) -> DataFrame:
    h = _h(spark, tables_dir)
    d1 = snapshots.first_date(h, etf_code) if date1 is None else date1
    d2 = snapshots.last_date(h, etf_code) if date2 is None else date2
    return diff.compare_summary(diff.compare_dates_with_ids(h, etf_code, d1, d2))


def consecutive_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff.consecutive_diffs(_h(spark, tables_dir))


def fund_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff.fund_turnover(_h(spark, tables_dir))


def yield_change_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return diff.yield_change_alerts(_h(spark, tables_dir), threshold)


def price_yield_correlation(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    return diff.price_yield_correlation(_h(spark, tables_dir), min_pairs)


# ---- history --------------------------------------------------------------------------


def holding_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.holding_spells(_h(spark, tables_dir))


def security_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.security_first_last_seen(_h(spark, tables_dir))


def missing_pull_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.missing_pull_days(_h(spark, tables_dir))


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.load_latency(_h(spark, tables_dir))


# ---- exposure -------------------------------------------------------------------------


def country_exposure_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.country_exposure_all(_h(spark, tables_dir))


def sector_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.sector_exposure(_h(spark, tables_dir))


def issuer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.issuer_exposure(_h(spark, tables_dir))


def portfolio_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.portfolio_yield(_h(spark, tables_dir))


def concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.concentration(_h(spark, tables_dir))


def fund_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.fund_overlap(_h(spark, tables_dir))


def security_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.security_breadth(_h(spark, tables_dir))


def snapshot_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.snapshot_weight_totals(_h(spark, tables_dir))


# ---- quality --------------------------------------------------------------------------


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_conflicts(_h(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(_h(spark, tables_dir))


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.location_variants(_h(spark, tables_dir))


def repeated_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_holdings(_h(spark, tables_dir))


# ---- landing folder -------------------------------------------------------------------


def pending_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.pending_snapshots(_t(spark, tables_dir, "feed_files"), _h(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_inventory(
        _t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"), _h(spark, tables_dir)
    )


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.feed_freshness(
        _t(spark, tables_dir, "fund_registry"), _t(spark, tables_dir, "feed_files"), _h(spark, tables_dir)
    )


def late_files(spark: SparkSession, tables_dir: str, max_days: int = 1) -> DataFrame:
    return landing.late_files(_t(spark, tables_dir, "feed_files"), max_days)


def feed_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.feed_schema_report(_t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"))


# ---- feed scanning and cleaning -------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.scan_feed_files(_t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"))


def scan_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.with_weight_header(_records(spark, tables_dir))


def drop_zero_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_weight(_weighted(spark, tables_dir)).select(
        "file_path", "row_pos", "ticker_raw", "name_raw", "weight_raw"
    )


def cap_rows(spark: SparkSession, tables_dir: str, max_rows: int | None = JOB_MAX_ROWS) -> DataFrame:
    return cleaning.cap_rows(cleaning.drop_zero_weight(_weighted(spark, tables_dir)), max_rows).select(
        "file_path", "row_pos", "kept_rank"
    )


def coerce_numerics(spark: SparkSession, tables_dir: str, thousands: str | None = None) -> DataFrame:
    return cleaning.coerce_numerics(_records(spark, tables_dir), thousands).select(
        "file_path", "row_pos", "weight_pct", "ytm_pct", "market_value", "notional_value", "shares", "price"
    )


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.conform_schema(_records(spark, tables_dir)).drop("etf_code", "date_of_pull", "feed_columns")


def stamp_snapshot(spark: SparkSession, tables_dir: str, pull_date=None) -> DataFrame:
    return cleaning.stamp_snapshot(_records(spark, tables_dir), pull_date=pull_date).select(
        "file_path", "row_pos", "etf_code", "date_of_pull"
    )


def drop_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    capped = cleaning.cap_rows(cleaning.drop_zero_weight(_weighted(spark, tables_dir)), JOB_MAX_ROWS)
    return cleaning.drop_sparse_rows(cleaning.conform_schema(capped)).select(
        "file_path", "row_pos", "non_null", "n_columns"
    )


def _cleaned(spark: SparkSession, tables_dir: str, max_rows: int | None = JOB_MAX_ROWS) -> DataFrame:
    """Cleaned rows from the fused per-file path (no shuffle beyond spreading files)."""
    parsed = feeds.parse_feed_files(_t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"))
    return cleaning.cleaned_rows(parsed, max_rows)


def clean_holdings(spark: SparkSession, tables_dir: str, max_rows: int | None = JOB_MAX_ROWS) -> DataFrame:
    return _cleaned(spark, tables_dir, max_rows).select(
        "file_path", "row_pos", "etf_code", "date_of_pull", *cleaning.CLEAN_VALUE_COLUMNS
    )


def add_row_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(
        "file_path", "row_pos", "id", F.current_timestamp().alias("created_at")
    )


def rejected_feed_records(spark: SparkSession, tables_dir: str, max_rows: int | None = JOB_MAX_ROWS) -> DataFrame:
    return cleaning.rejected_feed_records(_records(spark, tables_dir), max_rows)


# ---- ingest ---------------------------------------------------------------------------


def _fresh_store(spark: SparkSession, tables_dir: str) -> HoldingsStore:
    # One folder per snapshot, for readers that look a fund and date up by path.
    return HoldingsStore(spark, new_run_dir(spark, "store"), [holdings_table_path(tables_dir)], partition_by=SNAPSHOT_KEY)


def resolve_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.resolve_feeds(_t(spark, tables_dir, "ingest_requests"), _t(spark, tables_dir, "fund_registry")).drop(
        "requested_at"
    )


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ingest request of the folder, run against a fresh store seeded with its
    history; returns the run report."""
    return ingest.daily_ingest(
        _t(spark, tables_dir, "ingest_requests"),
        _t(spark, tables_dir, "fund_registry"),
        _t(spark, tables_dir, "feed_files"),
        _fresh_store(spark, tables_dir),
        new_run_dir(spark, "daily-report"),
        max_rows=JOB_MAX_ROWS,
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.run_summary(daily_ingest(spark, tables_dir))


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.backfill_ingest(
        _t(spark, tables_dir, "feed_files"),
        _t(spark, tables_dir, "fund_registry"),
        _fresh_store(spark, tables_dir),
        new_run_dir(spark, "backfill-report"),
        max_rows=JOB_MAX_ROWS,
    )


def recover_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every landed file, then load those that failed for a moved or respelled header."""
    files, store = _t(spark, tables_dir, "feed_files"), _fresh_store(spark, tables_dir)
    report = ingest.backfill_ingest(
        files, _t(spark, tables_dir, "fund_registry"), store, new_run_dir(spark, "backfill-report"), max_rows=JOB_MAX_ROWS
    )
    return corrections.recover_failed_files(files, report, store, new_run_dir(spark, "recovery-report"), JOB_MAX_ROWS)


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every landed file, then compare those that came too late with what the store kept."""
    files, registry, store = _t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"), _fresh_store(spark, tables_dir)
    report = ingest.backfill_ingest(files, registry, store, new_run_dir(spark, "backfill-report"), max_rows=JOB_MAX_ROWS)
    return corrections.late_corrections(files, registry, report, store, JOB_MAX_ROWS)


def restore_lost_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every landed file, then fill in the numbers that the store could not read."""
    files, registry, store = _t(spark, tables_dir, "feed_files"), _t(spark, tables_dir, "fund_registry"), _fresh_store(spark, tables_dir)
    report = ingest.backfill_ingest(files, registry, store, new_run_dir(spark, "backfill-report"), max_rows=JOB_MAX_ROWS)
    return corrections.restore_lost_numbers(files, registry, report, store, JOB_MAX_ROWS)


def append_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.append_snapshots(
        _t(spark, tables_dir, "feed_files"),
        _t(spark, tables_dir, "fund_registry"),
        _fresh_store(spark, tables_dir),
        max_rows=JOB_MAX_ROWS,
    )


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole history as CSV and return it read back."""
    path = new_run_dir(spark, "export")
    write_csv(_h(spark, tables_dir), path)
    return read_csv_export(spark, path, HOLDINGS_SCHEMA)


# ---- approximate summaries, graphs and learned views ----------------------------------


def approx_distinct_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_securities(_h(spark, tables_dir))


def approx_yield_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_yield_quantiles(_h(spark, tables_dir))


def approx_ticker_frequency(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    return approx.approx_ticker_frequency(_h(spark, tables_dir), min_share)


def security_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.security_identity(_h(spark, tables_dir))


def fund_clusters(spark: SparkSession, tables_dir: str, min_overlap: float = 20.0) -> DataFrame:
    return graph.fund_clusters(_h(spark, tables_dir), min_overlap)


def sector_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.sector_imputation(_h(spark, tables_dir))


def yield_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.yield_anomalies(_h(spark, tables_dir))


def exit_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.exit_prediction(_h(spark, tables_dir))


def maturity_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.maturity_ladder(_h(spark, tables_dir))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff.position_changes(_h(spark, tables_dir))


# ---- prices, trades and reports -------------------------------------------------------


def fund_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.fund_price_index(_h(spark, tables_dir))


def weight_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.weight_attribution(_t(spark, tables_dir, "traded_holdings"))


def flow_adjusted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.flow_adjusted_trades(_t(spark, tables_dir, "traded_holdings"))


def monthly_fund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly report of all funds as CSV and return it as its readers find it."""
    path = new_run_dir(spark, "monthly-report")
    write_csv(performance.monthly_fund_report(_h(spark, tables_dir)), path)
    return read_csv_export(spark, path, performance.REPORT_SCHEMA)


# ---- the market that all funds hold ---------------------------------------------------


def issuer_yield_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.issuer_yield_curves(_h(spark, tables_dir))


def market_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.write_market_dashboard(_t(spark, tables_dir, "traded_holdings"), new_run_dir(spark, "market-dashboard"))
