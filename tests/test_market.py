"""Yield curves and the market dashboard against SQL over the same tables, and on small histories."""

import datetime as dt

import pytest

from fundscope.operators import market
from fundscope.plans import jobs
from fundscope.schema import HOLDINGS_SCHEMA
from tests.conftest import tables
from tests.oracle import duck, duck_rows

CASES = {
    "curves": (jobs.issuer_yield_curves, market.ISSUER_YIELD_CURVES_SQL, 3),
    "dashboard": (jobs.market_dashboard, market.MARKET_DASHBOARD_SQL, 4),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, scale, name):
    job, sql, n_key = CASES[name]
    folder = tables(scale)
    columns, expected = duck_rows(duck(folder), sql)
    found = job(spark, folder)
    assert found.columns == columns
    rows = {tuple(r)[:n_key]: tuple(r)[n_key:] for r in found.collect()}
    assert rows and len(rows) == found.count() == len(expected)
    for row in expected:
        values = [pytest.approx(v, rel=1e-6, abs=1e-6) if isinstance(v, float) else v for v in row[n_key:]]
        assert list(rows[row[:n_key]]) == values, row


def history(spark, rows):
    """A made-up history from dicts of the columns that matter."""
    names = HOLDINGS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"id": i, **r}.get(c) for c in names) for i, r in enumerate(rows)], HOLDINGS_SCHEMA)


def test_curves_run_straight_and_end_at_their_last_bond(spark):
    day = dt.date(2024, 2, 29)
    bonds = [("Feb 28, 2025", 4.0), ("2025-02-28", 6.0), (" Feb 28, 2027 ", 7.0), ("Feb 30, 2040", 9.0), ("-", 9.0), ("2024-02-29", 9.0), (None, 9.0), ("Feb 28, 2026", None)]
    rows = [{"etf_code": "F", "date_of_pull": day, "ticker": "T", "maturity": m, "ytm_pct": y} for m, y in bonds]
    found = market.issuer_yield_curves(history(spark, [*rows, rows[2] | {"ticker": None}])).collect()
    assert {(r.tenor, r.ytm_pct, r.maturities) for r in found} == {(1, 5.0, 2), (2, 6.0, 2), (3, 7.0, 2)}


def test_funds_count_until_their_next_snapshot(spark):
    def row(fund, day, ticker, value, **more):
        return {"etf_code": fund, "date_of_pull": dt.date(2026, 1, day), "ticker": ticker, "name": "Bond", "market_value": value, **more}

    h = history(spark, [
        row("A", 1, "x", 10.0, location=" Peru", ytm_pct=5.0), row("A", 1, "y", 30.0, location="PERU", ytm_pct=7.0),
        row("B", 2, "X ", 60.0, location="Chile"), row("A", 3, "z", None, location="Chile"), row("B", 4, None, 5.0),
    ])
    found = {(r.date_of_pull.day, r.level, r.country): tuple(r)[4:] for r in market.market_dashboard(h).collect() if r.level in ("all", "country")}
    assert found == {
        (1, "country", "PERU"): (1, 2, 40.0, 100.0, 6.5), (1, "all", None): (1, 2, 40.0, 100.0, 6.5),
        (2, "country", "PERU"): (1, 2, 40.0, 40.0, 6.5), (2, "country", "CHILE"): (1, 1, 60.0, 60.0, None), (2, "all", None): (2, 2, 100.0, 100.0, 6.5),
        (3, "country", "CHILE"): (2, 2, 60.0, 100.0, None), (3, "all", None): (2, 2, 60.0, 100.0, None),
        (4, "country", "CHILE"): (1, 1, None, None, None), (4, "country", None): (1, 0, 5.0, 100.0, None), (4, "all", None): (2, 1, 5.0, 100.0, None),
    }


def test_an_empty_history_gives_no_rows(spark):
    empty = history(spark, [])
    assert market.market_dashboard(empty).isEmpty() and market.issuer_yield_curves(empty).isEmpty()
