"""Price index, weight attribution, flow-adjusted trades and the monthly report: against SQL and plain
Python over whole tables, and on small made-up histories."""

import datetime as dt
from collections import defaultdict

import pytest

from fundscope.operators import performance
from fundscope.operators.learn import exit_prediction
from fundscope.plans import jobs
from fundscope.schema import HOLDINGS_COLUMNS, HOLDINGS_SCHEMA
from fundscope.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("fund_price_index", performance.FUND_PRICE_INDEX_SQL),
        ("weight_attribution", performance.WEIGHT_ATTRIBUTION_SQL),
        ("flow_adjusted_trades", performance.FLOW_ADJUSTED_TRADES_SQL),
    ],
)
def test_result_equals_its_sql(spark, scale, name, sql):
    assert_same(getattr(jobs, name)(spark, tables(scale)), duck(tables(scale)), sql)


def history(spark, rows):
    """Made-up rows: day of January, ticker, name and any of the other columns."""
    filled = []
    for i, (day, ticker, name, values) in enumerate(rows):
        row = dict.fromkeys(HOLDINGS_COLUMNS) | {"id": i, "etf_code": "F", "ticker": ticker, "name": name} | values
        filled.append(tuple((row | {"date_of_pull": dt.date(2025, 1, day)})[c] for c in HOLDINGS_COLUMNS))
    return spark.createDataFrame(filled, HOLDINGS_SCHEMA)


def test_index_stays_where_no_line_counts(spark):
    h = history(spark, [
        (1, "A", "Bond", {"price": 100.0, "weight_pct": 60.0}), (1, "B", "Other", {"price": 50.0, "weight_pct": 40.0}),
        (2, "a ", "BOND", {"price": 110.0, "weight_pct": 50.0}), (2, "B", "Other", {"price": 50.0, "weight_pct": 1.0}),
        (3, "A", "Bond", {"price": None, "weight_pct": 50.0}), (3, "B", "Other", {"price": 1.0}), (3, "b", "other", {"price": 1.0}),
        (9, "A", "Bond", {"price": 1.0, "weight_pct": 50.0}),
    ])
    found = [tuple(r)[1:] for r in performance.fund_price_index(h).orderBy("date_of_pull").collect()]
    assert [(r[0].day, r[1], r[2], r[3]) for r in found] == [(1, 0, 0.0, None), (2, 2, 100.0, pytest.approx(6.0)), (3, 0, 0.0, None), (9, 0, 0.0, None)]
    assert [r[4] for r in found] == pytest.approx([100.0, 106.0, 106.0, 106.0])


def test_effects_add_up_to_the_weight_change(spark):
    rows = performance.weight_attribution(read_table(spark, tables("sf0.01"), "traded_holdings")).collect()
    whole = [r for r in rows if None not in (r.weight_change, r.price_effect, r.trading_effect, r.rescaling_effect)]
    assert len(whole) > 0.8 * len(rows)
    assert all(abs(r.price_effect + r.trading_effect + r.rescaling_effect - r.weight_change) < 1e-7 for r in whole)


def test_attribution_of_new_removed_and_unknown_holdings(spark):
    h = history(spark, [
        (1, "A", "Kept", {"market_value": 50.0, "shares": 10.0}), (1, "B", "Sold", {"market_value": 50.0}),
        (2, "A", "Kept", {"market_value": 120.0, "shares": 20.0}), (2, None, "Bought", {"market_value": 80.0}),
        (3, "A", "Kept", {"market_value": 0.0}),
    ])
    found = {(r.date_of_pull.day, r.name): r[5:] for r in performance.weight_attribution(h).collect()}
    assert found[2, "Kept"] == (50.0, 60.0, 10.0, 5.0, 30.0, -25.0)
    assert found[2, "Sold"] == (50.0, 0.0, -50.0, 0.0, -25.0, -25.0)
    assert found[2, "Bought"] == (0.0, 40.0, 40.0, 0.0, 40.0, 0.0)
    assert found[3, "Kept"] == (60.0, None, None, None, None, None)


def test_trades_are_told_from_flows(spark):
    shares = {"A": (100.0, 110.0), "B": (200.0, 220.0), "C": (300.0, 360.0), "D": (50.0, None), "E": (None, 40.0)}
    h = history(spark, [(day, t, t, {"shares": s}) for t, s2 in shares.items() for day, s in enumerate(s2, 1) if s])
    found = {r.ticker: (r.flow_pct, r.traded_shares) for r in performance.flow_adjusted_trades(h).collect()}
    assert found == {"A": (10.0, 0.0), "B": (10.0, 0.0), "C": (10.0, 30.0), "D": (10.0, -55.0), "E": (10.0, 40.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_report_equals_plain_version(spark, scale):
    snapshots = defaultdict(list)
    for r in read_table(spark, tables(scale), "fund_holdings").collect():
        snapshots[r.etf_code, r.date_of_pull].append(r)
    ends = {}
    for fund, day in sorted(snapshots):
        ends[fund, day.replace(day=1)] = day
    expected, before = {}, {}
    for (fund, month), day in sorted(ends.items()):
        rows, old_day = snapshots[fund, day], before.get(fund)
        both = [(r.weight_pct, r.ytm_pct) for r in rows if r.weight_pct is not None and r.ytm_pct is not None]
        covered = sum(w for w, _ in both)
        countries = defaultdict(float)
        for r in rows:
            if r.location is not None and r.weight_pct is not None:
                countries[r.location.strip().upper()] += r.weight_pct
        country = min(countries, key=lambda c: (-round(countries[c], 9), c), default=None)
        top10 = sum(sorted((r.weight_pct for r in rows if r.weight_pct is not None), reverse=True)[:10])
        moves = [None] * 3
        if old_day:
            sides = defaultdict(lambda: ([], []))
            for i, d in enumerate((old_day, day)):
                for r in snapshots[fund, d]:
                    sides[r.ticker, r.name][i].append(r.weight_pct)
            pairs = [(a, b) for old, new in sides.values() for a in old or [None] for b in new or [None]]
            moves = [sum(a is None for a, _ in pairs), sum(b is None for _, b in pairs), sum(abs((b or 0) - (a or 0)) for a, b in pairs) / 2]
        ytm = sum(w * y for w, y in both) / covered if covered else None
        old_ytm = expected[fund, old_day.replace(day=1)][3] if old_day else None
        change = ytm - old_ytm if None not in (ytm, old_ytm) else None
        expected[fund, month] = (day, old_day, len(rows), ytm, change, top10, country, countries.get(country), *moves)
        before[fund] = day
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.monthly_fund_report(spark, tables(scale)).collect()}
    assert set(found) == set(expected)
    for key, row in expected.items():
        assert found[key] == tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row), key


def test_exits_of_a_history_with_one_date(spark):
    found = exit_prediction(history(spark, [(1, "A", "Bond", {"weight_pct": 1.0})]))
    assert found.count() == 0 and found.columns[-1] == "exit_probability"
