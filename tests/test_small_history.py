"""Golden cases on a small made-up history: NULL keys, repeated keys, case rules, and
the sort orders of the lookups and the diff."""

import datetime as dt

import pytest

from fundscope.operators import diff, exposure, quality, snapshots
from fundscope.schema import HOLDINGS_SCHEMA

D1, D2 = dt.date(2025, 9, 1), dt.date(2025, 10, 1)
T = dt.datetime(2025, 10, 2, 18)

# Made-up rows: (etf_code, date, id, ticker, name, location, weight, ytm)
ROWS = [
    ("EMBI", D1, 1, "MEX1", "MEXICO 2030", "Mexico", 2.0, 6.0),
    ("EMBI", D1, 2, "MEX2", "Mexico 2040", "Mexico", 1.0, None),
    ("EMBI", D1, 3, "BRA1", "BRAZIL 2031", "Brazil", 1.5, 7.0),
    ("EMBI", D1, 4, None, "PERÚ", "Peru", 0.5, 5.0),
    ("EMBI", D1, 5, None, "PERÚ", "Peru", 0.25, 5.5),
    ("EMBI", D1, 6, "CHL1", "CHILE", "Chile", None, 4.0),
    ("EMBI", D2, 1, "MEX1", "MEXICO 2030", "Mexico", 3.0, 6.5),
    ("EMBI", D2, 2, "MEX2", "Mexico 2040", "Mexico", 1.0, 7.5),
    ("EMBI", D2, 3, None, "PERÚ", "Peru", 0.5, 5.25),
    ("EMBI", D2, 4, "CHL1", "CHILE", "Chile", 0.75, 4.0),
    ("EMBI", D2, 5, "COL1", "COLOMBIA", "Colombia", 2.0, 8.0),
    ("EMBI", D2, 6, "USD", "CASH", None, None, None),
    ("GBI", D1, 1, "MEX9", "MEXICO LOCAL", "Mexico", 4.0, 9.0),
]


@pytest.fixture(scope="module")
def h(spark):
    rows = [
        (i + 200 if code == "GBI" else i if d == D1 else i + 100, code, d, t, n, loc, None, None, w, y, None, None, None, None, T)
        for code, d, i, t, n, loc, w, y in ROWS
    ]
    return spark.createDataFrame(rows, HOLDINGS_SCHEMA)


def ids(df):
    return [r.id for r in df.collect()]


def test_latest_is_per_fund_and_null_weights_sort_last(h):
    assert ids(snapshots.latest_holdings(h, "EMBI")) == [101, 105, 102, 104, 103, 106]
    assert ids(snapshots.latest_holdings(h, "GBI")) == [201]
    assert snapshots.latest_holdings(h, "NOPE").count() == 0


def test_top_holdings(h):
    assert [r.name for r in snapshots.top_holdings(h, "EMBI", 2).collect()] == ["MEXICO 2030", "COLOMBIA"]
    assert [r.name for r in snapshots.top_holdings(h, "EMBI", 2, "2025-09-01").collect()] == ["MEXICO 2030", "BRAZIL 2031"]
    assert snapshots.top_holdings(h, "EMBI", 0).count() == 0
    with pytest.raises(ValueError):
        snapshots.top_holdings(h, "EMBI", -1)


@pytest.mark.parametrize(
    "kwargs,rows,dates",
    [
        ({"name": "mexico"}, 5, 2),
        ({"name": "MEXICO_20"}, 4, 2),
        ({"name": "perú"}, 0, 0),
        ({"name": "perÚ"}, 3, 2),
        ({"ticker": "mex1"}, 0, 0),
        ({}, 13, 2),
        ({"name": ""}, 13, 2),
        ({"name": "o'brien"}, 0, 0),
        ({"name": "a\\b"}, 0, 0),
    ],
)
def test_track_bond(h, kwargs, rows, dates):
    out = snapshots.track_bond(h, **kwargs)
    summary = snapshots.track_bond_summary(out).first()
    assert (summary.records, summary.dates) == (rows, dates)


def test_country_exposure_is_exact(h):
    mexico = [tuple(r) for r in snapshots.country_exposure(h, "EMBI", "Mexico").collect()]
    assert mexico == [(D1, 3.0, 2, 6.0), (D2, 4.0, 2, 7.0)]
    chile = [tuple(r) for r in snapshots.country_exposure(h, "EMBI", "Chile").collect()]
    assert chile == [(D1, None, 1, 4.0), (D2, 0.75, 1, 4.0)]
    assert snapshots.country_exposure(h, "EMBI", "MEXICO").count() == 0


def test_inventory(h):
    assert [tuple(r) for r in snapshots.available_dates(h, "EMBI").collect()] == [(D2, 6), (D1, 6)]
    assert [tuple(r) for r in snapshots.available_dates_all(h).collect()] == [(D2, "EMBI", 6), (D1, "EMBI", 6), (D1, "GBI", 1)]
    assert tuple(snapshots.store_totals(h).first()) == (13, D1, D2)
    assert tuple(snapshots.store_totals(h.limit(0)).first()) == (0, None, None)
    stats = sorted(tuple(r) for r in snapshots.fund_stats(h).collect())
    assert stats == [("EMBI", 12, 2, D1, D2), ("GBI", 1, 1, D1, D1)]
    assert quality.key_conflicts(h).count() == 0


def test_compare_dates_golden(h):
    got = [tuple(r) for r in diff.compare_dates(h, "EMBI", D1, D2).collect()]
    assert got == [
        ("COLOMBIA", "COL1", "Colombia", None, 2.0, 2.0, None, 8.0, None),
        ("BRAZIL 2031", "BRA1", None, 1.5, None, -1.5, 7.0, None, None),
        ("MEXICO 2030", "MEX1", "Mexico", 2.0, 3.0, 1.0, 6.0, 6.5, 0.5),
        ("CHILE", "CHL1", "Chile", None, 0.75, 0.75, 4.0, 4.0, 0.0),
        ("PERÚ", None, "Peru", 0.25, 0.5, 0.25, 5.5, 5.25, -0.25),
        ("Mexico 2040", "MEX2", "Mexico", 1.0, 1.0, 0.0, None, 7.5, None),
        ("PERÚ", None, "Peru", 0.5, 0.5, 0.0, 5.0, 5.25, 0.25),
        ("CASH", "USD", None, None, None, 0.0, None, None, None),
    ]
    summary = diff.compare_summary(diff.compare_dates_with_ids(h, "EMBI", D1, D2)).first()
    assert tuple(summary) == (3, 2, 5)
    swapped = {(r.name, r.ticker, -r.weight_change) for r in diff.compare_dates(h, "EMBI", D2, D1).collect()}
    assert swapped == {(r[0], r[1], r[5]) for r in got}


def test_consecutive_diffs_equal_compare_dates(h):
    rows = diff.consecutive_diffs(h).collect()
    assert {r.etf_code for r in rows} == {"EMBI"}
    assert sorted(tuple(r)[3:] for r in rows) == sorted(tuple(r) for r in diff.compare_dates(h, "EMBI", D1, D2).collect())
    turnover = diff.fund_turnover(h).first()
    assert (turnover.new_holdings, turnover.removed_holdings, turnover.changed_holdings) == (3, 2, 5)
    assert turnover.turnover_pct == pytest.approx((2.0 + 1.5 + 1.0 + 0.75 + 0.25) / 2)


def test_concentration_and_weights(h):
    c = {r.date_of_pull: r for r in exposure.concentration(h).filter("etf_code = 'EMBI'").collect()}
    assert c[D1].weighted_lines == 5 and c[D1].top10_weight == pytest.approx(5.25)
    t = {r.date_of_pull: r for r in exposure.snapshot_weight_totals(h).filter("etf_code = 'EMBI'").collect()}
    assert (t[D2].rows, t[D2].null_weights, t[D2].negative_weights) == (6, 1, 0)


def test_overlap_and_breadth(h, spark):
    extra = spark.createDataFrame(
        [(300, "GBI", D1, "MEX1", "MEXICO 2030", "Mexico", None, None, 1.0, 6.0, None, None, None, None, T)], HOLDINGS_SCHEMA
    )
    both = h.unionByName(extra)
    overlap = [tuple(r) for r in exposure.fund_overlap(both).collect()]
    assert overlap == [(D1, "EMBI", "GBI", 1, 1.0)]
    breadth = {(r.ticker, r.date_of_pull): r.funds for r in exposure.security_breadth(both).collect()}
    assert breadth[("MEX1", D1)] == 2 and breadth[("MEX1", D2)] == 1


def test_overlap_salting_keeps_results(h, spark):
    # Made-up wide holding: twelve funds hold the same two bonds on one date.
    rows = []
    for f in range(12):
        for j, name in enumerate(["WIDE 2030", "WIDE 2040"]):
            rows.append((1000 + f * 2 + j, f"F{f:02d}", D1, f"W{j}", name, "Mexico", None, None, 1.0 + f, 5.0, None, None, None, None, T))
    wide = spark.createDataFrame(rows, HOLDINGS_SCHEMA).unionByName(h)
    plain = sorted(tuple(r) for r in exposure.fund_overlap(wide, chunk=1000).collect())
    for chunk in (1, 2, 5):
        assert sorted(tuple(r) for r in exposure.fund_overlap(wide, chunk=chunk).collect()) == plain
    assert len([p for p in plain if p[1].startswith("F")]) == 12 * 11 // 2
