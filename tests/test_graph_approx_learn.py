"""Connected components against a plain union-find, approximate summaries against exact
counts, and the learned views against held-out data."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundscope.operators import approx, exposure, graph, learn
from fundscope.sources.tables import read_table
from tests.conftest import tables


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[ra] = rb


def _norm(name):
    return name.strip(" \t\n\r\f\v").translate(str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _code_point_key(s):
    return [ord(c) for c in s]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_security_identity_matches_union_find(spark, scale):
    h = read_table(spark, tables(scale), "fund_holdings")
    rows = h.filter("name IS NOT NULL").select("ticker", "name", "maturity").distinct().collect()
    uf = UnionFind()
    for r in rows:
        node = ("n", r.ticker, r.name)
        uf.union(node, ("h", _norm(r.name)))
        if r.ticker not in (None, "-") and r.maturity not in (None, "-"):
            uf.union(node, ("t", r.ticker, r.maturity))
    nodes = {("n", r.ticker, r.name) for r in rows}
    members = defaultdict(list)
    for n in nodes:
        members[uf.find(n)].append(n)
    expected = {}
    for group in members.values():
        label = min((_norm(n[2]) for n in group), key=_code_point_key)
        for n in group:
            expected[(n[1], n[2])] = (label, len(group))
    got = {(r.ticker, r.name): (r.component_name, r.component_size) for r in graph.security_identity(h).collect()}
    assert got == expected


def test_fund_clusters_match_union_find(spark):
    h = read_table(spark, tables("sf0.01"), "fund_holdings")
    for min_overlap in (20.0, 5.0):
        uf = UnionFind()
        funds = {(r.date_of_pull, r.etf_code) for r in h.select("date_of_pull", "etf_code").distinct().collect()}
        for f in funds:
            uf.find(f)
        for r in exposure.fund_overlap(h).filter(F.col("overlap_weight") >= min_overlap).collect():
            uf.union((r.date_of_pull, r.fund_a), (r.date_of_pull, r.fund_b))
        groups = defaultdict(list)
        for f in funds:
            groups[uf.find(f)].append(f)
        expected = {}
        for g in groups.values():
            first = min((f[1] for f in g), key=_code_point_key)
            for f in g:
                expected[f] = (first, len(g))
        got = {(r.date_of_pull, r.etf_code): (r.cluster, r.cluster_size) for r in graph.fund_clusters(h, min_overlap).collect()}
        assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_summaries_within_bounds(spark, scale):
    h = read_table(spark, tables(scale), "fund_holdings")
    rows = h.collect()
    exact = defaultdict(set)
    dates = defaultdict(set)
    for r in rows:
        if r.name is not None:
            key = (r.etf_code, r.date_of_pull.replace(day=1))
            exact[key].add((r.ticker, r.name))
            dates[key].add(r.date_of_pull)
    got = {(r.etf_code, r.month): r for r in approx.approx_distinct_securities(h).collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        assert abs(r.approx_securities - len(exact[k])) <= 0.05 * len(exact[k])
        assert r.snapshots == len(dates[k])

    yields = defaultdict(list)
    for r in rows:
        if r.location is not None and r.ytm_pct is not None:
            yields[(r.date_of_pull, r.location)].append(r.ytm_pct)
    q = {(r.date_of_pull, r.location): r for r in approx.approx_yield_quantiles(h).collect()}
    assert q.keys() == yields.keys()
    for k, r in q.items():
        values = sorted(yields[k])
        n = len(values)
        assert r.n_yields == n
        slack = max(1, math.floor(0.01 * n))
        for qq, got_value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack

    total = len(rows)
    counts = Counter(r.ticker for r in rows if r.ticker is not None)
    freq = {r.ticker: r for r in approx.approx_ticker_frequency(h).collect()}
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in freq
        if c < 0.005 * total:
            assert t not in freq
    for t, r in freq.items():
        assert abs(r.est_rows - counts[t]) <= 0.001 * total and r.total_rows == total


def test_sector_imputation_held_out_accuracy(spark):
    h = read_table(spark, tables("sf0.01"), "fund_holdings")
    labelled = h.filter("sector IS NOT NULL")
    held = labelled.withColumn("_u", F.rand(7)).cache()
    train = held.filter("_u >= 0.1").drop("_u")
    test = held.filter("_u < 0.1").drop("_u")
    model, overall = learn.fit_sector_model(train)
    predicted = learn.predict_sector(model, overall, test).join(test.select("id", "sector"), "id")
    n = predicted.count()
    right = predicted.filter(F.col("predicted_sector") == F.col("sector")).count()
    assert n > 0 and right / n >= 0.95
    seen = {r.sector for r in labelled.select("sector").distinct().collect()}
    out = learn.sector_imputation(h).collect()
    assert len(out) == h.filter("sector IS NULL").count()
    assert all(r.predicted_sector in seen and 0.0 <= r.confidence <= 1.0 for r in out)


def _exact_anomalies(rows):
    """Ids of unusual yields with their peer group, by exact statistics in plain Python."""

    def lower_median(values):
        s = sorted(values)
        return s[math.ceil(0.5 * len(s)) - 1]

    keys = {
        "country": lambda r: (r.date_of_pull, r.location) if r.location is not None else None,
        "date": lambda r: r.date_of_pull,
        "history": lambda r: "all",
    }
    rows = [r for r in rows if r.ytm_pct is not None]
    stats = {}
    for level, key in keys.items():
        groups = defaultdict(list)
        for r in rows:
            if key(r) is not None:
                groups[key(r)].append(r.ytm_pct)
        for k, yields in groups.items():
            med = lower_median(yields)
            devs = [abs(y - med) for y in yields]
            if len(yields) >= 5 and any(devs):
                mad = lower_median(devs)
                stats[level, k] = med, mad / 0.6745 if mad else 1.253314 * sum(devs) / len(devs)
    expected = set()
    for r in rows:
        level = next((lv for lv in keys if (lv, keys[lv](r)) in stats), None)
        if level:
            med, scale = stats[level, keys[level](r)]
            if abs(r.ytm_pct - med) / scale > 3.5:
                expected.add((r.id, level))
    return expected


def test_yield_anomalies_agree_with_exact_statistics(spark):
    h = read_table(spark, tables("sf0.01"), "fund_holdings")
    got = {(r.id, r.peer_group) for r in learn.yield_anomalies(h).collect()}
    assert got == _exact_anomalies(h.collect())


def test_every_yield_is_compared_with_some_peers(spark):
    # Made-up yields: (date, country, yields).
    groups = [
        ("2025-01-01", "Peru", [5.0, 5.1, 5.2, 4.9, 4.8, 5.0, 5.3]),
        ("2025-01-01", "Chile", [4.0] * 8 + [4.1, 95.0]),  # one bond in many funds, and an outlier
        ("2025-01-01", "Oman", [5.2, 80.0]),  # few yields
        ("2025-01-01", "Togo", [70.0] * 5),  # nothing but one bond
        ("2025-01-01", None, [5.0, 60.0]),
        ("2025-01-02", "Peru", [90.0, 5.0]),  # few yields on the date
    ]
    rows = [(d, c, y) for d, c, yields in groups for y in yields]
    h = spark.createDataFrame(
        [(i, "F", d, "T", "N", c, y) for i, (d, c, y) in enumerate(rows)],
        "id bigint, etf_code string, date_of_pull string, ticker string, name string, location string, ytm_pct double",
    )
    found = learn.yield_anomalies(h).collect()
    assert {(r.location, r.ytm_pct, r.peer_group) for r in found} == {
        ("Chile", 95.0, "country"),
        ("Oman", 80.0, "date"),
        ("Togo", 70.0, "date"),
        (None, 60.0, "date"),
        ("Peru", 90.0, "history"),
    }
    assert {(r.id, r.peer_group) for r in found} == _exact_anomalies(h.collect())
    assert learn.yield_anomalies(h.filter("ytm_pct = 70")).count() == 0


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _held_out(spark, h, share=0.7):
    examples = learn.exit_examples(h).filter("exited IS NOT NULL").cache()
    dates = sorted(r.date_of_pull for r in examples.select("date_of_pull").distinct().collect())
    split = dates[int(len(dates) * share)]
    train = examples.filter(F.col("date_of_pull") < F.lit(split))
    test = examples.filter(F.col("date_of_pull") >= F.lit(split))
    model = learn.fit_exit_model(train)
    keys = ["etf_code", "date_of_pull", "ticker", "name"]
    scored = learn.exit_probability(model, test).join(test.select(*keys, "exited"), keys)
    base = train.agg(F.avg("exited")).first()[0]
    return [(r.exit_probability, r.exited) for r in scored.collect()], base


def test_exit_model_learns_a_planted_rule(spark):
    """Made-up history: lines under 1% weight leave at the next snapshot half the time,
    heavier lines almost never; the model must rank held-out later exits well."""
    import datetime as dt

    from fundscope.schema import HOLDINGS_SCHEMA

    rng = random.Random(11)
    rows, next_id = [], 1
    for fund in ("FA", "FB", "FC"):
        held = [f"B{i}" for i in range(60)]
        fresh = 1000
        for day in range(40):
            date = dt.date(2025, 1, 1) + dt.timedelta(days=day)
            weights = {name: rng.uniform(0.2, 2.0) for name in held}
            for name, w in weights.items():
                rows.append((next_id, fund, date, name[:3], name, "X", None, None, w, 5.0, None, None, None, None, dt.datetime(2025, 6, 1)))
                next_id += 1
            held = [n for n, w in weights.items() if rng.random() > (0.5 if w < 1.0 else 0.002)]
            while len(held) < 60:
                held.append(f"N{fresh}")
                fresh += 1
    h = spark.createDataFrame(rows, HOLDINGS_SCHEMA)
    pairs, _ = _held_out(spark, h)
    assert _auc(pairs) > 0.8


def test_exit_model_is_calibrated_on_later_snapshots(spark):
    """On the given tables exits show almost no pattern, so the check there is
    calibration: on later snapshots the mean predicted probability is close to the
    observed exit rate, and the squared error is no worse than always predicting the
    training base rate."""
    h = read_table(spark, tables("sf0.01"), "fund_holdings")
    pairs, base = _held_out(spark, h)
    observed = sum(y for _, y in pairs) / len(pairs)
    predicted = sum(p for p, _ in pairs) / len(pairs)
    assert abs(predicted - observed) <= max(0.5 * observed, 0.01)
    brier = sum((p - y) ** 2 for p, y in pairs) / len(pairs)
    constant = sum((base - y) ** 2 for _, y in pairs) / len(pairs)
    assert brier <= constant * 1.02
    latest = learn.exit_prediction(h).collect()
    assert latest and all(0.0 <= r.exit_probability <= 1.0 for r in latest)


def test_exit_prediction_reads_the_history_twice(spark):
    """Once for the snapshots' order and once for the holdings, however many passes the fitting takes."""
    h = read_table(spark, tables("sf0.001"), "fund_holdings")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert learn.exit_prediction(h.mapInArrow(count, h.schema)).count() > 0
    assert seen.value <= 2 * h.count()


def test_components_of_a_long_chain_settle_quickly(spark):
    # A made-up path of 256 vertices: plain propagation would need 255 rounds.
    n = 256
    vids = spark.range(n).select(F.col("id").alias("vid"), F.col("id").cast("string").alias("label"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    roots = graph.connected_components(vids, edges).collect()
    assert len(roots) == n and {r.root for r in roots} == {0}
    labels = {r.label for r in graph.min_label_components(vids, edges).collect()}
    assert labels == {"0"}
