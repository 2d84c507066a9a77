"""Time-series views of the stored history: holding spells, first and last sightings,
missing pull days and load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import utc_date
from fundscope.functions.ordering import sum_before
from fundscope.operators.diff import snapshot_sequence
from fundscope.schema import SNAPSHOT_KEY


def holding_spells(h: DataFrame) -> DataFrame:
    """Unbroken runs of stored snapshots in which a fund held a security.

    Positions in the fund's list of stored dates (not calendar days) decide continuity: a
    stored date without the security breaks a spell, a calendar gap does not. Classic
    gaps-and-islands: position minus the row number within the security is constant along
    a run. The window groups one fund's sightings of one security, at most one per stored
    date of that fund.
    """
    seen = h.select("etf_code", "date_of_pull", "ticker", "name").distinct()
    idx = snapshot_sequence(h).select(*SNAPSHOT_KEY, "snap_idx")
    order = Window.partitionBy("etf_code", "ticker", "name").orderBy("snap_idx")
    islands = seen.join(idx, SNAPSHOT_KEY).withColumn("_island", F.col("snap_idx") - F.row_number().over(order))
    return islands.groupBy("etf_code", "ticker", "name", "_island").agg(
        F.min("date_of_pull").alias("spell_start"),
        F.max("date_of_pull").alias("spell_end"),
        F.count(F.lit(1)).alias("snapshots"),
    ).drop("_island")


def security_first_last_seen(h: DataFrame) -> DataFrame:
    """Per security across all funds: first and last pull date, the funds and snapshots
    that held it, and its row count.

    Three stacked aggregations (per snapshot, per fund, per security), each combined in
    its task before its shuffle, count the distinct funds and snapshots without expanding
    rows for a distinct count.
    """
    per_snapshot = h.groupBy("ticker", "name", "etf_code", "date_of_pull").agg(F.count(F.lit(1)).alias("_rows"))
    per_fund = per_snapshot.groupBy("ticker", "name", "etf_code").agg(
        F.min("date_of_pull").alias("_first"),
        F.max("date_of_pull").alias("_last"),
        F.count(F.lit(1)).alias("_snapshots"),
        F.sum("_rows").alias("_rows"),
    )
    return per_fund.groupBy("ticker", "name").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.count(F.lit(1)).alias("funds"),
        F.sum("_snapshots").cast("bigint").alias("snapshots"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )


def missing_pull_days(h: DataFrame) -> DataFrame:
    """Weekdays strictly inside each fund's stored history on which it has no snapshot,
    with the length in weekdays of the gap containing each. No holiday calendar.

    Only the gaps between consecutive stored dates are expanded, so the work is
    proportional to the missing days, not to funds times calendar.
    """
    seq = snapshot_sequence(h).filter(F.date_diff("date_of_pull", "prev_date") > 1)
    days = seq.select(
        "etf_code",
        F.explode(F.sequence(F.date_add("prev_date", 1), F.date_sub("date_of_pull", 1))).alias("missing_date"),
    ).filter(F.dayofweek("missing_date").between(2, 6))
    # Weekday number: consecutive weekdays get consecutive numbers across weekends.
    since_monday = F.date_diff("missing_date", F.lit("1970-01-05").cast("date"))
    weekday_no = F.floor(since_monday / 7) * 5 + F.pmod(since_monday, F.lit(7))
    run = Window.partitionBy("etf_code").orderBy("missing_date")
    islands = days.withColumn("_run", weekday_no - F.row_number().over(run))
    return islands.select(
        "etf_code",
        "missing_date",
        F.count(F.lit(1)).over(Window.partitionBy("etf_code", "_run")).cast("int").alias("gap_length"),
    )


def load_latency(h: DataFrame) -> DataFrame:
    """When each snapshot was loaded relative to its pull date: first load time, number of
    distinct load times, whole days late, and the order of loading."""
    per = h.groupBy(*SNAPSHOT_KEY).agg(
        F.min("created_at").alias("loaded_at"),
        F.count_distinct("created_at").alias("distinct_loads"),
    )
    return sum_before(per, ["loaded_at", *SNAPSHOT_KEY], F.lit(1), "_loaded_before").select(
        *SNAPSHOT_KEY,
        "loaded_at",
        "distinct_loads",
        F.date_diff(utc_date("loaded_at"), "date_of_pull").cast("int").alias("days_late"),
        (F.col("_loaded_before") + 1).cast("bigint").alias("load_order"),
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

HOLDING_SPELLS_SQL = """
WITH s AS (SELECT etf_code, date_of_pull,
                  row_number() OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS idx
           FROM (SELECT DISTINCT etf_code, date_of_pull FROM fund_holdings) x),
seen AS (SELECT DISTINCT etf_code, date_of_pull, ticker, name FROM fund_holdings),
i AS (SELECT seen.*, s.idx - row_number() OVER (PARTITION BY seen.etf_code, seen.ticker, seen.name
                                                 ORDER BY s.idx) AS island
      FROM seen JOIN s ON seen.etf_code = s.etf_code AND seen.date_of_pull = s.date_of_pull)
SELECT etf_code, ticker, name, min(date_of_pull) AS spell_start, max(date_of_pull) AS spell_end,
       CAST(count(*) AS BIGINT) AS snapshots
FROM i GROUP BY etf_code, ticker, name, island
"""

SECURITY_FIRST_LAST_SEEN_SQL = """
SELECT ticker, name, min(date_of_pull) AS first_date, max(date_of_pull) AS last_date,
       CAST(count(DISTINCT etf_code) AS BIGINT) AS funds,
       CAST(count(DISTINCT (etf_code, date_of_pull)) AS BIGINT) AS snapshots,
       CAST(count(*) AS BIGINT) AS rows
FROM fund_holdings GROUP BY ticker, name
"""

MISSING_PULL_DAYS_SQL = """
WITH b AS (SELECT etf_code, min(date_of_pull) AS lo, max(date_of_pull) AS hi FROM fund_holdings GROUP BY etf_code),
cal AS (SELECT etf_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
miss AS (SELECT cal.etf_code, cal.d FROM cal
         JOIN b ON cal.etf_code = b.etf_code
         WHERE cal.d > b.lo AND cal.d < b.hi AND isodow(cal.d) <= 5
           AND NOT EXISTS (SELECT 1 FROM fund_holdings h WHERE h.etf_code = cal.etf_code AND h.date_of_pull = cal.d)),
r AS (SELECT etf_code, d,
             (date_diff('day', DATE '1970-01-05', d) // 7) * 5 + date_diff('day', DATE '1970-01-05', d) % 7
             - row_number() OVER (PARTITION BY etf_code ORDER BY d) AS run
      FROM miss)
SELECT etf_code, d AS missing_date, CAST(count(*) OVER (PARTITION BY etf_code, run) AS INTEGER) AS gap_length
FROM r
"""

LOAD_LATENCY_SQL = """
SELECT etf_code, date_of_pull, loaded_at, distinct_loads,
       CAST(date_diff('day', date_of_pull, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late,
       CAST(row_number() OVER (ORDER BY loaded_at, etf_code, date_of_pull) AS BIGINT) AS load_order
FROM (SELECT etf_code, date_of_pull, min(created_at) AS loaded_at,
             CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_loads
      FROM fund_holdings GROUP BY etf_code, date_of_pull) t
"""


# ---- maturity profile -------------------------------------------------------------------

# Years-to-maturity buckets: (label, lower bound inclusive, upper bound exclusive).
MATURITY_BUCKETS = [
    ("0-1y", 0.0, 1.0),
    ("1-3y", 1.0, 3.0),
    ("3-5y", 3.0, 5.0),
    ("5-7y", 5.0, 7.0),
    ("7-10y", 7.0, 10.0),
    ("10-20y", 10.0, 20.0),
    ("20y+", 20.0, None),
]


def maturity_date(text):
    """Maturity text as a date: 'Jan 04, 2033' or '2033-01-04'; anything else is NULL."""
    return F.coalesce(F.try_to_date(text, "MMM dd, yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def maturity_ladder(h: DataFrame) -> DataFrame:
    """Per snapshot, line count and total weight by years to maturity.

    Years are the whole months elapsed from the pull date to the maturity, over twelve. Lines
    already matured fall in 'matured', lines without a readable maturity (cash, '-') in
    'unknown'. One grouped aggregation per snapshot and bucket.
    """
    years = F.floor(F.months_between(maturity_date(F.col("maturity")), F.col("date_of_pull"))) / 12
    bucket = F.when(years.isNull(), "unknown").when(years < 0, "matured")
    for label, low, high in MATURITY_BUCKETS:
        bucket = bucket.when(years < high, label) if high is not None else bucket.otherwise(label)
    return h.groupBy(*SNAPSHOT_KEY, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("weight_pct").alias("total_weight")
    )


MATURITY_LADDER_SQL = """
WITH m AS (
  SELECT *, coalesce(try_strptime(maturity, '%b %d, %Y'), try_strptime(maturity, '%Y-%m-%d')) AS md
  FROM fund_holdings),
y AS (SELECT *, CASE WHEN md IS NULL THEN NULL
                     ELSE date_sub('month', date_of_pull, CAST(md AS DATE)) END AS months FROM m)
SELECT etf_code, date_of_pull,
       CASE WHEN months IS NULL THEN 'unknown' WHEN months < 0 THEN 'matured'
            WHEN months < 12 THEN '0-1y' WHEN months < 36 THEN '1-3y' WHEN months < 60 THEN '3-5y'
            WHEN months < 84 THEN '5-7y' WHEN months < 120 THEN '7-10y' WHEN months < 240 THEN '10-20y'
            ELSE '20y+' END AS bucket,
       CAST(count(*) AS BIGINT) AS lines, sum(weight_pct) AS total_weight
FROM y GROUP BY ALL
"""
