"""Point-in-time lookups over the stored history: one snapshot, the latest snapshot, top
holdings, bond history and the inventory of stored dates.

Every lookup filters on ``etf_code`` and ``date_of_pull``. On the store, the date prunes
to one partition folder and the fund code is pushed to the Parquet reader, which skips
row groups of other funds (files are sorted by fund). Arguments are plain values turned
into literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import contains_like
from fundscope.schema import HOLDINGS_COLUMNS, SNAPSHOT_KEY

DateLike = dt.date | str | Column

# Heaviest first; NULL weights last; ties by id.
def heaviest_first() -> list[Column]:
    return [F.desc_nulls_last("weight_pct"), F.asc("id")]

TOP_COLUMNS = ["name", "location", "weight_pct", "ytm_pct", "maturity"]
TRACK_COLUMNS = [
    "date_of_pull",
    "etf_code",
    "name",
    "ticker",
    "location",
    "weight_pct",
    "ytm_pct",
    "price",
    "market_value",
]


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)  # a malformed date raises here
    return F.lit(value).cast("date")


def fund_rows(h: DataFrame, etf_code: str) -> DataFrame:
    """All rows of one fund; the code compares exactly, case-sensitively."""
    return h.filter(F.col("etf_code") == F.lit(etf_code))


def first_date(h: DataFrame, etf_code: str) -> Column:
    """The fund's earliest stored date, as a scalar subquery (NULL for an unknown fund)."""
    return fund_rows(h, etf_code).agg(F.min("date_of_pull")).scalar()


def last_date(h: DataFrame, etf_code: str) -> Column:
    """The fund's latest stored date, as a scalar subquery (NULL for an unknown fund)."""
    return fund_rows(h, etf_code).agg(F.max("date_of_pull")).scalar()


def holdings_by_date(h: DataFrame, etf_code: str, date: DateLike) -> DataFrame:
    """Every row of one fund on one exact pull date, heaviest first. No fallback to a
    nearby date: an unknown fund or date gives no rows."""
    return fund_rows(h, etf_code).filter(F.col("date_of_pull") == _date(date)).orderBy(*heaviest_first())


def latest_holdings(h: DataFrame, etf_code: str) -> DataFrame:
    """Every row of the fund's own most recent snapshot, heaviest first.

    The latest date is a scalar subquery over the fund's rows; Spark evaluates it first and
    uses the result as a partition filter, so only one snapshot is read.
    """
    return holdings_by_date(h, etf_code, last_date(h, etf_code))


def top_holdings(h: DataFrame, etf_code: str, top_n: int = 10, date: DateLike | None = None) -> DataFrame:
    """The ``top_n`` heaviest holdings of a fund on its latest date, or on ``date``.

    Returns ``name, location, weight_pct, ytm_pct, maturity``; the sort and limit run as a
    per-task top-k merged once, never as a full sort.
    """
    if top_n < 0:
        raise ValueError("top_n must not be negative")
    rows = latest_holdings(h, etf_code) if date is None else holdings_by_date(h, etf_code, date)
    return rows.limit(top_n).select(*TOP_COLUMNS)


def _filter_set(value: str | None) -> bool:
    return value is not None and value != ""


def track_bond(
    h: DataFrame, ticker: str | None = None, name: str | None = None, etf_code: str | None = None
) -> DataFrame:
    """History of the rows that pass every given filter, by date, fund and id.

    ``None`` or ``''`` means no filter. Ticker and fund are exact equalities; ``name`` is a
    substring match ignoring ASCII case only, with ``%`` and ``_`` as wildcards.
    """
    cond = F.lit(True)
    if _filter_set(ticker):
        cond = cond & (F.col("ticker") == F.lit(ticker))
    if _filter_set(etf_code):
        cond = cond & (F.col("etf_code") == F.lit(etf_code))
    if _filter_set(name):
        cond = cond & F.coalesce(contains_like("name", name), F.lit(False))
    return h.filter(cond).orderBy("date_of_pull", "etf_code", "id").select(*TRACK_COLUMNS)


def track_bond_summary(history: DataFrame) -> DataFrame:
    """One row: ``records`` and distinct ``dates`` of a :func:`track_bond` result."""
    return history.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("date_of_pull").alias("dates"),
    )


def country_exposure(h: DataFrame, etf_code: str, location: str) -> DataFrame:
    """Per pull date, ascending: a country's total weight, holding count and average yield
    in one fund. Location compares exactly, case and spaces included."""
    return (
        fund_rows(h, etf_code)
        .filter(F.col("location") == F.lit(location))
        .groupBy("date_of_pull")
        .agg(
            F.sum("weight_pct").alias("total_weight"),
            F.count(F.lit(1)).alias("num_holdings"),
            F.avg("ytm_pct").alias("avg_ytm"),
        )
        .orderBy("date_of_pull")
    )


def available_dates(h: DataFrame, etf_code: str) -> DataFrame:
    """The fund's stored pull dates with each snapshot's row count, newest first."""
    return (
        fund_rows(h, etf_code)
        .groupBy("date_of_pull")
        .agg(F.count(F.lit(1)).alias("num_holdings"))
        .orderBy(F.desc("date_of_pull"))
    )


def available_dates_all(h: DataFrame) -> DataFrame:
    """Every stored snapshot with its row count, newest first, then by fund."""
    return (
        h.groupBy("date_of_pull", "etf_code")
        .agg(F.count(F.lit(1)).alias("num_holdings"))
        .orderBy(F.desc("date_of_pull"), F.asc("etf_code"))
    )


def store_totals(h: DataFrame) -> DataFrame:
    """One row: ``total_records, first_date, last_date``; 0, NULL, NULL when empty."""
    return h.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("date_of_pull").alias("first_date"),
        F.max("date_of_pull").alias("last_date"),
    )


def fund_stats(h: DataFrame) -> DataFrame:
    """Per fund: stored rows, distinct pull dates, first and last pull date."""
    return h.groupBy("etf_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("date_of_pull").alias("dates"),
        F.min("date_of_pull").alias("first_date"),
        F.max("date_of_pull").alias("last_date"),
    )


def holdings_as_of(h: DataFrame, as_of: DateLike) -> DataFrame:
    """Every fund's latest snapshot on or before ``as_of``, all fifteen columns.

    The join on the partition columns lets dynamic partition pruning skip the other snapshots.
    """
    past = h.filter(F.col("date_of_pull") <= _date(as_of))
    chosen = past.groupBy("etf_code").agg(F.max("date_of_pull").alias("date_of_pull"))
    return h.join(chosen, SNAPSHOT_KEY, "left_semi").select(*HOLDINGS_COLUMNS)


def latest_holdings_all(h: DataFrame) -> DataFrame:
    """The latest stored snapshot of every fund, with the stored columns that ``h`` has."""
    chosen = h.groupBy("etf_code").agg(F.max("date_of_pull").alias("date_of_pull"))
    return h.join(chosen, SNAPSHOT_KEY, "left_semi").select(*[c for c in HOLDINGS_COLUMNS if c in h.columns])


def top_holdings_all(h: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest holdings of every stored snapshot, ranked 1..n without ties.

    A per-snapshot window with a rank limit: Spark keeps only the top ``n`` per snapshot in
    each task before the shuffle, so the shuffle carries at most ``n`` rows per snapshot
    and task.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    rank = F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy(*heaviest_first()))
    return (
        h.select("etf_code", "date_of_pull", "id", "name", "location", "weight_pct", "ytm_pct", "maturity")
        .withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= n)
        .select("etf_code", "date_of_pull", "rank", "id", "name", "location", "weight_pct", "ytm_pct", "maturity")
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----
# Independent statements of what the lookups return, used to check them; ``{etf_code}``
# and the like are filled in with str.format.

HOLDINGS_BY_FIRST_DATE_SQL = """
SELECT * FROM fund_holdings
WHERE etf_code = '{etf_code}'
  AND date_of_pull = (SELECT min(date_of_pull) FROM fund_holdings WHERE etf_code = '{etf_code}')
ORDER BY weight_pct DESC NULLS LAST, id
"""

LATEST_HOLDINGS_SQL = """
SELECT * FROM fund_holdings
WHERE etf_code = '{etf_code}'
  AND date_of_pull = (SELECT max(date_of_pull) FROM fund_holdings WHERE etf_code = '{etf_code}')
ORDER BY weight_pct DESC NULLS LAST, id
"""

TOP_HOLDINGS_SQL = """
SELECT name, location, weight_pct, ytm_pct, maturity FROM fund_holdings
WHERE etf_code = '{etf_code}'
  AND date_of_pull = (SELECT max(date_of_pull) FROM fund_holdings WHERE etf_code = '{etf_code}')
ORDER BY weight_pct DESC NULLS LAST, id
LIMIT {top_n}
"""

TRACK_BOND_SQL = """
SELECT date_of_pull, etf_code, name, ticker, location, weight_pct, ytm_pct, price, market_value
FROM fund_holdings
WHERE etf_code = '{etf_code}'
  AND translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%{name}%'
ORDER BY date_of_pull, etf_code, id
"""

TRACK_BOND_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT date_of_pull) AS BIGINT) AS dates
FROM fund_holdings
WHERE etf_code = '{etf_code}'
  AND translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%{name}%'
"""

COUNTRY_EXPOSURE_SQL = """
SELECT date_of_pull, sum(weight_pct) AS total_weight, CAST(count(*) AS BIGINT) AS num_holdings,
       avg(ytm_pct) AS avg_ytm
FROM fund_holdings
WHERE etf_code = '{etf_code}' AND location = '{location}'
GROUP BY date_of_pull
ORDER BY date_of_pull
"""

AVAILABLE_DATES_SQL = """
SELECT date_of_pull, CAST(count(*) AS BIGINT) AS num_holdings
FROM fund_holdings WHERE etf_code = '{etf_code}'
GROUP BY date_of_pull ORDER BY date_of_pull DESC
"""

AVAILABLE_DATES_ALL_SQL = """
SELECT date_of_pull, etf_code, CAST(count(*) AS BIGINT) AS num_holdings
FROM fund_holdings GROUP BY date_of_pull, etf_code
ORDER BY date_of_pull DESC, etf_code
"""

STORE_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records, min(date_of_pull) AS first_date, max(date_of_pull) AS last_date
FROM fund_holdings
"""

FUND_STATS_SQL = """
SELECT etf_code, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT date_of_pull) AS BIGINT) AS dates,
       min(date_of_pull) AS first_date, max(date_of_pull) AS last_date
FROM fund_holdings GROUP BY etf_code
"""

HOLDINGS_AS_OF_SQL = """
SELECT h.* FROM fund_holdings h
JOIN (SELECT etf_code, max(date_of_pull) AS d FROM fund_holdings
      WHERE date_of_pull <= DATE '{as_of}' GROUP BY etf_code) c
  ON h.etf_code = c.etf_code AND h.date_of_pull = c.d
"""

LATEST_HOLDINGS_ALL_SQL = """
SELECT h.* FROM fund_holdings h
JOIN (SELECT etf_code, max(date_of_pull) AS d FROM fund_holdings GROUP BY etf_code) c
  ON h.etf_code = c.etf_code AND h.date_of_pull = c.d
"""

TOP_HOLDINGS_ALL_SQL = """
SELECT etf_code, date_of_pull, rank, id, name, location, weight_pct, ytm_pct, maturity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY etf_code, date_of_pull
                                    ORDER BY weight_pct DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM fund_holdings) t
WHERE rank <= {n}
"""
