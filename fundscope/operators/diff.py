"""Diffs between snapshots: two chosen dates of one fund, or every snapshot against the
fund's previous stored one.

A security is ``(ticker, name)``, compared exactly, with NULL matching NULL. Old and new
rows meet in a full outer equi-join on that key (``eqNullSafe`` stays an equi-join, so it
runs as a sort-merge or hash join, never a nested loop). Repeated keys multiply: m old
and n new rows sharing a key give m x n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.snapshots import DateLike, _date, first_date, fund_rows, last_date
from fundscope.schema import SNAPSHOT_KEY

DIFF_COLUMNS = [
    "name",
    "ticker",
    "location_new",
    "weight_pct_old",
    "weight_pct_new",
    "weight_change",
    "ytm_pct_old",
    "ytm_pct_new",
    "ytm_change",
]
_SIDE_COLUMNS = ["id", "ticker", "name", "location", "weight_pct", "ytm_pct"]


def _side(rows: DataFrame, suffix: str, extra: list[str]) -> DataFrame:
    return rows.select(*extra, *[F.col(c).alias(f"{c}_{suffix}") for c in _SIDE_COLUMNS])


def _diff(old: DataFrame, new: DataFrame, extra: list[str], carry: list[str] = ()) -> DataFrame:
    """Full outer join of two sides on ``extra`` plus the null-safe security key; the
    ``carry`` columns, present on both sides with equal values per ``extra`` key, are
    taken from whichever side exists."""
    o = _side(old, "old", [*extra, *carry]).alias("o")
    n = _side(new, "new", [*extra, *carry]).alias("n")
    cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in extra] + [
        F.col("o.ticker_old").eqNullSafe(F.col("n.ticker_new")),
        F.col("o.name_old").eqNullSafe(F.col("n.name_new")),
    ]
    joined = o.join(n, cond, "full")
    keys = [F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in [*extra, *carry]]
    return joined.select(
        *keys,
        F.col("id_old"),
        F.col("id_new"),
        F.when(F.col("id_old").isNotNull(), F.col("name_old")).otherwise(F.col("name_new")).alias("name"),
        F.when(F.col("id_old").isNotNull(), F.col("ticker_old")).otherwise(F.col("ticker_new")).alias("ticker"),
        F.col("location_new"),
        F.col("weight_pct_old"),
        F.col("weight_pct_new"),
        (F.coalesce("weight_pct_new", F.lit(0.0)) - F.coalesce("weight_pct_old", F.lit(0.0))).alias("weight_change"),
        F.col("ytm_pct_old"),
        F.col("ytm_pct_new"),
        (F.col("ytm_pct_new") - F.col("ytm_pct_old")).alias("ytm_change"),
    )


def compare_dates_with_ids(h: DataFrame, etf_code: str, date1: DateLike, date2: DateLike) -> DataFrame:
    """:func:`compare_dates` keeping ``id_old`` and ``id_new``, unsorted."""
    fund = fund_rows(h, etf_code)
    old = fund.filter(F.col("date_of_pull") == _date(date1))
    new = fund.filter(F.col("date_of_pull") == _date(date2))
    return _diff(old, new, [])


def diff_order() -> list:
    """Largest absolute weight change first, then old id, then new id, NULLs last."""
    return [F.desc(F.abs(F.col("weight_change"))), F.asc_nulls_last("id_old"), F.asc_nulls_last("id_new")]


def compare_dates(h: DataFrame, etf_code: str, date1: DateLike | None = None, date2: DateLike | None = None) -> DataFrame:
    """Diff one fund's holdings between ``date1`` (old) and ``date2`` (new).

    Largest absolute weight change first, then old id, then new id, NULLs last.
    ``weight_change`` treats a missing weight as 0; ``ytm_change`` is NULL when either
    yield is. Missing dates default to the fund's first and last stored dates.
    """
    d1 = first_date(h, etf_code) if date1 is None else date1
    d2 = last_date(h, etf_code) if date2 is None else date2
    return compare_dates_with_ids(h, etf_code, d1, d2).orderBy(*diff_order()).select(*DIFF_COLUMNS)


def top_changes(
    h: DataFrame, etf_code: str, date1: DateLike | None = None, date2: DateLike | None = None, n: int = 20
) -> DataFrame:
    """The ``n`` largest movers of :func:`compare_dates`, in its order."""
    if n < 0:
        raise ValueError("n must not be negative")
    d1 = first_date(h, etf_code) if date1 is None else date1
    d2 = last_date(h, etf_code) if date2 is None else date2
    return compare_dates_with_ids(h, etf_code, d1, d2).orderBy(*diff_order()).limit(n).select(*DIFF_COLUMNS)


def _change_counts() -> list:
    return [
        F.count_if(F.col("weight_pct_old").isNull()).alias("new_holdings"),
        F.count_if(F.col("weight_pct_new").isNull()).alias("removed_holdings"),
        F.count_if(F.col("weight_change") != 0).alias("changed_holdings"),
    ]


def compare_summary(diff: DataFrame) -> DataFrame:
    """One row of overlapping counts over a diff: new (old weight NULL), removed (new
    weight NULL) and changed (weight change not 0)."""
    return diff.agg(*_change_counts())


def snapshot_sequence(h: DataFrame) -> DataFrame:
    """One row per stored snapshot with the fund's previous stored date (``prev_date``,
    NULL for its first) and its 1-based position ``snap_idx`` in the fund's history.

    Built from the distinct snapshot keys, one row per snapshot, so the per-fund window
    holds one row per stored date of that fund.
    """
    order = Window.partitionBy("etf_code").orderBy("date_of_pull")
    return (
        h.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns({"prev_date": F.lag("date_of_pull").over(order), "snap_idx": F.row_number().over(order)})
    )


def consecutive_diffs_with_ids(h: DataFrame) -> DataFrame:
    """:func:`consecutive_diffs` plus ``id_old`` and ``id_new``."""
    pairs = snapshot_sequence(h).filter(F.col("prev_date").isNotNull()).select(*SNAPSHOT_KEY, "prev_date")
    # Old rows are those on prev_date, re-keyed to the later date they are compared with.
    old = h.join(
        pairs.withColumnRenamed("date_of_pull", "_cur").withColumnRenamed("prev_date", "date_of_pull"),
        SNAPSHOT_KEY,
    ).select(
        F.col("etf_code"), F.col("_cur").alias("date_of_pull"), F.col("date_of_pull").alias("prev_date"), *_SIDE_COLUMNS
    )
    new = h.join(pairs, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "prev_date", *_SIDE_COLUMNS)
    return _diff(old, new, SNAPSHOT_KEY, ["prev_date"])


def consecutive_diffs(h: DataFrame) -> DataFrame:
    """Every stored snapshot diffed against the same fund's previous stored snapshot,
    whatever the calendar gap. A fund's first date has no rows. Unordered."""
    return consecutive_diffs_with_ids(h).select("etf_code", "date_of_pull", "prev_date", *DIFF_COLUMNS)


def fund_turnover(h: DataFrame) -> DataFrame:
    """Per fund and stored date after its first: additions, removals and changes against
    the previous snapshot (overlapping counts) and one-way turnover, half the sum of
    absolute weight changes."""
    return (
        consecutive_diffs(h)
        .groupBy("etf_code", "date_of_pull", "prev_date")
        .agg(*_change_counts(), (F.sum(F.abs("weight_change")) / 2).alias("turnover_pct"))
    )


def yield_change_alerts(h: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Consecutive-snapshot diff rows whose yield moved by at least ``threshold``
    percentage points (after rounding the change to 6 decimals)."""
    return (
        consecutive_diffs(h)
        .filter(
            F.col("ytm_pct_old").isNotNull()
            & F.col("ytm_pct_new").isNotNull()
            & (F.abs(F.round("ytm_change", 6)) >= F.lit(threshold))
        )
        .select("etf_code", "date_of_pull", "prev_date", "ticker", "name", "ytm_pct_old", "ytm_pct_new", "ytm_change")
    )


def price_yield_correlation(h: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per fund and bond, the Pearson correlation of price changes and yield changes
    between consecutive stored snapshots.

    A pair counts when the bond (non-null ticker and name) appears in exactly one row on
    both dates with price and yield filled. Bonds with fewer than ``min_pairs`` pairs are
    left out; the correlation is NULL when either change never varies.
    """
    single = (
        h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())
        .groupBy("etf_code", "date_of_pull", "ticker", "name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("price", ignorenulls=False).alias("price"),
            F.first("ytm_pct", ignorenulls=False).alias("ytm_pct"),
        )
        .filter((F.col("_n") == 1) & F.col("price").isNotNull() & F.col("ytm_pct").isNotNull())
        .drop("_n")
    )
    seq = snapshot_sequence(h).filter(F.col("prev_date").isNotNull()).select(*SNAPSHOT_KEY, "prev_date")
    new = single.join(seq, SNAPSHOT_KEY)
    old = single.select(
        "etf_code",
        F.col("date_of_pull").alias("prev_date"),
        "ticker",
        "name",
        F.col("price").alias("price_old"),
        F.col("ytm_pct").alias("ytm_old"),
    )
    changes = new.join(old, ["etf_code", "prev_date", "ticker", "name"]).select(
        "etf_code",
        "ticker",
        "name",
        (F.col("price") - F.col("price_old")).alias("price_change"),
        (F.col("ytm_pct") - F.col("ytm_old")).alias("ytm_change"),
    )
    return (
        changes.groupBy("etf_code", "ticker", "name")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg("price_change").alias("avg_price_change"),
            F.avg("ytm_change").alias("avg_ytm_change"),
            # Spark's corr() fails where one side never varies.
            F.try_divide(
                F.covar_pop("price_change", "ytm_change"), F.stddev_pop("price_change") * F.stddev_pop("ytm_change")
            ).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def position_changes(h: DataFrame) -> DataFrame:
    """Per fund and bond on consecutive stored snapshots: did the fund trade it, or did
    only its weight move?

    A bond (non-null ticker and name) counts on a date when it has exactly one line in
    the snapshot. For each such bond on a date and on the fund's previous stored date:
    old and new weight and shares, the weight change, the price return (NULL without a
    positive old price) and ``action``: 'bought' or 'sold' when shares rose or fell,
    'unchanged' when equal, NULL when either share count is missing.
    """
    single = (
        h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())
        .groupBy("etf_code", "date_of_pull", "ticker", "name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("weight_pct").alias("weight"),
            F.first("shares").alias("shares"),
            F.first("price").alias("price"),
        )
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    seq = snapshot_sequence(h).filter(F.col("prev_date").isNotNull()).select(*SNAPSHOT_KEY, "prev_date")
    new = single.join(seq, SNAPSHOT_KEY)
    old = single.select(
        "etf_code",
        F.col("date_of_pull").alias("prev_date"),
        "ticker",
        "name",
        F.col("weight").alias("weight_old"),
        F.col("shares").alias("shares_old"),
        F.col("price").alias("price_old"),
    )
    both = new.join(old, ["etf_code", "prev_date", "ticker", "name"])
    action = (
        F.when(F.col("shares") > F.col("shares_old"), "bought")
        .when(F.col("shares") < F.col("shares_old"), "sold")
        .when(F.col("shares") == F.col("shares_old"), "unchanged")
    )
    return both.select(
        "etf_code",
        "date_of_pull",
        "prev_date",
        "ticker",
        "name",
        "weight_old",
        F.col("weight").alias("weight_new"),
        (F.col("weight") - F.col("weight_old")).alias("weight_change"),
        "shares_old",
        F.col("shares").alias("shares_new"),
        F.when(F.col("price_old") > 0, F.col("price") / F.col("price_old") - 1).alias("price_return"),
        action.alias("action"),
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

_DIFF_SELECT = """
  coalesce(o.name, n.name) AS name, coalesce(o.ticker, n.ticker) AS ticker, n.location AS location_new,
  o.weight_pct AS weight_pct_old, n.weight_pct AS weight_pct_new,
  coalesce(n.weight_pct, 0) - coalesce(o.weight_pct, 0) AS weight_change,
  o.ytm_pct AS ytm_pct_old, n.ytm_pct AS ytm_pct_new, n.ytm_pct - o.ytm_pct AS ytm_change"""

COMPARE_FIRST_LAST_SQL = (
    """
WITH f AS (SELECT * FROM fund_holdings WHERE etf_code = '{etf_code}'),
o AS (SELECT * FROM f WHERE date_of_pull = (SELECT min(date_of_pull) FROM f)),
n AS (SELECT * FROM f WHERE date_of_pull = (SELECT max(date_of_pull) FROM f))
SELECT"""
    + _DIFF_SELECT
    + """
FROM o FULL JOIN n ON o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name
ORDER BY abs(coalesce(n.weight_pct, 0) - coalesce(o.weight_pct, 0)) DESC, o.id NULLS LAST, n.id NULLS LAST
"""
)

TOP_CHANGES_SQL = COMPARE_FIRST_LAST_SQL.rstrip() + "\nLIMIT {n}\n"

COMPARE_SUMMARY_SQL = """
SELECT CAST(count(*) FILTER (WHERE weight_pct_old IS NULL) AS BIGINT) AS new_holdings,
       CAST(count(*) FILTER (WHERE weight_pct_new IS NULL) AS BIGINT) AS removed_holdings,
       CAST(count(*) FILTER (WHERE weight_change <> 0) AS BIGINT) AS changed_holdings
FROM ({diff}) d
"""

CONSECUTIVE_DIFFS_SQL = (
    """
WITH s AS (SELECT DISTINCT etf_code, date_of_pull FROM fund_holdings),
p AS (SELECT etf_code, date_of_pull,
             lag(date_of_pull) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS prev_date FROM s),
pairs AS (SELECT * FROM p WHERE prev_date IS NOT NULL),
o AS (SELECT h.*, pairs.date_of_pull AS cur FROM fund_holdings h
      JOIN pairs ON h.etf_code = pairs.etf_code AND h.date_of_pull = pairs.prev_date),
n AS (SELECT h.*, pairs.date_of_pull AS cur FROM fund_holdings h
      JOIN pairs ON h.etf_code = pairs.etf_code AND h.date_of_pull = pairs.date_of_pull),
d AS (SELECT coalesce(o.etf_code, n.etf_code) AS etf_code, coalesce(o.cur, n.cur) AS date_of_pull,"""
    + _DIFF_SELECT
    + """
      FROM o FULL JOIN n ON o.etf_code = n.etf_code AND o.cur = n.cur
       AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name)
SELECT d.etf_code, d.date_of_pull, pairs.prev_date, name, ticker, location_new, weight_pct_old,
       weight_pct_new, weight_change, ytm_pct_old, ytm_pct_new, ytm_change
FROM d JOIN pairs ON d.etf_code = pairs.etf_code AND d.date_of_pull = pairs.date_of_pull
"""
)

FUND_TURNOVER_SQL = (
    """
SELECT etf_code, date_of_pull, prev_date,
       CAST(count(*) FILTER (WHERE weight_pct_old IS NULL) AS BIGINT) AS new_holdings,
       CAST(count(*) FILTER (WHERE weight_pct_new IS NULL) AS BIGINT) AS removed_holdings,
       CAST(count(*) FILTER (WHERE weight_change <> 0) AS BIGINT) AS changed_holdings,
       sum(abs(weight_change)) / 2 AS turnover_pct
FROM ("""
    + CONSECUTIVE_DIFFS_SQL
    + """) c GROUP BY etf_code, date_of_pull, prev_date
"""
)

YIELD_CHANGE_ALERTS_SQL = (
    """
SELECT etf_code, date_of_pull, prev_date, ticker, name, ytm_pct_old, ytm_pct_new, ytm_change
FROM ("""
    + CONSECUTIVE_DIFFS_SQL
    + """) c
WHERE ytm_pct_old IS NOT NULL AND ytm_pct_new IS NOT NULL AND abs(round(ytm_change, 6)) >= {threshold}
"""
)

PRICE_YIELD_CORRELATION_SQL = """
WITH single AS (
  SELECT etf_code, date_of_pull, ticker, name, any_value(price) AS price, any_value(ytm_pct) AS ytm_pct
  FROM fund_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL
  GROUP BY etf_code, date_of_pull, ticker, name
  HAVING count(*) = 1 AND any_value(price) IS NOT NULL AND any_value(ytm_pct) IS NOT NULL),
s AS (SELECT DISTINCT etf_code, date_of_pull FROM fund_holdings),
p AS (SELECT etf_code, date_of_pull,
             lag(date_of_pull) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS prev_date FROM s),
ch AS (
  SELECT n.etf_code, n.ticker, n.name, n.price - o.price AS dp, n.ytm_pct - o.ytm_pct AS dy
  FROM single n JOIN p ON n.etf_code = p.etf_code AND n.date_of_pull = p.date_of_pull
  JOIN single o ON o.etf_code = n.etf_code AND o.date_of_pull = p.prev_date
   AND o.ticker = n.ticker AND o.name = n.name)
SELECT etf_code, ticker, name, CAST(count(*) AS BIGINT) AS n_pairs, avg(dp) AS avg_price_change,
       avg(dy) AS avg_ytm_change,
       CASE WHEN var_pop(dp) = 0 OR var_pop(dy) = 0 THEN NULL ELSE corr(dp, dy) END AS correlation
FROM ch GROUP BY etf_code, ticker, name HAVING count(*) >= {min_pairs}
"""

POSITION_CHANGES_SQL = """
WITH single AS (
  SELECT etf_code, date_of_pull, ticker, name, any_value(weight_pct) AS weight, any_value(shares) AS shares,
         any_value(price) AS price
  FROM fund_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL
  GROUP BY etf_code, date_of_pull, ticker, name HAVING count(*) = 1),
s AS (SELECT DISTINCT etf_code, date_of_pull FROM fund_holdings),
p AS (SELECT etf_code, date_of_pull,
             lag(date_of_pull) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS prev_date FROM s)
SELECT n.etf_code, n.date_of_pull, p.prev_date, n.ticker, n.name, o.weight AS weight_old, n.weight AS weight_new,
       n.weight - o.weight AS weight_change, o.shares AS shares_old, n.shares AS shares_new,
       CASE WHEN o.price > 0 THEN n.price / o.price - 1 END AS price_return,
       CASE WHEN n.shares > o.shares THEN 'bought' WHEN n.shares < o.shares THEN 'sold'
            WHEN n.shares = o.shares THEN 'unchanged' END AS action
FROM single n JOIN p ON n.etf_code = p.etf_code AND n.date_of_pull = p.date_of_pull
JOIN single o ON o.etf_code = n.etf_code AND o.date_of_pull = p.prev_date AND o.ticker = n.ticker AND o.name = n.name
"""
