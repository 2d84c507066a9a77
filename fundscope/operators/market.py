"""What all funds together say about the market: issuers' yield curves, and totals by country and sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import trimmed, written_date
from fundscope.schema import SECURITY_KEY, SNAPSHOT_KEY

TENORS = [1, 2, 3, 5, 7, 10, 20, 30]  # years

# ---- yield curves ---------------------------------------------------------------------


def issuer_yield_curves(h: DataFrame, tenors: list[int] = TENORS) -> DataFrame:
    """Each issuer's yield at standard maturities on every date, from the bonds that all funds hold.

    An issuer is a ticker. Its curve has one point per maturity date after the pull date, the mean yield
    of the rows maturing that day, and runs straight between neighbouring points, by days. A tenor outside
    the issuer's first and last maturity date has no row. ``maturities`` counts the points. Rows without
    ticker, yield or a maturity written as a date don't count.

    Rows are averaged in each task before they move; a curve then has at most one row per calendar day.
    """
    curve = ["date_of_pull", "ticker"]
    dated = h.select(*curve, "ytm_pct", written_date(trimmed("maturity")).alias("matures"))
    dated = dated.filter("ticker IS NOT NULL AND ytm_pct IS NOT NULL AND matures > date_of_pull")
    points = dated.groupBy(*curve, "matures").agg(F.avg("ytm_pct").alias("ytm"))
    along = Window.partitionBy(*curve).orderBy("matures")
    parts = points.select(
        *curve,
        "matures",
        "ytm",
        F.lead("matures").over(along).alias("next_matures"),
        F.lead("ytm").over(along).alias("next_ytm"),
        F.count(F.lit(1)).over(Window.partitionBy(*curve)).alias("maturities"),
    )
    # Each tenor falls on one part of the curve: from a point up to the next one.
    asked = F.array(*[F.struct(F.lit(t).alias("tenor"), F.add_months("date_of_pull", 12 * t).alias("day")) for t in tenors])
    here = F.filter(
        asked, lambda a: (a["day"] == F.col("matures")) | ((a["day"] > F.col("matures")) & (a["day"] < F.col("next_matures")))
    )
    way = F.date_diff("day", "matures") / F.date_diff("next_matures", "matures")
    value = F.when(F.col("day") == F.col("matures"), F.col("ytm")).otherwise(F.col("ytm") + (F.col("next_ytm") - F.col("ytm")) * way)
    return parts.select("*", F.inline(here)).select(*curve, "tenor", value.alias("ytm_pct"), "maturities")


ISSUER_YIELD_CURVES_SQL = r"""
WITH written AS (
  SELECT date_of_pull, ticker, ytm_pct, regexp_replace(maturity, '^\s+|\s+$', '', 'g') AS m FROM fund_holdings),
dated AS (
  SELECT date_of_pull, ticker, ytm_pct,
         CAST(CASE WHEN regexp_full_match(m, '[A-Z][a-z]{2} [0-9]{2}, [0-9]{4}') THEN try_strptime(m, '%b %d, %Y')
                   WHEN regexp_full_match(m, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(m, '%Y-%m-%d') END AS DATE) AS day
  FROM written WHERE ticker IS NOT NULL AND ytm_pct IS NOT NULL),
points AS (SELECT date_of_pull, ticker, day, avg(ytm_pct) AS ytm FROM dated WHERE day > date_of_pull GROUP BY ALL),
asked AS (
  SELECT *, CAST(date_of_pull + to_years(tenor) AS DATE) AS target
  FROM points, (SELECT CAST(unnest([1, 2, 3, 5, 7, 10, 20, 30]) AS INT) AS tenor)),
around AS (
  SELECT date_of_pull, ticker, tenor, target, count(*) AS maturities,
         max(day) FILTER (day <= target) AS d0, arg_max(ytm, day) FILTER (day <= target) AS y0,
         min(day) FILTER (day >= target) AS d1, arg_min(ytm, day) FILTER (day >= target) AS y1
  FROM asked GROUP BY ALL)
SELECT date_of_pull, ticker, tenor,
       CASE WHEN d0 = d1 THEN y0 ELSE y0 + (y1 - y0) * (target - d0) / (d1 - d0) END AS ytm_pct, maturities
FROM around WHERE d0 IS NOT NULL AND d1 IS NOT NULL
"""

# ---- dashboard ------------------------------------------------------------------------

GROUP = ["level", "country", "sector"]
# What each level of the dashboard groups by.
LEVELS = {"country_sector": ["country", "sector"], "country": ["country"], "sector": ["sector"], "all": []}
NO_END = "9999-12-31"  # end of a snapshot that no later one replaces


def _each_level() -> Column:
    """A row's group on every level, as columns ``level, country, sector``."""

    def group(level: str, by: list[str]) -> Column:
        columns = [(F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in ("country", "sector")]
        return F.struct(F.lit(level).alias("level"), *columns)

    return F.inline(F.array(*[group(*item) for item in LEVELS.items()]))


def _securities_over_time(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """By how much each group's number of distinct securities changes on a day: ``date_of_pull, change``.

    A security counts while any fund holds it. Its holding times are merged instead of being repeated for
    every day: sorted by start, each adds only what lies after all earlier ones. There is one a start day
    and security, so a widely held security stays small.
    """
    named = rows.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())
    keys = [F.lower(trimmed(c)).alias(c) for c in SECURITY_KEY]
    held = named.select(*SNAPSHOT_KEY, "country", "sector", *keys).join(spans, SNAPSHOT_KEY)
    times = held.groupBy("country", "sector", *SECURITY_KEY, "date_of_pull").agg(F.max("until").alias("until"))
    times = times.select("date_of_pull", "until", *SECURITY_KEY, _each_level())
    times = times.groupBy(*GROUP, *SECURITY_KEY, "date_of_pull").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy(*GROUP, *SECURITY_KEY).orderBy("date_of_pull").rowsBetween(Window.unboundedPreceding, -1)
    added = times.withColumn("since", F.greatest("date_of_pull", F.max("until").over(earlier))).filter("until > since")
    start = F.struct(F.col("since").alias("date_of_pull"), F.lit(1).alias("change"))
    end = F.struct(F.col("until").alias("date_of_pull"), F.lit(-1).alias("change"))
    changes = added.select(*GROUP, F.inline(F.array(start, end)))
    return changes.groupBy(*GROUP, "date_of_pull").agg(F.sum("change").alias("change"))


def market_dashboard(h: DataFrame) -> DataFrame:
    """What all funds together hold on each day of the history, by country and sector with subtotals.

    Every fund counts with its latest snapshot on or before the day. ``level`` tells what a row groups by
    (``country_sector``, ``country``, ``sector`` or ``all``). Countries and securities are compared without
    case and surrounding white space; NULL is a country and a sector of its own. ``share_pct`` is the
    group's share of the day's market value, ``weighted_ytm`` the yield weighted by market value; both are
    NULL where they would divide by 0 or NULL.

    Rows are summed up by fund and group before they are repeated for the days on which they count.
    """
    by_date = Window.partitionBy("etf_code").orderBy("date_of_pull")
    next_date = F.lead("date_of_pull").over(by_date)
    snapshots = h.select(*SNAPSHOT_KEY).distinct()
    spans = snapshots.select(*SNAPSHOT_KEY, F.coalesce(next_date, F.lit(NO_END).cast("date")).alias("until"))
    last = F.lit(h.agg(F.max("date_of_pull")).first()[0]).cast("date")
    days = F.sequence("date_of_pull", F.least(F.date_sub("until", 1), last))
    counted = spans.select(*SNAPSHOT_KEY, F.explode(days).alias("day"))
    counted = counted.join(snapshots.select(F.col("date_of_pull").alias("day")).distinct(), "day", "left_semi")

    rows = h.withColumn("country", F.upper(trimmed("location")))
    both = F.col("market_value").isNotNull() & F.col("ytm_pct").isNotNull()
    sums = {
        "market_value": F.col("market_value"),
        "weighted": F.when(both, F.col("market_value") * F.col("ytm_pct")),
        "weights": F.when(both, F.col("market_value")),
    }
    total = [F.sum(c).alias(c) for c in sums]
    funds = rows.groupBy(*SNAPSHOT_KEY, "country", "sector").agg(*[F.sum(value).alias(c) for c, value in sums.items()])
    funds = funds.select(*SNAPSHOT_KEY, *sums, _each_level()).groupBy(*SNAPSHOT_KEY, *GROUP).agg(*total)
    daily = funds.join(counted, SNAPSHOT_KEY).groupBy(F.col("day").alias("date_of_pull"), *GROUP)
    daily = daily.agg(F.count(F.lit(1)).alias("funds"), *total)

    both_parts = daily.unionByName(_securities_over_time(rows, spans), allowMissingColumns=True)
    merged = both_parts.groupBy("date_of_pull", *GROUP).agg(*[F.sum(c).alias(c) for c in ("funds", "change", *sums)])
    so_far = Window.partitionBy(*GROUP).orderBy("date_of_pull").rowsBetween(Window.unboundedPreceding, 0)
    running = merged.withColumn("securities", F.coalesce(F.sum("change").over(so_far), F.lit(0))).filter("funds > 0")
    whole = F.max(F.when(F.col("level") == "all", F.col("market_value"))).over(Window.partitionBy("date_of_pull"))
    return running.select(
        "date_of_pull",
        *GROUP,
        "funds",
        "securities",
        "market_value",
        F.try_divide(100 * F.col("market_value"), whole).alias("share_pct"),
        F.try_divide("weighted", "weights").alias("weighted_ytm"),
    )


def write_market_dashboard(h: DataFrame, path: str) -> DataFrame:
    """Write :func:`market_dashboard` as the table that a dashboard reads, a day's rows together, and return
    it from there. ``path`` must not exist."""
    market_dashboard(h).repartitionByRange("date_of_pull").sortWithinPartitions("date_of_pull", *GROUP).write.parquet(path)
    return h.sparkSession.read.parquet(path)


MARKET_DASHBOARD_SQL = r"""
WITH snapshots AS (SELECT DISTINCT etf_code, date_of_pull FROM traded_holdings),
latest AS (
  SELECT day, etf_code, max(date_of_pull) AS date_of_pull
  FROM snapshots JOIN (SELECT DISTINCT date_of_pull AS day FROM snapshots) ON date_of_pull <= day GROUP BY ALL),
held AS (
  SELECT day, etf_code, sector, market_value, ytm_pct,
         upper(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS country,
         CASE WHEN ticker IS NOT NULL AND name IS NOT NULL
              THEN [lower(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), lower(replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775)))]
         END AS security
  FROM traded_holdings JOIN latest USING (etf_code, date_of_pull)),
grouped AS (
  SELECT day AS date_of_pull,
         CASE grouping(country, sector) WHEN 0 THEN 'country_sector' WHEN 1 THEN 'country' WHEN 2 THEN 'sector' ELSE 'all' END AS level,
         country, sector, count(DISTINCT etf_code) AS funds, count(DISTINCT security) AS securities,
         sum(market_value) AS market_value,
         sum(market_value * ytm_pct) / nullif(sum(market_value) FILTER (ytm_pct IS NOT NULL), 0) AS weighted_ytm
  FROM held GROUP BY GROUPING SETS ((day, country, sector), (day, country), (day, sector), (day)))
SELECT date_of_pull, level, country, sector, funds, securities, market_value,
       100 * market_value / nullif(max(market_value) FILTER (level = 'all') OVER (PARTITION BY date_of_pull), 0) AS share_pct,
       weighted_ytm
FROM grouped
"""
