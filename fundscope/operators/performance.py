"""Between a fund's consecutive snapshots: what prices did, and what the fund did.

Every stored row takes part twice, as new on its own date and as old on the fund's next stored date.
One grouping by fund, date and security then has both sides of each holding, new and removed ones
included, without a join of the history with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import trimmed
from fundscope.operators.diff import fund_turnover
from fundscope.operators.exposure import concentration, portfolio_yield
from fundscope.schema import SECURITY_KEY, SNAPSHOT_KEY
from fundscope.session import materialize


def _steps(h: DataFrame) -> DataFrame:
    """One row per snapshot: its market value, and the fund's previous and next stored date."""
    by_date = Window.partitionBy("etf_code").orderBy("date_of_pull")
    totals = h.groupBy(*SNAPSHOT_KEY).agg(F.sum("market_value").alias("total"))
    return totals.select(
        *SNAPSHOT_KEY,
        "total",
        F.lag("date_of_pull").over(by_date).alias("prev_date"),
        F.lag("total").over(by_date).alias("prev_total"),
        F.lead("date_of_pull").over(by_date).alias("next_date"),
    )


def _both_sides(h: DataFrame, steps: DataFrame) -> DataFrame:
    """``h`` with every row as ``new`` on its date and as not ``new`` on the next one; a fund's first date has none."""
    own = F.struct(F.when(F.col("prev_date").isNotNull(), F.col("date_of_pull")).alias("on"), F.lit(True).alias("new"))
    later = F.struct(F.col("next_date").alias("on"), F.lit(False).alias("new"))
    dated = h.join(steps.select(*SNAPSHOT_KEY, "prev_date", "next_date"), SNAPSHOT_KEY)
    rows = dated.withColumn("side", F.explode(F.array(own, later))).filter("side.on IS NOT NULL")
    return rows.select(*[c for c in h.columns if c != "date_of_pull"], F.col("side.on").alias("date_of_pull"), F.col("side.new").alias("new"))


def _side(new: bool, column: str) -> Column:
    return F.when(F.col("new") == new, F.col(column))


def fund_price_index(h: DataFrame) -> DataFrame:
    """Each fund's chained price index: 100 on its first date, then moved by the price return of what
    it held, so neither trades nor money flows matter.

    A line is a non-null ``(ticker, name)``, without case and surrounding white space. It counts if both
    snapshots have it in exactly one row with a price above 0 and its old weight is above 0. The return is
    the lines' average by old weight; without lines, it is NULL and the index stays.
    """
    lines = h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull()).select(
        *SNAPSHOT_KEY, *[F.lower(trimmed(c)).alias(c) for c in SECURITY_KEY], "price", "weight_pct"
    )
    steps = _steps(h)
    held = _both_sides(lines, steps).groupBy(*SNAPSHOT_KEY, *SECURITY_KEY)
    held = held.agg(
        F.count_if(F.col("new")).alias("n_new"),
        F.count_if(~F.col("new")).alias("n_old"),
        F.max(_side(True, "price")).alias("price_new"),
        F.max(_side(False, "price")).alias("price_old"),
        F.max(_side(False, "weight_pct")).alias("weight"),
    ).filter("n_new = 1 AND n_old = 1 AND price_new > 0 AND price_old > 0 AND weight > 0")
    gain = 100 * (F.col("price_new") / F.col("price_old") - 1)
    returns = held.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("weight").alias("covered_weight"),
        (F.sum(F.col("weight") * gain) / F.sum("weight")).alias("price_return"),
    )
    so_far = Window.partitionBy("etf_code").orderBy("date_of_pull").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("price_return", F.lit(0.0)) / 100).over(so_far)
    return steps.select(*SNAPSHOT_KEY).join(returns, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("covered_weight", F.lit(0.0)).alias("covered_weight"),
        "price_return",
        (100 * growth).alias("price_index"),
    )


def weight_attribution(h: DataFrame) -> DataFrame:
    """Split each holding's weight change since the fund's previous snapshot into three effects that add
    up to it: its price, the fund's trading, and the rescaling by the fund's total.

    A holding is a ``(ticker, name)`` on either date, NULL equal to NULL, with its rows summed up. The
    price effect values the old quantity anew: by the shares held if both dates have them, else by the
    prices. What can't be known is NULL, and so is every share of a total that is 0 or missing.
    """
    steps = _steps(h)
    sides = _both_sides(h.select(*SNAPSHOT_KEY, *SECURITY_KEY, "market_value", "shares", "price"), steps)

    def of(new: bool) -> list[Column]:
        """A side's rows, summed values and common price; a value that one row lacks is NULL."""
        name = "new" if new else "old"
        n = F.count_if(F.col("new") == new)

        def whole(column: str, value: Column) -> Column:
            return F.when(F.count(_side(new, column)) == n, value)

        price = F.when(F.min(_side(new, "price")) == F.max(_side(new, "price")), F.max(_side(new, "price")))
        sums = [whole(c, F.sum(_side(new, c))).alias(f"{c}_{name}") for c in ("market_value", "shares")]
        return [n.alias(f"n_{name}"), *sums, whole("price", price).alias(f"price_{name}")]

    held = sides.groupBy(*SNAPSHOT_KEY, *SECURITY_KEY).agg(*of(False), *of(True)).join(steps, SNAPSHOT_KEY)
    is_new, is_removed = F.col("n_old") == 0, F.col("n_new") == 0
    held = held.withColumns(
        {
            "v_old": F.when(is_new, 0.0).otherwise(F.col("market_value_old")),
            "v_new": F.when(is_removed, 0.0).otherwise(F.col("market_value_new")),
            "t_old": F.nullif("prev_total", F.lit(0.0)),
            "t_new": F.nullif("total", F.lit(0.0)),
        }
    )
    repriced = (
        F.when(is_new, 0.0)
        .when(is_removed, F.col("v_old"))
        .when((F.col("shares_old") > 0) & (F.col("shares_new") > 0), F.col("v_new") * F.col("shares_old") / F.col("shares_new"))
        .when((F.col("price_old") > 0) & (F.col("price_new") > 0), F.col("v_old") * F.col("price_new") / F.col("price_old"))
    )
    held = held.withColumn("repriced", repriced)
    old, new = 100 * F.col("v_old") / F.col("t_old"), 100 * F.col("v_new") / F.col("t_new")
    parts = {
        "weight_old": old,
        "weight_new": new,
        "weight_change": new - old,
        "price_effect": 100 * (F.col("repriced") - F.col("v_old")) / F.col("t_new"),
        "trading_effect": 100 * (F.col("v_new") - F.col("repriced")) / F.col("t_new"),
        "rescaling_effect": 100 * F.col("v_old") * (1 / F.col("t_new") - 1 / F.col("t_old")),
    }
    return held.select(*SNAPSHOT_KEY, "prev_date", *SECURITY_KEY, *[F.round(value, 8).alias(name) for name, value in parts.items()])


def flow_adjusted_trades(h: DataFrame) -> DataFrame:
    """Tell a fund's own trades from those that money flowing in or out forced on all its positions.

    A position is a non-null ``(ticker, name)``, held on a date or the fund's previous one, never in
    several rows, always with shares above 0. Flows scale all positions alike, so the median ratio of new
    to old shares is taken as theirs: ``flow_pct`` is its change in percent, and ``traded_shares`` is
    what a position changed beyond it. Both are NULL if no position is held on both dates.
    """
    steps = _steps(h)
    keyed = h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull()).select(*SNAPSHOT_KEY, *SECURITY_KEY, "shares")
    held = _both_sides(keyed, steps).groupBy(*SNAPSHOT_KEY, *SECURITY_KEY)
    held = held.agg(
        F.count_if(~F.col("new")).alias("n_old"),
        F.count_if(F.col("new")).alias("n_new"),
        F.coalesce(F.max(_side(False, "shares")), F.lit(0.0)).alias("shares_old"),
        F.coalesce(F.max(_side(True, "shares")), F.lit(0.0)).alias("shares_new"),
    ).filter("n_old <= 1 AND n_new <= 1 AND (n_old = 0 OR shares_old > 0) AND (n_new = 0 OR shares_new > 0)")
    flows = held.filter("n_old = 1 AND n_new = 1").groupBy(*SNAPSHOT_KEY).agg(F.median(F.col("shares_new") / F.col("shares_old")).alias("factor"))
    dated = held.join(steps.select(*SNAPSHOT_KEY, "prev_date"), SNAPSHOT_KEY).join(flows, SNAPSHOT_KEY, "left")
    return dated.select(
        *SNAPSHOT_KEY, "prev_date", *SECURITY_KEY, "shares_old", "shares_new",
        F.round(100 * (F.col("factor") - 1), 8).alias("flow_pct"),
        F.round(F.col("shares_new") - F.col("shares_old") * F.col("factor"), 2).alias("traded_shares"),
    )


REPORT_SCHEMA = (
    "etf_code string, month date, as_of date, prev_as_of date, holdings bigint, weighted_ytm double, ytm_change double, "
    "top10_weight double, top_country string, top_country_weight double, new_holdings bigint, removed_holdings bigint, turnover_pct double"
)


def monthly_fund_report(h: DataFrame) -> DataFrame:
    """Each fund at the end of each month, against its previous month with a snapshot.

    A month is told by its last snapshot, ``as_of``. Size, yield and concentration are as of then, and
    the changes since ``prev_as_of``, however many months back; they are NULL in a fund's first row. The
    top country is the one with most weight, without case and surrounding white space, ties by text.
    """
    month = F.trunc("date_of_pull", "month").cast("date").alias("month")
    ends = h.groupBy("etf_code", month).agg(F.max("date_of_pull").alias("date_of_pull"))
    columns = [*SNAPSHOT_KEY, "id", *SECURITY_KEY, "location", "weight_pct", "ytm_pct"]
    # A history of month ends, written once for the four views of it.
    last = materialize(h.select(*columns).join(ends, SNAPSHOT_KEY, "left_semi"), "month-ends")
    countries = last.groupBy(*SNAPSHOT_KEY, F.upper(trimmed("location")).alias("country")).agg(F.sum("weight_pct").alias("weight"))
    heaviest = F.min(F.struct((-F.col("weight")).alias("minus"), "country"))
    top = countries.filter("country IS NOT NULL AND weight IS NOT NULL").groupBy(*SNAPSHOT_KEY).agg(heaviest.alias("top"))
    by_month = Window.partitionBy("etf_code").orderBy("date_of_pull")
    report = (
        portfolio_yield(last)
        .select(*SNAPSHOT_KEY, "holdings", "weighted_ytm")
        .withColumn("ytm_change", F.col("weighted_ytm") - F.lag("weighted_ytm").over(by_month))
        .join(concentration(last).select(*SNAPSHOT_KEY, "top10_weight"), SNAPSHOT_KEY, "left")
        .join(top, SNAPSHOT_KEY, "left")
        .join(fund_turnover(last).withColumnRenamed("prev_date", "prev_as_of"), SNAPSHOT_KEY, "left")
    )
    return report.select(
        "etf_code", month, F.col("date_of_pull").alias("as_of"), "prev_as_of", "holdings", "weighted_ytm", "ytm_change", "top10_weight",
        F.col("top.country").alias("top_country"), (-F.col("top.minus")).alias("top_country_weight"),
        "new_holdings", "removed_holdings", "turnover_pct",
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

_STEPS = """
steps AS (SELECT *, lag(date_of_pull) OVER w AS prev_date, lag(total) OVER w AS prev_total
          FROM (SELECT etf_code, date_of_pull, sum(market_value) AS total FROM {table} GROUP BY ALL)
          WINDOW w AS (PARTITION BY etf_code ORDER BY date_of_pull))"""

FUND_PRICE_INDEX_SQL = (
    "WITH"
    + _STEPS.format(table="fund_holdings")
    + r""",
one AS (SELECT etf_code, date_of_pull, lower(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t,
               -- The full lower case of a dotted I keeps its dot, which DuckDB drops.
               lower(replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775))) AS n,
               max(price) AS price, max(weight_pct) AS weight
        FROM fund_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
r AS (SELECT s.etf_code, s.date_of_pull, count(*) AS lines, sum(o.weight) AS covered_weight,
             sum(o.weight * 100 * (n.price / o.price - 1)) / sum(o.weight) AS price_return
      FROM steps s JOIN one n ON n.etf_code = s.etf_code AND n.date_of_pull = s.date_of_pull
      JOIN one o ON o.etf_code = s.etf_code AND o.date_of_pull = s.prev_date AND o.t = n.t AND o.n = n.n
      WHERE n.price > 0 AND o.price > 0 AND o.weight > 0 GROUP BY ALL)
SELECT s.etf_code, s.date_of_pull, coalesce(lines, 0) AS lines, coalesce(covered_weight, 0) AS covered_weight, price_return,
       100 * product(1 + coalesce(price_return, 0) / 100) OVER (PARTITION BY s.etf_code ORDER BY s.date_of_pull) AS price_index
FROM steps s LEFT JOIN r ON r.etf_code = s.etf_code AND r.date_of_pull = s.date_of_pull
"""
)

WEIGHT_ATTRIBUTION_SQL = (
    "WITH"
    + _STEPS.format(table="traded_holdings")
    + """,
g AS (SELECT etf_code, date_of_pull, ticker, name, CASE WHEN count(market_value) = count(*) THEN sum(market_value) END AS v,
             CASE WHEN count(shares) = count(*) THEN sum(shares) END AS s,
             CASE WHEN count(price) = count(*) AND min(price) = max(price) THEN max(price) END AS p
      FROM traded_holdings GROUP BY ALL),
o AS (SELECT steps.date_of_pull AS cur, g.* FROM g JOIN steps ON g.etf_code = steps.etf_code AND g.date_of_pull = steps.prev_date),
n AS (SELECT g.* FROM g JOIN steps USING (etf_code, date_of_pull) WHERE prev_date IS NOT NULL),
b AS (SELECT coalesce(n.etf_code, o.etf_code) AS etf_code, coalesce(n.date_of_pull, o.cur) AS date_of_pull,
             coalesce(n.ticker, o.ticker) AS ticker, coalesce(n.name, o.name) AS name,
             CASE WHEN o.etf_code IS NULL THEN 0 ELSE o.v END AS vo, CASE WHEN n.etf_code IS NULL THEN 0 ELSE n.v END AS vn,
             CASE WHEN o.etf_code IS NULL THEN 0 WHEN n.etf_code IS NULL THEN o.v
                  WHEN o.s > 0 AND n.s > 0 THEN n.v * o.s / n.s WHEN o.p > 0 AND n.p > 0 THEN o.v * n.p / o.p END AS h
      FROM o FULL JOIN n ON o.etf_code = n.etf_code AND o.cur = n.date_of_pull
       AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name),
t AS (SELECT b.*, prev_date, nullif(total, 0) AS tn, nullif(prev_total, 0) AS t_o FROM b JOIN steps USING (etf_code, date_of_pull))
SELECT etf_code, date_of_pull, prev_date, ticker, name, round(100 * vo / t_o, 8) AS weight_old, round(100 * vn / tn, 8) AS weight_new,
       round(100 * vn / tn - 100 * vo / t_o, 8) AS weight_change, round(100 * (h - vo) / tn, 8) AS price_effect,
       round(100 * (vn - h) / tn, 8) AS trading_effect, round(100 * vo * (1 / tn - 1 / t_o), 8) AS rescaling_effect
FROM t
"""
)

FLOW_ADJUSTED_TRADES_SQL = (
    "WITH"
    + _STEPS.format(table="traded_holdings")
    + """,
g AS (SELECT etf_code, date_of_pull, ticker, name, count(*) = 1 AND coalesce(max(shares) > 0, false) AS fit, max(shares) AS s
      FROM traded_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
o AS (SELECT steps.date_of_pull AS cur, g.* FROM g JOIN steps ON g.etf_code = steps.etf_code AND g.date_of_pull = steps.prev_date),
n AS (SELECT g.* FROM g JOIN steps USING (etf_code, date_of_pull) WHERE prev_date IS NOT NULL),
b AS (SELECT coalesce(n.etf_code, o.etf_code) AS etf_code, coalesce(n.date_of_pull, o.cur) AS date_of_pull,
             coalesce(n.ticker, o.ticker) AS ticker, coalesce(n.name, o.name) AS name, coalesce(o.s, 0) AS so, coalesce(n.s, 0) AS sn
      FROM o FULL JOIN n ON o.etf_code = n.etf_code AND o.cur = n.date_of_pull AND o.ticker = n.ticker AND o.name = n.name
      WHERE coalesce(o.fit, true) AND coalesce(n.fit, true)),
f AS (SELECT etf_code, date_of_pull, median(sn / so) AS factor FROM b WHERE so > 0 AND sn > 0 GROUP BY ALL)
SELECT b.etf_code, b.date_of_pull, prev_date, ticker, name, so AS shares_old, sn AS shares_new,
       round(100 * (factor - 1), 8) AS flow_pct, round(sn - so * factor, 2) AS traded_shares
FROM b JOIN steps USING (etf_code, date_of_pull) LEFT JOIN f USING (etf_code, date_of_pull)
"""
)
