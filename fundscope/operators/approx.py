"""Approximate summaries of the history: distinct securities per fund and month, yield
quantiles per date and country, and the most frequent tickers.

All are single aggregations whose partial state is a small fixed-size sketch (or a
count), merged across tasks, so a skewed group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; the estimate lands within a
# few standard deviations, well inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the returned value's rank is within n / accuracy
# of the exact rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_securities(h: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per fund and calendar month: an estimate of the distinct securities held (a NULL
    ticker is a value of its own; rows without a name are left out) and the exact number
    of distinct pull dates. The dates are counted apart: beside an exact distinct count, Spark
    would keep one sketch for each date."""
    named = h.filter(F.col("name").isNotNull()).withColumn("month", F.trunc("date_of_pull", "month"))
    sketched = named.groupBy("etf_code", "month").agg(
        F.approx_count_distinct(F.struct("ticker", "name"), rsd).cast("double").alias("approx_securities")
    )
    dates = named.select("etf_code", "month", "date_of_pull").distinct()
    dates = dates.groupBy(F.col("etf_code").alias("_fund"), F.col("month").alias("_month")).agg(F.count("date_of_pull").alias("snapshots"))
    same = F.col("etf_code").eqNullSafe(F.col("_fund")) & F.col("month").eqNullSafe(F.col("_month"))
    return sketched.join(dates, same).select("etf_code", "month", "approx_securities", "snapshots")


def approx_yield_quantiles(h: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pull date and country: how many yields there are, and approximate median and
    90th percentile, each an actual yield of the group."""
    q = F.percentile_approx("ytm_pct", [0.5, 0.9], accuracy)
    return (
        h.filter(F.col("location").isNotNull() & F.col("ytm_pct").isNotNull())
        .groupBy("date_of_pull", "location")
        .agg(F.count(F.lit(1)).alias("n_yields"), q.alias("_q"))
        .select("date_of_pull", "location", "n_yields", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_ticker_frequency(h: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all stored rows, with their row counts.

    The counts are exact: a per-ticker count is combined in each task before the shuffle,
    so even a ticker holding a third of all rows sends one partial count per task. The
    total is a scalar subquery.
    """
    total = h.agg(F.count(F.lit(1))).scalar()
    counts = h.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.select(
        "ticker",
        "est_rows",
        total.alias("total_rows"),
        (F.col("est_rows") / total).alias("share"),
    ).filter(F.col("share") >= min_share)
