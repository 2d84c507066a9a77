"""Per-snapshot aggregates: exposure by country, sector and issuer, yield, concentration,
weight validation, and the cross-fund views (breadth and overlap).

All of them group by the snapshot key plus at most one more column. Spark aggregates
partially in each task before the shuffle, so a skewed group (one issuer holds a tenth
of all rows) costs no more than any other: only one partial row per task and group
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import SNAPSHOT_KEY


def _exposure_aggs():
    return [
        F.sum("weight_pct").alias("total_weight"),
        F.count(F.lit(1)).alias("num_holdings"),
        F.avg("ytm_pct").alias("avg_ytm"),
    ]


def country_exposure_all(h: DataFrame) -> DataFrame:
    """Total weight, holding count and mean yield per country in every stored snapshot.
    Locations compare exactly: 'Mexico', 'MEXICO' and 'Mexico ' are three groups."""
    return h.filter(F.col("location").isNotNull()).groupBy(*SNAPSHOT_KEY, "location").agg(*_exposure_aggs())


def sector_exposure(h: DataFrame) -> DataFrame:
    """Total weight, holding count and mean yield per sector in every stored snapshot;
    rows without a sector form their own group."""
    return h.groupBy(*SNAPSHOT_KEY, "sector").agg(*_exposure_aggs())


def issuer_exposure(h: DataFrame) -> DataFrame:
    """Total weight, line count and distinct names per issuer ticker in every snapshot,
    with ``weight_rank`` (heaviest first, NULL totals last, ties by ticker)."""
    # Two stacked aggregations (per name, then per ticker) count distinct names without
    # a distinct-count expansion; both combine in each task before their shuffle.
    per_name = (
        h.filter(F.col("ticker").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "ticker", "name")
        .agg(F.sum("weight_pct").alias("_w"), F.count(F.lit(1)).alias("_n"))
    )
    per_issuer = per_name.groupBy(*SNAPSHOT_KEY, "ticker").agg(
        F.sum("_w").alias("total_weight"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.count("name").alias("distinct_names"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc_nulls_last("total_weight"), F.asc("ticker"))
    )
    return per_issuer.withColumn("weight_rank", rank.cast("int"))


def portfolio_yield(h: DataFrame) -> DataFrame:
    """Weight-averaged yield of each snapshot over rows with both weight and yield, with
    the weight that carries a yield, the total weight, the plain mean yield and the row
    count."""
    both = F.col("weight_pct").isNotNull() & F.col("ytm_pct").isNotNull()
    covered = F.sum(F.when(both, F.col("weight_pct")))
    weighted = F.sum(F.when(both, F.col("weight_pct") * F.col("ytm_pct")))
    return h.groupBy(*SNAPSHOT_KEY).agg(
        F.when(covered != 0, weighted / covered).alias("weighted_ytm"),
        F.avg("ytm_pct").alias("simple_avg_ytm"),
        covered.alias("covered_weight"),
        F.sum("weight_pct").alias("total_weight"),
        F.count(F.lit(1)).alias("holdings"),
    )


def concentration(h: DataFrame, top: int = 10) -> DataFrame:
    """How concentrated each snapshot is: the sum of its ``top`` largest weights, the
    Herfindahl index of weights as fractions, its inverse and the count of weighted lines.

    The top weights come from a rank-limited window, which Spark cuts to ``top`` rows per
    snapshot in each task before the shuffle; the index and the count are a plain grouped
    aggregation, combined in each task. Neither sends a whole snapshot to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc_nulls_last("weight_pct")))
    heaviest = (
        h.select(*SNAPSHOT_KEY, "weight_pct")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= top)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("weight_pct").alias("top10_weight"))
    )
    hhi = F.sum(F.pow(F.col("weight_pct") / 100.0, 2))
    spread = h.groupBy(*SNAPSHOT_KEY).agg(
        hhi.alias("hhi"),
        F.when(hhi != 0, 1.0 / hhi).alias("effective_lines"),
        F.count("weight_pct").alias("weighted_lines"),
    )
    return spread.join(heaviest, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY, "top10_weight", "hhi", "effective_lines", "weighted_lines"
    )


def snapshot_weight_totals(h: DataFrame) -> DataFrame:
    """Validation figures for each snapshot's weights: rows, sum, missing, negative and
    largest weight. No acceptance threshold is applied."""
    return h.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("weight_pct").alias("weight_sum"),
        F.count_if(F.col("weight_pct").isNull()).alias("null_weights"),
        F.count_if(F.col("weight_pct") < 0).alias("negative_weights"),
        F.max("weight_pct").alias("max_weight"),
    )


def _keyed(h: DataFrame) -> DataFrame:
    return h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())


def security_breadth(h: DataFrame) -> DataFrame:
    """Per pull date and security (non-null ticker and name): how many funds hold it, their
    total weight and the largest single weight."""
    per_fund = (
        _keyed(h)
        .groupBy("date_of_pull", "ticker", "name", "etf_code")
        .agg(F.sum("weight_pct").alias("_w"), F.max("weight_pct").alias("_max"))
    )
    return per_fund.groupBy("date_of_pull", "ticker", "name").agg(
        F.count(F.lit(1)).alias("funds"),
        F.sum("_w").alias("total_weight"),
        F.max("_max").alias("max_weight"),
    )


def fund_security_weights(h: DataFrame) -> DataFrame:
    """One row per snapshot and security: the fund's summed weight in it (0 when every
    weight is NULL)."""
    return (
        _keyed(h)
        .groupBy("date_of_pull", "etf_code", "ticker", "name")
        .agg(F.coalesce(F.sum("weight_pct"), F.lit(0.0)).alias("w"))
    )


# Largest number of one security's holders that one task pairs with all the others; a
# security held by more funds is split into chunks of this size (see fund_overlap).
OVERLAP_CHUNK = 64


def fund_overlap(h: DataFrame, chunk: int = OVERLAP_CHUNK) -> DataFrame:
    """For every date and pair of funds holding a common security that day: how many
    securities they share and the summed smaller weight over them.

    Rows are first reduced to one per fund and security, so the self-join on
    ``(date, ticker, name)`` meets one row per fund. A security held by k funds still
    yields k(k-1)/2 pairs, all in one join group; for a widely held security that group
    is split: its holders are spread over ceil(k / ``chunk``) salts on one side, and the
    other side is copied once per salt, so no task pairs more than ``chunk`` holders with
    the rest. Pairs are summed per fund pair in each task before the shuffle.
    """
    w = fund_security_weights(h)
    group = ["date_of_pull", "ticker", "name"]
    # Holders are counted with a partial count in each task; only the widely held securities,
    # few by nature, are joined back.
    wide = w.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).alias("_n")).filter(F.col("_n") > 1)
    sized = w.join(wide, group, "left").withColumn("_salts", F.coalesce("_n", F.lit(1).cast("bigint"))).drop("_n")
    a = sized.withColumn("_salt", F.pmod(F.xxhash64("etf_code"), F.col("_salts"))).alias("a")
    b = sized.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_salts") - 1))).alias("b")
    pairs = a.join(
        b,
        (F.col("a.date_of_pull") == F.col("b.date_of_pull"))
        & (F.col("a.ticker") == F.col("b.ticker"))
        & (F.col("a.name") == F.col("b.name"))
        & (F.col("a._salt") == F.col("b._salt"))
        & (F.col("a.etf_code") < F.col("b.etf_code")),
    )
    return pairs.groupBy(
        F.col("a.date_of_pull").alias("date_of_pull"),
        F.col("a.etf_code").alias("fund_a"),
        F.col("b.etf_code").alias("fund_b"),
    ).agg(
        F.count(F.lit(1)).alias("common_securities"),
        F.sum(F.least(F.col("a.w"), F.col("b.w"))).alias("overlap_weight"),
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

COUNTRY_EXPOSURE_ALL_SQL = """
SELECT etf_code, date_of_pull, location, sum(weight_pct) AS total_weight,
       CAST(count(*) AS BIGINT) AS num_holdings, avg(ytm_pct) AS avg_ytm
FROM fund_holdings WHERE location IS NOT NULL
GROUP BY etf_code, date_of_pull, location
"""

SECTOR_EXPOSURE_SQL = """
SELECT etf_code, date_of_pull, sector, sum(weight_pct) AS total_weight,
       CAST(count(*) AS BIGINT) AS num_holdings, avg(ytm_pct) AS avg_ytm
FROM fund_holdings GROUP BY etf_code, date_of_pull, sector
"""

ISSUER_EXPOSURE_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY etf_code, date_of_pull
                                  ORDER BY total_weight DESC NULLS LAST, ticker) AS INTEGER) AS weight_rank
FROM (SELECT etf_code, date_of_pull, ticker, sum(weight_pct) AS total_weight, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
      FROM fund_holdings WHERE ticker IS NOT NULL GROUP BY etf_code, date_of_pull, ticker) t
"""

PORTFOLIO_YIELD_SQL = """
SELECT etf_code, date_of_pull,
       CASE WHEN sum(weight_pct) FILTER (WHERE weight_pct IS NOT NULL AND ytm_pct IS NOT NULL) <> 0
            THEN sum(weight_pct * ytm_pct) FILTER (WHERE weight_pct IS NOT NULL AND ytm_pct IS NOT NULL)
                 / sum(weight_pct) FILTER (WHERE weight_pct IS NOT NULL AND ytm_pct IS NOT NULL) END AS weighted_ytm,
       avg(ytm_pct) AS simple_avg_ytm,
       sum(weight_pct) FILTER (WHERE weight_pct IS NOT NULL AND ytm_pct IS NOT NULL) AS covered_weight,
       sum(weight_pct) AS total_weight, CAST(count(*) AS BIGINT) AS holdings
FROM fund_holdings GROUP BY etf_code, date_of_pull
"""

CONCENTRATION_SQL = """
SELECT etf_code, date_of_pull,
       sum(weight_pct) FILTER (WHERE rk <= 10) AS top10_weight,
       sum(power(weight_pct / 100.0, 2)) AS hhi,
       CASE WHEN sum(power(weight_pct / 100.0, 2)) <> 0 THEN 1.0 / sum(power(weight_pct / 100.0, 2)) END
         AS effective_lines,
       CAST(count(weight_pct) AS BIGINT) AS weighted_lines
FROM (SELECT etf_code, date_of_pull, weight_pct,
             row_number() OVER (PARTITION BY etf_code, date_of_pull ORDER BY weight_pct DESC NULLS LAST) AS rk
      FROM fund_holdings) t
GROUP BY etf_code, date_of_pull
"""

SNAPSHOT_WEIGHT_TOTALS_SQL = """
SELECT etf_code, date_of_pull, CAST(count(*) AS BIGINT) AS rows, sum(weight_pct) AS weight_sum,
       CAST(count(*) FILTER (WHERE weight_pct IS NULL) AS BIGINT) AS null_weights,
       CAST(count(*) FILTER (WHERE weight_pct < 0) AS BIGINT) AS negative_weights,
       max(weight_pct) AS max_weight
FROM fund_holdings GROUP BY etf_code, date_of_pull
"""

SECURITY_BREADTH_SQL = """
SELECT date_of_pull, ticker, name, CAST(count(DISTINCT etf_code) AS BIGINT) AS funds,
       sum(weight_pct) AS total_weight, max(weight_pct) AS max_weight
FROM fund_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL
GROUP BY date_of_pull, ticker, name
"""

FUND_OVERLAP_SQL = """
WITH w AS (SELECT date_of_pull, etf_code, ticker, name, coalesce(sum(weight_pct), 0) AS w
           FROM fund_holdings WHERE ticker IS NOT NULL AND name IS NOT NULL
           GROUP BY date_of_pull, etf_code, ticker, name)
SELECT a.date_of_pull, a.etf_code AS fund_a, b.etf_code AS fund_b,
       CAST(count(*) AS BIGINT) AS common_securities, sum(least(a.w, b.w)) AS overlap_weight
FROM w a JOIN w b ON a.date_of_pull = b.date_of_pull AND a.ticker = b.ticker AND a.name = b.name
 AND a.etf_code < b.etf_code
GROUP BY a.date_of_pull, a.etf_code, b.etf_code
"""
