"""Data-quality checks on the store: key conflicts, NULL profiles, location spellings and
repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.schema import HOLDINGS_COLUMNS, SNAPSHOT_KEY

NULLABLE_COLUMNS = [
    "ticker",
    "name",
    "location",
    "sector",
    "maturity",
    "weight_pct",
    "ytm_pct",
    "market_value",
    "notional_value",
    "shares",
    "price",
]


def key_conflicts(h: DataFrame) -> DataFrame:
    """Key groups that break the store's constraints: a NULL fund or date, or more than one
    row sharing a fund, date, ticker and name when ticker and name are both non-null.

    Rows with a NULL ticker or name never conflict, however often they repeat. The counts
    are partial aggregates, so a heavily repeated key costs no extra shuffle.
    """
    groups = h.groupBy(*SNAPSHOT_KEY, "ticker", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = F.col("etf_code").isNull() | F.col("date_of_pull").isNull()
    repeated = (F.col("n_rows") > 1) & F.col("ticker").isNotNull() & F.col("name").isNotNull()
    return groups.filter(null_key | repeated)


def column_null_profile(h: DataFrame) -> DataFrame:
    """Per snapshot: its row count and the number of NULLs in each nullable column."""
    return h.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in NULLABLE_COLUMNS],
    )


def location_variants(h: DataFrame) -> DataFrame:
    """Location spellings that differ only in case or surrounding white space.

    The key trims white space and upper-cases by full Unicode rules. Each spelling is
    aggregated first (one row per distinct spelling), and only then grouped by key, so a
    common country costs one row per spelling, not per holding.
    """
    spellings = (
        h.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("etf_code").alias("funds"),
            F.min("date_of_pull").alias("first_date"),
            F.max("date_of_pull").alias("last_date"),
        )
        .withColumn("location_key", F.upper(F.regexp_replace("location", r"(?U)^\s+|\s+$", "")))
    )
    multi = spellings.groupBy("location_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    return spellings.join(multi.select("location_key"), "location_key", "left_semi").select(
        "location_key", "location", "rows", "funds", "first_date", "last_date"
    )


def repeated_holdings(h: DataFrame) -> DataFrame:
    """Groups of rows identical in every column except ``id`` (NULL equal to NULL, doubles
    compared exactly): the group's fund, date, ticker and name, its row count and its ids
    in ascending order.

    A group of copies holds rows of one snapshot (the fund and date are part of the key),
    so the id list is bounded by the snapshot size.
    """
    others = [c for c in HOLDINGS_COLUMNS if c != "id"]
    return (
        h.groupBy(*others)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("copies") >= 2)
        .select("etf_code", "date_of_pull", "ticker", "name", "copies", "ids")
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

KEY_CONFLICTS_SQL = """
SELECT etf_code, date_of_pull, ticker, name, CAST(count(*) AS BIGINT) AS n_rows
FROM fund_holdings GROUP BY etf_code, date_of_pull, ticker, name
HAVING etf_code IS NULL OR date_of_pull IS NULL
    OR (count(*) > 1 AND ticker IS NOT NULL AND name IS NOT NULL)
"""

COLUMN_NULL_PROFILE_SQL = (
    "SELECT etf_code, date_of_pull, CAST(count(*) AS BIGINT) AS rows, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_nulls" for c in NULLABLE_COLUMNS)
    + " FROM fund_holdings GROUP BY etf_code, date_of_pull"
)

LOCATION_VARIANTS_SQL = """
WITH s AS (SELECT location, upper(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location_key,
                  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT etf_code) AS BIGINT) AS funds,
                  min(date_of_pull) AS first_date, max(date_of_pull) AS last_date
           FROM fund_holdings WHERE location IS NOT NULL GROUP BY location)
SELECT location_key, location, rows, funds, first_date, last_date FROM s
WHERE location_key IN (SELECT location_key FROM s GROUP BY location_key HAVING count(*) >= 2)
"""

REPEATED_HOLDINGS_SQL = """
SELECT etf_code, date_of_pull, ticker, name, CAST(count(*) AS BIGINT) AS copies, list(id ORDER BY id) AS ids
FROM fund_holdings
GROUP BY etf_code, date_of_pull, ticker, name, location, sector, maturity, weight_pct, ytm_pct,
         market_value, notional_value, shares, price, created_at
HAVING count(*) >= 2
"""
