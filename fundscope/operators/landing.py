"""The landing folder: what arrived, when, whether it is stored, and what headers it
carries. These read the landed-file table (one row per file) and touch file contents only
where they must."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.columns import utc_date
from fundscope.schema import KNOWN_HEADERS, SNAPSHOT_KEY, WEIGHT_HEADER
from fundscope.sources.feeds import parse_feed_files


def _stored_keys(h: DataFrame) -> DataFrame:
    return h.select(*SNAPSHOT_KEY).distinct()


def pending_snapshots(files: DataFrame, h: DataFrame) -> DataFrame:
    """Landed snapshots (fund and pull date) with no stored row yet: how many files landed
    for each and the earliest one (by landing time, then path). Registration is not
    checked."""
    per = files.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("landed_at", "file_path")).getField("file_path").alias("first_file"),
    )
    return per.join(_stored_keys(h), SNAPSHOT_KEY, "left_anti")


def landing_inventory(files: DataFrame, registry: DataFrame, h: DataFrame) -> DataFrame:
    """Per landed fund and pull date: file count, distinct contents, first and last
    landing time, whether the code is registered and whether the day is stored.

    Contents are compared through a SHA-256 digest per file, so distinct counting never
    shuffles whole file texts.
    """
    per = files.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.sha2(F.col("content"), 256)).alias("distinct_contents"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    registered = registry.select("etf_code").distinct().withColumn("registered", F.lit(True))
    stored = _stored_keys(h).withColumn("stored", F.lit(True))
    return (
        per.join(registered, "etf_code", "left")
        .join(stored, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            "files",
            "distinct_contents",
            "first_landed",
            "last_landed",
            F.coalesce("registered", F.lit(False)).alias("registered"),
            F.coalesce("stored", F.lit(False)).alias("stored"),
        )
    )


def feed_freshness(registry: DataFrame, files: DataFrame, h: DataFrame) -> DataFrame:
    """Per registered fund: last stored date, last landed pull date and landing time, and
    the number of landed files; files of unregistered codes are ignored."""
    stored = h.groupBy("etf_code").agg(F.max("date_of_pull").alias("last_stored_date"))
    landed = files.groupBy("etf_code").agg(
        F.max("date_of_pull").alias("last_landed_date"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("files_landed"),
    )
    return (
        registry.select("etf_code")
        .distinct()
        .join(stored, "etf_code", "left")
        .join(landed, "etf_code", "left")
        .select(
            "etf_code",
            "last_stored_date",
            "last_landed_date",
            "last_landed_at",
            F.coalesce("files_landed", F.lit(0)).cast("bigint").alias("files_landed"),
        )
    )


def late_files(files: DataFrame, max_days: int = 1) -> DataFrame:
    """Landed files that arrived more than ``max_days`` after their pull date (UTC calendar
    days), registered or not."""
    days_late = F.date_diff(utc_date("landed_at"), "date_of_pull").cast("int")
    return files.select("file_path", "etf_code", "date_of_pull", "landed_at", days_late.alias("days_late")).filter(
        F.col("days_late") > max_days
    )


def feed_schema_report(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Per readable file of a registered fund: its header in file order, the known headers
    it lacks (in the standard order), the unknown headers it has (in file order), and
    whether a weight column is present."""
    parsed = parse_feed_files(files, registry).filter("readable")
    known = F.array(*[F.lit(h) for h in KNOWN_HEADERS])
    header = F.col("feed_columns")
    return parsed.select(
        "file_path",
        "etf_code",
        header.alias("header"),
        F.filter(known, lambda k: ~F.array_contains(header, k)).alias("missing"),
        F.filter(header, lambda c: ~F.array_contains(known, c)).alias("extra"),
        F.array_contains(header, F.lit(WEIGHT_HEADER)).alias("has_weight"),
    )


# ---- The same results stated in SQL (DuckDB, over the tables registered as views) ----

PENDING_SNAPSHOTS_SQL = """
SELECT etf_code, date_of_pull, CAST(count(*) AS BIGINT) AS files, arg_min(file_path, (landed_at, file_path)) AS first_file
FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM fund_holdings h WHERE h.etf_code = f.etf_code AND h.date_of_pull = f.date_of_pull)
GROUP BY etf_code, date_of_pull
"""

LANDING_INVENTORY_SQL = """
SELECT etf_code, date_of_pull, CAST(count(*) AS BIGINT) AS files,
       CAST(count(DISTINCT content) AS BIGINT) AS distinct_contents,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       etf_code IN (SELECT etf_code FROM fund_registry) AS registered,
       EXISTS (SELECT 1 FROM fund_holdings h WHERE h.etf_code = f.etf_code AND h.date_of_pull = f.date_of_pull) AS stored
FROM feed_files f GROUP BY etf_code, date_of_pull
"""

FEED_FRESHNESS_SQL = """
SELECT r.etf_code,
       (SELECT max(date_of_pull) FROM fund_holdings h WHERE h.etf_code = r.etf_code) AS last_stored_date,
       (SELECT max(date_of_pull) FROM feed_files f WHERE f.etf_code = r.etf_code) AS last_landed_date,
       (SELECT max(landed_at) FROM feed_files f WHERE f.etf_code = r.etf_code) AS last_landed_at,
       CAST((SELECT count(*) FROM feed_files f WHERE f.etf_code = r.etf_code) AS BIGINT) AS files_landed
FROM fund_registry r
"""

LATE_FILES_SQL = """
SELECT file_path, etf_code, date_of_pull, landed_at,
       CAST(date_diff('day', date_of_pull, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM feed_files
WHERE date_diff('day', date_of_pull, CAST(timezone('UTC', landed_at) AS DATE)) > {max_days}
"""
