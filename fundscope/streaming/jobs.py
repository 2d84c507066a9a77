"""Ready-to-run streaming jobs over a folder of project tables.

Each job streams the folder's ``feed_files`` table as landed files, drains it (trigger
``availableNow``) into fresh tables under the session's shared checkpoint folder, and
returns the resulting table. The store starts from the folder's ``fund_holdings``, which
is read but never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.plans.ingest import REPORT_COLUMNS
from fundscope.schema import JOB_MAX_ROWS, SNAPSHOT_KEY
from fundscope.session import new_run_dir
from fundscope.sources.store import HoldingsStore
from fundscope.sources.tables import holdings_table_path, read_table
from fundscope.streaming.ingest import (
    StreamTables,
    feed_table_stream,
    landing_counts,
    read_latest_holdings,
    start_ingest_stream,
)

NOTIFICATION_SCHEMA = (
    "etf_code string, date_of_pull date, prev_date date, moved_bonds bigint, "
    "largest_rise double, largest_fall double, names array<string>, batch_id bigint"
)
# As a pattern, this reads the table both as a single file and as a folder of part files.
FEED_FILES = "feed_files.parque[t]"


def run_ingest_stream(spark: SparkSession, tables_dir: str, notify: bool = False) -> StreamTables:
    """Drain the landed-file stream into a fresh store seeded with the folder's history;
    returns where the results were written."""
    run = new_run_dir(spark, "stream")
    tables = StreamTables(
        report=f"{run}/report",
        country_exposure=f"{run}/country_exposure",
        latest_holdings=f"{run}/latest_holdings",
        outcome_counts=f"{run}/outcome_counts",
        notifications=f"{run}/notifications" if notify else None,
    )
    store = HoldingsStore(spark, f"{run}/store", base=[holdings_table_path(tables_dir)])
    query = start_ingest_stream(
        feed_table_stream(spark, f"{tables_dir.rstrip('/')}/{FEED_FILES}"),
        read_table(spark, tables_dir, "fund_registry"),
        store,
        f"{run}/checkpoint",
        tables,
        max_rows=JOB_MAX_ROWS,
    )
    query.awaitTermination()
    return tables


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome row per landed file, as decided by the streaming ingest."""
    tables = run_ingest_stream(spark, tables_dir)
    return spark.read.parquet(tables.report).select("file_path", *SNAPSHOT_KEY, *REPORT_COLUMNS)


def stream_latest_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_ingest_stream(spark, tables_dir)
    return read_latest_holdings(spark, tables.latest_holdings)


def stream_country_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_ingest_stream(spark, tables_dir)
    return spark.read.parquet(tables.country_exposure).drop("batch_id")


def stream_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_ingest_stream(spark, tables_dir)
    return (
        spark.read.parquet(tables.outcome_counts)
        .groupBy("etf_code", "status")
        .agg(F.sum("files").cast("bigint").alias("files"), F.sum("rows_written").cast("bigint").alias("rows_written"))
    )


def yield_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notification per streamed snapshot in which bond yields moved significantly."""
    tables = run_ingest_stream(spark, tables_dir, notify=True)
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(tables.notifications).drop("batch_id")


def stream_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing counts per fund from a watermarked windowed stream.

    The stream emits each day once the watermark has passed it. Days still open when the
    source is drained (the last two days of landings) are final too, because nothing more
    will land; they are computed from the same rows and added.
    """
    run = new_run_dir(spark, "landing-counts")
    query = (
        landing_counts(feed_table_stream(spark, f"{tables_dir.rstrip('/')}/{FEED_FILES}"))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{run}/counts")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emitted = spark.read.schema(
        "window_start timestamp, etf_code string, files bigint, chars bigint, late_files bigint"
    ).parquet(f"{run}/counts")
    # Only days after the last emitted one can still be open; the filter on landing time
    # lets the Parquet reader skip everything older.
    last = emitted.agg(F.max("window_start")).first()[0]
    tail = read_table(spark, tables_dir, "feed_files")
    if not any(p.numInputRows for p in query.recentProgress) and not tail.isEmpty():
        raise RuntimeError(f"the stream read none of the landed files in {tables_dir}")
    if last is not None:
        tail = tail.filter(F.col("landed_at") >= F.lit(last + dt.timedelta(days=1)))
    still_open = landing_counts(tail).join(
        emitted.select("window_start", "etf_code"), ["window_start", "etf_code"], "left_anti"
    )
    return emitted.unionByName(still_open)
