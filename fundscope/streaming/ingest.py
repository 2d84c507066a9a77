"""Structured Streaming ingest of landed feed files.

Landed files arrive as a stream (one row per file). Each micro-batch is decided with the
same first-writer-wins rules as a backfill and appended to the store inside
``foreachBatch``. The stream checkpoint remembers which source files were consumed; the
per-file report, written per batch, remembers what was decided:

* the report of batch ``N`` is written (as partition ``batch_id=N``) before batch ``N``
  appends anything;
* if batch ``N`` is replayed after a failure, its written report is reused instead of
  deciding again against a store that may already hold part of its work, and the append
  is repeated; the store's append skips snapshots that are already there.

So every file is decided once and every snapshot appended once, whatever the micro-batch
boundaries, stops and restarts. Besides the store and the report, each batch maintains
optional derived tables: per-snapshot country exposure, the latest snapshot of every
fund, per-batch outcome counts, and notifications of yields that moved.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundscope.functions.columns import utc_date
from fundscope.operators.exposure import country_exposure_all
from fundscope.operators.snapshots import latest_holdings_all
from fundscope.plans.ingest import REPORT_COLUMNS, append_decided, decide_files, file_outcomes, winning_rows
from fundscope.schema import FEED_FILES_SCHEMA, HOLDINGS_COLUMNS, HOLDINGS_SCHEMA, SNAPSHOT_KEY
from fundscope.session import materialize
from fundscope.sources.store import HoldingsStore

LATEST_COLUMNS = [c for c in HOLDINGS_COLUMNS if c not in ("id", "created_at")]
# Which folder holds which version of the latest-holdings buckets.
VERSION_LOG = "_versions"


def feed_table_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-file rows streamed from Parquet files in ``folder`` (optionally only those
    matching ``file_glob``), one Parquet file being one unit of arrival."""
    reader = spark.readStream.schema(FEED_FILES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed CSV files streamed from a landing folder laid out as
    ``etf_code=<code>/date_of_pull=<date>/<file>.csv``; one file is one row."""
    raw = spark.readStream.text(f"{landing_dir.rstrip('/')}/*/*/*.csv", wholetext=True)
    # The metadata path is a URI; decode it (a literal '+' stays a '+').
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"etf_code=([^/]*)/", 1).alias("etf_code"),
        F.to_date(F.regexp_extract(path, r"date_of_pull=([0-9-]{10})/", 1)).alias("date_of_pull"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or exc):
            return None
        raise


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; rewriting them with the same rows
    is harmless, which makes a replayed batch idempotent."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


@dataclass
class StreamTables:
    """Where a streaming ingest keeps its results. Only ``report`` is required; the other
    tables are maintained when a path is given."""

    report: str
    country_exposure: str | None = None
    latest_holdings: str | None = None
    outcome_counts: str | None = None
    # The latest-holdings table is partitioned by a hash bucket of the fund code, so an
    # update rewrites only the buckets of funds that moved on, and the folder count stays
    # fixed however many funds there are.
    latest_buckets: int = 16
    notifications: str | None = None
    least_yield_move: float = 0.1  # percentage points from which a bond's yield counts as moved


class IngestBatch:
    """The ``foreachBatch`` body of the streaming ingest."""

    def __init__(
        self,
        registry: DataFrame,
        store: HoldingsStore,
        tables: StreamTables,
        max_rows: int | None = None,
        thousands: str | None = None,
    ):
        self.registry = registry
        self.store = store
        self.tables = tables
        self.max_rows = max_rows
        self.thousands = thousands

    def _previous_report(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        report = _read_or_none(spark, self.tables.report)
        if report is None:
            return None
        mine = report.filter(F.col("batch_id") == batch_id)
        return mine if mine.limit(1).count() > 0 else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times (deciding, parsing, reporting), so it is written once.
        landed = materialize(batch.select(*[f.name for f in FEED_FILES_SCHEMA.fields]), "stream-batch")
        spark, files = landed.sparkSession, landed
        previous = self._previous_report(spark, batch_id)
        if previous is None:
            # Files decided by an earlier batch keep their outcome.
            seen = _read_or_none(spark, self.tables.report)
            if seen is not None:
                files = files.join(seen.select("file_path"), "file_path", "left_anti")
            decided, outcomes = decide_files(files, self.registry, self.store, self.max_rows, self.thousands)
            _overwrite_partitions(
                decided.select("file_path", *SNAPSHOT_KEY, *REPORT_COLUMNS).withColumn("batch_id", F.lit(batch_id)),
                self.tables.report,
                "batch_id",
            )
        else:
            # Replay: reuse the decisions and re-read only the winning files.
            decided = previous
            winners = previous.filter(F.col("status") == "success").select("file_path")
            wanted = files.join(winners, "file_path", "left_semi")
            outcomes = materialize(file_outcomes(files, self.registry, wanted, self.max_rows, self.thousands), "file-outcomes")
        append_decided(self.store, decided, outcomes)
        self._derived(spark, decided, winning_rows(decided, outcomes), batch_id)
        if self.tables.notifications:
            notices = yield_notifications(landed, decided, self.store, self.tables.least_yield_move)
            _overwrite_partitions(notices.withColumn("batch_id", F.lit(batch_id)), self.tables.notifications, "batch_id")

    def _derived(self, spark: SparkSession, decided: DataFrame, appended: DataFrame, batch_id: int) -> None:
        t = self.tables
        if t.outcome_counts:
            counts = decided.groupBy("etf_code", "status").agg(
                F.count(F.lit(1)).alias("files"), F.sum("rows_written").alias("rows_written")
            )
            _overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), t.outcome_counts, "batch_id")
        if t.country_exposure:
            exposure = country_exposure_all(appended).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(exposure, t.country_exposure, "batch_id")
        if t.latest_holdings:
            self._update_latest(spark, appended, batch_id)

    def _update_latest(self, spark: SparkSession, appended: DataFrame, batch_id: int) -> None:
        """Replace a fund's rows when a strictly later snapshot of it was appended."""
        path = self.tables.latest_holdings
        log = _read_or_none(spark, f"{path}/{VERSION_LOG}")
        if log is not None and not log.filter(F.col("version") == batch_id).isEmpty():
            return  # a replay of a batch whose version is complete
        current = fund_bucket(read_latest_holdings(spark, path), self.tables.latest_buckets)
        current_dates = current.groupBy("etf_code").agg(F.max("date_of_pull").alias("_current"))
        newest = latest_holdings_all(appended).select(*LATEST_COLUMNS).join(current_dates, "etf_code", "left").filter(
            F.col("_current").isNull() | (F.col("date_of_pull") > F.col("_current"))
        ).drop("_current")
        newest = materialize(fund_bucket(newest, self.tables.latest_buckets), "latest-update")
        if newest.isEmpty():
            return
        touched = newest.select("fund_bucket").distinct()
        kept = current.join(touched, "fund_bucket", "left_semi").join(
            newest.select("etf_code").distinct(), "etf_code", "left_anti"
        )
        _add_latest_version(kept.unionByName(newest), path, batch_id)


def previous_dates(landed: DataFrame, decided: DataFrame, store: HoldingsStore) -> DataFrame:
    """For each snapshot that a batch appended, the fund's latest earlier date in the store at that moment.

    That leaves out snapshots of the same batch that were decided later. The store is taken without the
    whole batch, so a replay, which finds part of it stored, gives the same dates.
    """
    order = F.struct("landed_at", "file_path")
    appended = decided.filter(F.col("status") == "success").select("file_path", *SNAPSHOT_KEY)
    appended = appended.join(landed.select("file_path", "landed_at"), "file_path")
    appended = appended.select(*SNAPSHOT_KEY, order.alias("decided"))
    funds = appended.select("etf_code").distinct()
    stored = store.read().select(*SNAPSHOT_KEY).join(funds, "etf_code", "left_semi").distinct().join(appended, SNAPSHOT_KEY, "left_anti")
    earlier = stored.withColumn("before", F.lit(None).cast(appended.schema["decided"].dataType)).unionByName(
        appended.withColumnRenamed("decided", "before")
    )
    # One row per date on each side, so a fund's rows are bounded by the calendar.
    pairs = appended.join(earlier.withColumnRenamed("date_of_pull", "prev_date"), "etf_code").filter(
        (F.col("prev_date") < F.col("date_of_pull")) & (F.col("before").isNull() | (F.col("before") < F.col("decided")))
    )
    return pairs.groupBy(*SNAPSHOT_KEY).agg(F.max("prev_date").alias("prev_date"))


def yield_notifications(landed: DataFrame, decided: DataFrame, store: HoldingsStore, least_move: float) -> DataFrame:
    """One row for each snapshot of a batch in which bond yields moved, against :func:`previous_dates`.

    A bond is a non-null ``(ticker, name)`` in exactly one row of each snapshot. It moved if its yield
    changed by ``least_move`` or more, after rounding to 6 decimals. ``largest_rise`` and ``largest_fall``
    are NULL where no yield rose or fell so far; ``names`` are the moved bonds' names, in order.
    """
    pairs = materialize(previous_dates(landed, decided, store), "previous-dates")
    sides = pairs.select("etf_code", F.explode(F.array("date_of_pull", "prev_date")).alias("date_of_pull")).distinct()
    bonds = (
        store.read()
        .join(F.broadcast(sides.select("date_of_pull").distinct()), "date_of_pull", "left_semi")  # at most one row per calendar day
        .join(sides, SNAPSHOT_KEY, "left_semi")
        .filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "ticker", "name")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("ytm_pct").alias("ytm"))
        .filter((F.col("lines") == 1) & F.col("ytm").isNotNull())
        .drop("lines")
    )
    new = bonds.join(pairs, SNAPSHOT_KEY)
    old = bonds.withColumnsRenamed({"date_of_pull": "prev_date", "ytm": "ytm_old"})
    change = F.round(F.col("ytm") - F.col("ytm_old"), 6)
    moved = new.join(old, ["etf_code", "prev_date", "ticker", "name"]).withColumn("change", change)
    return (
        moved.filter(F.abs("change") >= least_move)
        .groupBy(*SNAPSHOT_KEY, "prev_date")
        .agg(
            F.count(F.lit(1)).alias("moved_bonds"),
            F.max(F.when(F.col("change") > 0, F.col("change"))).alias("largest_rise"),
            F.min(F.when(F.col("change") < 0, F.col("change"))).alias("largest_fall"),
            F.array_sort(F.collect_list("name")).alias("names"),
        )
    )


def _add_latest_version(rows: DataFrame, path: str, version: int) -> None:
    """Write new versions of the buckets in ``rows`` to a folder of their own. The log names them
    last, so a crash on the way leaves the table as it was."""
    folder = f"v{version}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy("fund_bucket").parquet(f"{path}/{folder}")
    buckets = rows.sparkSession.read.schema("fund_bucket int").parquet(f"{path}/{folder}").distinct()
    entry = buckets.select("fund_bucket", F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{VERSION_LOG}")


def read_latest_holdings(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of every fund, from the newest version of each bucket. Older versions
    stay in their folders; those that the log no longer needs may be deleted at any time."""
    schema = T.StructType([HOLDINGS_SCHEMA[c] for c in LATEST_COLUMNS])
    log = _read_or_none(spark, f"{path}/{VERSION_LOG}")
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.groupBy("fund_bucket").agg(F.max_by("folder", "version").alias("folder")).collect()  # one row a bucket
    folders = [f"{path}/{r['folder']}/fund_bucket={r['fund_bucket']}" for r in newest]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def fund_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add ``fund_bucket``, a stable hash bucket of ``etf_code``."""
    return df.withColumn("fund_bucket", F.pmod(F.xxhash64("etf_code"), F.lit(buckets)).cast("int"))


def start_ingest_stream(
    files_stream: DataFrame,
    registry: DataFrame,
    store: HoldingsStore,
    checkpoint: str,
    tables: StreamTables,
    available_now: bool = True,
    max_rows: int | None = None,
    thousands: str | None = None,
) -> StreamingQuery:
    """Start the checkpointed ingest stream. With ``available_now`` it processes what has
    landed and stops; otherwise it keeps running on new arrivals.

    When ``tables.latest_holdings`` is given and the table does not exist yet, it is first
    filled with the latest snapshot of every fund already in the store.
    """
    spark = files_stream.sparkSession
    if tables.latest_holdings and _read_or_none(spark, f"{tables.latest_holdings}/{VERSION_LOG}") is None:
        initial = fund_bucket(latest_holdings_all(store.read()).select(*LATEST_COLUMNS), tables.latest_buckets)
        _add_latest_version(initial, tables.latest_holdings, -1)
    writer = (
        files_stream.writeStream.foreachBatch(IngestBatch(registry, store, tables, max_rows, thousands))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_counts(files_stream: DataFrame, watermark: str = "2 days", late_after_days: int = 1) -> DataFrame:
    """Files and characters landed per fund in tumbling UTC days of landing time, with a
    watermark so that each day's window is emitted once, when final, and its state freed.

    ``late_files`` counts files whose pull date lies more than ``late_after_days`` before
    the window's day.
    """
    late = F.date_diff(utc_date(F.col("window.start")), F.col("date_of_pull")) > late_after_days
    return (
        files_stream.withWatermark("landed_at", watermark)
        .withColumn("window", F.window("landed_at", "1 day"))
        .groupBy("window", "etf_code")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.length("content")).cast("bigint").alias("chars"),
            F.count_if(late).alias("late_files"),
        )
        .select(F.col("window.start").alias("window_start"), "etf_code", "files", "chars", "late_files")
    )
