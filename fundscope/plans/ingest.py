"""Incremental ingest: landed feed files to stored snapshots, with a report per request.

The store's first-writer-wins rule makes the outcome of a request depend on every earlier
request for the same snapshot: the first loadable file of a snapshot is written and every
later attempt is ``skipped`` as ``already_loaded``. That sequential rule is expressed as a
window over the requests of each snapshot (ordered by request time) counting earlier
successes, so a whole day's runs, or a backfill of every landed file, are decided by one
declarative plan and appended by one write, instead of one job per run or file.

Outcome of one attempt, first match wins:

==========================================  ===========  ======================
condition                                   status       reason
==========================================  ===========  ======================
code not registered (exact match)           failed       unknown_feed
snapshot already stored, or loaded earlier  skipped      already_loaded
no file, or the file cannot be parsed       failed       unreadable
header lacks ``Weight (%)``                 failed       missing_weight_column
no row survives cleaning                    failed       empty
a non-null (ticker, name) repeats           skipped      duplicate_key
otherwise                                   success      NULL
==========================================  ===========  ======================

Stored snapshots are recognised before any file is read; files are parsed and cleaned in
the task that read them (:func:`fundscope.operators.cleaning.clean_feed_files`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.operators.cleaning import (
    FILE_STATUS_DUPLICATE,
    clean_feed_files,
)
from fundscope.schema import HOLDINGS_COLUMNS, SNAPSHOT_KEY, STATUSES
from fundscope.sources.feeds import STANDARD_LAYOUT, FeedLayout, parse_feed_files
from fundscope.session import materialize
from fundscope.sources.store import HoldingsStore

REPORT_COLUMNS = ["status", "reason", "rows_written"]
FUND_GROUPS = 64  # groups of funds that a request for every fund is sent to


def resolve_feeds(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry settings to each run's requested codes.

    A request with a NULL code stands for every registered code; other codes are kept
    verbatim (no trimming or case folding) and a code named twice in a run gives one row.
    ``known`` tells whether the code is registered. One row per ``(run_id, etf_code)``
    with the run's ``pull_date`` and ``requested_at``.

    The registry is dealt into groups of funds, and a run that asks for every fund goes once
    to each group, so neither side is gathered in one place.
    """
    run = ["run_id", "pull_date", "requested_at"]
    groups = F.sequence(F.lit(0), F.lit(FUND_GROUPS - 1))
    every_fund_runs = (
        requests.filter(F.col("etf_code").isNull()).select(*run).distinct().withColumn("_group", F.explode(groups))
    )
    funds = registry.select("etf_code", F.pmod(F.xxhash64("etf_code"), F.lit(FUND_GROUPS)).cast("int").alias("_group"))
    expanded = funds.join(every_fund_runs, "_group").select("etf_code", *run)
    named = requests.filter(F.col("etf_code").isNotNull()).select(*run, "etf_code")
    per_code = (
        named.unionByName(expanded)
        .groupBy("run_id", "etf_code")
        .agg(F.min("pull_date").alias("pull_date"), F.min("requested_at").alias("requested_at"))
    )
    settings = registry.select(
        "etf_code", F.col("name").alias("fund_name"), "url", "header_row", F.lit(True).alias("known")
    )
    return per_code.join(settings, "etf_code", "left").select(
        "run_id",
        "etf_code",
        "pull_date",
        F.coalesce("known", F.lit(False)).alias("known"),
        "fund_name",
        "url",
        "header_row",
        "requested_at",
    )


def _status(known: Column, loaded_before: Column, problem: Column) -> tuple[Column, Column]:
    status = (
        F.when(~known, "failed")
        .when(loaded_before, "skipped")
        .when(problem == FILE_STATUS_DUPLICATE, "skipped")
        .when(problem.isNotNull(), "failed")
        .otherwise("success")
    )
    reason = (
        F.when(~known, "unknown_feed")
        .when(loaded_before, "already_loaded")
        .otherwise(problem)
    )
    return status, reason


def decide(attempts: DataFrame, order: list[str]) -> DataFrame:
    """Apply the first-writer-wins rule to attempts carrying ``known``, ``stored``,
    ``problem`` and ``n_rows``: within each snapshot, in ``order``, the first attempt
    whose file is loadable succeeds and later ones are ``already_loaded``."""
    loadable = F.col("known") & ~F.col("stored") & F.col("problem").isNull()
    earlier = Window.partitionBy(*SNAPSHOT_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.max(loadable.cast("int")).over(earlier), F.lit(0)) > 0
    with_prior = attempts.withColumn("_loaded_before", F.col("stored") | prior)
    status, reason = _status(F.col("known"), F.col("_loaded_before"), F.col("problem"))
    return with_prior.withColumns(
        {
            "status": status,
            "reason": reason,
            "rows_written": F.when(status == "success", F.col("n_rows")).otherwise(F.lit(0)).cast("bigint"),
        }
    ).drop("_loaded_before")


def file_outcomes(
    files: DataFrame,
    registry: DataFrame,
    wanted: DataFrame,
    max_rows: int | None,
    thousands: str | None,
    layouts: Mapping[str, FeedLayout] | None = None,
) -> DataFrame:
    """Parse and clean only the files named in ``wanted`` (``file_path`` plus its snapshot key). With
    ``layouts``, each fund's file is read in the layout of the ``provider`` that ``registry`` names."""
    if layouts is None:
        parsed = parse_feed_files(files, registry, wanted, STANDARD_LAYOUT)
    else:
        funds = {provider: registry.filter(F.col("provider") == provider) for provider in layouts}
        parsed = reduce(DataFrame.unionByName, [parse_feed_files(files, funds[p], wanted, layouts[p]) for p in layouts])
    return clean_feed_files(parsed, max_rows, thousands)


def winning_rows(decided: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The cleaned rows of the files decided ``success``, as store rows without ``id`` and
    ``created_at`` but with their ``position`` in the file."""
    winners = decided.filter(F.col("status") == "success").select("file_path", *SNAPSHOT_KEY)
    rows = (
        outcomes.join(winners, ["file_path", *SNAPSHOT_KEY], "left_semi")
        .select(*SNAPSHOT_KEY, F.inline("rows"))
        .withColumnRenamed("id", "position")
    )
    return rows.select("position", *[c for c in HOLDINGS_COLUMNS if c not in ("id", "created_at")])


def _append_winners(store: HoldingsStore, decided: DataFrame, outcomes: DataFrame, loaded_at) -> None:
    store.append(winning_rows(decided, outcomes), loaded_at, staged=True)


def stored_flags(candidates: DataFrame, store: HoldingsStore) -> DataFrame:
    """Add ``stored``: whether the store has the candidate's snapshot."""
    stored = store.snapshot_keys(candidates).withColumn("stored", F.lit(True))
    return candidates.join(stored, SNAPSHOT_KEY, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def daily_ingest(
    requests: DataFrame,
    registry: DataFrame,
    files: DataFrame,
    store: HoldingsStore,
    report_path: str,
    max_rows: int | None = None,
    thousands: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Run ingest requests: one row per ``(run_id, etf_code)`` with the outcome.

    ``requests`` has ``run_id, pull_date, etf_code, requested_at``, one row per code named
    in a run (NULL for every registered fund); pass the rows of one run, one pull date or
    many runs at once. Runs are decided in ``requested_at`` order, then ``run_id``; a run
    sees only files landed at or before its ``requested_at`` and reads the earliest of them
    for its fund and date. Successful snapshots are appended to ``store`` and the report is
    written to ``report_path``, then returned from there.
    """
    resolved = resolve_feeds(requests, registry).withColumnRenamed("pull_date", "date_of_pull")
    attempts = stored_flags(resolved, store)
    visible = files.select("file_path", *SNAPSHOT_KEY, "landed_at").join(
        attempts.filter(F.col("known") & ~F.col("stored")).select("run_id", *SNAPSHOT_KEY, "requested_at"),
        SNAPSHOT_KEY,
    ).filter(F.col("landed_at") <= F.col("requested_at"))
    first_file = visible.groupBy("run_id", "etf_code").agg(
        F.min(F.struct("landed_at", "file_path")).getField("file_path").alias("file_path")
    )
    attempts = attempts.join(first_file, ["run_id", "etf_code"], "left")
    outcomes = materialize(
        file_outcomes(files, registry, attempts.filter(F.col("file_path").isNotNull()), max_rows, thousands),
        "file-outcomes",
    )
    judged = attempts.join(outcomes.select("file_path", "problem", "n_rows"), "file_path", "left").withColumn(
        "problem", F.when(F.col("file_path").isNull(), F.lit("unreadable")).otherwise(F.col("problem"))
    )
    decided = materialize(decide(judged, ["requested_at", "run_id"]), "decided-requests")
    decided.select(
        "run_id", "etf_code", F.col("date_of_pull"), *REPORT_COLUMNS
    ).write.mode("errorifexists").parquet(report_path)
    _append_winners(store, decided, outcomes, loaded_at)
    return decided.sparkSession.read.parquet(report_path)


def decide_files(
    files: DataFrame,
    registry: DataFrame,
    store: HoldingsStore,
    max_rows: int | None = None,
    thousands: str | None = None,
    layouts: Mapping[str, FeedLayout] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide landed files against the store, in landing order (then path).

    Returns ``(decided, outcomes)``, both checkpointed so that appending cannot change
    them: ``decided`` has one row per file with ``status, reason, rows_written``;
    ``outcomes`` holds the cleaned rows of every file that was read.
    """
    registered = registry.select("etf_code").distinct().withColumn("known", F.lit(True))
    attempts = stored_flags(
        files.select("file_path", *SNAPSHOT_KEY, "landed_at")
        .join(registered, "etf_code", "left")
        .withColumn("known", F.coalesce("known", F.lit(False))),
        store,
    )
    outcomes = materialize(
        file_outcomes(files, registry, attempts.filter(F.col("known") & ~F.col("stored")), max_rows, thousands, layouts),
        "file-outcomes",
    )
    judged = attempts.join(outcomes.select("file_path", "problem", "n_rows"), "file_path", "left")
    decided = materialize(decide(judged, ["landed_at", "file_path"]), "decided-files")
    return decided, outcomes


def append_decided(store: HoldingsStore, decided: DataFrame, outcomes: DataFrame, loaded_at=None) -> None:
    """Append the snapshots of the files decided ``success``."""
    _append_winners(store, decided, outcomes, loaded_at)


def backfill_ingest(
    files: DataFrame,
    registry: DataFrame,
    store: HoldingsStore,
    report_path: str | None = None,
    max_rows: int | None = None,
    thousands: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load every landed file in landing order, each snapshot at most once; one outcome
    row per file (``file_path, etf_code, date_of_pull, status, reason, rows_written``).

    The first loadable file of a snapshot wins; a later copy or correction is
    ``already_loaded``, and a snapshot whose first file failed can still load from a later
    one. Running it again over the same files appends nothing.
    """
    decided, outcomes = decide_files(files, registry, store, max_rows, thousands)
    report = decided.select("file_path", *SNAPSHOT_KEY, *REPORT_COLUMNS)
    if report_path is not None:
        report.write.mode("errorifexists").parquet(report_path)
    _append_winners(store, decided, outcomes, loaded_at)
    return report if report_path is None else decided.sparkSession.read.parquet(report_path)


def append_snapshots(
    files: DataFrame,
    registry: DataFrame,
    store: HoldingsStore,
    max_rows: int | None = None,
    thousands: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the cleaned rows of each landed snapshot's earliest file (landing time, then
    path) to the store, each snapshot whole or not at all.

    A snapshot is written when the store lacks it, its file yields rows and no non-null
    ``(ticker, name)`` repeats in it. Returns one row per written snapshot with
    ``rows_written``; a second call with the same input writes nothing.
    """
    registered = registry.select("etf_code").distinct()
    first = (
        files.join(registered, "etf_code", "left_semi")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min(F.struct("landed_at", "file_path")).getField("file_path").alias("file_path"))
    )
    pending = first.join(store.snapshot_keys(first), SNAPSHOT_KEY, "left_anti")
    outcomes = file_outcomes(files, registry, pending, max_rows, thousands).filter(F.col("problem").isNull())
    rows = outcomes.select(*SNAPSHOT_KEY, F.inline("rows")).withColumnRenamed("id", "position")
    return store.append(
        rows.select(*SNAPSHOT_KEY, "position", *[c for c in HOLDINGS_COLUMNS if c not in ("id", "created_at", *SNAPSHOT_KEY)]),
        loaded_at,
    )


def run_summary(report: DataFrame) -> DataFrame:
    """Three rows per run, one per status: how many codes ended with it and their sorted
    list joined with ', ' (``'None'`` when there are none)."""
    runs = report.select("run_id").distinct().select("run_id", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    per = report.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("fund_count"),
        F.array_join(F.array_sort(F.collect_list("etf_code")), ", ").alias("codes"),
    )
    return runs.join(per, ["run_id", "status"], "left").select(
        "run_id",
        "status",
        F.coalesce("fund_count", F.lit(0)).cast("bigint").alias("fund_count"),
        F.coalesce("codes", F.lit("None")).alias("codes"),
    )


def today(spark: SparkSession) -> dt.date:
    """The present date where the session is: an evening run in New York belongs to that day."""
    return spark.range(1).select(F.current_date()).first()[0]


def ingest_pull_date(
    registry: DataFrame,
    files: DataFrame,
    store: HoldingsStore,
    report_path: str,
    pull_date: dt.date | str | None = None,
    etf_codes: list[str] | None = None,
    run_id: int = 0,
    requested_at: dt.datetime | None = None,
    max_rows: int | None = None,
    thousands: str | None = None,
) -> DataFrame:
    """One ingest run for one pull date (default: today in the session's time zone): every registered fund,
    or only ``etf_codes`` (an empty list asks for none). Files landed after ``requested_at`` (default: now, UTC)
    are not seen. Returns the run's report, as :func:`daily_ingest`."""
    spark = registry.sparkSession
    when = requested_at or dt.datetime.now(dt.timezone.utc)
    day = dt.date.fromisoformat(pull_date) if isinstance(pull_date, str) else pull_date or today(spark)
    codes = [None] if etf_codes is None else list(etf_codes)
    requests = spark.createDataFrame(
        [(i, run_id, day, code, when) for i, code in enumerate(codes)],
        "request_id bigint, run_id bigint, pull_date date, etf_code string, requested_at timestamp",
    )
    return daily_ingest(requests, registry, files, store, report_path, max_rows, thousands)
