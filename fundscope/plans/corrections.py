"""What a backfill leaves to do: files that failed for their header, files that came too late, and numbers
that were written in a way that the store does not read.

All start from the report of :func:`fundscope.plans.ingest.backfill_ingest` and the store it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import parse_written_number
from fundscope.operators.cleaning import CLEAN_VALUE_COLUMNS, Getter, clean_feed_files
from fundscope.plans.ingest import append_decided, decide, file_outcomes, stored_flags
from fundscope.schema import MEASURE_COLUMNS, MEASURE_HEADERS, RAW_COLUMNS, SECURITY_KEY, SNAPSHOT_KEY
from fundscope.session import materialize
from fundscope.sources.feeds import FILE_KEY, parse_by_found_header, parse_feed_files
from fundscope.sources.store import HoldingsStore


def recover_failed_files(
    files: DataFrame,
    report: DataFrame,
    store: HoldingsStore,
    report_path: str,
    max_rows: int | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load files that failed because a vendor moved or respelled its header.

    Takes the files of registered funds that ``report`` calls failed and reads them again with the
    header found in the file itself (:func:`fundscope.sources.feeds.parse_by_found_header`). Files are
    decided in landing order, then by path: one is loaded if it has rows, the store lacks its
    snapshot and no non-null ``(ticker, name)`` repeats in it. Stored snapshots stay as they are.

    Returns one row per file, written to ``report_path`` before anything is appended: ``file_path,
    etf_code, date_of_pull, reason`` (why it failed), ``header_row`` (NULL if no header was found),
    ``rows_recovered`` (rows that survive cleaning) and ``loaded``.
    """
    failed = report.filter((F.col("status") == "failed") & (F.col("reason") != "unknown_feed")).select(*FILE_KEY, "reason")
    cleaned = materialize(clean_feed_files(parse_by_found_header(files, failed), max_rows), "recovered-files")
    recovered = F.when(F.col("rows").isNull(), 0).otherwise(F.size("rows")).cast("bigint").alias("rows_recovered")
    judged = failed.join(cleaned.select("file_path", "landed_at", "header_row", "problem", "n_rows", recovered), "file_path")
    attempts = stored_flags(judged.withColumnRenamed("reason", "failure").withColumn("known", F.lit(True)), store)
    decided = materialize(decide(attempts, ["landed_at", "file_path"]), "decided-recoveries")
    loaded = (F.col("status") == "success").alias("loaded")
    decided.select(*FILE_KEY, F.col("failure").alias("reason"), "header_row", "rows_recovered", loaded).write.parquet(report_path)
    append_decided(store, decided, cleaned, loaded_at)
    return decided.sparkSession.read.parquet(report_path)


def late_corrections(
    files: DataFrame, registry: DataFrame, report: DataFrame, store: HoldingsStore, max_rows: int | None = None
) -> DataFrame:
    """What vendors corrected too late: each file that ``report`` skipped because its day was loaded,
    compared with the snapshot that the store kept.

    Rows are grouped by ticker and name. One row per file and group whose rows differ as collections:
    repeats count, order doesn't, and NULL equals NULL. ``change`` is ``added`` if only the file has the
    group, ``removed`` if only the store has it, else ``changed``. The counts and summed weights of both
    sides follow. A file without usable rows corrects nothing.
    """
    late = report.filter((F.col("status") == "skipped") & (F.col("reason") == "already_loaded")).select(*FILE_KEY)
    outcomes = file_outcomes(files, registry, late, max_rows, None).filter(F.size("rows") > 0)
    outcomes = materialize(outcomes, "late-files")
    sent = outcomes.select(*FILE_KEY, F.inline("rows")).select(*FILE_KEY, *CLEAN_VALUE_COLUMNS, F.lit(True).alias("sent"))
    # A snapshot's stored rows stand against each of its late files.
    kept = store.read().join(outcomes.select(*FILE_KEY), SNAPSHOT_KEY).select(*FILE_KEY, *CLEAN_VALUE_COLUMNS, F.lit(False).alias("sent"))

    def side(sent: bool, prefix: str) -> list:
        here = F.col("sent") == sent
        return [F.count_if(here).alias(f"{prefix}_rows"), F.sum(F.when(here, F.col("weight_pct"))).alias(f"{prefix}_weight")]

    # First equal rows, then groups; both are summed up in each task before they move.
    equal = sent.unionByName(kept).groupBy(*FILE_KEY, *CLEAN_VALUE_COLUMNS).agg(*side(False, "stored"), *side(True, "file"))
    sums = [F.sum(c).alias(c) for c in ("stored_rows", "file_rows", "stored_weight", "file_weight")]
    differs = F.bool_or(F.col("stored_rows") != F.col("file_rows")).alias("differs")
    groups = equal.groupBy(*FILE_KEY, *SECURITY_KEY).agg(*sums, differs).filter("differs")
    change = F.when(F.col("stored_rows") == 0, "added").when(F.col("file_rows") == 0, "removed").otherwise("changed")
    return groups.select(*FILE_KEY, *SECURITY_KEY, change.alias("change"), "stored_rows", "file_rows", "stored_weight", "file_weight")


def _lost_value(header: str, column: str):
    """What a cell of ``header`` says that is NULL as a plain number. A weight of 0 is no gain."""

    def value(get: Getter) -> Column:
        number = parse_written_number(get(RAW_COLUMNS[header]))
        return F.when(number != 0, number) if column == "weight_pct" else number

    return value


def restore_lost_numbers(
    files: DataFrame, registry: DataFrame, report: DataFrame, store: HoldingsStore, max_rows: int | None = None
) -> DataFrame:
    """Fill in the amounts and yields that the store lost because vendors write '1,234.50' or '5.1%'.

    A snapshot's file is the one that ``report`` loaded or, if it was stored before, the earliest one with
    usable rows. Its rows and the stored ones are paired within each ticker and name, NULL equal to NULL, in
    their order; what one side has more of is left alone. A measure that is NULL in both is taken from the
    file's cell. The values go into the store, where nothing else changes, so a second run gains nothing.

    Returns one row per stored row that gained a value: its place in the file, its six measures
    afterwards, and ``filled``, how many of them it gained.
    """
    loaded = F.bool_or(F.col("status") == "success").over(Window.partitionBy(*SNAPSHOT_KEY))
    sources = report.withColumn("loaded", loaded).filter("status = 'success' OR (reason = 'already_loaded' AND NOT loaded)")
    again = {f"new_{column}": _lost_value(header, column) for header, column in MEASURE_HEADERS.items()}
    cleaned = clean_feed_files(parse_feed_files(files, registry, sources), max_rows, also=again)
    cleaned = materialize(cleaned.filter(F.size("rows") > 0), "reread-files")
    first = cleaned.groupBy(*SNAPSHOT_KEY).agg(F.min(F.struct("landed_at", "file_path"))["file_path"].alias("file_path"))
    sent = cleaned.join(first, FILE_KEY, "left_semi").select(*FILE_KEY, F.inline("rows"))

    def nth(order: str) -> Column:
        return F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY, *SECURITY_KEY).orderBy(order)).alias("nth")

    found = [F.when(F.col(c).isNull(), F.col(f"new_{c}")).alias(f"new_{c}") for c in MEASURE_COLUMNS]
    found_rows = sent.select(*FILE_KEY, *SECURITY_KEY, "row_pos", nth("row_pos"), *found)
    found_rows = materialize(found_rows.filter(F.coalesce(*again).isNotNull()), "readable-numbers")
    # Only snapshots whose files have something to give are read from the store.
    kept = store.read().join(found_rows.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_semi")
    kept = kept.select("id", *SNAPSHOT_KEY, *SECURITY_KEY, nth("id"), *MEASURE_COLUMNS)
    pair = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*SNAPSHOT_KEY, *SECURITY_KEY, "nth"]]
    gained = [(F.col(c).isNull() & F.col(f"new_{c}").isNotNull()).cast("int") for c in MEASURE_COLUMNS]
    gains = found_rows.alias("f").join(kept.alias("s"), pair).select(
        "id",
        "file_path",
        "row_pos",
        *[f"s.{c}" for c in [*SNAPSHOT_KEY, *SECURITY_KEY]],
        *[F.coalesce(c, f"new_{c}").alias(c) for c in MEASURE_COLUMNS],
        sum(gained[1:], gained[0]).alias("filled"),
    )
    gains = materialize(gains.filter("filled > 0"), "gained-numbers")
    store.fill(gains)
    return gains.drop("id")
