"""Cleaning raw feed records into store rows.

The rules, in the order they apply to each file:

1. drop records whose weight parses to exactly zero (missing, unparseable and negative
   weights stay);
2. keep the first ``max_rows`` remaining records in file order (junk and footer lines use
   up slots, zero weights do not);
3. convert the six measures to doubles, anything that is not a plain number becoming NULL;
4. map known headers onto store columns (unknown headers are dropped, absent ones NULL);
5. drop records with fewer than half of the file's columns filled, counting the two
   stamped columns, fund code and pull date, which are always filled.

Two forms share the same column rules. The row-level operators (``drop_zero_weight``,
``cap_rows``, ...) take and return record DataFrames, as produced by
:func:`fundscope.sources.feeds.scan_feed_files`, and are the building blocks for audits.
:func:`clean_feed_files` applies the whole chain inside each parsed file's row with array
functions, so ingest cleans every file in the task that read it, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import parse_number
from fundscope.schema import (
    KNOWN_HEADERS,
    MEASURE_HEADERS,
    RAW_COLUMNS,
    TEXT_HEADERS,
    WEIGHT_HEADER,
)
from fundscope.sources.feeds import PARSED_FILE, once

Getter = Callable[[str], Column]
STAMPED_COLUMNS = 2  # etf_code and date_of_pull, always filled

CLEAN_VALUE_COLUMNS = list(TEXT_HEADERS.values()) + list(MEASURE_HEADERS.values())


def _row(name: str) -> Column:
    return F.col(name)


def _measure(get: Getter, header: str, thousands: str | None) -> Column:
    return parse_number(get(RAW_COLUMNS[header]), thousands)


def is_zero_weight(get: Getter = _row, thousands: str | None = None) -> Column:
    """True when the weight cell parses to exactly 0 (or -0)."""
    return F.coalesce(_measure(get, WEIGHT_HEADER, thousands) == F.lit(0.0), F.lit(False))


def _store_values(get: Getter, thousands: str | None) -> list[Column]:
    text = [get(RAW_COLUMNS[h]).alias(c) for h, c in TEXT_HEADERS.items()]
    measures = [_measure(get, h, thousands).alias(c) for h, c in MEASURE_HEADERS.items()]
    return text + measures


def _has_header(feed_columns: Column, header: str) -> Column:
    return F.coalesce(F.array_contains(feed_columns, F.lit(header)), F.lit(False))


def column_count(feed_columns: Column) -> Column:
    """Known headers present in the file plus the two stamped columns."""
    present = [F.when(_has_header(feed_columns, h), 1).otherwise(0) for h in KNOWN_HEADERS]
    return (sum(present[1:], present[0]) + F.lit(STAMPED_COLUMNS)).cast("int")


def filled_count(get: Getter, feed_columns: Column) -> Column:
    """Non-null values among the file's known columns (after conversion) plus the stamps."""
    filled = [
        F.when(_has_header(feed_columns, h) & get(c).isNotNull(), 1).otherwise(0) for h, c in KNOWN_HEADERS.items()
    ]
    return (sum(filled[1:], filled[0]) + F.lit(STAMPED_COLUMNS)).cast("int")


def present_columns(feed_columns: Column) -> Column:
    """Store column names whose header the file has, ascending."""
    flags = F.array(*[F.when(_has_header(feed_columns, h), F.lit(c)) for h, c in KNOWN_HEADERS.items()])
    return F.array_sort(F.filter(flags, lambda c: c.isNotNull()))


def _check_max_rows(max_rows: int | None) -> None:
    if max_rows is not None and max_rows < 0:
        raise ValueError("max_rows must be non-negative or None")


# ----------------------------------------------------------------------------------------
# Row-level operators over scanned records
# ----------------------------------------------------------------------------------------


def with_weight_header(records: DataFrame) -> DataFrame:
    """Records of files whose header carries a weight column; other files cannot be
    cleaned."""
    return records.filter(_has_header(F.col("feed_columns"), WEIGHT_HEADER))


def drop_zero_weight(records: DataFrame, thousands: str | None = None) -> DataFrame:
    """Drop records whose weight parses to exactly zero; keep NULL, unparseable and
    negative weights."""
    return records.filter(~is_zero_weight(thousands=thousands))


def cap_rows(records: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Keep the first ``max_rows`` records of each file in file order; adds ``kept_rank``.

    ``None``, the default, keeps all. The rank is a per-file window, so rows of one file meet in one
    task; a file holds at most a few thousand records.
    """
    _check_max_rows(max_rows)
    ranked = records.withColumn(
        "kept_rank", F.row_number().over(Window.partitionBy("file_path").orderBy("row_pos")).cast("int")
    )
    return ranked if max_rows is None else ranked.filter(F.col("kept_rank") <= max_rows)


def coerce_numerics(records: DataFrame, thousands: str | None = None) -> DataFrame:
    """Add the six measures as DOUBLE columns; text that is not a plain number is NULL."""
    return records.withColumns({c: _measure(_row, h, thousands) for h, c in MEASURE_HEADERS.items()})


def conform_schema(records: DataFrame, thousands: str | None = None) -> DataFrame:
    """Map the file's known headers onto store columns: text verbatim, measures converted,
    absent headers NULL, unknown headers dropped. Adds ``present_columns``."""
    keep = [c for c in ("file_path", "row_pos", "etf_code", "date_of_pull", "feed_columns") if c in records.columns]
    return records.select(
        *keep,
        *_store_values(_row, thousands),
        present_columns(F.col("feed_columns")).alias("present_columns"),
    )


def stamp_snapshot(records: DataFrame, etf_code: str | None = None, pull_date: dt.date | str | None = None) -> DataFrame:
    """Tag records with their fund code and pull date.

    By default both come from where the file landed (the record's own ``etf_code`` and
    ``date_of_pull``); an explicit value replaces them for every record.
    """
    out = records
    if etf_code is not None:
        out = out.withColumn("etf_code", F.lit(etf_code))
    if pull_date is not None:
        out = out.withColumn("date_of_pull", F.lit(pull_date).cast("date"))
    return out


def drop_sparse_rows(conformed: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    """Keep a record when at least ``min_fraction`` of the file's columns are filled.

    Adds ``non_null`` and ``n_columns``; the threshold differs per file because files carry
    different header sets.
    """
    counted = conformed.withColumns(
        {
            "non_null": filled_count(_row, F.col("feed_columns")),
            "n_columns": column_count(F.col("feed_columns")),
        }
    )
    return counted.filter(F.col("non_null") >= F.lit(min_fraction) * F.col("n_columns"))


def add_row_metadata(cleaned: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Give each cleaned row ``id``, its 1-based position among its file's surviving rows in
    file order, and ``created_at``, one load timestamp for the whole load."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return cleaned.withColumns(
        {
            "id": F.row_number().over(Window.partitionBy("file_path").orderBy("row_pos")).cast("bigint"),
            "created_at": stamp,
        }
    )


def clean_holdings(
    records: DataFrame, max_rows: int | None = None, thousands: str | None = None
) -> DataFrame:
    """The whole cleaning chain over scanned records: one row per surviving record, named
    as the store's columns, keyed by ``(file_path, row_pos)``."""
    weighted = with_weight_header(records)
    capped = cap_rows(drop_zero_weight(weighted, thousands), max_rows)
    kept = drop_sparse_rows(conform_schema(stamp_snapshot(capped), thousands))
    return kept.select("file_path", "row_pos", "etf_code", "date_of_pull", *CLEAN_VALUE_COLUMNS)


def rejected_feed_records(
    records: DataFrame, max_rows: int | None = None, thousands: str | None = None
) -> DataFrame:
    """Every record of a weighted file that cleaning removes, with the first rule that
    removed it: ``zero_weight``, ``over_cap`` or ``sparse``."""
    _check_max_rows(max_rows)
    weighted = with_weight_header(records)
    order = Window.partitionBy("file_path").orderBy("row_pos")
    zero = is_zero_weight(thousands=thousands)
    # Rank among the non-zero records only: zero weights use no slot of the cap.
    rank = F.sum(F.when(zero, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    flagged = weighted.withColumns({"_zero": zero, "_rank": rank}).select(
        "file_path", "row_pos", "etf_code", "date_of_pull", "feed_columns", "_zero", "_rank",
        *_store_values(_row, thousands),
    )
    sparse = filled_count(_row, F.col("feed_columns")) < F.lit(0.5) * column_count(F.col("feed_columns"))
    reason = (
        F.when(F.col("_zero"), "zero_weight")
        .when(F.lit(max_rows is not None) & (F.col("_rank") > F.lit(max_rows or 0)), "over_cap")
        .when(sparse, "sparse")
    )
    return flagged.select("file_path", "row_pos", "etf_code", "date_of_pull", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# ----------------------------------------------------------------------------------------
# Fused per-file cleaning, used by ingest
# ----------------------------------------------------------------------------------------

FILE_STATUS_UNREADABLE = "unreadable"
FILE_STATUS_NO_WEIGHT = "missing_weight_column"
FILE_STATUS_EMPTY = "empty"
FILE_STATUS_DUPLICATE = "duplicate_key"


def clean_feed_files(
    parsed: DataFrame,
    max_rows: int | None = None,
    thousands: str | None = None,
    also: dict[str, Callable[[Getter], Column]] | None = None,
) -> DataFrame:
    """Clean every parsed file inside its own row and judge it.

    Input: :func:`fundscope.sources.feeds.parse_feed_files`. Output, one row per file:
    ``file_path, etf_code, date_of_pull, landed_at, header_row, problem, n_rows, rows``, where
    ``rows`` is the array of surviving store rows (``row_pos``, ``id`` and the eleven value
    columns; present for loadable files and for files rejected only for a repeated key)
    and ``problem`` is NULL for a loadable file, else why it cannot load:
    ``unreadable``, ``missing_weight_column``, ``empty`` (no row survives) or
    ``duplicate_key`` (two rows share a non-null ticker and name).

    ``also`` names further fields of ``rows``, each computed from the row's raw record.
    """
    _check_max_rows(max_rows)
    also = also or {}
    keep = [*PARSED_FILE, "readable", "feed_columns"]
    cols = F.col("feed_columns")

    def field(r: Column) -> Getter:
        return lambda name: r[name]

    nonzero = F.filter("records", lambda r: ~is_zero_weight(field(r), thousands))
    capped = nonzero if max_rows is None else F.slice(nonzero, 1, max_rows)
    converted = once(
        parsed,
        keep,
        _conv=F.transform(
            capped,
            lambda r: F.struct(
                r["row_pos"].alias("row_pos"),
                *_store_values(field(r), thousands),
                *[value(field(r)).alias(name) for name, value in also.items()],
            ),
        ),
    )
    n_cols = column_count(cols)
    survivors = F.filter("_conv", lambda r: filled_count(field(r), cols) >= F.lit(0.5) * n_cols)
    kept = once(converted, keep, _rows=survivors)
    rows = F.transform(
        "_rows",
        lambda r, i: F.struct(
            r["row_pos"].alias("row_pos"),
            (i + 1).cast("bigint").alias("id"),
            *[r[c].alias(c) for c in [*CLEAN_VALUE_COLUMNS, *also]],
        ),
    )
    # One text per key, its first part's length in front: distinct texts are found by hashing, distinct structs by comparing all.
    keys = F.transform(
        F.filter("_rows", lambda r: r["ticker"].isNotNull() & r["name"].isNotNull()),
        lambda r: F.concat_ws(":", F.length(r["ticker"]).cast("string"), r["ticker"], r["name"]),
    )
    problem = (
        F.when(~F.col("readable"), FILE_STATUS_UNREADABLE)
        .when(~_has_header(cols, WEIGHT_HEADER), FILE_STATUS_NO_WEIGHT)
        .when(F.coalesce(F.size("_rows"), F.lit(0)) == 0, FILE_STATUS_EMPTY)
        .when(F.size(F.array_distinct(keys)) < F.size(keys), FILE_STATUS_DUPLICATE)
    )
    return kept.select(
        *PARSED_FILE,
        problem.alias("problem"),
        F.when(problem.isNull(), F.size("_rows")).otherwise(0).cast("bigint").alias("n_rows"),
        F.when(problem.isNull() | (problem == FILE_STATUS_DUPLICATE), rows).alias("rows"),
    )


def cleaned_rows(parsed: DataFrame, max_rows: int | None = None, thousands: str | None = None) -> DataFrame:
    """Every surviving record of every weighted file as a store row, from the fused
    per-file cleaning: the rows of :func:`clean_holdings` plus ``id``, without a
    shuffle."""
    return clean_feed_files(parsed, max_rows, thousands).select(
        "file_path", "etf_code", "date_of_pull", F.inline("rows")
    )

