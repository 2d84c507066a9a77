"""The holdings store: an append-only Parquet table partitioned by pull date, or as its owner chooses.

Layout by default: ``<root>/date_of_pull=<YYYY-MM-DD>/part-*.parquet``, rows sorted by fund code
within each file. The time span is fixed, so the number of folders stays bounded however
many funds there are; within a date, Parquet's min/max statistics on the sorted
``etf_code`` let a fund's lookup skip the other funds' row groups. With ``partition_by`` fund and
date, a snapshot has a folder of its own, which readers outside Spark find by its name; that suits
some thousands of funds, beyond which the folders become too many and their files too small.

A snapshot is written whole by one append job and never rewritten: an append adds new
files only (the job's commit makes them visible together), and snapshots already stored
are left out of it, so a snapshot either appears complete or not at all.

Values that were missing when a snapshot was stored can be filled in later (:meth:`HoldingsStore.fill`). They are
kept beside the rows and put in place of NULLs on reading, so no stored file changes.

A store may also name read-only *base* tables holding earlier history (for example a
one-file export of the table). They are read together with the root and are never
written, so adopting an existing history costs no copy.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.columns import utc_date
from fundscope.functions.ordering import sum_before
from fundscope.schema import HOLDINGS_COLUMNS, HOLDINGS_SCHEMA, MEASURE_COLUMNS, SNAPSHOT_KEY
from fundscope.session import materialize


# Text that a CSV field can only hold in quotes.
FILE_RECORDS = 250_000
NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'


def empty_holdings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HOLDINGS_SCHEMA)


def load_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Scan stored history with the fixed fifteen-column schema, in table order.

    Works for a single Parquet file and for a folder partitioned by fund and date. The
    schema is always given, never inferred, so a code such as ``007`` stays text. A path
    that was never written, or a store without rows, gives an empty typed result. A stored NaN is NULL.
    """
    try:
        df = spark.read.schema(HOLDINGS_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or exc):
            return empty_holdings(spark)
        raise
    doubles = {f.name for f in HOLDINGS_SCHEMA if isinstance(f.dataType, T.DoubleType)}
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else c for c in HOLDINGS_COLUMNS])


class HoldingsStore:
    """Append-only store of holdings snapshots, partitioned by ``partition_by`` (columns of the snapshot
    key) and sorted by ``etf_code`` within each file."""

    def __init__(self, spark: SparkSession, root: str, base: Sequence[str] = (), partition_by: Sequence[str] = ("date_of_pull",)):
        if not set(partition_by) <= set(SNAPSHOT_KEY):
            raise ValueError(f"partition_by takes columns of {SNAPSHOT_KEY}")
        self.spark = spark
        self.partition_by = list(partition_by)
        self.root = root.rstrip("/")
        self.base = list(base)

    def read(self) -> DataFrame:
        """Every stored row, with the values filled in since: the base tables plus everything appended under the root."""
        rows = self._rows()
        try:
            filled = self.spark.read.parquet(self.filled_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc.getCondition() or exc):
                raise
            return rows
        key = ["date_of_pull", "id"]
        # A NULL is filled once, so each value has one row; a snapshot may have been filled in several steps.
        filled = filled.groupBy(*key).agg(*[F.max(c).alias(f"_{c}") for c in MEASURE_COLUMNS])
        values = [F.coalesce(c, f"_{c}").alias(c) if c in MEASURE_COLUMNS else c for c in HOLDINGS_COLUMNS]
        return rows.join(filled, key, "left").select(*values)

    @property
    def filled_path(self) -> str:
        """The filled-in values, by pull date. As with the id ledger, other readers of the folder don't see them."""
        return f"{self.root}/_filled"

    def fill(self, values: DataFrame) -> None:
        """Put the measures in ``values`` (``date_of_pull``, ``id`` and the six measures) in place of NULLs of the
        rows with these ids. Other stored values stay, whatever ``values`` says. One job commits all."""
        rows = values.select("date_of_pull", "id", *MEASURE_COLUMNS).repartitionByRange("date_of_pull")
        rows.write.mode("append").partitionBy("date_of_pull").parquet(self.filled_path)

    def _rows(self) -> DataFrame:
        parts = [load_holdings(self.spark, p) for p in [*self.base, self.root]]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def snapshot_keys(self, dates: DataFrame | None = None) -> DataFrame:
        """Distinct ``(etf_code, date_of_pull)`` of the store, optionally only for the pull
        dates in ``dates``.

        The dates are broadcast: there is at most one row per calendar day, a bound that
        does not grow with funds or holdings. Spark then prunes the store to those date
        folders at run time, so a daily check reads one folder, not the whole history.
        """
        rows = self.read().select(*SNAPSHOT_KEY)
        if dates is not None:
            rows = rows.join(F.broadcast(dates.select("date_of_pull").distinct()), "date_of_pull", "left_semi")
        return rows.distinct()

    def max_id(self) -> int:
        """Largest stored id, 0 for an empty store (a scan of the id column)."""
        value = self.read().agg(F.max("id")).first()[0]
        return int(value or 0)

    @property
    def ids_path(self) -> str:
        """The id ledger: one row per reserved range. Folders starting with '_' are not
        part of the table, so readers of the store never see it."""
        return f"{self.root}/_ids"

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive ids and return the first.

        The range is recorded before any row using it is written, so a failed append
        leaves a gap, never a repeated id. Only the first reservation of a store scans the
        stored ids; later ones read the ledger, a few rows.
        """
        try:
            last = self.spark.read.parquet(self.ids_path).agg(F.max("last_id")).first()[0]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc.getCondition() or exc):
                raise
            last = None
        if last is None:
            last = self.max_id()
        first = int(last) + 1
        self.spark.createDataFrame(
            [(first, first + count - 1)], "first_id bigint, last_id bigint"
        ).write.mode("append").parquet(self.ids_path)
        return first

    def append(self, snapshots: DataFrame, loaded_at: dt.datetime | None = None, staged: bool = False) -> DataFrame:
        """Append whole snapshots that the store does not hold yet; return what was written.

        ``snapshots`` holds store rows without ``id`` and ``created_at`` plus ``position``,
        the row's 1-based place in its snapshot; every ``(etf_code, date_of_pull)`` in it
        must be one complete snapshot. Snapshots already stored are left out, so appending
        the same input again writes nothing. Written rows get ids above every stored id
        and one ``created_at`` per call; the ids come from :meth:`reserve_ids`, so no append
        scans the store's id column after the first.

        Returns one row per written snapshot: ``etf_code, date_of_pull, rows_written``.

        The input is read several times (its dates, row counts for the ids, then the rows).
        Unless it is ``staged`` (already a written table), it is first written once to a
        working table in the shared working folder, so all reads see the same rows and
        nothing is computed twice.
        """
        if not staged:
            snapshots = materialize(snapshots, "append-staging")
        pending = snapshots.join(self.snapshot_keys(snapshots), SNAPSHOT_KEY, "left_anti")
        # Written before the append, so the returned counts describe this append even when
        # read after the store has changed (one row per snapshot).
        spans = materialize(
            pending.groupBy(*SNAPSHOT_KEY).agg(
                F.count(F.lit(1)).alias("rows_written"), F.max("position").cast("bigint").alias("_span")
            ),
            "append-spans",
        )
        counts = spans.select(*SNAPSHOT_KEY, "rows_written")
        total = spans.agg(F.sum("_span")).first()[0]
        if not total:
            return counts
        # Id ranges per snapshot, sized by its largest position (so ids stay unique even
        # if positions have gaps).
        offsets = sum_before(spans, SNAPSHOT_KEY, "_span", "_offset")
        base_id = self.reserve_ids(int(total)) - 1
        stamp = F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        rows = pending.join(offsets.select(*SNAPSHOT_KEY, "_offset"), SNAPSHOT_KEY).select(
            (F.lit(base_id) + F.col("_offset") + F.col("position")).cast("bigint").alias("id"),
            *[c for c in HOLDINGS_COLUMNS if c not in ("id", "created_at")],
            stamp.alias("created_at"),
        )
        # Range-partition by date and fund: each task writes a contiguous run of funds of
        # one or a few dates, sorted by fund, so files stay few and fund lookups can skip
        # row groups. Adaptive execution sizes the ranges from the data.
        (
            rows.repartitionByRange("date_of_pull", "etf_code")
            .sortWithinPartitions(*self.partition_by, "date_of_pull", "etf_code", "id")
            .write.mode("append")
            .partitionBy(*self.partition_by)
            .parquet(self.root)
        )
        return counts


def _csv_field(name: str, kind: T.DataType) -> Column:
    """A column's value as a CSV field; NULL is an empty one."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when((value == "") | value.rlike(NEEDS_QUOTES), quoted).otherwise(value)
    elif isinstance(kind, T.TimestampType):
        seconds = F.pmod(F.unix_seconds(value), F.lit(86400))
        parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, F.pmod(F.unix_micros(value), F.lit(1_000_000))]
        text = F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(value).cast("string"), *parts)
        value = F.when(value.isNotNull(), text)
    return F.coalesce(value.cast("string"), F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as a folder of CSV files, each with one header line and no index.

    Fields holding a comma, quote, line break or surrounding white space are quoted with inner
    quotes doubled; spaces are kept; NULL is an empty unquoted field and an empty string is
    ``""``. Dates are ISO and timestamps ISO in UTC with microseconds. A result without rows is one
    file with the header. ``path`` must not exist.

    A file holds ``FILE_RECORDS`` records at most. Quoted fields can hold line breaks, so a reader can't
    start within a file and one task has to read all of it.

    The records are built from column expressions and written as text, because Spark's CSV writer leaves
    surrounding spaces unquoted.
    """
    names = [f'"{c.replace(chr(34), chr(34) * 2)}"' if re.search(NEEDS_QUOTES, c) else c for c in df.columns]
    header = F.lit(",".join(names))
    record = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in df.schema])
    # The lower 33 bits of this id number a partition's rows. A partition starts a file, and so does each full one.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % FILE_RECORDS
    lines = df.select(record.alias("record"), row.alias("row")).select(
        F.explode(F.when(F.col("row") == 0, F.array(header, "record")).otherwise(F.array("record"))).alias("line")
    )
    if df.isEmpty():
        lines = df.sparkSession.range(0, 1, 1, 1).select(header.alias("line"))
    lines.write.option("maxRecordsPerFile", FILE_RECORDS + 1).text(path)  # the header is one more
    _rename_parts(df.sparkSession, path, ".txt", ".csv")


def _rename_parts(spark: SparkSession, path: str, ending: str, new_ending: str) -> None:
    """Give the files just written to ``path`` the ending that their readers look for."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*{ending}")
    store = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    for part in store.globStatus(pattern):
        old = part.getPath()
        new = spark._jvm.org.apache.hadoop.fs.Path(old.getParent(), old.getName().removesuffix(ending) + new_ending)
        if not store.rename(old, new):
            raise OSError(f"could not rename {old}")


# Read-side spelling of NULL. An unquoted empty field is handed over as this value and so
# read as NULL, while a quoted empty field stays an empty string.
_UNQUOTED_EMPTY = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .csv(path)
    )
