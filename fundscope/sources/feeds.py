"""Reading landed vendor feed files.

A landed file is one row ``(file_path, etf_code, date_of_pull, landed_at, content)``: the
whole text of one CSV as the vendor wrote it, with the fund code and pull date taken from
where it landed (``landing/etf_code=<code>/date_of_pull=<YYYY-MM-DD>/<file>.csv``).

Each file carries a preamble above its header, and the header's position differs per fund
(the registry's ``header_row``, 0-based among non-blank records). Spark's CSV reader can
neither skip a per-file preamble nor bind a different header per file, so a file is parsed
inside its own row with built-in string and array functions: split into records, pick
the header, bind every data cell by header name. The texts are dealt out once, over as many tasks as
their bytes need; after that a file stays in its task, so work scales with the text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.columns import hundredfold, null_token_to_null, unquote_csv_field
from fundscope.schema import FEED_FILES_SCHEMA, KNOWN_HEADERS, MEASURE_HEADERS, RAW_COLUMNS, SNAPSHOT_KEY
from fundscope.session import materialize


@dataclass(frozen=True)
class FeedLayout:
    """How a provider writes its files. By default as the first provider does: commas between fields, decimal
    points, percentages, the known headers, and a header row that the registry gives for each fund."""

    separator: str = ","  # one character
    decimal_comma: bool = False
    headers: Mapping[str, str] | None = None  # the provider's headers -> known headers; others are ignored
    fractions: tuple[str, ...] = ()  # known headers whose numbers are fractions: 0.05 for 5 percent
    header_row: int | None = None  # the same for all its files

    @property
    def field(self) -> str:
        """One CSV field: an optional double-quoted part (which may hold separators, doubled quotes and
        line breaks), then any text up to the next separator or line end."""
        return rf'(?:"(?:[^"]++|"")*+")?+(?:[^{re.escape(self.separator)}\r\n]|\r(?!\n))*+'

    @property
    def record(self) -> str:
        """One CSV record: fields with separators between them. Matches are taken one after another, so LF and
        CRLF both end a record, and blank lines give empty matches that are dropped."""
        return f"{self.field}(?:{re.escape(self.separator)}{self.field})*+"

    def fields(self, record: Column) -> Column:
        """A record's fields without their quotes. Only a quote that opens a field counts."""
        following = F.lit(f"{re.escape(self.separator)}({self.field})")
        return F.transform(F.regexp_extract_all(F.concat(F.lit(self.separator), record), following, 1), unquote_csv_field)

    def known_headers(self, header: Column) -> Column:
        """The header's cells under their known names, NULL where the provider has no such header."""
        if self.headers is None:
            return header
        names = F.create_map(*[F.lit(text) for pair in self.headers.items() for text in pair])
        return F.transform(header, lambda cell: F.try_element_at(names, cell))

    def plain(self, header: str, cell: Column) -> Column:
        """A cell as the first provider would write it; text stays as it is."""
        if header in MEASURE_HEADERS and self.decimal_comma:
            cell = F.translate(cell, ",.", ".,")
        return hundredfold(cell) if header in self.fractions else cell


STANDARD_LAYOUT = FeedLayout()
BOM = "﻿"

RAW_RECORD_COLUMNS = list(RAW_COLUMNS.values())

FILE_KEY = ["file_path", *SNAPSHOT_KEY]
PARSED_FILE = [*FILE_KEY, "landed_at", "header_row"]
TASK_BYTES = 32 << 20  # text that one task parses, about
LEAST_HEADERS = 6  # known headers from which a record counts as a file's header


def landed_files_from_dir(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed files read straight from a landing folder laid out as
    ``etf_code=<code>/date_of_pull=<date>/<file>.csv``; the landing time is the file's
    modification time. Spark's file sources skip zero-byte files, so an empty landed file
    gets no row here (and no report row in ingest); a table of landed files has no such
    gap."""
    raw = spark.read.text(f"{landing_dir.rstrip('/')}/*/*/*.csv", wholetext=True)
    # The metadata path is a URI; decode it (a literal '+' stays a '+').
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"etf_code=([^/]*)/", 1).alias("etf_code"),
        F.to_date(F.regexp_extract(path, r"date_of_pull=([0-9-]{10})/", 1)).alias("date_of_pull"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns that are computed exactly once per row.

    The optimizer may copy an expression into every place that uses its result (and into
    inferred filters). For the heavy per-file parsing expressions that would repeat the
    work many times, so each stage is put behind a generator, which is never inlined.
    """
    packed = F.explode(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))).alias("_once")
    return df.select(*keep, packed).select(*keep, *[F.col(f"_once.{n}").alias(n) for n in exprs])


def _text_size() -> Column:
    return F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("size")


def _split_files(files: DataFrame, chosen: DataFrame, keys: list[str], layout: FeedLayout = STANDARD_LAYOUT) -> DataFrame:
    """The non-blank records of the files whose ``keys`` are in the narrow table ``chosen``.

    ``chosen`` also has each text's ``size``. It is written first, so that Spark knows how small it is.
    The texts then move once, dealt out by the very keys of the join. Parsing is CPU work, so even few
    bytes are spread over all cores; a count that is asked for is one that adaptive execution keeps.
    """
    # The filter keeps every row. It marks the table as a selection, whose keys Spark then uses to prune folders.
    chosen = materialize(chosen, "chosen-files").filter("size >= 0")
    total = chosen.agg(F.sum("size")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    texts = files.select(*[f.name for f in FEED_FILES_SCHEMA.fields]).repartition(tasks, *keys).join(chosen, keys)
    text = F.regexp_replace(F.col("content"), f"^{BOM}", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(layout.record), 0), lambda r: r != "")
    return once(texts, [c for c in PARSED_FILE if c in texts.columns], _records=records)


def parse_feed_files(
    files: DataFrame, registry: DataFrame, wanted: DataFrame | None = None, layout: FeedLayout = STANDARD_LAYOUT
) -> DataFrame:
    """One row per landed file of a registered fund, parsed but not yet exploded.

    Columns: ``file_path, etf_code, date_of_pull, landed_at, header_row, readable, feed_columns,
    records``. ``records`` is an array of structs ``(row_pos, ticker_raw, ..., price_raw)``
    in file order, with NULL tokens already turned into NULL. A file without a header
    record, or with a record longer than its header, is not readable: ``readable`` is false
    and ``feed_columns`` and ``records`` are NULL.

    With ``wanted`` (``file_path`` and its snapshot key), only these files are read; a landing table
    partitioned by fund and date then prunes its folders. The registry holds one row per configured
    fund and meets the files' keys, not their texts. ``layout`` says how these funds' provider writes its files.
    """
    if layout.header_row is not None:
        registry = registry.withColumn("header_row", F.lit(layout.header_row))
    keys = ["file_path"] if wanted is None else FILE_KEY
    chosen = files.select(*FILE_KEY, _text_size()).join(registry.select("etf_code", "header_row"), "etf_code")
    if wanted is not None:
        chosen = chosen.join(wanted.select(*FILE_KEY), FILE_KEY, "left_semi")
    split = _split_files(files, chosen.select(*keys, "size", "header_row"), keys, layout)
    header = F.get(F.col("_records"), F.col("header_row"))
    data = F.slice(F.col("_records"), F.col("header_row") + 2, F.greatest(F.size("_records"), F.lit(1)))
    cols = F.when(header.isNotNull(), layout.known_headers(layout.fields(header)))
    return _bind_cells(once(split, PARSED_FILE, cols=cols, cells=F.transform(data, layout.fields)), layout)


def _plain_header(cell: Column) -> Column:
    """A header without case and white space, as vendors respell it."""
    return F.lower(F.regexp_replace(cell, r"(?U)\s", ""))


def parse_by_found_header(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """:func:`parse_feed_files` for ``wanted`` files whose header isn't where, or spelled as, the registry
    says.

    The header is the first non-blank record with at least six known headers, compared without case
    and white space; ``header_row`` is its place, NULL if there is none. Its matching cells get the
    known spelling in ``feed_columns``. If two match one header, the first counts.
    """
    chosen = files.select(*FILE_KEY, _text_size()).join(wanted.select(*FILE_KEY), FILE_KEY, "left_semi")
    split = _split_files(files, chosen, FILE_KEY)
    fields = once(split, [*FILE_KEY, "landed_at"], _fields=F.transform("_records", STANDARD_LAYOUT.fields))
    known = F.create_map(*[part for h in KNOWN_HEADERS for part in (_plain_header(F.lit(h)), F.lit(h))])

    def named(cell: Column) -> Column:
        return F.try_element_at(known, _plain_header(cell))

    def is_header(record: Column) -> Column:
        return F.size(F.array_distinct(F.filter(F.transform(record, named), lambda h: h.isNotNull()))) >= LEAST_HEADERS

    at = F.array_position(F.transform("_fields", is_header), True).cast("int")
    found = once(fields, [*FILE_KEY, "landed_at", "_fields"], header_row=F.when(at > 0, at - 1))
    header = F.get("_fields", "header_row")
    data = F.slice("_fields", F.coalesce("header_row", F.lit(0)) + 2, F.greatest(F.size("_fields"), F.lit(1)))
    cols = F.transform(header, lambda cell: F.coalesce(named(cell), cell))
    return _bind_cells(once(found, PARSED_FILE, cols=cols, cells=data))


def _bind_cells(fields: DataFrame, layout: FeedLayout = STANDARD_LAYOUT) -> DataFrame:
    """Bind the ``cells`` of every record to the known headers among ``cols``."""
    keep = PARSED_FILE
    longest = F.aggregate("cells", F.lit(0), lambda acc, r: F.greatest(acc, F.size(r)))
    readable = F.col("cols").isNotNull() & (F.coalesce(longest, F.lit(0)) <= F.size("cols"))
    located = once(
        fields,
        keep + ["cols", "cells"],
        readable=readable,
        **{f"_at_{raw}": F.array_position("cols", h).cast("int") for h, raw in RAW_COLUMNS.items()},
    )

    def bind(r: Column, i: Column) -> Column:
        out = [(i + 1).cast("int").alias("row_pos")]
        for header, raw in RAW_COLUMNS.items():
            pos = F.col(f"_at_{raw}")
            out.append(layout.plain(header, null_token_to_null(F.when(pos > 0, F.get(r, pos - 1)))).alias(raw))
        return F.struct(*out)

    readable_now = F.col("readable")
    return once(
        located,
        keep + ["readable"],
        feed_columns=F.when(readable_now, F.col("cols")),
        records=F.when(readable_now, F.transform("cells", bind)),
    )


def scan_feed_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Every data record of every readable landed file of a registered fund, as raw text.

    One row per record after the header, footers included: ``file_path, row_pos,
    etf_code, date_of_pull, feed_columns`` and one ``*_raw`` column per known header
    (NULL when the file lacks the header or the cell is a NULL token). Files of unknown
    codes and unreadable files yield nothing; :func:`parse_feed_files` reports them.
    """
    parsed = parse_feed_files(files, registry).filter("readable")
    return parsed.select(
        "file_path", "etf_code", "date_of_pull", "feed_columns", F.inline("records")
    ).select("file_path", "row_pos", "etf_code", "date_of_pull", "feed_columns", *RAW_RECORD_COLUMNS)


def scan_feed_csv(spark: SparkSession, landing_dir: str, registry: DataFrame) -> DataFrame:
    """:func:`scan_feed_files` over a landing folder of CSV files."""
    return scan_feed_files(landed_files_from_dir(spark, landing_dir), registry)
