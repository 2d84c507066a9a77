"""Schemas, feed header names and the other fixed vocabularies of the holdings store.

A *snapshot* is every row of one ``(etf_code, date_of_pull)``: the full restatement of a
fund's portfolio on that pull date. The store is append-only and is laid out with one
Parquet partition per snapshot.
"""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOT_KEY = ["etf_code", "date_of_pull"]
SECURITY_KEY = ["ticker", "name"]

# The fifteen stored columns, in table order.
HOLDINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("etf_code", T.StringType()),
        T.StructField("date_of_pull", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("maturity", T.StringType()),
        T.StructField("weight_pct", T.DoubleType()),
        T.StructField("ytm_pct", T.DoubleType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("notional_value", T.DoubleType()),
        T.StructField("shares", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
HOLDINGS_COLUMNS = [f.name for f in HOLDINGS_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("etf_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("header_row", T.IntegerType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("etf_code", T.StringType()),
        T.StructField("date_of_pull", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

INGEST_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("pull_date", T.DateType()),
        T.StructField("etf_code", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "fund_holdings": HOLDINGS_SCHEMA,
    "traded_holdings": HOLDINGS_SCHEMA,
    "fund_registry": REGISTRY_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
}

# Vendor header text -> store column. Headers are matched exactly; any other header
# (Asset Class, Coupon (%), ...) is dropped.
TEXT_HEADERS = {
    "Ticker": "ticker",
    "Name": "name",
    "Location": "location",
    "Sector": "sector",
    "Maturity": "maturity",
}
MEASURE_HEADERS = {
    "Weight (%)": "weight_pct",
    "YTM (%)": "ytm_pct",
    "Market Value": "market_value",
    "Notional Value": "notional_value",
    "Shares": "shares",
    "Price": "price",
}
KNOWN_HEADERS = {**TEXT_HEADERS, **MEASURE_HEADERS}
WEIGHT_HEADER = "Weight (%)"

# Raw (all-string) record columns produced by the feed scan, one per known header.
RAW_COLUMNS = {header: f"{column.removesuffix('_pct')}_raw" for header, column in KNOWN_HEADERS.items()}
RAW_TEXT_COLUMNS = [RAW_COLUMNS[h] for h in TEXT_HEADERS]
RAW_MEASURE_COLUMNS = [RAW_COLUMNS[h] for h in MEASURE_HEADERS]
MEASURE_COLUMNS = list(MEASURE_HEADERS.values())
TEXT_COLUMNS = list(TEXT_HEADERS.values())

# Cell texts that a feed uses for "no value". A lone "-" is ordinary text.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Holdings that the ready-made jobs keep per feed file, in file order, after zero weights are
# removed. Library functions keep all unless told otherwise.
JOB_MAX_ROWS = 1000

# Outcome vocabulary of the ingest reports.
STATUSES = ["success", "skipped", "failed"]
