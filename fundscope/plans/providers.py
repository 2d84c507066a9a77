"""Ingest for funds of several providers, whose files differ in layout."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.cleaning import CLEAN_VALUE_COLUMNS
from fundscope.plans.ingest import REPORT_COLUMNS, append_decided, decide_files
from fundscope.schema import SNAPSHOT_KEY
from fundscope.sources.feeds import FILE_KEY, FeedLayout
from fundscope.sources.store import HoldingsStore


def ingest_providers(
    files: DataFrame,
    registry: DataFrame,
    layouts: Mapping[str, FeedLayout],
    store: HoldingsStore,
    report_path: str,
    max_rows: int | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load the landed files of all providers into one store, each read in its provider's layout.

    ``registry`` names each fund's ``provider``; a further provider takes an entry in ``layouts`` and nothing
    else. Funds of a provider without a layout are unknown feeds. Files are decided together, as by
    :func:`fundscope.plans.ingest.backfill_ingest`, so a bad file fails only itself. The outcomes of all files are
    written to ``report_path``.

    Returns the rows that were appended, with their place in the file and their provider.
    """
    funds = registry.filter(F.col("provider").isin(list(layouts)))
    decided, outcomes = decide_files(files, funds, store, max_rows, layouts=layouts)
    decided.select(*FILE_KEY, *REPORT_COLUMNS).write.parquet(report_path)
    append_decided(store, decided, outcomes, loaded_at)
    loaded = decided.filter("status = 'success'").select(*FILE_KEY)
    rows = outcomes.join(loaded, FILE_KEY, "left_semi").select(*FILE_KEY, F.inline("rows"))
    return rows.join(funds.select("etf_code", "provider"), "etf_code").select(
        "file_path", "row_pos", "provider", *SNAPSHOT_KEY, *CLEAN_VALUE_COLUMNS
    )
