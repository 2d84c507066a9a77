"""Every cleaning step against a plain-Python cleaner applied to the csv-module reading
of the same files."""

import re

import pytest

from fundscope.operators import cleaning
from fundscope.schema import KNOWN_HEADERS, MEASURE_HEADERS, RAW_COLUMNS, TEXT_HEADERS
from fundscope.sources.feeds import scan_feed_files
from fundscope.sources.tables import read_table
from tests.conftest import tables
from tests.test_feeds import python_scan

NUMBER = re.compile(r" *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)) *")


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def python_clean(header, rows, max_rows=1000):
    """(kept, rejected): kept maps row_pos -> (id, values); rejected maps row_pos -> reason."""
    kept, rejected, nonzero = {}, {}, 0
    present = [h for h in KNOWN_HEADERS if h in header]
    n_columns = len(present) + 2
    survivors = 0
    for row in rows:
        w = number(row[RAW_COLUMNS["Weight (%)"]])
        if w == 0.0:
            rejected[row["row_pos"]] = "zero_weight"
            continue
        nonzero += 1
        if nonzero > max_rows:
            rejected[row["row_pos"]] = "over_cap"
            continue
        values = {c: row[RAW_COLUMNS[h]] for h, c in TEXT_HEADERS.items()}
        values.update({c: number(row[RAW_COLUMNS[h]]) for h, c in MEASURE_HEADERS.items()})
        filled = 2 + sum(values[KNOWN_HEADERS[h]] is not None for h in present)
        if filled < 0.5 * n_columns:
            rejected[row["row_pos"]] = "sparse"
            continue
        survivors += 1
        kept[row["row_pos"]] = (survivors, values)
    return kept, rejected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark):
    folder = tables(request.param)
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    header_rows = {r.etf_code: r.header_row for r in registry.collect()}
    kept, rejected = {}, {}
    for f in files.collect():
        if f.etf_code not in header_rows:
            continue
        parsed = python_scan(f.content, header_rows[f.etf_code])
        if parsed is None or "Weight (%)" not in parsed[0]:
            continue
        k, r = python_clean(*parsed)
        kept.update({(f.file_path, pos): v for pos, v in k.items()})
        rejected.update({(f.file_path, pos): v for pos, v in r.items()})
    return scan_feed_files(files, registry), kept, rejected, folder


def test_clean_holdings_and_ids(both):
    records, kept, _, _ = both
    got = {
        (r.file_path, r.row_pos): (r.id, {c: r[c] for c in cleaning.CLEAN_VALUE_COLUMNS})
        for r in cleaning.add_row_metadata(cleaning.clean_holdings(records, 1000)).collect()
    }
    assert got == kept


def test_rejected_records(both):
    records, _, rejected, _ = both
    got = {(r.file_path, r.row_pos): r.reason for r in cleaning.rejected_feed_records(records, 1000).collect()}
    assert got == rejected


def test_zero_weight_and_cap_steps(both):
    records, kept, rejected, _ = both
    weighted = cleaning.with_weight_header(records)
    not_zero = {(r.file_path, r.row_pos) for r in cleaning.drop_zero_weight(weighted).collect()}
    zero = {k for k, v in rejected.items() if v == "zero_weight"}
    assert not_zero == (set(kept) | set(rejected)) - zero
    capped = {(r.file_path, r.row_pos) for r in cleaning.cap_rows(cleaning.drop_zero_weight(weighted), 1000).collect()}
    assert capped == not_zero - {k for k, v in rejected.items() if v == "over_cap"}


def test_sparse_step_counts(both):
    records, kept, _, _ = both
    weighted = cleaning.with_weight_header(records)
    capped = cleaning.cap_rows(cleaning.drop_zero_weight(weighted), 1000)
    got = {(r.file_path, r.row_pos) for r in cleaning.drop_sparse_rows(cleaning.conform_schema(capped)).collect()}
    assert got == set(kept)


def test_fused_rows_and_ids(spark, both):
    from fundscope.sources.feeds import parse_feed_files

    _, kept, _, folder = both
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    got = {
        (r.file_path, r.row_pos): (r.id, {c: r[c] for c in cleaning.CLEAN_VALUE_COLUMNS})
        for r in cleaning.cleaned_rows(parse_feed_files(files, registry), 1000).collect()
    }
    assert got == kept
