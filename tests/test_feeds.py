"""The feed scan against a plain-Python reading of the same files with the csv module."""

import csv
import io

import pytest

from fundscope.schema import KNOWN_HEADERS, NULL_TOKENS, RAW_COLUMNS
from fundscope.sources.feeds import parse_feed_files, scan_feed_files
from fundscope.sources.tables import read_table
from tests.conftest import tables


def python_scan(content: str, header_row: int):
    """Brute-force reading: None for an unreadable file, else (header, records)."""
    text = content[1:] if content.startswith("﻿") else content
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if len(records) <= header_row:
        return None
    header = records[header_row]
    data = records[header_row + 1 :]
    if any(len(r) > len(header) for r in data):
        return None
    rows = []
    for pos, rec in enumerate(data, start=1):
        row = {"row_pos": pos}
        for h in KNOWN_HEADERS:
            value = None
            if h in header:
                i = header.index(h)
                value = rec[i] if i < len(rec) else None
            row[RAW_COLUMNS[h]] = None if value in NULL_TOKENS else value
        rows.append(row)
    return header, rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_matches_csv_module(spark, scale):
    folder = tables(scale)
    files = read_table(spark, folder, "feed_files")
    registry = read_table(spark, folder, "fund_registry")
    header_rows = {r.etf_code: r.header_row for r in registry.collect()}
    expected = {}
    unreadable = set()
    for f in files.collect():
        if f.etf_code not in header_rows:
            continue
        parsed = python_scan(f.content, header_rows[f.etf_code])
        if parsed is None:
            unreadable.add(f.file_path)
            continue
        header, rows = parsed
        for row in rows:
            expected[(f.file_path, row["row_pos"])] = (tuple(header), tuple(row[c] for c in RAW_COLUMNS.values()))
    got = {}
    for r in scan_feed_files(files, registry).collect():
        got[(r.file_path, r.row_pos)] = (tuple(r.feed_columns), tuple(r[c] for c in RAW_COLUMNS.values()))
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:3]]
    flagged = {r.file_path for r in parse_feed_files(files, registry).filter("NOT readable").collect()}
    assert flagged == unreadable
