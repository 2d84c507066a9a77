"""The reports on benchmark text and secrets against plain versions, on whole tables."""

import hashlib
import re

import pytest

from fundscope.llm import jobs
from fundscope.llm.benchmark_overlap import benchmark_passages
from tests.conftest import tables

WINDOW = 10


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_benchmark_report(spark, scale):
    items = {}
    for row in spark.read.parquet(f"{tables(scale)}/benchmark.parquet").collect():
        words = benchmark_words(row["text"])
        size = min(WINDOW, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            items.setdefault(tuple(words[i : i + size]), set()).add(str(row["item_id"] if row["item_id"] is not None else ""))
    expected = []
    for row in spark.read.parquet(f"{tables(scale)}/documents.parquet").collect():
        words = benchmark_words(row["text"])
        hit, found = set(), set()
        for size in {len(w) for w in items}:
            for i in range(len(words) - size + 1):
                own = items.get(tuple(words[i : i + size]))
                if own:
                    hit |= set(range(i, i + size))
                    found |= own
        expected.append((row["doc_id"], len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)))
    got = [tuple(r)[:6] for r in jobs.benchmark_report(spark, tables(scale)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_longest_matches_equal_a_search_over_all_places(spark):
    # Texts of few different words, so that matches repeat and overlap.
    texts = ["a b a b a b a c a b a b", "b a b a", "c c c c c c", "a b c a b c a b a b a", "", "a"]
    items = ["a b a b a", "c c c c", "b c a b c a b", "a b c", "a"]
    window = 3
    expected = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            x, y = text.split(), item.split()
            best = None
            for b in range(len(y)):
                for a in range(len(x)):
                    n = 0
                    while a + n < len(x) and b + n < len(y) and x[a + n] == y[b + n]:
                        n += 1
                    if n >= min(window, len(y)) and (best is None or n > best[3]):
                        best = (str(i), b, a, n)
            if best:
                expected.setdefault(t, []).append(best)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = benchmark_passages(documents, benchmark, window=window).collect()
    assert {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in found if r["matches"]} == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_secret_report(spark, scratch, scale):
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, 1, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    expected = []
    for row in spark.read.parquet(f"{tables(scale)}/documents.parquet").collect():
        spans, counts = [], []
        for order, (kind, pattern, group, least) in enumerate(kinds):
            own = [m for m in re.finditer(pattern, row["text"] or "") if len(m[group]) >= least]
            counts.append(len(own))
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in own]
        joined = ",".join(s for _, _, s in sorted(spans))
        expected.append((row["doc_id"], *counts, sha256(joined), joined))
    for _ in range(2):  # the second run finds every text in the ledger
        got = [tuple(r) for r in jobs.secret_report(spark, tables(scale), f"{scratch}/ledger").collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
