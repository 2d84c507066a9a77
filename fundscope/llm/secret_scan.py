"""Scanning the versions of documents for secrets, each distinct text once.

Every version's text is addressed by its SHA-256. A ledger table remembers which text was
scanned under which version of the rules, and what was found. A scan looks only at texts
that the ledger lacks under the current rules, appends them, and joins the findings back to
every document that carries the text, whatever its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.clashes import put_back, set_aside
from fundscope.session import materialize

RULES_VERSION = "1"

# Kind, pattern, the group that holds the secret, and the fewest characters it has. ASCII letters only.
RULES = [
    (
        "assign",
        re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),  # a run of hex digits is matched whole, so shorter ones need no look
]

FINDING = "struct<kind:string,start:int,end:int,secret_start:int>"
SCAN_SCHEMA = f"blob string, findings array<{FINDING}>, secrets array<struct<start:int,end:int>>"
LEDGER_SCHEMA = f"{SCAN_SCHEMA}, rules string"


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """``kind, start, end, secret_start`` of every match, by start and then in the rules' order.
    Positions count code points; ``end`` is exclusive."""
    found = [
        (m.start(), order, kind, m.end(), m.start(group))
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(kind, start, end, secret) for start, _, kind, end, secret in sorted(found)]


def secret_parts(findings: list[tuple[str, int, int, int]]) -> list[tuple[int, int]]:
    """Where the secrets themselves stand, overlapping ones as one; an assigned secret's name is no part of it."""
    parts: list[tuple[int, int]] = []
    for start, end in sorted((secret, end) for _, _, end, secret in findings):
        if parts and start <= parts[-1][1]:
            parts[-1] = parts[-1][0], max(end, parts[-1][1])
        else:
            parts.append((start, end))
    return parts


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [find_secrets(t) for t in batch["text"]]
        parts = [secret_parts(f) for f in found]
        yield pd.DataFrame({"blob": batch["blob"], "findings": found, "secrets": parts})


def _addressed(versions: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return versions.withColumn("blob", F.sha2(whole.cast("binary"), 256))


def update_ledger(versions: DataFrame, ledger_path: str, text: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """Scan the texts that the ledger at ``ledger_path`` lacks under this version of the rules, append
    them and return the ledger's rows for that version.

    A null text counts as empty. A run that is repeated after a failure appends nothing
    twice, because Spark commits an append as a whole. Two runs at the same time may both add a
    text; readers take one row for each.
    """
    spark = versions.sparkSession
    blobs = (
        _addressed(versions.select(text), text)
        .groupBy("blob")
        .agg(F.first(F.coalesce(F.col(text), F.lit(""))).alias("text"))  # copies meet in each task before the shuffle
    )
    # An append of no rows creates the ledger on its first use.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).filter(F.col("rules") == rules)
    unseen = blobs.join(ledger.select("blob"), "blob", "left_anti")
    scanned = unseen.mapInPandas(_scan, SCAN_SCHEMA).withColumn("rules", F.lit(rules))
    scanned.write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).filter(F.col("rules") == rules)


def scan_secrets(versions: DataFrame, ledger_path: str, text: str = "text") -> DataFrame:
    """``versions`` with ``findings``, an array of ``kind, start, end, secret_start`` that is
    empty where nothing was found. Repeated rows stay repeated; an existing column named
    ``findings`` or ``blob`` is replaced."""
    kept = [c for c in versions.columns if c not in ("findings", "blob")]
    ledger = update_ledger(versions, ledger_path, text)
    found = ledger.filter(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"])
    joined = _addressed(versions.select(*kept), text).join(found, "blob", "left")
    return joined.select(*kept, F.coalesce("findings", F.array().cast(f"array<{FINDING}>")).alias("findings"))


def redact_secrets(documents: DataFrame, ledger_path: str, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``mark``. A null text stays null, and
    columns of any name keep their values."""
    ledger = update_ledger(documents, ledger_path, text)
    # Few texts hold secrets; as a table of its own, their size is known to the join.
    found = ledger.filter(F.size("secrets") > 0).select("blob", F.col("secrets").alias("_secrets"))
    found = materialize(found.dropDuplicates(["blob"]), "secret-findings")
    cut = F.aggregate(
        F.reverse("_secrets"),  # from the end, so that earlier positions stay right
        F.col(text),
        lambda t, part: F.overlay(t, F.lit(mark), part["start"] + 1, part["end"] - part["start"]),
    )
    plain, moved = set_aside(documents, {"blob", "_secrets"})
    joined = _addressed(plain, text).join(found, "blob", "left")
    masked = joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(cut))
    return put_back(masked, documents.columns, moved)
