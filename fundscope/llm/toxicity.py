"""Toxicity categories predicted by a chain of linear classifiers.

The categories stand in a fixed order. Each has a logistic regression over the words of a
text, and every model but the first also sees the probabilities that the chain gave the
earlier categories. While fitting, those probabilities come from models that did not see the
text (out-of-fold), so a later model learns how far an earlier one can be trusted.

Texts are described by which words and word beginnings they hold, hashed to a fixed number
of features; each category keeps the features that tell most about it. Fitting uses a bounded
sample of labelled texts; every text is scored on all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.words import ALPHANUMERIC, split_words

N_FEATURES = 1 << 20
STEM_BYTES = 6
KEPT_FEATURES = 500  # for each category
SAMPLE_ROWS = 12_000  # labelled texts that the models are fitted on, at most
FOLDS = 4


@dataclass
class Link:
    """One category's model: feature numbers with weights, a weight for each earlier category, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts: first row, number of rows, and the distinct ``(row, feature)`` pairs,
    only those of the ``wanted`` features if these are given as a flag for each feature."""
    half = np.uint64(N_FEATURES // 2)
    for words in split_words(column, ALPHANUMERIC, STEM_BYTES):
        rows = np.concatenate([words.rows(), words.rows()]).astype(np.int64)
        features = np.concatenate([words.hashes % half, words.stems % half + half]).astype(np.int64)
        if wanted is not None:
            hit = wanted[features]
            rows, features = rows[hit], features[hit]
        pairs = np.unique(rows * N_FEATURES + features)
        yield words.first_row, len(words.counts), pairs // N_FEATURES, pairs % N_FEATURES


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, penalty: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on some ``rows`` by Newton's method; the
    last column of ``x`` is the constant and is not penalised."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        curvature, slope = np.diag(ridge), -ridge * w
        for at in np.array_split(rows, len(rows) // 1000 + 1):  # few rows at a time, to need little memory
            part = x[at].astype(np.float64)
            p = sigmoid(part @ w)
            curvature += (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
            slope += part.T @ (y[at] - p)
        step = np.linalg.solve(curvature, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def informative(counts: DataFrame, rates: list[float], keep: int) -> list[np.ndarray]:
    """For each category, the features whose presence tells most about it, by the likelihood-ratio
    statistic. ``counts`` has each ``feature``'s texts as ``n0`` and those of category i as ``n{i}``."""
    gains = []
    for c, rate in enumerate(rates, 1):
        held, others = F.col(f"n{c}"), F.col("n0") - F.col(f"n{c}")
        share = F.least(F.greatest(held / F.col("n0"), F.lit(1e-9)), F.lit(1 - 1e-9))
        gains.append(held * F.log(share / rate) + others * F.log((1 - share) / (1 - rate)))
    scored = counts.filter("n0 > 1").select("feature", F.posexplode(F.array(*gains)).alias("category", "gain")).filter("gain > 0")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("gain"), "feature"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= keep).select("category", "feature").collect()
    return [np.sort(np.array([r["feature"] for r in best if r["category"] == c], dtype=np.int64)) for c in range(len(rates))]


def labelled_sample(documents: DataFrame, labels: DataFrame, categories: list[str], most: int) -> DataFrame:
    """At most ``most`` labelled texts, chosen by a hash of their ids. Rows that lack a category's
    label and ids with more than one label row are left out."""
    single = (
        labels.dropna(subset=["doc_id", *categories])
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.max(F.col(c).cast("int")).alias(f"_{i}") for i, c in enumerate(categories)])
        .filter("rows = 1")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    y = F.array(*[f"_{i}" for i in range(len(categories))])
    return documents.select("doc_id", "text").join(single.select("doc_id", y.alias("y")), "doc_id")


def fit_chain(sample: DataFrame, n_categories: int) -> list[Link]:
    """Fit the chain on a bounded sample with ``doc_id``, ``text`` and ``y``, an array of 0 and 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((n_categories + 1, N_FEATURES), np.int64)
        for batch in batches:
            y = np.array(batch["y"].to_pylist(), dtype=np.int64).reshape(batch.num_rows, n_categories)
            for first, _, rows, features in text_features(batch["text"]):
                found[0] += np.bincount(features, minlength=N_FEATURES)
                for c in range(n_categories):
                    found[c + 1] += np.bincount(features[y[first + rows, c] == 1], minlength=N_FEATURES)
        used = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array(found[:, used].T.tolist(), pa.list_(pa.int64()))], names=["feature", "n"]
        )

    sums = [F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(n_categories + 1)]
    counts = sample.select("text", "y").mapInArrow(count, "feature bigint, n array<bigint>").groupBy("feature").agg(*sums)
    n, *positives = sample.agg(F.count(F.lit(1)), *[F.sum(F.col("y")[c]) for c in range(n_categories)]).first()
    rates = [min(max((k or 0) / max(n, 1), 1e-9), 1 - 1e-9) for k in positives]
    chosen = informative(counts, rates, KEPT_FEATURES)
    wanted = np.unique(np.concatenate(chosen)) if chosen else np.empty(0, np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(N_FEATURES, dtype=bool)
        flags[wanted] = True
        for batch in batches:
            for first, count, rows, features in text_features(batch["text"], flags):
                own = np.split(features, np.searchsorted(rows, np.arange(1, count)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, count), batch["y"].slice(first, count), pa.array(own[:count], pa.list_(pa.int64()))],
                    names=["doc_id", "y", "features"],
                )

    key = sample.schema["doc_id"].dataType.simpleString()
    data = sample.mapInArrow(describe, f"doc_id {key}, y array<int>, features array<bigint>").toPandas().sort_values("doc_id")
    y = np.array(data["y"].tolist(), dtype=float).reshape(len(data), n_categories)
    return _fit_links(data["features"].tolist(), y, chosen)


def _fit_links(features: list, y: np.ndarray, chosen: list[np.ndarray]) -> list[Link]:
    n = len(y)
    fold = np.random.default_rng(0).permutation(n) % FOLDS
    flat = np.concatenate([np.asarray(f, dtype=np.int64) for f in features]) if n else np.empty(0, np.int64)
    row = np.repeat(np.arange(n), [len(f) for f in features]) if n else np.empty(0, np.int64)
    earlier, chain = np.zeros((n, 0)), []
    for c, kept in enumerate(chosen):
        x = np.zeros((n, len(kept) + c + 1), dtype=np.float32)
        if len(kept):
            at = np.minimum(np.searchsorted(kept, flat), len(kept) - 1)
            hit = kept[at] == flat
            x[row[hit], at[hit]] = 1
        x[:, len(kept) : len(kept) + c] = earlier
        x[:, -1] = 1
        out_of_fold = np.zeros(n)
        for k in range(FOLDS):
            if (fold == k).any():
                out_of_fold[fold == k] = sigmoid(x[fold == k] @ fit_logistic(x, y[:, c], np.flatnonzero(fold != k)))
        w = fit_logistic(x, y[:, c], np.arange(n))
        chain.append(Link(kept, w[: len(kept)], w[len(kept) : -1], float(w[-1])))
        earlier = np.column_stack([earlier, out_of_fold])
    return chain


def score_chain(documents: DataFrame, chain: list[Link], text: str = "text", into: str = "probabilities") -> DataFrame:
    """``documents`` with the chain's probability for each category, as an array in column ``into``.

    Every word counts. A null or empty text has the probabilities of a text without words. An
    existing column of that name is replaced.
    """
    documents = documents.select(*[c for c in documents.columns if c != into])
    weights = np.zeros((len(chain), N_FEATURES), dtype=np.float32)
    for c, link in enumerate(chain):
        weights[c, link.features] = link.weights
    used = np.flatnonzero((weights != 0).any(axis=0))
    shared = documents.sparkSession.sparkContext.broadcast((used, weights[:, used]))  # KEPT_FEATURES per category at most

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, small = shared.value
        place = np.full(N_FEATURES, -1, dtype=np.int32)
        place[used] = np.arange(len(used))
        for batch in batches:
            for first, count, rows, features in text_features(batch[text], place >= 0):
                at = place[features]
                p = np.zeros((count, len(chain)))
                for c, link in enumerate(chain):
                    words = np.bincount(rows, weights=small[c, at], minlength=count)
                    p[:, c] = sigmoid(words + p[:, :c] @ link.earlier + link.bias)
                part = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(p.tolist(), pa.list_(pa.float64()))], names=[*part.schema.names, into]
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema)
    return documents.mapInArrow(score, f"{fields}`{into}` array<double>")
