"""A bigram language model with Katz backoff, trained and applied at any size.

A bigram that the training texts hold has its Good-Turing discounted relative frequency. Any
other takes the context's backoff weight times the word's own probability, which is a
discounted frequency again; words never seen share the mass that the discounts free. Each
context keeps one more count for words that may still come, so its backoff weight is never
zero, and the weights make every context's probabilities sum to one.

The counts are tables dealt out by word, and no task or machine holds the model. A partition
has all occurrences of its words with the word before each, so it counts its own bigrams and
knows how often each token and its bigram occur in training. It writes these two counts for
each token, sums per context and the tokens that back off. These meet in joins by context, which
give the weights. Discounts depend on counts over all partitions, so the sums keep small counts
apart until these are known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.packed import PACKED_SUMS, pack_sums, packed_rows, unpack, unpack_sums
from fundscope.llm.words import SPACE_SEPARATED, split_words
from fundscope.session import materialize

DISCOUNTED = 5  # counts up to this are discounted
BUCKET_TEXT_BYTES = 4 << 20  # text whose words one partition holds, about
SLICE_BYTES = 4 << 20  # larger slices repeat fewer words, so less is sent
HOT_SAMPLE = 0.01
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_CONTEXT = np.uint64((1 << 48) - 1)

PACKED = "bucket int, learns boolean, first bigint, n_contexts int, words binary, counts binary, contexts binary, texts binary"
# What a partition of the model sends on, by kind, each as packed sums.
SUMS = "kind string, " + PACKED_SUMS
CONTEXT_SUMS = 2 + 2 * (DISCOUNTED + 1)  # tokens that follow, counts of the frequent ones; small counts


def tokens(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of a slice of texts, the word before it and its text; an end follows every text."""
    token = np.insert(words.hashes, words.offsets[1:], END)
    before = np.insert(words.hashes, words.offsets[:-1], START)
    return token, before, np.repeat(np.arange(len(words.counts)), words.counts + 1)


def _sorted_in(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``of``, or -1."""
    if not len(of):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(of, values), len(of) - 1)
    return np.where(of[at] == values, at, -1)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 with all lowest bytes first, then the next ones; these compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _frequent_words(texts: DataFrame, n_buckets: int) -> dict[int, int]:
    """Words that are too frequent for one partition, with their exact training counts, and under
    0 the number of training tokens. A sample proposes the words; it has no part in the counts."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], SPACE_SEPARATED, slice_bytes=SLICE_BYTES):
                found, n = np.unique(tokens(words)[0], return_counts=True)
                often = n > n.sum() / (8 * n_buckets)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

    share = texts.sample(HOT_SAMPLE, seed=3).select("text").mapInArrow(propose, "word bigint, n bigint")
    top = share.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(8 * n_buckets).collect()
    often = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(often) + 1, np.int64)
        for batch in batches:
            for words in split_words(batch["text"], SPACE_SEPARATED, slice_bytes=SLICE_BYTES):
                token = tokens(words)[0]
                total += len(token)
                held += np.bincount(_sorted_in(token, often) + 1, minlength=len(held))
        values = np.append(often.view(np.int64), 0)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.append(held[1:], total))], names=["word", "n"])

    rows = texts.filter("learns").select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}


def _dealt(texts: DataFrame, n_buckets: int, often: np.ndarray) -> DataFrame:
    """All tokens with their contexts and texts, packed by partition of the model."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", 1)
        for batch in batches:
            learns, ids = batch["learns"].to_numpy(zero_copy_only=False), batch["text_id"].to_numpy()
            for words in split_words(batch["text"], SPACE_SEPARATED, slice_bytes=SLICE_BYTES):
                token, before, text = tokens(words)
                own = learns[words.first_row : words.first_row + len(words.counts)][text]
                # A frequent word's occurrences are spread by the word before.
                by = np.where(_sorted_in(token, often) >= 0, before, token)
                part = (by >> np.uint64(20)) % np.uint64(n_buckets) * np.uint64(2) + own
                order = np.lexsort((token, part))
                edges = np.searchsorted(part[order], np.arange(2 * n_buckets + 1))
                rows = []
                for p in np.flatnonzero(np.diff(edges)):
                    at = order[edges[p] : edges[p + 1]]
                    word, n = np.unique(token[at], return_counts=True)
                    # The distinct contexts, and each token's place among them.
                    context, place = np.unique(before[at] & _CONTEXT, return_inverse=True)
                    packed = context.astype("<u4").tobytes() + (context >> np.uint64(32)).astype("<u2").tobytes() + _planes(place)
                    rows.append(
                        (int(p) // 2, bool(p % 2), int(ids[words.first_row]), len(context), word.tobytes(), n.astype("<u4").tobytes())
                        + tuple(zstd.compress(x, asbytes=True) for x in (packed, _planes(text[at])))
                    )
                kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=[f.split()[0] for f in PACKED.split(", ")]
                )

    return texts.select("text_id", "text", "learns").mapInArrow(deal, PACKED)


def _unpacked(table: pa.Table):
    zstd = pa.Codec("zstd", 1)
    parts = [[], [], [], []]
    for row in table.to_pylist():
        n = np.frombuffer(row["counts"], "<u4")
        total, distinct = int(n.sum()), row["n_contexts"]
        packed = zstd.decompress(row["contexts"], 6 * distinct + 4 * total, asbytes=True)
        low, high = np.frombuffer(packed, "<u4", distinct), np.frombuffer(packed, "<u2", distinct, 4 * distinct)
        context = low | high.astype(np.uint64) << np.uint64(32)
        parts[0].append(np.repeat(np.frombuffer(row["words"], np.uint64), n))
        parts[1].append(context[_from_planes(packed[6 * distinct :])])
        parts[2].append(_from_planes(zstd.decompress(row["texts"], 4 * total, asbytes=True)) + np.int64(row["first"]))
        parts[3].append(np.full(total, row["learns"]))
    return [np.concatenate(p) for p in parts]


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and each value's number among them."""
    order = np.argsort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[order][1:] != values[order][:-1]
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[order][new], number


def _small_counts(group: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups, how many of ``counts`` are 1, 2, ... up to one more than is discounted."""
    return np.column_stack([np.bincount(group[counts == r], minlength=n) for r in range(1, DISCOUNTED + 2)])


def _evaluate(table: pa.Table, often: np.ndarray, often_counts: np.ndarray, parts: int) -> pa.Table:
    """Evaluate a partition of the model."""
    pa.default_memory_pool().release_unused()  # what the worker's last partition needed
    word, context, text, learns = _unpacked(table)
    words, of_word = _grouped(word)
    in_training = np.bincount(of_word[learns], minlength=len(words))
    at = _sorted_in(words, often)
    in_training = np.where(at >= 0, often_counts[np.maximum(at, 0)] if len(often) else 0, in_training)
    pairs, of_pair = _grouped(word * np.uint64(0x9E3779B97F4A7C15) + context)
    seen = np.bincount(of_pair[learns], minlength=len(pairs))
    c, r = in_training[of_word], seen[of_pair]
    out = []

    def send(kind, ids, *values, to=parts):
        rows = pack_sums(np.ascontiguousarray(ids).view(np.int64), np.column_stack(values), to)
        out.append(pa.table([pa.array([kind] * rows.num_rows, pa.string()), *rows.columns], names=["kind", *rows.schema.names]))

    # Tokens: their own counts and their bigrams'. Sums would be larger, as few words of a text are in the same partition.
    send("text", text, c, r)
    novel = r == 0
    # Contexts: how often their words follow, and how frequent these words are themselves.
    first = np.full(len(pairs), -1)
    first[of_pair] = np.arange(len(of_pair))
    first = first[seen > 0]
    contexts, of_context = _grouped(context[first])
    size, follow, frequent = len(contexts), r[first], c[first]
    tallies = [np.bincount(of_context, follow, size), np.bincount(of_context, np.where(frequent > DISCOUNTED, frequent, 0), size)]
    send("context", contexts, *tallies, _small_counts(of_context, follow, size), _small_counts(of_context, frequent, size))
    # Tokens that back off, to be completed with their context's weight.
    send("backoff", context[novel], text[novel])
    # Counts of counts. Frequent words are counted once, elsewhere.
    own = np.where(at >= 0, 0, in_training)
    zero = np.zeros(len(own), np.int64)
    send("all", zero[:1], [(own > 0).sum()], _small_counts(np.zeros(len(seen), np.int64), seen, 1), _small_counts(zero, own, 1), to=1)
    return pa.concat_tables(out)


def _text_sums(text: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, from its tokens' and bigrams' counts in training: known tokens, the base score's logarithms, those of
    the counts in the model's fractions, tokens that back off and unknown ones; small counts of bigrams and of tokens that back off."""
    texts, of_text = _grouped(text)
    size = len(texts)
    c, r = counts[:, 0], counts[:, 1]
    known = c > 0
    backed = (r == 0) & known
    logs = np.log10(np.maximum(np.where(r == 0, c, r), 1))
    sums = [np.bincount(of_text[known], minlength=size), np.bincount(of_text, np.log10(c + 1), size), np.bincount(of_text, logs, size)]
    sums += [np.bincount(of_text[backed], minlength=size), np.bincount(of_text[~known], minlength=size)]
    return texts, np.column_stack([*sums, _small_counts(of_text, r, size), _small_counts(of_text[backed], c[backed], size)])


def discounts(counts_of_counts: list[int]) -> list[float]:
    """The factor for each count from 1: Good-Turing's where the counts of counts allow it, else
    that of a constant discount."""
    n = counts_of_counts
    k = len(n) - 1
    if all(n):
        spare = (k + 1) * n[k] / n[0]
        if spare < 1:
            d = [((r + 1) * n[r] / (r * n[r - 1]) - spare) / (1 - spare) for r in range(1, k + 1)]
            if all(0 < x < 1 for x in d):
                return d
    constant = (n[0] + 1) / (n[0] + 2 * n[1] + 2)
    return [1 - constant / r for r in range(1, k + 1)]


@contextmanager
def same_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this, tables are read in the same partitions each time, even if the number of cores changes.
    Row numbers of one pass then hold in the next."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def score_texts(documents: DataFrame, learns: Column, key: str = "doc_id") -> DataFrame:
    """Score every text with a model learned from the rows where ``learns`` holds.

    Returns ``key``, ``learns``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both
    log10 probabilities. A null or empty text is an end alone. Without any training text,
    every token is unknown. A null ``learns`` counts as false; rows may repeat.

    ``documents`` is read several times and its rows are numbered by their place, so it should be a
    stored table, as it is or filtered.
    """
    with same_partitions(documents.sparkSession):
        return _score_texts(documents, learns, key)


def _score_texts(documents: DataFrame, learns: Column, key: str) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(
        key, "text", F.coalesce(learns, F.lit(False)).alias("learns"), F.monotonically_increasing_id().alias("text_id")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TEXT_BYTES + 1))
    frequent = _frequent_words(texts, n_buckets)
    n = frequent.pop(0, 0)
    often = np.sort(np.array(list(frequent), np.int64).view(np.uint64))
    often_counts = np.array([frequent[w] for w in often.view(np.int64).tolist()], np.int64)

    parts = n_buckets // 4 + 1
    sums = _dealt(texts, n_buckets, often).groupBy("bucket").applyInArrow(lambda table: _evaluate(table, often, often_counts, parts), SUMS)
    sums = materialize(sums, "katz-sums")
    small = DISCOUNTED + 1

    def add_up(table: pa.Table) -> pa.Table:
        return pa.table({"n": unpack_sums(packed_rows(table), 1 + 2 * small)[1].tolist()})

    whole = sums.filter("kind = 'all'").groupBy("part").applyInArrow(add_up, "n array<double>").first()
    whole = [int(x) for x in whole["n"]] if whole else [0] * (1 + 2 * small)
    size = whole[0] + int((often_counts > 0).sum())
    pair, word = discounts(whole[1 : 1 + small]), discounts(whole[1 + small :])

    # What the discounts leave is for unknown words, and never nothing.
    freed = sum((1 - d) * r * m for r, (d, m) in enumerate(zip(word, whole[1 + small :]), 1)) / n if n else 1.0
    unknown = max(freed, 1 / (n + 1))
    scale = (1 - unknown) / (1 - freed) / n if freed < 1 else 1.0
    counts = np.arange(1, DISCOUNTED + 1)
    pair_factors, word_factors = np.array(pair), np.array(word)

    def weigh(table: pa.Table) -> pa.Table:
        """Contexts' backoff weights, summed up for the texts whose tokens back off."""
        kinds = table["kind"].combine_chunks()
        contexts, tally = unpack_sums(packed_rows(table.filter(pc.equal(kinds, "context"))), CONTEXT_SUMS)
        asked, text = unpack(packed_rows(table.filter(pc.equal(kinds, "backoff"))), 1)
        total = tally[:, 0]
        kept = total - tally[:, 2 : 2 + DISCOUNTED] @ ((1 - pair_factors) * counts)
        covered = (tally[:, 1] + tally[:, 2 + small : 2 + small + DISCOUNTED] @ (word_factors * counts)) * scale
        weight = np.log10((1 - kept / (total + 1)) / (1 - covered)) + np.log10(total + 1)
        at = _sorted_in(asked, contexts)  # a context without training tokens leaves the word's own probability
        texts_, of_text = _grouped(text[at >= 0, 0].astype(np.int64))
        rows = pack_sums(texts_, np.bincount(of_text, weight[at[at >= 0]], len(texts_))[:, None], parts)
        return pa.table([pa.array(["weight"] * rows.num_rows, pa.string()), *rows.columns], names=["kind", *rows.schema.names])

    def finish(table: pa.Table) -> pa.Table:
        kinds = table["kind"].combine_chunks()
        ids, tally = unpack_sums(packed_rows(table.filter(pc.equal(kinds, "text"))), 2, _text_sums)
        backed, weight = unpack_sums(packed_rows(table.filter(pc.equal(kinds, "weight"))), 1)
        # Every token but the end is the next one's context, and the start is as frequent as the end.
        score = tally[:, 2] - tally[:, 1] + tally[:, 3] * math.log10(scale) + tally[:, 4] * math.log10(unknown)
        score += tally[:, 5 : 5 + DISCOUNTED] @ np.log10(pair_factors) + tally[:, 5 + small : 5 + small + DISCOUNTED] @ np.log10(word_factors)
        score[np.searchsorted(ids, backed)] += weight[:, 0]
        return pa.table({"id": ids, "n_known": tally[:, 0].astype(np.int64), "_base": tally[:, 1], "_score": score})

    weights = sums.filter("kind IN ('context', 'backoff')").groupBy("part").applyInArrow(weigh, SUMS)
    scores = sums.filter("kind = 'text'").unionByName(weights).groupBy("part")
    scores = scores.applyInArrow(finish, "id bigint, n_known bigint, _base double, _score double")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], SPACE_SEPARATED, slice_bytes=SLICE_BYTES):
                part = batch.select([key, "learns", "text_id"]).slice(words.first_row, len(words.counts))
                yield part.append_column("n_tokens", pa.array(words.counts + 1, pa.int64()))

    kind = texts.schema[key].dataType.simpleString()
    rows = materialize(texts.mapInArrow(lengths, f"{key} {kind}, learns boolean, text_id bigint, n_tokens bigint"), "text-lengths")
    return rows.join(scores, rows["text_id"] == scores["id"]).select(
        key,
        "learns",
        "n_tokens",
        "n_known",
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("_base") - F.col("n_tokens") * math.log10(n + size + 1)).alias("base_score"),
        F.col("_score").alias("score"),
    )
