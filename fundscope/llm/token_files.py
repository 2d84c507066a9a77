"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

An id is replaced by its rank in the collection's id counts, so frequent ids are small
numbers. A number takes one to four bytes; two bits say how many, and these control bits
stand apart from the data, four ids to a byte. A reader looks the lengths of four ids up in
a table by their control byte, so it decodes with array operations alone.

The files are Parquet, which every store that Spark reads can hold: one row per document in
ascending order of its id, with the control bytes and the data bytes in two binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.word_bpe import ENCODED_BYTES, Library, share_vocabulary, text_encoder, text_slices
from fundscope.llm.words import text_bytes
from fundscope.session import materialize

# By control byte: the lengths of its four numbers.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
TARGET_FILE_TOKENS = 50_000_000


def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number's control bits stand if every document starts a new control byte, and
    where each document's control bytes end."""
    ends = np.cumsum(-(-counts // 4))
    before = 4 * (ends - -(-counts // 4)) - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(before, counts), ends


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of the parts of ``data`` that end at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(pa.binary())


def _flat(column: pa.Array) -> np.ndarray:
    """The bytes of all values of a binary column, one after the other."""
    starts, data = text_bytes(column)
    return data[starts[0] : starts[-1]]


def pack(numbers: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of documents with so many unsigned 32-bit numbers each."""
    numbers = np.ascontiguousarray(numbers, dtype="<u4")
    lengths = 1 + (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    places, control_ends = _places(counts)
    quads = np.zeros((int(control_ends[-1]) if len(counts) else 0, 4), dtype=np.uint8)
    quads.reshape(-1)[places] = lengths - 1
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[np.cumsum(counts)]
    return _binary(control, control_ends), _binary(data, data_ends)


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    lengths = LENGTHS[_flat(control)].reshape(-1)[_places(counts)[0]]
    out = np.zeros((len(lengths), 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = _flat(data)
    return out.view("<u4").reshape(-1)


def _token_ids(documents: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    name = share_vocabulary(documents.sparkSession, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(name, Library)
        small = encoder.v.size <= 1 << 16
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                ids, counts = encoder.encode(part["text"].to_pylist())
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u2" if small else "<u4")
                blobs = _binary(ids.view(np.uint8), (ends + np.arange(1, len(ends) + 1)) * ids.itemsize)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts + 1, pa.int64()), blobs], names=["doc_id", "n_tokens", "ids"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, n_tokens bigint, ids binary")


def _raw(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows and each row's number of ids."""
    counts, data = rows["n_tokens"].to_numpy(), _flat(rows["ids"])
    return data.view(f"<u{len(data) // counts.sum()}"), counts


def id_ranks(tokens: DataFrame) -> np.ndarray:
    """Ids by falling count over all documents, ties by id. As long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for rows in text_slices(batch, "ids"):
                seen = np.bincount(_raw(rows)[0], minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "id").collect()
    return np.array([r["id"] for r in rows], dtype=np.uint32)


def write_token_files(documents: DataFrame, vocabulary_path: str, path: str, end_id: int) -> None:
    """Encode every text of ``documents`` (``doc_id``, ``text``), append ``end_id`` to each and
    write the files under ``path``: ``tokens`` in ascending ``doc_id`` order and ``ranks``.

    A null text counts as empty. Documents that share an id stand together in any order; a
    null id comes first.
    """
    spark = documents.sparkSession
    tokens = materialize(_token_ids(documents, vocabulary_path, end_id), "token-ids")
    by_rank = id_ranks(tokens)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(rank_of)  # as long as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0  # ids of the file's earlier documents
        for batch in batches:
            for rows in text_slices(batch, "ids"):
                ids, counts = _raw(rows)
                ends = before + np.cumsum(counts)
                columns = [rows["doc_id"], rows["n_tokens"], *pack(shared.value[ids], counts), pa.array(ends - counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "control", "data", "offset"])
                before = int(ends[-1])

    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    key = tokens.schema["doc_id"].dataType.simpleString()
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TARGET_FILE_TOKENS + 1)
    (
        tokens.withColumn("tie", F.monotonically_increasing_id())  # spreads documents that share an id
        .repartitionByRange(files, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "n_tokens", "ids")
        .mapInArrow(encode, f"doc_id {key}, n_tokens bigint, control binary, data binary, offset bigint")
        .withColumn("file", F.spark_partition_id())
        .write.parquet(f"{path}/tokens")
    )
    ranks = [(i, int(token)) for i, token in enumerate(by_rank)]
    spark.createDataFrame(ranks, "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: its place, its number of ids and their CRC-32."""
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit numbers."""
    rows = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r["id"] for r in rows], dtype="<u4"))
    files = spark.read.parquet(f"{path}/tokens")

    # Documents stand in order within a file; what precedes a whole file is one number for each file.
    sizes = files.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    starts = spark.createDataFrame([(r["file"], n) for r, n in zip(sizes, before)], "file int, before bigint")
    files = files.join(F.broadcast(starts), "file").withColumn("start", F.col("before") + F.col("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "data"):
                counts = rows["n_tokens"].to_numpy()
                ids = shared.value[unpack(rows["control"], rows["data"], counts)]
                columns = [rows["doc_id"], rows["start"], rows["n_tokens"], _binary(ids.view(np.uint8), 4 * np.cumsum(counts))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    key = files.schema["doc_id"].dataType.simpleString()
    return files.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(decode, f"doc_id {key}, start bigint, n_tokens bigint, ids binary")
