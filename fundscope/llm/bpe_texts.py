"""Encoding texts to token ids and decoding them again, over whole tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.word_bpe import ENCODED_BYTES, Speculative, TextEncoder, Vocabulary, share_vocabulary, text_encoder, text_slices


def decode(vocabulary: Vocabulary, ids) -> str:
    """Token texts joined by a space, as the library decodes a file without a decoder."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids))


def encoded_batches(encoder: TextEncoder, batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``ids``, ``n_tokens`` and ``decoded``, in parts that keep memory bounded."""
    for batch in batches:
        for part in text_slices(batch, text, ENCODED_BYTES):
            ids, counts = encoder.encode(part[text].to_pylist())
            ends = np.cumsum(counts)
            blobs = [ids[e - n : e] for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns,
                    pa.array([b.astype("<u4").tobytes() for b in blobs], pa.binary()),
                    pa.array(counts, pa.int64()),
                    pa.array([decode(encoder.v, b) for b in blobs], pa.string()),
                ],
                names=[*part.schema.names, "ids", "n_tokens", "decoded"],
            )


def encode_texts(documents: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``ids``, the token ids of the whole text as little-endian unsigned
    32-bit numbers, ``n_tokens``, and ``decoded``, the text that these ids give back.

    A null or empty text has no ids. Existing columns of these names are replaced. The ids
    equal those of the tokenizers library without added special tokens.
    """
    documents = documents.select(*[c for c in documents.columns if c not in ("ids", "n_tokens", "decoded")])
    name = share_vocabulary(documents.sparkSession, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(text_encoder(name, Speculative), batches, text)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(encode, f"{fields}, ids binary, n_tokens bigint, decoded string")


def token_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of the ids and of the decoded text."""
    encoded = encode_texts(documents.select("doc_id", "text"), vocabulary_path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
