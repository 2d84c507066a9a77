"""Encoding a large batch of texts holds the words of a small part of it at a time."""

import os
import random
import tracemalloc

import pyarrow as pa

from fundscope.llm.bpe_texts import encoded_batches
from fundscope.llm.word_bpe import Speculative, TextEncoder, Vocabulary


def test_memory_does_not_follow_the_batch():
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = TextEncoder(vocabulary, Speculative(vocabulary))
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=4)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(600)]  # 6 MB
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        counts = [n for part in encoded_batches(encoder, iter([batch]), "text") for n in part["n_tokens"].to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(counts) == len(texts) and min(counts) >= 2000
    assert peak < 40 << 20, peak
