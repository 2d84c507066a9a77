"""What the language model's partitions send on follows the tokens, however many partitions there are."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundscope.llm import katz


def test_more_partitions_send_hardly_more_for_the_texts(spark):
    rng = random.Random(6)
    words = [str(n) for n in range(5000)]
    weights = [1 / (n + 1) for n in range(5000)]
    rows = [(i, " ".join(rng.choices(words, weights, k=500)), i % 7 != 2) for i in range(200)]
    texts = spark.createDataFrame(rows, "text_id bigint, text string, learns boolean").coalesce(1)
    none = np.empty(0, np.uint64)
    sent = []
    for partitions in (5, 200):
        dealt = katz._dealt(texts, partitions, none).toArrow()
        size = 0
        for bucket in pc.unique(dealt["bucket"]):
            out = katz._evaluate(dealt.filter(pc.equal(dealt["bucket"], bucket)), none, np.empty(0, np.int64), 1)
            size += pc.sum(pc.binary_length(out.filter(pc.equal(out["kind"], pa.scalar("text")))["packed"])).as_py()
        sent.append(size)
    assert sent[1] < 2 * sent[0], sent
