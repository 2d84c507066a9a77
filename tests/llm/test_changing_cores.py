"""Results stay the same if the cluster changes its number of cores between the passes over a table."""

import random

import pytest
from pyspark.sql import functions as F

from fundscope.llm import katz
from fundscope.llm.threshold_search import top_k


@pytest.fixture()
def documents(spark, scratch):
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choices(["bond", "yield", "fund", "rate", "coupon"], k=rng.randrange(1, 30)))) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6).write.parquet(f"{scratch}/documents")
    return spark.read.parquet(f"{scratch}/documents")


def test_scores_with_changing_cores(spark, documents, monkeypatch):
    name = "spark.sql.leafNodeDefaultParallelism"

    def scores(cores):
        write = katz.materialize

        def more_cores(df, label):
            written = write(df, label)
            spark.conf.set(name, cores)
            return written

        with monkeypatch.context() as m:
            m.setattr(katz, "materialize", more_cores)
            spark.conf.set(name, 2)
            try:
                found = katz.score_texts(documents, F.col("doc_id") % 7 != 2).collect()
            finally:
                spark.conf.unset(name)
        return {r["doc_id"]: (r["n_tokens"], round(r["score"], 6)) for r in found}

    assert scores(8) == scores(2) and len(scores(8)) == 3000


def test_large_components_and_other_lengths(spark):
    rng = random.Random(13)
    rows = [(i, [rng.randrange(-(1 << 20), 1 << 20) + 0.0 for _ in range(5)]) for i in range(60)] + [(60, []), (61, [1.0]), (62, [2.0]), (63, [])]
    found = {}
    for r in top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0, 3).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for i, query in rows:
        if i % 10 == 0:
            scores = [(-sum(int(1024 * a) * int(1024 * b) for a, b in zip(query, v)), j) for j, v in rows if j != i and len(v) == len(query)]
            assert found[i] == [(j, -s) for s, j in sorted(scores)[:3]]
