"""Ready jobs over a folder of text tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.benchmark_overlap import benchmark_passages
from fundscope.llm.bpe_texts import token_digests
from fundscope.llm.centroid_tree import cluster_report, cluster_vectors
from fundscope.llm.harmonic_packing import pack_documents
from fundscope.llm.katz import score_texts
from fundscope.llm.main_text import extract_main_text
from fundscope.llm.ngram_jaccard import similar_components
from fundscope.llm.secret_scan import scan_secrets
from fundscope.llm.sharding import shard_by_size
from fundscope.llm.threshold_search import top_k
from fundscope.llm.token_files import file_digests, write_token_files
from fundscope.llm.toxicity import SAMPLE_ROWS, fit_chain, labelled_sample, score_chain
from fundscope.session import new_run_dir
from fundscope.sources.tables import read_table

N_SHARDS = 40
END_ID = 2
SEQUENCE_IDS, SEQUENCE_END_ID = 2048, 1
N_CLUSTERS, CLUSTER_ROUNDS = 40, 5
TOXIC_FROM = 0.3  # probability from which a document counts as toxic


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, in order of their ids."""
    text = F.col("text")
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("n_bytes"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = shard_by_size(records, "doc_id", F.col("n_bytes"), N_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token-id files, read them back and report each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), vocabulary_path(), path, END_ID)
    return file_digests(spark, path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return top_k(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def secret_report(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each kind, and where. Given the ledger of earlier runs,
    only texts that it lacks are scanned."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(documents, ledger_path or new_run_dir(spark, "secret-ledger"))

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, of which items, and each item's longest match."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.item", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "matches",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_chain(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with the chain's probabilities of low quality and, given that, of toxicity."""
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    sample = labelled_sample(documents, categories, ["low_quality", "toxic"], SAMPLE_ROWS)
    return score_chain(documents, fit_chain(sample, 2))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and the verdict."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_chain(documents, read_table(spark, tables_dir, "labels"))
    low, toxic = F.col("probabilities")[0], F.col("probabilities")[1]
    return scored.select("doc_id", low.alias("low_quality"), toxic.alias("toxicity"), (toxic >= TOXIC_FROM).alias("toxic"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of documents that share most of their word runs."""
    return similar_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model of six sevenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), *columns)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, how far from the centroid it lies, and how tight the clusters are."""
    return cluster_report(*cluster_vectors(read_table(spark, tables_dir, "embeddings"), N_CLUSTERS, CLUSTER_ROUNDS))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every document lies in training sequences of 2,048 ids."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(documents, vocabulary_path(), SEQUENCE_IDS, SEQUENCE_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
