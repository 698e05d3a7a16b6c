"""The operators applied to the tables of a data folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (exact_dedup, hard_negatives, mixing, passages, piece_dropout, quality, simhash,
                           source_audit, token_shards, toxicity, url_rules, vector_search, warc)
from tidewater.llm.common import shared_folder
from tidewater.llm.labelled import fold
from tidewater.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding by integer inner product."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.top_k(rows, F.col("id") % 50 == 0, 5, scale=256).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    documents, spans = mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    taken = spans.groupBy("key").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, then read where each document lies in them."""
    path = f"{shared_folder(spark)}/token-shards-{os.urandom(8).hex()}"
    token_shards.write_token_shards(_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_shards.read_token_shards(spark, path)


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a quarter of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return _judged(quality.score_quality(docs, model), held_out)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every crawled page's URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as part of passages that repeat in the corpus."""
    found = passages.remove_repeats(_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", exact_dedup.text_digest(F.col("kept_text")).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids under merge dropout, and the digest of the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    found = piece_dropout.decode_pieces(piece_dropout.encode_pieces(_table(spark, folder, "documents"), model), model)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic; a third of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return _judged(toxicity.score_toxicity(docs, model), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every crawled page to WARC archives, then read back what each record holds."""
    path = f"{shared_folder(spark)}/warc-{os.urandom(8).hex()}"
    warc.write_warc(_table(spark, folder, "pages"), path)
    page = lambda name: F.expr(f"try_cast(split({name}, ':')[2] AS long)")
    return warc.read_warc(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                              page("refers_to").alias("refers_to"))


def hard_negatives_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th embedding. The labels of every 7th row move on by one, which gives
    each label some rows that lie among those of another."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(rows, F.col("id") % 50 == 0)


def differing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.source_divergence(_table(spark, folder, "documents"), least=30, top=50)
