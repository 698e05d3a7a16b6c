"""From raw documents to token ids: five stages, each written as Parquet and read by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, mixing, piece_dropout, quality, simhash
from tidewater.llm.common import shared_folder
from tidewater.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from tidewater.sources.tables import table_path

#: Documents less likely good than this go. Few good documents score lower, and few bad ones higher.
LEAST_QUALITY = 0.7


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text digest ``chosen`` (keep_doc, keep_text) names, one of
    those that repeat both. All columns stay, whatever their names."""
    rows = docs.select(F.col("doc_id").cast("long").alias("keep_doc"), exact_dedup.text_digest(F.col("text")).alias("keep_text"),
                       F.struct("*").alias("row"))
    match = [rows.keep_doc.eqNullSafe(chosen.keep_doc), rows.keep_text == chosen.keep_text]
    return rows.join(chosen, match, "left_semi").dropDuplicates(["keep_doc", "keep_text"]).select("row.*")


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rejects. Without
    labels of both kinds it can't tell them apart, and all stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality.fit_quality(docs, labels, F.lit(True))
    return quality.keep_good(docs, model, LEAST_QUALITY) if model.slope else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    found = exact_dedup.exact_duplicates(docs).where("doc_id <=> keep_id")
    return _keep(docs, found.select(F.col("doc_id").alias("keep_doc"), F.col("text_sha256").alias("keep_text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, words=4, distance=4).where("doc_id <=> component_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("keep_doc"))
    return rows.join(found, rows.keep_doc.eqNullSafe(found.doc_id), "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source near its target share, in passes over its documents."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, segmented with merge dropout. A document that the mix repeats, whole
    or in part, is segmented anew each time: by its text, and the number of the copy."""
    number = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    rows = docs.select("doc_id", "text", F.xxhash64("text", number).alias("copy"))
    return piece_dropout.encode_pieces(rows, tokenizer_path("piece_bpe_32k.model"), copy=F.col("copy"))


STAGES = [
    ("quality classifier", drop_bad_text),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents. Each stage's result is kept in a new folder below
    the shared checkpoint folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
