"""Word-count jobs over ``documents.text``: batch counts, running counts per token,
count windows per word and space-split token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens, words
from tidewater.operators import windows
from tidewater.sources.files import text_scan, text_sink
from tidewater.sources.tables import read_table, spread_rows


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word; partial counts per task before the shuffle."""
    return (spread_rows(texts.select(text_col)).select(F.explode(words(F.col(text_col))).alias("word"))
                 .groupBy("word").count())


def word_count_files(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Batch word count from text files (read line by line) written as 'word,count' lines."""
    counts = word_counts(text_scan(spark, text_path), "value")
    text_sink(counts, out_path, cols=["word", "count"])
    return counts


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each lower-cased word over all documents."""
    return word_counts(read_table(spark, data_dir, "documents"))


WORD_COUNT_BATCH_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""


def document_tokens(docs: DataFrame) -> DataFrame:
    """``(doc_id, position, word)`` for every token, position 0-based among the document's
    non-empty tokens."""
    return spread_rows(docs.select("doc_id", "text")).select(
        "doc_id", F.posexplode(words(F.col("text"))).alias("position", "word"))


def running_word_counts(docs: DataFrame, doc_bucket: int = 1 << 12) -> DataFrame:
    """For each token, the word's total so far in (doc_id, position) order.

    A running count per word, cut into document-id buckets: tokens are shuffled once by
    (word, bucket), each bucket is counted in its own task and shifted by the word's count
    in earlier buckets (a table with one row per word and bucket). Texts are split only once:
    both counts ask for the same columns, so Spark uses one shuffle for the two.
    """
    bucket, offset = F.floor(F.col("doc_id") / doc_bucket), F.coalesce(F.pmod("doc_id", F.lit(doc_bucket)), F.lit(0))
    tokens = document_tokens(docs).select("word", bucket.alias("bucket"), (F.shiftleft(offset.cast("long"), 32) + F.col("position")).alias("at"))
    tokens = tokens.repartition("word", "bucket")
    local = tokens.withColumn("nth", F.row_number().over(Window.partitionBy("word", "bucket").orderBy("at")))
    before = F.sum("n").over(Window.partitionBy("word").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    # Every place is 0 or more; the condition makes this count read the same columns as the other.
    totals = tokens.groupBy("word", "bucket").agg(F.count_if(F.col("at") >= 0).alias("n"))
    return local.join(totals.select("word", "bucket", before.alias("before")), ["word", "bucket"], "left").select(
        (F.col("bucket") * doc_bucket + F.shiftright("at", 32)).alias("doc_id"), F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("position"),
        "word", (F.col("nth") + F.coalesce("before", F.lit(0))).cast("bigint").alias("running_count"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, the running count of its word."""
    return running_word_counts(read_table(spark, data_dir, "documents"))


_TOKENS_SQL = """
  t AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda w: w <> '') AS ws
        FROM documents WHERE text IS NOT NULL),
  k AS (SELECT doc_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word FROM t)"""

WORD_COUNT_RUNNING_SQL = f"""
WITH {_TOKENS_SQL}
SELECT doc_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, position) AS running_count FROM k
"""


def word_count_windows(docs: DataFrame, size: int = 10, slide: int = 5) -> DataFrame:
    """Count windows per word: at every ``slide``-th occurrence, the occurrences among the
    word's last ``size``.

    Which occurrences fire (the multiples of ``slide`` up to the word's total) and how
    many of the last ``size`` they see (``min(n, size)``) depend only on the total, not on
    where the tokens are, so this is the batch word count followed by an explode.
    """
    totals = word_counts(docs).select("word", F.lit(0).alias("prefix"), F.col("count").alias("n"))
    return windows.count_window_every(totals, ["word"], "prefix", "n", size, slide).select(
        "word", "occurrence", "count")


def word_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every 5th occurrence of a word, its count among its last 10."""
    return word_count_windows(read_table(spark, data_dir, "documents"))


WORD_COUNT_WINDOW_SQL = f"""
WITH {_TOKENS_SQL},
n AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY doc_id, position) AS occurrence FROM k)
SELECT word, occurrence, least(occurrence, 10) AS count FROM n WHERE occurrence % 5 = 0
"""


def space_token_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each token split on single spaces (case and punctuation kept)."""
    return (spread_rows(texts.select(text_col)).select(F.explode(space_tokens(F.col(text_col))).alias("token"))
                 .groupBy("token").count())


def word_count_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of space-split tokens over all documents."""
    return space_token_counts(read_table(spark, data_dir, "documents"))


WORD_COUNT_SPACES_SQL = """
WITH b AS (SELECT text, regexp_replace(text, ' +$', '') AS body FROM documents WHERE text IS NOT NULL),
t AS (SELECT unnest(string_split(body, ' ')) AS token FROM b WHERE body <> '' OR text = '')
SELECT token, count(*) AS count FROM t GROUP BY token
"""
