"""Exact duplicates against a plain grouping, with and without earlier batches."""

import hashlib
import random

import numpy as np

from tests.llm.helpers import documents, odd_texts
from tidewater.llm import exact_dedup


def _plain(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {(i, hashlib.sha256((t or "").encode()).hexdigest(), max(groups[t or ""]), len(groups[t or ""])) for i, t in rows}


def test_groups_match_plain_grouping(spark):
    texts = odd_texts(random.Random(1))
    found = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == _plain(list(enumerate(texts)))


def test_history_decides_for_known_texts_and_new_ones_group_apart(spark):
    old = documents(spark, ["x", "y", None]).selectExpr("doc_id", f"unhex(sha2(coalesce(text, ''), 256)) digest")
    index = exact_dedup.build_index(old.selectExpr("digest", "doc_id keep_id", "1L group_size"))
    new = spark.createDataFrame([(10, "x"), (11, "z"), (12, "z"), (13, ""), (14, "w")], "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(new, index).collect()}
    assert found == {10: 0, 11: 12, 12: 12, 13: 2, 14: 14}


def test_an_index_holds_under_another_number_of_shuffle_partitions(spark):
    texts = [str(i) for i in range(50)]
    old = documents(spark, texts).selectExpr("unhex(sha2(text, 256)) digest", "doc_id keep_id", "1L group_size")
    index, before = exact_dedup.build_index(old), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        found = exact_dedup.exact_duplicates(documents(spark, texts).selectExpr("doc_id + 100 doc_id", "text"), index).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.keep_id for r in found} == {i + 100: i for i in range(50)}


def test_hash_is_minimal_and_perfect():
    digests = np.frombuffer(random.Random(2).randbytes(32 * 5000), np.uint8).reshape(-1, 32)
    levels = exact_dedup.build_hash(digests)
    assert sorted(exact_dedup.look_up(levels, digests).tolist()) == list(range(5000))


def test_copies_of_a_hot_bucket_answer_alike(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "REQUESTS", 10)
    texts = ["same"] * 300 + [str(i) for i in range(50)]
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()} == _plain(list(enumerate(texts)))


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0
