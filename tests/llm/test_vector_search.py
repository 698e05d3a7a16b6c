"""Top-k search against scoring all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_search


def test_scores_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, 0.0, rng.uniform(-1, 1)]) for _ in range(12)]) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 240)]  # ties
    bad = [(300, None), (301, [1.0, None]), (302, [math.nan] * 12), (303, [math.inf] * 12), (None, [1.0] * 12)]
    rows += [(305, [0.5]), (310, [])]  # missing components count as 0
    table = spark.createDataFrame(rows + bad, "id long, vector array<double>")
    found = {}
    for r in vector_search.top_k(table, F.col("id") % 5 == 0, 4).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    assert set(found) == {i for i in whole if i % 5 == 0}
    for query, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:4]
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_fewer_partners_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, vector array<float>")
    assert [tuple(r) for r in vector_search.top_k(table, F.col("id") == 0, 5).collect()] == [(0, 1, 1, 512 * 256)]
    assert vector_search.top_k(table.limit(0), F.lit(True), 5).count() == 0


def test_large_components_are_exact(spark):
    table = spark.createDataFrame([(0, [200000.0, 3.0]), (1, [150000.0, -1e9]), (2, [1e8, 0.0])], "id long, vector array<double>")
    found = {r.id: r.score for r in vector_search.top_k(table, F.col("id") == 0, 5).collect()}
    assert found == {1: 65536 * (200000 * 150000 - 3 * 10 ** 9), 2: 65536 * 200000 * 10 ** 8}


def test_repeated_ids_and_other_columns(spark):
    table = spark.createDataFrame([(0, [1.0], 7), (1, [2.0], 7), (1, [3.0], 8)], "id long, vector array<double>, score long")
    assert [tuple(r) for r in vector_search.top_k(table, F.col("id") == 0, 5).collect()] == [(0, 1, 1, 768 * 256)]


def test_scores_beyond_64_bits_fail(spark):
    table = spark.createDataFrame([(0, [1e14]), (1, [1e14])], "id long, vector array<double>")
    with pytest.raises(Exception, match="fit 64 bits"):
        vector_search.top_k(table, F.col("id") == 0, 5).collect()
