"""Hard-negative mining against scoring all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives, queries


def _all_pairs(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    whole = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v in rows}
    out = []
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, (l, w) in whole.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and low * -p <= 100 * -r[0] <= high * -p][:negatives]
            out += [(a, i, n, r[1], -p, -r[0]) for n, r in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 9)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 31)
    rng = random.Random(8)
    draw = lambda: [rng.choice([0.0, 0.25, rng.uniform(-0.3, 1)]) for _ in range(5)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), draw()) for i in range(-60, 200)]
    rows += [(i, i % 3, rows[7][2]) for i in range(200, 230)] + [(i, i % 2, [0.0] * 5) for i in range(230, 240)]  # ties, and scores of 0
    rows += [(240, 1, [-1.0] * 5), (245, 9, [1.0] * 5), (250, 1, []), (255, 0, [1.0])]  # 245: the only one of its label
    odd = [(None, 1, [1.0] * 5), (300, None, [1.0] * 5), (305, 1, None), (310, 1, [1.0, None]), (315, 1, [math.nan] * 5), (320, 1, [math.inf])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:40]], "id long, label int, vector array<double>, anchor string")
    found = sorted(map(tuple, hard_negatives.mine(table, F.col("id") % 5 == 0).collect()))
    expected = _all_pairs(rows, lambda i: i % 5 == 0)
    assert found == expected and len(found) > 300
    assert any(r[4] == 0 for r in found) and not any(r[0] == 245 for r in found)


def test_one_label_and_no_rows(spark):
    table = spark.createDataFrame([(i, 1, [1.0]) for i in range(9)], "id long, label int, vector array<float>")
    assert hard_negatives.mine(table, F.lit(True)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, 0, [200_000.5, 3.0]), (1, 0, [150_000.25, 1.0]), (2, 1, [100_000.0, 7.0]), (3, 1, [4e6, 0.0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("id") == 0).collect())) == _all_pairs(rows, lambda i: i == 0)
    with pytest.raises(OverflowError):
        hard_negatives.inner_products(np.array([[1 << 40]]), np.array([[1 << 40]]))


def test_keys_sort_in_reading_order():
    keys = [(a, s, n, i) for a in (-5, 0, 7) for s in (9, 0, -3) for n in (False, True) for i in (-1, 4, 1 << 40)]
    packed = [hard_negatives.pack_key(*k) for k in keys]
    assert packed == sorted(packed) and [hard_negatives.unpack_key(k) for k in packed] == keys


def test_query_matches_all_pairs(spark, sf001):
    found = queries.hard_negatives_of_embeddings(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding IS NOT NULL AND label IS NOT NULL").collect()
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in rows]
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows, lambda i: i % 50 == 0)
