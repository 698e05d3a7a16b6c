"""Mixing: shares, bounds, permutations and the texts that come out."""

import random

import numpy as np
import pytest

from tests.llm.helpers import documents, odd_texts, words
from tidewater.llm import mixing


def test_targets_stop_at_three_times_the_size():
    found = mixing.source_targets([10, 1000, 1000], [5, 2, 1])
    assert found[0] == 30 and sum(found) == pytest.approx(2010) and found[1] == pytest.approx(2 * found[2])
    assert mixing.source_targets([0, 8], [5, 1]) == [0, 8]
    assert mixing.source_targets([], []) == []


def test_permutation_covers_each_index_once():
    for count in (1, 2, 3, 64, 1000):
        assert sorted(mixing.permute(np.arange(count), count, 9).tolist()) == list(range(count))
    assert mixing.permute(np.arange(50), 1000, 1).tolist() != mixing.permute(np.arange(50), 1000, 2).tolist()


def test_drawn_counts_sum_to_the_totals():
    totals = np.array([0, 5, 1000, 70_000])
    counts = mixing.draw_counts(totals, 16, 1)
    assert (counts.sum(0) == totals).all() and (counts == mixing.draw_counts(totals, 16, 1)).all()


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    texts = odd_texts(rng) + [" ".join(words(rng, rng.randint(50, 900))) for _ in range(300)]
    docs = documents(spark, texts, [rng.choice(["a", "b", "b", "é", None]) for _ in texts])
    table, spans = mixing.mix_sources(docs, (5, 2, 1))
    taken = {r[0]: r[1] for r in spans.groupBy("key").sum("length").collect()}
    rows, by_source = table.collect(), {}
    for r in rows:
        assert taken.get(r.key, 0) <= 3 * r.size
        total = by_source.setdefault((r.source_size, r.target), [0, 0])
        total[0] += taken.get(r.key, 0)
        total[1] += r.size
    assert len(by_source) == 4
    for (size, target), (got, own) in by_source.items():
        assert own == size and abs(got - target) <= 0.02 * target + 2 * mixing.BLOCK
    again = mixing.mix_sources(docs.repartition(3), (5, 2, 1))[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spans.collect()))


def test_mixed_documents_hold_the_taken_words(spark):
    rng = random.Random(9)
    texts = odd_texts(rng)
    docs = documents(spark, texts, [rng.choice(["a", "b"]) for _ in texts])
    out = mixing.mixed_documents(docs, (5, 1))
    assert out.columns == docs.columns
    rows = out.collect()
    taken = mixing.mix_sources(docs, (5, 1))[1].agg({"length": "sum"}).first()[0]
    assert sum(len(r.text.encode().split()) for r in rows) == taken
    for r in rows:
        assert set(r.text.split()) <= set(texts[r.doc_id].split()) and r.n_chars == len(r.text)


def test_empty_table(spark):
    table, spans = mixing.mix_sources(documents(spark, []), (5, 2, 1))
    assert table.count() == spans.count() == 0
    assert mixing.mixed_documents(documents(spark, [None, " "]), (1,)).count() == 0
