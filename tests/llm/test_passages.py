"""Repeated passages against counting every window."""

import random
from collections import Counter

import pytest

from tests.llm.helpers import documents, odd_texts, words
from tidewater.llm import passages


def _plain(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [1, 5, 35])
def test_removed_words_match_counting_windows(spark, window):
    rng = random.Random(window)
    texts = odd_texts(rng)
    shared = [words(rng, n) for n in (34, 35, 36, 60, 5)]
    for _ in range(80):  # passages at any place, some of them cut short
        parts = []
        for _ in range(3):
            parts += words(rng, rng.randint(0, 40)) + rng.choice(shared)[rng.choice([0, 0, 1]):]
        texts.append(" ".join(parts))
    found = sorted(tuple(r) for r in passages.remove_repeats(documents(spark, texts), window).collect())
    assert [r[1:] for r in found] == _plain(texts, window)


def test_covers_hold_every_shift():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_table(spark):
    assert passages.remove_repeats(documents(spark, [])).count() == 0
