"""SimHash groups against comparing every pair of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.helpers import documents, odd_texts, words
from tidewater.llm import components, simhash


def _plain_print(text, size=4):
    found = [w for w in (text or "").encode().lower().split()]
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, distance):
    parent = list(range(len(prints)))

    def head(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                a_, b_ = head(i), head(j)
                parent[max(a_, b_)] = min(a_, b_)
    return [head(i) for i in range(len(prints))]


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts(rng)
    base = words(rng, 400)
    for _ in range(150):  # near copies with a word changed
        copy = list(base)
        copy[rng.randrange(400)] = "Changed"
        texts.append(" ".join(copy))
    found = sorted(tuple(r) for r in simhash.near_duplicates(documents(spark, texts)).collect())
    prints = [_plain_print(t) for t in texts]
    assert [f % 2**64 for _, f, _ in found] == prints
    assert [c for _, _, c in found] == _plain_groups(prints, 4)


def test_a_dense_group_is_linked_without_its_pairs(spark):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << b for b in rng.sample(range(12), 3)) for _ in range(200)} | {rng.getrandbits(64) for _ in range(200)}
    prints |= {min(prints) ^ 0b1111 << 40, min(prints) ^ 0b11111 << 20}
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "x long"), 4)
    groups = {r.node: r.component for r in components.connected_components(links).collect()}
    plain = _plain_groups(prints, 4)
    assert len({groups.get(s, s) for s in signed}) == len(set(plain))
    for i, s in enumerate(signed):
        assert groups.get(s, s) == groups.get(signed[plain[i]], signed[plain[i]])


def test_counts_never_exceed_the_bit_distance():
    x = np.frombuffer(random.Random(5).randbytes(16_000), np.uint64)
    a, b = x[:1000], x[1000:]
    assert (np.bitwise_count(simhash.segment_counts(a) ^ simhash.segment_counts(b)) <= np.bitwise_count(a ^ b)).all()


def test_a_long_chain_has_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_empty_table_and_bad_distance(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, ["a"]), distance=8).count()
