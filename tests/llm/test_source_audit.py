"""Source divergence against plain counting, and the transducer against a sorted list."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.helpers import SCHEMA, odd_texts, words
from tidewater.llm import queries, source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _plain(docs, least, top):
    langs, used, seen = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        found = [_fold(t) for t in TERM.findall(text or "")]
        langs[lang or ""].update(set(found))
        used[lang or "", source or ""].update(found)
        seen[lang or ""].add(source or "")
    out = []
    for lang, docs_of in langs.items():
        kept = sorted((t for t, n in docs_of.items() if n >= least), key=str.encode)

        def rate(counts):
            whole = sum(counts[t] for t in kept) + 5 * len(kept)
            return [1 + 1_000_000_000 * (counts[t] + 5) // whole for t in kept]

        rates = {s: rate(used[lang, s]) for s in seen[lang]}
        whole = rate(sum((used[lang, s] for s in seen[lang]), Counter()))
        for s, p in rates.items():
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p, q)), o.encode()) for o, q in rates.items() if o != s)
            terms = sorted((b - a, t.encode()) for t, a, b in zip(kept, p, whole) if used[lang, s][t] and a > b)[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1 << 18, 300])
def test_matches_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(source_audit, "TERMS", size)
    rng = random.Random(2)
    texts = [*odd_texts(rng), "É é Ünder　WORD\x7fword", "Z\x00z \U0001f600z", "ab" * 9] * 2
    texts += [" ".join(words(rng, 40)).upper() for _ in range(60)]
    docs = [(t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "é", "B", None, "a"])) for t in texts]
    docs += [("rare", "xx", "a"), (None, "xx", "b"), (None, None, "only"), ("q" * 70_000, "de", "a")]
    table = spark.createDataFrame([(None, t, l, s, 0, "x") for t, l, s in docs], SCHEMA + ", term string")
    found = sorted(map(tuple, source_audit.source_divergence(table, least=3, top=4).collect()))
    assert found == _plain(docs, 3, 4)
    assert any(r[0] == "xx" and r[4] == 0 for r in found) and any(r[2] == "term" for r in found)


def test_no_documents(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transducer_numbers_sorted_terms():
    rng = random.Random(1)
    kept = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))).encode() for _ in range(500)})
    machine = source_audit.Transducer(kept)
    asked = kept + [t + b"a" for t in kept] + [t[:-1] or b"z" for t in kept] + [b"", b"\xff" * 100]
    rank = {t: i for i, t in enumerate(kept)}
    assert machine.numbers(asked).tolist() == [rank.get(t, -1) for t in asked]
    assert len(source_audit.Transducer(sorted(a + b for a in (b"x", b"y", b"z") for b in (b"ing", b"ed"))).final) == 6  # shared endings


def test_query_matches_plain_counting(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    found = queries.differing_sources(spark, sf001)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _plain([(r.text, r.lang, r.source) for r in rows], 30, 50)
