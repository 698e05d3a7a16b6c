"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int, size: int = 400) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) + str(rng.randrange(size)) for _ in range(count)]


def documents(spark, texts, sources=None):
    """Documents with ids 0, 1, 2, ... and the given texts."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Made up for the tests: null, empty, blank, repeated, very long and strange texts."""
    base = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(60)]
    long = " ".join(words(rng, 30_000))
    return [None, "", " \t\n", "one", "one", "\u2581 \u00a0\x1c x\u3000y \U0001f600", *base, *base[:15], *([base[3]] * 20),
            base[4] + " tail", "head " + base[5], long, long + " end", "a " * 300, None, ""]
