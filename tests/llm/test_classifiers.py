"""Quality and toxicity scores on held-out labels and odd texts."""

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tidewater.llm import quality, queries, toxicity

ODD = [None, "", " ", "word", "x" * 100_000, "\x00 \U0001f600"]


def _held_out(spark, folder, scores, label):
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scores.where("held_out").join(known, "doc_id").where(F.col(label).isNotNull()).collect()


def test_quality_on_held_out_labels(spark, sf01):
    rows = _held_out(spark, sf01, queries.quality_scores(spark, sf01), "quality")
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.92
    assert np.mean([r.score >= 0.3 for r in rows if r.quality == 1]) > 0.98


def test_few_good_texts_go_and_few_bad_ones_stay(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = _held_out(spark, folder, queries.quality_scores(spark, folder), "quality")
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.05


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"  # toxic words differ by language, so it takes some hundred labels
    rows = _held_out(spark, folder, queries.toxicity_scores(spark, folder), "toxic")
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.94


def test_scores_of_odd_texts_and_without_labels(spark, sf001):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        found = score(docs, fit(docs, none, F.lit(True))).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
        assert score(docs.limit(0), fit(docs, none, F.lit(True))).count() == 0


def test_toxic_words_count_late_in_texts_without_spaces(spark):
    # Made up for the test: random characters, and a string that stands for a toxic word.
    rng = random.Random(3)
    signs = [chr(0x4e00 + i) for i in range(300)]

    def unspaced(toxic):
        found = rng.choices(signs, k=400)
        return "".join(found[:300] + ["龘靐齉爩"] * toxic + found[300:])

    def joined(toxic):
        found = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        return rng.choice("/_-.").join(found[:50] + ["zorgwump"] * toxic + found[50:])

    for text in (unspaced, joined):
        kinds = [i % 2 for i in range(1000)]
        docs = documents(spark, [text(k) for k in kinds])
        labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, toxic int")
        model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 900)
        rows = toxicity.score_toxicity(docs.where("doc_id >= 900"), model).collect()
        scores = [np.array([r.score for r in rows if kinds[r.doc_id] == k]) for k in (0, 1)]
        assert np.mean(scores[1][:, None] > scores[0]) > 0.9


def test_training_covers_telling_words_anywhere_in_a_text():
    toxic = b"zorgwump"  # made up for the test: it stands for a toxic word
    weights = {-1 - toxicity.features(toxic)[0]: 5.0}
    for places in ([0], [20_000], [49_999], [3, 20_000, 20_200, 49_999]):
        words = [b"word"] * 50_000
        for place in places:
            words[place] = toxic
        windows = toxicity.telling_windows(words, True, weights, np.random.default_rng(1))
        assert len(windows) == toxicity.OFFSETS * len(places)
        assert all(toxic in w and toxicity.WINDOW - toxicity.STEP < len(w) <= toxicity.WINDOW for w in windows)


def test_toxicity_learns_from_words_late_in_long_texts(spark):
    # Made up for the test: random words, and a string that stands for a toxic word.
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    text = lambda toxic: " ".join(rng.choices(known, k=5400) + ["zorgwump"] * toxic + rng.choices(known, k=600))
    kinds = [i % 2 for i in range(160)]
    docs = documents(spark, [text(k) for k in kinds])
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 120)
    rows = toxicity.score_toxicity(docs.where("doc_id >= 120"), model).collect()
    scores = [np.array([r.score for r in rows if kinds[r.doc_id] == k]) for k in (0, 1)]
    assert np.mean(scores[1][:, None] > scores[0]) > 0.9


def test_every_character_is_read():
    for text in ("x" * 18, "abcdefghij" * 50, "日本語" * 40, "-" * 50, "a/" * 40 + "b" * 33 + "--"):
        words = toxicity.words_to_read(text)
        grams = {g for w in words for g in toxicity.features(w)[1]}
        assert max(len(toxicity.features(w)[1]) for w in words) <= toxicity.GRAMS
        for piece in re.split("[-/]+", text):
            whole = b"<" + piece.encode() + b">"
            assert {zlib.crc32(whole[i:i + 4]) % (toxicity.GRAM_ROWS - 1) + 1 for i in range(len(whole) - 3)} <= grams


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, grams = rng.integers(0, 50, 9), rng.integers(1, 50, (9, toxicity.GRAMS))
    at, labels = rng.integers(0, 9, (5, 4)), np.array([0, 1, 1, 0])
    at[3:, 1] = -1

    def loss():
        value = network.run(network.gates(words, grams), at).astype(np.float64)
        return np.mean(np.logaddexp(0, value) - labels * value)

    grads = network.gradients(words, grams, at, labels)
    for name, weights in network.weights.items():
        flat, grad = weights.reshape(-1), grads[name].reshape(-1)
        for i in np.argsort(-np.abs(grad))[:3]:
            old = flat[i]
            flat[i] = old + 1e-2
            up = loss()
            flat[i] = old - 1e-2
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-2 - grad[i]) < 1e-3 + 0.05 * abs(grad[i]), name
