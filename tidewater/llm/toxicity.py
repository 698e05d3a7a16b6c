"""Toxicity from a bidirectional gated recurrent network that reads overlapping windows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, slices
from tidewater.llm.labelled import calibrate, chance, labelled_rows

WINDOW, STEP = 64, 48
OFFSETS = 4  # how often windows to learn from cover a toxic text's telling words, each time cut at other places
WORD_ROWS, GRAM_ROWS, GRAMS = 1 << 14, 1 << 15, 16
CACHED_WORDS = 400_000
CHUNK = 2048
_MARKS = b".,;:!?\"'()[]{}<>*#%&$|-_/"
_LONGEST = GRAMS + 1  # bytes of a word with GRAMS four-grams, as its two ends count too
_PIECES = re.compile(b"[%b]*[^%b]+[%b]*|.+" % ((re.escape(_MARKS),) * 3), re.DOTALL)


def words_to_read(text: str | None) -> list[bytes]:
    """The words of a text, in order. A run without white space that has more than GRAMS four-grams
    becomes several: it is cut after marks such as / and _, and what is still too long into parts
    of GRAMS four-grams. Such a part begins with a space, which no word has."""
    words = text.encode().split() if text else []
    if max(map(len, words), default=0) <= _LONGEST:
        return words
    out = []
    for word in words:
        for piece in [word] if len(word) <= _LONGEST else _PIECES.findall(word):
            whole = _bare(piece) if len(piece) > _LONGEST else b""
            out += [b" " + whole[i:i + GRAMS + 3] for i in range(0, len(whole) - 3, GRAMS)] if len(whole) > GRAMS + 3 else [piece]
    return out


def _bare(word: bytes) -> bytes:
    return b"<" + word.lower().strip(_MARKS) + b">"


def features(word: bytes) -> tuple[int, list[int]]:
    """The row in the word table of a word from words_to_read, and its character four-grams' rows in
    theirs. Case of A-Z and marks around the word don't count. Parts of a run share a row, as where
    they are cut is chance. Row 0 means no gram."""
    part = word[:1] == b" "
    word = word[1:] if part else _bare(word)
    grams = [zlib.crc32(word[i:i + 4]) % (GRAM_ROWS - 1) + 1 for i in range(max(1, len(word) - 3))]
    return zlib.crc32(b" " if part else word) % WORD_ROWS, grams


def _sum_rows(rows: np.ndarray, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """An array like ``like`` with each row the sum of the values that ``rows`` sends there."""
    out, order = np.zeros_like(like), np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    out[rows[first]] = np.add.reduceat(values[order], first)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Word and character embeddings feed a gated recurrent layer in each direction; attention pools
    its states to one value for a window."""

    def __init__(self, units: int = 8, word_size: int = 8, gram_size: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.1: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.units = units
        self.weights = {"words": draw(WORD_ROWS, word_size), "grams": draw(GRAM_ROWS, gram_size),
                        "inputs": draw(word_size + gram_size, 6 * units, scale=0.3), "bias": np.zeros(6 * units, np.float32),
                        "ahead": draw(units, 3 * units, scale=0.3), "back": draw(units, 3 * units, scale=0.3),
                        "attend": draw(2 * units, scale=0.3), "out": draw(2 * units, scale=0.3), "constant": np.zeros(1, np.float32)}
        self.weights["grams"][0] = 0

    def embed(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        return np.concatenate([self.weights["words"][words], self.weights["grams"][grams].sum(1)], 1)

    def gates(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of either direction; scoring computes it once a word."""
        return self._gates(self.embed(words, grams))

    def _gates(self, inputs: np.ndarray) -> np.ndarray:
        both = inputs @ self.weights["inputs"] + self.weights["bias"]
        return np.stack(np.split(both, 2, 1))

    def run(self, gates: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Values of windows: ``at`` has the row in ``gates[direction]`` of each word, a column for each window and
        -1 after its end. ``keep`` collects what the training step needs."""
        units, (length, count) = self.units, at.shape
        states = np.zeros((length, count, 2 * units), np.float32)
        for way, name in enumerate(("ahead", "back")):
            state = np.zeros((count, units), np.float32)
            for t in range(length) if way == 0 else reversed(range(length)):
                given, own, there = gates[way, at[t]], state @ self.weights[name], (at[t] >= 0)[:, None]
                both = _sigmoid(given[:, :2 * units] + own[:, :2 * units])
                z, r = both[:, :units], both[:, units:]
                new = np.tanh(given[:, 2 * units:] + r * own[:, 2 * units:])
                if keep is not None:
                    keep.append((way, t, state, z, r, new, own[:, 2 * units:], there))
                state = np.where(there, new + z * (state - new), state)
                states[t, :, units * way:units * (way + 1)] = state
        score = np.where(at >= 0, states @ self.weights["attend"], -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ self.weights["out"] + self.weights["constant"]

    def gradients(self, words: np.ndarray, grams: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over windows."""
        w, units, keep = self.weights, self.units, []
        inputs = self.embed(words, grams)
        value = self.run(self._gates(inputs), at, keep)
        states, share, pooled = keep.pop()
        error = ((_sigmoid(value) - labels) / len(labels)).astype(np.float32)
        grads = {"out": error @ pooled, "constant": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_share = (states * to_pooled).sum(2)
        to_score = share * (to_share - (share * to_share).sum(0))
        grads["attend"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = share[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        to_steps = np.zeros((*at.shape, 6 * units), states.dtype)
        flow = np.zeros((2, at.shape[1], units), np.float32)
        grads["ahead"], grads["back"] = np.zeros_like(w["ahead"]), np.zeros_like(w["back"])
        for way, t, state, z, r, new, own, there in reversed(keep):
            name = ("ahead", "back")[way]
            down = flow[way] + to_states[t, :, units * way:units * (way + 1)]
            step = down * there
            to_new = step * (1 - z) * (1 - new * new)
            to_z, to_r = step * (state - new) * z * (1 - z), to_new * own * r * (1 - r)
            to_own = np.concatenate([to_z, to_r, to_new * r], 1)
            to_steps[t, :, 3 * units * way:3 * units * (way + 1)] = np.concatenate([to_z, to_r, to_new], 1)
            grads[name] += state.T @ to_own
            flow[way] = down * ~there + step * z + to_own @ w[name].T
        to_gates = _sum_rows(at[at >= 0], to_steps[at >= 0], np.zeros((len(inputs), 6 * units), states.dtype))
        grads["inputs"], grads["bias"] = inputs.T @ to_gates, to_gates.sum(0)
        to_inputs, size = to_gates @ w["inputs"].T, w["words"].shape[1]
        grads["words"] = _sum_rows(words, to_inputs[:, :size], w["words"])
        used = grams > 0
        grads["grams"] = _sum_rows(grams[used], np.repeat(to_inputs[:, size:], used.sum(1), 0), w["grams"])
        return grads


class ToxicityModel:
    def __init__(self, network: Network, slope: float = 1.0, intercept: float = 0.0):
        self.network, self.slope, self.intercept = network, slope, intercept

    def values(self, texts: list[str | None], known: WordTable) -> np.ndarray:
        """The highest value of each text's windows: WINDOW words from every STEP-th word on."""
        split = [words_to_read(t) for t in texts]
        lengths = np.array([len(s) for s in split])
        rows = known.rows(split)
        windows = np.maximum(1, -(-(lengths - WINDOW + STEP) // STEP))
        text = np.repeat(np.arange(len(texts)), windows)
        first = np.cumsum(windows) - windows
        start = (np.arange(len(text)) - first[text]) * STEP
        begin = np.cumsum(lengths) - lengths
        out = np.empty(len(text), np.float32)
        for a in range(0, len(text), CHUNK):
            part = text[a:a + CHUNK]
            place = start[a:a + CHUNK] + np.arange(WINDOW)[:, None]
            inside = place < lengths[part]
            at = np.where(inside, rows[np.where(inside, begin[part] + place, 0)] if len(rows) else -1, -1)
            out[a:a + CHUNK] = self.network.run(known.gates, at)
        return np.maximum.reduceat(out, first) if len(out) else out


class WordTable:
    """The gate inputs of the words met so far. Row -1 is never a word."""

    def __init__(self, network: Network):
        self.network, self.known = network, {}
        self.gates = np.zeros((2, 1024, 3 * network.units), np.float32)

    def rows(self, split: list[list[bytes]]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = sorted(set().union(*split).difference(self.known)) if split else []
        first = len(self.known)
        if first + len(new) >= self.gates.shape[1]:
            self.gates = np.concatenate([self.gates, np.zeros((2, first + 2 * len(new), self.gates.shape[2]), np.float32)], 1)
        for a in range(0, len(new), 8192):
            self.gates[:, first + a:first + a + len(new[a:a + 8192])] = self.network.gates(*feature_arrays(new[a:a + 8192]))
        self.known.update(zip(new, range(first, first + len(new))))
        return np.fromiter((self.known[w] for words in split for w in words), np.int64, sum(map(len, split)))


def feature_arrays(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    found = [features(w) for w in words]
    return np.array([w for w, _ in found], np.int64), np.array([g + [0] * (GRAMS - len(g)) for _, g in found], np.int64).reshape(-1, GRAMS)


def _parts(word: bytes) -> list[int]:
    """The rows of a word and of its grams as one set of numbers: those of words are negative."""
    row, grams = features(word)
    return [-1 - row, *grams]


def part_weights(rows: DataFrame) -> dict[int, float]:
    """How typical of toxic texts each word row and gram row is: a cautious log odds ratio, less 1.5
    standard errors. Tasks count the (label, text) rows; the result has WORD_ROWS + GRAM_ROWS entries at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                seen[label].update({p for w in set(words_to_read(text)) for p in _parts(w)})
                seen[label][0] += 1  # no part has this number, so it counts the texts
        parts = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *(pa.array([s[p] for p in parts], pa.int64()) for s in seen)],
                                         ["part", "clean", "toxic"])

    found = rows.select("label", "text").mapInArrow(count, "part int, clean long, toxic long").groupBy("part").agg(
        F.sum("clean"), F.sum("toxic")).collect()
    seen = {part: (clean, toxic) for part, clean, toxic in found}
    clean_texts, toxic_texts = seen.pop(0, (0, 0))
    return {part: math.log((toxic + 0.5) / (toxic_texts + 1) * (clean_texts + 1) / (clean + 0.5)) - 1.5 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
            for part, (clean, toxic) in seen.items() if toxic}


def telling_windows(words: list[bytes], toxic: bool, weights: dict[int, float], rng: np.random.Generator) -> list[list[bytes]]:
    """The windows of a text to learn from. Labels are for whole texts, so of a toxic one they are those around every
    word that, with its character grams, is at least half as typical of toxic texts as the text's most typical
    word, cut OFFSETS times at other places; of a clean one the window around its most typical word, and one at random."""
    if not words:
        return []
    weight = {w: max(weights.get(p, 0.0) for p in _parts(w)) for w in set(words)}
    top = min(weight, key=lambda w: (-weight[w], w))
    out, latest = [], len(words) - (WINDOW - STEP) - 1 if len(words) > WINDOW else 0  # where scoring's last window may start

    def around(place: int) -> int:
        start = max(0, min(place - int(rng.integers(WINDOW)), latest))
        out.append(words[start:start + WINDOW])
        return start + WINDOW

    if not toxic:
        around(words.index(top)), around(int(rng.integers(len(words))))
        return out
    telling = {w for w in weight if weight[w] > 0.5 * weight[top] or w == top}
    places = [i for i, w in enumerate(words) if w in telling]
    for _ in range(OFFSETS):
        end = 0
        for place in places:
            if place >= end:  # else the window before holds it
                end = around(place)
    return out


def collect_windows(rows: DataFrame, weights: dict[int, float], seed: int) -> list[tuple[int, float, list[bytes]]]:
    """(label, share, words) of all telling windows of the (label, text, turn) rows. The shares of a text's
    windows sum to 1, so that a long text counts no more than a short one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng([seed, row["turn"] % 2**64])
                found = telling_windows(words_to_read(row["text"]), row["label"] == 1, weights, rng)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["turn"]] * len(found), pa.int64()), pa.array([row["label"]] * len(found), pa.int32()),
                    pa.array([1 / len(found)] * len(found) if found else [], pa.float64()), pa.array(found, pa.list_(pa.binary()))],
                    ["turn", "label", "share", "words"])

    found = rows.select("label", "text", "turn").mapInArrow(cut, "turn long, label int, share double, words array<binary>").collect()
    return [(label, share, [bytes(w) for w in words]) for _, label, share, words in sorted(found)]


def train(windows: list[tuple[int, float, list[bytes]]], rng: np.random.Generator, steps: int = 250, batch: int = 64) -> Network:
    """Adam over ``steps`` batches with as many toxic as clean windows, whatever the sample's size. Windows are drawn by their share."""
    network = Network()
    moment, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    row = {w: i for i, w in enumerate(dict.fromkeys(w for _, _, words in windows for w in words))}
    ids, grams = feature_arrays(list(row))
    kinds = [np.full((WINDOW, sum(label == kind for label, _, _ in windows)), -1) for kind in (0, 1)]
    for kind in (0, 1):
        for i, words in enumerate(words for label, _, words in windows if label == kind):
            kinds[kind][:len(words), i] = [row[w] for w in words]
    shares = [np.array([share for label, share, _ in windows if label == kind]) for kind in (0, 1)]
    labels = np.repeat([0, 1], batch // 2)
    for step in range(1, steps + 1):
        chosen = np.concatenate([k[:, rng.choice(len(p), batch // 2, p=p / p.sum())] for k, p in zip(kinds, shares)], 1)
        used, at = np.unique(chosen[chosen >= 0], return_inverse=True)
        chosen[chosen >= 0] = at
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for name, grad in network.gradients(ids[used], grams[used], chosen, labels).items():
            moment[name] += 0.1 * (grad - moment[name])
            square[name] += 0.01 * (grad * grad - square[name])
            network.weights[name] -= rate * (moment[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return network


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = 1000, seed: int = 3) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and clean documents (labels.toxic 1 and 0) for which
    ``learn`` holds; every fourth is kept for the calibration of whole-text scores.

    Tasks read the texts, whole. Only windows to learn from and one value for each text kept apart come to the driver."""
    rows, share = labelled_rows(docs, labels, "toxic", learn, per_class)
    rows = materialize(rows)
    rest, fit = rows.where("number % 4 = 0"), rows.where("number % 4 > 0")
    windows = collect_windows(fit, part_weights(fit), seed)
    if len({label for label, _, _ in windows}) < 2:
        return ToxicityModel(Network(), *calibrate(np.zeros(0), np.zeros(0), share))
    model = ToxicityModel(train(windows, np.random.default_rng(seed)))
    found = sorted(_map_values(rest, "label", model, lambda values: values).collect())
    values, known = (np.array([r[i] for r in found]) for i in (1, 0))
    model.slope, model.intercept = calibrate(values, known, share)
    return model


def _map_values(rows: DataFrame, key: str, model: ToxicityModel, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(``key``, score) of each row: what ``finish`` makes of the highest value of its text's windows."""
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the data's size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTable(shared.value.network)
        for batch in batches:
            for part in slices(batch):
                found = shared.value.values(part.column("text").to_pylist(), known)
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(finish(found.astype(float)))], [key, "score"])

    rows = rows.select(F.col(key).cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, f"{key} long, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each document is toxic: (doc_id, score), from all overlapping windows of its
    whole text and nothing else. The window that scores highest decides. A text without words,
    null too, is an empty window."""
    slope, intercept = model.slope, model.intercept
    return _map_values(docs, "doc_id", model, lambda values: chance(values, slope, intercept))
