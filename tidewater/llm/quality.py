"""Text quality from how well good and bad text help to compress a document."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices
from tidewater.llm.labelled import calibrate, chance, labelled_sample

SEGMENT = 4096
DICTIONARY = 1 << 18


FOLDS = 4


def _segments(text: bytes, size: int = SEGMENT) -> list[bytes]:
    return [text[at:at + size] for at in range(0, len(text), size)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of up to DICTIONARY bytes for texts like these. Few texts are cut into smaller samples;
    too few to train one are the dictionary themselves."""
    for size in (SEGMENT, SEGMENT // 4, SEGMENT // 16):
        found = [s for t in texts for s in _segments(t, size)]
        random.Random(len(found)).shuffle(found)  # training weighs runs of samples alike
        try:
            return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, found)) // 4), found).as_bytes()
        except zstandard.ZstdError:
            continue
    return b"".join(texts)


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text: bytes it takes with the bad dictionary less those with the good one, by
        byte of text. Segments are compressed one by one, so all of a long text counts alike."""
        coders = []
        for content in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(content)  # trained or plain, as its first bytes tell
            coders.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = text or b""
            for segment in _segments(data):
                out[i] += len(coders[0].compress(segment)) - len(coders[1].compress(segment))
            out[i] /= max(1, len(data))
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = 2000) -> QualityModel:
    """Build both dictionaries and the calibration from at most ``per_class`` good and bad documents
    (labels.quality 1 and 0) for which ``learn`` holds. A text in a dictionary would compress too well, so
    each is calibrated with dictionaries built from the other folds."""
    sample, share = labelled_sample(docs, labels, "quality", learn, per_class)
    sample = [(label, text.encode()) for label, text in sample]
    build = lambda rows: QualityModel(*(build_dictionary([t for label, t in rows if label == q]) for q in (1, 0)))
    values, known = np.zeros(len(sample)), np.array([label for label, _ in sample])
    for fold in range(FOLDS):
        rest = [row for i, row in enumerate(sample) if i % FOLDS != fold]
        values[fold::FOLDS] = build(rest).differences([t for _, t in sample[fold::FOLDS]])
    model = build(sample)
    model.slope, model.intercept = calibrate(values, known, share)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The chance that each document is good: (doc_id, score), from its whole text and nothing else.
    Null and empty texts get the score of a zero difference."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = chance(model.differences(part.column("text").cast(pa.binary()).to_pylist()), model.slope, model.intercept)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns. Texts are
    scored where they lie, without a shuffle."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                good = chance(model.differences(part.column("text").cast(pa.binary()).to_pylist()), model.slope, model.intercept) >= least
                yield part.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
