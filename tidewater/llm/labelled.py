"""Bounded samples of labelled documents, and calibration of a score against labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import materialize


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``. Null ids: null."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> tuple[DataFrame, float]:
    """At most ``per_class`` labelled documents of each class 0 and 1 with their whole texts, (label, text, turn,
    number), and the share of class 1 among all labels that ``learn``, a condition on ``doc_id``, lets in.

    Documents are picked by ``turn``, a hash of their id, and ``number`` counts them from 0 within their class. Rows with
    a null or other label are left out; an id with two labels counts as the higher. Null texts count as empty."""
    known = labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    first = lambda kind: known.where(F.col("label") == kind).withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(per_class)
    number = F.row_number().over(Window.partitionBy("label").orderBy("turn", "doc_id")) - 1
    picked = materialize(first(0).union(first(1)).withColumn("number", number))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select("doc_id", text).join(F.broadcast(picked), "doc_id")  # 2 * per_class ids at most
    return rows.select(F.col("label").cast("int").alias("label"), "text", "turn", "number"), share if share is not None else 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> tuple[list[tuple[int, str]], float]:
    """The documents of labelled_rows as a list of (label, text) in the order of their turn, and the share of class 1."""
    rows, share = labelled_rows(docs, labels, label, learn, per_class)
    found = sorted(rows.select("turn", "text", "label").collect())
    return [(r["label"], r["text"]) for r in found], share


def calibrate(values: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """(slope, intercept) of the logistic curve from a raw value to the chance of label 1, where a
    share ``share`` of all documents has it. A light ridge keeps the curve finite for classes that
    don't overlap. Without both classes the chance is ``share`` for all."""
    share = min(max(share, 0.001), 0.999)
    if len(set(labels.tolist())) < 2:
        return 0.0, float(np.log(share / (1 - share)))
    scale = float(values.std()) or 1.0
    x = np.stack([values / scale, np.ones(len(values))], 1)
    ones = labels == 1
    weight = np.where(ones, share / ones.mean(), (1 - share) / (1 - ones.mean()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([0.02, 1e-6]) * len(x) * 0.05
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - labels)) + ridge @ w)
    return float(w[0] / scale), float(w[1])


def chance(values: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * values + intercept, -60, 60)))
