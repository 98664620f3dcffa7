"""Toxicity severity by cumulative-link ordinal regression over the words of a text.

P(grade > k) = sigmoid(weights . words - threshold_k): all thresholds share one
set of weights, and the expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.linear import Ftrl, labelled_features, score

HASHER = {"lower": True, "split_marks": True}
ORDERS = (1,)
BITS = 20


def _above(x, thresholds):
    """P(grade > k) for every threshold k, last axis."""
    return 1 / (1 + np.exp(-np.clip(np.asarray(x)[..., None] - thresholds, -35, 35)))


def train_severity(docs: DataFrame, labels: DataFrame, limit: int = 12_000, passes: int = 5,
                   rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ordered thresholds) learnt from at most `limit` graded documents.

    docs: id and text; labels: id and label, the grade from 0 up. There is a
    threshold below each grade from 1 to the highest one learnt from. Rows with
    a null id or grade are not learnt from; without grades above 0 every
    severity is 0.
    """
    rows = labelled_features(docs, labels.dropna(), limit, HASHER, ORDERS, BITS)
    grades = max((label for label, _ in rows), default=0)
    shares = [(sum(label > k for label, _ in rows) + 0.5) / (len(rows) + 1) for k in range(grades)]
    thresholds = np.array([np.log((1 - p) / p) for p in shares])
    model = Ftrl(1 << BITS, alpha=0.3, l1=1.5, l2=0.1)
    for _ in range(passes if grades else 0):
        for label, (found, _) in rows:
            weights = model.weights(found)
            above = np.concatenate(([1.0], _above(weights.sum(), thresholds), [0.0]))
            # d(-log P(grade)) / d(score): P(grade) is the difference of two neighbouring probabilities.
            gradient = above[label] + above[label + 1] - 1
            model.update(found, weights, gradient)
            gap = max(above[label] - above[label + 1], 1e-9)
            slope = above * (1 - above)
            if label:
                thresholds[label - 1] -= rate * min(slope[label] / gap, 1)
            if label < grades:
                thresholds[label] += rate * min(slope[label + 1] / gap, 1)
            thresholds = np.maximum.accumulate(thresholds)
    return model.weights().astype(np.float32), thresholds


def score_severity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, severity, grade) for docs (id, text): the expected grade and the likeliest one.

    An empty or null text scores by the thresholds alone.
    """
    weights, thresholds = model

    def finish(sums):
        above = _above(sums, thresholds)
        edges = np.concatenate((np.ones((len(sums), 1)), above, np.zeros((len(sums), 1))), axis=1)
        return {"severity": above.sum(axis=1), "grade": np.argmax(edges[:, :-1] - edges[:, 1:], axis=1).astype(np.int32)}

    return score(docs, weights, HASHER, ORDERS, np.ones_like, finish, "id long, severity double, grade int")


def severity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, severity, grade) of every document, learnt from the labels' `toxic` grades."""
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    grades = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return score_severity(texts, train_severity(texts, grades)).withColumnRenamed("id", "doc_id")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected toxicity severity of every document; `toxic` where a grade above 0 is likelier."""
    found = severity_of(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.withColumn("toxic", F.col("grade") > 0)
