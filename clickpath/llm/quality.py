"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.linear import Ftrl, labelled_features, score

HASHER = {"lower": False, "split_marks": True}
ORDERS = (1, 2)
BITS = 20


def _squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _unit(counts):
    """Square roots of the n-grams' shares: a vector of length one, so texts are not scored by their length."""
    return np.sqrt(counts / max(counts.sum(), 1))


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 12_000, passes: int = 4) -> tuple[np.ndarray, float]:
    """(weights, intercept) learnt from at most `limit` labelled documents.

    docs: id and text; labels: id and label (0 or 1). Rows with a null id or
    label are not learnt from; without any usable label all scores are 0.5.
    """
    rows = labelled_features(docs, labels.dropna(), limit, HASHER, ORDERS, BITS)
    model, bias = Ftrl(1 << BITS, alpha=1.0, l1=0.02, l2=0.05), Ftrl(1, alpha=0.2, l1=0, l2=0)
    here = np.zeros(1, np.int64)
    for _ in range(passes):
        for label, (found, counts) in rows:
            weights, intercept, values = model.weights(found), bias.weights(here), _unit(counts)
            error = float(_squash(weights @ values + intercept[0]) - label)
            model.update(found, weights, error * values)
            bias.update(here, intercept, error)
    return model.weights().astype(np.float32), float(bias.weights()[0])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(id, score) for docs (id, text): the probability that a text is good. An empty or null text gets the intercept's."""
    weights, intercept = model
    return score(docs, weights, HASHER, ORDERS, _unit, lambda sums: {"score": _squash(sums + intercept)},
                 "id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids, by CRC-32, is never learnt from."""
    fold = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id") != 0)
              .select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score_quality(docs, train_quality(docs, labels)).select(
        F.col("id").alias("doc_id"), (fold("id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
