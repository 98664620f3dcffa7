"""Sparse linear text models: hashed features, FTRL-proximal training, batch scoring.

Training reads a bounded sample of labelled rows; scoring reads every text once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.text import WordHasher, chunks, ngrams


AGAIN = np.uint64(1)


def features(hasher: WordHasher, texts: list[bytes], orders: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """Per text, two int32 rows: the distinct hashed word n-grams as indices below 2**bits, and their counts.

    All pairs of a word and itself share one feature, so stuttering texts are
    recognised whatever word they repeat.
    """
    hashes, bounds = hasher(texts)
    shift = np.uint64(64 - bits)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        grams = [ngrams(hashes[a:b], n) for n in orders if b - a >= n]
        if 2 in orders and b - a >= 2:
            grams.append(np.full(np.count_nonzero(hashes[a + 1 : b] == hashes[a : b - 1]), AGAIN << shift))
        found = np.unique(np.concatenate(grams) >> shift, return_counts=True) if grams else ((), ())
        out.append(np.array(found, np.int32))
    return out


def labelled_features(docs: DataFrame, labels: DataFrame, limit: int, hasher_args: dict,
                      orders: tuple[int, ...], bits: int) -> list[tuple[int, np.ndarray]]:
    """(label, features) of at most `limit` labelled documents, picked and ordered by a hash of the id.

    docs: id and text; labels: id and label, without nulls. Only the picked ids
    are sent to the tasks, and only their features come back.
    """
    order = F.xxhash64("id", F.lit(7))
    picked = labels.groupBy("id").agg(F.max("label").alias("label")).orderBy(order, "id").limit(limit)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(**hasher_args)
        for batch in batches:
            found = [f.tobytes() for _, part in chunks(batch["text"].to_pylist())
                     for f in features(hasher, part, orders, bits)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(found, pa.binary())],
                                             ["id", "label", "found"])

    rows = (docs.join(F.broadcast(picked), "id").select("id", F.col("label").cast("int"), "text")
            .mapInArrow(extract, "id long, label int, found binary").toArrow().to_pylist())
    rows.sort(key=lambda r: (hash((r["id"], 7)), r["id"]))
    return [(r["label"], np.frombuffer(r["found"], np.int32).reshape(2, -1)) for r in rows]


class Ftrl:
    """Per-coordinate follow-the-regularised-leader with L1 and L2 terms; most weights stay exactly zero."""

    def __init__(self, size: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: float | np.ndarray) -> None:
        """One step on the features `at`, given their current weights and gradients."""
        n = self.n[at]
        more = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = more


def score(docs: DataFrame, weights: np.ndarray, hasher_args: dict, orders: tuple[int, ...],
          value: Callable[[np.ndarray], np.ndarray], finish: Callable[[np.ndarray], dict[str, np.ndarray]],
          schema: str) -> DataFrame:
    """Score docs (id, text) as dot products of weights and `value` of the n-grams' counts.

    `finish` turns the products into the named columns that follow id.
    """
    bits = int(len(weights)).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(**hasher_args)
        for batch in batches:
            sums = np.zeros(len(batch))
            for first, part in chunks(batch["text"].to_pylist()):
                for i, (at, counts) in enumerate(features(hasher, part, orders, bits), first):
                    sums[i] = weights[at] @ value(counts)
            found = finish(sums)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, found.values())], ["id", *found])

    return docs.mapInArrow(run, schema)
