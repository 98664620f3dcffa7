"""Document fingerprints whose likeness follows the edit distance of the texts.

Shared random walks embed a text: at step t a coin that depends on t and on the
character under the pointer decides whether the pointer moves on. After an
edit, two walks soon meet again, so few edits change few of the characters
written down. A fingerprint keeps a sample of them, at steps chosen so that
texts of similar length share most steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.text import mix

SAMPLES = 256
LANE = 1 << 14
CHUNK_CHARS = 1 << 22
END = 64


def _steps(seed: int = 5, most: int = 1 << 40) -> list[np.ndarray]:
    """Per sample, the rising steps at which the lowest of random ranks drops: the last one before n is the lowest below n."""
    random, out = np.random.default_rng(seed), []
    for _ in range(SAMPLES):
        records = [0]
        while records[-1] < most:
            records.append(int((records[-1] + 1) / (1 - random.random())))
        out.append(np.unique(records))
    return out


@cache
def _kinds() -> np.ndarray:
    """One of 64 kinds for every character, told by its hash."""
    return (mix(np.arange(1, 0x110001, dtype=np.uint64)) >> np.uint64(58)).astype(np.uint8)


class Lanes(NamedTuple):
    """Texts laid out for walks of any number: lanes of at most LANE characters, each followed by END."""

    sizes: np.ndarray  # characters of each text
    first: np.ndarray  # each text's first lane
    begin: np.ndarray  # where each lane begins in kinds
    length: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Lanes:
        sizes = np.array([len(t) for t in texts], np.int64)
        count = np.maximum((sizes + LANE - 1) // LANE, 1)
        kinds = np.full(int(sizes.sum() + count.sum()), END, np.uint8)
        begin, length, at = [], [], 0
        for text in texts:
            for a in range(0, max(len(text), 1), LANE):
                part = np.frombuffer(text[a : a + LANE].encode("utf-32-le", "surrogatepass"), "<u4")
                kinds[at : at + len(part)] = _kinds()[part]
                begin.append(at)
                length.append(len(part))
                at += len(part) + 1
        return cls(sizes, np.cumsum(count) - count, np.array(begin, np.int64), np.array(length, np.int64), kinds)


class Walker:
    """Fingerprints of texts; the same for every task and run. Each of `walks` walks has coins of its own and takes the first `samples` samples."""

    def __init__(self, walks: int = 1, samples: int = SAMPLES):
        self.walks, self.steps = walks, _steps()[:samples]
        numbers = np.arange(1, 2 * LANE + 1, dtype=np.uint64)[:, None] + np.uint64(2 * LANE) * np.arange(walks, dtype=np.uint64)
        coins = mix(numbers)
        moves = np.zeros((2 * LANE, walks, 65), np.uint8)  # none at END
        for kind in range(64):
            moves[:, :, kind] = (coins >> np.uint64(kind)) & np.uint64(1)
        self.moves = moves.reshape(2 * LANE, -1)
        symbols = mix(np.arange(65 * SAMPLES, dtype=np.uint64) + np.uint64(1 << 20)).reshape(SAMPLES, 65)
        self.symbols = np.frombuffer(b"0123456789abcdef", np.uint8)[(symbols >> np.uint64(60)).astype(np.intp)]

    def _sampled(self, lanes: Lanes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per sample, the lane and the step in it where each text is sampled."""
        spans = np.maximum(2 * lanes.sizes, 1)
        for steps in self.steps:
            step = steps[np.searchsorted(steps, spans) - 1]
            yield lanes.first + step // (2 * LANE), step % (2 * LANE)

    def characters(self, lanes: Lanes) -> np.ndarray:
        """The sampled characters by text, walk and sample.

        All lanes of all texts go all walks side by side. What they pass is
        written down only at steps where some text is sampled.
        """
        order = np.argsort(-lanes.length, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        here = np.repeat(lanes.begin[order], self.walks)
        coins_of = np.tile(65 * np.arange(self.walks), len(order))
        total = np.maximum(2 * lanes.length[order], 1)
        active = self.walks * np.searchsorted(-total, -np.arange(total[0]), side="left")
        kept = np.zeros(len(active), bool)
        for _, t in self._sampled(lanes):
            kept[t] = True
        sizes = np.where(kept, active, 0)
        offsets = np.cumsum(sizes) - sizes
        written = np.empty(int(sizes.sum()), np.uint8)
        for moves, start, n, keep in zip(self.moves, offsets.tolist(), active.tolist(), kept.tolist()):
            at = here[:n]
            seen = lanes.kinds.take(at, mode="clip")
            if keep:
                written[start : start + n] = seen
            at += moves.take(seen + coins_of[:n], mode="clip")
        out = np.empty((len(lanes.sizes), self.walks, len(self.steps)), np.uint8)
        for k, (lane, t) in enumerate(self._sampled(lanes)):
            places = (offsets[t] + self.walks * rank[lane])[:, None] + np.arange(self.walks)
            out[:, :, k] = self.symbols[k][written[places]]
        return out

    def __call__(self, lanes: Lanes) -> list[str]:
        """The fingerprints of the first walk."""
        raw = self.characters(lanes)[:, 0].tobytes().decode("ascii")
        return [raw[i : i + len(self.steps)] for i in range(0, len(raw), len(self.steps))]


def by_length(column: pa.Array) -> np.ndarray:
    """The rows of a binary column, shortest first: texts of like length walk together, so few steps are taken for a few long ones alone."""
    return np.argsort(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), kind="stable")


def decoded(column: pa.Array, order: np.ndarray | None = None) -> Iterator[list[str]]:
    """The texts of a binary column, by row or in the given order of rows, in runs of about CHUNK_CHARS characters; null counts as empty."""
    part, size = [], 0
    for row in range(len(column)) if order is None else order.tolist():
        text = (column[row].as_py() or b"").decode("utf-8", "replace")
        if part and size + len(text) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def add_fingerprints(df: DataFrame, **columns: str) -> DataFrame:
    """df with text columns replaced by fingerprints: add_fingerprints(df, fingerprint="text").

    Null counts as empty; all empty texts share one fingerprint. Other columns
    pass through; a fingerprint replaces a column of its name.
    """
    drop = [c for c in {*columns.values(), *columns} if c in df.columns]
    held = [c for c in df.columns if c not in drop]
    names = [*columns]
    source = df.select(*[F.col(f"`{c}`") for c in held], *[F.col(f"`{t}`").cast("binary").alias(f"__text{i}") for i, t in enumerate(columns.values())])
    schema = source.select(*held).schema
    for name in names:
        schema = schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = Walker()
        for batch in batches:
            found = []
            for i in range(len(names)):
                texts = batch[f"__text{i}"]
                order = by_length(texts)
                prints = pa.array([x for part in decoded(texts, order) for x in walker(Lanes.of(part))], pa.string())
                found.append(prints.take(pa.array(np.argsort(order))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in held), *found], [*held, *names])

    return source.mapInArrow(run, schema)


def share(a: str, b: str) -> float:
    """Share of the sampled characters in which two fingerprints agree: 0 to 1."""
    return float(np.mean(np.frombuffer(a.encode("ascii"), np.uint8) == np.frombuffer(b.encode("ascii"), np.uint8)))
