"""Vectorised hashing of words, shared by the operators that read whole texts in Arrow batches.

Texts arrive as UTF-8 bytes, so malformed characters never stop a job. Work
goes through numpy in chunks of about a megabyte whatever the batch size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = (1 << 64) - 1

SPACE, WORD, MARK = 0, 1, 2


def packed(column: str) -> Column:
    """A text or binary column compressed, so that shuffles and checkpoints of whole texts stay small; null counts as empty."""
    squeeze = F.pandas_udf(lambda texts: texts.map(lambda t: zlib.compress(t, 1)), "binary")
    return squeeze(F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary")))


def unpacked(value: bytes) -> bytes:
    """The bytes of a packed text."""
    return zlib.decompress(value)


def byte_classes(split_marks: bool = False) -> np.ndarray:
    """Class of each byte: white space (0x20, 0x09-0x0D), word, or punctuation if told apart."""
    classes = np.full(256, WORD, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = SPACE
    if split_marks:
        for b in range(0x21, 0x7F):
            if not chr(b).isalnum():
                classes[b] = MARK
    return classes


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of many texts at once with prefix sums of a polynomial hash."""

    def __init__(self, lower: bool = True, split_marks: bool = False):
        self.classes = byte_classes(split_marks)
        self.values = _byte_values(lower)
        self.up = self.down = np.empty(0, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, bounds): words of text i are hashes[bounds[i]:bounds[i + 1]]."""
        joined = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
        self._powers(len(joined) + 1)
        kind = self.classes[joined]
        edge = np.flatnonzero(np.diff(kind, prepend=SPACE, append=SPACE))
        starts = edge[:-1][kind[edge[:-1]] != SPACE] if len(edge) else edge
        ends = edge[np.searchsorted(edge, starts, side="right")] if len(edge) else edge
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(self.values[joined] * self.up[: len(joined)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return hashes, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of n words; a text with fewer words is one run; none without words."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i])
    return out


def chunks(texts: list[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) in runs of about `limit` bytes; null counts as empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held
