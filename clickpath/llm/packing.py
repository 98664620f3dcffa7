"""Pack tokenised documents into training sequences, in order, by dynamic programming.

The documents of a run stand one after the other and are cut into windows of
at most `length` tokens. A window costs its padding, and a cut inside a
document costs a penalty: little at the end of a sentence, more elsewhere. The
cheapest cuts are found in one pass: the best earlier cut within reach is the
head of a queue kept in rising order of cost plus position.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SEPARATOR = 0
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Encoder:
    """Byte-level BPE ids of texts, from a file of ranked tokens."""

    def __init__(self, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"):
        import tiktoken

        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.ends_sentence = np.zeros(len(ranks) + 1, bool)
        self.ends_sentence[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?")) or b"\n" in token]] = True

    def __call__(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special={SPECIAL} if SPECIAL in text else set(), disallowed_special=())


def choose_cuts(spots: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest subset of rising spots (first and last included) at most `length` apart.

    A window pads up to `length`; the last one needs none where it is a power of two long.
    """
    at, price = spots.tolist(), penalties.tolist()
    cost, back, queue, last = [0.0], [0], deque([0]), len(at) - 1
    for j in range(1, len(at)):
        p = at[j]
        while at[queue[0]] < p - length:
            queue.popleft()
        i = queue[0]
        best = cost[i] + at[i] + length - p
        if j == last:
            for k in range(max(0, j - length), j):
                if (p - at[k]).bit_count() == 1 and p - at[k] <= length and cost[k] < best:
                    best, i = cost[k], k
        cost.append(best + price[j])
        back.append(i)
        reach = cost[j] + p
        while queue and cost[queue[-1]] + at[queue[-1]] >= reach:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], last
    while j:
        j = back[j]
        cuts.append(at[j])
    return cuts[::-1]


def pack_run(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, length: int = 1024,
             sentence_penalty: float = 2, cut_penalty: float = 4) -> list[int]:
    """Window bounds for documents that end at `ends` in ids. Long sentences can be cut every length/64 tokens."""
    price = np.full(len(ids) + 1, -1.0)
    price[1:][sentence_end[ids]] = sentence_penalty
    price[ends - 1] = -1
    price[ends] = price[0] = 0
    marks = np.flatnonzero(price >= 0)
    step = max(length // 64, 1)
    extra = (np.diff(marks) - 1) // step
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    price[np.repeat(marks[:-1], extra) + nth * step] = cut_penalty
    spots = np.flatnonzero(price >= 0)
    return choose_cuts(spots, price[spots], length)


def pack(docs: DataFrame, folder: str | None = None, length: int = 1024, run_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of docs (doc_id, text) in sequences of at most `length` (a power of two) tokens.

    Each piece holds ids [start, start + length) of its document, whose ids end
    with one separator, and stands at `offset` of its sequence. Documents keep
    the order of their partition and are packed in runs of about `run_tokens`
    tokens; a recomputed partition gives the same sequences.

    A null or empty text is a lone separator. Rows that repeat an id are packed
    once per row. A null id stays null. An empty table gives no rows.
    """
    names = [field.split()[0] for field in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(folder)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            ids = np.concatenate([x for _, x in held])
            ends = np.cumsum([len(x) for _, x in held])
            cuts = np.array(pack_run(ids, ends, encode.ends_sentence, length))
            bounds = np.union1d(cuts, ends)
            bounds = bounds if bounds[0] == 0 else np.concatenate(([0], bounds))
            a, b = bounds[:-1], bounds[1:]
            doc, window = np.searchsorted(ends, a, side="right"), np.searchsorted(cuts, a, side="right") - 1
            begin = ends - [len(x) for _, x in held]
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * i : 4 * j]) for i, j in zip(a.tolist(), b.tolist())]
            columns = [pa.array([held[i][0] for i in doc], pa.int64()), a - begin[doc], b - a, crc, (ends - begin)[doc],
                       window + sequence, a - cuts[window]]
            sequence += len(cuts) - 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode((text.as_py() or b"").decode("utf-8", "replace"))
                held.append((doc_id, np.append(ids, np.uint32(SEPARATOR))))
                size += len(ids) + 1
                if size >= run_tokens:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
