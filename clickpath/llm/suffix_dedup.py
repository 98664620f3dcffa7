"""Remove passages that occur more than once in a corpus, found by sorting suffixes.

A passage of `length` bytes is named for the lowest hash of its inner grams, so
its occurrences meet in one group wherever they stand. Within a group suffixes
are sorted in two stages: those smaller than their successor directly, the rest
by scanning the buckets; neighbours with a common prefix of `length` bytes are
repeats. Only groups whose anchor occurs twice are looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.text import WordHasher, mix

BLOCK_BYTES = 1 << 17
MAX_STARTS = 4096
MANY = 200


class Grams:
    """Hashes of all byte strings of one length in a text."""

    def __init__(self):
        self.hasher = WordHasher(lower=False)

    def __call__(self, text: np.ndarray, n: int) -> np.ndarray:
        self.hasher._powers(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.hasher.values[text] * self.hasher.up[: len(text)], out=sums[1:])
        return mix((sums[n:] - sums[:-n]) * self.hasher.down[: len(text) - n + 1])


def sliding(values: np.ndarray, width: int, op: np.ufunc) -> np.ndarray:
    """op over every run of `width` values, in two passes over blocks of that width."""
    size = -(-len(values) // width) * width
    blocks = np.pad(values, (0, size - len(values)), mode="edge").reshape(-1, width)
    ahead = op.accumulate(blocks, axis=1).ravel()
    behind = op.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return op(behind[:n], ahead[width - 1 : width - 1 + n])


def two_stage_suffix_array(text: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of text (uint8) in order of at least their first `length` bytes."""
    n = len(text)
    change = np.flatnonzero(np.diff(text.astype(np.int16), append=-1))
    following = change[np.searchsorted(change, np.arange(n))]
    after = np.append(text, 0)[following + 1].astype(np.int16)
    after[following == n - 1] = -1
    smaller = text < after
    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i : i + length]), np.int64)
    starts = np.searchsorted(text[direct], np.arange(257)) if len(direct) else np.zeros(257, int)
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[text[-1]].append(np.array([n - 1]))

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        ends = np.flatnonzero(np.diff(symbols[order], append=-1 if symbols.dtype != np.uint8 else symbols[order][-1:] + 1)) + 1 if len(order) else []
        at = 0
        for end in ends:
            part = before[order[at:end]]
            buckets[text[part[0]]].append(part)
            at = end

    out = []
    for symbol in range(256):
        bucket, i = buckets[symbol], 0
        while i < len(bucket):
            induce(bucket[i])
            i += 1
        own = direct[starts[symbol] : starts[symbol + 1]]
        induce(own)
        out += [*bucket, own]
    return np.concatenate(out)


def repeated_starts(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """Per context, the starts of its strings of `length` bytes that stand elsewhere in them too."""
    text = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    begin = np.cumsum(sizes + 1) - sizes - 1
    valid = np.zeros(len(text), bool)
    for a, size in zip(begin.tolist(), sizes.tolist()):
        valid[a : a + size - length + 1] = True
    suffixes = two_stage_suffix_array(text, length)
    suffixes = suffixes[valid[suffixes]]
    pair, shared = np.arange(len(suffixes) - 1), 0
    while shared < length and len(pair):  # common prefixes of neighbours, a byte at a time for those still alike
        pair = pair[text[suffixes[pair] + shared] == text[suffixes[pair + 1] + shared]]
        shared += 1
    hit = np.zeros(len(text), bool)
    hit[suffixes[pair]] = hit[suffixes[pair + 1]] = True
    return [np.flatnonzero(hit[a : a + size]) for a, size in zip(begin.tolist(), sizes.tolist())]


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each stretch of consecutive numbers."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist()))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(id, anchors): lowest gram hashes of all strings of `length` bytes, as often as they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, half = Grams(), length // 2
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = np.frombuffer(value.as_buffer() or b"", np.uint8)
                if len(text) < length:
                    found.append([])
                    continue
                hashes = grams(text, half)
                width = length - half + 1
                low = sliding(hashes, width, np.minimum)
                edge = np.zeros(width - 1, np.uint64)
                highest = sliding(np.concatenate((edge, low, edge)), width, np.maximum)
                found.append(hashes[hashes == highest].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "anchors"])

    return docs.mapInArrow(run, "id long, anchors array<long>")


def _contexts(suspects: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, context, id, start): the bytes of all strings that an anchor names, cut from suspects (id, text, anchors)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, half = Grams(), length // 2
        names = ["anchor", "digest", "context", "id", "start"]
        for batch in batches:
            rows = []
            for doc, value, anchors in zip(batch["id"].to_pylist(), batch["text"], batch["anchors"]):
                raw = value.as_py()
                low = sliding(grams(np.frombuffer(raw, np.uint8), half), length - half + 1, np.minimum).view(np.int64)
                cuts = np.union1d(np.flatnonzero(np.diff(low)) + 1, np.arange(0, len(low), MAX_STARTS))
                wanted = np.isin(low[cuts], anchors.values.to_numpy())
                for a, b in zip(cuts[wanted].tolist(), np.append(cuts[1:], len(low))[wanted].tolist()):
                    part = raw[a : b + length - 1]
                    rows.append((int(low[a]), hashlib.blake2b(part, digest_size=16).digest(), part, doc, a))
                if len(rows) > 10_000:
                    yield _batch(rows, names)
                    rows = []
            yield _batch(rows, names)

    return suspects.mapInArrow(run, "anchor long, digest binary, context binary, id long, start long")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"digest": pa.binary(), "context": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds.get(n, pa.int64())) for i, n in enumerate(names)], names)


FOUND = ["anchor", "digest", "first", "last"]
FOUND_SCHEMA = "anchor long, digest binary, first long, last long"


def _sorted_repeats(groups: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the contexts of each anchor, sorting blocks of whole groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found = repeated_starts([c for _, _, c in held], length)
            return _batch([(a, d, x, y) for (a, d, _), starts in zip(held, found) for x, y in runs(starts)], FOUND)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "context"))):
                if size > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield flush()

    return (groups.select("anchor", "digest", "context").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, FOUND_SCHEMA))


def _counted_repeats(groups: DataFrame, length: int) -> DataFrame:
    """The same for anchors with many contexts, counting the digests of their strings across tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in batches:
            for anchor, digest, context in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "context"))):
                found = grams(np.frombuffer(context, np.uint8), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * len(found), pa.int64()), pa.array([digest] * len(found), pa.binary()),
                                                  pa.array(np.arange(len(found))), pa.array(found)], ["anchor", "digest", "first", "name"])

    strings = groups.select("anchor", "digest", "context").mapInArrow(run, "anchor long, digest binary, first long, name long")
    twice = strings.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    return strings.join(twice, "name").select("anchor", "digest", "first", F.col("first").alias("last"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_removed, n_spans) of the documents that lose bytes: each byte that a repeated string of `length` bytes covers goes.

    Repeats are judged on the input, within and across documents, and can
    overlap; strings never cross documents. Texts are UTF-8 bytes; null counts as
    empty, and texts shorter than `length` never lose anything. Ids must be
    unique; documents without repeats have no row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    uses = _anchors(texts.filter(F.length("text") >= length), length).select("id", F.explode("anchors").alias("anchor")).checkpoint()
    repeated = uses.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    lists = uses.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    suspects = texts.join(lists, "id").checkpoint()

    contexts = _contexts(suspects, length)
    distinct = contexts.groupBy("anchor", "digest", "context").agg(F.count("*").alias("n")).checkpoint()
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("contexts"))
    groups = distinct.join(sizes, "anchor").filter("contexts > 1 or n = 1")  # copies of one context need no sorting
    copies = distinct.filter("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.length("context") - length).cast("long").alias("last"))
    found = (copies.unionByName(_sorted_repeats(groups.filter(F.col("contexts") <= MANY), length))
             .unionByName(_counted_repeats(groups.filter(F.col("contexts") > MANY), length)))
    spans = (contexts.select("anchor", "digest", "id", "start").join(found, ["anchor", "digest"]).groupBy("id")
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length).alias("b"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, raw, spans in zip(*(batch[c].to_pylist() for c in ("id", "text", "spans"))):
                text = np.frombuffer(raw, np.uint8)
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, [s["a"] for s in spans], 1)
                np.add.at(depth, [s["b"] for s in spans], -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((doc, text[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                                             ["id", "kept", "n_removed", "n_spans"])

    return suspects.select("id", "text").join(spans, "id").mapInArrow(cut, "id long, kept binary, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that occur twice are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = remove_repeats(docs).select(F.col("id"), F.sha2("kept", 256).alias("kept"), "n_removed", "n_spans")
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return (whole.join(cut, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256")))
