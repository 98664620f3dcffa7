"""Exact Jaccard similarity join of documents' word shingles, by PartEnum signatures.

Two sets that are similar enough differ in few elements. Hash all shingles into
more partitions than that, and some partition holds the same elements of both:
its content is a signature they share. Sets are banded by size, since the
number of differing elements grows with it, and small sets use subsets of two
out of three partitions, which hold more elements each. Of its signatures a set
keeps the heaviest, just enough that one shared signature is always left.

A first pass over the texts marks the signatures that occur more than once, so
that the others are never written. Each set is then compared with one other of
every signature it has. Where a signature still holds unconnected sets, they are
compared with a few more, and at last with each other. Small sketches rule out
most pairs before any sets are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.components import connect_members, connected_components
from clickpath.llm.text import WordHasher, chunks, mix, ngrams
from clickpath.session import work_dir

GROWTH = 1.5
TRIPLES_UP_TO = 16
# Signatures are told apart by 32 bits while repeated ones are looked for: slices times places in each.
SLICES, PLACES = 1 << 10, 1 << 22
HELD = 1 << 22


class PartEnum:
    """Signatures of sets such that any two with Jaccard similarity of `percent` or more share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = [1]

    def differing(self, size: int) -> int:
        """Elements in which a set of this size can differ from a similar one."""
        return size * (100 - self.percent) // self.percent

    def bands_of(self, size: int) -> list[tuple[int, int]]:
        """(band, its largest set) for each band that takes sets of this size: their own, and those whose sets can have them as a larger partner."""
        while self.bands[-1] <= size:
            self.bands.append(max(self.bands[-1] + 1, int(self.bands[-1] * GROWTH)))
        out = []
        for j in range(len(self.bands) - 2, -1, -1):
            top = (self.bands[j + 1] - 1) * 100 // self.percent
            if top < size:
                break
            if self.bands[j] <= size:
                out.append((j, top))
        return out

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate([self._band(hashes, j, top) for j, top in self.bands_of(len(hashes))]))

    def _band(self, hashes: np.ndarray, band: int, top: int) -> np.ndarray:
        most, own = self.differing(top), self.differing(len(hashes))
        triples = 0 < most <= TRIPLES_UP_TO
        groups = most // 2 + 1 if triples else most + 1
        n = groups * 3 if triples else groups
        part = ((mix(hashes + np.uint64(band)) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        weight = np.bincount(part, minlength=n)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes[order]))))
        ends = np.cumsum(weight)
        content = sums[ends] - sums[ends - weight]
        agree = groups - own
        if triples:
            # All but one of three partitions; `own` differences leave at least this many subsets alike.
            weight = (weight.reshape(-1, 3).sum(axis=1, keepdims=True) - weight.reshape(-1, 3)).ravel()
            content = (content.reshape(-1, 3).sum(axis=1, keepdims=True) - content.reshape(-1, 3)).ravel()
            agree = 3 * groups - 2 * own if own <= groups else 2 * groups - own
        signatures = mix(content + mix(np.arange(len(content), dtype=np.uint64) + np.uint64((band + 1) << 32)))
        heaviest = np.lexsort((signatures, weight))[agree - 1 :]
        return signatures[heaviest]


def shingle_sets(texts: list[bytes], words: int, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of words."""
    hashes, bounds = hasher(texts)
    return [np.unique(ngrams(hashes[a:b], words)) for a, b in zip(bounds[:-1], bounds[1:])]


def digest(elements: np.ndarray) -> int | None:
    """Key by which equal sets are told; null for the empty one."""
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]) if len(elements) else None


def _signed(batch: pa.RecordBatch, words: int, hasher: WordHasher, sign: PartEnum) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray]]]:
    """(index of the first text, sets, their signatures) for about a megabyte of a batch's texts at a time."""
    for first, part in chunks(batch["text"].to_pylist()):
        sets = shingle_sets(part, words, hasher)
        yield first, sets, [sign(s) if len(s) else s for s in sets]


def _repeated_signatures(docs: DataFrame, words: int, percent: int) -> np.ndarray:
    """Bit map of 16 MB: bit s >> 37 is set for every signature s that more than one row of docs (text) has.

    Of each signature only 32 bits travel, packed by slice of their range and at
    most twice a task. Other signatures can fall on the same bits, the more of
    them the larger the corpus; the map then rules out fewer, but never a repeated one.
    """
    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        top = np.sort((np.concatenate(held) >> np.uint64(32)).astype(np.uint32))
        top = top[np.concatenate((np.ones(min(2, len(top)), bool), top[2:] != top[:-2]))]
        ends = np.searchsorted(top, np.arange(1, SLICES + 1, dtype=np.uint64) * PLACES)
        low = (top & np.uint32(PLACES - 1)).view(np.uint8).reshape(-1, 4)[:, :3]
        found = [(i, low[a:b].tobytes()) for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int32()), pa.array([v for _, v in found], pa.binary())], ["slice", "places"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sign, held, size = WordHasher(), PartEnum(percent), [], 0
        for batch in batches:
            for _, _, signatures in _signed(batch, words, hasher, sign):
                held += signatures
                size += sum(map(len, signatures))
                if size > HELD:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bits, now = np.zeros(PLACES, np.uint8), np.zeros(PLACES >> 5, bool), None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["slice", "bits"])

        for batch in batches:
            for i, places in zip(batch["slice"].to_pylist(), batch["places"].to_pylist()):
                if i != now:
                    if now is not None:
                        yield done()
                    now = i
                    seen[:], bits[:] = 0, False
                wide = np.zeros((len(places) // 3, 4), np.uint8)
                wide[:, :3] = np.frombuffer(places, np.uint8).reshape(-1, 3)
                place = wide.view(np.uint32).ravel()
                again = np.concatenate((place[1:][place[1:] == place[:-1]], place[seen[place] > 0]))
                bits[again >> 5] = True
                seen[place] = 1
        if now is not None:
            yield done()

    sent = docs.select("text").mapInArrow(send, "slice int, places binary")
    counted = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(count, "slice int, bits binary")
    bits = np.zeros((SLICES, PLACES >> 8), np.uint8)
    for row in counted.collect():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, key, signatures, sketch): size and digest of each document's set, and its signatures that other documents may have.

    Only sets with such signatures have a sketch: 512 bits that say whether an
    odd number of elements falls there.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_signatures(docs, words, percent))

    def sketch(s: np.ndarray) -> np.ndarray:
        odd = np.bincount((mix(s) >> np.uint64(55)).astype(np.int64), minlength=512) % 2
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sign, bits = WordHasher(), PartEnum(percent), repeated.value
        for batch in batches:
            for first, sets, signatures in _signed(batch, words, hasher, sign):
                places = [s >> np.uint64(37) for s in signatures]
                kept = [s[(bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128) > 0].view(np.int64) for s, at in zip(signatures, places)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][first : first + len(sets)], pa.array(map(len, sets), pa.int64()), pa.array(map(digest, sets), pa.int64()), pa.array(kept, pa.list_(pa.int64())),
                     pa.array([sketch(s) if len(k) else None for s, k in zip(sets, kept)], pa.list_(pa.int64()))],
                    ["id", "n", "key", "signatures", "sketch"])

    return docs.mapInArrow(run, "id long, n long, key long, signatures array<long>, sketch array<long>")


def _elements(docs: DataFrame, words: int) -> DataFrame:
    """(key, hashes) of the sets of docs (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, part in chunks(batch["text"].to_pylist()):
                sets = shingle_sets(part, words, hasher)
                yield pa.RecordBatch.from_arrays([pa.array(map(digest, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "hashes"])

    return docs.select("text").mapInArrow(run, "key long, hashes binary")


def _may_be_similar(percent: int) -> F.Column:
    """Whether the sketches of x and y differ in no more bits than similar sets of their sizes differ in elements."""
    differing = sum(F.bit_count(F.get("x.sketch", i).bitwiseXOR(F.get("y.sketch", i))) for i in range(8))
    return differing * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _written(df: DataFrame, name: str) -> DataFrame:
    """df, written and read again: Spark then knows its size, and shuffles the texts that it joins only if it is large."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _similar(pairs: DataFrame, first: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets are similar enough, by comparing the sets; `first` names a document (key, id) that has each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                one, two = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((one, two))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = _written(first.join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key").select(F.col("id").alias("wanted")).distinct(), "wanted")
    hashes = _elements(texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"), words).dropDuplicates(["key"])
    left = hashes.select(F.col("key").alias("a"), F.col("hashes").alias("x"))
    right = hashes.select(F.col("key").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document: similar documents, and those similar to them, share a component.

    Two documents are similar when their sets of `words`-word shingles have a
    Jaccard similarity of at least `percent` / 100; a component is named for
    its smallest id. Words are lower-cased (A-Z). A text with fewer words is one
    shingle; a null, empty or blank text has none and is alone. Rows that
    repeat an id get one row each, and rows without an id are linked like others. Equal sets are told by 64-bit digests.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = _sets(texts, words, percent).checkpoint()
    first = sets.groupBy("key").agg(F.min("id").alias("id")).checkpoint()
    distinct = sets.filter("sketch is not null").drop("id").dropDuplicates(["key"]).checkpoint()
    uses = distinct.select("key", F.explode("signatures").alias("bucket"))
    heads = uses.groupBy("bucket").agg(F.min("key").alias("head"), F.max("key").alias("last")).filter("head <> last").drop("last")
    members = uses.join(heads, "bucket").checkpoint()

    sketches = distinct.select("key", "n", "sketch")
    nearest = (members.filter("head <> key").select("head", "key").distinct()
               .join(sketches.select(F.col("key").alias("head"), F.struct("key", "n", "sketch").alias("x")), "head")
               .join(sketches.select("key", F.struct("key", "n", "sketch").alias("y")), "key")
               .filter(_may_be_similar(percent)).select(F.col("head").alias("a"), F.col("key").alias("b")))

    compared = []

    def similar(pairs: DataFrame) -> DataFrame:
        fresh = _written(reduce(lambda left, old: left.join(old, ["a", "b"], "left_anti"), compared, pairs), "pairs")
        compared.append(fresh)
        return _similar(fresh, first, texts, words, percent)

    labels = connected_components(similar(nearest))
    labels = connect_members(members.select("bucket", "key"), sketches, labels, _may_be_similar(percent), similar)
    by_key = (first.join(labels.withColumnRenamed("node", "key"), "key", "left")
              .select("key", "id", F.coalesce("component", "key").alias("component")))
    names = by_key.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = by_key.join(names, "component").select("key", "component_id")
    return (sets.select("id", "n", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
