"""Join documents that few edits turn into each other.

Fingerprints of several random walks are cut into bands. Texts that agree on a
band are candidates; lengths and counts of character pairs rule out most of the
wrong ones, and the edit distance of the texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components, pairs_between_components, unsettled
from clickpath.llm.fingerprints import Lanes, Walker, by_length, decoded
from clickpath.llm.text import mix, packed, unpacked

WALKS, BANDS, ROWS = 6, 4, 10
FILTER_BITS = 1 << 25
PAGE_BITS = 1 << 15


def bands(chars: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ROWS characters, for characters by text, walk and sample; BANDS for each walk."""
    runs = chars.reshape(len(chars), WALKS * BANDS, ROWS)
    out = np.broadcast_to(mix(np.arange(1, WALKS * BANDS + 1, dtype=np.uint64)), runs.shape[:2])
    for i in range(ROWS):
        out = mix(out + runs[:, :, i])
    return out


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def sketch(text: str) -> np.ndarray:
    """512 bits that say whether an odd number of the text's character pairs falls there; an edit changes four at most."""
    chars = characters(text).astype(np.uint64)
    pairs = mix((chars[:-1] << np.uint64(32)) + chars[1:] + np.uint64(1)) >> np.uint64(55)
    return np.packbits((np.bincount(pairs.astype(np.int64), minlength=512) % 2).astype(np.uint8)).view(np.int64)


def agreeing(one: str, x: int, two: str, y: int) -> int:
    """How many characters of `one` from x on agree with those of `two` from y on."""
    most, same, size = min(len(one) - x, len(two) - y), 0, 64
    while same < most and one[x + same : x + min(same + size, most)] == two[y + same : y + min(same + size, most)]:
        same, size = min(same + size, most), 2 * size
    while size > 1:
        size //= 2
        upto = min(same + size, most)
        if one[x + same : x + upto] == two[y + same : y + upto]:
            same = upto
    return same


def within(one: str, two: str, most: int) -> bool:
    """Whether at most `most` characters inserted, removed or replaced turn one text into the other.

    For each number of edits, finds how far they lead on the diagonals of the
    table of both texts, so the work grows with the edits and not with the
    product of the lengths. Diagonals from which the edits left cannot lead to
    the end are passed over.
    """
    n, m = len(one), len(two)
    gap = m - n
    if abs(gap) > most:
        return False
    a, b = np.append(characters(one), np.uint32(0xFFFFFFFF)), np.append(characters(two), np.uint32(0xFFFFFFFE))
    middle = most + 1
    diagonals = np.arange(-middle, middle + 1)
    ends = np.minimum(n, m - diagonals)
    far = np.full(len(diagonals), -2, np.int64)
    far[middle] = -1
    for edits in range(most + 1):
        low = middle + max(-edits, gap - most + edits, -n)
        high = middle + min(edits, gap + most - edits, m) + 1
        at = np.maximum(np.maximum(far[low:high] + 1, far[low - 1 : high - 1]), far[low + 1 : high + 1] + 1)
        at = np.minimum(at, ends[low:high])
        other = at + diagonals[low:high]
        live = np.flatnonzero(a[at] == b[other])
        at[live] += 1
        other[live] += 1
        live = live[a[at[live]] == b[other[live]]]
        for i in live.tolist():
            at[i] += agreeing(one, int(at[i]), two, int(other[i]))
        far[low:high] = at
        if far[middle + gap] >= n:
            return True
    return False


def _signed(texts: DataFrame) -> DataFrame:
    """(id, key, n, sketch, buckets) for texts (id, key, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = Walker(WALKS, BANDS * ROWS)
        for batch in batches:
            sizes, sketches, buckets = [], [], []
            order = by_length(batch["text"])
            for part in decoded(batch["text"], order):
                sizes += map(len, part)
                sketches += map(sketch, part)
                buckets += [*bands(walker.characters(Lanes.of(part))).view(np.int64)]
            longs, rows = pa.list_(pa.int64()), pa.array(order)
            yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["key"].take(rows), pa.array(sizes, pa.int64()), pa.array(sketches, longs), pa.array(buckets, longs)],
                                             ["id", "key", "n", "sketch", "buckets"])

    return texts.mapInArrow(run, "id long, key long, n long, sketch array<long>, buckets array<long>")


def _may_be_similar(percent: int) -> Column:
    """Whether lengths and sketches of x and y allow for as few edits as similar texts have."""
    most = F.floor(F.greatest("x.n", "y.n") * percent / 100)
    differing = sum(F.bit_count(F.get("x.sketch", i).bitwiseXOR(F.get("y.sketch", i))) for i in range(8))
    return (F.abs(F.col("x.n") - F.col("y.n")) <= most) & (differing <= 4 * most)


def _only(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """texts without most of those whose key is not in keys, by a bit map of fixed size, so that few are shuffled after."""
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    pages = (keys.select(F.floor(bit / PAGE_BITS).alias("page"), (bit % PAGE_BITS).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit % PAGE_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = texts.withColumn("page", F.floor(bit / PAGE_BITS)).join(F.broadcast(pages), "page")
    return held.filter(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0).select(texts.columns)


def _similar(pairs: DataFrame, texts: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose texts are within `percent` edits per hundred characters of the longer one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                one, two = (unpacked(v.as_py()).decode("utf-8", "replace") for v in (x, y))
                keep.append(within(one, two, max(len(one), len(two)) * percent // 100))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(first, "key").checkpoint()
    held = _only(texts, keys).select("id", "key", packed("text").alias("text")).join(keys, ["id", "key"]).select("key", "text")
    left, right = held.select(F.col("key").alias("a"), F.col("text").alias("x")), held.select(F.col("key").alias("b"), F.col("text").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id) for every document: documents that few edits turn into each other, and those similar to them, share a class.

    Few means at most `percent` inserted, removed or replaced characters per
    hundred of the longer text; a class is named for its smallest id. No two
    texts further apart are linked. Texts with one edit in 200 characters,
    scattered at random, miss each other about once in 500 times, with one in
    100 about once in 12. Null counts as empty. Rows that repeat an id get one
    row each. Equal texts are told by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    signed = _signed(texts).checkpoint()
    first = signed.groupBy("key").agg(F.min("id").alias("id"))
    uses = signed.select("key", F.explode("buckets").alias("bucket"))
    shared = uses.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = uses.join(shared, "bucket").distinct()
    sketched = members.join(signed.select("key", "n", "sketch").dropDuplicates(["key"]), "key").checkpoint()

    heads = sketched.groupBy("bucket").agg(F.min(F.struct("key", "n", "sketch")).alias("x"))
    nearest = (sketched.select("bucket", F.struct("key", "n", "sketch").alias("y")).join(heads, "bucket")
               .filter((F.col("x.key") < F.col("y.key")) & _may_be_similar(percent))
               .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    labels = connected_components(_similar(nearest, texts, first, percent))
    rest = pairs_between_components(unsettled(sketched, labels).checkpoint(), _may_be_similar(percent))
    links = _similar(rest, texts, first, percent).checkpoint()
    if not links.isEmpty():
        labels = connected_components(links.union(labels.select("node", "component")))
    by_key = (first.join(labels.withColumnRenamed("node", "key"), "key", "left")
              .select("key", "id", F.coalesce("component", "key").alias("component")))
    names = by_key.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = by_key.join(names, "component").select("key", "class_id")
    return signed.select("id", "key").join(classes, "key").select(F.col("id").alias(id_col), "class_id")
