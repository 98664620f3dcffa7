"""Audit how far sources differ in the words they use, language by language.

Every source has a probability for each term of its language, from smoothed
counts. Two sources are as far apart as their probabilities are, summed over all
terms. The terms of a language are numbered and cut into ranges; in each range
every source's counts form a segment tree. Trees are hash-consed: equal
subtrees, such as those without any count, are one shared node. Two trees are
compared from their roots down at once, and a pair of nodes is priced once
however often it is met.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.order import number_rows

SCALE = 1_000_000_000
SMOOTHING = 5
PIECE_BYTES = 1 << 22
HELD_TERMS = 1 << 19

# Letters and all bytes outside ASCII make up terms, with A-Z lower-cased; any other byte parts them.
_TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b) in string.ascii_letters else 0x20 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes at a time."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, docs) of texts, added up over as many as fit; the empty term stands for every document."""
    counts, docs, added = defaultdict(Counter), defaultdict(Counter), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in docs.items():
            rows = [(lang, source, term, counts[lang, source][term], n) for term, n in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                                             ["lang", "source", "term", "count", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            seen = {b""}
            for terms in _terms(text):
                counts[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            added += len(seen)
            if added > HELD_TERMS:
                added = sum(map(len, docs.values()))
                if added > HELD_TERMS // 2:
                    yield from flush()
                    added = 0
    yield from flush()


def count_terms(docs: DataFrame, min_docs: int, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, term, docs, total, counts) for the terms in at least min_docs documents of their language.

    counts holds (source, count) for the sources that use the term. The empty term
    is always there and lists every source of the language, with count 0.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    found = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))
    found = found.mapInArrow(_count_batches, "lang string, source string, term binary, count long, docs long")
    return (found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("counts"))
            .filter((F.col("docs") >= min_docs) | (F.octet_length("term") == 0)).withColumn("term", F.col("term").cast("string")))


def _probability(count: Column, total: Column) -> Column:
    """A term's smoothed probability in units of 1/SCALE, rounded down, and 1; exact for counts of any size."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, total.cast("decimal(20,0)"))


def _probabilities(counts: np.ndarray, total: int) -> np.ndarray:
    """_probability by long division, three digits a step, so that nothing exceeds 64 bits; 0 where counts are negative."""
    found, rest = np.zeros_like(counts), counts + SMOOTHING
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + part
    return np.where(counts < 0, 0, found + 1)


def share_subtrees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of counts: (value of each leaf, (left, right) of the nodes of each level up, root of each row).

    The number of columns is a power of two. Equal subtrees have one number.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, below, levels = nodes.reshape(counts.shape), len(values), []
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, 0::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // below, pairs % below))
        nodes, below = above.reshape(len(counts), -1), len(pairs)
    return values, levels, nodes[:, 0]


def compare_trees(a: int, b: int, prices_a: np.ndarray, prices_b: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> int:
    """Sum of |price_a - price_b| over the leaves of two trees, with every pair of nodes opened once."""
    left_of, right_of, met = np.array([a]), np.array([b]), []
    for i in reversed(range(len(levels))):
        left, right = levels[i]
        below = len(levels[i - 1][0]) if i else len(prices_a)
        pairs = np.concatenate([left[left_of] * below + left[right_of], right[left_of] * below + right[right_of]])
        pairs, places = np.unique(pairs, return_inverse=True)
        met.append(places.reshape(2, -1))
        left_of, right_of = pairs // below, pairs % below
    sums = np.abs(prices_a[left_of] - prices_b[right_of])
    for places in reversed(met):
        sums = sums[places[0]] + sums[places[1]]
    return int(sums[0])


def _compare_range(rows: pa.Table, leaves: int) -> pa.Table:
    """(lang, a, b, value) for all pairs of sources in one range of terms.

    Rows with place -1 name the sources with their totals, those with place -2
    the number of terms in the range; the others are counts.
    """
    place, count = rows["place"].to_numpy(), rows["count"].to_numpy()
    names = np.array(rows["source"].to_pylist(), object)
    sources = np.flatnonzero(place == -1)
    sources = sources[np.argsort(names[sources])]
    row_of = {name: i for i, name in enumerate(names[sources])}
    counts = np.full((len(sources), leaves), -1)
    counts[:, : count[place == -2][0]] = 0
    cells = place >= 0
    counts[[row_of[n] for n in names[cells]], place[cells]] = count[cells]
    values, levels, roots = share_subtrees(counts)
    prices = [_probabilities(values, max(total, 1)) for total in count[sources]]
    pairs = [(names[sources[i]], names[sources[j]], compare_trees(roots[i], roots[j], prices[i], prices[j], levels))
             for i in range(len(sources)) for j in range(i + 1, len(sources))]
    a, b, value = zip(*pairs) if pairs else ((), (), ())
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(pairs), pa.string()), "a": pa.array(a, pa.string()),
                     "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def diverging_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, leaves: int = 4096, **columns: str) -> DataFrame:
    """For every source of a language: its distance to each other one, and the terms it uses more than the language does.

    Returns lang, source, part, item, value and rank. In part `pair`, item is the
    other source and value their distance; in part `term`, item is one of the
    top_terms terms and value how much likelier it is than in the language. Terms
    count if min_docs documents of the language have them. Probabilities are in
    units of 1/1,000,000,000.

    Null texts, languages and sources count as empty. Repeated rows count each
    time. A source without terms is compared like any other; where a language
    keeps no terms, distances are 0. Long texts are read a few megabytes at a time.
    A task holds the counts of `leaves` terms, a power of two, for all sources of one language.
    """
    terms = count_terms(docs, min_docs, **columns).checkpoint()
    real = F.octet_length("term") > 0
    langs = (terms.groupBy("lang").agg(F.count_if(real).alias("terms"), F.sum("total").alias("total"))
             .withColumn("total", F.col("total") + SMOOTHING * F.col("terms")))
    cells = terms.select("lang", "term", "total", F.explode("counts").alias("cell")).select("lang", "term", "total", "cell.*")
    sources = (cells.groupBy("lang", "source").agg(F.sum("count").alias("count")).join(langs.select("lang", "terms"), "lang")
               .select("lang", "source", (F.col("count") + SMOOTHING * F.col("terms")).alias("source_total"))).checkpoint()

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    said = (cells.filter(real & (F.col("count") > 0)).join(sources, ["lang", "source"])
            .join(langs.select("lang", F.col("total").alias("lang_total")), "lang")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (_probability(F.col("count"), F.col("source_total")) - _probability(F.col("total"), F.col("lang_total"))).alias("value"))
            .filter("value > 0").withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms))

    # Terms of like frequency lie together, so that rare ones share their subtrees.
    numbered = number_rows(terms.filter(real), ["lang"], ["docs", "term"])
    counts = (numbered.select("lang", F.floor(F.col("place") / leaves).alias("range"), (F.col("place") % leaves).alias("place"), F.explode("counts").alias("cell"))
              .select("lang", "range", "place", "cell.source", "cell.count"))
    last = F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / leaves)
    ranges = langs.select("lang", "terms", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("range"))
    widths = ranges.select("lang", "range", F.lit(-2).cast("long").alias("place"), F.lit("").alias("source"),
                           F.least(F.lit(leaves), F.col("terms") - F.col("range") * leaves).cast("long").alias("count"))
    totals = ranges.join(sources, "lang").select("lang", "range", F.lit(-1).cast("long").alias("place"), "source", F.col("source_total").alias("count"))
    pairs = (counts.unionByName(widths).unionByName(totals).groupBy("lang", "range")
             .applyInArrow(lambda rows: _compare_range(rows, leaves), "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    sides = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    apart = (pairs.withColumn("side", F.explode(sides)).select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")
             .withColumn("rank", F.row_number().over(by_value)))
    return apart.unionByName(said)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of all documents differ, and the terms that mark each."""
    return diverging_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
