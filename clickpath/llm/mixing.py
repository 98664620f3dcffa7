"""Mix documents of many sources to target weights with a low-discrepancy schedule.

Slot i of the mixture belongs to the source whose share of [0, 1) holds the
golden-ratio point frac(i * phi), so every stretch of the schedule is close to
the target weights. Each source is a stream of its documents in hashed order,
repeated as often as its target needs, and cut into as many blocks of equal
size as it has slots: its n-th slot takes its n-th block.

Sizes count words. Nothing is ever ordered per source as a whole: prefix sums
run over hash buckets first and within each bucket after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GOLDEN = 0x9E3779B97F4A7C15  # frac(phi) * 2^64
WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 12
RUN = 4096


def word_count(text: Column) -> Column:
    """Words in a text: 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """sources (source, ...) plus weight: the weights in turn, by code point of the name and null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """sources (source, source_size, weight) plus target: words each source gives to a mixture of all sizes' sum.

    A source gives its weight's share but at most max_repeats times its size;
    what it cannot give is shared among the others by weight. With the sources
    in order of size by weight, the words left after the first ones' caps, by
    the others' weight, are most where the first source without a cap comes.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    levels = sources.withColumn("level", level)
    return (levels.withColumn("target", F.least(F.max("level").over(Window.partitionBy()) * F.col("weight"), cap.cast("double")))
            .drop("level"))


def _running(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """df plus the sum of value over the rows before each one, by keys in order of bucket and order columns."""
    sums = df.groupBy(*keys, bucket).agg(F.sum(value).alias("__sum"))
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(k).alias(f"__{k}") for k in [*keys, bucket]], F.coalesce(F.sum("__sum").over(w), F.lit(0)).alias("__start"))
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [df[k].eqNullSafe(starts[f"__{k}"]) for k in [*keys, bucket]]
    return (df.join(starts, same).withColumn(name, F.col("__start") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .drop("__start", *[f"__{k}" for k in [*keys, bucket]]))


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """(slot, place, turn): slot numbers of the mixture, the source's place and how many slots it had before.

    sources: place and target, one row each. There is about one slot per
    `block` words. A source that no point falls to gets one slot at the end.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total // block) + (total > 0)
    order = Window.orderBy("place")
    spans = (sources.filter("target > 0")
             .withColumn("high", F.sum("target").over(order) / F.lit(total or 1.0))
             .withColumn("low", F.lag("high", 1, 0.0).over(order)))
    cells = 1 << CELL_BITS
    by_cell = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    # frac(i * phi), from i's high and low parts so that doubles stay exact enough.
    high_step = (GOLDEN << 20) % (1 << 64) / float(1 << 64)
    point = (F.shiftright("id", 20) * F.lit(high_step) + F.col("id") % (1 << 20) * F.lit(GOLDEN / float(1 << 64))) % 1
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    drawn = (points.join(by_cell, "cell")
             .filter((F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | (F.col("high") >= 1)))
             .select("slot", "place"))
    missed = spans.join(drawn.select("place").distinct(), "place", "left_anti").select((F.col("place") + slots).alias("slot"), "place")
    drawn = drawn.unionByName(missed).withColumn("run", F.floor(F.col("slot") / RUN)).withColumn("one", F.lit(1))
    return _running(drawn, ["place"], "run", ["slot"], "one", "turn").select("slot", "place", "turn")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, block: int = 1024,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of a mixture as large as all documents together.

    documents: id, size, source_size, target and the source's place, one row
    per input row. pieces: slot, id, copy, start and length - words
    [start, start + length) of the document stand in that slot, in its copy-th use.

    Null and empty texts have size 0 and are never taken. A null source is a
    source of its own and comes last. Rows that repeat an id are documents of
    their own in the sums, and their pieces carry the same id.
    """
    spread = F.xxhash64(F.col(id_col), F.lit(11))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       spread.alias("spread"), F.shiftrightunsigned(spread, 52).alias("bucket"))
    rows = rows.checkpoint()
    sources = targets(cyclic_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), max_repeats)
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")).checkpoint()
    slots = schedule(sources.select("place", "target"), block).checkpoint()
    named = sources.select(F.col("source").alias("__source"), "source_size", "target", "place")
    documents = rows.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    laid = _running(documents.filter("size > 0"), ["place"], "bucket", ["spread", "id"], "size", "begin")
    turns = slots.groupBy("place").agg(F.count("*").alias("turns")).withColumnRenamed("place", "__place")
    laid = laid.join(turns, F.col("place") == F.col("__place"))
    words = F.round("target").cast("long")
    copies = laid.withColumn("words", words).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    copies = copies.withColumn("a", F.col("begin") + F.col("copy") * F.col("source_size")).filter("a < words")
    copies = copies.withColumn("b", F.least(F.col("a") + F.col("size"), F.col("words")))
    # Block n of a source covers [n * words div turns, (n + 1) * words div turns).
    holder = lambda at: f"(({at} + 1) * turns - 1) div words"
    parts = copies.withColumn("turn", F.explode(F.expr(f"sequence({holder('a')}, {holder('(b - 1)')})")))
    low, high = F.expr("turn * words div turns"), F.expr("(turn + 1) * words div turns")
    parts = (parts.withColumn("from", F.greatest("a", low)).withColumn("to", F.least("b", high))
             .select("place", "turn", "id", "copy", (F.col("from") - F.col("a")).alias("start"), (F.col("to") - F.col("from")).alias("length")))
    pieces = slots.join(parts, ["place", "turn"]).select("slot", "id", "copy", "start", "length")
    return documents.drop("spread", "bucket"), pieces


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes, repeats counted."""
    documents, pieces = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = pieces.groupBy("id").agg(F.sum("length").alias("taken"))
    return (documents.join(taken, "id", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture as documents with all their columns: each as often as its source's repeats use it."""
    _, pieces = mix_sources(docs, **options)
    used = pieces.select(F.col("id").alias("__used"), "copy").distinct().select("__used")
    return docs.join(used, F.col(options.get("id_col", "doc_id")) == F.col("__used")).select(*[docs[f"`{c}`"] for c in docs.columns])
