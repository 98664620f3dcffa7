"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 512
HEADS = 32
TURNS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named for its smallest node.

    Distributed union-find by stars: nodes hang their larger neighbours on the
    smallest one they know, then their smaller ones, until nothing changes.
    Each step is an aggregation and a join, so no task gathers a node's links.
    Edges with a null end and loops are ignored.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        links = small.select("e.a", "e.b").filter("a <> b").distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """members (bucket, key, ...) plus their component, of the buckets whose keys `labels` does not connect yet.

    A key without links is a component of its own.
    """
    named = (members.join(labels.select(F.col("node").alias("key"), F.col("component").alias("__c")), "key", "left")
             .withColumn("component", F.coalesce("__c", "key")).drop("__c"))
    split = (named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
             .filter("low <> high").select("bucket", "size"))
    return named.join(split, "bucket")


def pairs_between_components(members: DataFrame, alike: Column) -> DataFrame:
    """Distinct pairs (a, b), a < b, that share a bucket of `unsettled` members but no component, and for which `alike` holds.

    `alike` compares the columns of x with those of y inside the join, so other
    pairs are never written. A bucket is cut into blocks of about BLOCK members
    and every two blocks meet under a join key of their own, so a large bucket
    spreads over many tasks.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    held = members.withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    row = F.struct(*[c for c in members.columns if c not in ("bucket", "size")])
    x = held.select("bucket", F.col("block").alias("i"), F.explode(F.sequence("block", blocks - 1)).alias("j"), row.alias("x"))
    y = held.select("bucket", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"), row.alias("y"))
    once = (F.col("i") < F.col("j")) | (F.col("x.key") < F.col("y.key"))
    return (x.join(y, ["bucket", "i", "j"]).filter(once & (F.col("x.component") != F.col("y.component")) & alike)
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())


def pairs_with_heads(members: DataFrame, alike: Column, turn: int) -> DataFrame:
    """Like `pairs_between_components`, but each member meets only HEADS members of its bucket, others in each turn."""
    row = F.struct(*[c for c in members.columns if c not in ("bucket", "size")])
    drawn = members.select("bucket", F.xxhash64("key", F.lit(turn)).alias("draw"), row.alias("x"))
    heads = drawn.groupBy("bucket", F.pmod("draw", F.lit(HEADS)).alias("slot")).agg(F.min(F.struct("draw", "x")).alias("head")).select("bucket", "head.x")
    return (members.select("bucket", row.alias("y")).join(heads, "bucket").filter((F.col("x.component") != F.col("y.component")) & alike)
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())


def connect_members(members: DataFrame, details: DataFrame, labels: DataFrame, alike: Column, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """labels (node, component) extended by every link between members (bucket, key) of one bucket.

    `alike` compares the details (key, ...) of x and y, and `similar` keeps the
    pairs that are links. As long as that connects many, members of large buckets
    meet a few others only, so a large group of similar members has become one
    component before all pairs that are left between components are compared.
    """
    def open_members() -> DataFrame:
        return unsettled(members, labels).join(details, "key").checkpoint()

    for turn in range(TURNS):
        rest = open_members()
        large = rest.filter(F.col("size") > 4 * HEADS)
        links = similar(pairs_with_heads(large, alike, turn)).checkpoint()
        found = links.count()
        if found:
            labels = connected_components(links.union(labels.select("node", "component")))
        if found * 10 <= large.select("key").distinct().count():
            break
    else:
        rest = open_members()
    links = similar(pairs_between_components(rest, alike)).checkpoint()
    return labels if links.isEmpty() else connected_components(links.union(labels.select("node", "component")))
