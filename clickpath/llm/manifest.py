"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

The rows of every source form a tree: runs of 16 digests are hashed into one,
level by level, up to the source's own root. The sources' roots form one more
tree, whose top is the dataset's root. Whoever holds the root can tell from a
row and its proof alone whether the row is as published.

Proofs come from pointer jumping. Every inner node starts with a pointer to its
parent and the siblings on that step. Each self-join replaces a pointer by its
target's and appends the target's siblings, which doubles the distance, so a
tree of any height takes a few joins. Leaves join last, run by run, so that
their proofs, which can outweigh short texts, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.order import number_rows

FAN = 16
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: `-` for a null, else the value's UTF-8 length, `:` and the value."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof's siblings."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _hash_runs(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of the next level, each with its members: up to 16 neighbours of a tree.

    A node's item names it by level, tree and place; size is the number of nodes
    of its tree on its level. A tree's only leaf is the tree's root as it is.
    """
    runs = (nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("place"))
            .agg((F.first("size") == 1).alias("alone"), F.ceil(F.first("size") / FAN).alias("size"),
                 F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("members")))
    digest = F.when(F.col("alone"), F.col("members")[0]["digest"]).otherwise(F.sha2(_joined(F.col("members")), 256))
    return runs.select(F.struct(F.lit(level).alias("level"), "tree", "place").alias("item"), "tree", "place", "size", "alone",
                       digest.alias("digest"), "members").checkpoint()


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], int]:
    """Hash nodes until every tree has one: (the nodes of each further level, the last level's number)."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while size > 1:
        level, size = level + 1, -(-size // FAN)
        nodes = _hash_runs(nodes.filter("size > 1"), level)
        levels.append(nodes)
    return levels, level


def _members(runs: DataFrame, *more: str) -> DataFrame:
    """Every member's item and digest, its run's item as `up`, and the siblings beside it as a proof of one step."""
    members, at = F.col("members"), F.col("at")
    step = F.struct(_joined(F.slice(members, F.lit(1), at)).alias("left"), _joined(F.slice(members, at + 2, F.lit(FAN))).alias("right"))
    return (runs.select(F.col("item").alias("up"), "alone", "members", *more, F.posexplode("members").alias("at", "member"))
            .select("up", F.col("member.item").alias("item"), F.col("member.digest").alias("digest"), *more,
                    F.when(F.col("alone"), F.array().cast(PROOF)).otherwise(F.array(step)).alias("proof")))


def _jump(links: DataFrame, height: int) -> DataFrame:
    """links (item, up, proof, subroot, root) with all pointers moved beyond the root and whole proofs."""
    distance = 1
    while distance < height:
        above = links.select(F.col("item").alias("up"), *[F.col(c).alias(f"next_{c}") for c in ("up", "proof", "subroot", "root")])
        moved = (links.filter("up is not null").join(above, "up")
                 .select("item", F.col("next_up").alias("up"), F.concat("proof", "next_proof").alias("proof"),
                         F.coalesce("subroot", "next_subroot").alias("subroot"), F.coalesce("root", "next_root").alias("root")))
        links = links.filter("up is null").select(moved.columns).unionByName(moved).checkpoint()
        distance *= 2
    return links


def prove(docs: DataFrame, leaf: Column, carry: Sequence[Column] = (), source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """One row per input row: id, leaf, subroot (its source's root), root, proof, and the carried columns as `carried`.

    leaf is the digest of a row, such as leaf_digest of its columns. A proof holds,
    from leaf to root, the joined digests left and right of the row's node on each
    level. A single row is the root itself and has an empty proof.

    Rows stand by id within their source, and sources by their UTF-8 names. A null
    source is one of its own; it and null ids come first. Rows that repeat an id
    follow each other by digest, with a proof each. Only digests are shuffled,
    so texts may be of any length. An empty table gives no rows.
    """
    source = F.col(source_col).cast("string")
    # A null source's tree is named by the empty text, which sorts before all others.
    leaves = docs.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"), F.col(id_col).alias("id"),
                         leaf.alias("digest"), F.struct(F.lit(0).alias("_"), *carry).alias("carried")).checkpoint()
    leaves = number_rows(leaves, ["tree"], ["id", "digest"]).withColumn("item", F.struct("id", "carried"))
    runs = _hash_runs(leaves, 1)
    lower, level = _climb(runs, 1)
    tops = reduce(DataFrame.unionByName, [n.filter("size = 1").select("tree", "digest", "item") for n in (runs, *lower)])
    tops = number_rows(tops, [], ["tree"]).withColumn("tree", F.lit("")).checkpoint()
    upper, last = _climb(tops, level)

    none, digest = F.lit(None).cast("string"), F.col("digest")
    top = (upper[-1] if upper else tops).filter("size = 1")
    links = [top.select("item", F.lit(None).cast(runs.schema["item"].dataType).alias("up"), F.array().cast(PROOF).alias("proof"),
                        (none if upper else digest).alias("subroot"), digest.alias("root"))]
    for nodes in (*lower, *upper):
        subroot = digest if upper and nodes is upper[0] else none
        links.append(_members(nodes).select("item", "up", "proof", subroot.alias("subroot"), none.alias("root")))
    links = _jump(reduce(DataFrame.unionByName, links), last)
    above = links.select("item", F.col("proof").alias("rest"), "subroot", "root")
    return (_members(runs.join(above, "item"), "rest", "subroot", "root")
            .select(F.col("item.id").alias("id"), digest.alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"),
                    F.col("item.carried").alias("carried")))


def check_received(docs: DataFrame, received: Column) -> DataFrame:
    """Whether each document, with its text as received, still leads to the root of the dataset as published.

    docs has doc_id, source, lang, n_chars and text. Returns the digests of the
    published row, of its source, of the dataset and of its proof, then the root
    that the received row leads to and whether that is the dataset's.
    """
    named = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    proofs = prove(docs, leaf_digest(*named, F.col("text")), [leaf_digest(*named, received).alias("received")])
    folded = proofs.withColumn("folded_root", fold(F.col("carried.received"), F.col("proof")))
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
