"""Deal records to shards so that few of them move when shards are added, removed or resized.

Rendezvous hashing: a record's key draws a number for every shard, scaled by the
shard's weight, and the lowest draw wins. A draw depends on the key and that
shard alone. A new shard therefore takes records only to itself, and those of a
removed one spread over the others; nothing else moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.order import number_rows


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key; shard i gets about weights[i] of their sum.

    A weight of 0 closes a shard. Equal keys share a shard, and so do all null keys.
    """
    shards = [F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0]
    if not shards or min(weights) < 0:
        raise ValueError(f"shards need weights of 0 or more, one of them above 0: {list(weights)}")

    def draw(shard: Column) -> Column:
        point = (F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(point) / shard["weight"]).alias("draw"), shard["id"].alias("id"))

    return F.array_min(F.transform(F.array(*shards), draw))["id"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, size (UTF-8 bytes and 1), text_crc32, shard, slot (0, 1, ... in its shard) and grown_shard.

    grown_shard is the shard under the weights `grown`, to plan a change by. Null
    texts count as empty. Rows that repeat an id share a shard and have a slot
    each. Texts stay where they are read, whatever their length. An empty table
    gives no rows.
    """
    key, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(key.alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       shard_of(key, weights).alias("shard"), (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    placed = number_rows(rows.checkpoint().withColumnRenamed("size", "bytes"), ["shard"], ["id", "text_crc32"])
    return placed.select(F.col("id").alias(id_col), F.col("bytes").alias("size"), "text_crc32", "shard", F.col("place").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write docs, whole, with one folder `shard=<i>` per shard that has rows; a large shard gets several files."""
    rows = docs.withColumn("shard", shard_of(F.col(id_col), weights))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight equal shards, by key, and where each would go with a ninth."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), [1] * 8, [1] * 9)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
