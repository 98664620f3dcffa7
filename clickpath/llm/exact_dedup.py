"""Exact deduplication of documents, safe against texts that make up a large part of all rows."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normalised(text) -> F.Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the digest of the normalised text.

    Texts are equal when their normalised contents are; of each group the row
    with the largest id stays. Combining runs in three steps that all compare
    full contents: within each task, within `salts` parts of every group, then
    over the parts' winners. Memberships are looked up by SHA-256 after that; a
    digest shared by two contents stops the job instead of merging them.

    Null and empty texts form one group. Rows that repeat an id with the same
    text are one document and marked alike. A null id loses to any other; a
    group of null ids only has keep_id null and stays. An empty table gives no rows.
    """
    content = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"), F.sha2(content, 256).alias("digest"))
    parts = (rows.groupBy("digest", "content", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
             .agg(F.max("id").alias("keep"), F.count("*").alias("n")))
    groups = parts.groupBy("digest", "content").agg(F.max("keep").alias("keep"), F.sum("n").alias("n"))
    winners = (groups.groupBy("digest")
               .agg(F.max("keep").alias("keep"), F.max("n").alias("n"), F.count("*").alias("contents"))
               .select("digest", "keep", F.when(F.col("contents") == 1, F.col("n")).otherwise(
                   F.raise_error(F.lit("two contents share a SHA-256 digest")).cast("long")).alias("n")))
    return (rows.select("id", "digest").join(winners, "digest")
            .select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that `mark_copies` keeps, with all their columns."""
    kept = mark_copies(docs, id_col, text_col).filter("kept").select(F.col(id_col).alias("__kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept_id"]), "left_semi")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the exact copies among all documents and name the one that stays."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
