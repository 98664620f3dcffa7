"""Prepare a text corpus for training: filter, deduplicate, mix and pack all documents.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame that is written and read again as the next one's docs; all but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from clickpath.session import work_dir


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs without the ids in `dropped`, which are written first: Spark then knows their size, and shuffles the texts only if they are many."""
    path = work_dir(spark, "dropped")
    dropped.select(F.col("doc_id").alias("__dropped")).distinct().write.parquet(path)
    ids = spark.read.parquet(path)
    return docs.join(ids, docs["doc_id"] == ids["__dropped"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose likeliest severity grade is above 0; the grades learnt from are in `labels`."""
    found = toxicity.severity_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(spark, docs, found.filter("grade > 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    return _without(spark, docs, jaccard_join.link_documents(docs).filter("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a mixture of the sources at their target weights uses."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
