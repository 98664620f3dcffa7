"""Relational tables (city dimension, stored blacklist) through Spark's JDBC source.

A thin options layer: Spark owns the connections. ``partition_column`` with
bounds splits a large table into parallel range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
