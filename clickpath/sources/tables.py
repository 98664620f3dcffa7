"""Read the stored Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and conform it to the table's schema.

    Only the declared columns are selected (so the scan's ReadSchema is pruned
    further by whatever the caller projects), in declared order and type.
    """
    schema = TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
