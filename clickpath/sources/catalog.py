"""Register raw log and dimension folders as external tables of a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpath.sources.dimension_text import delimited_fields


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_tables(spark: SparkSession, database: str,
                             tables: Mapping[str, tuple[str, T.StructType, str]]) -> list[str]:
    """Create ``database`` and one external table per entry, if missing.

    ``tables`` maps a table name to (location, schema, format); format is
    ``parquet`` or ``delimited`` (pipe-separated text). Delimited files are a
    table of lines, ``<name>_lines``, under a view that types their fields.
    Nothing is dropped: an existing table of the same name is left as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, (location, schema, fmt) in tables.items():
        columns, using, target = _ddl(schema), fmt, name
        if fmt == "delimited":
            columns, using, target = "value string", "text", f"{name}_lines"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{target}` ({columns}) USING {using} LOCATION '{location}'")
        if fmt == "delimited":
            fields = ", ".join(delimited_fields(schema))
            spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {fields} FROM `{database}`.`{target}`")
        created.append(f"{database}.{name}")
    return created


def scan(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")
