"""Read delimited dimension files with fixed schemas.

User and product files are pipe-delimited with no header or quoting; the
text ``null`` is a null. Quoting is switched off so that JSON attribute text
(which holds quotes and commas) is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.schemas import PRODUCT_INFO, USER_INFO

def delimited_fields(schema: T.StructType) -> list[str]:
    """SQL for the typed fields of a pipe-delimited line ``value``. An empty field is
    empty text, not a null; a field that does not fit its type is null."""
    pieces = f"split(value, '[|]', {len(schema.fields)})"
    return [f"try_cast(nullif(get({pieces}, {i}), 'null') AS {f.dataType.simpleString()}) AS `{f.name}`"
            for i, f in enumerate(schema.fields)]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of pipe-delimited files; see delimited_fields."""
    return spark.read.text(path).selectExpr(*delimited_fields(schema))


def read_user_text(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, USER_INFO)


def read_product_text(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, PRODUCT_INFO)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a frame in the same delimited layout (used to land dimension extracts)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    df.select(F.concat_ws("|", *fields).alias("value")).write.mode("errorifexists").text(path)
