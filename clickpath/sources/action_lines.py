"""Parse raw pipe-delimited action log lines into typed action rows.

A line holds the action columns in table order, 12 fields without
``city_id`` or 13 with it. The text ``null`` is a null; other text is kept
verbatim. One trailing carriage return is dropped. Lines that do not parse
are quarantined, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import ACTION_COLUMNS

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LONG_FIELDS = {"user_id", "page_id", "click_category_id", "click_product_id", "city_id"}
_REQUIRED = ("date", "user_id", "session_id", "page_id", "action_time")


def _field(i: int) -> Column:
    raw = F.get(F.col("_f"), i)
    return F.when(raw != "null", raw)


def _typed() -> tuple[list[Column], Column]:
    """Typed columns and the row's validity test."""
    cols, ok = [], (F.size("_f") == 12) | (F.size("_f") == 13)
    for i, name in enumerate(ACTION_COLUMNS):
        text = _field(i)
        if name == "date":
            value = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
            valid = text.isNull() | (text.rlike(_DATE) & value.isNotNull())
        elif name == "action_time":
            value = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
            valid = text.isNull() | (text.rlike(_TIME) & value.isNotNull())
        elif name in _LONG_FIELDS:
            value = text.try_cast("long")
            valid = text.isNull() | (text.rlike(_INTEGER) & value.isNotNull())
        else:
            value, valid = text, F.lit(True)
        if name in _REQUIRED:
            valid = valid & text.isNotNull()
        cols.append(value.alias(name))
        ok = ok & F.coalesce(valid, F.lit(False))
    return cols, ok


def parse_action_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, rejects) from a frame with ``line_id``, ``file_name``, ``line``.

    ``typed`` carries line_id plus the action columns; ``rejects`` keeps
    line_id, file_name and the raw line of every bad line (empty ones too).

    Each line is split and typed once, inside a one-element ``explode``:
    Catalyst cannot substitute a generator's output into the filters above
    it, so the thirteen typed fields are not recomputed for every check.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = lines.select("line_id", "file_name", "line",
                         F.explode(F.array(F.split(body, r"\|", -1))).alias("_f"))
    cols, ok = _typed()
    checked = split.select("line_id", "file_name", "line",
                           F.explode(F.array(F.struct(*cols, ok.alias("_ok")))).alias("_p"))
    typed = checked.where(F.col("_p._ok")).select(
        "line_id", *[F.col(f"_p.{c}").alias(c) for c in ACTION_COLUMNS])
    rejects = checked.where(~F.col("_p._ok")).select("line_id", "file_name", "line")
    return typed, rejects


def read_action_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read pipe-delimited action log files (one action per line) and parse them.

    Raw files carry no line ids, so ``line_id`` is a unique (but not
    run-to-run stable) monotonically increasing id.
    """
    raw = (spark.read.text(path).select(F.col("value").alias("line"))
           .withColumn("file_name", F.input_file_name())
           .withColumn("line_id", F.monotonically_increasing_id()))
    return parse_action_lines(raw)
