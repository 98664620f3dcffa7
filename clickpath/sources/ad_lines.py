"""Parse raw ad-click lines: ``epoch_millis province city user_id ad_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.schemas import AD_CLICK_COLUMNS

_INTEGER = r"^-?[0-9]+\z"

# Epoch milliseconds of the years 1 to 9999, the range of dates.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


# ASCII white space, as Java's \s: each becomes a plain space before splitting.
_WHITE_SPACE = "\t\n\r\f\u000b"


def _parsed(log: DataFrame) -> DataFrame:
    # Catalyst substitutes the field array into every check below, so the
    # split must be cheap: a character translation and a one-character split
    # (no regular expression), dropping the empty pieces runs of space leave.
    spaced = F.translate(F.col("line"), _WHITE_SPACE, " " * len(_WHITE_SPACE))
    fields = F.filter(F.split(spaced, " "), lambda s: s != "")
    return log.select("record_id", "arrival_time", "line", fields.alias("f"))


def _good() -> F.Column:
    def integer(i: int):
        v = F.get(F.col("f"), i)
        return v.rlike(_INTEGER) & v.try_cast("long").isNotNull()
    millis = F.get(F.col("f"), 0).try_cast("long").between(_FIRST_MILLIS, _LAST_MILLIS)
    return (F.size("f") == 5) & integer(0) & F.coalesce(millis, F.lit(False)) & integer(3) & integer(4)


def flag_ad_clicks(log: DataFrame) -> DataFrame:
    """Every record of an ad-click log of (record_id, arrival_time, line), parsed: ``ok`` tells good lines.

    A good line, once trimmed and split on runs of white space, has exactly
    five fields whose first, fourth and fifth are decimal integers, the first
    within the years 1 to 9999. Event time is the epoch milliseconds as a
    timestamp and ``date`` its UTC day. The fields of other lines are null.
    """
    parsed = _parsed(log).withColumn("ok", _good())
    good = lambda field: F.when(F.col("ok"), field)
    event_time = F.timestamp_millis(good(F.get(F.col("f"), 0).try_cast("long")))
    return parsed.select(
        "record_id", "arrival_time", event_time.alias("event_time"),
        F.to_date(event_time).alias("date"),
        good(F.get(F.col("f"), 1)).alias("province"), good(F.get(F.col("f"), 2)).alias("city"),
        good(F.get(F.col("f"), 3).try_cast("long")).alias("user_id"),
        good(F.get(F.col("f"), 4).try_cast("long")).alias("ad_id"), "line", "ok")


def parse_ad_clicks(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks, rejects) from an ad-click log: the good lines' fields, and the other
    lines as they are, empty ones included. Works on batch and streaming frames alike.
    """
    records = flag_ad_clicks(log)
    return records.where("ok").select(AD_CLICK_COLUMNS), records.where(~F.col("ok")).select("record_id", "arrival_time", "line")
