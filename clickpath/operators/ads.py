"""Ad-click reports over parsed clicks: blacklist, totals, rankings, trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 3
DEFAULT_TREND_SPAN_MINUTES = 60


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC event date, user, ad), all parsed clicks included."""
    return (clicks.groupBy("date", "user_id", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def blacklist_users(user_ad_counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with some day-user-ad count strictly above the threshold, once each."""
    return (user_ad_counts.where(F.col("click_count") > threshold)
            .select("user_id").distinct())


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not listed: an anti-join on user_id.

    The blacklist is sized by abusive users, not by clicks; AQE broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti").select(clicks.columns)


def city_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, province, city, ad)."""
    return (clicks.groupBy("date", "province", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def province_totals(city_counts: DataFrame) -> DataFrame:
    """City-level counts summed to (date, province, ad)."""
    return (city_counts.groupBy("date", "province", "ad_id")
            .agg(F.sum("click_count").cast("long").alias("click_count")))


def province_top_ads(totals: DataFrame, k: int | None = 3, per_day: bool = True) -> DataFrame:
    """The k most-clicked ads per (date, province), or all of them ranked; ties by ad_id.

    With ``per_day=False`` all of a province's (date, ad) rows are ranked
    together, ties by date then ad_id.
    """
    if per_day:
        w = Window.partitionBy("date", "province").orderBy(F.col("click_count").desc(),
                                                           F.col("ad_id").asc())
        cols = ["date", "province", "rank", "ad_id", "click_count"]
    else:
        w = Window.partitionBy("province").orderBy(F.col("click_count").desc(),
                                                   F.col("date").asc(), F.col("ad_id").asc())
        cols = ["province", "rank", "date", "ad_id", "click_count"]
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked if k is None else ranked.where(F.col("rank") <= k)).select(*cols)


def minute_text(minute: Column) -> tuple[Column, Column]:
    """(yyyyMMddHHmm, mm) texts of a minute timestamp."""
    return F.date_format(minute, "yyyyMMddHHmm"), F.date_format(minute, "mm")


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC event minute, with the minute as text."""
    counts = (clicks.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    date, minute = minute_text(F.col("minute_start"))
    return counts.select(date.alias("date"), "ad_id", minute.alias("minute"), "click_count")


def trailing_counts(clicks: DataFrame, span_minutes: int = DEFAULT_TREND_SPAN_MINUTES) -> DataFrame:
    """(window_end, ad_id, click_count): clicks per ad in each window of ``span_minutes`` that ends at a whole minute.

    A window holds its first instant and not its last. Clicks are counted per
    minute before they are dealt to the windows they fall in.
    """
    minute = F.make_interval(mins=F.lit(1))
    minutes = clicks.groupBy(F.date_trunc("minute", "event_time").alias("start"), "ad_id").agg(F.count(F.lit(1)).alias("n"))
    ends = F.sequence(F.col("start") + minute, F.col("start") + F.make_interval(mins=F.lit(span_minutes)), minute)
    return (minutes.select(F.explode(ends).alias("window_end"), "ad_id", "n")
            .groupBy("window_end", "ad_id").agg(F.sum("n").alias("click_count")))


def minute_of(date_text: Column) -> Column:
    return F.to_timestamp(date_text, "yyyyMMddHHmm")


def trend_last_span(minute_counts: DataFrame,
                    span_minutes: int = DEFAULT_TREND_SPAN_MINUTES) -> DataFrame:
    """Rows in the ``span_minutes`` minutes ending at the newest minute present.

    The newest minute is a scalar subquery, so no join is needed.
    """
    newest = minute_counts.select(F.max(minute_of(F.col("date")))).scalar()
    earliest = newest - F.make_interval(mins=F.lit(span_minutes - 1))
    return minute_counts.where(minute_of(F.col("date")) >= earliest)


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not updated, plus every update row.

    New keys are inserted and the values of existing keys replaced; applying
    the same updates again gives the same table.
    """
    kept = stored.join(updates.select(*key), list(key), "left_anti")
    return kept.unionByName(updates.select(stored.columns))
