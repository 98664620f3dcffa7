"""Take what blacklisted users clicked before they were listed back out of the ad tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators import ads
from clickpath.schemas import AD_STAT_KEY

CORRECTED = ("clean_clicks", "ad_stat", "ad_click_trend", "ad_province_top3")


def _less(stored: DataFrame, removed: DataFrame, key: Sequence[str]) -> DataFrame:
    """The stored counts and, as ``removed``, how much of each goes."""
    gone = removed.select(*key, F.col("click_count").alias("removed"))
    return stored.join(gone, list(key), "left").na.fill(0, ["removed"])


def remove_users(tables: Mapping[str, DataFrame], users: DataFrame, out_dir: str, top_k: int = 3) -> DataFrame:
    """Write the ad monitor's tables without any click of ``users``; return the geographic totals that change.

    ``tables`` holds clean_clicks, ad_stat and ad_click_trend; they and the new
    ad_province_top3 are written under ``out_dir``, and keys without a click left
    are gone. Only the users' own clicks are counted. Correcting the written
    tables again changes nothing and returns no rows.
    """
    spark = users.sparkSession
    clicks = tables["clean_clicks"]
    out = clicks.join(users.select("user_id"), "user_id", "left_semi")
    clicks.join(users.select("user_id"), "user_id", "left_anti").select(clicks.columns).write.parquet(f"{out_dir}/clean_clicks")
    stat = _less(tables["ad_stat"], ads.city_daily_counts(out), AD_STAT_KEY).persist()
    try:
        for name, counts in (("ad_stat", stat), ("ad_click_trend", _less(tables["ad_click_trend"], ads.ad_minute_counts(out), ["date", "ad_id"]))):
            left = counts.withColumn("click_count", F.col("click_count") - F.col("removed")).where("click_count > 0")
            left.drop("removed").write.parquet(f"{out_dir}/{name}")
        changed = stat.where("removed > 0").select(*AD_STAT_KEY, F.col("click_count").alias("old_count"),
                                                   (F.col("click_count") - F.col("removed")).alias("new_count"), F.col("removed").alias("removed_clicks"))
        changed.write.parquet(f"{out_dir}/changes")
    finally:
        stat.unpersist()
    ads.province_top_ads(ads.province_totals(spark.read.parquet(f"{out_dir}/ad_stat")), top_k).write.parquet(f"{out_dir}/ad_province_top3")
    return spark.read.parquet(f"{out_dir}/changes")
