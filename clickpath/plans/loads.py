"""Landing and table-maintenance reports: ingest, insert-missing, upsert.

Each writes real tables under ``out_dir`` (by default a fresh run folder under
the session's shared checkpoint root) and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import ads, attribution, categories
from clickpath.operators.traffic import DailyTraffic
from clickpath.schemas import AD_STAT_KEY, DETAIL_COLUMNS, DETAIL_KEY, USER_VISIT_ACTION
from clickpath.session import prepare, work_dir
from clickpath.sinks.session_log import store_by_session
from clickpath.sinks.tables import insert_missing
from clickpath.sinks.versioned import VersionedTable
from clickpath.sources.action_lines import parse_action_lines
from clickpath.sources.ad_lines import parse_ad_clicks
from clickpath.sources.tables import Tables
from clickpath.streaming.ad_monitor import AD_STAT


def ingest_action_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Append good lines as typed actions partitioned by day; quarantine bad ones.

    Returns the typed rows just landed (line_id plus the action columns).
    """
    typed, rejects = parse_action_lines(lines)
    rejects.write.mode("append").parquet(f"{out_dir}/quarantine")
    # Each load has a folder of its own, so a load can be read back alone and the
    # log as a whole; rows gather by day first, so a day gets few files.
    path = f"{out_dir}/user_visit_action/load={uuid.uuid4().hex}"
    typed.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    landed = spark.read.schema(typed.schema).parquet(path)
    return landed.select("line_id", *[F.col(f.name).cast(f.dataType)
                                      for f in USER_VISIT_ACTION.fields])


def ingest_action_log_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "ingest_action_log")
    return ingest_action_lines(spark, Tables(spark, folder).action_log_lines, out_dir)


def daily_traffic_refresh_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report the stored log's daily traffic, append the newly landed lines, and refresh the days they touch."""
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "daily_traffic")
    t = Tables(spark, folder)
    traffic = DailyTraffic(spark, out_dir)
    traffic.add(t.user_visit_action)
    traffic.add(ingest_action_lines(spark, t.action_log_lines, out_dir))
    return traffic.report.read()


def action_log_compaction_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge newly landed lines into the stored log: one row per action, under its own day, stored by session.

    Rows alike in all but the day they were filed under are copies. Writes the
    merged log as an external table in a database of its own; returns it.
    """
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "compaction")
    t = Tables(spark, folder)
    landed = ingest_action_lines(spark, t.action_log_lines, out_dir).drop("line_id")
    merged = merge_actions(t.user_visit_action.unionByName(landed))
    database = f"clickpath_log_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{database}`")
    return store_by_session(merged, f"`{database}`.action_log", f"{out_dir}/action_log")


def merge_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct action, dated by its time instead of the day it was filed under."""
    return actions.withColumn("date", F.to_date("action_time")).distinct()


def ad_payment_attribution_job(spark: SparkSession, folder: str, out_dir: str | None = None, hours: int = 24) -> DataFrame:
    """Credit payments to the ads clicked before them; store the credited ones; clicks, payments and buyers per day and ad."""
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "attribution")
    t = Tables(spark, folder)
    clicks, _ = parse_ad_clicks(t.ad_click_log)
    clean = ads.drop_blacklisted(clicks, ads.blacklist_users(ads.daily_user_ad_counts(clicks)))
    payments = t.user_visit_action.where(F.col("pay_product_ids").isNotNull())
    attribution.credited_payments(payments, clean, hours).write.parquet(f"{out_dir}/credited_payments")
    return attribution.ad_payments(clean, spark.read.parquet(f"{out_dir}/credited_payments"))


def ingest_ad_click_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the ad-click log; write rejects (record_id, line); return typed clicks."""
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "ingest_ad_clicks")
    clicks, rejects = parse_ad_clicks(Tables(spark, folder).ad_click_log)
    rejects.select("record_id", "line").write.mode("append").parquet(f"{out_dir}/rejects")
    return clicks


def session_detail_insert_missing(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  task_id: int = 1, runs: int = 2) -> DataFrame:
    """Insert the top-category detail rows into session_detail, ``runs`` times.

    Only rows whose key is not stored yet are inserted, so the second run
    adds nothing; returns the final table.
    """
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "session_detail")
    actions = Tables(spark, folder).user_visit_action
    top = categories.top_categories(categories.category_action_counts(actions))
    rows = categories.top_category_details(actions, top)
    rows = rows.select(F.lit(task_id).cast("int").alias("task_id"), *DETAIL_COLUMNS)
    path = f"{out_dir}/session_detail"
    for _ in range(runs):
        insert_missing(spark, rows, path, DETAIL_KEY)
    return spark.read.parquet(path).select("task_id", *DETAIL_COLUMNS)


def upsert_version(table: VersionedTable, updates: DataFrame, key: list[str],
                   version: int) -> None:
    """Write ``version``: each partition the updates touch, merged by key.

    Reads only the touched partitions as of ``version - 1``, so replaying a
    version (same updates, same number) rewrites identical content.
    """
    parts = [r[0] for r in updates.select(table.part_value()).distinct().collect()]
    stored = table.read(as_of=version - 1, parts=parts)
    table.write(ads.upsert(stored, updates, key), version)


def ad_stat_upsert(spark: SparkSession, folder: str, out_dir: str | None = None,
                   cutoff: str = "2026-03-08 00:00:00", times: int = 1) -> DataFrame:
    """Merge late-arriving totals into a stored ad_stat table by key.

    Version 0 holds the geographic counts of the clean clicks that arrived
    before ``cutoff``; version 1 upserts the recounted keys that have a click
    arriving at or after it. Later versions apply the same update again, up to
    ``times`` in all, and change nothing. Returns the merged table.
    """
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "ad_stat_upsert")
    clicks, _ = parse_ad_clicks(Tables(spark, folder).ad_click_log)
    clean = ads.drop_blacklisted(clicks, ads.blacklist_users(ads.daily_user_ad_counts(clicks)))
    at = F.lit(datetime.strptime(cutoff, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc))
    table = VersionedTable(spark, f"{out_dir}/ad_stat", AD_STAT, partition_column="date")
    table.write(ads.city_daily_counts(clean.where(F.col("arrival_time") < at)), 0)
    touched = clean.where(F.col("arrival_time") >= at).select(*AD_STAT_KEY).distinct()
    updates = ads.city_daily_counts(clean).join(touched, AD_STAT_KEY, "left_semi")
    for version in range(1, times + 1):
        upsert_version(table, updates, AD_STAT_KEY, version)
    return table.read()


def ad_stat_upsert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ad_stat table after the same late update was applied twice."""
    return ad_stat_upsert(spark, folder, times=2)
