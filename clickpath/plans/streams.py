"""Streaming reports: the ad monitor and the typed ad-click stream.

Each function streams the ad-click records landing in a folder to the end of
what is available (``availableNow``), with its checkpoint and tables in a run
folder under the session's shared checkpoint root, and returns a final table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import AD_CLICK
from clickpath.session import prepare, work_dir
from clickpath.sinks.versioned import VersionedTable
from clickpath.sources.ad_lines import parse_ad_clicks
from clickpath.streaming.ad_monitor import (REJECTS, AdMonitor, MonitorSettings,
                                            ad_click_source)
from clickpath.streaming.corrections import remove_users
from clickpath.streaming.product_sales import run_product_sales

AD_LOG_FILE = "ad_click_log.parquet"


def landing(spark: SparkSession, folder: str, pattern: str) -> tuple[str, str]:
    """Where to stream from: a table that is a folder of part files is read as
    that folder; anything else is a pattern for the names of files in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if len(found or []) == 1 and found[0].isDirectory():
        return found[0].getPath().toString(), "*"
    return folder, pattern


def run_ad_monitor(spark: SparkSession, folder: str, pattern: str = AD_LOG_FILE,
                   settings: MonitorSettings | None = None, out_dir: str | None = None,
                   files_per_trigger: int | None = None) -> AdMonitor:
    """Run the monitor over the ad-click files in ``folder`` until caught up."""
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "ad_monitor")
    monitor = AdMonitor(spark, out_dir, settings)
    source = ad_click_source(spark, *landing(spark, folder, pattern), files_per_trigger)
    monitor.run_available(source, f"{out_dir}/_checkpoint")
    return monitor


def ad_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_stat")


def stream_user_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_user_click_count")


def stream_user_ad_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch changed among the running counts per day, user and ad."""
    return run_ad_monitor(spark, folder).table("ad_user_count_changes")


def stream_blacklist_detect(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_blacklist")


def stream_blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    monitor = run_ad_monitor(spark, folder, settings=MonitorSettings(keep_clean_clicks=True))
    return monitor.table("clean_clicks")


def stream_geo_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_stat")


def stream_geo_ad_counts_watermarked(spark: SparkSession, folder: str,
                                     watermark_seconds: int = 86400) -> DataFrame:
    settings = replace(MonitorSettings(), watermark_seconds=watermark_seconds)
    return run_ad_monitor(spark, folder, settings=settings).table("ad_stat")


def stream_geo_ad_counts_watermarked_late(spark: SparkSession, folder: str,
                                          watermark_seconds: int = 86400) -> DataFrame:
    """The clean clicks that the watermark leaves out of the totals, with the watermark each met."""
    settings = replace(MonitorSettings(), watermark_seconds=watermark_seconds)
    return run_ad_monitor(spark, folder, settings=settings).table("late_clicks")


def stream_ad_hourly_trend(spark: SparkSession, folder: str, watermark_seconds: int = 86400) -> DataFrame:
    """Per ad and minute, its clean clicks of the hour before, but for those older than the watermark."""
    settings = MonitorSettings(watermark_seconds=watermark_seconds, keep_hourly_trend=True)
    return run_ad_monitor(spark, folder, settings=settings).table("ad_hourly_trend")


def stream_province_top_ads(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_province_top3")


def stream_ad_minute_trend(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).table("ad_click_trend")


def stream_ad_trend_view(spark: SparkSession, folder: str) -> DataFrame:
    return run_ad_monitor(spark, folder).trend_view()


def ad_total_correction_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the ad monitor, then take all clicks of listed users out of its totals; the totals that change."""
    out_dir = out_dir or work_dir(spark, "ad_correction")
    monitor = run_ad_monitor(spark, folder, settings=MonitorSettings(keep_clean_clicks=True), out_dir=f"{out_dir}/monitor")
    tables = {name: monitor.table(name) for name in ("clean_clicks", "ad_stat", "ad_click_trend")}
    return remove_users(tables, monitor.table("ad_blacklist"), f"{out_dir}/corrected")


def product_sales_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running sales per day and product, from the streamed action log."""
    prepare(spark)
    return run_product_sales(spark, *landing(spark, folder, "user_visit_action.parquet"), work_dir(spark, "product_sales"))


CLICKS = AD_CLICK


def stream_ad_clicks(spark: SparkSession, folder: str, pattern: str = AD_LOG_FILE,
                     out_dir: str | None = None, files_per_trigger: int | None = None):
    """Typed clicks and rejects of the ad-click stream, each an insert-only table.

    Micro-batch N writes version N of both tables; a replayed batch rewrites
    the same version, so no record is lost or stored twice across restarts.
    Returns (clicks table, rejects table).
    """
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "ad_click_stream")
    clicks_table = VersionedTable(spark, f"{out_dir}/clicks", CLICKS, "date", append_only=True)
    rejects_table = VersionedTable(spark, f"{out_dir}/rejects", REJECTS, None, append_only=True)

    def write_batch(records: DataFrame, batch_id: int) -> None:
        clicks, rejects = parse_ad_clicks(records)
        rejects_table.write(rejects, batch_id)
        clicks_table.write(clicks, batch_id)

    source = ad_click_source(spark, *landing(spark, folder, pattern), files_per_trigger)
    query = (source.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return clicks_table, rejects_table


def ad_click_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    clicks, _ = stream_ad_clicks(spark, folder)
    return clicks.read().select([F.col(f.name) for f in CLICKS.fields])
