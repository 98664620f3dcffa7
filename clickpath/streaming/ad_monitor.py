"""Ad-click monitoring as one Structured Streaming query.

The stream parses ad-click records and keeps these tables:

* ``ad_user_click_count``: running clicks per (date, user, ad), all users, and
  ``ad_user_count_changes``, the same as a feed of what each batch changed;
* ``ad_blacklist``: users whose running count on one ad and day exceeded the
  threshold, with the batch after which they were listed (insert-only);
* ``ad_stat``: running clean clicks per (date, province, city, ad);
* ``ad_province_top3``: the three most-clicked ads per (date, province);
* ``ad_click_trend``: running clean clicks per (minute, ad);
* ``ad_hourly_trend``, on request: per ad and minute, the clean clicks of the
  hour that ends there.

Batches are *logical*: batch b holds the records that arrived in
[b*I, (b+1)*I) seconds since the epoch. A click of batch b is dropped when
its user was listed after a batch before b; the batch in which a user
crosses the threshold still counts. Results are the same however the
physical micro-batches are cut, provided files land in arrival order.

The cost of a micro-batch depends on its own clicks, not on the stream's length:

* Running counts per user live in Spark's state store, as a streaming
  aggregation that emits the changed keys only. They meet the batch's clicks
  in a union, so one sink sees both.
* Totals are stored as each batch's increments and added up when read.
* Only the ranking keeps totals per day, of at most provinces x ads rows.

Micro-batch N writes version N of each table, and a replayed one (after a crash
or a restart from the checkpoint) finds its versions written and counts nothing
twice. Spark's checkpoint holds the source offsets and the state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators import ads
from clickpath.schemas import AD_CLICK_LOG, AD_STAT_KEY, AD_USER_CLICK_COUNT_KEY, D, I, L, S, TS, struct
from clickpath.sinks.versioned import VersionedTable
from clickpath.sources.ad_lines import flag_ad_clicks

# What a micro-batch brings, by kind: its clicks, its rejected lines, and the
# running totals of the (date, user, ad) keys it changed.
ARRIVALS = struct(("kind", S), ("record_id", L), ("arrival_time", TS), ("line", S), ("event_time", TS), ("date", D),
                  ("province", S), ("city", S), ("user_id", L), ("ad_id", L), ("click_count", L))
COUNT_CHANGES = struct(("batch_start", TS), ("date", D), ("user_id", L), ("ad_id", L),
                       ("new_clicks", L), ("click_count", L))
BLACKLIST = struct(("user_id", L), ("listed_after", TS))
AD_STAT = struct(("date", D), ("province", S), ("city", S), ("ad_id", L), ("click_count", L))
PROVINCE_RANKING = struct(("date", D), ("province", S), ("rank", I), ("ad_id", L),
                          ("click_count", L))
CLICK_TREND = struct(("date", S), ("ad_id", L), ("minute", S), ("click_count", L))
CLEAN_CLICKS = struct(("record_id", L), ("batch_start", TS), ("event_time", TS), ("date", D),
                      ("province", S), ("city", S), ("user_id", L), ("ad_id", L))
REJECTS = struct(("record_id", L), ("arrival_time", TS), ("line", S))
LATE_CLICKS = struct(("record_id", L), ("batch_start", TS), ("watermark", TS), ("event_time", TS),
                     ("date", D), ("province", S), ("city", S), ("user_id", L), ("ad_id", L))
CLICK, REJECT, TOTAL = "click", "reject", "total"
HOURLY_TREND = struct(("window_end", TS), ("ad_id", L), ("click_count", L))
PROGRESS = struct(("lb", L), ("newest", TS))


@dataclass
class MonitorSettings:
    interval_seconds: int = 60
    threshold: int = ads.DEFAULT_THRESHOLD
    top_k: int = 3
    trend_span_minutes: int = ads.DEFAULT_TREND_SPAN_MINUTES
    # Opt-in event-time watermark: the totals ignore clicks older than (newest
    # event time of earlier batches - delay); such clicks are listed instead.
    watermark_seconds: int | None = None
    keep_clean_clicks: bool = False
    keep_hourly_trend: bool = False
    # Called as after_write(batch_id, table_name) once each table of a batch
    # is committed: a hook for progress reporting and monitoring.
    after_write: Callable[[int, str], None] | None = None


def ad_click_source(spark: SparkSession, folder: str, pattern: str = "*",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ad-click records (record_id, arrival_time, line) landing in ``folder``.

    Files are picked up in modification order; ``files_per_trigger`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(AD_CLICK_LOG).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def kafka_ad_click_source(spark: SparkSession, servers: str, topic: str,
                          options: dict[str, str] | None = None) -> DataFrame:
    """Stream ad-click records from a Kafka topic, as (record_id, arrival_time, line).

    Needs the Spark Kafka connector on the classpath. The record id combines
    partition and offset (offsets below 2**40 per partition), and the arrival
    time is the broker's timestamp.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("line"))


def with_running_counts(records: DataFrame) -> DataFrame:
    """Stream of ARRIVALS: parsed clicks, rejected lines and the changed running totals.

    The totals are a streaming aggregation in update mode: each micro-batch gives
    a row for every (date, user, ad) it has a click of, and nothing else.
    """
    parsed = flag_ad_clicks(records)
    totals = (parsed.where("ok").groupBy(*AD_USER_CLICK_COUNT_KEY).agg(F.count(F.lit(1)).alias("click_count"))
              .withColumn("kind", F.lit(TOTAL)))
    kind = F.when(F.col("ok"), CLICK).otherwise(REJECT)
    return parsed.withColumn("kind", kind).unionByName(totals, allowMissingColumns=True).select(ARRIVALS.fieldNames())


class AdMonitor:
    """The monitoring tables under ``out_dir``, updated batch by batch."""

    def __init__(self, spark: SparkSession, out_dir: str, settings: MonitorSettings | None = None):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.settings = settings or MonitorSettings()

        def table(name, schema, part=None, append_only=True):
            # Rows go from the tasks that computed them to their files. A batch's rows
            # are of a day or two, so the files' statistics serve to read single days.
            return VersionedTable(spark, f"{self.out_dir}/{name}", schema, part, append_only, rebalance=False)

        self.arrivals = table("arrivals", ARRIVALS, "kind")
        self.user_counts = table("ad_user_count_changes", COUNT_CHANGES)
        self.blacklist = table("ad_blacklist", BLACKLIST, append_only=False)
        self.ad_stat = table("ad_stat", AD_STAT)
        self.province_ranking = table("ad_province_ranking", PROVINCE_RANKING, "date", append_only=False)
        self.click_trend = table("ad_click_trend", CLICK_TREND)
        self.clean_clicks = table("clean_clicks", CLEAN_CLICKS)
        self.late_clicks = table("late_clicks", LATE_CLICKS)
        self.hourly_trend = table("ad_hourly_trend", HOURLY_TREND)
        self.progress = table("progress", PROGRESS, append_only=False)

    def _write(self, table: VersionedTable, name: str, df: DataFrame, version: int) -> None:
        table.write(df, version)
        if self.settings.after_write is not None:
            self.settings.after_write(version, name)

    def _batch_start(self, lb: str) -> F.Column:
        return F.timestamp_seconds(F.col(lb) * F.lit(self.settings.interval_seconds))

    # -- one micro-batch ------------------------------------------------------
    def process(self, arrivals: DataFrame, version: int) -> None:
        """Update all tables from one micro-batch of ``with_running_counts``."""
        self.arrivals.write_stateful(arrivals, version)
        logical = F.floor(F.unix_micros("arrival_time") / F.lit(1_000_000 * self.settings.interval_seconds))
        clicks = self.arrivals.read_version(version, [CLICK]).withColumn("lb", logical)
        self._count_users(clicks, version)
        listed = self._list_users(version)
        self._count_clean_clicks(self._clean(clicks, listed, version), version)

    def _count_users(self, clicks: DataFrame, version: int) -> None:
        """Per logical batch and key: its clicks, and the running count after it.

        The total after the micro-batch, less the clicks of later logical batches.
        """
        totals = self.arrivals.read_version(version, [TOTAL]).select(*AD_USER_CLICK_COUNT_KEY, "click_count")
        later = (Window.partitionBy(*AD_USER_CLICK_COUNT_KEY).orderBy(F.desc("lb"))
                 .rowsBetween(Window.unboundedPreceding, -1))
        changes = (clicks.groupBy(*AD_USER_CLICK_COUNT_KEY, "lb").agg(F.count(F.lit(1)).alias("new_clicks"))
                   .join(totals, AD_USER_CLICK_COUNT_KEY)
                   .withColumn("click_count", F.col("click_count") - F.coalesce(F.sum("new_clicks").over(later), F.lit(0)))
                   .withColumn("batch_start", self._batch_start("lb")))
        self._write(self.user_counts, "ad_user_click_count", changes, version)

    def _list_users(self, version: int) -> DataFrame:
        """Add the users whose count passed the threshold in this micro-batch; the whole list."""
        threshold = self.settings.threshold
        crossed = (self.user_counts.read_version(version)
                   .where((F.col("click_count") > threshold) & (F.col("click_count") - F.col("new_clicks") <= threshold))
                   .groupBy("user_id").agg(F.min("batch_start").alias("listed_after")))
        before = self.blacklist.read(as_of=version - 1)
        new = crossed.join(before, "user_id", "left_anti")
        # The list is rewritten only when it grows, and is never read in pieces.
        if not new.isEmpty():
            self._write(self.blacklist, "ad_blacklist", before.unionByName(new), version)
        return self.blacklist.read(as_of=version)

    def _clean(self, clicks: DataFrame, listed: DataFrame, version: int) -> DataFrame:
        """The clicks whose user was not listed after an earlier batch, less those the watermark ignores."""
        s = self.settings
        clean = (clicks.withColumn("batch_start", self._batch_start("lb")).join(listed, "user_id", "left")
                 .where(F.col("listed_after").isNull() | (F.col("listed_after") >= F.col("batch_start"))))
        if s.watermark_seconds is not None:
            clean = clean.join(self._watermarks(clicks, version), "lb", "left")
            too_late = F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
            self._write(self.late_clicks, "late_clicks", clean.where(too_late), version)
            clean = clean.where(~too_late)
        if s.keep_clean_clicks:
            self._write(self.clean_clicks, "clean_clicks", clean, version)
        return clean

    def _watermarks(self, clicks: DataFrame, version: int) -> DataFrame:
        """(lb, watermark) of this micro-batch's logical batches: the newest event
        time of all batches before each one, less the delay; null before any click.

        A logical batch may go on in the next micro-batch, so what is stored is the
        newest time in the last logical batch and that before it, one batch earlier.
        """
        seen = clicks.groupBy("lb").agg(F.max("event_time").alias("newest")).unionByName(self.progress.read(as_of=version - 1))
        before = Window.orderBy("lb").rowsBetween(Window.unboundedPreceding, -1)
        marks = seen.groupBy("lb").agg(F.max("newest").alias("newest")).withColumn("before", F.max("newest").over(before))
        last = F.max_by(F.struct("lb", "newest", "before"), "lb").alias("last")
        two = F.array(F.struct(F.col("last.lb").alias("lb"), F.col("last.newest").alias("newest")),
                      F.struct((F.col("last.lb") - 1).alias("lb"), F.col("last.before").alias("newest")))
        self.progress.write(marks.agg(last).where("last is not null").select(F.inline(two)), version)
        return marks.select("lb", (F.col("before") - F.make_interval(secs=F.lit(self.settings.watermark_seconds))).alias("watermark"))

    def _count_clean_clicks(self, clean: DataFrame, version: int) -> None:
        self._write(self.ad_stat, "ad_stat", ads.city_daily_counts(clean), version)
        self._write(self.click_trend, "ad_click_trend", ads.ad_minute_counts(clean), version)
        if self.settings.keep_hourly_trend:
            # Windows need no state of their own: a batch adds its clicks to the windows
            # they fall in. With a watermark, those that ended before it are final.
            windows = ads.trailing_counts(clean, self.settings.trend_span_minutes)
            self._write(self.hourly_trend, "ad_hourly_trend", windows, version)
        # Each touched day is ranked anew from its earlier totals and the increments.
        increments = ads.province_totals(self.ad_stat.read_version(version))
        days = [str(r[0]) for r in increments.select("date").distinct().collect()]
        stored = self.province_ranking.read(as_of=version - 1, parts=days).select(increments.columns)
        self._write(self.province_ranking, "ad_province_top3",
                    ads.province_top_ads(ads.province_totals(stored.unionByName(increments)), k=None), version)

    # -- running --------------------------------------------------------------
    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True,
              processing_seconds: int | None = None) -> StreamingQuery:
        writer = (with_running_counts(source).writeStream.outputMode("update").foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_seconds:
            writer = writer.trigger(processingTime=f"{processing_seconds} seconds")
        return writer.start()

    def run_available(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available now, then stop."""
        query = self.start(source, checkpoint, available_now=True)
        query.awaitTermination()

    # -- results --------------------------------------------------------------
    def trend_view(self) -> DataFrame:
        """The per-minute trend of the ``trend_span_minutes`` ending at the newest minute."""
        return ads.trend_last_span(self.table("ad_click_trend"), self.settings.trend_span_minutes)

    def table(self, name: str) -> DataFrame:
        """A monitoring table as it stands, its increments added up."""
        if name == "ad_user_count_changes":
            # A logical batch cut over two micro-batches has a row in each.
            return (self.user_counts.read().groupBy("batch_start", *AD_USER_CLICK_COUNT_KEY)
                    .agg(F.sum("new_clicks").alias("new_clicks"), F.max("click_count").alias("click_count")))
        if name == "ad_user_click_count":
            return self.user_counts.read().groupBy(*AD_USER_CLICK_COUNT_KEY).agg(F.sum("new_clicks").alias("click_count"))
        if name == "ad_stat":
            return self.ad_stat.read().groupBy(*AD_STAT_KEY).agg(F.sum("click_count").alias("click_count"))
        if name == "ad_click_trend":
            return (self.click_trend.read().groupBy("date", "ad_id", "minute").agg(F.sum("click_count").alias("click_count")))
        if name == "ad_hourly_trend":
            return self.hourly_trend.read().groupBy("window_end", "ad_id").agg(F.sum("click_count").alias("click_count"))
        if name == "ad_province_top3":
            return self.province_ranking.read().where(F.col("rank") <= self.settings.top_k)
        if name == "rejects":
            return self.arrivals.read(parts=[REJECT]).select(REJECTS.fieldNames())
        return {"ad_blacklist": self.blacklist, "clean_clicks": self.clean_clicks, "late_clicks": self.late_clicks}[name].read()
