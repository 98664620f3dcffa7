"""Daily traffic: actions, distinct sessions and distinct users per UTC day, kept up to date.

Distinct counts cannot be added up, so the keys seen on each day are stored
beside the report. New actions are compared with the keys of the days they
touch; the action log itself is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import D, L, S, struct
from clickpath.sinks.versioned import VersionedTable

TRAFFIC = struct(("date", D), ("action_count", L), ("session_count", L), ("user_count", L))
SEEN = struct(("date", D), ("kind", S), ("key", S))


class DailyTraffic:
    """The report and the keys seen per day, under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.report = VersionedTable(spark, f"{out_dir}/daily_traffic", TRAFFIC, "date")
        self.seen = VersionedTable(spark, f"{out_dir}/daily_keys", SEEN, "date", append_only=True)

    def add(self, actions: DataFrame) -> None:
        """Count further actions; only the days of their action times are written anew.

        An add that failed midway is completed by adding the same actions again: the
        keys it has stored are a version of their own and are not compared with.
        """
        version = self.report.latest_version() + 1
        day = F.to_date("action_time").alias("date")
        counts = actions.groupBy(day).agg(F.count(F.lit(1)).alias("action_count")).persist()
        try:
            days = [str(r["date"]) for r in counts.select("date").collect()]
            kinds = F.array(F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("key")),
                            F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key")))
            keys = actions.select(day, F.inline(kinds)).where("key is not null").distinct()
            self.seen.write(keys.join(self.seen.read(as_of=version - 1, parts=days), SEEN.fieldNames(), "left_anti"), version)
            new = self.seen.read_version(version).groupBy("date").agg(
                F.count_if(F.col("kind") == "session").alias("session_count"), F.count_if(F.col("kind") == "user").alias("user_count"))
            added = counts.join(new, "date", "left").na.fill(0).select(TRAFFIC.fieldNames())
            both = self.report.read(as_of=version - 1, parts=days).unionByName(added)
            self.report.write(both.groupBy("date").agg(*[F.sum(c).alias(c) for c in TRAFFIC.fieldNames()[1:]]), version)
        finally:
            counts.unpersist()
