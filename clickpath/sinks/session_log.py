"""An action log stored by session, so that session reports need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_by_session(actions: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write actions as the external table ``table`` at ``path``, by ``date`` and in buckets of sessions; return it.

    All rows of a session are in one bucket, in order of time. Aggregations and
    windows by session over the table read each bucket as one partition. The
    default is a bucket per shuffle partition.
    """
    spark = actions.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt like the buckets, so that each gets one file per day.
    (actions.repartition(count, "session_id").write.partitionBy("date")
     .bucketBy(count, "session_id").sortBy("session_id", "action_time").option("path", path).format("parquet").saveAsTable(table))
    return spark.table(table).select(actions.columns)
