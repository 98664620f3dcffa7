"""Which ad a payment is owed to: the last one its user clicked not long before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def credited_payments(payments: DataFrame, clicks: DataFrame, hours: int = 24) -> DataFrame:
    """The payments with a click of the same user at most ``hours`` before them, each with its latest one.

    Returns the payments' columns, click_record_id, click_ad_id and click_time. Of
    clicks at one instant the highest record_id counts. Time is cut into spans
    of ``hours``; payments meet the clicks of their own span and the one before,
    so a user with very many rows is spread over as many tasks as spans.
    """
    span = lambda time: F.floor(F.unix_seconds(time) / F.lit(hours * 3600))
    own = span("event_time")
    click = F.struct(F.col("event_time").alias("time"), "record_id", "ad_id").alias("click")
    seen = clicks.select("user_id", F.explode(F.array(own, own + 1)).alias("span"), F.col("event_time").alias("time"), click)
    paid = payments.select("user_id", span("action_time").alias("span"), F.col("action_time").alias("time"), F.struct(*payments.columns).alias("payment"))
    # At the same instant a click comes first: nulls lead.
    order = Window.partitionBy("user_id", "span").orderBy("time", F.col("payment").isNotNull(), "click.record_id")
    last = F.last("click", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = seen.unionByName(paid, allowMissingColumns=True).withColumn("last", last).where("payment is not null")
    near = F.col("last.time") >= F.col("time") - F.make_interval(hours=F.lit(hours))
    return found.where(near).select("payment.*", F.col("last.record_id").alias("click_record_id"), F.col("last.ad_id").alias("click_ad_id"),
                                    F.col("last.time").alias("click_time"))


def ad_payments(clicks: DataFrame, credited: DataFrame) -> DataFrame:
    """Clicks per day and ad, with the payments credited to them, whenever made, and the distinct buyers."""
    counts = clicks.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    paid = (credited.groupBy(F.to_date("click_time").alias("date"), F.col("click_ad_id").alias("ad_id"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.count_distinct("user_id").alias("buyer_count")))
    return counts.join(paid, ["date", "ad_id"], "left").na.fill(0, ["payment_count", "buyer_count"])
