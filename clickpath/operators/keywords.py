"""What users search for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyword() -> Column:
    """The search keyword in lower case, its runs of white space as single spaces; blank if there was no search."""
    return F.trim(F.regexp_replace(F.lower("search_keyword"), r"[ \t\r\n\x0B\f]+", " "))


def daily_top_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k keywords with most distinct users per UTC day, then most searches, then by code point.

    Keywords differ by more than case and spacing; blank ones are no searches.
    """
    searches = (actions.select(F.to_date("action_time").alias("date"), keyword().alias("keyword"), "user_id")
                .where(F.col("keyword") != ""))
    per_user = searches.groupBy("date", "keyword", "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_user.groupBy("date", "keyword").agg(F.count("user_id").alias("user_count"), F.sum("n").alias("search_count"))
    order = Window.partitionBy("date").orderBy(F.desc("user_count"), F.desc("search_count"), "keyword")
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "keyword", "user_count", "search_count"))


def keyword_click_through(actions: DataFrame) -> DataFrame:
    """Searches per keyword, and how many of them a product click followed before the session's next search.

    Searches of a session at the same time share the clicks that follow them.
    """
    rows = actions.select("session_id", "action_time", F.nullif(keyword(), F.lit("")).alias("keyword"), "click_product_id")
    searches = rows.where("keyword is not null").groupBy("session_id", "action_time", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    clicks = rows.where("click_product_id is not null").select("session_id", "action_time").distinct()
    events = searches.unionByName(clicks, allowMissingColumns=True)
    until_now = Window.partitionBy("session_id").orderBy("action_time").rangeBetween(Window.unboundedPreceding, 0)
    searched = F.max(F.when(F.col("keyword").isNotNull(), F.col("action_time"))).over(until_now)
    shared = Window.partitionBy("session_id", "searched")
    marked = events.withColumn("searched", searched).withColumn("clicked", F.max(F.col("keyword").isNull()).over(shared))
    return (marked.where("keyword is not null").groupBy("keyword")
            .agg(F.sum("searches").alias("search_count"), F.sum(F.when(F.col("clicked"), F.col("searches")).otherwise(0)).alias("clicked_count")))
