"""How many users come back after the day they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day and number of days after it: the users first seen then, and those of them active again.

    Days are UTC days of action times. Days without any such user give no row.
    """
    active = actions.select("user_id", F.to_date("action_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_date", first)
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users")))
    # All users of a cohort are active on its first day.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return counts.select("cohort_date", "day_number", cohort.alias("cohort_users"), "active_users")
