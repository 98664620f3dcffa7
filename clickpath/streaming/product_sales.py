"""Running sales per day and product over the streamed action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import D, L, USER_VISIT_ACTION, struct
from clickpath.sinks.versioned import VersionedTable

PRODUCT_SALES = struct(("date", D), ("product_id", L), ("sale_count", L))


def listed_sales(actions: DataFrame) -> DataFrame:
    """(date, product_id) for every product id that a row's pay_product_ids lists, on the action's UTC day.

    A listed id that is not a whole 64-bit number is no sale; one listed twice is two.
    """
    piece = F.explode(F.split("pay_product_ids", ",")).alias("piece")
    pieces = actions.select(F.to_date("action_time").alias("date"), piece).withColumn("piece", F.trim("piece"))
    sales = pieces.where(F.col("piece").rlike(r"^[0-9]+\z")).select("date", F.col("piece").try_cast("long").alias("product_id"))
    return sales.where("product_id is not null")


def run_product_sales(spark: SparkSession, folder: str, pattern: str, out_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Count the sales in all action files that have landed in ``folder``; return the stored sales table.

    Counts are a streaming aggregation: they live in Spark's state store, and each
    micro-batch stores the totals it changed as a version of the table. As totals
    only grow, the largest stored one of a key is its latest. Started again on the
    same ``out_dir``, the job goes on where it stopped.
    """
    reader = spark.readStream.schema(USER_VISIT_ACTION).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = listed_sales(reader.parquet(folder)).groupBy("date", "product_id").agg(F.count(F.lit(1)).alias("sale_count"))
    table = VersionedTable(spark, f"{out_dir}/product_sales", PRODUCT_SALES, append_only=True, rebalance=False)
    query = (totals.writeStream.outputMode("update").foreachBatch(table.write_stateful)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read().groupBy("date", "product_id").agg(F.max("sale_count").alias("sale_count"))
