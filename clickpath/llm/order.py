"""Number the rows of groups of any size without ordering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """rows plus place (0, 1, ... in its group, by the order columns, nulls first) and size (the group's rows).

    Rows are range-partitioned by group and order, so a large group lies in many
    tasks; each task numbers what it holds, and only the tasks' counts are
    added up. Rows alike in all these columns are numbered as they come. The
    sorted rows are checkpointed, as their places must not change afterwards.
    """
    placed = (rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
              .withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftrightunsigned("__row", 33)
    names = [f"__{g}" for g in groups]
    runs = (placed.groupBy(*[F.col(g).alias(n) for g, n in zip(groups, names)], task.alias("__task"))
            .agg(F.min("__row").alias("__first"), F.count("*").alias("__count")))
    group = Window.partitionBy(*names)
    before = group.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(*names, "__task", F.sum("__count").over(group).alias("size"),
                         (F.coalesce(F.sum("__count").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    same = reduce(lambda a, b: a & b, [placed[g].eqNullSafe(starts[n]) for g, n in zip(groups, names)], task == starts["__task"])
    return placed.join(starts, same).select(*rows.columns, (F.col("__row") + F.col("__shift")).alias("place"), "size")
