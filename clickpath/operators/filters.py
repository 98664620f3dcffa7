"""Row filters: time range, user segment, known users, flow pages, tasks.

All predicates are literals, so that Catalyst pushes them into the Parquet scan.
To serve many tasks at once, a row is marked with the tasks that select it;
it is counted under that mark and never copied per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.timebounds import parse_bound, time_range_condition
from clickpath.operators.tasks import TaskParams


def filter_time_range(actions: DataFrame, start: str | None = None,
                      end: str | None = None, delivery_lag_days: int | None = None) -> DataFrame:
    """Keep actions with start <= action_time <= end (date-only end exclusive).

    The ``date`` column (the log folder's day) plays no part unless
    ``delivery_lag_days`` is given: if rows are known to land at most that many
    days after their action day, the implied bounds on ``date`` are added so
    that a table partitioned by ``date`` is pruned to the folders in range.
    """
    kept = actions.where(time_range_condition(F.col("action_time"), start, end))
    if delivery_lag_days is not None:
        if start is not None:
            kept = kept.where(F.col("date") >= F.lit(parse_bound(start)[0].date()))
        if end is not None:
            last = parse_bound(end)[0].date() + timedelta(days=delivery_lag_days)
            kept = kept.where(F.col("date") <= F.lit(last))
    return kept


def _listed(values: Sequence | None) -> bool:
    return values is not None and len(values) > 0


def segment_condition(ages: Sequence[int] | None = None, genders: Sequence[str] | None = None,
                      professionals: Sequence[str] | None = None,
                      cities: Sequence[str] | None = None) -> Column:
    """ANDed user conditions; a null or empty parameter is no condition.

    A null attribute fails any condition present on it; strings compare exactly.
    """
    cond = F.lit(True)
    if _listed(ages):
        low, high = ages[0], ages[1] if len(ages) > 1 else None
        cond = cond & F.coalesce(F.col("age").between(low, high), F.lit(False))
    for column, values in (("sex", genders), ("professional", professionals), ("city", cities)):
        if _listed(values):
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return cond


def filter_user_segment(users: DataFrame, ages=None, genders=None, professionals=None,
                        cities=None) -> DataFrame:
    return users.where(segment_condition(ages, genders, professionals, cities))


def actions_of_known_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Semi-join on user_id: action columns only, unknown users dropped.

    A shuffle (or, when AQE measures the user side small, broadcast) semi-join;
    a hot user's partition is split by AQE's skew-join handling.
    """
    return actions.join(users.select("user_id"), "user_id", "left_semi").select(actions.columns)


def filter_flow_pages(actions: DataFrame, users: DataFrame, page_flow: Sequence[int]) -> DataFrame:
    """Actions of known users on the flow's pages: session, page and time."""
    on_flow = actions.where(F.col("page_id").isin(sorted(set(int(p) for p in page_flow))))
    return actions_of_known_users(on_flow, users).select("session_id", "page_id", "action_time")


def filter_by_task(actions: DataFrame, users: DataFrame, task: TaskParams,
                   use_segment: bool = True) -> DataFrame:
    """Actions selected by one task: known (segment) users within its bounds."""
    in_range = filter_time_range(actions, task.start_time, task.end_time)
    selected_users = users
    if use_segment:
        selected_users = filter_user_segment(users, task.ages, task.genders,
                                             task.professionals, task.cities)
    return actions_of_known_users(in_range, selected_users)


# Tasks per 64-bit word of a mark; the sign bit stays free.
WORD = 63


def task_mark(conditions: Sequence[Column]) -> Column:
    """A bit mask of the conditions that hold for a row: a struct of as many 64-bit words as it takes."""
    bits = [F.when(holds, F.lit(1 << i % WORD)).otherwise(F.lit(0)).cast("long") for i, holds in enumerate(conditions)]
    words = [reduce(Column.bitwiseOR, bits[i:i + WORD]) for i in range(0, len(bits), WORD)] or [F.lit(0).cast("long")]
    return F.struct(*[word.alias(f"w{i}") for i, word in enumerate(words)])


def _common(a: str, b: str, count: int) -> Column:
    """The bits that two marks of ``count`` tasks share."""
    return F.struct(*[F.col(f"{a}.w{i}").bitwiseAND(F.col(f"{b}.w{i}")).alias(f"w{i}") for i in range(max(1, -(-count // WORD)))])


def marked(rows: DataFrame, count: int) -> DataFrame:
    """The rows that at least one of ``count`` tasks selects."""
    return rows.where(reduce(lambda a, b: a | b, [F.col(f"tasks.w{i}") != 0 for i in range(max(1, -(-count // WORD)))]))


def task_range_condition(task: TaskParams) -> Column:
    """Whether an action is within a task's time bounds; a malformed bound selects nothing."""
    try:
        return time_range_condition(F.col("action_time"), task.start_time, task.end_time)
    except ValueError:
        return F.lit(False)


def in_task_range(actions: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Actions within the time bounds of some task, marked with those tasks as ``tasks``."""
    conditions = [task_range_condition(t) for t in tasks]
    some = reduce(lambda a, b: a | b, conditions, F.lit(False))
    return actions.where(some).withColumn("tasks", task_mark(conditions))


def filter_by_tasks(actions: DataFrame, users: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Actions that some task selects, marked with those tasks as ``tasks``.

    Users are marked with the tasks whose segment they are in, actions with those
    whose bounds they are in, and one equi-join on ``user_id`` brings the two
    together: the log is read once, however many tasks there are.
    """
    segments = [segment_condition(t.ages, t.genders, t.professionals, t.cities) for t in tasks]
    selected = marked(users.select("user_id", task_mark(segments).alias("tasks")), len(tasks)).withColumnRenamed("tasks", "segments")
    both = in_task_range(actions, tasks).join(selected, "user_id").withColumn("tasks", _common("tasks", "segments", len(tasks)))
    return marked(both, len(tasks)).select(*actions.columns, "tasks")


def per_task(rows: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Rows marked with ``tasks`` as one row for each task, with its ``task_id``."""
    ids = [F.when(F.getbit(F.col(f"tasks.w{i // WORD}"), F.lit(i % WORD)) == 1, F.lit(t.task_id)) for i, t in enumerate(tasks)]
    return rows.select(F.explode(F.array_compact(F.array(*ids)).cast("array<int>")).alias("task_id"), *[c for c in rows.columns if c != "tasks"])
