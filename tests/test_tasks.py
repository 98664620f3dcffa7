"""Many tasks at once, run against each task alone, and the daily traffic refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from clickpath.operators.traffic import DailyTraffic
from clickpath.plans import jobs
from clickpath.schemas import ANALYSIS_TASK
from clickpath.session import prepare
from clickpath.sources.tables import Tables
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(prepare(spark), data_dir("sf0.001"))


def task_folder(spark, root, tasks):
    """A data folder with the stored tables but its own, made-up tasks of (id, type, parameters)."""
    os.makedirs(root)
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name != "analysis_task.parquet":
            os.symlink(f"{source}/{name}", f"{root}/{name}")
    rows = [(i, "n", "", "", None, kind, "", text) for i, kind, text in tasks]
    spark.createDataFrame(rows, ANALYSIS_TASK).write.parquet(f"{root}/analysis_task.parquet")
    return root


def test_session_tables_agree(spark):
    folder = data_dir("sf0.001")
    rows = jobs.session_analysis_job_tables(spark, folder, 1)
    assert rows.columns == jobs.SESSION_TABLE_COLUMNS
    tables = {name: rows.where(F.col("table_name") == name) for name in jobs.TASK_JOBS["session"][1]}
    top = jobs.session_analysis_job(spark, folder, 1)
    assert sorted(rows_of_spark(tables["top10_category"].select(top.columns))) == sorted(rows_of_spark(top))
    assert tables["session_aggr_stat"].count() == 1
    detail = {r.session_id for r in tables["session_detail"].collect()}
    assert {r.session_id for r in tables["session_random_extract"].collect()} <= detail


def test_daily_traffic_counts_shared_keys_once(spark, scratch):
    # Made-up actions: session "a" goes on in the second load, and past midnight.
    day = lambda d, h=12: dt.datetime(2024, 1, d, h)
    schema = "session_id string, user_id long, action_time timestamp"
    first = spark.createDataFrame([("a", 1, day(1)), ("a", 1, day(1)), ("b", 2, day(2)), ("c", 1, day(3))], schema)
    second = spark.createDataFrame([("a", 1, day(1, 23)), ("a", 1, day(2, 0)), ("A", 1, day(1)), ("b", 2, day(4))], schema)
    traffic = DailyTraffic(spark, scratch)
    traffic.add(first)
    before = {r.date.day: tuple(r)[1:] for r in traffic.report.read().collect()}
    assert before == {1: (2, 1, 1), 2: (1, 1, 1), 3: (1, 1, 1)}
    untouched = [p for p in traffic.report.paths() if p.endswith("-03")]
    resumed = DailyTraffic(spark, scratch)
    # A refresh that stopped after storing its keys is made good by the next one.
    resumed.report.write, write = (lambda *_: (_ for _ in ()).throw(RuntimeError("stop"))), resumed.report.write
    with pytest.raises(RuntimeError):
        resumed.add(second)
    resumed.report.write = write
    resumed.add(second)
    resumed.add(second.where("false"))
    assert {r.date.day: tuple(r)[1:] for r in resumed.report.read().collect()} == {
        1: (4, 2, 1), 2: (2, 2, 2), 3: (1, 1, 1), 4: (1, 1, 1)}
    assert [p for p in resumed.report.paths() if p.endswith("-03")] == untouched
