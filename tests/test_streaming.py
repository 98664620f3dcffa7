"""The ad monitor and the typed click stream, replayed from landed files."""

import datetime as dt
import os

import pytest

from clickpath.plans import loads
from clickpath.plans.oracles import oracle_queries
from clickpath.plans.streams import run_ad_monitor, stream_ad_clicks
from clickpath.schemas import AD_CLICK_LOG
from clickpath.streaming.ad_monitor import MonitorSettings
from clickpath.streaming.corrections import remove_users
from clickpath.streaming.product_sales import listed_sales, run_product_sales
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir


def land(spark, log, path, files):
    """Write a click log as ``files`` arrival-ordered files, oldest modified first."""
    (log.repartitionByRange(files, "arrival_time", "record_id")
     .sortWithinPartitions("arrival_time").write.parquet(path))
    names = sorted(n for n in os.listdir(path) if n.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(path, name), (1_000_000_000 + 10 * i,) * 2)
    return len(names)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def landed(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing") / "ad_clicks")
    land(spark, spark.read.parquet(f"{folder}/ad_click_log.parquet"), path, 5)
    return path


@pytest.fixture(scope="module")
def monitor(spark, landed, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("monitor"))
    settings = MonitorSettings(keep_clean_clicks=True)
    return run_ad_monitor(spark, landed, "*.parquet", settings, out, files_per_trigger=1)


@pytest.fixture(scope="module")
def split(spark, folder, tmp_path_factory):
    """The monitor with a watermark, over files cut so that each 60-second batch may lie in two of them."""
    root = str(tmp_path_factory.mktemp("split"))
    log = spark.read.parquet(f"{folder}/ad_click_log.parquet")
    land(spark, log.where("arrival_time < '2026-03-04'"), f"{root}/in", 7)
    settings = MonitorSettings(watermark_seconds=86400, keep_hourly_trend=True)
    return run_ad_monitor(spark, f"{root}/in", "*.parquet", settings, f"{root}/out", files_per_trigger=1)


TABLE_ORACLES = {
    "ad_user_click_count": "stream_user_ad_counts",
    "ad_user_count_changes": "stream_user_ad_count_changes",
    "ad_blacklist": "stream_blacklist_detect",
    "ad_stat": "stream_geo_ad_counts",
    "ad_province_top3": "stream_province_top_ads",
    "ad_click_trend": "stream_ad_minute_trend",
    "clean_clicks": "stream_blacklist_filter",
}


@pytest.mark.parametrize("table", sorted(TABLE_ORACLES))
def test_monitor_tables_match_sql(monitor, folder, table):
    assert monitor.user_counts.latest_version() >= 4  # several micro-batches ran
    assert_same(monitor.table(table), duck(folder), oracle_queries()[TABLE_ORACLES[table]])


@pytest.mark.parametrize("table, sql", [("late_clicks", "stream_geo_ad_counts_watermarked_late"),
                                        ("ad_hourly_trend", "stream_ad_hourly_trend")])
def test_watermarked_tables_match_sql(split, folder, table, sql):
    con = duck(folder)
    con.sql(f"""CREATE OR REPLACE VIEW ad_click_log AS SELECT * FROM read_parquet('{folder}/ad_click_log.parquet')
                WHERE arrival_time < TIMESTAMPTZ '2026-03-04 00:00:00+00'""")
    assert split.table(table).count() > 0
    assert_same(split.table(table), con, oracle_queries()[sql])


def test_corrected_tables_match_a_final_blacklist(spark, monitor, folder, tmp_path):
    names = ("clean_clicks", "ad_stat", "ad_click_trend")
    changes = remove_users({n: monitor.table(n) for n in names}, monitor.table("ad_blacklist"), f"{tmp_path}/once")
    con = duck(folder)
    assert_same(changes, con, oracle_queries()["ad_total_correction_job"])
    for table, sql in (("ad_stat", "ad_city_daily_counts"), ("ad_province_top3", "province_top_ads"), ("ad_click_trend", "ad_minute_counts")):
        columns = [c[0] for c in con.sql(oracle_queries()[sql]).description]
        assert_same(spark.read.parquet(f"{tmp_path}/once/{table}").select(columns), con, oracle_queries()[sql])
    again = remove_users({n: spark.read.parquet(f"{tmp_path}/once/{n}") for n in names}, monitor.table("ad_blacklist"), f"{tmp_path}/twice")
    assert again.count() == 0


def test_trend_view_is_last_hour_of_stored_trend(monitor):
    view = monitor.trend_view().collect()
    newest = max(dt.datetime.strptime(r.date, "%Y%m%d%H%M") for r in monitor.table("ad_click_trend").collect())
    assert view and all(newest - dt.datetime.strptime(r.date, "%Y%m%d%H%M") <= dt.timedelta(minutes=59)
                        for r in view)


class Stop(RuntimeError):
    pass


def test_restart_mid_batch_gives_same_tables(spark, landed, monitor, tmp_path):
    out = str(tmp_path / "restart")

    def stop(batch_id, table):
        if batch_id == 2 and table == "ad_stat":
            raise Stop("stop")

    with pytest.raises(Exception):
        run_ad_monitor(spark, landed, "*.parquet", MonitorSettings(after_write=stop), out,
                       files_per_trigger=1)
    resumed = run_ad_monitor(spark, landed, "*.parquet", MonitorSettings(), out, files_per_trigger=1)
    for table in ("ad_user_click_count", "ad_user_count_changes", "ad_blacklist", "ad_stat", "ad_province_top3", "ad_click_trend"):
        assert sorted(rows_of_spark(resumed.table(table))) == sorted(rows_of_spark(monitor.table(table))), table


def test_blacklist_timing(spark, tmp_path):
    # Made-up clicks: one user, one day, 60-second batches, threshold 3.
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    def rec(i, batch, ad):
        arrival = dt.datetime.fromtimestamp(base + batch * 60 + i, dt.timezone.utc).replace(tzinfo=None)
        return (i, arrival, f"{(base + batch * 60) * 1000} P C 9 {ad}")
    rows = [rec(1, 0, 1), rec(2, 0, 1), rec(3, 0, 1), rec(4, 1, 1), rec(5, 2, 2)]
    landing = str(tmp_path / "in")
    spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.parquet(landing)
    m = run_ad_monitor(spark, landing, "*.parquet", MonitorSettings(keep_clean_clicks=True),
                       str(tmp_path / "out"))
    listed = m.table("ad_blacklist").collect()
    assert [(r.user_id, r.listed_after) for r in listed] == [(9, dt.datetime(2024, 1, 1, 0, 1))]
    assert sorted((r.ad_id, r.click_count) for r in m.table("ad_stat").collect()) == [(1, 4)]
    assert sorted((r.ad_id, r.click_count) for r in m.table("ad_user_click_count").collect()) == [(1, 4), (2, 1)]


def test_watermark_ignores_very_late_clicks(spark, tmp_path):
    # Made-up clicks: the second file brings one click two days late.
    t = dt.datetime(2024, 1, 3, 12, 0)
    first = [(1, t, f"{int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)} P C 1 1")]
    late = dt.datetime(2024, 1, 1, 12, 0)
    second = [(2, t + dt.timedelta(minutes=5),
               f"{int(late.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)} P C 2 1"),
              (3, t + dt.timedelta(minutes=5),
               f"{int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)} P C 3 1")]
    landing = str(tmp_path / "in")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.parquet(f"{landing}/f{i}")
    for i in range(2):
        for n in os.listdir(f"{landing}/f{i}"):
            if n.endswith(".parquet"):
                os.rename(f"{landing}/f{i}/{n}", f"{landing}/part{i}.parquet")
                os.utime(f"{landing}/part{i}.parquet", (1_000_000_000 + i * 10,) * 2)
    settings = MonitorSettings(watermark_seconds=86400)
    m = run_ad_monitor(spark, landing, "part*.parquet", settings, str(tmp_path / "out"),
                       files_per_trigger=1)
    assert sorted((r.date, r.click_count) for r in m.table("ad_stat").collect()) == [
        (dt.date(2024, 1, 3), 2)]


def test_log_as_one_file_or_a_folder(spark, folder, tmp_path):
    log = spark.read.parquet(f"{folder}/ad_click_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/in/ad_click_log.parquet")
    one, parts = (run_ad_monitor(spark, f, out_dir=f"{tmp_path}/{i}") for i, f in enumerate((folder, f"{tmp_path}/in")))
    assert one.table("ad_stat").count() > 0
    assert sorted(rows_of_spark(one.table("ad_stat"))) == sorted(rows_of_spark(parts.table("ad_stat")))


def test_watermark_within_one_micro_batch(spark, tmp_path):
    # Made-up clicks of two logical batches in one file; the second brings one two days late.
    t = dt.datetime(2024, 1, 3, 12, 0)
    millis = lambda at: int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(1, t, f"{millis(t)} P C 1 1"), (2, t + dt.timedelta(minutes=5), f"{millis(t - dt.timedelta(days=2))} P C 2 1")]
    spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.parquet(f"{tmp_path}/in")
    m = run_ad_monitor(spark, f"{tmp_path}/in", "*.parquet", MonitorSettings(watermark_seconds=86400), f"{tmp_path}/out")
    assert [(r.record_id, r.watermark) for r in m.table("late_clicks").collect()] == [(2, t - dt.timedelta(days=1))]
    assert [r.click_count for r in m.table("ad_stat").collect()] == [1]
    assert m.table("ad_user_click_count").count() == 2  # late clicks still count toward the blacklist


def test_a_batch_does_not_move_its_own_watermark(spark, tmp_path):
    # Made-up clicks of one logical batch in two micro-batches: the first is a day and a half newer.
    t = dt.datetime(2024, 1, 3, 12, 0)
    for i, event in enumerate((t, t - dt.timedelta(hours=36))):
        millis = int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        rows = [(i, t + dt.timedelta(seconds=i), f"{millis} P C {i} 1")]
        spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        m = run_ad_monitor(spark, f"{tmp_path}/in", "*.parquet", MonitorSettings(watermark_seconds=86400), f"{tmp_path}/out")
    assert m.ad_stat.latest_version() == 1
    assert m.table("late_clicks").count() == 0 and m.table("ad_stat").count() == 2


def test_product_sales_match_sql_across_restarts(spark, folder, tmp_path):
    log = spark.read.parquet(f"{folder}/user_visit_action.parquet").repartition(4)
    log.where("page_id % 2 = 0").write.parquet(f"{tmp_path}/in")
    run_product_sales(spark, f"{tmp_path}/in", "*.parquet", f"{tmp_path}/out", files_per_trigger=3)
    log.where("page_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/in")
    sales = run_product_sales(spark, f"{tmp_path}/in", "*.parquet", f"{tmp_path}/out", files_per_trigger=3)
    assert_same(sales, duck(folder), oracle_queries()["product_sales_stream_job"])


def test_listed_sales(spark):
    # Made-up lists of product ids.
    lists = ["12, 7", "12,12", "x,5", " 8 ", "99999999999999999999", "", None, "4\n", "-3", "07"]
    rows = [(dt.datetime(2024, 1, 1, 23, 59), text) for text in lists]
    found = listed_sales(spark.createDataFrame(rows, "action_time timestamp, pay_product_ids string")).collect()
    assert sorted(r.product_id for r in found) == [5, 7, 7, 8, 12, 12, 12]


def test_click_stream_equals_batch_parse_across_restart(spark, folder, landed, tmp_path):
    out = str(tmp_path / "clicks")
    stream_ad_clicks(spark, landed, "*.parquet", out, files_per_trigger=2)
    clicks, rejects = stream_ad_clicks(spark, landed, "*.parquet", out, files_per_trigger=2)
    batch = loads.ingest_ad_click_lines(spark, folder, str(tmp_path / "batch"))
    assert sorted(rows_of_spark(clicks.read())) == sorted(rows_of_spark(batch))
    assert rejects.read().count() == spark.read.parquet(f"{folder}/ad_click_log.parquet").count() - batch.count()


def test_monitor_on_odd_rows(spark, tmp_path):
    odd = data_dir("odd")
    m = run_ad_monitor(spark, odd, "ad_click_log.parquet", MonitorSettings(), str(tmp_path / "odd"))
    con = duck(odd)
    assert_same(m.table("ad_stat"), con, oracle_queries()["stream_geo_ad_counts"])
    assert_same(m.table("ad_blacklist"), con, oracle_queries()["stream_blacklist_detect"])
    assert_same(m.table("ad_province_top3"), con, oracle_queries()["stream_province_top_ads"])
