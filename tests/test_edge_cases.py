"""Small hand-built inputs that pin the semantics of each operator."""

import datetime as dt

import pytest
from clickpath.operators import ads, filters
from clickpath.schemas import USER_VISIT_ACTION
from clickpath.sources.ad_lines import parse_ad_clicks

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def actions(spark, rows):
    """Action rows from dicts; unspecified columns are null."""
    names = [f.name for f in USER_VISIT_ACTION.fields]
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("date", r.get("action_time", T0).date())
        r.setdefault("user_id", 7)
        r.setdefault("page_id", 1)
        r.setdefault("action_time", T0)
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, USER_VISIT_ACTION)


def session_rows(spark, sizes_and_spans):
    rows = []
    for i, (steps, span) in enumerate(sizes_and_spans):
        for j in range(steps):
            offset = span if j == steps - 1 and steps > 1 else 0
            rows.append({"session_id": f"s{i:02d}", "action_time": T0 + dt.timedelta(seconds=offset)})
    return actions(spark, rows)


def test_time_bounds(spark):
    df = actions(spark, [{"action_time": dt.datetime(2024, 1, 2)}])
    assert filters.filter_time_range(df, None, "2024-01-02 00:00:00").count() == 1
    assert filters.filter_time_range(df, None, "2024-01-02").count() == 0
    assert filters.filter_time_range(df, "2024-01-02", None).count() == 1
    with pytest.raises(ValueError):
        filters.filter_time_range(df, "Jan 2", None)


def hours(spark, counts):
    rows = []
    for h, n in enumerate(counts):
        for j in range(n):
            rows.append({"session_id": f"h{h}", "page_id": j,
                         "action_time": T0 + dt.timedelta(hours=h, seconds=j)})
    return actions(spark, rows)


def test_daily_top_ads(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    totals = spark.createDataFrame([(d1, "P", 1, 9), (d1, "P", 2, 8), (d1, "P", 3, 7), (d2, "P", 4, 1)],
                                   "date date, province string, ad_id long, click_count long")
    assert ads.province_top_ads(totals).count() == 4
    literal = ads.province_top_ads(totals, per_day=False).collect()
    assert [r.ad_id for r in literal] == [1, 2, 3]


def test_ad_lines(spark):
    # Made-up ad-click lines for the test.
    log = spark.createDataFrame([
        (1, T0, "1704103200000 PROV NATION_3 5 1"),
        (2, T0, "1704103200000 PROV 5 1"),
        (3, T0, "17041032x0000 PROV CITY 5 1"),
        (4, T0, " \t1704103200000\tPROV  Snøhavn 5 1 "),
        (5, T0, ""),
        (6, T0, "1704103200000 PROV New York 5 1"),
    ], "record_id long, arrival_time timestamp, line string")
    clicks, rejects = parse_ad_clicks(log)
    got = {r.record_id: r for r in clicks.collect()}
    assert sorted(got) == [1, 4]
    assert got[1].city == "NATION_3" and got[4].city == "Snøhavn"
    assert got[1].event_time == dt.datetime(2024, 1, 1, 10, 0) and got[1].date == dt.date(2024, 1, 1)
    assert sorted(r.record_id for r in rejects.collect()) == [2, 3, 5, 6]


def test_minute_trend_view(spark):
    times = [dt.datetime(2024, 1, 1, 10, 0, 5), dt.datetime(2024, 1, 1, 10, 0, 59),
             dt.datetime(2024, 1, 1, 10, 1, 0), dt.datetime(2024, 1, 1, 11, 0, 30)]
    clicks = spark.createDataFrame([(t, 1) for t in times], "event_time timestamp, ad_id long")
    counts = ads.ad_minute_counts(clicks)
    assert sorted((r.date, r.minute, r.click_count) for r in counts.collect()) == [
        ("202401011000", "00", 2), ("202401011001", "01", 1), ("202401011100", "00", 1)]
    view = sorted(r.date for r in ads.trend_last_span(counts).collect())
    assert view == ["202401011001", "202401011100"]


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    update = spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long")
    once = ads.upsert(stored, update, ["k"])
    twice = ads.upsert(once, update, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 5), ("c", 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_segment_conditions(spark):
    users = spark.createDataFrame([
        (1, "u", "n", 30, "engineer", "female", "X"), (2, "u", "n", None, "engineer", "female", "X"),
        (3, "u", "n", 30, "engineer", "Female", "X"), (4, "u", "n", 30, None, "female", "X")],
        "user_id long, username string, name string, age int, professional string, sex string, city string")
    kept = filters.filter_user_segment(users, [20, 50], ["female"], ["engineer"], [])
    assert [r.user_id for r in kept.collect()] == [1]
    assert filters.filter_user_segment(users, [], None, None, None).count() == 4


def test_delivery_lag_prunes_partitions(spark, scratch):
    rows = [{"action_time": dt.datetime(2024, 1, d, 12), "date": dt.date(2024, 1, d + lag)}
            for d in range(1, 9) for lag in (0, 1)]
    path = f"{scratch}/actions"
    actions(spark, rows).write.partitionBy("date").parquet(path)
    table = spark.read.parquet(path)
    plain = filters.filter_time_range(table, "2024-01-03", "2024-01-06")
    pruned = filters.filter_time_range(table, "2024-01-03", "2024-01-06", delivery_lag_days=1)
    assert sorted(map(tuple, plain.select("action_time").collect())) == \
        sorted(map(tuple, pruned.select("action_time").collect()))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "(date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_short_flow_task_gives_no_row(spark, scratch):
    from clickpath.plans import jobs
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    assert jobs.page_conversion(spark, folder, scratch, task_id=7).count() == 0
    assert jobs.page_conversion(spark, folder, scratch, task_id=2).count() == 1
