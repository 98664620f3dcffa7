"""Raw-file readers, the external catalog and the result-table writers."""

import datetime as dt

from pyspark.sql import functions as F
from clickpath.plans.loads import ingest_action_lines
from clickpath.schemas import PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION
from clickpath.sinks.versioned import VersionedTable
from clickpath.sources import catalog, dimension_text
from clickpath.sources.action_lines import read_action_text
from clickpath.schemas import struct, L, S


def write_text(path, lines):
    import os
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.log", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_action_text(spark, scratch):
    write_text(f"{scratch}/logs", [
        "2024-01-01|7|s1|3|2024-01-01 10:00:00|null|4|9|null|null|null|null",
        "2024-01-01|7|s1|5|2024-01-01 10:00:40|null|null|null|4|9|null|null|3",
        "broken|line",
    ])
    typed, rejects = read_action_text(spark, f"{scratch}/logs")
    rows = typed.orderBy("action_time").collect()
    assert [(r.page_id, r.city_id) for r in rows] == [(3, None), (5, 3)]
    assert [r.line for r in rejects.collect()] == ["broken|line"]
    assert rejects.collect()[0].file_name.endswith("part-0.log")


def test_dimension_text_keeps_json(spark, scratch):
    # Made-up product rows whose JSON holds quotes, commas and a pipe-free body.
    write_text(f"{scratch}/products", ['1|Lamp, "classic"|{"product_status": 0, "a": "x,y"}',
                                       "2|  Padded  |null"])
    products = dimension_text.read_product_text(spark, f"{scratch}/products").orderBy("product_id")
    got = products.collect()
    assert got[0].product_name == 'Lamp, "classic"'
    assert got[0].extend_info == '{"product_status": 0, "a": "x,y"}'
    assert got[1].product_name == "  Padded  " and got[1].extend_info is None
    write_text(f"{scratch}/users", ["5|u|n|31|null|female|Zenmi"])
    users = dimension_text.read_user_text(spark, f"{scratch}/users").collect()
    assert users[0].age == 31 and users[0].professional is None


def test_catalog_registration(spark, scratch):
    write_text(f"{scratch}/uva", ["2024-01-01|7|s1|3|2024-01-01 10:00:00|kw|4|9|null|null|null|null|2"])
    write_text(f"{scratch}/users", ["7|u|n|31|engineer|female|Zenmi"])
    write_text(f"{scratch}/products", ['9|p|{"product_status": 1}'])
    db = "clickpath_test_" + scratch.rsplit("-", 1)[-1].lower()
    catalog.register_external_tables(spark, db, {
        "user_visit_action": (f"{scratch}/uva", USER_VISIT_ACTION, "delimited"),
        "user_info": (f"{scratch}/users", USER_INFO, "delimited"),
        "product_info": (f"{scratch}/products", PRODUCT_INFO, "delimited"),
    })
    row = catalog.scan(spark, db, "user_visit_action").collect()[0]
    assert row.action_time == dt.datetime(2024, 1, 1, 10) and row.city_id == 2
    joined = spark.sql(f"SELECT p.extend_info FROM `{db}`.user_visit_action a "
                       f"JOIN `{db}`.product_info p ON p.product_id = a.click_product_id").collect()
    assert joined[0].extend_info == '{"product_status": 1}'
    write_text(f"{scratch}/empty", ["8|||null|null||"])
    catalog.register_external_tables(spark, db, {"more_users": (f"{scratch}/empty", USER_INFO, "delimited")})
    assert tuple(catalog.scan(spark, db, "more_users").first()) == (8, "", "", None, None, "", "")


def test_ingest_returns_its_own_load(spark, scratch):
    good = "2024-01-01|7|s1|3|2024-01-01 10:00:00|null|4|9|null|null|null|null"
    load = lambda *lines: ingest_action_lines(spark, spark.createDataFrame([(i, "f", t) for i, t in enumerate(lines)], "line_id long, file_name string, line string"), f"{scratch}/log")
    assert load("bad").count() == 0
    assert load(good, "bad").count() == 1 and load(good).count() == 1
    assert spark.read.parquet(f"{scratch}/log/user_visit_action").count() == 2


def test_empty_text_survives_delimited_files(spark, scratch):
    rows = spark.createDataFrame([(1, "", None), (2, " x ", "{}")], PRODUCT_INFO)
    dimension_text.write_delimited(rows, f"{scratch}/products")
    back = dimension_text.read_product_text(spark, f"{scratch}/products")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_versioned_table(spark, scratch):
    schema = struct(("day", S), ("k", S), ("v", L))
    t = VersionedTable(spark, f"{scratch}/vt", schema, "day")
    t.write(spark.createDataFrame([("d1", "a", 1), ("d2", "b", 2)], schema), 0)
    t.write(spark.createDataFrame([("d1", "a", 5)], schema), 1)
    assert sorted(map(tuple, t.read().collect())) == [("d1", "a", 5), ("d2", "b", 2)]
    assert sorted(map(tuple, t.read(as_of=0).collect())) == [("d1", "a", 1), ("d2", "b", 2)]
    # A replayed version is already committed: nothing is written or removed.
    assert not t.write(spark.createDataFrame([("d1", "a", 99)], schema), 1)
    assert sorted(map(tuple, t.read().collect())) == [("d1", "a", 5), ("d2", "b", 2)]
    fresh = VersionedTable(spark, f"{scratch}/vt", schema, "day")
    assert fresh.latest_version() == 1 and fresh.read().count() == 2
    log = VersionedTable(spark, f"{scratch}/log", schema, None, append_only=True)
    log.write(spark.createDataFrame([("d1", "a", 1)], schema), 0)
    log.write(spark.createDataFrame([("d1", "b", 1)], schema), 1)
    assert log.read().count() == 2 and log.read(as_of=0).count() == 1
    assert t.read(parts=["d2"]).select(F.sum("v")).collect()[0][0] == 2


def test_versioned_write_splits_a_hot_partition(spark, scratch):
    import glob

    schema = struct(("day", S), ("k", L), ("v", S))
    # One day holds nearly all rows; the other holds a handful.
    rows = spark.range(0, 200000).select(
        F.when(F.col("id") % 1000 == 0, "quiet").otherwise("hot").alias("day"),
        F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    t = VersionedTable(spark, f"{scratch}/hot", schema, "day")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        t.write(rows, 0)
    finally:
        spark.conf.set(key, before)
    files = lambda day: glob.glob(f"{scratch}/hot/v=*/part={day}/*.parquet")
    assert len(files("hot")) > 1
    assert len(files("quiet")) >= 1
    assert t.read().count() == 200000
    assert t.read(parts=["quiet"]).count() == 200
