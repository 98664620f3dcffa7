"""Shards of small invented rows: the same by any partitioning, even by weight, and steady under change."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpath.llm import sharding

SCHEMA = "doc_id long, text string, size string, shard string, place int"


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["tree", None, "", "Öl " * 30_000, "tree"]
    rows = [(i, texts[i % 5], "other", "other", -1) for i in range(4000)] + [(7, "again", "", "", 0)] * 3 + [(None, "no id", "", "", 0)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def shards(docs, weights):
    return {r[0]: r[1] for r in docs.select("doc_id", sharding.shard_of(F.col("doc_id"), weights)).collect()}


def test_only_the_new_shard_takes_records(docs):
    before, after = shards(docs, [1] * 8), shards(docs, [1] * 9)
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {8}
    assert 0.07 < len(moved) / len(before) < 0.16


def test_weights_share_out_the_records_and_close_a_shard(docs):
    before, after = shards(docs, [1, 2, 5]), shards(docs, [1, 0, 5])
    share = Counter(before.values())
    assert all(abs(share[i] / len(before) - weight / 8) < 0.03 for i, weight in enumerate([1, 2, 5]))
    assert all(after[k] == before[k] for k in before if before[k] != 1) and 1 not in after.values()
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [0, 0])


def test_slots_have_no_gaps(docs):
    got = sharding.shard_documents(docs, [1] * 8, [1] * 9).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    again = sharding.shard_documents(docs.repartition(3), [1] * 8, [1] * 9).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_an_empty_table_gives_no_rows(docs):
    assert sharding.shard_documents(docs.filter("false"), [1, 1]).count() == 0


def test_written_shards_hold_every_row(spark, docs, scratch):
    rows = docs.drop("shard")
    sharding.write_shards(rows, f"{scratch}/shards", [1, 1, 1])
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter(map(tuple, back.drop("shard").collect())) == Counter(map(tuple, rows.collect()))
    where = shards(docs, [1, 1, 1])
    assert all(r.shard == where[r.doc_id] for r in back.collect())
