"""The stages of the corpus pipeline, each on what its predecessor kept."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickpath.llm import jaccard_join, toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """What each stage but the last keeps, by its name, after some odd rows are put before the stored documents."""
    root, folder = tmp_path_factory.mktemp("stages"), data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up rows: null, empty and repeated texts.
    odd = [(9_000_001, None), (9_000_002, ""), (9_000_003, "A Lake among hills"), (9_000_004, "a lake among hills")]
    odd = spark.createDataFrame(odd, "doc_id long, text string").withColumn("source", F.lit("odd"))
    docs = docs.unionByName(odd, allowMissingColumns=True).select(docs.columns)
    out = {"start": docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_stages_keep_the_columns_and_add_no_documents(kept):
    stages = list(kept.values())
    for before, after in zip(stages, stages[1:]):
        assert after.columns == before.columns and set(ids(after)) <= set(ids(before))
        assert after.count() > 0


def test_toxic_documents_go(spark, kept):
    labels = spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")
    found = toxicity.severity_of(kept["start"], labels)
    assert set(ids(kept["start"])) - set(ids(kept["toxicity"])) == set(ids(found.where("grade > 0")))


def test_one_document_of_each_text_stays(kept):
    text = F.lower(F.coalesce("text", F.lit("")))
    groups = kept["toxicity"].groupBy(text).agg(F.max("doc_id").alias("doc_id"))
    assert ids(kept["exact dedup"]) == ids(groups)
    assert {9_000_002, 9_000_004} <= set(ids(kept["exact dedup"]))


def test_one_document_of_each_near_group_stays(kept):
    groups = jaccard_join.link_documents(kept["exact dedup"]).groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    assert ids(kept["n-gram jaccard join"]) == ids(groups)


def test_packed_sequences_hold_all_mixed_documents(spark, kept):
    last = corpus_pipeline.STAGES[-1][1](spark, kept["mixing"], data_dir("sf0.001"))
    assert set(ids(last)) == set(ids(kept["mixing"]))
