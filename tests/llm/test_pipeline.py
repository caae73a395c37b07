"""The corpus pipeline, stage by stage, on a small table with odd rows added."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm.mixing import mix_sources
from shopflow.llm.piece_codec import decode_texts
from shopflow.llm.simhash import near_duplicates


@pytest.fixture(scope="module")
def stages(spark, sf_small, tmp_path_factory):
    """The table before the first stage and after each one, as stored."""
    folder = tmp_path_factory.mktemp("stages")
    docs = corpus_pipeline.documents(spark, sf_small)
    plain = docs.where("doc_id = 7")
    odd = [plain.withColumn("doc_id", F.lit(i).cast("long")).withColumn("text", F.lit(t)) for i, t in ((90_001, None), (90_002, ""), (90_003, "12 !?"))]
    for rows in (*odd, plain.withColumn("doc_id", F.lit(90_004).cast("long")).withColumn("lang", F.lit(None).cast("string")), plain):
        docs = docs.unionByName(rows)
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], sf_small).write.parquet(f"{folder}/{name}")
        tables.append(spark.read.parquet(f"{folder}/{name}"))
    return tables


def ids(table):
    return sorted(r.doc_id for r in table.select("doc_id").collect())


def test_language_stage_drops_wordless_texts_and_names_languages(stages):
    before, after = stages[:2]
    assert ids(after) == ids(before.where(r"text rlike '\\p{L}'"))
    assert not {90_001, 90_002, 90_003} & set(ids(after))
    assert after.where("lang is null").count() == 0
    assert after.where("doc_id = 90004").first().lang == after.where("doc_id = 7").first().lang


def test_line_stage_keeps_documents_and_near_dedup_one_of_each_group(spark, stages):
    assert ids(stages[1]) == ids(stages[2]) and all(t.columns == stages[0].columns for t in stages[1:5])
    groups = near_duplicates(stages[2]).select("component_id").distinct()
    assert sorted(set(ids(stages[3]))) == sorted(r.component_id for r in groups.collect())


def test_mixed_order_and_texts_last_to_the_end(stages):
    kept, mixed, encoded = stages[3:]
    want = [r.doc_id for r in mix_sources(kept).orderBy("mix_position").collect()]
    rows = encoded.orderBy("mix_order").collect()
    assert [r.doc_id for r in rows] == want and all(a.mix_order < b.mix_order for a, b in pairwise(rows))
    assert decode_texts(encoded).select("doc_id", "text").exceptAll(kept.select("doc_id", "text")).count() == 0


def test_an_empty_table_gives_an_empty_corpus(spark, sf_small, scratch_dir):
    docs = corpus_pipeline.documents(spark, sf_small).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_small).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    assert docs.count() == 0
