import os
import sys

from pyspark.sql import functions as F

from dugout.llm.mixing import mix_sources, mixed_texts

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_mixed_texts_hold_the_words_taken(spark, odd_docs, no_docs):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame(
        [(i, "  ".join(words[i:i + 150]) + "\n", s, "x") for i, s in enumerate("aaabbbbbbbcc")],
        "doc_id long, text string, source string, pass string")
    drawn = mix_sources(docs, block_words=16).drawn.agg(F.sum("words")).first()[0]
    out = mixed_texts(docs, block_words=16)
    assert out.columns == docs.columns
    rows = out.collect()
    assert sum(len(r.text.split()) for r in rows) == drawn
    for r in rows:
        assert set(r.text.split()) <= set(words[r.doc_id:r.doc_id + 150])
    assert any(r.text.endswith("\n") for r in rows)
    assert mixed_texts(odd_docs).columns == odd_docs.columns
    assert mixed_texts(no_docs).count() == 0


def test_stages_pass_documents_on(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    fullest = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.avg("n")).first()
    assert fullest[0] <= 1024 and fullest[1] > 1000
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), folder).columns == docs.columns


def test_one_of_rows_that_repeat_each_other_stays(spark):
    rows = [(4, "a whole row twice"), (4, "a whole row twice"), (4, "another text"), (5, "another text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(4, "a whole row twice"), (4, "another text"), (None, "no id")]
