"""Held-out accuracy and defined results of language identification."""

import os

from pyspark.sql import functions as F

from payscope.llm.language import document_languages, identify_languages, learn_profiles


def test_held_out_accuracy(spark, tables):
    labels = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, tables).join(labels, "doc_id")
    held = found.filter("held_out").agg(F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
                                        .alias("right")).first()
    assert held.n > 20 and held.right >= 0.97
    assert found.filter("score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    # Made-up sentences in two alphabets, plus rows without letters.
    rows = [(1, "the cat and the dog", "en"), (2, "это кошка и собака", "ru"), (3, None, "en"), (4, "12 !", None),
            (5, "", "xx"), (None, "the dog", None), (1, "the cat and the dog", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    out = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, learn_profiles(docs)).collect()]
    assert sorted(out, key=str) == sorted(
        [(1, "en"), (2, "ru"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (1, "en")], key=str)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_profiles(docs)).first().lang_pred == "und"
    empty = docs.filter("doc_id = 0")
    assert identify_languages(empty, learn_profiles(empty), ["doc_id", "text", "lang"]).count() == 0
