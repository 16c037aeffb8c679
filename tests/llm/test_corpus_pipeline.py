"""Every stage's decisions reach the packed result."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_leaks, keep_known_languages, keep_one_of_each_group, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark, scratch):
    # Made-up documents: a copy, a benchmark item, a mail address, and rows without text or id.
    base = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    item = " ".join(f"item{chr(97 + i % 26)}" for i in range(26))
    rows = [(1, base, "en"), (2, base + " more", "en"), (3, "so " + item, "en"), (4, "write to me.you@mail.example now", None),
            (5, None, "en"), (6, "", "en"), (7, "1 2 3", "en"), (None, "nobody's text", "en"), (8, "same row", "en"),
            (8, "same row", "en")]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], SCHEMA)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    kept = {}
    for i, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, scratch)
        assert i == len(STAGES) - 1 or out.columns == docs.columns
        out.write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=str)
        if name == "personal_data":
            texts = {r.doc_id: (r.text, r.n_chars, r.lang) for r in docs.collect()}
            assert texts[4] == ("write to <email> now", 20, "en")
    assert kept["language"] == [1, 2, 3, 4, 8, 8, None]
    assert kept["near_duplicates"] == [1, 3, 4, 8, None]
    assert kept["benchmark_leaks"] == kept["packing"] == [1, 4, 8, None]


def test_rows_without_an_own_id_are_decided_on_their_own(spark, scratch):
    # Made-up documents, near copies of each other or with a benchmark item.
    base = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    item = " ".join(f"item{chr(97 + i % 26)}" for i in range(26))
    rows = [(None, base), (None, base + " more"), (None, "a clean text"), (None, "so " + item), (None, ""), (5, ""), (6, ""),
            (7, "another clean text"), (7, "now " + item + " again"), (9, base + " end"), (7, base + " last")]
    docs = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], SCHEMA)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()), key=str)

    assert left(drop_benchmark_leaks) == sorted((r for r in rows if item not in r[1]), key=str)
    copies = {base, base + " more", base + " end", "so " + item}
    assert left(keep_one_of_each_group) == sorted((r for r in rows if r[1] not in copies), key=str)


def test_documents_stay_when_no_language_is_labelled(spark, scratch):
    texts = ["some words", "日本", "é", "1 2 3", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted((r.doc_id, r.lang) for r in keep_known_languages(spark, docs, scratch).collect()) == [
        (0, None), (1, None), (2, None)]


def test_sample_corpus(spark, tables):
    packed = run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() < 200
    assert packed.columns[:2] == ["doc_id", "piece"]


def test_empty_tables_and_clashing_column_names(spark, scratch):
    extra = ", score string, spans long, strict_spans string, lang_pred string, text_key string, component_id string"
    spark.createDataFrame([(0, "some benchmark item")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    # Made-up text and mail address.
    row = (1, "write to me.you@mail.example now", "en", "s", 0, "a", 2, "c", "d", "e", "f")
    docs = spark.createDataFrame([row], SCHEMA + extra)
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert [tuple(r)[5:] for r in kept.collect()] == [row[5:]]
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_python_workers_get_a_few_megabytes_at_a_time(spark, scratch):
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("long text "), 1000).alias("text"))

    def largest():
        def sizes(batches):
            for batch in batches:
                yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

        return texts.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0]

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    assert largest() > 20_000_000
    keep_known_languages(spark, spark.createDataFrame([], SCHEMA), scratch)
    assert largest() < 5_000_000
    spark.conf.set(limit, "8m")
    keep_known_languages(spark, spark.createDataFrame([], SCHEMA), scratch)
    assert 5_000_000 < largest() < 9_000_000
    spark.conf.unset(limit)
