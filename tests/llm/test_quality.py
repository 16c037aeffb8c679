"""Held-out accuracy of quality scores, and quality rules against plain counts."""

import os

import pytest
from pyspark.sql import functions as F

from payscope.llm.outliers import judge_texts
from payscope.llm.quality import fit_rules, quality_scores
from payscope.llm.statistics import text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def plain_counts(text):
    raw = (text or "").encode()
    words = raw.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = [w for w in windows if windows.count(w) > 1] if len(windows) < 500 else []
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(5)}
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), sum(len(w.decode()) for w in words), sum(map((text or "").count, "#*$%&|<>")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_and_base_rules(spark):
    # Made-up texts with repeated lines, repeated runs, symbols and other scripts.
    texts = [None, "", " \n\t", "a b c d e f g h i", "a b c d e f g h i j", "x y z w v u " * 6, "# é|ü\n# é|ü\n\n日本 *&",
             "one two three four five six seven eight nine ten\n" * 2, "a b a b a b a b a b a b q r s t u v w x y z"]
    df = spark.createDataFrame([(i, t, "en", None, "clash") for i, t in enumerate(texts)], SCHEMA)
    for r in judge_texts(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(texts[r.doc_id])
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])
        assert r.kept == (not r.base_failed)
    assert judge_texts(df.filter("doc_id < 0")).count() == 0


def test_outliers_are_rejected_and_peers_kept(spark):
    # Made-up texts: 300 ordinary ones, 60 full of symbols.
    good = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 60)), "en", "s", "") for i in range(1, 301)]
    bad = [(1000 + i, " ".join(f"w{(i * k) % 97}&%$" for k in range(1, 60)), "en", "s", "") for i in range(1, 61)]
    rows = judge_texts(spark.createDataFrame(good + bad, SCHEMA)).filter("not base_failed").collect()
    assert {r.kept for r in rows if r.doc_id > 1000} == {False}
    assert {r.kept for r in rows if r.doc_id < 1000} == {True}


@pytest.mark.parametrize("large", ["s", None])
def test_small_sources_are_judged_by_their_whole_language(spark, large):
    # Made-up texts: a large source, and a small one with some texts full of symbols.
    good = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 60)), "en", large if i <= 300 else "small", "")
            for i in range(1, 351)]
    bad = [(1000 + i, " ".join(f"w{(i * k) % 97}&%$" for k in range(1, 60)), "en", "small", "") for i in range(1, 11)]
    rows = judge_texts(spark.createDataFrame(good + bad, SCHEMA)).filter("not base_failed").collect()
    assert {r.kept for r in rows if r.doc_id > 1000} == {False}
    assert {r.kept for r in rows if r.doc_id < 1000} == {True}


def test_held_out_quality(spark, tables):
    folder = os.path.join(os.path.dirname(tables), "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scores = quality_scores(spark, folder)
    assert scores.filter("score < 0 or score > 1 or score is null").count() == 0
    right = scores.join(labels, "doc_id").filter("held_out").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right >= 0.95


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([0, None, 0], 0.25)])
def test_labels_of_one_kind(spark, labels, score):
    texts = spark.createDataFrame([(i, "a b", "", "", "") for i in range(3)], SCHEMA)
    counts = text_statistics(texts)
    marked = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    model = fit_rules(counts.join(marked, "doc_id").drop("doc_id"))
    assert counts.select(model.score()).first()[0] == pytest.approx(score)


def test_small_languages_are_judged_by_the_whole_corpus(spark):
    # Made-up texts: 150 of one language, and two of another, one of them junk.
    good = [(i, " ".join(f"word{i * 7 % 90 + k}" for k in range(30)), "en", "s", 0) for i in range(150)]
    few = [(900, " ".join(f"word{k}" for k in range(40)), "xx", "s", 0), (901, " ".join(f"#$%&|{k}" for k in range(40)), "xx", "s", 0)]
    kept = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(good + few, SCHEMA)).filter("doc_id >= 900").collect()}
    assert kept == {900: True, 901: False}
