"""Passage removal against a direct search over every run of words."""

import os
import random

import pytest

from payscope.llm.passages import DIFFERENCE_COVERS, remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, place string"


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[doc_id] = (len(words), sum(gone), kept)
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_covers_hold_every_difference():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_matches_direct_search_on_shared_passages(spark):
    rng = random.Random(5)
    # Made-up texts: passages of different lengths pasted at different offsets.
    passages = [" ".join(f"w{rng.randrange(400)}" for _ in range(n)) for n in (19, 20, 21, 35, 90)]
    rows = [(i, " \n".join(rng.choice([f"x{rng.randrange(10**6)}", rng.choice(passages)])
                            for _ in range(rng.randrange(12)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "a " * 60), (503, passages[4]), (504, passages[4]), (505, "é è \x0b z")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    assert result(remove_repeated_passages(df)) == expected(rows, 20)


def test_empty_table_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(30)))
    out = remove_repeated_passages(spark.createDataFrame([(None, text, "", ""), (7, text, "", "")], SCHEMA))
    assert result(out) == {None: (30, 30, ""), 7: (30, 0, text)}


def test_sample_corpus(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    got = result(remove_repeated_passages(df))
    assert got == expected(rows, 20)
    assert sum(r[1] for r in got.values()) > 0


if __name__ == "__main__":
    pytest.main([__file__])
