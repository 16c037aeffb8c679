"""Document fingerprints against direct comparison of paragraphs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payscope.llm.sketches import compare_versions, differences, edited_fingerprints, paragraph_digests, with_next_text


def made_up_text(rng, lines):
    """Invented lines of one to thirty words, some of them repeated."""
    return "\n".join(" ".join(f"w{rng.randrange(900)}" for _ in range(rng.choice([1, 3, 30]))) for _ in range(lines)) + "\nw1\nw1"


def test_all_differing_paragraphs_are_recovered():
    rng = random.Random(1)
    old = [made_up_text(rng, n) for n in (0, 1, 5, 40, 700)] + [None, "", "same"]
    new = [old[0], "other", old[2] + "\nmore\nmore", old[4], old[3], "x", None, "same"]
    a, b = paragraph_digests(pa.array(old)), paragraph_digests(pa.array(new))
    found, sides = differences(a, b, len(old))
    for row in range(len(old)):
        mine, other = (Counter(d.values[d.rows == row].tolist()) for d in (a, b))
        here = found.rows == row
        assert Counter(found.values[here & (sides > 0)].tolist()) == mine - other
        assert Counter(found.values[here & (sides < 0)].tolist()) == other - mine


def test_paragraphs_keep_their_cuts_after_an_insertion():
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    a = paragraph_digests(pa.array([" ".join(words)]))
    b = paragraph_digests(pa.array(["  ".join(["new", *words])]))
    assert len(a.values) > 60 and len(np.setdiff1d(a.values, b.values)) == 1


@pytest.mark.parametrize("rows", [[], [(5, "only")], [(9, "c"), (2, "a"), (None, "n"), (4, None), (4, "é"), (None, "n")],
                                  [(i, f"t{i}") for i in range(200)]])
def test_next_text(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, next_text string").repartition(3)
    got = [(r.doc_id, r.text, r.next_text) for r in with_next_text(df).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, t or "", n)) for i, t, n in got)
    assert len(got) == len(rows)
    # Following the texts visits every row once, from the largest id down.
    assert Counter(t for _, t, _ in got) == Counter(n for *_, n in got)
    unique = sorted((r for r in rows if r[0] is not None and r[1] is not None), reverse=True)
    if len({i for i, _ in rows}) == len(rows):
        assert {t: n for _, t, n in got} == {t: unique[(k + 1) % len(unique)][1] for k, (_, t) in enumerate(unique)}


def test_versions_keep_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a\nb", "a\nc"), (2, None, "")], "fingerprint long, text string, likeness string")
    rows = compare_versions(df.withColumnRenamed("fingerprint", "id"), "text", ["likeness"], keep=["id"]).orderBy("id").collect()
    assert [r.likeness_version.likeness for r in rows] == [0.5, 1.0]
    assert [len(r.likeness_version.removed) for r in rows] == [1, 0]


def test_edited_documents(spark, tables):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    order = sorted(docs, reverse=True)
    follower = dict(zip(order, order[1:] + order[:1]))
    rows = {r.doc_id: r for r in edited_fingerprints(spark, tables).collect()}
    assert rows.keys() == docs.keys()
    by_text = {}
    for i, text in docs.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + docs[follower[i]][:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    long_texts = [r for r in rows.values() if r.n_chars > 1000]
    assert np.mean([r.near_edited for r in long_texts]) > 0.3 > np.mean([r.near_next for r in long_texts])
