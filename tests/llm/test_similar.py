"""Similarity groups against a comparison of all pairs."""

import os
import random

from payscope.llm.components import connected_components
from payscope.llm.similar import similar_groups

SCHEMA = "doc_id long, text string, set_id string, n long"


def shingle_set(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows):
    sets = {d: shingle_set(t) for d, t in rows}
    ids = sorted(sets)
    root = {d: d for d in ids}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and min(len(x), len(y)) * 100 >= 85 * max(len(x), len(y)) and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_matches_all_pairs_on_edited_copies(spark):
    rng = random.Random(3)
    # Made-up texts: copies of each base text with more and more edits, around the threshold.
    rows = []
    for base in range(12):
        words = [f"b{base}w{rng.randrange(500)}" for _ in range(rng.choice([5, 12, 60, 150, 400]))]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.2 else " \t".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "One two"), (1004, "one TWO"), (1005, "one"), (1006, "É b")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    want = expected(rows)
    assert result(similar_groups(df)) == want
    assert len({c for _, c in want.values()}) > 20


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_corpus(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert result(similar_groups(df)) == expected(rows)
