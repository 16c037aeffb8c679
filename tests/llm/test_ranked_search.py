"""Ranked search against direct scoring of every document."""

import math
import os
import random
import re
from collections import Counter

import pytest

from payscope.llm.ranked_search import search, share_sums


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, top=10):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, words = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def result(df):
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in df.collect()}


def test_shared_sums_add_up_to_every_query():
    rng = random.Random(2)
    queries = [sorted(set(rng.choices(range(60), weights=range(60, 0, -1), k=rng.randrange(25)))) for _ in range(40)]
    sums = share_sums(queries, 60)
    held = [[t] for t in range(60)]
    for a, b in sums.pairs:
        held.append(held[a] + held[b])
    assert [sorted(t for node in q for t in held[node]) for q in sums.queries] == queries
    assert len(sums.pairs) + sum(map(len, sums.queries)) < sum(map(len, queries))


@pytest.mark.parametrize("block_terms", [1 << 18, 60])
def test_matches_direct_scoring(spark, block_terms):
    rng = random.Random(4)
    words = ["The", "the", "É", "é", "a1", "b-c", "d_e", "x", " ", *(f"w{i}" for i in range(60))]
    # Made-up texts, some repeated, some without any term.
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)]
    docs += [(i + 300, docs[7][1]) for i in range(15)] + [(900, None), (901, ""), (902, "-- ..")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)] + [(90, None), (91, "!"), (92, "unknown")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int").repartition(5)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, h int")
    assert result(search(df, queries, block_terms=block_terms)) == expected(docs, items)


def test_odd_rows(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c")], docs)
    query = spark.createDataFrame([(1, "a"), (1, "a"), (None, "c")], items)
    assert [(r.item_id, r.rank, r.doc_id) for r in search(some, query).orderBy("item_id", "rank").collect()] == [
        (None, 1, 4), (1, 1, None), (1, 2, 3), (1, 3, 3)]
    assert search(spark.createDataFrame([], docs), query).count() == 0
    assert search(some, spark.createDataFrame([], items)).count() == 0


def test_sample_corpus(spark, tables):
    docs, items = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert want and result(search(docs, items)) == want
