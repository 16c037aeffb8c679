"""Leaks against a comparison of every window with every item."""

import os
import random
from collections import Counter

import pytest

from payscope.llm import benchmark_leaks
from payscope.llm.benchmark_leaks import find_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string, n_words long", "item_id long, text string, start string"


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected(docs, items, least=0.8):
    found = set()
    for doc_id, text in docs:
        words = (text or "").lower().encode().split()
        for item_id, item in items:
            target = (item or "").lower().encode().split()
            want = shingles(target)
            if min(len(target), len(words)) >= 5 and not want.keys() & shingles(words).keys():
                continue
            for start in range(max(1, len(words) - min(5, len(target)) + 1)) if target and words else ():
                have = shingles(words[start:start + len(target)])
                if sum((have & want).values()) >= least * sum((have | want).values()):
                    found.add((doc_id, item_id))
                    break
    return found


@pytest.mark.parametrize("lengths", [[3, 5, 12, 30, 31, 60, 90], [12, 14, 30, 31, 60, 90]])
def test_planted_items(spark, lengths):
    rng = random.Random(11)
    # Made-up items and documents: items pasted whole, cut short at an end, or with words changed.
    items = [(i, " ".join(f"q{rng.randrange(300)}" for _ in range(n))) for i, n in enumerate(lengths)]
    docs = []
    for i in range(200):
        words = rng.choice(items)[1].split()
        cut = rng.randrange(3)
        words = words[cut:] if rng.random() < 0.5 else words[:len(words) - cut]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        filler = [" ".join(f"z{rng.randrange(5000)}" for _ in range(rng.randrange(40))) for _ in range(2)]
        docs.append((i, f"{filler[0]} {' '.join(words).title()}\n{filler[1]}"))
    docs += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1]), (103, items[5][1])]
    items += [(50, None), (51, " ")]
    got = find_leaks(spark.createDataFrame([(*d, "", 0) for d in docs], DOCS),
                     spark.createDataFrame([(*i, "") for i in items], ITEMS)).collect()
    pairs, want = {(r.doc_id, r.item_id) for r in got}, expected(docs, items)
    assert pairs <= want and len(pairs) == len(got)
    assert len(pairs) >= 0.99 * len(want) and len(want) > 30


def test_moved_halves_many_items_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_ROWS", 4)
    rng = random.Random(5)
    # Made-up items; each document has one with its halves swapped, at its very end, or in a text of over a megabyte.
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(60 if i else 300))) for i in range(10)]
    docs = []
    for i, (_, item) in enumerate(items):
        words = item.split()
        half = len(words) // 2
        docs += [(3 * i, " ".join(words[half:] + words[:half])), (3 * i + 1, "x y z " + " ".join(words[:-2]))]
    docs.append((2, " ".join(f"f{rng.randrange(9000)}" for _ in range(250_000)) + " " + items[7][1]))
    got = find_leaks(spark.createDataFrame([(*d, "", 0) for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS))
    found = {(r.doc_id, r.item_id): r for r in got.collect()}
    assert set(found) == expected(docs[:-1], items) | {(2, 7)} and len(found) == 21
    assert found[2, 7].start == 250_000 and found[2, 7].similarity == 1.0


def test_needs_no_python_workers(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f", "", 0)], DOCS)
    found = find_leaks(docs, spark.createDataFrame([(7, "b c d e f", "")], ITEMS))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1, 5, 1.0)]
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan or "SortAggregate" in plan
    assert "MapInArrow" not in plan and "Python" not in plan


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b c d e f", "", 0)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert find_leaks(some, none).count() == 0
    assert find_leaks(some.filter("doc_id = 2"), spark.createDataFrame([(1, "a b c d e", "")], ITEMS)).count() == 0


def test_sample_corpus(spark, tables):
    docs, items = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == want
