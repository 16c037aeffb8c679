"""Phrase mining against direct counting, and the counting filters' round trips."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from payscope.llm.phrases import decoded, encoded, mine_phrases, permuted, summed


def expected(rows, min_count, top=2000):
    words, phrases = defaultdict(int), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                phrases[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = {}
    for lang, counts in phrases.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        dropped = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= counts[p[i:j]]}
        lines = []
        for p, a in frequent.items():
            if p not in dropped:
                score, _, l, r = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                lines.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1): (p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(lines)[:top])}
    return out


def result(df):
    return {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


@pytest.mark.parametrize("words", [2, 3, 5])
def test_filters_give_back_every_entry(words):
    rng = np.random.default_rng(3)
    ids = rng.integers(1, 2**32, (5000, words), dtype=np.uint32)
    ids[::3] = ids[0]
    assert (permuted(permuted(ids), back=True) == ids).all()
    rows, counts = summed(permuted(ids), rng.integers(1, 600, 5000))
    assert len(rows) == len({tuple(r) for r in ids.tolist()})
    for bits in (0, 3):
        for block in range(1 << bits):
            mine = rows[:, 0].astype(np.int64) >> (32 - bits) == block
            back, n = decoded(encoded(rows[mine], counts[mine], bits), int(mine.sum()), words, block, bits)
            assert (back == rows[mine]).all() and (n == counts[mine]).all()


def made_up_rows():
    """Invented texts with common phrases, odd separators and odd rows."""
    rng = random.Random(8)
    parts = ["New  York", "new york city", "a a a a", "É b", "x", "y", "z\tq", "one two three four five six", "\x0b", "it's"]
    rows = [(rng.choice(["en", "de", None, "und"]), rng.choice([" ", ", ", "! "]).join(rng.choices(parts, k=rng.randrange(40))))
            for _ in range(150)]
    return rows + [("en", None), ("fr", ""), ("fr", "only once"), ("de", " .,; ")]


@pytest.mark.parametrize("table_words", [1 << 24, 0])
def test_matches_direct_counting(spark, table_words):
    rows = made_up_rows()
    df = spark.createDataFrame([(a, b, "extra", 1) for a, b in rows], "lang string, text string, word string, h int").repartition(4)
    top = 5 if table_words else 2000
    found = mine_phrases(df, min_count=6, top=top, table_words=table_words, block_entries=500)
    assert result(found) == expected(rows, 6, top)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_sample_corpus(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    want = expected([(r.lang, r.text) for r in df.collect()], 20)
    assert want and result(mine_phrases(df, min_count=20)) == want
