"""Packing keeps every token, in order, in few sequences."""

import os
import random
import zlib

import numpy as np
import pytest

from payscope.llm.packing import BestFit, WordTokenizer, pack_documents, packed_sequences

SCHEMA = "doc_id long, text string, piece string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def whole_text_ids(vocabulary, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def check_places(rows, size):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(by_sequence)


def test_round_trip_of_odd_texts(spark, vocabulary):
    long_text = " ".join(random.Random(1).choices(["Don't", "naïve", "x" * 90, "7up,", "a b", "́o"], k=900))
    texts = [None, "", " \n", "It's 5 o'clock!", "é É", long_text, long_text, "word" * 3000, "日本 語 <|endoftext|>"]
    rows = pack_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), vocabulary,
                          size=64).collect()
    for i, ids in enumerate(whole_text_ids(vocabulary, texts)):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist() == ids
        assert [r.start for r in pieces] == list(range(0, len(ids), 64))
    check_places(rows, 64)
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_signs_after_a_word_need_no_new_encoding(vocabulary, monkeypatch):
    texts = ["Harbour harbour", "harbour. harbour, harbour!!! (harbour) harbour", "dogs' it's. 'tis, x\u0301. e\u0301. =\u0338 a=\u0338",
             "<|endoftext|> a<|endoftext|>. b|> 1.5. ½. İx. ΑΣ. ΑΣ ²! a\u00a0b.", "tail?", "a.b. -- ... it'. it.' _x_ 7%"]
    with open(vocabulary, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    given, ids = [], tokenizer._ids
    monkeypatch.setattr(tokenizer, "_ids", lambda x: given.extend(x) or ids(x))
    found = [np.frombuffer(tokenizer.encode([t])[0], dtype="<u4").tolist() for t in texts]
    assert [x + [0] for x in found] == whole_text_ids(vocabulary, texts)
    assert " ".join(given).split().count("harbour") == 1


def test_sample_corpus_fills_sequences(spark, tables, vocabulary):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()
    rows = packed_sequences(spark, tables).collect()
    used = check_places(rows, 2048)
    ids = dict(zip([d.doc_id for d in docs], whole_text_ids(vocabulary, [d.text for d in docs])))
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
               for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert used <= 1.03 * sum(map(len, ids.values())) / 2048 + 1


def test_best_fit_matches_a_plain_search():
    rng = random.Random(2)
    bins, free, next_id = BestFit(100, most_open=5), {}, 0
    for _ in range(3000):
        n = rng.randint(1, 100)
        sequence, offset = bins.place(n)
        fits = [s for s in free.values() if s >= n]
        if fits:
            assert free[sequence] == min(fits) and offset == 100 - free[sequence]
        else:
            if len(free) == 5:
                full = min(free.values())
                closed = [k for k in free if free[k] == full and k not in sum(bins.by_free, [])]
                del free[closed[0]]
            assert (sequence, offset) == (next_id, 0)
            free[sequence], next_id = 100, next_id + 1
        free[sequence] -= n
        if not free[sequence]:
            del free[sequence]
