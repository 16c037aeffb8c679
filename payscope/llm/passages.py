"""Remove passages that an earlier document, or an earlier place, already has.

A passage is a run of ``window`` consecutive words. Hashing every run of a
corpus and shuffling it would move more bytes than the texts themselves, so the
search starts from anchors: shorter runs at the positions of a difference cover
modulo a period. Any two equal passages, wherever they start, hold a pair of
equal anchors at the same distance from their starts. Only passages with an
anchor that occurs more than once are then extended to full length and compared.

Steps, each a plain shuffle on a hash with partial aggregation before it:

1. count the anchors; the repeated ones go into a filter of fixed size;
2. give each passage that the filter lets through to the first document with it;
3. send each document the passages it owns, and cut all others from its text.

Defined results: a null text counts as empty; runs never cross documents; rows
with a null ``doc_id`` come after all others; rows that share a ``doc_id`` are
judged against other documents and themselves, not against each other. Extra
input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.repeats import counted, is_repeated, repeated_hash_filter
from payscope.llm.words import hashed_words, text_chunks, window_hashes
from payscope.sources.tables import read_table

PASSAGE_WORDS = 20
MIN_ANCHOR_WORDS = 8
LAST_ID = 2**63 - 1
#: Perfect difference sets: every residue modulo the period is a difference of two members.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16),
                     31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of a useful length in a passage."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= MIN_ANCHOR_WORDS)
    return period, DIFFERENCE_COVERS[period]


class PassageFinder:
    """Anchors and passages of one text's word hashes."""

    def __init__(self, window: int):
        self.window = window
        self.period, self.cover = cover_for(window)
        self.anchor = window - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        starts = np.arange(max(0, n_words - self.anchor + 1))
        return starts[np.isin(starts % self.period, self.cover)]

    def anchors(self, words: np.ndarray) -> np.ndarray:
        return window_hashes(words, self.anchor)[self.anchor_starts(len(words))]

    def candidates(self, words: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the passages that hold a repeated anchor."""
        n = len(words) - self.window + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        starts = self.anchor_starts(len(words))
        hits = np.zeros(n + self.period, dtype=np.int64)
        hits[starts[is_repeated(repeated, self.anchors(words))] + 1] = 1
        seen = np.cumsum(hits)
        at = np.flatnonzero(seen[self.period:] > seen[:n])
        return at, window_hashes(words, self.window)[at]

    def covered(self, n_words: int, starts: np.ndarray) -> np.ndarray:
        """Words inside any of the passages that begin at ``starts``."""
        edges = np.zeros(n_words + 1, dtype=np.int64)
        edges[starts] += 1
        edges[starts + self.window] -= 1
        return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces."""
    spark = docs.sparkSession
    finder = PassageFinder(window)
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"), "text")

    def anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = hashed_words(part.column("text"))
                found = [finder.anchors(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
                h, n = counted(np.concatenate(found))
                yield pa.record_batch([h.view(np.int64), n], names=["h", "n"])

    shared = spark.sparkContext.broadcast(
        repeated_hash_filter(rows.select("text").mapInArrow(anchor_counts, "h long, n long")))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = hashed_words(part.column("text"))
                found = [np.unique(finder.candidates(words.hashes[a:b], shared.value)[1])
                         for a, b in zip(words.bounds, words.bounds[1:])]
                places = np.repeat(part.column("place").to_numpy(), [len(x) for x in found])
                yield pa.record_batch([np.concatenate(found).view(np.int64), places], names=["h", "place"])

    owned = (rows.select("place", "text").mapInArrow(passages, "h long, place long")
             .groupBy("h").agg(F.min("place").alias("place"))
             .groupBy("place").agg(F.collect_list("h").alias("owned")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                yield _cut_texts(part, finder, shared.value)

    return rows.join(owned, "place", "left").select("doc_id", "text", "owned").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def _cut_texts(part: pa.RecordBatch, finder: PassageFinder, repeated: np.ndarray) -> pa.RecordBatch:
    words = hashed_words(part.column("text"))
    n_words, n_removed, kept_texts = [], [], []
    for text, owned, a, b in zip(part.column("text"), part.column("owned"), words.bounds, words.bounds[1:]):
        tokens = (text.as_py() or "").encode().split()
        starts, hashes = finder.candidates(words.hashes[a:b], repeated)
        if len(starts):
            mine = owned.values.to_numpy().view(np.uint64) if owned.is_valid else np.empty(0, np.uint64)
            first = np.zeros(len(starts), dtype=bool)
            first[np.unique(hashes, return_index=True)[1]] = True
            gone = finder.covered(len(tokens), starts[~(first & np.isin(hashes, mine))])
            kept = [w for w, cut in zip(tokens, gone.tolist()) if not cut]
        else:
            kept = tokens
        n_words.append(len(tokens))
        n_removed.append(len(tokens) - len(kept))
        kept_texts.append(b" ".join(kept).decode())
    return pa.record_batch(
        [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array(kept_texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def unique_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus without repeated 20-word passages, as counts and a digest of
    each document's remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
