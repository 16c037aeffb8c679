"""Ranked word search for many queries at once.

Queries share terms, so their scores share sums. Terms that stand together in
several queries are joined into a node, nodes that stand together into a larger
one, and so on, until no two nodes stand together twice. Each node's sums over
the documents are made once, from its two parts, and a query adds up the few
nodes that are left of it.

The corpus is read once for each block of queries (``BLOCK_TERMS``): every
document leaves its length and how often it has which of the queries' terms.
Document frequencies come from that table, then the scores. Each task keeps the
best documents of each query only.

Defined results: a null or empty text has no terms and is never found; queries
without terms find nothing; rows that share an ``item_id`` are one query;
repeated documents are ranked each; among equal scores a null ``doc_id`` comes
first. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.words import hashed_runs, run_values, text_chunks
from payscope.operators.ranking import top_k_per_group
from payscope.session import checkpoint_dir
from payscope.sources.tables import read_table

TOP = 10
BLOCK_TERMS = 1 << 18
SCORED_CELLS = 1 << 22
#: Every ASCII character but digits and letters ends a term.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_VALUES = run_values(SEPARATORS)
_NO_ID = np.iinfo(np.int64).min


class SharedSums(NamedTuple):
    """Node ``terms + i`` is the sum of the two nodes ``pairs[i]``; each query is the sum of ``queries``."""

    terms: int
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: Sequence[Sequence[int]], terms: int) -> SharedSums:
    """Find the term sets that several queries hold, from pairs upwards."""
    used = Counter(t for q in queries for t in q)
    left = [sorted(q, key=lambda t: (-used[t], t)) for q in queries]
    nodes: dict[tuple[int, int], int] = {}
    while True:
        together = Counter(p for q in left for p in zip(q, q[1:]))
        if max(together.values(), default=0) < 2:
            return SharedSums(terms, list(nodes), left)
        for i, q in enumerate(left):
            joined, at = [], 0
            while at < len(q):
                pair = tuple(q[at:at + 2])
                if together[pair] > 1 and together[pair] >= together[tuple(q[at + 1:at + 3])]:
                    joined.append(nodes.setdefault(pair, terms + len(nodes)))
                    at += 2
                else:
                    joined.append(q[at])
                    at += 1
            left[i] = joined


def query_terms(items: DataFrame) -> DataFrame:
    """Each item's distinct terms as hashes."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                runs = hashed_runs(part.column("text"), _VALUES)
                of_term = np.repeat(np.arange(part.num_rows), np.diff(runs.bounds))
                yield pa.record_batch([part.column("item_id").take(pa.array(of_term)), runs.hashes.view(np.int64)],
                                      names=["item_id", "h"])

    return items.select("item_id", "text").mapInArrow(
        terms, T.StructType([items.schema["item_id"]]).add("h", "long")).distinct()


def find_terms(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """For documents with terms: how many (``n``), and which of the sorted
    ``hashes`` they have (``terms``, by place) how often (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for part in text_chunks(batch):
                runs = hashed_runs(part.column("text"), _VALUES)
                at = np.minimum(np.searchsorted(wanted, runs.hashes), len(wanted) - 1)
                hit = wanted[at] == runs.hashes
                doc = np.repeat(np.arange(part.num_rows), np.diff(runs.bounds))[hit]
                found, times = np.unique(doc * len(wanted) + at[hit], return_counts=True)
                bounds = np.searchsorted(found, np.arange(part.num_rows + 1) * len(wanted)).astype(np.int32)
                yield pa.record_batch(
                    [part.column("doc_id"), np.diff(runs.bounds).astype(np.int64),
                     pa.ListArray.from_arrays(bounds, (found % len(wanted)).astype(np.int32)),
                     pa.ListArray.from_arrays(bounds, times.astype(np.int64))], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n long, terms array<int>, times array<long>").filter("n > 0")


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (query, score, id) of each query."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < top]


def _scores(part: pa.RecordBatch, sums: SharedSums, weights: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Each query's score for each row."""
    n, lists, times = part.column("n").to_numpy(), part.column("terms"), part.column("times").flatten().to_numpy()
    terms, doc = lists.flatten().to_numpy(), np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
    length = 10 + 90 * n * documents // words
    nodes = np.zeros((sums.terms + len(sums.pairs), len(n)), dtype=np.int64)
    nodes[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    for i, (a, b) in enumerate(sums.pairs, sums.terms):
        np.add(nodes[a], nodes[b], out=nodes[i])
    return np.stack([nodes[q].sum(axis=0) for q in sums.queries])


def rank_documents(found: DataFrame, sums: SharedSums, weights: np.ndarray, documents: int, words: int,
                   top: int = TOP) -> DataFrame:
    """The best documents of each query within each task."""
    shared = found.sparkSession.sparkContext.broadcast((sums, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = shared.value
        best = np.empty((3, 0), dtype=np.int64)
        least = np.ones(len(sums.queries), dtype=np.int64)
        step = max(SCORED_CELLS // (sums.terms + len(sums.pairs)), 1)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for start in range(0, batch.num_rows, step):
                scores = _scores(batch.slice(start, step), sums, weights, documents, words)
                query, doc = np.nonzero(scores >= least[:, None])
                best = _best(np.concatenate([best, [query, scores[query, doc], ids[start + doc]]], axis=1), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.record_batch([best[0], pa.array(best[2], mask=best[2] == _NO_ID), best[1]], names=["query", "doc_id", "score"])

    return found.mapInArrow(rank, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/search-{uuid.uuid4()}"
    query_terms(items).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    blocks = max(math.ceil(queries.count() / block_terms), 1)
    ranked = []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        hashes, terms = np.unique(rows.column("h").to_numpy().view(np.uint64), return_inverse=True)
        ids = rows.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        by_query: list[list[int]] = [[] for _ in ids.dictionary]
        for query, term in zip(ids.indices.to_numpy(), terms.tolist()):
            by_query[query].append(term)
        find_terms(docs, hashes).write.parquet(f"{folder}/found-{block}")
        found = spark.read.parquet(f"{folder}/found-{block}")
        documents, words = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        with_term = np.zeros(len(hashes), dtype=np.int64)
        for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            with_term[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term.tolist()])
        names = spark.createDataFrame(list(enumerate(ids.dictionary.to_pylist())),
                                      T.StructType().add("query", "long").add("item_id", items.schema["item_id"].dataType))
        ranked.append(rank_documents(found, share_sums(by_query, len(hashes)), weights, documents, words, top)
                      .join(F.broadcast(names), "query").drop("query"))
    if not ranked:
        return spark.createDataFrame([], T.StructType([items.schema["item_id"]]).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    return top_k_per_group(functools.reduce(DataFrame.unionByName, ranked), ["item_id"], [F.desc("score"), F.asc("doc_id")],
                           top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each ``benchmark`` item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
