"""Phrases whose words occur together far more often than apart.

Phrases are counted in quotient filters that lose nothing. The numbers of a
phrase's words are permuted together by an invertible function, so that equal
phrases stay equal and all others spread evenly. The first bits of the result
name a block; the next ones, the quotient, are stored as one bit for each entry
and one for each quotient; all other bits, the remainder, are stored in full.
Every task sends its share of each block as one such filter with a count for
each entry. A block's filters are merged, and phrases read back from the bits.

Longer phrases are counted after shorter ones, and only where both of their
shorter parts are frequent. Only frequent words have numbers. They are looked up
in a table in each task while that table is small (``TABLE_WORDS``), and by a
join otherwise.

Defined results: null texts count as empty, a null ``lang`` as ``und``; repeated
rows count again; without a frequent phrase the result is empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.repeats import hash_filter, is_repeated
from payscope.llm.words import hashed_runs, mix, run_values, text_chunks, window_hashes
from payscope.operators.ranking import ranked
from payscope.session import checkpoint_dir
from payscope.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
PHRASES = 2000
TABLE_WORDS = 1 << 24
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + PIECE_ENDS
BLOCK_ENTRIES = 1 << 20
BUFFERED_WORDS = 1 << 21
_VALUES = run_values(SEPARATORS)
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))


# -- invertible permutation of word numbers ---------------------------------

def permuted(ids: np.ndarray, back: bool = False) -> np.ndarray:
    """Scramble rows of two or more 32-bit numbers; ``back`` undoes it."""
    out = ids.astype(np.uint32)
    steps = [(r, i) for r in range(4) for i in range(out.shape[1])]
    for r, i in reversed(steps) if back else steps:
        other = out[:, i - 1].astype(np.uint64) + np.uint64((r * 31 + i + 1) << 33)
        out[:, i] ^= (mix(other) >> np.uint64(32)).astype(np.uint32)
    return out


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows and the sums of their counts."""
    if not len(keys):
        return keys, counts
    wide = [keys[:, i].astype(np.uint64) << np.uint64(32) | (keys[:, i + 1] if i + 1 < keys.shape[1] else np.uint64(0))
            for i in range(0, keys.shape[1], 2)]
    order = np.lexsort(wide[::-1]) if len(wide) > 1 else np.argsort(wide[0])
    new = np.zeros(len(keys), dtype=bool)
    new[0] = True
    for w in wide:
        w = w[order]
        new[1:] |= w[1:] != w[:-1]
    return keys[order[new]], np.add.reduceat(counts[order], np.flatnonzero(new))


# -- quotient filters --------------------------------------------------------

def _quotient_bits(entries: int, block_bits: int) -> int:
    return min(entries.bit_length(), 32 - block_bits)


def encoded(keys: np.ndarray, counts: np.ndarray, block_bits: int) -> bytes:
    """The filter of one block's sorted permuted rows."""
    bits = _quotient_bits(len(keys), block_bits)
    rest = 32 - block_bits - bits
    first = keys[:, 0].astype(np.int64) & ((1 << (32 - block_bits)) - 1)
    runs = np.zeros(len(keys) + (1 << bits), dtype=np.uint8)
    runs[np.arange(len(keys)) + (first >> rest)] = 1
    large = counts >= 255
    return b"".join([
        np.packbits(runs).tobytes(),
        (first & ((1 << rest) - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :(rest + 7) // 8].tobytes(),
        keys[:, 1:].astype("<u4").tobytes(),
        np.where(large, 255, counts).astype(np.uint8).tobytes(),
        counts[large].astype("<i8").tobytes()])


def decoded(data: bytes, entries: int, words: int, block: int, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and counts that ``encoded`` stored."""
    bits = _quotient_bits(entries, block_bits)
    rest = 32 - block_bits - bits
    raw = np.frombuffer(data, np.uint8)
    sizes = [(entries + (1 << bits) + 7) // 8, entries * ((rest + 7) // 8), entries * 4 * (words - 1), entries]
    runs, low, others, counts, large = np.split(raw, np.cumsum(sizes))
    quotients = np.flatnonzero(np.unpackbits(runs, count=entries + (1 << bits))) - np.arange(entries)
    remainders = np.zeros((entries, 4), np.uint8)
    remainders[:, :(rest + 7) // 8] = low.reshape(entries, -1)
    keys = np.empty((entries, words), np.uint32)
    keys[:, 0] = (block << (32 - block_bits)) | (quotients << rest) | remainders.view("<u4")[:, 0]
    keys[:, 1:] = others.view("<u4").reshape(entries, words - 1)
    counts = counts.astype(np.int64)
    counts[counts == 255] = large.view("<i8")
    return keys, counts


# -- words -------------------------------------------------------------------

def _by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value and the positions that hold it."""
    order = np.argsort(values, kind="stable")
    found, at = np.unique(values[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, at[1:]))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``a`` of each word of each ``lang``, and the word's hash ``h``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                runs = hashed_runs(part.column("text"), _VALUES)
                if not len(runs.hashes):
                    continue
                # A run with the separators after it is a slice between two starts.
                slices = pa.LargeStringArray.from_buffers(
                    len(runs.starts), pa.py_buffer(np.append(runs.starts, len(runs.raw))), pa.py_buffer(runs.raw))
                langs = part.column("lang").dictionary_encode()
                of_word = np.repeat(langs.indices.to_numpy(), np.diff(runs.bounds))
                for code, at in _by_value(of_word):
                    h, first, n = np.unique(runs.hashes[at], return_index=True, return_counts=True)
                    words = pc.ascii_lower(pc.ascii_rtrim(slices.take(pa.array(at[first])), SEPARATORS.decode()))
                    yield pa.record_batch([pa.repeat(langs.dictionary[code], len(h)), words.cast(pa.string()),
                                           h.view(np.int64), n], names=["lang", "word", "h", "a"])

    return docs.mapInArrow(count, "lang string, word string, h long, a long").groupBy("lang", "word", "h").agg(
        F.sum("a").alias("a"))


def _sequence(runs) -> tuple[np.ndarray, np.ndarray]:
    """Each run's place when one place is left free after every piece, and each text's bounds."""
    pieces = np.searchsorted(np.flatnonzero(_ENDS_PIECE[runs.raw]), runs.starts)
    ends = np.ones(len(runs.starts), dtype=np.int64)
    ends[:-1] = pieces[1:] != pieces[:-1]
    last = runs.bounds[1:][np.diff(runs.bounds) > 0] - 1
    ends[last] = 1
    before = np.concatenate([[0], np.cumsum(ends)])
    return np.arange(len(ends)) + before[:-1], runs.bounds + before[runs.bounds]


def number_by_table(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Texts as numbers of their words: 0 for rare words and between pieces."""
    table = words.select("h", "id").toArrow()
    order = np.argsort(table.column("h").to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(
        (table.column("h").to_numpy().view(np.uint64)[order], table.column("id").to_numpy()[order]))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids = shared.value
        for batch in batches:
            for part in text_chunks(batch):
                runs = hashed_runs(part.column("text"), _VALUES)
                places, bounds = _sequence(runs)
                found = np.minimum(np.searchsorted(hashes, runs.hashes), len(hashes) - 1)
                out = np.zeros(int(bounds[-1]), dtype=np.int32)
                out[places] = np.where(hashes[found] == runs.hashes, ids[found], 0)
                yield pa.record_batch([part.column("lang"), pa.ListArray.from_arrays(bounds.astype(np.int32), out)],
                                      names=["lang", "ids"])

    return docs.mapInArrow(number, "lang string, ids array<int>")


def number_by_join(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The same as ``number_by_table`` for any number of words; runs of zeros become one."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                runs = hashed_runs(part.column("text"), _VALUES)
                places, bounds = _sequence(runs)
                of_word = np.repeat(np.arange(part.num_rows), np.diff(runs.bounds))
                yield pa.record_batch([part.column("row").take(pa.array(of_word)), part.column("lang").take(pa.array(of_word)),
                                       places - bounds[of_word], runs.hashes.view(np.int64)], names=["row", "lang", "at", "h"])

    found = (docs.withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(occurrences, "row long, lang string, at long, h long").join(words.select("h", "id"), "h")
             .groupBy("row", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "id"))).alias("found")))
    follows = "i > 0 and x.at = found[greatest(i - 1, 0)].at + 1"
    return found.select("lang", F.expr(f"flatten(transform(found, (x, i) -> if({follows}, array(x.id), array(0, x.id))))").alias("ids"))


# -- phrases -----------------------------------------------------------------

def count_phrases(numbered: DataFrame, size: int, frequent: np.ndarray | None, min_count: int, block_bits: int) -> DataFrame:
    """Phrases of ``size`` words found ``min_count`` times or more in a ``lang``.

    ``frequent`` filters the hashes of phrases that are one word shorter."""
    shared = numbered.sparkSession.sparkContext.broadcast(frequent)

    def filters(lang: str, keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = permuted(np.concatenate(keys))
        rows, counts = summed(rows, np.ones(len(rows), np.int64))
        for block, at in _by_value(rows[:, 0].astype(np.int64) >> (32 - block_bits)):
            yield pa.record_batch([[lang], np.array([block], np.int32), np.array([len(at)], np.int32),
                                   [encoded(rows[at], counts[at], block_bits)]], names=["lang", "block", "entries", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy()
            langs = batch.column("lang").dictionary_encode()
            of_id = np.repeat(langs.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
            windows = np.lib.stride_tricks.sliding_window_view(ids, size) if len(ids) >= size else np.empty((0, size), np.int32)
            whole = np.ones(len(windows), dtype=bool)
            for k in range(size):
                whole &= ids[k:k + len(windows)] != 0
            if shared.value is not None and len(windows):
                known = is_repeated(shared.value, window_hashes(ids.astype(np.uint64), size - 1))
                whole &= known[:-1] & known[1:]
            at = np.flatnonzero(whole)
            for code, chosen in _by_value(of_id[at]):
                waiting.setdefault(langs.dictionary[code].as_py(), []).append(windows[at[chosen]])
            held += len(at)
            if held >= BUFFERED_WORDS:
                for lang, keys in waiting.items():
                    yield from filters(lang, keys)
                waiting, held = {}, 0
        for lang, keys in waiting.items():
            yield from filters(lang, keys)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [decoded(r["filter"], r["entries"], size, r["block"], block_bits) for r in table.to_pylist()]
        rows, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        rows = permuted(rows[counts >= min_count], back=True).astype(np.int32)
        h = window_hashes(rows.astype(np.uint64).ravel(), size)[::size].copy().view(np.int64)
        return pa.table({"lang": pa.repeat(key[0], len(rows)).cast(pa.string()), "h": h, "a": counts[counts >= min_count],
                         "ids": pa.ListArray.from_arrays(np.arange(0, rows.size + 1, size, dtype=np.int32), rows.ravel())})

    # Ends between texts are zeros, so windows may run over a whole batch.
    return (numbered.mapInArrow(count, "lang string, block int, entries int, filter binary")
            .groupBy("lang", "block").applyInArrow(merge, "lang string, h long, a long, ids array<int>"))


def _filter_bits(entries: int) -> int:
    """Room for 32 bits an entry, between 8 KB and 128 MB."""
    return min(max((entries * 32).bit_length(), 16), 30)


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words with their weakest cut, without those that
    only occur inside a longer one. ``words`` has ``lang``, ``ids`` and ``a``."""
    counts = phrases.select("lang", "ids", "a").unionByName(words.select("lang", "ids", "a"))
    cuts = phrases.select("lang", "ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    for name, part in (("l", F.expr("slice(ids, 1, k)")), ("r", F.expr("slice(ids, k + 1, size(ids))"))):
        cuts = cuts.withColumn("part", part).join(
            counts.select("lang", F.col("ids").alias("part"), F.col("a").alias(name)), ["lang", "part"]).drop("part")
    whole = "cast({} as decimal(19,0))".format
    best = (cuts.join(totals, "lang")
            .withColumn("score", F.expr(f"({whole('a')} * {whole('n')} * 1000) div ({whole('l')} * {whole('r')})"))
            .groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # A longer phrase is never found more often, so one word more is enough.
    inside = (phrases.filter(F.size("ids") > 2)
              .select("lang", "a", F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids))"))).alias("ids"))
              .groupBy("lang", "ids").agg(F.max("a").alias("a")))
    return best.join(inside, ["lang", "ids", "a"], "left_anti").select(
        "lang", "ids", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = PHRASES,
                 table_words: int = TABLE_WORDS, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Each ``lang``'s ``top`` phrases, the strongest first: how often a phrase
    occurs (``a``), its parts at the weakest cut (``l``, ``r``) and all words (``n``)."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4()}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    all_words = count_words(docs)
    kept = stored(all_words
                  .groupBy("lang", F.when(F.col("a") >= min_count, F.col("word")).alias("word"), F.when(F.col("a") >= min_count, F.col("h")).alias("h"))
                  .agg(F.sum("a").alias("a")), "words")
    totals = kept.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = kept.filter("word is not null")
    numbers = stored(ranked(frequent.select("word", "h").distinct(), [], [F.col("word")], "id"), "numbers")
    known, n = numbers.count(), kept.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    numbered = stored((number_by_table if 0 < known <= table_words else number_by_join)(docs, numbers), "texts")
    block_bits = min((n // block_entries).bit_length(), 24)
    phrases, shorter = None, None
    for size in range(2, max_words + 1):
        found = stored(count_phrases(numbered, size, shorter, min_count, block_bits), f"of-{size}")
        phrases = found if phrases is None else phrases.unionByName(found)
        entries = found.count()
        if not entries:
            break
        shorter = hash_filter(found.select("h"), _filter_bits(entries))
    words = frequent.join(numbers, ["word", "h"]).select("lang", F.array("id").alias("ids"), "a")
    # Phrases that tie at the last place are told apart by their text, read back for these only.
    near = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored(phrases, words, totals).withColumn("place", F.rank().over(near)).filter(F.col("place") <= top).drop("place")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = (best.select("*", F.posexplode("ids").alias("at", "id")).join(numbers.select("id", "word"), "id")
             .groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(text.alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))
