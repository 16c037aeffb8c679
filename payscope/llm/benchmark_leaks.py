"""Find benchmark items that documents contain, exactly or nearly.

Documents are compared with items window by window, each window as long as an
item. Windows and items get SimHash fingerprints of their words; similar texts
differ in few of the 64 bits. The fingerprints are indexed in eight blocks of
eight bits, and every item also under the values one bit away. Two fingerprints
that differ in at most 15 bits differ in at most one bit of some block, so the
index finds all of them. The exact similarity of the five-word shingles, each
weighted by how often it occurs, then decides.

Most windows need no fingerprint. A similar window has at least as many of the
items' shingles as the threshold asks of an item of its length, so every shingle of
every document is looked up, and only places with too few of them are left out.

Everything is a column expression or a join. The items' tables are broadcast only
while they are small. Defined results: words are compared without case; null and
empty texts and items match nothing; items shorter than a shingle are one shingle
of their own length; a window that the end of a document cuts short counts as it
is. Equal rows are reported once. Extra input columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.session import cut_lineage
from payscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
#: Rows up to which a table is sent to every task.
BROADCAST_ROWS = 500_000
_BLOCKS = range(8)


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words; an empty array for a null or empty text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles_of(hashes: Column, size: int) -> Column:
    """One hash for each run of ``size`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(hashes) - size)
    runs = F.transform(starts, lambda i: F.xxhash64(*(hashes[i + k] for k in range(size))))
    return F.when(F.size(hashes) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprint(hashes: Column) -> Column:
    """SimHash: bit b is set when more than half of the words have it set in their hash."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(
        2 * F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b)) > F.size(hashes),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def _block(value: Column, block: int) -> Column:
    return F.shiftrightunsigned(value, 8 * block).bitwiseAND(F.lit(255).cast("bigint")).cast("int")


def _blocks(value: Column) -> Column:
    """The blocks of a fingerprint, as numbers that tell their places."""
    return F.array(*(_block(value, b) + 256 * b for b in _BLOCKS))


def _first_close_block(a: Column, b: Column) -> Column:
    """The first block in which two fingerprints differ in one bit at most."""
    return F.coalesce(*(F.when(F.bit_count(_block(a.bitwiseXOR(b), i)) <= 1, i) for i in _BLOCKS))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger count, over all shingles of two arrays."""
    def count(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == x))

    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def _sent(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _starts(places: Column, n_shingles: Column, needed: Column) -> Column:
    """Where windows of ``n_shingles`` start that have ``needed`` of the sorted ``places``."""
    def last(i: Column) -> Column:
        return places[i + needed - 1]

    runs = F.filter(F.sequence(F.lit(0), F.size(places) - needed), lambda i: last(i) - places[i] < n_shingles)
    return F.array_distinct(F.flatten(F.transform(
        runs, lambda i: F.sequence(F.greatest(last(i) - n_shingles + 1, F.lit(0)), places[i]))))


def _windows(docs: DataFrame, items: DataFrame, size: int, similarity: float) -> DataFrame:
    """Windows of documents with enough shingles of items of their length: their
    ``start``, ``n_words``, ``print`` and ``shingles``."""
    known = cut_lineage(items.select("n_words", F.explode("item_shingles").alias("shingle")).distinct())
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    n_shingles = F.col("n_words") - size + 1
    needed = F.greatest(F.ceil(similarity * n_shingles - 1e-6), F.lit(1)).cast("int")
    # Texts with the same key share their places, which at worst adds windows.
    places = (keyed.select("text_key", word_hashes(F.col("text")).alias("hashes"))
              .select("text_key", F.posexplode(shingles_of(F.col("hashes"), size)).alias("place", "shingle"))
              .join(_sent(known, known.count()), "shingle")
              .groupBy("text_key", "n_words").agg(F.sort_array(F.collect_set("place")).alias("places"))
              .filter(F.size("places") >= needed))
    near = cut_lineage(places.select("text_key", "n_words", _starts(F.col("places"), n_shingles, needed).alias("starts"))
                       .filter(F.size("starts") > 0))
    # Windows are few bytes but much work, so their number of tasks must not follow their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = keyed.join(_sent(near, near.count()), "text_key").select(
        "doc_id", "n_words", "starts", word_hashes(F.col("text")).alias("hashes")).repartition(tasks)
    windows = hashed.select("doc_id", "n_words", F.explode(F.transform("starts", lambda s: F.struct(
        s.alias("start"), F.slice("hashes", s + 1, F.col("n_words")).alias("hashes")))).alias("window"))
    return windows.select("doc_id", "n_words", "window.start", fingerprint(F.col("window.hashes")).alias("print"),
                          shingles_of(F.col("window.hashes"), size).alias("shingles"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per leak: ``doc_id``, ``item_id``, the ``start`` of the most
    similar window (in words), its length ``n_words`` and its ``similarity``."""
    hashed = benchmark.select("item_id", word_hashes(F.col("text")).alias("hashes")).distinct().withColumn("n_words", F.size("hashes"))
    shingles = reduce(lambda rest, size: F.when(F.col("n_words") == size, shingles_of(F.col("hashes"), size)).otherwise(rest),
                      range(1, SHINGLE_WORDS), shingles_of(F.col("hashes"), SHINGLE_WORDS))
    items = cut_lineage(hashed.filter("n_words > 0").select(
        "item_id", "n_words", F.least("n_words", F.lit(SHINGLE_WORDS)).alias("size"), shingles.alias("item_shingles"),
        fingerprint(F.col("hashes")).alias("item_print")).withColumn("item", F.monotonically_increasing_id()))
    n_items = items.count()
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    windows = [_windows(docs, items.filter(F.col("size") == size), size, similarity) for size in sizes or [SHINGLE_WORDS]]
    near = F.array(F.lit(0), *(F.lit(1 << i) for i in range(8)))
    index = (items.select("item", "n_words", "item_print", F.explode(_blocks(F.col("item_print"))).alias("value"))
             .select("item", "n_words", "item_print", "value", F.explode(near).alias("flip"))
             .withColumn("block", F.col("value").bitwiseXOR(F.col("flip"))).drop("value", "flip"))
    found = (reduce(DataFrame.union, windows).withColumn("block", F.explode(_blocks(F.col("print"))))
             .join(_sent(index, 72 * n_items), ["n_words", "block"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .filter(_first_close_block(F.col("print"), F.col("item_print")) == F.shiftright("block", 8)))
    return (found.join(_sent(items.select("item", "item_id", "item_shingles"), n_items), "item")
            .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id", "n_words")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "n_words", "best.similarity"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
