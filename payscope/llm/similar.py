"""Groups of documents with nearly the same words.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold; a group is everything that links connect. The join is
exact and never lists all pairs of a group:

1. Shingles are ordered from rare to common by how often their rarest word
   occurs. Sets that reach the threshold share some of their few rarest
   shingles, so only documents whose rare shingles occur elsewhere go on; of
   those, only sets that have enough shingles in common with all others together.
2. Similar sets are partitioned into clusters. Of the sets with the same smallest
   common hash under one of several functions, the one with the fewest shingles
   of its own is a pivot. A set takes the most popular pivot that shares three
   quarters of the larger one's shingles, or else half of them, and joins the
   pivot's group if they link.
3. Sets that miss their pivot differ from it by more than a link allows. To link
   with another set of the cluster they must differ from the pivot in largely
   the same shingles, so only sets that share some of these are compared.
4. Between clusters, a token-group matrix holds, for each rare shingle, the
   groups whose union has it. A set's overlap with a union bounds its similarity
   to every member, and shingles that no other set has bound it further. So a set
   opens only those groups where both bounds suffice. Within a group, sets of
   equal size and equally many own shingles lie together.
5. The links found there connect the groups.

Exact copies are one set throughout. Defined results: a text without words (or
null) has an empty set and is linked with nothing; shorter texts than a shingle
are one shingle; rows that share a ``doc_id`` are linked by their texts only.
Extra input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.repeats import counted, hash_filter, is_repeated, repeated_hash_filter
from payscope.llm.words import hashed_words, mix, text_chunks, window_hashes
from payscope.session import cut_lineage, run_once
from payscope.sources.tables import read_table

RARITY_BUCKETS = 1 << 20
#: Text hashed at a time; a task's arrays are some fifty times as large.
TEXT_BYTES = 1 << 18
#: Sets of one group whose shingles are stored and opened together.
GROUP_SETS = 64
#: Odd factors that give a set several smallest hashes.
_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class ShingleSets:
    """Turns texts into sorted arrays of distinct shingles, the rarest first."""

    def __init__(self, size: int, percent: int, rarity: np.ndarray):
        self.size, self.percent, self.rarity = size, percent, rarity

    def needed(self, n: int) -> int:
        """The least overlap of a set of ``n`` shingles with any set it links with."""
        return -(-self.percent * n // 100)

    @staticmethod
    def _extra(n: int) -> int:
        return max(3, n // 16)

    def prefix(self, shingles: np.ndarray, n: int) -> np.ndarray:
        """The rarest of those shingles of a set of ``n`` that can be shared;
        linked sets have ``matches`` of them or more in common."""
        return shingles[:len(shingles) - self.needed(n) + self._extra(n)]

    def matches(self, n: int) -> int:
        """Shared shingles to expect in the prefixes of a set of ``n`` and of
        the smallest set it can link with."""
        return min(self._extra(self.needed(n)), self.needed(n))

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        words = hashed_words(texts, fold_case=True)
        rarity = self.rarity[words.hashes & np.uint64(RARITY_BUCKETS - 1)]
        return [self._set(words.hashes[a:b], rarity[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]

    def _set(self, words: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        size = min(self.size, len(words))
        if not size:
            return words
        hashes = window_hashes(words, size)
        rarest = rarity[:len(hashes)].copy()
        for k in range(1, size):
            np.minimum(rarest, rarity[k:k + len(hashes)], out=rarest)
        return np.unique(rarest.astype(np.uint64) << np.uint64(57) | hashes >> np.uint64(7))


def word_rarity(texts: DataFrame) -> np.ndarray:
    """For each bucket of word hashes, the binary logarithm of its occurrences."""

    def bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in text_chunks(batch, max_bytes=TEXT_BYTES):
                hashes = hashed_words(part.column("text"), fold_case=True).hashes
                counts += np.bincount((hashes & np.uint64(RARITY_BUCKETS - 1)).view(np.int64),
                                      minlength=RARITY_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([used.astype(np.int32), counts[used]], names=["bucket", "n"])

    table = run_once(texts.select("text").mapInArrow(bucket_counts, "bucket int, n long")
                     .groupBy("bucket").agg(F.sum("n").alias("n"))).toArrow()
    rarity = np.zeros(RARITY_BUCKETS, dtype=np.uint8)
    rarity[table.column("bucket").to_numpy()] = np.log2(table.column("n").to_numpy())
    return rarity


def similar_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` of its group (its own where it has no link)."""
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text")
    rarity = sc.broadcast(word_rarity(texts))

    def prefix_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_words, percent, rarity.value)
        for batch in batches:
            for part in text_chunks(batch, max_bytes=TEXT_BYTES):
                h, n = counted(np.concatenate([mix(sets.prefix(x, len(x))) for x in sets.of(part.column("text"))]))
                yield pa.record_batch([h.view(np.int64), n], names=["h", "n"])

    shared = sc.broadcast(repeated_hash_filter(texts.select("text").mapInArrow(prefix_counts, "h long, n long")))

    def owned_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _candidates(batches, ShingleSets(shingle_words, percent, rarity.value), shared.value):
            yield pa.record_batch([
                pa.array(np.concatenate([mix(x) for _, x in found] or [[]]).astype(np.uint64).view(np.int64)),
                pa.array(np.repeat([i for i, _ in found], [len(x) for _, x in found]).astype(np.int64))],
                names=["h", "set_id"])

    common = sc.broadcast(hash_filter(
        texts.select("text").mapInArrow(owned_shingles, "h long, set_id long")
        .groupBy("h").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first <> last")))

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_words, percent, rarity.value)
        for found in _candidates(batches, sets, shared.value):
            yield _partnered_rows(found, sets, common.value)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_words, percent, rarity.value)
        for batch in batches:
            for part in text_chunks(batch, max_bytes=TEXT_BYTES):
                found = sets.of(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), pa.array(map(_set_id, found), pa.int64()),
                                       pa.array(map(len, found), pa.int64())], names=["doc_id", "set_id", "n_shingles"])

    sets = cut_lineage(texts.select("text").mapInArrow(
        partnered, "set_id long, n long, own long, matches long, homes array<long>, rare array<long>, shingles array<long>")
        .dropDuplicates(["set_id"]))
    members = cut_lineage(texts.mapInArrow(sizes, "doc_id long, set_id long, n_shingles long")).join(
        _linked_roots(sets, percent), "set_id", "left").withColumn("group", F.coalesce("root", "set_id"))
    smallest = members.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return members.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for equal sets; null for the empty set."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def _candidates(batches: Iterator[pa.RecordBatch], sets: ShingleSets,
                shared: np.ndarray) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Sets with enough rare shingles that occur elsewhere, each once in a task."""
    seen = set()
    for batch in batches:
        for part in text_chunks(batch, max_bytes=TEXT_BYTES):
            found = []
            for x in sets.of(part.column("text")):
                if len(x) and is_repeated(shared, mix(sets.prefix(x, len(x)))).sum() >= sets.matches(len(x)):
                    set_id = _set_id(x)
                    if set_id not in seen:
                        seen.add(set_id)
                        found.append((set_id, x))
            yield found


def _partnered_rows(found: list[tuple[int, np.ndarray]], sets: ShingleSets, common: np.ndarray) -> pa.RecordBatch:
    """The sets with enough shingles that other sets have too.

    A row has the size ``n``, the number ``own`` of shingles no other set has,
    the smallest hashes (``homes``) and the rarest (``rare``) of the others, and
    how many of those a linked set shares (``matches``).
    """
    rows = []
    for set_id, x in found:
        n, hashes = len(x), mix(x)
        repeated = is_repeated(common, hashes)
        others = int(repeated.sum())
        if others >= sets.needed(n):
            rows.append((set_id, n, n - others, sets.matches(n),
                         (hashes[repeated] * _ORDERS[:, None]).min(axis=1).view(np.int64),
                         sets.prefix(x[repeated], n).view(np.int64), x.view(np.int64)))
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 3
    return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                           names=["set_id", "n", "own", "matches", "homes", "rare", "shingles"])


def _links(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return F.lit(100) * both >= F.lit(percent) * (F.size(a) + F.size(b) - both)


def _linked_roots(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``root`` of every set that may have links."""
    around = cut_lineage(_around_pivots(sets, percent))
    pivot = F.when(F.col("linked"), F.col("cluster")).otherwise(F.col("set_id")).alias("pivot")
    placed = around.select("set_id", "n", "own", "cluster", pivot)
    sizes = placed.groupBy("pivot", "n", "own").agg(F.count("set_id").alias("members"))
    groups = cut_lineage(placed.join(sizes, ["pivot", "n", "own"]).withColumn(
        "chunk", F.expr(f"pmod(set_id, ceil(members / {GROUP_SETS}))")))
    edges = _links_across(sets, groups, percent).union(_links_within(around, percent))
    return (groups.select("set_id", "pivot")
            .join(connected_components(edges).withColumnRenamed("node", "pivot"), "pivot", "left")
            .select("set_id", F.coalesce("root", "pivot").alias("root")))


def _around_pivots(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's ``cluster``, named by its pivot, the shingles that it has more
    (``added``) and less (``removed``) than the pivot, and whether they link."""
    homes = sets.select("set_id", "own", F.explode("homes").alias("home"))
    pivots = homes.groupBy("home").agg(F.min(F.struct("own", "set_id"))["set_id"].alias("cluster"))
    near = cut_lineage(homes.join(pivots, "home").select("set_id", "cluster").distinct())
    other = sets.select(F.col("set_id").alias("cluster"), F.col("shingles").alias("of_pivot"))
    own = sets.select("set_id", "n", "own", "shingles")
    quarters = F.floor(4 * F.size(F.array_intersect("shingles", "of_pivot")) / F.greatest(F.col("n"), F.size("of_pivot")))
    alike = (near.join(other, "cluster").join(own, "set_id").select("set_id", "cluster", quarters.alias("quarters")).filter("quarters >= 2")
             .join(near.groupBy("cluster").agg(F.count("*").alias("members")), "cluster"))
    chosen = alike.groupBy("set_id").agg(F.max(F.struct(F.least("quarters", F.lit(3)), "members", "cluster"))["cluster"].alias("cluster"))
    both = own.join(chosen, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id")).join(other, "cluster")
    # Neither side has a shingle twice.
    return both.select(
        "set_id", "n", "own", "cluster", F.size("of_pivot").alias("n_pivot"), F.array_except("shingles", "of_pivot").alias("added"),
        F.array_except("of_pivot", "shingles").alias("removed")).withColumn(
        "linked", 100 * (F.col("n") - F.size("added")) >= percent * (F.col("n") + F.size("removed")))


def _links_within(around: DataFrame, percent: int) -> DataFrame:
    """Links of sets that miss their pivot with others of their cluster.

    Linked sets differ in at most ``(100 - percent) / (100 + percent)`` of the
    sum of their sizes, and a set that misses the pivot differs from it in more.
    So of the shingles by which a set differs from the pivot, the other must
    share more than about half. Some of these are then among the rarest half and
    one more, by how many missed sets of the cluster differ in them; for two
    missed sets this holds on both sides."""
    differs = F.concat("added", "removed")
    total, size = F.size(differs), F.col("n") - F.col("n_pivot")
    needed = F.floor(((100 + percent) * total - (100 - percent) * size) / (2 * (100 + percent))) + 1
    each = around.filter(total > 0).select("cluster", "set_id", "linked", (total - needed + 1).alias("rarest"), F.explode(differs).alias("shingle"))
    missing = each.filter("not linked").groupBy("cluster", "shingle").agg(F.count("*").alias("sets"))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.coalesce("sets", F.lit(0)), "shingle"))
    each = cut_lineage(each.join(missing, ["cluster", "shingle"], "left").withColumn("early", place <= F.col("rarest")).filter(
        "sets > 1 or linked and sets > 0").drop("rarest", "sets"))
    others = each.filter("not linked").select("cluster", "shingle", F.col("set_id").alias("other"), F.col("early").alias("o_early"))
    pairs = each.filter("early").join(others, ["cluster", "shingle"]).filter("linked or o_early and set_id < other").select("set_id", "other").distinct()
    sides = around.select("set_id", "n", differs.alias("differs"), F.when(F.col("linked"), F.col("cluster")).otherwise(F.col("set_id")).alias("node"))
    found = pairs.join(sides, "set_id").join(sides.select(*[F.col(c).alias(f"o_{c}") for c in sides.columns]), F.col("other") == F.col("o_set_id"))
    apart = F.size("differs") + F.size("o_differs") - 2 * F.size(F.array_intersect("differs", "o_differs"))
    return found.filter((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("o_n"))).select(
        F.col("node").alias("a"), F.col("o_node").alias("b")).distinct()


def _links_across(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of pivots (``a``, ``b``) of different clusters whose groups have members that link."""
    key = ["pivot", "cluster", "n", "own", "members", "chunk"]
    group_key = [F.col(k).alias(f"g_{k}") for k in key]
    rare = groups.join(sets.select("set_id", "matches", F.explode("rare").alias("shingle")), "set_id")
    matrix = rare.select("shingle", *group_key).distinct()
    most = F.least(F.col("n") - F.col("own"), F.col("g_n") - F.col("g_own"))
    opened = cut_lineage(rare.join(matrix, "shingle")
              .filter("g_cluster <> cluster and (g_members > members or g_members = members and g_pivot > pivot)")
              .filter(100 * most >= percent * (F.col("n") + F.col("g_n") - most))
              .groupBy("set_id", "pivot", "matches", *(f"g_{k}" for k in key)).agg(F.count("shingle").alias("overlap"))
              .filter("overlap >= matches").drop("matches", "overlap"))
    wanted = opened.select(*(F.col(f"g_{k}").alias(k) for k in key)).distinct()
    contents = groups.join(wanted, key).join(sets.select("set_id", "shingles"), "set_id").groupBy(*group_key).agg(
        F.collect_list("shingles").alias("sets"))
    return (opened.join(sets.select("set_id", "shingles"), "set_id").join(contents, [f"g_{k}" for k in key])
            .filter(F.exists("sets", lambda other: _links(F.col("shingles"), other, percent)))
            .select(F.col("pivot").alias("a"), F.col("g_pivot").alias("b")).distinct())


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group at 85% similarity of four-word shingles."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
