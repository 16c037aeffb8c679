"""Fingerprints of documents that tell what changed between versions.

A text is a collection of paragraphs: lines, cut further after every word whose
hash ends in four zero bits, so that an insertion moves no other cut. Each
paragraph's digest is added to one cell in each of three tables. A cell holds
the number of its digests, their sum, and the sum of their checks; these cells
are the fingerprint.

Subtracting two fingerprints leaves only paragraphs that one text has and the
other lacks. A cell that holds a single digest gives it away; taking it out of
its other cells frees more, until nothing is left. Where cells remain, the
versions differ in more paragraphs than the tables hold, and both are put into
tables of twice the size until all digests are recovered.

Defined results: a null text is an empty one; two empty texts are alike (1);
a repeated paragraph counts as often as it occurs; spacing within lines does not
count; rows that share an id are ordered by their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.words import hashed_runs, mix, run_values, text_chunks
from payscope.session import cut_lineage
from payscope.sources.tables import read_table

CELLS = 8
TABLES = 3
PARAGRAPH_MASK = np.uint64(15)
_VALUES = run_values(b" \t\n\x0b\x0c\r", fold_case=False)
_CHECK = np.uint64(0xD6E8FEB86659FD93)


class Digests(NamedTuple):
    """Paragraph digests and the row that each belongs to, by row."""

    values: np.ndarray
    rows: np.ndarray


class Cells(NamedTuple):
    """``TABLES`` tables of equal size for each row, one after the other."""

    counts: np.ndarray
    sums: np.ndarray
    checks: np.ndarray


def paragraph_digests(texts: pa.Array) -> Digests:
    """Each text's paragraphs; the second occurrence of one differs from the first, and so on."""
    runs = hashed_runs(texts, _VALUES)
    if not len(runs.hashes):
        return Digests(runs.hashes, np.empty(0, np.int64))
    rows = np.repeat(np.arange(len(texts)), np.diff(runs.bounds))
    lines = np.searchsorted(np.flatnonzero(runs.raw == ord("\n")), runs.starts)
    starts = np.ones(len(rows), dtype=bool)
    starts[1:] = (rows[1:] != rows[:-1]) | (lines[1:] != lines[:-1]) | ((runs.hashes[:-1] & PARAGRAPH_MASK) == 0)
    first = np.flatnonzero(starts)
    place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    values = mix(np.add.reduceat(mix(runs.hashes + place.astype(np.uint64)), first))
    rows = rows[first]
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    again = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    return Digests(np.where(again > 0, mix(values + again.astype(np.uint64)), values), rows)


def _places(digests: Digests, size: int) -> np.ndarray:
    """Each digest's cell in every table."""
    return np.concatenate([(digests.rows * TABLES + t) * size
                           + (mix(digests.values + np.uint64(t + 1)) % np.uint64(size)).astype(np.int64) for t in range(TABLES)])


def _add(cells: Cells, digests: Digests, size: int, signs: np.ndarray | int) -> None:
    places = _places(digests, size)
    signs = np.broadcast_to(np.asarray(signs, dtype=np.int64), digests.values.shape)
    factor = signs.astype(np.uint64)
    np.add.at(cells.counts, places, np.tile(signs, TABLES))
    np.add.at(cells.sums, places, np.tile(digests.values * factor, TABLES))
    np.add.at(cells.checks, places, np.tile(mix(digests.values ^ _CHECK) * factor, TABLES))


def filled_cells(digests: Digests, rows: int, size: int = CELLS) -> Cells:
    cells = Cells(*(np.zeros(rows * TABLES * size, dtype=t) for t in (np.int64, np.uint64, np.uint64)))
    _add(cells, digests, size, 1)
    return cells


def fingerprints(cells: Cells, rows: int) -> pa.Array:
    """The cells of each row as bytes."""
    packed = np.empty(len(cells.counts), dtype=[("count", "<i4"), ("sum", "<u8"), ("check", "<u4")])
    packed["count"], packed["sum"], packed["check"] = cells.counts, cells.sums, cells.checks & np.uint64(0xFFFFFFFF)
    width = TABLES * CELLS * packed.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), rows, [None, pa.py_buffer(packed)]).cast(pa.binary())


def peel(cells: Cells, rows: int, size: int) -> tuple[Digests, np.ndarray, np.ndarray]:
    """Take single digests out of the cells until none is left: the digests, the
    side that each is on (1 or -1), and the rows that keep others."""
    values, owners, sides = [], [], []
    while True:
        at = np.flatnonzero(np.abs(cells.counts) == 1)
        side = cells.counts[at]
        value = cells.sums[at] * side.astype(np.uint64)
        sure = mix(value ^ _CHECK) == cells.checks[at] * side.astype(np.uint64)
        if not sure.any():
            break
        owner, value, side = at[sure] // (TABLES * size), value[sure], side[sure]
        order = np.lexsort((value, owner))
        owner, value, side = owner[order], value[order], side[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
        _add(cells, Digests(value[new], owner[new]), size, -side[new])
        values.append(value[new])
        owners.append(owner[new])
        sides.append(side[new])
    left = ((cells.counts != 0) | (cells.sums != 0)).reshape(rows, -1).any(axis=1)
    return (Digests(np.concatenate([np.empty(0, np.uint64), *values]), np.concatenate([np.empty(0, np.int64), *owners])),
            np.concatenate([np.empty(0, np.int64), *sides]), np.flatnonzero(left))


def differences(a: Digests, b: Digests, rows: int, size: int = CELLS,
                cells: tuple[Cells, Cells] | None = None) -> tuple[Digests, np.ndarray]:
    """Digests that only ``a`` (side 1) or only ``b`` (side -1) has, row by row."""
    first, second = cells or (filled_cells(a, rows, size), filled_cells(b, rows, size))
    found, sides, failed = peel(Cells(*(x - y for x, y in zip(first, second))), rows, size)
    if not len(failed):
        return found, sides
    place = np.full(rows, -1)
    place[failed] = np.arange(len(failed))
    again = [Digests(d.values[place[d.rows] >= 0], place[d.rows][place[d.rows] >= 0]) for d in (a, b)]
    more, more_sides = differences(*again, len(failed), size * 2)
    kept = place[found.rows] < 0
    return (Digests(np.concatenate([found.values[kept], more.values]), np.concatenate([found.rows[kept], failed[more.rows]])),
            np.concatenate([sides[kept], more_sides]))


def _lists(found: Digests, chosen: np.ndarray, rows: int) -> pa.Array:
    order = np.lexsort((found.values[chosen], found.rows[chosen]))
    owners = found.rows[chosen][order]
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32),
                                    found.values[chosen][order].view(np.int64))


def compare_versions(df: DataFrame, text: str, others: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns in ``keep``, the fingerprint of ``text``, and for each column
    in ``others`` a struct ``<name>_version``: its ``fingerprint``, the digests
    of paragraphs ``removed`` and ``added``, and the ``likeness``, the share of
    all paragraphs that both texts have (0 to 1)."""
    digests = T.ArrayType(T.LongType())
    version = T.StructType().add("fingerprint", "binary").add("removed", digests).add("added", digests).add("likeness", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                rows = part.num_rows
                own = paragraph_digests(part.column(text))
                cells = filled_cells(own, rows)
                out = [*(part.column(c) for c in keep), fingerprints(cells, rows)]
                for name in others:
                    other = paragraph_digests(part.column(name))
                    other_cells = filled_cells(other, rows)
                    found, sides = differences(own, other, rows, cells=(cells, other_cells))
                    total = np.bincount(own.rows, minlength=rows) + np.bincount(other.rows, minlength=rows)
                    likeness = 1 - np.bincount(found.rows, minlength=rows) / np.maximum(total, 1)
                    out.append(pa.StructArray.from_arrays(
                        [fingerprints(other_cells, rows), _lists(found, sides > 0, rows), _lists(found, sides < 0, rows),
                         pa.array(likeness)], names=version.names))
                yield pa.record_batch(out, names=schema.names)

    schema = T.StructType([df.schema[c] for c in keep]).add("fingerprint", "binary")
    for name in others:
        schema = schema.add(f"{name}_version", version)
    return df.select(*dict.fromkeys([*keep, text, *others])).mapInArrow(compare, schema)


def _order() -> list[Column]:
    """Descending id, rows without one last, equal ids by their text."""
    return [F.isnull("doc_id").cast("int").alias("no_id"), F.bitwise_not(F.coalesce("doc_id", F.lit(0))).alias("from_last"),
            F.xxhash64("text").alias("of_text")]


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the document with the
    next smaller id; the last document is followed by the first.

    Ids alone are sorted first. The first row of every range then travels to the
    range before it as well, so each text is shuffled once and no task holds
    more than its range."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = ["no_id", "from_last", "of_text"]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cut_lineage(docs.select(*_order()).repartitionByRange(ranges, *key).withColumn("range", F.spark_partition_id()))
    firsts = np.array([tuple(r["first"]) for r in spread.groupBy("range").agg(F.min(F.struct(*key)).alias("first")).collect()],
                      dtype=np.int64).reshape(-1, 3)
    firsts = firsts[np.lexsort(firsts.T[::-1])]

    @F.pandas_udf("array<int>")
    def ranges_of(no_id: pd.Series, from_last: pd.Series, of_text: pd.Series) -> pd.Series:
        rows = np.stack([no_id, from_last, of_text], axis=1).astype(np.int64)
        both = np.concatenate([firsts, rows])
        order = np.lexsort((np.arange(len(both)) >= len(firsts), *both.T[::-1]))
        own = np.empty(len(both), dtype=np.int64)
        own[order] = np.cumsum(order < len(firsts)) - 1
        own = own[len(firsts):]
        leads = (firsts[own] == rows).all(axis=1)
        return pd.Series([[r, (r - 1) % len(firsts)] if lead else [r] for r, lead in zip(own.tolist(), leads.tolist())])

    in_order = Window.partitionBy("range").orderBy("copy", *key)
    return (docs.select("*", *_order()).select("*", F.posexplode(ranges_of(*key)).alias("copy", "range"))
            .withColumn("next_text", F.lead("text").over(in_order)).filter("copy = 0").select("doc_id", "text", "next_text"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of a version of each whose second
    half is replaced by the start of the next document."""
    docs = with_next_text(read_table(spark, sf_dir, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("edited", F.expr(
        "concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))"))
    docs = docs.withColumn("edited_sha256", F.sha2("edited", 256))
    found = compare_versions(docs, "text", ["edited", "next_text"], keep=["doc_id", "n_chars", "edited_sha256"])
    return found.select("doc_id", "n_chars", "edited_sha256", F.base64("fingerprint").alias("fingerprint"),
                        F.base64("edited_version.fingerprint").alias("edited_fingerprint"),
                        F.col("edited_version.likeness").alias("near_edited"), F.col("next_text_version.likeness").alias("near_next"))
