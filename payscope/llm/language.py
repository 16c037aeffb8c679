"""Language identification with rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, in order.
A document is compared with every profile by the out-of-place distance: how far
each of its own most frequent n-grams is from its place in the profile. The
closest profile names the language.

N-grams of one to three letters are counted in a fixed number of hash slots, so
any script works and a document of any length needs the same memory.

Defined results: a text that is null or has no letter is ``und`` with score 0,
as is every text when nothing could be learned; ties go to the language that
sorts first. Only text and the labels in ``lang`` are learned from.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.words import text_chunks
from payscope.sources.tables import read_table

PROFILE_SIZE = 300
UNDETERMINED = "und"
SLOTS = 1 << 16


class Profiles(NamedTuple):
    """``ranks[i, slot]`` is the place of an n-gram in the profile of ``languages[i]``."""

    languages: list[str]
    ranks: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for anything else."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots of all one- to three-letter n-grams; words are set apart by one blank."""
    points = _letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le"), dtype=np.uint32)]
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    keep[0] = True
    a = points[keep]
    if len(a) < 3:
        return np.empty(0, np.uint16)
    one = a * np.uint32(0x9E3779B1)
    two = one[:-1] + a[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] + a[2:] * np.uint32(0xC2B2AE3D)
    mixed = np.concatenate([one[a != 0], two + np.uint32(0x27D4EB2F), three + np.uint32(0x165667B1)])
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16)).astype(np.uint16)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """The ``size`` most frequent n-grams of each value of ``lang``, from all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                slots = [ngram_slots(t.as_py()) for t in part.column("text")]
                for lang in sorted(set(langs)):
                    n = np.bincount(np.concatenate([s for s, x in zip(slots, langs) if x == lang]), minlength=SLOTS)
                    used = np.flatnonzero(n)
                    yield pa.record_batch([pa.array([lang] * len(used), pa.string()), used.astype(np.int32), n[used]],
                                          names=["lang", "slot", "n"])

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "slot")
    rows = (labelled.filter("lang is not null").select("lang", "text")
            .mapInArrow(counts, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= size).collect())
    languages = sorted({r.lang for r in rows})
    ranks = np.full((len(languages), SLOTS), size, dtype=np.int32)
    for r in rows:
        ranks[languages.index(r.lang), r.slot] = r.rank - 1
    return Profiles(languages, ranks)


def closest_language(text: str | None, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language and how much closer it is than the runner-up, from 0 to 1."""
    counts = np.bincount(ngram_slots(text), minlength=SLOTS)
    used = np.flatnonzero(counts)
    if not len(used) or not profiles.languages:
        return UNDETERMINED, 0.0
    own = used[np.argsort(-counts[used], kind="stable")[:size]]
    distances = np.abs(profiles.ranks[:, own] - np.arange(len(own))).sum(axis=1)
    best = int(np.argmin(distances))
    others = np.delete(distances, best)
    runner_up = others.min() if len(others) else size * len(own)
    return profiles.languages[best], float(1 - distances[best] / runner_up) if runner_up else 0.0


def identify_languages(docs: DataFrame, profiles: Profiles, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, then ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    keep = [c for c in keep if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                found = [closest_language(t.as_py(), shared.value) for t in part.column("text")]
                yield pa.record_batch([*(part.column(c) for c in keep), pa.array([x[0] for x in found], pa.string()),
                                       pa.array([x[1] for x in found], pa.float64())],
                                      names=[*keep, "lang_pred", "score"])

    schema = T.StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, schema)


HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = learn_profiles(docs.filter(f"not coalesce({HELD_OUT}, true)"))
    return identify_languages(docs, profiles).select(
        "doc_id", F.expr(f"coalesce({HELD_OUT}, true)").alias("held_out"), "lang_pred", "score")
