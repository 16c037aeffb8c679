"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the pieces of the training sequences.
``run`` writes every stage's result as Parquet and reads it back, so a lost
executor never repeats an earlier stage.

Every stage takes an empty table and returns an empty one. A null text has no
letters, so the first stage drops it; the others treat it as an empty text,
which is unlike all others. Columns beyond those of documents pass through the
filtering stages unchanged, whatever their names. Stages that use Python workers
limit the session's Arrow batches to a few megabytes, unless it has a limit.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.benchmark_leaks import find_leaks
from payscope.llm.language import UNDETERMINED, identify_languages, learn_profiles
from payscope.llm.packing import packed_pieces
from payscope.llm.personal_data import find_personal_data, fit_selector, redacted, training_examples
from payscope.llm.similar import similar_groups
from payscope.session import checkpoint_dir, small_batches
from payscope.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_extra_columns(stage: Stage) -> Stage:
    """Name other columns apart while a stage works, so that none meets the stage's own."""

    @functools.wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"extra_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return kept.withColumnsRenamed({new: old for old, new in names.items()})

    return apart


def _text_key() -> Column:
    """A number for each text, by which decisions find their rows: ids may be
    missing or repeated. Texts without words are told apart by id as well."""
    has_words = F.coalesce("text", F.lit("")).rlike(r"\S")
    return F.xxhash64("text", F.when(~has_words, F.col("doc_id")))


@keeping_extra_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and name the language where the label is
    missing and other labels tell what it is."""
    small_batches(spark)
    found = identify_languages(docs, learn_profiles(docs), keep=docs.columns)
    known = F.col("lang_pred") != UNDETERMINED
    return found.filter(known | F.col("text").rlike(r"\p{L}")).withColumn(
        "lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


@keeping_extra_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and
    one of rows that repeat both id and text."""
    small_batches(spark)
    keyed = docs.withColumn("text_key", _text_key())
    groups = similar_groups(keyed.select(F.col("text_key").alias("doc_id"), "text"), shingle_words=5, percent=80).select(
        F.col("doc_id").alias("text_key"), "component_id").dropDuplicates(["text_key"])
    first = (keyed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(groups, "text_key")
             .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first"))
             .select("first.text_key", "first.no_id", F.coalesce("first.doc_id", F.lit(0)).alias("id")))
    # Repeated rows meet in the join already, so the texts are shuffled once.
    key = ["text_key", "no_id", "id"]
    return (keyed.withColumns({"no_id": F.isnull("doc_id"), "id": F.coalesce("doc_id", F.lit(0))})
            .join(first, key, "left_semi").dropDuplicates([*key, "text"]).select(docs.columns))


@keeping_extra_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = docs.withColumn("text_key", _text_key())
    leaks = find_leaks(keyed.select(F.col("text_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias("text_key"))
    return keyed.join(leaks, "text_key", "left_anti").select(docs.columns)


@keeping_extra_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs, fit_selector(training_examples(spark)))
    return found.withColumn("text", redacted(F.col("text"), F.col("spans"))).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    small_batches(spark)
    return packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
