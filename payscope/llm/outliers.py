"""Quality rules with robust limits for each language and source.

Fixed rules reject texts that are too short or mostly repeat themselves. The
rest are compared with their peers: a text is rejected when its statistics, as
shares on a variance-stabilising scale, lie too far from what is usual for its
language and source.

"Usual" is a minimum-covariance-determinant estimate, so junk cannot widen the
limits that should reject it: starting from medians and quartiles, each step
keeps the three quarters of a group that lie closest and takes mean and
covariance of those. Every step aggregates all rows, so a group of any size is
spread over all tasks.

Defined results: a null text counts as empty; a null language or source is a
group of its own; groups with fewer than ``MIN_PEERS`` texts are judged by what
is usual for all texts of their language, and by all texts of the corpus if those
are too few as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.statistics import text_statistics
from payscope.session import cut_lineage
from payscope.sources.tables import read_table

MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
MIN_PEERS, CORE_SHARE, STEPS = 100, 0.75, 5
#: The measures, and the least deviation that counts as usual for each.
MEASURES = {
    "ln(try_divide(word_chars, n_words))": 0.08,
    "sqrt(try_divide(n_symbols, word_chars))": 0.05,
    "sqrt(try_divide(n_upper, word_chars))": 0.06,
    "sqrt(try_divide(n_marks, word_chars))": 0.05,
    "sqrt(try_divide(n_dup_lines, n_lines))": 0.2,
    "sqrt(try_divide(n_repeat_words, n_words))": 0.15,
}
#: Chi-squared with six degrees of freedom: its median, and the limit one text in a million exceeds.
USUAL_DISTANCE, LIMIT = 5.348, 38.26
_M = [f"m{i}" for i in range(len(MEASURES))]
_PAIRS = [(i, j) for i in range(len(_M)) for j in range(i, len(_M))]


def _distance() -> Column:
    """Squared Mahalanobis distance from ``center`` under ``precision``."""
    off = [F.col(m) - F.col("center")[i] for i, m in enumerate(_M)]
    terms = [off[i] * off[j] * F.col("precision")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's covariance into its inverse, no narrower than the least deviations."""
    floor = np.diag(np.square(list(MEASURES.values())))
    for frame in frames:
        inverses = []
        for upper in frame["spread"]:
            cov = np.zeros((len(_M), len(_M)))
            cov[tuple(zip(*_PAIRS))] = upper
            inverse = np.linalg.inv(cov + np.triu(cov, 1).T + floor)
            inverses.append([inverse[p] for p in _PAIRS])
        yield frame.drop(columns="spread").assign(precision=inverses)


def _with_precision(estimates: DataFrame) -> DataFrame:
    return cut_lineage(estimates.mapInPandas(
        _invert, "peers string, center array<double>, precision array<double>"))


def usual_statistics(rows: DataFrame) -> DataFrame:
    """``center`` and ``precision`` of each group ``peers``, and the ``scale``
    that gives its median text a usual distance."""
    quartiles = rows.groupBy("peers").agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(m) for m in _M))
    spread = [((F.col(_M[i])[2] - F.col(_M[i])[0]) / 1.349) ** 2 if i == j else F.lit(0.0) for i, j in _PAIRS]
    usual = _with_precision(quartiles.select(
        "peers", F.array(*(F.col(m)[1] for m in _M)).alias("center"), F.array(*spread).alias("spread")))
    for _ in range(STEPS):
        placed = rows.join(usual, "peers").select("peers", *_M, _distance().alias("distance"))
        core = placed.groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE).alias("most"))
        usual = _with_precision(
            placed.join(core, "peers").filter("distance <= most").groupBy("peers").agg(
                F.array(*(F.avg(m) for m in _M)).alias("center"),
                F.array(*(F.covar_pop(_M[i], _M[j]) for i, j in _PAIRS)).alias("spread")))
    median = rows.join(usual, "peers").groupBy("peers").agg(F.percentile_approx(_distance(), 0.5).alias("median"))
    return usual.join(median, "peers").withColumn(
        "scale", F.least(F.lit(1.0), F.lit(USUAL_DISTANCE) / F.greatest("median", F.lit(1e-9)))).drop("median")


def _group(*columns: str) -> Column:
    """A name for each combination of values, nulls among them."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def judge_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the text counts, ``base_failed``,
    ``distance`` from its peers (null where none were found) and ``kept``."""
    counts = cut_lineage(text_statistics(docs, ["doc_id", "lang", "source"]).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")))
    measured = counts.filter("not base_failed").withColumns(
        {"own": _group("lang", "source"), "wide": _group("lang")}
        | {m: F.expr(f"coalesce({e}, 0D)") for m, e in zip(_M, MEASURES)})
    own = measured.groupBy("own", "wide").agg(F.count("*").alias("n"))
    languages = cut_lineage(own.groupBy("wide").agg(F.sum("n").alias("texts"), F.min("n").alias("fewest")))
    all_needed = not languages.filter(F.col("texts") < MIN_PEERS).isEmpty()
    # ``peers`` judge a group; ``member_of`` are the peers that its own texts count for.
    groups = cut_lineage(own.join(languages, "wide").withColumn("everything", F.lit("all" if all_needed else None)).select(
        "own", F.expr(f"case when n >= {MIN_PEERS} then own when texts >= {MIN_PEERS} then wide else everything end").alias("peers"),
        F.expr(f"array_compact(array(if(n >= {MIN_PEERS}, own, null),"
               f" if(fewest < {MIN_PEERS} and texts >= {MIN_PEERS}, wide, null), everything))").alias("member_of")))
    usual = usual_statistics(measured.join(groups.select("own", "member_of"), "own").select(
        F.explode("member_of").alias("peers"), *_M))
    limits = cut_lineage(groups.select("own", "peers").join(usual, "peers").drop("peers"))
    judged = counts.withColumns(
        {"own": _group("lang", "source")} | {m: F.expr(f"coalesce({e}, 0D)") for m, e in zip(_M, MEASURES)}
    ).join(limits, "own", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance() * F.col("scale")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).drop(
        "own", "center", "precision", "scale", *_M)


def text_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return judge_texts(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
