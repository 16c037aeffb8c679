"""Text quality scores from a sparse ensemble of readable rules.

Shallow trees are grown over shares computed from text statistics. Every path
in them is a conjunctive rule such as "few symbols and long lines". A logistic
model with a lasso penalty weighs the rules and drops most of them. What is left
is compiled into one Spark column expression, so scoring needs no model at run
time.

Defined results: empty and null texts are scored by the same rules, with every
share 0; without labels of both kinds every score is the smoothed share of good
labels (0.5 without any label). Labels that are null are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.statistics import text_statistics
from payscope.session import cut_lineage
from payscope.sources.tables import read_table

#: Labelled rows, spread evenly over all, that the trees and weights are fitted on.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 16, 3, 0.002
SHARES = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"), "marks": ("n_marks", "word_chars"),
    "line_words": ("n_words", "n_lines"), "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"), "distinct_words": ("n_distinct_words", "n_words"),
    "length": ("n_words", None),
}


class Condition(NamedTuple):
    share: str
    above: bool
    value: float


class RuleModel(NamedTuple):
    """``intercept`` plus the weight of every rule that holds, on the logistic scale."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def share(name: str) -> Column:
    part, whole = SHARES[name]
    if whole is None:
        return F.col(part).cast("double")
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def holds(rule: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & ((share(c.share) > c.value) if c.above else (share(c.share) <= c.value))
    return out


def _paths(node, path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conditions that lead to every node below the root."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, value = list(SHARES)[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), (*path, Condition(name, False, value)))
        found += _paths(node.rightChild(), (*path, Condition(name, True, value)))
    return found


def fit_rules(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on text statistics with a ``label`` of 0 or 1."""
    spread = F.xxhash64(*[c for c in labelled.columns if c != "label"])
    rows = cut_lineage(labelled.filter("label in (0, 1)").orderBy(spread, "label").limit(max_rows)
                       .select(F.col("label").cast("double").alias("label"), *labelled.drop("label").columns))
    good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("label")).first()
    if good in (0, n):
        return RuleModel(math.log((good + 1) / (n - good + 1)), [])
    shares = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        rows.select("label", *(share(name).alias(name) for name in SHARES)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(shares)
    rules = list(dict.fromkeys(p for tree in forest.trees for p in _paths(tree._call_java("rootNode"))))
    if not rules:
        return RuleModel(math.log((good + 1) / (n - good + 1)), [])
    flags = [f"rule_{i}" for i in range(len(rules))]
    held = VectorAssembler(inputCols=flags, outputCol="features").transform(
        rows.select("label", *(holds(r).cast("double").alias(f) for r, f in zip(rules, flags))))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(held)
    weights = model.coefficients.toArray()
    return RuleModel(float(model.intercept), [(float(w), r) for w, r in zip(weights, rules) if w])


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, true)"


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the labels."""
    counts = cut_lineage(text_statistics(read_table(spark, sf_dir, "documents")))
    labels = read_table(spark, sf_dir, "labels").filter(f"not {HELD_OUT}").groupBy("doc_id").agg(
        F.min("quality").alias("label"))
    model = fit_rules(counts.join(labels, "doc_id").drop("doc_id"))
    return (counts.select("doc_id", F.expr(HELD_OUT).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
