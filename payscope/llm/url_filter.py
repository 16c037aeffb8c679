"""Allow or block web pages by their address.

Addresses that a rule fits get the rule's verdict. The others are judged by what
the rules say about similar addresses. Each host's paths form a tree of
templates: digits are generalised, and segments that are rare at their place
become wildcards. Counts of allowed and blocked addresses go down that tree from
the same template on all hosts to the host's own branch. A branch that does not
differ significantly from what stands above it is merged with it; one that does
corrects the estimate, smoothed by what stands above. Templates whose estimated
share of blocked addresses is high are rejected.

Defined results: an address that is null or has no ``://`` has an empty host and
path and is judged as one such group; without any labelled address all are
allowed. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
#: A segment is kept when at least this share of a host's paths have it at its place.
LITERAL_SHARE = 0.02
#: Addresses that an estimate from above counts for, the deviations that make a
#: branch differ from it, and the share of blocked addresses that rejects.
PRIOR_WEIGHT, SIGNIFICANT, REJECT_FROM = 10.0, 2.0, 0.8


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``text`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (``host``, ``shape``, counts) with the array ``template``."""
    parts = shapes.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("place", "segment"))
    total = parts.groupBy("host", "place").agg(F.sum("n").alias("total"))
    literals = (parts.groupBy("host", "place", "segment").agg(F.sum("n").alias("n")).join(total, ["host", "place"])
                .filter(F.col("n") >= LITERAL_SHARE * F.col("total")).select("host", "place", "segment",
                                                                            F.col("segment").alias("literal")))
    named = parts.join(literals, ["host", "place", "segment"], "left").groupBy("host", "shape").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("literal", F.lit("*")).alias("segment")))).alias("t"))
    return shapes.join(named.select("host", "shape", F.col("t.segment").alias("template")), ["host", "shape"])


def _branches(start: Column) -> Column:
    """Ids of the nodes from the root to a template's leaf."""
    return F.aggregate("template", F.array(start),
                       lambda nodes, segment: F.concat(nodes, F.array(F.xxhash64(F.element_at(nodes, -1), segment))))


def template_estimates(shapes: DataFrame) -> DataFrame:
    """The estimated share of blocked addresses, ``purity``, of each ``host`` and ``shape``."""
    placed = _templates(shapes).withColumn(
        "nodes", F.concat(_branches(F.xxhash64(F.lit("any host"))), _branches(F.xxhash64(F.lit("host"), F.col("host")))))
    steps = placed.select("host", "shape", "allowed", "blocked", F.posexplode("nodes").alias("step", "node"))
    counts = steps.groupBy("node").agg(F.sum("allowed").alias("allow"), F.sum("blocked").alias("block"))
    path = steps.select("host", "shape", "step", "node").join(counts, "node").groupBy("host", "shape").agg(
        F.sort_array(F.collect_list(F.struct("step", "allow", "block"))).alias("path"))

    def descend(above: Column, node: Column) -> Column:
        n = node.allow + node.block
        apart = F.abs(node.block - n * above) >= SIGNIFICANT * F.sqrt(n * above * (1 - above) + 0.25)
        return F.when((n > 0) & apart, (node.block + PRIOR_WEIGHT * above) / (n + PRIOR_WEIGHT)).otherwise(above)

    root = F.col("path")[0]
    overall = F.when(root.allow + root.block > 0, root.block / (root.allow + root.block)).otherwise(0.0)
    return path.select("host", "shape", F.aggregate("path", overall.cast("double"), descend).alias("purity"))


def judge_addresses(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits,
    ``purity`` of the template (null where a rule fits) and ``verdict``."""
    host, path = address_parts(F.col("url"))
    rows = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shape", F.regexp_replace("path", "[0-9]+", "0")))
    shapes = rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    judged = rows.join(template_estimates(shapes), ["host", "shape"], "left")
    guess = F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.text").alias("rule"),
                         F.coalesce("fit.verdict", guess).alias("verdict"),
                         F.when(F.col("fit").isNull(), F.col("purity")).alias("purity"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict under the rules and what they imply."""
    return judge_addresses(read_table(spark, sf_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "purity")
