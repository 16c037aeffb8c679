"""Find and redact personal data with generators and a boosted-tree selector.

Strict formats (mail addresses, IP addresses, card numbers that pass their
checksum, international phone numbers) always count. Loose generators propose
more spans: national phone numbers and secrets such as access keys. Gradient
boosted trees judge each proposal by its format and by the text around it, and
it is kept where its probability reaches a threshold calibrated per kind.

The trees are fitted on examples that Spark makes up by rule, then compiled into
column expressions. Everything that touches documents is built from column
functions.

Defined results: a null text counts as empty; positions count code points and
ends are exclusive; proposals that overlap a strict span are dropped; spans that
overlap are redacted as one, named after the longest of those that start first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.tables import read_table

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Patterns scan a text once: a match starts where the last one ended or where no earlier start could reach.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "phone": r"(?<![0-9+])(?<![0-9][.-])\(?[0-9]{3}\)?[ .-]{0,2}[0-9]{3}[ .-]?[0-9]{4}(?![0-9]|[.-][0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{20,}+",
}
KINDS = (*STRICT, "secret")
CONTEXT = 24
MATCH_BLOCK = 128
CUES = r"(?i)(?:key|token|secret|password|auth)[^A-Za-z0-9]*$"
#: Words that announce a phone number, and words that announce a number of another kind right after them.
CALLS = r"(?i)(?:phone|\b(?:tel|mobile|cell|fax)\b|\b(?:call|dial))[^0-9]*$"
LISTS = (r"(?i)\b(?:part|item|article|model|serial|order|invoice|ticket|case|ref|reference|sku|isbn)"
         r"(?:[^A-Za-z0-9]+(?:no|nr|number|id|code))?[^A-Za-z0-9]*$")
ROUNDS, DEPTH, EXAMPLES, PRECISION = 12, 3, 4000, 0.98
FEATURES = ("length", "digits", "letters", "capitals", "marks", "runs", "joints", "cue", "quoted", "calls", "lists")


class Selector(NamedTuple):
    """Weighted trees, and the least probability to accept per kind. A tree is a
    number, or a feature, a limit, and the trees up to and above the limit."""

    trees: list[tuple[float, float | tuple]]
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Of a proposal, from a struct with its features."""
        def value(tree: float | tuple) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, limit, low, high = tree
            return F.when(features[name] <= limit, value(low)).otherwise(value(high))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + weight * value(tree)
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, kind: Column, features: Column) -> Column:
        least = F.lit(2.0)
        for name, threshold in self.thresholds.items():
            least = F.when(kind == name, threshold).otherwise(least)
        return self.probability(features) >= least


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``found`` of all matches, left to right.

    Positions are added up within blocks of matches and then over the blocks, as
    growing one long array match by match takes quadratic time."""
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(spans: Column, pair: Column) -> Column:
        before = F.when(F.size(spans) > 0, F.element_at(spans, -1).end).otherwise(0)
        start = before + F.length(pair.gap)
        return F.concat(spans, F.array(F.struct(
            start.alias("start"), (start + F.length(pair.found)).alias("end"), pair.found.alias("found"))))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block, lambda s: F.struct(
            (s.start + by).alias("start"), (s.end + by).alias("end"), s.found.alias("found")))

    def joined(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.concat(
            at, F.array(F.element_at(at, -1) + F.element_at(block, -1).end)))
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), moved))

    def placed(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(MATCH_BLOCK))
        return _let(F.transform(firsts, lambda i: F.aggregate(F.slice(pairs, i, MATCH_BLOCK), empty, add)), joined)

    pairs = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("found"))))
    return _let(pairs, lambda p: F.when(F.size(p) > 0, placed(p)).otherwise(empty))


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str, pattern: str, sign: str) -> Column:
    """Spans of one kind; texts without a character that all of them have are not searched."""
    found = F.when(text.rlike(sign), _matches(text, pattern)).otherwise(
        F.array().cast("array<struct<start:int,end:int,found:string>>"))
    return F.transform(found, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind"),
        s.found.alias("found")))


def strict_spans(text: Column) -> Column:
    """All spans with a strict format, by kind and then by start."""
    signs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

    def checked(kind: str) -> Column:
        return F.filter(_spans(text, kind, STRICT[kind], signs[kind]), lambda s: _valid(kind, s.found))

    return F.concat(*map(checked, STRICT))


def _features(found: Column, before: Column) -> Column:
    def count(pattern: str) -> Column:
        return F.length(found) - F.length(F.regexp_replace(found, pattern, ""))

    values = (F.length(found), count("[0-9]"), count("[A-Za-z]"), count("[A-Z]"), count("[^A-Za-z0-9]"),
              F.size(F.split(found, "(?<=[0-9])(?=[^0-9])")), count("[().-]"), before.rlike(CUES),
              before.rlike("[\"'=:]$"), before.rlike(CALLS), before.rlike(LISTS))
    return F.struct(*(v.cast("double").alias(name) for name, v in zip(FEATURES, values)))


def training_examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Made-up proposals, ``kind``, ``found`` and the text ``before`` them, labelled by how they were made.

    Digits in the shape of a phone number are one after a word like "call" and
    none after one like "part no.". After other words brackets, hyphens or full
    stops make them one; blanks alone, as between the columns of a table, do not.
    """
    h = F.sha2(F.col("id").cast("string"), 256)
    d = F.translate(h, "abcdef", "012345")
    area, office, line = F.substring(d, 1, 3), F.substring(d, 4, 3), F.substring(d, 7, 4)
    shapes = [  # kind, label after words that announce nothing, span
        ("phone", 1, F.concat(F.lit("("), area, F.lit(") "), office, F.lit("-"), line)),
        ("phone", 1, F.concat(F.lit("("), area, F.lit(")"), office, F.lit("-"), line)),
        ("phone", 1, F.concat(F.lit("("), area, F.lit(") "), office, F.lit(" "), line)),
        ("phone", 1, F.concat_ws("-", area, office, line)),
        ("phone", 1, F.concat_ws(".", area, office, line)),
        ("phone", 0, F.concat_ws(" ", area, office, line)),
        ("phone", 0, F.concat_ws(" ", area, F.concat(office, line))),
        ("phone", 0, F.concat(area, office, line)),
        ("secret", 1, F.substring(h, 1, 40)),
        ("secret", 1, F.substring(F.base64(F.unhex(h)), 1, 32)),
        ("secret", 1, F.concat(F.lit("AKIA"), F.substring(F.upper(F.translate(F.base64(F.unhex(h)), "+/", "xy")), 1, 16))),
        ("secret", 1, F.concat(F.lit("password="), F.substring(h, 1, 18))),
        ("secret", 0, F.concat_ws("-", F.lit("chapter"), F.substring(d, 1, 2), F.lit("of-the-long-guide"))),
        ("secret", 0, F.concat(F.lit("/archive/"), F.substring(d, 1, 4), F.lit("/some-page-title/"))),
        ("secret", 0, F.substring(F.repeat(F.substring(d, 1, 1), 40), 1, 30)),
    ]
    leads = [  # text before, label of a phone number after it if the text decides
        ("some words ", None), ("see ", None), ("token = \"", None), ("key: ", None), ("", None),
        ("call ", 1), ("phone ", 1), ("Tel.: ", 1), ("call me today at ", 1),
        ("part no. ", 0), ("order #", 0), ("invoice ", 0), ("call about item ", 0),
    ]
    # Both lists have an odd length, so every fourth example still has each pair of them.
    pick, lead = F.col("id") % len(shapes), F.floor(F.col("id") / len(shapes)) % len(leads)
    made = told = F.lit(None)
    for i, (kind, label, found) in enumerate(shapes):
        made = F.when(pick == i, F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), found.alias("found"))).otherwise(made)
    for i, (before, label) in enumerate(leads):
        told = F.when(lead == i, F.struct(F.lit(before).alias("before"), F.lit(label).cast("int").alias("label"))).otherwise(told)
    label = F.when(F.col("m.kind") == "phone", F.coalesce("t.label", "m.label")).otherwise(F.col("m.label"))
    return spark.range(n).select(made.alias("m"), told.alias("t"), "id").select(
        "m.kind", label.alias("label"), "m.found", "t.before", "id")


def _tree(node) -> float | tuple:
    if node.getClass().getSimpleName() != "InternalNode":
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit_selector(examples: DataFrame) -> Selector:
    """Fit on three quarters of the examples; calibrate each kind's threshold on
    the rest, as the least probability with the wanted precision."""
    rows = examples.select("kind", "label", "id", _features(F.col("found"), F.col("before")).alias("f"))
    training = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.filter("id % 4 > 0").select("label", "f.*")).coalesce(1)
    model = GBTClassifier(labelCol="label", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(training)
    selector = Selector([(float(w), _tree(t._call_java("rootNode"))) for t, w in zip(model.trees, model.treeWeights)], {})
    held = (rows.filter("id % 4 = 0")
            .groupBy("kind", F.floor(selector.probability(F.col("f")) * 20).alias("step"))
            .agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect())
    for kind in PROPOSED:
        right = n = 0
        for r in sorted((r for r in held if r.kind == kind), key=lambda r: -r.step):
            right, n = right + r.right, n + r.n
            if right >= PRECISION * n:
                selector.thresholds[kind] = r.step / 20
    return selector


def find_personal_data(docs: DataFrame, selector: Selector) -> DataFrame:
    """``docs`` with the arrays ``strict_spans`` and ``spans`` (all of them), by
    kind and start. Each span has ``rank``, ``start``, ``end``, ``kind`` and
    ``found``. Columns of those names are replaced."""
    text = F.coalesce("text", F.lit(""))
    signs = {"phone": "[0-9]{3}[ .-]?[0-9]{4}", "secret": "[A-Za-z0-9_+/=-]{20}"}
    loose = F.concat(*(_spans(text, k, p, signs[k]) for k, p in PROPOSED.items()))

    def with_features(span: Column) -> Column:
        before = F.substring(text, F.greatest(span.start - CONTEXT, F.lit(0)) + 1, F.least(span.start, F.lit(CONTEXT)))
        return F.struct(span.alias("span"), _features(span.found, before).alias("features"))

    free = F.filter(loose, lambda s: ~F.exists("strict_spans", lambda b: (b.start < s.end) & (s.start < b.end)))
    kept = F.filter(F.transform(free, with_features), lambda p: selector.accepts(p.span.kind, p.features))
    return docs.withColumn("strict_spans", strict_spans(text)).withColumn(
        "spans", F.sort_array(F.concat("strict_spans", F.transform(kept, lambda p: p.span))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by its kind in angle brackets."""
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("minus_end"), s.kind.alias("kind"))))
    begin = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("done"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state.done + 1, span.start - state.done)
        longer = F.struct(state.parts.alias("parts"), F.greatest(state.done, -span.minus_end).alias("done"))
        return F.when(span.start < state.done, longer).otherwise(F.struct(
            F.concat(state.parts, F.array(before, F.concat(F.lit("<"), span.kind, F.lit(">")))).alias("parts"),
            (-span.minus_end).alias("done")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, begin, replace, lambda s: F.concat(F.concat_ws("", s.parts), F.substring(text, s.done + 1, F.length(text)))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                               fit_selector(training_examples(spark)))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRICT), F.sha2(span_list(F.col("strict_spans")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
