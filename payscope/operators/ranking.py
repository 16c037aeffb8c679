"""Ranks over large groups without funnelling a group into one task.

A plain ``row_number()`` over ``Window.orderBy(...)`` (or partitioned by a
column with a handful of values, such as position) sends every row of a group
to a single task. ``ranked`` instead range-partitions the rows on
(group, order keys) across many tasks, ranks inside each task, and adds the
number of rows of the same group that earlier tasks hold. Rows with equal
(group, order key) always land in the same task, so ties are never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.session import cut_lineage


def ranked(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
           name: str = "rank", method: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank column within ``group_cols`` (all rows when empty).

    ``method`` is ``row_number`` (order keys must be unique within a group) or
    ``rank`` (ties share the lowest rank). ``order_cols`` are sort columns such
    as ``F.col("x").desc()``; they are sorted ascending on nulls-first by
    default, as in ``orderBy``.
    """
    group_cols = list(group_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order_cols)
    # Stored once: two reads of an unstored range shuffle may cut the ranges at different places.
    spread = cut_lineage(spread.withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    fn = F.row_number() if method == "row_number" else F.rank()
    local = spread.withColumn("_local", fn.over(local_w))
    counts = spread.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # Offsets: rows of the same group held by lower-numbered tasks. The counts
    # table has at most (tasks x groups) rows.
    offset_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_w), F.lit(0))).drop("_n")
    out = local.join(offsets, ["_part", *group_cols], "left")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_part", "_local", "_offset")


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, ranked 1..k. Spark plans the
    limit as a per-task top-k followed by a merge of at most k rows per task."""
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k. The ``rank <= k``
    filter over ``row_number`` lets Spark cut each group to k rows inside
    every task before the shuffle (a window group limit)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(name, F.row_number().over(w).cast("int"))
            .filter(F.col(name) <= k))
