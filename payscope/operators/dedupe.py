"""Keyed deduplication as aggregations.

All three helpers are ``groupBy().agg()`` plans, not windows: Spark combines
partial results on the map side before the shuffle, so a key that holds a
large share of all rows still ships one partial row per map task instead of
piling every row into one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_non_null_by(df: DataFrame, keys: Sequence[str], order_key: Column,
                      columns: Sequence[str]) -> DataFrame:
    """Per key, each column's value at the greatest ``order_key`` among the
    rows where that column is not null.

    This is "sort, then take the first non-null value of every column": gaps
    in the best row are filled from the next best rows. ``order_key`` must be
    unique within a key (end it with a row number) for a deterministic result.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)


def latest_row(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the whole row with the greatest ``order_col``.

    Rows tying on ``order_col`` must be copies of each other; the result then
    does not depend on which one is kept.
    """
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def earliest_row(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the whole row with the smallest ``order_col`` (unique per key)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))
