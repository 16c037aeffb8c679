"""Ranks over more rows than one task samples."""

import os

from pyspark.sql import functions as F

from payscope.operators.ranking import ranked


def test_every_rank_once_in_a_large_written_result(spark, scratch):
    n = 2_000_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("value"), F.sha1(F.col("id").cast("string")).alias("extra"))
    path = os.path.join(scratch, "ranked")
    ranked(rows, [], [F.col("value").desc(), F.col("id")], partitions=16).write.parquet(path)
    found = spark.read.parquet(path).agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (n, n, 1, n)
