"""Long jobs leave no shuffle files of finished steps behind."""

import time

import numpy as np

from payscope.llm.repeats import is_repeated, repeated_hash_filter
from payscope.session import cut_lineage


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def left_behind(spark, before):
    for _ in range(50):  # they are deleted in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return left


def test_steps_delete_their_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(10_000).selectExpr("id % 5000 as h", "1L as n")
    found = cut_lineage(counts.groupBy("h").count())
    shared = repeated_hash_filter(counts)
    assert not left_behind(spark, before)
    assert found.count() == found.filter("count = 2").count() == 5000
    assert is_repeated(shared, np.arange(5000, dtype=np.uint64)).all()
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
