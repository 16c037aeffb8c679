"""Every version of every clean contract, one commit per delivery.

A delivery adds one folder ``delivery=<number>`` that is never changed again. It
holds the merged state of the players whose records the delivery brought, and
whether that made a new version of their contract. A folder without Spark's
``_SUCCESS`` marker is an unfinished commit; it is ignored and written anew.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.operators.contracts import CLEAN_CONTRACT_COLUMNS
from payscope.operators.dedupe import latest_row
from payscope.session import new_output_dir
from payscope.sources import read_table
from payscope.streaming.jobs import CONTRACT_VALUES, cleaned_contract_rows, contract_state, merge_contract_state


def committed_deliveries(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the deliveries that were written completely, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "delivery=*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def _commits(spark: SparkSession, table_dir: str, deliveries: list[int]) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(*[os.path.join(table_dir, f"delivery={d}") for d in deliveries])


def apply_delivery(spark: SparkSession, table_dir: str, delivery: int, records: DataFrame) -> bool:
    """Commit the raw contract ``records`` of one delivery; False, and no
    change, when it was committed before. Deliveries must come in order."""
    done = committed_deliveries(spark, table_dir)
    if delivery in done:
        return False
    if done and delivery < done[-1]:
        raise ValueError(f"delivery {delivery} is older than the last committed one, {done[-1]}")
    incoming = contract_state(cleaned_contract_rows(records))
    if done:
        before = latest_row(_commits(spark, table_dir, done).join(incoming.select("gsis_id"), "gsis_id", "left_semi"), ["gsis_id"], "delivery")
        state = merge_contract_state(before.drop("delivery", "is_new"), incoming)
        old = before.select("gsis_id", F.struct(*CONTRACT_VALUES).alias("old"))
        state = state.join(old, "gsis_id", "left").withColumn("is_new", ~F.struct(*CONTRACT_VALUES).eqNullSafe(F.col("old"))).drop("old")
    else:
        state = incoming.withColumn("is_new", F.lit(True))
    state.write.mode("overwrite").parquet(os.path.join(table_dir, f"delivery={delivery}"))
    return True


def versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All contract versions: the clean contract columns, ``valid_from`` and
    ``valid_to``, the deliveries that brought and replaced each version."""
    new = _commits(spark, table_dir, committed_deliveries(spark, table_dir)).filter("is_new")
    return new.select(*CLEAN_CONTRACT_COLUMNS, F.col("delivery").cast("int").alias("valid_from")).withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("gsis_id").orderBy("valid_from")))


def as_of(history: DataFrame, delivery: int) -> DataFrame:
    """The clean contracts as they were after ``delivery``."""
    return history.filter((F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))).select(
        *CLEAN_CONTRACT_COLUMNS)


def contract_history(spark: SparkSession, sf_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the contract feed year by year (UTC) and return every version."""
    table_dir = table_dir or new_output_dir(spark, "contract-history")
    raw = read_table(spark, sf_dir, "contracts_raw")
    first, last = raw.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    year = [dt.datetime.fromtimestamp((t or 0) / 1e6, dt.timezone.utc).year for t in (first, last)]
    for y in range(year[0], year[1] + 1):
        start, end = (F.lit(f"{x}-01-01 00:00:00+00:00").cast("timestamp") for x in (y, y + 1))
        apply_delivery(spark, table_dir, y, raw.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)))
    return versions(spark, table_dir)
