"""Resumable end-to-end refresh: every stage writes its table, and a rerun
after a stop starts at the first stage whose table was not completely written.

A stage counts as complete when its Parquet folder holds Spark's ``_SUCCESS``
marker, which the output committer writes only after every task's files are
committed. Completion is checked through the Hadoop file system of the path,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payscope import __version__
from payscope.config import DEFAULT_CONFIG, ValuationConfig
from payscope.plans import stages
from payscope.plans.valuation import run_valuation
from payscope.session import checkpoint_dir, cut_lineage, folder_key as _folder_key
from payscope.sources import feeds_version, read_table, write_csv, write_parquet

STAGES = ("build_player_stats", "clean_contracts", "build_player_table", "value_players")
STAGE_TABLES = {
    "build_player_stats": "player_stats.parquet",
    "clean_contracts": "contracts_clean.parquet",
    "build_player_table": "merged_data.parquet",
    "value_players": "predictions.parquet",
}


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def stage_complete(spark: SparkSession, out_dir: str, stage: str) -> bool:
    return _fs_exists(spark, os.path.join(out_dir, STAGE_TABLES[stage], "_SUCCESS"))


def run_refresh(spark: SparkSession, feeds_dir: str, out_dir: str,
                cfg: ValuationConfig = DEFAULT_CONFIG, stop_after: int | None = None) -> list:
    """Run the stages in order, skipping completed ones; returns the names of
    the stages run now. ``stop_after`` ends the run after that many stages
    (as a stop would) so a resume can be exercised."""
    ran = []
    table = {s: os.path.join(out_dir, STAGE_TABLES[s]) for s in STAGES}
    for i, stage in enumerate(STAGES, start=1):
        if stop_after is not None and i > stop_after:
            break
        if not ran and stage_complete(spark, out_dir, stage):
            continue
        if stage == "build_player_stats":
            df = stages.build_player_stats(read_table(spark, feeds_dir, "seasonal_stats"),
                                           read_table(spark, feeds_dir, "rosters"), cfg)
            write_parquet(df, table[stage])
        elif stage == "clean_contracts":
            df = cut_lineage(stages.clean_contracts(read_table(spark, feeds_dir, "contracts_raw"), cfg))
            write_csv(df, os.path.join(out_dir, "contracts_clean.csv"))
            write_parquet(df, table[stage])
        elif stage == "build_player_table":
            df = cut_lineage(stages.build_player_table(spark.read.parquet(table["build_player_stats"]),
                                                       spark.read.parquet(table["clean_contracts"]), cfg))
            write_csv(df, os.path.join(out_dir, "merged_data.csv"))
            write_parquet(df, table[stage])
        else:
            features = stages.build_features(spark.read.parquet(table["build_player_table"]), cfg)
            run_valuation(features, out_dir, cfg)
        ran.append(stage)
    return ran


def stage_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per stage with the row count of its stored table."""
    rows = [(s, i, spark.read.parquet(os.path.join(out_dir, STAGE_TABLES[s])).count())
            for i, s in enumerate(STAGES, start=1)]
    return spark.createDataFrame(rows, "stage string, stage_order int, rows long")


def refresh_valuation_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh all stages of the feeds in ``sf_dir`` into the session's shared
    checkpoint folder and report the stage tables. Changed feeds get a new
    folder, so a stopped run resumes only over the feeds it started with."""
    version = f"{_folder_key(sf_dir)}-{feeds_version(spark, sf_dir)}-{__version__}"
    out_dir = os.path.join(checkpoint_dir(spark), "refresh", version)
    run_refresh(spark, sf_dir, out_dir)
    return stage_report(spark, out_dir)
