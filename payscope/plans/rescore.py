"""Keep stored features up to date with new deliveries and rescore the players.

The features of a player depend on that player's rows alone. A delivery
therefore changes only the players it names: their features are built anew from
all their rows, and everyone else's are carried over. Pay models stay as they
were fitted. Each update writes the next version of the features from the last
one, so a stopped or repeated update ends in the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.config import DEFAULT_CONFIG, ValuationConfig
from payscope.functions import clean_id
from payscope.operators import models as M
from payscope.plans import stages
from payscope.session import new_output_dir
from payscope.sources import read_table, write_parquet

LATER_DELIVERIES = "2024-07-01 00:00:00"


def _since(cutoff: str) -> Column:
    """Whether a row was delivered at or after a UTC time."""
    return F.col("loaded_at") >= F.lit(f"{cutoff}+00:00").cast("timestamp")


def _version(store: str, version: int) -> str:
    return os.path.join(store, "features", f"version={version}")


def build_store(store: str, stats: DataFrame, rosters: DataFrame, contracts: DataFrame,
                cfg: ValuationConfig = DEFAULT_CONFIG) -> None:
    """Write version 0 of the features and the pay models fitted on it."""
    spark = stats.sparkSession
    write_parquet(stages.features_from_feeds(stats, rosters, contracts, cfg), _version(store, 0))
    features = spark.read.parquet(_version(store, 0))
    rows = features.join(M.holdout_split(features, cfg).select("player_id", "is_holdout"), "player_id").persist()
    M.save_pay_models(spark, M.fit_pay_models(rows, cfg), os.path.join(store, "models"))
    rows.unpersist()


def update_features(store: str, version: int, stats: DataFrame, rosters: DataFrame, contracts: DataFrame, cutoff: str,
                    cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write ``version`` of the features from the one before it and the rows
    delivered since ``cutoff``. The feeds hold all rows, old and new."""
    spark = stats.sparkSession
    named = stats.filter(_since(cutoff)).select("player_id").union(
        contracts.filter(_since(cutoff)).select(clean_id("gsis_id"))).filter("player_id is not null").distinct()
    of_player = contracts.join(named.withColumnRenamed("player_id", "named"), clean_id("gsis_id") == F.col("named"), "left_semi")
    renewed = stages.features_from_feeds(*[t.join(named, "player_id", "left_semi") for t in (stats, rosters)], of_player, cfg)
    before = spark.read.parquet(_version(store, version - 1))
    write_parquet(before.join(named, "player_id", "left_anti").unionByName(renewed), _version(store, version))
    return spark.read.parquet(_version(store, version))


def changed_scores(store: str, before: DataFrame, after: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """What an update did to each player and to the pay that the stored models predict."""
    models = M.load_pay_models(before.sparkSession, os.path.join(store, "models"))
    compared = ("season", "games", "team", "apy_m")

    def scores(features: DataFrame, name: str) -> DataFrame:
        rows = M.predict_positions(models, features, cfg.prediction_floor_m)
        return rows.select("player_id", F.struct("position", "predicted_apy_m", *compared).alias(name))

    both = scores(before, "old").join(scores(after, "new"), "player_id", "full")
    same = F.struct(*[F.col(f"old.{c}") for c in compared]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in compared]))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(same, "unchanged").otherwise("changed"))
    return both.select(
        "player_id", F.coalesce("new.position", "old.position").alias("position"), status.alias("status"),
        F.col("old.apy_m").alias("apy_m_before"), F.col("new.apy_m").alias("apy_m_after"),
        F.col("old.predicted_apy_m").alias("predicted_apy_m_before"), F.col("new.predicted_apy_m").alias("predicted_apy_m_after"))


def rescore_after_delivery(spark: SparkSession, sf_dir: str, store: str | None = None, cutoff: str = LATER_DELIVERIES,
                           cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store features and models as of ``cutoff``, apply the later deliveries
    and report every player's change."""
    store = store or new_output_dir(spark, "rescored")
    stats, rosters, contracts = (read_table(spark, sf_dir, t) for t in ("seasonal_stats", "rosters", "contracts_raw"))
    build_store(store, stats.filter(~_since(cutoff)), rosters, contracts.filter(~_since(cutoff)), cfg)
    after = update_features(store, 1, stats, rosters, contracts, cutoff, cfg)
    return changed_scores(store, spark.read.parquet(_version(store, 0)), after, cfg)
