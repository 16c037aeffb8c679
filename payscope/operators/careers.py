"""How production changes along a career: with age, and around a new contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.config import SKILL_POSITIONS
from payscope.operators.contracts import clean_ids, contract_terms, filter_positions, parse_amounts

PRODUCTION = "fantasy_points_ppr_pg"


def aging_curve(seasons: DataFrame) -> DataFrame:
    """Average change of fantasy points per game from one year to the next, per
    position and age in the later year. A missed year or an unknown value on
    either side gives no pair."""
    by_year = Window.partitionBy("player_id").orderBy("season")
    pairs = seasons.select("player_id", "season", "position", F.floor("age").cast("int").alias("age"), PRODUCTION).withColumns({
        "last_season": F.lag("season").over(by_year), "before": F.lag(PRODUCTION).over(by_year)})
    change = F.col(PRODUCTION) - F.col("before")
    return (pairs.filter((F.col("last_season") == F.col("season") - 1) & change.isNotNull() & F.col("age").isNotNull())
            .groupBy("position", "age").agg(
                F.count(F.lit(1)).alias("pairs"), F.avg(change).alias("avg_change"),
                F.avg((change > 0).cast("double")).alias("share_improved")))


def signings(raw: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """One row per player and signing year: the best-paid readable contract
    record, in force or not, with ``until``, the first year that it no longer
    covers because it ended or a newer one replaced it."""
    records = clean_ids(contract_terms(parse_amounts(filter_positions(raw, positions)).filter("apy_m > 0 and year_signed is not null")))
    best = records.groupBy("gsis_id", "year_signed").agg(
        F.max_by(F.struct("position", "apy", "fa_year"), F.struct("apy", -F.col("row_no"))).alias("deal"))
    later = F.lead("year_signed").over(Window.partitionBy("gsis_id").orderBy("year_signed"))
    return best.select("gsis_id", "year_signed", "deal.*", F.least("deal.fa_year", later).alias("until"))


def production_after_signing(raw: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Fantasy points per game in the last season before each signing against
    their mean over the seasons under that contract; signings without either
    are left out. Signings meet only the same player's seasons."""
    played = player_stats.filter(F.col(PRODUCTION).isNotNull()).select(F.col("player_id").alias("gsis_id"), "season", F.col(PRODUCTION).alias("pg"))
    before = F.col("season") < F.col("year_signed")
    under = (F.col("season") >= F.col("year_signed")) & (F.col("season") < F.col("until"))
    out = (signings(raw).join(played, "gsis_id").groupBy("gsis_id", "year_signed", "position", "apy").agg(
        F.max(F.when(before, F.col("season"))).alias("before_season"), F.max_by("pg", F.when(before, F.col("season"))).alias("before_pg"),
        F.count_if(under).alias("after_seasons"), F.avg(F.when(under, F.col("pg"))).alias("after_pg")))
    return out.filter("before_season is not null and after_seasons > 0").withColumn("change", F.col("after_pg") - F.col("before_pg"))
