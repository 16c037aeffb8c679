"""Player rollups: latest-season values, career aggregates, eligibility and features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.config import (
    DEFAULT_AGE, DEFAULT_AGE_BY_POSITION, ROOKIE_AGE, STARTER_MIN_VOLUME, STARTER_VOLUME_COLUMN,
)
from payscope.functions import age_bucket, ratio_or_zero

# Career aggregates: (output, function, input column).
CAREER_AGGREGATES = (
    ("career_games", "sum", "games"),
    ("career_playoffs", "sum", "made_playoffs"),
    ("career_playoff_games", "sum", "playoff_games"),
    ("career_playoff_passing_yards", "sum", "playoff_passing_yards"),
    ("career_playoff_rushing_yards", "sum", "playoff_rushing_yards"),
    ("career_playoff_receiving_yards", "sum", "playoff_receiving_yards"),
    ("career_playoff_passing_tds", "sum", "playoff_passing_tds"),
    ("career_playoff_rushing_tds", "sum", "playoff_rushing_tds"),
    ("career_playoff_receiving_tds", "sum", "playoff_receiving_tds"),
    ("career_playoff_receptions", "sum", "playoff_receptions"),
    ("peak_passing_yards", "max", "passing_yards"),
    ("peak_passing_tds", "max", "passing_tds"),
    ("peak_rushing_yards", "max", "rushing_yards"),
    ("peak_rushing_tds", "max", "rushing_tds"),
    ("peak_receiving_yards", "max", "receiving_yards"),
    ("peak_receiving_tds", "max", "receiving_tds"),
    ("peak_receptions", "max", "receptions"),
    ("peak_targets", "max", "targets"),
    ("peak_passing_yards_adj", "max", "passing_yards_adj"),
    ("peak_passing_tds_adj", "max", "passing_tds_adj"),
    ("peak_rushing_yards_adj", "max", "rushing_yards_adj"),
    ("peak_rushing_tds_adj", "max", "rushing_tds_adj"),
    ("peak_receiving_yards_adj", "max", "receiving_yards_adj"),
    ("peak_receiving_tds_adj", "max", "receiving_tds_adj"),
    ("peak_receptions_adj", "max", "receptions_adj"),
    ("best_passing_yards_pg", "max", "passing_yards_pg"),
    ("best_passing_tds_pg", "max", "passing_tds_pg"),
    ("best_rushing_yards_pg", "max", "rushing_yards_pg"),
    ("best_rushing_tds_pg", "max", "rushing_tds_pg"),
    ("best_receiving_yards_pg", "max", "receiving_yards_pg"),
    ("best_receiving_tds_pg", "max", "receiving_tds_pg"),
    ("best_receptions_pg", "max", "receptions_pg"),
    ("avg_passing_yards_pg", "avg", "passing_yards_pg"),
    ("avg_rushing_yards_pg", "avg", "rushing_yards_pg"),
    ("avg_receiving_yards_pg", "avg", "receiving_yards_pg"),
    ("avg_receptions_pg", "avg", "receptions_pg"),
    ("avg_games_played_pct", "avg", "games_played_pct"),
    ("min_games_played_pct", "min", "games_played_pct"),
)

# Latest-season columns replaced by their career sums after the rollup.
CAREER_OVERRIDES = (
    ("made_playoffs", "career_playoffs"),
    ("playoff_games", "career_playoff_games"),
    ("playoff_passing_yards", "career_playoff_passing_yards"),
    ("playoff_rushing_yards", "career_playoff_rushing_yards"),
    ("playoff_receiving_yards", "career_playoff_receiving_yards"),
    ("playoff_passing_tds", "career_playoff_passing_tds"),
    ("playoff_rushing_tds", "career_playoff_rushing_tds"),
    ("playoff_receiving_tds", "career_playoff_receiving_tds"),
    ("playoff_receptions", "career_playoff_receptions"),
)

_FUNCS = {"sum": F.sum, "max": F.max, "avg": F.avg, "min": F.min}


def career_aggregate_columns(columns: Sequence[str]) -> list:
    """Aggregate expressions of the career rollup over the present columns.
    Sums of all-null inputs are 0; ``seasons`` counts rows."""
    out = [F.count(F.lit(1)).alias("seasons")]
    for name, fn, src in CAREER_AGGREGATES:
        if src not in columns:
            continue
        expr = _FUNCS[fn](F.col(src))
        if fn == "sum":
            expr = F.coalesce(expr, F.lit(0))
        out.append(expr.alias(name))
    return out


def latest_value_columns(columns: Sequence[str], order_col: str = "season",
                         exclude: Sequence[str] = ("player_id",)) -> list:
    """Per player, each column's last non-null value in season order."""
    return [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
        for c in columns if c not in exclude
    ]


def latest_season_values(player_seasons: DataFrame) -> DataFrame:
    """One row per player: the last non-null value of every column by season."""
    return player_seasons.groupBy("player_id").agg(*latest_value_columns(player_seasons.columns))


def career_rollup(player_seasons: DataFrame) -> DataFrame:
    """One row per player with the career aggregates."""
    return player_seasons.groupBy("player_id").agg(*career_aggregate_columns(player_seasons.columns))


def latest_and_career(player_seasons: DataFrame) -> DataFrame:
    """Latest-season values and career aggregates in a single aggregation
    (one shuffle), with postseason columns replaced by career sums."""
    cols = player_seasons.columns
    agg = player_seasons.groupBy("player_id").agg(
        *latest_value_columns(cols), *career_aggregate_columns(cols))
    return agg.withColumns({base: F.col(car) for base, car in CAREER_OVERRIDES if car in agg.columns})


def position_default(position: Column, defaults: Mapping[str, float]) -> Column:
    expr = None
    for pos, val in defaults.items():
        cond = position == pos
        expr = F.when(cond, F.lit(float(val))) if expr is None else expr.when(cond, F.lit(float(val)))
    return expr


def impute_age(df: DataFrame, defaults: Mapping[str, float] = DEFAULT_AGE_BY_POSITION) -> DataFrame:
    """Age, else 22 + years of experience, else the position's default age."""
    return df.withColumn("age", F.coalesce(
        F.col("age").cast("double"),
        F.lit(float(ROOKIE_AGE)) + F.col("years_exp"),
        position_default(F.col("position"), defaults)))


def add_age_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("age_bucket", age_bucket("age"))


def eligible_and_matched(players: DataFrame, contracts: DataFrame, min_games: int = 8,
                         big_apy: float = 20_000_000) -> DataFrame:
    """Players with a clean contract who pass eligibility: latest games of at
    least ``min_games`` or a contract APY of at least ``big_apy``. The
    eligibility test and the contract match are one inner join: a player
    without a contract can only pass on games, and is then dropped by the match
    anyway. The stats-side position wins over the contract's."""
    c = contracts.drop("position")
    joined = players.join(c, players["player_id"] == c["gsis_id"], "inner")
    return joined.filter((F.col("games") >= min_games) | (F.col("apy") >= big_apy))


FEATURE_RATE_FALLBACKS = (
    "passing_yards_pg", "passing_tds_pg", "rushing_yards_pg", "rushing_tds_pg",
    "receiving_yards_pg", "receiving_tds_pg", "receptions_pg",
)


def add_model_features(df: DataFrame, rookie_apy: float = 8_000_000) -> DataFrame:
    """Efficiency ratios, playoff rates and the contract features of the pay model.

    Ratios are 0 unless the denominator is positive; missing guarantee share is
    0, a missing draft round is 8 (undrafted), a missing inflated APY is 0 and a
    missing age falls back to 26. ``apy_m`` is APY in millions.
    """
    cols = {
        "completion_pct": ratio_or_zero("completions", "attempts"),
        "yards_per_attempt": ratio_or_zero("passing_yards", "attempts"),
        "passing_td_rate": ratio_or_zero("passing_tds", "attempts"),
        "yards_per_carry": ratio_or_zero("rushing_yards", "carries"),
        "yards_per_target": ratio_or_zero("receiving_yards", "targets"),
        "catch_rate": ratio_or_zero("receptions", "targets"),
        "playoff_rate": F.col("made_playoffs") / F.greatest(F.col("seasons"), F.lit(1)),
        "playoff_yards_per_game": ratio_or_zero(
            F.col("playoff_passing_yards") + F.col("playoff_rushing_yards")
            + F.col("playoff_receiving_yards"), "playoff_games"),
        "playoff_tds_per_game": ratio_or_zero(
            F.col("playoff_passing_tds") + F.col("playoff_rushing_tds")
            + F.col("playoff_receiving_tds"), "playoff_games"),
        "age": F.coalesce(F.col("age"), F.lit(float(DEFAULT_AGE))),
        "is_rookie_deal": (F.col("apy") < rookie_apy).cast("int"),
        "guarantee_pct": F.coalesce(F.col("guarantee_pct"), F.lit(0.0)),
        "draft_round": F.coalesce(F.col("draft_round").cast("double"), F.lit(8.0)),
        "inflated_apy_ref": F.coalesce(F.col("inflated_apy"), F.lit(0.0)),
        "apy_m": F.col("apy") / 1_000_000.0,
    }
    present = set(df.columns)
    for rate in FEATURE_RATE_FALLBACKS:
        for prefix in ("best_", "avg_"):
            if prefix + rate not in present:
                cols[prefix + rate] = F.col(rate)
    return df.withColumns(cols)


def starter_volume(position: Column, volume_columns: Mapping[str, str] = STARTER_VOLUME_COLUMN) -> Column:
    """The latest-season raw volume that qualifies a starter at the position."""
    expr = None
    for pos, col in volume_columns.items():
        cond = position == pos
        expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr


def add_market_flags(df: DataFrame, minimums: Mapping[str, float] = STARTER_MIN_VOLUME,
                     volume_columns: Mapping[str, str] = STARTER_VOLUME_COLUMN) -> DataFrame:
    """``volume`` and ``is_legit_market``: a non-rookie contract and enough
    latest-season volume for the position (a missing volume fails; a position
    without a minimum passes the volume test)."""
    pos = F.col("position")
    minimum = None
    for p, m in minimums.items():
        minimum = F.when(pos == p, F.lit(float(m))) if minimum is None else minimum.when(pos == p, F.lit(float(m)))
    volume = starter_volume(pos, volume_columns)
    meets = F.when(minimum.isNull(), F.lit(True)).otherwise(F.coalesce(volume >= minimum, F.lit(False)))
    legit = (F.col("is_rookie_deal") == 0) & meets
    return df.withColumns({"volume": volume.cast("double"),
                           "is_legit_market": F.coalesce(legit, F.lit(False)).cast("int")})
