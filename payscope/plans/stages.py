"""The valuation stages as lazy DataFrame plans.

``build_player_stats`` (player-season rows), ``clean_contracts`` (one current
contract per player), ``build_player_table`` (one valued player per row) and
``build_features`` (model inputs) chain into one plan; nothing runs until an
action. Each takes DataFrames and returns a DataFrame, so a caller can feed it
stored stage tables or the raw feeds alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.config import DEFAULT_CONFIG, ValuationConfig
from payscope.operators import contracts as contract_ops
from payscope.operators import players as player_ops
from payscope.operators import stats as stat_ops

PLAYER_STATS_COLUMNS = (
    ("player_id", "season", "season_type", "games") + stat_ops.MEASURES
    + tuple(dst for _, dst in stat_ops.PLAYOFF_COLUMNS) + ("made_playoffs",)
    + tuple(f"{m}_adj" for m in stat_ops.MEASURES)
    + tuple(f"{m}_pg" for m in stat_ops.MEASURES)
    + ("games_played_pct",) + stat_ops.ROSTER_ATTRIBUTES
)


def build_player_stats(stats: DataFrame, rosters: DataFrame,
                       cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per player and regular season of the window: final regular-season
    totals, postseason totals of the same season, pace-adjusted and per-game
    forms, and roster identity (name, position, age, draft number, experience).
    Player-seasons without a named, positioned roster row are dropped."""
    lines = stat_ops.stat_lines_in_scope(stats, cfg.first_season, cfg.last_season,
                                         cfg.unattributed_ids)
    df = stat_ops.final_season_rows(stat_ops.clean_stat_measures(lines))
    df = stat_ops.add_pace_and_rates(df, cfg.full_season, cfg.short_season)
    identity = stat_ops.roster_identity(
        rosters.filter(F.col("season").between(cfg.first_season, cfg.last_season)))
    df = stat_ops.attach_roster(df, identity)
    return df.select(*PLAYER_STATS_COLUMNS)


def clean_contracts(raw: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One current contract per player id, amounts in dollars."""
    return contract_ops.clean_contracts(raw, cfg.positions)


def skill_player_seasons(player_stats: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    return contract_ops.filter_positions(player_stats, cfg.positions)


def player_rollup(player_stats: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per skill player before eligibility: latest values, career
    aggregates, imputed age and age bucket."""
    df = player_ops.latest_and_career(skill_player_seasons(player_stats, cfg))
    df = player_ops.impute_age(df, cfg.default_age_by_position)
    return player_ops.add_age_bucket(df)


def build_player_table(player_stats: DataFrame, contracts: DataFrame,
                       cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible skill players joined to their clean contract (one row each)."""
    players = player_rollup(player_stats, cfg)
    return player_ops.eligible_and_matched(players, contracts, cfg.min_latest_games,
                                           cfg.big_contract_apy)


def build_features(player_table: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model inputs and market flags of every valued player."""
    df = player_ops.add_model_features(player_table, cfg.rookie_apy)
    return player_ops.add_market_flags(df)


def features_from_feeds(stats: DataFrame, rosters: DataFrame, raw_contracts: DataFrame,
                        cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole preparation chain from the three raw feeds."""
    ps = build_player_stats(stats, rosters, cfg)
    cc = clean_contracts(raw_contracts, cfg)
    return build_features(build_player_table(ps, cc, cfg), cfg)
