"""Named questions over the three raw feeds.

Each function takes a SparkSession and the folder holding the feeds
(``seasonal_stats``, ``rosters`` and ``contracts_raw`` Parquet tables) and
returns a lazy DataFrame; the caller decides when to run it.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from payscope.config import DEFAULT_CONFIG
from payscope.operators import analytics, careers, quality
from payscope.operators import players as player_ops
from payscope.operators import stats as stat_ops
from payscope.plans import stages
from payscope.session import new_output_dir
from payscope.sources import feeds_version, read_table, scan_csv, table_path, write_csv, write_parquet
from payscope.sources import land_contract_feed as land_feed
from payscope.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

# The columns of each stage table that its query returns; the stored tables have more.
PLAYER_STATS_REPORT = (
    "player_id", "season", "games", "passing_yards", "passing_tds", "attempts", "rushing_yards", "carries",
    "receiving_yards", "receptions", "targets", "fantasy_points_ppr", "playoff_passing_yards",
    "playoff_rushing_yards", "playoff_receiving_yards", "playoff_receptions", "playoff_games",
    "playoff_fantasy_points", "made_playoffs", "passing_yards_adj", "passing_tds_adj", "rushing_yards_adj",
    "receiving_yards_adj", "receptions_adj", "targets_adj", "fantasy_points_ppr_adj", "passing_yards_pg",
    "passing_tds_pg", "rushing_yards_pg", "receiving_yards_pg", "receptions_pg", "targets_pg",
    "fantasy_points_ppr_pg", "games_played_pct", "player_name", "position", "age", "draft_number", "years_exp",
)
PLAYER_TABLE_REPORT = (
    "player_id", "season", "games", "attempts", "carries", "targets", "playoff_passing_yards",
    "playoff_passing_tds", "playoff_interceptions", "playoff_rushing_yards", "playoff_rushing_tds",
    "playoff_receiving_yards", "playoff_receiving_tds", "playoff_receptions", "playoff_targets", "playoff_games",
    "playoff_fantasy_points", "made_playoffs", "fantasy_points_ppr_adj", "games_played_pct", "player_name",
    "position", "age", "seasons", "career_games", "avg_games_played_pct", "age_bucket", "player", "team",
    "year_signed", "years", "fa_year", "apy", "total_value", "total_guaranteed", "guarantee_pct", "draft_round",
    "draft_overall", "inflated_apy",
)
FEATURES_REPORT = (
    "player_id", "season", "games", "attempts", "carries", "targets", "playoff_games", "made_playoffs",
    "passing_yards_adj", "rushing_yards_adj", "receiving_yards_adj", "fantasy_points_ppr_adj", "player_name",
    "position", "age", "seasons", "peak_passing_tds_adj", "peak_rushing_tds_adj", "peak_receiving_tds_adj",
    "age_bucket", "team", "fa_year", "apy", "guarantee_pct", "draft_round", "completion_pct", "yards_per_attempt",
    "passing_td_rate", "yards_per_carry", "yards_per_target", "catch_rate", "playoff_rate",
    "playoff_yards_per_game", "playoff_tds_per_game", "is_rookie_deal", "inflated_apy_ref", "apy_m",
)
LATEST_SEASON_REPORT = (
    "player_id", "season", "games", "passing_yards", "passing_tds", "interceptions", "attempts", "completions",
    "rushing_yards", "rushing_tds", "carries", "receiving_yards", "receiving_tds", "receptions", "targets",
    "fantasy_points_ppr", "playoff_interceptions", "playoff_targets", "playoff_games", "playoff_fantasy_points",
    "made_playoffs", "passing_yards_adj", "rushing_yards_adj", "receiving_yards_adj", "receptions_adj",
    "fantasy_points_ppr_adj", "passing_yards_pg", "rushing_yards_pg", "receiving_yards_pg", "receptions_pg",
    "fantasy_points_ppr_pg", "games_played_pct", "player_name", "position", "age", "draft_number", "years_exp",
)

# Lazy stage plans already built in this session, by input folder. Building
# and analyzing the wide stage plans costs seconds of driver time; the plans
# hold no data, and the key includes the feeds' files, so a changed feed gets a
# fresh plan (and a fresh file listing).
_PLANS: dict = {}
_PLANS_LOCK = threading.RLock()
_BUILDING = threading.local()


def _plan(spark: SparkSession, sf_dir: str, name: str, build) -> DataFrame:
    """The plan of a stage; the stages that it builds on share its file listing."""
    outer = getattr(_BUILDING, "version", None)
    version = outer or feeds_version(spark, sf_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(sf_dir), name, version)
    _BUILDING.version = version
    try:
        with _PLANS_LOCK:
            if key not in _PLANS:
                _PLANS[key] = build()
            return _PLANS[key]
    finally:
        _BUILDING.version = outer


def contracts_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _plan(spark, sf_dir, "contracts_clean", lambda: stages.clean_contracts(
        read_table(spark, sf_dir, "contracts_raw")))


def player_stats_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _plan(spark, sf_dir, "player_stats", lambda: stages.build_player_stats(
        read_table(spark, sf_dir, "seasonal_stats"), read_table(spark, sf_dir, "rosters")))


def player_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _plan(spark, sf_dir, "player_table", lambda: stages.build_player_table(
        player_stats_table(spark, sf_dir), contracts_table(spark, sf_dir)))


def features_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _plan(spark, sf_dir, "features", lambda: stages.build_features(player_table(spark, sf_dir)))


# --- jobs that store tables ------------------------------------------------------
# Each takes the folder to write to; without one it writes to a new shared folder.

def _stored(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, f"{name}.parquet")
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def build_player_stats(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per player and regular season as ``player_stats``; return its main columns."""
    stored = _stored(player_stats_table(spark, sf_dir), out_dir or new_output_dir(spark, "player-stats"), "player_stats")
    return stored.select(*PLAYER_STATS_REPORT)


def build_player_table(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valued player's latest stats, career and contract as
    ``merged_data`` in Parquet and CSV; return its main columns."""
    out_dir = out_dir or new_output_dir(spark, "player-table")
    stored = _stored(player_table(spark, sf_dir), out_dir, "merged_data")
    write_csv(stored, os.path.join(out_dir, "merged_data.csv"))
    return stored.select(*PLAYER_TABLE_REPORT)


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main columns of the pay models' input rows."""
    return features_table(spark, sf_dir).select(*FEATURES_REPORT)


def latest_season_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each skill player's last non-null value of the main season columns."""
    return player_ops.latest_season_values(_skill_seasons(spark, sf_dir)).select(*LATEST_SEASON_REPORT)


# --- contract feed -------------------------------------------------------------

def land_contract_feed(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw contract feed unchanged from the first source that loads,
    as ``contracts_raw`` in Parquet and CSV."""
    return land_feed(spark, [table_path(sf_dir, "contracts_raw")], out_dir or new_output_dir(spark, "landed"))


def load_contract_csv(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the contract feed and read its CSV copy back as a typed table."""
    out_dir = out_dir or new_output_dir(spark, "landed")
    land_contract_feed(spark, sf_dir, out_dir)
    return scan_csv(spark, os.path.join(out_dir, "contracts_raw.csv"), RAW_SCHEMAS["contracts_raw"],
                    REQUIRED_COLUMNS["contracts_raw"])


def clean_contracts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one current contract per player as ``contracts_clean`` in Parquet and CSV."""
    out_dir = out_dir or new_output_dir(spark, "contracts")
    stored = _stored(contracts_table(spark, sf_dir), out_dir, "contracts_clean")
    write_csv(stored, os.path.join(out_dir, "contracts_clean.csv"))
    return stored


def top_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.top_contracts(contracts_table(spark, sf_dir))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.preview_rows(contracts_table(spark, sf_dir))


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.cleaning_funnel(read_table(spark, sf_dir, "contracts_raw"))


def contract_feed_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the contract records that break a rule as ``contracts_quarantine``
    and the others as ``contracts_valid``; return the broken ones."""
    out_dir = out_dir or new_output_dir(spark, "contract-validation")
    bad, good = quality.split_by_reason(quality.tag_contract_records(read_table(spark, sf_dir, "contracts_raw")))
    _stored(good, out_dir, "contracts_valid")
    return _stored(bad, out_dir, "contracts_quarantine").select("row_no", "gsis_id", "position", "reason")


def team_cap_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.team_cap_exposure(contracts_table(spark, sf_dir))


def cap_commitments_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.cap_commitments_by_year(read_table(spark, sf_dir, "contracts_raw"))


def contract_market_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.contract_market_by_year(read_table(spark, sf_dir, "contracts_raw"))


def approx_apy_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.approx_apy_quantiles(contracts_table(spark, sf_dir))


# --- stats and roster feeds ----------------------------------------------------

def stats_feed_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stat lines that break a rule as ``stats_quarantine`` and the
    others as ``stats_clean``; return the broken ones."""
    out_dir = out_dir or new_output_dir(spark, "stats-validation")
    bad, good = quality.split_by_reason(quality.tag_stat_lines(read_table(spark, sf_dir, "seasonal_stats")))
    _stored(good, out_dir, "stats_clean")
    return _stored(bad, out_dir, "stats_quarantine")


def roster_feed_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the roster rows that break a rule as ``rosters_quarantine`` and return them."""
    bad, _ = quality.split_by_reason(quality.tag_roster_rows(read_table(spark, sf_dir, "rosters")))
    return _stored(bad, out_dir or new_output_dir(spark, "roster-validation"), "rosters_quarantine").select(
        "row_no", "player_id", "season", "reason")


def roster_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stat_ops.roster_identity(read_table(spark, sf_dir, "rosters"))


def late_stat_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.late_stat_corrections(read_table(spark, sf_dir, "seasonal_stats"))


def approx_distinct_players_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.approx_distinct_players_by_season(read_table(spark, sf_dir, "seasonal_stats"))


# --- players -------------------------------------------------------------------

def _skill_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stages.skill_player_seasons(player_stats_table(spark, sf_dir))


def career_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return player_ops.career_rollup(_skill_seasons(spark, sf_dir))


def injury_pace_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.injury_pace_report(_skill_seasons(spark, sf_dir))


def aging_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return careers.aging_curve(_skill_seasons(spark, sf_dir))


def production_after_signing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return careers.production_after_signing(read_table(spark, sf_dir, "contracts_raw"), player_stats_table(spark, sf_dir))


def eligible_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest = player_ops.latest_season_values(_skill_seasons(spark, sf_dir))
    return quality.eligible_players(latest, contracts_table(spark, sf_dir),
                                    DEFAULT_CONFIG.min_latest_games, DEFAULT_CONFIG.big_contract_apy)


def match_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    players = stages.player_rollup(player_stats_table(spark, sf_dir))
    return quality.match_report(players, contracts_table(spark, sf_dir),
                                DEFAULT_CONFIG.min_latest_games, DEFAULT_CONFIG.big_contract_apy)


def unmatched_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.unmatched_players(player_stats_table(spark, sf_dir), contracts_table(spark, sf_dir))


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.profile_columns(player_table(spark, sf_dir))


def namesake_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.namesake_collisions(player_table(spark, sf_dir))


def market_deal_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.market_deal_flags(features_table(spark, sf_dir))


def position_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.position_counts(features_table(spark, sf_dir))


def production_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.production_percentiles(features_table(spark, sf_dir))


