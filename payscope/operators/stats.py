"""Season statistics and rosters: from delivered lines to one row per player-season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.config import (
    FULL_SEASON_GAMES, MEASURES, PLAYOFF_COLUMNS, SHORT_SEASON_GAMES,
)
from payscope.functions import nan_to_null, pace_adjusted, parse_number, per_game, strip_ws
from payscope.operators.dedupe import earliest_row, latest_row

STAT_KEYS = ("player_id", "season", "season_type")
STAT_COLUMNS = ("player_id", "season", "season_type", "games") + MEASURES
ROSTER_ATTRIBUTES = ("player_name", "position", "age", "draft_number", "years_exp")


def latest_stat_lines(stats: DataFrame) -> DataFrame:
    """The final delivery of every (player, season, season type): the line
    with the latest ``loaded_at``. Exact repeats collapse into one."""
    return latest_row(stats, list(STAT_KEYS), "loaded_at")


def stat_lines_in_scope(stats: DataFrame, first_season: int, last_season: int,
                        unattributed_ids: Sequence[str] = ()) -> DataFrame:
    """Regular-season and postseason lines of the season window, without the
    feed's unattributed placeholder ids. The filters reach the Parquet scan."""
    df = stats.filter(F.col("season").between(first_season, last_season)
                      & F.col("season_type").isin("REG", "POST"))
    if unattributed_ids:
        df = df.filter(~F.col("player_id").isin(*unattributed_ids))
    return df


def final_season_rows(lines: DataFrame) -> DataFrame:
    """Final regular-season line of each (player, season) with the final
    postseason line of the same season attached, in one aggregation.

    The feed is scanned once and shuffled once on (player, season), with
    map-side partial aggregation, and no join is needed. One aggregate per
    column keeps it a hash aggregation; all of them pick the same line. Seasons
    without a regular-season line are dropped; missing postseason values are 0.
    """
    reg_cols = ["games", *MEASURES]
    reg_at = F.when(F.col("season_type") == "REG", F.col("loaded_at"))
    post_at = F.when(F.col("season_type") == "POST", F.col("loaded_at"))
    agg = (lines.groupBy("player_id", "season")
           .agg(F.max(reg_at).alias("_reg_at"), *[F.max_by(c, reg_at).alias(c) for c in reg_cols],
                *[F.max_by(src, post_at).alias(dst) for src, dst in PLAYOFF_COLUMNS])
           .filter(F.col("_reg_at").isNotNull()))
    out = agg.select(
        "player_id", "season", F.lit("REG").alias("season_type"),
        *reg_cols, *[F.coalesce(F.col(dst), F.lit(0)).alias(dst) for _, dst in PLAYOFF_COLUMNS])
    return out.withColumn("made_playoffs", (F.col("playoff_games") > 0).cast("int"))


def add_pace_and_rates(df: DataFrame, full: int = FULL_SEASON_GAMES,
                       short: int = SHORT_SEASON_GAMES) -> DataFrame:
    """``x_adj`` (full-season pace for short seasons), ``x_pg`` (per game) for
    the 13 measures, and ``games_played_pct`` (games over a full season)."""
    cols = {}
    for m in MEASURES:
        cols[f"{m}_adj"] = pace_adjusted(m, "games", full, short)
    for m in MEASURES:
        cols[f"{m}_pg"] = per_game(m, "games")
    cols["games_played_pct"] = F.col("games") / float(full)
    return df.withColumns(cols)


def roster_identity(rosters: DataFrame) -> DataFrame:
    """One roster row per (player, season): the first delivered snapshot
    (lowest ``row_no``), whole, even when its name or position is missing.
    ``age`` is read from its text; empty or unreadable text gives null."""
    snapshots = rosters.select("row_no", "player_id", "season", *ROSTER_ATTRIBUTES)
    first = earliest_row(snapshots, ["player_id", "season"], "row_no")
    return first.select(
        "player_id", "season", "player_name", "position",
        parse_number(F.col("age").cast("string")).alias("age"),
        F.col("draft_number").cast("double").alias("draft_number"),
        F.col("years_exp").cast("double").alias("years_exp"),
    )


def attach_roster(stats: DataFrame, identity: DataFrame) -> DataFrame:
    """Join roster identity onto player-season rows; rows without a name or a
    position cannot be valued and are dropped."""
    return (stats.join(identity, ["player_id", "season"], "left")
            .filter(F.col("player_name").isNotNull() & F.col("position").isNotNull()))


def clean_stat_measures(lines: DataFrame) -> DataFrame:
    """Treat NaN measures as missing."""
    return lines.withColumns({m: nan_to_null(m) for m in MEASURES})


__all__ = [
    "STAT_KEYS", "STAT_COLUMNS", "ROSTER_ATTRIBUTES", "latest_stat_lines", "stat_lines_in_scope",
    "final_season_rows", "add_pace_and_rates",
    "roster_identity", "attach_roster", "clean_stat_measures", "strip_ws",
]
