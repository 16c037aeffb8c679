"""Declared schemas of the three raw feeds.

Reading with a declared schema (instead of inferring one) keeps a job's plan
stable when a feed file gains columns, and fails fast when a required column
goes missing or changes type.
"""

from pyspark.sql import types as T

CAP_SCHEDULE = T.ArrayType(
    T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("base_salary", T.DoubleType()),
        T.StructField("prorated_bonus", T.DoubleType()),
        T.StructField("roster_bonus", T.DoubleType()),
        T.StructField("guaranteed_salary", T.DoubleType()),
        T.StructField("cap_number", T.DoubleType()),
    ])
)

SEASONAL_STATS = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("games", T.IntegerType()),
    T.StructField("passing_yards", T.DoubleType()),
    T.StructField("passing_tds", T.DoubleType()),
    T.StructField("interceptions", T.DoubleType()),
    T.StructField("attempts", T.DoubleType()),
    T.StructField("completions", T.DoubleType()),
    T.StructField("rushing_yards", T.DoubleType()),
    T.StructField("rushing_tds", T.DoubleType()),
    T.StructField("carries", T.DoubleType()),
    T.StructField("receiving_yards", T.DoubleType()),
    T.StructField("receiving_tds", T.DoubleType()),
    T.StructField("receptions", T.DoubleType()),
    T.StructField("targets", T.DoubleType()),
    T.StructField("fantasy_points_ppr", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ROSTERS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("depth_chart_position", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("draft_number", T.DoubleType()),
    T.StructField("years_exp", T.DoubleType()),
])

CONTRACTS_RAW = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("year_signed", T.IntegerType()),
    T.StructField("years", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("apy", T.StringType()),
    T.StructField("guaranteed", T.StringType()),
    T.StructField("apy_cap_pct", T.DoubleType()),
    T.StructField("inflated_value", T.DoubleType()),
    T.StructField("inflated_apy", T.DoubleType()),
    T.StructField("inflated_guaranteed", T.DoubleType()),
    T.StructField("player_page", T.StringType()),
    T.StructField("otc_id", T.LongType()),
    T.StructField("gsis_id", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("college", T.StringType()),
    T.StructField("draft_year", T.IntegerType()),
    T.StructField("draft_round", T.IntegerType()),
    T.StructField("draft_overall", T.IntegerType()),
    T.StructField("draft_team", T.StringType()),
    T.StructField("cols", CAP_SCHEDULE),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "seasonal_stats": SEASONAL_STATS,
    "rosters": ROSTERS,
    "contracts_raw": CONTRACTS_RAW,
}

# Columns a job cannot run without, per feed.
REQUIRED_COLUMNS = {
    "seasonal_stats": ("player_id", "season", "season_type", "games", "loaded_at"),
    "rosters": ("row_no", "player_id", "season", "player_name", "position", "age"),
    "contracts_raw": ("row_no", "position", "is_active", "apy", "gsis_id"),
}

#: Other names under which a feed may deliver a column, the preferred one first.
COLUMN_ALIASES = {
    "rosters": {"player_name": ("full_name", "name"), "position": ("depth_chart_position",)},
}
