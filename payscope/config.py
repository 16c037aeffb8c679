"""Constants and presets of the pay-valuation workload.

Every operator takes its thresholds as arguments; the values here are the
defaults for American-football skill positions. ``ValuationConfig`` bundles
them so a job can be re-aimed at another league or season window without
touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Positions that are valued; everything else is filtered out before rollups.
SKILL_POSITIONS = ("QB", "RB", "WR", "TE")

# Season window read from the stats feed (inclusive).
FIRST_SEASON = 2021
LAST_SEASON = 2024

# Stat-line id the feed uses for lines it cannot attribute to a player.
UNATTRIBUTED_PLAYER_IDS = ("00-0000000",)

# A full regular season, and the games below which a season is "short" and
# its totals are scaled up to a full-season pace.
FULL_SEASON_GAMES = 17
SHORT_SEASON_GAMES = 12

# The 13 per-season measures that get pace-adjusted (_adj) and per-game (_pg) forms.
MEASURES = (
    "passing_yards", "passing_tds", "interceptions", "attempts", "completions",
    "rushing_yards", "rushing_tds", "carries",
    "receiving_yards", "receiving_tds", "receptions", "targets",
    "fantasy_points_ppr",
)

# Postseason measures carried onto the regular-season row, as (source, renamed).
PLAYOFF_COLUMNS = (
    ("passing_yards", "playoff_passing_yards"),
    ("passing_tds", "playoff_passing_tds"),
    ("interceptions", "playoff_interceptions"),
    ("rushing_yards", "playoff_rushing_yards"),
    ("rushing_tds", "playoff_rushing_tds"),
    ("receiving_yards", "playoff_receiving_yards"),
    ("receiving_tds", "playoff_receiving_tds"),
    ("receptions", "playoff_receptions"),
    ("targets", "playoff_targets"),
    ("games", "playoff_games"),
    ("fantasy_points_ppr", "playoff_fantasy_points"),
)

# Age imputation: 22 + years of experience, else a per-position default.
ROOKIE_AGE = 22
DEFAULT_AGE_BY_POSITION = {"QB": 27, "RB": 25, "WR": 26, "TE": 26}
DEFAULT_AGE = 26

# Right-closed age buckets: (upper bound, label), lower bound of the first is 0.
AGE_BUCKETS = (
    (23, "rookie_age"),
    (26, "early_prime"),
    (29, "prime"),
    (33, "late_prime"),
    (99, "veteran"),
)

# Eligibility of a player for valuation: enough games in the latest season,
# or a contract large enough to matter regardless of playing time.
MIN_LATEST_GAMES = 8
BIG_CONTRACT_APY = 20_000_000

# Contracts under this APY (dollars) are rookie-scale, not market-priced.
ROOKIE_APY_THRESHOLD = 8_000_000

# Latest-season raw volume a market-deal starter needs, per position.
STARTER_VOLUME_COLUMN = {"QB": "attempts", "RB": "carries", "WR": "targets", "TE": "targets"}
STARTER_MIN_VOLUME = {"QB": 100, "RB": 80, "WR": 40, "TE": 30}

# League-minimum floor for predicted pay ($M).
PREDICTION_FLOOR_M = 1.1

# Player-card verdict band ($M): above +2 underpaid, below -2 overpaid.
VERDICT_BAND_M = 2.0

# Dashboard leaderboard thresholds ($M) and overpaid exclusions.
UNDERPAID_MIN_M = 0.5
OVERPAID_MAX_M = -0.7
OVERPAID_EXCLUDED_POSITIONS = ("RB",)

# Dashboard facet for "no team filter".
ALL_TEAMS = "all teams"

# Features shared by every position's pay model.
COMMON_FEATURES = (
    "age", "seasons", "games", "games_played_pct", "avg_games_played_pct",
    "playoff_games", "playoff_rate", "playoff_yards_per_game", "playoff_tds_per_game",
    "guarantee_pct", "fa_year", "is_rookie_deal", "inflated_apy_ref", "draft_round",
)

# Position-specific regression features, in the order they are laid out.
POSITION_FEATURES = {
    "QB": (
        "passing_yards_adj", "passing_tds_adj", "interceptions",
        "completion_pct", "yards_per_attempt", "passing_td_rate",
        "rushing_yards_adj", "rushing_tds_adj",
        "passing_yards_pg", "passing_tds_pg",
        "best_passing_yards_pg", "best_passing_tds_pg", "avg_passing_yards_pg",
        "peak_passing_yards_adj", "peak_passing_tds_adj",
    ),
    "RB": (
        "rushing_yards_adj", "rushing_tds_adj", "carries",
        "receiving_yards_adj", "receiving_tds_adj", "receptions_adj", "targets",
        "rushing_yards_pg", "rushing_tds_pg", "receiving_yards_pg", "receptions_pg",
        "best_rushing_yards_pg", "avg_rushing_yards_pg", "avg_receiving_yards_pg",
        "peak_rushing_yards_adj", "peak_rushing_tds_adj", "peak_receptions_adj",
        "yards_per_carry", "catch_rate",
    ),
    "WR": (
        "receiving_yards_adj", "receiving_tds_adj", "receptions_adj", "targets",
        "receiving_yards_pg", "receiving_tds_pg", "receptions_pg",
        "best_receiving_yards_pg", "avg_receiving_yards_pg",
        "best_receptions_pg", "avg_receptions_pg",
        "peak_receiving_yards_adj", "peak_receiving_tds_adj", "peak_receptions_adj",
        "yards_per_target", "catch_rate",
    ),
    "TE": (
        "receiving_yards_adj", "receiving_tds_adj", "receptions_adj", "targets",
        "receiving_yards_pg", "receptions_pg",
        "best_receiving_yards_pg", "avg_receiving_yards_pg",
        "peak_receiving_yards_adj", "peak_receiving_tds_adj", "peak_receptions_adj",
        "yards_per_target", "catch_rate",
    ),
}

# The two features derived from pay itself (a threshold on the target and the
# cap-inflated target); the leakage ablation fits without them.
LEAKED_FEATURES = ("is_rookie_deal", "inflated_apy_ref")

# Clustering features per position (each list ends with playoff_rate and age).
CLUSTER_FEATURES = {
    "QB": ("best_passing_yards_pg", "best_passing_tds_pg", "completion_pct",
           "yards_per_attempt", "rushing_yards_pg", "playoff_rate", "age"),
    "RB": ("best_rushing_yards_pg", "yards_per_carry", "avg_receiving_yards_pg",
           "receptions_pg", "catch_rate", "playoff_rate", "age"),
    "WR": ("best_receiving_yards_pg", "best_receptions_pg", "yards_per_target",
           "catch_rate", "peak_receiving_tds_adj", "playoff_rate", "age"),
    "TE": ("best_receiving_yards_pg", "receptions_pg", "yards_per_target",
           "receiving_tds_pg", "catch_rate", "playoff_rate", "age"),
}

# Archetype labels per position, best-paid cluster first.
ARCHETYPE_LABELS = {
    "QB": ("Franchise Cornerstone", "Dual-Threat Playmaker", "Game Manager", "Backup / Bridge"),
    "RB": ("Workhorse Back", "Receiving Back", "Power Runner", "Depth / Specialist"),
    "WR": ("WR1 / Alpha", "Slot Technician", "Deep Threat", "Role Player"),
    "TE": ("Receiving Weapon", "Balanced Threat", "Blocking TE", "Backup"),
}

# Clustering: k = min(MAX_CLUSTERS, max(MIN_CLUSTERS, n // ROWS_PER_CLUSTER)).
MAX_CLUSTERS = 4
MIN_CLUSTERS = 2
ROWS_PER_CLUSTER = 8
KMEANS_STARTS = 10
KMEANS_MAX_ITER = 1000  # runs stop earlier, once no center moves

SEED = 42
HOLDOUT_SHARE = 0.2
MIN_ROWS_FOR_HOLDOUT = 15
CV_FOLDS = 4


@dataclass(frozen=True)
class BoostSetting:
    """Boosted-tree settings; ``sampling`` is the share of rows and of features that each tree sees."""

    name: str
    rounds: int
    learning_rate: float
    max_depth: int
    sampling: float
    min_rows_per_leaf: int = 1


NORMAL_SETTING = BoostSetting("normal", 500, 0.02, 3, 0.75, 5)
SMALL_SETTING = BoostSetting("small", 200, 0.05, 3, 0.8, 1)


@dataclass(frozen=True)
class ValuationConfig:
    """All thresholds of one valuation run."""

    positions: tuple = SKILL_POSITIONS
    first_season: int = FIRST_SEASON
    last_season: int = LAST_SEASON
    unattributed_ids: tuple = UNATTRIBUTED_PLAYER_IDS
    full_season: int = FULL_SEASON_GAMES
    short_season: int = SHORT_SEASON_GAMES
    min_latest_games: int = MIN_LATEST_GAMES
    big_contract_apy: float = BIG_CONTRACT_APY
    rookie_apy: float = ROOKIE_APY_THRESHOLD
    prediction_floor_m: float = PREDICTION_FLOOR_M
    verdict_band_m: float = VERDICT_BAND_M
    underpaid_min_m: float = UNDERPAID_MIN_M
    overpaid_max_m: float = OVERPAID_MAX_M
    overpaid_excluded_positions: tuple = OVERPAID_EXCLUDED_POSITIONS
    excepted_names: tuple = ()
    normal: BoostSetting = NORMAL_SETTING
    small: BoostSetting = SMALL_SETTING
    seed: int = SEED
    holdout_share: float = HOLDOUT_SHARE
    min_rows_for_holdout: int = MIN_ROWS_FOR_HOLDOUT
    kmeans_starts: int = KMEANS_STARTS
    default_age_by_position: dict = field(default_factory=lambda: dict(DEFAULT_AGE_BY_POSITION))


DEFAULT_CONFIG = ValuationConfig()


def regression_features(position: str, drop_leaked: bool = False) -> list:
    """The ordered regression feature list of a position."""
    feats = list(COMMON_FEATURES[:5]) + list(POSITION_FEATURES[position]) + list(COMMON_FEATURES[5:])
    if drop_leaked:
        feats = [f for f in feats if f not in LEAKED_FEATURES]
    return feats
