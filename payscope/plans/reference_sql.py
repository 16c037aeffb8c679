"""Reference SQL (DuckDB dialect) of the deterministic stages and queries.

Each constant is a complete query over the raw feeds registered as views
named ``seasonal_stats``, ``rosters`` and ``contracts_raw``. They restate the
rules of the stages in plain SQL, independently of the DataFrame plans, and
the test-suite compares the Spark results with them row by row.
"""

from payscope.config import MEASURES, PLAYOFF_COLUMNS
from payscope.sources.tables import MISSING_TEXTS

_NUM = r"'-?[0-9]+(\.[0-9]+)?'"


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _parse(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN CAST({s} AS DOUBLE) END"


# --- contracts_clean: one current contract per player id -------------------
CONTRACTS_CLEAN_SQL = f"""
WITH parsed AS (
  SELECT row_no, player, position, team, is_active, year_signed, years,
         draft_round, draft_overall, draft_year, inflated_apy,
         {_parse('apy')} AS apy_m, {_parse('value')} AS value_m,
         {_parse('guaranteed')} AS guaranteed_m,
         {_strip('gsis_id')} AS gsis_id
  FROM contracts_raw
  WHERE position IN ('QB', 'RB', 'WR', 'TE')
), kept AS (
  SELECT *,
         apy_m * 1000000.0 AS apy,
         value_m * 1000000.0 AS total_value,
         guaranteed_m * 1000000.0 AS total_guaranteed,
         CASE WHEN guaranteed_m IS NULL OR value_m IS NULL THEN 0.0
              WHEN value_m = 0 THEN CASE WHEN guaranteed_m > 0 THEN 1.0 ELSE 0.0 END
              ELSE least(greatest(guaranteed_m / value_m, 0.0), 1.0) END AS guarantee_pct,
         coalesce(years, 1) AS years1,
         year_signed + coalesce(years, 1) AS fa_year
  FROM parsed
  WHERE is_active AND apy_m > 0
    AND gsis_id IS NOT NULL AND gsis_id NOT IN ('', 'None', 'nan', 'NaN')
)
SELECT gsis_id,
{",".join(
    f"  first({c} ORDER BY year_signed DESC NULLS LAST, apy DESC, row_no) FILTER (WHERE {c} IS NOT NULL) AS {a}"
    for c, a in [("player", "player"), ("position", "position"), ("team", "team"),
                 ("year_signed", "year_signed"), ("years1", "years"), ("fa_year", "fa_year"),
                 ("apy", "apy"), ("total_value", "total_value"),
                 ("total_guaranteed", "total_guaranteed"), ("guarantee_pct", "guarantee_pct"),
                 ("draft_round", "draft_round"), ("draft_overall", "draft_overall"),
                 ("draft_year", "draft_year"), ("inflated_apy", "inflated_apy")])}
FROM kept
GROUP BY gsis_id
"""

_PLAYOFF_SELECT = ", ".join(f"{src} AS {dst}" for src, dst in PLAYOFF_COLUMNS)
_PLAYOFF_FILL = ", ".join(f"coalesce(p.{dst}, 0) AS {dst}" for _, dst in PLAYOFF_COLUMNS)
_ADJ = ", ".join(
    f"CASE WHEN games < 12 THEN {m} * (17.0 / greatest(games, 1)) ELSE {m} END AS {m}_adj"
    for m in MEASURES)
_PG = ", ".join(f"CASE WHEN games IS NOT NULL THEN {m} / greatest(games, 1) END AS {m}_pg"
                for m in MEASURES)
_NAN = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

# --- player_stats: one row per player and regular season 2021-2024 ---------
PLAYER_STATS_SQL = f"""
WITH lines AS (
  SELECT * FROM seasonal_stats
  WHERE season BETWEEN 2021 AND 2024 AND season_type IN ('REG', 'POST')
    AND player_id <> '00-0000000'
  QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
), clean AS (
  SELECT player_id, season, season_type, games, {_NAN} FROM lines
), reg AS (
  SELECT * FROM clean WHERE season_type = 'REG'
), post AS (
  SELECT player_id, season, {_PLAYOFF_SELECT} FROM clean WHERE season_type = 'POST'
), joined AS (
  SELECT r.*, {_PLAYOFF_FILL}
  FROM reg r LEFT JOIN post p ON r.player_id = p.player_id AND r.season = p.season
), paced AS (
  SELECT *, CAST(playoff_games > 0 AS INTEGER) AS made_playoffs, {_ADJ}, {_PG},
         games / 17.0 AS games_played_pct
  FROM joined
), roster_first AS (
  SELECT * FROM rosters WHERE season BETWEEN 2021 AND 2024
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY row_no) = 1
), identity AS (
  SELECT player_id, season, player_name, position, {_parse('age')} AS age,
         draft_number, years_exp
  FROM roster_first
)
SELECT s.*, i.player_name, i.position, i.age, i.draft_number, i.years_exp
FROM paced s JOIN identity i ON s.player_id = i.player_id AND s.season = i.season
WHERE i.player_name IS NOT NULL AND i.position IS NOT NULL
"""

_LATEST_COLS = (
    ["season", "season_type", "games"] + list(MEASURES)
    + [dst for _, dst in PLAYOFF_COLUMNS] + ["made_playoffs"]
    + [f"{m}_adj" for m in MEASURES] + [f"{m}_pg" for m in MEASURES]
    + ["games_played_pct", "player_name", "position", "age", "draft_number", "years_exp"]
)
_LATEST = ",\n".join(
    f"  first({c} ORDER BY season DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _LATEST_COLS)

# --- player_rollup: one row per skill player before eligibility -------------
PLAYER_ROLLUP_SQL = f"""
WITH player_stats AS ({PLAYER_STATS_SQL}),
skill AS (SELECT * FROM player_stats WHERE position IN ('QB', 'RB', 'WR', 'TE')),
rolled AS (
SELECT player_id,
{_LATEST},
  count(*) AS seasons,
  coalesce(sum(games), 0) AS career_games,
  coalesce(sum(made_playoffs), 0) AS career_playoffs,
  coalesce(sum(playoff_games), 0) AS career_playoff_games,
  coalesce(sum(playoff_passing_yards), 0) AS career_playoff_passing_yards,
  coalesce(sum(playoff_rushing_yards), 0) AS career_playoff_rushing_yards,
  coalesce(sum(playoff_receiving_yards), 0) AS career_playoff_receiving_yards,
  coalesce(sum(playoff_passing_tds), 0) AS career_playoff_passing_tds,
  coalesce(sum(playoff_rushing_tds), 0) AS career_playoff_rushing_tds,
  coalesce(sum(playoff_receiving_tds), 0) AS career_playoff_receiving_tds,
  coalesce(sum(playoff_receptions), 0) AS career_playoff_receptions,
  max(passing_yards) AS peak_passing_yards, max(passing_tds) AS peak_passing_tds,
  max(rushing_yards) AS peak_rushing_yards, max(rushing_tds) AS peak_rushing_tds,
  max(receiving_yards) AS peak_receiving_yards, max(receiving_tds) AS peak_receiving_tds,
  max(receptions) AS peak_receptions, max(targets) AS peak_targets,
  max(passing_yards_adj) AS peak_passing_yards_adj, max(passing_tds_adj) AS peak_passing_tds_adj,
  max(rushing_yards_adj) AS peak_rushing_yards_adj, max(rushing_tds_adj) AS peak_rushing_tds_adj,
  max(receiving_yards_adj) AS peak_receiving_yards_adj,
  max(receiving_tds_adj) AS peak_receiving_tds_adj, max(receptions_adj) AS peak_receptions_adj,
  max(passing_yards_pg) AS best_passing_yards_pg, max(passing_tds_pg) AS best_passing_tds_pg,
  max(rushing_yards_pg) AS best_rushing_yards_pg, max(rushing_tds_pg) AS best_rushing_tds_pg,
  max(receiving_yards_pg) AS best_receiving_yards_pg,
  max(receiving_tds_pg) AS best_receiving_tds_pg, max(receptions_pg) AS best_receptions_pg,
  avg(passing_yards_pg) AS avg_passing_yards_pg, avg(rushing_yards_pg) AS avg_rushing_yards_pg,
  avg(receiving_yards_pg) AS avg_receiving_yards_pg, avg(receptions_pg) AS avg_receptions_pg,
  avg(games_played_pct) AS avg_games_played_pct, min(games_played_pct) AS min_games_played_pct
FROM skill GROUP BY player_id
)
SELECT * REPLACE (
  career_playoffs AS made_playoffs, career_playoff_games AS playoff_games,
  career_playoff_passing_yards AS playoff_passing_yards,
  career_playoff_rushing_yards AS playoff_rushing_yards,
  career_playoff_receiving_yards AS playoff_receiving_yards,
  career_playoff_passing_tds AS playoff_passing_tds,
  career_playoff_rushing_tds AS playoff_rushing_tds,
  career_playoff_receiving_tds AS playoff_receiving_tds,
  career_playoff_receptions AS playoff_receptions,
  coalesce(age, 22 + years_exp,
           CASE position WHEN 'QB' THEN 27 WHEN 'RB' THEN 25 WHEN 'WR' THEN 26 WHEN 'TE' THEN 26 END
  ) AS age)
FROM rolled
"""

# --- player_table: eligible skill players joined to their clean contract ---
PLAYER_TABLE_SQL = f"""
WITH rollup AS ({PLAYER_ROLLUP_SQL}),
contracts_clean AS ({CONTRACTS_CLEAN_SQL}),
aged AS (
  SELECT *,
    CASE WHEN age > 0 AND age <= 23 THEN 'rookie_age' WHEN age > 23 AND age <= 26 THEN 'early_prime'
         WHEN age > 26 AND age <= 29 THEN 'prime' WHEN age > 29 AND age <= 33 THEN 'late_prime'
         WHEN age > 33 AND age <= 99 THEN 'veteran' ELSE 'nan' END AS age_bucket
  FROM rollup
)
SELECT a.*, c.* EXCLUDE (position)
FROM aged a JOIN contracts_clean c ON a.player_id = c.gsis_id
WHERE a.games >= 8 OR c.apy >= 20000000
"""

# --- features: model inputs and market flags of every valued player -------
FEATURES_SQL = f"""
WITH player_table AS ({PLAYER_TABLE_SQL})
SELECT * REPLACE (
    coalesce(age, 26.0) AS age,
    coalesce(guarantee_pct, 0.0) AS guarantee_pct,
    coalesce(CAST(draft_round AS DOUBLE), 8.0) AS draft_round),
  CASE WHEN attempts > 0 THEN completions / attempts ELSE 0.0 END AS completion_pct,
  CASE WHEN attempts > 0 THEN passing_yards / attempts ELSE 0.0 END AS yards_per_attempt,
  CASE WHEN attempts > 0 THEN passing_tds / attempts ELSE 0.0 END AS passing_td_rate,
  CASE WHEN carries > 0 THEN rushing_yards / carries ELSE 0.0 END AS yards_per_carry,
  CASE WHEN targets > 0 THEN receiving_yards / targets ELSE 0.0 END AS yards_per_target,
  CASE WHEN targets > 0 THEN receptions / targets ELSE 0.0 END AS catch_rate,
  made_playoffs / greatest(seasons, 1) AS playoff_rate,
  CASE WHEN playoff_games > 0 THEN (playoff_passing_yards + playoff_rushing_yards
       + playoff_receiving_yards) / playoff_games ELSE 0.0 END AS playoff_yards_per_game,
  CASE WHEN playoff_games > 0 THEN (playoff_passing_tds + playoff_rushing_tds
       + playoff_receiving_tds) / playoff_games ELSE 0.0 END AS playoff_tds_per_game,
  CAST(apy < 8000000 AS INTEGER) AS is_rookie_deal,
  coalesce(inflated_apy, 0.0) AS inflated_apy_ref,
  apy / 1000000.0 AS apy_m,
  CASE position WHEN 'QB' THEN attempts WHEN 'RB' THEN carries ELSE targets END AS volume,
  CAST(apy >= 8000000 AND coalesce(
       CASE position WHEN 'QB' THEN attempts >= 100 WHEN 'RB' THEN carries >= 80
                     WHEN 'WR' THEN targets >= 40 WHEN 'TE' THEN targets >= 30 END,
       false) AS INTEGER) AS is_legit_market
FROM player_table
"""

_VALID_ID = f"coalesce({_strip('gsis_id')} NOT IN ('', 'None', 'nan', 'NaN'), false)"


def _readable(expr: str) -> str:
    return f"regexp_full_match({_strip(expr)}, {_NUM})"


# --- contract feed queries ---------------------------------------------------
LAND_CONTRACT_FEED_SQL = "SELECT * FROM contracts_raw"

CLEAN_CONTRACTS_SQL = CONTRACTS_CLEAN_SQL

_CSV_TEXTS = ("player", "position", "team", "value", "apy", "guaranteed", "player_page", "gsis_id", "date_of_birth", "college", "draft_team")
_CSV_NUMBERS = ("apy_cap_pct", "inflated_value", "inflated_apy", "inflated_guaranteed")
_MISSING = ", ".join(f"'{t}'" for t in ("", *MISSING_TEXTS))
LOAD_CONTRACT_CSV_SQL = "SELECT * REPLACE (" + ", ".join(
    [f"CASE WHEN {c} NOT IN ({_MISSING}) THEN {c} END AS {c}" for c in _CSV_TEXTS]
    + [f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _CSV_NUMBERS]) + ") FROM contracts_raw"

#: One row per contract version: after each year's delivery, the clean contracts of all records so far.
CONTRACT_HISTORY_SQL = f"""
WITH years AS (SELECT DISTINCT year(loaded_at) AS delivery FROM contracts_raw),
versions AS (
  SELECT y.delivery, c.* FROM years y, LATERAL ({CONTRACTS_CLEAN_SQL.replace("FROM contracts_raw", "FROM (SELECT * FROM contracts_raw WHERE year(loaded_at) <= y.delivery)")}) c
), changed AS (
  SELECT * FROM (SELECT *, lag(v) OVER (PARTITION BY gsis_id ORDER BY delivery) AS before
                 FROM (SELECT *, struct_pack(player, position, team, year_signed, years, fa_year, apy, total_value, total_guaranteed,
                              guarantee_pct, draft_round, draft_overall, draft_year, inflated_apy) AS v FROM versions))
  WHERE before IS NULL OR v IS DISTINCT FROM before
)
SELECT * EXCLUDE (delivery, v, before), CAST(delivery AS INTEGER) AS valid_from,
       CAST(lead(delivery) OVER (PARTITION BY gsis_id ORDER BY delivery) AS INTEGER) AS valid_to
FROM changed
"""

CAP_COMMITMENTS_BY_YEAR_SQL = f"""
WITH current AS (
  SELECT otc_id, cols FROM contracts_raw WHERE is_active
  QUALIFY row_number() OVER (PARTITION BY otc_id ORDER BY year_signed DESC NULLS LAST, {_parse('apy')} DESC NULLS LAST, row_no) = 1
), entries AS (
  SELECT otc_id, unnest(cols) AS e FROM current
)
SELECT e.team AS team, e.year AS year, count(DISTINCT otc_id) AS players,
       coalesce(sum(e.cap_number) FILTER (WHERE NOT isnan(e.cap_number)), 0) AS cap_m,
       coalesce(sum(e.base_salary) FILTER (WHERE NOT isnan(e.base_salary)), 0) AS base_salary_m,
       coalesce(sum(e.guaranteed_salary) FILTER (WHERE NOT isnan(e.guaranteed_salary)), 0) AS guaranteed_m,
       count(*) FILTER (WHERE e.cap_number IS NULL OR isnan(e.cap_number)) AS missing_cap
FROM entries WHERE e IS NOT NULL GROUP BY ALL
"""

TOP_CONTRACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY apy DESC, gsis_id) AS INTEGER) AS rank,
       gsis_id, player, position, team, apy, total_guaranteed, guarantee_pct
FROM ({CONTRACTS_CLEAN_SQL}) ORDER BY apy DESC, gsis_id LIMIT 15
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gsis_id) AS INTEGER) AS rank,
       player, position, gsis_id, apy, guarantee_pct, draft_round, year_signed
FROM ({CONTRACTS_CLEAN_SQL}) ORDER BY gsis_id LIMIT 15
"""

CLEANING_FUNNEL_SQL = f"""
WITH t AS (
  SELECT coalesce(position IN ('QB', 'RB', 'WR', 'TE'), false) AS s1,
         coalesce(is_active, false) AS s2,
         coalesce({_parse('apy')} > 0, false) AS s3,
         {_VALID_ID} AS s4,
         {_strip('gsis_id')} AS gid
  FROM contracts_raw
), c AS (
  SELECT count(*) AS raw, count(*) FILTER (WHERE s1) AS skill_position,
         count(*) FILTER (WHERE s1 AND s2) AS active,
         count(*) FILTER (WHERE s1 AND s2 AND s3) AS valid_apy,
         count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4) AS valid_id,
         count(DISTINCT gid) FILTER (WHERE s1 AND s2 AND s3 AND s4) AS one_per_player
  FROM t
)
SELECT * FROM (
  SELECT 'raw' AS stage, 1 AS stage_order, raw AS rows FROM c
  UNION ALL SELECT 'skill_position', 2, skill_position FROM c
  UNION ALL SELECT 'active', 3, active FROM c
  UNION ALL SELECT 'valid_apy', 4, valid_apy FROM c
  UNION ALL SELECT 'valid_id', 5, valid_id FROM c
  UNION ALL SELECT 'one_per_player', 6, one_per_player FROM c)
"""

CONTRACT_FEED_VALIDATION_SQL = f"""
SELECT row_no, gsis_id, position, reason FROM (
  SELECT *, CASE
    WHEN NOT {_VALID_ID} THEN 'bad_gsis_id'
    WHEN apy IS NULL OR NOT {_readable('apy')} THEN 'apy_unreadable'
    WHEN {_parse('apy')} <= 0 THEN 'apy_not_positive'
    WHEN value IS NOT NULL AND NOT {_readable('value')} THEN 'value_unreadable'
    WHEN guaranteed IS NOT NULL AND NOT {_readable('guaranteed')} THEN 'guaranteed_unreadable'
    WHEN coalesce({_parse('guaranteed')} > {_parse('value')}, false) THEN 'guaranteed_over_value'
    WHEN year_signed IS NULL THEN 'missing_year_signed'
    WHEN is_active IS NULL THEN 'missing_is_active'
  END AS reason
  FROM contracts_raw)
WHERE reason IS NOT NULL
"""

TEAM_CAP_EXPOSURE_SQL = f"""
SELECT team, position, count(*) AS players, sum(apy) AS total_apy, max(apy) AS max_apy,
       avg(guarantee_pct) AS avg_guarantee_pct, count(*) FILTER (WHERE apy < 8000000) AS rookie_scale
FROM ({CONTRACTS_CLEAN_SQL}) GROUP BY team, position
"""

CONTRACT_MARKET_BY_YEAR_SQL = f"""
WITH d AS (
  SELECT DISTINCT * EXCLUDE (row_no) FROM contracts_raw
  WHERE coalesce({_parse('apy')} > 0, false)
)
SELECT year_signed, position, count(*) AS contracts, avg({_parse('apy')}) AS avg_apy_m,
       max({_parse('apy')}) AS max_apy_m, count(*) FILTER (WHERE coalesce(is_active, false)) AS active
FROM d GROUP BY year_signed, position
"""

# --- stats and roster feed queries -------------------------------------------
_MISSING_MEASURE = " OR ".join(f"{m} IS NULL OR isnan({m})" for m in MEASURES)
_NEGATIVE = " OR ".join(f"coalesce({c} < 0, false)" for c in (
    "attempts", "completions", "carries", "targets", "receptions", "interceptions",
    "passing_tds", "rushing_tds", "receiving_tds"))

STATS_FEED_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN player_id = '00-0000000' THEN 'placeholder_id'
    WHEN season_type IS NULL OR season_type NOT IN ('REG', 'POST') THEN 'bad_season_type'
    WHEN games IS NULL THEN 'missing_games'
    WHEN games < 0 OR games > 17 THEN 'games_out_of_range'
    WHEN {_MISSING_MEASURE} THEN 'missing_measure'
    WHEN {_NEGATIVE} THEN 'negative_count'
    WHEN coalesce(completions > attempts, false) THEN 'completions_over_attempts'
    WHEN coalesce(receptions > targets, false) THEN 'receptions_over_targets'
  END AS reason
  FROM seasonal_stats)
WHERE reason IS NOT NULL
"""

ROSTER_FEED_VALIDATION_SQL = f"""
SELECT row_no, player_id, season, reason FROM (
  SELECT *, CASE
    WHEN player_name IS NULL OR {_strip('player_name')} = '' THEN 'missing_name'
    WHEN position IS NULL THEN 'missing_position'
    WHEN position <> upper(position) THEN 'position_not_upper'
    WHEN age IS NOT NULL AND NOT regexp_full_match({_strip('age')}, '[0-9]+(\\.[0-9]+)?') THEN 'age_unreadable'
    WHEN age IS NULL THEN 'missing_age'
    WHEN row_no > min(row_no) OVER (PARTITION BY player_id, season) THEN 'repeated_snapshot'
  END AS reason
  FROM rosters)
WHERE reason IS NOT NULL
"""

ROSTER_IDENTITY_SQL = f"""
SELECT player_id, season, player_name, position, {_parse('age')} AS age, draft_number, years_exp
FROM rosters
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY row_no) = 1
"""

LATE_STAT_CORRECTIONS_SQL = """
WITH lines AS (
  SELECT DISTINCT player_id, season, season_type, loaded_at, fantasy_points_ppr AS fp
  FROM seasonal_stats WHERE player_id <> '00-0000000'
), ordered AS (
  SELECT *, row_number() OVER w AS rn_desc, count(*) OVER (PARTITION BY player_id, season, season_type) AS n,
         min(loaded_at) OVER (PARTITION BY player_id, season, season_type) AS first_at,
         lead(fp) OVER w AS prev_fp
  FROM lines
  WINDOW w AS (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC)
)
SELECT player_id, season, season_type, n AS deliveries, first_at AS first_loaded_at,
       loaded_at AS last_loaded_at,
       CASE WHEN n > 1 AND fp IS NOT NULL AND NOT isnan(fp) AND prev_fp IS NOT NULL AND NOT isnan(prev_fp)
            THEN fp - prev_fp END AS fantasy_points_change
FROM ordered
WHERE rn_desc = 1 AND loaded_at > make_timestamptz(season + 1, 3, 1, 0, 0, 0, 'UTC')
"""

# --- player queries -------------------------------------------------------------
_SKILL_SEASONS = f"(SELECT * FROM ({PLAYER_STATS_SQL}) WHERE position IN ('QB', 'RB', 'WR', 'TE'))"

BUILD_PLAYER_STATS_SQL = PLAYER_STATS_SQL
BUILD_PLAYER_TABLE_SQL = PLAYER_TABLE_SQL
BUILD_FEATURES_SQL = FEATURES_SQL
LATEST_SEASON_VALUES_SQL = f"""
SELECT player_id,
{_LATEST}
FROM ({PLAYER_STATS_SQL}) WHERE position IN ('QB', 'RB', 'WR', 'TE') GROUP BY player_id
"""

AGING_CURVE_SQL = f"""
WITH seasons AS (SELECT * FROM ({PLAYER_STATS_SQL}) WHERE position IN ('QB', 'RB', 'WR', 'TE'))
SELECT b.position, CAST(floor(b.age) AS INTEGER) AS age, count(*) AS pairs,
       avg(b.fantasy_points_ppr_pg - a.fantasy_points_ppr_pg) AS avg_change,
       avg(CAST(b.fantasy_points_ppr_pg > a.fantasy_points_ppr_pg AS DOUBLE)) AS share_improved
FROM seasons a JOIN seasons b ON a.player_id = b.player_id AND b.season = a.season + 1
WHERE b.age IS NOT NULL AND a.fantasy_points_ppr_pg IS NOT NULL AND b.fantasy_points_ppr_pg IS NOT NULL
GROUP BY ALL
"""

PRODUCTION_AFTER_SIGNING_SQL = f"""
WITH seasons AS (SELECT player_id, season, fantasy_points_ppr_pg AS pg FROM ({PLAYER_STATS_SQL}) WHERE fantasy_points_ppr_pg IS NOT NULL),
signings AS (
  SELECT {_strip('gsis_id')} AS gsis_id, year_signed, position, {_parse('apy')} * 1000000 AS apy, year_signed + coalesce(years, 1) AS fa_year
  FROM contracts_raw
  WHERE position IN ('QB', 'RB', 'WR', 'TE') AND {_parse('apy')} > 0 AND year_signed IS NOT NULL
    AND {_strip('gsis_id')} NOT IN ('', 'None', 'nan', 'NaN')
  QUALIFY row_number() OVER (PARTITION BY {_strip('gsis_id')}, year_signed ORDER BY {_parse('apy')} DESC, row_no) = 1
), spans AS (
  SELECT *, least(fa_year, coalesce(lead(year_signed) OVER (PARTITION BY gsis_id ORDER BY year_signed), fa_year)) AS until FROM signings
)
SELECT s.gsis_id, year_signed, position, apy, b.season AS before_season, b.pg AS before_pg,
       a.n AS after_seasons, a.pg AS after_pg, a.pg - b.pg AS change
FROM spans s,
     LATERAL (SELECT season, pg FROM seasons WHERE player_id = s.gsis_id AND season < s.year_signed ORDER BY season DESC LIMIT 1) b,
     LATERAL (SELECT count(*) AS n, avg(pg) AS pg FROM seasons WHERE player_id = s.gsis_id AND season >= s.year_signed AND season < s.until) a
WHERE a.n > 0
"""

CAREER_ROLLUP_SQL = f"""
SELECT player_id, count(*) AS seasons,
  coalesce(sum(games), 0) AS career_games,
  coalesce(sum(made_playoffs), 0) AS career_playoffs,
  coalesce(sum(playoff_games), 0) AS career_playoff_games,
  coalesce(sum(playoff_passing_yards), 0) AS career_playoff_passing_yards,
  coalesce(sum(playoff_rushing_yards), 0) AS career_playoff_rushing_yards,
  coalesce(sum(playoff_receiving_yards), 0) AS career_playoff_receiving_yards,
  coalesce(sum(playoff_passing_tds), 0) AS career_playoff_passing_tds,
  coalesce(sum(playoff_rushing_tds), 0) AS career_playoff_rushing_tds,
  coalesce(sum(playoff_receiving_tds), 0) AS career_playoff_receiving_tds,
  coalesce(sum(playoff_receptions), 0) AS career_playoff_receptions,
  max(passing_yards) AS peak_passing_yards, max(passing_tds) AS peak_passing_tds,
  max(rushing_yards) AS peak_rushing_yards, max(rushing_tds) AS peak_rushing_tds,
  max(receiving_yards) AS peak_receiving_yards, max(receiving_tds) AS peak_receiving_tds,
  max(receptions) AS peak_receptions, max(targets) AS peak_targets,
  max(passing_yards_adj) AS peak_passing_yards_adj, max(passing_tds_adj) AS peak_passing_tds_adj,
  max(rushing_yards_adj) AS peak_rushing_yards_adj, max(rushing_tds_adj) AS peak_rushing_tds_adj,
  max(receiving_yards_adj) AS peak_receiving_yards_adj,
  max(receiving_tds_adj) AS peak_receiving_tds_adj, max(receptions_adj) AS peak_receptions_adj,
  max(passing_yards_pg) AS best_passing_yards_pg, max(passing_tds_pg) AS best_passing_tds_pg,
  max(rushing_yards_pg) AS best_rushing_yards_pg, max(rushing_tds_pg) AS best_rushing_tds_pg,
  max(receiving_yards_pg) AS best_receiving_yards_pg,
  max(receiving_tds_pg) AS best_receiving_tds_pg, max(receptions_pg) AS best_receptions_pg,
  avg(passing_yards_pg) AS avg_passing_yards_pg, avg(rushing_yards_pg) AS avg_rushing_yards_pg,
  avg(receiving_yards_pg) AS avg_receiving_yards_pg, avg(receptions_pg) AS avg_receptions_pg,
  avg(games_played_pct) AS avg_games_played_pct, min(games_played_pct) AS min_games_played_pct
FROM {_SKILL_SEASONS} GROUP BY player_id
"""

INJURY_PACE_REPORT_SQL = f"""
SELECT player_id, count(*) AS seasons, count(*) FILTER (WHERE games < 12) AS short_seasons,
       coalesce(sum(fantasy_points_ppr), 0.0) AS fantasy_points,
       coalesce(sum(fantasy_points_ppr_adj), 0.0) AS fantasy_points_adj,
       coalesce(sum(fantasy_points_ppr_adj), 0.0) - coalesce(sum(fantasy_points_ppr), 0.0) AS pace_lift
FROM {_SKILL_SEASONS} GROUP BY player_id
"""

ELIGIBLE_PLAYERS_SQL = f"""
WITH latest AS (
  SELECT player_id, first(games ORDER BY season DESC) FILTER (WHERE games IS NOT NULL) AS games
  FROM {_SKILL_SEASONS} GROUP BY player_id
), j AS (
  SELECT l.player_id, l.games, c.apy AS contract_apy,
         coalesce(l.games >= 8, false) AS g_ok, coalesce(c.apy, 0) >= 20000000 AS p_ok
  FROM latest l LEFT JOIN ({CONTRACTS_CLEAN_SQL}) c ON l.player_id = c.gsis_id
)
SELECT player_id, games, contract_apy,
       CASE WHEN g_ok AND p_ok THEN 'both' WHEN g_ok THEN 'games' ELSE 'contract' END AS rule
FROM j WHERE g_ok OR p_ok
"""

MATCH_REPORT_SQL = f"""
WITH j AS (
  SELECT r.player_id, c.gsis_id,
         coalesce(r.games >= 8, false) OR coalesce(c.apy, 0) >= 20000000 AS keep
  FROM ({PLAYER_ROLLUP_SQL}) r LEFT JOIN ({CONTRACTS_CLEAN_SQL}) c ON r.player_id = c.gsis_id
), a AS (
  SELECT count(*) AS players, count(*) FILTER (WHERE NOT keep) AS removed,
         count(*) FILTER (WHERE keep AND gsis_id IS NOT NULL) AS matched FROM j
)
SELECT players, removed, players - removed AS eligible, matched,
       CASE WHEN players - removed > 0 THEN matched / (players - removed) * 100.0 END AS match_pct
FROM a
"""

UNMATCHED_PLAYERS_SQL = f"""
WITH s AS (SELECT DISTINCT player_id AS id FROM {_SKILL_SEASONS}),
c AS (SELECT DISTINCT gsis_id AS id FROM ({CONTRACTS_CLEAN_SQL}))
SELECT id, 'stats_only' AS side FROM s WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id, 'contract_only' AS side FROM c WHERE id NOT IN (SELECT id FROM s)
"""

PROFILE_COLUMNS_SQL = f"""
WITH t AS ({PLAYER_TABLE_SQL})
SELECT 'age' AS "column", count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls,
       min(age) AS min, max(age) AS max, avg(age) AS mean FROM t
UNION ALL
SELECT 'apy', count(*), count(*) FILTER (WHERE apy IS NULL), min(apy), max(apy), avg(apy) FROM t
UNION ALL
SELECT 'guarantee_pct', count(*), count(*) FILTER (WHERE guarantee_pct IS NULL),
       min(guarantee_pct), max(guarantee_pct), avg(guarantee_pct) FROM t
"""

NAMESAKE_COLLISIONS_SQL = f"""
SELECT player_name, count(DISTINCT player_id) AS players, list_sort(list(DISTINCT player_id)) AS player_ids
FROM ({PLAYER_TABLE_SQL}) WHERE player_name IS NOT NULL
GROUP BY player_name HAVING count(DISTINCT player_id) >= 2
"""

MARKET_DEAL_FLAGS_SQL = f"""
SELECT player_id, position, is_rookie_deal, volume, is_legit_market FROM ({FEATURES_SQL})
"""

POSITION_COUNTS_SQL = f"""
SELECT position, count(*) AS players, count(apy) AS with_apy,
       count(*) FILTER (WHERE is_legit_market = 1) AS market_deals,
       count(*) - count(*) FILTER (WHERE is_legit_market = 1) AS excluded
FROM ({FEATURES_SQL}) GROUP BY position ORDER BY players DESC, position
"""

PRODUCTION_PERCENTILES_SQL = f"""
WITH f AS (SELECT player_id, position, fantasy_points_ppr_adj FROM ({FEATURES_SQL}))
SELECT player_id, position, fantasy_points_ppr_adj,
       CASE WHEN fantasy_points_ppr_adj IS NULL THEN NULL
            WHEN count(fantasy_points_ppr_adj) OVER (PARTITION BY position) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY position, fantasy_points_ppr_adj IS NULL
                               ORDER BY fantasy_points_ppr_adj) - 1)
                 / (count(fantasy_points_ppr_adj) OVER (PARTITION BY position) - 1) END AS pct_rank
FROM f
"""

# --- streamed tables: their final state equals these batch results ------------
STATS_LATEST_LINES_SQL = """
SELECT * FROM seasonal_stats
QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
"""

STATS_CAREER_TOTALS_SQL = """
WITH latest AS (
  SELECT * FROM seasonal_stats
  WHERE season_type = 'REG' AND season BETWEEN 2021 AND 2024
  QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
)
SELECT player_id, count(*) AS seasons, coalesce(sum(games), 0) AS career_games,
       coalesce(sum(CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END), 0.0)
         AS career_fantasy_points
FROM latest GROUP BY player_id
"""
