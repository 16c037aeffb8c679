"""Each named query equals its reference SQL, row for row, on the sample tables."""

import os

import pytest

from compare import assert_same, duck
from sample_tables import data_root
from payscope.plans import queries as Q
from payscope.plans import reference_sql as R
from payscope.streaming.history import contract_history

# (query, reference SQL, key columns, whether row order is part of the result)
CASES = [
    (Q.land_contract_feed, R.LAND_CONTRACT_FEED_SQL, ["row_no"], False),
    (Q.clean_contracts, R.CLEAN_CONTRACTS_SQL, ["gsis_id"], False),
    (Q.load_contract_csv, R.LOAD_CONTRACT_CSV_SQL, ["row_no"], False),
    (Q.cap_commitments_by_year, R.CAP_COMMITMENTS_BY_YEAR_SQL, ["team", "year"], False),
    (Q.build_player_stats, R.BUILD_PLAYER_STATS_SQL, ["player_id", "season"], False),
    (Q.latest_season_values, R.LATEST_SEASON_VALUES_SQL, ["player_id"], False),
    (Q.build_player_table, R.BUILD_PLAYER_TABLE_SQL, ["player_id"], False),
    (Q.build_features, R.BUILD_FEATURES_SQL, ["player_id"], False),
    (Q.aging_curve, R.AGING_CURVE_SQL, ["position", "age"], False),
    (Q.production_after_signing, R.PRODUCTION_AFTER_SIGNING_SQL, ["gsis_id", "year_signed"], False),
    (contract_history, R.CONTRACT_HISTORY_SQL, ["gsis_id", "valid_from"], False),
    (Q.top_contracts, R.TOP_CONTRACTS_SQL, ["rank"], False),
    (Q.preview_rows, R.PREVIEW_ROWS_SQL, ["rank"], False),
    (Q.cleaning_funnel, R.CLEANING_FUNNEL_SQL, ["stage_order"], False),
    (Q.contract_feed_validation, R.CONTRACT_FEED_VALIDATION_SQL, ["row_no"], False),
    (Q.team_cap_exposure, R.TEAM_CAP_EXPOSURE_SQL, ["team", "position"], False),
    (Q.contract_market_by_year, R.CONTRACT_MARKET_BY_YEAR_SQL, ["year_signed", "position"], False),
    (Q.stats_feed_validation, R.STATS_FEED_VALIDATION_SQL,
     ["player_id", "season", "season_type", "loaded_at"], False),
    (Q.roster_feed_validation, R.ROSTER_FEED_VALIDATION_SQL, ["row_no"], False),
    (Q.roster_identity, R.ROSTER_IDENTITY_SQL, ["player_id", "season"], False),
    (Q.late_stat_corrections, R.LATE_STAT_CORRECTIONS_SQL, ["player_id", "season", "season_type"], False),
    (Q.career_rollup, R.CAREER_ROLLUP_SQL, ["player_id"], False),
    (Q.injury_pace_report, R.INJURY_PACE_REPORT_SQL, ["player_id"], False),
    (Q.eligible_players, R.ELIGIBLE_PLAYERS_SQL, ["player_id"], False),
    (Q.match_report, R.MATCH_REPORT_SQL, ["players"], False),
    (Q.unmatched_players, R.UNMATCHED_PLAYERS_SQL, ["id"], False),
    (Q.profile_columns, R.PROFILE_COLUMNS_SQL, ["column"], False),
    (Q.namesake_collisions, R.NAMESAKE_COLLISIONS_SQL, ["player_name"], False),
    (Q.market_deal_flags, R.MARKET_DEAL_FLAGS_SQL, ["player_id"], False),
    (Q.position_counts, R.POSITION_COUNTS_SQL, ["position"], True),
    (Q.production_percentiles, R.PRODUCTION_PERCENTILES_SQL, ["player_id"], False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, key, ordered):
    sf = os.path.join(data_root(), folder)
    got = query(spark, sf)
    expected = duck(sf, sql)
    assert_same(got, expected, key, ordered=ordered)
