"""Approximate queries stay within their stated error against exact answers."""

import math
import os

import pytest

from compare import duck
from sample_tables import data_root
from payscope.plans import queries as Q
from payscope.plans.reference_sql import CONTRACTS_CLEAN_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, folder):
    sf = os.path.join(data_root(), folder)
    got = {(r.season, r.season_type): r.players for r in Q.approx_distinct_players_by_season(spark, sf).collect()}
    exact = duck(sf, "SELECT season, season_type, count(DISTINCT player_id) AS n FROM seasonal_stats GROUP BY ALL")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[(r.season, r.season_type)] - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apy_quantiles_within_one_percent_of_rank(spark, folder):
    sf = os.path.join(data_root(), folder)
    clean = duck(sf, CONTRACTS_CLEAN_SQL)
    for r in Q.approx_apy_quantiles(spark, sf).collect():
        values = sorted(clean[clean.position == r.position].apy.tolist())
        n = len(values)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.apy_p25), (0.5, r.apy_p50), (0.75, r.apy_p75), (0.9, r.apy_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
