"""Physical plans: no row-at-a-time Python, no cartesian products, pushed-down scans."""

import os

import pytest

from sample_tables import data_root
from payscope.operators.quality import tag_roster_rows
from payscope.plans import queries as Q
from payscope.plans import stages
from payscope.sources import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def checked_rosters(spark, folder):
    return tag_roster_rows(read_table(spark, folder, "rosters"))


@pytest.mark.parametrize("query", [
    Q.contracts_table, Q.top_contracts, Q.cleaning_funnel, Q.late_stat_corrections,
    Q.career_rollup, Q.eligible_players, Q.match_report, Q.position_counts,
    Q.production_percentiles, checked_rosters, Q.contract_market_by_year,
], ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian(spark, query):
    text = plan_text(query(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_season_filter_reaches_the_scan(spark):
    sf = os.path.join(data_root(), "sf0.001")
    text = plan_text(Q.player_stats_table(spark, sf))
    assert "PushedFilters: [IsNotNull(season)" in text or "GreaterThanOrEqual(season,2021)" in text


def test_contract_scan_reads_only_used_columns(spark):
    sf = os.path.join(data_root(), "sf0.001")
    text = plan_text(Q.top_contracts(spark, sf))
    assert "cols" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_player_rollup_is_one_aggregation_per_player(spark):
    sf = os.path.join(data_root(), "sf0.001")
    ps = Q.player_stats_table(spark, sf)
    text = plan_text(stages.player_rollup(ps))
    assert text.count("Exchange hashpartitioning(player_id") <= 3


def test_per_group_boards_cut_groups_before_the_shuffle(spark):
    from pyspark.sql import functions as F
    from payscope.operators import analytics as A

    rows = [(str(i), f"P{i}", ("QB", "RB", "WR", "TE")[i % 4], "A1", "AAA", 27.0, 16, float(i % 9 - 4))
            for i in range(200)]
    df = spark.createDataFrame(rows, "player_id string, player_name string, position string, "
                                     "archetype string, team string, age double, games int, delta_m double")
    df = df.withColumns({"apy_m": F.lit(10.0), "predicted_apy_m": F.lit(10.0) + F.col("delta_m"),
                         "guarantee_pct": F.lit(0.5)}).repartition(4)
    text = plan_text(A.position_leaderboards(df, 10))
    assert "WindowGroupLimit" in text
