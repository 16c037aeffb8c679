"""Analytics over a small valuation frame (players are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from payscope.operators import analytics as A
from payscope.operators import models as M

COLS = ("player_id string, player_name string, position string, archetype string, team string, "
        "age double, games int, attempts double, carries double, targets double, "
        "passing_yards_adj double, rushing_yards_adj double, receiving_yards_adj double, "
        "peak_passing_tds_adj double, peak_rushing_tds_adj double, peak_receiving_tds_adj double, "
        "guarantee_pct double, fa_year int, draft_round double, is_legit_market int, apy_m double, "
        "predicted_apy_m double, delta_m double")


def val(spark, rows):
    full = []
    for pid, name, pos, delta in rows:
        full.append((pid, name, pos, "A1", "AAA", 27.0, 16, 1.0, 2.0, 3.0, 10.0, 20.0, 30.0, 1.0, 2.0,
                     3.0, 0.5, 2026, 2.0, 1, 10.0, 10.0 + delta, delta))
    return spark.createDataFrame(full, COLS)


def test_kpis_count_excluded_overpaid_as_fair(spark):
    df = val(spark, [("1", "W1", "WR", 0.5), ("2", "W2", "WR", -0.7), ("3", "R1", "RB", -5.0),
                     ("4", "Star", "WR", -5.0)])
    row = A.market_kpis(df, excepted_names=["Star"]).collect()[0]
    assert (row.market_players, row.underpaid, row.overpaid, row.fair_value) == (4, 1, 1, 2)


def test_position_boards_keep_excepted_names_and_skip_rb(spark):
    df = val(spark, [("4", "Star", "WR", -5.0), ("3", "R1", "RB", -5.0)])
    got = A.position_leaderboards(df, 10).collect()
    assert [(r.position, r.side, r.player_name) for r in got] == [("WR", "overpaid", "Star")]


def test_leaderboard_ties_break_by_player_id_and_empty_input(spark):
    df = val(spark, [("b", "B", "WR", 1.0), ("a", "A", "WR", 1.0), ("c", "C", "QB", 3.0)])
    got = A.leaderboard(df, "underpaid", 2).collect()
    assert [(r.rank, r.player_id) for r in got] == [(1, "c"), (2, "a")]
    assert A.leaderboard(df.filter(F.lit(False)), "underpaid", 15).count() == 0


def test_histogram_puts_maximum_in_last_bin(spark):
    df = val(spark, [(str(i), f"P{i}", "WR", float(i)) for i in range(36)])
    got = A.gap_histogram(df, 35).collect()
    assert sum(r.players for r in got) == 36
    assert max(r.bin for r in got) == 35 and min(r.bin for r in got) == 1


def test_histogram_of_equal_gaps_is_one_bin(spark):
    got = A.gap_histogram(val(spark, [("1", "A", "WR", 1.0), ("2", "B", "WR", 1.0)]), 35).collect()
    assert [(r.bin, r.players, r.bin_low, r.bin_high) for r in got] == [(1, 2, 1.0, 1.0)]


def test_similar_players_exclude_namesakes_and_cap_at_k(spark):
    rows = [("1", "Sam", "WR", 0.0), ("2", "Sam", "WR", 0.0)] + [
        (str(10 + i), None if i == 0 else f"P{i}", "WR", 0.0) for i in range(8)]
    got = A.similar_players(val(spark, rows), "Sam", 6).collect()
    assert len(got) == 6 and all(r.player_name != "Sam" for r in got)


def test_profile_unknown_name_gives_no_row(spark):
    assert A.player_profile(val(spark, [("1", "A", "WR", 0.0)]), "Nobody").count() == 0


def test_ranked_matches_row_number_across_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), ((F.col("id") * 37) % 101).alias("v"),
                                    F.col("id"))
    from payscope.operators.ranking import ranked
    got = ranked(df, ["g"], [F.col("v").asc()], name="r", method="rank", partitions=9)
    pdf = got.toPandas()
    pdf["expect"] = pdf.groupby("g")["v"].rank(method="min").astype(int)
    assert (pdf["r"] == pdf["expect"]).all()


def test_regression_metrics_definitions(spark):
    rows = [("QB", float(i), float(i) + (1 if i % 2 else -1), i % 5 == 0) for i in range(20)]
    rows += [("TE", 1.0, 2.0, True)]
    df = spark.createDataFrame(rows, "position string, y double, p double, h boolean")
    got = {r.position: r for r in M.regression_metrics(df, "y", "p", "h", 15).collect()}
    assert got["QB"].eval_set == "holdout" and got["QB"].n_eval == 4 and got["QB"].mae == pytest.approx(1.0)
    assert got["TE"].eval_set == "training" and got["TE"].r2 is None


def test_rookie_deal_surplus_sums_only_rookie_scale_rows(spark):
    df = val(spark, [("1", "A", "WR", 2.0), ("2", "B", "WR", -1.0), ("3", "C", "QB", 5.0)])
    df = df.withColumn("is_rookie_deal", F.when(F.col("player_id") == "3", 0).otherwise(1))
    row = A.rookie_deal_surplus(df).collect()[0]
    assert (row.team, row.players, row.surplus_m) == ("AAA", 2, pytest.approx(1.0))
    assert row.total_predicted_m - row.total_apy_m == pytest.approx(1.0)
