"""Stage rules on small hand-built feeds (ids and names are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payscope.config import MEASURES
from payscope.operators import contracts as C
from payscope.operators import players as P
from payscope.plans import stages
from payscope.sources.schemas import CONTRACTS_RAW, ROSTERS, SEASONAL_STATS

T0 = dt.datetime(2024, 1, 1)


def stat(pid, season, stype="REG", games=17, loaded=T0, **measures):
    row = {"player_id": pid, "season": season, "season_type": stype, "games": games, "loaded_at": loaded}
    for m in MEASURES:
        row[m] = float(measures.get(m, 0.0))
    return row


def roster(row_no, pid, season, name="Ann Example", pos="WR", age="25", years_exp=3.0):
    return {"row_no": row_no, "season": season, "week": 1, "team": "AAA", "player_id": pid,
            "player_name": name, "position": pos, "depth_chart_position": pos, "age": age,
            "draft_number": 10.0, "years_exp": years_exp}


def contract(row_no, gid, apy="10.0", year=2023, pos="WR", active=True, draft_round=None,
             value="40.0", guaranteed="20.0", years=4):
    return {"row_no": row_no, "player": "Ann Example", "position": pos, "team": "AAA",
            "is_active": active, "year_signed": year, "years": years, "value": value, "apy": apy,
            "guaranteed": guaranteed, "apy_cap_pct": None, "inflated_value": None,
            "inflated_apy": None, "inflated_guaranteed": None, "player_page": None, "otc_id": 1,
            "gsis_id": gid, "date_of_birth": None, "college": None, "draft_year": None,
            "draft_round": draft_round, "draft_overall": None, "draft_team": None, "cols": None,
            "loaded_at": T0}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_current_contract_fills_gaps_from_older_contracts(spark):
    raw = frame(spark, [contract(1, "p1", "10.0", 2024), contract(2, "p1", "9.0", 2024),
                        contract(3, "p1", "30.0", 2021, draft_round=2)], CONTRACTS_RAW)
    row = C.clean_contracts(raw).collect()[0]
    assert (row.year_signed, row.apy, row.draft_round) == (2024, 10_000_000.0, 2)


def test_cleaning_keeps_only_active_positive_apy_and_valid_ids(spark):
    rows = [contract(1, "a", "x"), contract(2, "b", "0"), contract(3, "c", "-1"), contract(4, "d", "0.5"),
            contract(5, " e\t"), contract(6, "nan"), contract(7, None), contract(8, "f", active=None),
            contract(9, "g", pos="LB"), contract(10, "h", years=None, year=2023)]
    got = {r.gsis_id: r for r in C.clean_contracts(frame(spark, rows, CONTRACTS_RAW)).collect()}
    assert sorted(got) == ["d", "e", "h"]
    assert got["h"].years == 1 and got["h"].fa_year == 2024


def test_player_stats_keeps_final_delivery_and_zero_fills_playoffs(spark):
    stats = frame(spark, [
        stat("p1", 2023, games=10, loaded=T0, receiving_yards=100.0),
        stat("p1", 2023, games=10, loaded=T0 + dt.timedelta(days=30), receiving_yards=120.0),
        stat("p2", 2023, "POST", games=2, receiving_yards=50.0),
        stat("p3", 2023, games=17), stat("p3", 2023, "POST", games=2, receiving_yards=40.0),
    ], SEASONAL_STATS)
    rost = frame(spark, [roster(1, "p1", 2023), roster(2, "p2", 2023), roster(3, "p3", 2023)], ROSTERS)
    got = {r.player_id: r for r in stages.build_player_stats(stats, rost).collect()}
    assert sorted(got) == ["p1", "p3"]
    assert got["p1"].receiving_yards == 120.0 and got["p1"].receiving_yards_adj == pytest.approx(204.0)
    assert got["p1"].playoff_games == 0 and got["p1"].made_playoffs == 0
    assert got["p3"].playoff_receiving_yards == 40.0 and got["p3"].made_playoffs == 1


def test_first_roster_snapshot_without_name_drops_the_season(spark):
    stats = frame(spark, [stat("p1", 2023)], SEASONAL_STATS)
    rost = frame(spark, [roster(1, "p1", 2023, name=None), roster(2, "p1", 2023, name="Ann")], ROSTERS)
    assert stages.build_player_stats(stats, rost).count() == 0


def test_latest_values_skip_nulls_and_career_rollup(spark):
    stats = frame(spark, [stat("p1", 2023, games=1, receiving_yards=100.0),
                          stat("p1", 2024, games=10, receiving_yards=500.0)], SEASONAL_STATS)
    rost = frame(spark, [roster(1, "p1", 2023, age="25"), roster(2, "p1", 2024, age="NA")], ROSTERS)
    ps = stages.build_player_stats(stats, rost)
    row = P.latest_and_career(ps).collect()[0]
    assert row.season == 2024 and row.age == 25.0
    assert row.avg_receiving_yards_pg == pytest.approx(75.0)
    assert row.best_receiving_yards_pg == pytest.approx(100.0)
    assert row.peak_receiving_yards_adj == pytest.approx(1700.0)


def test_eligibility_by_games_or_big_contract(spark):
    players = spark.createDataFrame([("a", 8, "WR"), ("b", 7, "WR"), ("c", 7, "WR")],
                                    "player_id string, games int, position string")
    contracts = spark.createDataFrame([("a", 1e6, "TE"), ("b", 20e6, "TE"), ("c", 19.9e6, "TE")],
                                      "gsis_id string, apy double, position string")
    got = {r.player_id: r.position for r in P.eligible_and_matched(players, contracts).collect()}
    assert got == {"a": "WR", "b": "WR"}


def test_age_imputation(spark):
    df = spark.createDataFrame([("a", None, 3.0, "WR"), ("b", None, None, "RB")],
                               "player_id string, age double, years_exp double, position string")
    got = {r.player_id: r.age for r in P.impute_age(df).collect()}
    assert got == {"a": 25.0, "b": 25.0}


def test_market_flags_need_volume_and_non_rookie_pay(spark):
    df = spark.createDataFrame(
        [("a", "QB", 8e6, 100.0), ("b", "QB", 8e6, 99.0), ("c", "QB", 7.99e6, 500.0), ("d", "WR", 9e6, None)],
        "player_id string, position string, apy double, attempts double")
    df = df.withColumns({"carries": F.lit(None).cast("double"), "targets": F.col("attempts"),
                         "is_rookie_deal": (F.col("apy") < 8e6).cast("int")})
    got = {r.player_id: r.is_legit_market for r in P.add_market_flags(df).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 0}
