"""Feed validation, cleaning funnels, match and profile reports, and stewardship lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.config import MEASURES, ROOKIE_APY_THRESHOLD, SKILL_POSITIONS, UNATTRIBUTED_PLAYER_IDS
from payscope.functions import clean_id, is_valid_id, nan_to_null, parse_number, readable_number, strip_ws
from payscope.operators.contracts import parse_amounts
from payscope.operators.ranking import top_k

COUNT_COLUMNS = ("attempts", "completions", "carries", "targets", "receptions", "interceptions",
                 "passing_tds", "rushing_tds", "receiving_tds")


def first_broken_rule(rules: Sequence[tuple]) -> Column:
    """The name of the first rule whose ``broken`` condition holds, else null.
    A rule whose condition is null (unknown) does not count as broken."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def stats_rules(unattributed_ids: Sequence[str] = UNATTRIBUTED_PLAYER_IDS) -> list:
    return [
        ("placeholder_id", F.col("player_id").isin(*unattributed_ids)),
        ("bad_season_type", ~F.col("season_type").isin("REG", "POST") | F.col("season_type").isNull()),
        ("missing_games", F.col("games").isNull()),
        ("games_out_of_range", (F.col("games") < 0) | (F.col("games") > 17)),
        ("missing_measure", F.greatest(*[_missing(m) for m in MEASURES])),
        ("negative_count", F.greatest(*[F.col(c) < 0 for c in COUNT_COLUMNS])),
        ("completions_over_attempts", F.col("completions") > F.col("attempts")),
        ("receptions_over_targets", F.col("receptions") > F.col("targets")),
    ]


def tag_stat_lines(stats: DataFrame) -> DataFrame:
    """Every delivered stat line with ``reason``: its first broken rule, or null."""
    return stats.withColumn("reason", first_broken_rule(stats_rules()))


def contract_rules() -> list:
    apy_ok = readable_number("apy")
    val_ok = readable_number("value")
    gua_ok = readable_number("guaranteed")
    return [
        ("bad_gsis_id", ~is_valid_id("gsis_id")),
        ("apy_unreadable", F.col("apy").isNull() | ~apy_ok),
        ("apy_not_positive", parse_number("apy") <= 0),
        ("value_unreadable", F.col("value").isNotNull() & ~val_ok),
        ("guaranteed_unreadable", F.col("guaranteed").isNotNull() & ~gua_ok),
        ("guaranteed_over_value", parse_number("guaranteed") > parse_number("value")),
        ("missing_year_signed", F.col("year_signed").isNull()),
        ("missing_is_active", F.col("is_active").isNull()),
    ]


def tag_contract_records(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", first_broken_rule(contract_rules()))


def tag_roster_rows(rosters: DataFrame) -> DataFrame:
    """Roster rows with their first broken rule. A repeated snapshot is a row
    whose (player, season) has a row with a lower ``row_no``; the first row
    per key comes from an aggregation joined back, which Spark can split when
    one key is hot."""
    first = rosters.groupBy("player_id", "season").agg(F.min("row_no").alias("_first_row"))
    df = rosters.join(first, ["player_id", "season"], "left")
    age = strip_ws(F.col("age").cast("string"))
    rules = [
        ("missing_name", F.col("player_name").isNull() | (strip_ws("player_name") == "")),
        ("missing_position", F.col("position").isNull()),
        ("position_not_upper", F.col("position") != F.upper(F.col("position"))),
        ("age_unreadable", F.col("age").isNotNull() & ~age.rlike(r"^[0-9]+(\.[0-9]+)?$")),
        ("missing_age", F.col("age").isNull()),
        ("repeated_snapshot", F.col("row_no") > F.col("_first_row")),
    ]
    return df.withColumn("reason", first_broken_rule(rules)).drop("_first_row")


def split_by_reason(tagged: DataFrame) -> tuple:
    """(quarantined rows with ``reason``, passing rows without it)."""
    return (tagged.filter(F.col("reason").isNotNull()),
            tagged.filter(F.col("reason").isNull()).drop("reason"))


# --- contract reports ---------------------------------------------------------

def _stage_rows(agg: DataFrame, stages: Sequence[str]) -> DataFrame:
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i).alias("stage_order"), F.col(s).cast("long").alias("rows"))
        for i, s in enumerate(stages, start=1)])))


def cleaning_funnel(raw: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Records left after each cleaning step, computed in one pass."""
    df = parse_amounts(raw.select("position", "is_active", "apy", "value", "guaranteed", "gsis_id"))
    skill = F.coalesce(F.col("position").isin(*positions), F.lit(False))
    active = skill & F.coalesce(F.col("is_active"), F.lit(False))
    valid_apy = active & F.coalesce(F.col("apy_m") > 0, F.lit(False))
    valid_id = valid_apy & is_valid_id("gsis_id")
    agg = df.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(skill).alias("skill_position"),
        F.count_if(active).alias("active"),
        F.count_if(valid_apy).alias("valid_apy"),
        F.count_if(valid_id).alias("valid_id"),
        F.count_distinct(F.when(valid_id, clean_id("gsis_id"))).alias("one_per_player"))
    return _stage_rows(agg, ["raw", "skill_position", "active", "valid_apy", "valid_id", "one_per_player"])


def top_contracts(clean: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("apy").desc(), F.col("gsis_id").asc()]
    return top_k(clean, order, k).select("rank", "gsis_id", "player", "position", "team", "apy",
                                        "total_guaranteed", "guarantee_pct")


def preview_rows(clean: DataFrame, k: int = 15) -> DataFrame:
    return top_k(clean, [F.col("gsis_id").asc()], k).select(
        "rank", "player", "position", "gsis_id", "apy", "guarantee_pct", "draft_round", "year_signed")


def team_cap_exposure(clean: DataFrame, rookie_apy: float = ROOKIE_APY_THRESHOLD) -> DataFrame:
    return (clean.groupBy("team", "position")
            .agg(F.count(F.lit(1)).alias("players"), F.sum("apy").alias("total_apy"),
                 F.max("apy").alias("max_apy"), F.avg("guarantee_pct").alias("avg_guarantee_pct"),
                 F.count_if(F.col("apy") < rookie_apy).alias("rookie_scale")))


def cap_commitments_by_year(raw: DataFrame) -> DataFrame:
    """Salary cap that each team has committed per season, from the schedules of
    the current contracts of all positions. Each player counts with one record:
    the latest signed, then the best paid, then the first delivered."""
    order = F.struct(F.col("year_signed").isNotNull(), "year_signed", parse_number("apy").isNotNull(), parse_number("apy"), -F.col("row_no"))
    current = raw.filter("is_active").groupBy("otc_id").agg(F.max_by("cols", order).alias("cols"))
    entries = current.select("otc_id", F.explode("cols").alias("entry")).filter("entry is not null").select("otc_id", "entry.*")

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0))

    return entries.groupBy("team", "year").agg(
        F.count_distinct("otc_id").alias("players"), total("cap_number").alias("cap_m"), total("base_salary").alias("base_salary_m"),
        total("guaranteed_salary").alias("guaranteed_m"), F.count_if(nan_to_null("cap_number").isNull()).alias("missing_cap"))


def contract_market_by_year(raw: DataFrame) -> DataFrame:
    """Deals per signing year and position, counting records delivered twice once."""
    apy = parse_number("apy")
    df = raw.filter(F.coalesce(apy > 0, F.lit(False)))
    df = df.dropDuplicates([c for c in raw.columns if c != "row_no"])
    return (df.withColumn("apy_m", parse_number("apy"))
            .groupBy("year_signed", "position")
            .agg(F.count(F.lit(1)).alias("contracts"), F.avg("apy_m").alias("avg_apy_m"),
                 F.max("apy_m").alias("max_apy_m"),
                 F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active")))


def approx_apy_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of APY per position from a mergeable
    quantile sketch (rank error at most n / accuracy)."""
    q = F.percentile_approx("apy", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (clean.groupBy("position").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("position", "n", *[F.col("_q")[i].alias(n) for i, n in
                                       enumerate(["apy_p25", "apy_p50", "apy_p75", "apy_p90"])]))


# --- stats reports ------------------------------------------------------------

def late_stat_corrections(stats: DataFrame, unattributed_ids: Sequence[str] = UNATTRIBUTED_PLAYER_IDS) -> DataFrame:
    """Keys whose final line arrived after March 1 of the following year, with
    delivery counts and the fantasy-point change of the final correction.

    Lines are first collapsed to one per (key, loaded_at); the latest and the
    one before it are found by aggregations and one join, so a key with many
    deliveries is combined map-side rather than sorted in one task.
    """
    keys = ["player_id", "season", "season_type"]
    lines = (stats.filter(~F.col("player_id").isin(*unattributed_ids))
             .groupBy(*keys, "loaded_at").agg(F.first("fantasy_points_ppr").alias("fp")))
    summary = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("fp", "loaded_at").alias("_last_fp"))
    cutoff = F.make_timestamp(F.col("season") + 1, F.lit(3), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = summary.filter(F.col("last_loaded_at") > cutoff)
    prev = (lines.join(late.select(*keys, "last_loaded_at"), keys)
            .filter(F.col("loaded_at") < F.col("last_loaded_at"))
            .groupBy(*keys).agg(F.max_by("fp", "loaded_at").alias("_prev_fp"),
                                F.max("loaded_at").alias("_prev_at")))
    out = late.join(prev, keys, "left")
    change = F.when(_usable("_last_fp") & _usable("_prev_fp") & F.col("_prev_at").isNotNull(),
                    F.col("_last_fp") - F.col("_prev_fp"))
    return out.select(*keys, "deliveries", "first_loaded_at", "last_loaded_at",
                      change.alias("fantasy_points_change"))


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def approx_distinct_players_by_season(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (stats.groupBy("season", "season_type")
            .agg(F.approx_count_distinct("player_id", rsd).alias("players")))


# --- player reports -----------------------------------------------------------

def eligible_players(latest: DataFrame, clean: DataFrame, min_games: int = 8,
                     big_apy: float = 20_000_000) -> DataFrame:
    """Players passing eligibility, with which test passed."""
    c = clean.select(F.col("gsis_id"), F.col("apy").alias("contract_apy"))
    j = latest.select("player_id", "games").join(c, F.col("player_id") == F.col("gsis_id"), "left")
    games_ok = F.coalesce(F.col("games") >= min_games, F.lit(False))
    pay_ok = F.coalesce(F.col("contract_apy"), F.lit(0.0)) >= big_apy
    rule = (F.when(games_ok & pay_ok, "both").when(games_ok, "games").when(pay_ok, "contract"))
    return (j.withColumn("rule", rule).filter(F.col("rule").isNotNull())
            .select("player_id", "games", "contract_apy", "rule"))


def match_report(players: DataFrame, clean: DataFrame, min_games: int = 8,
                 big_apy: float = 20_000_000) -> DataFrame:
    """Players before eligibility, removed, eligible, matched and match percent."""
    c = clean.select("gsis_id", "apy")
    j = players.select("player_id", "games").join(c, F.col("player_id") == F.col("gsis_id"), "left")
    keep = (F.coalesce(F.col("games") >= min_games, F.lit(False))
            | (F.coalesce(F.col("apy"), F.lit(0.0)) >= big_apy))
    agg = j.agg(F.count(F.lit(1)).alias("players"),
                F.count_if(~keep).alias("removed"),
                F.count_if(keep & F.col("gsis_id").isNotNull()).alias("matched"))
    eligible = F.col("players") - F.col("removed")
    return agg.select("players", "removed", eligible.alias("eligible"), "matched",
                      F.when(eligible > 0, F.col("matched") / eligible * 100.0).alias("match_pct"))


def profile_columns(df: DataFrame, columns: Sequence[str] = ("age", "apy", "guarantee_pct")) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    agg = df.agg(*aggs)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"))
        for c in columns])))


def position_counts(features: DataFrame) -> DataFrame:
    return (features.groupBy("position")
            .agg(F.count(F.lit(1)).alias("players"), F.count("apy").alias("with_apy"),
                 F.count_if(F.col("is_legit_market") == 1).alias("market_deals"))
            .withColumn("excluded", F.col("players") - F.col("market_deals"))
            .orderBy(F.col("players").desc(), F.col("position").asc()))


def namesake_collisions(players: DataFrame) -> DataFrame:
    """Names held by two or more player ids. The id list is the output itself;
    rows are first reduced to distinct (name, id) pairs."""
    pairs = players.select("player_name", "player_id").filter(F.col("player_name").isNotNull()).distinct()
    return (pairs.groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("player_id")).alias("player_ids"))
            .filter(F.col("players") >= 2))


def unmatched_players(player_stats: DataFrame, clean: DataFrame,
                      positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    s = player_stats.filter(F.col("position").isin(*positions)).select(F.col("player_id").alias("id")).distinct()
    c = clean.select(F.col("gsis_id").alias("id")).distinct()
    stats_only = s.join(c, "id", "left_anti").withColumn("side", F.lit("stats_only"))
    contract_only = c.join(s, "id", "left_anti").withColumn("side", F.lit("contract_only"))
    return stats_only.unionByName(contract_only)


def injury_pace_report(player_seasons: DataFrame, short: int = 12) -> DataFrame:
    fp = F.coalesce(F.sum("fantasy_points_ppr"), F.lit(0.0))
    fpa = F.coalesce(F.sum("fantasy_points_ppr_adj"), F.lit(0.0))
    return (player_seasons.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("seasons"),
                 F.count_if(F.col("games") < short).alias("short_seasons"),
                 fp.alias("fantasy_points"), fpa.alias("fantasy_points_adj"))
            .withColumn("pace_lift", F.col("fantasy_points_adj") - F.col("fantasy_points")))


def market_deal_flags(features: DataFrame) -> DataFrame:
    return features.select("player_id", "position", "is_rookie_deal", "volume", "is_legit_market")
