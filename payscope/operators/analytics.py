"""Questions asked of a valuation: scopes, facets, KPIs, boards, cards and breakdowns.

Every function takes a valuation DataFrame with one row per player and the
columns ``player_id``, ``player_name``, ``position``, ``archetype``, ``team``,
``age``, ``apy_m``, ``predicted_apy_m``, ``delta_m`` and the market flags
(the output of the valuation job), and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.config import (
    ALL_TEAMS, OVERPAID_EXCLUDED_POSITIONS, OVERPAID_MAX_M, SKILL_POSITIONS, UNDERPAID_MIN_M,
    VERDICT_BAND_M,
)
from payscope.functions import fixed_text, gap_text, money_text, percent_text, verdict, whole_text
from payscope.operators.ranking import ranked, top_k, top_k_per_group

BOARD_COLUMNS = ("player_id", "player_name", "position", "team", "archetype", "age", "games",
                 "apy_m", "predicted_apy_m", "delta_m", "guarantee_pct")


# --- gap, verdict and scope -------------------------------------------------

def add_value_gap(df: DataFrame) -> DataFrame:
    """``delta_m`` (predicted minus actual, $M; positive is underpaid) and
    ``delta_pct`` (gap as a percent of actual pay)."""
    delta = F.col("predicted_apy_m") - F.col("apy_m")
    return df.withColumns({
        "delta_m": delta,
        "delta_pct": F.try_divide(delta, F.col("apy_m")) * 100.0,
    })


def value_gap(df: DataFrame) -> DataFrame:
    """Actual and predicted pay in dollars with the gap in $M and percent."""
    g = add_value_gap(df)
    return g.select("player_id",
                    (F.col("apy_m") * 1_000_000.0).alias("apy"),
                    (F.col("predicted_apy_m") * 1_000_000.0).alias("predicted_apy"),
                    "delta_m", "delta_pct")


def verdict_labels(df: DataFrame, band: float = VERDICT_BAND_M) -> DataFrame:
    return df.select("player_id", "delta_m", verdict("delta_m", band).alias("verdict"))


def market_scope(df: DataFrame, include_all: bool = False) -> DataFrame:
    """Legitimate market deals (or, without market flags, non-rookie deals);
    ``include_all`` keeps every row, for overview questions."""
    if include_all:
        return df
    if "is_legit_market" in df.columns:
        return df.filter(F.col("is_legit_market") == 1)
    return df.filter(F.col("is_rookie_deal") == 0)


def facet_filter(df: DataFrame, positions: Sequence[str] = (), team: str = ALL_TEAMS,
                 age_range: tuple | None = None, archetypes: Sequence[str] = (),
                 apy_range: tuple | None = None) -> DataFrame:
    """AND of the five dashboard facets; an unset facet (empty list, all teams,
    no range) adds no filter at all, so its nulls pass. Ranges are inclusive."""
    cond = F.lit(True)
    if positions:
        cond = cond & F.col("position").isin(*positions)
    if team and team.lower() != ALL_TEAMS:
        cond = cond & (F.col("team") == team)
    if age_range is not None:
        cond = cond & F.col("age").between(*age_range)
    if archetypes:
        cond = cond & F.col("archetype").isin(*archetypes)
    if apy_range is not None:
        cond = cond & F.col("apy_m").between(*apy_range)
    return df.filter(F.coalesce(cond, F.lit(False)))


def is_underpaid(threshold: float = UNDERPAID_MIN_M) -> Column:
    return F.coalesce(F.col("delta_m") >= threshold, F.lit(False))


def is_overpaid(threshold: float = OVERPAID_MAX_M,
                excluded_positions: Sequence[str] = OVERPAID_EXCLUDED_POSITIONS,
                excepted_names: Sequence[str] = ()) -> Column:
    """Gap at or below ``threshold``, position not excluded, name not excepted
    (a missing name is never excepted)."""
    cond = F.col("delta_m") <= threshold
    if excluded_positions:
        cond = cond & F.coalesce(~F.col("position").isin(*excluded_positions), F.lit(True))
    if excepted_names:
        cond = cond & F.coalesce(~F.col("player_name").isin(*excepted_names), F.lit(True))
    return F.coalesce(cond, F.lit(False))


def mispriced(df: DataFrame, excepted_names: Sequence[str] = (),
              underpaid_min: float = UNDERPAID_MIN_M, overpaid_max: float = OVERPAID_MAX_M,
              excluded_positions: Sequence[str] = OVERPAID_EXCLUDED_POSITIONS) -> DataFrame:
    """Rows that are underpaid or overpaid by the dashboard thresholds, with ``side``."""
    side = (F.when(is_underpaid(underpaid_min), F.lit("underpaid"))
            .when(is_overpaid(overpaid_max, excluded_positions, excepted_names), F.lit("overpaid")))
    return (df.withColumn("side", side).filter(F.col("side").isNotNull()))


def market_kpis(df: DataFrame, excepted_names: Sequence[str] = ()) -> DataFrame:
    """Market players, underpaid, overpaid, fair value (the remainder) and mean gap."""
    under = F.count_if(is_underpaid())
    over = F.count_if(is_overpaid(excepted_names=excepted_names))
    return df.agg(
        F.count(F.lit(1)).alias("market_players"),
        under.alias("underpaid"),
        over.alias("overpaid"),
        (F.count(F.lit(1)) - under - over).alias("fair_value"),
        F.avg("delta_m").alias("avg_gap"),
    )


# --- breakdowns -------------------------------------------------------------

def gap_by_position(df: DataFrame) -> DataFrame:
    return (df.groupBy("position")
            .agg(F.avg("delta_m").alias("avg_delta"), F.count("player_name").alias("n"))
            .orderBy(F.col("avg_delta").desc(), F.col("position").asc()))


def gap_pivot(df: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Mean gap with archetypes as rows and positions as columns (null when empty)."""
    return (df.filter(F.col("archetype").isNotNull())
            .groupBy("archetype").pivot("position", list(positions)).avg("delta_m"))


def with_verdict(df: DataFrame, band: float = VERDICT_BAND_M) -> DataFrame:
    return df.withColumn("verdict", verdict("delta_m", band))


def gap_histogram(df: DataFrame, bins: int = 35, band: float = VERDICT_BAND_M) -> DataFrame:
    """Counts per equal-width gap bin and verdict. The bounds are scalar
    subqueries, so the plan stays lazy and nothing is cross-joined."""
    d = df.filter(F.col("delta_m").isNotNull())
    lo = d.select(F.min("delta_m")).scalar()
    hi = d.select(F.max("delta_m")).scalar()
    width = (hi - lo) / float(bins)
    raw_bin = F.when(width == 0, F.lit(1)).otherwise(
        F.floor(F.try_divide(F.col("delta_m") - lo, width)) + 1)
    b = F.least(raw_bin, F.lit(bins)).cast("int")
    return (with_verdict(d, band).withColumn("bin", b)
            .groupBy("bin", "verdict").agg(F.count(F.lit(1)).alias("players"))
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                    (lo + F.col("bin") * width).alias("bin_high"), "verdict", "players"))


def archetype_breakdown(df: DataFrame, position: str) -> DataFrame:
    return (df.filter(F.col("position") == position).groupBy("archetype")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("apy_m").alias("avg_apy"),
                 F.avg("predicted_apy_m").alias("avg_predicted"), F.avg("delta_m").alias("avg_delta"),
                 F.avg("age").alias("avg_age"), F.avg("guarantee_pct").alias("avg_guarantee"))
            .orderBy(F.col("avg_apy").desc(), F.col("archetype").asc()))


def archetype_profile(df: DataFrame) -> DataFrame:
    return (df.groupBy("position", "archetype")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("apy_m").alias("avg_apy"),
                 F.avg("age").alias("avg_age"),
                 F.min_by("player_name", "player_id").alias("example")))


def gap_by_team(df: DataFrame) -> DataFrame:
    return (df.groupBy("team")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("delta_m").alias("avg_delta"),
                 F.count_if(is_underpaid()).alias("underpaid"),
                 F.count_if(is_overpaid()).alias("overpaid"),
                 F.sum("apy_m").alias("total_apy_m"),
                 F.sum("predicted_apy_m").alias("total_predicted_m")))


def _pay_breakdown(df: DataFrame, keys: Sequence) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("players"), F.avg("apy_m").alias("avg_apy_m"),
                 F.avg("delta_m").alias("avg_delta"),
                 (F.count_if(is_underpaid()) / F.count(F.lit(1))).alias("share_underpaid")))


def gap_by_age_bucket(df: DataFrame) -> DataFrame:
    return _pay_breakdown(df, ["position", "age_bucket"])


def draft_round_value(df: DataFrame) -> DataFrame:
    return _pay_breakdown(df.withColumn("draft_round", F.col("draft_round").cast("int")),
                          ["position", "draft_round"])


def rookie_deal_surplus(df: DataFrame) -> DataFrame:
    """Value teams get from rookie-scale deals, which the market boards leave
    out: per team (a missing team is its own group), the rookie-scale players,
    their total actual and predicted pay ($M), the surplus (predicted minus
    actual) and the mean gap."""
    return (df.filter(F.col("is_rookie_deal") == 1).groupBy("team")
            .agg(F.count(F.lit(1)).alias("players"), F.sum("apy_m").alias("total_apy_m"),
                 F.sum("predicted_apy_m").alias("total_predicted_m"),
                 F.sum("delta_m").alias("surplus_m"), F.avg("delta_m").alias("avg_delta")))


def guarantee_band(share: Column) -> Column:
    return (F.when(share < 0.25, "low").when(share < 0.5, "mid")
            .when(share < 0.75, "high").when(share >= 0.75, "top"))


def guarantee_band_gap(df: DataFrame) -> DataFrame:
    return (df.withColumn("band", guarantee_band(F.col("guarantee_pct")))
            .groupBy("position", "band")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("delta_m").alias("avg_delta"),
                 F.avg("apy_m").alias("avg_apy_m")))


# --- leaderboards -------------------------------------------------------------

def _order(side: str) -> list:
    if side == "underpaid":
        return [F.col("delta_m").desc(), F.col("player_id").asc()]
    return [F.col("delta_m").asc(), F.col("player_id").asc()]


def leaderboard(df: DataFrame, side: str, k: int = 15, excepted_names: Sequence[str] = ()) -> DataFrame:
    """The k most underpaid (largest gaps) or overpaid (smallest gaps) rows that
    pass the dashboard thresholds, ranked 1..k; ties by player id."""
    rows = mispriced(df, excepted_names).filter(F.col("side") == side)
    return top_k(rows, _order(side), k).select("rank", *BOARD_COLUMNS)


def position_leaderboards(df: DataFrame, k: int = 10,
                          excluded_positions: Sequence[str] = OVERPAID_EXCLUDED_POSITIONS) -> DataFrame:
    """Per position, the k most underpaid and k most overpaid rows (no
    overpaid board for excluded positions; excepted names are kept)."""
    cols = ["position", "side", "rank"] + [c for c in BOARD_COLUMNS if c != "position"]
    under = top_k_per_group(df.filter(is_underpaid()), ["position"], _order("underpaid"), k)
    over = top_k_per_group(df.filter(is_overpaid(excluded_positions=excluded_positions)),
                           ["position"], _order("overpaid"), k)
    return (under.withColumn("side", F.lit("underpaid")).select(*cols)
            .unionByName(over.withColumn("side", F.lit("overpaid")).select(*cols)))


def batch_report_leaderboards(df: DataFrame, k_all: int = 15, k_position: int = 5) -> DataFrame:
    """Largest and smallest gaps with no thresholds: board ``all`` with k_all
    per side, and one board per position with k_position per side."""
    cols = ["board", "side", "rank"] + list(BOARD_COLUMNS)
    parts = []
    for side in ("underpaid", "overpaid"):
        overall = top_k(df, _order(side), k_all).withColumns(
            {"board": F.lit("all"), "side": F.lit(side)})
        per_pos = top_k_per_group(df, ["position"], _order(side), k_position).withColumns(
            {"board": F.col("position"), "side": F.lit(side)})
        parts += [overall.select(*cols), per_pos.select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_table(board: DataFrame) -> DataFrame:
    """Export-ready leaderboard: display texts for money, gap, percent and ages."""
    return board.select(
        "rank",
        F.col("player_name").alias("player"), F.col("position").alias("pos"), "team",
        whole_text("age").alias("age"), whole_text("games").alias("games"), "archetype",
        money_text("apy_m").alias("actual_apy"), money_text("predicted_apy_m").alias("predicted_apy"),
        gap_text("delta_m").alias("delta"), percent_text("guarantee_pct").alias("guarantee"))


# --- player cards and peers ---------------------------------------------------

def _by_position(pos: Column, qb: str, rb: str, other: str) -> Column:
    return F.when(pos == "QB", F.col(qb)).when(pos == "RB", F.col(rb)).otherwise(F.col(other))


def card_columns(band: float = VERDICT_BAND_M) -> list:
    pos = F.col("position")
    draft = F.when(F.col("draft_round") < 8,
                   F.concat(F.lit("Round "), fixed_text(F.col("draft_round").cast("double"), 0))
                   ).otherwise(F.lit("Undrafted"))
    return [
        "player_id", "player_name", "position", "team", "age", "archetype",
        verdict("delta_m", band).alias("verdict"), gap_text("delta_m").alias("gap_text"),
        "apy_m", "predicted_apy_m", "guarantee_pct", "fa_year", draft.alias("draft_text"),
        _by_position(pos, "attempts", "carries", "targets").cast("double").alias("volume"),
        _by_position(pos, "passing_yards_adj", "rushing_yards_adj", "receiving_yards_adj").alias("yards_adj"),
        _by_position(pos, "peak_passing_tds_adj", "peak_rushing_tds_adj",
                     "peak_receiving_tds_adj").alias("peak_tds_adj"),
    ]


def lookup_player(df: DataFrame, name: str) -> DataFrame:
    """The row shown for a name: exact-text match, lowest player id wins."""
    return df.filter(F.col("player_name") == name).orderBy("player_id").limit(1)


def player_profile(df: DataFrame, name: str) -> DataFrame:
    return lookup_player(df, name).select(*card_columns())


def compare_players(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One card per name, with ``slot`` for its place in the list."""
    out = None
    for slot, name in enumerate(names, start=1):
        card = player_profile(df, name).select(F.lit(slot).alias("slot"), "*")
        out = card if out is None else out.unionByName(card)
    return out


def similar_players(df: DataFrame, name: str, k: int = 6) -> DataFrame:
    """The k best-paid other players of the subject's position and archetype.
    The subject is one row, so it is broadcast; peers are cut to k by a top-k."""
    subject = (lookup_player(df, name).filter(F.col("archetype").isNotNull())
               .select(F.col("position").alias("_pos"), F.col("archetype").alias("_arch")))
    peers = (df.join(F.broadcast(subject),
                     (F.col("position") == F.col("_pos")) & (F.col("archetype") == F.col("_arch")))
             .filter(F.coalesce(F.col("player_name") != name, F.lit(True))))
    order = [F.col("apy_m").desc(), F.col("player_id").asc()]
    return top_k(peers, order, k).select("rank", "player_id", "player_name", "apy_m",
                                         "predicted_apy_m", "delta_m", "age")


def value_points(df: DataFrame) -> DataFrame:
    """Chart points with a shared axis bound (greatest of both pay maxima, plus 2)."""
    bound = F.greatest(df.select(F.max("apy_m")).scalar(),
                       df.select(F.max("predicted_apy_m")).scalar()) + 2.0
    return df.select("player_id", "position", "age", "apy_m", "predicted_apy_m",
                     "guarantee_pct", "delta_m", bound.alias("axis_max"))


def facet_domains(df: DataFrame) -> DataFrame:
    """Distinct non-null teams, archetypes and names, plus age and pay bounds."""
    texts = (df.select(F.inline(F.array(
        F.struct(F.lit("team").alias("facet"), F.col("team").alias("text_value")),
        F.struct(F.lit("archetype").alias("facet"), F.col("archetype").alias("text_value")),
        F.struct(F.lit("player_name").alias("facet"), F.col("player_name").alias("text_value")))))
        .filter(F.col("text_value").isNotNull()).distinct()
        .withColumn("num_value", F.lit(None).cast("double")))
    bounds = df.agg(
        F.min("age").cast("long").cast("double").alias("age_min"),
        F.max("age").cast("long").cast("double").alias("age_max"),
        F.min("apy_m").alias("apy_min"), F.max("apy_m").alias("apy_max"))
    nums = bounds.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.lit(None).cast("string").alias("text_value"),
                 F.col(c).alias("num_value"))
        for c in ("age_min", "age_max", "apy_min", "apy_max")])))
    return texts.unionByName(nums)


def free_agent_class(df: DataFrame, year: int) -> DataFrame:
    """Every player whose contract ends in ``year``, ranked by predicted pay."""
    rows = df.filter(F.col("fa_year") == year)
    r = ranked(rows, [], [F.col("predicted_apy_m").desc(), F.col("player_id").asc()])
    return r.select("rank", "player_id", "player_name", "position", "team", "age", "apy_m",
                    "predicted_apy_m", "delta_m", "is_legit_market")


def production_percentiles(df: DataFrame, value_col: str = "fantasy_points_ppr_adj") -> DataFrame:
    """Percent rank of a production measure within each position:
    (rank - 1) / (n - 1) with ties sharing the lowest rank, 0 for a
    single value, null for a missing value."""
    present = df.filter(F.col(value_col).isNotNull())
    r = ranked(present, ["position"], [F.col(value_col).asc()], name="_r", method="rank")
    counts = present.groupBy("position").agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(F.broadcast(counts), "position")
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_r") - 1) / (F.col("_n") - 1))
    scored = r.select("player_id", "position", value_col, pct.alias("pct_rank"))
    missing = df.filter(F.col(value_col).isNull()).select(
        "player_id", "position", value_col, F.lit(None).cast("double").alias("pct_rank"))
    return scored.unionByName(missing)
