"""Contract cleaning: from delivered records to one current contract per player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.config import SKILL_POSITIONS
from payscope.functions import clean_id, guarantee_share, parse_number
from payscope.operators.dedupe import first_non_null_by

CLEAN_CONTRACT_COLUMNS = (
    "gsis_id", "player", "position", "team",
    "year_signed", "years", "fa_year",
    "apy", "total_value", "total_guaranteed", "guarantee_pct",
    "draft_round", "draft_overall", "draft_year",
    "inflated_apy",
)

_MILLION = 1_000_000.0


def filter_positions(df: DataFrame, positions: Sequence[str] = SKILL_POSITIONS,
                     col: str = "position") -> DataFrame:
    """Keep rows whose position is exactly one of ``positions``."""
    return df.filter(F.col(col).isin(*positions))


def parse_amounts(df: DataFrame) -> DataFrame:
    """Read the $M text amounts as numbers (``apy_m``, ``value_m``, ``guaranteed_m``)."""
    return df.withColumns({
        "apy_m": parse_number("apy"),
        "value_m": parse_number("value"),
        "guaranteed_m": parse_number("guaranteed"),
    })


def active_paid_contracts(df: DataFrame) -> DataFrame:
    """Keep contracts in force with a positive APY; a null in either drops the row."""
    return df.filter(F.col("is_active") & (F.col("apy_m") > 0))


def contract_terms(df: DataFrame) -> DataFrame:
    """Dollar amounts, guarantee share, contract length and free-agency year."""
    years = F.coalesce(F.col("years"), F.lit(1))
    return df.withColumns({
        "apy": F.col("apy_m") * _MILLION,
        "total_value": F.col("value_m") * _MILLION,
        "total_guaranteed": F.col("guaranteed_m") * _MILLION,
        "guarantee_pct": guarantee_share("guaranteed_m", "value_m"),
        "years": years,
        "fa_year": F.col("year_signed") + years,
    })


def clean_ids(df: DataFrame, col: str = "gsis_id") -> DataFrame:
    """Strip the id and drop rows whose id is missing or a missing-value text."""
    return df.withColumn(col, clean_id(col)).filter(F.col(col).isNotNull())


def current_contract(df: DataFrame, columns: Sequence[str] = CLEAN_CONTRACT_COLUMNS) -> DataFrame:
    """One row per ``gsis_id``: rows ordered by year signed (newest first, a
    missing year last), then APY (largest first), then ``row_no``; each column
    takes its first non-null value in that order, so older contracts fill gaps
    of the current one."""
    order_key = F.struct(
        F.col("year_signed").isNotNull(), F.col("year_signed"), F.col("apy"), -F.col("row_no"))
    values = [c for c in columns if c != "gsis_id"]
    out = first_non_null_by(df, ["gsis_id"], order_key, values)
    return out.select(*columns)


def clean_contracts(raw: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Raw contract records to the clean current-contract table (one row per player id)."""
    df = raw.select("row_no", "gsis_id", "player", "position", "team", "is_active",
                    "year_signed", "years", "value", "apy", "guaranteed",
                    "draft_round", "draft_overall", "draft_year", "inflated_apy")
    df = filter_positions(df, positions)
    df = active_paid_contracts(parse_amounts(df))
    df = contract_terms(df)
    df = clean_ids(df)
    return current_contract(df)
