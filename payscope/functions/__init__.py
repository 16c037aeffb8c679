"""Column expressions of the valuation jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage codegen; no Python runs per row.
"""

from payscope.functions.columns import (
    age_bucket,
    clean_id,
    fixed_text,
    gap_text,
    guarantee_share,
    is_valid_id,
    money_text,
    nan_to_null,
    pace_adjusted,
    parse_number,
    per_game,
    percent_text,
    ratio_or_zero,
    readable_number,
    strip_ws,
    verdict,
    whole_text,
)

__all__ = [
    "age_bucket", "clean_id", "fixed_text", "gap_text", "guarantee_share", "is_valid_id",
    "money_text", "nan_to_null", "pace_adjusted", "parse_number", "per_game",
    "percent_text", "ratio_or_zero", "readable_number", "strip_ws", "verdict", "whole_text",
]
