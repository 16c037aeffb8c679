"""Column functions on small hand-built rows, including awkward values."""

import math

import pytest
from pyspark.sql import functions as F

from payscope.functions import (
    age_bucket, clean_id, gap_text, guarantee_share, money_text, pace_adjusted, parse_number,
    per_game, percent_text, ratio_or_zero, verdict, whole_text,
)


def _col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_pace_adjustment_scales_only_short_seasons(spark):
    got = _col(spark, [(100.0, 0), (100.0, 10), (100.0, 12), (100.0, None)], "x double, g int",
               pace_adjusted("x", "g"))
    assert got == pytest.approx([1700.0, 170.0, 100.0, 100.0])


def test_per_game_guards_zero_and_missing_games(spark):
    got = _col(spark, [(100.0, 0), (100.0, 10), (100.0, None)], "x double, g int", per_game("x", "g"))
    assert got[:2] == pytest.approx([100.0, 10.0]) and got[2] is None


def test_guarantee_share_clips_and_handles_zero_value(spark):
    rows = [(5.0, 10.0), (15.0, 10.0), (5.0, 0.0), (0.0, 0.0), (-5.0, 10.0), (None, 10.0)]
    got = _col(spark, rows, "g double, v double", guarantee_share("g", "v"))
    assert got == pytest.approx([0.5, 1.0, 1.0, 0.0, 0.0, 0.0])


def test_parse_number_reads_plain_decimals_only(spark):
    rows = [(" 12.5 ",), ("-1",), ("n/a",), ("NA",), ("",), (None,), ("1e5",), ("0",)]
    got = _col(spark, rows, "s string", parse_number("s"))
    assert got == [12.5, -1.0, None, None, None, None, None, 0.0]


def test_clean_id_strips_and_drops_missing_texts(spark):
    rows = [(" a1\t",), ("nan",), ("",), (None,), ("NONE",), ("None",), ("NaN",)]
    got = _col(spark, rows, "s string", clean_id("s"))
    assert got == ["a1", None, None, None, "NONE", None, None]


def test_ratio_or_zero(spark):
    rows = [(5.0, 0.0), (5.0, None), (None, 10.0), (5.0, 10.0)]
    got = _col(spark, rows, "n double, d double", ratio_or_zero("n", "d"))
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] is None and got[3] == 0.5


def test_age_buckets_are_right_closed(spark):
    rows = [(0.0,), (23.0,), (23.5,), (33.0,), (99.0,), (100.0,), (None,)]
    got = _col(spark, rows, "a double", age_bucket("a"))
    assert got == ["nan", "rookie_age", "early_prime", "late_prime", "veteran", "nan", "nan"]


def test_verdict_band_is_exclusive(spark):
    got = _col(spark, [(2.01,), (2.0,), (-2.0,), (-2.01,), (None,)], "d double", verdict("d"))
    assert got == ["Underpaid", "Fair Value", "Fair Value", "Overpaid", "Fair Value"]


def test_display_texts_round_half_even_on_binary_value(spark):
    rows = [(0.25,), (0.0,), (-0.04,), (0.35,), (1234.56,)]
    got = _col(spark, rows, "d double", gap_text("d"))
    assert got == ["+$0.2M", "+$0.0M", "-$0.0M", "+$0.3M", "+$1234.6M"]
    assert _col(spark, [(12.34,)], "x double", money_text("x")) == ["$12.3M"]
    assert _col(spark, [(0.575,), (0.125,)], "x double", percent_text("x")) == [
        f"{0.575 * 100:.0f}%", f"{0.125 * 100:.0f}%"]
    assert _col(spark, [(26.5,), (None,), (27.5,)], "x double", whole_text("x")) == ["26", "nan", "28"]


def test_display_texts_agree_with_python_formatting(spark):
    values = [i / 40.0 - 3.0 for i in range(240)] + [math.pi, 1e6 + 0.05]
    got = _col(spark, [(v,) for v in values], "d double", money_text("d"))
    assert got == [f"${v:.1f}M" for v in values]
