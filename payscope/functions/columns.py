"""Scalar column functions: parsing, rates, shares, labels and display text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.config import AGE_BUCKETS

# A number as the feeds deliver it: optional minus sign, digits, and
# optionally a decimal point followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Id texts that mean "no id" once surrounding white space is removed.
MISSING_ID_TEXTS = ("", "None", "nan", "NaN")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def readable_number(col) -> Column:
    """True when the text, stripped, is a plain decimal number."""
    return strip_ws(col).rlike(NUMBER_PATTERN)


def parse_number(col) -> Column:
    """Read a text as a double; unreadable text and null give null."""
    s = strip_ws(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def nan_to_null(col) -> Column:
    """Treat floating-point NaN as a missing value."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def clean_id(col) -> Column:
    """The id with surrounding white space removed; null for the texts that mean no id."""
    s = strip_ws(col)
    return F.when(~s.isin(*MISSING_ID_TEXTS), s)


def is_valid_id(col) -> Column:
    """True when ``clean_id`` keeps the id (null-safe: a null id is invalid)."""
    return F.coalesce(clean_id(col).isNotNull(), F.lit(False))


def guarantee_share(guaranteed, value) -> Column:
    """Guaranteed over total value, clipped to [0, 1].

    A missing amount gives 0; a positive amount over a zero value gives 1 and
    zero over zero gives 0, like a clipped IEEE division.
    """
    g, v = _c(guaranteed), _c(value)
    return (F.when(g.isNull() | v.isNull(), F.lit(0.0))
            .when(v == 0, F.when(g > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.least(F.greatest(g / v, F.lit(0.0)), F.lit(1.0))))


def pace_adjusted(col, games, full: int = 17, short: int = 12) -> Column:
    """Scale a short season's total to a full-season pace.

    ``x * (full / max(games, 1))`` when ``games < short``, else ``x`` (also when
    games is null).
    """
    g = _c(games)
    return F.when(g < short, _c(col) * (F.lit(float(full)) / F.greatest(g, F.lit(1)))).otherwise(_c(col))


def per_game(col, games) -> Column:
    """Total per game with at least one game in the divisor; null games give null."""
    g = _c(games)
    return F.when(g.isNotNull(), _c(col) / F.greatest(g, F.lit(1)))


def ratio_or_zero(num, den) -> Column:
    """``num / den`` when ``den > 0``, else 0 (a null numerator stays null)."""
    d = _c(den)
    return F.when(d > 0, _c(num) / d).otherwise(F.lit(0.0))


def age_bucket(age, buckets: Sequence = AGE_BUCKETS) -> Column:
    """Right-closed age bucket label, or the text ``nan`` outside all buckets."""
    a = _c(age)
    expr = None
    lower = 0
    for upper, label in buckets:
        cond = (a > lower) & (a <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr.otherwise(F.lit("nan"))


def verdict(delta_m, band: float = 2.0) -> Column:
    """Underpaid above +band, Overpaid below -band, else (also null) Fair Value."""
    d = _c(delta_m)
    return (F.when(d > band, F.lit("Underpaid"))
            .when(d < -band, F.lit("Overpaid"))
            .otherwise(F.lit("Fair Value")))


def fixed_text(col, decimals: int) -> Column:
    """Number as text with ``decimals`` places, rounded half-to-even on the
    exact binary value, without thousands separators."""
    return F.regexp_replace(F.format_number(_c(col), decimals), ",", "")


def money_text(col_m) -> Column:
    """``$12.3M`` from an amount in millions."""
    return F.concat(F.lit("$"), fixed_text(col_m, 1), F.lit("M"))


def gap_text(delta_m) -> Column:
    """``+$1.2M`` for a non-negative gap, ``-$1.2M`` for a negative one."""
    d = _c(delta_m)
    return (F.when(d >= 0, F.concat(F.lit("+$"), fixed_text(d, 1), F.lit("M")))
            .when(d < 0, F.concat(F.lit("-$"), fixed_text(F.abs(d), 1), F.lit("M"))))


def percent_text(share) -> Column:
    """``57%`` from a share in [0, 1]."""
    return F.concat(fixed_text(_c(share) * 100.0, 0), F.lit("%"))


def whole_text(col) -> Column:
    """Number rounded to a whole number as text; ``nan`` when missing."""
    c = _c(col)
    return F.when(c.isNull(), F.lit("nan")).otherwise(fixed_text(c.cast("double"), 0))
