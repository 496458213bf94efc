"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits with at most one point (at least one digit),
# optional exponent.  Anything else (thousands separators, units, dashes, full-width digits) is rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means "not observed": turn it into NULL so that only NULL carries that meaning."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def trimmed_text(c) -> Column:
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def parse_decimal(c) -> Column:
    """Lenient text-to-double: NULL for blank, junk or anything that is not a plain decimal."""
    t = trimmed_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_status(c) -> Column:
    """ok / missing / invalid for a text value, matching :func:`parse_decimal`."""
    t = trimmed_text(c)
    return (
        F.when(col_of(c).isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def safe_ratio(num, den) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(col_of(num), col_of(den))


def round_to_five(c) -> Column:
    """Round to a multiple of five, ties to even (5 * bround(x / 5))."""
    return F.bround(col_of(c) / 5.0, 0) * 5.0


def sign(c) -> Column:
    return F.signum(col_of(c)).cast("int")
