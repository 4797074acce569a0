"""Numeric expressions: parsing capacity text and the treatment columns of the study."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpanel.functions.codes import DECIMAL_PATTERN
from plantpanel.functions.text import _col, strip_spaces


def parse_number(c: Column | str) -> Column:
    """Capacity text to a double: '1,200.5' -> 1200.5, '0' -> 0.0.

    Every comma is removed and outer spaces are ignored; what remains must be a
    plain decimal number (sign, digits, point, exponent).  Junk such as '.',
    'n/a', 'nan', 'inf', '12d' or empty text gives NULL instead of failing or
    turning into NaN or infinity, and so does a number too large for a double.
    """
    s = strip_spaces(F.regexp_replace(_col(c), ",", ""))
    number = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def log_index(c: Column | str) -> Column:
    """ln(1 + x), the shale index; NULL for x <= -1."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def post_indicator(time: Column | str, cutoff: int) -> Column:
    """1 from ``cutoff`` on, 0 before, NULL when the time is NULL."""
    return (_col(time) >= F.lit(cutoff)).cast("int")
