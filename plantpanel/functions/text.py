"""Text clean-up expressions.

Two trimming rules exist in the data this library handles: the general one
removes every kind of outer whitespace (tabs, no-break spaces, line breaks),
the sheet one removes only the space character U+0020 and keeps tabs.  Both
are built-in column expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as whitespace when trimming names and codes: the Unicode
# White_Space set plus the four information separators U+001C to U+001F.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as text, for trimming without a pattern.
_WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if re.fullmatch(r"\s", c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs are kept."""
    return F.regexp_replace(_col(c), r"^ +| +\z", "")


def clean_name(c: Column | str) -> Column:
    """Name as the name join compares it: Unicode upper case, outer whitespace removed.

    Nothing else is normalised: punctuation, inner spaces and accents are kept,
    so 'St. Mary' and 'Saint Mary' stay different keys.
    """
    return strip_outer_ws(F.upper(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def null_to_blank(c: Column | str) -> Column:
    """NULL becomes empty text."""
    return F.coalesce(_col(c), F.lit(""))
