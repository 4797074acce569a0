"""Identifier and county-code expressions.

Plant codes arrive as ``7``, ``007``, ``7.0`` or `` 7 ``; county codes as
integers that lost their leading zeros or as text.  Everything here is a
built-in column expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.text import _col, strip_outer_ws, strip_spaces

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The parts of such a number: sign, digits before and after the point, exponent.
_DECIMAL_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
# An exponent beyond this is no code; its digits are not written out.
_MOST_ZEROS = 1_000

# A whole number written with optional '+', leading zeros and a zero fraction;
# groups: the minus sign and the significant digits.
_PLAIN_INTEGER = r"^(?:\+|(-))?0*([0-9]+)(?:\.0*)?\z"


def _canonical_from_stripped(s: Column, what: str) -> Column:
    """Canonical form of an already stripped code (see ``canonical_code``)."""
    # '-0' and '-000' read as zero, which has no sign.
    plain = F.regexp_replace(F.regexp_replace(s, _PLAIN_INTEGER, "$1$2"), "^-0$", "0")
    sign, whole, fraction, power = (F.regexp_extract(s, _DECIMAL_PARTS, i) for i in range(1, 5))
    beyond = F.when(power.startswith("-"), -(10**9)).when(power != "", 10**9).otherwise(0)
    # The value is the significant digits times a power of ten; below 1 that leaves a fraction.
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    significant = F.regexp_replace(digits, r"0+\z", "")
    zeros = F.coalesce(power.try_cast("int"), beyond).cast("long") - F.length(fraction) + F.length(digits) - F.length(significant)
    exact = (
        F.when(significant == "", F.lit("0"))
        .when(zeros < 0, F.raise_error(F.concat(F.lit(f"fractional {what}: '"), s, F.lit("'"))))
        .when(zeros > _MOST_ZEROS, F.raise_error(F.concat(F.lit(f"{what} too large to write out: '"), s, F.lit("'"))))
        .otherwise(F.concat(F.when(sign == "-", "-").otherwise(""), significant, F.repeat(F.lit("0"), zeros.cast("int"))))
    )
    return (
        F.when(s.rlike(_PLAIN_INTEGER), plain)
        .when(s.rlike(DECIMAL_PATTERN), exact)
        .otherwise(F.lit(None).cast("string"))
    )


def canonical_code(c: Column | str, what: str = "code") -> Column:
    """Canonical integer spelling of a code: '007', '7.0', ' 7 ', '1e3' -> '7', '7', '7', '1000'.

    Outer whitespace is removed first.  Text that is not a decimal number,
    empty text and NULL give NULL.  A number with a fractional part fails the
    job, because silently truncating it would merge two different plants.
    Plain integers are handled with string operations; only exponents and
    fractions need the digits and the power of ten, also read as text, so no
    length is rounded (one with over 1,000 zeros to write out fails the job).  On large tables prefer
    ``with_canonical_code``, which evaluates the trimmed text once per row.
    """
    return _canonical_from_stripped(strip_outer_ws(_col(c)), what)


def with_canonical_code(df: DataFrame, column: str, out: str | None = None, what: str = "code") -> DataFrame:
    """``df`` with ``out`` (default: ``column`` itself) replaced by the canonical code.

    The trimmed text is computed in its own projection, which Catalyst keeps
    separate because the next one references it several times, so the
    whitespace regex runs once per row.
    """
    tmp = f"__stripped_{column}"
    staged = df.withColumn(tmp, strip_outer_ws(F.col(column)))
    return staged.withColumn(out or column, _canonical_from_stripped(F.col(tmp), what)).drop(tmp)


def zero_fill(c: Column | str, width: int = 5) -> Column:
    """Left-pad with '0' to ``width`` characters after removing outer whitespace.

    Never truncates, and keeps a leading sign in front of the padding:
    '1001' -> '01001', '123456' -> '123456', '-12' -> '-0012', '' -> '00000'.
    NULL stays NULL.
    """
    s = strip_outer_ws(_col(c))
    has_sign = s.rlike("^[+-]")
    sign = F.when(has_sign, F.substring(s, 1, 1)).otherwise(F.lit(""))
    body = F.when(has_sign, s.substr(F.lit(2), F.length(s))).otherwise(s)
    target = F.greatest(F.lit(width) - F.length(sign), F.length(body))
    return F.when(s.isNotNull(), F.concat(sign, F.lpad(body, target, "0")))


def format_code(c: Column | str, width: int = 5) -> Column:
    """A numeric code as a zero-padded whole number: 1001.0 -> '01001'. NULL stays NULL."""
    x = _col(c).cast("double")
    return F.when(x.isNotNull(), F.format_string(f"%0{width}.0f", x))


def pad_keep_right(c: Column | str, width: int = 5) -> Column:
    """Trim spaces, prefix ``width`` zeros and keep the last ``width`` characters.

    ' 1001' -> '01001', '123456' -> '23456'.  NULL stays NULL.
    """
    s = strip_spaces(_col(c))
    return F.when(s.isNotNull(), F.right(F.concat(F.lit("0" * width), s), F.lit(width)))


def compose_code(*parts: Column | str) -> Column:
    """Concatenate code parts with no padding; a NULL part adds nothing."""
    return F.concat_ws("", *[_col(p) for p in parts])


def code_by_type(df_field_type, c: Column | str, width: int = 5) -> Column:
    """Rebuild a county code by the stored type of its column.

    A numeric column is formatted as a zero-padded whole number, a text column
    is trimmed, zero-prefixed and cut to its last ``width`` characters.
    """
    from pyspark.sql.types import NumericType

    if isinstance(df_field_type, NumericType):
        return format_code(c, width)
    return pad_keep_right(c, width)
