"""Column-to-column expressions used by the jobs; all are built-in Spark expressions."""

from plantpanel.functions.codes import (
    DECIMAL_PATTERN,
    canonical_code,
    code_by_type,
    compose_code,
    format_code,
    pad_keep_right,
    with_canonical_code,
    zero_fill,
)
from plantpanel.functions.numbers import log_index, parse_number, post_indicator
from plantpanel.functions.text import (
    WHITESPACE_CLASS,
    blank_to_null,
    clean_name,
    null_to_blank,
    strip_outer_ws,
    strip_spaces,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE_CLASS",
    "blank_to_null",
    "canonical_code",
    "clean_name",
    "code_by_type",
    "compose_code",
    "format_code",
    "log_index",
    "null_to_blank",
    "pad_keep_right",
    "parse_number",
    "post_indicator",
    "strip_outer_ws",
    "strip_spaces",
    "with_canonical_code",
    "zero_fill",
]
