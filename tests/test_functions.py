"""Edge cases of the column functions."""

from __future__ import annotations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plantpanel.functions import (
    canonical_code,
    clean_name,
    compose_code,
    format_code,
    pad_keep_right,
    parse_number,
    post_indicator,
    strip_outer_ws,
    strip_spaces,
    zero_fill,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_canonical_code(spark):
    values = ["7", " 007 ", "7.0", "1e3", "x", None, "", "-7", "+12", "9223372036854775807", "\t42 "]
    assert _apply(spark, values, canonical_code) == [
        "7", "7", "7", "1000", None, None, None, "-7", "12", "9223372036854775807", "42",
    ]


def test_canonical_code_fails_on_fraction(spark):
    with pytest.raises(PySparkException, match="fractional"):
        _apply(spark, ["3.5"], canonical_code)


def test_clean_name_keeps_punctuation_and_accents(spark):
    assert _apply(spark, [" St. Mary\t", "pleál county", None], clean_name) == [
        "ST. MARY", "PLEÁL COUNTY", None,
    ]


def test_two_trimming_rules(spark):
    assert _apply(spark, ["  a b \t"], strip_outer_ws) == ["a b"]
    assert _apply(spark, ["  a b \t", " c "], strip_spaces) == ["a b \t", "c"]


def test_outer_whitespace_is_trimmed_without_a_pattern(spark):
    outer = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
    assert _apply(spark, [f"{outer}a{outer}b{outer}", outer, "\u200bc", None], strip_outer_ws) == [f"a{outer}b", "", "\u200bc", None]
    # A pattern would be searched for at every character of every row.
    assert "regexp" not in str(strip_outer_ws("name"))


def test_zero_fill(spark):
    assert _apply(spark, ["1001", "123456", "-12", "", None, " 42 "], zero_fill) == [
        "01001", "123456", "-0012", "00000", None, "00042",
    ]


def test_format_code(spark):
    assert _apply(spark, [1001.0, None, 7.0], format_code, "double") == ["01001", None, "00007"]


def test_pad_keep_right(spark):
    assert _apply(spark, [" 1001", "123456", None, ""], pad_keep_right) == [
        "01001", "23456", None, "00000",
    ]


def test_parse_number(spark):
    values = ["1,200.5", "0", ".", "12d", "nan", "inf", "n/a", "", None, " 3 ", "-2.5e1"]
    assert _apply(spark, values, parse_number) == [
        1200.5, 0.0, None, None, None, None, None, None, None, 3.0, -25.0,
    ]


def test_post_indicator(spark):
    assert _apply(spark, [2009, 2010, None], lambda c: post_indicator(c, 2010), "int") == [0, 1, None]


def test_compose_code(spark):
    df = spark.createDataFrame([("01", "003"), ("02", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(compose_code("a", "b")).collect()] == ["01003", "02", ""]


def _canonical_by_rule(raw):
    """The canonical-code rule stated directly in Python, for comparison."""
    import re
    from decimal import Decimal

    if raw is None:
        return None
    s = raw.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    d = Decimal(s)
    if d != d.to_integral_value():
        return "fractional"
    return str(int(d))


_SPELLING = st.builds(
    lambda pad, sign, zeros, digits, frac, exp: f"{pad}{sign}{zeros}{digits}{frac}{exp}{pad}",
    st.sampled_from(["", " ", "\t", "  "]),
    st.sampled_from(["", "+", "-", "+-", "--"]),
    st.sampled_from(["", "0", "00"]),
    st.sampled_from(["", "0", "7", "42", "1001", "9223372036854775807"]),
    st.sampled_from(["", ".", ".0", ".00", ".5", ".50"]),
    st.sampled_from(["", "e0", "e1", "E2", "e-1", "e+2", "e"]),
)


@settings(max_examples=40, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(_SPELLING | st.sampled_from(["x", "", "n/a", ".", "1,0"]), min_size=1, max_size=40))
def test_canonical_code_follows_the_rule(spark, values):
    expected = [_canonical_by_rule(v) for v in values]
    # Exact for integers that fit 64 bits; longer results are outside the promise.
    keep = [i for i, e in enumerate(expected) if e != "fractional" and (e is None or len(e.lstrip("-")) <= 19)]
    got = _apply(spark, [values[i] for i in keep], canonical_code)
    assert got == [expected[i] for i in keep]


_TEXTS = st.builds(
    lambda pad, body, tail: f"{pad}{body}{tail}",
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", "1", "1001", "123456", "-12", "+7", "--1", "1,250.5", "12d", ".", "0", "3e2", ".5", "7."]),
    st.sampled_from(["", " ", "\t", "0"]),
)


@settings(max_examples=30, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(_TEXTS, min_size=1, max_size=30))
def test_zero_fill_and_parse_follow_their_rules(spark, values):
    import re

    assert _apply(spark, values, zero_fill) == [v.strip().zfill(5) for v in values]

    def parse_by_rule(v):
        t = v.replace(",", "").strip(" ")
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        return float(t) if ok else None

    assert _apply(spark, values, parse_number) == [parse_by_rule(v) for v in values]


_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


@settings(max_examples=30, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(
    st.lists(
        st.text(alphabet="abcxyzÁéíñöüßçSt. '-" + _WHITESPACE, min_size=0, max_size=12),
        min_size=1,
        max_size=30,
    )
)
def test_clean_name_follows_upper_then_strip(spark, values):
    assert _apply(spark, values, clean_name) == [v.upper().strip() for v in values]


def test_codes_and_numbers_are_exact(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from plantpanel.functions.codes import canonical_code
    from plantpanel.functions.numbers import parse_number
    from plantpanel.functions.text import strip_spaces

    def value(of, text):
        return spark.createDataFrame([(text,)], "x string").select(of(F.col("x"))).first()[0]

    codes = {"1e25": "1" + "0" * 25, "12.50e1": "125", "-3e2": "-300", "0e-9": "0", "0.00": "0", "7e0\n": "7"}
    assert {c: value(canonical_code, c) for c in codes} == codes
    for impossible in ("1e-20", "7.00000000000000000001", "12.5", "1e99999"):
        with pytest.raises(PySparkException):
            value(canonical_code, impossible)
    assert [value(parse_number, x) for x in ("1e400", "12\n", " 1,200.5 ")] == [None, None, 1200.5]
    assert value(strip_spaces, " abc \n") == "abc \n"


def test_small_probabilities_keep_their_digits():
    from plantpanel.operators.pvalues import student_t_two_sided

    assert student_t_two_sided(10, 2) == pytest.approx(1 - 10 / 102**0.5, rel=1e-9)  # closed form for 2 degrees
    assert student_t_two_sided(10, 2_500) == pytest.approx(4.1163e-23, rel=1e-4)
