"""Lookup joins, key validation and the sheet-cleaning steps."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantpanel.operators.cleaning import MissingColumnError, drop_leading_rows, require_columns
from plantpanel.operators.joins import DuplicateKeyError, assert_unique_keys, lookup_join
from plantpanel.plans import crosswalk


def test_null_keys_match_only_when_null_safe(spark):
    left = spark.createDataFrame([("a",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    plain = lookup_join(left, right, ["k"], marker="hit").collect()
    safe = lookup_join(left, right, ["k"], null_safe=True, marker="hit").collect()
    assert sorted((r["k"], r["v"], r["hit"]) for r in plain if r["k"]) == [("a", 1, True)]
    assert [(r["v"], r["hit"]) for r in plain if r["k"] is None] == [(None, False)]
    assert [(r["v"], r["hit"]) for r in safe if r["k"] is None] == [(2, True)]


def test_repeated_lookup_keys_multiply_rows(spark):
    left = spark.createDataFrame([("a",)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    assert lookup_join(left, right, ["k"]).count() == 2


def test_unique_key_check_fails_on_unused_repeat(spark):
    df = spark.createDataFrame([("01", "01"), ("02", "02"), ("99", None), ("99", None)], "g string, f string")
    with pytest.raises(DuplicateKeyError, match="'99', None"):
        assert_unique_keys(df, ["g", "f"])


def test_require_columns_names_first_absent(spark):
    df = spark.createDataFrame([(1,)], "capacity_source_1 int")
    with pytest.raises(MissingColumnError, match="capacity_source_3"):
        require_columns(df, ["capacity_source_1", "capacity_source_3", "capacity_source_4"])


def _sheet_rows(spark):
    # A made-up state sheet: header, notes, a blank row and a total row before the data.
    rows = [
        (1, "", "Code", "Name", "FIPS"),
        (2, "", "", "Title", ""),
        (3, "", "", "", ""),
        (4, "", "00", "United States", "00"),
        (5, "", "", "Note one", ""),
        (6, "", "", "Note two", ""),
        (7, "", " ", "Note three ", ""),
        (8, "", "01", " Alpha\t", "01"),
        (9, "", "02", "Beta", "02"),
        (10, "", "", "Footnote", ""),
    ]
    return spark.createDataFrame(
        [("State Codes", n, a, b, c, d, None, None, None, None) for n, a, b, c, d in rows],
        "sheet string, row_no bigint, A string, B string, C string, D string, "
        "E string, F string, G string, H string",
    )


def test_state_sheet_steps_run_in_order(spark):
    out = crosswalk.state_crosswalk(_sheet_rows(spark)).orderBy("row_no").collect()
    assert [(r.row_no, r.govs_state_code, r.state_name) for r in out] == [
        (8, "01", "Alpha\t"),
        (9, "02", "Beta"),
        (10, None, "Footnote"),
    ]


def test_drop_leading_rows_uses_position(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 4, 2, 3]], "row_no bigint")
    assert sorted(r[0] for r in drop_leading_rows(df, 2).collect()) == [3, 4, 5]


def test_clashing_right_columns_get_a_suffix(spark):
    left = spark.createDataFrame([("a", "x")], "k string, State string")
    right = spark.createDataFrame([("a", "y", 1)], "code string, state string, v int")
    out = lookup_join(left, right, [("k", "code")], keep_right_keys=True)
    assert out.columns == ["k", "State", "code", "state_loc", "v"]


def test_approximate_plant_counts_within_three_percent(spark, tables_dir):
    from plantpanel.jobs import records

    exact = {r["source"]: r["distinct_plants"] for r in records.distinct_plant_counts(spark, tables_dir).collect()}
    approx = {r["source"]: r["estimated_plants"] for r in records.approx_distinct_plants(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for source, n in exact.items():
        assert abs(approx[source] - n) <= 0.03 * n


def test_latest_generation_counts_each_figure_once(spark):
    from plantpanel.jobs import study

    # Made-up figures: plant, county, received on day, generation.
    rows = [
        ("1", "01003", 1, 10.0), ("1", "01003", 1, 10.0), ("1", "01003", 9, 12.0),  # a repeat and a correction
        ("2", "01005", 1, 5.0), ("2", "1003", 1, 5.0),  # one plant in two counties
        ("99999", None, 1, 7.0), ("99999", None, 1, 8.0), ("99999", None, 2, 8.0), ("99999", None, 2, 8.0),
    ]
    coded = spark.createDataFrame(
        [(p, "AL", 2020, 1, "ST", "NG", c, d, g, 1.0) for p, c, d, g in rows],
        "facilid string, plant_state string, year int, month int, prime_mover string, fuel_code string, "
        "FIPS_state_county_5digit string, received_at int, net_generation_mwh double, fuel_consumed_mmbtu double",
    )
    got = {r.fips_5: (r.net_generation_mwh, r.n_figures, r.n_rows) for r in study.latest_generation(coded).collect()}
    assert got == {"01003": (17.0, 2, 5), None: (23.0, 3, 4)}


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 9)), max_size=30),
    st.lists(st.sampled_from(["a", "b", "c", "d", None]), unique=True, max_size=5),
)
def test_validated_left_join_keeps_row_count(spark, left_rows, right_keys):
    left = spark.createDataFrame(left_rows, "k string, v int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(right_keys)], "k string, w int")
    assert_unique_keys(right, ["k"])
    out = lookup_join(left, right, ["k"], null_safe=True, marker="hit")
    assert out.count() == len(left_rows)


def test_any_number_of_hot_keys_is_split_off(spark):
    left = spark.range(1000).selectExpr("cast(id % 100 as string) k", "id v")
    right = spark.range(200).selectExpr("cast(id % 150 as string) k", "id w")
    spark.conf.set("plantpanel.join.hotKeyRows", "5")
    try:
        out = lookup_join(left, right, ["k"], marker="_m", max_broadcast_rows=10).collect()
    finally:
        spark.conf.unset("plantpanel.join.hotKeyRows")
    expected = {(v, w) for v in range(1000) for w in range(200) if v % 100 == w % 150}
    assert len(out) == len(expected) and {(r["v"], r["w"]) for r in out} == expected


def test_hot_keys_split_off_when_the_lookup_is_not_broadcast(spark):
    from conftest import assert_same_rows

    # Made-up facts: one key holds most rows, NULL keys are many too.
    left = spark.createDataFrame(
        [("hot", i) for i in range(60)] + [(None, i) for i in range(25)] + [(f"k{i}", i) for i in range(15)],
        "k string, v int",
    )
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("k2", 5)], "k string, w int"
    )
    expected = lookup_join(left, right, ["k"], null_safe=True, marker="hit").collect()
    spark.conf.set("plantpanel.join.hotKeyRows", "20")
    try:
        split = lookup_join(left, right, ["k"], null_safe=True, marker="hit", max_broadcast_rows=0)
        assert_same_rows(split.collect(), expected)
        assert split.count() == 60 * 2 + 25 + 15
    finally:
        spark.conf.unset("plantpanel.join.hotKeyRows")


def test_unique_lookup_rows_counts_or_fails(spark):
    from plantpanel.operators.joins import unique_lookup_rows

    ok = spark.createDataFrame([("01", "01"), ("02", "02"), (None, None)], "g string, f string")
    assert unique_lookup_rows(ok, ["g", "f"]) == 3
    bad = ok.unionByName(spark.createDataFrame([(None, None)], "g string, f string"))
    with pytest.raises(DuplicateKeyError, match="None, None"):
        unique_lookup_rows(bad, ["g", "f"], "state crosswalk")
