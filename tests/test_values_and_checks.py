"""Value functions, hashes, checks and profiles on small built tables, including odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.hashing import TOKEN_ALPHABET
from tablesmith.functions.sql import register_sql_functions
from tablesmith.operators import quality, values


def python_token(seed: int, length: int) -> str:
    out = []
    for i in range(1, length + 1):
        k = int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 62
        out.append(TOKEN_ALPHABET[k])
    return "".join(out)


def test_only_digits_commas_spaces_and_one_dot_are_numeric_text(spark):
    """Each allowed character alone, then each way to break the rule; NULL fails too."""
    allowed, broken = ["0", ",", " ", ".", ""], ["..", "0.0.", "-0", "0\n", "\u0660", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(allowed + broken)], "i int, reading string")
    check = quality.flag_numeric_text(df, "reading", "fine")
    assert [r.fine for r in sorted(check.rows.collect())] == [True] * len(allowed) + [False] * len(broken)
    share = 100 * len(broken) / (len(allowed) + len(broken))
    assert check.metrics() == {"failed": len(broken), "percent_failed": pytest.approx(share)}


def test_times_parse_only_when_the_whole_text_is_a_real_time(spark):
    """Every day number of February 2023, of which 28 exist, and the same days with a letter behind them."""
    days = spark.range(1, 32).select(F.format_string("%02d/02/2023 06h", "id").alias("taken"))
    for frame, real in [(days, 28), (days.select(F.concat("taken", F.lit("x")).alias("taken")), 0)]:
        parsed = values.parse_timestamp(frame, "taken", "dd/MM/yyyy HH'h'")
        assert parsed.rows.filter(F.col("taken_ts").isNotNull()).count() == real
        assert parsed.metrics()["fail_fraction"] == pytest.approx((31 - real) / 31)


def test_metrics_are_null_on_empty_input(spark):
    empty = spark.createDataFrame([], "v double")
    check = quality.rows_in_range(empty, "v", 0, 1)
    assert check.rows.count() == 0 and check.metrics()["percent"] is None
    assert check.metrics_frame.first()["percent"] is None


def test_null_indicators_and_profiles(spark):
    df = spark.createDataFrame([("a", None), (None, "x"), (None, None), ("", "y")], "s string, t string")
    ind = quality.null_indicators(df, ["s"])
    assert ind.columns == ["s_null"] and sum(r.s_null for r in ind.collect()) == 2
    prof = quality.null_profile(df, "s", "t").first()
    assert prof.null_cnt == 0 and prof.percent_null == 0.0
    exact = {r.column_name: r for r in quality.column_profile(df).collect()}
    assert exact["s"].min_value == "" and exact["s"].distinct_count == 2 and exact["s"].null_count == 2
    assert exact["s"].avg_length == pytest.approx(0.5) and exact["s"].max_length == 1


def test_column_profile_on_empty_and_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "s string")
    row = quality.column_profile(df).first()
    assert row.null_count == 2 and row.distinct_count == 0 and row.min_value is None and row.max_length is None
    empty = quality.column_profile(spark.createDataFrame([], "s string")).collect()
    assert len(empty) == 1 and empty[0].null_count == 0


def test_approximate_profile_is_close_to_exact(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).cast("string").alias("v"))
    approx = quality.column_profile(df, approximate=True).first().distinct_estimate
    assert abs(approx - 7919) <= 0.1 * 7919


def test_all_null_columns_and_uniqueness(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, None)], "a int, b string, c double")
    assert [r.column_name for r in quality.all_null_columns(df).collect()] == ["b"]
    empty = spark.createDataFrame([], "a int, b string")
    assert {r.column_name for r in quality.all_null_columns(empty).collect()} == {"a", "b"}
    assert quality.is_unique(df, ["a"]).first().is_unique is False
    assert quality.is_unique(empty, ["a"]).first().is_unique is True


def test_duplicate_keys_and_flags_with_nulls(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), (None, 2), ("y", None), ("z", 3)], "k string, n int")
    dups = {(r.k, r._cnt_unique) for r in quality.duplicate_keys(df, ["k", "n"]).collect()}
    assert dups == {("x", 2), (None, 2)}
    for skew_safe in (True, False):
        flagged = quality.flag_duplicates(df, ["k", "n"], skew_safe=skew_safe)
        assert flagged.count() == 6
        assert sorted((r.k, r.dup_flag) for r in flagged.collect() if r.dup_flag) == [("x", True), ("x", True)]
    both = quality.flag_duplicates(df, ["k", "n"], nulls_equal=True)
    assert both.filter("dup_flag").count() == 4
    again = quality.flag_duplicates(quality.flag_duplicates(df, ["k"]), ["k"])
    assert again.columns.count("dup_flag") == 1


def test_bounds_and_lengths(spark):
    df = spark.createDataFrame([(3.0, "abc"), (2.0, ""), (None, None), (float("nan"), "x" * 5), (-1.0, "ab")],
                               "v double, s string")
    assert quality.rows_below(df, "v", 3.0).count() == 2
    assert quality.rows_below(df, "v", 3.0, violations=True).count() == 2
    assert quality.rows_negative(df, "v").count() == 1
    assert quality.rows_compared(df, "v", 3.0, ">=").count() == 2
    assert quality.rows_bad_length(df, "s", 1, 3).count() == 2


def test_orphan_keys_treat_null_as_a_value(spark):
    src = spark.createDataFrame([(1,), (2,), (None,), (None,), (5,)], "k int")
    ref = spark.createDataFrame([(1,), (5,)], "k int")
    assert sorted(quality.orphan_keys(src, ["k"], ref).collect(), key=str) == sorted([(2,), (None,)], key=str)


def test_seeded_token_matches_definition(spark):
    df = spark.createDataFrame([(5,), (123456789,), (None,)], "seed bigint")
    out = {r.seed: (r.t12, r.t4) for r in values.seeded_token(
        values.seeded_token(df, "t12", "seed", 12), "t4", "seed", 4).collect()}
    assert out[5][0] == python_token(5, 12) and out[5][0].startswith(out[5][1])
    assert out[123456789][0] == python_token(123456789, 12)
    assert out[None] == (None, None)
    register_sql_functions(spark)
    row = spark.sql("SELECT seeded_token(12, 5) AS a, seeded_token(0, 5) AS b").first()
    assert row.a == python_token(5, 12) and row.b == ""


def test_text_helpers(spark):
    df = spark.createDataFrame([(" A07 ",), ("a07",), (None,), ("  crm",)], "s string")
    kept = [r.s3 for r in values.keep_exact_length(df, "s", 3, "s3").collect()]
    assert kept == [None, "a07", None, None]
    stripped = [r.c for r in values.strip_pattern(df, "s", r"\s+", "c").collect()]
    assert stripped == ["A07", "a07", None, "crm"]


def test_row_hash_ignores_column_order(spark):
    a = spark.createDataFrame([(1, "x", None)], "n bigint, s string, t string")
    b = a.select("t", "s", "n")
    ha = values.hash_row(a).first().column_values_hash
    assert ha == values.hash_row(b).first().column_values_hash
    assert ha == hashlib.md5(b"1x").hexdigest()
    assert values.hash_row(a, length_prefixed=True).first().column_values_hash != ha


def test_nested_hash_leaves_out_null_fields(spark):
    df = spark.createDataFrame([((None, "b"),), (None,)], "a struct<x:string,y:string>")
    rows = values.hash_nested(df, "a").collect()
    assert rows[0]._hashValue == hashlib.md5(b'{"y":"b"}').hexdigest() and rows[1]._hashValue is None


def test_all_null_columns_on_an_empty_plate_table(spark, small_dir):
    from tablesmith.jobs.common import read

    empty = read(spark, small_dir, "plate_reads").limit(0)
    assert len(quality.all_null_columns(empty).collect()) == len(empty.columns)


def test_check_metrics_have_fixed_names_and_exact_values(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (9.0,), (2.0,)], "v double")
    for name, check, want in [("rows_in_range:v", quality.rows_in_range(df, "v", 1, 9), {"matched": 2, "percent": 40.0}),
                              ("rows_null:v", quality.rows_null(df, "v"), {"null_rows": 1, "percent": 20.0})]:
        assert name in check.rows._jdf.queryExecution().toString()
        assert check.rows.count() == list(want.values())[0]
        assert check.metrics() == want
