"""Joins, lookups, reshaping, nesting and JSON, checked against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.errors import MissingColumnsError
from tablesmith.operators import combine, nested, reshape


def _left_right(spark):
    left = [("a", 1, 1), ("a", 1, 1), ("b", 2, 2), (None, 3, 3), ("c", None, 4), (None, None, 5), ("d", 9, 6)]
    right = [("a", 2, 10), ("b", 2, 11), ("b", 7, 12), (None, 3, 13), ("z", 1, 14), ("q", 99, 15)]
    l_df = spark.createDataFrame(left, "k1 string, k2 int, lv int")
    r_df = spark.createDataFrame(right, "rk1 string, rk2 int, rv int")
    return left, right, l_df, r_df


def _brute_or_join(left, right, how):
    def match(lrow, rrow):
        return any(a is not None and b is not None and a == b for a, b in zip(lrow[:2], rrow[:2]))
    out = []
    if how in ("semi", "anti"):
        for lr in left:
            hit = any(match(lr, rr) for rr in right)
            if hit == (how == "semi"):
                out.append(lr)
        return Counter(out)
    for lr in left:
        for rr in right:
            if match(lr, rr):
                out.append(lr + rr)
    if how in ("left", "full"):
        out += [lr + (None, None, None) for lr in left if not any(match(lr, rr) for rr in right)]
    if how in ("right", "full"):
        out += [(None, None, None) + rr for rr in right if not any(match(lr, rr) for lr in left)]
    return Counter(out)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_any_key_join_equals_brute_force(spark, how):
    left, right, l_df, r_df = _left_right(spark)
    got = combine.join_any_key(l_df, r_df, "k1, k2", ["rk1", "rk2"], how)
    assert Counter(tuple(r) for r in got.collect()) == _brute_or_join(left, right, how)


def test_any_key_join_is_not_a_nested_loop(spark):
    _, _, l_df, r_df = _left_right(spark)
    plan = combine.join_any_key(l_df, r_df, ["k1", "k2"], ["rk1", "rk2"], "full")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_all_keys_join_never_matches_null(spark):
    _, _, l_df, r_df = _left_right(spark)
    out = combine.join_all_keys(l_df, r_df, ["k1", "k2"], ["rk1", "rk2"], "left")
    matched = out.filter(F.col("r.rv").isNotNull()).select("l.lv", "r.rv").collect()
    assert matched == [Row(lv=2, rv=11)] and out.count() == 7


def test_lookups_and_translation(spark):
    df = spark.createDataFrame([(1, "x", 1.5, 2), (2, "y", 2.5, 3), (3, None, 3.5, 4), (4, "w", 4.5, 5)],
                               "id int, code string, a double, b int")
    lookup = spark.createDataFrame([(1, "x", "X1"), (1, "x", "X2"), (1, "y", "Y"), (2, "x", "a"), (2, "y", "b"),
                                    (2, "w", None)], "step int, x string, y string")
    named = combine.lookup_value(df, lookup, 1, "code", "name")
    assert sorted((r.id, r.name) for r in named.collect()) == [(1, "X1"), (1, "X2"), (2, "Y"), (3, None), (4, None)]
    cells = {r.id: r.cell for r in combine.lookup_cell(df, lookup, 2, "code", "cell").collect()}
    assert cells == {1: 1.5, 2: 3.0, 3: None, 4: None}
    bad = spark.createDataFrame([(3, "x", "nope")], "step int, x string, y string")
    with pytest.raises(MissingColumnsError):
        combine.lookup_cell(df, bad, 3, "code", "cell")
    trans = spark.createDataFrame([(1, 2, "ignored")], "l bigint, t bigint, other string")
    src = spark.createDataFrame([(0, 1, "hello")], "i bigint, s bigint, field_1 string")
    out = combine.translate_values(src, trans, "s", "l", "t")
    assert out.columns == ["i", "s", "field_1"] and out.collect() == [Row(i=0, s=2, field_1="hello")]
    assert combine.translate_values(src, trans.filter("l = 5"), "s", "l", "t", "inner").count() == 0


def test_union_by_exact_name(spark):
    a = spark.createDataFrame([(1, 10)], "id bigint, age bigint")
    b = spark.createDataFrame([(" 41", 2, "x")], "age string, id bigint, Id string")
    out = combine.union_tables([a, b])
    assert out.columns == ["id", "age", "Id"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "10", None), (2, " 41", "x")]


def test_union_matches_names_without_regard_to_case(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, place string")
    b = spark.createDataFrame([("y", 2)], "Place string, id bigint")
    out = combine.union_tables([a, b])
    assert out.columns == ["id", "place"] and sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y")]


def test_unpivot_then_pivot_round_trip(spark):
    wide = spark.createDataFrame([(i, f"n{i}", i * 10, None if i % 2 else i) for i in range(5)],
                                 "id bigint, name string, score bigint, extra bigint")
    long = reshape.unpivot_listed(wide, ["id"], ["name", "score", "extra"])
    assert long.count() == 15 and dict(long.dtypes)["value"] == "string"
    back = reshape.pivot_listed(long, values=["name", "score", "extra"])
    expect = {(r.id, r.name, str(r.score), None if r.extra is None else str(r.extra)) for r in wide.collect()}
    assert {(r.id, r.name, r.score, r.extra) for r in back.collect()} == expect
    discovered = reshape.pivot_discovered(long)
    assert discovered.columns == ["id", "extra", "name", "score"]
    rest = reshape.unpivot_rest(wide, ["id"])
    assert rest.columns == ["id", "property_key", "property_value"] and rest.count() == 15


def test_pivot_count_is_null_for_empty_cells_and_long_lists(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", None), (2, "b", 3), (3, None, 4)], "g int, k string, v int")
    short = {r.g: (r.a, r.b) for r in reshape.pivot_listed(df, "k", "v", "count", ["a", "b"]).collect()}
    assert short == {1: (1, None), 2: (None, 1), 3: (None, None)}
    many = [f"v{i}" for i in range(reshape.CONDITIONAL_PIVOT_MAX + 1)] + ["a", "b"]
    wide = {r.g: (r.a, r.b) for r in reshape.pivot_listed(df, "k", "v", "count", many).collect()}
    assert wide == short


def test_pivot_view_round_trip(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "g int, key_column string, value string")
    view = reshape.pivot_view(df, "pivot_test_view", overwrite=True)
    assert view.collect() == [Row(g=1, a="x", b="y")]


@pytest.fixture
def nested_df(spark):
    schema = ("id bigint, m map<string,int>, a array<int>, "
              "b array<struct<v:int>>, s struct<p:string, q:struct<r:int>>")
    rows = [(1, {"x": 1, "Y": 2}, [1, 2], [(10,), (11,)], ("p1", (5,))),
            (2, None, None, [], None),
            (3, {}, [], None, ("p3", None)),
            (4, {"x": 3}, [7], [(12,)], ("p4", (6,)))]
    return spark.createDataFrame(rows, schema)


def test_flatten_structs_breadth_first(nested_df):
    out = nested.flatten_structs(nested_df)
    assert out.columns == ["id", "m", "a", "b", "s__p", "s__q__r"]
    assert out.count() == 4


def test_flatten_all_rows_and_columns(nested_df):
    out = nested.flatten_all(nested_df)
    # the first nested column is expanded each time and its output moves to the end
    assert out.columns == ["id", "m__Y", "m__x", "a", "s__p", "b__v", "s__q__r"]
    nested.require_flat(out)
    counts = Counter(r.id for r in out.collect())
    # ids 2 and 3 have a NULL or empty map and are dropped; sibling arrays multiply
    assert counts == {1: 4, 4: 1}


def test_flatten_arrays_keeps_null_and_empty(nested_df):
    out = nested.flatten_arrays(nested_df.select("id", "a"))
    assert Counter(r.id for r in out.collect()) == {1: 2, 2: 1, 3: 1, 4: 1}


def test_flatten_map_rows(nested_df):
    out = nested.flatten_map_rows(nested_df.select("id", "m"), "id")
    assert out.columns == ["m__id", "m__key_column", "m__value"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Y", 2), (1, "x", 1), (4, "x", 3)]


def test_parse_json_declared_and_inferred(spark):
    rows = [(1, '{"a": 1, "d": {"y": "1985", "m": 2}, "e": [1, 2]}'), (2, '{"a": 2, "d": {"y": 1990}}'),
            (3, '{"a": '), (4, None), (5, "{}")]
    df = spark.createDataFrame(rows, "id int, j string")
    declared = nested.parse_json(df, "j", "a bigint, d struct<y int, m int>")
    got = {r.id: r.j for r in declared.collect()}
    assert got[1] == Row(a=1, d=Row(y=None, m=2)) and got[2].d.y == 1990
    assert got[3] is None and got[4] is None and got[5] == Row(a=None, d=None)
    inferred = nested.parse_json_inferred(df, "j", "parsed")
    fields = {f.name: f.dataType for f in inferred.schema["parsed"].dataType.fields}
    assert fields["a"] == T.LongType() and fields["e"] == T.ArrayType(T.LongType())
    assert fields["d"]["y"].dataType == T.StringType()
    years = sorted(r.parsed.d.y for r in inferred.collect() if r.parsed is not None and r.parsed.d is not None)
    assert years == ["1985", "1990"]


def test_variant_schema_conversion():
    text = "OBJECT<`VOID`: VARIANT, a: DECIMAL(21,1), b: ARRAY<OBJECT<c: VOID>>, `x y`: BIGINT>"
    assert nested.variant_schema_to_ddl(text) == \
        "STRUCT<`VOID`: STRING, a: DOUBLE, b: ARRAY<STRUCT<c: STRING>>, `x y`: BIGINT>"


def test_cross_join_multiplies(spark):
    a = spark.range(5)
    b = spark.createDataFrame([(1,), (2,), (3,)], "s int")
    assert combine.join_cross(a, b).count() == 15


def test_random_or_join_matches_brute_force(spark):
    rng = random.Random(7)
    left = [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), i) for i in range(40)]
    right = [(rng.choice(["a", "c", None]), rng.choice([2, 3, None]), 100 + i) for i in range(30)]
    l_df = spark.createDataFrame(left, "k1 string, k2 int, lv int")
    r_df = spark.createDataFrame(right, "rk1 string, rk2 int, rv int")
    for how in ("inner", "full", "anti"):
        got = combine.join_any_key(l_df, r_df, ["k1", "k2"], ["rk1", "rk2"], how)
        assert Counter(tuple(r) for r in got.collect()) == _brute_or_join(left, right, how)


def test_keep_top_distinct_is_a_superset_of_the_answer(spark):
    from tablesmith.operators.ordering import keep_top_distinct

    rng = random.Random(5)
    rows = [(rng.choice([None, float("nan"), 1.0, 2.0, 3.0, 2.5]), rng.randint(0, 9)) for _ in range(300)]
    rows += rows[:100]  # copies
    df = spark.createDataFrame(rows, "v double, k int").repartition(6)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_first()]
    want = [tuple(r) for r in df.dropDuplicates().orderBy(*order).limit(7).collect()]
    kept = keep_top_distinct(df, 7, [("v", "desc"), "k"])
    got = [tuple(r) for r in kept.dropDuplicates().orderBy(*order).limit(7).collect()]
    assert [("NaN" if x != x else x) for r in got for x in r] == [("NaN" if x != x else x) for r in want for x in r]
    assert kept.count() <= 7 * 6


def test_broadcast_only_within_checked_bounds(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS s")

    def hinted(frame):
        return "broadcast" in frame._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(combine.bounded_broadcast(df))
    assert not hinted(combine.bounded_broadcast(df, max_bytes=5000))
    assert not hinted(combine.bounded_broadcast(df, max_rows=5))


def test_guards_on_views_keys_and_lookup_kinds(spark, tmp_path):
    from tablesmith.errors import StepError

    df = spark.createDataFrame([(1, "a", "x")], "g int, key_column string, value string")
    reshape.pivot_view(df, "guarded_pivot_view", overwrite=True)
    with pytest.raises(StepError, match="overwrite"):
        reshape.pivot_view(df, "guarded_pivot_view")
    left = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(StepError, match="equal length"):
        combine.join_all_keys(left, left, ["a", "b"], ["a"])
    lookup_csv = tmp_path / "lookup"
    spark.createDataFrame([(1, "a", "A")], "step int, x string, y string").write.csv(str(lookup_csv), header=True)
    with pytest.raises(StepError, match="unknown lookup type"):
        combine.lookup_many(df, {"new": [str(lookup_csv), 1, "key_column", "sideways"]})
    enriched = combine.lookup_many(df, {"new": [str(lookup_csv), 1, "key_column"]})
    assert enriched.collect()[0].new == "A"


def test_pivot_view_over_keys_that_are_no_numbers(spark):
    df = spark.createDataFrame([(1, float("nan"), 5), (1, float("-inf"), 6), (1, 2.5, 7)], "id int, k double, v int")
    view = reshape.pivot_view(df, "nan_pivot_view", "k", "v", overwrite=True)
    assert view.first().asDict() == {"id": 1, "NaN": 5, "-Infinity": 6, "2.5": 7}
