"""Skew-safe windows, record linkage, sinks and streams against direct versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesmith.operators import linkage, windows
from tablesmith.sources import files
from tablesmith.streaming.files import run_incremental


@pytest.fixture
def skewed(spark):
    """One very large group, ties, repeated rows, NULL groups, NULL and NaN values."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        group = "hot" if i % 3 else rng.choice(["g1", "g2", None])
        value = rng.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5, -1.0]) if i % 5 == 0 else float(rng.randint(0, 40))
        order = None if i % 17 == 0 else rng.randint(0, 50)
        rows.append((i, group, order, value))
    rows += rows[:30]  # exact repeats
    return spark.createDataFrame(rows, "id bigint, g string, t int, v double")


def _norm(rows):
    def one(x):
        return "NaN" if isinstance(x, float) and x != x else x
    return Counter(tuple(one(x) for x in r) for r in rows)


def test_rank_matches_window_rank(skewed):
    got = windows.rank_desc(skewed, ["g"], "v", "rk", partitions=7).select(
        "id", "g", "v", "rk")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = skewed.select("id", "g", "v", F.rank().over(w).cast("int").alias("rk"))
    assert _norm(got.collect()) == _norm(want.collect())


def test_running_total_matches_range_window(skewed):
    got = windows.running_total(skewed, ["g"], "t", "v", "run", partitions=5).select(
        "id", "g", "t", "run")
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    want = skewed.select("id", "g", "t", F.sum("v").over(w).alias("run"))

    def rounded(rows):
        return _norm([(r[0], r[1], r[2], None if r[3] is None else (r[3] if r[3] != r[3] else round(r[3], 6)))
                      for r in rows])
    assert rounded(got.collect()) == rounded(want.collect())


def test_previous_value_matches_lag(skewed):
    got = windows.previous_value(skewed, ["g"], ["t", "id"], "v", "prev", partitions=6)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "id")
    want = skewed.select("g", "t", "id", "v", F.lag("v").over(w).alias("prev"))
    assert _norm(got.select("g", "t", "id", "v", "prev").collect()) == _norm(want.collect())


def test_window_column_default_frame_includes_ties(spark):
    df = spark.createDataFrame([("p", 1, 1.0), ("p", 1, 2.0), ("p", 2, 4.0)], "g string, t int, v double")
    out = windows.window_column(df, "s", "v", "sum", ["g"], ["t"])
    assert sorted(r.s for r in out.collect()) == [3.0, 3.0, 7.0]
    ranked = windows.window_column(df, "r", None, "dense_rank", ["g"], [("t", "desc")])
    assert sorted(r.r for r in ranked.collect()) == [1, 2, 2]


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, _ in pairs:
        if node is not None:
            parent.setdefault(node, node)
    by_value = {}
    for node, value in pairs:
        if node is not None and value is not None:
            by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_linkage_matches_union_find(spark):
    rng = random.Random(11)
    pairs = [(i, f"v{i}") for i in range(0, 60, 1)]            # a long chain through shared values
    pairs += [(i + 1, f"v{i}") for i in range(0, 59, 2)]
    pairs += [(rng.randint(100, 160), rng.choice(["h", "k", None, f"u{rng.randint(0, 30)}"])) for _ in range(150)]
    pairs += [(None, "h"), (200, None), (201, None), (5, "v5")]  # NULL ids, unlinked ids, repeats
    df = spark.createDataFrame(pairs, "ext bigint, val string")
    got = {r.ext: (r.cluster_id, r.cluster_size) for r in linkage.link_by_shared_value(df, "ext", "val").collect()}
    assert got == _brute_clusters(pairs)


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", None), (2, "", 1.5)], "k int, s string, d double")
    files.sink_parquet(df, str(tmp_path / "p"))
    assert sorted(files.scan_parquet(spark, str(tmp_path / "p")).collect()) == sorted(df.collect())
    files.sink_csv(df, str(tmp_path / "c"))
    back = files.scan_csv_typed(spark, str(tmp_path / "c"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = files.scan_csv(spark, str(tmp_path / "c"))
    assert all(t == "string" for _, t in text.dtypes)
    files.sink_table(df, "sink_round_trip")
    files.sink_table(df, "sink_round_trip")
    assert files.scan_table(spark, "sink_round_trip").count() == 2


def test_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src = tmp_path / "src"
    spark.range(0, 50).withColumn("v", F.col("id") * 2).write.mode("append").parquet(str(src))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def double(stream):
        return stream.select("id", (F.col("v") * 2).alias("w"))

    first = run_incremental(spark, str(src), "*.parquet", double, out, ckpt)
    assert first.count() == 50
    again = run_incremental(spark, str(src), "*.parquet", double, out, ckpt)
    assert again.count() == 50
    spark.range(50, 80).withColumn("v", F.col("id") * 2).write.mode("append").parquet(str(src))
    final = run_incremental(spark, str(src), "*.parquet", double, out, ckpt)
    assert final.count() == 80 and final.select("id").distinct().count() == 80
    assert os.path.isdir(out)


def test_hot_group_is_split_over_partitions(spark):
    # one group holds a third of the rows
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") * 7 % 1000).cast("double").alias("v"))
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("_cnt"))
    tagged = windows._range_tagged(counts, [F.col("g").asc_nulls_first(), F.col("v").desc_nulls_last()], 8)
    hot_parts = tagged.filter(F.col("g") == "hot").select("_pid").distinct().count()
    assert hot_parts > 1
    got = windows.rank_desc(df, ["g"], "v", "rk", partitions=8).filter("g = 'hot'")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.filter("g = 'hot'").select("g", "v", F.rank().over(w).cast("int").alias("rk"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_large_groups_of_copies_expand_in_chunks(spark):
    keyed = spark.createDataFrame([("a", 1.0, 7), ("b", 2.0, 1), ("c", None, 23)], "k string, v double, _cnt long")
    out = windows._expand_copies(keyed, chunk=5)
    got = Counter((r.k, r._copy) for r in out.collect())
    want = Counter([("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 24)])
    assert got == want


@pytest.mark.parametrize("fn,start,end", [("avg", -2, 0), ("sum", -1, 1), ("first", -1, -1), ("first", 2, 2),
                                           ("max", 0, 3), ("count", -3, -1)])
def test_bounded_row_frames_match_spark_windows(skewed, fn, start, end):
    data = skewed.dropDuplicates(["id"])  # a unique order, so frames are well defined
    got = windows.window_rows(data, "w", "v", fn, ["g"], ["t", "id"], start, end, partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(start, end)
    want = data.select("*", F.call_function(fn, F.col("v")).over(w).alias("w"))

    def rounded(rows):
        return _norm([(r.id, None if r.w is None else (r.w if r.w != r.w else round(r.w, 6))) for r in rows])
    assert rounded(got.collect()) == rounded(want.collect())
    assert got.columns == data.columns + ["w"]


def test_window_column_skew_safe_lag_matches_plain_lag(skewed):
    data = skewed.dropDuplicates(["id"])
    got = windows.window_column(data, "p", "v", "lag", ["g"], ["t", "id"], extra_args=[2], skew_safe=True)
    plain = windows.window_column(data, "p", "v", "lag", ["g"], ["t", "id"], extra_args=[2])
    assert _norm(got.select("id", "p").collect()) == _norm(plain.select("id", "p").collect())


def test_bounded_row_frames_over_a_large_tie(spark):
    # the hot tie holds identical rows, so any order among them gives the same results
    rows = [("hot", 1, 5.0)] * 300 + [("hot", 2, 1.0), ("cold", 1, 2.0), ("cold", 2, 3.0)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = windows.window_rows(df, "c", "v", "count", ["g"], ["t"], -2, 0, partitions=4)
    w = Window.partitionBy("g").orderBy("t").rowsBetween(-2, 0)
    want = df.select("*", F.count("v").over(w).alias("c"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_row_level_operators_accept_streams(spark, tmp_path):
    from tablesmith.operators import columns, combine, nested

    src = tmp_path / "src"
    rows = [(1, "x", '{"a": 1}'), (2, "y", "{bad"), (3, None, '{"a": 3}')]
    spark.createDataFrame(rows, "id bigint, code string, j string").write.parquet(str(src))
    lookup = spark.createDataFrame([(1, "x", "X"), (1, "y", "Y")], "step int, x string, y string")

    def steps(stream):
        named = combine.lookup_value(stream, lookup, 1, "code", "name")
        parsed = nested.parse_json(named, "j", "a int")
        return columns.sanitize_names(nested.flatten_structs(parsed))

    out = run_incremental(spark, str(src), "*.parquet", steps, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted(tuple(r) for r in out.select("id", "name", "j__a").collect()) == \
        [(1, "X", 1), (2, "Y", None), (3, None, 3)]


def test_running_total_keeps_large_integers_exact(spark):
    df = spark.createDataFrame([("a", 1, 9007199254740993), ("a", 2, 1)], "g string, t int, v bigint")
    out = windows.running_total(df, ["g"], "t", "v", "s")
    assert dict(out.dtypes)["s"] == "bigint"
    assert sorted(r.s for r in out.collect()) == [9007199254740993, 9007199254740994]


def test_a_stream_reads_exactly_one_table(spark, tmp_path):
    from tablesmith.streaming.files import append_new, stream_table

    table = str(tmp_path / "reads.parquet")
    spark.range(4).repartition(2).write.parquet(table)
    spark.range(50, 60).write.parquet(str(tmp_path / "reads_backup.parquet"))
    run = lambda: append_new(stream_table(spark, table), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted(r.id for r in run().collect()) == [0, 1, 2, 3]
    spark.range(4, 6).write.mode("append").parquet(table)
    assert sorted(r.id for r in run().collect()) == [0, 1, 2, 3, 4, 5]


def test_pivot_names_do_not_depend_on_the_plan(spark):
    from tablesmith.operators import reshape

    df = spark.createDataFrame([(1, 0.00001, 5), (1, 2.0, 6), (2, None, 7)], "g int, k double, v int")
    short = reshape.pivot_listed(df, "k", "v", "max")
    long = reshape.pivot_listed(df, "k", "v", F.max)
    assert short.schema == long.schema and short.columns == ["g", "1e-05", "2.0", "null"]
    assert sorted(map(tuple, short.collect())) == sorted(map(tuple, long.collect())) == [(1, 5, 6, None), (2, None, None, 7)]


def test_pivot_view_in_a_schema(spark):
    from tablesmith.operators import reshape

    spark.sql("CREATE SCHEMA IF NOT EXISTS pivots")
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "g int, key_column string, value string")
    assert [tuple(r) for r in reshape.pivot_view(df, "pivots.wide", overwrite=True).collect()] == [(1, "x", "y")]
