"""Jobs without reference SQL, checked against independent computations on the test tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesmith.jobs import extracts, filings, people, plates
from tablesmith.jobs.common import table_path
from tablesmith.operators import quality


def test_filing_flatten_matches_json_extraction(spark, small_dir):
    out = filings.filing_json_flatten_load(spark, small_dir)
    src = table_path(small_dir, "filing_lines")
    con = duckdb.connect()
    counts = {(r.line_id, r.n) for r in out.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = set(con.execute(f"""
        SELECT line_id, greatest(1, coalesce(CASE WHEN json_valid(payload)
               THEN json_array_length(payload, '$.data.natures_of_control') END, 0))
        FROM '{src}'""").fetchall())
    assert counts == want
    years = {r.line_id: r.y for r in out.select("line_id", F.col("payload__data__date_of_birth__year").alias("y"))
             .distinct().collect()}
    want_years = dict(con.execute(f"""
        SELECT line_id, CASE WHEN json_valid(payload) THEN payload->>'$.data.date_of_birth.year' END
        FROM '{src}'""").fetchall())
    assert years == want_years
    assert dict(out.dtypes)["payload__data__date_of_birth__month"] == "bigint"


def test_linkage_matches_union_find_on_extracts(spark, small_dir):
    rows = extracts.extracts(spark, small_dir).select("external_id", "id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, _ in rows:
        if e is not None:
            parent.setdefault(e, e)
    by_value = {}
    for e, i in rows:
        if e is not None and i is not None:
            by_value.setdefault(i, []).append(e)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.external_id: (r.cluster_id, r.cluster_size)
           for r in extracts.link_records_transitively(spark, small_dir).collect()}
    assert got == want


def test_approximate_profile_within_ten_percent(spark, small_dir):
    approx = {r.column_name: r for r in plates.column_profile_approx(spark, small_dir).collect()}
    exact = {r.column_name: r for r in quality.column_profile(plates.plates(spark, small_dir), list(approx)).collect()}
    for name, a in approx.items():
        e = exact[name]
        assert abs(a.distinct_estimate - e.distinct_count) <= 0.1 * e.distinct_count
        assert (a.min_value, a.max_value, a.null_count, a.max_length) == \
            (e.min_value, e.max_value, e.null_count, e.max_length)


def test_people_flatten_rows_and_columns(spark, small_dir):
    out = people.people_flatten_to_csv(spark, small_dir)
    ppl = people.people(spark, small_dir).filter(F.size("attributes") > 0)
    expected = ppl.select(F.greatest(F.lit(1), F.coalesce(F.size("phoneNumbers"), F.lit(0))).alias("n")) \
        .agg(F.sum("n")).first()[0]
    assert out.count() == expected
    assert {"attributes__team", "attributes__Team", "phoneNumbers__number", "address__city"} <= set(out.columns)
    assert not [t for _, t in out.dtypes if t.startswith(("struct", "array", "map"))]


def test_schema_drift_report(spark, small_dir):
    rows = {(r.side, r.name): (r.type, r.renamed_or_retyped)
            for r in people.schema_drift_report(spark, small_dir).collect()}
    assert rows[("left", "age")] == ("bigint", True) and rows[("right", "age")] == ("string", True)
    assert rows[("left", "location")][1] is False and rows[("right", "Location")][1] is False
    assert ("left", "person_id") not in rows


def test_streaming_jobs_resume_without_repeats(spark, small_dir):
    reads = plates.plates(spark, small_dir).count()
    first = plates.plate_stream_validate(spark, small_dir).count()
    again = plates.plate_stream_validate(spark, small_dir).count()
    assert first == again == reads
    lines = filings.filings(spark, small_dir).count()
    out = filings.filing_stream_unpivot(spark, small_dir)
    filings.filing_stream_unpivot(spark, small_dir)
    assert out.count() == 4 * lines
    assert out.groupBy("line_id", "key_column").count().filter("count > 1").count() == 0


def test_skew_safe_windows_equal_plain_windows_on_plate_reads(spark, small_dir):
    from tablesmith.operators import windows

    reads = plates.plates(spark, small_dir)

    def rows(df, cols):
        return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
                       for r in df.select(*cols).collect()), key=repr)

    def over(group, *order):
        return Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])

    ranked = windows.rank_desc(reads, ["experiment_id"], "signal_rfu", "r")
    by_signal = Window.partitionBy("experiment_id").orderBy(F.col("signal_rfu").desc_nulls_last())
    assert rows(ranked, ["read_id", "r"]) == rows(reads.withColumn("r", F.rank().over(by_signal)), ["read_id", "r"])
    totals = windows.running_total(reads, ["plate_id"], "read_at", "od_600", "s")
    plain = reads.withColumn("s", F.sum("od_600").over(over("plate_id", "read_at")))
    assert rows(totals.withColumn("s", F.round("s", 6)), ["read_id", "s"]) == rows(plain.withColumn("s", F.round("s", 6)), ["read_id", "s"])
    prev = windows.previous_value(reads, ["plate_id"], ["read_at", "read_id"], "signal_rfu", "p")
    plain = reads.withColumn("p", F.lag("signal_rfu").over(over("plate_id", "read_at", "read_id")))
    assert rows(prev, ["read_id", "p"]) == rows(plain, ["read_id", "p"])
