"""Saved tables, merges, runs of values, medians, catalog reads and reports on rows built for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tablesmith.errors import SpecError, StepError
from tablesmith.jobs import catalog as catalog_jobs
from tablesmith.jobs import filings, people, plates
from tablesmith.operators import combine, conform, merging, ordering, windows
from tablesmith.plans import pipeline
from tablesmith.sources import files

CATALOG = "domain_prefix string, sequence int, variable_name string, datatype string"


# --- saved tables ------------------------------------------------------------------------------

def test_a_table_is_changed_and_saved_under_its_own_name(spark):
    files.sink_table(spark.range(4), "self_saved")
    for _ in range(2):
        files.sink_table(spark.table("self_saved").withColumn("id", F.col("id") + 10), "self_saved")
    assert sorted(r.id for r in spark.table("self_saved").collect()) == [20, 21, 22, 23]
    assert [t.tableType for t in spark.catalog.listTables() if t.name.startswith("self_saved")] == ["MANAGED"]


def test_a_failed_save_leaves_the_old_rows(spark):
    files.sink_table(spark.range(4), "survivor")
    broken = spark.table("survivor").withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("bigint")))
    with pytest.raises(Exception, match="stop"):
        files.sink_table(broken, "survivor")
    assert spark.table("survivor").count() == 4
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("survivor")] == ["survivor"]


def test_a_repaired_plate_table_stays_as_it_is_when_repaired_again(spark):
    rows = [(1, " b07", None), (1, " b07", None), (2, None, 384), (3, "Q01", None), (4, "A25", 5), (5, "c3", 7), (6, None, None), (7, "P24", 1),
            (8, None, 25), (9, None, 500)]
    files.sink_table(spark.createDataFrame(rows, "read_id int, well string, well_number int"), "plates_to_repair")
    want = [(1, "B07", 31), (2, "P24", 384), (3, "Q01", None), (4, "A25", 5), (5, "c3", 7), (6, None, None), (7, "P24", 1), (8, "B01", 25),
            (9, None, 500)]
    for _ in range(2):
        assert sorted(map(tuple, plates.repair_plate_table(spark, "plates_to_repair").collect())) == want


def test_only_partitions_with_new_rows_get_files(spark, tmp_path):
    path = str(tmp_path / "days")
    first = spark.createDataFrame([(1, "mon"), (2, "tue"), (2, "tue"), (3, None)], "k int, day string")
    late = spark.createDataFrame([(2, "tue"), (3, None), (4, "mon"), (5, "wed")], "k int, day string")

    def names():
        return {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}

    files.append_missing(first, path, "k", "day")
    before = names()
    files.append_missing(late, path, "k", "day")
    after = names()
    assert before.items() <= after.items()
    assert {p.parts[1] for p in set(after) - set(before)} == {"day=mon", "day=wed"}
    for batch in (first, late):
        files.append_missing(batch, path, "k", "day")
    assert names() == after
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5]


# --- merges ------------------------------------------------------------------------------------

PERSON = "id int, name string, home struct<city:string,zip:string>, tags map<string,string>, note string, at int"


def test_upsert_updates_what_changed_and_nothing_else(spark):
    target = spark.createDataFrame([
        (1, "a", ("x", "1"), {"k": "v", "l": "w"}, "n1", 1), (2, "b", None, None, "n2", 1), (3, None, (None, None), {}, "n3", 1),
        (4, "d", ("x", "1"), {"k": "v"}, "n4", 1), (5, "e", None, None, "n5", 1), (None, "f", None, None, "n6", 1)], PERSON)
    updates = spark.createDataFrame([
        (1, "a", ("x", "1"), {"l": "w", "k": "v"}, 9),   # the same values, the map in another order
        (2, "b", (None, None), None, 9),                 # no address became an empty one
        (3, None, (None, None), {}, 9),                  # NULL equals NULL
        (4, None, ("x", "1"), {"k": "v"}, 9),            # a value became NULL
        (6, "new", None, None, 9), (6, "new", None, None, 9), (6, "old", None, None, 8),
        (None, "g", None, None, 9)], "id int, name string, home struct<city:string,zip:string>, tags map<string,string>, at int")
    merged = merging.upsert(target, updates, ["id"], ["at"])
    rows = {r.id: r for r in merged.collect()}
    assert merged.columns == target.columns and merged.count() == 7
    assert {k: (r.name, r.note, r.at) for k, r in rows.items()} == {
        1: ("a", "n1", 1), 2: ("b", "n2", 9), 3: (None, "n3", 1), 4: (None, "n4", 9), 5: ("e", "n5", 1), 6: ("new", None, 9), None: ("g", "n6", 9)}
    assert rows[2].home is not None and rows[5].home is None
    again = merging.upsert(merged, updates, ["id"], ["at"])
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_merging_people_twice_changes_nothing(spark, odd_dir):
    merged = people.people_merge_updates(spark, odd_dir)
    again = merging.upsert(merged, people.updates_as_people(people.updates(spark, odd_dir)), ["person_id"], ["updated_at"])
    rows = sorted(map(str, merged.collect()))
    files.sink_table(again, "people_merged")
    assert sorted(map(str, spark.table("people_merged").collect())) == rows


def test_null_keys_meet_in_a_null_safe_join(spark):
    left = spark.createDataFrame([("p", 1, 10), ("p", None, 20), (None, None, 30), ("q", 2, 40)], "a string, b int, x int")
    right = spark.createDataFrame([("p", 1, 1), ("p", None, 2), (None, None, 3), ("r", 2, 4)], "a string, b int, y int")
    assert set(map(tuple, combine.join_null_safe(left, right, ["a", "b"]).collect())) == {
        ("p", 1, 10, 1), ("p", None, 20, 2), (None, None, 30, 3), ("q", 2, 40, None), ("r", 2, None, 4)}
    assert combine.join_null_safe(left, right, "a,b", "anti").columns == ["a", "b", "x"]
    with pytest.raises(StepError):
        combine.join_null_safe(left, right.withColumnRenamed("y", "x"), ["a", "b"])


def test_the_latest_row_of_each_key(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, "x"), ("k", None, "y"), (None, None, "z"), ("m", 3, "a"), ("m", 3, "a")], "k string, t int, v string")
    assert set(map(tuple, ordering.latest_per_key(df, ["k"], ["t"]).collect())) == {("k", 2, "x"), (None, None, "z"), ("m", 3, "a")}


# --- runs and medians over split groups -----------------------------------------------------------

def test_runs_equal_a_plain_scan_however_the_rows_are_split(spark):
    rng = random.Random(5)
    hot = [("hot", rng.choice([None, *range(40)]), rng.choice([None, 1, 1, 1, 2]), rng.choice([None, "a"])) for _ in range(600)]
    rows = hot + [(None, 1, None, None), ("one", None, 5, "z"), ("one", None, 5, "z"), ("back", 1, 1, "a"), ("back", 2, 2, "a"), ("back", 3, 1, "a")]

    def low(x):
        return (x is not None, x) if x is not None else (False, 0)

    want = set()
    for key in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == key), key=lambda r: (low(r[0]), low(r[1]), (r[2] is not None, r[2] or "")))
        for n, ((v, w), run) in enumerate(itertools.groupby(own, key=lambda r: r[1:]), 1):
            run = list(run)
            want.add((key, n, v, w, run[0][0], run[-1][0], len(run)))
    df = spark.createDataFrame(rows, "k string, t int, v int, w string")
    for parts in (None, 1, 7, 40):
        assert set(map(tuple, windows.value_runs(df, ["k"], "t", ["v", "w"], partitions=parts).collect())) == want


def test_medians_equal_the_statistics_module(spark):
    rng = random.Random(6)
    rows = [("hot", rng.choice([0.5, 1.5, rng.random()])) for _ in range(501)] + [("two", 1.0), ("two", 4.0), ("one", -2.0), (None, 3.0), ("none", None)]
    want = {k: statistics.median([v for g, v in rows if g == k]) for k in ("hot", "two", "one", None)}
    df = spark.createDataFrame(rows, "g string, v double")
    for parts in (None, 5):
        assert {r.g: r.median for r in windows.group_median(df, ["g"], "v", partitions=parts).collect()} == pytest.approx(want)


# --- catalog -------------------------------------------------------------------------------------

def test_each_csv_field_converts_on_its_own(spark, tmp_path):
    catalog = spark.createDataFrame([("d", 1, "count", "Int"), ("d", 2, "amount", "Num"), ("d", 3, "when", "Datetime"), ("d", 4, "size", "float"),
                                     ("e", 1, "note", "Int")], CATALOG)
    (tmp_path / "in.csv").write_text('note,when,count,amount,size\n7,2024-02-29, 7 ,1e3,0.1\n"",2023-02-29,1.5,"1,5",NaN\n,2024-01-02 03:04:05,x, -2. ,\n')
    df = conform.scan_csv_catalogued(spark, str(tmp_path / "in.csv"), catalog, "d")
    assert df.dtypes == [("note", "string"), ("when", "timestamp"), ("count", "bigint"), ("amount", "double"), ("size", "float")]
    rows = [tuple(r) for r in df.collect()]
    assert [r[:4] for r in rows] == [("7", dt.datetime(2024, 2, 29), 7, 1000.0), ("", None, None, None), (None, dt.datetime(2024, 1, 2, 3, 4, 5), None, -2.0)]
    assert rows[0][4] == pytest.approx(0.1) and rows[1][4] != rows[1][4] and rows[2][4] is None


def test_conformance_report_counts_what_would_be_lost(spark):
    catalog = spark.createDataFrame([("d", 1, "n", "Int"), ("d", 2, "x", "Duration"), ("d", 3, "t", "Datetime"), ("d", 4, "s", "Char"), ("d", 5, "N", "Int"),
                                     ("d", 6, "m", "Money"), ("d", 7, "n", "string"), ("d", 8, "k", "Int")], CATALOG)
    df = spark.createDataFrame([(" +7 ", "1e3", "2024-02-30", "", "1", 1.5), ("7.0", "", "2024-02-28 10:00:00", None, None, None), (None, " .5 ", "2024-02-28T10:00", "z", "2", 2.5)],
                               "n string, x string, t string, s string, m string, k double")
    want = [(1, "n", "Int", True, 1, 1), (2, "x", "Duration", True, 0, 1), (3, "t", "Datetime", True, 0, 2), (4, "s", "Char", True, 1, 0),
            (5, "N", "Int", False, None, None), (6, "m", "Money", True, 1, None), (7, "n", "string", True, 1, 0), (8, "k", "Int", True, 1, 0)]
    assert [tuple(r) for r in conform.conformance_report(df, catalog, "d").collect()] == want
    assert {r.null_count for r in conform.conformance_report(df.limit(0), catalog, "d").collect()} == {0, None}
    assert conform.conformance_report(df, catalog, "absent").collect() == []


def test_catalog_drafts_take_the_first_type_that_fits_enough(spark):
    big = str(2 ** 63)
    cols = {"whole": ["1", " -2 ", "+3", "4", "x"], "number": ["1", "2.", "1e3", big, "x"], "day": ["2024-02-29"] * 4 + ["2024-02-30"],
            "mixed": ["1", "2", "3", "x", "y"], "empty": [None] * 5}
    df = spark.createDataFrame(list(zip(*cols.values())), ", ".join(f"{c} string" for c in cols)).withColumn("list", F.array(F.lit(1)))
    want = [("whole", 1, "integer", 5, 1), ("number", 2, "number", 5, 1), ("day", 3, "Datetime", 5, 1), ("mixed", 4, "string", 5, 0),
            ("empty", 5, "string", 0, 0), ("list", 6, "Unknown", 5, 0)]
    assert [tuple(r) for r in conform.draft_catalog(df).collect()] == want


def test_reports_over_the_tables_cover_every_row(spark, odd_dir):
    drafts = catalog_jobs.catalog_draft(spark, odd_dir).collect()
    report = {(r.domain_prefix, r.variable_name): r for r in catalog_jobs.catalog_conformance_report(spark, odd_dir).collect()}
    reads = plates.plates(spark, odd_dir).count()
    counted = {r.variable_name: r.value_count for r in drafts if r.table_name == "plate_reads"}
    for (domain, name), r in report.items():
        if domain == "plate" and r.present:
            assert r.null_count + counted[name] == reads


# --- specs and stored jobs -----------------------------------------------------------------------

def test_an_unknown_table_in_the_last_step_is_reported_before_any_job(spark):
    df = spark.createDataFrame([(1, "a", 5)], "id int, k string, v int")
    spec = [{"function": "pivot_discovered", "params": {"key_column": "k", "value_column": "v"}},  # needs data to know its columns
            {"function": "join", "params": {"other": "no_such_table", "on": "id"}}]
    spark.sparkContext.setJobGroup("names first", "")
    with pytest.raises(SpecError, match="step 2: unknown table 'no_such_table'"):
        pipeline.run_spec(df, spec)
    assert pipeline.named_tables(spec) == [(1, "no_such_table")]
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("names first")) == []
    assert pipeline.run_spec(df, spec, on_error="report").first().function_called == "join"


def test_a_stored_job_reads_each_input_in_its_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,""\n2,\n')
    (tmp_path / "b.json").write_text('{"id": 2, "name": null}\n{"id": 3, "name": "c"}\n')
    job = {"inputs": {"a": {"format": "csv", "schema": "id INT, name STRING"}, "b": {"format": "json", "schema": "id INT, name STRING"}},
           "start": "a", "steps": [{"function": "unionByName", "params": {"other": "b"}}, {"function": "distinct"}]}
    (tmp_path / "job.json").write_text(json.dumps(job))
    paths = {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.json")}
    assert set(map(tuple, pipeline.run_stored_job(spark, str(tmp_path / "job.json"), paths).collect())) == {(1, ""), (2, None), (3, "c")}
    with pytest.raises(SpecError, match="no path for b"):
        pipeline.run_stored_job(spark, str(tmp_path / "job.json"), {"a": paths["a"]})
    job["steps"].append({"function": "exceptAll", "params": "c"})
    (tmp_path / "job.json").write_text(json.dumps(job))
    with pytest.raises(SpecError, match="unknown table 'c'"):
        pipeline.run_stored_job(spark, str(tmp_path / "job.json"), {"a": "/nowhere", "b": "/nowhere"})


def test_step_reports_are_not_cut_short_by_later_steps(spark):
    spec = [{"function": "filter", "params": "id > 9"}, {"function": "groupBy", "params": {"args": ["k"]}}, {"function": "count"},
            {"function": "limit", "params": 2}]
    rows = [tuple(r) for r in pipeline.step_report(spark.range(100).selectExpr("id", "id % 7 AS k"), spec).orderBy("step").collect()]
    assert rows == [(0, None, 100, 2, [], []), (1, "filter", 90, 2, [], []), (2, "groupBy", None, 2, [], []),
                    (3, "count", 7, 2, ["count"], ["id"]), (4, "limit", 2, 2, [], [])]


# --- filings -------------------------------------------------------------------------------------

def test_a_new_delivery_moves_only_the_time_of_an_owner(spark):
    # Made-up filings.
    def filing(company="C1", link="/o/1", **data):
        return json.dumps({"data": {"links": {"self": link}, **data}, "company_number": company}, indent=1)

    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    lines = [(1, day[0], filing(name="Old", natures_of_control=["b", None, "a", "b"])), (2, day[1], filing(name="New", natures_of_control=["b", None, "a", "b"], x=1)),
             (3, day[2], filing(link="/o/2", name="Gone", ceased_on="2024-01-01")), (4, day[1], filing(link="/o/2", name="Gone")),
             (5, day[3], filing(company=None)), (6, day[3], None), (7, day[3], "{}"), (8, day[3], filing()[:-5]), (9, day[4], filing(link="/o/3", ceased_on=None))]
    schema = "line_id int, received_at timestamp, payload string"
    got = {r.owner_link: r for r in filings.current_owners(spark.createDataFrame(lines, schema)).collect()}
    assert set(got) == {"/o/1", "/o/3"} and got["/o/3"].natures_of_control == []
    assert (got["/o/1"].name, got["/o/1"].natures_of_control, got["/o/1"].received_at) == ("New", ["a", "b"], day[1])
    again = filings.current_owners(spark.createDataFrame([*lines, (10, day[7], lines[1][2])], schema)).filter("owner_link = '/o/1'").first()
    assert again.asDict() == {**got["/o/1"].asDict(), "received_at": day[7]}
