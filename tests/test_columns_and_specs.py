"""Projection, renaming, derived columns, filters and specs on small built tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablesmith.errors import ExistingColumnsError, MissingColumnsError, SpecError, StepError
from tablesmith.operators import columns, conform, filters
from tablesmith.plans import pipeline


@pytest.fixture
def wards(spark):
    """Beds per hospital ward, with column names that SQL must quote."""
    return spark.sql("SELECT id AS `ward.id`, id * 4 AS `beds, free`, concat('W', id) AS Label FROM range(3)")


@pytest.fixture
def stock(spark):
    return spark.sql("SELECT concat('bin', id) AS bin, id AS pieces, id / 8 AS weight FROM range(1, 8)")


def test_selecting_keeps_every_row_and_the_asked_order(wards):
    assert columns.select_strict(wards, ["Label", "ward.id"]).columns == ["Label", "ward.id"]
    assert columns.select_present(wards, ["label", "beds, free", "Label"]).columns == ["beds, free", "Label"]
    assert columns.select_except(wards, ["ward.id", "label"]).columns == ["beds, free", "Label"]
    assert columns.drop_present(wards, ["ward.id", "floor"]).columns == ["beds, free", "Label"]
    assert columns.drop_present(wards, ["ward.id"]).count() == wards.count()
    with pytest.raises(MissingColumnsError, match="label"):
        columns.select_strict(wards, ["Label", "label"])


def test_renaming_is_done_all_at_once(wards):
    turned = columns.rename_strict(wards, {"ward.id": "Label", "Label": "beds, free", "beds, free": "ward.id"})
    assert turned.columns == ["Label", "ward.id", "beds, free"]
    assert turned.collect() == wards.collect()
    with pytest.raises(MissingColumnsError, match="floor"):
        columns.rename_strict(wards, {"floor": "storey"})
    assert columns.rename_present(wards, {"floor": "storey", "ward.id": "ward"}).columns[0] == "ward"
    assert columns.rename_one(wards, "floor", "storey").columns == wards.columns


def test_sanitized_names_lose_spaces_and_special_characters(spark):
    """Each character by itself between two letters: white space goes, the others become two underscores."""
    for char, between in [(" ", ""), *[(c, "__") for c in ",;{}()\n\t=.-/"]]:
        assert columns.sanitize_names(spark.range(1).toDF(f"a{char}b")).columns == [f"a{between}b"]
    with pytest.raises(StepError):
        columns.sanitize_names(spark.sql("SELECT 1 AS `a b`, 2 AS ab"))


def test_derived_columns_never_overwrite_unless_told_to(stock):
    out = columns.derive_columns(stock, {"pieces": "-1", "heavy": "weight > 0.5"})
    assert out.columns == [*stock.columns, "heavy"] and out.filter("heavy").count() == 3 and out.filter("pieces < 0").count() == 0
    with pytest.raises(ExistingColumnsError, match="pieces"):
        columns.derive_strict(stock, {"pieces": "-1"})
    replaced = columns.set_column(stock, "pieces", F.lit(0))
    assert replaced.columns == stock.columns and replaced.filter("pieces = 0").count() == 7


def test_select_exprs_accepts_both_item_keys(stock):
    out = columns.select_exprs(stock, [{"new_column": "half", "transform": "pieces / 2"},
                                       {"new_column": "tag", "expression": "substr(bin, 4)"}])
    assert out.columns == ["half", "tag"] and {(r.half, r.tag) for r in out.collect()} == {(i / 2, str(i)) for i in range(1, 8)}


def test_filters_null_drops_and_empty_keeps_all(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    assert filters.filter_all(df, ["v > 0", "v < 3"]).count() == 1
    assert filters.filter_any(df, ["v < 2", "v > 4"]).count() == 2
    assert filters.filter_any(df, []).count() == 3 and filters.filter_all(df).count() == 3


def test_a_dict_names_parameters_and_a_list_is_one_argument(stock):
    spec = [{"function": "filter_all", "params": ["pieces > 2", "weight < 0.7"]},
            {"function": "rename_one", "params": {"existing": "bin", "new": "place"}},
            {"function": "drop_present", "params": ["weight"]}]
    out = pipeline.run_spec(stock, spec)
    assert out.columns == ["place", "pieces"] and out.count() == 3


def test_pipeline_validates_before_running(stock):
    with pytest.raises(SpecError, match="no_such_step"):
        pipeline.run_spec(stock, [{"function": "select_strict", "params": ["bin"]},
                                         {"function": "no_such_step"}])
    with pytest.raises(SpecError, match="parameters"):
        pipeline.run_spec(stock, [{"function": "rename_one", "params": {"wrong": 1}}])


def test_pipeline_report_mode_returns_error_table(stock):
    spec = [{"function": "select_strict", "params": ["bin", "Bin"]}, {"function": "sanitize_names"}]
    out = pipeline.run_spec(stock, spec, on_error="report")
    row = out.collect()
    assert out.columns == ["function_called", "error_message"] and len(row) == 1
    assert row[0].function_called == "select_strict" and "Bin" in row[0].error_message


def test_pipeline_native_and_custom_steps(stock):
    registry = pipeline.StepRegistry()
    registry.register("keep_over", lambda df, limit=0: df.filter(F.col("pieces") > limit))
    spec = [{"function": "keep_over", "params": {"limit": 2}},
            {"function": "orderBy", "params": {"args": ["pieces"], "ascending": False}},
            {"function": "limit", "params": {"num": 2}}]
    out = pipeline.run_spec(stock, spec, registry=registry)
    assert [r.pieces for r in out.collect()] == [7, 6]


def test_pipeline_from_json_file(stock, tmp_path):
    path = tmp_path / "spec.json"
    path.write_text(json.dumps([{"function": "filter_any", "params": ["bin = 'bin1'", "pieces = 7"]},
                                {"function": "noop"}]))
    assert pipeline.run_spec_file(stock, str(path)).count() == 2


def test_spec_steps_can_name_tables(spark):
    left = spark.createDataFrame([(1, "x")], "k int, v string")
    right = spark.createDataFrame([(1, "one")], "k int, name string")
    spec = [{"function": "translate_values", "params": {"translation": "names", "source_column": "k",
                                                       "lookup_column": "k", "translation_column": "name"}}]
    out = pipeline.run_spec(left, spec, tables={"names": right})
    assert out.collect() == [Row(k="one", v="x")]


def test_conform_to_catalog(spark):
    catalog = spark.createDataFrame([
        ("d", 10, "id", "integer", "Y"), ("d", 20, "amount", "number", None), ("d", 30, "when", "Datetime", None),
        ("d", 40, "flag", "Boolean", None), ("d", 50, "note", "None", None), ("d", 60, "dur", "Duration", None),
        ("e", 10, "other", "Money", None)],
        "domain_prefix string, sequence int, variable_name string, datatype string, core string")
    data = spark.createDataFrame([(" 7 ", "1e3", "2024-02-31", "x"), ("x", " 2.5 ", "2024-01-02 03:04:05", "y")],
                                 "id string, amount string, when string, extra string")
    out = conform.conform(data, catalog, "d")
    assert out.columns == ["id", "amount", "when", "flag", "note", "dur"]
    rows = sorted(out.collect(), key=lambda r: str(r.id))
    assert rows[0].id == 7 and rows[0].amount == 1000.0 and rows[0].when is None
    assert rows[1].id is None and rows[1].amount == 2.5 and rows[1].when is not None
    assert dict(out.dtypes) == {"id": "bigint", "amount": "double", "when": "timestamp", "flag": "boolean",
                                "note": "string", "dur": "float"}
    with pytest.raises(StepError, match="other"):
        conform.conform(spark.createDataFrame([(1,)], "other int"), catalog, "e")


def test_drift_reports(spark):
    left = spark.createDataFrame([(1, 2, "a")], "k int, `old.name` int, same string")
    right = spark.createDataFrame([(1, 2, 3)], "k bigint, value int, same int")
    names = {(r.side, r.name) for r in conform.drift_names(left, right).collect()}
    assert names == {("left", "old.name"), ("right", "value")}
    fields = {(r.side, r.name, r.renamed_or_retyped) for r in conform.drift_fields(left, right).collect()}
    assert ("left", "k", True) in fields and ("right", "same", True) in fields and ("left", "old.name", False) in fields


def test_flagship_spec_rejects_unknown_steps_before_running(spark, small_dir, tmp_path):
    from tablesmith.jobs import plates

    spec = pipeline.load_spec(plates.PLATE_FLAGSHIP_SPEC_FILE)
    bad = spec[:3] + [{"function": "no_such_step"}] + spec[3:]
    with pytest.raises(SpecError, match="no_such_step"):
        plates.plate_flagship(spark, small_dir, bad)
    missing = spec[:-1] + [{"function": "select_strict", "params": ["plate_id", "Missing"]}]
    with pytest.raises(StepError, match="Missing"):
        plates.plate_flagship(spark, small_dir, missing)


def test_reusable_projection_applies_to_any_table(wards, stock):
    project = columns.select_reusable(["pieces"])
    assert stock.transform(project).columns == ["pieces"]
    with pytest.raises(MissingColumnsError, match="pieces"):
        wards.transform(project)
    assert wards.transform(columns.select_reusable(["pieces", "Label"], strict=False)).columns == ["Label"]


def test_command_line_runs_a_spec_file(spark, small_dir, tmp_path):
    from tablesmith.plans import cli

    spec = tmp_path / "spec.json"
    spec.write_text(json.dumps([
        {"function": "filter_any", "params": ["c_mktsegment = 'BUILDING'", "c_acctbal < 0"]},
        {"function": "translate_values", "params": {"translation": "nation", "source_column": "c_nationkey",
                                                    "lookup_column": "n_nationkey",
                                                    "translation_column": "n_name"}},
        {"function": "select_strict", "params": ["c_custkey", "c_nationkey"]}]))
    out = tmp_path / "out"
    assert cli.main(["--spec", str(spec), "--input", f"customer={small_dir}/customer.parquet",
                     "--table", f"nation={small_dir}/nation.parquet", "--output", str(out)]) == 0
    result = spark.read.parquet(str(out))
    assert result.columns == ["c_custkey", "c_nationkey"] and result.count() > 0
    assert dict(result.dtypes)["c_nationkey"] == "string"


def test_report_mode_also_reports_spark_errors(stock):
    spec = [{"function": "derive_columns", "params": {"new_columns": {"x": "no_such_column + 1"}}}]
    out = pipeline.run_spec(stock, spec, on_error="report").collect()
    assert out[0].function_called == "derive_columns" and "no_such_column" in out[0].error_message
    with pytest.raises(Exception, match="no_such_column"):
        pipeline.run_spec(stock, spec)


def test_spec_must_be_a_list_of_steps(stock):
    with pytest.raises(SpecError):
        pipeline.run_spec(stock, {"function": "noop"})
    with pytest.raises(SpecError):
        pipeline.run_spec(stock, [{"params": []}])


def test_command_line_writes_the_error_table_in_report_mode(spark, small_dir, tmp_path):
    from tablesmith.plans import cli

    spec = tmp_path / "spec.json"
    spec.write_text(json.dumps([{"function": "select_strict", "params": ["c_custkey", "C_CUSTKEY"]}]))
    out = tmp_path / "errors"
    assert cli.main(["--spec", str(spec), "--input", f"customer={small_dir}/customer.parquet",
                     "--output", str(out), "--report-errors"]) == 0
    row = spark.read.parquet(str(out)).first()
    assert row.function_called == "select_strict" and "C_CUSTKEY" in row.error_message


def test_a_missing_column_is_found_before_any_job(spark, small_dir):
    from tablesmith.jobs import plates
    from tablesmith.jobs.common import read

    reads, tables = plates.plates(spark, small_dir), {"lab_sites": read(spark, small_dir, "lab_sites")}
    spec = pipeline.load_spec(plates.PLATE_FLAGSHIP_SPEC_FILE) + [{"function": "select_strict", "params": ["plate_id", "Missing"]}]
    spark.sparkContext.setJobGroup("whole spec", "")
    with pytest.raises(StepError, match="Missing"):
        pipeline.run_spec(reads, spec, tables=tables)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("whole spec")) == []


def test_columns_that_depend_on_data_are_checked_when_reached(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 6)], "id int, k string, v int")
    spec = [{"function": "pivot_discovered", "params": {"key_column": "k", "value_column": "v"}},
            {"function": "select_strict", "params": ["id", "b"]}]
    assert [tuple(r) for r in pipeline.run_spec(df, spec).collect()] == [(1, 6)]
    with pytest.raises(StepError, match="zz"):
        pipeline.run_spec(df, [spec[0], {"function": "select_strict", "params": ["zz"]}])


def test_set_steps_take_tables_by_name(spark):
    one, two = spark.createDataFrame([(1,), (2,)], "a int"), spark.createDataFrame([(2, "x")], "a int, b string")
    tables = {"one": one, "two": two}
    union = pipeline.run_spec(one, [{"function": "union_tables", "params": {"tables": ["one", "two"]}}], tables=tables)
    assert union.columns == ["a", "b"] and union.count() == 5
    by_name = pipeline.run_spec(one, [{"function": "unionByName", "params": {"other": "two", "allowMissingColumns": True}},
                                      {"function": "drop", "params": "b"}, {"function": "exceptAll", "params": "one"}], tables=tables)
    assert [r.a for r in by_name.collect()] == [2]


def test_command_line_reads_gzipped_csv_and_formats_by_prefix(spark, tmp_path):
    import gzip

    from tablesmith.plans import cli

    with gzip.open(tmp_path / "doses.csv.gz", "wt") as f:
        f.write("id,dose\n1,2.5\n2,4.0\n")
    (tmp_path / "names").write_text('{"id": 1, "name": "x"}\n')
    spec = tmp_path / "spec.json"
    spec.write_text(json.dumps([{"function": "join", "params": {"other": "names", "on": "id"}}]))
    assert cli.main(["--spec", str(spec), "--input", f"doses={tmp_path}/doses.csv.gz", "--table", f"names=json:{tmp_path}/names",
                     "--output", str(tmp_path / "out")]) == 0
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(1, 2.5, "x")]


def test_catalog_gives_the_schema_of_a_typed_read(spark):
    catalog = spark.createDataFrame([("d", 2, "when", "Datetime"), ("d", 1, "n", "Int"), ("e", 1, "other", "Num")],
                                    "domain_prefix string, sequence int, variable_name string, datatype string")
    assert conform.read_schema(catalog, "d").simpleString() == "struct<n:bigint,when:timestamp>"
