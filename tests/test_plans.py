"""Plan checks: native expressions only, filters reach the scan, no nested-loop joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesmith.jobs import extracts, metrics, people, plates, sales
from tablesmith.operators import columns, filters, reshape

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow")

JOBS = [sales.segment_balance_by_nation, sales.events_pivot_by_user, plates.conform_types,
        plates.plate_flagship, plates.lookup_cell, plates.window_signal_rank, plates.window_running_total,
        plates.derive_skip_existing, plates.flag_numeric_text, people.people_change_detection,
        people.seeded_token_column, people.hash_nested, people.union_by_name, extracts.join_any_key,
        extracts.hash_row_values, extracts.dedupe_latest_source_records, extracts.source_quality_report,
        metrics.well_metrics_numeric_wide, metrics.flag_duplicates, metrics.pivot_listed_metrics]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_run_without_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan


def test_filters_reach_the_scan_after_renames(spark, small_dir):
    reads = plates.plates(spark, small_dir)
    renamed = columns.sanitize_names(columns.rename_strict(reads, {"well_number": "well no."}))
    out = filters.filter_all(renamed, ["wellno__ = 20"]).select("read_id")
    plan = _plan(out)
    assert "PushedFilters: [IsNotNull(well_number), EqualTo(well_number,20)]" in plan
    assert "ReadSchema: struct<read_id:bigint,well_number:int>" in plan


def test_spec_filter_written_last_reaches_the_scan(spark, small_dir):
    plan = _plan(plates.plate_flagship(spark, small_dir))
    assert "Or(EqualTo(well_number,20),EqualTo(well_number,30))" in plan


def test_hostile_names_and_quoted_pivot_values(spark):
    df = spark.createDataFrame([(1, "it's", 5), (1, "a,b", 6), (2, "it's", 7)], ["k`ey", "kind|x", "v.al"])
    out = columns.derive_columns(df, {"dbl": F.col("`v.al`") * 2})
    assert columns.select_strict(out, ["k`ey", "dbl"]).count() == 3
    wide = reshape.pivot_listed(df, "kind|x", "v.al", "max", ["it's", "a,b"], group_by=["k`ey"])
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 5, 6), (2, 7, None)]
    view = reshape.pivot_view(df.select(F.col("`k``ey`").alias("g"), F.col("`kind|x`").alias("key_column"),
                                        F.col("`v.al`").cast("string").alias("value")),
                              "hostile_pivot_view", values=["it's", "a,b"], overwrite=True)
    assert sorted(tuple(r) for r in view.collect()) == [(1, "5", "6"), (2, "7", None)]


def test_quality_report_scans_the_extracts_once(spark, small_dir):
    plan = _plan(extracts.source_quality_report(spark, small_dir))
    assert plan.count("source_records.parquet") == 1
