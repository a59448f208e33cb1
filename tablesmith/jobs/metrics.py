"""Jobs over long (key/value) well metrics from image analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import number_from_text
from ..operators import columns, quality, reshape
from ..plans.pipeline import run_spec
from ..sources import files
from .common import read

WELL = ["plate_id", "well_number"]


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "well_metrics")


def well_metrics_numeric_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate well, the mean numeric value of each normalised metric, one column per metric.

    Exact repeats collapse first (rows equal in metric_id are copies, so the key is
    metric_id). Metric names come from the raw column, so the repeats are removed only once.
    """
    wm, name = metrics(spark, data_dir), F.lower(F.trim(F.col("key_column"))).alias("metric")
    names = reshape.discover_values(wm.select(name), "metric")
    long = wm.dropDuplicates(["metric_id"]).select(*WELL, name,
                     number_from_text(F.col("value")).alias("number"))
    return reshape.pivot_listed(long, "metric", "number", "avg", names, group_by=WELL)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-metric row flagged when its plate, well and metric name repeat."""
    return quality.flag_duplicates(metrics(spark, data_dir), ["plate_id", "well_number", "key_column"])


def pivot_listed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three listed metrics turned wide per plate well (greatest value in text order)."""
    long = metrics(spark, data_dir).select("plate_id", "well_number", "key_column", "value")
    return reshape.pivot_listed(long, "key_column", "value", "max",
                                ["cell_count", "viability_pct", "mean_area"])


def pivot_view_metrics(spark: SparkSession, data_dir: str, view: str = "well_metrics_wide") -> DataFrame:
    """Well metrics saved as a backing table and exposed as a permanent pivot view with
    one row per plate well and one column per listed metric; returns the view."""
    long = metrics(spark, data_dir).select("plate_id", "well_number", "key_column", "value")
    return reshape.pivot_view(long, view, values=["cell_count", "viability_pct", "mean_area"], overwrite=True)


def metric_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate-well metrics recorded more than once with different values."""
    return quality.conflicting_keys(metrics(spark, data_dir), ["plate_id", "well_number", "key_column"], "value")


def derive_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well metrics with the UTC recording day and a normalised metric name appended."""
    return columns.derive_strict(metrics(spark, data_dir), {
        "recorded_day": "CAST(convert_timezone('UTC', recorded_at) AS DATE)",
        "metric_norm": "lower(trim(key_column))",
    })


def table_write_read_back(spark: SparkSession, data_dir: str, table: str = "well_metrics_saved") -> DataFrame:
    """Well metrics written to a managed table (dropped first), read back by name."""
    files.sink_table(metrics(spark, data_dir), table)
    return files.scan_table(spark, table)


RENAME_DROP_SELECT_SPEC = [
    {"function": "rename_present", "params": {"mapping": {"key_column": "metric", "value": "metric_value",
                                                          "absent_col": "x"}}},
    {"function": "drop_present", "params": {"columns": ["recorded_at", "no_such_col"]}},
    {"function": "select_present", "params": {"columns": ["metric_id", "metric", "metric_value", "missing_col"]}},
]


def rename_drop_select_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient three-step spec: rename, drop, select, skipping names that do not exist."""
    return run_spec(metrics(spark, data_dir), RENAME_DROP_SELECT_SPEC)


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------------

_NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_METRICS = ["cell_count", "confluence", "cv_pct", "intensity_mean", "mean_area", "nuclei_count",
            "viability_pct", "z_prime"]

WELL_METRICS_NUMERIC_WIDE_SQL = "WITH d AS (SELECT DISTINCT ON (metric_id) plate_id, well_number, " \
    "lower(trim(key_column, ' ')) AS metric, CASE WHEN regexp_full_match(value, '" + _NUMBER_RE + "') " \
    "THEN CAST(trim(value) AS DOUBLE) END AS number FROM well_metrics) SELECT plate_id, well_number, " + \
    ", ".join(f"avg(number) FILTER (WHERE metric = '{m}') AS {m}" for m in _METRICS) + \
    " FROM d GROUP BY plate_id, well_number"

FLAG_DUPLICATES_SQL = """
SELECT *, coalesce(count(*) OVER (PARTITION BY plate_id, well_number, key_column) > 1
                   AND plate_id IS NOT NULL AND well_number IS NOT NULL AND key_column IS NOT NULL, false) AS dup_flag
FROM well_metrics
"""
PIVOT_LISTED_METRICS_SQL = """
SELECT plate_id, well_number,
       max(value COLLATE "C") FILTER (WHERE key_column = 'cell_count') AS cell_count,
       max(value COLLATE "C") FILTER (WHERE key_column = 'viability_pct') AS viability_pct,
       max(value COLLATE "C") FILTER (WHERE key_column = 'mean_area') AS mean_area
FROM well_metrics GROUP BY plate_id, well_number
"""
DERIVE_STRICT_SQL = """
SELECT *, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS recorded_day, lower(trim(key_column, ' ')) AS metric_norm
FROM well_metrics
"""
TABLE_WRITE_READ_BACK_SQL = "SELECT * FROM well_metrics"
PIVOT_VIEW_METRICS_SQL = PIVOT_LISTED_METRICS_SQL
METRIC_VALUE_CONFLICTS_SQL = """
SELECT plate_id, well_number, key_column, count(*) AS "rows", count(DISTINCT value) AS "values"
FROM well_metrics GROUP BY plate_id, well_number, key_column HAVING count(DISTINCT value) > 1
"""
RENAME_DROP_SELECT_SPEC_SQL = "SELECT metric_id, key_column AS metric, value AS metric_value FROM well_metrics"
