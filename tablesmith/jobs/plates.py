"""Jobs over plate reads: instrument exports of one row per well read.

Each job takes a session and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame; jobs that load data
also write their target and return what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_numeric_text, number_from_text, parse_utc_timestamp_any, utc_wall_clock
from ..names import keep_case
from ..operators import columns, combine, conform, filters, nested, quality, values, windows
from ..plans.pipeline import StepRegistry, load_spec, run_spec
from ..sources import files
from ..sources.locations import output_path
from ..streaming.files import append_new, stream_table
from .common import SPEC_DIR, read


# Columns of the plate domain that conform_types converts, in output order.
CONFORMED_COLUMNS = ["read_id", "well_number", "read_time_text", "signal_rfu", "od_600", "temp_c",
                     "conc_nm", "operator_note"]

# Text forms of a read time: full date and time, or a plain date (midnight).
READ_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"]


def plates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "plate_reads")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert listed plate-read columns to their catalog types; uncatalogued become text."""
    return conform.conform_types(plates(spark, data_dir), read(spark, data_dir, "attribute_catalog"),
                                 "plate", CONFORMED_COLUMNS)


def conform_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the plate catalog columns that plate reads lack, as typed NULLs."""
    return conform.conform_missing(plates(spark, data_dir), read(spark, data_dir, "attribute_catalog"), "plate")


def conform_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads completed with missing catalog columns, in catalog sequence order."""
    return conform.conform_order(plates(spark, data_dir), read(spark, data_dir, "attribute_catalog"), "plate")


def rows_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with temperature >= 38.0."""
    return quality.rows_compared(plates(spark, data_dir), "temp_c", 38.0, ">=").select("read_id", "temp_c")


def rows_below_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with optical density strictly below 3.0."""
    return quality.rows_below(plates(spark, data_dir), "od_600", 3.0).select("read_id", "od_600")


def rows_above_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with temperature strictly above 36.0."""
    return quality.rows_above(plates(spark, data_dir), "temp_c", 36.0).select("read_id", "temp_c")


def bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads violating the optical-density upper bound 3.0 (non-NULL, at or above)."""
    return (quality.rows_below(plates(spark, data_dir), "od_600", 3.0, violations=True)
            .select("read_id", "od_600"))


def rows_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with a negative signal."""
    return quality.rows_negative(plates(spark, data_dir), "signal_rfu").select(
        "read_id", F.col("signal_rfu").alias("signal"))


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of plate reads holding nothing but NULL."""
    return quality.all_null_columns(plates(spark, data_dir))


def is_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether read_id identifies plate reads uniquely."""
    return quality.is_unique(plates(spark, data_dir), ["read_id"])


def rows_bad_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads whose operator note is outside 1..2000 characters."""
    return (quality.rows_bad_length(plates(spark, data_dir), "operator_note", 1, 2000, "note_length")
            .select("read_id", "note_length"))


def keep_exact_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well labels kept only when exactly three characters long."""
    return (values.keep_exact_length(plates(spark, data_dir), "well", 3, "well_3")
            .select("read_id", "well", "well_3"))


def cross_join_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plate read paired with every lab site record."""
    reads = plates(spark, data_dir).select("read_id", "plate_id")
    sites = read(spark, data_dir, "lab_sites").select("site_code", "address")
    return combine.join_cross(reads, sites)


def select_listed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads projected onto a listed set of columns; unknown names fail."""
    return columns.select_strict(plates(spark, data_dir), ["plate_id", "well", "signal_rfu", "temp_c"])


def select_listed_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads projected onto the listed columns that exist."""
    return columns.select_present(plates(spark, data_dir), ["conc_nm", "Plate_ID", "read_id", "no such column"])


def select_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only computed columns: a well key and the signal in thousands."""
    return columns.select_exprs(plates(spark, data_dir), [
        {"new_column": "well_key", "transform": "concat(plate_id, ':', upper(trim(well)))"},
        {"new_column": "signal_k", "transform": "signal_rfu / 1000"},
    ])


def select_all_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads without the nested and free-text columns."""
    return columns.select_except(plates(spark, data_dir),
                                 ["replicates", "annotations", "operator_note", "missing_col"])


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with Parquet-safe column names."""
    return columns.sanitize_names(plates(spark, data_dir))


def rename_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with signal and optical-density columns renamed; absent names skipped."""
    return columns.rename_present(plates(spark, data_dir),
                                  {"signal_rfu": "signal", "od_600": "od600", "Well": "w"})


def derive_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate reads with well row and column derived; an existing name is skipped."""
    return columns.derive_columns(plates(spark, data_dir), {
        "well_row": "upper(substr(trim(well), 1, 1))",
        "well_col": "try_cast(substr(trim(well), 2, 2) AS INT)",
        "plate_id": "lower(plate_id)",
    })


def filter_all_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorbance reads of wells 1..96 with optical density above 0.5."""
    return (filters.filter_all(plates(spark, data_dir), [
        "well_number BETWEEN 1 AND 96", "od_600 > 0.5", "assay_type = 'absorbance'"])
        .select("read_id", "plate_id", "well_number", "assay_type", "od_600"))


def explode_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per replicate value; reads with a NULL or empty list keep one row."""
    return nested.flatten_arrays(plates(spark, data_dir).select("read_id", "plate_id", "replicates"))


def flatten_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate-read annotations spread into one column per key found in the data (keys
    are case-sensitive, and so is the session from here on); reads whose annotations are NULL
    or empty are dropped."""
    keep_case(spark)
    return nested.flatten_maps(plates(spark, data_dir).select("read_id", "annotations"))


def plate_ingestion_lag(spark: SparkSession, data_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """Timeliness per instrument: reads, reads with a read time, reads that arrived more
    than ``late_after_hours`` after they were read, their percent of timed reads and
    the longest delay in hours. One partially aggregated group-by."""
    reads = plates(spark, data_dir)
    lag_hours = (F.unix_micros("ingested_at") - F.unix_micros("read_at")) / F.lit(3_600_000_000.0)
    late = lag_hours > F.lit(late_after_hours)
    return reads.groupBy("instrument_code").agg(
        F.count(F.lit(1)).alias("reads"), F.count("read_at").alias("timed_reads"),
        F.count_if(late).alias("late_reads"),
        F.try_divide(F.count_if(late) * F.lit(100.0), F.count("read_at")).alias("percent_late"),
        F.max(lag_hours).alias("max_lag_hours"))


def distinct_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (experiment, instrument code) pairs."""
    return quality.distinct_values(plates(spark, data_dir), ["experiment_id", "instrument_code"])


def min_max_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest read-time text."""
    return quality.min_max(plates(spark, data_dir), "read_time_text")


def min_max_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest concentration read as numbers."""
    return quality.min_max_numeric(plates(spark, data_dir), "conc_nm")


def parse_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-time text parsed as UTC timestamps; the failure fraction is observed on the same pass."""
    check = values.parse_timestamp(plates(spark, data_dir), "read_time_text", "yyyy-MM-dd HH:mm:ss")
    return check.rows.select("read_id", "read_time_text", "read_time_text_ts")


def flag_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration text flagged numeric or not; failure count and percent are observed."""
    check = quality.flag_numeric_text(plates(spark, data_dir), "conc_nm")
    return check.rows.select("read_id", "conc_nm", "is_valid_numeric")


def lookup_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument names from mapping 1 of the code lookup."""
    reads = plates(spark, data_dir).select("read_id", "instrument_code")
    return combine.lookup_value(reads, read(spark, data_dir, "code_lookup"), 1, "instrument_code",
                                "instrument_name")


def lookup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading named, per assay type, by mapping 3 of the code lookup."""
    out = combine.lookup_cell(plates(spark, data_dir), read(spark, data_dir, "code_lookup"), 3,
                              "assay_type", "assay_reading")
    return out.select("read_id", "assay_type", "assay_reading")


def lookup_enrich(reads: DataFrame, lookup_csv: str) -> DataFrame:
    """Instrument name (mapping 1) and assay reading (mapping 3) from one lookup CSV file."""
    return combine.lookup_many(reads, {
        "instrument_name": [lookup_csv, 1, "instrument_code", "value"],
        "assay_reading": [lookup_csv, 3, "assay_type", "cells"],
    })


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of the text columns with HyperLogLog distinct estimates."""
    cols = ["experiment_id", "plate_id", "well", "instrument_code", "assay_type", "read_time_text",
            "conc_nm", "operator_note"]
    return quality.column_profile(plates(spark, data_dir), cols, approximate=True, rsd=0.02)


# --- windows -----------------------------------------------------------------------------------

def window_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running optical-density total per plate in read-time order; ties share a total."""
    return windows.running_total(plates(spark, data_dir), ["plate_id"], "read_at", "od_600", "od_running") \
        .select("read_id", "plate_id", "read_at", "od_running")


def window_previous_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal of the previous read on the same plate (read time, then read id)."""
    return (windows.previous_value(plates(spark, data_dir), ["plate_id"], ["read_at", "read_id"],
                                   "signal_rfu", "prev_signal")
            .select("read_id", "plate_id", "read_at", F.col("signal_rfu").alias("signal"), "prev_signal"))


def signal_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average signal over each read and the two reads before it on the same plate, in
    read-time (NULL first) then read-id order; a bounded row frame evaluated without
    putting a whole plate into one task."""
    reads = plates(spark, data_dir).select("read_id", "plate_id", "read_at", "signal_rfu")
    return (windows.window_column(reads, "signal_avg_3", "signal_rfu", "avg", ["plate_id"],
                                  ["read_at", "read_id"], frame=("rows", -2, 0), skew_safe=True)
            .select("read_id", "plate_id", "read_at", F.col("signal_rfu").alias("signal"), "signal_avg_3"))


def window_signal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each read by signal within its experiment (highest first, NaN top, NULL last)."""
    return (windows.rank_desc(plates(spark, data_dir), ["experiment_id"], "signal_rfu", "signal_rank")
            .select("read_id", "experiment_id", F.col("signal_rfu").alias("signal"), "signal_rank"))


# --- specs -------------------------------------------------------------------------------------

# The flagship spec: cross with lab sites, derive a barcode, rename, sanitize, drop,
# flatten, unpivot, pivot, select, exclude, filter, select.
PLATE_FLAGSHIP_SPEC_FILE = os.path.join(SPEC_DIR, "plate_flagship.json")


def plate_flagship(spark: SparkSession, data_dir: str, spec: list | None = None) -> DataFrame:
    """Run the flagship spec over plate reads, with ``lab_sites`` available by name."""
    steps = spec if spec is not None else load_spec(PLATE_FLAGSHIP_SPEC_FILE)
    return run_spec(plates(spark, data_dir), steps, tables={"lab_sites": read(spark, data_dir, "lab_sites")})


def plate_spec_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship spec result, overwriting a Parquet folder; returns what was written."""
    out = output_path(spark, "plate_spec_to_parquet", data_dir)
    files.sink_parquet(plate_flagship(spark, data_dir), out)
    return spark.read.parquet(out)


def plate_spec_file_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship spec loaded from its JSON file, overwriting a headed CSV folder;
    returns what was written, read back with the result's schema."""
    result = plate_flagship(spark, data_dir, load_spec(PLATE_FLAGSHIP_SPEC_FILE))
    out = output_path(spark, "plate_spec_file_to_csv", data_dir)
    files.sink_csv(result, out, escape='"')
    return files.scan_csv_typed(spark, out, result.schema, escape='"', multiLine=True)


def spec_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A spec whose strict selection names a missing column, run in report mode."""
    spec = [
        {"function": "rename_strict", "params": {"mapping": {"plate_id": "plate"}}},
        {"function": "select_strict", "params": ["plate", "Well"]},
        {"function": "sanitize_names"},
    ]
    return run_spec(plates(spark, data_dir), spec, on_error="report")


def plate_signal_summary(df: DataFrame, min_reads: int = 1, assay_column: str = "assay_type") -> DataFrame:
    """A user-defined step: per plate and normalised assay type, the number of reads
    and the mean of finite signals, keeping groups with at least ``min_reads`` reads."""
    assay = F.lower(F.trim(F.col(assay_column)))
    finite = F.when(~F.isnan("signal_rfu"), F.col("signal_rfu"))
    return (df.groupBy("plate_id", assay.alias("assay"))
            .agg(F.count(F.lit(1)).alias("reads"), F.avg(finite).alias("mean_signal"))
            .filter(F.col("reads") >= min_reads))


def spec_custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's own registered step run inside a spec with keyword parameters."""
    registry = StepRegistry()
    registry.register("plate_signal_summary", plate_signal_summary)
    spec = [
        {"function": "filter_all", "params": {"predicates": ["read_at IS NOT NULL"]}},
        {"function": "plate_signal_summary", "params": {"min_reads": 2, "assay_column": "assay_type"}},
    ]
    return run_spec(plates(spark, data_dir), spec, registry=registry)


# One projection for every table that names plate wells.
PLATE_WELL = columns.select_reusable(["plate_id", "well_number"])


def _metric_wells(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"metric_wells": read(spark, data_dir, "well_metrics").transform(PLATE_WELL)}


def wells_in_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plate wells that reads or image metrics know, by a spec that unions a named table."""
    spec = [{"function": "union_tables", "params": {"tables": ["metric_wells"]}}, {"function": "distinct"}]
    return run_spec(plates(spark, data_dir).transform(PLATE_WELL), spec, tables=_metric_wells(spark, data_dir))


def wells_without_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plate wells that were read but have no image metrics, by a spec that subtracts a named table."""
    spec = [{"function": "subtract", "params": {"other": "metric_wells"}}]
    return run_spec(plates(spark, data_dir).transform(PLATE_WELL), spec, tables=_metric_wells(spark, data_dir))


def top_reads_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 distinct reads with the highest signal, via native ordering and limit steps.

    Before the native de-duplication, each partition keeps only its own first 100
    distinct rows in the final order (no shuffle), so the de-duplication and the
    ordering see at most 100 rows per partition instead of every distinct read."""
    spec = [
        {"function": "filter", "params": {"condition": "signal_rfu IS NOT NULL AND NOT isnan(signal_rfu)"}},
        {"function": "selectExpr", "params": ["read_id", "plate_id", "well_number", "signal_rfu AS signal"]},
        {"function": "keep_top_distinct", "params": {"k": 100, "order": [["signal", "desc"], ["read_id", "asc"]]}},
        {"function": "dropDuplicates"},
        {"function": "orderBy", "params": {"args": ["signal", "read_id"], "ascending": [False, True]}},
        {"function": "limit", "params": {"num": 100}},
        {"function": "selectExpr", "params": [
            "CAST(row_number() OVER (ORDER BY signal DESC, read_id) AS INT) AS rank",
            "read_id", "plate_id", "well_number", "signal"]},
    ]
    return run_spec(plates(spark, data_dir), spec)


# --- loads -------------------------------------------------------------------------------------

def quality_rules() -> dict:
    """Rule name -> failing condition of a plate read; reasons list names in ascending order."""
    conc, signal, well = F.col("conc_nm"), F.col("signal_rfu"), F.col("well_number")
    return {
        "bad_conc": conc.isNull() | ~is_numeric_text(conc),
        "bad_signal": signal.isNull() | F.isnan(signal) | (signal < 0),
        "bad_well": well.isNull() | ~well.between(1, 384),
        "no_experiment": F.col("experiment_id").isNull(),
    }


def validate_reads(reads: DataFrame) -> DataFrame:
    """Distinct plate reads with ``status`` and ``reasons`` (failed rule names, ascending)."""
    distinct_reads = reads.dropDuplicates(["read_id"])  # rows equal in read_id are exact copies
    checks = [F.when(cond, F.lit(name)) for name, cond in sorted(quality_rules().items())]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return (distinct_reads.withColumn("reasons", reasons)
            .withColumn("status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))))


def plate_quality_gate(spark: SparkSession, data_dir: str, clean_table: str = "plate_reads_clean",
                       quarantine_table: str = "plate_reads_quarantine") -> DataFrame:
    """Validate distinct plate reads; clean rows go to one table, quarantined rows (with
    reasons) to another. The validated rows are staged once as Parquet; both writes and the
    result read the stage."""
    reads = plates(spark, data_dir)
    stage = output_path(spark, "plate_quality_gate", data_dir)
    files.sink_parquet(validate_reads(reads), stage)
    checked = spark.read.parquet(stage)
    input_cols = [F.col(c) for c in reads.columns]
    files.sink_table(checked.filter(F.col("status") == "clean").select(*input_cols), clean_table)
    files.sink_table(checked.filter(F.col("status") == "quarantined").select(*input_cols, "reasons"),
                     quarantine_table)
    return checked.select("read_id", "status", "reasons")


def stream_validate_reads(stream: DataFrame) -> DataFrame:
    """Per read: numeric-text flag of the concentration and the parsed read time."""
    return stream.select(
        "read_id", "conc_nm", is_numeric_text(F.col("conc_nm")).alias("is_valid_numeric"),
        parse_utc_timestamp_any(F.col("read_time_text"), READ_TIME_FORMATS).alias("read_time_ts"))


def plate_stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream plate reads into an append-only folder with exactly-once progress; returns
    the folder's committed rows."""
    base = output_path(spark, "plate_stream_validate", data_dir)
    return append_new(stream_validate_reads(stream_table(spark, f"{data_dir}/plate_reads.parquet")), f"{base}/data", f"{base}/checkpoint")


# The instrument reading of each assay type, and the image-analysis metrics, that a well profile averages.
ASSAY_READINGS = {"absorbance": "od_600", "fluorescence": "signal_rfu", "luminescence": "signal_rfu", "temperature": "temp_c"}
PROFILE_METRICS = ["cell_count", "viability_pct"]
WELL = ["plate_id", "well_number"]


def well_profile(reads: DataFrame, well_metrics: DataFrame) -> DataFrame:
    """One row per plate well found in either table: the mean reading of each assay type beside the mean
    metrics. Re-delivered rows count once, NULL and NaN do not count, and a NULL well number is a well like any other.

    Each table is averaged on its own first, so the join meets one row per well and side."""
    def mean_where(name_column, name, value):
        return F.avg(F.when((F.col(name_column) == name) & ~F.isnan(value), value)).alias(name)

    read_once = reads.select("read_id", *WELL, F.lower("assay_type").alias("assay"), *sorted(set(ASSAY_READINGS.values()))).distinct()
    readings = read_once.groupBy(*WELL).agg(*[mean_where("assay", a, F.col(c)) for a, c in ASSAY_READINGS.items()])
    metric_once = well_metrics.select("metric_id", *WELL, F.lower(F.trim("key_column")).alias("metric"),
                                      number_from_text(F.col("value")).alias("number")).distinct()
    averages = metric_once.groupBy(*WELL).agg(*[mean_where("metric", m, F.col("number")) for m in PROFILE_METRICS])
    return combine.join_null_safe(readings, averages, WELL, "full")


def well_assay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-ready plate wells: mean reading per assay type and mean image metrics."""
    return well_profile(plates(spark, data_dir), read(spark, data_dir, "well_metrics"))


# Makes the median distance of normally distributed values comparable with a standard deviation.
MAD_SCALE = 1.4826


def plate_robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals made comparable across plates: each read's distance from the median of its plate and assay
    type, in units of the scaled median distance. NULL where all reads of a group agree."""
    group = ["plate_id", "assay_type"]
    finite = F.abs(F.col("signal_rfu")) < float("inf")  # NaN is above every number
    reads = (plates(spark, data_dir).filter(finite)
             .select("read_id", "plate_id", F.lower("assay_type").alias("assay_type"), "signal_rfu").distinct())
    centred = combine.join_null_safe(reads, windows.group_median(reads, group, "signal_rfu", "plate_median"), group, "inner")
    away = centred.withColumn("away", F.abs(F.col("signal_rfu") - F.col("plate_median")))
    scored = combine.join_null_safe(away, windows.group_median(away, group, "away", "plate_mad"), group, "inner")
    score = F.try_divide(F.col("signal_rfu") - F.col("plate_median"), F.col("plate_mad") * MAD_SCALE)
    return scored.select("read_id", *group, "signal_rfu", "plate_median", "plate_mad", score.alias("score"))


DAY_COLUMNS = ["read_id", "plate_id", "well_number", "signal_rfu", "read_at", "ingested_at"]


def load_plate_days(reads: DataFrame, path: str, batch: int) -> None:
    """Add a batch of plate reads to a folder partitioned by the UTC day on which they were read. Late reads go
    to the day they belong to, other days keep their files, and reads that the folder has are left out."""
    day = F.to_date(utc_wall_clock(F.col("read_at")))
    rows = reads.select(*DAY_COLUMNS, F.lit(batch).alias("batch"), day.alias("read_day"))
    files.append_missing(rows, path, "read_id", "read_day")


def plate_days(spark: SparkSession, path: str) -> DataFrame:
    """The reads of such a folder."""
    return spark.read.parquet(path).select(*DAY_COLUMNS, F.col("read_day").cast("date").alias("read_day"), "batch")


# Well labels on a plate of 16 rows by 24 columns: A01 to P24, numbered row by row from 1.
WELL_LABEL = r"^ *([A-Pa-p])(0[1-9]|1[0-9]|2[0-4]) *\z"


def repair_plate_table(spark: SparkSession, table: str) -> DataFrame:
    """Repair a saved table of plate reads under its own name, and return it.

    Each read stays once; well labels lose spaces and lower case; a missing label is filled from the well
    number and a missing number from the label. Other wells stay, even where label and number disagree.
    The old rows stay readable until the repaired table is complete. A second run changes nothing."""
    reads = spark.table(table)
    tidy = F.when(F.col("well").rlike(WELL_LABEL), F.upper(F.trim("well"))).otherwise(F.col("well"))
    place = F.col("well_number") - 1
    label = F.when(F.col("well_number").between(1, 384),
                   F.concat(F.char((F.floor(place / 24) + 65).cast("int")), F.lpad((place % 24 + 1).cast("string"), 2, "0")))
    well = F.coalesce(tidy, label)
    row, col = F.regexp_extract(well, WELL_LABEL, 1), F.regexp_extract(well, WELL_LABEL, 2)
    number = F.coalesce("well_number", F.when(well.rlike(WELL_LABEL), (F.ascii(row) - 65) * 24 + col.try_cast("int")))
    repaired = reads.dropDuplicates(["read_id"]).withColumns({"well": well, "well_number": number.cast("int")})
    files.sink_table(repaired, table)
    return spark.table(table)


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------------

_NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_NUMERIC_TEXT_RE = r"[0-9, ]*\.?[0-9, ]*"

CONFORM_TYPES_SQL = f"""
SELECT read_id, CAST(well_number AS BIGINT) AS well_number,
       coalesce(try_strptime(read_time_text, '%Y-%m-%d %H:%M:%S'),
                try_strptime(read_time_text, '%Y-%m-%d')) AS read_time_text,
       signal_rfu, od_600, CAST(temp_c AS FLOAT) AS temp_c,
       CASE WHEN regexp_full_match(conc_nm, '{_NUMBER_RE}') THEN CAST(trim(conc_nm) AS DOUBLE) END AS conc_nm,
       operator_note
FROM plate_reads
"""

CONFORM_MISSING_SQL = """
SELECT *, CAST(NULL AS BOOLEAN) AS flagged, CAST(NULL AS BIGINT) AS batch_no, CAST(NULL AS VARCHAR) AS reviewer
FROM plate_reads
"""

CONFORM_ORDER_SQL = """
SELECT read_id, experiment_id, plate_id, well, well_number, instrument_code, assay_type, read_at,
       signal_rfu, od_600, temp_c, conc_nm, dose_um, read_time_text,
       CAST(NULL AS BOOLEAN) AS flagged, CAST(NULL AS BIGINT) AS batch_no, CAST(NULL AS VARCHAR) AS reviewer
FROM plate_reads
"""

ROWS_COMPARED_SQL = "SELECT read_id, temp_c FROM plate_reads WHERE temp_c >= 38.0"
ROWS_BELOW_BOUND_SQL = "SELECT read_id, od_600 FROM plate_reads WHERE od_600 < 3.0"
ROWS_ABOVE_BOUND_SQL = "SELECT read_id, temp_c FROM plate_reads WHERE temp_c > 36.0"
BOUND_VIOLATIONS_SQL = "SELECT read_id, od_600 FROM plate_reads WHERE od_600 IS NOT NULL AND NOT od_600 < 3.0"
ROWS_NEGATIVE_SQL = "SELECT read_id, signal_rfu AS signal FROM plate_reads WHERE signal_rfu < 0"
_PLATE_COLUMNS = ["read_id", "experiment_id", "plate_id", "well", "well_number", "instrument_code", "assay_type",
                  "read_at", "ingested_at", "read_time_text", "signal_rfu", "od_600", "temp_c", "conc_nm",
                  "dose_um", "replicates", "annotations", "operator_note"]
ALL_NULL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM plate_reads HAVING count({c}) = 0" for c in _PLATE_COLUMNS)
IS_UNIQUE_SQL = """
SELECT NOT EXISTS (SELECT 1 FROM plate_reads GROUP BY read_id HAVING count(*) > 1) AS is_unique
"""
ROWS_BAD_LENGTH_SQL = """
SELECT read_id, CAST(length(operator_note) AS INTEGER) AS note_length FROM plate_reads
WHERE length(operator_note) < 1 OR length(operator_note) > 2000
"""
KEEP_EXACT_LENGTH_SQL = "SELECT read_id, well, CASE WHEN length(well) = 3 THEN well END AS well_3 FROM plate_reads"
CROSS_JOIN_SITES_SQL = "SELECT p.read_id, p.plate_id, s.site_code, s.address FROM plate_reads p CROSS JOIN lab_sites s"
SELECT_LISTED_STRICT_SQL = "SELECT plate_id, well, signal_rfu, temp_c FROM plate_reads"
SELECT_LISTED_PRESENT_SQL = "SELECT conc_nm, read_id FROM plate_reads"
SELECT_EXPRESSIONS_SQL = """
SELECT plate_id || ':' || upper(trim(well, ' ')) AS well_key, signal_rfu / 1000 AS signal_k FROM plate_reads
"""
SELECT_ALL_EXCEPT_SQL = "SELECT * EXCLUDE (replicates, annotations, operator_note) FROM plate_reads"
SANITIZE_COLUMN_NAMES_SQL = "SELECT * FROM plate_reads"
RENAME_LENIENT_SQL = """
SELECT read_id, experiment_id, plate_id, well, well_number, instrument_code, assay_type, read_at, ingested_at,
       read_time_text, signal_rfu AS signal, od_600 AS od600, temp_c, conc_nm, dose_um, replicates,
       annotations, operator_note
FROM plate_reads
"""
DERIVE_SKIP_EXISTING_SQL = """
SELECT *, upper(substr(trim(well, ' '), 1, 1)) AS well_row, TRY_CAST(substr(trim(well, ' '), 2, 2) AS INTEGER) AS well_col
FROM plate_reads
"""
FILTER_ALL_PREDICATES_SQL = """
SELECT read_id, plate_id, well_number, assay_type, od_600 FROM plate_reads
WHERE well_number BETWEEN 1 AND 96 AND od_600 > 0.5 AND assay_type = 'absorbance'
"""
EXPLODE_ARRAYS_SQL = """
SELECT read_id, plate_id, r AS replicates
FROM plate_reads, LATERAL (SELECT unnest(CASE WHEN len(replicates) > 0 THEN replicates ELSE [NULL] END) AS r)
"""
DISTINCT_TUPLES_SQL = "SELECT DISTINCT experiment_id, instrument_code FROM plate_reads"
MIN_MAX_TEXT_SQL = """
SELECT 'read_time_text' AS column_name, min(read_time_text COLLATE "C") AS min_value,
       max(read_time_text COLLATE "C") AS max_value FROM plate_reads
"""
MIN_MAX_NUMERIC_SQL = f"""
SELECT 'conc_nm' AS column_name, min(v) AS min_value, max(v) AS max_value
FROM (SELECT CASE WHEN regexp_full_match(conc_nm, '{_NUMBER_RE}') THEN CAST(trim(conc_nm) AS DOUBLE) END AS v
      FROM plate_reads)
"""
PARSE_TIMESTAMP_TEXT_SQL = """
SELECT read_id, read_time_text, try_strptime(read_time_text, '%Y-%m-%d %H:%M:%S') AS read_time_text_ts
FROM plate_reads
"""
FLAG_NUMERIC_TEXT_SQL = f"""
SELECT read_id, conc_nm, coalesce(regexp_full_match(conc_nm, '{_NUMERIC_TEXT_RE}'), false) AS is_valid_numeric
FROM plate_reads
"""
LOOKUP_VALUE_SQL = """
SELECT p.read_id, p.instrument_code, l.y AS instrument_name
FROM plate_reads p LEFT JOIN (SELECT x, y FROM code_lookup WHERE step = 1) l ON p.instrument_code = l.x
"""
LOOKUP_CELL_SQL = """
SELECT p.read_id, p.assay_type,
       CASE l.y WHEN 'od_600' THEN p.od_600 WHEN 'signal_rfu' THEN p.signal_rfu WHEN 'temp_c' THEN p.temp_c
                WHEN 'dose_um' THEN p.dose_um END AS assay_reading
FROM plate_reads p LEFT JOIN (SELECT x, y FROM code_lookup WHERE step = 3) l ON p.assay_type = l.x
"""
WINDOW_RUNNING_TOTAL_SQL = """
SELECT read_id, plate_id, read_at,
       sum(od_600) OVER (PARTITION BY plate_id ORDER BY read_at ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS od_running
FROM plate_reads
"""
WINDOW_PREVIOUS_SIGNAL_SQL = """
SELECT read_id, plate_id, read_at, signal_rfu AS signal,
       lag(signal_rfu) OVER (PARTITION BY plate_id ORDER BY read_at ASC NULLS FIRST, read_id) AS prev_signal
FROM plate_reads
"""
WINDOW_SIGNAL_RANK_SQL = """
SELECT read_id, experiment_id, signal_rfu AS signal,
       CAST(rank() OVER (PARTITION BY experiment_id ORDER BY signal_rfu DESC NULLS LAST) AS INTEGER) AS signal_rank
FROM plate_reads
"""
SIGNAL_MOVING_AVERAGE_SQL = """
SELECT read_id, plate_id, read_at, signal_rfu AS signal,
       avg(signal_rfu) OVER (PARTITION BY plate_id ORDER BY read_at ASC NULLS FIRST, read_id
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS signal_avg_3
FROM plate_reads
"""
PLATE_FLAGSHIP_SQL = """
WITH crossed AS (
  SELECT p.plate_id, p.well_number, p.experiment_id, p.conc_nm, p.signal_rfu, p.od_600, s.address.city AS city
  FROM plate_reads p CROSS JOIN lab_sites s
  WHERE cardinality(p.annotations) > 0 AND p.well_number IN (20, 30)
), tokens AS (
  SELECT *, CASE WHEN od_600 IS NULL THEN NULL ELSE (
    SELECT string_agg(substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
        CAST(('0x' || substr(md5(CAST(ceil(od_600 * 1000) AS BIGINT)::VARCHAR || ':' || i::VARCHAR), 1, 8))::BIGINT % 62 AS INTEGER) + 1, 1), '' ORDER BY i)
    FROM range(1, 9) t(i)) END AS BARCODE
  FROM crossed
)
SELECT plate_id, well_number, BARCODE, conc_nm AS conc__nM____raw,
       max(CASE WHEN isnan(signal_rfu) THEN 'NaN' ELSE CAST(signal_rfu AS VARCHAR) END) AS signal
FROM tokens
GROUP BY plate_id, well_number, BARCODE, conc_nm, experiment_id, city
"""
TOP_READS_BY_SIGNAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY signal DESC, read_id) AS INTEGER) AS rank, read_id, plate_id, well_number, signal
FROM (SELECT DISTINCT read_id, plate_id, well_number, signal_rfu AS signal FROM plate_reads
      WHERE signal_rfu IS NOT NULL AND NOT isnan(signal_rfu))
ORDER BY signal DESC, read_id LIMIT 100
"""
PLATE_QUALITY_GATE_SQL = f"""
SELECT read_id, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons
FROM (SELECT read_id, list_filter([
        CASE WHEN conc_nm IS NULL OR NOT regexp_full_match(conc_nm, '{_NUMERIC_TEXT_RE}') THEN 'bad_conc' END,
        CASE WHEN signal_rfu IS NULL OR isnan(signal_rfu) OR signal_rfu < 0 THEN 'bad_signal' END,
        CASE WHEN well_number IS NULL OR well_number NOT BETWEEN 1 AND 384 THEN 'bad_well' END,
        CASE WHEN experiment_id IS NULL THEN 'no_experiment' END], lambda x: x IS NOT NULL) AS reasons
      FROM (SELECT DISTINCT ON (read_id) * FROM plate_reads))
"""
FLATTEN_MAP_COLUMNS_SQL = """
SELECT read_id, annotations['Lot'] AS "annotations__Lot", annotations['lid'] AS annotations__lid,
       annotations['lot'] AS "annotations__lot", annotations['seal'] AS annotations__seal,
       annotations['shift'] AS annotations__shift, annotations['stacker slot'] AS "annotations__stacker slot"
FROM plate_reads WHERE cardinality(annotations) > 0
"""
PLATE_INGESTION_LAG_SQL = """
SELECT instrument_code, count(*) AS reads, count(read_at) AS timed_reads,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(read_at)) / 3600000000.0 > 24.0) AS late_reads,
       CASE WHEN count(read_at) > 0 THEN 100.0 * count(*) FILTER (
            WHERE (epoch_us(ingested_at) - epoch_us(read_at)) / 3600000000.0 > 24.0) / count(read_at) END
         AS percent_late,
       max((epoch_us(ingested_at) - epoch_us(read_at)) / 3600000000.0) AS max_lag_hours
FROM plate_reads GROUP BY instrument_code
"""
WELLS_IN_ANY_SOURCE_SQL = "SELECT plate_id, well_number FROM plate_reads UNION SELECT plate_id, well_number FROM well_metrics"
WELLS_WITHOUT_METRICS_SQL = "SELECT plate_id, well_number FROM plate_reads EXCEPT SELECT plate_id, well_number FROM well_metrics"
PLATE_STREAM_VALIDATE_SQL = f"""
SELECT read_id, conc_nm, coalesce(regexp_full_match(conc_nm, '{_NUMERIC_TEXT_RE}'), false) AS is_valid_numeric,
       coalesce(try_strptime(read_time_text, '%Y-%m-%d %H:%M:%S'), try_strptime(read_time_text, '%Y-%m-%d'))
         AS read_time_ts
FROM plate_reads
"""
WELL_ASSAY_PROFILE_SQL = f"""
WITH r AS (
  SELECT plate_id, well_number, avg(od_600) FILTER (WHERE assay = 'absorbance' AND NOT isnan(od_600)) AS absorbance,
         avg(signal_rfu) FILTER (WHERE assay = 'fluorescence' AND NOT isnan(signal_rfu)) AS fluorescence,
         avg(signal_rfu) FILTER (WHERE assay = 'luminescence' AND NOT isnan(signal_rfu)) AS luminescence,
         avg(temp_c) FILTER (WHERE assay = 'temperature' AND NOT isnan(temp_c)) AS temperature
  FROM (SELECT DISTINCT ON (read_id) *, lower(assay_type) AS assay FROM plate_reads) GROUP BY ALL),
m AS (
  SELECT plate_id, well_number, avg(number) FILTER (WHERE metric = 'cell_count') AS cell_count,
         avg(number) FILTER (WHERE metric = 'viability_pct') AS viability_pct
  FROM (SELECT DISTINCT ON (metric_id) *, lower(trim(key_column, ' ')) AS metric,
               CASE WHEN regexp_full_match(value, '{_NUMBER_RE}') THEN CAST(trim(value) AS DOUBLE) END AS number FROM well_metrics)
  GROUP BY ALL),
w AS (SELECT plate_id, well_number FROM r UNION SELECT plate_id, well_number FROM m)
SELECT w.plate_id, w.well_number, absorbance, fluorescence, luminescence, temperature, cell_count, viability_pct
FROM w LEFT JOIN r ON w.plate_id IS NOT DISTINCT FROM r.plate_id AND w.well_number IS NOT DISTINCT FROM r.well_number
LEFT JOIN m ON w.plate_id IS NOT DISTINCT FROM m.plate_id AND w.well_number IS NOT DISTINCT FROM m.well_number
"""
PLATE_ROBUST_SCORES_SQL = """
WITH r AS (
  SELECT DISTINCT read_id, plate_id, lower(assay_type) AS assay_type, signal_rfu FROM plate_reads WHERE isfinite(signal_rfu)),
c AS (SELECT *, median(signal_rfu) OVER (PARTITION BY plate_id, assay_type) AS plate_median FROM r),
d AS (SELECT *, median(abs(signal_rfu - plate_median)) OVER (PARTITION BY plate_id, assay_type) AS plate_mad FROM c)
SELECT *, CASE WHEN plate_mad <> 0 THEN (signal_rfu - plate_median) / (1.4826 * plate_mad) END AS score FROM d
"""
