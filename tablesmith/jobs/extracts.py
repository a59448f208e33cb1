"""Jobs over source-system extracts keyed by (source_system, external_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import combine, conform, linkage, quality, reshape, values, windows
from ..plans.pipeline import run_spec
from ..sources import files
from ..sources.locations import output_path
from .common import read

KEY = ["source_system", "external_id"]


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "source_records")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite keys held by more than one extract row, with their counts."""
    return quality.duplicate_keys(extracts(spark, data_dir), KEY)


def strip_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source system names with every run of white space deleted."""
    return (values.strip_pattern(extracts(spark, data_dir), "source_system", r"\s+", "source_system_clean")
            .select("source_system", "source_system_clean"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct external ids that match no person id (NULL reported once)."""
    return quality.orphan_keys(extracts(spark, data_dir), ["external_id"], read(spark, data_dir, "people"),
                               ["person_id"])


def unpivot_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-key extract column as property key/value text rows."""
    return reshape.unpivot_rest(extracts(spark, data_dir), KEY)


def hash_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row hash over all columns but the load time, for change detection."""
    return values.hash_row(extracts(spark, data_dir), ["loaded_at"])


def join_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts left-joined to people where external id = person id AND id = tax reference."""
    src = extracts(spark, data_dir).select("source_system", "external_id", "id")
    ppl = read(spark, data_dir, "people").select("person_id", "tax_ref", "lastName")
    joined = combine.join_all_keys(src, ppl, ["external_id", "id"], ["person_id", "tax_ref"], "left")
    return joined.select("l.source_system", "l.external_id", "l.id", "r.person_id", "r.tax_ref", "r.lastName")


def join_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts inner-joined to people where external id = person id OR id = tax reference,
    each pair once, with the key(s) it matched on."""
    src = extracts(spark, data_dir).select("source_system", "external_id", "id")
    ppl = read(spark, data_dir, "people").select("person_id", "tax_ref")
    joined = combine.join_any_key(src, ppl, ["external_id", "id"], ["person_id", "tax_ref"], "inner")
    by_id = F.coalesce(F.col("external_id") == F.col("person_id"), F.lit(False))
    by_ref = F.coalesce(F.col("id") == F.col("tax_ref"), F.lit(False))
    matched = F.when(by_id & by_ref, "both").when(by_id, "external_id").otherwise("id")
    return joined.select("source_system", "external_id", "id", "person_id", "tax_ref", matched.alias("matched_on"))


def join_any_key_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows matching no person on any key pair (anti form of the any-key join)."""
    ppl = read(spark, data_dir, "people").select("person_id", "tax_ref")
    return combine.join_any_key(extracts(spark, data_dir), ppl, ["external_id", "id"],
                                ["person_id", "tax_ref"], "anti")


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass data-quality report over the extracts: one ``(check_name, value)`` row per
    check.

    The extracts are scanned once and collapsed to distinct rows with their counts,
    then to keys with their row and distinct-row counts (both partially aggregated,
    so exact repeats and hot keys cost one row per task). Keys are matched to people
    by external id, and one final aggregate yields every check.
    """
    src = extracts(spark, data_dir)
    person_ids = read(spark, data_dir, "people").select(F.col("person_id").alias("_pid")).distinct()
    per_row = src.groupBy(*[F.col(c) for c in src.columns]).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*KEY).agg(F.sum("n").alias("kn"), F.count(F.lit(1)).alias("drows"))
    keyed = per_key.join(person_ids, F.col("external_id") == F.col("_pid"), "left")
    orphan_id = F.when(F.col("_pid").isNull(), F.col("external_id"))
    no_null = F.col("source_system").isNotNull() & F.col("external_id").isNotNull()
    one = keyed.agg(
        F.sum("kn").alias("rows"),
        F.sum(F.when(F.col("source_system").isNull(), F.col("kn"))).alias("null_source_system"),
        F.sum(F.when(F.col("external_id").isNull(), F.col("kn"))).alias("null_external_id"),
        F.count_if(F.col("kn") > 1).alias("duplicate_keys"),
        F.sum(F.when((F.col("kn") > 1) & no_null, F.col("kn"))).alias("rows_flagged_duplicate"),
        (F.sum("kn") - F.sum("drows")).alias("exact_repeat_rows"),
        (F.count_distinct(orphan_id)
         + F.max(F.when(F.col("external_id").isNull(), F.lit(1)).otherwise(F.lit(0)))).alias("orphan_keys"))
    checks = ["rows", "null_source_system", "null_external_id", "duplicate_keys", "rows_flagged_duplicate",
              "exact_repeat_rows", "orphan_keys"]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("value"))
        for c in checks])))


def catalog_conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source extracts conformed to the catalog's source domain (types, order)."""
    return conform.conform(extracts(spark, data_dir), read(spark, data_dir, "attribute_catalog"), "source")


def link_records_transitively(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of external ids linked, directly or through chains, by a shared id value."""
    return linkage.link_by_shared_value(extracts(spark, data_dir), "external_id", "id")


# Latest row per key with native steps: pack the ordering columns into a struct (struct
# order compares field by field, NULL below any value), take its maximum per key with a
# partially aggregated group-by, and unpack it.
LATEST_PER_KEY_SPEC = [
    {"function": "selectExpr", "params": ["source_system", "external_id",
                                          "struct(loaded_at, field_1, id) AS latest"]},
    {"function": "groupBy", "params": ["source_system", "external_id"]},
    {"function": "agg", "params": {"args": [{"latest": "max"}]}},
    {"function": "selectExpr", "params": ["source_system", "external_id", "`max(latest)`.field_1 AS field_1",
                                          "`max(latest)`.id AS id", "`max(latest)`.loaded_at AS loaded_at"]},
]


def dedupe_latest_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest extract row per (source system, external id) key, via native spec steps."""
    return run_spec(extracts(spark, data_dir), LATEST_PER_KEY_SPEC)


def source_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each source key over its loads: which field_1 and id it held, from when to when
    and in how many rows. A value that comes back after a change starts a new version."""
    runs = windows.value_runs(read(spark, data_dir, "source_loads"), KEY, "loaded_at", ["field_1", "id"],
                              first_col="first_loaded_at", last_col="last_loaded_at")
    return runs.select(*KEY, "version", "field_1", "id", "first_loaded_at", "last_loaded_at", "row_count")


def check_extracts(rows: DataFrame, people: DataFrame) -> DataFrame:
    """The extract rows with ``trapped`` (no person has the external id) and ``dup_flag`` (the key occurs
    again). Both are found once per key; then the rows meet their key, NULL keys too."""
    known = people.select(F.col("person_id").alias("_person")).distinct()
    keys = (rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows"))
            .join(known, F.col("external_id") == F.col("_person"), "left")
            .select(*KEY, F.col("_person").isNull().alias("trapped"),
                    ((F.col("_rows") > 1) & F.col("source_system").isNotNull() & F.col("external_id").isNotNull()).alias("dup_flag")))
    return combine.join_null_safe(rows, keys, KEY, "inner").select(*rows.columns, "trapped", "dup_flag")


def source_load_with_trap(spark: SparkSession, data_dir: str, table: str = "source_records_loaded",
                          trap_table: str = "source_records_trapped") -> DataFrame:
    """Load the extracts into a table, except for rows whose external id is no person's: these go to a trap
    table, for repair. Returns all rows with their flags. The checked rows are staged once, for both writes and the result."""
    stage = output_path(spark, "source_load_with_trap", data_dir)
    files.sink_parquet(check_extracts(extracts(spark, data_dir), read(spark, data_dir, "people")), stage)
    checked = spark.read.parquet(stage)
    files.sink_table(checked.filter("NOT trapped"), table)
    files.sink_table(checked.filter("trapped"), trap_table)
    return checked


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------------

DUPLICATE_KEYS_SQL = """
SELECT source_system, external_id, count(*) AS _cnt_unique FROM source_records
GROUP BY source_system, external_id HAVING count(*) > 1
"""
STRIP_PATTERN_SQL = r"""
SELECT source_system, regexp_replace(source_system, '\s+', '', 'g') AS source_system_clean FROM source_records
"""
ORPHAN_KEYS_SQL = "SELECT external_id FROM source_records EXCEPT SELECT person_id FROM people"
UNPIVOT_REST_SQL = """
SELECT source_system, external_id, 'field_1' AS property_key, CAST(field_1 AS VARCHAR) AS property_value
FROM source_records
UNION ALL SELECT source_system, external_id, 'id', id FROM source_records
UNION ALL SELECT source_system, external_id, 'loaded_at',
  regexp_replace(regexp_replace(strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')
FROM source_records
"""
HASH_ROW_VALUES_SQL = """
SELECT *, md5(coalesce(CAST(external_id AS VARCHAR), '') || coalesce(CAST(field_1 AS VARCHAR), '')
              || coalesce(id, '') || coalesce(source_system, '')) AS column_values_hash
FROM source_records
"""
JOIN_ALL_KEYS_SQL = """
SELECT s.source_system, s.external_id, s.id, p.person_id, p.tax_ref, p.lastName
FROM source_records s LEFT JOIN people p ON s.external_id = p.person_id AND s.id = p.tax_ref
"""
JOIN_ANY_KEY_SQL = """
SELECT s.source_system, s.external_id, s.id, p.person_id, p.tax_ref,
       CASE WHEN s.external_id = p.person_id AND s.id = p.tax_ref THEN 'both'
            WHEN s.external_id = p.person_id THEN 'external_id' ELSE 'id' END AS matched_on
FROM source_records s JOIN people p ON s.external_id = p.person_id OR s.id = p.tax_ref
"""
JOIN_ANY_KEY_UNMATCHED_SQL = """
SELECT s.* FROM source_records s
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.person_id = s.external_id)
  AND NOT EXISTS (SELECT 1 FROM people p WHERE p.tax_ref = s.id)
"""
SOURCE_QUALITY_REPORT_SQL = """
WITH k AS (SELECT source_system, external_id, count(*) AS n FROM source_records GROUP BY ALL)
SELECT 'rows' AS check_name, (SELECT count(*) FROM source_records) AS value
UNION ALL SELECT 'null_source_system', (SELECT count(*) FROM source_records WHERE source_system IS NULL)
UNION ALL SELECT 'null_external_id', (SELECT count(*) FROM source_records WHERE external_id IS NULL)
UNION ALL SELECT 'duplicate_keys', (SELECT count(*) FROM k WHERE n > 1)
UNION ALL SELECT 'rows_flagged_duplicate', (SELECT coalesce(sum(n), 0) FROM k
                                            WHERE n > 1 AND source_system IS NOT NULL AND external_id IS NOT NULL)
UNION ALL SELECT 'exact_repeat_rows', (SELECT count(*) FROM source_records)
                                      - (SELECT count(*) FROM (SELECT DISTINCT * FROM source_records))
UNION ALL SELECT 'orphan_keys', (SELECT count(*) FROM (SELECT external_id FROM source_records
                                                       EXCEPT SELECT person_id FROM people))
"""
CATALOG_CONFORM_SOURCES_SQL = "SELECT source_system, external_id, field_1, id, loaded_at FROM source_records"
DEDUPE_LATEST_SOURCE_RECORDS_SQL = """
SELECT source_system, external_id, field_1, id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, external_id
                               ORDER BY loaded_at DESC, field_1 DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM source_records) WHERE rn = 1
"""
SOURCE_KEY_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER k AS pos,
         row_number() OVER k > 1 AND lag(field_1) OVER k IS NOT DISTINCT FROM field_1 AND lag(id) OVER k IS NOT DISTINCT FROM id AS same
  FROM source_loads
  WINDOW k AS (PARTITION BY source_system, external_id ORDER BY loaded_at NULLS FIRST, field_1 NULLS FIRST, id NULLS FIRST)),
v AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY source_system, external_id ORDER BY pos) AS version FROM o)
SELECT source_system, external_id, version, field_1, id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS row_count
FROM v GROUP BY source_system, external_id, version, field_1, id
"""
SOURCE_LOAD_WITH_TRAP_SQL = """
SELECT s.*, NOT EXISTS (SELECT 1 FROM people p WHERE p.person_id = s.external_id) AS trapped,
       source_system IS NOT NULL AND external_id IS NOT NULL AND count(*) OVER (PARTITION BY source_system, external_id) > 1 AS dup_flag
FROM source_records s
"""
