"""Jobs over ownership filings received as one JSON document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import columns, nested, ordering
from ..sources import files
from ..sources.locations import output_path
from ..streaming.files import append_new, stream_table
from .common import read

# Declared payload schema for parsing filings in place.
FILING_SCHEMA = ("STRUCT<company_number: STRING, data: STRUCT<kind: STRING, name: STRING, "
                 "date_of_birth: STRUCT<month: INT, year: INT>, natures_of_control: ARRAY<STRING>>>")

# Declared payload schema of the streaming load, and the fields it unpivots.
STREAM_SCHEMA = ("STRUCT<company_number: STRING, data: STRUCT<kind: STRING, name: STRING, "
                 "nationality: STRING, notified_on: STRING>>")
STREAM_FIELDS = ["kind", "name", "nationality", "notified_on"]


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "filing_lines")


def parse_json_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text parsed in place into a struct of the declared schema."""
    return nested.parse_json(filings(spark, data_dir).select("line_id", "payload"), "payload", FILING_SCHEMA)


def filing_payload_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level key of a filing's ``data`` object as a key/value row per line id, for
    auditing which optional fields arrive; nested values are kept as compact JSON text.
    Lines whose payload is malformed, NULL or lacks ``data`` give no row."""
    lines = filings(spark, data_dir)
    parsed = nested.parse_json(lines.select("line_id", "payload"), "payload",
                               "STRUCT<data: MAP<STRING, STRING>>")
    entries = parsed.select("line_id", F.col("payload.data").alias("data"))
    return nested.flatten_map_rows(entries, "line_id")


def flatten_filings(lines: DataFrame) -> DataFrame:
    """Payloads parsed with a schema inferred over every row, structs and arrays flattened,
    names made Parquet-safe."""
    parsed = nested.parse_json_inferred(lines, "payload")
    return columns.sanitize_names(nested.flatten_arrays(parsed))


def filing_json_flatten_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened filings overwriting a Parquet folder; returns what was written."""
    flat = flatten_filings(filings(spark, data_dir))
    out = output_path(spark, "filing_json_flatten_load", data_dir)
    files.sink_parquet(flat, out)
    return spark.read.parquet(out)


def unpivot_filing_fields(stream: DataFrame) -> DataFrame:
    """Four payload fields of each line as (line_id, received_at, company_number, key, value)."""
    parsed = stream.select("line_id", "received_at",
                           nested.json_struct(F.col("payload"), STREAM_SCHEMA).alias("p"))
    flat = parsed.select("line_id", "received_at", F.col("p.company_number").alias("company_number"),
                         *[F.col(f"p.data.{f}").alias(f) for f in STREAM_FIELDS])
    return flat.unpivot(["line_id", "received_at", "company_number"], STREAM_FIELDS, "key_column", "value")


def filing_stream_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream filing lines into an append-only folder of key/value rows with exactly-once
    progress; returns the folder's committed rows."""
    base = output_path(spark, "filing_stream_unpivot", data_dir)
    return append_new(unpivot_filing_fields(stream_table(spark, f"{data_dir}/filing_lines.parquet")), f"{base}/data", f"{base}/checkpoint")


# What the owner register reads from a filing.
OWNER_SCHEMA = ("STRUCT<company_number: STRING, data: STRUCT<ceased_on: STRING, kind: STRING, links: STRUCT<self: STRING>, name: STRING, "
                "nationality: STRING, natures_of_control: ARRAY<STRING>, notified_on: STRING>>")


def current_owners(lines: DataFrame) -> DataFrame:
    """The owners that each company has now, with the details of each owner's latest filing.

    An owner is a company number with the owner's link; filings without either are left out, and so are
    owners whose latest filing says that they ceased. Only the latest filing of each owner is shuffled per task."""
    filing = nested.json_struct(F.col("payload"), OWNER_SCHEMA)
    parsed = lines.select("line_id", "received_at", filing.alias("f"))
    flat = parsed.select("line_id", "received_at", "f.company_number", F.col("f.data.links.self").alias("owner_link"),
                         *[f"f.data.{c}" for c in ["name", "kind", "nationality", "notified_on", "natures_of_control", "ceased_on"]])
    owned = flat.filter("company_number IS NOT NULL AND owner_link IS NOT NULL")
    latest = ordering.latest_per_key(owned, ["company_number", "owner_link"], ["received_at", "line_id"])
    natures = F.array_sort(F.array_distinct(F.filter("natures_of_control", lambda x: x.isNotNull())))
    return latest.filter("ceased_on IS NULL").select(
        "company_number", "owner_link", "name", "kind", "nationality", "notified_on",
        F.coalesce(natures, F.array().cast("array<string>")).alias("natures_of_control"), "received_at")


def company_owner_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of current owners per company, from raw filings."""
    return current_owners(filings(spark, data_dir))


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------------

_TEXT = "CASE json_type(payload, '{p}') WHEN 'VARCHAR' THEN payload->>'{p}' WHEN 'NULL' THEN NULL " \
        "ELSE CAST(json(payload->'{p}') AS VARCHAR) END"
_INT = "CASE WHEN json_type(payload, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload->>'{p}' AS INTEGER) END"
PARSE_JSON_DECLARED_SQL = f"""
SELECT line_id,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN struct_pack(
    company_number := {_TEXT.format(p='$.company_number')},
    data := CASE WHEN json_type(payload, '$.data') = 'OBJECT' THEN struct_pack(
      kind := {_TEXT.format(p='$.data.kind')},
      name := {_TEXT.format(p='$.data.name')},
      date_of_birth := CASE WHEN json_type(payload, '$.data.date_of_birth') = 'OBJECT' THEN struct_pack(
        month := {_INT.format(p='$.data.date_of_birth.month')},
        year := {_INT.format(p='$.data.date_of_birth.year')}) END,
      natures_of_control := CASE WHEN json_type(payload, '$.data.natures_of_control') = 'ARRAY'
        THEN from_json(payload->'$.data.natures_of_control', '["VARCHAR"]') END) END) END AS payload
FROM filing_lines
"""
FILING_PAYLOAD_ENTRIES_SQL = """
SELECT line_id AS data__id, k AS data__key_column,
       CASE WHEN json_type(payload, '$.data.' || k) = 'VARCHAR' THEN payload->>('$.data.' || k)
            WHEN json_type(payload, '$.data.' || k) = 'NULL' THEN NULL
            ELSE CAST(json(payload->('$.data.' || k)) AS VARCHAR) END AS data__value
FROM (SELECT line_id, payload, unnest(json_keys(payload, '$.data')) AS k FROM filing_lines
      WHERE json_valid(payload) AND json_type(payload, '$.data') = 'OBJECT')
"""
FILING_STREAM_UNPIVOT_SQL = """
WITH p AS (SELECT line_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM filing_lines)
SELECT line_id, received_at, j->>'$.company_number' AS company_number, k AS key_column,
       j->>('$.data.' || k) AS value
FROM p, (VALUES ('kind'), ('name'), ('nationality'), ('notified_on')) t(k)
"""
COMPANY_OWNER_REGISTER_SQL = """
WITH f AS (SELECT *, payload->'$.data' AS data FROM filing_lines WHERE json_valid(payload)),
o AS (
  SELECT *, payload->>'$.company_number' AS company_number, data->>'$.links.self' AS owner_link FROM f
  WHERE company_number IS NOT NULL AND owner_link IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_number, owner_link ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1)
SELECT company_number, owner_link, data->>'$.name' AS name, data->>'$.kind' AS kind, data->>'$.nationality' AS nationality,
       data->>'$.notified_on' AS notified_on,
       coalesce(list_sort(list_distinct(CAST(data->'$.natures_of_control' AS VARCHAR[]))), []) AS natures_of_control, received_at
FROM o WHERE data->>'$.ceased_on' IS NULL
"""
