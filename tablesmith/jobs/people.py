"""Jobs over the people extract and its later, schema-drifted re-extract."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import integer_from_text
from ..operators import columns, combine, conform, filters, merging, nested, quality, reshape, values
from ..plans.pipeline import run_stored_job, step_report
from ..sources import files
from ..sources.locations import output_path
from ..names import case_sensitive, distinct_case_schema, keep_case
from .common import SPEC_DIR, read


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "people")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "people_updates")


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of people as rows."""
    return conform.column_inventory(people(spark, data_dir), "people")


def drift_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names found in only one of people and its re-extract."""
    return conform.drift_names(people(spark, data_dir), updates(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of people and its re-extract without an exact twin on the other side."""
    return conform.drift_fields(people(spark, data_dir), updates(spark, data_dir))


def rows_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with a positive salary."""
    return quality.rows_positive(people(spark, data_dir), "salary").select("person_id", "salary")


def rows_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged strictly between 0 and 130; their percent of all rows is observed."""
    return quality.rows_in_range(people(spark, data_dir), "age", 0, 130).rows.select("person_id", "age")


def rows_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """People without a tax reference; their percent of all rows is observed."""
    return quality.rows_null(people(spark, data_dir), "tax_ref").rows.select("person_id", "lastName")


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 NULL indicators for age, email and address of the re-extract."""
    return quality.null_indicators(updates(spark, data_dir), ["age", "email", "address"])


def seeded_token_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 12-character token per person, seeded by the person id."""
    return values.seeded_token(people(spark, data_dir), "token", "person_id", 12).select("person_id", "token")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """People stacked with the re-extract by column name."""
    return combine.union_tables([people(spark, data_dir), updates(spark, data_dir)])


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """People without middle name and attributes (absent names ignored)."""
    return columns.drop_present(people(spark, data_dir), ["middleName", "attributes", "Salary"])


def rename_strict_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last names swapped, location renamed city, all at once."""
    return columns.rename_strict(people(spark, data_dir),
                                 {"firstName": "lastName", "lastName": "firstName", "location": "city"})


def rename_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drifted Location column of the re-extract renamed back to location."""
    return columns.rename_one(updates(spark, data_dir), "Location", "location")


def set_or_replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age replaced in place, impossible ages (outside 0..130) blanked."""
    return columns.set_column(people(spark, data_dir), "age", "CASE WHEN age BETWEEN 0 AND 130 THEN age END")


def filter_any_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with an impossible age or a zero salary."""
    return (filters.filter_any(people(spark, data_dir), ["age < 0", "age > 130", "salary = 0"])
            .select("person_id", "age", "salary"))


def translate_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender codes replaced in place by labels from mapping 2 of the code lookup."""
    lookup = read(spark, data_dir, "code_lookup").filter(F.col("step") == 2)
    return combine.translate_values(people(spark, data_dir), lookup, "gender", "x", "y")


def unpivot_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, location and salary of each person as key/value text rows."""
    return reshape.unpivot_listed(people(spark, data_dir), ["person_id"], ["age", "location", "salary"])


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Struct columns of the re-extract flattened to parent__child columns."""
    return nested.flatten_structs(updates(spark, data_dir))


def explode_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute map entry as its own row, identified by the person id."""
    return nested.flatten_map_rows(people(spark, data_dir).select("person_id", "attributes"), "person_id")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL middle names beyond NULL first names, and their percent of rows."""
    return quality.null_profile(people(spark, data_dir), "middleName", "firstName")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact statistics of the people text columns, one row per column."""
    return quality.column_profile(people(spark, data_dir),
                                  ["firstName", "middleName", "lastName", "gender", "location", "tax_ref"])


def hash_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """A change-detection hash of each person's address."""
    return values.hash_nested(people(spark, data_dir).select("person_id", "address"), "address")


def catalog_conform_load(spark: SparkSession, data_dir: str, table: str = "people_conformed") -> DataFrame:
    """The re-extract conformed to the person domain of the catalog, overwriting a managed table."""
    conformed = conform.conform(updates(spark, data_dir), read(spark, data_dir, "attribute_catalog"), "person")
    files.sink_table(conformed, table)
    return spark.table(table)


def people_flatten_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """People flattened completely (structs, phone rows, attribute columns), overwriting a
    headed CSV folder; returns what was written, read back with the flat schema.

    Attribute keys differ only in case (``team``, ``Team``), so the session resolves names
    case-sensitively from here on."""
    keep_case(spark)
    out = output_path(spark, "people_flatten_to_csv", data_dir)
    with case_sensitive(spark):
        flat = nested.flatten_all(people(spark, data_dir))
        files.sink_csv(flat, out, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC")
        # Scan under names unique without regard to case, then restore the written names,
        # so the result also runs in sessions that resolve names case-insensitively.
        back = files.scan_csv_typed(spark, out, distinct_case_schema(flat.schema), escape='"', multiLine=True,
                                    timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC")
        return back.toDF(*flat.columns)


# Fields compared between people and the re-extract, as (name in people, people value as
# text, update value as text).
_ADDRESS_FIELDS = ["city", "postalCode", "state", "streetAddress"]


def _compared_fields(p: DataFrame, u: DataFrame) -> list[tuple[str, object, object]]:
    fields = [
        ("firstName", p["firstName"], u["firstName"]),
        ("lastName", p["lastName"], u["lastName"]),
        ("gender", p["gender"], u["gender"]),
        ("age", p["age"].cast("string"), F.trim(u["age"])),
        ("location", p["location"], u["Location"]),
        ("salary", p["salary"].cast("string"), u["salary"].cast("string")),
        ("tax_ref", p["tax_ref"], u["tax_ref"]),
    ]
    fields += [(f"address.{f}", p["address"].getField(f), u["address"].getField(f)) for f in _ADDRESS_FIELDS]
    return fields


def people_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person of the re-extract classified new, changed or unchanged against people,
    with the changed field names (ascending). One sort-merge (or broadcast) join on the
    person id; exact repeats in the re-extract collapse first."""
    u = updates(spark, data_dir).dropDuplicates(["person_id"])  # rows equal in person_id are copies
    p = people(spark, data_dir)
    joined = u.join(p, u["person_id"] == p["person_id"], "left")
    diffs = [F.when(~pv.eqNullSafe(uv), F.lit(name)) for name, pv, uv in sorted(_compared_fields(p, u), key=lambda t: t[0])]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    is_new = p["person_id"].isNull()
    return joined.select(
        u["person_id"],
        F.when(is_new, F.lit("new")).when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged")).alias("change_type"),
        F.when(~is_new, changed).alias("changed_fields"))


# What a re-extract carries over into people, as SQL over its drifted columns (age is text there).
CARRIED = {"firstName": "firstName", "lastName": "lastName", "gender": "gender", "location": "Location", "salary": "salary",
           "tax_ref": "tax_ref", "address": "address", "phoneNumbers": "phoneNumbers", "updated_at": "extracted_at"}


def updates_as_people(extract: DataFrame) -> DataFrame:
    """The re-extract's values under the names and types of people; an age that is no whole number is NULL."""
    return extract.select("person_id", integer_from_text(F.col("age")).alias("age"),
                          *[F.col(source).alias(name) for name, source in CARRIED.items()])


def people_merge_updates(spark: SparkSession, data_dir: str, table: str = "people_merged") -> DataFrame:
    """People after the re-extract was merged in, saved as a managed table: changed persons take the
    re-extract's values and time, new ones are added, all others stay as they are."""
    merged = merging.upsert(people(spark, data_dir), updates_as_people(updates(spark, data_dir)), ["person_id"], ["updated_at"])
    files.sink_table(merged, table)
    return spark.table(table)


IDENTITY = columns.select_reusable(["person_id", "lastName", "firstName", "tax_ref"])


def select_reusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is who in people and in the re-extract: one selection, applied to both tables."""
    tables = {"people": people(spark, data_dir), "people_updates": updates(spark, data_dir)}
    parts = [df.transform(IDENTITY).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return parts[0].unionAll(parts[1])


# Keep people with a salary, flatten them, and turn three fields into rows.
FLATTENED_FIELDS_SPEC = [
    {"function": "filter_all", "params": ["salary > 0"]},
    {"function": "flatten_arrays"},
    {"function": "drop_present", "params": ["attributes", "no_such_col"]},
    {"function": "unpivot_listed", "params": {"keys": ["person_id"], "unpivot_columns": ["location", "address__city", "address__state"]}},
    {"function": "filter_all", "params": ["value IS NOT NULL"]},
    {"function": "distinct"},
]


def spec_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows and columns that each step of a spec leaves, to find the step that loses or multiplies data."""
    return step_report(people(spark, data_dir), FLATTENED_FIELDS_SPEC)


def person_documents(ppl: DataFrame, extracts: DataFrame) -> DataFrame:
    """One nested document per person with all distinct source extracts of that person inside, oldest first. Extracts of
    nobody known appear nowhere; a person without any has an empty list."""
    order = ["loaded_at", "source_system", "field_1", "id"]
    entry = F.struct(*order)
    grouped = (extracts.filter("external_id IS NOT NULL").select(F.col("external_id").alias("_person"), entry.alias("e")).distinct()
               .groupBy("_person").agg(F.sort_array(F.collect_list("e")).alias("_entries")))
    sources = F.transform("_entries", lambda e: F.struct(*[e[c].alias(c) for c in ["source_system", "field_1", "id", "loaded_at"]]))
    joined = ppl.join(grouped, F.col("person_id") == F.col("_person"), "left")
    empty = F.filter(F.array(F.struct(*[F.lit(None).cast(extracts.schema[c].dataType).alias(c)
                                        for c in ["source_system", "field_1", "id", "loaded_at"]])), lambda x: F.lit(False))
    return joined.select("person_id", "firstName", "lastName", "tax_ref", "address", F.coalesce(sources, empty).alias("sources"))


def person_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person documents overwriting a folder of JSON lines; returns what was written."""
    documents = person_documents(people(spark, data_dir), read(spark, data_dir, "source_records"))
    out = output_path(spark, "person_source_documents", data_dir)
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    documents.write.mode("overwrite").options(**times).json(out)
    return files.scan_json(spark, out, multi_line=False, schema=documents.schema, **times)


PEOPLE_WITH_EXTRACTS_FILE = os.path.join(SPEC_DIR, "people_with_extracts.json")


def people_with_extracts(spark: SparkSession, inputs: dict[str, str]) -> DataFrame:
    """The distinct persons, old or updated, that a source system knows: a stored job over files of three
    formats. ``inputs`` gives the paths of ``people``, ``people_updates`` and ``source_records``."""
    return run_stored_job(spark, PEOPLE_WITH_EXTRACTS_FILE, inputs)


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------------

ROWS_POSITIVE_SQL = "SELECT person_id, salary FROM people WHERE salary > 0"
ROWS_IN_RANGE_SQL = "SELECT person_id, age FROM people WHERE age > 0 AND age < 130"
ROWS_NULL_SQL = "SELECT person_id, lastName FROM people WHERE tax_ref IS NULL"
NULL_INDICATORS_SQL = """
SELECT CAST(age IS NULL AS INTEGER) AS age_null, CAST(email IS NULL AS INTEGER) AS email_null,
       CAST(address IS NULL AS INTEGER) AS address_null
FROM people_updates
"""
SEEDED_TOKEN_COLUMN_SQL = """
SELECT person_id, (SELECT string_agg(substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
          CAST(('0x' || substr(md5(person_id::VARCHAR || ':' || i::VARCHAR), 1, 8))::BIGINT % 62 AS INTEGER) + 1, 1),
          '' ORDER BY i) FROM range(1, 13) t(i)) AS token
FROM people
"""
UNION_BY_NAME_SQL = """
SELECT person_id, firstName, middleName, lastName, gender, CAST(age AS VARCHAR) AS age, location, salary, tax_ref,
       address, phoneNumbers, attributes, updated_at, NULL::VARCHAR AS email, NULL::TIMESTAMPTZ AS extracted_at
FROM people
UNION ALL
SELECT person_id, firstName, NULL, lastName, gender, age, Location, salary, tax_ref, address, phoneNumbers, NULL,
       NULL, email, extracted_at
FROM people_updates
"""
DROP_LISTED_COLUMNS_SQL = "SELECT * EXCLUDE (middleName, attributes) FROM people"
RENAME_STRICT_SWAP_SQL = """
SELECT person_id, firstName AS lastName, middleName, lastName AS firstName, gender, age, location AS city, salary,
       tax_ref, address, phoneNumbers, attributes, updated_at
FROM people
"""
RENAME_SINGLE_SQL = """
SELECT person_id, firstName, lastName, gender, age, Location AS location, salary, tax_ref, address, phoneNumbers,
       email, extracted_at
FROM people_updates
"""
SET_OR_REPLACE_COLUMN_SQL = """
SELECT * REPLACE (CASE WHEN age BETWEEN 0 AND 130 THEN age END AS age) FROM people
"""
FILTER_ANY_PREDICATE_SQL = "SELECT person_id, age, salary FROM people WHERE age < 0 OR age > 130 OR salary = 0"
TRANSLATE_IN_PLACE_SQL = """
SELECT p.* REPLACE (l.y AS gender)
FROM people p LEFT JOIN (SELECT x, y FROM code_lookup WHERE step = 2) l ON p.gender = l.x
"""
UNPIVOT_LISTED_SQL = """
SELECT person_id, 'age' AS key_column, CAST(age AS VARCHAR) AS value FROM people
UNION ALL SELECT person_id, 'location', location FROM people
UNION ALL SELECT person_id, 'salary', CAST(salary AS VARCHAR) FROM people
"""
FLATTEN_STRUCTS_SQL = """
SELECT person_id, firstName, lastName, gender, age, Location, salary, tax_ref, phoneNumbers, email, extracted_at,
       address.city AS address__city, address.postalCode AS address__postalCode, address.state AS address__state,
       address.streetAddress AS address__streetAddress
FROM people_updates
"""
EXPLODE_MAP_ENTRIES_SQL = """
SELECT person_id AS attributes__id, e.key AS attributes__key_column, e.value AS attributes__value
FROM (SELECT person_id, unnest(map_entries(attributes)) AS e FROM people)
"""
NULL_PROFILE_SQL = """
SELECT 'middleName' AS column_name,
       count(*) FILTER (WHERE middleName IS NULL) - count(*) FILTER (WHERE firstName IS NULL) AS null_cnt,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE middleName IS NULL)
            - count(*) FILTER (WHERE firstName IS NULL)) / count(*) END AS percent_null
FROM people
"""
COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, min({c} COLLATE "C") AS min_value, max({c} COLLATE "C") AS max_value,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count,
       avg(length({c})) AS avg_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM people""" for c in ["firstName", "middleName", "lastName", "gender", "location", "tax_ref"])
HASH_NESTED_SQL = """
SELECT person_id, address,
       CASE WHEN address IS NOT NULL THEN md5('{' || concat_ws(',',
         CASE WHEN address.city IS NOT NULL THEN '"city":' || to_json(address.city) END,
         CASE WHEN address.postalCode IS NOT NULL THEN '"postalCode":' || to_json(address.postalCode) END,
         CASE WHEN address.state IS NOT NULL THEN '"state":' || to_json(address.state) END,
         CASE WHEN address.streetAddress IS NOT NULL THEN '"streetAddress":' || to_json(address.streetAddress) END)
         || '}') END AS _hashValue
FROM people
"""
CATALOG_CONFORM_LOAD_SQL = r"""
SELECT person_id, firstName, NULL::VARCHAR AS middleName, lastName, gender,
       CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(age) AS BIGINT) END AS age,
       Location, CAST(salary AS DOUBLE) AS salary, tax_ref, email, extracted_at, NULL::BOOLEAN AS is_active,
       NULL::FLOAT AS tenure, NULL::FLOAT AS score, NULL::VARCHAR AS notes
FROM people_updates
"""
PEOPLE_CHANGE_DETECTION_SQL = """
WITH u AS (SELECT DISTINCT ON (person_id) * FROM people_updates),
cmp AS (
  SELECT u.person_id, p.person_id IS NULL AS is_new, list_filter([
    CASE WHEN p.address.city IS DISTINCT FROM u.address.city THEN 'address.city' END,
    CASE WHEN p.address.postalCode IS DISTINCT FROM u.address.postalCode THEN 'address.postalCode' END,
    CASE WHEN p.address.state IS DISTINCT FROM u.address.state THEN 'address.state' END,
    CASE WHEN p.address.streetAddress IS DISTINCT FROM u.address.streetAddress THEN 'address.streetAddress' END,
    CASE WHEN CAST(p.age AS VARCHAR) IS DISTINCT FROM trim(u.age, ' ') THEN 'age' END,
    CASE WHEN p.firstName IS DISTINCT FROM u.firstName THEN 'firstName' END,
    CASE WHEN p.gender IS DISTINCT FROM u.gender THEN 'gender' END,
    CASE WHEN p.lastName IS DISTINCT FROM u.lastName THEN 'lastName' END,
    CASE WHEN p.location IS DISTINCT FROM u.Location THEN 'location' END,
    CASE WHEN CAST(p.salary AS VARCHAR) IS DISTINCT FROM CAST(u.salary AS VARCHAR) THEN 'salary' END,
    CASE WHEN p.tax_ref IS DISTINCT FROM u.tax_ref THEN 'tax_ref' END], lambda x: x IS NOT NULL) AS diffs
  FROM u LEFT JOIN people p ON u.person_id = p.person_id)
SELECT person_id,
       CASE WHEN is_new THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change_type,
       CASE WHEN NOT is_new THEN diffs END AS changed_fields
FROM cmp
"""
PEOPLE_MERGE_UPDATES_SQL = r"""
WITH u AS (
  SELECT DISTINCT ON (person_id) *, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age) AS BIGINT) END AS age_number
  FROM people_updates),
m AS (
  SELECT p, u, u.person_id IS NOT NULL AND (p.person_id IS NULL
      OR p.firstName IS DISTINCT FROM u.firstName OR p.lastName IS DISTINCT FROM u.lastName OR p.gender IS DISTINCT FROM u.gender
      OR p.age IS DISTINCT FROM u.age_number OR p.location IS DISTINCT FROM u.Location OR p.salary IS DISTINCT FROM u.salary
      OR p.tax_ref IS DISTINCT FROM u.tax_ref OR p.address IS DISTINCT FROM u.address
      OR p.phoneNumbers IS DISTINCT FROM u.phoneNumbers) AS takes
  FROM people p FULL JOIN u ON p.person_id = u.person_id)
SELECT coalesce(p.person_id, u.person_id) AS person_id, CASE WHEN takes THEN u.firstName ELSE p.firstName END AS firstName, p.middleName,
       CASE WHEN takes THEN u.lastName ELSE p.lastName END AS lastName, CASE WHEN takes THEN u.gender ELSE p.gender END AS gender,
       CASE WHEN takes THEN u.age_number ELSE p.age END AS age, CASE WHEN takes THEN u.Location ELSE p.location END AS location,
       CASE WHEN takes THEN u.salary ELSE p.salary END AS salary, CASE WHEN takes THEN u.tax_ref ELSE p.tax_ref END AS tax_ref,
       CASE WHEN takes THEN u.address ELSE p.address END AS address,
       CASE WHEN takes THEN u.phoneNumbers ELSE p.phoneNumbers END AS phoneNumbers, p.attributes,
       CASE WHEN takes THEN u.extracted_at ELSE p.updated_at END AS updated_at
FROM m
"""
SELECT_REUSABLE_SQL = """
SELECT 'people' AS table_name, person_id, lastName, firstName, tax_ref FROM people
UNION ALL SELECT 'people_updates', person_id, lastName, firstName, tax_ref FROM people_updates
"""
PERSON_SOURCE_DOCUMENTS_SQL = """
SELECT person_id, firstName, lastName, tax_ref, address,
       coalesce((SELECT list({'source_system': source_system, 'field_1': field_1, 'id': id, 'loaded_at': loaded_at}
                             ORDER BY loaded_at NULLS FIRST, source_system NULLS FIRST, field_1 NULLS FIRST, id NULLS FIRST)
                 FROM (SELECT DISTINCT * FROM source_records) s WHERE s.external_id = p.person_id), []) AS sources
FROM people p
"""
SPEC_STEP_REPORT_SQL = """
WITH a AS (SELECT * FROM people WHERE salary > 0),
b AS (SELECT person_id, location, address, greatest(1, coalesce(len(phoneNumbers), 0)) AS n FROM a),
u AS (SELECT person_id, 'location' AS k, location AS v, n FROM b UNION ALL SELECT person_id, 'address__city', address.city, n FROM b
      UNION ALL SELECT person_id, 'address__state', address.state, n FROM b),
flat AS (SELECT ['address__city', 'address__postalCode', 'address__state', 'address__streetAddress', 'phoneNumbers__number',
                 'phoneNumbers__type'] AS names),
rest AS (SELECT list_sort(['firstName', 'middleName', 'lastName', 'gender', 'age', 'location', 'salary', 'tax_ref', 'updated_at'] || names) AS names
         FROM flat)
SELECT 0 AS step, NULL AS function, (SELECT count(*) FROM people) AS row_count, 13 AS column_count, CAST([] AS VARCHAR[]) AS added_columns,
       CAST([] AS VARCHAR[]) AS removed_columns
UNION ALL SELECT 1, 'filter_all', (SELECT count(*) FROM a), 13, [], []
UNION ALL SELECT 2, 'flatten_arrays', (SELECT coalesce(sum(n), 0) FROM b), 17, (SELECT names FROM flat), ['address', 'phoneNumbers']
UNION ALL SELECT 3, 'drop_present', (SELECT coalesce(sum(n), 0) FROM b), 16, [], ['attributes']
UNION ALL SELECT 4, 'unpivot_listed', (SELECT coalesce(sum(n), 0) FROM u), 3, ['key_column', 'value'], (SELECT names FROM rest)
UNION ALL SELECT 5, 'filter_all', (SELECT coalesce(sum(n), 0) FROM u WHERE v IS NOT NULL), 3, [], []
UNION ALL SELECT 6, 'distinct', (SELECT count(*) FROM (SELECT DISTINCT person_id, k, v FROM u WHERE v IS NOT NULL)), 3, [], []
"""
