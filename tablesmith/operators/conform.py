"""Conforming tables to an attribute catalog, and schema drift between tables.

The catalog is small reference data ``(domain_prefix, sequence, variable_name,
datatype, core)``; its rows for one domain are read once (with a size check)
to build a single projection over the data. Drift reports compare column
inventories as tables, so one job can compare many tables.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import StepError
from ..functions.text import (DECIMAL_NUMBER_PATTERN, INTEGER_PATTERN, as_text, integer_from_text, number_from_text,
                              parse_utc_timestamp_any)
from ..names import as_names, column
from ..sources import files
from ..tracing import reads_data

# Catalog type names and the Spark types they stand for.
CATALOG_TYPES = {
    "string": "string", "Char": "string", "Unknown": "string", "None": "string",
    "Datetime": "timestamp",
    "Duration": "float", "float": "float",
    "number": "double", "Num": "double", "Double": "double",
    "integer": "bigint", "Int": "bigint",
    "boolean": "boolean", "Boolean": "boolean",
}

# Text forms read when text is converted to a catalog Datetime (as UTC).
DATETIME_TEXT_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"]

CATALOG_MAX_ROWS = 100_000

INVENTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()), T.StructField("metadata", T.StringType()),
    T.StructField("is_numeric", T.BooleanType()),
])


def catalog_rows(catalog: DataFrame, domain: str) -> list[tuple[int, str, str]]:
    """All distinct ``(sequence, variable_name, datatype)`` of one domain, by sequence."""
    reads_data()
    rows = (catalog.filter(F.col("domain_prefix") == F.lit(domain))
            .select("sequence", "variable_name", "datatype").distinct()
            .limit(CATALOG_MAX_ROWS + 1).collect())
    if len(rows) > CATALOG_MAX_ROWS:
        raise StepError("catalog", f"domain {domain!r} has more than {CATALOG_MAX_ROWS} entries")
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1], str(r[2])))


def catalog_entries(catalog: DataFrame, domain: str) -> list[tuple[int, str, str]]:
    """``(sequence, variable_name, datatype)`` of one domain, by sequence; the first entry of a name counts."""
    first = {}
    for row in catalog_rows(catalog, domain):
        first.setdefault(row[1], row)
    return list(first.values())


def catalog_type(name: str, datatype: str | None) -> str:
    """The Spark type of a catalog type name; an unknown name raises, naming the column."""
    spark_type = CATALOG_TYPES.get("Unknown" if datatype is None else datatype)
    if spark_type is None:
        raise StepError("catalog", f"column {name!r} has unknown catalog type {datatype!r}", [name])
    return spark_type


def read_schema(catalog: DataFrame, domain: str, columns: Iterable[str] | None = None) -> T.StructType:
    """The schema of a typed read: the domain's columns by sequence, or the listed columns in their
    order, with their catalog types. Listed columns that are not in the catalog are text."""
    types = {name: catalog_type(name, dt) for _, name, dt in catalog_entries(catalog, domain)}
    names = as_names(columns) if columns is not None else list(types)
    return T.StructType([T.StructField(n, T._parse_datatype_string(types.get(n, "string"))) for n in names])


# How a CSV file writes the doubles that have no digits.
SPECIAL_NUMBERS = ["NaN", "Infinity", "-Infinity"]


def scan_csv_catalogued(spark: SparkSession, path: str, catalog: DataFrame, domain: str, **options) -> DataFrame:
    """A headed CSV read with the types of the catalog, columns in file order.

    Every field is read as text first and then converted on its own, by the rules of :func:`convert`.
    So a field that does not convert is NULL and the other fields of its row stay, spaces around
    numbers do no harm, and a column may mix both forms of dates. Columns that the catalog lacks are text.
    """
    text = files.scan_csv(spark, path, **options)
    out = []
    for field in read_schema(catalog, domain, text.columns):
        c, target = column(field.name), field.dataType.simpleString()
        value = convert(c, T.StringType(), target)
        if target in ("double", "float"):
            value = F.coalesce(value, F.when(c.isin(SPECIAL_NUMBERS), c.try_cast(target)))
        out.append(value.alias(field.name))
    return text.select(*out)


def convert(c: Column, source: T.DataType, target: str) -> Column:
    """Convert a column to a catalog type; values that do not convert become NULL.

    Text becomes numbers only in plain decimal/exponent (or integer) notation with
    surrounding spaces ignored, and timestamps only from ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy-MM-dd`` text read as UTC.
    """
    if target == "string":
        return as_text(c, source)
    if isinstance(source, T.StringType):
        if target in ("double", "float"):
            return number_from_text(c).cast(target)
        if target == "bigint":
            return integer_from_text(c, "bigint")
        if target == "timestamp":
            return parse_utc_timestamp_any(c, DATETIME_TEXT_FORMATS)
        return F.trim(c).try_cast(target)
    return c.try_cast(target)


def converts(c: Column, source: T.DataType, datatype: str | None) -> Column | None:
    """Whether a value fits a catalog type name; None for an unknown name. Only text can fail: it must be digits with an
    optional sign for whole numbers, decimal or exponent notation for other numbers (both with spaces
    around them ignored) and an existing date or time for ``Datetime``. NULL gives NULL."""
    target = CATALOG_TYPES.get("Unknown" if datatype is None else datatype)
    if target is None:
        return None
    if not isinstance(source, T.StringType) or target == "string":
        return F.when(c.isNotNull(), F.lit(True))
    if target == "bigint":
        return c.rlike(INTEGER_PATTERN)
    if target in ("double", "float"):
        return c.rlike(DECIMAL_NUMBER_PATTERN)
    return F.when(c.isNotNull(), convert(c, source, target).isNotNull())


REPORT_SCHEMA = ("sequence int, variable_name string, datatype string, present boolean, null_count bigint, failed_count bigint")


def conformance_report(df: DataFrame, catalog: DataFrame, domain: str) -> DataFrame:
    """What a load of ``df`` under the catalog would meet: one row per catalog row of the domain.

    ``present`` says whether the table has a column of exactly that name, ``null_count`` how many rows
    hold NULL there, and ``failed_count`` how many values do not fit the catalogued type (NULL for
    an unknown type name). All columns are counted by one aggregate over one scan.
    """
    types = {f.name: f.dataType for f in df.schema}
    names = [f.name for f in T._parse_datatype_string(REPORT_SCHEMA)]
    counts, rows = [], []
    for i, (sequence, name, datatype) in enumerate(catalog_rows(catalog, domain)):
        nulls = failed = F.lit(None).cast("bigint")
        if name in types:
            fits = converts(column(name), types[name], datatype)
            counts += [F.count_if(column(name).isNull()).alias(f"n{i}"),
                       (F.count_if(~fits) if fits is not None else F.max(F.lit(None).cast("bigint"))).alias(f"f{i}")]
            nulls, failed = F.col(f"n{i}"), F.col(f"f{i}")
        row = [F.lit(sequence).cast("int"), F.lit(name), F.lit(datatype).cast("string"), F.lit(name in types), nulls, failed]
        rows.append(F.struct(*[c.alias(n) for c, n in zip(row, names)]))
    if not rows:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return df.agg(F.count(F.lit(1)).alias("n"), *counts).select(F.inline(F.array(*rows)))


# Types that a text column may turn out to hold, tried in this order, and the share of its values that must fit.
DRAFTED_TEXT_TYPES = ["integer", "number", "Datetime"]
DRAFT_SHARE = 0.8


def draft_catalog(df: DataFrame, share: float = DRAFT_SHARE) -> DataFrame:
    """Draft catalog rows for a table as received: ``variable_name, sequence, datatype, value_count, failed_count``.

    Columns that are not text keep the catalog type of their own kind. A text column gets the first of whole
    number, number and date or time to which at least ``share`` of its non-NULL values convert, else ``string``;
    ``failed_count`` is how many values would be lost. One aggregate over one scan."""
    counts, rows = [], []
    names = ["variable_name", "sequence", "datatype", "value_count", "failed_count"]
    for i, f in enumerate(df.schema):
        c, text = column(f.name), isinstance(f.dataType, T.StringType)
        counts.append(F.count(c).alias(f"n{i}"))
        datatype, failed = F.lit("string" if text else _own_type(f.dataType)), F.lit(0).cast("bigint")
        for t in reversed(DRAFTED_TEXT_TYPES if text else []):
            counts.append(F.count(convert(c, f.dataType, CATALOG_TYPES[t])).alias(f"{t}{i}"))
            fits = (F.col(f"n{i}") > 0) & (F.col(f"{t}{i}") >= F.col(f"n{i}") * F.lit(share))
            datatype = F.when(fits, t).otherwise(datatype)
            failed = F.when(fits, F.col(f"n{i}") - F.col(f"{t}{i}")).otherwise(failed)
        row = [F.lit(f.name), F.lit(i + 1), datatype, F.col(f"n{i}"), failed]
        rows.append(F.struct(*[x.alias(n) for x, n in zip(row, names)]))
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def _own_type(dtype: T.DataType) -> str:
    """The catalog type of a column that is not text."""
    if isinstance(dtype, T.IntegralType):
        return "integer"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "Datetime"
    return "boolean" if isinstance(dtype, T.BooleanType) else "Unknown"


def _domain_types(df_columns: Iterable[str], entries) -> dict[str, str]:
    return {name: catalog_type(name, dt) for _, name, dt in entries}


def conform_types(df: DataFrame, catalog: DataFrame, domain: str,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Project the listed columns (default: all) converted to their catalog types;
    uncatalogued columns become text."""
    names = as_names(columns) if columns is not None else list(df.columns)
    types = {f.name: f.dataType for f in df.schema}
    missing = [n for n in names if n not in types]
    if missing:
        raise StepError("conform_types", "unknown column(s)", missing)
    catalog_map = _domain_types(df.columns, catalog_entries(catalog, domain))
    return df.select(*[convert(column(n), types[n], catalog_map.get(n, "string")).alias(n) for n in names])


def conform_missing(df: DataFrame, catalog: DataFrame, domain: str) -> DataFrame:
    """Append the domain's catalogued columns that the table lacks (case-sensitive), as
    typed NULLs in ascending sequence; existing columns are untouched."""
    have = set(df.columns)
    added = [F.lit(None).cast(catalog_type(name, dt)).alias(name)
             for _, name, dt in catalog_entries(catalog, domain) if name not in have]
    return df.select("*", *added) if added else df


def conform_order(df: DataFrame, catalog: DataFrame, domain: str) -> DataFrame:
    """Complete missing catalog columns, then keep exactly the domain's columns in
    sequence order; types and values are unchanged."""
    entries = catalog_entries(catalog, domain)
    full = conform_missing(df, catalog, domain)
    return full.select(*[column(name) for _, name, _ in entries])


def conform(df: DataFrame, catalog: DataFrame, domain: str) -> DataFrame:
    """Types, missing columns and order in one projection: exactly the domain's columns
    by sequence, present ones converted to their catalog types, absent ones NULL."""
    entries = catalog_entries(catalog, domain)
    types = {f.name: f.dataType for f in df.schema}
    out = []
    for _, name, dt in entries:
        target = catalog_type(name, dt)
        out.append((convert(column(name), types[name], target) if name in types
                    else F.lit(None).cast(target)).alias(name))
    return df.select(*out)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def column_inventory(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level field: table name, position (from 1), name, Spark short
    type text, nullability, metadata as JSON and whether the type is numeric."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), f.nullable,
             json.dumps(f.metadata or {}, sort_keys=True, separators=(",", ":")), _is_numeric(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, INVENTORY_SCHEMA)


def drift_names(left: DataFrame, right: DataFrame, left_name: str = "left",
                right_name: str = "right") -> DataFrame:
    """Rows ``(side, name)`` for column names found on one side only (case-sensitive)."""
    li, ri = column_inventory(left, left_name), column_inventory(right, right_name)
    only_left = li.join(ri, li["name"] == ri["name"], "left_anti").select(F.lit("left").alias("side"), "name")
    only_right = ri.join(li, ri["name"] == li["name"], "left_anti").select(F.lit("right").alias("side"), "name")
    return only_left.unionAll(only_right)


def drift_fields(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fields with no exact twin (name, type, nullability, metadata) on the other side:
    ``side, name, type, nullable, renamed_or_retyped`` (the other side has the name)."""
    li, ri = column_inventory(left, "left"), column_inventory(right, "right")
    keys = ["name", "type", "nullable", "metadata"]

    def one_side(a: DataFrame, b: DataFrame, side: str) -> DataFrame:
        lonely = a.join(b, [a[k] == b[k] for k in keys], "left_anti")
        names = b.select(F.col("name").alias("_other_name")).distinct()
        return (lonely.join(names, lonely["name"] == names["_other_name"], "left")
                .select(F.lit(side).alias("side"), "name", "type", "nullable",
                        F.col("_other_name").isNotNull().alias("renamed_or_retyped")))

    return one_side(li, ri, "left").unionAll(one_side(ri, li, "right"))
