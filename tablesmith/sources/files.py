"""Readers and writers: CSV, JSON, Parquet and managed tables.

Writers overwrite their target, as batch loads that are re-run expect. Spark
writes through a commit protocol, so a lost executor's partial output is never
published.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import StepError
from ..names import column
from ..tracing import reads_data

# Read options that keep an unquoted empty field (NULL) apart from a quoted empty field
# (empty text), as Spark's CSV writer produces them: the NULL marker is set to a
# control character that text fields do not hold, so only unquoted empties map to it.
DISTINCT_EMPTY = {"nullValue": "\u0000"}


def scan_csv(spark: SparkSession, path: str, infer_schema: bool = False, **options) -> DataFrame:
    """A headed CSV; every column is text unless ``infer_schema`` (an extra pass).
    An unquoted empty field reads as NULL and a quoted one as empty text."""
    return (spark.read.options(**{**DISTINCT_EMPTY, **options})
            .csv(path, header=True, inferSchema=infer_schema))


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """A headed CSV read with a declared schema applied by position (the header is skipped).
    An unquoted empty field reads as NULL and a quoted one as empty text."""
    return (spark.read.options(**{**DISTINCT_EMPTY, **options}).schema(schema)
            .csv(path, header=True, enforceSchema=True))


def scan_json(spark: SparkSession, path: str, multi_line: bool = True, schema: T.StructType | str | None = None,
              **options) -> DataFrame:
    """JSON documents (multi-line by default, else JSON lines); the schema is inferred
    from all records unless declared."""
    reader = spark.read.options(**options).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; filters and column selections reach the scan."""
    return spark.read.parquet(path)


def scan_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """An input of a named format: ``parquet``, ``csv`` (with a header line) or ``json`` (JSON lines), the last
    two also compressed. Without a schema the types of CSV and JSON are inferred from all rows."""
    if fmt == "csv":
        return scan_csv_typed(spark, path, schema, **options) if schema else scan_csv(spark, path, infer_schema=True, **options)
    if fmt == "json":
        return scan_json(spark, path, multi_line=False, schema=schema, **options)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    raise StepError("scan_format", f"unknown format {fmt!r}")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name."""
    return spark.table(name)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder."""
    df.write.mode("overwrite").parquet(path)


# Most partition values collected to limit which partitions of a folder are read.
LISTED_PARTITIONS = 10_000


def append_missing(df: DataFrame, path: str, key: str, partition_by: str) -> None:
    """Append the rows of ``df`` whose key a partitioned Parquet folder lacks; create the folder if needed.

    A key belongs to one partition and is written once, however often ``df`` or earlier loads hold it, so a load
    can be repeated after a failure. Only partitions with new rows get files, and existing files are never
    touched. Keys are looked up only in the partitions that ``df`` has, by file pruning (in all of them when they are
    more than ``LISTED_PARTITIONS``)."""
    reads_data()
    rows = df.dropDuplicates([key])
    try:
        folder = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as exc:
        if _error_condition(exc) != "PATH_NOT_FOUND":
            raise
    else:
        part = column(partition_by)
        values = [r[0] for r in df.select(part).distinct().limit(LISTED_PARTITIONS + 1).collect()]
        if len(values) <= LISTED_PARTITIONS:
            folder = folder.filter(part.isin([v for v in values if v is not None]) | (part.isNull() if None in values else F.lit(False)))
        held = folder.select(column(key).alias("_held"))
        rows = rows.join(held, column(key) == F.col("_held"), "left_anti")
    # Rows of a partition come together, and adaptive execution splits the large ones.
    rows.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


# Write options that keep text exactly: Spark's CSV writer trims surrounding spaces
# unless told not to.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A CSV file with line breaks inside fields is read back by one task, so files are kept small.
CSV_ROWS_PER_FILE = 1_000_000


def sink_csv(df: DataFrame, path: str, **options) -> None:
    """Overwrite a CSV folder with a header line; NULL is written as an unquoted empty
    field, empty text as a quoted one, and surrounding spaces are kept."""
    df.write.mode("overwrite").options(**{**KEEP_SPACES, "maxRecordsPerFile": CSV_ROWS_PER_FILE, **options}).csv(path, header=True)


def sink_table(df: DataFrame, name: str) -> None:
    """Write a managed table, replacing the one of that name if there is one.

    The rows go to a staging table first, which then takes the name. So ``df`` may read the
    very table it replaces, and a write that fails leaves the old table as it was. The old
    table is dropped last, once the new one can be read by its name.

    If the catalog does not know the table but its managed folder still holds files
    (left by a session whose catalog was not persistent), Spark refuses to create
    the managed table there. Those files are left untouched and the table is
    written as an external table in a new folder beside them, so the name always
    reads the rows just written.
    """
    reads_data()
    spark = df.sparkSession
    target = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    run = uuid.uuid4().hex[:12]
    staging, old = f"{target}__new_{run}", f"{target}__old_{run}"
    try:
        df.write.saveAsTable(table_ident(staging))
        replaces = spark.catalog.tableExists(table_ident(target))
        if replaces:
            _rename_table(spark, target, old)
        try:
            _take_name(spark, staging, target)
        except Exception:
            if replaces:
                _rename_table(spark, old, target)
            raise
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {table_ident(staging)}")
        raise
    if replaces:
        spark.sql(f"DROP TABLE {table_ident(old)}")


def _rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table_ident(name)} RENAME TO {table_ident(new_name)}")


def _take_name(spark: SparkSession, staging: str, target: str) -> None:
    """Give the staging table its final name, or copy it where leftover files hold that name's folder."""
    try:
        _rename_table(spark, staging, target)
    except Exception as exc:
        if _error_condition(exc) != "LOCATION_ALREADY_EXISTS":
            raise
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{staging.replace('.', '_')}"
        spark.table(table_ident(staging)).write.option("path", path).saveAsTable(table_ident(target))
        spark.sql(f"DROP TABLE {table_ident(staging)}")


def _error_condition(exc: Exception) -> str | None:
    for attr in ("getCondition", "getErrorClass"):
        fn = getattr(exc, attr, None)
        if fn is not None:
            try:
                return fn()
            except Exception:
                return None
    return None


def table_ident(name: str) -> str:
    """A table or view name for SQL text; dots separate the catalog, schema and table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
