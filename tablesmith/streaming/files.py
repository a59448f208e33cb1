"""Incremental file streams with exactly-once folder output.

A table folder is read as a stream of files; each run processes the files that
arrived since the last run (``availableNow``) and appends its rows to an output
folder. The checkpoint records which files were consumed and which output files
were committed, so a stopped or failed run resumes without losing or repeating
rows, and readers of the output folder see only committed files. No watermark
is used, so no row is ever dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_files(spark: SparkSession, folder: str, pattern: str | None = None,
                 schema: T.StructType | None = None, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` whose names match ``pattern``
    (a glob such as ``plate_reads*.parquet``); the schema is read from the matching
    files when not given."""
    if schema is None:
        batch = spark.read.format(fmt)
        if pattern:
            batch = batch.option("pathGlobFilter", pattern)
        schema = batch.load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A streaming DataFrame over one Parquet table, which is a file or a folder of part files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # Braces make the path a pattern that only this table matches; a stream takes a file only as a pattern.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder}/{{{name}}}")


def append_to_folder(stream: DataFrame, output_path: str, checkpoint_path: str, fmt: str = "parquet",
                     until_caught_up: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to ``output_path`` with exactly-once commits.

    With ``until_caught_up`` the query processes everything available and stops
    (the call blocks until then); otherwise it keeps running and is returned.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def run_incremental(spark: SparkSession, folder: str, pattern: str | None,
                    transform: Callable[[DataFrame], DataFrame], output_path: str, checkpoint_path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Stream the matching files of ``folder`` through ``transform`` into ``output_path``
    until caught up, then return the committed output as a batch DataFrame."""
    return append_new(transform(stream_files(spark, folder, pattern, schema)), output_path, checkpoint_path)


def append_new(stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Append what the stream has not yet delivered to ``output_path``, then return all committed
    output as a batch DataFrame."""
    append_to_folder(stream, output_path, checkpoint_path)
    return stream.sparkSession.read.parquet(output_path)
