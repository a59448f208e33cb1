"""Shared helpers for the jobs: reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Specs stored with the jobs.
SPEC_DIR = os.path.join(os.path.dirname(__file__), "specs")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
