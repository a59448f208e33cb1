"""Column functions for text: rendering values as text, numeric-text checks and parsing.

All are built from native Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that holds only digits, commas and spaces, with at most one dot anywhere.
NUMERIC_TEXT_PATTERN = r"^[0-9, ]*\.?[0-9, ]*\z"

# A plain decimal or exponent number with an optional sign and surrounding white space.
DECIMAL_NUMBER_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"

# Digits with an optional sign and surrounding white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"


def is_numeric_text(c: Column) -> Column:
    """True when the text holds only digits, commas, spaces and at most one dot; NULL gives false."""
    return F.coalesce(c.rlike(NUMERIC_TEXT_PATTERN), F.lit(False))


def number_from_text(c: Column) -> Column:
    """The text read as a double when it is decimal or exponent notation, else NULL."""
    return F.when(c.rlike(DECIMAL_NUMBER_PATTERN),
                  F.regexp_extract(c, DECIMAL_NUMBER_PATTERN, 1).try_cast("double"))


def integer_from_text(c: Column, spark_type: str = "bigint") -> Column:
    """The text read as an integer, surrounding white space ignored, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), F.regexp_extract(c, INTEGER_PATTERN, 1).try_cast(spark_type))


def utc_wall_clock(c: Column) -> Column:
    """A timestamp as a zone-free wall-clock value in UTC, whatever the session zone."""
    seconds = F.unix_micros(c).cast("decimal(20, 0)") / F.lit(1_000_000).cast("decimal(7, 0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text: numbers in Spark's digits, timestamps as UTC
    ``yyyy-MM-dd HH:mm:ss[.fraction]`` (trailing zeros dropped), nested values as JSON."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return utc_wall_clock(c).cast("string")
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def parse_utc_timestamp(c: Column, pattern: str) -> Column:
    """Parse text with a datetime pattern as a UTC time; text that does not match the
    whole pattern, or names an impossible date, gives NULL."""
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(pattern + "X"))


def parse_utc_timestamp_any(c: Column, patterns: list[str]) -> Column:
    """The first of several patterns that parses the text, as a UTC time."""
    return F.coalesce(*[parse_utc_timestamp(c, p) for p in patterns])


def keep_exact_length(c: Column, length: int | Column) -> Column:
    """The value when its length in characters equals ``length``, else NULL."""
    n = length if isinstance(length, Column) else F.lit(length)
    return F.when(F.length(c) == n, c)


def strip_pattern(c: Column, pattern: str) -> Column:
    """Delete every match of a Java regular expression, keeping the text between matches."""
    return F.regexp_replace(c, pattern, "")
