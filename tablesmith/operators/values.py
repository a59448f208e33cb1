"""Table operators that add value-level columns: hashes, tokens, text checks and parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import MissingColumnsError
from ..functions import hashing, text
from ..names import column
from .columns import derive_columns, set_column
from .quality import CheckResult, _observed


def _require(df: DataFrame, name: str, step: str) -> None:
    if name not in df.columns:
        raise MissingColumnsError(step, [name])


def hash_nested(df: DataFrame, value_column: str = "message_value", hash_column: str = "_hashValue") -> DataFrame:
    """Add ``_hashValue``, the MD5 of a struct, array or map rendered as compact JSON."""
    _require(df, value_column, "hash_nested")
    return set_column(df, hash_column, hashing.nested_hash(column(value_column)))


def hash_row(df: DataFrame, exclude_columns: Iterable[str] | None = None,
             hash_column: str = "column_values_hash", null_token: str = "",
             length_prefixed: bool = False) -> DataFrame:
    """Add ``column_values_hash`` for change detection: the MD5 of the values as text in
    ascending column-name order (excluded columns left out), independent of column order."""
    exclude = set(exclude_columns or []) | {hash_column}
    return set_column(df, hash_column, hashing.row_hash(df, exclude, null_token, length_prefixed))


def seeded_token(df: DataFrame, new_column: str, seed_column: str, length: int) -> DataFrame:
    """Add a reproducible alphanumeric token seeded by a column (NULL seed gives NULL)."""
    _require(df, seed_column, "seeded_token")
    return set_column(df, new_column, hashing.seeded_token(column(seed_column), length))


def keep_exact_length(df: DataFrame, column_name: str, length: int, new_column: str | None = None) -> DataFrame:
    """The value when its length equals ``length``, else NULL (in place or as a new column)."""
    _require(df, column_name, "keep_exact_length")
    return set_column(df, new_column or column_name, text.keep_exact_length(column(column_name), length))


def strip_pattern(df: DataFrame, column_name: str, pattern: str, new_column: str | None = None) -> DataFrame:
    """Delete every regex match from the text (in place or as a new column)."""
    _require(df, column_name, "strip_pattern")
    return set_column(df, new_column or column_name, text.strip_pattern(column(column_name), pattern))


def parse_timestamp(df: DataFrame, column_name: str, time_format: str | None = None,
                    utc: bool = True) -> CheckResult:
    """Add ``<col>_ts`` parsed from text, with ``fail_fraction``: (NULLs after parsing
    minus NULLs before) / all rows, a fraction from 0 to 1 (NULL for an empty table).

    With a format the whole text must match it and impossible dates give NULL; with
    ``utc`` the text is read as UTC whatever the session zone. Without a format
    Spark's timestamp text forms are accepted.
    """
    _require(df, column_name, "parse_timestamp")
    c = column(column_name)
    if time_format is None:
        parsed = c.try_cast("timestamp")
    elif utc:
        parsed = text.parse_utc_timestamp(c, time_format)
    else:
        parsed = F.try_to_timestamp(c, F.lit(time_format))
    ts_name = f"{column_name}_ts"
    fails = F.count_if(parsed.isNull()) - F.count_if(c.isNull())
    return _observed(df, f"parse_timestamp:{column_name}", lambda d: derive_columns(d, {ts_name: parsed}),
                     {"fail_fraction": F.try_divide(fails.cast("double"), F.count(F.lit(1)))})
