"""Projection, renaming and derived columns.

All of these are single projections (``select``/``toDF``), so they keep
predicate pushdown and column pruning intact and never start a job.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import ExistingColumnsError, MissingColumnsError, StepError
from ..names import absent, as_names, column, present

log = logging.getLogger(__name__)


def select_strict(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """The listed columns in list order; any unknown name raises before a row is read."""
    names = as_names(columns)
    missing = absent(df, names)
    if missing:
        raise MissingColumnsError("select_strict", missing)
    return df.select(*[column(n) for n in names])


def select_present(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """The listed columns that exist (case-sensitive), in list order; others are skipped."""
    return df.select(*[column(n) for n in present(df, as_names(columns))])


def select_reusable(columns: str | Iterable[str], strict: bool = True) -> Callable[[DataFrame], DataFrame]:
    """A projection packaged as a table-to-table function, for ``df.transform``."""
    names = as_names(columns)

    def project(df: DataFrame) -> DataFrame:
        return select_strict(df, names) if strict else select_present(df, names)

    return project


def _expression_items(expressions) -> list[tuple[str, str]]:
    """Normalise ``[{new_column, transform|expression}]`` or ``{name: sql}`` to pairs."""
    if isinstance(expressions, Mapping):
        return [(str(k), str(v)) for k, v in expressions.items()]
    items = []
    for item in expressions:
        if isinstance(item, Mapping):
            name = item.get("new_column")
            expr = item.get("transform", item.get("expression"))
            if name is None or expr is None:
                raise StepError("select_exprs", f"item needs new_column and transform: {item!r}")
            items.append((str(name), str(expr)))
        else:
            name, expr = item
            items.append((str(name), str(expr)))
    return items


def select_exprs(df: DataFrame, expression_list) -> DataFrame:
    """Only the computed columns, each a new name and a Spark SQL expression."""
    return df.select(*[F.expr(e).alias(n) for n, e in _expression_items(expression_list)])


def select_except(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Every column not listed, in input order; unknown names are ignored."""
    drop = set(as_names(columns))
    return df.select(*[column(c) for c in df.columns if c not in drop])


def drop_present(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Remove the listed columns (case-sensitive), ignoring unknown names, keeping order."""
    return select_except(df, columns)


def _renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    new_names = [mapping.get(c, c) for c in df.columns]
    clashes = _new_duplicates(df.columns, new_names)
    if clashes:
        raise StepError("rename", "renaming would create duplicate column names", clashes)
    return df.toDF(*new_names)


def _new_duplicates(old_names: list[str], new_names: list[str]) -> list[str]:
    """Names that occur more often after a rename than before (exact comparison)."""
    return sorted({n for n in new_names if new_names.count(n) > max(1, old_names.count(n))})


def rename_strict(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once (so swaps work), keeping positions and types; unknown names raise."""
    missing = absent(df, mapping.keys())
    if missing:
        raise MissingColumnsError("rename_strict", missing)
    return _renamed(df, mapping)


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """As :func:`rename_strict`, skipping names the table lacks."""
    have = set(df.columns)
    return _renamed(df, {k: v for k, v in mapping.items() if k in have})


def rename_one(df: DataFrame, existing: str, new: str) -> DataFrame:
    """Rename one column; return the table unchanged when it is absent."""
    if existing not in df.columns:
        return df
    return _renamed(df, {existing: new})


# Characters that Parquet/SQL column names must not hold. Spaces are deleted first,
# then each single occurrence of one of these becomes the delimiter:
# hyphen, comma, semicolon, braces, parentheses, newline, tab, equals, dot, slash.
PARQUET_UNSAFE = r"[- ,;{}()\n\t=./]"


def clean_name(name: str, delimiter: str = "__") -> str:
    """The Parquet-safe form of one column name (runs are not collapsed)."""
    return re.sub(PARQUET_UNSAFE, delimiter, name.replace(" ", ""))


def sanitize_names(df: DataFrame, delimiter: str = "__") -> DataFrame:
    """Rename every top-level column to its Parquet-safe form; a collision raises."""
    new_names = [clean_name(c, delimiter) for c in df.columns]
    clashes = _new_duplicates(df.columns, new_names)
    if clashes:
        raise StepError("sanitize_names", "cleaned names collide", clashes)
    return df.toDF(*new_names)


def derive_columns(df: DataFrame, new_columns: Mapping[str, str | Column]) -> DataFrame:
    """Append ``{name: SQL}`` columns in one projection; existing names are skipped with a warning."""
    have = set(df.columns)
    added = []
    for name, expr in new_columns.items():
        if name in have:
            log.warning("derive_columns: column %r already exists; skipped", name)
            continue
        added.append((expr if isinstance(expr, Column) else F.expr(expr)).alias(name))
        have.add(name)
    if not added:
        return df
    return df.select("*", *added)


def derive_strict(df: DataFrame, new_columns: Mapping[str, str | Column]) -> DataFrame:
    """As :func:`derive_columns`, but an existing name raises, naming it."""
    clash = present(df, new_columns.keys())
    if clash:
        raise ExistingColumnsError("derive_strict", clash)
    return derive_columns(df, new_columns)


def set_column(df: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add or replace one column; a replaced column keeps its position."""
    expr = value if isinstance(value, Column) else F.expr(value)
    if name in df.columns:
        return df.select(*[expr.alias(c) if c == name else column(c) for c in df.columns])
    return df.select("*", expr.alias(name))
