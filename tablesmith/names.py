"""Identifier helpers: every column name goes through one quoting rule.

Column names may hold spaces, dots, commas or back-quotes, so they are always
quoted before Spark sees them, and membership tests are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A Column referring to ``name`` literally (dots and spaces included)."""
    return F.col(quote(name))


def as_names(names: str | Iterable[str] | None) -> list[str]:
    """Normalise a name argument: ``None`` gives ``[]``, a string is one name."""
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return [str(n) for n in names]


def split_names(names: str | Iterable[str] | None) -> list[str]:
    """Accept a list of names or one comma-separated string (join-key style)."""
    if isinstance(names, str):
        return [part.strip() for part in names.split(",") if part.strip()]
    return as_names(names)


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The given names that are columns of ``df`` (case-sensitive), in the given order."""
    have = set(df.columns)
    return [n for n in names if n in have]


def absent(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The given names that are not columns of ``df`` (case-sensitive)."""
    have = set(df.columns)
    return [n for n in names if n not in have]


def fresh_name(df: DataFrame, stem: str) -> str:
    """A helper column name that collides with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    name, i = stem, 0
    while name.lower() in taken:
        i += 1
        name = f"{stem}_{i}"
    return name


def has_case_variants(names: Iterable[str]) -> bool:
    """True when two names differ only in letter case (``team`` and ``Team``)."""
    seen = [n.lower() for n in names]
    return len(set(seen)) != len(seen)


@contextmanager
def case_sensitive(spark, enabled: bool = True):
    """Resolve column names case-sensitively inside the block.

    Names that differ only in case are ambiguous under Spark's default
    case-insensitive resolution. Plans built inside the block stay resolved after
    it, so only plan construction (and writers' name checks) need the setting.
    """
    key = "spark.sql.caseSensitive"
    if not enabled:
        yield
        return
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def keep_case(spark) -> None:
    """Resolve column names case-sensitively from now on. A result whose names differ only in
    case can be written or selected from only in such a session."""
    spark.conf.set("spark.sql.caseSensitive", "true")


def distinct_case_schema(schema):
    """A copy of a struct schema whose top-level names are unique without regard to case
    (later case variants get a numeric suffix); types and order are kept."""
    from pyspark.sql import types as T

    seen: set[str] = set()
    fields = []
    for f in schema.fields:
        name, i = f.name, 0
        while name.lower() in seen:
            i += 1
            name = f"{f.name}_{i}"
        seen.add(name.lower())
        fields.append(T.StructField(name, f.dataType, f.nullable, f.metadata))
    return T.StructType(fields)
