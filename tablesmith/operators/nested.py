"""Flattening of structs, arrays and maps, and JSON parsing.

Struct flattening is one projection. Arrays become rows with ``explode_outer``
(one generator per projection, as Spark requires). Map keys become columns after
one capped key-discovery job over the map column alone. JSON schemas are inferred
by a JVM aggregate over every row (``schema_of_variant_agg``), never on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import MissingColumnsError, StepError, TooManyValuesError
from ..names import case_sensitive, column, has_case_variants
from ..tracing import reads_data
from .combine import DISCOVERY_CAP

_NESTED = (T.StructType, T.ArrayType, T.MapType)


def _check_unique(names: list[str], step: str) -> None:
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise StepError(step, "flattened names collide", dupes)


def _struct_projection(items: list[tuple[str, Column, T.DataType]], delimiter: str):
    """Expand every struct (at any depth) in place of its parent, children at the end."""
    items = list(items)
    while True:
        idx = next((i for i, (_, _, t) in enumerate(items) if isinstance(t, T.StructType)), None)
        if idx is None:
            return items
        name, expr, dtype = items.pop(idx)
        for f in dtype.fields:
            items.append((f"{name}{delimiter}{f.name}", expr.getField(f.name), f.dataType))


def flatten_structs(df: DataFrame, delimiter: str = "__") -> DataFrame:
    """Struct fields become ``parent__child`` columns at any depth, moved to the end
    (breadth-first). Arrays, maps and the row count are unchanged."""
    items = _struct_projection([(f.name, column(f.name), f.dataType) for f in df.schema], delimiter)
    names = [n for n, _, _ in items]
    _check_unique(names, "flatten_structs")
    with case_sensitive(df.sparkSession, has_case_variants(names)):
        return df.select(*[e.alias(n) for n, e, _ in items])


def discover_map_keys(df: DataFrame, map_column: str, cap: int = DISCOVERY_CAP) -> list[str]:
    """Sorted distinct keys of a map column, refusing more than ``cap``."""
    reads_data()
    rows = (df.select(F.explode(F.map_keys(column(map_column))).alias("k"))
            .distinct().limit(cap + 1).collect())
    if len(rows) > cap:
        raise TooManyValuesError("flatten_maps", f"map {map_column!r} has more than {cap} keys; list them")
    return sorted(r[0] for r in rows)


def _flatten(df: DataFrame, structs: bool, arrays: bool, maps: str | None, delimiter: str,
             map_keys: Mapping[str, list[str]] | None, id_column: str | None, step: str,
             max_keys: int = DISCOVERY_CAP) -> DataFrame:
    """Repeatedly expand the first nested column, moving its output to the end.

    Generated names may differ only in case (map keys ``team`` and ``Team``), so the
    plan is built with case-sensitive name resolution."""
    with case_sensitive(df.sparkSession):
        return _flatten_steps(df, structs, arrays, maps, delimiter, map_keys, id_column, step, max_keys)


def _flatten_steps(df: DataFrame, structs: bool, arrays: bool, maps: str | None, delimiter: str,
                   map_keys: Mapping[str, list[str]] | None, id_column: str | None, step: str,
             max_keys: int = DISCOVERY_CAP) -> DataFrame:
    # Columns are tracked as (name, expression, type) items; struct expansions only
    # rewrite the items, and a projection is built when an array is exploded, a map
    # needs its keys or the end is reached, so the plan has few projections.
    handled = tuple(t for t, on in ((T.StructType, structs), (T.ArrayType, arrays),
                                    (T.MapType, maps is not None)) if on)
    cur = df
    items = [(f.name, column(f.name), f.dataType) for f in df.schema]

    def project(extra=()):
        _check_unique([n for n, _, _ in items] + [n for n, _ in extra], step)
        return cur.select(*[e.alias(n) for n, e, _ in items], *[e.alias(n) for n, e in extra])

    while True:
        idx = next((i for i, (_, _, t) in enumerate(items) if isinstance(t, handled)), None)
        if idx is None:
            break
        name, expr, dtype = items.pop(idx)
        if isinstance(dtype, T.StructType):
            items += [(f"{name}{delimiter}{c.name}", expr.getField(c.name), c.dataType) for c in dtype.fields]
            continue
        if isinstance(dtype, T.ArrayType):
            cur = project([(name, F.explode_outer(expr))])
        elif maps == "columns":
            cur = project([(name, expr)])
            keys = (map_keys or {}).get(name)
            if keys is None:
                own = name in df.columns and isinstance(df.schema[name].dataType, T.MapType)
                keys = discover_map_keys(df if own else cur, name, max_keys)
            kept = [n for n, _, _ in items]
            _check_unique(kept + [f"{name}{delimiter}{k}" for k in keys], step)
            cur = (cur.filter(F.size(column(name)) > 0)
                   .select(*[column(n) for n in kept],
                           *[F.try_element_at(column(name), F.lit(k)).alias(f"{name}{delimiter}{k}")
                             for k in keys]))
        else:  # maps == "rows"
            names = [n for n, _, _ in items]
            if id_column is None or id_column not in names:
                raise StepError(step, "map entries as rows need an id column naming each row", [id_column or ""])
            more_maps = any(isinstance(t, T.MapType) for _, _, t in items)
            base = project([(name, expr)])
            cur = base.select(*[column(n) for n in names if more_maps or n != id_column],
                              column(id_column).alias(f"{name}{delimiter}id"),
                              F.explode(column(name)).alias(f"{name}{delimiter}key_column",
                                                            f"{name}{delimiter}value"))
        items = [(f.name, column(f.name), f.dataType) for f in cur.schema]
    return project()


def flatten_all(df: DataFrame, delimiter: str = "__", map_keys: Mapping[str, list[str]] | None = None,
                max_keys: int = DISCOVERY_CAP) -> DataFrame:
    """Flatten completely: structs to ``parent__child`` columns, arrays to one row per
    element (a NULL or empty array keeps one row; sibling arrays multiply), maps to
    one column per key. Rows whose map is NULL or empty are dropped. Map keys are
    discovered (at most ``max_keys``, before arrays multiply the rows) unless ``map_keys``
    lists those wanted per map; an empty list gives no column."""
    return _flatten(df, True, True, "columns", delimiter, map_keys, None, "flatten_all", max_keys)


def flatten_arrays(df: DataFrame, delimiter: str = "__") -> DataFrame:
    """Structs, plus one row per array element with no position column; maps stay."""
    return _flatten(df, True, True, None, delimiter, None, None, "flatten_arrays")


def flatten_maps(df: DataFrame, delimiter: str = "__", map_keys: Mapping[str, list[str]] | None = None,
                 max_keys: int = DISCOVERY_CAP) -> DataFrame:
    """Structs, plus one column ``<map>__<key>`` per key in the data (absent key: NULL).
    Rows whose map is NULL or empty are dropped; arrays stay."""
    return _flatten(df, True, False, "columns", delimiter, map_keys, None, "flatten_maps", max_keys)


def flatten_map_rows(df: DataFrame, id_column: str, delimiter: str = "__") -> DataFrame:
    """As :func:`flatten_all`, but each map entry becomes a row with ``<map>__id`` (the
    caller-named id column), ``<map>__key_column`` and ``<map>__value``. A row whose
    map is NULL or empty gives no row."""
    return _flatten(df, True, True, "rows", delimiter, None, id_column, "flatten_map_rows")


def _replace_or_add(df: DataFrame, source: str, value: Column, new_column: str | None) -> DataFrame:
    if new_column is None or new_column == source:
        return df.select(*[value.alias(c) if c == source else column(c) for c in df.columns])
    return df.select(*[column(c) for c in df.columns if c != new_column], value.alias(new_column))


def json_struct(c: Column, schema: T.DataType | str) -> Column:
    """Parse JSON text into ``schema``. Malformed text or NULL gives NULL; a field whose
    value does not fit its type is NULL while the other fields keep their values."""
    return F.when(F.try_parse_json(c).isNotNull(), F.from_json(c, schema))


def parse_json(df: DataFrame, column_name: str, schema: T.DataType | str, new_column: str | None = None) -> DataFrame:
    """Parse JSON text into a struct of a declared schema, in place or as a new column."""
    if column_name not in df.columns:
        raise MissingColumnsError("parse_json", [column_name])
    return _replace_or_add(df, column_name, json_struct(column(column_name), schema), new_column)


_QUOTED = re.compile(r"(`(?:[^`]|``)*`)")
_VARIANT_RULES = [
    (re.compile(r"\bOBJECT<"), "STRUCT<"),
    (re.compile(r"\bDECIMAL\(\s*\d+\s*,\s*\d+\s*\)"), "DOUBLE"),
    (re.compile(r"\b(?:VARIANT|VOID)\b(?!\s*:)"), "STRING"),
]


def variant_schema_to_ddl(text: str | None) -> str:
    """Turn an inferred variant schema into a ``from_json`` schema: objects become
    structs, fractions double, and conflicting or all-NULL values text."""
    if not text:
        return "STRING"
    parts = _QUOTED.split(text)
    for i in range(0, len(parts), 2):
        for pattern, repl in _VARIANT_RULES:
            parts[i] = pattern.sub(repl, parts[i])
    return "".join(parts)


def infer_json_schema(df: DataFrame, column_name: str) -> str:
    """A DDL schema covering the JSON text of every row, computed by one JVM aggregate."""
    reads_data()
    text = df.select(F.schema_of_variant_agg(F.try_parse_json(column(column_name)))).first()[0]
    return variant_schema_to_ddl(text)


def parse_json_inferred(df: DataFrame, column_name: str, new_column: str | None = None) -> DataFrame:
    """As :func:`parse_json`, with a schema inferred over every row (not a sample): a
    key seen with conflicting types becomes text, whole numbers bigint, fractions double.

    Every value fits the inferred schema, so the text is parsed once, into a variant,
    and the variant is converted to the schema (malformed text gives NULL)."""
    if column_name not in df.columns:
        raise MissingColumnsError("parse_json_inferred", [column_name])
    ddl = infer_json_schema(df, column_name)
    parsed = F.try_variant_get(F.try_parse_json(column(column_name)), "$", ddl)
    return _replace_or_add(df, column_name, parsed, new_column)


def flatten(df: DataFrame, mode: str = "full", delimiter: str = "__") -> DataFrame:
    """Spec-style flatten: ``full``, ``structs``, ``arrays`` or ``maps``."""
    modes = {"full": flatten_all, "structs": flatten_structs, "arrays": flatten_arrays, "maps": flatten_maps}
    if mode not in modes:
        raise StepError("flatten", f"unknown mode {mode!r}")
    return modes[mode](df, delimiter=delimiter)


def nested_columns(df: DataFrame) -> list[str]:
    """Top-level columns that are structs, arrays or maps."""
    return [f.name for f in df.schema if isinstance(f.dataType, _NESTED)]


def require_flat(df: DataFrame, names: Iterable[str] | None = None) -> None:
    """Raise when any (listed) column is still nested."""
    bad = [n for n in nested_columns(df) if names is None or n in set(names)]
    if bad:
        raise StepError("require_flat", "nested columns remain", bad)
