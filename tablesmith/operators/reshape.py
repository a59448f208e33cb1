"""Pivot (long to wide) and unpivot (wide to long).

A pivot over a short list of values with a simple aggregate runs as one
aggregate with a conditional cell per value: partial aggregation on the map
side, one shuffle on the grouping columns, then the final aggregate. Longer
lists use Spark's two-phase pivot. Unpivot is a single ``Expand`` with no
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import MissingColumnsError, StepError, TooManyValuesError
from ..functions.text import as_text
from ..names import absent, as_names, column, quote
from ..sources.files import sink_table, table_ident
from ..tracing import reads_data
from .combine import DISCOVERY_CAP


def _aggregate(fn: str | Callable[[Column], Column], value: Column) -> Column:
    if callable(fn):
        return fn(value)
    return F.call_function(str(fn), value)


# Aggregates whose value over the rows of one pivot cell equals their value over the
# column masked to that cell; these pivots run as one conditional aggregate.
_CELL_AGGREGATES = {"max", "min", "sum", "avg", "mean", "count"}

# Up to this many pivot values use conditional aggregation; beyond it Spark's
# two-phase pivot keeps the per-row work independent of the number of values.
CONDITIONAL_PIVOT_MAX = 100


def discover_values(df: DataFrame, key_column: str, cap: int = DISCOVERY_CAP) -> list:
    """Sorted distinct values of one column (NULL last), refusing more than ``cap``."""
    reads_data()
    rows = df.select(column(key_column).alias("v")).distinct().limit(cap + 1).collect()
    if len(rows) > cap:
        raise TooManyValuesError("pivot", f"{key_column!r} has more than {cap} distinct values; list them")
    values = [r[0] for r in rows]
    return sorted(v for v in values if v is not None) + ([None] if None in values else [])


def pivot_listed(df: DataFrame, key_column: str = "key_column", value_column: str = "value",
                 fn: str | Callable[[Column], Column] = "max", values: Iterable | None = None,
                 group_by: Iterable[str] | None = None, max_values: int = DISCOVERY_CAP) -> DataFrame:
    """Long to wide: group by every other column (or ``group_by``) and give one column
    per listed value holding ``fn(value)``; an empty cell is NULL.

    With no values listed they are discovered from the data (sorted, at most
    ``max_values``). A column is named by ``str`` of its value, NULL by ``null``.
    """
    missing = absent(df, [key_column, value_column])
    if missing:
        raise MissingColumnsError("pivot", missing)
    groups = as_names(group_by) if group_by is not None else [
        c for c in df.columns if c not in (key_column, value_column)]
    vals = list(values) if values is not None else discover_values(df, key_column, max_values)
    names = ["null" if v is None else str(v) for v in vals]
    if isinstance(fn, str) and fn.lower() in _CELL_AGGREGATES and len(vals) <= CONDITIONAL_PIVOT_MAX:
        # One aggregate with a conditional cell per value: a single partially aggregated
        # shuffle on the grouping columns. A cell with no rows is NULL, as in Spark's pivot.
        key = column(key_column)
        cells = []
        for v, name in zip(vals, names):
            hit = key.eqNullSafe(F.lit(v))
            cell = _aggregate(fn, F.when(hit, column(value_column)))
            cells.append(F.when(F.count_if(hit) > 0, cell).alias(name))
        return df.groupBy(*[column(g) for g in groups]).agg(*cells)
    return (df.groupBy(*[column(g) for g in groups])
            .pivot(quote(key_column), vals)
            .agg(_aggregate(fn, column(value_column)))
            .toDF(*groups, *names))


def pivot_discovered(df: DataFrame, key_column: str = "key_column", value_column: str = "value",
                     fn: str | Callable[[Column], Column] = "max") -> DataFrame:
    """As :func:`pivot_listed` with the values taken from the distinct keys."""
    return pivot_listed(df, key_column, value_column, fn, None)


def pivot(df: DataFrame, params: Mapping | None = None) -> DataFrame:
    """Spec-style pivot taking one dict of options: ``key_column``, ``value_column``,
    ``fn``, ``pivot_values`` and optionally ``hive_view`` (see :func:`pivot_view`)."""
    p = dict(params or {})
    if p.get("hive_view"):
        return pivot_view(df, p.pop("hive_view"), p.get("key_column", "key_column"),
                          p.get("value_column", "value"), p.get("fn", "max"),
                          p.get("pivot_values"), p.get("overwrite", False))
    return pivot_listed(df, p.get("key_column", "key_column"), p.get("value_column", "value"),
                        p.get("fn", "max"), p.get("pivot_values"))


def _value_name(v) -> str:
    """A pivoted value as a column name, in Spark's spelling."""
    if v is None:
        return "null"
    if isinstance(v, float) and not math.isfinite(v):
        return "NaN" if math.isnan(v) else "Infinity" if v > 0 else "-Infinity"
    return str(v)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and not math.isfinite(v):
        return f"CAST('{_value_name(v)}' AS DOUBLE)"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def pivot_view(df: DataFrame, view_name: str, key_column: str = "key_column", value_column: str = "value",
               fn: str = "max", values: Iterable | None = None, overwrite: bool = False) -> DataFrame:
    """Save the long table as managed table ``<view_name>_`` and create (or replace) a
    permanent pivot view ``<view_name>`` over it; returns the view.

    An existing backing table is replaced only with ``overwrite=True``.
    """
    spark = df.sparkSession
    backing = view_name + "_"
    if spark.catalog.tableExists(backing) and not overwrite:
        raise StepError("pivot_view", f"table {backing!r} exists; pass overwrite=True to replace it")
    sink_table(df, backing)
    vals = list(values) if values is not None else discover_values(spark.table(backing), key_column)
    groups = [c for c in df.columns if c not in (key_column, value_column)]
    if any(isinstance(v, float) and math.isnan(v) for v in vals):
        # PIVOT finds no rows for NaN, so each value gets its own filtered aggregate.
        cells = [(f"{quote(key_column)} <=> {_sql_literal(v)}", quote(_value_name(v))) for v in vals]
        wide = [f"CASE WHEN count_if({own}) > 0 THEN {fn}({quote(value_column)}) FILTER (WHERE {own}) END AS {name}" for own, name in cells]
        query = f"SELECT {', '.join([quote(c) for c in groups] + wide)} FROM {table_ident(backing)}"
        query += f" GROUP BY {', '.join(quote(c) for c in groups)}" if groups else ""
    else:
        in_list = ", ".join(f"{_sql_literal(v)} AS {quote(_value_name(v))}" for v in vals)
        query = (f"SELECT * FROM (SELECT {', '.join(quote(c) for c in groups + [key_column, value_column])} "
                 f"FROM {table_ident(backing)}) PIVOT ({fn}({quote(value_column)}) FOR {quote(key_column)} IN ({in_list}))")
    spark.sql(f"CREATE OR REPLACE VIEW {table_ident(view_name)} AS {query}")
    return spark.table(view_name)


def unpivot_listed(df: DataFrame, keys: Iterable[str] | None = None, unpivot_columns: Iterable[str] | None = None,
                   key_column: str = "key_column", value_column: str = "value") -> DataFrame:
    """Wide to long: each listed column becomes a row ``(keys..., key_column, value)``
    with the value rendered as text; NULL values are kept.

    Empty ``keys`` means every column not unpivoted; otherwise unlisted columns are
    dropped. No ``unpivot_columns`` means every non-key column.
    """
    key_list = as_names(keys)
    cols = as_names(unpivot_columns) if unpivot_columns is not None else [
        c for c in df.columns if c not in key_list]
    missing = absent(df, key_list + cols)
    if missing:
        raise MissingColumnsError("unpivot", missing)
    if not cols:
        raise StepError("unpivot", "no columns to unpivot")
    if not key_list:
        key_list = [c for c in df.columns if c not in cols]
    types = {f.name: f.dataType for f in df.schema}
    text = df.select(*[column(k) for k in key_list],
                     *[as_text(column(c), types[c]).alias(c) for c in cols])
    return text.unpivot([column(k) for k in key_list], [column(c) for c in cols], key_column, value_column)


def unpivot(df: DataFrame, params: Mapping | None = None) -> DataFrame:
    """Spec-style unpivot taking one dict: ``keys``, ``unpivot_columns``,
    ``key_column`` and ``value_column``."""
    p = dict(params or {})
    return unpivot_listed(df, p.get("keys"), p.get("unpivot_columns"),
                          p.get("key_column", "key_column"), p.get("value_column", "value"))


def unpivot_rest(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Unpivot every non-key column into ``property_key`` and ``property_value``."""
    key_list = as_names(keys)
    missing = absent(df, key_list)
    if missing:
        raise MissingColumnsError("unpivot_rest", missing)
    rest = [c for c in df.columns if c not in key_list]
    return unpivot_listed(df, key_list, rest, "property_key", "property_value")
