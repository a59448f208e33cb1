"""Declarative pipelines: an ordered list of ``{"function": name, "params": ...}`` steps.

A spec is a fold of ``DataFrame.transform``: each step builds on the previous
plan, and Spark plans and runs the whole chain at the first action, so filters
written late in a spec are still pushed toward the scan.

Calling convention for ``params``:

* a dict becomes keyword arguments (its optional ``"args"`` list is spread as
  positional arguments, for native methods such as ``orderBy``);
* a list (or any other value) is passed as ONE argument, never spread;
* missing, ``None``, ``[]`` or ``{}`` means no arguments.

Steps are our operators (see :data:`DEFAULT_STEPS`), functions registered with
:meth:`StepRegistry.register`, or native DataFrame / grouped-data methods such as
``orderBy``, ``limit``, ``dropDuplicates``, ``selectExpr``, ``groupBy`` and ``agg``.
Parameters that expect a table may name one: the name is looked up in the
``tables`` passed to :func:`run_spec`, else read with ``spark.table``. That holds for native
steps such as ``unionByName``, ``exceptAll`` and ``join`` too, and for lists of tables.

The whole spec is checked before any Spark job runs: first functions, parameters and the names of
tables in all steps, then columns, by building the plan of all steps without reading data. A step whose columns
depend on data (a pivot or map keys to be discovered) or that is not known to only build a plan (a
registered function, an action) ends that check; columns of later steps are checked when they are reached. With ``on_error="report"`` a failing step stops the run and a
one-row table ``(function_called, error_message)`` is returned instead.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import SpecError, StepError
from ..functions.sql import register_sql_functions
from ..operators import columns, combine, conform, filters, nested, ordering, quality, reshape, values, windows
from ..sources import files
from ..tracing import NeedsData, no_jobs


def noop(df: DataFrame) -> DataFrame:
    """The identity step."""
    return df


def union_tables(df: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """The table followed by the rows of ``tables``, matched by column name."""
    return combine.union_tables(tables, seed=df)


def _check_rows(fn):
    def step(df, *args, **kwargs):
        return fn(df, *args, **kwargs).rows
    step.__signature__ = inspect.signature(fn)
    step.__doc__ = fn.__doc__
    return step


DEFAULT_STEPS: dict[str, Callable] = {
    "noop": noop,
    # projections and renames
    "select_strict": columns.select_strict, "select_present": columns.select_present,
    "select_exprs": columns.select_exprs, "select_except": columns.select_except,
    "drop_present": columns.drop_present, "rename_strict": columns.rename_strict,
    "rename_present": columns.rename_present, "rename_one": columns.rename_one,
    "sanitize_names": columns.sanitize_names, "derive_columns": columns.derive_columns,
    "derive_strict": columns.derive_strict, "set_column": columns.set_column,
    # filters
    "filter_combined": filters.filter_combined, "filter_all": filters.filter_all,
    "filter_any": filters.filter_any,
    # joins and lookups
    "join_all_keys": combine.join_all_keys, "join_any_key": combine.join_any_key,
    "lookup_value": combine.lookup_value, "lookup_cell": combine.lookup_cell,
    "lookup_many": combine.lookup_many, "translate_values": combine.translate_values,
    "join_cross": combine.join_cross, "union_tables": union_tables,
    # reshaping
    "pivot": reshape.pivot, "pivot_listed": reshape.pivot_listed,
    "pivot_discovered": reshape.pivot_discovered, "pivot_view": reshape.pivot_view,
    "unpivot": reshape.unpivot, "unpivot_listed": reshape.unpivot_listed,
    "unpivot_rest": reshape.unpivot_rest,
    # nested data and JSON
    "flatten": nested.flatten, "flatten_all": nested.flatten_all,
    "flatten_structs": nested.flatten_structs, "flatten_arrays": nested.flatten_arrays,
    "flatten_maps": nested.flatten_maps, "flatten_map_rows": nested.flatten_map_rows,
    "parse_json": nested.parse_json, "parse_json_inferred": nested.parse_json_inferred,
    # value columns
    "hash_nested": values.hash_nested, "hash_row": values.hash_row,
    "seeded_token": values.seeded_token, "keep_exact_length": values.keep_exact_length,
    "strip_pattern": values.strip_pattern,
    "parse_timestamp": _check_rows(values.parse_timestamp),
    "flag_numeric_text": _check_rows(quality.flag_numeric_text),
    # windows and ordering
    "window_column": windows.window_column, "keep_top_distinct": ordering.keep_top_distinct,
    # checks and profiles
    "rows_compared": quality.rows_compared, "rows_below": quality.rows_below,
    "rows_above": quality.rows_above, "rows_negative": quality.rows_negative,
    "rows_positive": quality.rows_positive, "rows_in_range": _check_rows(quality.rows_in_range),
    "rows_null": _check_rows(quality.rows_null), "null_indicators": quality.null_indicators,
    "all_null_columns": quality.all_null_columns, "duplicate_keys": quality.duplicate_keys,
    "is_unique": quality.is_unique, "flag_duplicates": quality.flag_duplicates,
    "rows_bad_length": quality.rows_bad_length, "distinct_values": quality.distinct_values,
    "min_max": quality.min_max, "min_max_numeric": quality.min_max_numeric,
    "null_profile": quality.null_profile, "column_profile": quality.column_profile,
    "orphan_keys": quality.orphan_keys,
    # catalog conformance
    "conform": conform.conform, "conform_types": conform.conform_types,
    "conform_missing": conform.conform_missing, "conform_order": conform.conform_order,
}


class StepRegistry:
    """Named table-to-table steps; user functions are added with :meth:`register`."""

    def __init__(self, steps: Mapping[str, Callable] | None = None):
        self._steps = dict(DEFAULT_STEPS if steps is None else steps)

    def register(self, name: str, fn: Callable | None = None):
        """Register ``fn(df, ...) -> DataFrame`` under ``name`` (usable as a decorator)."""
        def add(f: Callable) -> Callable:
            self._steps[name] = f
            return f
        return add(fn) if fn is not None else add

    def get(self, name: str) -> Callable | None:
        return self._steps.get(name)

    def names(self) -> list[str]:
        return sorted(self._steps)


default_registry = StepRegistry()


def register_step(name: str, fn: Callable | None = None):
    """Register a user step in the default registry."""
    return default_registry.register(name, fn)


def load_spec(path: str) -> list[dict]:
    """Read a spec stored as a JSON list of steps."""
    with open(path, encoding="utf-8") as fh:
        spec = json.load(fh)
    if not isinstance(spec, list):
        raise SpecError("load_spec", f"{path}: a spec is a JSON list of steps")
    return spec


def _call_args(params: Any) -> tuple[tuple, dict]:
    if params is None or params == [] or params == {}:
        return (), {}
    if isinstance(params, Mapping):
        kwargs = dict(params)
        args = kwargs.pop("args", ())
        return tuple(args) if isinstance(args, (list, tuple)) else (args,), kwargs
    return (params,), {}


def _is_native(name: str) -> bool:
    return not name.startswith("_") and (hasattr(DataFrame, name) or hasattr(GroupedData, name))


#: Native methods of a DataFrame that only build a plan.
LAZY_METHODS = {
    "agg", "alias", "coalesce", "crossJoin", "distinct", "drop", "dropDuplicates", "dropna", "exceptAll", "fillna", "filter",
    "groupBy", "intersect", "intersectAll", "join", "limit", "offset", "orderBy", "repartition", "replace", "select",
    "selectExpr", "sort", "subtract", "toDF", "union", "unionAll", "unionByName", "unpivot", "where", "withColumnRenamed",
    "withColumnsRenamed",
}


def _only_plans(current: Any, name: str, fn: Callable | None) -> bool:
    """Whether a step is known to start no job, or to say so when it must."""
    if fn is not None:
        return fn is DEFAULT_STEPS.get(name)
    return name in LAZY_METHODS if isinstance(current, DataFrame) else isinstance(current, GroupedData) and name != "pivot"


def _with_tables(fn: Callable, args: tuple, kwargs: dict, table: Callable[[str], DataFrame]) -> tuple[tuple, dict]:
    """The arguments with names replaced by tables where ``fn`` takes a table or a list of them."""
    names = list(inspect.signature(fn).parameters.values())[1:]
    wanted = {p.name for p in names if "DataFrame" in str(p.annotation)}

    def look(name: str, value: Any) -> Any:
        if name not in wanted:
            return value
        if isinstance(value, list):
            return [look(name, v) for v in value]
        return table(value) if isinstance(value, str) else value

    placed = [p.name for p in names] + [""] * len(args)
    return tuple(look(n, a) for n, a in zip(placed, args)), {n: look(n, a) for n, a in kwargs.items()}


def validate_spec(spec: Sequence[Mapping], registry: StepRegistry | None = None) -> None:
    """Check every step before any runs: known function, parameters that bind."""
    reg = registry or default_registry
    if not isinstance(spec, Sequence) or isinstance(spec, (str, bytes)):
        raise SpecError("spec", "a spec is a list of steps")
    for i, step in enumerate(spec):
        if not isinstance(step, Mapping) or "function" not in step:
            raise SpecError(f"step {i + 1}", f"a step needs a 'function': {step!r}")
        name = step["function"]
        fn = reg.get(name)
        args, kwargs = _call_args(step.get("params"))
        if fn is None:
            if not _is_native(name):
                raise SpecError(name, f"step {i + 1}: unknown function {name!r}")
            continue
        try:
            inspect.signature(fn).bind(None, *args, **kwargs)
        except TypeError as exc:
            raise SpecError(name, f"step {i + 1}: parameters do not fit: {exc}") from exc


def named_tables(spec: Sequence[Mapping], registry: StepRegistry | None = None) -> list[tuple[int, str]]:
    """The tables that steps name, as ``(position of the step from 0, table name)``."""
    reg, found = registry or default_registry, []
    for i, step in enumerate(spec):
        name = step["function"]
        fn = reg.get(name) or getattr(DataFrame, name, None) or getattr(GroupedData, name)
        if callable(fn):
            _with_tables(fn, *_call_args(step.get("params")), lambda t, i=i: found.append((i, t)))
    return found


def check_tables(spark: SparkSession, spec: Sequence[Mapping], known: Iterable[str], registry: StepRegistry | None = None) -> None:
    """Raise when any step names a table that is neither ``known`` nor in the catalog. Starts no job."""
    known = set(known)
    for i, table in named_tables(spec, registry):
        if table not in known and not spark.catalog.tableExists(table):
            raise SpecError(spec[i]["function"], f"step {i + 1}: unknown table {table!r}")


def error_report(spark: SparkSession, function_called: str, error_message: str) -> DataFrame:
    """The one-row error table ``(function_called, error_message)``."""
    schema = T.StructType([T.StructField("function_called", T.StringType()),
                           T.StructField("error_message", T.StringType())])
    return spark.createDataFrame([(function_called, error_message)], schema)


def run_spec(df: DataFrame, spec: Sequence[Mapping], tables: Mapping[str, DataFrame] | None = None,
             registry: StepRegistry | None = None, on_error: str = "raise",
             after_step: Callable[[str, Any], None] | None = None):
    """Apply the steps of ``spec`` in order and return the result (usually a DataFrame).

    ``on_error="report"`` returns the error table of the first failing step instead of
    raising; later steps do not run. ``after_step`` is called with each step's name and result.
    """
    reg = registry or default_registry
    validate_spec(spec, reg)
    spark = df.sparkSession
    register_sql_functions(spark)
    named = dict(tables or {})
    try:
        check_tables(spark, spec, named, reg)
    except SpecError as exc:
        if on_error == "report":
            return error_report(spark, exc.step, str(exc))
        raise
    current: Any = df
    for check_only in (True, False):
        current = df
        for i, step in enumerate(spec):
            name = step["function"]
            fn = reg.get(name)
            if check_only and not _only_plans(current, name, fn):
                break
            try:
                with no_jobs(check_only):
                    call = fn or getattr(type(current), name)
                    args, kwargs = _with_tables(call, *_call_args(step.get("params")),
                                                lambda t: named[t] if t in named else spark.table(t))
                    current = call(current, *args, **kwargs)
                if after_step is not None and not check_only:
                    after_step(name, current)
            except NeedsData:
                break
            except StepError as exc:
                if on_error == "report":
                    return error_report(spark, name, str(exc))
                raise StepError(name, f"step {i + 1} failed: {exc}", getattr(exc, "columns", [])) from exc
            except Exception as exc:
                # Spark's own errors (for example an unresolved column in a SQL expression).
                if on_error == "report":
                    return error_report(spark, name, f"step {i + 1} failed: {exc}")
                exc.add_note(f"while running step {i + 1} ({name!r}) of the spec")
                raise
    return current


STEP_REPORT_SCHEMA = ("step int, function string, row_count bigint, column_count int, added_columns array<string>, "
                      "removed_columns array<string>")


def step_report(df: DataFrame, spec: Sequence[Mapping], tables: Mapping[str, DataFrame] | None = None,
                registry: StepRegistry | None = None) -> DataFrame:
    """What each step of a spec does to the size of the data: one row per step, and one for the input as step 0.

    Holds the rows and top-level columns after the step and the names that it added or removed. Each step is
    counted by an aggregate of its own over the columns it needs, so a later ``limit`` or join cannot cut a count
    short; Spark runs them as one query. A ``groupBy`` has no rows before its aggregate: its count is NULL.
    """
    results: list[tuple[str | None, Any]] = [(None, df)]
    run_spec(df, spec, tables, registry, after_step=lambda name, result: results.append((name, result)))
    before, parts = df.columns, []
    for i, (name, result) in enumerate(results):
        has_rows = isinstance(result, DataFrame)
        now = result.columns if has_rows else before
        names = [F.lit(sorted(set(a) - set(b))).cast("array<string>") if set(a) - set(b) else F.array().cast("array<string>")
                 for a, b in ((now, before), (before, now))]
        counted = result.agg(F.count(F.lit(1)).alias("n")) if has_rows else df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("n"))
        row = [F.lit(i), F.lit(name).cast("string"), F.col("n"), F.lit(len(now)), *names]
        parts.append(counted.select(*[c.alias(f.name) for c, f in zip(row, T._parse_datatype_string(STEP_REPORT_SCHEMA))]))
        before = now
    return reduce(DataFrame.unionAll, parts)


def run_spec_file(df: DataFrame, path: str, tables: Mapping[str, DataFrame] | None = None,
                  registry: StepRegistry | None = None, on_error: str = "raise"):
    """Load a JSON spec file and run it with :func:`run_spec`."""
    return run_spec(df, load_spec(path), tables, registry, on_error)


def run_stored_job(spark: SparkSession, path: str, inputs: Mapping[str, str], registry: StepRegistry | None = None) -> DataFrame:
    """Run a job stored as JSON: its inputs with their formats, the input it starts from, and its steps.

        {"inputs": {"people": {"format": "csv", "schema": "person_id BIGINT", "options": {}}, ...},
         "start": "people",
         "steps": [{"function": "unionByName", "params": {"other": "updates"}}, ...]}

    ``inputs`` gives the path of each input. Missing paths and unknown table names in any step are
    reported before a file is opened.
    """
    with open(path, encoding="utf-8") as fh:
        job = json.load(fh)
    declared = job["inputs"]
    lost = sorted({*declared, job["start"]} - set(inputs))
    if lost:
        raise SpecError("inputs", f"no path for {', '.join(lost)}")
    validate_spec(job["steps"], registry)
    check_tables(spark, job["steps"], declared, registry)
    tables = {name: files.scan_format(spark, inputs[name], how.get("format", "parquet"), how.get("schema"), **how.get("options", {}))
              for name, how in declared.items()}
    return run_spec(tables[job["start"]], job["steps"], tables, registry)
