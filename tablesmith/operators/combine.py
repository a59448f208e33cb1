"""Joins, lookups, translations and unions.

Equi-joins are left to Catalyst and adaptive execution: a side is broadcast
only after its row count has been checked against a bound (``bounded_broadcast``)
or when adaptive execution measures it small at run time; otherwise Spark
shuffles both sides and splits skewed partitions. The any-key (OR) join is
planned as a union of disjoint equi-joins, never as a nested-loop join.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import MissingColumnsError, StepError, TooManyValuesError
from ..functions.text import as_text
from ..names import absent, case_sensitive, column, fresh_name, has_case_variants, split_names
from ..tracing import reads_data, tracing

# Largest dimension that operators broadcast after checking its size: rows, and bytes of
# its values (text measured, other values at their fixed width).
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Default cap on values discovered on the driver to build a plan (lookup targets, keys, pivot
# values). Operators take another one as an argument, and raise beyond it.
DISCOVERY_CAP = 10_000

_JOIN_TYPES = {
    "inner": "inner", "left": "left", "leftouter": "left", "left_outer": "left",
    "right": "right", "rightouter": "right", "right_outer": "right",
    "full": "full", "outer": "full", "fullouter": "full", "full_outer": "full",
    "semi": "semi", "leftsemi": "semi", "left_semi": "semi",
    "anti": "anti", "leftanti": "anti", "left_anti": "anti",
}


def join_kind(how: str) -> str:
    kind = _JOIN_TYPES.get(str(how).lower())
    if kind is None:
        raise StepError("join", f"unsupported join type {how!r}")
    return kind


# Bytes of one fixed-width value, by Spark type (others count as 8).
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
                T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
                T.DecimalType: 16, T.NullType: 1}


def _value_bytes(field: T.StructField) -> Column:
    c = column(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(type(field.dataType), 8))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows whose
    values take at most ``max_bytes``.

    The check reads at most ``max_rows + 1`` rows in one small job; beyond either
    bound the table is returned unmarked and joins fall back to a shuffle.
    """
    if tracing():
        return df
    width = F.lit(0)
    for field in df.schema:
        width = width + _value_bytes(field)
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def _key_pairs(left: DataFrame, right: DataFrame, left_keys, right_keys, step: str):
    lk, rk = split_names(left_keys), split_names(right_keys)
    if not lk or len(lk) != len(rk):
        raise StepError(step, f"key lists must be non-empty and of equal length: {lk} vs {rk}")
    missing = absent(left, lk)
    if missing:
        raise MissingColumnsError(step, missing)
    missing = absent(right, rk)
    if missing:
        raise MissingColumnsError(step, missing)
    return lk, rk


def _eq(lname: str, rname: str) -> Column:
    return F.col("l." + _q(lname)) == F.col("r." + _q(rname))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def join_all_keys(left: DataFrame, right: DataFrame, left_keys, right_keys,
                  how: str = "left") -> DataFrame:
    """Equi-join on the AND of key pairs matched by position; NULL keys never match.

    Both sides keep their columns under the aliases ``l`` and ``r``
    (``F.col("l.x")``); semi and anti joins return the left columns only.
    """
    lk, rk = _key_pairs(left, right, left_keys, right_keys, "join_all_keys")
    cond = reduce(operator.and_, [_eq(a, b) for a, b in zip(lk, rk)])
    return left.alias("l").join(right.alias("r"), cond, join_kind(how))


def join_any_key(left: DataFrame, right: DataFrame, left_keys, right_keys,
                 how: str = "inner") -> DataFrame:
    """Join where ANY key pair matches, as a union of disjoint equi-joins.

    Branch ``i`` joins on pair ``i`` and rejects pairs of rows that already match
    on an earlier pair, so a pair of rows matching on several keys appears once
    and duplicate input rows are preserved without row ids. Each branch is an
    ordinary hash or sort-merge join. Outer forms add the NULL-padded rows that
    match on no pair; semi and anti keep left rows only.
    """
    lk, rk = _key_pairs(left, right, left_keys, right_keys, "join_any_key")
    kind = join_kind(how)
    pairs = list(zip(lk, rk))
    l, r = left.alias("l"), right.alias("r")

    if kind == "anti":
        out = left
        for a, b in pairs:
            out = out.alias("l").join(right.alias("r"), _eq(a, b), "left_anti")
        return out
    if kind == "semi":
        parts, rest = [], left
        for a, b in pairs:
            parts.append(rest.alias("l").join(right.alias("r"), _eq(a, b), "left_semi"))
            rest = rest.alias("l").join(right.alias("r"), _eq(a, b), "left_anti")
        return reduce(DataFrame.unionAll, parts)

    branches = []
    for i, (a, b) in enumerate(pairs):
        cond = _eq(a, b)
        for a0, b0 in pairs[:i]:
            cond = cond & ~F.coalesce(_eq(a0, b0), F.lit(False))
        branches.append(l.join(r, cond, "inner").select(
            *[F.col("l." + _q(c)) for c in left.columns], *[F.col("r." + _q(c)) for c in right.columns]))
    inner = reduce(DataFrame.unionAll, branches)
    if kind == "inner":
        return inner

    padded = [inner]
    if kind in ("left", "full"):
        unmatched = join_any_key(left, right, lk, rk, "anti")
        padded.append(unmatched.select(*[column(c) for c in left.columns],
                                       *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema]))
    if kind in ("right", "full"):
        unmatched = join_any_key(right, left, rk, lk, "anti")
        padded.append(unmatched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema],
                                       *[column(c) for c in right.columns]))
    return reduce(DataFrame.unionAll, padded)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "full") -> DataFrame:
    """Join on keys of the same names in both tables, NULL matching NULL. The keys come first, once,
    from whichever side has the row, then the other columns of both sides. Semi and anti joins
    return the left columns only."""
    names, _ = _key_pairs(left, right, keys, keys, "join_null_safe")
    kind = join_kind(how)
    lrest, rrest = [[c for c in d.columns if c not in names] for d in (left, right)]
    shared = sorted(set(lrest) & set(rrest))
    if shared and kind not in ("semi", "anti"):
        raise StepError("join_null_safe", "columns of both tables that are no keys", shared)
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(operator.and_, [F.col("l." + _q(k)).eqNullSafe(F.col("r." + _q(k))) for k in names])
    joined = l.join(r, cond, kind)
    if kind in ("semi", "anti"):
        return joined
    return joined.select(*[F.coalesce(F.col("l." + _q(k)), F.col("r." + _q(k))).alias(k) for k in names],
                         *[F.col("l." + _q(c)) for c in lrest], *[F.col("r." + _q(c)) for c in rrest])


def _lookup_rows(lookup: DataFrame, ref_index, step_column: str = "step") -> DataFrame:
    return lookup.filter(column(step_column) == F.lit(ref_index))


def lookup_value(df: DataFrame, lookup: DataFrame, ref_index, reference_column: str,
                 new_column: str, key_column: str = "x", result_column: str = "y") -> DataFrame:
    """Append ``new_column``: the result of every lookup row of mapping ``ref_index``
    whose key equals ``reference_column``. A miss gives NULL; k matching lookup rows
    give k output rows."""
    if reference_column not in df.columns:
        raise MissingColumnsError("lookup_value", [reference_column])
    k = fresh_name(df, "_lookup_key")
    mapping = _lookup_rows(lookup, ref_index).select(column(key_column).alias(k),
                                                      column(result_column).alias(new_column))
    mapping = bounded_broadcast(mapping)
    return (df.join(mapping, column(reference_column) == column(k), "left")
            .select(*[column(c) for c in df.columns], column(new_column)))


def lookup_coverage(df: DataFrame, code: Column, lookup: DataFrame, ref_index, key_column: str = "x",
                    step_column: str = "step") -> DataFrame:
    """How the codes of a table fare in mapping ``ref_index`` of a lookup, before it is used.

    One row per distinct ``code`` (NULL included) with the ``row_count`` of the table's rows that hold it and the
    ``match_count`` of lookup rows for it: 0 is a gap, and 2 or more would multiply rows. ``likely_code`` is, for a
    gap, the lookup key that differs only in case and surrounding spaces (the first one in binary order)."""
    keys = _lookup_rows(lookup, ref_index, step_column).select(column(key_column).alias("_x")).filter("_x IS NOT NULL")
    exact = bounded_broadcast(keys.groupBy("_x").agg(F.count(F.lit(1)).alias("_n")))
    near = bounded_broadcast(keys.groupBy(F.lower(F.trim("_x")).alias("_near")).agg(F.min("_x").alias("_likely")))
    codes = df.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("row_count"))
    found = (codes.join(exact, F.col("code") == F.col("_x"), "left")
             .join(near, F.lower(F.trim("code")) == F.col("_near"), "left"))
    return found.select("code", "row_count", F.coalesce("_n", F.lit(0)).cast("bigint").alias("match_count"),
                        F.when(F.col("_n").isNull(), F.col("_likely")).alias("likely_code"))


def _common_type(types: Sequence[T.DataType]) -> T.DataType:
    if all(t == types[0] for t in types):
        return types[0]
    if all(isinstance(t, T.NumericType) for t in types):
        return T.DoubleType()
    return T.StringType()


def lookup_cell(df: DataFrame, lookup: DataFrame, ref_index, reference_column: str,
                new_column: str, key_column: str = "x", result_column: str = "y",
                max_targets: int = DISCOVERY_CAP) -> DataFrame:
    """Indirect lookup: the lookup result names a column, and ``new_column`` is this
    row's value in that column. A miss or a NULL cell gives NULL.

    Candidate columns are discovered from the (small) mapping, at most ``max_targets``; an unknown
    target column raises. Candidates are cast to a shared type: their own when they
    agree, double when all are numeric, else string.
    """
    if reference_column not in df.columns:
        raise MissingColumnsError("lookup_cell", [reference_column])
    reads_data()
    rows = _lookup_rows(lookup, ref_index)
    targets = [r[0] for r in rows.select(column(result_column)).distinct()
               .limit(max_targets + 1).collect() if r[0] is not None]
    if len(targets) > max_targets:
        raise TooManyValuesError("lookup_cell", f"more than {max_targets} target columns")
    targets.sort()
    missing = absent(df, targets)
    if missing:
        raise MissingColumnsError("lookup_cell", missing)
    types = {f.name: f.dataType for f in df.schema}
    shared = _common_type([types[t] for t in targets]) if targets else T.StringType()
    k, target = fresh_name(df, "_lookup_key"), fresh_name(df, "_lookup_target")
    mapping = bounded_broadcast(rows.select(column(key_column).alias(k), column(result_column).alias(target)))
    joined = df.join(mapping, column(reference_column) == column(k), "left")
    cell = F.lit(None).cast(shared)
    for t in reversed(targets):
        value = column(t) if types[t] == shared else (
            as_text(column(t), types[t]) if isinstance(shared, T.StringType) else column(t).cast(shared))
        cell = F.when(column(target) == F.lit(t), value).otherwise(cell)
    return joined.select(*[column(c) for c in df.columns], cell.alias(new_column))


def lookup_many(df: DataFrame, mapping: Mapping[str, Sequence], reader=None) -> DataFrame:
    """Apply several lookups held in headed CSV files, in order.

    ``mapping`` is ``{new_column: [csv_path, step, reference_column, kind?]}`` with kind
    ``"value"`` (default) or ``"cells"``. Each distinct path is read once, with type
    inference, by ``reader`` (default: ``spark.read.csv(path, header=True, inferSchema=True)``).
    """
    reads_data()
    spark = df.sparkSession
    read = reader or (lambda p: spark.read.csv(p, header=True, inferSchema=True))
    tables: dict[str, DataFrame] = {}
    out = df
    for new_column, spec in mapping.items():
        path, step, ref = spec[0], spec[1], spec[2]
        kind = spec[3] if len(spec) > 3 else "value"
        if path not in tables:
            tables[path] = read(path)
        if kind == "value":
            out = lookup_value(out, tables[path], step, ref, new_column)
        elif kind == "cells":
            out = lookup_cell(out, tables[path], step, ref, new_column)
        else:
            raise StepError("lookup_many", f"unknown lookup type {kind!r} for {new_column!r}")
    return out


def translate_values(df: DataFrame, translation: DataFrame, source_column: str,
                     lookup_column: str, translation_column: str, how: str = "left") -> DataFrame:
    """Replace ``source_column`` in place by its translation (taking the translation's
    type). A miss becomes NULL, or drops the row under ``inner``. No lookup column
    reaches the output."""
    if source_column not in df.columns:
        raise MissingColumnsError("translate_values", [source_column])
    missing = absent(translation, [lookup_column, translation_column])
    if missing:
        raise MissingColumnsError("translate_values", missing)
    k, v = fresh_name(df, "_translate_key"), fresh_name(df, "_translate_value")
    mapping = bounded_broadcast(translation.select(column(lookup_column).alias(k),
                                                   column(translation_column).alias(v)))
    joined = df.join(mapping, column(source_column) == column(k), join_kind(how))
    return joined.select(*[column(v).alias(c) if c == source_column else column(c) for c in df.columns])


def join_cross(df: DataFrame, other: DataFrame) -> DataFrame:
    """Cartesian product; the other side is broadcast when its size is within the bound."""
    return df.crossJoin(bounded_broadcast(other))


def union_tables(tables: Iterable[DataFrame], seed: DataFrame | None = None) -> DataFrame:
    """UNION ALL by column name, padding missing columns with NULL, columns in first-seen order.
    Names match without regard to case and keep the form first seen, unless one table has
    names that differ only in case; then all names match exactly. A column that is text in one table
    and not in another is rendered as text everywhere, so no value is lost to a failing
    cast; other type differences are widened by Spark's union coercion."""
    frames = ([seed] if seed is not None else []) + list(tables)
    if not frames:
        raise StepError("union_tables", "nothing to union")
    exact = any(has_case_variants(f.columns) for f in frames)
    key = str if exact else str.lower
    names: dict[str, str] = {}
    types: dict[str, list] = {}
    for f in frames:
        for field in f.schema:
            names.setdefault(key(field.name), field.name)
            types.setdefault(key(field.name), []).append(field.dataType)
    to_text = {n for n, ts in types.items()
               if any(isinstance(t, T.StringType) for t in ts) and not all(isinstance(t, T.StringType) for t in ts)}

    def conformed(f: DataFrame) -> DataFrame:
        have = {key(x.name): x for x in f.schema}
        cols = []
        for n, name in names.items():
            if n not in have:
                cols.append(F.lit(None).cast(T.StringType() if n in to_text else types[n][0]).alias(name))
            elif n in to_text:
                cols.append(as_text(column(have[n].name), have[n].dataType).alias(name))
            else:
                cols.append(column(have[n].name).alias(name))
        return f.select(*cols)

    with case_sensitive(frames[0].sparkSession, exact):
        return reduce(DataFrame.unionAll, [conformed(f) for f in frames])
