"""Data-quality checks, metrics and column profiles.

Checks return lazy rows. Where a check also reports a metric (a count or a
percent of all rows), the metric is gathered on the same pass as the rows by a
Spark ``Observation`` and is also available as a lazy one-row DataFrame, so no
check needs an extra scan of the data. Empty input gives NULL percentages.
"""

from __future__ import annotations

import operator as op
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import MissingColumnsError, StepError
from ..functions.text import is_numeric_text, number_from_text
from ..names import absent, as_names, column, quote

_COMPARISONS = {
    "<": op.lt, "<=": op.le, ">": op.gt, ">=": op.ge, "=": op.eq, "==": op.eq,
    "!=": op.ne, "<>": op.ne,
}


@dataclass
class CheckResult:
    """Rows of a check plus metrics gathered while those rows are computed.

    ``rows`` carries an observation: after any action on ``rows`` (count, write,
    collect), :meth:`metrics` returns the metric values without another scan. Run that action before any
    global sort: Spark reads a sort's input twice, which doubles observed counts.
    ``metrics_frame`` is the same metrics as a lazy one-row DataFrame. The observation is
    named ``<check>:<column>``, so a query listener finds it by name too.
    """

    rows: DataFrame
    observation: Observation
    metrics_frame: DataFrame

    def metrics(self) -> dict:
        return dict(self.observation.get)


def _observed(df: DataFrame, name: str, rows_of, metric_exprs: dict[str, Column]) -> CheckResult:
    obs = Observation(name)
    watched = df.observe(obs, *[e.alias(n) for n, e in metric_exprs.items()])
    return CheckResult(rows_of(watched), obs, df.agg(*[e.alias(n) for n, e in metric_exprs.items()]))


def percent_of_rows(cond: Column) -> Column:
    """100 * rows where ``cond`` is true / all rows; NULL for an empty table."""
    return F.try_divide(F.count_if(cond) * F.lit(100.0), F.count(F.lit(1)))


def _require(df: DataFrame, names: Iterable[str], step: str) -> None:
    missing = absent(df, names)
    if missing:
        raise MissingColumnsError(step, missing)


def rows_compared(df: DataFrame, column_name: str, value=0, operation: str = "<") -> DataFrame:
    """Rows where ``column <operation> value`` is true (NULL comparisons drop the row)."""
    _require(df, [column_name], "rows_compared")
    fn = _COMPARISONS.get(operation)
    if fn is None:
        raise StepError("rows_compared", f"unknown comparison {operation!r}")
    return df.filter(fn(column(column_name), F.lit(value)))


def rows_compared_pass_through(df: DataFrame, column_name: str, value=0, operation: str = "<"):
    """As :func:`rows_compared`, also handing back the untouched input."""
    return df, rows_compared(df, column_name, value, operation)


def rows_below(df: DataFrame, column_name: str, value=0, violations: bool = False) -> DataFrame:
    """Rows with ``col < value``; with ``violations`` the non-NULL rows at or above it."""
    c = column(column_name)
    _require(df, [column_name], "rows_below")
    return df.filter(c.isNotNull() & ~(c < F.lit(value))) if violations else df.filter(c < F.lit(value))


def rows_above(df: DataFrame, column_name: str, value=0, violations: bool = False) -> DataFrame:
    """Rows with ``col > value``; with ``violations`` the non-NULL rows at or below it."""
    c = column(column_name)
    _require(df, [column_name], "rows_above")
    return df.filter(c.isNotNull() & ~(c > F.lit(value))) if violations else df.filter(c > F.lit(value))


def rows_negative(df: DataFrame, column_name: str) -> DataFrame:
    """Rows with ``col < 0`` (NaN is above every number, so never negative)."""
    return rows_below(df, column_name, 0)


def rows_positive(df: DataFrame, column_name: str) -> DataFrame:
    """Rows with ``col > 0``."""
    return rows_above(df, column_name, 0)


def rows_in_range(df: DataFrame, column_name: str, low_value, high_value) -> CheckResult:
    """Rows strictly inside ``(low, high)``, with ``percent`` of all rows (NULLs counted)."""
    _require(df, [column_name], "rows_in_range")
    c = column(column_name)
    cond = (c > F.lit(low_value)) & (c < F.lit(high_value))
    return _observed(df, f"rows_in_range:{column_name}", lambda d: d.filter(cond),
                     {"matched": F.count_if(cond), "percent": percent_of_rows(cond)})


def rows_null(df: DataFrame, column_name: str) -> CheckResult:
    """Rows where the column is NULL, with ``percent`` of all rows."""
    _require(df, [column_name], "rows_null")
    cond = column(column_name).isNull()
    return _observed(df, f"rows_null:{column_name}", lambda d: d.filter(cond),
                     {"null_rows": F.count_if(cond), "percent": percent_of_rows(cond)})


def null_indicators(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Only integer 0/1 columns ``<col>_null`` for each listed column (default: all)."""
    names = as_names(columns) if columns is not None else list(df.columns)
    _require(df, names, "null_indicators")
    return df.select(*[column(n).isNull().cast("int").alias(f"{n}_null") for n in names])


def all_null_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One ``column_name`` row per listed column (default: all) holding only NULLs.

    One aggregate of non-NULL counts, then an unpivot; on an empty table every
    column qualifies.
    """
    names = as_names(columns) if columns is not None else list(df.columns)
    _require(df, names, "all_null_columns")
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string")
    counts = df.agg(*[F.count(column(n)).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("n"))
                      for i, n in enumerate(names)])
    return (counts.select(F.inline(pairs))
            .filter(F.col("n") == 0).select("column_name"))


def duplicate_keys(df: DataFrame, keys: Iterable[str], count_column: str = "_cnt_unique") -> DataFrame:
    """Key values held by more than one row, with their count; NULL keys group together."""
    names = as_names(keys)
    _require(df, names, "duplicate_keys")
    return (df.groupBy(*[column(k) for k in names]).agg(F.count(F.lit(1)).alias(count_column))
            .filter(F.col(count_column) > 1))


def conflicting_keys(df: DataFrame, keys: Iterable[str], value_column: str) -> DataFrame:
    """Key values whose rows disagree on ``value_column``: ``(keys..., rows, values)`` with
    ``values`` the number of distinct non-NULL values, kept when above one. Exact
    repeats never conflict; this is the duplication a re-delivery cannot explain.
    One partially aggregated group-by on (keys, value), then one on the keys."""
    names = as_names(keys)
    _require(df, names + [value_column], "conflicting_keys")
    per_value = df.groupBy(*[column(k) for k in names], column(value_column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*[column(k) for k in names])
            .agg(F.sum("_n").alias("rows"), F.count("_v").alias("values"))
            .filter(F.col("values") > 1))


def is_unique(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row ``is_unique``: true when no key value (NULL included) repeats."""
    dups = duplicate_keys(df, keys)
    return dups.agg((F.count(F.lit(1)) == 0).alias("is_unique"))


def flag_duplicates(df: DataFrame, keys: Iterable[str], flag_column: str = "dup_flag",
                    nulls_equal: bool = False, skew_safe: bool = True) -> DataFrame:
    """Add ``dup_flag``: true on every row whose key is held by two or more rows; an
    existing flag column is recomputed. A key containing NULL is never flagged unless
    ``nulls_equal``.

    By default the rows per key are counted with a partially aggregated group-by
    (a hot key collapses to one row per task) and the counts are joined back on the
    key, where adaptive execution splits a skewed key over several tasks.
    ``skew_safe=False`` uses one window over one exchange instead, which keeps each
    key's rows in one task.
    """
    names = as_names(keys)
    _require(df, names, "flag_duplicates")
    base = df.drop(flag_column) if flag_column in df.columns else df
    no_null = F.lit(True)
    for k in names:
        no_null = no_null & column(k).isNotNull()
    if not skew_safe:
        w = Window.partitionBy(*[column(k) for k in names])
        flag = (F.count(F.lit(1)).over(w) > 1) & (F.lit(True) if nulls_equal else no_null)
        return base.select("*", F.coalesce(flag, F.lit(False)).alias(flag_column))
    keyed = [f"_dup_k{i}" for i in range(len(names))]
    counts = (base.groupBy(*[column(k).alias(a) for k, a in zip(names, keyed)])
              .agg(F.count(F.lit(1)).alias("_dup_n")).filter(F.col("_dup_n") > 1))
    cond = None
    for k, a in zip(names, keyed):
        eq = base[quote(k)].eqNullSafe(counts[a]) if nulls_equal else base[quote(k)] == counts[a]
        cond = eq if cond is None else cond & eq
    joined = base.join(counts, cond, "left")
    return joined.select(*[base[quote(c)] for c in base.columns],
                         F.col("_dup_n").isNotNull().alias(flag_column))


def rows_bad_length(df: DataFrame, column_name: str, low_length: int, high_length: int,
                    length_column: str | None = None) -> DataFrame:
    """Rows whose text length (characters) is outside ``[low, high]``; NULL is no violation."""
    _require(df, [column_name], "rows_bad_length")
    n = F.length(column(column_name))
    out = df.filter(~n.between(low_length, high_length))
    return out.withColumn(length_column, n) if length_column else out


def distinct_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct tuples of the listed columns (NULL is a value)."""
    names = as_names(columns)
    _require(df, names, "distinct_values")
    return df.select(*[column(n) for n in names]).distinct()


def min_max(df: DataFrame, column_name: str) -> DataFrame:
    """One row: ``column_name``, ``min_value``, ``max_value`` in the column's own type."""
    _require(df, [column_name], "min_max")
    c = column(column_name)
    return df.agg(F.lit(column_name).alias("column_name"), F.min(c).alias("min_value"), F.max(c).alias("max_value"))


def min_max_numeric(df: DataFrame, column_name: str) -> DataFrame:
    """As :func:`min_max` after reading the values as double; text is read as a number
    only in plain decimal or exponent notation."""
    _require(df, [column_name], "min_max_numeric")
    dtype = df.schema[column_name].dataType
    c = column(column_name)
    num = number_from_text(c) if isinstance(dtype, T.StringType) else c.try_cast("double")
    return df.agg(F.lit(column_name).alias("column_name"), F.min(num).alias("min_value"),
                  F.max(num).alias("max_value"))


def null_profile(df: DataFrame, column_name: str, reference_column: str | None = None) -> DataFrame:
    """One row ``(column_name, null_cnt, percent_null)``; with a reference column the
    NULLs in excess of that column's NULLs."""
    names = [column_name] + ([reference_column] if reference_column else [])
    _require(df, names, "null_profile")
    nulls = F.count_if(column(column_name).isNull())
    if reference_column:
        nulls = nulls - F.count_if(column(reference_column).isNull())
    return df.agg(F.lit(column_name).alias("column_name"), nulls.alias("null_cnt"),
                  F.try_divide(nulls * F.lit(100.0), F.count(F.lit(1))).alias("percent_null"))


def column_profile(df: DataFrame, columns: Iterable[str] | None = None, approximate: bool = False,
                   rsd: float = 0.02) -> DataFrame:
    """Per-column statistics as rows: ``column_name, min_value, max_value, null_count,
    distinct_count|distinct_estimate, avg_length, max_length``. Values are compared as
    text; lengths are in characters.

    The exact profile turns the table into ``(column, value)`` rows, counts each
    distinct pair with a partially aggregated group-by (one shuffle of the distinct
    values, so a very frequent value costs one row per task), then aggregates per
    column. ``approximate`` instead makes one pass with a HyperLogLog sketch per
    column (``hll_sketch_agg``, relative standard error about ``rsd``), shuffling
    only fixed-size partial results.
    """
    names = as_names(columns) if columns is not None else list(df.columns)
    _require(df, names, "column_profile")
    if approximate:
        return _approximate_profile(df, names, rsd)
    spark = df.sparkSession
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), column(n).cast("string").alias("v")) for i, n in enumerate(names)])))
    per_value = long.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("v")
    stats = per_value.groupBy("i").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.try_divide(F.sum(length * F.col("n")), F.sum(F.when(F.col("v").isNotNull(), F.col("n"))))
        .alias("avg_length"),
        F.max(length).alias("max_length"))
    catalog = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, column_name string")
    out = catalog.join(F.broadcast(stats), "i", "left")
    return out.select(
        "column_name", "min_value", "max_value", F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("avg_length").cast("double").alias("avg_length"), F.col("max_length").cast("int").alias("max_length"))


def _hll_lg_k(rsd: float) -> int:
    """The HLL sketch size (log2 of buckets) whose relative standard error is at most
    ``rsd`` (about 1.04 / sqrt(2^k)), within the sketch's range 4..21."""
    k = 4
    while k < 21 and 1.04 / (2 ** (k / 2)) > rsd:
        k += 1
    return k


def _approximate_profile(df: DataFrame, names: list[str], rsd: float) -> DataFrame:
    # One global aggregate: each task keeps one HLL sketch and a few counters per
    # column, so only fixed-size partial results are shuffled.
    k = _hll_lg_k(rsd)
    aggs = []
    for i, n in enumerate(names):
        c = column(n).cast("string")
        aggs.append(F.struct(
            F.lit(n).alias("column_name"), F.min(c).alias("min_value"), F.max(c).alias("max_value"),
            F.count_if(c.isNull()).alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, k)), F.lit(0)).cast("double")
            .alias("distinct_estimate"),
            F.avg(F.length(c)).alias("avg_length"), F.max(F.length(c)).alias("max_length"),
        ).alias(f"p{i}"))
    stats = df.agg(*aggs)
    return stats.select(F.inline(F.array(*[F.col(f"p{i}") for i in range(len(names))])))


def orphan_keys(df: DataFrame, columns: Iterable[str], lookup: DataFrame,
                lookup_columns: Iterable[str] | None = None) -> DataFrame:
    """Foreign-key check: the distinct key tuples of ``df`` missing from ``lookup``
    (EXCEPT DISTINCT, so NULL equals NULL). An empty lookup list reuses the names."""
    src = as_names(columns)
    dst = as_names(lookup_columns) or src
    if len(src) != len(dst):
        raise StepError("orphan_keys", "key lists differ in length")
    _require(df, src, "orphan_keys")
    missing = absent(lookup, dst)
    if missing:
        raise MissingColumnsError("orphan_keys", missing)
    keys = df.select(*[column(c) for c in src]).distinct()
    ref = lookup.select(*[column(d).alias(s) for s, d in zip(src, dst)]).distinct()
    return keys.subtract(ref)


def flag_numeric_text(df: DataFrame, column_name: str, flag_column: str = "is_valid_numeric") -> CheckResult:
    """Add ``is_valid_numeric`` (digits, commas, spaces, at most one dot; NULL fails),
    with ``failed`` count and ``percent_failed`` (0 to 100) of all rows."""
    _require(df, [column_name], "flag_numeric_text")
    flag = is_numeric_text(column(column_name))
    return _observed(df, f"flag_numeric_text:{column_name}", lambda d: d.withColumn(flag_column, flag),
                     {"failed": F.count_if(~flag), "percent_failed": percent_of_rows(~flag)})
