"""Window columns.

``window_column`` applies one Spark window function over ``partitionBy/orderBy``.
Spark evaluates a window partition inside one task, so a very hot partition key
becomes one long task; :func:`rank_desc`, :func:`running_total`, :func:`previous_value`,
:func:`window_rows` and :func:`value_runs` range-partition the ordered keys instead, so a hot
group is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import MissingColumnsError, StepError
from ..names import as_names, column, quote


def _sort_items(items) -> list[Column]:
    out = []
    for item in as_names(items) if isinstance(items, str) else (items or []):
        if isinstance(item, Column):
            out.append(item)
        elif isinstance(item, (list, tuple)):
            name, direction = item[0], str(item[1]).lower() if len(item) > 1 else "asc"
            c = column(name)
            out.append({"asc": c.asc(), "desc": c.desc(), "asc_nulls_last": c.asc_nulls_last(),
                        "desc_nulls_first": c.desc_nulls_first(), "desc_nulls_last": c.desc_nulls_last(),
                        "asc_nulls_first": c.asc_nulls_first()}[direction])
        else:
            out.append(column(item))
    return out


def window_column(df: DataFrame, column_name: str, source_column: str | None, window_function: str,
                  partition_by: Iterable | None = None, order_by: Iterable | None = None,
                  extra_args: Iterable = (), frame: tuple[str, int, int] | None = None,
                  skew_safe: bool = False) -> DataFrame:
    """Add ``column_name = window_function(source_column, *extra_args) OVER (...)``.

    With an ORDER BY and no frame, aggregates are running values that include ties
    (Spark's default RANGE frame). ``source_column=None`` suits ranking functions.
    ``frame`` is ``("rows"|"range", start, end)``.

    ``skew_safe=True`` computes ``lag``/``lead`` and aggregates over a bounded ROWS
    frame with :func:`window_rows`, which spreads a very large partition over many
    tasks.
    """
    if skew_safe:
        args = list(extra_args)
        if window_function in ("lag", "lead"):
            k = int(args[0]) if args else 1
            k = -k if window_function == "lag" else k
            return window_rows(df, column_name, source_column, "first", as_names(partition_by),
                               order_by or [], k, k)
        if frame is None or frame[0] != "rows":
            raise StepError("window_column", "skew_safe needs lag, lead or a bounded rows frame")
        return window_rows(df, column_name, source_column, window_function, as_names(partition_by),
                           order_by or [], int(frame[1]), int(frame[2]))
    parts = [p if isinstance(p, Column) else column(p) for p in (partition_by or [])]
    w = Window.partitionBy(*parts)
    orders = _sort_items(order_by)
    if orders:
        w = w.orderBy(*orders)
    if frame is not None:
        kind, start, end = frame
        w = w.rowsBetween(start, end) if kind == "rows" else w.rangeBetween(start, end)
    if source_column is not None and source_column not in df.columns:
        raise MissingColumnsError("window_column", [source_column])
    fn = getattr(F, window_function, None)
    if fn is None:
        raise StepError("window_column", f"unknown window function {window_function!r}")
    call = fn(column(source_column), *extra_args) if source_column is not None else fn(*extra_args)
    if column_name in df.columns:
        return df.select(*[call.over(w).alias(c) if c == column_name else column(c) for c in df.columns])
    return df.select("*", call.over(w).alias(column_name))


# --- skew-safe ordered computations -----------------------------------------------------------
#
# A window over ``partitionBy(group)`` runs each group in one task. The functions below give
# the same results without a group-sized task, by one plan whatever the size of the groups:
#
# 1. rows are first collapsed to distinct ordering keys with a partially aggregated group-by
#    (so repeated keys and exact copies cost one row each);
# 2. the keys are range-partitioned on (group, order), which splits a hot group over many
#    partitions, and each row is tagged with its partition number; this table is
#    checkpointed so every later use sees the same partitions;
# 3. per (partition, group) a window computes the local value, and a small summary table
#    (one row per partition and group) carries totals across partition boundaries.


def _range_tagged(keys: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    # Without an explicit count adaptive execution may merge neighbouring ranges to a
    # useful size; merged partitions stay contiguous and in order, so tags still
    # follow the sort order.
    from ..sources.locations import reliable_checkpoint
    ranged = keys.repartitionByRange(partitions, *order) if partitions else keys.repartitionByRange(*order)
    return reliable_checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))


def _attach(left: DataFrame, right: DataFrame, keys: list[str], take: list[str], how: str = "inner") -> DataFrame:
    """Join ``right``'s ``take`` columns onto ``left`` where ``keys`` are equal (NULL equals
    NULL). Right-side keys are renamed first, so tables derived from ``left`` join
    back without ambiguous references."""
    r = right.select(*[column(k).alias(f"_rk{i}") for i, k in enumerate(keys)], *[column(t) for t in take])
    cond = None
    for i, k in enumerate(keys):
        eq = left[quote(k)].eqNullSafe(r[f"_rk{i}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).select(*[left[quote(c)] for c in left.columns], *[r[quote(t)] for t in take])


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """``rank()`` of ``value_col`` descending within each group (NaN above every number,
    NULL last; equal values share a rank; repeated rows count), without putting a
    whole group into one task."""
    groups = list(group_cols)
    counts = df.groupBy(*[column(g) for g in groups], column(value_col)).agg(F.count(F.lit(1)).alias("_cnt"))
    tagged = _range_tagged(counts, [column(g).asc_nulls_first() for g in groups]
                           + [column(value_col).desc_nulls_last()], partitions)
    local_w = Window.partitionBy("_pid", *[column(g) for g in groups])
    before = F.coalesce(F.sum("_cnt").over(local_w.orderBy(column(value_col).desc_nulls_last())
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = tagged.select("*", before.alias("_before"), F.sum("_cnt").over(local_w).alias("_part_total"))
    summary = local.select("_pid", *groups, "_part_total").distinct()
    offset_w = Window.partitionBy(*[column(g) for g in groups]).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.select("_pid", *groups, F.coalesce(F.sum("_part_total").over(offset_w), F.lit(0))
                             .alias("_offset"))
    ranked = _attach(local, offsets, ["_pid"] + groups, ["_offset"])
    ranked = ranked.select(*groups, value_col,
                           (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(rank_col))
    return _attach(df, ranked, groups + [value_col], [rank_col])


def running_total(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                  out_col: str, partitions: int | None = None) -> DataFrame:
    """Running ``sum(value_col)`` per group in ascending ``order_col`` (NULL first), rows with
    equal order values sharing the total that covers all of them (a RANGE frame); NULL
    values add nothing and a total over only NULLs is NULL. The total has the type of
    Spark's ``sum``."""
    groups = list(group_cols)
    sums = df.groupBy(*[column(g) for g in groups], column(order_col)).agg(
        F.sum(column(value_col)).alias("_s"), F.count(column(value_col)).alias("_c"))
    tagged = _range_tagged(sums, [column(g).asc_nulls_first() for g in groups]
                           + [column(order_col).asc_nulls_first()], partitions)
    local_w = Window.partitionBy("_pid", *[column(g) for g in groups])
    upto = local_w.orderBy(column(order_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", F.sum("_s").over(upto).alias("_cum_s"), F.sum("_c").over(upto).alias("_cum_c"),
                          F.sum("_s").over(local_w).alias("_tot_s"), F.sum("_c").over(local_w).alias("_tot_c"))
    summary = local.select("_pid", *groups, "_tot_s", "_tot_c").distinct()
    offset_w = Window.partitionBy(*[column(g) for g in groups]).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.select("_pid", *groups, F.sum("_tot_s").over(offset_w).alias("_off_s"),
                             F.coalesce(F.sum("_tot_c").over(offset_w), F.lit(0)).alias("_off_c"))
    joined = _attach(local, offsets, ["_pid"] + groups, ["_off_s", "_off_c"])
    count = F.col("_off_c") + F.col("_cum_c")
    total = F.coalesce(F.col("_off_s") + F.col("_cum_s"), F.col("_off_s"), F.col("_cum_s")).cast(sums.schema["_s"].dataType)
    totals = joined.select(*groups, order_col, F.when(count > 0, total).alias(out_col))
    return _attach(df, totals, groups + [order_col], [out_col])


def previous_value(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str,
                   out_col: str, partitions: int | None = None) -> DataFrame:
    """``lag(value_col)`` per group in ascending ``order_cols`` (NULL first), NULL for a
    group's first row. Rows equal in group, order and value are exact copies and are
    adjacent: the first copy takes the preceding value, later copies their twin's.
    Returns the group, order and value columns plus ``out_col``."""
    groups, orders = list(group_cols), list(order_cols)
    keys = groups + orders + [value_col]
    counts = df.groupBy(*[column(k) for k in keys]).agg(F.count(F.lit(1)).alias("_cnt"))
    sort = [column(o).asc_nulls_first() for o in orders]
    tagged = _range_tagged(counts, [column(g).asc_nulls_first() for g in groups] + sort, partitions)
    local_w = Window.partitionBy("_pid", *[column(g) for g in groups]).orderBy(*sort)
    local = tagged.select("*", F.lag(column(value_col)).over(local_w).alias("_lag"),
                          F.row_number().over(local_w).alias("_pos"))
    last_w = Window.partitionBy("_pid", *[column(g) for g in groups]).orderBy(*[s for s in sort]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    summary = (local.select("_pid", *groups, F.last(column(value_col)).over(last_w).alias("_last"))
               .distinct())
    carry_w = Window.partitionBy(*[column(g) for g in groups]).orderBy("_pid")
    carries = summary.select("_pid", *groups, F.lag("_last").over(carry_w).alias("_carry"))
    joined = _attach(local, carries, ["_pid"] + groups, ["_carry"])
    first_prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    keyed = joined.select(*[column(k) for k in keys], first_prev.alias("_first_prev"),
                          F.col("_cnt").cast("long").alias("_cnt"))
    expanded = _expand_copies(keyed)
    return expanded.select(*[column(k) for k in keys],
                           F.when(F.col("_copy") == 1, F.col("_first_prev"))
                           .otherwise(column(value_col)).alias(out_col))


# Most copies of one row expanded by a single task; larger groups of copies are cut into
# chunks of this size that are spread over tasks before they are expanded.
COPIES_PER_TASK = 1_000_000


def _expand_copies(keyed: DataFrame, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """One row per copy (``_copy`` = 1.._cnt) of each row of ``keyed``. Rows with more
    copies than ``chunk`` are first cut into chunk rows that are hash-distributed, so a
    very large group of copies is expanded by many tasks."""
    small = keyed.filter(F.col("_cnt") <= chunk).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_cnt"))))
    big = keyed.filter(F.col("_cnt") > chunk)
    chunks = big.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_cnt") - 1) / chunk).cast("long"))))
    spread = chunks.repartition(*[F.col(c) for c in keyed.columns if c != "_cnt"], F.col("_chunk"))
    expanded = spread.withColumn("_copy", F.explode(F.sequence(
        F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, F.col("_cnt"))))).drop("_chunk")
    return small.unionByName(expanded)


# Aggregates a bounded ROWS frame can compute (lag/lead are one-row frames with "first").
_FRAME_FUNCTIONS = {"sum", "avg", "mean", "min", "max", "count", "first", "last"}


def window_rows(df: DataFrame, out_col: str, value_col: str, fn: str, group_cols: list[str],
                order: Iterable, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """``fn(value_col) OVER (PARTITION BY groups ORDER BY order ROWS BETWEEN start AND end)``
    for a bounded frame, without putting a whole group into one task.

    Rows are range-partitioned on (group, order) and numbered
    across partitions with a small carry table. Each partition then receives, as a halo, the few rows of
    neighbouring partitions that its frames reach (at most ``-start`` before and
    ``end`` after per group), evaluates the window locally and drops the halo.
    ``lag(v, k)`` is ``fn="first"`` over ``(-k, -k)``; ``lead(v, k)`` over ``(k, k)``.
    Rows tied in the order are numbered in an unspecified order, as in Spark, so even
    a very large tie is spread over tasks.
    """
    if fn not in _FRAME_FUNCTIONS:
        raise StepError("window_rows", f"unsupported frame function {fn!r}")
    if start > end:
        raise StepError("window_rows", "frame start must not follow its end")
    groups = list(group_cols)
    missing = [c for c in groups + [value_col] if c not in df.columns]
    if missing:
        raise MissingColumnsError("window_rows", missing)
    # Rows tied in the order (exact copies included) get a random tiebreak, so a large
    # tie can also be split across partitions; the tagged rows are checkpointed, so
    # every later use sees the same tiebreak.
    sort = _sort_items(order) + [F.col("_tie").asc()]
    before, after = max(0, -start), max(0, end)
    tagged = _range_tagged(df.withColumn("_tie", F.rand(17)),
                           [column(g).asc_nulls_first() for g in groups] + sort, partitions)
    local_w = Window.partitionBy("_pid", *[column(g) for g in groups])
    numbered = tagged.select("*", F.row_number().over(local_w.orderBy(*sort)).alias("_pos"),
                             F.count(F.lit(1)).over(local_w).alias("_n"))
    summary = numbered.select("_pid", *groups, "_n").distinct()
    offset_w = Window.partitionBy(*[column(g) for g in groups]).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = summary.select("_pid", *groups, F.coalesce(F.sum("_n").over(offset_w), F.lit(0)).alias("_off"),
                           "_n")
    placed = _attach(numbered, spans, ["_pid"] + groups, ["_off"]).withColumn("_gpos", F.col("_off") + F.col("_pos"))
    # Rows a neighbouring partition's frames can reach: the first `after` and the last
    # `before` rows of each group in each partition.
    edge = placed.filter((F.col("_pos") <= after) | (F.col("_pos") > F.col("_n") - before))
    bounds = spans.select(F.col("_pid").alias("_target"), *[column(g).alias(f"_tg{i}") for i, g in enumerate(groups)],
                          (F.col("_off") + 1).alias("_first"), (F.col("_off") + F.col("_n")).alias("_last"))
    same_group = None
    for i, g in enumerate(groups):
        eq = edge[quote(g)].eqNullSafe(bounds[f"_tg{i}"])
        same_group = eq if same_group is None else same_group & eq
    reach = (((F.col("_gpos") >= F.col("_first") - before) & (F.col("_gpos") < F.col("_first")))
             | ((F.col("_gpos") > F.col("_last")) & (F.col("_gpos") <= F.col("_last") + after)))
    halo = (edge.join(bounds, same_group & reach & (edge["_pid"] != bounds["_target"]))
            .select(*[edge[quote(c)] for c in df.columns], F.col("_target").alias("_pid"), edge["_gpos"],
                    F.lit(True).alias("_halo")))
    own = placed.select(*[column(c) for c in df.columns], "_pid", "_gpos", F.lit(False).alias("_halo"))
    frame_w = (Window.partitionBy("_pid", *[column(g) for g in groups]).orderBy("_gpos")
               .rowsBetween(start, end))
    value = F.call_function(fn, column(value_col))
    evaluated = own.unionByName(halo).select("*", value.over(frame_w).alias(out_col))
    return evaluated.filter(~F.col("_halo")).select(*[column(c) for c in df.columns], column(out_col))


def value_runs(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str], number_col: str = "version",
               first_col: str = "first_seen", last_col: str = "last_seen", count_col: str = "row_count",
               partitions: int | None = None) -> DataFrame:
    """The runs of equal values in each group: one row per longest stretch of consecutive rows that
    hold the same ``value_cols`` (NULL equals NULL), without putting a whole group into one task.

    Rows are ordered by ``order_col``, then by the values, ascending with NULL first. Each run has its
    number within the group (from 1), the ``order_col`` of its first and last row, and its row count.
    Runs are found within each range of the ordered rows; a run that goes on in the next range is
    joined there through a table with one row per range and group.
    """
    groups, values = list(group_cols), list(value_cols)
    keys = groups + [order_col] + values
    missing = [c for c in keys if c not in df.columns]
    if missing:
        raise MissingColumnsError("value_runs", missing)
    counts = df.groupBy(*[column(k) for k in keys]).agg(F.count(F.lit(1)).alias("_cnt"))
    sort = [column(c).asc_nulls_first() for c in [order_col] + values]
    tagged = _range_tagged(counts, [column(g).asc_nulls_first() for g in groups] + sort, partitions)
    local_w = Window.partitionBy("_pid", *[column(g) for g in groups]).orderBy(*sort)
    value = F.struct(*[column(v) for v in values])
    marked = tagged.select("*", F.when(~value.eqNullSafe(F.lag(value).over(local_w)), 1).otherwise(0).alias("_starts"))
    local = marked.select("*", F.sum("_starts").over(local_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    ranges = local.groupBy("_pid", *[column(g) for g in groups]).agg(
        F.max("_run").alias("_runs"), F.min_by(value, "_run").alias("_first"), F.max_by(value, "_run").alias("_last"))
    before_w = Window.partitionBy(*[column(g) for g in groups]).orderBy("_pid")
    joined = ranges.select("*", F.when(F.col("_first").eqNullSafe(F.lag("_last").over(before_w)), 1).otherwise(0).alias("_goes_on"))
    so_far = F.sum(F.col("_runs") - F.col("_goes_on")).over(before_w.rowsBetween(Window.unboundedPreceding, 0))
    offsets = joined.select("_pid", *[column(g) for g in groups], (so_far - F.col("_runs")).alias("_offset"))
    numbered = _attach(local, offsets, ["_pid"] + groups, ["_offset"])
    when = column(order_col)
    return (numbered.groupBy(*[column(g) for g in groups], (F.col("_run") + F.col("_offset")).alias(number_col),
                             *[column(v) for v in values])
            .agg(F.when(F.count(when) == F.count(F.lit(1)), F.min(when)).alias(first_col), F.max(when).alias(last_col),
                 F.sum("_cnt").alias(count_col)))


def group_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """The exact median of each group's non-NULL values: the middle one, or the mean of the two middle ones.
    Returns the groups and ``out_col``. The middle is found by running counts over range-partitioned
    values, so no group has to fit into one task."""
    groups = list(group_cols)
    counts = (df.filter(column(value_col).isNotNull()).groupBy(*[column(g) for g in groups], column(value_col))
              .agg(F.count(F.lit(1)).alias("_copies")))
    upto = running_total(counts, groups, value_col, "_copies", "_upto", partitions)
    sizes = counts.groupBy(*[column(g) for g in groups]).agg(F.sum("_copies").alias("_size"))
    placed = _attach(upto, sizes, groups, ["_size"])

    def at(position: str) -> Column:
        covers = F.expr(f"_upto - _copies < {position} AND {position} <= _upto")
        return F.max(F.when(covers, column(value_col)))

    middle = (at("(_size + 1) div 2") + at("_size div 2 + 1")) / 2
    return placed.groupBy(*[column(g) for g in groups]).agg(middle.alias(out_col))
