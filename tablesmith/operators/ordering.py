"""The latest row of each key, and pruning for top-k reports over distinct rows.

``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a small
merge, but top-k over *distinct* rows needs duplicates removed first, and a
plain ``dropDuplicates`` shuffles every distinct row. :func:`keep_top_distinct`
instead keeps, inside each partition and without a shuffle, the first ``k``
distinct rows in the requested order. Any row of the global answer is among the
first ``k`` distinct rows of its own partition, so the kept rows are a superset
of the answer, and the usual ``dropDuplicates``/``orderBy``/``limit`` steps then
run on at most ``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import MissingColumnsError, StepError
from ..names import absent, as_names, column, fresh_name


def keep_top_distinct(df: DataFrame, k: int, order: Iterable) -> DataFrame:
    """Per partition, the first ``k`` distinct rows by ``order`` (no shuffle).

    ``order`` lists column names (ascending) or ``(name, "asc"|"desc")`` pairs and
    follows Spark's ordering: ascending puts NULL first and NaN last, descending
    puts NaN first and NULL last. Rows are compared on all columns for
    distinctness, so nested columns are not supported.
    """
    keys = [(o, "asc") if isinstance(o, str) else (o[0], str(o[1]).lower()) for o in order]
    if k < 0:
        raise StepError("keep_top_distinct", "k must not be negative")
    missing = [n for n, _ in keys if n not in df.columns]
    if missing:
        raise MissingColumnsError("keep_top_distinct", missing)
    if any(isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) for f in df.schema):
        raise StepError("keep_top_distinct", "nested columns are not supported")
    floats = {f.name for f in df.schema if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    limit = int(k)

    def prune(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def top(table):
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
            sort_keys, extra = [], {}
            for i, (name, direction) in enumerate(keys):
                col = table.column(name)
                desc = direction == "desc"
                # NULL first when ascending, last when descending (as Spark orders).
                extra[f"__null{i}"] = pc.is_null(col)
                sort_keys.append((f"__null{i}", "ascending" if desc else "descending"))
                if name in floats:
                    # NaN is above every number: first when descending, last when ascending.
                    extra[f"__nan{i}"] = pc.fill_null(pc.is_nan(col), False)
                    sort_keys.append((f"__nan{i}", "descending" if desc else "ascending"))
                sort_keys.append((name, "descending" if desc else "ascending"))
            keyed = table
            for name, values in extra.items():
                keyed = keyed.append_column(name, values)
            idx = pc.sort_indices(keyed, sort_keys=sort_keys)
            return table.take(idx.slice(0, limit))

        best = None
        for batch in batches:
            current = pa.Table.from_batches([batch])
            best = top(current if best is None else pa.concat_tables([best, current]))
        if best is not None:
            yield from best.to_batches()

    return df.mapInArrow(prune, df.schema)


def latest_per_key(df: DataFrame, keys: Iterable[str], order: Iterable[str]) -> DataFrame:
    """The whole row with the greatest ``order`` values (NULL below any value) of each key; NULL
    is a key like any other. One partially aggregated maximum, so a key with very many rows
    costs one row a task. Rows that tie in ``order`` should be copies: one of them is taken."""
    keys, order = as_names(keys), as_names(order)
    missing = absent(df, keys + order)
    if missing:
        raise MissingColumnsError("latest_per_key", missing)
    latest = fresh_name(df, "_latest")
    row = F.struct(*[column(c) for c in df.columns if c not in keys])
    best = df.groupBy(*[column(k) for k in keys]).agg(F.max_by(row, F.struct(*[column(o) for o in order])).alias(latest))
    return best.select(*[column(c) if c in keys else column(latest).getField(c).alias(c) for c in df.columns])
