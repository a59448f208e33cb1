"""Merging a later extract into a table: update what changed, insert what is new, leave the rest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import MissingColumnsError
from ..names import absent, as_names
from .combine import _q
from .ordering import latest_per_key


def _holds_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(_holds_map(f.dataType) for f in dtype)
    return isinstance(dtype, T.MapType) or isinstance(dtype, T.ArrayType) and _holds_map(dtype.elementType)


def comparable(c: Column, dtype: T.DataType) -> Column:
    """The value in a form that Spark can compare: maps become lists of entries sorted by key."""
    if not _holds_map(dtype):
        return c
    if isinstance(dtype, T.MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.struct(
            comparable(e["key"], dtype.keyType).alias("key"), comparable(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: comparable(x, dtype.elementType))
    return F.when(c.isNotNull(), F.struct(*[comparable(c.getField(f.name), f.dataType).alias(f.name) for f in dtype]))


def upsert(target: DataFrame, updates: DataFrame, keys: Iterable[str], follow: Iterable[str] = ()) -> DataFrame:
    """``target`` after ``updates`` were merged into it by key, with the columns of ``target``.

    ``updates`` holds the keys and some of the target's columns, under the target's names and types.
    A target row is updated when any of these columns differs from the update's value; then it takes
    all of them, NULLs too. Columns in ``follow`` (such as a time stamp) are taken with a change but do not
    make one. Values are compared as a whole, nested ones too: NULL equals NULL, and a NULL struct
    differs from one that holds only NULLs. Rows of new keys are inserted, with NULL in the columns that the updates lack. All other
    rows stay as they are, so merging the same updates again changes nothing.

    Repeated updates of a key count once: the latest by the ``follow`` columns, then the greatest by the others.
    """
    keys, follow = as_names(keys), as_names(follow)
    missing = absent(target, updates.columns) or absent(updates, keys + follow)
    if missing:
        raise MissingColumnsError("upsert", missing)
    types = {f.name: f.dataType for f in target.schema}
    compared = [c for c in updates.columns if c not in keys + follow]
    order = follow + [c for c in compared if not _holds_map(types[c])]
    latest = latest_per_key(updates, keys, order) if order else updates.dropDuplicates(keys)
    old, new = target.withColumn("_old", F.lit(True)).alias("o"), latest.withColumn("_new", F.lit(True)).alias("n")

    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{_q(name)}")

    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & of("o", k).eqNullSafe(of("n", k))
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~comparable(of("o", c), types[c]).eqNullSafe(comparable(of("n", c), types[c]))
    takes = F.col("_new").isNotNull() & (F.col("_old").isNull() | changed)
    out = []
    for c in target.columns:
        value = of("o", c)
        if c in keys:
            value = F.coalesce(of("o", c), of("n", c))
        elif c in updates.columns:
            value = F.when(takes, of("n", c)).otherwise(of("o", c))
        out.append(value.alias(c))
    return old.join(new, same_key, "full").select(*out)
