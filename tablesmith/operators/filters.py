"""Row filters from lists of Spark SQL predicates.

Predicates are combined into one Column, so Catalyst can push the conjuncts it
understands down to the scan (``PushedFilters`` in the plan).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import StepError

_COMBINERS = {"AND": operator.and_, "OR": operator.or_}


def combined_predicate(predicates: Iterable[str | Column], operation: str = "AND") -> Column | None:
    """One Column joining the predicates with AND or OR; ``None`` when there are none."""
    op = _COMBINERS.get(str(operation).upper())
    if op is None:
        raise StepError("filter_combined", f"operation must be AND or OR, not {operation!r}")
    parts = [p if isinstance(p, Column) else F.expr(str(p)) for p in predicates or []]
    if not parts:
        return None
    return reduce(op, parts)


def filter_combined(df: DataFrame, predicates: Iterable[str | Column] | None = None,
                    operation: str = "AND") -> DataFrame:
    """Rows where the predicates joined by ``operation`` are true (NULL drops the row).

    No predicates means no filter, for AND and OR alike.
    """
    cond = combined_predicate(predicates or [], operation)
    return df if cond is None else df.filter(cond)


def filter_all(df: DataFrame, predicates: Iterable[str | Column] | None = None) -> DataFrame:
    """Rows where every predicate holds."""
    return filter_combined(df, predicates, "AND")


def filter_any(df: DataFrame, predicates: Iterable[str | Column] | None = None) -> DataFrame:
    """Rows where at least one predicate holds."""
    return filter_combined(df, predicates, "OR")
