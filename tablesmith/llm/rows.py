"""Documents as the operators see them: a non-NULL id and a non-NULL text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a NULL id inside the operators, so that ids join and sort as plain numbers.
NULL_ID = 2**63 - 1


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, text)`` of every row: the id with NULL as ``NULL_ID``, and the text with NULL as ''."""
    return docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)).alias("doc"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def text_key() -> Column:
    """Tells apart rows that share an id; computed from the text on both sides of a join."""
    return F.xxhash64("text").alias("text_key")


def outer_id(name: str = "doc_id") -> Column:
    """The id as the caller knows it."""
    return F.when(F.col("doc") != NULL_ID, F.col("doc")).alias(name)
