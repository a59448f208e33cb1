"""Change-detection hashes and reproducible tokens, as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..names import column
from .text import as_text

# The 62-character alphabet of seeded tokens: lower-case letters, upper-case letters, digits.
TOKEN_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def nested_hash(c: Column) -> Column:
    """MD5 (lowercase hex) of a struct, array or map rendered as compact JSON;
    NULL fields are left out and a NULL value gives NULL."""
    return F.md5(F.to_json(c))


def row_hash(df: DataFrame, exclude: Iterable[str] = (), null_token: str = "",
             length_prefixed: bool = False) -> Column:
    """MD5 of the row's values as text, in ascending column-name order, so the hash
    ignores column order. By default values are concatenated with no separator and
    NULL is ``null_token``; ``length_prefixed`` makes the encoding unambiguous."""
    skip = set(exclude)
    parts = []
    for field in sorted(df.schema.fields, key=lambda f: f.name):
        if field.name in skip:
            continue
        text = as_text(column(field.name), field.dataType)
        if length_prefixed:
            parts.append(F.when(text.isNull(), F.lit("-1:"))
                         .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
        else:
            parts.append(F.coalesce(text, F.lit(null_token)))
    return F.md5(F.concat(*parts) if parts else F.lit(""))


def _token_char(seed_text: Column, i: int) -> Column:
    digest = F.md5(F.concat(seed_text, F.lit(f":{i}")))
    k = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(62))
    return F.substring(F.lit(TOKEN_ALPHABET), (k + 1).cast("int"), 1)


def seeded_token(seed: Column, length: int | Column) -> Column:
    """A token over ``[a-zA-Z0-9]`` that is deterministic for its seed.

    Character ``i`` (from 1) is alphabet position ``int(md5('<seed>:<i>')[:8], 16) % 62``,
    so for one seed a shorter token is a prefix of a longer one. A NULL seed gives NULL
    and length 0 gives ''. Not for secrets.
    """
    seed_text = seed.cast("string")
    if isinstance(length, int):
        if length <= 0:
            return F.when(seed.isNotNull(), F.lit(""))
        return F.concat(*[_token_char(seed_text, i) for i in range(1, length + 1)])
    # Length given as a column: build the characters with a higher-order function.
    chars = F.transform(
        F.sequence(F.lit(1), F.greatest(length.cast("int"), F.lit(1))),
        lambda i: F.substring(
            F.lit(TOKEN_ALPHABET),
            (F.pmod(F.conv(F.substring(F.md5(F.concat(seed_text, F.lit(":"), i.cast("string"))), 1, 8),
                           16, 10).cast("bigint"), F.lit(62)) + 1).cast("int"),
            1))
    return F.when(seed.isNotNull(),
                  F.when(length.cast("int") <= 0, F.lit("")).otherwise(F.array_join(chars, "")))
