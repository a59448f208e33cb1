"""Removal of long byte strings that repeat anywhere in a corpus, by suffix arrays.

Suffixes are sorted where repeats can lie: at the anchors of ``repeats``, whose equal windows meet
in one task. The sorted suffixes of an anchor with their common prefixes form an enhanced suffix
array. A stack scan walks its tree of common-prefix intervals, and inside each interval the text
to the left of the anchor is tested: where it differs, the interval falls apart into groups
that share more to the left. The result is every maximal repeat with all its occurrences, not only
pairs of neighbours in the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from . import rows
from .arrays import covered, mix, texts_bytes
from .repeats import SPANS, repeated_segments, spans_batch, without_spans

WINDOW = 400
GRAM = 64
VALUES = mix(np.arange(7, 263, dtype=np.uint64))


def _bytes(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = texts_bytes(column)
    at = np.arange(len(data) + 1)
    return VALUES[data], offsets, at[:-1], at[1:], data


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "little") ^ int.from_bytes(b[:size], "little")
    return (differ & -differ).bit_length() - 1 >> 3


def intervals(prefixes: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` of every common-prefix interval of a suffix array whose neighbours
    share ``prefixes``, deeper ones before those around them, down to the depth ``least``."""
    stack = [(0, 0)]
    for at, depth in enumerate([*prefixes, -1]):
        begin = at
        while stack and stack[-1][0] > depth:
            top, begin = stack.pop()
            if top >= least and begin < at + 1:
                yield top, begin, at
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, begin))


def maximal_repeats(parts: list[tuple[bytes, bytes]], window: int) -> Iterator[tuple[int, int, list[int]]]:
    """``(left, right, members)``: groups of two or more of ``parts`` that agree in ``left`` bytes before the
    anchor and ``right`` bytes after it, ``window`` or more in all. A part is the text before the
    anchor, reversed, and the text from the anchor on; all parts differ."""
    order = sorted(range(len(parts)), key=lambda i: parts[i][1])
    prefixes = [common_prefix(parts[i][1], parts[j][1]) for i, j in zip(order, order[1:])]
    longest = max(len(left) for left, _ in parts)
    for right, first, last in intervals(prefixes, max(1, window - longest)):
        members = sorted(order[first:last + 1], key=lambda i: parts[i][0])
        shared = [common_prefix(parts[i][0], parts[j][0]) for i, j in zip(members, members[1:])]
        for left, a, b in intervals(shared, max(0, window - right)):
            yield left, right, members[a:b + 1]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc, text_key, first, last)``: spans of bytes of each document, ``last`` excluded, that are
    occurrences of repeats of ``window`` bytes or more, overlapping ones included."""
    texts = rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list = []
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(every, itemgetter(0)):
            places: dict = {}
            for _, doc, key, first, middle, part in same:
                if part is None:
                    found.append((doc, key, first, first + middle))
                else:
                    places.setdefault((middle, part), []).append((doc, key, first))
            found += _spans(places, window)
            if len(found) > 50_000:
                yield spans_batch(found)
                found = []
        yield spans_batch(found)

    return repeated_segments(texts, _bytes, window, min(GRAM, window)).mapInArrow(scan, SPANS)


def _spans(places: dict, window: int) -> Iterator[tuple[int, int, int, int]]:
    """The repeated part of each segment of an anchor. All repeats of a segment contain the anchor, so
    the furthest reach to either side bounds them. Segments that occur twice repeat whole."""
    parts = list(places)
    reach = [(m, len(p) - m) if len(places[m, p]) > 1 else None for m, p in parts]
    if len(parts) > 1 and not all(reach):
        split = [(p[:m][::-1], p[m:]) for m, p in parts]
        for left, right, members in maximal_repeats(split, window):
            for i in members:
                old = reach[i] or (0, 0)
                reach[i] = max(old[0], left), max(old[1], right)
    for (middle, part), own in zip(parts, reach):
        if own:
            for doc, key, first in places[middle, part]:
                yield doc, key, first + middle - own[0], first + middle + own[1]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``: its bytes outside all
    repeats. ``kept`` is binary, as a repeat may end inside a character."""
    def remove(column: pa.Array, spans: list) -> list[pa.Array]:
        data, offsets = texts_bytes(column)
        removed, runs, kept = [], [], []
        for a, b, own in zip(offsets.tolist(), offsets[1:].tolist(), spans):
            gone = covered(b - a, own[:, 0], own[:, 1]) if len(own) else np.zeros(b - a, bool)
            removed.append(int(gone.sum()))
            runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            kept.append(data[a:b][~gone].tobytes())
        return [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]

    spans = repeated_spans(docs, id_col, text_col, window)
    return (without_spans(docs, spans, id_col, text_col, remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(rows.outer_id(), "n_bytes", "n_removed", "n_spans", "kept"))


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its bytes, how many lie in long repeats, in how many runs, and the SHA-256 of the rest."""
    return (without_repeats(read(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
