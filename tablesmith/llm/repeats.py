"""Candidates for passages that repeat anywhere in a corpus.

Every window of a fixed length has an anchor: the start of its smallest fingerprint of a short run
of items. Equal windows have equal anchors, so only windows whose anchor run occurs twice
can repeat. Consecutive windows with one anchor travel together as a segment, and all segments
with equal anchors meet in one task, which settles exactly what repeats. A scan task passes on only two
copies of a segment: further ones are known to repeat whole, so they need not meet the others, and a passage
in a large part of the corpus crowds no task. Items are the bytes or the words of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import slices, spans_hash
from .maps import key_map, may_hold

#: Rows of segments: the anchor's fingerprint, the document, the first item and the anchor's place in it. Spans
#: known to repeat have no part, their number of items as ``middle``, and an ``anchor`` that spreads them by document.
SEGMENT = "anchor long, doc long, text_key long, first int, middle int, part binary"
SPANS = "doc long, text_key long, first int, last int"
#: Bytes of segments that a scan task remembers to find further copies. Beyond them it starts afresh.
SEEN_BYTES = 1 << 25


def anchored_runs(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: document, first and last window start, anchor, fingerprint.
    ``first`` has the index of the first item of each document, and the end."""
    size = np.diff(first)
    if not len(size) or size.max() < window:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(len(values) - gram + 1)
    prints = spans_hash(values, at, at + gram, seed=2)
    choices, least, at, step = window - gram + 1, prints, at.astype(np.int32), 1
    while 2 * step <= choices:
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        step *= 2
    rest = choices - step
    if rest:
        at = np.where(least[rest:] < least[:-rest], at[rest:], at[:-rest])
    starts = np.arange(len(at))
    doc = np.searchsorted(first, starts, "right") - 1
    inside = starts + window <= first[doc + 1]
    starts, doc, at = starts[inside], doc[inside], at[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
    begin = np.flatnonzero(new)
    return doc[begin], starts[begin], starts[np.append(begin[1:], len(starts)) - 1], at[begin].astype(np.int64), prints[at[begin]]


class Copies:
    """Segments seen so far, each with the number of copies, up to two."""

    def __init__(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.size = 0

    def surplus(self, pieces: list[bytes]) -> np.ndarray:
        """Whether each piece comes after two copies of it."""
        if self.size > SEEN_BYTES:
            self.__init__()
        extra = np.zeros(len(pieces), bool)
        for i, piece in enumerate(pieces):
            copies = self.seen.get(piece, 0)
            if copies == 2:
                extra[i] = True
            else:
                self.seen[piece] = copies + 1
                self.size += 0 if copies else len(piece)
        return extra


def spans_batch(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    """Rows of ``SPANS``."""
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], ["doc", "text_key", "first", "last"])


def repeated_segments(texts: DataFrame, items: Callable, window: int, gram: int) -> DataFrame:
    """The segments of ``texts (doc, text_key, text)`` whose anchor occurs more than once, and the spans
    of those already known to repeat, as rows of ``SEGMENT``.

    ``items(column)`` gives the item values, the first item of each text, and the byte bounds of
    each item in the texts' data. Texts should come from files or a checkpoint, so that a task that runs
    again after a lost executor sees its rows in the same order and passes on the same copies.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first, *_ = items(part.column("text"))
                prints, n = np.unique(anchored_runs(values, first, window, gram)[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counts = texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = key_map(counts.filter("n > 1"), F.col("anchor"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = Copies()
        for batch in batches:
            for part in slices(batch):
                values, first, start, end, data = items(part.column("text"))
                doc, low, high, anchor, prints = anchored_runs(values, first, window, gram)
                keep = may_hold(shared, prints)
                doc, low, high, anchor, prints = (x[keep] for x in (doc, low, high, anchor, prints))
                raw = data.tobytes()
                pieces = [raw[a:b] for a, b in zip(start[low].tolist(), end[high + window - 1].tolist())]
                known = copies.surplus(pieces)
                # Known segments that follow each other become one span; all others stay as they are.
                new = np.ones(len(doc), bool)
                new[1:] = ~(known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (low[1:] == high[:-1] + 1))
                begin = np.flatnonzero(new)
                final = high[np.append(begin[1:], len(doc)) - 1] if len(doc) else high
                doc, low, anchor, prints, known = (x[begin] for x in (doc, low, anchor, prints, known))
                ids = part.select(["doc", "text_key"]).take(pa.array(doc))
                spread = ids.column("text_key").to_numpy() ^ ids.column("doc").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(known, spread, prints.view(np.int64))), *ids.columns, pa.array((low - first[doc]).astype(np.int32)),
                     pa.array(np.where(known, final - low + window, anchor - low).astype(np.int32)),
                     pa.array([None if k else pieces[i] for i, k in zip(begin.tolist(), known.tolist())], pa.binary())],
                    ["anchor", "doc", "text_key", "first", "middle", "part"])

    return texts.mapInArrow(cut, SEGMENT).repartition("anchor").sortWithinPartitions("anchor")


def without_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str, remove: Callable, schema: str) -> DataFrame:
    """``remove(text column, list of spans per text)`` for each row of ``docs``, as ``schema``. Only texts
    that may have spans are shuffled to meet them."""
    texts = rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text", F.xxhash64("doc", F.xxhash64("text")).alias("place"))
    # Both the map and the join read the spans; they are far smaller than the texts they come from.
    spans = reliable_checkpoint(spans.groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    shared = key_map(spans, F.xxhash64("doc", "text_key"))

    def apply(batches):
        for batch in batches:
            for part in slices(batch):
                lists = [np.array([(s["first"], s["last"]) for s in x or ()], np.int64).reshape(-1, 2) for x in part.column("spans").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *remove(part.column("text"), lists)], [f.split()[0] for f in schema.split(", ")])

    def pick(batches, wanted):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared, batch.column("place").to_numpy()) == wanted, pa.bool_()))

    columns = "doc long, text_key long, text string, place long"
    met = texts.mapInArrow(lambda batches: pick(batches, True), columns).join(spans, ["doc", "text_key"], "left")
    whole = texts.withColumn("spans", F.lit(None).cast("array<struct<first int, last int>>"))
    return (whole.mapInArrow(lambda batches: apply(pick(batches, False)), schema)
            .union(met.select("doc", "text", "spans").mapInArrow(apply, schema)))
