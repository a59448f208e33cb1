"""Removal of lines that repeat across documents.

Line fingerprints are range-partitioned by (fingerprint, document, position), so a line
that a third of all documents share is spread over many tasks. Each task streams its
sorted rows, remembers the first document of the current fingerprint, and marks the lines
of later documents. A run that continues from the task before is resolved with one
carry row per task. The result is a compressed bitmap of kept lines per document; texts are
touched again only where a caller applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import SPACES, slices

MIN_CHARS = 10


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, text_key, n_lines, keep)`` for each document that loses lines.

    Lines are compared without surrounding whitespace and with A-Z lower-cased. A line of at
    least ``min_chars`` characters that occurs in two or more documents stays only in the
    document with the smallest id (all its copies there stay). ``keep`` is a zlib-compressed
    bitmap with a bit per line. A document without a row keeps all its lines.
    """
    lines = (rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text")
             .mapInArrow(lambda batches: _line_keys(batches, min_chars),
                         "key binary, doc long, text_key long, n_lines int, at int"))
    placed = reliable_checkpoint(lines.repartitionByRange("key", "doc", "at").sortWithinPartitions("key", "doc", "at"))
    carry = _carried(placed.select("key", "doc").mapInArrow(
        _edges, "part int, first_key binary, last_key binary, last_doc long").collect())
    dropped = placed.mapInArrow(lambda batches: _later_documents(batches, carry),
                                "doc long, text_key long, n_lines int, at int")
    return (dropped.groupBy("doc", "text_key", "n_lines").agg(F.collect_set("at").alias("dropped"))
            .mapInArrow(_bitmaps, "doc long, text_key long, n_lines int, keep binary"))


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row with a 128-bit fingerprint for each line that is long enough to count."""
    for batch in batches:
        for part in slices(batch):
            keys, at, sizes, owner = [], [], [], []
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                lines = text.lower().split(b"\n")
                for j, line in enumerate(lines):
                    line = line.strip(SPACES)
                    if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode("utf-8", "replace")) >= min_chars):
                        keys.append(blake2b(line, digest_size=16).digest())
                        at.append(j)
                        owner.append(i)
                        sizes.append(len(lines))
            ids = part.select(["doc", "text_key"]).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *ids.columns, pa.array(sizes, pa.int32()),
                                              pa.array(at, pa.int32())], ["key", "doc", "text_key", "n_lines", "at"])


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """First row of each run of equal keys, and the run of each row."""
    keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), "V16")
    pairs = keys.view(np.uint64).reshape(-1, 2)
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    return np.flatnonzero(new), np.cumsum(new) - 1


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a task: its first key, its last key, and the first document of its last key."""
    first = last = doc = None
    for batch in batches:
        if batch.num_rows:
            starts, _ = _runs(batch)
            key = batch.column("key")
            first = key[0].as_py() if first is None else first
            if len(starts) > 1 or key[0].as_py() != last:
                last, doc = key[-1].as_py(), batch.column("doc")[int(starts[-1])].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "first_key": [first], "last_key": [last], "last_doc": [doc]})


def _carried(edges: list) -> dict[int, tuple[bytes, int]]:
    """For each task whose first key began in an earlier one: the key and its first document.
    There is one row per task, however many lines there are."""
    out, key, doc = {}, None, None
    for e in sorted(edges, key=lambda e: e.part):
        first, last = bytes(e.first_key), bytes(e.last_key)
        if first == key:
            out[e.part] = (key, doc)
        if last != key:
            key, doc = last, e.last_doc
    return out


def _later_documents(batches: Iterator[pa.RecordBatch], carry: dict) -> Iterator[pa.RecordBatch]:
    """The lines whose key an earlier document holds."""
    key, doc = carry.get(TaskContext.get().partitionId(), (None, None))
    for batch in batches:
        if batch.num_rows:
            starts, run = _runs(batch)
            docs = batch.column("doc").to_numpy()
            holders = docs[starts]
            if batch.column("key")[0].as_py() == key:
                holders[0] = doc
            key, doc = batch.column("key")[-1].as_py(), int(holders[-1])
            yield batch.select(["doc", "text_key", "n_lines", "at"]).filter(pa.array(docs != holders[run]))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for size, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped")):
            keep = np.ones(size, bool)
            keep[dropped.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(maps, pa.binary())],
                                         ["doc", "text_key", "n_lines", "keep"])


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` per row of ``docs``, with the lines its bitmap keeps."""
    whole = rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text")
    return _kept(whole, bitmaps, "doc long").select(rows.outer_id(), "n_lines", "n_dropped", "text")


def replace_text(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, and in ``text_col`` the lines its bitmap keeps."""
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.lit(0).alias("_"), *[docs[c].alias(f"c{i}") for i, c in enumerate(others)]).alias("row")
    whole = (docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(rows.NULL_ID)).alias("doc"),
                         F.coalesce(docs[text_col], F.lit("")).alias("text"), row).select("doc", rows.text_key(), "text", "row"))
    kept = _kept(whole, bitmaps, f"row {whole.schema['row'].dataType.simpleString()}")
    return kept.select(*[F.col("text" if c == text_col else f"row.c{others.index(c)}").alias(c) for c in docs.columns])


def _kept(whole: DataFrame, bitmaps: DataFrame, carried: str) -> DataFrame:
    return (whole.join(bitmaps.select("doc", "text_key", "keep"), ["doc", "text_key"], "left")
            .select(carried.split()[0], "text", "keep").mapInArrow(_apply, f"{carried}, n_lines long, n_dropped long, text string"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, dropped, texts = [], [], []
        for text, packed in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
            size = text.count("\n") + 1
            if packed is not None:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=size).astype(bool)
                text = "\n".join(line for line, stays in zip(text.split("\n"), keep) if stays)
                dropped.append(size - int(keep.sum()))
            else:
                dropped.append(0)
            sizes.append(size)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(texts, pa.string())], [batch.schema.names[0], "n_lines", "n_dropped", "text"])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, how many of them repeat an earlier document,
    and the SHA-256 of the text that is left."""
    docs = read(spark, data_dir, "documents")
    return (keep_lines(docs, repeated_line_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
