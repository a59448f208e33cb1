"""Removal of documents that repeat benchmark passages.

Documents stay where they are read: each task sorts the suffixes of its own slice of the
corpus (a suffix array over words, sorted as deep as a window is long) and binary-searches
every suffix of every benchmark item in it. That gives the longest verbatim matches and their
places without moving any text. Benchmarks larger than a block are searched block by block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from . import rows
from .arrays import ALPHANUMERIC, covered, find_words, slices, window_starts

WINDOW = 10
#: Items are sent to the tasks in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
#: Bytes of text that share a suffix array.
SHARD_BYTES = 2 << 20

MATCH = "array<struct<item string, first_word int, words int>>"


def prefix_ranks(text: np.ndarray, tests: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all suffixes of ``text`` by their first ``length`` words, and the ranks at which
    the suffixes of ``tests`` are found among them (-1: nowhere). The sorted depth doubles until it
    reaches ``length``; each test suffix is binary-searched at every depth."""
    size, key, wanted, depth, known = len(text), text, tests, 1, np.ones(len(tests), bool)
    while True:
        order, rank = np.unique(key, return_inverse=True)
        at = np.minimum(np.searchsorted(order, wanted), max(len(order) - 1, 0))
        known &= (order[at] == wanted) if size else False
        found = np.where(known, at, -1)
        if depth == length:
            return rank, found
        step = min(depth, length - depth)
        depth += step
        pair = lambda r: (r + 1) * (size + 1) + np.concatenate([r[step:], np.full(min(step, len(r)), -1)]) + 1
        key, wanted = pair(rank), pair(found)
        known &= np.concatenate([known[step:], np.zeros(min(step, len(known)), bool)])


class Items:
    """The words of a block of benchmark items and the windows that count."""

    def __init__(self, items: pa.Table, window: int):
        words = find_words(items.column("text"), ALPHANUMERIC)
        self.names, self.hash, sizes = items.column("item").to_pylist(), words.hash, np.diff(words.first)
        self.lengths = np.unique(np.minimum(sizes[sizes > 0], window))
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(words.hash)) - words.first[self.owner]
        span = np.minimum(sizes, window)[self.owner]
        self.span = np.where(self.place + span <= sizes[self.owner], span, 0)

    def matches(self, text: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Columns (document, item, first word in the shard, words) of the longest verbatim matches."""
        found = []
        for length in self.lengths:
            starts, doc = window_starts(first, int(length))
            rank, wanted = prefix_ranks(text, self.hash, int(length))
            tests = np.flatnonzero((self.span == length) & (wanted >= 0))
            if not len(tests) or not len(starts):
                continue
            suffixes = np.argsort(rank[starts], kind="stable")
            ranks = rank[starts][suffixes]
            low, high = np.searchsorted(ranks, wanted[tests]), np.searchsorted(ranks, wanted[tests], "right")
            each = high - low
            test = np.repeat(tests, each)
            hit = suffixes[np.arange(len(test)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)]
            at, item = starts[hit], self.owner[test]
            shift = at - self.place[test]
            order = np.lexsort((at, shift, item, doc[hit]))
            at, item, shift, doc = at[order], item[order], shift[order], doc[hit][order]
            new = np.ones(len(at), bool)
            new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
            runs = np.flatnonzero(new)
            found.append(np.stack([doc[runs], item[runs], at[runs], np.diff(np.append(runs, len(at))) + length - 1], 1))
        return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, matches)`` for each row of ``docs``.

    ``matches`` lists the longest runs of words that a document shares with an item, of ``window``
    words or more; an item of fewer words must occur whole. ``n_hit`` counts the words in any match.
    Words are runs of digits, letters and non-ASCII characters, without regard to the case of A-Z.
    Items without words match nothing; rows that repeat an item's id count as one item; a NULL id is ''.
    """
    items = items.select(F.coalesce(items[item_col].cast("string"), F.lit("")).alias("item"),
                         F.coalesce(items[item_text_col], F.lit("")).alias("text"))
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    found = rows.documents(docs, id_col, text_col).withColumns(
        {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "matches": F.array().cast(MATCH)})
    names = ", ".join(["doc long", "text string", "n_words long", "n_hit long", f"matches {MATCH}"])
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        block_items = Items(chosen, window)
        found = found.mapInArrow(lambda batches, own=block_items: _search(batches, own), names)
    return found.select(rows.outer_id(), "n_words", "n_hit", "matches")


def _search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in slices(batch, size=SHARD_BYTES):
            words = find_words(shard.column("text"), ALPHANUMERIC)
            of = defaultdict(list)
            for doc, item, at, size in items.matches(words.hash, words.first).tolist():
                of[doc].append({"item": items.names[item], "first_word": at - int(words.first[doc]), "words": size})
            sizes, hits, lists = np.diff(words.first), [], shard.column("matches").to_pylist()
            for i, known in enumerate(lists):
                known += of[i]
                spans = np.array([(m["first_word"], m["first_word"] + m["words"]) for m in known], np.int64).reshape(-1, 2)
                hits.append(int(covered(int(sizes[i]), spans[:, 0], spans[:, 1]).sum()) if known else 0)
            yield pa.RecordBatch.from_arrays([shard.column("doc"), shard.column("text"), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                                              pa.array(lists, shard.schema.field("matches").type)], shard.schema.names)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words in benchmark passages and a digest of the items found."""
    found = benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return (found.withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
