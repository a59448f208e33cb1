"""Removal of phrases that recur anywhere in a corpus.

Recurring passages are confirmed among segments that share an anchor (see ``repeats``). The
passages of each shard are compiled into an Aho-Corasick automaton whose letters are words, and
the shard's part of every document is streamed through it to locate each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from . import rows
from .arrays import covered, find_words, spans_hash, window_starts
from .repeats import SPANS, repeated_segments, spans_batch, without_spans

WINDOW = 35
GRAM = 8
#: Segments that share an automaton, give or take those of one anchor.
SHARD_SEGMENTS = 1000
#: Different words that an automaton can tell apart: all Unicode characters but two, without surrogates.
LETTERS = 0x110000 - 0x800 - 2


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    words = find_words(column, lower=False)
    return words.hash, words.first, words.start, words.end, words.data


def recurring_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc, text_key, first, last)``: spans of words of each document, ``last`` excluded, whose every
    word lies in a run of ``window`` words that also starts at another place of the corpus."""
    texts = rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text")
    segments = repeated_segments(texts, _words, window, min(GRAM, window))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict = {}
        known: list = []
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(every, itemgetter(0)):
            places: dict = {}
            for _, doc, key, first, size, part in same:
                if part is None:
                    known.append((doc, key, first, first + size))
                else:
                    places.setdefault(part, []).append((doc, key, first))
            if sum(map(len, places.values())) > 1:
                shard |= places
            if len(known) > 50_000:
                yield spans_batch(known)
                known = []
            if len(shard) >= SHARD_SEGMENTS:
                yield _occurrences(shard, window)
                shard = {}
        if shard:
            yield _occurrences(shard, window)
        yield spans_batch(known)

    return segments.mapInArrow(locate, SPANS)


def _occurrences(shard: dict, window: int) -> pa.RecordBatch:
    """Where the recurring passages of a shard occur in its segments, given as their text and all places
    with that text, so that exact copies are searched once. All windows of a segment
    contain its anchor, so the first and the last that recur bound everything that does; only such
    bounds become words of an automaton. Its letters are the words of these passages, and one more for
    all other words; passages with too many different words are spread over several automata."""
    words = find_words(pa.array(list(shard), pa.binary()), lower=False)
    copies = np.array([len(places) for places in shard.values()])
    starts, owner = window_starts(words.first, window)
    which = np.unique(spans_hash(words.hash, starts, starts + window, seed=3), return_inverse=True)[1]
    recurs = np.bincount(which, copies[owner])[which] > 1
    starts, owner, which = starts[recurs], owner[recurs], which[recurs]
    edge = np.ones(len(owner) + 1, bool)
    edge[1:-1] = owner[1:] != owner[:-1]
    bounds = np.flatnonzero(edge[:-1] | edge[1:])
    passages = starts[bounds[np.unique(which[bounds], return_index=True)[1]]]
    spans: dict[int, tuple[int, int]] = {}
    step = max(1, LETTERS // window)
    for some in (passages[i:i + step] for i in range(0, len(passages), step)):
        known = np.unique(words.hash[some[:, None] + np.arange(window)])
        at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        letters = np.where(known[at] == words.hash, at + 2, 1).astype("<u4")
        letters[letters >= 0xD800] += 0x800
        text = letters.tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for begin in some.tolist():
            automaton.add_word(text[begin:begin + window])
        automaton.make_automaton()
        for segment, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
            ends = [end for end, _ in automaton.iter(text[a:b])]
            if ends:
                low, high = spans.get(segment, (ends[0], ends[-1]))
                spans[segment] = min(low, ends[0]), max(high, ends[-1])
    every = list(shard.values())
    found = [(doc, key, first + low - window + 1, first + high + 1) for segment, (low, high) in spans.items() for doc, key, first in every[segment]]
    return spans_batch(found)


def without_recurring(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for each row of ``docs``: the words outside all recurring
    spans, joined by single spaces."""
    def remove(column: pa.Array, spans: list) -> list[pa.Array]:
        words = find_words(column)
        sizes, removed, texts, raw = np.diff(words.first), [], [], words.data.tobytes()
        for at, size, own in zip(words.first.tolist(), sizes.tolist(), spans):
            gone = covered(size, own[:, 0], own[:, 1])
            left = np.flatnonzero(~gone) + at
            removed.append(size - len(left))
            texts.append(b" ".join([raw[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist())]))
        return [pa.array(sizes), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]

    spans = recurring_spans(docs, id_col, text_col, window)
    return (without_spans(docs, spans, id_col, text_col, remove, "doc long, n_words long, n_removed long, text string")
            .select(rows.outer_id(), "n_words", "n_removed", "text"))


def deduplicated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, how many lie in phrases that recur, and the SHA-256 of the rest."""
    return (without_recurring(read(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
