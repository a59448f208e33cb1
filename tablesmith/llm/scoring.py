"""Scoring of documents by prediction by partial matching over bytes.

Training counts how often each byte follows each context of up to five bytes, over all training
text. At every context the number of different followers estimates the escape to the
next shorter context (method C), where the bytes that the longer context offers are excluded.

The counts grow with the corpus, so they are never gathered in one place. Documents are dealt into
batches; each batch sends its different contexts, with their counts, to the tasks that hold all
counts of contexts with the same last two bytes, and gets back the probability of each. Only the
counts of single bytes and of pairs of bytes, at most 65,536, go to every task.

A word-frequency score is returned beside it; each batch asks for the counts of its own words alike.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..jobs.common import read
from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import find_words, slices, texts_bytes

#: Ends a text; it never occurs in UTF-8.
END = 0xFF
#: Length of the longest context in bytes.
ORDER = 5
#: Groups of contexts, by their last two bytes, that are counted together.
BUCKETS = 256
#: Documents are dealt into batches of about this many bytes of text.
BATCH_BYTES = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _codes(column: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """A code for each byte and each end of the texts, made of the byte and its context, and the
    position of the first code of each text. A text starts in a context of ends."""
    data, offsets = texts_bytes(column)
    size = np.diff(offsets)
    inside = np.ones(len(data) + (order + 1) * len(size) + order, bool)
    begin = offsets[:-1] + (order + 1) * np.arange(len(size))
    for i in range(order):
        inside[begin + i] = False
    inside[begin + size + order] = False
    inside[len(inside) - order:] = False
    padded = np.full(len(inside), END, np.uint8)
    padded[inside] = LOWER[data]
    codes = np.zeros(len(inside) - order, np.uint64)
    for i in range(order + 1):
        codes <<= np.uint64(8)
        codes |= padded[i:i + len(codes)]
    inside[begin + size + order] = True
    return codes[inside[order:]], offsets[:-1] + np.arange(len(size))


def _tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed weights."""
    if weights is None:
        keys = np.sort(keys)
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        return keys[new], np.diff(np.append(new, len(keys)))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, weights, len(keys)).astype(np.int64)


def _chances(node: np.ndarray, n: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each node after the others. ``n`` are the training counts,
    0 for nodes that were never seen, and ``below`` the probabilities after the next shorter context."""
    of = np.unique(node >> np.uint64(8), return_inverse=True)[1]
    seen = n > 0
    total, kinds = np.bincount(of, n), np.bincount(of, seen)
    excluded = np.minimum(np.bincount(of, seen * 10.0 ** below), 1 - 1e-9)
    every = np.maximum(total + kinds, 1)
    escape = np.where(kinds > 0, np.log10(np.maximum(kinds, 1) / every / (1 - excluded)), 0.0)
    return np.where(seen, np.log10(np.maximum(n, 1) / every[of]), escape[of] + below)


def _pair_chances(docs: DataFrame) -> np.ndarray:
    """The log10 probability of each byte after each other byte, under the texts of ``docs``."""
    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(_codes(part.column("text"), 1)[0].astype(np.int64), minlength=1 << 16)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    counts = np.zeros(1 << 16)
    for row in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] = row.n
    single = _chances(np.arange(256, dtype=np.uint64), counts.reshape(256, 256).sum(0), np.full(256, -math.log10(256)))
    return _chances(np.arange(1 << 16, dtype=np.uint64), counts, np.tile(single, 256))


def _pack(values: np.ndarray) -> bytes:
    """Values as compressed bytes, those of equal weight together."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(zlib.decompress(packed), np.uint8)
    return data.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def context_chances(dealt: DataFrame) -> DataFrame:
    """``(batch, codes, chances)``: the log10 probability of every different code in each batch of
    ``dealt (batch, text, held_out)``, under a model of all texts that are not held out."""
    pairs = dealt.sparkSession.sparkContext.broadcast(_pair_chances(dealt.filter("not held_out")))

    def ask(part: pa.Table) -> pa.Table:
        found: dict[bool, list] = {True: [], False: []}
        for batch in part.to_batches():
            for held_out in found:
                own = batch.filter(pa.array(batch.column("held_out").to_numpy(zero_copy_only=False) == held_out))
                found[held_out] += [_codes(piece.column("text"))[0] for piece in slices(own)]
        asked, (trained, times) = (_tally(np.concatenate([np.zeros(0, np.uint64), *found[h]])) for h in (True, False))
        codes = np.union1d(asked[0], trained)
        n = np.zeros(len(codes), np.int64)
        n[np.searchsorted(codes, trained)] = times
        bucket = (_slot(codes >> np.uint64(8) & np.uint64(0xFFFF), BUCKETS)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        codes, n, (kinds, first) = codes[order], n[order], np.unique(bucket[order], return_index=True)
        cuts = list(zip(first, [*first[1:], len(codes)]))
        return pa.table({"bucket": pa.array(kinds.astype(np.int32)), "batch": pa.array([part.column("batch")[0].as_py()] * len(kinds), pa.int32()),
                         "codes": pa.array([_pack(np.diff(codes[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                         "n": pa.array([_pack(n[a:b]) for a, b in cuts], pa.binary())})

    def answer(part: pa.Table) -> pa.Table:
        codes_of = lambda packed: np.cumsum(_unpack(packed.as_py(), np.uint64), dtype=np.uint64)
        held, size = [], 0
        for packed, times in zip(part.column("codes"), part.column("n")):
            held.append((codes_of(packed), _unpack(times.as_py(), np.int64)))
            size += len(held[-1][0])
            if size > 1 << 22:
                held = [_tally(*(np.concatenate(c) for c in zip(*held)))]
                size = 0
        codes, n = _tally(*(np.concatenate(c) for c in zip(*held)))
        below, chance = np.arange(1 << 16, dtype=np.uint64), pairs.value
        for k in range(2, ORDER + 1):
            node, of = np.unique(codes & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            shorter = np.searchsorted(below, node & np.uint64((1 << 8 * k) - 1))
            below, chance = node, _chances(node, np.bincount(of, n), chance[shorter])
        chance = chance.astype(np.float32)
        return pa.table({"batch": part.column("batch"), "codes": part.column("codes"),
                         "chances": pa.array([_pack(chance[np.searchsorted(codes, codes_of(c))]) for c in part.column("codes")], pa.binary())})

    return (dealt.groupBy("batch").applyInArrow(ask, "bucket int, batch int, codes binary, n binary")
            .groupBy("bucket").applyInArrow(answer, "batch int, codes binary, chances binary"))


def _table(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The codes and chances that a batch got back, as an open-addressed hash table."""
    key = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(_unpack(c.as_py(), np.uint64), dtype=np.uint64) for c in answers.column("codes"))])
    value = np.concatenate([np.zeros(0, np.float32), *(_unpack(c.as_py(), np.float32) for c in answers.column("chances"))])
    size = 1 << max(4, (2 * len(key)).bit_length())
    slots, stored = np.full(size, 2**64 - 1, np.uint64), np.zeros(size, np.float32)
    at, left = _slot(key, size), np.arange(len(key))
    while len(left):
        free = left[slots[at[left]] == 2**64 - 1]
        slots[at[free]] = key[free]
        placed = slots[at[left]] == key[left]
        stored[at[left[placed]]] = value[left[placed]]
        left = left[~placed]
        at[left] = (at[left] + 1) % size
    return slots, stored


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def text_scores(column: pa.Array, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and log10 probability of each text, whose codes are all in the table."""
    slots, stored = table
    codes, first = _codes(column)
    at = _slot(codes, len(slots))
    left = np.flatnonzero(slots[at] != codes)
    while len(left):
        at[left] = (at[left] + 1) % len(slots)
        left = left[slots[at[left]] != codes[left]]
    return np.diff(np.append(first, len(codes))) - 1, np.add.reduceat(stored[at].astype(np.float64), first) if len(first) else np.zeros(0)


def _dealt(docs: DataFrame) -> DataFrame:
    """``docs (doc, text, held_out)`` in batches of about ``BATCH_BYTES``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("batch", F.pmod(F.xxhash64("doc", "text"), F.lit(size // BATCH_BYTES + 1)).cast("int")).repartition("batch")


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, score)``: the log10 probability of each text of ``docs``, its end
    included, under a model of the texts of ``training``. A-Z count as a-z. An empty text has the
    probability of an immediate end; an untrained model gives all bytes the same probability."""
    asked, known = (rows.documents(d, id_col, text_col).withColumn("held_out", F.lit(h)) for d, h in ((docs, True), (training, False)))
    dealt = _dealt(asked.union(known))

    def run(part: pa.Table, answers: pa.Table) -> pa.Table:
        table, out = _table(answers), []
        for batch in part.to_batches():
            for piece in slices(batch):
                out.append(pa.table([piece.column("doc"), *map(pa.array, text_scores(piece.column("text"), table))], ["doc", "n_bytes", "score"]))
        return pa.concat_tables(out or [pa.table({"doc": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})])

    return (dealt.filter("held_out").groupBy("batch").cogroup(context_chances(dealt).groupBy("batch"))
            .applyInArrow(run, "doc long, n_bytes long, score double").select(rows.outer_id(), "n_bytes", "score"))


def word_frequency_parts(docs: DataFrame) -> DataFrame:
    """Both scores of ``docs (doc, text, held_out)`` up to the corpus totals.

    Rows with a ``score`` are documents: ``n`` words, ``known`` of them in the training vocabulary,
    and ``logs``, the sum of log10(count + 1). The other rows add up to the training vocabulary:
    ``n`` running words and ``known`` different ones.

    A batch counts its own words. Only words that several batches have get their total from elsewhere.
    """
    dealt = _dealt(docs)
    everywhere = Window.partitionBy("word")
    counts = (dealt.mapInArrow(_batch_words, "batch int, word long, n long")
              .select("batch", "word", F.sum("n").over(everywhere).alias("count"),
                      (F.min("batch").over(everywhere) == F.col("batch")).alias("first"),
                      (F.min("batch").over(everywhere) < F.max("batch").over(everywhere)).alias("shared"))
              .filter("shared").drop("shared"))

    def run(part: pa.Table, answers: pa.Table) -> pa.Table:
        words_only = answers.column("codes").is_null()
        vocabulary, table = answers.filter(words_only), _table(answers.filter(pc.invert(words_only)))
        word, count = _word_tally(part)
        own = np.ones(len(word), bool)
        shared = np.searchsorted(word, vocabulary.column("word").to_numpy().view(np.uint64))
        count[shared], own[shared] = vocabulary.column("count").to_numpy(), vocabulary.column("first").to_numpy()
        own &= count > 0
        out = [pa.RecordBatch.from_pylist([{"n": int(count[own].sum()), "known": int(own.sum())}], PARTS)]
        for batch in part.to_batches():
            for piece in slices(batch):
                words = find_words(piece.column("text"))
                each = count[np.searchsorted(word, words.hash)] if len(word) else np.zeros(0, np.int64)
                upto = lambda v: np.concatenate([[0], np.cumsum(v)])
                known, logs = (np.diff(upto(v)[words.first]) for v in (each > 0, np.log10(each + 1.0)))
                out.append(pa.RecordBatch.from_arrays(
                    [piece.column("doc"), piece.column("held_out"), pa.array(np.diff(words.first)), pa.array(known.astype(np.int64)),
                     pa.array(logs), pa.array(text_scores(piece.column("text"), table)[1])], schema=PARTS))
        return pa.Table.from_batches(out, PARTS)

    answers = counts.unionByName(context_chances(dealt), allowMissingColumns=True)
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        run, "doc long, held_out boolean, n long, known long, logs double, score double")


PARTS = pa.schema({"doc": pa.int64(), "held_out": pa.bool_(), "n": pa.int64(), "known": pa.int64(), "logs": pa.float64(),
                   "score": pa.float64()})


def _word_tally(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different words of some documents, in order, and how often those in training have each."""
    found = [(np.zeros(0, np.uint64), np.zeros(0))]
    for batch in part.to_batches():
        for piece in slices(batch):
            words = find_words(piece.column("text"))
            trained = np.repeat(~piece.column("held_out").to_numpy(zero_copy_only=False), np.diff(words.first))
            found.append(_tally(words.hash, trained.astype(float)))
    return _tally(*(np.concatenate(c) for c in zip(*found)))


def _batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each batch of documents, with their training count."""
    held: dict[int, list] = {}
    for batch in batches:
        for part in slices(batch):
            words, group = find_words(part.column("text")), part.column("batch").to_numpy()
            trained = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(words.first))
            of = np.repeat(group, np.diff(words.first))
            for b in np.unique(group):
                mine = of == b
                held.setdefault(int(b), []).append(_tally(words.hash[mine], trained[mine].astype(float)))
    for b, found in held.items():
        words, counts = _tally(*(np.concatenate(c) for c in zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), b, np.int32)), pa.array(words.view(np.int64)), pa.array(counts)],
                                         ["batch", "word", "n"])


def score_with_frequencies(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    Documents that are not ``held_out`` (NULL: not) train both models. Tokens are the words of a
    text and its end. ``base_score`` sums log10((c + 1) / (N + V + 1)) over them, with the training
    count c of a token, N training tokens and V different ones; ``n_known`` counts tokens with c > 0.
    """
    docs = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(rows.NULL_ID)).alias("doc"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    parts = reliable_checkpoint(word_frequency_parts(docs))
    text, trained = F.col("score").isNotNull(), ~F.col("held_out")
    words, kinds, ends = parts.agg(F.sum(F.when(~text, F.col("n"))), F.sum(F.when(~text, F.col("known"))),
                                   F.count_if(text & trained)).first()
    tokens, kinds = (words or 0) + ends, (kinds or 0) + (ends > 0)
    base = F.col("logs") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + kinds + 1)
    return (parts.filter(text).withColumn("n_tokens", F.col("n") + 1)
            .select(rows.outer_id(), "held_out", "n_tokens", (F.col("known") + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its word-frequency score and its model score. Six sevenths of the
    documents, by a checksum of their id, train both; the others are held out."""
    docs = read(spark, data_dir, "documents")
    return score_with_frequencies(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
