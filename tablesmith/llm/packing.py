"""Packing of tokenised documents into training sequences of a fixed length.

Each task packs its own documents in blocks, so texts are tokenised once and nothing is
shuffled. Whole windows are cut off long documents first. The rest of each document is a piece shorter than a
window, and a block's pieces form a histogram of lengths. Shallow combinations of two or three lengths that fill a
window exactly are listed, non-negative least squares finds how often to repeat each so that together
they use up the histogram, and the rounded counts are carried out. What is left is packed
greedily, the largest piece first; only there a piece is cut, to close the gap of a sequence.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from . import rows

WINDOW = 2048
#: Ends each document.
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Ids that a task holds while it packs: 32 MB of them.
BLOCK_IDS = 1 << 23
#: Combinations of three lengths listed for each shortest length, and rounds of the least-squares solver.
TRIPLES, SWEEPS = 12, 12
#: Words whose ids a worker remembers, and their greatest length.
KNOWN_WORDS, KNOWN_CHARS = 1 << 20, 40


class WordIds(dict):
    """The ids of each word between blanks, as 32-bit numbers; found once and then looked up.

    The tokenizer never joins characters across white space, nor a letter with the punctuation after it, and
    ignores the case of letters. So a text's ids are those of its words in a row."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".,;:!?)" and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word != word.lower() and "<|" not in word:
            ids = self[word.lower()]
        else:
            ids = array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def fillings(lengths: np.ndarray, window: int, triples: int = TRIPLES) -> list[tuple[int, ...]]:
    """Combinations of two or three of the given lengths that fill a window exactly: all pairs, and for
    each shortest length up to ``triples`` triples spread over the possible second lengths."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    out = [(int(a), int(window - a)) for a in lengths if 2 * a <= window and there[window - a]]
    for a in lengths[3 * lengths <= window]:
        second = lengths[(lengths >= a) & (2 * lengths <= window - a)]
        second = second[there[window - a - second]]
        picked = second[np.unique(np.linspace(0, len(second) - 1, min(triples, len(second))).astype(int))] if len(second) else second
        out += [(int(a), int(b), int(window - a - b)) for b in picked]
    return out


def repeats(pieces: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each filling, for a histogram of piece lengths. Non-negative least squares by coordinate
    descent brings the lengths used close to the histogram; rounded counts never use more pieces than there are."""
    patterns = fillings(np.array(sorted(pieces), np.int64), window)
    left = [0.0] * (window + 1)
    for length, count in pieces.items():
        left[length] = float(count)
    weights = [tuple(Counter(p).items()) for p in patterns]
    norms = [sum(m * m for _, m in w) for w in weights]
    times = [0.0] * len(patterns)
    for _ in range(SWEEPS):
        for j, w in enumerate(weights):
            step = max(sum(m * left[a] for a, m in w) / norms[j], -times[j])
            if step:
                times[j] += step
                for a, m in w:
                    left[a] -= m * step
    free, out = dict(pieces), []
    for j in sorted(range(len(patterns)), key=lambda j: -times[j]):
        n = min(round(times[j]), *(free[a] // m for a, m in weights[j]))
        if n > 0:
            out.append((patterns[j], n))
            for a, m in weights[j]:
                free[a] -= m * n
    return out


Piece = tuple[int, int, int]  # length, number of the document in its block, ids before the piece


def pack_pieces(pieces: list[Piece], window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of pieces shorter than a window, and the pieces left over, which together do not fill one."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece[0]].append(piece)
    full = [[by_length[a].pop() for a in pattern]
            for pattern, times in repeats({a: len(p) for a, p in by_length.items()}, window) for _ in range(times)]
    rest = sorted(piece for group in by_length.values() for piece in group)
    total = sum(piece[0] for piece in rest)
    while total >= window:
        sequence, gap = [], window
        while gap:
            at = bisect_right(rest, (gap + 1,))  # pieces before ``at`` fit
            if at:
                sequence.append(rest.pop(at - 1))
            else:
                length, doc, start = rest.pop(0)
                sequence.append((gap, doc, start))
                insort(rest, (length - gap, doc, start + gap))
            gap -= sequence[-1][0]
        full.append(sequence)
        total -= window
    return full, rest


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces of a task as sequences whose lengths are powers of two, which need no padding."""
    total, out = sum(piece[0] for piece in pieces), []
    pieces = sorted(pieces)
    for bit in reversed(range(total.bit_length())):
        gap = total & 1 << bit
        sequence = []
        while gap:
            length, doc, start = pieces.pop()
            sequence.append((min(length, gap), doc, start))
            if length > gap:
                pieces.append((length - gap, doc, start + gap))
            gap -= sequence[-1][0]
        if sequence:
            out.append(sequence)
    return out


SCHEMA = "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _packed(batches: Iterator[pa.RecordBatch], path: str, window: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    word_ids = _word_ids(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY) if path is None else path)
    end = array("i", [END_ID]).tobytes()
    sequence_id = TaskContext.get().partitionId() << 32
    docs: list[tuple[int, int, int, bytes]] = []  # id, ids in all, ids before those kept here, and these
    loose: list[Piece] = []
    out: list[tuple] = []
    held = emitted = 0

    def emit(sequence: list[Piece]) -> None:
        nonlocal sequence_id, emitted
        offset = 0
        for length, i, start in sequence:
            doc, size, before, ids = docs[i]
            out.append((doc, start, length, ids[4 * (start - before):4 * (start - before + length)], size, sequence_id, offset))
            offset += length
        sequence_id += 1
        emitted += offset

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal emitted
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [x.split()[0] for x in SCHEMA.split(", ")])
            out.clear()
            emitted = 0

    for batch in batches:
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
            ids = word_ids.of(text.as_py()) + end
            size = len(ids) // 4
            whole = size - size % window
            docs.append((doc, size, 0, ids))
            for start in range(0, whole, window):
                emit([(window, len(docs) - 1, start)])
                if emitted >= block_ids // 8:
                    yield from flush()
            docs[-1] = (doc, size, whole, ids[4 * whole:])
            if size > whole:
                loose.append((size - whole, len(docs) - 1, whole))
                held += size - whole
            if held >= block_ids:
                full, loose = pack_pieces(loose, window)
                for sequence in full:
                    emit(sequence)
                    if emitted >= block_ids // 8:
                        yield from flush()
                docs, loose = [docs[i] for _, i, _ in loose], [(length, k, start) for k, (length, _, start) in enumerate(loose)]
                held = sum(piece[0] for piece in loose)
    full, loose = pack_pieces(loose, window)
    for sequence in full + powers_of_two(loose):
        emit(sequence)
        if emitted >= block_ids // 8:
            yield from flush()
    yield from flush()


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, block_ids: int = BLOCK_IDS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as pieces of training sequences of at most ``window`` ids.

    A document is the ids of its text and ``END_ID``; an empty or NULL text is that id alone. Each id lies in exactly one
    piece: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``, with ``start`` ids of the document before it,
    ``offset`` ids of the sequence before it, and the ids as little-endian 32-bit numbers. All sequences are full, except for
    at most ``log2(window)`` at the end of each task, whose lengths are powers of two.

    ``tokenizer`` is the path of the vocabulary on every executor; by default ``VOCABULARY`` in the folder
    that ``TOKENIZER_DIR`` names there.
    """
    packed = rows.documents(docs, id_col, text_col).mapInArrow(lambda batches: _packed(batches, tokenizer, window, block_ids), SCHEMA)
    return packed.select(rows.outer_id(), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids."""
    return (pack(read(spark, data_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
