"""Words and n-grams of Arrow text batches as NumPy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes of a given class, and its
fingerprint is a polynomial over its bytes modulo 2**64. Prefix sums give the
fingerprint of every word, or of every window of bytes or words, in a few vector
operations, with no Python code per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Texts are processed in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 18


def byte_class(exclude) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(bytes(exclude), np.uint8)] = False
    return inside


NOT_SPACE = byte_class(SPACES)
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class([b for b in range(128) if not chr(b).isalnum()])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number and of its inverse modulo 2**64."""
    if seed not in _known_powers or len(_known_powers[seed][0]) < size:
        base = 2 * int(mix(np.array([seed + 1], np.uint64))[0] >> np.uint64(2)) + 1
        powers = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
        for p in powers:
            p[0] = 1
            np.cumprod(p, out=p)
        _known_powers[seed] = powers[0], powers[1]
    return _known_powers[seed]


@lru_cache(maxsize=32)
def _byte_values(seed: int, lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    return values


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for each pair of bounds."""
    power, inverse = _powers(1 << int(len(values)).bit_length(), seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a slice of documents. ``first[i]:first[i + 1]`` are the words of document i;
    ``start`` and ``end`` are byte positions in ``data``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def texts_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text plus the final end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = column.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data, offsets - (offsets[0] if len(offsets) else 0)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows into pieces of about ``size`` bytes of text."""
    if batch.num_rows:
        _, offsets = texts_bytes(batch.column(column))
        piece = offsets[:-1] // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def find_words(column: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = True, seed: int = 0) -> Words:
    """The words of each text: maximal runs of the byte class ``inside``. ``lower`` makes the
    fingerprints ignore the case of A-Z."""
    data, offsets = texts_bytes(column)
    member = np.zeros(len(data) + 2, bool)
    member[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(member[1:] & (~member[:-1] | edge))
    end = np.flatnonzero(member[:-1] & (~member[1:] | edge))
    hashes = spans_hash(_byte_values(seed, lower)[data], start, end, seed)
    return Words(np.searchsorted(start, offsets), start, end, hashes, data)


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first item of every window of ``length`` items inside one document, and
    the number of the document."""
    sizes = np.diff(first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(first[0], first[-1]) if len(first) else np.zeros(0, np.int64)
    whole = at + length <= first[1:][doc] if len(sizes) else np.zeros(0, bool)
    return at[whole], doc[whole]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each of ``size`` positions that lies in any of the spans."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def text_shingles(words: Words, length: int) -> list[np.ndarray]:
    """The sorted different fingerprints of all runs of ``length`` words of each text. A text of
    fewer words is one run; a text without words has none."""
    size = np.diff(words.first)
    runs = np.maximum(size - length + 1, np.minimum(size, 1))
    ends = np.cumsum(runs)
    start = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.first[:-1] - ends + runs, runs)
    values = spans_hash(words.hash, start, np.minimum(start + length, np.repeat(words.first[1:], runs)), seed=1)
    return [np.unique(values[end - n:end]) for end, n in zip(ends, runs)]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal whole-number keys, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            if held and held[-1].column(key)[0].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            for a, b in zip(cuts, cuts[1:-1]):
                yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
                held = []
            held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
