"""Bit maps of key fingerprints: a broadcast of fixed size that lets a scan skip most rows.

A set bit means that a key may be present, so a map never loses a row. The more keys share
the map, the more rows pass it in vain; the joins behind it decide.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map: 16 MB, whatever the number of keys.
BITS = 1 << 27


def key_map(keys: DataFrame, fingerprint: Column) -> Broadcast:
    """The map of all ``fingerprint`` values of ``keys``, which are well-mixed 64-bit numbers."""
    bit = fingerprint.bitwiseAND(F.lit(BITS - 1)) + 1
    parts = (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("at"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    packed = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        packed[row["at"] - 1] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(zlib.compress(packed.tobytes(), 1))


_opened: list = [None, None]


def may_hold(shared: Broadcast, fingerprints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be among the keys of the map."""
    packed = shared.value
    if _opened[0] is not packed:
        _opened[:] = packed, np.frombuffer(zlib.decompress(packed), np.uint8)
    bit = fingerprints.view(np.int64) & (BITS - 1)
    return (_opened[1][bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
