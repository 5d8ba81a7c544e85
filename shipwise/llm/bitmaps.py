"""Bitmaps of fixed size that tell which keys of a table can be left out early.

A set bit may belong to another key, so a bitmap only saves rows: what it lets through has to
be counted exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.rolling import mixed

#: Bits of a bitmap (8 MB).
MAP_BITS = 1 << 26


def bit_of(key: np.ndarray) -> np.ndarray:
    """The bit of every 64-bit key."""
    return (mixed(key) % np.uint64(MAP_BITS)).astype(np.int64)


def bitmap_of(rows: DataFrame, key: Callable[..., np.ndarray]) -> np.ndarray:
    """A bitmap with the bits of all rows set, 8 MB however many there are.

    `key` makes one unsigned 64-bit key per row from the columns of `rows`, all of them long.
    """
    def bits(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            bit = bit_of(key(*(column.to_numpy().view(np.uint64) for column in batch.columns)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bit >> 6), pa.array((np.uint64(1) << (bit & 63).astype(np.uint64)).view(np.int64))],
                ["word", "bits"])

    found = rows.mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 64, np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint8)


def may_hold(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the bit of every key is set."""
    bit = bit_of(key)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
