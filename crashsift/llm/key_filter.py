"""A bit map of keys, to pass over most rows without a partner before they are moved."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of every map: its size is fixed, so it can be sent to all tasks. A fuller map lets more
#: rows through, which costs time but changes no result.
MAP_BITS = 1 << 27
_GROUP = 1 << 15


def key_slot(key: str):
    """The bit of a key."""
    return F.pmod(F.xxhash64(key), F.lit(MAP_BITS))


class KeyMap:
    """The keys of a column, with false positives."""

    def __init__(self, keys: DataFrame, column: str, hashed: bool = False):
        """hashed: the column holds bits already."""
        slot = (F.col(column) if hashed else key_slot(column)) + 1
        found = keys.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.groups = np.full(MAP_BITS // _GROUP, -1, np.int32)
        self.groups[[r["at"] - 1 for r in found]] = np.arange(len(found))
        self.bits = np.frombuffer(b"".join(r.bits for r in found) or bytes(_GROUP // 8), np.uint8).reshape(-1, _GROUP // 8)

    def has(self, slots: np.ndarray) -> np.ndarray:
        group, bit = self.groups[slots // _GROUP], slots % _GROUP
        return (group >= 0) & ((self.bits[group, bit // 8] >> (bit % 8).astype(np.uint8)) & 1).astype(bool)
