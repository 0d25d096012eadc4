"""Bitmaps of hashed keys, which tell rows apart without shuffling them.

Texts are long and their keys short. A bitmap of fixed size says which slots
hold the keys in question, and every task reads it beside the texts; only rows
that it leaves in doubt have to meet the keys themselves in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slots as a power of two: 4 MB a bitmap, whatever the number of keys.
SLOT_BITS = 25
# Bits in one result of Spark's bitmap aggregate.
_BLOCK_BITS = 15


def key_slot(*key: str) -> Column:
    """Slot of a row's key; equal keys share one, and so may different ones."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - SLOT_BITS)


def _bitmap(slots: DataFrame) -> np.ndarray:
    """Bits of all slots; those in the column ``slot`` are set."""
    place = F.col("slot").bitwiseAND((1 << _BLOCK_BITS) - 1)
    found = (slots.groupBy(F.shiftright("slot", _BLOCK_BITS).alias("block"))
             .agg(F.bitmap_construct_agg(place).alias("bits")))
    bits = np.zeros((1 << (SLOT_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in found.collect():  # one row per block
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def marked(slots: DataFrame, *key: str) -> Column:
    """Whether the slot of a row's key is among ``slots``, a table whose column
    ``slot`` comes from :func:`key_slot`. True for every equal key, and for a
    few others that share a slot with one."""
    bitmap = slots.sparkSession.sparkContext.broadcast(_bitmap(slots))

    def look_up(wanted: pa.Array) -> pa.Array:
        at = wanted.to_numpy(zero_copy_only=False)
        return pa.array((bitmap.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    look_up.__annotations__ = {"wanted": pa.Array, "return": pa.Array}
    return F.arrow_udf(look_up, "boolean")(key_slot(*key))
