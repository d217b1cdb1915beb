"""A small filter that tells tasks which 64-bit ids are worth a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 4 MiB at most, however many ids there are.
FILTER_BITS = 1 << 25


class Filter:
    """Tells which ids may be in a table: always those that are, and few others while the table is small."""

    def __init__(self, ids: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1  # these functions count from 1
        parts = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        packed = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
        for r in parts.collect():
            packed[r.part - 1] = np.frombuffer(r.bits, np.uint8)
        self.packed, self.mask = packed.ravel(), np.uint64(FILTER_BITS - 1)

    def holds(self, ids: np.ndarray) -> np.ndarray:
        bit = ids & self.mask
        return (self.packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def column(self, name: str) -> Column:
        """A condition that holds for every row whose ``name`` is in the table."""

        @F.arrow_udf("boolean")
        def held(ids: pa.Array) -> pa.Array:
            return pa.array(self.holds(ids.to_numpy(zero_copy_only=False).view(np.uint64)))

        return held(name)
