"""A bitmap of hashes whose size has a fixed bound, to leave out rows before a join.

A hash that is in the table always passes.  Others pass by chance, more of them
as the table grows; the join that follows drops those, so results never depend
on the bitmap's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

#: 2**27 bits take 16 MB on the driver and in each Python worker, whatever the table's size.
LOG2_BITS = 27
#: A bitmap is halved while it keeps so many bits for each one that is set.
BITS_PER_HASH = 256


def build_bitmap(hashes: DataFrame, column: str, log2_bits: int = LOG2_BITS) -> np.ndarray:
    """The bitmap of a 64-bit column, set in groups of 64 bits by Spark."""
    bit = F.col(column).bitwiseAND((1 << log2_bits) - 1)
    rows = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(bit, 6).cast("int").alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (log2_bits - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    n = int(np.bitwise_count(rows["bits"].to_numpy().view(np.uint64)).sum())
    while len(bitmap) > 1 and len(bitmap) * 32 >= n * BITS_PER_HASH:
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where the table may hold the hash."""
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def split_by_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose id may be in ``ids``, and rows whose id is not.

    Only the first part then needs a join with ``ids``, so the texts of the others
    are not shuffled.  Rows without an id are in the second part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_bitmap(ids.select(F.col(id_column).cast("long")), id_column))

    @F.arrow_udf("boolean")
    def listed(column: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(shared.value, column.to_numpy().view(np.uint64)))

    may_be = F.col(id_column).isNotNull() & listed(F.coalesce(F.col(id_column).cast("long"), F.lit(0)))
    return docs.where(may_be), docs.where(~may_be)
