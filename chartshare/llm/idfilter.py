"""A fixed-size filter over ids: which rows of a large table can a later join need?

Moving all texts through a shuffle to join them with a small share of ids costs more
than reading them twice.  The filter is a bit array of fixed size, built by Spark from
all ids and handed to the second scan.  Ids that were put in always pass; a few others
pass too, so the join that follows still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**26 bits are 8 MB.  More ids than bits let more rows through, but lose none.
BITS = 26
_BLOCK_BITS = 1 << 17


def spot_of(column: str, bits: int = BITS) -> Column:
    """The bit that an id sets."""
    return F.shiftrightunsigned(F.xxhash64(F.col(column).cast("long")), 64 - bits)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of one partition's spots, in blocks that no other partition has."""
    spots = np.unique(np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)]))
    edges = np.searchsorted(spots, np.arange(0, (spots[-1] if len(spots) else 0) + _BLOCK_BITS + 1, _BLOCK_BITS))
    for block in np.flatnonzero(np.diff(edges)):
        bits = np.zeros(_BLOCK_BITS, dtype=bool)
        bits[spots[edges[block] : edges[block + 1]] - block * _BLOCK_BITS] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed], pa.binary())], names=["block", "bits"])


def id_filter(ids: DataFrame, spot: Column, bits: int = BITS) -> np.ndarray:
    """The bit array of all spots, in bytes; ``2**(bits - 3)`` bytes at most are gathered.

    ``spot`` is a number below ``2**bits``: ``spot_of`` an id, or the top bits of a hash.
    """
    spots = ids.select(spot.cast("long").alias("spot")).distinct()
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = spots.repartition(parts, F.expr(f"spot div {_BLOCK_BITS}")).mapInArrow(_blocks, "block long, bits binary")
    out = np.zeros(1 << (bits - 3), dtype=np.uint8)
    size = _BLOCK_BITS // 8
    for batch in blocks.toArrow().to_batches():
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            out[block * size : (block + 1) * size] = np.frombuffer(part.as_buffer(), dtype=np.uint8)
    return out


def may_hold(filter_bytes: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Whether something with these spots may have been put in."""
    return (filter_bytes[spots >> 3] >> (spots & 7).astype(np.uint8) & np.uint8(1)).astype(bool)
