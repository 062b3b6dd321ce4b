"""Find which of very many hashes occur often, and test hashes against them in little memory.

Tasks deal their hashes to partitions in packed rows: the leading bits name the
partition, the last 32 stand for the hash there. What partitions find goes into
one bit table that every task gets. Hashes that look alike can only add to what
the table lets through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafold.llm.words import mixed

PACKED = "part int, mass long, keys binary, counts binary"
#: Bits of the table for each hash in it, and in all at most (64 MB).
BITS, MOST_BITS = 32, 1 << 29


def partitions_for(text_bytes: int, partition_bytes: int, least: int = 256) -> int:
    return 1 << (max(least, text_bytes // partition_bytes) - 1).bit_length()


def _shift(partitions: int) -> np.uint64:
    return np.uint64(65 - partitions.bit_length())


def packed(hashes: np.ndarray, partitions: int, most: int = (1 << 32) - 1) -> pa.RecordBatch:
    """One row per partition with its different hashes and how often each occurs, ``most`` at most."""
    hashes = np.sort(hashes)
    firsts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)))
    counts = np.minimum(np.diff(firsts, append=len(hashes)), most)
    hashes = hashes[firsts]
    part, cuts = np.unique(hashes >> _shift(partitions), return_index=True)
    keys, counts = np.split(hashes.astype(np.uint32), cuts[1:]), np.split(counts.astype(np.uint32), cuts[1:])
    columns = [part.astype(np.int32), [int(n.sum()) for n in counts], [k.tobytes() for k in keys], [n.tobytes() for n in counts]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "mass", "keys", "counts"])


def places(part: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Where hashes stand in the bit table."""
    return mixed((np.uint64(part) << np.uint64(32)) | keys.astype(np.uint32).astype(np.uint64))


class HashFilter:
    """Whether hashes may be among those that were found; never denies one that is."""

    def __init__(self, bits: Broadcast, partitions: int):
        self.bits, self.partitions = bits, partitions

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at, bits = mixed((hashes >> _shift(self.partitions) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))), self.bits.value
        found = np.ones(len(hashes), bool)
        for spot in (at, at >> np.uint64(32)):
            spot = spot & np.uint64(8 * len(bits) - 1)
            found &= (bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def hash_filter(found: DataFrame, partitions: int) -> HashFilter:
    """Gather the ``place`` of every hash into one bit table of bounded size."""
    size = min(MOST_BITS, 1 << (max(1 << 16, BITS * found.count()) - 1).bit_length())
    spots = found.select(F.explode(F.array(*(place.bitwiseAND(size - 1) for place in (F.col("place"), F.shiftrightunsigned("place", 32))))).alias("spot"))
    bits = np.zeros((size >> 15, 4_096), np.uint8)
    at = F.col("spot") + 1  # the bitmap functions number positions from 1, and buckets of 32,768 too
    for row in spots.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return HashFilter(found.sparkSession.sparkContext.broadcast(bits.reshape(-1)), partitions)
