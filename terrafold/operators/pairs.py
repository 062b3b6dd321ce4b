"""Pairing every row of a large frame with every row of a small one, without a cross join.

Used where the result is by definition "each X for each Y" (for example each
undelivered alert for each field project). The small side is spread over
``n`` chunks by hash and the large side is replicated once per chunk, so the
product is an ordinary equi-join whose work divides evenly over ``n`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_with_all(large: DataFrame, small: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every (large row, small row) combination as one frame of both columns."""
    spark = large.sparkSession
    if chunks is None:
        # one chunk per small-side row up to the shuffle width: a few projects replicate each alert a few times
        width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        chunks = min(width, small.count())
    chunks = max(1, chunks)
    tagged_small = small.withColumn("_chunk", F.pmod(F.xxhash64(*small.columns), F.lit(chunks)).cast("int"))
    replicated = large.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    return replicated.join(tagged_small, "_chunk").drop("_chunk")
