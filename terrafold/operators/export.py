"""File exports: GeoJSON FeatureCollections and line-delimited text, split into bounded files per group.

A group (territory, project, form) may hold a large share of all rows, so no
writer puts a whole group in one task: rows are spread over hash chunks of at
most ``rows_per_file`` and each chunk becomes one file that is valid on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _chunks(df: DataFrame, group: str, key: str, rows_per_file: int) -> DataFrame:
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(sizes, group).withColumn(
        "chunk", F.pmod(F.xxhash64(key), F.ceil(F.col("_n") / F.lit(rows_per_file)).cast("long")).cast("int")
    ).drop("_n")


def write_feature_collections(features: DataFrame, out_dir: str, group: str = "territory_id", key: str = "_id",
                              feature: str = "feature", rows_per_file: int = 20_000) -> None:
    """One FeatureCollection file per (group, chunk) under ``<out_dir>/<group>=<value>/chunk=<n>/``.

    Groups with no rows write nothing. Each chunk is built by one task from at
    most ``rows_per_file`` features.
    """
    chunked = _chunks(features.select(group, key, feature), group, key, rows_per_file)
    docs = chunked.groupBy(group, "chunk").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct(key, feature))).getField(feature), ",").alias("_body")
    )
    (
        docs.select(group, "chunk", F.concat(F.lit('{"type":"FeatureCollection","features":['), F.col("_body"), F.lit("]}")).alias("value"))
        .write.mode("overwrite").partitionBy(group, "chunk").text(out_dir)
    )


def write_lines(rows: DataFrame, out_dir: str, group: str, text: str) -> None:
    """Line-delimited text (for example GeoJSON features) under ``<out_dir>/<group>=<value>/``, UTF-8."""
    rows.select(group, F.col(text).alias("value")).write.mode("overwrite").partitionBy(group).text(out_dir)
