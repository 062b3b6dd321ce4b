"""Acoustic monitoring bundles: CSV tables routed by name, keyed, with site points.

A bundle is a folder of five CSV tables. Each file goes to the first table
whose name its path contains, in the order below; a bundle missing a table
or holding one twice is refused whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.sources.geo import points_from_columns
from terrafold.sources.tabular import read_delimited

# Table names in routing order ("human_readable_labels" must be tested before "labels").
TABLES = ["deployments", "human_readable_labels", "labels", "sites", "sound_file_summary"]


def route(paths: DataFrame) -> DataFrame:
    """``source_file`` to (bundle, table) by the first table name in its file name, or in a ``table=`` folder around it."""
    name = F.lower(F.regexp_extract("source_file", r"(?:/table=[^/]*)?/?[^/]*$", 0))
    table = None
    for t in TABLES:
        table = F.when(name.contains(t), F.lit(t)) if table is None else table.when(name.contains(t), F.lit(t))
    parent = F.regexp_replace("source_file", r"/[^/]*$", "")
    bundle = F.regexp_replace(parent, r"/table=[^/]*$", "")
    return paths.select("source_file", bundle.alias("bundle"), table.alias("table"))


def load_bundles(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = read_delimited(spark, folder)
    files = route(records.select("source_file").distinct())
    counts = files.groupBy("bundle").agg(
        F.count_distinct("table").alias("tables"), F.count(F.lit(1)).alias("files"), F.count_if(F.col("table").isNull()).alias("unknown")
    )
    good = counts.where((F.col("tables") == len(TABLES)) & (F.col("files") == len(TABLES)) & (F.col("unknown") == 0)).select("bundle")
    routed = records.join(files, "source_file").join(good, "bundle", "left_semi")
    f = F.col("fields")
    _id = (
        F.when(F.col("table") == "sites", F.trim(F.element_at(f, F.lit("site_id"))))
        .when(F.col("table").isin("deployments", "sound_file_summary"), F.trim(F.element_at(f, F.lit("deployment_id"))))
        .otherwise((F.col("ordinal") - 1).cast("string"))
    )
    keyed = routed.select("bundle", "table", "source_file", "ordinal", _id.alias("_id"), "fields")
    sites = points_from_columns(keyed.where(F.col("table") == "sites"), "longitude", "latitude")
    others = keyed.where(F.col("table") != "sites").select(
        "*", F.lit(None).cast("string").alias("g__type"), F.lit(None).cast("string").alias("g__coordinates")
    )
    return sites.unionByName(others)
