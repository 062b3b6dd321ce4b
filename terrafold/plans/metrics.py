"""Platform metrics: warehouse and lake sizes, user activity and the daily snapshot row.

Each figure is a single-row aggregate. Counts of many tables are a union of
per-table counts (Parquet answers them from footers), and the snapshot
combines one-row results with scalar subqueries instead of joins.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.operators.stored import load_table
from terrafold.sources.tables import WAREHOUSE_TABLES, read_table

MIB = 1048576
FIELD_MEDIA_PREFIX = "datalake/field_media/"


def _mb(total_bytes: Column) -> Column:
    return F.bround(F.coalesce(total_bytes, F.lit(0)) / F.lit(MIB), 2).cast("decimal(18,2)")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row and column counts."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_totals(counts: DataFrame) -> DataFrame:
    """Tables and records overall, for names containing 'mapeo', and for alert tables."""
    name = F.lower(F.col("table_name"))
    is_mapeo = name.contains("mapeo")
    is_alerts = name.contains("alerts") & ~name.contains("metadata")
    return counts.groupBy().agg(
        F.count(F.lit(1)).cast("int").alias("tables_total"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("records_total"),
        F.count_if(is_mapeo).cast("int").alias("tables_mapeo"),
        F.coalesce(F.sum(F.when(is_mapeo, F.col("rows"))), F.lit(0)).cast("long").alias("records_mapeo"),
        F.count_if(is_alerts).cast("int").alias("tables_alerts"),
        F.coalesce(F.sum(F.when(is_alerts, F.col("rows"))), F.lit(0)).cast("long").alias("records_alerts"),
    )


def lake_usage(stored_files: DataFrame, media_prefix: str = FIELD_MEDIA_PREFIX) -> DataFrame:
    """File count and size in MiB of the lake, and of its field-app media folder."""
    lake = stored_files.where(F.col("store") == "lake").select("path", "length")
    media = F.col("path").startswith(media_prefix)
    return lake.groupBy().agg(
        F.count(F.lit(1)).alias("file_count"),
        _mb(F.sum("length")).alias("data_size_mb"),
        F.count_if(media).alias("field_media_files"),
        _mb(F.sum(F.when(media, F.col("length")))).alias("field_media_size_mb"),
    )


def user_counts(users: DataFrame, as_of: str) -> DataFrame:
    """Users, users seen in the 30 days up to ``as_of``, and total logins (missing is 0)."""
    now = F.lit(as_of).cast("timestamp")
    recent = (F.col("last_login") >= now - F.expr("INTERVAL 30 DAYS")) & (F.col("last_login") <= now)
    return users.groupBy().agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(recent).alias("users_signed_in_past_30_days"),
        F.coalesce(F.sum(F.coalesce("logins_count", F.lit(0))), F.lit(0)).cast("long").alias("logins"),
    )


def metrics_snapshot(spark: SparkSession, date: str, warehouse: DataFrame, lake: DataFrame, users: DataFrame,
                     presets: DataFrame) -> DataFrame:
    """One dated metrics row; each figure is a scalar subquery over its one-row source."""
    projects = presets.groupBy().agg(F.count_distinct("project_id").alias("n"))
    d = F.lit(date).cast("date")
    return spark.range(1).select(
        F.date_format(d, "yyyyMMdd").alias("_id"),
        d.alias("date"),
        projects.select("n").scalar().cast("int").alias("comapeo__project_count"),
        lake.select("field_media_size_mb").scalar().alias("comapeo__data_size_mb"),
        warehouse.select("tables_total").scalar().alias("warehouse__tables_total"),
        warehouse.select("records_total").scalar().alias("warehouse__records_total"),
        warehouse.select("tables_alerts").scalar().alias("warehouse__tables_alerts"),
        warehouse.select("records_alerts").scalar().alias("warehouse__records_alerts"),
        lake.select("file_count").scalar().alias("datalake__file_count"),
        lake.select("data_size_mb").scalar().alias("datalake__data_size_mb"),
        users.select("users").scalar().alias("users__users"),
        users.select("users_signed_in_past_30_days").scalar().alias("users__signed_in_30_days"),
        users.select("logins").scalar().alias("users__logins"),
    )


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns a CSV writer accepts: lists, maps and structs become compact JSON text."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as gzip CSV with a header (NULL as empty) and return the manifest.

    Each table is written by its own distributed job into ``<out_dir>/<name>/``;
    the manifest counts come from the same frames.
    """
    for name, df in tables.items():
        (
            csv_ready(df).write.mode("overwrite")
            .option("header", True).option("nullValue", "").option("emptyValue", "")
            .option("compression", "gzip").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out_dir, name))
        )
    manifest = table_counts(tables)
    manifest.write.mode("overwrite").json(os.path.join(out_dir, "_manifest"))
    return manifest


# ---------------------------------------------------------------- jobs over a folder of tables

AS_OF = "2024-12-31T00:00:00Z"
SNAPSHOT_DATE = "2024-12-31"


def _all_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in WAREHOUSE_TABLES}


def warehouse_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_totals(table_counts(_all_tables(spark, base_dir)))


def lake_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return lake_usage(read_table(spark, base_dir, "stored_files"))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_counts(read_table(spark, base_dir, "portal_users"), AS_OF)


def daily_metrics_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's figures, which also replace those stored for that day."""
    snapshot = metrics_snapshot(
        spark, SNAPSHOT_DATE,
        warehouse_totals(table_counts(_all_tables(spark, base_dir))),
        lake_usage(read_table(spark, base_dir, "stored_files")),
        user_counts(read_table(spark, base_dir, "portal_users"), AS_OF),
        read_table(spark, base_dir, "presets"),
    )
    return load_table(snapshot, base_dir, "daily_metrics")


def warehouse_bulk_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every table to gzip CSV under the shared checkpoint folder; return the manifest."""
    from terrafold.session import shared_dir

    return export_tables(_all_tables(spark, base_dir), shared_dir(spark, "warehouse-export"))
