"""Landed warehouse tables, one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = (
    "territories",
    "forms",
    "presets",
    "submissions",
    "observations",
    "change_alerts",
    "alert_history",
    "forest_alerts",
    "patrol_files",
    "stored_files",
    "posted_alerts",
    "portal_users",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
