"""Structured Streaming jobs: alerts, survey records and daily forest alert counts.

Rows are kept as they land, each micro-batch in a folder of its own that carries
the batch's number. A batch that is run again after a stop writes the same folder
anew, so nothing is lost or counted twice, and no stored row is ever rewritten.
Which row of an alert or record counts is decided when the rows are read, by the
same code as in the batch jobs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from terrafold.functions.jsontext import with_json_text_map
from terrafold.operators.records import quarantined
from terrafold.plans.alerts import conform_alerts, latest_alert_summary
from terrafold.plans.submissions import current_records
from terrafold.session import shared_dir


def _stream(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(os.path.join(base_dir, f"{table}.parquet")).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # the glob stands for the table's one file, or for the folder of its files
    return reader.parquet(os.path.join(base_dir, f"{table}.parque[t]"))


def _run(query: DataStreamWriter, root: str) -> None:
    """Process everything that has landed since the last run, then stop."""
    query.option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def store_batches(stream: DataFrame, root: str, after: Callable[[DataFrame], None] | None = None, mode: str = "append") -> DataFrame:
    """Store the rows of each new micro-batch and return all rows stored so far, with their ``batch_id``.

    ``after`` gets all rows stored so far once a batch is complete.
    """
    spark, rows = stream.sparkSession, os.path.join(root, "rows")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(rows, f"batch_id={batch_id}"))
        if after:
            after(spark.read.parquet(rows))

    _run(stream.writeStream.outputMode(mode).foreachBatch(store), root)
    return spark.read.parquet(rows)


def ingest_alert_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Take in new alert rows, refresh the latest statistics after each batch, and return the alerts table."""

    def refresh(rows: DataFrame) -> None:
        latest_alert_summary(conform_alerts(rows.drop("batch_id"))).write.mode("overwrite").parquet(os.path.join(root, "latest_stats"))

    return conform_alerts(store_batches(_stream(spark, base_dir, "change_alerts", max_files), root, refresh).drop("batch_id"))


def ingest_record_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Take in new survey rows; return one record per form and submission, and the rows whose payload can't be read.

    ``fields`` of a record holds every key its form has brought so far, as it came last.
    """
    rows = store_batches(_stream(spark, base_dir, "submissions", max_files), root).drop("batch_id")
    refused = quarantined(with_json_text_map(rows, "payload", "doc")).distinct()
    return current_records(rows).select("form_uid", "sub_id", F.col("doc").alias("fields")), refused


def streaming_daily_counts(alerts: DataFrame) -> DataFrame:
    """Distinct alerts per (territory, kind, day), however late an alert repeats.

    ``dropDuplicates`` keeps every alert key seen in the state store (no
    watermark: a repeat may arrive at any time), and the following aggregation
    emits the changed day totals of each batch.
    """
    keyed = alerts.where(F.col("alert_date").isNotNull() & (F.col("alert_date") != ""))
    distinct = keyed.dropDuplicates(["territory_id", "alert_kind", "latitude", "longitude", "alert_date"])
    return distinct.groupBy("territory_id", "alert_kind", F.to_date("alert_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total_alerts")
    )


def count_forest_alert_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Take in new forest alerts and return the count of each day; totals only grow, so the largest is the latest."""
    totals = store_batches(streaming_daily_counts(_stream(spark, base_dir, "forest_alerts", max_files)), root, mode="update")
    return totals.groupBy("territory_id", "alert_kind", "day").agg(F.max("total_alerts").alias("total_alerts"))


# ---------------------------------------------------------------- jobs over a folder of tables

def alert_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = ingest_alert_stream(spark, base_dir, shared_dir(spark, "alert-stream"))
    return loaded.select("_id", "alert_id", "territory_id", "count", "confidence", "source_file_name")


def submissions_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_record_stream(spark, base_dir, shared_dir(spark, "record-stream"))[0]


def streaming_daily_forest_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_forest_alert_stream(spark, base_dir, shared_dir(spark, "forest-count-stream"))
