"""The alert flow: load changed files, refresh statistics, queue records to post and messages to send.

Loads go into stored tables and both outboxes remember what they hold, so a run
on input that was taken in before queues nothing. The files of a run count as
taken in only at its end; a run that stops is made up for by the next one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.operators.stored import load_table, queue_new, replace_table, stored, warehouse_of, written
from terrafold.plans.alerts import (
    MESSAGE_KEY,
    PAYLOAD_KEY,
    alert_payload_rows,
    changed_files,
    choose_latest,
    conform_history,
    finish_alert_load,
    latest_alert_summary,
    latest_history_summary,
    load_changed_alerts,
    missing_previews,
    notification_rows,
    payload_rejects,
    sync_selection,
)
from terrafold.sources.tables import read_table


def run_alert_flow(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31", lookback_months: int = 3) -> DataFrame:
    """Run every stage; return what this run did per territory, with the territory's latest statistics."""
    warehouse = warehouse_of(spark, base_dir)
    files = read_table(spark, base_dir, "stored_files")
    to_sync = written(sync_selection(files, as_of, lookback_months).join(changed_files(files).select("path", "reason"), "path"), "files-to-sync")
    replace_table(missing_previews(files), f"{warehouse}.previews_to_make")

    landed_history = read_table(spark, base_dir, "alert_history")
    history = load_table(conform_history(landed_history, as_of, None), base_dir, "alert_history")
    changed, digests = load_changed_alerts(spark, base_dir)
    all_alerts = stored(spark, f"{warehouse}.alerts")
    stats = replace_table(choose_latest(latest_history_summary(landed_history), latest_alert_summary(all_alerts)), f"{warehouse}.latest_stats")

    payloads = alert_payload_rows(changed, read_table(spark, base_dir, "posted_alerts"))
    payloads = queue_new(payloads.join(payload_rejects(payloads).select("source_id"), "source_id", "left_anti"), base_dir, "alert_outbox", PAYLOAD_KEY)
    messages = queue_new(notification_rows(changed, stats, read_table(spark, base_dir, "territories")), base_dir, "notification_outbox", MESSAGE_KEY)
    finish_alert_load(digests, base_dir)

    of_alert = changed.select(F.col("alert_id").alias("source_id"), "territory_id")
    counted = {
        "files_to_sync": to_sync, "alerts_loaded": changed, "history_rows": history,
        "messages_queued": messages, "payloads_queued": payloads.join(of_alert, "source_id"),
    }
    parts = [df.select("territory_id", *((F.lit(int(name == own))).alias(name) for name in counted)) for own, df in counted.items()]
    done = functools.reduce(DataFrame.unionByName, parts).groupBy("territory_id").agg(*(F.sum(name).alias(name) for name in counted))
    latest = stats.select("territory_id", F.col("date").alias("latest_date"), F.col("origin").alias("latest_origin"))
    return latest.join(done, "territory_id", "full").select(
        "territory_id", "latest_date", "latest_origin", *(F.coalesce(name, F.lit(0)).alias(name) for name in counted)
    )


def alerts_download_post_notify(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_alert_flow(spark, base_dir)
