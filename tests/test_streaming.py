"""Streams equal their batch jobs whatever the batch split, with a stop, restart and a replayed file."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from terrafold.plans.alerts import conform_alerts
from terrafold.plans.submissions import current_records
from terrafold.streaming import ingest


def _split(spark, src_dir, table, out_dir, parts, order):
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    target = os.path.join(out_dir, f"{table}.parquet")
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)
    return target, sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


def _hide_and_restore(folder, names):
    """Move files aside so a first run sees only part of the input; returns a function that brings them back."""
    hidden = os.path.join(os.path.dirname(folder), "_later")
    os.makedirs(hidden, exist_ok=True)
    for n in names:
        os.rename(os.path.join(folder, n), os.path.join(hidden, n))

    def restore():
        for n in names:
            os.rename(os.path.join(hidden, n), os.path.join(folder, n))
    return restore


def _replay(folder, name):
    data = open(os.path.join(folder, name), "rb").read()
    with open(os.path.join(folder, "zz-replayed-" + name), "wb") as fh:
        fh.write(data)


def _same(a, b, cols):
    got = oracle.rows_of_spark(a, cols)
    want = oracle.rows_of_spark(b, cols)
    assert oracle.diff(got, want)[2:] == (0, 0)


@pytest.mark.parametrize("source", ["odd", "sf0.01"])
def test_alert_stream_restart_and_replay(spark, scratch_dir, source):
    src = os.path.join(os.environ["TEST_DATA_DIR"], source)
    folder, files = _split(spark, src, "change_alerts", scratch_dir, 3, ["alert_id", "source_file", "count"])
    restore = _hide_and_restore(folder, files[1:])
    root = os.path.join(scratch_dir, "state")
    ingest.ingest_alert_stream(spark, scratch_dir, root, max_files=1)
    restore()
    _replay(folder, files[0])
    loaded = ingest.ingest_alert_stream(spark, scratch_dir, root, max_files=1)
    cols = ["_id", "alert_id", "territory_id", "count", "confidence", "source_file_name", "day_detec"]
    _same(loaded, conform_alerts(spark.read.parquet(os.path.join(src, "change_alerts.parquet"))), cols)


def test_record_stream_restart_and_replay(spark, scratch_dir, odd_dir):
    folder, files = _split(spark, odd_dir, "submissions", scratch_dir, 3, ["sub_id", "page_file", "ordinal"])
    # a made-up page row whose payload was cut off in transit
    truncated = spark.read.parquet(os.path.join(folder, files[0])).limit(1).withColumn("payload", F.lit('{"_id": 1, "na'))
    truncated.coalesce(1).write.mode("append").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    restore = _hide_and_restore(folder, files[2:])
    root = os.path.join(scratch_dir, "state")
    ingest.ingest_record_stream(spark, scratch_dir, root, max_files=1)
    restore()
    _replay(folder, files[1])
    got, refused = ingest.ingest_record_stream(spark, scratch_dir, root, max_files=1)
    want = current_records(spark.read.parquet(os.path.join(odd_dir, "submissions.parquet"))).select(
        "form_uid", "sub_id", F.col("doc").alias("fields"))
    _same(got, want, ["form_uid", "sub_id", "fields"])
    assert [r.payload for r in refused.collect()] == ['{"_id": 1, "na']


@pytest.mark.parametrize("written", [False, True])
def test_a_batch_that_stopped_is_taken_in_once(spark, scratch_dir, odd_dir, written):
    """A batch fails before or after its rows are stored; the next run ends with the result of the batch job."""
    _split(spark, odd_dir, "change_alerts", scratch_dir, 3, ["alert_id", "source_file"])
    root, calls = os.path.join(scratch_dir, "state"), []
    stream = lambda: ingest._stream(spark, scratch_dir, "change_alerts", 1)

    def stop(rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    source = stream()
    if not written:
        bad = F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("stopped")))
        source = source.withColumn("territory_id", F.coalesce(bad.cast("long"), "territory_id"))
    with pytest.raises(Exception, match="stopped"):
        ingest.store_batches(source, root, stop)
    rows = ingest.store_batches(stream(), root).drop("batch_id")
    want = spark.read.parquet(os.path.join(odd_dir, "change_alerts.parquet"))
    assert rows.count() == want.count()
    _same(conform_alerts(rows), conform_alerts(want), ["_id", "alert_id", "territory_id", "count", "confidence"])


def test_forest_count_stream_counts_late_repeats_once(spark, scratch_dir, odd_dir):
    folder, files = _split(spark, odd_dir, "forest_alerts", scratch_dir, 3, ["latitude", "longitude", "fetched_at"])
    restore = _hide_and_restore(folder, files[1:])
    root = os.path.join(scratch_dir, "state")
    ingest.count_forest_alert_stream(spark, scratch_dir, root, max_files=1)
    restore()
    _replay(folder, files[0])
    got = ingest.count_forest_alert_stream(spark, scratch_dir, root, max_files=1)
    fa = spark.read.parquet(os.path.join(odd_dir, "forest_alerts.parquet")).where("alert_date != ''").dropDuplicates(
        ["territory_id", "alert_kind", "latitude", "longitude", "alert_date"])
    want = fa.groupBy("territory_id", "alert_kind", F.to_date("alert_date").alias("day")).agg(F.count(F.lit(1)).alias("total_alerts"))
    _same(got, want, ["territory_id", "alert_kind", "day", "total_alerts"])
