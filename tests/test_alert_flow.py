"""The alert flow over several runs, on alerts made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from terrafold.operators.stored import stored, warehouse_of
from terrafold.plans import alerts, flow, submissions

ALERT = (
    "alert_id string, territory_id long, alert_type string, date_start_t0 string, date_end_t0 string, date_start_t1 string, date_end_t1 string, "
    "day_detec string, month_detec string, year_detec string, basin_id long, count long, grid long, label long, area_alert_ha double, "
    "length_alert_km double, confidence float, sat_detect_prefix string, sat_viz_prefix string, satellite string, territory_name string, "
    "geometry_type string, coordinates string, source_file string"
)


def alert(alert_id, territory, file, month="9", count=1, geometry="Point"):
    dates = ("2024-08-01", "2024-08-31", "2024-09-01", "2024-09-30")
    return (alert_id, territory, "gold_mining", *dates, "5", month, "2024", 1, count, 1, 1, None, None, 0.5, "S", "S", "s2", "T", geometry, "[1.0, 2.0]", file)


@pytest.fixture()
def landed(spark, scratch_dir):
    """Write the tables of the flow; calling it again replaces the alerts."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    write("alert_history", [(1, 1, 8, 2024, 7, "gold_mining", 0.5, "h1")], "territory_id long, type_alert short, month short, year short, total_alerts long, description_alerts string, confidence float, source_file string")
    write("territories", [(1, ["+1", "+2", ""], "u1"), (2, ["+3"], "u2")], "territory_id long, recipients array<string>, dashboard_url string")
    write("posted_alerts", [(1, "p", "a", None), (2, "q", None, None)], "post_id long, project_id string, source_id string, posted_at timestamp")
    write("stored_files", [("1/vector/2024/12/alert_x.geojson", "bucket", 5, "AAAA")], "path string, store string, length long, md5 string")
    return scratch_dir, lambda rows: write("change_alerts", rows, ALERT)


def test_each_run_takes_in_only_what_is_new(spark, landed):
    base, land = landed
    first = [alert("a", 1, "f1"), alert("b", 1, "f1"), alert(None, 1, "f1"), alert("x", 2, "f2"), alert("y", 2, "f2", geometry="GeometryCollection")]
    land(first)
    run = lambda: {r.territory_id: (r.alerts_loaded, r.messages_queued, r.payloads_queued, r.files_to_sync) for r in flow.run_alert_flow(spark, base).collect()}
    # project p has alert a already; file f2 is refused
    assert run() == {1: (2, 2, 3, 1)}
    assert run() == {1: (0, 0, 0, 1)}
    land([*first, alert("c", 2, "f3", month="10"), alert("a", 1, "f4", count=9)])
    assert run() == {1: (1, 0, 0, 1), 2: (1, 1, 2, 0)}
    warehouse = warehouse_of(spark, base)
    assert {(r.alert_id, r["count"]) for r in stored(spark, f"{warehouse}.alerts").collect()} == {("a", 9), ("b", 1), ("c", 1)}
    assert stored(spark, f"{warehouse}.alert_outbox").count() == 5


def test_a_run_that_stops_is_made_up_for(spark, landed, monkeypatch):
    base, land = landed
    land([alert("a", 1, "f1"), alert("b", 1, "f1")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(flow, "notification_rows", stop)
        with pytest.raises(RuntimeError):
            flow.run_alert_flow(spark, base)
    flow.run_alert_flow(spark, base)
    warehouse = warehouse_of(spark, base)
    assert stored(spark, f"{warehouse}.notification_outbox").count() == 2 and stored(spark, f"{warehouse}.alert_outbox").count() == 3


def test_refused_files_are_listed(spark, landed):
    base, land = landed
    land([alert("a", 1, "f1"), alert("y", 2, "f2", geometry="GeometryCollection")])
    assert {(r.source_file, r.status) for r in alerts.alert_file_validation(spark, base).collect()} == {("f1", "accepted"), ("f2", "rejected")}
    assert [(r.source_file, r.reason) for r in stored(spark, f"{warehouse_of(spark, base)}.rejected_alert_files").collect()] == [("f2", "geometry collection feature")]


# ---------------------------------------------------------------- survey loads

SUBMISSION = "sub_id long, form_uid string, fetched_at timestamp, submitted_at timestamp, page_file string, ordinal long, payload string"


def submission(spark, base, payloads):
    rows = [(i, "f", day, None, "p", n, payload) for n, (i, day, payload) in enumerate(payloads)]
    typed = spark.createDataFrame(rows, SUBMISSION.replace("fetched_at timestamp", "fetched_at string")).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    typed.write.mode("overwrite").parquet(os.path.join(base, "submissions.parquet"))


def test_payloads_compare_as_json(spark, scratch_dir):
    submission(spark, scratch_dir, [
        (1, "2024-01-01", '{"o": {"a": 1, "b": 2}}'), (1, "2024-08-01", '{"o": {"b": 2, "a": 1}}'),
        (2, "2024-01-01", '{"o": 11}'), (2, "2024-08-01", '{"o": "11"}'),
        (3, "2024-08-01", '{"o": 1, "p": null, "o": 2}'),
        (4, "2024-08-01", '{"o": {"q": 1, "q": 2}}'),  # ambiguous within a value, so it can't be read
    ])
    found = submissions.submissions_upsert(spark, scratch_dir).collect()
    assert [tuple(r) for r in found] == [("f", 1, 1, 1, 3)]
    merged = {r.sub_id: r.doc for r in stored(spark, f"{warehouse_of(spark, scratch_dir)}.submissions_merged").collect()}
    assert merged[3]["o"] == "2" and merged[2]["o"] == '"11"'


def test_column_names_last_over_runs(spark, scratch_dir):
    submission(spark, scratch_dir, [(1, "2024-02-01", '{"name": 1, "a/b": 1}')])
    assert {tuple(r)[1:] for r in submissions.submission_column_map(spark, scratch_dir).collect()} == {("name", "name", 1), ("a/b", "b__a", 2)}
    # the new key was landed earlier, but comes after those that have names
    submission(spark, scratch_dir, [(2, "2024-01-01", '{"Name": 1}'), (1, "2024-02-01", '{"name": 1, "a/b": 1}')])
    want = {("name", "name", 1), ("a/b", "b__a", 2), ("Name", "Name_001", 3)}
    for _ in range(2):
        assert {tuple(r)[1:] for r in submissions.submission_column_map(spark, scratch_dir).collect()} == want
