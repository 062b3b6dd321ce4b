"""The monitoring report and applied labels, on rows made up for the test."""

import datetime

from terrafold.operators.stored import stored, warehouse_of
from terrafold.plans.labels import apply_dataset_labels, label_overview
from terrafold.plans.reports import monitoring_report


def test_report_counts_places_in_every_box(spark):
    day = datetime.date(2024, 2, 29)
    territories = spark.createDataFrame([(1, -1.5, 2.0, 0.0, 1.0), (2, 2.0, 3.0, 0.5, 0.9), (3, 9.0, 9.5, 9.0, 9.5)], "territory_id long, min_lon double, max_lon double, min_lat double, max_lat double")
    places = [("surveys", 2.0, 0.5, day), ("surveys", -1.5, 1.0, day), ("observations", -1.51, 1.0, day), ("patrol_observations", 0.0, 0.0, None), ("surveys", None, 0.0, day)]
    dated = [("change_alerts", 3, 2024, 9), ("change_alerts", 3, 2024, 9), ("forest_alerts", 1, 2024, 2), ("forest_alerts", 8, 2024, 2), ("change_alerts", 3, None, 9)]
    report = monitoring_report(territories, spark.createDataFrame(places, "figure string, lon double, lat double, day date"), spark.createDataFrame(dated, "figure string, territory_id long, year int, month int"))
    assert {tuple(r) for r in report.collect()} == {(1, 2024, 2, 2, 0, 0, 0, 1), (2, 2024, 2, 1, 0, 0, 0, 0), (3, 2024, 9, 0, 0, 0, 2, 0)}


def test_a_new_choice_replaces_the_old_one(spark, scratch_dir):
    frame = lambda rows: spark.createDataFrame(rows, "dataset string, name string, label_type string, category string")
    apply_dataset_labels(spark, scratch_dir, frame([("d", "x", "t", "TK"), ("d", "a", "t", "BC"), ("d", "x", "t", "TK"), ("e", "y", "t", "TK"), ("f", "z", "t", "TK")]))
    reader = stored(spark, f"{warehouse_of(spark, scratch_dir)}.applied_labels")
    applied = apply_dataset_labels(spark, scratch_dir, frame([("d", "b", "t", "BC"), ("f", None, None, None)]))
    assert {tuple(r) for r in applied.collect()} == {("0", "d", "BC", "b", "t"), ("0", "e", "TK", "y", "t")}
    assert reader.count() == 4
    overview = label_overview(frame([("d", "a", "t", "BC"), ("d", "c", "t", "BC"), ("g", "q", "t", "TK")]), applied)
    assert {(r.dataset, r.category): (r.available, r.applied) for r in overview.collect()} == {("d", "BC"): (["a", "c"], ["b"]), ("e", "TK"): ([], ["y"]), ("g", "TK"): (["q"], [])}
