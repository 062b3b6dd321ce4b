"""Stored tables over several loads, with replays and a load that stops."""

import uuid

import pytest
from pyspark.sql import functions as F

from terrafold.operators.stored import Effect, append_new, replace_table, stored, upsert_table, warehouse_of


@pytest.fixture()
def table(spark, scratch_dir):
    return f"{warehouse_of(spark, scratch_dir)}.things_{uuid.uuid4().hex[:6]}"


def _rows(spark, name):
    return {tuple(r) for r in stored(spark, name).collect()}


def test_loads_insert_update_and_keep(spark, table):
    assert stored(spark, table) is None
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("b", 3, "z")], "_id string, n int, note string")
    assert upsert_table(first, table, order=["n"]) == Effect(2, 0, 0)
    second = spark.createDataFrame([("b", 4, True), ("c", 5, None), ("a", 1, None)], "_id string, n long, seen boolean")
    assert upsert_table(second, table) == Effect(1, 1, 1)
    want = {("a", 1, "x", None), ("b", 4, "z", True), ("c", 5, None, None)}
    assert _rows(spark, table) == want
    assert upsert_table(second, table) == Effect(0, 0, 3) and _rows(spark, table) == want
    assert upsert_table(second.where("false"), table) == Effect(0, 0, 0) and _rows(spark, table) == want


def test_maps_take_over_supplied_keys_only(spark, table):
    frame = lambda rows: spark.createDataFrame(rows, "_id string, fields map<string,string>")
    upsert_table(frame([("a", {"p": "1", "q": None}), ("b", None)]), table)
    assert upsert_table(frame([("a", {"q": "2", "r": None}), ("b", {})]), table) == Effect(0, 2, 0)
    assert {r["_id"]: r["fields"] for r in stored(spark, table).collect()} == {"a": {"p": "1", "q": "2", "r": None}, "b": {}}
    assert upsert_table(frame([("a", {"p": "1"})]), table) == Effect(0, 0, 1)


def test_a_load_that_stops_changes_nothing(spark, table):
    upsert_table(spark.createDataFrame([("a", 1)], "_id string, n int"), table)
    broken = spark.createDataFrame([("a", 2), ("b", 3)], "_id string, n int").withColumn("n", F.when(F.col("_id") == "b", F.raise_error(F.lit("stop"))).otherwise(F.col("n")))
    with pytest.raises(Exception, match="stop"):
        upsert_table(broken, table)
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, table)
    assert _rows(spark, table) == {("a", 1)}
    with pytest.raises(Exception, match="no _id"):
        upsert_table(spark.createDataFrame([(None, 1)], "_id string, n int"), table)


def test_readers_keep_the_version_they_opened(spark, table):
    replace_table(spark.createDataFrame([(1,), (2,)], "n int"), table)
    reader = stored(spark, table)
    replace_table(spark.createDataFrame([("x",)], "other string"), table)
    assert reader.count() == 2 and _rows(spark, table) == {("x",)}


def test_outboxes_take_each_key_once(spark, table):
    frame = lambda rows: spark.createDataFrame(rows, "project string, alert string, text string")
    assert append_new(frame([("p", "a", "1"), ("p", None, "2"), ("p", "a", "1")]), table, ["project", "alert"]).count() == 2
    assert append_new(frame([("p", "a", "1"), ("p", None, "2")]), table, ["project", "alert"]).count() == 0
    assert [r.alert for r in append_new(frame([("p", "a", "9"), ("p", "b", "3")]), table, ["project", "alert"]).collect()] == ["b"]
    assert stored(spark, table).count() == 3
