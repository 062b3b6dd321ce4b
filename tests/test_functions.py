"""Column functions against Python's own behaviour and documented naming examples."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from terrafold.functions.ids import NAMESPACE_OID, uuid5
from terrafold.functions.jsontext import coords_text, float_text, json_text_map, json_to_text


def test_float_text_matches_python_repr(spark):
    rng = random.Random(7)
    values = [0.0, 1.0, -6.05565, 5e-05, 0.0001, 0.00012345, 1e-10, 123456789.0, 1e16, 2.5, 1e7, 0.1 + 0.2]
    values += [round(rng.uniform(-90, 90), rng.randint(0, 7)) for _ in range(500)]
    values += [rng.uniform(-1e-3, 1e-3) for _ in range(200)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(float_text("x")).collect()]
    assert got == [repr(v) for v in values]


def test_coordinates_text_uses_comma_space(spark):
    row = spark.createDataFrame([(-55.22595, 5.70545)], "lon double, lat double").select(coords_text("lon", "lat")).first()
    assert row[0] == "[-55.22595, 5.70545]"


@pytest.mark.parametrize("name", ["100000000000000000", "a", "é ção", "x" * 300])
def test_uuid5_matches_python(spark, name):
    row = spark.createDataFrame([(name,)], "n string").select(uuid5("n"), uuid5("n", NAMESPACE_OID)).first()
    assert row[0] == str(uuid.uuid5(uuid.NAMESPACE_DNS, name))
    assert row[1] == str(uuid.uuid5(uuid.NAMESPACE_OID, name))


def _applied(spark, function, pairs):
    rows = spark.createDataFrame([(raw,) for raw in pairs], "name string").select("name", function(F.col("name"))).collect()
    return {name: value for name, value in rows}


def test_repeat_groups_flatten_at_any_depth(spark):
    # made-up answers with groups within groups
    from terrafold.operators.records import flatten_repeats, to_entries

    value, path = "5", "g"
    for _ in range(7):
        value, path = '[{"p/q":%s}]' % value, path + "/1/q"
    df = spark.createDataFrame([({"g": value, "u": '["a/b"]', "o": '{"x/y":1.5,"x/z":null}'},), ({"n": "null"},), (None,)], "doc map<string,string>")
    rows = flatten_repeats(df.select(to_entries(F.col("doc")).alias("e")), "e").collect()
    assert {(x.k, x.v, x.depth) for x in rows[0].e} == {(path, "5", 7), ("u", '["a/b"]', 0), ("o/1/y", "1.5", 1), ("o/1/z", "null", 1)}
    assert [(x.k, x.v, x.depth) for x in rows[1].e] == [("n", "null", 0)] and rows[2].e is None


def test_json_text_map_keeps_order_and_types(spark):
    # made-up payload for the test
    payload = '{"z": 1, "a": "11", "m": {"q": [1, 2.50], "b": null}, "n": null, "é": "ção", "t": true}'
    df = spark.createDataFrame([(payload,), ('{"a": 1',), ("[1, 2]",)], "p string")
    row = df.select(json_text_map("p").alias("m"), F.map_keys(json_text_map("p")).alias("k")).collect()
    m = row[0]["m"]
    assert row[0]["k"] == ["z", "a", "m", "n", "é", "t"]
    assert m == {"z": "1", "a": '"11"', "m": '{"q":[1,2.5],"b":null}', "n": "null", "é": '"ção"', "t": "true"}
    assert row[1]["m"] is None and row[2]["m"] is None


def test_json_to_text(spark):
    texts = ['"abc"', "null", "12", '{"a":1}', '"quote \\" inside"']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(json_to_text(F.col("t"))).collect()]
    assert got == ["abc", None, "12", '{"a":1}', 'quote " inside']


def test_page_items_follow_envelopes(spark):
    from terrafold.sources.pages import page_items

    # made-up landed pages
    pages = spark.createDataFrame([("p1.json", '{"count": 2, "results": [{"_id": 1}, {"_id": 2}]}'),
                                   ("p2.json", '{"error": "rate limited"}')], "page_file string, page string")
    items, refused = page_items(pages, "results")
    assert [(r.page_file, r.ordinal) for r in items.orderBy("ordinal").collect()] == [("p1.json", 1), ("p1.json", 2)]
    assert [r.page_file for r in refused.collect()] == ["p2.json"]


def test_missing_previews(spark):
    from terrafold.plans.alerts import missing_previews

    # made-up bucket listing
    listing = spark.createDataFrame(
        [("1/raster/2024/09/a_1.tif", "bucket"), ("1/raster/2024/09/a_1.jpg", "bucket"),
         ("1/raster/2024/09/a_2.tif", "bucket"), ("datalake/x/a_3.tif", "lake")],
        "path string, store string")
    got = [(r.path, r.preview_path) for r in missing_previews(listing).collect()]
    assert got == [("1/raster/2024/09/a_2.tif", "1/raster/2024/09/a_2.jpg")]
