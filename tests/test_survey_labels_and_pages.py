"""Labels of survey fields, landed response pages and patrol routes, on input made up for the test."""

import json

from terrafold.operators.stored import stored, warehouse_of
from terrafold.plans.submissions import apply_labels, landed_items


def test_labels_apply_by_name_then_by_last_segment(spark):
    content = {
        "translations": ["English (en)", None],
        "survey": [
            {"name": "site", "type": "select_multiple", "select_from_list_name": "sites", "label": ["Site?", "Lugar?"]},
            {"name": "group/depth", "type": "integer", "label": ["Depth"]},
            {"name": "note", "type": "text"},
        ],
        "choices": [
            {"list_name": "sites", "name": "a", "label": ["River", "Rio"]}, {"list_name": "sites", "name": "b c", "label": ["Lake"]},
            {"list_name": "sites", "name": "a", "label": ["Creek"]},
        ],
    }
    forms = spark.createDataFrame([("f", "epicollect", json.dumps(content)), ("k", "kobotoolbox", json.dumps(content))], "form_uid string, source string, content string")
    fields = [
        ("f", 1, "3_site", "a x"), ("f", 2, "3_site", "b c"), ("f", 3, "3_site", " "), ("f", 1, "2_depth", "5"), ("f", 1, "Site", "a"),
        ("k", 1, "3_site", "a"), ("k", 1, "other/site", "a"), ("k", 1, "note", "n"), ("z", 1, "site", "a"),
    ]
    found = {tuple(r)[:4]: (r.question_label, r.choice_labels) for r in apply_labels(spark.createDataFrame(fields, "form_uid string, sub_id long, field string, value string"), forms).collect()}
    assert found == {
        ("f", 1, "3_site", "en"): ("Site?", ["Creek", "x"]), ("f", 1, "3_site", None): ("Lugar?", ["Rio", "x"]),
        ("f", 2, "3_site", "en"): ("Site?", ["Lake"]), ("f", 2, "3_site", None): ("Lugar?", ["b c"]),
        ("f", 3, "3_site", "en"): ("Site?", None), ("f", 3, "3_site", None): ("Lugar?", None),
        ("f", 1, "2_depth", "en"): ("Depth", None), ("f", 1, "Site", None): (None, None),
        ("k", 1, "3_site", None): (None, None), ("k", 1, "note", None): (None, None), ("z", 1, "site", None): (None, None),
        ("k", 1, "other/site", "en"): ("Site?", ["Creek"]), ("k", 1, "other/site", None): ("Lugar?", ["Rio"]),
    }


def test_pages_are_opened_or_refused_whole(spark, scratch_dir):
    forms = spark.createDataFrame([("k", "kobotoolbox"), ("o", "odk"), ("e", "epicollect")], "form_uid string, source string")
    pages = [
        ("k", "1", '{"count": 2, "results": [{"_id": 7, "x": "é"}, {"y": null}, {"_id": 7, "x": 2}]}'),
        ("k", "2", '{"results": [{"_id": 8}], "error": null}'), ("k", "3", '{"results": []}'), ("k", "4", '{"results": [{"_id"'), ("k", "5", '{"value": [{"_id": 9}]}'),
        ("o", "1", '{"value": [{"__id": "u:1"}]}'), ("e", "1", '{"data": {"entries": [{"ec5_uuid": "w"}]}}'), ("e", "2", '{"data": [1]}'), ("e", "3", '{"data": {"entries": {"a": 1}}}'),
        ("unknown", "1", '{"results": [{"_id": 1}]}'),
    ]
    landed = spark.createDataFrame(pages, "form_uid string, page_file string, page string")
    found = {(r.form_uid, r.page_file, r.position): (r.record_id, json.loads(r.item)) for r in landed_items(landed, forms, scratch_dir).collect()}
    assert found == {
        ("k", "1", 1): ("7", {"_id": 7, "x": "é"}), ("k", "1", 2): (None, {"y": None}), ("k", "1", 3): ("7", {"_id": 7, "x": 2}),
        ("o", "1", 1): ("u:1", {"__id": "u:1"}), ("e", "1", 1): ("w", {"ec5_uuid": "w"}),
    }
    warehouse = warehouse_of(spark, scratch_dir)
    assert {(r.form_uid, r.page_file, r.reason) for r in stored(spark, f"{warehouse}.refused_pages").collect()} == {
        ("k", "2", "the service reports an error"), ("k", "4", "not a JSON object"), ("k", "5", "no item list"), ("e", "2", "no item list"), ("e", "3", "no item list"),
    }
    assert {(r.form_uid, r.record_id, r.position) for r in stored(spark, f"{warehouse}.survey_items").collect()} == {("k", "7", 3), ("o", "u:1", 1), ("e", "w", 1)}
