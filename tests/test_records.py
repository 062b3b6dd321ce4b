"""Key-wise merging, repeat flattening, import preview, upsert counts and CSV export on made-up pages."""

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from terrafold.plans import submissions as S

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "sub_id long, form_uid string, fetched_at timestamp, submitted_at timestamp, page_file string, ordinal long, payload string"


def pages(spark, rows):
    """rows: (sub_id, day offset, payload dict or raw text); made-up survey pages for the test."""
    data = []
    for i, (sid, day, payload) in enumerate(rows):
        text = payload if isinstance(payload, str) else json.dumps(payload)
        fetched = T0 + dt.timedelta(days=day)
        data.append((sid, "form_a", fetched, fetched, f"pages/{day:03d}.json", i + 1, text))
    return spark.createDataFrame(data, SCHEMA)


def state(spark, rows):
    out = S.current_records(pages(spark, rows)).collect()
    return {r["sub_id"]: dict(r["doc"]) for r in out}


def test_absent_key_keeps_and_null_overwrites(spark):
    got = state(spark, [
        (1, 0, {"_id": 1, "name": "Ana", "age": 30, "city": "Belém"}),
        (1, 1, {"_id": 1, "age": None}),
        (1, 2, {"_id": 1, "name": "Ana Maria"}),
    ])
    assert got[1] == {"_id": "1", "name": '"Ana Maria"', "age": "null", "city": '"Belém"'}


def test_exact_repeats_and_truncated_payloads(spark):
    got = state(spark, [
        (1, 0, {"_id": 1, "a": "x"}),
        (1, 0, {"_id": 1, "a": "x"}),
        (2, 0, '{"_id": 2, "a": "trunc'),
    ])
    assert got == {1: {"_id": "1", "a": '"x"'}}


def test_later_landing_wins_whatever_the_row_order(spark):
    got = state(spark, [(7, 5, {"v": "new"}), (7, 1, {"v": "old", "w": 1})])
    assert got[7] == {"v": '"new"', "w": "1"}


def test_repeat_groups_flatten_recursively(spark):
    payload = {
        "_id": 3,
        "household": [
            {"household/name": "Yobe", "household/age": "51"},
            {"household/name": "Tuge", "household/visits": [{"household/visits/date": "2023-01-11"}]},
        ],
        "group/field": {"group/field/a": 1},
        "plain": [1, 2],
        "empty": [],
    }
    rows = S.long_fields(S.current_records(pages(spark, [(3, 0, payload)]))).collect()
    got = {(r["field"], r["value"], r["depth"]) for r in rows}
    assert got == {
        ("_id", "3", 0),
        ("household/1/name", "Yobe", 1),
        ("household/1/age", "51", 1),
        ("household/2/name", "Tuge", 1),
        ("household/2/visits/1/date", "2023-01-11", 2),
        ("group/field/1/a", "1", 1),
        ("plain", "[1,2]", 0),
        ("empty", "[]", 0),
    }


CUTOFF = "2024-01-10T00:00:00Z"


def test_preview_counts_new_changed_and_new_columns(spark):
    rows = [
        (1, 0, {"_id": 1, "name": "a", "age": "1"}),
        (2, 0, {"_id": 2, "name": "b", "age": "2"}),
        (1, 20, {"_id": 1, "name": "a2", "age": "1"}),
        (3, 20, {"_id": 3, "name": "c", "age": "3", "city": "x"}),
        (4, 20, {"_id": 4, "name": "d", "age": ""}),
    ]
    got = S.import_preview(pages(spark, rows), CUTOFF).first()
    assert (got["new_rows"], got["updates"], got["new_columns"]) == (2, 1, 1)


def test_preview_fewer_columns_is_not_an_update(spark):
    rows = [
        (1, 0, {"_id": 1, "name": "a", "age": "1"}),
        (1, 20, {"_id": 1, "name": "a"}),
        (5, 20, {"_id": 5, "name": "e"}),
    ]
    got = S.import_preview(pages(spark, rows), CUTOFF).first()
    assert (got["new_rows"], got["updates"], got["new_columns"]) == (1, 0, 0)


def test_preview_treats_empty_text_as_null(spark):
    rows = [(1, 0, {"_id": 1, "note": None}), (1, 20, {"_id": 1, "note": ""})]
    got = S.import_preview(pages(spark, rows), CUTOFF).first()
    assert got["updates"] == 0


def test_upsert_counts_and_idempotence(spark):
    rows = [
        (1, 0, {"_id": 1, "n": 11}),
        (2, 0, {"_id": 2, "n": 12}),
        (1, 20, {"_id": 1, "n": "11"}),
        (2, 20, {"_id": 2, "n": 12}),
        (3, 20, {"_id": 3, "n": 13}),
    ]
    merged, counts = S.upsert_effect(pages(spark, rows), CUTOFF)
    c = counts.first()
    assert (c["inserted"], c["updated"], c["unchanged"], c["total_rows"]) == (1, 1, 1, 3)
    # replaying the batch on the merged table changes nothing
    replay = [(r["sub_id"], 0, {k: json.loads(v) for k, v in r["doc"].items()}) for r in merged.collect()]
    replay += [x for x in rows if x[1] == 20]
    c2 = S.upsert_effect(pages(spark, replay), CUTOFF)[1].first()
    assert (c2["inserted"], c2["updated"], c2["unchanged"]) == (0, 0, 3)


def test_csv_lines_round_trip(spark):
    payloads = [
        (1, 0, {"_id": 1, "b": "plain", "a": "has, comma", "c": 'say "hi"', "d": [1, {"x": "y"}]}),
        (2, 0, {"_id": 2, "a": "line\nbreak", "e": None, "f": True, "g": "  edge  "}),
    ]
    lines = S.csv_lines(S.current_records(pages(spark, payloads))).orderBy("_id").collect()
    header = lines[0]["header"]
    assert header == "_id,a,b,c,d,e,f,g"
    text = header + "\r\n" + "\r\n".join(r["line"] for r in lines) + "\r\n"
    table = list(csv.DictReader(io.StringIO(text, newline="")))
    assert table[0] == {"_id": "1", "a": "has, comma", "b": "plain", "c": 'say "hi"', "d": '[1,{"x":"y"}]',
                        "e": "", "f": "", "g": ""}
    assert table[1] == {"_id": "2", "a": "line\nbreak", "b": "", "c": "", "d": "", "e": "", "f": "true", "g": "  edge  "}


def test_csv_files_per_form_start_with_header(spark, scratch_dir):
    payloads = [(i, 0, {"_id": i, "v": f"x{i}"}) for i in range(1, 40)]
    lines = S.csv_lines(S.current_records(pages(spark, payloads)))
    S.write_csv_per_form(lines, scratch_dir, rows_per_file=10)
    files = spark.read.text(scratch_dir).withColumn("f", F.input_file_name())
    heads = files.groupBy("f").agg(F.first("value").alias("h"), F.count(F.lit(1)).alias("n")).collect()
    assert len(heads) >= 2
    assert all(r["h"] == "_id,v" for r in heads)
    assert sum(r["n"] - 1 for r in heads) == 39


def test_feature_collections_are_bounded_and_valid(spark, scratch_dir):
    from terrafold.operators.export import write_feature_collections

    feats = spark.createDataFrame(
        [(1 if i < 45 else 2, f"id{i}", json.dumps({"type": "Feature", "id": f"id{i}", "geometry": None, "properties": {}}))
         for i in range(50)], "territory_id long, _id string, feature string")
    write_feature_collections(feats, scratch_dir, rows_per_file=10)
    texts = spark.read.text(scratch_dir, wholetext=True).collect()
    docs = [json.loads(r["value"]) for r in texts]
    assert all(d["type"] == "FeatureCollection" and 0 < len(d["features"]) for d in docs)
    assert sum(len(d["features"]) for d in docs) == 50
    assert len(docs) >= 6
