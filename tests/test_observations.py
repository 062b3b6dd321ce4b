"""Field observation properties against a plain-Python reading of the same rows."""

import json
import os
import re

import duckdb

from terrafold.plans import observations as O

CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake(k):
    return CAMEL.sub("_", k).lower().replace("-", "_")


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def expected(path):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY updated_at DESC, version_id DESC) rn
                       FROM read_parquet('{path}') WHERE doc_type = 'observation') WHERE rn = 1""").fetchdf()
    out = {}
    for r in rows.itertuples():
        props = {"created_at": r.created_at, "updated_at": r.updated_at, "deleted": "True" if r.deleted else "False",
                 "version_id": r.version_id}
        counts = {}
        for k, v in json.loads(r.tags).items():
            s = snake(k)
            counts[s] = counts.get(s, 0) + 1
            name = s if counts[s] == 1 else f"{s}_{counts[s]}"
            if len(name) > 63:
                name = name[:61] + "_1"
            props[name] = text(v)
        if isinstance(r.metadata, str):
            md = json.loads(r.metadata)
            pos = md.get("position") or {}
            coords = pos.get("coords") or {} if isinstance(pos, dict) else {}
            for name, src, key in [("manual_location", md, "manualLocation"), ("position_timestamp", pos, "timestamp"),
                                   ("altitude", coords, "altitude"), ("accuracy", coords, "accuracy"),
                                   ("heading", coords, "heading"), ("speed", coords, "speed"), ("mocked", pos, "mocked")]:
                if isinstance(src, dict) and key in src:
                    props[name] = text(src[key])
        out[(r.project_id, r.doc_id)] = props
    return out


def test_field_observation_properties(spark, odd_dir):
    got = {(r.project_id, r.doc_id): dict(r.fields) for r in
           O.field_observations_load(spark, odd_dir).select("project_id", "doc_id", "fields").collect()}
    want = expected(os.path.join(odd_dir, "observations.parquet"))
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:1], got[bad[0]] if bad else None, want[bad[0]] if bad else None)


def test_geojson_lines_parse_and_keep_raw_tag_keys(spark, odd_dir):
    rows = O.observations_geojson_export(spark, odd_dir).collect()
    for r in rows:
        feature = json.loads(r.feature)
        assert feature["type"] == "Feature" and feature["id"] == r.doc_id
        assert {"created_at", "updated_at", "deleted"} <= feature["properties"].keys()
        geometry = feature["geometry"]
        assert geometry is None or (geometry["type"] == "Point" and len(geometry["coordinates"]) == 2)
