"""Field-app observations and GPS tracks: current versions, features, presets and attachments.

Every document version lands as a row; the current version of a document is
the greatest ``(updated_at, version_id)``, picked with ``max_by`` so repeats
collapse map-side before the shuffle. Tags are JSON objects whose keys become
snake_case property names inside the row (higher-order functions, no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.functions.jsontext import coords_text, json_text_map, json_to_text, parse_object, with_json_text_map
from terrafold.functions.names import media_file_name, snake_key, unique_snake_entries
from terrafold.operators.export import write_lines
from terrafold.operators.stored import load_table, queue_new, written
from terrafold.session import shared_dir
from terrafold.sources.tables import read_table

DATA_SOURCE = "CoMapeo"
BASE_FIELDS = ["created_at", "updated_at", "deleted", "version_id"]


def current_versions(observations: DataFrame, doc_type: str | None = None) -> DataFrame:
    """The latest version of every (project_id, doc_id): greatest updated_at, then version_id."""
    rows = observations if doc_type is None else observations.where(F.col("doc_type") == doc_type)
    cols = [c for c in rows.columns if c not in ("project_id", "doc_id")]
    return (
        rows.groupBy("project_id", "doc_id")
        .agg(F.max_by(F.struct(*cols), F.struct("updated_at", "version_id")).alias("r"))
        .select("project_id", "doc_id", "r.*")
    )


def property_text(j: Column) -> Column:
    """Property text of a compact JSON value: strings as given, True/False, numbers and nested values as JSON."""
    return (
        F.when(j.isNull() | (j == "null"), F.lit(None).cast("string"))
        .when(j == "true", F.lit("True"))
        .when(j == "false", F.lit("False"))
        .otherwise(json_to_text(j))
    )


def _entry(k: Column, v: Column) -> Column:
    return F.struct(k.alias("k"), v.alias("v"))


def _first_value(entries: Column, key: Column, default: Column) -> Column:
    hits = F.filter(entries, lambda x: x["k"] == key)
    return F.when(F.size(hits) > 0, F.get(hits, 0)["v"]).otherwise(default)


def with_observation_properties(obs: DataFrame, out: str = "fields") -> DataFrame:
    """Add the ordered property map of each observation version as column ``out``.

    Base fields first, then every tag under its snake_case name (a tag whose
    name equals a base field replaces it; further clashes get ``_2``, ``_3`` in
    key order), then the position fields lifted from ``metadata``. Each step is
    its own column so that reused arrays are computed once per row.
    """
    s0 = with_json_text_map(obs, "tags", "_tags")
    s1 = s0.withColumn("_snaked", F.transform(F.map_entries("_tags"), lambda e: _entry(snake_key(e["key"]), property_text(e["value"]))))
    s2 = s1.withColumn("_ranked", unique_snake_entries(F.col("_snaked")))
    s3 = with_json_text_map(s2, "metadata", "_meta")
    s3 = s3.withColumn("_pos", json_text_map(F.element_at("_meta", F.lit("position"))))
    s3 = s3.withColumn("_coords", json_text_map(F.element_at("_pos", F.lit("coords"))))

    def lifted(name: str, source: str, key: str) -> Column:
        present = F.coalesce(F.map_contains_key(F.col(source), F.lit(key)), F.lit(False))
        return F.when(present, F.array(_entry(F.lit(name), property_text(F.element_at(source, F.lit(key)))))).otherwise(
            F.array().cast("array<struct<k:string,v:string>>")
        )

    s4 = s3.withColumn(
        "_meta_entries",
        F.concat(
            lifted("manual_location", "_meta", "manualLocation"),
            lifted("position_timestamp", "_pos", "timestamp"),
            lifted("altitude", "_coords", "altitude"),
            lifted("accuracy", "_coords", "accuracy"),
            lifted("heading", "_coords", "heading"),
            lifted("speed", "_coords", "speed"),
            lifted("mocked", "_pos", "mocked"),
        ),
    )
    base = F.array(
        _entry(F.lit("created_at"), F.col("created_at")),
        _entry(F.lit("updated_at"), F.col("updated_at")),
        _entry(F.lit("deleted"), F.when(F.col("deleted"), "True").otherwise("False")),
        _entry(F.lit("version_id"), F.col("version_id")),
    )
    s5 = s4.withColumn(
        "_before_meta",
        F.concat(
            F.transform(base, lambda b: _entry(b["k"], _first_value(F.col("_ranked"), b["k"], b["v"]))),
            F.filter("_ranked", lambda e: ~e["k"].isin(*BASE_FIELDS)),
        ),
    )
    # metadata fields replace an equally named property in place, others are appended
    s6 = s5.withColumn(
        "_all",
        F.concat(
            F.transform("_before_meta", lambda e: _entry(e["k"], _first_value(F.col("_meta_entries"), e["k"], e["v"]))),
            F.filter("_meta_entries", lambda m: ~F.exists("_before_meta", lambda e: e["k"] == m["k"])),
        ),
    )
    unique = F.filter("_all", lambda e, i: ~F.exists(F.slice("_all", 1, i), lambda x: x["k"] == e["k"]))
    s7 = s6.withColumn(out, F.map_from_entries(F.transform(unique, lambda e: F.struct(e["k"], e["v"]))))
    return s7.drop("_tags", "_snaked", "_ranked", "_meta", "_pos", "_coords", "_meta_entries", "_before_meta", "_all")


def _point(lon: Column, lat: Column) -> tuple[Column, Column]:
    ok = lon.isNotNull() & lat.isNotNull()
    return F.when(ok, F.lit("Point")), F.when(ok, coords_text(lon, lat))


def observation_features(observations: DataFrame, presets: DataFrame) -> DataFrame:
    """Current observations as point features with snake_case properties and preset details."""
    cur = current_versions(observations, "observation")
    p = presets.select(
        "project_id", "preset_doc_id", F.col("name").alias("category"), F.col("color").alias("color")
    )
    g_type, g_coords = _point(F.col("lon"), F.col("lat"))
    return with_observation_properties(cur).join(p, ["project_id", "preset_doc_id"], "left").select(
        "project_id", "doc_id",
        "fields",
        "category", "color",
        g_type.alias("g__type"), g_coords.alias("g__coordinates"),
        F.lit(DATA_SOURCE).alias("data_source"),
    )


def track_features(observations: DataFrame) -> DataFrame:
    """Current tracks as LineStrings of their located points, with point times in order."""
    cur = current_versions(observations, "track")
    locs = F.coalesce(F.from_json("locations", "array<variant>"), F.array().cast("array<variant>"))
    pts = F.transform(
        locs,
        lambda x: F.struct(
            F.try_variant_get(x, "$.coords.longitude", "double").alias("lon"),
            F.try_variant_get(x, "$.coords.latitude", "double").alias("lat"),
            F.to_json(F.coalesce(F.try_variant_get(x, "$.timestamp", "variant"), F.parse_json(F.lit("null")))).alias("ts"),
        ),
    )
    kept = F.filter(pts, lambda p: p["lon"].isNotNull() & p["lat"].isNotNull())
    with_pts = cur.select("project_id", "doc_id", kept.alias("pts"))
    n = F.size("pts")
    pairs = F.transform("pts", lambda p: coords_text(p["lon"], p["lat"]))
    return with_pts.select(
        "project_id", "doc_id",
        F.when(n > 0, F.lit("LineString")).alias("g__type"),
        F.when(n > 0, F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))).alias("g__coordinates"),
        F.concat(F.lit("["), F.array_join(F.transform("pts", lambda p: p["ts"]), ", "), F.lit("]")).alias("timestamps"),
        n.cast("long").alias("n_points"),
    )


def with_presets(observations: DataFrame, presets: DataFrame) -> DataFrame:
    """Every observation version with its preset's category, terms and colour (NULL when unmatched)."""
    p = presets.select(
        "project_id", "preset_doc_id", F.col("name").alias("category"), "terms", "color", F.lit(True).alias("_hit")
    )
    obs = observations.where(F.col("doc_type") == "observation")
    return obs.join(p, ["project_id", "preset_doc_id"], "left").select(
        "version_id", "doc_id", "project_id", "category", "terms", "color",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("has_preset"),
    )


def _lake_stems(stored_files: DataFrame) -> DataFrame:
    name = F.element_at(F.split("path", "/"), -1)
    stem = F.when(name.contains("."), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
    return stored_files.where(F.col("store") == "lake").select(stem.alias("stem")).distinct()


def attachment_status(current: DataFrame, stored_files: DataFrame) -> DataFrame:
    """One row per attachment URL of the given documents with whether the lake has its file.

    The lake listing is reduced to distinct file stems and joined on the URL's
    last segment; the join is a shuffle (or broadcast when AQE sees it small).
    """
    urls = current.select("project_id", "doc_id", F.posexplode("attachments").alias("pos", "url"))
    urls = urls.withColumn("stem", F.element_at(F.split("url", "/"), -1))
    stems = _lake_stems(stored_files).withColumn("present", F.lit(True))
    return urls.join(stems, "stem", "left").select(
        "project_id", "doc_id", "pos", "url", F.coalesce("present", F.lit(False)).alias("present")
    )


def missing_attachments(observations: DataFrame, stored_files: DataFrame) -> DataFrame:
    cur = current_versions(observations, "observation")
    status = attachment_status(cur, stored_files)
    per_doc = status.groupBy("project_id", "doc_id").agg(
        F.count(F.lit(1)).alias("n_attachments"),
        F.count_if(~F.col("present")).alias("n_missing"),
        F.array_sort(F.collect_list(F.when(~F.col("present"), F.struct("pos", "url")))).alias("_m"),
    )
    return per_doc.where(F.col("n_missing") > 0).select(
        "project_id", "doc_id", "n_attachments", "n_missing",
        F.array_join(F.transform("_m", lambda x: x["url"]), "; ").alias("missing_urls"),
    )


def load_stats(observations: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Per project: current observations, tracks, deleted documents, attachments and missing ones."""
    cur = current_versions(observations)
    docs = cur.groupBy("project_id").agg(
        F.count_if(F.col("doc_type") == "observation").alias("observations"),
        F.count_if(F.col("doc_type") == "track").alias("tracks"),
        F.count_if(F.col("deleted")).alias("deleted"),
    )
    att = attachment_status(cur.where(F.col("doc_type") == "observation"), stored_files).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("attachments"), F.count_if(~F.col("present")).alias("missing_attachments")
    )
    return docs.join(att, "project_id", "left").select(
        "project_id", "observations", "tracks", "deleted",
        F.coalesce("attachments", F.lit(0)).cast("long").alias("attachments"),
        F.coalesce("missing_attachments", F.lit(0)).cast("long").alias("missing_attachments"),
    )


def busiest_projects(observations: DataFrame, ranks: tuple[int, ...]) -> DataFrame:
    """Project ids at the given 1-based ranks by row count (ties by smaller id)."""
    counts = observations.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    # a distributed top-k: each partition keeps its best rows, then the heads merge
    top = counts.orderBy(F.desc("n"), F.asc("project_id")).limit(max(ranks))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("project_id"))))
    return ranked.where(F.col("rank").isin(*ranks)).select("project_id")


def drop_blocklisted(observations: DataFrame, blocklist: DataFrame) -> DataFrame:
    return observations.join(blocklist, "project_id", "left_anti")


def category_monthly(observations: DataFrame, presets: DataFrame) -> DataFrame:
    cur = current_versions(observations, "observation").where(~F.coalesce(F.col("deleted"), F.lit(False)))
    p = presets.select("project_id", "preset_doc_id", F.col("name").alias("_name"))
    j = cur.join(p, ["project_id", "preset_doc_id"], "left")
    return j.groupBy(
        "project_id",
        F.substring("created_at", 1, 7).alias("month"),
        F.coalesce("_name", F.lit("uncategorized")).alias("category"),
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("with_location"),
    )


def geojson_features(observations: DataFrame) -> DataFrame:
    """Current observations as compact GeoJSON Features with raw tag keys (tags win on clashes)."""
    cur = current_versions(observations, "observation")
    tags = F.coalesce(parse_object(F.col("tags")), F.create_map().cast("map<string,variant>"))
    base = F.create_map(
        F.lit("created_at"), F.col("created_at").cast("variant"),
        F.lit("updated_at"), F.col("updated_at").cast("variant"),
        F.lit("deleted"), F.col("deleted").cast("variant"),
    )
    props = F.map_concat(F.map_filter(base, lambda k, v: ~F.map_contains_key(tags, k)), tags)
    ok = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    geometry = F.when(ok, F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")))
    feature = F.struct(
        F.lit("Feature").alias("type"), F.col("doc_id").alias("id"), geometry.alias("geometry"), props.alias("properties")
    )
    return cur.select("project_id", "doc_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


# ---------------------------------------------------------------- jobs over a folder of tables

def field_observations_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current observations, which also update the stored ones; attachments not listed before are queued to be fetched."""
    observations = read_table(spark, base_dir, "observations")
    urls = current_versions(observations, "observation").select("project_id", "doc_id", F.explode("attachments").alias("url"))
    queue_new(urls.where(F.col("url").isNotNull()), base_dir, "field_attachments_to_fetch", ["project_id", "url"])
    return load_table(observation_features(observations, read_table(spark, base_dir, "presets")), base_dir, "field_observations", ["project_id", "doc_id"])


def field_tracks_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(track_features(read_table(spark, base_dir, "observations")), base_dir, "field_tracks", ["project_id", "doc_id"])


def observation_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_presets(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "presets"))


def missing_field_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations whose attachments the lake lacks; their features are also written as lines, one folder per project."""
    observations = read_table(spark, base_dir, "observations")
    missing = written(missing_attachments(observations, read_table(spark, base_dir, "stored_files")), "missing-attachments")
    features = geojson_features(observations).join(missing, ["project_id", "doc_id"], "left_semi")
    write_lines(features, shared_dir(spark, "missing-attachments-geojson"), "project_id", "feature")
    return missing


def project_load_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_stats(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "stored_files"))


def project_blocklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = read_table(spark, base_dir, "observations")
    return drop_blocklisted(obs, busiest_projects(obs, (2, 3))).select(
        "doc_id", "version_id", "project_id", "doc_type", "updated_at"
    )


def observation_category_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_monthly(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "presets"))


def observations_geojson_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """A feature per current observation, also written as lines, one folder per project."""
    features = written(geojson_features(read_table(spark, base_dir, "observations")), "observation-features")
    write_lines(features, shared_dir(spark, "observations-geojson"), "project_id", "feature")
    return features
