"""Survey submissions: current records, long-form fields, column maps, previews, upserts and exports.

Landed response pages hold one row per submission, re-sent when edited. Each
payload is parsed once into a record map; a submission's current record is the
key-wise merge of its rows in landing order (``fetched_at, page_file,
ordinal``), so an absent key keeps its earlier value and an explicit null
overwrites it. Grouping is always by ``(form_uid, sub_id)``, so one busy form is
spread over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.functions.jsontext import coords_text, json_to_text
from terrafold.functions.pyjson import label_id
from terrafold.operators.columnmap import assign_names
from terrafold.operators.records import (
    csv_cell,
    dict_update,
    flatten_repeats,
    flattened_documents,
    fold_in_order,
    latest_row,
    merge_latest,
    quarantined,
    text_fields,
    to_entries,
    with_documents,
)
from terrafold.operators.stored import load_table, queue_new, replace_table, stored, warehouse_of, written
from terrafold.session import shared_dir
from terrafold.sources.pages import service_items
from terrafold.sources.tables import read_table

ORDER = ["fetched_at", "page_file", "ordinal"]
KEYS = ["form_uid", "sub_id"]
SOURCE_NAMES = {"kobotoolbox": "KoboToolbox", "odk": "ODK", "epicollect": "EpiCollect5"}


def documents(submissions: DataFrame) -> DataFrame:
    """Submissions with their parsed record map ``doc`` (NULL for unparsable payloads)."""
    return with_documents(submissions)


def current_records(submissions: DataFrame) -> DataFrame:
    """One merged record per (form_uid, sub_id) with version count and last landing time."""
    # distinct payload texts are counted through their hashes, inside the same single shuffle
    return merge_latest(
        documents(submissions), KEYS, ORDER,
        extra_aggs=[
            F.size(F.collect_set(F.when(F.col("doc").isNotNull(), F.xxhash64("payload")))).cast("long").alias("versions"),
            F.max(F.when(F.col("doc").isNotNull(), F.col("fetched_at"))).alias("last_fetched_at"),
        ],
    )


def long_fields(records: DataFrame) -> DataFrame:
    """One row per flattened field of each record, with its repeat depth."""
    staged = records.select(*KEYS, to_entries(F.col("doc")).alias("_e"))
    flat = flatten_repeats(staged, "_e")
    return flat.select(*KEYS, F.explode("_e").alias("e")).select(
        *KEYS, F.col("e.k").alias("field"), json_to_text(F.col("e.v")).alias("value"), F.col("e.depth").alias("depth")
    )


# ---------------------------------------------------------------- column map

def column_map(submissions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stored column name for every flattened raw key of each form, in first-seen order.

    Names already in ``existing``, an earlier map, never change; new keys come after them.
    """
    docs = documents(submissions).where(F.col("doc").isNotNull()).select(
        "form_uid", *ORDER, to_entries(F.col("doc")).alias("_e")
    )
    flat = flatten_repeats(docs, "_e")
    keys = flat.select("form_uid", *ORDER, F.posexplode(F.transform("_e", lambda e: e["k"])).alias("key_pos", "original_column"))
    first_seen = keys.groupBy("form_uid", "original_column").agg(F.min(F.struct(*ORDER, "key_pos")).alias("first_seen"))
    return assign_names(first_seen, existing)


# ---------------------------------------------------------------- preview and upsert

def _phase_records(submissions: DataFrame, cutoff: str) -> DataFrame:
    """Target (before cutoff) and batch (at or after) records side by side, one shuffle."""
    docs = documents(submissions)
    batch = F.col("fetched_at") >= F.lit(cutoff).cast("timestamp")
    item = F.when(F.col("doc").isNotNull(), F.struct(F.struct(*ORDER).alias("o"), F.col("doc").alias("doc")))
    grouped = docs.groupBy(*KEYS).agg(
        F.collect_list(F.when(~batch, item)).alias("_t"),
        F.collect_list(F.when(batch, item)).alias("_b"),
    ).where((F.size("_t") > 0) | (F.size("_b") > 0))
    return grouped.select(
        *KEYS,
        F.when(F.size("_t") > 0, fold_in_order(F.col("_t"))).alias("target"),
        F.when(F.size("_b") > 0, fold_in_order(F.col("_b"))).alias("batch"),
    )


def _blank_is_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def import_preview(submissions: DataFrame, cutoff: str) -> DataFrame:
    """Per form: batch rows new to the target, rows that would change, and new columns."""
    recs = flattened_documents(flattened_documents(_phase_records(submissions, cutoff), "target"), "batch")
    t_text = F.transform_values("target", lambda k, v: _blank_is_null(json_to_text(v)))
    b_text = F.transform_values("batch", lambda k, v: _blank_is_null(json_to_text(v)))
    changed = F.exists(
        F.map_entries(b_text),
        lambda e: F.map_contains_key(t_text, e["key"])
        & ~e["value"].eqNullSafe(F.element_at(t_text, e["key"])),
    )
    per_id = recs.select(
        "form_uid",
        (F.col("batch").isNotNull() & F.col("target").isNull()).alias("is_new"),
        (F.col("batch").isNotNull() & F.col("target").isNotNull() & changed).alias("is_update"),
    )
    counts = per_id.groupBy("form_uid").agg(
        F.count_if("is_new").alias("new_rows"), F.count_if("is_update").alias("updates")
    )
    keys = recs.select(
        "form_uid",
        F.explode(F.array_union(
            F.transform(F.coalesce(F.map_keys("target"), F.array().cast("array<string>")), lambda k: F.struct(k.alias("k"), F.lit(0).alias("side"))),
            F.transform(F.coalesce(F.map_keys("batch"), F.array().cast("array<string>")), lambda k: F.struct(k.alias("k"), F.lit(1).alias("side"))),
        )).alias("e"),
    ).select("form_uid", "e.k", "e.side").distinct()
    per_key = keys.groupBy("form_uid", "k").agg(F.max("side").alias("mx"), F.min("side").alias("mn"))
    new_cols = per_key.groupBy("form_uid").agg(F.count_if((F.col("mn") == 1)).alias("new_columns"))
    return counts.join(new_cols, "form_uid", "full").select(
        "form_uid",
        F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce("updates", F.lit(0)).cast("long").alias("updates"),
        F.coalesce("new_columns", F.lit(0)).cast("long").alias("new_columns"),
    )


def _sorted_json(text: Column) -> Column:
    """JSON text with the keys of all objects in order; text that can't be parsed stays as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def upsert_effect(submissions: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Overlay batch records on target records; return (merged table, per-form counts).

    The merged table is ``(form_uid, sub_id, doc)``: a key the batch supplies
    wins, even when null; other keys keep the target's value. Values compare
    as JSON: ``11`` differs from ``"11"``, but the order of an object's keys
    doesn't matter.
    """
    recs = _phase_records(submissions, cutoff)
    merged = F.when(F.col("target").isNull(), F.col("batch")).when(F.col("batch").isNull(), F.col("target")).otherwise(
        dict_update(F.col("target"), F.col("batch"))
    )
    differs = F.exists(
        F.map_entries("batch"),
        lambda e: ~F.coalesce(F.map_contains_key("target", e["key"]), F.lit(False))
        | (~e["value"].eqNullSafe(F.element_at("target", e["key"]))
           & ~_sorted_json(e["value"]).eqNullSafe(_sorted_json(F.element_at("target", e["key"])))),
    )
    rows = written(recs.select(
        *KEYS, merged.alias("doc"),
        (F.col("batch").isNotNull() & F.col("target").isNull()).alias("ins"),
        (F.col("batch").isNotNull() & F.col("target").isNotNull() & differs).alias("upd"),
        (F.col("batch").isNotNull() & F.col("target").isNotNull() & ~differs).alias("same"),
    ), "merged-submissions")
    counts = rows.groupBy("form_uid").agg(
        F.count_if("ins").alias("inserted"),
        F.count_if("upd").alias("updated"),
        F.count_if("same").alias("unchanged"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return rows.select(*KEYS, "doc"), counts


# ---------------------------------------------------------------- schema and activity

def schema_growth(submissions: DataFrame) -> DataFrame:
    """Per form and load day, the columns first seen that day and the running column count."""
    docs = documents(submissions).where(F.col("doc").isNotNull())
    keys = docs.select("form_uid", F.to_date("fetched_at").alias("load_date"), F.explode(F.map_keys("doc")).alias("k"))
    first = keys.groupBy("form_uid", "k").agg(F.min("load_date").alias("load_date"))
    per_day = first.groupBy("form_uid", "load_date").agg(F.array_sort(F.collect_list("k")).alias("added_columns"))
    # one partition per form, holding one row per day that added columns (schema-sized)
    w = Window.partitionBy("form_uid").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("columns_after", F.sum(F.size("added_columns")).over(w).cast("long"))


def daily_activity(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """Per (form, submission day): submissions, rows, re-sent rows and late arrivals."""
    rows = submissions.dropDuplicates().where(F.col("submitted_at").isNotNull()).withColumn(
        "day", F.to_date("submitted_at")
    )
    per_sub = rows.groupBy("form_uid", "day", "sub_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("fetched_at") > F.min("submitted_at") + F.expr("INTERVAL 30 DAYS")).alias("late"),
    )
    per_day = per_sub.groupBy("form_uid", "day").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("resends"),
        F.count_if("late").alias("late"),
    )
    return per_day.join(forms.select("form_uid", "source"), "form_uid", "left").select(
        "form_uid", "day", "source", "submissions", "rows", "resends", "late"
    )


def profile(submissions: DataFrame) -> DataFrame:
    """Per form: distinct submissions, and the sorted set of top-level keys plus ``_id``."""
    docs = documents(submissions).where(F.col("doc").isNotNull())
    per_form = docs.groupBy("form_uid").agg(
        F.count_distinct("sub_id").alias("n_rows"),
        F.array_sort(F.array_union(F.array_distinct(F.flatten(F.collect_set(F.map_keys("doc")))), F.array(F.lit("_id")))).alias("column_names"),
    )
    return per_form.select("form_uid", "n_rows", F.size("column_names").alias("n_columns"), "column_names")


# ---------------------------------------------------------------- exports

def csv_lines(records: DataFrame) -> DataFrame:
    """Each record as a CSV line under its form's header (``_id`` first, other keys sorted)."""
    keys = records.select("form_uid", F.explode(F.map_keys("doc")).alias("k")).where(F.col("k") != "_id").distinct()
    headers = keys.groupBy("form_uid").agg(F.array_sort(F.collect_list("k")).alias("cols"))
    j = records.join(headers, "form_uid", "left").withColumn(
        "cols", F.coalesce("cols", F.array().cast("array<string>"))
    )
    cells = F.transform("cols", lambda k: csv_cell(json_to_text(F.element_at("doc", k))))
    return j.select(
        "form_uid",
        F.col("sub_id").cast("string").alias("_id"),
        F.array_join(F.concat(F.array(F.lit("_id")), F.transform("cols", csv_cell)), ",").alias("header"),
        F.array_join(F.concat(F.array(csv_cell(F.col("sub_id").cast("string"))), cells), ",").alias("line"),
    )


def write_csv_per_form(lines: DataFrame, out_dir: str, rows_per_file: int = 500_000) -> None:
    """One CSV file set per form; every file starts with the form's header line.

    Records are spread over ``ceil(rows / rows_per_file)`` hash chunks per
    form, so a form with a third of all rows is written by many tasks.
    """
    sizes = lines.groupBy("form_uid").agg(F.count(F.lit(1)).alias("_n"))
    chunked = lines.join(sizes, "form_uid").withColumn(
        "chunk", F.pmod(F.xxhash64("_id"), F.ceil(F.col("_n") / F.lit(rows_per_file)).cast("long")).cast("int")
    )
    heads = chunked.select("form_uid", "chunk", F.col("header").alias("text"), F.lit(0).alias("_o")).distinct()
    body = chunked.select("form_uid", "chunk", F.col("line").alias("text"), F.lit(1).alias("_o"))
    (
        heads.unionByName(body)
        .repartition("form_uid", "chunk")
        .sortWithinPartitions("form_uid", "chunk", "_o")
        .select("form_uid", "chunk", "text")
        .write.mode("overwrite").partitionBy("form_uid", "chunk").text(out_dir)
    )


def dataset_folder(form_uid: Column) -> Column:
    """Folder name for a dataset that cannot leave the archive root."""
    cleaned = F.regexp_replace(form_uid, r"[^A-Za-z0-9_\-]", "_")
    return F.when(cleaned.rlike(r"^_*$") | cleaned.isNull(), F.lit("_")).otherwise(cleaned)


def archive_rows(submissions: DataFrame) -> DataFrame:
    return submissions.select("form_uid", "page_file", "ordinal", "payload").distinct()


def write_archive(rows: DataFrame, out_dir: str) -> None:
    rows.withColumn("dataset", dataset_folder(F.col("form_uid"))).write.mode("overwrite").partitionBy("dataset").json(out_dir)


# ---------------------------------------------------------------- per-source loads

RECORD_KEYS = ["form_uid", "_rid"]


def _with_record_id(docs: DataFrame, id_key: str) -> DataFrame:
    """Add ``_rid``, the record id a source puts in its payload; rows of one id merge whatever their sub_id."""
    return docs.withColumn("_rid", json_to_text(F.element_at("doc", F.lit(id_key))))


def _keyed(merged: DataFrame) -> DataFrame:
    """Drop records whose payloads carry no id (they cannot be upserted by key)."""
    return merged.where(F.col("_rid").isNotNull())


def _form_stamps(forms: DataFrame, source: str) -> DataFrame:
    return forms.where(F.col("source") == source).select("form_uid", F.col("form_name").alias("dataset_name"))


def _point_from_pair(lon: Column, lat: Column) -> tuple[Column, Column]:
    ok = lon.isNotNull() & lat.isNotNull()
    return F.when(ok, F.lit("Point")), F.when(ok, coords_text(lon, lat))


def kobo_records(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """KoboToolbox records per form: merged per submission, repeats flattened, geolocation as a Point."""
    stamps = _form_stamps(forms, "kobotoolbox")
    rows = _with_record_id(documents(submissions.join(stamps.select("form_uid"), "form_uid", "left_semi")), "_id")
    # keys merge per record first (last supplied value wins), then repeat groups flatten
    merged = flattened_documents(_keyed(merge_latest(rows, RECORD_KEYS, ORDER)))
    geo = F.element_at("doc", F.lit("_geolocation"))
    inner = F.when(geo.startswith('"'), json_to_text(geo)).otherwise(geo)
    pair = F.from_json(inner, "array<double>")
    ok = (F.size(pair) == 2) & F.get(pair, 0).isNotNull() & F.get(pair, 1).isNotNull()
    lat, lon = F.when(ok, F.get(pair, 0)), F.when(ok, F.get(pair, 1))
    g_type, g_coords = _point_from_pair(lon, lat)
    return merged.join(stamps, "form_uid").select(
        "form_uid",
        F.col("_rid").alias("_id"),
        text_fields(F.map_filter("doc", lambda k, v: ~k.isin("_id", "_geolocation"))).alias("fields"),
        g_type.alias("g__type"), g_coords.alias("g__coordinates"),
        "dataset_name", F.lit(SOURCE_NAMES["kobotoolbox"]).alias("data_source"),
    )


def odk_records(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """ODK records per form keyed by ``__id``, with a Point from ``location.coordinates``."""
    stamps = _form_stamps(forms, "odk")
    rows = _with_record_id(documents(submissions.join(stamps.select("form_uid"), "form_uid", "left_semi")), "__id")
    merged = _keyed(merge_latest(rows, RECORD_KEYS, ORDER))
    coords = F.from_json(
        F.to_json(F.try_variant_get(F.try_parse_json(F.element_at("doc", F.lit("location"))), "$.coordinates", "variant")),
        "array<double>",
    )
    ok = (F.size(coords) >= 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
    g_type, g_coords = _point_from_pair(F.when(ok, F.get(coords, 0)), F.when(ok, F.get(coords, 1)))
    return merged.join(stamps, "form_uid").select(
        "form_uid",
        F.col("_rid").alias("_id"),
        text_fields(F.map_filter("doc", lambda k, v: ~k.isin("__id", "location"))).alias("fields"),
        g_type.alias("g__type"), g_coords.alias("g__coordinates"),
        "dataset_name", F.lit(SOURCE_NAMES["odk"]).alias("data_source"),
    )


def _numeric_json(v: Column) -> Column:
    return v.isNotNull() & ~v.startswith('"') & (v != "null") & v.try_cast("double").isNotNull()


def epicollect_records(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """EpiCollect entries per form keyed by ``ec5_uuid``, Point from the first usable location object."""
    stamps = _form_stamps(forms, "epicollect")
    rows = _with_record_id(documents(submissions.join(stamps.select("form_uid"), "form_uid", "left_semi")), "ec5_uuid")
    merged = _keyed(merge_latest(rows, RECORD_KEYS, ORDER))
    located = merged.withColumn(
        "_locs",
        F.filter(
            F.transform(
                F.map_values("doc"),
                lambda v: F.struct(
                    F.get_json_object(v, "$.latitude").alias("lat"), F.get_json_object(v, "$.longitude").alias("lon"),
                    F.to_json(F.try_variant_get(F.try_parse_json(v), "$.latitude", "variant")).alias("lat_j"),
                    F.to_json(F.try_variant_get(F.try_parse_json(v), "$.longitude", "variant")).alias("lon_j"),
                    v.startswith("{").alias("is_obj"),
                ),
            ),
            lambda x: x["is_obj"] & _numeric_json(x["lat_j"]) & _numeric_json(x["lon_j"]),
        ),
    )
    first = F.get("_locs", 0)
    lat, lon = first["lat"].cast("double"), first["lon"].cast("double")
    g_type, g_coords = _point_from_pair(lon, lat)
    return located.join(stamps, "form_uid").select(
        "form_uid",
        F.col("_rid").alias("_id"),
        text_fields(F.map_filter("doc", lambda k, v: k != "ec5_uuid")).alias("fields"),
        g_type.alias("g__type"), g_coords.alias("g__coordinates"),
        "dataset_name", F.lit(SOURCE_NAMES["epicollect"]).alias("data_source"),
    )


# ---------------------------------------------------------------- form labels

def form_items(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Questions and choices of each form, with their labels in the order of its translations ``tr``."""
    content = F.from_json(
        "content",
        "struct<translations:array<string>, survey:array<map<string,variant>>, choices:array<map<string,variant>>>",
    )
    f = forms.select("form_uid", content.alias("c"))

    def text_of(m: Column, key: str) -> Column:
        return F.variant_get(F.element_at(m, F.lit(key)), "$", "string")

    def labels_of(m: Column) -> Column:
        return F.from_json(F.to_json(F.element_at(m, F.lit("label"))), "array<string>")

    questions = f.select("form_uid", F.col("c.translations").alias("tr"), F.explode("c.survey").alias("q")).select(
        "form_uid", "tr",
        F.coalesce(text_of(F.col("q"), "name"), text_of(F.col("q"), "$autoname")).alias("name"),
        text_of(F.col("q"), "select_from_list_name").alias("list_name"),
        labels_of(F.col("q")).alias("labels"),
    )
    choices = f.select("form_uid", F.col("c.translations").alias("tr"), F.explode("c.choices").alias("ch")).select(
        "form_uid", "tr",
        text_of(F.col("ch"), "list_name").alias("list_name"),
        text_of(F.col("ch"), "name").alias("name"),
        labels_of(F.col("ch")).alias("labels"),
    )
    return questions, choices


def label_rows(forms: DataFrame) -> DataFrame:
    """Label rows for questions and choices, one per item and language, with a content id."""
    questions, choices = form_items(forms)

    def language(tr: Column) -> Column:
        lang = F.regexp_extract(tr, r"\(([^()]*)\)[^()]*$", 1)
        return F.when(tr.isNull() | ~tr.rlike(r"\([^()]*\)"), F.lit(None)).otherwise(lang)

    q_rows = questions.where(F.col("labels").isNotNull()).select(
        "form_uid", F.lit("question").alias("type"), F.lit(None).cast("string").alias("question_name"), "name",
        F.posexplode("labels").alias("i", "label"), "tr",
    )
    users = questions.where(F.col("list_name").isNotNull()).select(
        "form_uid", "list_name", F.col("name").alias("question_name")
    )
    c_rows = choices.where(F.col("labels").isNotNull()).join(users, ["form_uid", "list_name"], "left").select(
        "form_uid", F.lit("choice").alias("type"), "question_name", "name",
        F.posexplode("labels").alias("i", "label"), "tr",
    )
    rows = q_rows.unionByName(c_rows).select(
        "form_uid", "type", "question_name", "name", language(F.get("tr", F.col("i"))).alias("language"), "label"
    ).distinct()
    return rows.withColumn("label_id", label_id("type", "question_name", "name", "language", "label"))


def field_labels(fields: DataFrame, forms: DataFrame) -> DataFrame:
    """What the labels of each distinct field are: ``form_uid, field, names, languages``.

    ``names`` are the choices that its questions offer, ``languages`` holds
    ``language, question_label, choices`` (label by name). A field belongs to the
    questions of its name, else to those with the same last path segment.
    """
    questions, choices = form_items(forms)
    asked = questions.where(F.col("name").isNotNull()).select("form_uid", F.col("name").alias("question"), "list_name").distinct()
    plain = F.when(F.col("source") == "epicollect", F.regexp_replace("field", r"^\d+_", "")).otherwise(F.col("field"))
    last = lambda c: F.element_at(F.split(c, "/"), -1)
    known = fields.select("form_uid", "field").distinct().join(forms.select("form_uid", "source"), "form_uid").withColumn("plain", plain)
    known = known.select("form_uid", "field", "plain", last(F.col("plain")).alias("segment"))
    named = asked.select("form_uid", "question").distinct()
    exact = known.join(named.withColumn("plain", F.col("question")), ["form_uid", "plain"]).select("form_uid", "field", "question")
    others = known.join(exact, ["form_uid", "field"], "left_anti")
    ending = others.join(named.withColumn("segment", last(F.col("question"))), ["form_uid", "segment"]).select("form_uid", "field", "question")
    of_field = exact.unionByName(ending)

    offered = asked.join(choices.select("form_uid", "list_name", "name"), ["form_uid", "list_name"]).join(of_field, ["form_uid", "question"])
    names = offered.groupBy("form_uid", "field").agg(F.collect_set("name").alias("names"))
    labels = label_rows(forms).withColumn("question", F.coalesce("question_name", F.when(F.col("type") == "question", F.col("name"))))
    labels = labels.join(of_field, ["form_uid", "question"]).withColumn("choice", F.when(F.col("type") == "choice", F.col("name")))
    labels = labels.where((F.col("type") == "question") | F.col("choice").isNotNull())
    each = labels.groupBy("form_uid", "field", "language", "choice").agg(F.min("label").alias("label"))
    per_language = each.groupBy("form_uid", "field", "language").agg(
        F.max(F.when(F.col("choice").isNull(), F.col("label"))).alias("question_label"),
        F.map_from_entries(F.collect_list(F.when(F.col("choice").isNotNull(), F.struct("choice", "label")))).alias("choices"),
    )
    languages = per_language.groupBy("form_uid", "field").agg(F.collect_list(F.struct("language", "question_label", "choices")).alias("languages"))
    return languages.join(names, ["form_uid", "field"], "left")


def apply_labels(fields: DataFrame, forms: DataFrame) -> DataFrame:
    """Fields with the labels of their question and of the choices taken, one row per language."""
    labelled = fields.join(field_labels(fields, forms), ["form_uid", "field"], "left").select("form_uid", "sub_id", "field", "value", "names", F.explode_outer("languages").alias("own"))
    taken = F.when(F.array_contains("names", F.col("value")), F.array("value")).otherwise(F.regexp_extract_all("value", F.lit(r"\S+"), F.lit(0)))
    choice_labels = F.transform(taken, lambda name: F.coalesce(F.col("own.choices")[name], name))
    return labelled.select(
        "form_uid", "sub_id", "field", F.col("own.language").alias("language"), "value", F.col("own.question_label").alias("question_label"),
        F.when(F.col("names").isNotNull() & F.col("value").rlike(r"\S"), choice_labels).alias("choice_labels"),
    )


# ---------------------------------------------------------------- attachments and media

def attachment_manifest(submissions: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Every attachment of current submissions, present or pending against the lake."""
    docs = documents(submissions).where(F.col("doc").isNotNull())
    current = latest_row(docs, KEYS, ORDER, ["doc"])
    atts = F.from_json(
        F.element_at("doc", F.lit("_attachments")),
        "array<struct<download_url:string, filename:string, mimetype:string>>",
    )
    items = current.select(*KEYS, F.explode(F.array_distinct(atts)).alias("a")).select(
        *KEYS,
        F.element_at(F.split("a.filename", "/"), -1).alias("file_name"),
        F.col("a.download_url").alias("url"),
        F.col("a.mimetype").alias("mimetype"),
    ).withColumn("target", F.concat(F.lit("datalake/survey_media/"), F.col("file_name")))
    lake = stored_files.where(F.col("store") == "lake").select(F.col("path").alias("target"), F.lit(True).alias("_hit"))
    return items.join(lake, "target", "left").select(
        *KEYS, "file_name", "url", "mimetype", "target",
        F.when(F.col("_hit").isNotNull(), "present").otherwise("pending").alias("status"),
    )


def backlog(manifest: DataFrame) -> DataFrame:
    per = manifest.groupBy("form_uid", "mimetype").agg(
        F.count_if(F.col("status") == "present").alias("present"),
        F.count_if(F.col("status") == "pending").alias("pending"),
    )
    return per.withColumn("pending_share", F.col("pending") / (F.col("present") + F.col("pending")))


def media_questions(forms: DataFrame, media_types: tuple[str, ...] = ("image", "audio", "video")) -> DataFrame:
    survey = F.from_json(F.get_json_object("content", "$.survey"), "array<map<string,string>>")
    q = forms.select("form_uid", F.explode(survey).alias("q")).select(
        "form_uid",
        F.coalesce(F.col("q")["name"], F.col("q")["$autoname"]).alias("qname"),
        F.col("q")["type"].alias("media_type"),
    ).where(F.col("media_type").isin(*media_types))
    return q.select("form_uid", F.element_at(F.split("qname", "/"), -1).alias("question"), "media_type").distinct()


def epicollect_media(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """Media answers of current EpiCollect entries resolved to plain file names."""
    epi = forms.where(F.col("source") == "epicollect")
    docs = documents(submissions.join(epi.select("form_uid"), "form_uid", "left_semi")).where(F.col("doc").isNotNull())
    current = latest_row(docs, KEYS, ORDER, ["doc"])
    entries = current.select(
        "form_uid", json_to_text(F.element_at("doc", F.lit("ec5_uuid"))).alias("ec5_uuid"),
        F.explode("doc").alias("field", "v"),
    ).where(F.col("v").startswith('"'))
    entries = entries.withColumn("value", json_to_text(F.col("v"))).where(F.col("value") != "")
    entries = entries.withColumn("question", F.regexp_replace("field", r"^\d+_", ""))
    j = entries.join(media_questions(epi), ["form_uid", "question"])
    from_url = F.try_url_decode(F.try_parse_url(F.col("value"), F.lit("QUERY"), F.lit("name")))
    return j.select("form_uid", "ec5_uuid", "field", "media_type", F.coalesce(from_url, F.col("value")).alias("file_name"))


# ---------------------------------------------------------------- jobs over a folder of tables

CUTOFF = "2024-07-01T00:00:00Z"


def stored_column_map(submissions: DataFrame, base_dir: str) -> DataFrame:
    """The column map of these submissions, built on the stored one, which takes in the new names."""
    name = f"{warehouse_of(submissions.sparkSession, base_dir)}.submission_columns"
    names = written(column_map(submissions, stored(submissions.sparkSession, name)), "submission-columns")
    queue_new(names, base_dir, "submission_columns", ["form_uid", "original_column"])
    return names


def _load_records(records: DataFrame, submissions: DataFrame, forms: DataFrame, base_dir: str, source: str, id_key: str) -> DataFrame:
    """Upsert a source's records; set aside rows that can't be loaded, with a reason."""
    own = submissions.join(_form_stamps(forms, source).select("form_uid"), "form_uid", "left_semi")
    docs = documents(own)
    nameless = docs.where(F.col("doc").isNotNull() & json_to_text(F.element_at("doc", F.lit(id_key))).isNull())
    refused = quarantined(docs).unionByName(nameless.drop("doc").withColumn("reason", F.lit(f"no {id_key}")))
    queue_new(refused, base_dir, "refused_submissions", ["form_uid", "page_file", "ordinal", "payload"])
    return load_table(records, base_dir, "survey_records", ["form_uid", "_id"])


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "submissions")


def submission_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_records(_subs(spark, base_dir)).select(*KEYS, F.col("doc").alias("fields"), "versions", "last_fetched_at")


def submission_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return long_fields(current_records(_subs(spark, base_dir)))


def submission_column_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored names of all field keys; keys that are new get theirs for good."""
    return stored_column_map(_subs(spark, base_dir), base_dir)


def submission_import_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_preview(_subs(spark, base_dir), CUTOFF)


def submissions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """What newly landed submissions change per form; the merged records become the stored ones."""
    merged, counts = upsert_effect(_subs(spark, base_dir), CUTOFF)
    replace_table(merged, f"{warehouse_of(spark, base_dir)}.submissions_merged")
    return counts


def schema_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_growth(_subs(spark, base_dir))


def form_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_activity(_subs(spark, base_dir), read_table(spark, base_dir, "forms"))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(_subs(spark, base_dir))


def records_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV line per current record; also written as CSV file sets per form under the shared folder."""
    lines = written(csv_lines(written(current_records(_subs(spark, base_dir)), "current-records")), "csv-lines")
    write_csv_per_form(lines, shared_dir(spark, "records-csv"))
    return lines


def raw_payload_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw page items; also written as JSON under one folder per dataset in the shared folder."""
    rows = written(archive_rows(_subs(spark, base_dir)), "archive-rows")
    write_archive(rows, shared_dir(spark, "raw-archive"))
    return rows


def kobo_submissions_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per form and ``_id``, stored with the forms' column names and labels."""
    submissions, forms = _subs(spark, base_dir), read_table(spark, base_dir, "forms")
    own = forms.where(F.col("source") == "kobotoolbox")
    stored_column_map(submissions.join(own.select("form_uid"), "form_uid", "left_semi"), base_dir)
    load_table(label_rows(own), base_dir, "form_labels", ["form_uid", "label_id"])
    return _load_records(kobo_records(submissions, forms), submissions, forms, base_dir, "kobotoolbox", "_id")


def odk_submissions_load(spark: SparkSession, base_dir: str) -> DataFrame:
    submissions, forms = _subs(spark, base_dir), read_table(spark, base_dir, "forms")
    return _load_records(odk_records(submissions, forms), submissions, forms, base_dir, "odk", "__id")


def epicollect_entries_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per form and ``ec5_uuid``; media files not listed before are queued to be fetched."""
    submissions, forms = _subs(spark, base_dir), read_table(spark, base_dir, "forms")
    queue_new(epicollect_media(submissions, forms).select("form_uid", "file_name", "media_type"), base_dir, "survey_media_to_fetch", ["form_uid", "file_name"])
    return _load_records(epicollect_records(submissions, forms), submissions, forms, base_dir, "epicollect", "ec5_uuid")


def form_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(label_rows(read_table(spark, base_dir, "forms")), base_dir, "form_labels", ["form_uid", "label_id"])


def submission_label_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current fields with their labels, also written as JSON lines, one folder per form."""
    fields = written(long_fields(current_records(_subs(spark, base_dir))), "fields")
    labelled = written(apply_labels(fields, read_table(spark, base_dir, "forms")), "labelled-fields")
    labelled.write.partitionBy("form_uid").json(shared_dir(spark, "labelled-exports"))
    return labelled


def landed_items(pages: DataFrame, forms: DataFrame, base_dir: str) -> DataFrame:
    """Items of landed response pages, in order; each form's latest ones are stored by id, refused pages are listed.

    ``pages`` has ``form_uid, page_file, page``. Pages of unknown forms are left out.
    """
    items, refused = service_items(pages.join(forms.select("form_uid", "source"), "form_uid"))
    load_table(refused, base_dir, "refused_pages", ["form_uid", "page_file"])
    items = written(items, "page-items")
    load_table(items.where("record_id is not null"), base_dir, "survey_items", ["form_uid", "record_id"], order=["page_file", "position"])
    return items


def submission_attachment_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every referenced attachment; pending ones not queued before are queued to be fetched."""
    manifest = written(attachment_manifest(_subs(spark, base_dir), read_table(spark, base_dir, "stored_files")), "attachments")
    queue_new(manifest.where(F.col("status") == "pending").select("target", "url", "mimetype"), base_dir, "survey_files_to_fetch", ["target"])
    return manifest


def attachment_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog(attachment_manifest(_subs(spark, base_dir), read_table(spark, base_dir, "stored_files")))


def epicollect_media_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return epicollect_media(_subs(spark, base_dir), read_table(spark, base_dir, "forms"))
