"""Change-detection alerts: file checks, typed load, history, statistics and outboxes.

Landed alert features arrive one row per feature with the file they came from.
A file holding a GeometryCollection is refused whole; the remaining features are
conformed to the fixed alerts schema and keyed by a UUIDv5 of the alert id.
Monthly history totals are loaded beside them, and per territory the newest
period of either source feeds the notification outbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.functions.dates import cutoff_pair, label_to_triple, period_at_least
from terrafold.functions.ids import content_key, uuid5
from terrafold.operators.export import write_feature_collections
from terrafold.operators.nearby import near_pairs
from terrafold.operators.pairs import pair_with_all
from terrafold.operators.stored import load_table, queue_new, stored, warehouse_of, written
from terrafold.plans.observations import current_versions
from terrafold.session import shared_dir
from terrafold.sources.tables import read_table

GEOMETRY_COLLECTION = "GeometryCollection"

# Columns of the fixed alerts table, in stored order.
ALERT_COLUMNS = [
    "_id", "alert_id", "territory_id", "alert_type",
    "date_start_t0", "date_end_t0", "date_start_t1", "date_end_t1",
    "day_detec", "month_detec", "year_detec",
    "basin_id", "count", "grid", "label",
    "area_alert_ha", "length_alert_km", "confidence",
    "g__type", "g__coordinates", "source_file_name",
]

HISTORY_COLUMNS = [
    "_id", "territory_id", "type_alert", "month", "year",
    "total_alerts", "description_alerts", "confidence", "data_source",
]

#: What makes an outbound record or message one that was queued before.
PAYLOAD_KEY = ["project_id", "source_id"]
MESSAGE_KEY = ["territory_id", "recipient", "date", "total_alerts"]

STATS_COLUMNS = ["territory_id", "total_alerts", "description_alerts", "date"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _readable_words(c: Column) -> Column:
    return F.regexp_replace(c, "_", " ")


def _sorted_join(values: Column) -> Column:
    return F.array_join(F.array_sort(values), ", ")


# ---------------------------------------------------------------- file checks

def validate_alert_files(alerts: DataFrame) -> DataFrame:
    """One row per landed file with feature counts and its accept/reject status."""
    gc = F.col("geometry_type") == F.lit(GEOMETRY_COLLECTION)
    bad_coords = ~gc & F.coalesce(F.json_array_length("coordinates").isNull(), F.lit(True))
    return (
        alerts.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.count_if(_blank(F.col("alert_id"))).alias("missing_id"),
            F.count_if(gc).alias("geometry_collections"),
            F.count_if(bad_coords).alias("bad_coordinates"),
        )
        .withColumn("status", F.when(F.col("geometry_collections") > 0, "rejected").otherwise("accepted"))
    )


def rejected_alert_files(alerts: DataFrame) -> DataFrame:
    """Files refused for loading, with the reason."""
    return (
        validate_alert_files(alerts)
        .where(F.col("status") == "rejected")
        .select("source_file", F.lit("geometry collection feature").alias("reason"), "features")
    )


def loadable_alert_rows(alerts: DataFrame) -> DataFrame:
    """Rows of accepted files that carry an alert id.

    The few files holding a GeometryCollection are found by a filter that the
    scan applies, so that no file's rows have to meet in one task. Rows without
    a source file are judged one by one.
    """
    refused = F.col("geometry_type") == GEOMETRY_COLLECTION
    files = alerts.where(refused & F.col("source_file").isNotNull()).select("source_file").distinct()
    kept = alerts.where(~F.coalesce(refused, F.lit(False)) & ~_blank(F.col("alert_id")))
    return kept.join(files, "source_file", "left_anti")


# ---------------------------------------------------------------- typed load

def conform_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts table of all rows that may be loaded."""
    return typed_alerts(loadable_alert_rows(alerts))


def typed_alerts(rows: DataFrame) -> DataFrame:
    """One typed row per alert id, keyed by UUIDv5(DNS, alert_id).

    When an alert repeats, the row with the greatest (source_file, count,
    confidence) wins, NULL confidence lowest. ``max_by`` aggregates partially on
    the map side, so repeats collapse before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    # remaining columns break exact ties so the pick does not depend on partitioning
    rest = [c for c in rows.columns if c not in ("source_file", "count", "confidence", "alert_id")]
    order = F.struct("source_file", "count", "confidence", *rest)
    latest = rows.groupBy("alert_id").agg(F.max_by(payload, order).alias("r")).select("r.*")
    return latest.select(
        uuid5(F.col("alert_id")).alias("_id"),
        "alert_id", "territory_id", "alert_type",
        "date_start_t0", "date_end_t0", "date_start_t1", "date_end_t1",
        "day_detec", "month_detec", "year_detec",
        "basin_id", "count", "grid", "label",
        "area_alert_ha", "length_alert_km", "confidence",
        F.col("geometry_type").alias("g__type"),
        F.col("coordinates").alias("g__coordinates"),
        F.col("source_file").alias("source_file_name"),
    )


def file_digests(alerts: DataFrame) -> DataFrame:
    """``source_file, digest`` of what each landed file holds, whatever the order of its rows."""
    hashed = F.xxhash64(*alerts.columns).cast("decimal(20,0)")
    return alerts.groupBy("source_file").agg(F.concat_ws(":", F.count("*"), F.sum(hashed)).alias("digest"))


def load_changed_alerts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Upsert the alerts of landed files that are new or have changed since the last load.

    Returns those alerts and the digests of their files. The load counts as done
    once :func:`finish_alert_load` has stored the digests.
    """
    landed = read_table(spark, base_dir, "change_alerts")
    digests, known = file_digests(landed), stored(spark, f"{warehouse_of(spark, base_dir)}.alert_files")
    if known is not None:
        digests = digests.join(known, ["source_file", "digest"], "left_anti")
    digests = written(digests, "alert-files")
    rows = loadable_alert_rows(landed)
    touched = rows.join(digests, "source_file", "left_semi").select("alert_id").distinct()
    return load_table(typed_alerts(rows.join(touched, "alert_id", "left_semi")), base_dir, "alerts"), digests


def finish_alert_load(digests: DataFrame, base_dir: str) -> None:
    load_table(digests, base_dir, "alert_files", ["source_file"])


def conform_history(history: DataFrame, as_of: str, lookback_months: int | None) -> DataFrame:
    """The history table: rows in the lookback window, NaN confidence as NULL, keyed by content.

    Rows equal in (territory_id, month, year, description_alerts, confidence)
    are one row: the greatest (source_file, total_alerts, type_alert).
    """
    h = history
    if lookback_months is not None:
        h = h.where(period_at_least(F.col("year"), F.col("month"), cutoff_pair(as_of, lookback_months)))
    h = h.withColumn("confidence", F.when(F.isnan("confidence"), F.lit(None)).otherwise(F.col("confidence")))
    key_cols = ["territory_id", "month", "year", "description_alerts", "confidence"]
    kept = (
        h.groupBy(*key_cols)
        .agg(F.max_by(F.struct("type_alert", "total_alerts"),
                      F.struct("source_file", "total_alerts", "type_alert")).alias("r"))
        .select(*key_cols, "r.*")
    )
    return kept.select(
        content_key(*key_cols).alias("_id"),
        "territory_id", "type_alert", "month", "year", "total_alerts", "description_alerts",
        F.col("confidence").cast("float").alias("confidence"),
        F.lit("history").alias("data_source"),
    )


# ---------------------------------------------------------------- statistics

def latest_history_summary(history: DataFrame) -> DataFrame:
    """Per territory, totals and descriptions of its latest (year, month) of history."""
    distinct_rows = history.dropDuplicates()
    per_period = distinct_rows.groupBy("territory_id", "year", "month").agg(
        F.sum("total_alerts").alias("total_alerts"),
        F.collect_set(_readable_words(F.col("description_alerts"))).alias("descs"),
    )
    latest = per_period.groupBy("territory_id").agg(
        F.max_by(F.struct("total_alerts", "descs", "year", "month"), F.struct("year", "month")).alias("r")
    )
    return latest.select(
        "territory_id",
        F.col("r.total_alerts").cast("long").alias("total_alerts"),
        _sorted_join(F.col("r.descs")).alias("description_alerts"),
        F.concat_ws("/", F.col("r.month").cast("int").cast("string"), F.col("r.year").cast("int").cast("string")).alias("date"),
    )


def latest_alert_summary(loaded: DataFrame) -> DataFrame:
    """Per territory, count, types and date of its latest valid detection month.

    Month and year are compared as integers, so ``"09"`` and ``"9"`` are the same month.
    """
    valid = loaded.select(
        "territory_id", "alert_type",
        F.col("year_detec").try_cast("int").alias("y"),
        F.col("month_detec").try_cast("int").alias("m"),
        F.col("day_detec").try_cast("int").alias("d"),
    ).where(F.col("y").isNotNull() & F.col("m").isNotNull())
    per_month = valid.groupBy("territory_id", "y", "m").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(_readable_words(F.col("alert_type"))).alias("types"),
        F.max("d").alias("max_day"),
    )
    latest = per_month.groupBy("territory_id").agg(
        F.max_by(F.struct("n", "types", "max_day", "y", "m"), F.struct("y", "m")).alias("r")
    )
    month_year = F.concat_ws("/", F.col("r.m").cast("string"), F.col("r.y").cast("string"))
    return latest.select(
        "territory_id",
        F.col("r.n").cast("long").alias("total_alerts"),
        _sorted_join(F.col("r.types")).alias("description_alerts"),
        F.when(F.col("r.max_day").isNotNull(), F.concat_ws("/", F.col("r.max_day").cast("string"), month_year))
        .otherwise(month_year).alias("date"),
    )


def choose_latest(history_stats: DataFrame, alert_stats: DataFrame) -> DataFrame:
    """Per territory the newer summary; the alert summary wins only when strictly newer."""
    both = history_stats.select(*STATS_COLUMNS, F.lit("history").alias("origin"), F.lit(1).alias("pri")).unionByName(
        alert_stats.select(*STATS_COLUMNS, F.lit("alerts").alias("origin"), F.lit(0).alias("pri"))
    )
    t = label_to_triple(F.col("date"))
    ranked = both.withColumn("_ord", F.struct(t["year"], t["month"], t["day"], F.col("pri")))
    chosen = ranked.groupBy("territory_id").agg(
        F.max_by(F.struct("total_alerts", "description_alerts", "date", "origin"), F.col("_ord")).alias("r")
    )
    return chosen.select("territory_id", "r.*")


def territory_monthly(loaded: DataFrame, history: DataFrame) -> DataFrame:
    """Per (territory, year, month) loaded alert figures beside reported history totals.

    Both sources are unioned and aggregated once, instead of a full outer join.
    """
    a = loaded.select(
        "territory_id",
        F.col("year_detec").try_cast("int").alias("year"),
        F.col("month_detec").try_cast("int").alias("month"),
        F.col("alert_id"),
        F.col("area_alert_ha"),
        F.lit(None).cast("long").alias("reported"),
        _readable_words(F.col("alert_type")).alias("kind"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    h = (
        history.withColumn("confidence", F.when(F.isnan("confidence"), F.lit(None)).otherwise(F.col("confidence")))
        .dropDuplicates()
        .select(
            "territory_id",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.lit(None).cast("string").alias("alert_id"),
            F.lit(None).cast("double").alias("area_alert_ha"),
            F.col("total_alerts").alias("reported"),
            _readable_words(F.col("description_alerts")).alias("kind"),
        )
    )
    return (
        a.unionByName(h)
        .groupBy("territory_id", "year", "month")
        .agg(
            F.count_distinct("alert_id").alias("loaded_alerts"),
            F.sum("area_alert_ha").alias("loaded_area_ha"),
            F.sum("reported").alias("reported_alerts"),
            _sorted_join(F.collect_set("kind")).alias("types"),
        )
    )


# ---------------------------------------------------------------- checks on the ground

def alert_places(loaded: DataFrame) -> DataFrame:
    """Add ``lat, lon``: the middle of the box around all positions of an alert's geometry."""
    numbers = lambda place: F.transform(F.regexp_extract_all("g__coordinates", F.lit(r"\[\s*([-+.0-9eE]+)\s*,\s*([-+.0-9eE]+)"), F.lit(place)), lambda n: n.try_cast("double"))
    middle = lambda values: (F.array_min(values) + F.array_max(values)) / 2
    return loaded.withColumns({"lon": middle(numbers(1)), "lat": middle(numbers(2))})


def field_verification(loaded: DataFrame, observations: DataFrame, km: float = 10.0, days: int = 90) -> DataFrame:
    """Per alert, how many field observations were made near it in the weeks after it, the nearest and the first.

    ``observations`` has ``lat, lon, created_at``, one row each. An alert may
    have very many checks. Numbers in the order of ``created_at`` stand for the
    texts, since Spark can add up numbers as the pairs come but has to sort all
    pairs to find the smallest text.
    """
    ended = F.when(F.col("date_end_t1").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("date_end_t1"), "yyyy-MM-dd"))
    places = alert_places(loaded).select("alert_id", "lat", "lon", ended.alias("day"))
    seen = observations.select("lat", "lon", "created_at", F.col("created_at").try_cast("timestamp").cast("date").alias("day"))
    seen = written(seen.orderBy("created_at").withColumn("place", F.monotonically_increasing_id()), "observations-in-order")
    checks = near_pairs(places, seen.drop("created_at"), km, days).groupBy("alert_id").agg(
        F.count("*").alias("observations"), F.min("km").alias("nearest_km"), F.min("place").alias("place")
    )
    checks = checks.join(seen.select("place", F.col("created_at").alias("first_checked_at")), "place")
    return loaded.select("alert_id", "territory_id").join(checks, "alert_id", "left").select(
        "alert_id", "territory_id", F.coalesce("observations", F.lit(0)).alias("observations"), "nearest_km", "first_checked_at"
    )


# ---------------------------------------------------------------- delivery

def _alert_ids(loaded: DataFrame) -> DataFrame:
    return loaded.select("alert_id").where(~_blank(F.col("alert_id"))).distinct()


def _projects(posted: DataFrame) -> DataFrame:
    return posted.select("project_id").distinct()


def undelivered(alerts: DataFrame, posted: DataFrame) -> DataFrame:
    """Per project, the alerts (with any payload columns) whose id it has not received."""
    pairs = pair_with_all(alerts, _projects(posted))
    delivered = posted.where(F.col("source_id").isNotNull()).select(
        "project_id", F.col("source_id").alias("alert_id")
    )
    return pairs.join(delivered, ["project_id", "alert_id"], "left_anti")


def unposted(loaded: DataFrame, posted: DataFrame) -> DataFrame:
    return undelivered(_alert_ids(loaded), posted).select("project_id", "alert_id")


def _t15(date_text: Column, other: Column) -> Column:
    """The date at 15:00 UTC; null unless both dates of the pair are ISO dates."""
    ok = lambda text: text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return F.when(ok(date_text) & ok(other), F.concat(date_text, F.lit("T15:00:00Z")))


def alert_payload_rows(loaded: DataFrame, posted: DataFrame) -> DataFrame:
    """Outbound records, one per undelivered (project, alert).

    Payload columns are built once per alert and carried through the pairing,
    so no second join back to the alerts table is needed. Rows whose t0 dates
    are not ISO dates carry NULL dates (see :func:`payload_rejects`).
    """
    payload = loaded.where(~_blank(F.col("alert_id"))).select(
        "alert_id",
        _t15(F.col("date_start_t0"), F.col("date_end_t0")).alias("detection_start"),
        _t15(F.col("date_end_t0"), F.col("date_start_t0")).alias("detection_end"),
        F.col("g__type").alias("geometry_type"),
        F.col("g__coordinates").alias("coordinates"),
        "alert_type",
    )
    rows = undelivered(payload, posted)
    return rows.select(
        "project_id", F.col("alert_id").alias("source_id"),
        "detection_start", "detection_end", "geometry_type", "coordinates", "alert_type",
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("detection_start").isNull() | F.col("detection_end").isNull())


def delivery_status(loaded: DataFrame, posted: DataFrame) -> DataFrame:
    """Per project: alerts delivered, pending, foreign posts and the last post time."""
    alerts = _alert_ids(loaded)
    n_alerts = alerts.groupBy().agg(F.count(F.lit(1)).alias("n")).scalar()
    sources = posted.where(F.col("source_id").isNotNull()).select("project_id", "source_id").distinct()
    matched = sources.join(alerts.select(F.col("alert_id").alias("source_id"), F.lit(True).alias("known")),
                           "source_id", "left")
    per_project = matched.groupBy("project_id").agg(
        F.count_if(F.col("known").isNotNull()).alias("delivered"),
        F.count_if(F.col("known").isNull()).alias("foreign_posts"),
    )
    last = posted.groupBy("project_id").agg(F.max("posted_at").alias("last_posted_at"))
    return (
        last.join(per_project, "project_id", "left")
        .select(
            "project_id",
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
            (F.lit(n_alerts) - F.coalesce("delivered", F.lit(0))).cast("long").alias("pending"),
            F.coalesce("foreign_posts", F.lit(0)).cast("long").alias("foreign_posts"),
            "last_posted_at",
        )
    )


def notification_rows(loaded: DataFrame, chosen: DataFrame, territories: DataFrame) -> DataFrame:
    """One message per (territory, recipient) for territories with loaded alerts and statistics."""
    with_alerts = loaded.select("territory_id").distinct()
    recipients = territories.select(
        "territory_id", "dashboard_url",
        F.explode(F.array_distinct(F.filter("recipients", lambda r: r.isNotNull() & (r != "")))).alias("recipient"),
    )
    return (
        chosen.join(with_alerts, "territory_id", "left_semi")
        .join(recipients, "territory_id")
        .select("territory_id", "recipient", "total_alerts", "date", "description_alerts", "dashboard_url")
    )


# ---------------------------------------------------------------- file sync

def sync_selection(stored_files: DataFrame, as_of: str, lookback_months: int) -> DataFrame:
    """Bucket alert files inside the lookback window and the folder each lands in."""
    parts = F.split("path", "/")
    name = F.element_at(parts, -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    ext = F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))
    year = F.get(parts, 2).try_cast("int")
    month = F.get(parts, 3).try_cast("int")
    alert_id = F.element_at(F.split(stem, "_"), -1)
    lowered = F.lower(F.col("path"))
    suffix_ok = lowered.endswith(".geojson") | lowered.endswith(".tif") | lowered.endswith(".tiff")
    base = F.concat_ws("/", F.get(parts, 0), F.get(parts, 2), F.get(parts, 3), alert_id)
    return (
        stored_files.where(F.col("store") == "bucket")
        .select("path", parts.alias("_p"))
        .where(suffix_ok & (F.size("_p") >= 4) & year.isNotNull() & month.isNotNull())
        .where(period_at_least(year, month, cutoff_pair(as_of, lookback_months)))
        .select(
            "path",
            F.get(parts, 0).try_cast("long").alias("territory_id"),
            year.alias("year"),
            month.alias("month"),
            alert_id.alias("alert_id"),
            F.when(ext == "geojson", "vector").otherwise("raster").alias("kind"),
            F.when(ext == "geojson", base).otherwise(F.concat(base, F.lit("/images"))).alias("target_dir"),
        )
    )


def changed_files(stored_files: DataFrame, lake_prefix: str = "datalake/alerts/") -> DataFrame:
    """Bucket objects whose lake copy is missing ('new') or has another digest ('changed')."""
    bucket = stored_files.where(F.col("store") == "bucket").select("path", "length", F.col("md5").alias("b64"))
    lake = stored_files.where((F.col("store") == "lake") & F.col("path").startswith(lake_prefix)).select(
        F.substring("path", len(lake_prefix) + 1, 1 << 20).alias("path"), F.col("md5").alias("hex"), F.lit(True).alias("copied")
    )
    j = bucket.join(lake, "path", "left")
    bucket_hex = F.lower(F.hex(F.try_to_binary(F.col("b64"), F.lit("base64"))))
    reason = (
        F.when(F.col("copied").isNull(), "new")
        .when(F.col("hex").isNull() | bucket_hex.isNull() | (F.lower("hex") != bucket_hex), "changed")
    )
    return j.select("path", reason.alias("reason"), "length").where(F.col("reason").isNotNull())


def missing_previews(stored_files: DataFrame, store: str = "bucket") -> DataFrame:
    """Alert rasters (``.tif``/``.tiff``) that have no ``.jpg`` preview with the same stem in the same store."""
    files = stored_files.where(F.col("store") == store).select("path")
    stem = F.regexp_replace("path", r"\.[^./]*$", "")
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    rasters = files.where(ext.isin("tif", "tiff")).select("path", stem.alias("stem"))
    previews = files.where(ext.isin("jpg", "jpeg")).select(stem.alias("stem")).distinct()
    return rasters.join(previews, "stem", "left_anti").select(
        "path", F.concat(F.col("stem"), F.lit(".jpg")).alias("preview_path")
    )


# ---------------------------------------------------------------- exports

def alert_features(loaded: DataFrame) -> DataFrame:
    """GeoJSON Feature text per loaded alert; the inverse of feature flattening."""
    props = [c for c in loaded.columns if c not in ("_id", "g__type", "g__coordinates")]
    geometry = F.when(
        F.col("g__type").isNotNull() & F.col("g__coordinates").isNotNull(),
        F.struct(F.col("g__type").alias("type"), F.try_parse_json("g__coordinates").alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("_id").alias("id"),
        geometry.alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
    )
    return loaded.select("territory_id", "_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


# ---------------------------------------------------------------- jobs over a folder of tables

AS_OF = "2024-12-31"


def _loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_alerts(read_table(spark, base_dir, "change_alerts"))


def change_alerts_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, keyed alerts of all landed features; those of changed files go into the stored alerts table."""
    finish_alert_load(load_changed_alerts(spark, base_dir)[1], base_dir)
    return _loaded(spark, base_dir)


def alert_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows of the last six months before 2024-12-31, keyed by content."""
    return load_table(conform_history(read_table(spark, base_dir, "alert_history"), AS_OF, 6), base_dir, "alert_history")


def latest_history_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_history_summary(read_table(spark, base_dir, "alert_history"))


def latest_alert_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_alert_summary(_loaded(spark, base_dir))


def choose_latest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return choose_latest(
        latest_history_summary(read_table(spark, base_dir, "alert_history")),
        latest_alert_summary(_loaded(spark, base_dir)),
    )


def alert_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file with its status; refused ones are also listed with the reason in ``rejected_alert_files``."""
    alerts = read_table(spark, base_dir, "change_alerts")
    load_table(rejected_alert_files(alerts), base_dir, "rejected_alert_files", ["source_file"])
    return validate_alert_files(alerts)


def territory_monthly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return territory_monthly(_loaded(spark, base_dir), read_table(spark, base_dir, "alert_history"))


def unposted_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return unposted(_loaded(spark, base_dir), read_table(spark, base_dir, "posted_alerts"))


def alert_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records to post; those not queued before also go to the outbox ``alert_outbox``."""
    payloads = written(alert_payload_rows(_loaded(spark, base_dir), read_table(spark, base_dir, "posted_alerts")), "alert-payloads")
    queue_new(payloads.join(payload_rejects(payloads).select("source_id"), "source_id", "left_anti"), base_dir, "alert_outbox", PAYLOAD_KEY)
    return payloads


def alert_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_status(_loaded(spark, base_dir), read_table(spark, base_dir, "posted_alerts"))


def alert_notification_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = _loaded(spark, base_dir)
    chosen = choose_latest(latest_history_summary(read_table(spark, base_dir, "alert_history")),
                           latest_alert_summary(loaded))
    messages = written(notification_rows(loaded, chosen, read_table(spark, base_dir, "territories")), "messages")
    queue_new(messages, base_dir, "notification_outbox", MESSAGE_KEY)
    return messages


def alert_field_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = read_table(spark, base_dir, "observations").select("project_id", "doc_id", "doc_type", "version_id", "updated_at", "created_at", "deleted", "lat", "lon")
    observations = current_versions(versions, "observation")
    return field_verification(_loaded(spark, base_dir), observations.where("not coalesce(deleted, false)"))


def alert_file_sync_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync_selection(read_table(spark, base_dir, "stored_files"), AS_OF, 3)


def changed_alert_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return changed_files(read_table(spark, base_dir, "stored_files"))


def alerts_geojson_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature per loaded alert; also written as FeatureCollection files per territory under the shared folder."""
    features = written(alert_features(_loaded(spark, base_dir)), "alert-features")
    write_feature_collections(features, shared_dir(spark, "alerts-geojson"))
    return features
