"""Forest point alerts: keyed features, zero-filled daily counts, area filters and exports.

Point alerts come back from area queries, so overlapping queries repeat them.
Each alert is keyed by the digits of its date and coordinates, fire and
deforestation confidences are unified, and daily counts are zero-filled over
a calendar window so that dashboards see every day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.functions.jsontext import coords_text, float_text
from terrafold.operators.export import write_lines
from terrafold.operators.nearby import near_groups
from terrafold.operators.stored import load_table, written
from terrafold.session import shared_dir
from terrafold.sources.tables import read_table

DATA_SOURCE = "Global Forest Watch"
EARTH_RADIUS_M = 6378137.0

# Fire alerts report confidence as a letter; deforestation alerts spell it out.
CONFIDENCE_LETTERS = {"n": "nominal", "l": "low", "h": "high"}


def _has_date() -> Column:
    return F.col("alert_date").isNotNull() & (F.col("alert_date") != "")


def _unified_confidence(c: Column) -> Column:
    out = c
    for letter, word in CONFIDENCE_LETTERS.items():
        out = F.when(c == letter, F.lit(word)).otherwise(out)
    return out


def alert_key(date: Column, lat: Column, lon: Column) -> Column:
    """Every decimal digit of the date, latitude and longitude texts, in order."""
    return F.regexp_replace(F.concat(date, float_text(lat), float_text(lon)), "[^0-9]", "")


def keyed_alerts(alerts: DataFrame) -> DataFrame:
    """One feature row per alert id: latest fetch wins, then alert kind, then confidence."""
    rows = alerts.where(_has_date()).withColumn(
        "alert_id", alert_key(F.col("alert_date"), F.col("latitude"), F.col("longitude"))
    )
    latest = rows.groupBy("alert_id").agg(
        F.max_by(
            F.struct("territory_id", "alert_kind", "latitude", "longitude", "alert_date", "confidence"),
            F.struct("fetched_at", "alert_kind", "confidence", "territory_id", "latitude", "longitude"),
        ).alias("r")
    ).select("alert_id", "r.*")
    parts = F.split("alert_date", "-")
    return latest.select(
        "alert_id",
        "territory_id",
        F.col("alert_kind").alias("alert_type"),
        _unified_confidence(F.col("confidence")).alias("confidence"),
        F.col("alert_date").alias("date_start_t0"),
        F.col("alert_date").alias("date_end_t0"),
        F.col("alert_date").alias("date_start_t1"),
        F.col("alert_date").alias("date_end_t1"),
        F.lpad(F.get(parts, 0), 4, "0").alias("year_detec"),
        F.lpad(F.get(parts, 1), 2, "0").alias("month_detec"),
        F.lpad(F.get(parts, 2), 2, "0").alias("day_detec"),
        F.lit("Point").alias("g__type"),
        coords_text(F.col("longitude"), F.col("latitude")).alias("g__coordinates"),
        F.lit(DATA_SOURCE).alias("data_source"),
        F.col("longitude").alias("_lon"),
        F.col("latitude").alias("_lat"),
    )


def daily_counts(alerts: DataFrame, as_of: str, lookback_months: int) -> DataFrame:
    """Zero-filled counts per (territory, kind, day) from the cut-off month to ``as_of``.

    Distinct alerts are counted per day inside the window first (partial
    aggregation), then each (territory, kind) carries a map of at most one
    entry per window day, and the calendar is generated with ``sequence`` and
    ``explode``: there is no join and no calendar table.
    """
    start = F.trunc(F.add_months(F.lit(as_of).cast("date"), -lookback_months), "month")
    end = F.lit(as_of).cast("date")
    day = F.try_to_date(F.col("alert_date"), "yyyy-MM-dd")
    in_window = _has_date() & (day >= start) & (day <= end)
    counted = (
        alerts.where(in_window)
        .select("territory_id", "alert_kind", "latitude", "longitude", "alert_date", day.alias("day"))
        .groupBy("territory_id", "alert_kind", "day")
        .agg(F.count_distinct("latitude", "longitude", "alert_date").alias("n"))
    )
    pairs = alerts.select("territory_id", "alert_kind").distinct().select(
        "territory_id", "alert_kind", F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("n")
    )
    per_pair = counted.unionByName(pairs).groupBy("territory_id", "alert_kind").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "n")))
        ).alias("by_day")
    )
    days = per_pair.select(
        "territory_id", "alert_kind", "by_day",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("d"),
    )
    return days.select(
        "territory_id",
        F.concat(F.col("alert_kind"), F.lit("_"), F.date_format("d", "yyyy_MM_dd")).alias("_id"),
        F.year("d").cast("short").alias("year"),
        F.month("d").cast("short").alias("month"),
        F.dayofmonth("d").cast("short").alias("day"),
        F.coalesce(F.element_at("by_day", F.col("d")), F.lit(0)).cast("long").alias("total_alerts"),
        F.when(F.col("alert_kind") == "viirs_fire", "fires").otherwise("deforestation").alias("description_alerts"),
        F.col("alert_kind").alias("type_alert"),
        F.lit(DATA_SOURCE).alias("data_source"),
    )


def alert_events(alerts: DataFrame, km: float = 1.0, days: int = 30) -> DataFrame:
    """Fires and clearings: alerts of a territory that spread over neighbouring places and days.

    One row per event, placed where it began; an alert without neighbours is an event too.
    """
    kind = F.when(F.col("alert_kind") == "viirs_fire", "fires").otherwise("deforestation").alias("description_alerts")
    day = F.when(F.col("alert_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("alert_date"), "yyyy-MM-dd")).alias("day")
    points = alerts.select("territory_id", kind, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), day).where("day is not null").distinct()
    of = ["territory_id", "description_alerts"]
    events = near_groups(points, of, km, days).groupBy(*of, "group").agg(
        F.min(F.struct("day", "lat", "lon")).alias("first"), F.max("day").alias("last_date"), F.count("*").alias("alerts"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"), F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    first = [F.col(f"first.{name}").alias(own) for name, own in (("day", "first_date"), ("lat", "latitude"), ("lon", "longitude"))]
    return events.select(*of, *first, "last_date", "alerts", "min_lat", "max_lat", "min_lon", "max_lon")


def inside_territory(alerts: DataFrame, territories: DataFrame, start_date: str) -> DataFrame:
    """Alerts inside their territory's bounding box on or after ``start_date``.

    The date predicate is pushed into the alerts scan; territories is a
    fixed-size dimension that the planner broadcasts by its measured size.
    """
    boxes = territories.select("territory_id", "min_lon", "min_lat", "max_lon", "max_lat")
    day = F.try_to_date(F.col("alert_date"), "yyyy-MM-dd")
    recent = alerts.where(_has_date() & (F.col("alert_date") >= F.lit(start_date)) & (day >= F.lit(start_date).cast("date")))
    joined = recent.join(boxes, "territory_id")
    inside = (
        F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
    )
    return joined.where(inside).select(*alerts.columns)


def geojson_lines(keyed: DataFrame) -> DataFrame:
    """One compact GeoJSON Feature per alert, for line-delimited files and tile builders."""
    props = ["alert_id", "alert_type", "confidence", "date_start_t0", "date_end_t0", "date_start_t1",
             "date_end_t1", "year_detec", "month_detec", "day_detec", "data_source"]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("alert_id").alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array("_lon", "_lat").alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(p) for p in props]).alias("properties"),
    )
    return keyed.select("territory_id", "alert_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("line"))


def to_web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def from_web_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """EPSG:3857 metres to EPSG:4326 degrees (spherical inverse)."""
    lon = F.degrees(x / F.lit(EARTH_RADIUS_M))
    lat = F.degrees(F.atan(F.sinh(y / F.lit(EARTH_RADIUS_M))))
    return lon, lat


def reproject_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Esri point geometries in Web Mercator to Point features in longitude and latitude."""
    lon, lat = from_web_mercator(F.col(x), F.col(y))
    return points.withColumn("g__type", F.lit("Point")).withColumn("lon", lon).withColumn("lat", lat)


# ---------------------------------------------------------------- jobs over a folder of tables

AS_OF = "2024-12-31"


def forest_alerts_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed forest alerts, which also update the stored alerts and daily counts."""
    daily_forest_alert_counts(spark, base_dir)
    return load_table(keyed_alerts(read_table(spark, base_dir, "forest_alerts")).drop("_lon", "_lat"), base_dir, "forest_alerts", ["alert_id"])


def daily_forest_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = daily_counts(read_table(spark, base_dir, "forest_alerts"), AS_OF, 3)
    return load_table(counts, base_dir, "daily_forest_alert_counts", ["territory_id", "_id"])


def forest_alert_area_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return inside_territory(read_table(spark, base_dir, "forest_alerts"),
                            read_table(spark, base_dir, "territories"), "2024-07-01")


def forest_alert_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_events(read_table(spark, base_dir, "forest_alerts"))


def forest_alerts_geojson_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line per forest alert; also written as line-delimited files per territory under the shared folder."""
    lines = written(geojson_lines(keyed_alerts(read_table(spark, base_dir, "forest_alerts"))), "forest-lines")
    write_lines(lines, shared_dir(spark, "forest-geojson"), "territory_id", "line")
    return lines.select("alert_id", "line")


def web_mercator_reprojection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project every forest alert to Web Mercator as an Esri point, then reproject it back."""
    alerts = read_table(spark, base_dir, "forest_alerts").select("latitude", "longitude")
    x, y = to_web_mercator(F.col("longitude"), F.col("latitude"))
    esri = alerts.select("latitude", "longitude", x.alias("x"), y.alias("y"))
    return reproject_points(esri).select("latitude", "longitude", "g__type", "lon", "lat")
