"""Monthly monitoring report per territory, from all sources."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.operators.stored import written
from terrafold.plans.alerts import conform_alerts
from terrafold.plans.observations import current_versions
from terrafold.plans.patrols import observation_rows
from terrafold.plans.submissions import epicollect_records, kobo_records, odk_records
from terrafold.sources.tables import read_table

FIGURES = ["surveys", "observations", "patrol_observations", "change_alerts", "forest_alerts"]


def survey_places(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """``lon, lat, day`` of each survey record with a point; its day is that of its earliest submission."""
    id_keys = {"kobotoolbox": "_id", "odk": "__id", "epicollect": "ec5_uuid"}
    own = submissions.join(forms.select("form_uid", "source"), "form_uid")
    id_key = F.create_map(*(F.lit(x) for pair in id_keys.items() for x in pair))[F.col("source")]
    record_id = F.from_json("payload", "map<string,string>")[id_key]
    first = own.select("form_uid", record_id.alias("_id"), "submitted_at").groupBy("form_uid", "_id").agg(F.min("submitted_at").cast("date").alias("day"))
    # stored first, as the filter below would otherwise merge each record again for every use of its point
    records = [written(load(submissions, forms).select("form_uid", "_id", "g__coordinates"), "survey-places") for load in (kobo_records, odk_records, epicollect_records)]
    placed = functools.reduce(DataFrame.unionByName, records).where("g__coordinates is not null").join(first, ["form_uid", "_id"])
    place = F.from_json("g__coordinates", "array<double>")
    return placed.select(F.get(place, F.lit(0)).alias("lon"), F.get(place, F.lit(1)).alias("lat"), "day")


def in_territories(places: DataFrame, territories: DataFrame) -> DataFrame:
    """``territory_id, year, month, n`` of places (``figure, lon, lat, day``), once for each territory whose box holds them.

    Boxes are dealt to whole degrees, so a place meets only those of its own square.
    """
    number = lambda low, high: F.explode(F.sequence(F.floor(low), F.floor(high)))
    boxes = territories.select("territory_id", "min_lon", "max_lon", "min_lat", "max_lat").where("min_lon <= max_lon and min_lat <= max_lat")
    boxes = boxes.withColumn("east", number("min_lon", "max_lon")).withColumn("north", number("min_lat", "max_lat"))
    squares = places.withColumns({"east": F.floor("lon"), "north": F.floor("lat")})
    held = squares.join(boxes, ["east", "north"]).where("lon between min_lon and max_lon and lat between min_lat and max_lat")
    return held.select("territory_id", "figure", F.year("day").alias("year"), F.month("day").alias("month"))


def monitoring_report(territories: DataFrame, places: DataFrame, dated: DataFrame) -> DataFrame:
    """Counts per territory and month, for months with any record.

    ``places`` has ``figure, lon, lat, day``, ``dated`` has ``figure, territory_id,
    year, month``. Records without a month or of unknown territories are left out.
    """
    rows = in_territories(places, territories).unionByName(dated.join(territories.select("territory_id"), "territory_id", "left_semi").select("territory_id", "figure", "year", "month"))
    count = lambda figure: F.count_if(F.col("figure") == figure).alias(figure)
    return rows.where("year is not null and month is not null").groupBy("territory_id", "year", "month").agg(*map(count, FIGURES))


def _as(figure: str, df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(F.lit(figure).alias("figure"), *columns)


def territory_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    table = lambda name: read_table(spark, base_dir, name)
    day = lambda text: F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").alias("day")
    observed = current_versions(table("observations"), "observation").where("not coalesce(deleted, false) and lat is not null and lon is not null")
    places = [
        _as("surveys", survey_places(table("submissions"), table("forms")), "lon", "lat", "day"),
        _as("observations", observed, "lon", "lat", F.col("created_at").try_cast("timestamp").cast("date").alias("day")),
        _as("patrol_observations", observation_rows(table("patrol_files")), F.col("x").alias("lon"), F.col("y").alias("lat"), day("day_date")),
    ]
    forest = table("forest_alerts").select("territory_id", "alert_kind", "latitude", "longitude", "alert_date").distinct()
    number = lambda name, own: F.col(name).try_cast("int").alias(own)
    dated = [
        _as("change_alerts", conform_alerts(table("change_alerts")), "territory_id", number("year_detec", "year"), number("month_detec", "month")),
        _as("forest_alerts", forest.withColumn("day", day("alert_date")), "territory_id", F.year("day").alias("year"), F.month("day").alias("month")),
    ]
    return monitoring_report(table("territories"), *(functools.reduce(DataFrame.unionByName, parts) for parts in (places, dated)))
