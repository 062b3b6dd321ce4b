"""Join and group what lies close together on the globe and in time, without comparing all pairs.

Places become points of a sphere in three dimensions, so that neither the poles
nor the 180th meridian need care, and space is divided into cubes. A straight
line is never longer than the way along the surface, so no neighbour is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafold.operators.components import connected_components
from terrafold.operators.stored import written

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the surface, exact also for very close points."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_sphere_point(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``x, y, z`` in km from the earth's centre."""
    a, b = F.radians(lat), F.radians(lon)
    return df.withColumns({"x": EARTH_RADIUS_KM * F.cos(a) * F.cos(b), "y": EARTH_RADIUS_KM * F.cos(a) * F.sin(b), "z": EARTH_RADIUS_KM * F.sin(a)})


def _reached(low: Column, high: Column, side: float) -> Column:
    """Numbers of the intervals that a range touches."""
    return F.sequence(F.floor(low / side), F.floor(high / side))


def near_pairs(places: DataFrame, others: DataFrame, km: float, days: int) -> DataFrame:
    """Rows of ``others`` at most ``km`` from a place and 0 to ``days`` days after it, with their distance ``km``.

    Both have ``lat, lon, day``; other columns must have different names. Each
    place goes to the few cells of space and time that its range touches, each
    other row to its own. Rows without a place or day have no partners.
    """
    side, span = 2.0 * km, days + 1
    full = lambda df: with_sphere_point(df.where("lat is not null and lon is not null and day is not null"))
    number = lambda day: F.unix_date(day)
    near = full(places)
    for axis in AXES:
        near = near.withColumn(f"cell_{axis}", F.explode(_reached(F.col(axis) - km, F.col(axis) + km, side)))
    near = near.withColumn("cell_t", F.explode(_reached(number(F.col("day")), number(F.col("day")) + days, span)))
    near = near.drop(*AXES).withColumnsRenamed({"lat": "_lat", "lon": "_lon", "day": "_day"})
    cells = {f"cell_{axis}": F.floor(F.col(axis) / side) for axis in AXES} | {"cell_t": F.floor(number(F.col("day")) / span)}
    joined = near.join(full(others).withColumns(cells).drop(*AXES), list(cells)).drop(*cells)
    joined = joined.withColumn("km", great_circle_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")))
    return joined.where((F.col("km") <= km) & F.date_diff("day", "_day").between(0, days)).drop("_lat", "_lon", "_day")


def near_groups(points: DataFrame, within: list[str], km: float, days: int) -> DataFrame:
    """Add ``group`` to points: equal for points that steps of at most ``km`` and ``days`` lead between.

    ``points`` has ``lat, lon, day``, all given, and no repeated rows. Only points
    equal in the columns ``within`` belong together. Cells are so small that all
    their points are linked, so cells are what is grouped. Most neighbouring
    cells prove linked by their outermost points; points are compared one by
    one only for the rest, and only those that lie within reach of the other cell.
    """
    side, span = 0.999 * km / 3**0.5, days + 1
    cells = [F.floor(F.col(axis) / side) for axis in AXES] + [F.floor(F.unix_date("day") / span)]
    points = with_sphere_point(points).withColumn("t", F.unix_date("day").cast("double"))
    points = written(points.withColumn("cell", F.xxhash64(*within, *cells)), "points")
    axes = (*AXES, "t")
    spot = F.struct("lat", "lon", "t")
    bounds = [f(axis).alias(f"{name}_{axis}") for axis in axes for name, f in (("low", F.min), ("high", F.max))]
    outermost = F.array_distinct(F.array(*(f(spot, axis) for axis in axes for f in (F.min_by, F.max_by))))
    boxes = written(points.groupBy("cell", *within).agg(*bounds, outermost.alias("spots")), "cells")

    # a box meets others in coarse blocks that its surroundings touch
    reach, coarse = {"t": days}, {"t": 2.0 * span}
    blocks = boxes
    for axis in axes:
        most = reach.get(axis, km) / 2
        blocks = blocks.withColumn(f"block_{axis}", F.explode(_reached(F.col(f"low_{axis}") - most, F.col(f"high_{axis}") + most, coarse.get(axis, 2.0 * km))))
    keys = [*within, *(f"block_{axis}" for axis in axes)]
    other = blocks.select(*keys, *(F.col(c).alias(f"other_{c}") for c in boxes.columns if c not in within))
    apart = lambda axis: F.greatest(F.col(f"other_low_{axis}") - F.col(f"high_{axis}"), F.col(f"low_{axis}") - F.col(f"other_high_{axis}"), F.lit(0.0))
    close = (F.sqrt(sum(F.pow(apart(axis), 2) for axis in AXES)) <= km) & (apart("t") <= days)
    linked = lambda a, b: (great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= km) & (F.abs(a["t"] - b["t"]) <= days)
    met = F.exists("spots", lambda a: F.exists("other_spots", lambda b: linked(a, b)))
    pairs = blocks.join(other, keys).where((F.col("cell") < F.col("other_cell")) & close)
    box = lambda prefix: F.struct(*(F.col(f"{prefix}{name}_{axis}").alias(f"{name}_{axis}") for axis in axes for name in ("low", "high")))
    pairs = pairs.select(F.col("cell").alias("a"), F.col("other_cell").alias("b"), met.alias("met"), box("").alias("box"), box("other_").alias("other_box"))
    pairs = written(pairs.dropDuplicates(["a", "b"]), "cell-pairs")

    open_pairs = pairs.where("not met")
    beyond = lambda box, axis: F.greatest(box[f"low_{axis}"] - F.col(axis), F.col(axis) - box[f"high_{axis}"], F.lit(0.0))
    within_reach = lambda box: (F.sqrt(sum(F.pow(beyond(F.col(box), axis), 2) for axis in AXES)) <= km) & (beyond(F.col(box), "t") <= days)
    places = points.select("cell", *axes, spot.alias("spot"))
    one = open_pairs.join(places, F.col("a") == F.col("cell")).where(within_reach("other_box")).select("a", "b", "box", F.col("spot").alias("one"))
    two = open_pairs.join(places, F.col("b") == F.col("cell")).where(within_reach("box")).select("a", "b", F.col("spot").alias("two"))
    found = one.join(two, ["a", "b"]).where(linked(F.col("one"), F.col("two"))).select("a", "b").distinct()

    roots = connected_components(pairs.where("met").select("a", "b").unionByName(found))
    grouped = points.join(roots, F.col("cell") == F.col("node"), "left")
    return grouped.withColumn("group", F.coalesce("root", "cell")).drop("x", "y", "z", "t", "cell", "node", "root")
