"""The nearest place with known weather, for coordinates that have none.

Points on the globe become points of a unit sphere in space, where the
straight distance grows with the distance along the surface and neither the
180th meridian nor the poles are special.  Space is divided into cubes; a
coordinate only meets places in its own and the adjoining cubes.  Whoever has
found a place no farther than a cube's edge is done, since all nearer places
were among those; the others go on with cubes of twice the size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import decimal_text_to_double
from tillflow.plans.sales import KEPT_SALES_SQL
from tillflow.plans.users import CURRENT_USERS_SQL
from tillflow.plans.weather import PARSED_OBS_SQL
from tillflow.session import work_area

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")


def on_sphere(points: DataFrame) -> DataFrame:
    """Add ``lat_value, lng_value`` and ``x, y, z``; drops pairs that aren't coordinates."""
    numbers = points.withColumns({"lat_value": decimal_text_to_double("lat"), "lng_value": decimal_text_to_double("lng")})
    lat, lng = F.radians("lat_value"), F.radians("lng_value")
    return numbers.where("abs(lat_value) <= 90 AND abs(lng_value) <= 180").withColumns(
        {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    )


def surface_distance(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Kilometres between two points given in degrees (haversine)."""
    up, along = F.radians(F.col(other_lat) - F.col(lat)), F.radians(F.col(other_lng) - F.col(lng))
    part = F.pow(F.sin(up / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(along / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``lat, lng`` of each point with its nearest place: ``near_lat, near_lng, distance_km``.

    Both sides have coordinates as text.  Places at the same distance (to a
    millimetre) go by their text.  Without places there are no rows.
    """
    spark, run = points.sparkSession, work_area(points.sparkSession, "nearest_places")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    places = stored("places", on_sphere(places.select("lat", "lng").distinct())).toDF(
        "near_lat", "near_lng", "near_lat_value", "near_lng_value", *(f"near_{a}" for a in _AXES)
    )
    open_points = stored("points", on_sphere(points.select("lat", "lng").distinct()))
    n = places.count()
    found = []
    # A cube of this size holds few places if they are spread out.
    edge = min(2.0, 2 * math.sqrt(4 * math.pi / max(1, n)))
    while n and not open_points.isEmpty():
        own = {f"cell_{a}": F.floor(F.col(a) / edge) for a in _AXES}
        around = F.explode(F.array(*(F.lit(i) for i in (-1, 0, 1))))
        asked = open_points
        for axis in _AXES:
            asked = asked.withColumn("step", around).withColumn(f"cell_{axis}", own[f"cell_{axis}"] + F.col("step")).drop("step")
        cells = places.withColumns({f"cell_{a}": F.floor(F.col(f"near_{a}") / edge) for a in _AXES})
        far = surface_distance("lat_value", "lng_value", "near_lat_value", "near_lng_value")
        met = asked.join(cells, list(own)).withColumn("distance_km", far)
        best = met.groupBy("lat", "lng").agg(
            F.min(F.struct(F.round("distance_km", 6), "near_lat", "near_lng", "distance_km")).alias("best")
        )
        # All places within a cube's edge of the point were met; at the last size that is every place.
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, edge / 2)) * (1 - 1e-9) if edge < 2 else math.inf
        best = stored(f"found-{len(found)}", best.select("lat", "lng", "best.near_lat", "best.near_lng", "best.distance_km").where(F.col("distance_km") <= reach))
        found.append(best)
        open_points = stored(f"open-{len(found)}", open_points.join(best, ["lat", "lng"], "left_anti"))
        edge = min(2.0, 2 * edge)
    if not found:
        return spark.createDataFrame([], "lat string, lng string, near_lat string, near_lng string, distance_km double")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def nearest_weather_fill(coordinates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Weather of the nearest place that has a known condition, for ``coordinates`` without one."""
    known = snapshot.where(F.col("main_weather").isNotNull())
    gaps = coordinates.join(known, ["lat", "lng"], "left_anti")
    weather = known.select(F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), "main_weather", "temperature")
    return nearest_places(gaps, known).join(weather, ["near_lat", "near_lng"]).select(
        "lat", "lng", "near_lat", "near_lng", "distance_km", "main_weather", "temperature"
    )


# Reference SQL (DuckDB): every gap against every place.
_NUMBER = "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({0}) AS DOUBLE) END"
NEAREST_WEATHER_FILL_SQL = f"""WITH {KEPT_SALES_SQL}, {CURRENT_USERS_SQL}, {PARSED_OBS_SQL}, places AS (
  SELECT *, {_NUMBER.format("lat")} AS a, {_NUMBER.format("lng")} AS o FROM snapshot WHERE main_weather IS NOT NULL
), gaps AS (
  SELECT *, {_NUMBER.format("lat")} AS a, {_NUMBER.format("lng")} AS o FROM (
    SELECT DISTINCT address.geo.lat AS lat, address.geo.lng AS lng FROM current_users
    WHERE id IN (SELECT customer_id FROM kept) AND address.geo.lat IS NOT NULL AND address.geo.lng IS NOT NULL)
  WHERE (lat, lng) NOT IN (SELECT (lat, lng) FROM places)
), met AS (
  SELECT g.lat, g.lng, p.lat AS near_lat, p.lng AS near_lng, p.main_weather, p.temperature,
         2 * 6371 * asin(least(1, sqrt(power(sin(radians(p.a - g.a) / 2), 2)
           + cos(radians(g.a)) * cos(radians(p.a)) * power(sin(radians(p.o - g.o) / 2), 2)))) AS distance_km
  FROM gaps g, places p WHERE abs(g.a) <= 90 AND abs(g.o) <= 180 AND abs(p.a) <= 90 AND abs(p.o) <= 180
)
SELECT lat, lng, near_lat, near_lng, distance_km, main_weather, temperature FROM met
QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY round(distance_km, 6), near_lat, near_lng) = 1"""
