"""Saved weather lookups to one weather snapshot per request coordinate.

The weather service is asked by coordinate text and returns a document
without a date, so a snapshot describes the weather at lookup time, not
on the day of a sale.  The usable lookup of a coordinate is the latest
one with status 200 whose reply parses as a JSON or Python-literal dict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions import main_weather, parse_payload, payload_to_json
from tillflow.operators import keep_last

SNAPSHOT_COLUMNS = [
    "lat",
    "lng",
    "main_weather",
    "description",
    "temperature",
    "humidity",
    "coord_lat",
    "coord_lon",
    "fetched_at",
]


def parse_weather_payload(obs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every saved reply with its typed fields; ``parsed`` marks readable replies.

    Unreadable replies (null, truncated, an error text, not a dict) have
    ``parsed`` false and null fields.  ``conditions`` is the length of the
    ``weather`` list, 0 when it is missing.  ``keep`` names extra input
    columns to carry along.
    """
    doc = parse_payload("payload")
    parsed = obs.withColumn("doc", doc)
    first = F.get(F.col("doc.weather"), 0)
    return parsed.select(
        "lat",
        "lng",
        "fetched_at",
        "status",
        F.col("doc").isNotNull().alias("parsed"),
        main_weather("doc").alias("main_weather"),
        first.getField("description").alias("description"),
        F.col("doc.main.temp").alias("temperature"),
        F.col("doc.main.humidity").alias("humidity"),
        F.col("doc.coord.lat").alias("coord_lat"),
        F.col("doc.coord.lon").alias("coord_lon"),
        F.when(F.col("doc").isNull(), F.lit(None))
        .when(F.col("doc.weather").isNull(), F.lit(0))
        .otherwise(F.size("doc.weather"))
        .cast("int")
        .alias("conditions"),
        *(keep or []),
    )


def weather_by_coordinate(obs: DataFrame, with_payload: bool = False) -> DataFrame:
    """One snapshot per coordinate text pair that has a usable lookup.

    Only replies with status 200 reach the parser, and the per-coordinate
    choice is one shuffle over the lookup table, which grows with the
    number of places, not with sales.  With ``with_payload`` the chosen
    reply is kept as JSON object text in ``payload_json``.
    """
    ok = obs.where(F.col("status") == 200)
    if with_payload:
        ok = ok.withColumn("payload_json", payload_to_json("payload"))
    parsed = parse_weather_payload(ok, keep=["payload_json"] if with_payload else []).where("parsed")
    chosen = keep_last(parsed, ["lat", "lng"], ["fetched_at"])
    return chosen.select(*SNAPSHOT_COLUMNS, *(["payload_json"] if with_payload else []))


def buyer_coordinates(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct coordinate text pairs of the current documents of buying customers.

    Buyers are first reduced to distinct ids (a partial aggregate), so the
    semi-join never shuffles sale rows.
    """
    buyers = kept.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    geo = users.join(buyers, "id", "left_semi").select(
        F.col("address.geo.lat").alias("lat"), F.col("address.geo.lng").alias("lng")
    )
    return geo.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()


def weather_snapshot_build(kept: DataFrame, users: DataFrame, obs: DataFrame) -> DataFrame:
    """The weather snapshot of every buyer coordinate that has a usable saved lookup."""
    return buyer_coordinates(kept, users).join(weather_by_coordinate(obs), ["lat", "lng"]).select(*SNAPSHOT_COLUMNS)


Fetch = Callable[[str, str], tuple[int, str | None]]


def lookup_weather(coordinates: DataFrame, fetch: Fetch, partitions: int = 8) -> DataFrame:
    """Call a weather service once per distinct coordinate, in parallel tasks.

    ``fetch(lat, lng)`` returns ``(status, reply text)``.  Null coordinates
    are never asked for.  The others are de-duplicated first and spread over ``partitions`` tasks, which
    bounds the number of concurrent requests.  The result has the shape of
    saved lookups, so it can be written and then read like them; write it
    before reuse, since every action would otherwise call the service again.
    """
    known = coordinates.where("lat IS NOT NULL AND lng IS NOT NULL")
    coords = known.select("lat", "lng").distinct().repartition(partitions)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [fetch(lat, lng) for lat, lng in zip(batch["lat"], batch["lng"])]
            yield pd.DataFrame(
                {
                    "lat": batch["lat"],
                    "lng": batch["lng"],
                    "status": [int(s) for s, _ in replies],
                    "payload": [p for _, p in replies],
                    "fetched_at": pd.Timestamp.now(tz="UTC"),
                }
            )

    return coords.mapInPandas(call, schemas.WEATHER_OBS)


# Reference SQL (DuckDB).  A reply is readable when it is a JSON object, or
# a Python-literal dict once quotes and the literals None/True/False are
# rewritten to JSON (adequate for the flat words these replies carry).
PARSED_OBS_SQL = """parsed_obs AS (
  SELECT lat, lng, status, fetched_at,
         CASE WHEN payload IS NULL THEN NULL
              WHEN json_valid(payload) THEN CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload END
              WHEN json_valid(py) AND json_type(py::JSON) = 'OBJECT' THEN py END AS js
  FROM (SELECT *, replace(replace(replace(replace(payload, '''', '"'), 'None', 'null'), 'True', 'true'),
                          'False', 'false') AS py
        FROM weather_obs)
), typed_obs AS (
  SELECT lat, lng, status, fetched_at, js IS NOT NULL AS parsed,
         js->>'$.weather[0].main' AS main_weather,
         js->>'$.weather[0].description' AS description,
         CAST(js->>'$.main.temp' AS DOUBLE) AS temperature,
         CAST(js->>'$.main.humidity' AS BIGINT) AS humidity,
         CAST(js->>'$.coord.lat' AS DOUBLE) AS coord_lat,
         CAST(js->>'$.coord.lon' AS DOUBLE) AS coord_lon,
         CASE WHEN js IS NOT NULL THEN CAST(coalesce(json_array_length(js, '$.weather'), 0) AS INTEGER) END
           AS conditions
  FROM parsed_obs
), snapshot AS (
  SELECT lat, lng, main_weather, description, temperature, humidity, coord_lat, coord_lon, fetched_at
  FROM typed_obs WHERE status = 200 AND parsed
  QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY fetched_at DESC) = 1
)"""

PARSE_WEATHER_PAYLOAD_SQL = f"""WITH {PARSED_OBS_SQL}
SELECT lat, lng, fetched_at, status, parsed, main_weather, description, temperature, humidity,
       coord_lat, coord_lon, conditions
FROM typed_obs"""

WEATHER_SNAPSHOT_BUILD_SQL = f"""WITH {PARSED_OBS_SQL}, kept AS (
  SELECT * FROM sales_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, source_file, line_no) = 1
), current_users AS (
  SELECT * FROM user_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, source_file DESC, line_no DESC) = 1
), coords AS (
  SELECT DISTINCT address.geo.lat AS lat, address.geo.lng AS lng FROM current_users
  WHERE id IN (SELECT customer_id FROM kept) AND address.geo.lat IS NOT NULL AND address.geo.lng IS NOT NULL
)
SELECT s.* FROM coords JOIN snapshot s USING (lat, lng)"""
