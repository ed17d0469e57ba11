"""Geographic jobs over the latest business coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.entities import latest_details
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, with_ctes
from reviewlake.plans.store import entities_of

EARTH_RADIUS_KM = 6371.0

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_degrees(c: Column) -> Column:
    """Text read as decimal degrees; null when empty or not a number."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def located_businesses(entities: DataFrame) -> DataFrame:
    """Businesses whose latest details have numeric coordinates: id, name, lat, lon."""
    d = latest_details(entities, extra=("name", "latitude", "longitude")).select(
        "business_id", "name", as_degrees(F.col("latitude")).alias("lat"),
        as_degrees(F.col("longitude")).alias("lon"))
    return d.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def great_circle_km(lat1: Column, lon1: Column, lat2: float | Column, lon2: float | Column) -> Column:
    """Haversine distance on a sphere of radius 6371.0 km, all angles in degrees."""
    p1, p2 = F.radians(lat1), F.radians(F.lit(lat2))
    dp = p2 - p1
    dl = F.radians(F.lit(lon2)) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def businesses_near_point(entities: DataFrame, lat: float = 37.4275, lon: float = -122.1697,
                          radius_km: float = 5.0) -> DataFrame:
    """Businesses within `radius_km` of (lat, lon), nearest first, then by id."""
    b = located_businesses(entities).select(
        "business_id", "name", great_circle_km(F.col("lat"), F.col("lon"), lat, lon)
        .alias("distance_km"))
    return b.where(F.col("distance_km") <= radius_km).orderBy("distance_km", "business_id")


def businesses_near_point_job(spark: SparkSession, tables_dir: str, lat: float = 37.4275,
                              lon: float = -122.1697, radius_km: float = 5.0) -> DataFrame:
    return businesses_near_point(entities_of(spark, tables_dir), lat, lon, radius_km)


BUSINESSES_NEAR_POINT_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + r"""
, p AS (SELECT t_business_id AS business_id, t_name AS name,
               CAST(t_latitude AS DOUBLE) AS lat, CAST(t_longitude AS DOUBLE) AS lon
        FROM d WHERE regexp_full_match(t_latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND regexp_full_match(t_longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
k AS (SELECT business_id, name, 2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin((radians(37.4275) - radians(lat)) / 2), 2)
        + cos(radians(lat)) * cos(radians(37.4275))
          * pow(sin((radians(-122.1697) - radians(lon)) / 2), 2)))) AS distance_km FROM p)
SELECT business_id, name, distance_km FROM k WHERE distance_km <= 5.0
ORDER BY distance_km, business_id
"""
