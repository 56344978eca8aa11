"""Place jobs: geocoder responses, city resolution, registry lookups, radius joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import geo as G
from airlens.operators import names as N
from airlens.plans import common as C
from airlens.session import run_dir

# Requested start of the readings history, before clamping to station age.
REQUESTED_START = dt.datetime(2019, 10, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
CITY_PREFIX = "M"


def geocode_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored geocoder responses flattened to one row per candidate."""
    return G.geocode_candidates(C.tables(spark, base_dir).geocode_responses)


def resolve_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cities resolved to the most populous candidate of their own country.

    Unresolved cities are written with their reason to a rejects table.
    """
    t = C.tables(spark, base_dir)
    root = run_dir(spark, "resolve_city")
    G.unresolved_cities(t.cities, t.geocode_responses).write.mode(
        "overwrite"
    ).parquet(f"{root}/rejects")
    return G.resolve_city(t.cities, t.geocode_responses)


def lookup_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event city names checked exactly against the registry."""
    t = C.tables(spark, base_dir)
    return G.lookup_city(t.city_events, t.cities)


def stations_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city, station) pairs within 10 km, with distance and a 5 km flag."""
    t = C.tables(spark, base_dir)
    return G.stations_within_radius(t.stations, C.resolved_cities(t), C.STATIONS_RADIUS_KM, 5.0)


def clamp_start_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested start moved up to the earliest first report of stations within 10 km."""
    t = C.tables(spark, base_dir)
    return G.clamp_start_date(t.stations, C.resolved_cities(t), REQUESTED_START,
                              C.STATIONS_RADIUS_KM)


def city_prefix_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cities whose name starts with 'M' (case and accents count)."""
    return G.city_prefix_search(C.tables(spark, base_dir).cities, CITY_PREFIX)


def suggest_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cities that may be meant by names which the exact lookup rejects.

    Names come from readings, stations and events; ``n_readings`` tells how many readings
    carry each.
    """
    t = C.tables(spark, base_dir)
    used = t.readings.groupBy("city").agg(F.count("*").alias("n"))
    for other in (t.stations, t.city_events):
        used = used.union(other.select("city", F.lit(0).cast("long")))
    used = used.where("city IS NOT NULL").groupBy(F.col("city").alias("name")).agg(F.sum("n").alias("n_readings"))
    unknown = used.join(t.cities.select(F.col("city").alias("name")), "name", "left_anti")
    root = run_dir(spark, "suggest_cities")
    unknown.write.parquet(f"{root}/unknown")
    unknown = spark.read.parquet(f"{root}/unknown")
    return N.suggest_cities(unknown, t.cities).join(unknown, "name")
