"""Daily weather per city from nearby weather stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.operators.geo import within_radius
from airlens.sources.schemas import WEATHER_MEASURES


def latest_weather_rows(weather_daily: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """One row per weather station and day: the one fetched last.

    Copies fetched at the same time are decided by the measures in order,
    NULL lowest, so a filled copy beats an emptier one.
    """
    best = F.max(F.struct("fetched_at", *measures)).alias("best")
    return weather_daily.groupBy("wx_station_id", "time").agg(best).select(
        "wx_station_id", "time", *[F.col(f"best.{m}").alias(m) for m in measures]
    )


def weather_candidates(weather_stations: DataFrame, centers: DataFrame,
                       radius_km: float = 35.0) -> DataFrame:
    """(city, wx_station_id, distance_km) for stations within ``radius_km`` of each city."""
    pts = weather_stations.select("wx_station_id", "latitude", "longitude")
    pairs = within_radius(pts, centers.select("city", "latitude", "longitude"), radius_km)
    return pairs.select("city", "wx_station_id", "distance_km")


def calendar_days(keys: DataFrame, start: dt.date, end: dt.date, key: str = "city") -> DataFrame:
    """Every (key, date) from ``start`` to ``end`` inclusive; empty when start > end."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    if start > end:
        return keys.select(key).where(F.lit(False)).withColumn("date", F.lit(start))
    return keys.select(key).distinct().select(key, F.explode(days).alias("date"))


def daily_weather(weather_daily: DataFrame, weather_stations: DataFrame, centers: DataFrame,
                  start: dt.date, end: dt.date, radius_km: float = 35.0,
                  measures=WEATHER_MEASURES) -> DataFrame:
    """One row per city with a candidate station and every day of the range.

    Each measure comes from the nearest candidate that reported it that day
    (ties: smaller station id); nothing is interpolated, and a day nobody
    reported is a row of NULLs.  The candidate table is small and bounded by
    cities x nearby stations, so it is broadcast; rows of other stations go before
    any shuffle, and the rest are aggregated once on (city, date).
    """
    cand = weather_candidates(weather_stations, centers, radius_km)
    near = weather_daily.where(F.col("time").between(F.lit(start), F.lit(end))).join(
        cand.select("wx_station_id").distinct(), "wx_station_id", "left_semi")
    rows = latest_weather_rows(near, measures)
    joined = rows.join(cand, "wx_station_id", "inner")
    picked = joined.groupBy("city", F.col("time").alias("date")).agg(*[
        F.expr(f"min_by({m}, CASE WHEN {m} IS NOT NULL THEN struct(distance_km, wx_station_id) END)")
        .alias(m)
        for m in measures
    ])
    cal = calendar_days(cand, start, end)
    return cal.join(picked, ["city", "date"], "left").select("city", "date", *measures)


CROSS_CHECKED = ["tavg", "prcp", "wspd", "wpgt", "pres"]

#: A table of neighbours up to this size is sent to every executor.
NEIGHBOURS_BYTES = 256 << 20


def station_neighbours(weather_stations: DataFrame, radius_km: float, lapse_per_km: float) -> DataFrame:
    """Each station (``wx_station_id``) with the stations whose rows tell something about it (``other``).

    ``place`` is 0 for the station itself and counts its neighbours from the nearest on, equal
    distances by id.  ``weight`` is the neighbour's in a mean, ``shift`` what its mean temperature
    gains by moving to the station's elevation.
    """
    places = weather_stations.select("wx_station_id", "latitude", "longitude", "elevation")
    pairs = within_radius(places, places.toDF("other", "latitude", "longitude", "height"), radius_km,
                          center_key="other", keep_center=("height",)).where("wx_station_id <> other")
    nearest_first = Window.partitionBy("wx_station_id").orderBy("distance_km", "other")
    near = pairs.select(
        "wx_station_id", "other", F.row_number().over(nearest_first).alias("place"),
        (1 / F.pow(F.greatest("distance_km", F.lit(1.0)), F.lit(2))).alias("weight"),
        (F.coalesce((F.col("height") - F.col("elevation")) / 1000, F.lit(0.0)) * lapse_per_km).alias("shift"))
    own = weather_stations.select("wx_station_id").distinct().selectExpr(
        "wx_station_id", "wx_station_id AS other", "0 AS place", "CAST(NULL AS DOUBLE) AS weight", "0D AS shift")
    return near.union(own)


def weather_cross_check(weather_daily: DataFrame, weather_stations: DataFrame, radius_km: float = 35.0,
                        lapse_per_km: float = 6.5) -> DataFrame:
    """Each station's measures beside what its neighbours alone would have told.

    ``nearest`` is the value of the nearest other station that reported the measure that day;
    ``interpolated`` their mean weighted by 1 / distance squared (distances under 1 km count
    as 1).  For the mean temperature, neighbours' values are first moved to the station's
    elevation, ``lapse_per_km`` degrees less for each km up; not if either elevation is
    missing.  Both are NULL without neighbours.

    The weather rows are shuffled once, by day.  All rows that a station is compared with are
    then in one task, and the many pairs of neighbours are summed up where they arise.
    """
    rows = latest_weather_rows(weather_daily.repartition("time")).select(
        F.col("wx_station_id").alias("other"), F.col("time").alias("date"), *CROSS_CHECKED)
    near = station_neighbours(weather_stations, radius_km, lapse_per_km)
    if near.count() * 64 <= NEIGHBOURS_BYTES:
        near = F.broadcast(near)

    def told(measure: str) -> list[Column]:
        moved = f"({measure} + shift)" if measure == "tavg" else measure
        return [F.expr(text).alias(f"{measure}_{name}") for name, text in (
            ("observed", f"max(CASE WHEN place = 0 THEN {measure} END)"),
            ("n_neighbours", f"count(CASE WHEN place > 0 THEN {measure} END)"),
            ("nearest", f"min_by({measure}, CASE WHEN place > 0 AND {measure} IS NOT NULL THEN place END)"),
            ("interpolated", f"sum({moved} * weight) / sum(CASE WHEN {measure} IS NOT NULL THEN weight END)"))]

    days = rows.join(near, "other").groupBy("wx_station_id", "date").agg(*[c for m in CROSS_CHECKED for c in told(m)])
    columns = ("observed", "n_neighbours", "nearest", "interpolated")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{c}").alias(c) for c in columns])
                         for m in CROSS_CHECKED])
    return days.select("wx_station_id", "date", F.inline(measures)).where("observed IS NOT NULL")
