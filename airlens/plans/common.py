"""Shared building blocks of the jobs: each returns a lazy DataFrame.

The jobs read the landed input tables of one folder and compose the
operators; nothing here collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.calendar import with_calendar
from airlens.functions.labels import pollution_label_sql
from airlens.operators import daily as daily_ops
from airlens.operators import geo as geo_ops
from airlens.operators import readings as readings_ops
from airlens.operators import weather as weather_ops
from airlens.sources import Tables

# Period of the landed data; requests and densified calendars cover it.
PERIOD_START = dt.date(2019, 10, 1)
PERIOD_END = dt.date(2021, 9, 30)

READINGS_RADIUS_KM = 5.0
STATIONS_RADIUS_KM = 10.0
WEATHER_RADIUS_KM = 35.0


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def resolved_cities(t: Tables) -> DataFrame:
    return t.derived(
        "resolved_cities", lambda tt: geo_ops.resolve_city(tt.cities, tt.geocode_responses)
    )


# Clean-reading columns the city-day statistics use.
CITY_PM_COLUMNS = ["local_date", "entity", "latitude", "longitude"]


def clean_readings(t: Tables, columns=None) -> DataFrame:
    if columns is None:
        return readings_ops.clean_readings(t.readings)
    return readings_ops.clean_readings(t.readings, columns)


def city_pm_readings(t: Tables, clean: DataFrame | None = None) -> DataFrame:
    clean = clean_readings(t, CITY_PM_COLUMNS) if clean is None else clean
    return daily_ops.city_pm_readings(clean, resolved_cities(t), READINGS_RADIUS_KM)


def daily_pollution(t: Tables, clean: DataFrame | None = None) -> DataFrame:
    return daily_ops.daily_stats_wide(city_pm_readings(t, clean))


def daily_weather(t: Tables, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    return weather_ops.daily_weather(
        t.weather_daily, t.weather_stations, resolved_cities(t), start, end, WEATHER_RADIUS_KM
    )


def join_city_day(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join on (city, date): both sides are aggregated on that key, so the
    sort-merge join reuses their hash partitioning."""
    return pollution.join(weather, ["city", "date"], "inner")


def add_features(city_day: DataFrame) -> DataFrame:
    return with_calendar(city_day).withColumn("is_pollution", F.expr(pollution_label_sql()))


def city_day_table(t: Tables) -> DataFrame:
    return add_features(join_city_day(daily_pollution(t), daily_weather(t)))
