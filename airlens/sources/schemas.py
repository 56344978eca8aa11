"""Fixed schemas of the input tables and of the daily tables we write."""

from __future__ import annotations

from pyspark.sql import types as T

COORDS = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

READINGS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("ts_local", T.StringType()),
        T.StructField("coordinates", COORDS),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
        T.StructField("entity", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("coordinates", COORDS),
        T.StructField("entity", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
        T.StructField("first_updated", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
    ]
)

WEATHER_STATIONS = T.StructType(
    [
        T.StructField("wx_station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("daily_start", T.DateType()),
        T.StructField("daily_end", T.DateType()),
    ]
)

WEATHER_MEASURES = ["tavg", "prcp", "wdir", "wspd", "wpgt", "pres"]

WEATHER_DAILY = T.StructType(
    [
        T.StructField("wx_station_id", T.LongType()),
        T.StructField("time", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun"]
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

GEOCODE_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("timezone", T.StringType()),
    ]
)

GEOCODE_RESPONSES = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("results", T.ArrayType(GEOCODE_RESULT)),
    ]
)

CITY_EVENTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
    ]
)

PLACE_TO_CITY = T.StructType(
    [
        T.StructField("place", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

LEGACY_DAILY = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("ID", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("pm10_mean", T.DoubleType()),
        T.StructField("pm10_max", T.DoubleType()),
        T.StructField("pm10_min", T.DoubleType()),
        T.StructField("pm25_mean", T.DoubleType()),
        T.StructField("pm25_max", T.DoubleType()),
        T.StructField("pm25_min", T.DoubleType()),
    ]
)

# The clean readings table (partitioned by local_date).
CLEAN_READINGS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("entity", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("local_date", T.DateType()),
    ]
)

# The daily pollution table: one row per city and local day.
POLLUTANTS = ["pm10", "pm25"]
DAILY_STATS = ["pm10_mean", "pm25_mean", "pm10_max", "pm25_max", "pm10_min", "pm25_min"]
DAILY_POLLUTION_COLUMNS = ["city", "date"] + DAILY_STATS
DAILY_WEATHER_COLUMNS = ["city", "date"] + WEATHER_MEASURES

DAILY_POLLUTION = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_STATS]
)

# Tables whose schema is fixed; the demographic tables are wide with one
# column per place, so their columns are read as stored.
FIXED = {
    "readings": READINGS,
    "stations": STATIONS,
    "weather_stations": WEATHER_STATIONS,
    "weather_daily": WEATHER_DAILY,
    "cities": CITIES,
    "geocode_responses": GEOCODE_RESPONSES,
    "city_events": CITY_EVENTS,
    "place_to_city": PLACE_TO_CITY,
    "legacy_daily": LEGACY_DAILY,
}

WIDE = ["population", "gdp_per_capita", "density"]

INPUT_TABLES = [
    "readings",
    "stations",
    "weather_stations",
    "weather_daily",
    "cities",
    "geocode_responses",
    "city_events",
    "place_to_city",
    "population",
    "gdp_per_capita",
    "density",
    "legacy_daily",
]
