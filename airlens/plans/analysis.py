"""Analysis jobs over the city-day table: cleaning views, comparisons, charts' tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.labels import safe_log
from airlens.operators import analysis as A
from airlens.operators import bootstrap
from airlens.plans import common as C
from airlens.session import run_dir
from airlens.sources import table_path
from airlens.sources.schemas import INPUT_TABLES

CITY_DAY_COLUMNS = (
    ["city", "date"] + A.MEASURE_COLUMNS + A.CALENDAR_COLUMNS
)
OUTLIER_CAP = 500.0


def write_city_day(spark: SparkSession, city_day: DataFrame, path: str) -> DataFrame:
    (city_day.repartition("city").sortWithinPartitions("city", "date")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(*CITY_DAY_COLUMNS)


def city_day_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pollution joined with daily weather per city-day, with calendar and label.

    Written to the work folder and returned from there.
    """
    t = C.tables(spark, base_dir)
    path = f"{run_dir(spark, 'city_day_table')}/city_day"
    return write_city_day(spark, C.city_day_table(t).select(*CITY_DAY_COLUMNS), path)


def join_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of daily pollution and daily weather on (city, date)."""
    t = C.tables(spark, base_dir)
    return C.join_city_day(C.daily_pollution(t), C.daily_weather(t))


def _city_day(spark, base_dir) -> DataFrame:
    return C.city_day_table(C.tables(spark, base_dir)).select(*CITY_DAY_COLUMNS)


def filter_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-days whose PM10 and PM2.5 maxima are both below 500."""
    return A.filter_outliers(_city_day(spark, base_dir), OUTLIER_CAP)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-days with no NULL in any of the 19 columns."""
    return A.drop_incomplete(_city_day(spark, base_dir))


def incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-days with a NULL, naming the NULL columns in table order."""
    return A.incomplete_rows(_city_day(spark, base_dir), CITY_DAY_COLUMNS[2:])


def mean_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily PM10 per city and month (years pooled) with a 95% interval."""
    return A.mean_with_ci(_city_day(spark, base_dir), ["city", "month", "month_string"])


def mean_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily PM10 per city and weekday with a 95% interval."""
    return A.mean_with_ci(_city_day(spark, base_dir), ["city", "day"])


def mean_by_weekend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily PM10 per city, weekends against weekdays, with a 95% interval."""
    return A.mean_with_ci(_city_day(spark, base_dir), ["city", "is_weekend"])


def weather_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines per city: PM10 on wind, PM10 on temperature, log PM10 on wind."""
    lines = A.trend_lines(A.trend_points(_city_day(spark, base_dir)))
    return lines.select("city", "model", "n", "slope", "intercept", "r2")


def weather_trend_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted line and 95% confidence band at each observed x of each trend."""
    return A.trend_band(A.trend_points(_city_day(spark, base_dir)))


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point sets behind the weather-against-pollution scatter charts."""
    return A.scatter_points(_city_day(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and non-NULL counts of every measure per city and label."""
    return A.class_balance(_city_day(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, row count and non-NULL count of every column of the twelve input tables.

    Tables are read as stored (no imposed schema), so the profile shows the
    files' own column order and types.
    """
    return A.table_profile(
        {name: spark.read.parquet(table_path(base_dir, name)) for name in INPUT_TABLES}
    )


def event_window_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily PM series inside each marked event's window, days counted from the event."""
    t = C.tables(spark, base_dir)
    rows = A.event_window_rows(t.city_events, C.daily_pollution(t))
    return rows.select("city", "event", "event_date", "date", "days_from_event",
                       "pm10_mean", "pm25_mean")


def event_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily PM10 before against on/after each event, inside its window."""
    t = C.tables(spark, base_dir)
    return A.event_effect(t.city_events, C.daily_pollution(t))


def chart_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap intervals for PM10 by month, weekday and weekend, and for its lines on the weather."""
    days = C.city_day_table(C.tables(spark, base_dir))
    bars = F.array(*[F.struct(F.lit(chart).alias("chart"), F.col(x).cast("double").alias("x"), F.col("pm10_mean").alias("y"))
                     for chart, x in (("month", "month"), ("weekday", "day"), ("weekend", "is_weekend"))])
    lines = F.array(*[F.struct(F.lit(model).alias("chart"), F.col(x).cast("double").alias("x"),
                               (safe_log(F.col(y)) if logged else F.col(y)).alias("y"))
                      for model, (y, x, logged) in A.TREND_MODELS.items()])
    points = days.select("city", F.inline(F.concat(bars, lines))).where("x IS NOT NULL AND y IS NOT NULL")
    return bootstrap.chart_intervals(points, list(A.TREND_MODELS))
