"""Daily pollution statistics per city and local day.

Readings are pooled over every station of a city (not averaged per
station).  The long and the wide form are both a single hash aggregation
on (city, date[, parameter]) with map-side partial aggregation, so the only
shuffle carries partial sums, counts, maxima and minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from airlens.functions.labels import pollution_label_sql
from airlens.operators.geo import within_radius
from airlens.operators.readings import READING_KEY, valid_rows
from airlens.sources.schemas import DAILY_POLLUTION_COLUMNS, POLLUTANTS

GOVERNMENT = ["government"]


def city_pm_readings(clean: DataFrame, centers: DataFrame, radius_km: float = 5.0,
                     entities=GOVERNMENT, pollutants=POLLUTANTS) -> DataFrame:
    """Clean PM readings of the listed entities, tagged with every city within ``radius_km``.

    Output: city, date (the local date), parameter, value.  A reading near
    two cities counts for both; one without coordinates for none.
    """
    pts = clean.where(
        F.col("entity").isin(list(entities)) & F.col("parameter").isin(list(pollutants))
    ).select("local_date", "parameter", "value", "latitude", "longitude")
    tagged = within_radius(pts, centers.select("city", "latitude", "longitude"), radius_km)
    return tagged.select("city", F.col("local_date").alias("date"), "parameter", "value")


def daily_stats_long(city_readings: DataFrame) -> DataFrame:
    """Mean, max, min and count per city, date and parameter."""
    return city_readings.groupBy("city", "date", "parameter").agg(
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.count("value").alias("n_readings"),
    )


def daily_stats_wide(city_readings: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """One row per city and date with ``{pollutant}_{mean,max,min}`` columns.

    A conditional aggregate per pollutant replaces pivot + join, so the plan
    has one exchange.  An absent pollutant gives NULL columns.
    """
    funcs = {"mean": "avg", "max": "max", "min": "min"}
    cols = [(p, stat) for stat in ["mean", "max", "min"] for p in pollutants]
    aggs = [
        F.expr(f"{funcs[stat]}(CASE WHEN parameter = '{p}' THEN value END)").alias(f"{p}_{stat}")
        for p, stat in cols
    ]
    out = city_readings.groupBy("city", "date").agg(*aggs)
    return out.select(*DAILY_POLLUTION_COLUMNS) if list(pollutants) == POLLUTANTS else out


def pivot_long_to_wide(long: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """The wide table from the long one (pivoting ``daily_stats_long`` by parameter)."""
    aggs = []
    for s, src in [("mean", "mean_value"), ("max", "max_value"), ("min", "min_value")]:
        for p in pollutants:
            aggs.append(F.max(F.when(F.col("parameter") == p, F.col(src))).alias(f"{p}_{s}"))
    return long.groupBy("city", "date").agg(*aggs).select(*DAILY_POLLUTION_COLUMNS)


def daily_row_id(daily: DataFrame) -> DataFrame:
    """Number each city's rows 0, 1, 2, ... in date order (a city's rows are bounded by its days)."""
    w = W.partitionBy("city").orderBy("date")
    return daily.select("city", "date", (F.row_number().over(w) - 1).cast("bigint").alias("id"))


def pollution_trajectory(daily: DataFrame,
                         measures=("pm10_mean", "pm25_mean", "pm10_max", "pm25_max")) -> DataFrame:
    """Long form of the daily series for plotting: city, date, measure, value (non-NULL)."""
    return (
        daily.unpivot(["city", "date"], list(measures), "measure", "value")
        .where(F.col("value").isNotNull())
    )


def monthly_city_means(daily: DataFrame) -> DataFrame:
    """Mean of daily PM10 and PM2.5 per city, year and month."""
    return daily.groupBy(
        "city",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("pm10_mean").alias("pm10_avg"),
        F.avg("pm25_mean").alias("pm25_avg"),
    )


def moving_average(daily: DataFrame, days: int = 30, value: str = "pm10_mean",
                   out: str = "pm10_ma30") -> DataFrame:
    """Trailing mean over a calendar window of ``days`` days per city.

    The frame is a RANGE over the day number, so missing days are absent
    rather than zeros.  A city's window partition is bounded by its days.
    """
    w = W.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "city",
        "date",
        F.avg(value).over(w).alias(out),
        F.count(value).over(w).alias("n_days"),
    )


def pollution_bands(daily: DataFrame, band_col) -> DataFrame:
    """City-days per PM10 band (NULL band included)."""
    return daily.groupBy("city", band_col.alias("band")).agg(F.count(F.lit(1)).alias("n_days"))


def pollution_episodes(daily: DataFrame) -> DataFrame:
    """Longest runs of consecutive polluted days per city, with length and peaks.

    A clean day or a date without a row ends a run.  Within a run the date moves in
    step with the row number, so their difference names the run.
    """
    in_order = W.partitionBy("city").orderBy("date")
    polluted = daily.where(f"{pollution_label_sql()} = 1")
    runs = polluted.withColumn("_run", F.date_sub("date", F.row_number().over(in_order)))
    return runs.groupBy("city", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("pm10_mean").alias("peak_pm10"),
        F.max("pm25_mean").alias("peak_pm25"),
    ).drop("_run")


_ROW = ["value", "local_date", "entity", "latitude", "longitude", "unit"]


def delivery_changes(rows: DataFrame) -> DataFrame:
    """What each delivery changes: the reading's new row (``sign`` 1) and the one it replaces (-1).

    Of deliveries of one reading at the same moment only the one that wins counts.  ``row``
    holds the fields of ``_ROW``; it is null where nothing was replaced.
    """
    kept = rows.groupBy(*READING_KEY, "received_at").agg(F.max(F.struct(*_ROW)).alias("now"))
    kept = kept.withColumn("old", F.lag("now").over(W.partitionBy(*READING_KEY).orderBy("received_at")))
    return (kept.select(*READING_KEY, "received_at", F.lit(1).alias("sign"), F.col("now").alias("row"))
            .union(kept.select(*READING_KEY, "received_at", F.lit(-1), "old")))


def late_arrivals(raw: DataFrame, centers: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """How late readings moved the daily means: one row per city-day, pollutant and late arrival.

    Late is more than 24 hours after the measurement.  Each delivery that changes a
    reading's current row adds the new row to its day and takes the old one from its
    own, so running sums over the deliveries of a day give its mean at any moment.
    """
    day = ["city", "date", "parameter"]
    rows = valid_rows(raw.where(F.col("parameter").isin(POLLUTANTS)))
    late = rows.where("received_at > ts_utc + INTERVAL 24 HOURS")
    steps = (delivery_changes(rows)
             .union(late.select(*READING_KEY, "received_at", F.lit(0), F.struct(*_ROW)))
             .where("row.entity = 'government'").select("*", "row.*").drop("row"))
    placed = within_radius(steps, centers.select("city", "latitude", "longitude"), radius_km)
    moments = placed.withColumnRenamed("local_date", "date").groupBy(*day, "received_at").agg(
        F.sum("sign").alias("n"),
        F.sum(F.col("sign") * F.col("value")).alias("total"),
        F.expr("max(CASE WHEN sign = 0 THEN CAST((unix_micros(received_at) - unix_micros(ts_utc))"
               " DIV 86400000000 AS INT) END)").alias("days_late"),
        F.expr("collect_set(CASE WHEN sign = 0 THEN struct(station_id, ts_utc) END)").alias("late"),
    )
    # A window holds the deliveries of one city-day, which its stations and hours bound.
    whole, so_far = W.partitionBy(*day), W.partitionBy(*day).orderBy("received_at")
    n, total = F.sum("n").over(so_far), F.sum("total").over(so_far)
    means = moments.withColumn("mean_after", F.when(n > 0, total / n)).select(
        *day, "received_at",
        F.size(F.array_distinct(F.flatten(F.collect_list("late").over(whole)))).cast("bigint").alias("n_late"),
        "days_late", F.lag("mean_after").over(so_far).alias("mean_before"), "mean_after")
    return means.where("days_late IS NOT NULL").withColumn(
        "shift", F.round(F.col("mean_after") - F.col("mean_before"), 9))
