"""Comparisons over the city-day table: grouped means, trend lines, events, profiles.

Each chart of the analysis is a small table.  All are grouped aggregations
on (city, group) with partial aggregation, or joins with the small event
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.labels import safe_log
from airlens.sources.schemas import DAILY_STATS, WEATHER_MEASURES

MEASURE_COLUMNS = DAILY_STATS + WEATHER_MEASURES
CALENDAR_COLUMNS = ["month", "month_string", "day", "is_weekend", "is_pollution"]
Z95 = 1.96


def filter_outliers(city_day: DataFrame, cap: float = 500.0, cities=None) -> DataFrame:
    """Keep rows whose PM10 and PM2.5 daily maxima are both below ``cap``.

    A NULL maximum drops the row.  With ``cities`` given, only those cities
    are filtered and the rest pass unchanged.
    """
    keep = F.coalesce((F.col("pm10_max") < cap) & (F.col("pm25_max") < cap), F.lit(False))
    if cities is not None:
        keep = keep | ~F.col("city").isin(list(cities))
    return city_day.where(keep)


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows with no NULL in ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=subset)


def incomplete_rows(df: DataFrame, columns, keys=("city", "date")) -> DataFrame:
    """Rows with at least one NULL among ``columns``, naming them in column order."""
    names = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(*keys, names.alias("null_columns"))
        .withColumn("n_null", F.size("null_columns").cast("int"))
        .where(F.col("n_null") > 0)
    )


def mean_with_ci(df: DataFrame, group_cols, value: str = "pm10_mean", z: float = Z95,
                 out: str = "mean_pm10") -> DataFrame:
    """Mean and normal-approximation interval per group; NULL interval when n < 2."""
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.avg(v).alias(out), F.stddev_samp(v).alias("_sd")
    )
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_sd") / F.sqrt(F.col("n")))
    return agg.select(
        *group_cols, "n", out,
        (F.col(out) - half).alias("ci_low"), (F.col(out) + half).alias("ci_high"),
    )


# Trend models: name -> (y column, x column, whether y is log-transformed).
TREND_MODELS = {
    "pm10_on_wspd": ("pm10_mean", "wspd", False),
    "pm10_on_tavg": ("pm10_mean", "tavg", False),
    "logpm10_on_wspd": ("pm10_mean", "wspd", True),
}


def trend_points(city_day: DataFrame, models=None) -> DataFrame:
    """(city, model, date, x, y) usable points of each trend model (x and y non-NULL).

    One pass over the city-day table: each row becomes one struct per model
    in an exploded array, so the table is not recomputed per model.
    """
    models = TREND_MODELS if models is None else models
    per_model = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(x).cast("double").alias("x"),
                 (safe_log(F.col(y)) if logged else F.col(y)).cast("double").alias("y"))
        for name, (y, x, logged) in models.items()
    ])
    return (
        city_day.select("city", "date", F.explode(per_model).alias("p"))
        .select("city", "p.model", "date", "p.x", "p.y")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def trend_lines(points: DataFrame) -> DataFrame:
    """Least-squares line of y on x per city and model, with the sums the band needs.

    slope, intercept and r2 are NULL when n < 2 or x is constant; r2 also
    when y is constant.
    """
    stats = points.groupBy("city", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_avgx("y", "x").alias("mean_x"),
        F.regr_avgy("y", "x").alias("mean_y"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return stats.select(
        "*",
        slope.alias("slope"),
        F.when(ok, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def trend_band(points: DataFrame, z: float = Z95) -> DataFrame:
    """Fitted value and 95% confidence band at each distinct observed x.

    h = z * s * sqrt(1/n + (x - mean_x)^2 / Sxx), s^2 = RSS / (n - 2),
    RSS = Syy - Sxy^2 / Sxx.  The band is NULL when n < 3.  The line's sums
    are window aggregates over each (city, model) - a city's days - so the
    points are read once and need no join back to the fitted lines.
    """
    from pyspark.sql import Window as W

    w = W.partitionBy("city", "model")
    stats = points.select(
        "city", "model", "x",
        F.count(F.lit(1)).over(w).alias("n"),
        F.regr_sxx("y", "x").over(w).alias("sxx"),
        F.regr_syy("y", "x").over(w).alias("syy"),
        F.regr_sxy("y", "x").over(w).alias("sxy"),
        F.regr_avgx("y", "x").over(w).alias("mean_x"),
        F.regr_avgy("y", "x").over(w).alias("mean_y"),
    ).where((F.col("n") >= 2) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    fit = F.col("mean_y") + slope * (F.col("x") - F.col("mean_x"))
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    s = F.when(F.col("n") >= 3, F.sqrt(rss / (F.col("n") - 2)))
    h = F.lit(z) * s * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("mean_x"), 2) / F.col("sxx")
    )
    return stats.select(
        "city", "model", "x", fit.alias("fit"), (fit - h).alias("lower"), (fit + h).alias("upper")
    ).dropDuplicates(["city", "model", "x"])


# Scatter charts: name -> (x column, y column).
SCATTER_SETS = {
    "wspd_pm10_mean": ("wspd", "pm10_mean"),
    "prcp_pm10_max": ("prcp", "pm10_max"),
    "tavg_pm10_max": ("tavg", "pm10_max"),
}


def scatter_points(city_day: DataFrame, sets=None) -> DataFrame:
    """(chart, city, date, is_weekend, x, y) for every chart whose x and y are both present."""
    sets = SCATTER_SETS if sets is None else sets
    per_chart = F.array(*[
        F.struct(F.lit(name).alias("chart"), F.col(x).cast("double").alias("x"),
                 F.col(y).cast("double").alias("y"))
        for name, (x, y) in sets.items()
    ])
    return (
        city_day.select("city", "date", "is_weekend", F.explode(per_chart).alias("p"))
        .select("p.chart", "city", "date", "is_weekend", "p.x", "p.y")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def class_balance(city_day: DataFrame, label: str = "is_pollution", columns=MEASURE_COLUMNS) -> DataFrame:
    """Per city and label: row count and non-NULL count of every column, in long form."""
    agg = city_day.groupBy("city", label).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in columns]
    )
    return agg.unpivot(["city", label, "n_rows"], list(columns), "column_name", "non_null")


def table_profile(named_tables: dict) -> DataFrame:
    """Column name, position, type, row count and non-NULL count of every column of every table.

    One aggregation per table (all columns at once); the per-table results
    are unioned into one long table.
    """
    parts = []
    for name, df in named_tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count(F.col("`" + c.replace("`", "``") + "`")).alias(f"c{i}") for i, c in enumerate(cols)],
        )
        meta = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("non_null"))
            for i, c in enumerate(cols)
        ])
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "n_rows", F.explode(meta).alias("m")
        ).select(
            "table_name", "m.column_name", F.col("m.position").cast("int").alias("position"),
            "m.data_type", F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("m.non_null").cast("bigint").alias("non_null"),
        ))
    return reduce(DataFrame.unionByName, parts)


def valid_windows(events: DataFrame) -> DataFrame:
    """Events whose open window (date_from, date_to) holds at least one day."""
    return events.where(
        F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
        & (F.datediff("date_to", "date_from") >= 2)
    )


def event_window_rows(events: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rows strictly inside each event's window, city matched exactly.

    The event table is small; it is broadcast and joined on city, with the
    window as a range filter.
    """
    ev = valid_windows(events).select(
        F.col("city").alias("_ev_city"), "event", "event_date", "date_from", "date_to"
    )
    joined = daily.join(
        ev,
        (F.col("city") == F.col("_ev_city"))
        & (F.col("date") > F.col("date_from")) & (F.col("date") < F.col("date_to")),
        "inner",
    )
    return joined.withColumn("days_from_event", F.datediff("date", "event_date").cast("int"))


def event_effect(events: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean daily PM10 before and on/after each event inside its window."""
    rows = event_window_rows(events, daily)
    v = F.col("pm10_mean")
    before = F.col("date") < F.col("event_date")
    stats = rows.groupBy("city", "event", "event_date", "date_from", "date_to").agg(
        F.count(F.when(before, v)).alias("n_before"),
        F.avg(F.when(before, v)).alias("mean_before"),
        F.count(F.when(~before, v)).alias("n_after"),
        F.avg(F.when(~before, v)).alias("mean_after"),
    )
    ev = valid_windows(events)
    keys = ["city", "event", "event_date", "date_from", "date_to"]
    out = ev.select(*keys).join(stats, keys, "left")
    return out.select(
        "city", "event", "event_date",
        F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"), "mean_before",
        F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"), "mean_after",
        (F.col("mean_after") - F.col("mean_before")).alias("change"),
    )


def in_event_flag(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``in_event`` = 1.0 when the date lies strictly inside any window of the city."""
    hits = event_window_rows(events, daily.select("city", "date")).select("city", "date").distinct()
    return daily.join(hits.withColumn("_hit", F.lit(1.0)), ["city", "date"], "left").withColumn(
        "in_event", F.coalesce(F.col("_hit"), F.lit(0.0))
    ).drop("_hit")
