"""Validation, quarantine and de-duplication of raw sensor readings.

The raw feed is in arrival order and carries exact copies, re-deliveries and
corrections.  A reading is identified by (station_id, parameter, ts_utc);
the row received last wins, so a correction replaces an earlier value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import local_date, local_time_denotes_sql

# Parameters a measurement service may report (lower case, compared exactly).
PARAMETERS = ["pm25", "pm10", "o3", "no2", "so2", "co"]

READING_KEY = ["station_id", "parameter", "ts_utc"]

CLEAN_COLUMNS = [
    "station_id",
    "parameter",
    "value",
    "unit",
    "ts_utc",
    "local_date",
    "entity",
    "latitude",
    "longitude",
    "received_at",
]


def rejection_reason_sql(value: str = "value", parameter: str = "parameter",
                         ts_local: str = "ts_local", ts_utc: str = "ts_utc") -> str:
    """SQL text of the first failing validation test of a raw reading, or NULL.

    Order: value_null, value_nan, value_negative, unknown_parameter,
    bad_local_time (missing or malformed offset, or another instant than
    ts_utc).  Zero is valid.
    """
    known = ", ".join(f"'{p}'" for p in PARAMETERS)
    return f"""CASE
        WHEN {value} IS NULL THEN 'value_null'
        WHEN isnan({value}) THEN 'value_nan'
        WHEN {value} < 0 THEN 'value_negative'
        WHEN NOT coalesce({parameter} IN ({known}), false) THEN 'unknown_parameter'
        WHEN NOT {local_time_denotes_sql(ts_local, ts_utc)} THEN 'bad_local_time'
    END"""


def rejection_reason() -> Column:
    """First failing validation test of a raw reading (see ``rejection_reason_sql``)."""
    return F.expr(rejection_reason_sql())


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", rejection_reason())


def quarantine(raw: DataFrame) -> DataFrame:
    """Every failing row (copies included) with its first reason."""
    return (
        with_reason(raw)
        .where(F.col("reason").isNotNull())
        .select("station_id", "parameter", "value", "ts_utc", "received_at", "reason")
    )


def valid_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Valid raw rows projected to the clean layout and ``extra`` (not yet de-duplicated)."""
    return (
        raw.where(rejection_reason().isNull())
        .select(
            "station_id",
            "parameter",
            "value",
            "unit",
            "ts_utc",
            local_date(F.col("ts_local")).alias("local_date"),
            "entity",
            F.col("coordinates.latitude").alias("latitude"),
            F.col("coordinates.longitude").alias("longitude"),
            "received_at",
            *extra,
        )
    )


def latest_per_key(rows: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """One row per reading key: latest received_at, then the largest value.

    Implemented as one aggregation on the key with ``max`` over a struct
    whose leading fields are the ordering.  The rows are hash-partitioned on
    the key first: copies are a few percent of the feed, so a map-side
    partial aggregate (which sorts every input split) would save almost
    nothing; this way the one shuffle comes first and the sort and
    aggregation run in parallel after it.
    When copies tie on both, the remaining struct fields decide in order
    (local_date, entity, latitude, longitude, unit; NULL lowest), so a copy
    with a field filled beats one that lost it and reruns pick the same row.
    """
    payload = sorted((c for c in columns if c not in READING_KEY + ["received_at", "value"]), key="unit".__eq__)
    best = F.max(F.struct("received_at", "value", *payload)).alias("best")
    return rows.repartition(*READING_KEY).groupBy(*READING_KEY).agg(best).select(
        *READING_KEY,
        F.col("best.value").alias("value"),
        *[F.col(f"best.{c}").alias(c) for c in payload],
        F.col("best.received_at").alias("received_at"),
    ).select(*columns)


def clean_readings(raw: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Valid readings, one current row per (station_id, parameter, ts_utc).

    ``columns`` (a subset of the clean layout, key and received_at always
    included) limits what is carried through the shuffle; fields inside the
    de-duplication struct cannot be pruned by the optimizer afterwards.
    """
    keep = [c for c in CLEAN_COLUMNS
            if c in columns or c in READING_KEY or c in ("value", "received_at")]
    return latest_per_key(valid_rows(raw).select(*keep), keep)


def dedup_summary(raw: DataFrame) -> DataFrame:
    """Per reading key over all rows: kept value and received_at, copies and distinct values.

    The kept row has the latest received_at; on a tie the largest value,
    with NULL and NaN below every number.  ``n_values`` counts distinct
    non-NULL values, all NaN as one.
    """
    v = F.col("value")
    is_number = v.isNotNull() & ~F.isnan(v)
    best = F.max(F.struct(F.col("received_at"), is_number.alias("num"), v.alias("v")))
    return (
        raw.repartition(*READING_KEY).groupBy(*READING_KEY)
        .agg(
            best.alias("best"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(v).alias("n_values"),
        )
        .select(
            *READING_KEY,
            F.col("best.v").alias("value"),
            F.col("best.received_at").alias("received_at"),
            "n_rows",
            "n_values",
        )
    )


def _with_local_hour(raw: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Clean readings with ``hour``, the hour written in the local time of the reading."""
    hour = F.substring("ts_local", 12, 2).cast("int").alias("hour")
    columns = [*columns, "hour"]
    return latest_per_key(valid_rows(raw, hour).select(*columns), columns)


def station_uptime(raw: DataFrame) -> DataFrame:
    """Per station, parameter and local month: readings, hours with a reading, and uptime.

    Hours are those of the station's own clock, 24 a day, so uptime never passes 1
    in any time zone; the hour that summer time skips counts as missing, the one it
    repeats counts once.  The distinct hours are found with a first aggregation on
    (station, parameter, day, hour), which combines map-side, so a station with a
    large share of all rows is spread over many tasks before the per-month count.
    """
    clean = _with_local_hour(raw, [*READING_KEY, "value", "received_at", "local_date"])
    hours = clean.groupBy("station_id", "parameter", "local_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_month = hours.groupBy(
        "station_id", "parameter", F.year("local_date").cast("int").alias("year"),
        F.month("local_date").cast("int").alias("month"),
    ).agg(F.sum("n").cast("bigint").alias("n_readings"), F.count(F.lit(1)).cast("bigint").alias("n_hours"))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return per_month.withColumn("hours_in_month", (days * 24).cast("int")).withColumn(
        "uptime", F.col("n_hours") / F.col("hours_in_month")
    )


def hourly_levels(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean level of every placed government station at each hour of its own clock.

    One row per station, parameter, unit and local hour that has readings, all
    days pooled.  The hour is the one written in the local time of the reading, so
    summer time is followed.  Units are kept apart.  Readings are summed up before
    they meet the station list.
    """
    clean = _with_local_hour(raw)
    levels = clean.where("entity = 'government'").groupBy("station_id", "parameter", "unit", "hour").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))
    places = stations.select("station_id", "coordinates.latitude", "coordinates.longitude").where(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    return levels.join(places, "station_id").select(
        "station_id", "parameter", "unit", "hour", "latitude", "longitude", "mean_value", "n_readings")
