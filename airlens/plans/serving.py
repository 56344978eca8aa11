"""Requests for a city's daily pollution or weather, answered from a store that lasts.

The store lies in the shared work folder, under a name taken from the files of the
input tables; so a later run over the same tables finds it, and other tables get a store
of their own.  It grows in batches.  A batch holds every city-day that was computed,
those without any data as well, so it is its own ledger of what need not be computed
again.  It counts once Spark has marked it as written in full; what a stopped run leaves
behind is ignored, and its days are computed anew.  One run at a time may add to a store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.plans import common as C
from airlens.plans.stores import daily_for_days
from airlens.session import path_exists, run_dir, subfolders, work_dir
from airlens.sources import Tables, table_path
from airlens.sources.schemas import DAILY_STATS, WEATHER_MEASURES

#: Kinds of requests: the input tables they rest on, and the columns they return.
KINDS = {
    "pollution": (["readings", "cities", "geocode_responses"], DAILY_STATS),
    "weather": (["weather_daily", "weather_stations", "cities", "geocode_responses"], WEATHER_MEASURES),
}
#: Part of a store's name; raise it when the rules behind the stored values change.
RULES = 1

_ORDER = ["event_date", "date_from", "date_to", "event"]
_REQUEST = ["city", "event", "event_date", "date_from", "date_to"]


def input_state(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A name for the state of input tables: paths, sizes and times of change of their files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(base_dir, n) for n in names]).select("path", "length", "modificationTime")
    sums = [F.sum(F.xxhash64(F.lit(seed), *files.columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return "-".join(f"{int(x or 0) % 2**64:016x}" for x in files.agg(*sums).first())


def check_requests(requests: DataFrame, centers: DataFrame) -> DataFrame:
    """Adds ``reason``: why a request can't be answered, or null.

    ``unknown_city`` (not spelt exactly as a registry city that has a position),
    ``no_period`` (an end of it is missing) or ``reversed_period``.
    """
    known = centers.select(F.col("city").alias("_known")).distinct()
    reason = (F.when(F.col("_known").isNull(), "unknown_city")
              .when(F.col("date_from").isNull() | F.col("date_to").isNull(), "no_period")
              .when(F.col("date_from") > F.col("date_to"), "reversed_period"))
    return requests.join(known, F.col("city") == F.col("_known"), "left").withColumn("reason", reason).drop("_known")


def _computed(t: Tables, kind: str, days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    if kind == "pollution":
        return daily_for_days(t, days, first, last)
    weather = C.daily_weather(t, max(first, C.PERIOD_START), min(last, C.PERIOD_END))
    return weather.join(days, ["city", "date"], "left_semi")


def stored_days(spark: SparkSession, store: str, measures: list[str]) -> DataFrame:
    """City-days of the finished batches; ``found`` tells whether there were data for them."""
    done = [f for f in subfolders(spark, store) if path_exists(spark, f"{f}/_SUCCESS")]
    schema = "city STRING, date DATE, found BOOLEAN, " + ", ".join(f"{m} DOUBLE" for m in measures)
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def extend_store(t: Tables, kind: str, wanted: DataFrame, store: str) -> DataFrame:
    """Computes the city-days of ``wanted`` that the store lacks, adds them, and returns the store."""
    spark, measures = t.spark, KINDS[kind][1]
    stored = stored_days(spark, store, measures)
    lacking_path = f"{run_dir(spark, 'lacking_days')}"
    wanted.join(stored, ["city", "date"], "left_anti").write.parquet(lacking_path)
    lacking = spark.read.schema("city STRING, date DATE").parquet(lacking_path)
    first, last = lacking.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return stored
    values = _computed(t, kind, lacking, first, last).withColumn("found", F.lit(True))
    batch = lacking.join(values, ["city", "date"], "left").select(
        "city", "date", F.coalesce("found", F.lit(False)).alias("found"), *measures)
    batch.write.parquet(f"{store}/batch-{uuid.uuid4().hex}")
    return stored_days(spark, store, measures)


def answer_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Daily values for each valid request, once per kind; see ``serve_requests``."""
    spark = t.spark
    root = run_dir(spark, "serve_requests")
    checked_path = f"{root}/requests"
    check_requests(requests.select(*_REQUEST), C.resolved_cities(t)).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    days = checked.where("reason IS NULL").drop("reason").withColumn(
        "date", F.explode(F.sequence("date_from", "date_to")))
    earlier = Window.partitionBy("city", "date").orderBy(*_ORDER)
    days = days.withColumn("served_before", F.row_number().over(earlier) > 1)
    wanted = days.select("city", "date").distinct()
    answers = None
    for kind, (names, measures) in KINDS.items():
        store = f"{work_dir(spark)}/served_days/rules-{RULES}/{input_state(spark, t.base_dir, names)}/{kind}"
        values = extend_store(t, kind, wanted, store).where("found").drop("found")
        found = days.join(values, ["city", "date"]).withColumn("kind", F.lit(kind))
        answers = found if answers is None else answers.unionByName(found, allowMissingColumns=True)
    return answers.select(*_REQUEST, "kind", "date", *DAILY_STATS, *WEATHER_MEASURES, "served_before")


def serve_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pollution and weather over each marked event's period, from the lasting store.

    Every event asks for both kinds from ``date_from`` to ``date_to``.  Requests that can't
    be answered are set aside with their reason before anything is computed; then only days
    that the store lacks are computed and added to it.  ``served_before`` tells whether an
    earlier request, by date and name of the event, covered the same city and day.
    """
    t = C.tables(spark, base_dir)
    return answer_requests(t, t.city_events)
