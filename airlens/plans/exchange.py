"""Daily tables handed over as one CSV file per city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.plans import common as C
from airlens.session import run_dir
from airlens.sources.csv_store import KINDS, read_daily_csv, write_daily_csv


def exchanged(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each daily table under ``folder/<kind>`` and reads all files back, one row per value."""
    parts = []
    for kind, daily in tables.items():
        write_daily_csv(daily, f"{folder}/{kind}")
        back = read_daily_csv(spark, f"{folder}/{kind}", kind, exact_names=True)
        parts.append(back.unpivot(["city", "date"], KINDS[kind], "measure", "value").select(
            F.lit(kind).alias("kind"), "city", "date", "measure", "value"))
    return reduce(DataFrame.union, parts)


def city_csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pollution and weather as one CSV file per kind and city, and what those files hold."""
    t = C.tables(spark, base_dir)
    return exchanged(spark, {"pollution": C.daily_pollution(t), "weather": C.daily_weather(t)},
                     f"{run_dir(spark, 'city_csv_exchange')}")
