"""Inputs of many files, readings that move to another day, and unusual names."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from airlens.plans import demographics
from airlens.sources.schemas import READINGS


@pytest.fixture(scope="module")
def few_days(spark, sf01, tmp_path_factory):
    """The input tables with four days of readings, as a folder of four files."""
    base = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf01):
        if name != "readings.parquet":
            os.symlink(os.path.join(sf01, name), base / name)
    rows = spark.read.parquet(f"{sf01}/readings.parquet")
    rows = rows.where(F.col("ts_utc").between("2020-06-01", "2020-06-05")).orderBy("received_at")
    rows.repartition(4).write.parquet(f"{base}/readings.parquet")
    return str(base)


def test_places_with_dots_and_backticks(spark):
    wide = spark.createDataFrame([(2020, 1.0, 2.0)], ["year", "st. louis", "a`b"])
    places = spark.createDataFrame([("st. louis", "St. Louis", "city")], "place string, city string, kind string")
    long = demographics.wide_to_long(wide, places, "v").collect()
    assert {(r.place, r.city, r.v) for r in long} == {("st. louis", "St. Louis", 1.0), ("a`b", None, 2.0)}
