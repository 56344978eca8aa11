"""Stores after a write that was stopped: a rerun leaves one complete store."""

import datetime as dt
import shutil

import pytest
from airlens.operators import readings as R
from airlens.sources.schemas import DAILY_POLLUTION, READINGS


def daily(spark, rows):
    return spark.createDataFrame([(c, d, v, None, v, None, v, None) for c, d, v in rows], DAILY_POLLUTION)


class Stopped(Exception):
    pass


def test_a_filled_copy_beats_one_that_lost_a_field(spark):
    at = dt.datetime(2020, 5, 1, 3)
    rows = [(1, "roof", "pm10", 5.0, unit, at, "2020-05-01T03:00:00+00:00", None, "AA", "Town", False, entity, "x", at)
            for unit, entity in [("µg/m³", "government"), ("µg/m³ ", None)]]
    assert [r.entity for r in R.clean_readings(spark.createDataFrame(rows, READINGS)).collect()] == ["government"]
