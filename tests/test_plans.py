"""Physical plans: no pair joins, no Python row evaluation, filters at the scan."""

import os

import pytest

from airlens.plans import common as C
from airlens.operators import models as M


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return C.tables(spark, os.path.join(data_root, "sf0.01"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [ "city_day_table"])
def test_no_pair_joins_or_python(tables, build):
    plan = plan_text(getattr(C, build)(tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad


def test_readings_scan_prunes_and_pushes(tables):
    plan = plan_text(C.daily_pollution(tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ts_local" in line]
    assert len(scan) == 1
    assert "In(parameter, [pm10,pm25])" in scan[0]
    for unused in ("location", "sensor_type", "is_mobile", "unit"):
        assert unused not in scan[0].split("ReadSchema:")[1], unused


def test_daily_statistics_shuffle_once_per_key(tables):
    plan = plan_text(C.daily_pollution(tables))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    keys = [line.split("hashpartitioning(")[1].split(",")[0].split("#")[0] for line in exchanges]
    # Raw readings shuffle once on the reading key, city-days once on (city, date);
    # the remaining exchange is inside the small geocoder lookup.
    assert keys.count("station_id") == 1 and keys.count("city") == 1
    assert len(exchanges) <= 3


def test_scoring_stays_in_the_jvm(spark, tables):
    dm = M.design_matrix(C.city_day_table(tables))
    coefs = spark.createDataFrame(
        [("x", t, 0.0, 1) for t in ["intercept"] + M.DESIGN_FEATURES],
        "city string, term string, coefficient double, n_rows bigint")
    plan = plan_text(M.score(dm, coefs, M.DESIGN_FEATURES))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
