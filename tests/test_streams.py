"""Streams and stores: restart safety and equality with the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from airlens.operators import daily as D
from airlens.operators import geo as G
from airlens.operators import readings as R
from airlens.plans import common as C
from oracle import _close


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def split_arrivals(src_dir: str, out_dir: str, parts: int = 3) -> list[str]:
    """Write the readings of ``src_dir`` as ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(src_dir, "readings.parquet"))
    table = table.sort_by("received_at")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out_dir, f"arrivals-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def assert_close_rows(got, want):
    """Same rows, floating statistics equal up to summation order."""
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


def test_results_do_not_depend_on_partitioning(spark, small):
    t = C.tables(spark, small)
    base = rows(C.daily_pollution(t))
    shuffled = C.tables(spark, small).readings.repartition(5).sortWithinPartitions("value")
    centers = G.resolve_city(t.cities, t.geocode_responses)
    again = D.daily_stats_wide(D.city_pm_readings(R.clean_readings(shuffled), centers))
    assert_close_rows(rows(again), base)
    for r in base:
        for lo, mid, hi in [(r[6], r[2], r[4]), (r[7], r[3], r[5])]:
            if mid is not None:
                assert lo <= mid + 1e-9 and mid <= hi + 1e-9


def test_long_table_pivots_to_the_wide_table(spark, small):
    t = C.tables(spark, small)
    tagged = C.city_pm_readings(t)
    wide = rows(D.daily_stats_wide(tagged))
    pivoted = rows(D.pivot_long_to_wide(D.daily_stats_long(tagged)))
    assert_close_rows(pivoted, wide)
    for r in D.daily_stats_long(tagged).collect():
        assert r.min_value <= r.mean_value + 1e-9 and r.mean_value <= r.max_value + 1e-9
