"""Name suggestions, pooled warning rates and bootstrap intervals against plain computations."""

import datetime as dt
import itertools
import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.operators import bootstrap, metrics, names
from airlens.operators.weather import weather_cross_check
from airlens.sources.schemas import WEATHER_MEASURES


def test_suggestions_match_all_pairs(spark):
    cities = ["Reykjavík", "Mexico City", "Bath", "Bats", "São  Paulo", "Ab", ""]
    asked = ["Reykjavik", "mexico  city", "Mexico Cty", "Bat", "BATHS", "Sao Paulo ", "A", "Reykja", "tab", "ßath", None]

    def edits(a, b):
        table = np.arange(len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, table[j] + 1, table[j - 1] + (x != y)))
            table = row
        return int(table[-1])

    got = names.suggest_cities(spark.createDataFrame([(a,) for a in asked], "name string"),
                               spark.createDataFrame([(c,) for c in cities], "city string")).where("name IS NOT NULL")
    for r in got.collect():
        near = {c: edits(names.plain_name(r.name), names.plain_name(c)) for c in cities}
        least = min(near.values())
        want = sorted(c for c, d in near.items() if d == least) if least <= 2 else []
        assert (r.suggestions, r.distance) == (want, least if want else None), r.name
    assert names.plain_name("  ÉÇ  x́ ") == "ec x"


def test_warning_rates_match_brute_force(spark, tmp_path):
    r = random.Random(3)
    rows = [(i, r.randrange(2), r.randrange(40) / 40) for i in range(500)]
    scores = spark.createDataFrame(rows, "id int, is_pollution int, prob double").repartition(5)
    got = metrics.warning_rates(scores, str(tmp_path / "counts")).collect()
    assert len(got) == len(rows)
    for x in got:
        warned = [y for _, y, p in rows if p >= x.prob]
        pos = sum(y for _, y, _ in rows)
        want = (len(warned) / 500, sum(warned) / pos, (len(warned) - sum(warned)) / (500 - pos), sum(warned) / len(warned))
        assert (x.warned, x.tpr, x.fpr, x.precision) == pytest.approx(want)
    one = metrics.warning_rates(scores.where("is_pollution = 0"), str(tmp_path / "one")).first()
    assert one.tpr is None and one.precision == 0


def test_intervals_lie_where_all_resamples_put_them(spark):
    y = np.array([1.0, 2.0, 4.0, 8.0, 9.0])
    means = np.sort([np.mean(d) for d in itertools.product(y, repeat=5)])
    mean, low, high = bootstrap.mean_interval(y, 2000, "a")
    assert mean == y.mean()
    assert np.quantile(means, 0.005) <= low <= np.quantile(means, 0.06)
    assert np.quantile(means, 0.94) <= high <= np.quantile(means, 0.995)
    x = np.array([0.0, 1.0, 1.0, 2.0, 5.0])
    lines = np.array([np.polyval(np.polyfit(x[list(d)], y[list(d)], 1), [0.0, 5.0])
                      for d in itertools.product(range(5), repeat=5) if np.ptp(x[list(d)])])
    band = bootstrap.line_band(x, y, np.array([0.0, 5.0]), 2000, "a")
    assert band[0] == pytest.approx(np.polyval(np.polyfit(x, y, 1), [0.0, 5.0]))
    for k in (0, 1):
        assert np.quantile(lines[:, k], 0.005) <= band[1, k] <= np.quantile(lines[:, k], 0.06)
        assert np.quantile(lines[:, k], 0.94) <= band[2, k] <= np.quantile(lines[:, k], 0.995)
    points = spark.createDataFrame([("T", "bar", 1.0, 7.0)] + [("T", "line", a, b) for a, b in zip(x.tolist(), y.tolist())]
                                   + [("U", "line", 1.0, 1.0), ("U", "line", 1.0, 2.0)],
                                   "city string, chart string, x double, y double")
    once, again = (sorted(bootstrap.chart_intervals(p, ["line"]).collect()) for p in (points, points.orderBy("y")))
    assert once == again and len(once) == 5 and tuple(once[0]) == ("T", "bar", 1.0, 1, 7.0, 7.0, 7.0)


def test_neighbouring_stations_rows_are_shuffled_once(spark):
    """Values are not sent anew for every pair of neighbours: the one shuffle of the rows is by day."""
    stations = spark.createDataFrame([(i, 10.0, 10.0 + i * i / 100, 5.0) for i in range(3)],
                                     "wx_station_id LONG, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE")
    daily = spark.createDataFrame([(i, dt.date(2020, 1, 1), dt.datetime(2020, 1, 2), 1.0 + i) for i in range(3)],
                                  "wx_station_id LONG, time DATE, fetched_at TIMESTAMP, tavg DOUBLE")
    for measure in set(WEATHER_MEASURES) - {"tavg"}:
        daily = daily.withColumn(measure, F.lit(None).cast("double"))
    got = weather_cross_check(daily, stations)
    assert {r["wx_station_id"]: (r["n_neighbours"], r["nearest"]) for r in got.collect()} == {
        0: (2, 2.0), 1: (2, 1.0), 2: (2, 2.0)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(wx_station_id#\d+L, (date|time)#", plan)
