"""Row choice and results of the modelling jobs on small city-day tables made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from airlens.functions.calendar import with_calendar
from airlens.operators import analysis as A
from airlens.operators import models as M
from airlens.operators import readings as R
from airlens.plans import modelling
from test_edge_cases import raw_df, raw_reading

START, DAY = dt.date(2021, 1, 1), dt.timedelta(days=1)
COLUMNS = ["wspd", "wpgt", "tavg", "prcp"]


@pytest.fixture(scope="module")
def days():
    """200 days of city A, some without one of the measures, as plain rows."""
    rng = np.random.default_rng(8)
    rows = []
    for k in range(200):
        wind, temp = float(rng.uniform(1, 20)), float(rng.uniform(-5, 25))
        level = float(np.exp(3 - 0.05 * wind + 0.02 * temp + rng.normal(0, 0.3)))
        measures = [wind, wind * 1.5 + float(rng.normal()), temp, float(rng.uniform(0, 9))]
        if k % 10 < 4:
            measures[k % 10] = None
        rows.append(["A", START + k * DAY, level if k % 50 else 0.0, *measures, int(level > 18)])
    return rows


@pytest.fixture
def city_days(spark, days, monkeypatch):
    table = with_calendar(spark.createDataFrame(
        days, "city string, date date, pm10_mean double, wspd double, wpgt double, tavg double, prcp double, "
              "is_pollution int"))
    monkeypatch.setattr(modelling, "_city_day", lambda tables: table)
    return table


def features(rows, names):
    """The named features of plain rows, worked out without Spark."""
    out = []
    for _, date, _, *measures, _ in rows:
        told = dict(zip(COLUMNS, measures)) | {M.WEEKEND_DUMMY: float(date.weekday() > 4)}
        told |= {m: float(date.month == k) for k, m in enumerate(M.MONTH_DUMMIES, 2)}
        out.append([told[n] for n in names])
    return np.array(out, dtype=float)


def test_gust_model_uses_days_with_gust_and_temperature(spark, days, city_days):
    rows = [r for r in days if r[4] is not None and r[5] is not None]
    want = M.newton_logit(features(rows, M.GUST_FEATURES), np.array([r[-1] for r in rows], float))
    got = {r.term: r for r in modelling.logit_fit_gust(spark, "").collect()}
    assert {r.n_rows for r in got.values()} == {len(rows)}
    np.testing.assert_allclose([got[t].coefficient for t in ["intercept", *M.GUST_FEATURES]], want, atol=1e-8)


def test_mean_probability_per_label(spark, days, city_days):
    rows = [r for r in days if r[3] is not None]
    x, y = features(rows, M.DESIGN_FEATURES), np.array([r[-1] for r in rows], float)
    beta = M.newton_logit(x, y)
    prob = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    got = {r.is_pollution: (r.n_rows, r.mean_prob) for r in modelling.prob_by_label(spark, "").collect()}
    for label in (0, 1):
        assert got[label] == (int((y == label).sum()), pytest.approx(prob[y == label].mean()))


def test_least_squares_uses_complete_days_with_a_positive_level(spark, days, city_days):
    rows = [r for r in days if r[2] > 0 and None not in r]
    x, y = features(rows, M.OLS_FEATURES), np.log([r[2] for r in rows])
    beta = M.least_squares(x, y)
    got = {r.term: r for r in modelling.ols_fit(spark, "").collect()}
    assert {r.n_rows for r in got.values()} == {len(rows)}
    np.testing.assert_allclose([got[t].coefficient for t in ["intercept", *M.OLS_FEATURES]], beta, atol=1e-8)
    left = {r.date: r for r in modelling.ols_residuals(spark, "").collect()}
    assert sorted(left) == [r[1] for r in rows]
    for r, fitted in zip(rows, np.exp(beta[0] + x @ beta[1:])):
        assert left[r[1]].fitted == pytest.approx(fitted) and left[r[1]].residual == pytest.approx(r[2] - fitted)


def test_forecasts_see_only_days_until_the_request(spark, days, city_days):
    as_of = days[120][1]
    asked = spark.createDataFrame(
        [("A", as_of), ("A", START - DAY), ("A", days[159][1]), ("B", as_of), ("a", as_of)], "city string, as_of date")
    weather = spark.createDataFrame([("A", r[1], r[3]) for r in days], "city string, date date, wspd double")
    cities = spark.createDataFrame([("A",), ("B",)], "city string")

    def forecasts(table):
        found = modelling.requested_forecasts(asked, M.design_matrix(table), weather, cities).collect()
        return {(r.city, r.as_of, r.date): r for r in found}

    got = forecasts(city_days)
    assert len(got) == 10
    known = [r for r in days[:121] if r[3] is not None]
    beta = M.newton_logit(features(known, M.DESIGN_FEATURES), np.array([r[-1] for r in known], float))
    for ahead in (1, 2):
        r = got["A", as_of, as_of + ahead * DAY]
        z = days[120 + ahead]
        if z[3] is None:
            assert (r.status, r.prob, r.n_train) == ("no_weather", None, len(known))
        else:
            want = 1 / (1 + np.exp(-(beta[0] + features([z], M.DESIGN_FEATURES)[0] @ beta[1:])))
            assert (r.status, r.n_train, r.wspd) == ("ok", len(known), z[3]) and r.prob == pytest.approx(want)
    status = {(c, a): r.status for (c, a, d), r in got.items() if d == a + DAY}
    assert status == {("A", as_of): "ok", ("A", START - DAY): "no_model", ("A", days[159][1]): "no_weather",
                      ("B", as_of): "no_model", ("a", as_of): "unknown_city"}
    assert got["B", as_of, as_of + DAY].n_train == 0
    # Later days change nothing.
    earlier = forecasts(city_days.where(city_days.date <= as_of))
    assert all(earlier[k] == r for k, r in got.items() if k[1] <= as_of)


def test_profile_counts_any_column_name(spark):
    table = spark.createDataFrame([(1, None, [1]), (2, float("nan"), []), (2, None, None)],
                                  "`a b` int, `x``y.z` double, `é` array<int>")
    empty = spark.createDataFrame([], "k date")
    got = [tuple(r) for r in A.table_profile({"t": table, "none": empty}).orderBy("table_name", "position").collect()]
    assert got == [("none", "k", 0, "date", 0, 0), ("t", "a b", 0, "int", 3, 3), ("t", "x`y.z", 1, "double", 3, 1),
                   ("t", "é", 2, "array<int>", 3, 2)]


def test_uptime_never_passes_one(spark):
    """A half-hour zone and the hour that is repeated when summer time ends."""
    raw, first = [], dt.datetime(2021, 10, 1)
    for k in range(31 * 48):
        local = first + dt.timedelta(minutes=30 * k)
        raw.append(raw_reading(1, "pm10", 1.0, local - dt.timedelta(hours=5, minutes=30), f"{local.isoformat()}+05:30"))
    for zone in (2, 1):
        raw.append(raw_reading(2, "pm10", 1.0, dt.datetime(2021, 10, 31, 2) - dt.timedelta(hours=zone),
                               f"2021-10-31T02:00:00+0{zone}:00"))
    got = {r.station_id: r for r in R.station_uptime(raw_df(spark, raw)).collect()}
    assert (got[1].n_readings, got[1].n_hours, got[1].uptime) == (31 * 48, 744, 1.0)
    assert (got[2].n_readings, got[2].n_hours) == (2, 1)
