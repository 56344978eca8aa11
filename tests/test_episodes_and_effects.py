"""Episodes, hourly levels, backtests and event effects on small tables made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from airlens.operators import daily as D
from airlens.operators import models as M
from airlens.operators import readings as R
from test_edge_cases import centre, raw_df, raw_reading

DAY = dt.timedelta(days=1)


def test_episodes_run_over_year_ends_and_stop_at_gaps(spark):
    start = dt.date(2020, 12, 30)
    levels = {0: (50.0, None), 1: (None, 31.0), 2: (41.0, 10.0), 3: (40.0, 30.0), 4: (90.0, 1.0), 6: (41.0, 1.0)}
    rows = [("A", start + k * DAY, *v) for k, v in levels.items()] + [("B", start, None, None)]
    daily = spark.createDataFrame(rows, "city string, date date, pm10_mean double, pm25_mean double")
    got = sorted(tuple(r) for r in D.pollution_episodes(daily).collect())
    assert got == [("A", start, start + 2 * DAY, 3, 50.0, 31.0),
                   ("A", start + 4 * DAY, start + 4 * DAY, 1, 90.0, 1.0),
                   ("A", start + 6 * DAY, start + 6 * DAY, 1, 41.0, 1.0)]


def test_hourly_levels_follow_the_station_clock(spark):
    t = dt.datetime(2021, 1, 1, 10)
    local = "2021-01-01T{:02d}:00:00+02:00"
    raw = raw_df(spark, [
        raw_reading(1, "pm10", 10.0, t, local.format(12)), raw_reading(1, "pm10", 10.0, t, local.format(12)),
        raw_reading(1, "pm10", 30.0, t + DAY, "2021-01-02T12:00:00+02:00"),
        raw_reading(1, "pm10", 5.0, t, local.format(12), received=t.replace(tzinfo=dt.timezone.utc)),
        raw_reading(1, "o3", 7.0, t + dt.timedelta(hours=1), local.format(13)),
        raw_reading(1, "o3", 7.0, t, local.format(12), entity="community"),
        raw_reading(2, "pm10", 1.0, t), raw_reading(3, "pm10", 1.0, t),
    ])
    places = spark.createDataFrame([(1, (1.0, 2.0)), (2, (None, 2.0))],
                                   "station_id bigint, coordinates struct<latitude: double, longitude: double>")
    got = {(r.station_id, r.parameter, r.hour): (r.mean_value, r.n_readings)
           for r in R.hourly_levels(raw, places).collect()}
    assert got == {(1, "pm10", 12): (20.0, 2), (1, "o3", 13): (7.0, 1)}


def test_backtest_sees_only_earlier_months(spark):
    rng = np.random.default_rng(2)
    days = [dt.date(2021, 1, 1) + k * DAY for k in range(90)]
    x = rng.normal(size=90)
    y = (x + rng.normal(size=90) > 0).astype(int)
    rows = [("A", d, int(b), float(a)) for d, a, b in zip(days, x, y)] + [("B", d, 0, 1.0) for d in days]
    table = spark.createDataFrame(rows, "city string, date date, is_pollution int, wspd double")
    got = {r.date: r for r in M.monthly_backtest(table, ["wspd"]).collect()}
    assert set(got) == set(days[31:])
    beta = M.newton_logit(x[:59, None], y[:59].astype(float))
    assert got[days[70]].n_train == 59
    assert got[days[70]].prob == pytest.approx(1 / (1 + math.exp(-beta[0] - beta[1] * x[70])))


def test_event_effect_is_what_the_weather_leaves_over(spark):
    rng = np.random.default_rng(4)
    start, event = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    rows = []
    for k in range(60):
        d, wind, temp = start + k * DAY, float(rng.uniform(1, 9)), float(rng.uniform(-5, 20))
        drop = math.log(0.8) if event <= d < event + 10 * DAY else 0.0
        rows.append(("A", d, math.exp(3 - 0.1 * wind + 0.02 * temp + drop), wind, temp, int(d.weekday() > 4)))
    table = spark.createDataFrame(
        rows, "city string, date date, pm10_mean double, wspd double, tavg double, is_weekend int")
    events = spark.createDataFrame(
        [("A", "rule", event, start, event + 10 * DAY), ("A", "open", event, start, None),
         ("B", "rule", event, start, event + 10 * DAY)],
        "city string, event string, event_date date, date_from date, date_to date")
    (got,) = M.event_weather_effect(table, events).collect()
    assert (got.event, got.n_train, got.n_days) == ("rule", 50, 10)
    assert got.change == pytest.approx(-0.2)


def test_late_arrivals_match_the_means_of_each_moment(spark):
    rng = np.random.default_rng(6)
    t = dt.datetime(2021, 1, 1, 10)
    utc = t.replace(tzinfo=dt.timezone.utc)
    rows = [raw_reading(int(rng.integers(3)), "pm10", float(rng.integers(1, 90)), t + dt.timedelta(hours=int(h)),
                        entity="government" if rng.random() < 0.8 else "community",
                        lat=51.5 if rng.random() < 0.8 else None,
                        received=utc + dt.timedelta(hours=int(h) + 12 * int(rng.integers(1, 6))))
            for h in rng.integers(0, 6, 40)]
    raw = raw_df(spark, rows + rows[:5])
    got = sorted(D.late_arrivals(raw, centre(spark)).collect(), key=lambda r: r.received_at)
    late = [r for r in rows if r[11] == "government" and r[7] and r[13] - r[5] > DAY]
    moments = sorted({r[13] for r in late})
    assert len(got) == len(moments) and {r.n_late for r in got} == {len({(r[0], r[5]) for r in late})}
    for row, moment in list(zip(got, moments))[::5]:
        assert row.days_late == max((r[13] - r[5]).days for r in late if r[13] == moment)
        for mean, seen in ((row.mean_before, [r for r in rows if r[13] < moment]),
                           (row.mean_after, [r for r in rows if r[13] <= moment])):
            long = D.daily_stats_long(D.city_pm_readings(R.clean_readings(raw_df(spark, seen)), centre(spark))).first()
            assert mean == (pytest.approx(long.mean_value) if long else None)
