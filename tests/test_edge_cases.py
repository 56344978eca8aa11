"""Edge cases of the operators on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airlens.functions import calendar, geo, labels, parsing
from airlens.operators import analysis as A
from airlens.operators import daily as D
from airlens.operators import geo as G
from airlens.operators import metrics as MT
from airlens.operators import readings as R
from airlens.operators import weather as WX
from airlens.sources import schemas

UTC = dt.timezone.utc


def raw_reading(station, parameter, value, ts, local=None, entity="government",
                lat=51.5, lon=-0.1, received=None):
    # Readings built here are made up for the tests, including the malformed ones.
    ts = ts.replace(tzinfo=UTC)
    if local is None:
        local = ts.strftime("%Y-%m-%dT%H:%M:%S") + "+00:00"
    return (station, "loc", parameter, value, "µg/m³", ts, local,
            None if lat is None else (lat, lon), "GB", "x", False, entity, "ref",
            received or ts + dt.timedelta(minutes=5))


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)


def centre(spark, city="Town", lat=51.5, lon=-0.1):
    return spark.createDataFrame([(city, lat, lon)], "city string, latitude double, longitude double")


# --- readings --------------------------------------------------------------

def test_pooled_mean_over_stations(spark):
    t = dt.datetime(2021, 1, 1, 10)
    raw = raw_df(spark, [
        raw_reading(1, "pm10", 10.0, t), raw_reading(1, "pm10", 20.0, t + dt.timedelta(hours=1)),
        raw_reading(2, "pm10", 60.0, t),
    ])
    wide = D.daily_stats_wide(D.city_pm_readings(R.clean_readings(raw), centre(spark))).first()
    assert (wide.pm10_mean, wide.pm10_max, wide.pm10_min) == (30.0, 60.0, 10.0)
    # A pollutant without readings gives NULL columns.
    assert wide.pm25_mean is None and wide.pm25_max is None and wide.pm25_min is None


def test_reading_filters_keep_only_valid_government_pm(spark):
    t = dt.datetime(2021, 1, 1, 10)
    h = dt.timedelta(hours=1)
    raw = raw_df(spark, [
        raw_reading(1, "pm10", -1.0, t), raw_reading(1, "pm10", 0.0, t + h),
        raw_reading(1, "pm10", float("nan"), t + 2 * h),
        raw_reading(1, "pm10", 5.0, t + 3 * h, entity="community"),
        raw_reading(1, "o3", 5.0, t + 4 * h),
    ])
    rows = D.city_pm_readings(R.clean_readings(raw), centre(spark)).collect()
    assert [r.value for r in rows] == [0.0]


def test_quarantine_reasons_and_law(spark):
    t = dt.datetime(2021, 1, 1, 10)
    h = dt.timedelta(hours=1)
    raw = raw_df(spark, [
        raw_reading(1, "pm10", None, t),
        raw_reading(1, "pm10", float("nan"), t + h),
        raw_reading(1, "pm10", -999.0, t + 2 * h),
        raw_reading(1, "PM10", 3.0, t + 3 * h),
        raw_reading(1, "pm10", 3.0, t + 4 * h, local="2021-01-01 14:00:00"),
        raw_reading(1, "pm10", 3.0, t + 5 * h, local="2021-01-01T15:00:00+01:00"),
        raw_reading(1, "pm10", 0.0, t + 6 * h, local="2021-01-01T17:00:00+01:00"),
        raw_reading(1, "pm10", 3.0, t + 7 * h),
        raw_reading(1, "pm10", 3.0, t + 7 * h),
    ])
    q = {r.ts_utc.hour: r.reason for r in R.quarantine(raw).collect()}
    assert q == {10: "value_null", 11: "value_nan", 12: "value_negative",
                 13: "unknown_parameter", 14: "bad_local_time", 15: "bad_local_time"}
    assert R.quarantine(raw).count() + R.valid_rows(raw).count() == raw.count()


def test_latest_delivery_wins_and_invalid_correction_is_ignored(spark):
    t = dt.datetime(2021, 1, 1, 10)
    r0 = t + dt.timedelta(minutes=5)
    raw = raw_df(spark, [
        raw_reading(1, "pm10", 10.0, t, received=r0),
        raw_reading(1, "pm10", 10.0, t, received=r0),
        raw_reading(1, "pm10", 12.0, t, received=r0 + dt.timedelta(days=3)),
        raw_reading(1, "pm10", -999.0, t, received=r0 + dt.timedelta(days=4)),
        raw_reading(2, "pm10", 7.0, t, received=r0),
        raw_reading(2, "pm10", 9.0, t, received=r0),
    ])
    got = {r.station_id: r.value for r in R.clean_readings(raw).collect()}
    assert got == {1: 12.0, 2: 9.0}
    summary = {r.station_id: r for r in R.dedup_summary(raw).collect()}
    assert summary[1].n_rows == 4 and summary[1].n_values == 3 and summary[1].value == -999.0
    assert summary[2].n_rows == 2 and summary[2].n_values == 2
    assert sum(r.n_rows for r in summary.values()) == raw.count()


def test_local_date_follows_the_offset(spark):
    # 2021-01-02 03:00 UTC is still 2021-01-01 in Mexico City.
    t = dt.datetime(2021, 1, 2, 3)
    raw = raw_df(spark, [raw_reading(1, "pm10", 5.0, t, local="2021-01-01T21:00:00-06:00")])
    assert R.clean_readings(raw).first().local_date == dt.date(2021, 1, 1)


# --- labels, calendar, bands ---------------------------------------------------

def test_pollution_label(spark):
    df = spark.createDataFrame(
        [(40.0, 30.0), (40.1, None), (None, 30.1), (None, None), (float("nan"), 1.0)],
        "pm10 double, pm25 double")
    got = [r.y for r in df.select(labels.pollution_label(F.col("pm10"), F.col("pm25")).alias("y")).collect()]
    assert got == [0, 1, 1, 0, 0]


def test_calendar_features(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 7, 9),), (dt.date(2021, 7, 11),), (dt.date(2021, 7, 12),), (None,),
         (dt.date(2021, 5, 3),)], "date date")
    rows = calendar.with_calendar(df).collect()
    assert [r.day for r in rows[:3]] == [4, 6, 0]
    assert [r.is_weekend for r in rows[:3]] == [0, 1, 0]
    assert rows[0].month_string == "July" and rows[4].month_string == "May"
    assert rows[3].month_string is None and rows[3].is_weekend is None


def test_bands(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (75.0,), (99.99,), (100.0,), (None,)], "v double")
    got = [r.b for r in df.select(labels.band(F.col("v")).alias("b")).collect()]
    assert got == ["low", "moderate", "high", "high", "very high", None]


def test_forecast_message_has_two_decimals(spark):
    df = spark.createDataFrame([(dt.date(2021, 9, 29), 0.123456, "Town")], "d date, p double, c string")
    msg = df.select(labels.forecast_message(F.col("d"), F.col("p"), F.col("c")).alias("m")).first().m
    assert msg == "On 2021-09-29 there is: 12.35% probability of dangerous pollution in Town"


def test_file_city_decoding(spark):
    df = spark.createDataFrame([("daily_files/Hv%C3%ADtafj%C3%B6r%C3%B0ur.csv",), ("a/b/San Ildefo.csv",)],
                               "f string")
    got = [r.c for r in df.select(parsing.file_city(F.col("f")).alias("c")).collect()]
    assert got == ["Hvítafjörður", "San Ildefo"]


# --- filters and windows ---------------------------------------------------------

def test_outlier_filter_drops_missing_maxima(spark):
    df = spark.createDataFrame([("a", 499.0, 499.0), ("b", 500.0, 1.0), ("c", 1.0, None)],
                               "city string, pm10_max double, pm25_max double")
    assert [r.city for r in A.filter_outliers(df, 500.0).collect()] == ["a"]


def test_event_window_excludes_both_ends(spark):
    days = [dt.date(2021, 6, 30) + dt.timedelta(days=i) for i in range(33)]
    daily = spark.createDataFrame([("T", d, 10.0 + i, None) for i, d in enumerate(days)],
                                  "city string, date date, pm10_mean double, pm25_mean double")
    events = spark.createDataFrame(
        [("T", "Cup final", dt.date(2021, 7, 11), dt.date(2021, 6, 30), dt.date(2021, 8, 1)),
         ("t", "Cup final", dt.date(2021, 7, 11), dt.date(2021, 6, 30), dt.date(2021, 8, 1)),
         ("T", "Reversed", dt.date(2021, 7, 11), dt.date(2021, 8, 1), dt.date(2021, 6, 30)),
         ("T", "Open", dt.date(2021, 7, 11), dt.date(2021, 6, 30), None)],
        schemas.CITY_EVENTS)
    assert daily.where(F.col("date").between(dt.date(2021, 6, 30), dt.date(2021, 8, 1))).count() == 33
    rows = A.event_window_rows(events, daily).collect()
    assert len(rows) == 31
    assert min(r.days_from_event for r in rows) == -10
    eff = {r.city: r for r in A.event_effect(events, daily).collect()}
    assert set(eff) == {"T", "t"}
    assert eff["T"].n_before == 10 and eff["T"].n_after == 21
    assert eff["t"].n_before == 0 and eff["t"].mean_before is None and eff["t"].change is None


def test_incomplete_rows_names_columns_in_order(spark):
    df = spark.createDataFrame([("a", dt.date(2021, 1, 1), None, 1.0, None), ("b", dt.date(2021, 1, 1), 1.0, 1.0, 1.0)],
                               "city string, date date, x double, y double, z double")
    rows = A.incomplete_rows(df, ["x", "y", "z"]).collect()
    assert [(r.city, r.null_columns, r.n_null) for r in rows] == [("a", ["x", "z"], 2)]


# --- statistics ----------------------------------------------------------------

def test_degenerate_statistics(spark):
    df = spark.createDataFrame(
        [("one", 1, 10.0), ("two", 1, 10.0), ("two", 1, 20.0)], "city string, g int, pm10_mean double")
    got = {r.city: r for r in A.mean_with_ci(df, ["city", "g"]).collect()}
    assert got["one"].ci_low is None and got["two"].ci_low is not None
    pts = spark.createDataFrame([("c", "m", 1.0, 2.0), ("c", "m", 1.0, 3.0)],
                                "city string, model string, x double, y double")
    line = A.trend_lines(pts).first()
    assert line.slope is None and line.intercept is None and line.r2 is None
    assert spark.range(1).select(labels.safe_log(F.lit(0.0)).alias("l")).first().l is None


def test_trend_line_matches_least_squares(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2.0 - 3.0 * x + rng.normal(scale=0.1, size=50)
    pts = spark.createDataFrame([("c", "m", float(a), float(b)) for a, b in zip(x, y)],
                                "city string, model string, x double, y double")
    line = A.trend_lines(pts).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(line.slope, slope, rel_tol=1e-9)
    assert math.isclose(line.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(line.r2, np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-9)


def test_roc_with_ties(spark, tmp_path):
    df = spark.createDataFrame([("c", 0.9, 1), ("c", 0.5, 1), ("c", 0.5, 0), ("c", 0.1, 0)],
                               "city string, prob double, is_pollution int")
    pts = sorted(((r.fpr, r.tpr) for r in MT.roc_curve(df).collect()))
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert MT.roc_auc(df).first().auc == pytest.approx(0.875)
    assert MT.pooled_roc_auc(df, str(tmp_path / "counts")).first().auc == pytest.approx(0.875)


# --- places ------------------------------------------------------------------------

def _offset(lat, lon, km, bearing_deg):
    """Point at great-circle distance ``km`` from (lat, lon) along a bearing."""
    d = km / geo.EARTH_RADIUS_KM
    b = math.radians(bearing_deg)
    p1, l1 = math.radians(lat), math.radians(lon)
    p2 = math.asin(math.sin(p1) * math.cos(d) + math.cos(p1) * math.sin(d) * math.cos(b))
    l2 = l1 + math.atan2(math.sin(b) * math.sin(d) * math.cos(p1), math.cos(d) - math.sin(p1) * math.sin(p2))
    lon2 = (math.degrees(l2) + 540) % 360 - 180
    return math.degrees(p2), lon2


@pytest.mark.parametrize("lat,lon", [(64.1, -21.9), (-8.5, 179.99), (0.0, -179.995), (89.95, 10.0)])
def test_radius_join_equals_brute_force(spark, lat, lon):
    pts = [(i, *_offset(lat, lon, km, bearing)) for i, (km, bearing) in enumerate(
        [(4.9, 0), (5.1, 90), (9.9, 180), (10.1, 270), (3.0, 45), (9.99, 135), (20.0, 10)])]
    stations = spark.createDataFrame([(i, (a, b)) for i, a, b in pts],
                                     "station_id long, coordinates struct<latitude:double,longitude:double>")
    centers = centre(spark, "C", lat, lon)
    got = {(r.station_id, r.within_5km) for r in G.stations_within_radius(stations, centers).collect()}
    brute = set()
    for i, a, b in pts:
        d = 2 * 6371.0 * math.asin(math.sqrt(
            math.sin(math.radians(a - lat) / 2) ** 2
            + math.cos(math.radians(lat)) * math.cos(math.radians(a)) * math.sin(math.radians(b - lon) / 2) ** 2))
        if d <= 10.0:
            brute.add((i, d <= 5.0))
    assert got == brute
    assert sum(1 for _, w in got if w) == 2 and len(got) == 5


def test_resolve_city_rules(spark):
    def cand(i, cc, pop):
        return (i, f"n{i}", cc, None, 1.0 * i, 2.0, None, pop, "UTC")
    t = dt.datetime(2021, 9, 1, tzinfo=UTC)
    responses = spark.createDataFrame([
        ("Abroad", t, 200, [cand(1, "US", 9_000_000), cand(2, "GB", 100)]),
        ("Tied", t, 200, [cand(3, "GB", 500), cand(4, "GB", 500)]),
        ("NoPop", t, 200, [cand(5, "GB", None), cand(6, "GB", None)]),
        ("NoMatch", t, 200, [cand(7, "FR", 1)]),
        ("Empty", t, 200, []),
        ("Refetched", t, 200, [cand(8, "GB", 1)]),
        ("Refetched", t + dt.timedelta(days=1), 200, [cand(9, "GB", 1)]),
    ], schemas.GEOCODE_RESPONSES)
    cities = spark.createDataFrame([(c, "GB", "UK", "Europe/London") for c in
                                    ["Abroad", "Tied", "NoPop", "NoMatch", "Empty", "Refetched", "Missing"]],
                                   schemas.CITIES)
    got = {r.city: r.candidate_id for r in G.resolve_city(cities, responses).collect()}
    assert got == {"Abroad": 2, "Tied": 3, "NoPop": 5, "Refetched": 9}
    rejects = {r.city: r.reason for r in G.unresolved_cities(cities, responses).collect()}
    assert rejects == {"NoMatch": "no_candidate_in_country", "Empty": "no_results",
                       "Missing": "no_response"}


def test_weather_takes_nearest_reporting_station(spark):
    stations = spark.createDataFrame([
        (1, "near", "GB", 51.5, -0.1, None, "UTC", None, None),
        (2, "far", "GB", 51.6, -0.1, None, "UTC", None, None)], schemas.WEATHER_STATIONS)
    f = dt.datetime(2021, 1, 5, tzinfo=UTC)
    base = [None] * 10

    def wrow(st, day, wspd, tavg, fetched=f):
        vals = list(base)
        vals[0], vals[6] = tavg, wspd
        return (st, day, fetched, *vals)
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    weather = spark.createDataFrame([
        wrow(1, d1, None, 5.0), wrow(2, d1, 12.0, 7.0),
        wrow(1, d2, 3.0, 1.0), wrow(1, d2, 4.0, 2.0, f + dt.timedelta(hours=1)),
    ], schemas.WEATHER_DAILY)
    out = {r.date: r for r in WX.daily_weather(weather, stations, centre(spark), d1,
                                                dt.date(2021, 1, 3)).collect()}
    assert (out[d1].wspd, out[d1].tavg) == (12.0, 5.0)
    assert (out[d2].wspd, out[d2].tavg) == (4.0, 2.0)
    assert out[dt.date(2021, 1, 3)].wspd is None and len(out) == 3


# --- stores --------------------------------------------------------------------


def _daily(spark, rows):
    return spark.createDataFrame([(c, d, v, None, v, None, v, None) for c, d, v in rows],
                                 schemas.DAILY_POLLUTION)


def test_pooled_auc_against_brute_force(spark, tmp_path):
    import numpy as np
    rng = np.random.default_rng(11)
    n = 400
    y = rng.integers(0, 2, n)
    score = np.round(np.clip(rng.normal(0.5 + 0.1 * y, 0.15), 0, 1), 3)  # ties on purpose
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(score, y)],
                               "prob double, is_pollution int")
    pos, neg = score[y == 1], score[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    exact = MT.roc_auc(df, group_cols=()).first()
    assert exact.auc == pytest.approx(brute, abs=1e-12)
    assert (exact.n_pos, exact.n_neg) == (len(pos), len(neg))
    pooled = MT.pooled_roc_auc(df, str(tmp_path / "counts")).first()
    assert pooled.auc == pytest.approx(brute, abs=1e-12)
    assert (pooled.n_pos, pooled.n_neg) == (len(pos), len(neg))
    # Scores that differ by far less than any bin of fixed width still count apart.
    tiny = df.withColumn("prob", df.prob * 1e-12)
    assert MT.pooled_roc_auc(tiny, str(tmp_path / "tiny")).first().auc == pytest.approx(brute, abs=1e-12)
    one_label = MT.pooled_roc_auc(df.where("is_pollution = 1"), str(tmp_path / "one")).first()
    assert (one_label.auc, one_label.n_pos, one_label.n_neg) == (None, len(pos), 0)
    none = MT.pooled_roc_auc(df.where("false"), str(tmp_path / "none")).first()
    assert (none.auc, none.n_pos, none.n_neg) == (None, 0, 0)
