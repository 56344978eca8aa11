"""Model fits against NumPy solves of the same objectives, on planted data built here."""

import datetime as dt

import numpy as np
import pytest

from airlens.functions.calendar import with_calendar
from airlens.operators import models as M


def planted(seed=0, n=3000):
    """Rows with known wind, weekend and month effects on the log-odds."""
    rng = np.random.default_rng(seed)
    days = [dt.date(2019, 10, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 730, n)]
    wspd = rng.gamma(4.0, 4.0, n)
    month = np.array([d.month for d in days])
    weekend = np.array([1 if d.weekday() >= 5 else 0 for d in days])
    eta = 1.0 - 0.12 * wspd + 0.6 * weekend + 0.8 * np.isin(month, [11, 12, 1])
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    return days, wspd, y


def design_numpy(days, wspd):
    cols = [wspd, np.array([1.0 if d.weekday() >= 5 else 0.0 for d in days])]
    for k in range(2, 13):
        cols.append(np.array([1.0 if d.month == k else 0.0 for d in days]))
    return np.column_stack(cols)


def objective_gradient(beta, x, y, c=1.0):
    x1 = np.hstack([np.ones((len(x), 1)), x])
    p = 1 / (1 + np.exp(-(x1 @ beta)))
    pen = np.r_[0.0, np.full(x.shape[1], 1.0 / c)]
    return x1.T @ (p - y) + pen * beta


def test_newton_solution_is_the_minimiser():
    days, wspd, y = planted()
    x = design_numpy(days, wspd)
    beta = M.newton_logit(x, y.astype(float))
    assert np.max(np.abs(objective_gradient(beta, x, y))) < 1e-7
    assert beta[1] == pytest.approx(-0.12, abs=0.03)
    assert M.newton_logit(x, np.zeros(len(y))) is None


def test_per_city_fit_in_spark(spark):
    days, wspd, y = planted(1, 600)
    rows = [("A", d, int(l), float(w)) for d, w, l in zip(days, wspd, y)]
    rows += [("B", d, 0, float(w)) for d, w in zip(days[:50], wspd[:50])]
    df = spark.createDataFrame(rows, "city string, date date, is_pollution int, wspd double")
    dm = M.design_matrix(with_calendar(df))
    coefs = {(r.city, r.term): r for r in M.logit_per_city(dm, M.DESIGN_FEATURES).collect()}
    assert {c for c, _ in coefs} == {"A"}
    want = M.newton_logit(design_numpy(days, wspd), y.astype(float))
    got = np.array([coefs[("A", t)].coefficient for t in ["intercept"] + M.DESIGN_FEATURES])
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-9)
    assert coefs[("A", "wspd")].n_rows == 600


def test_absent_month_gets_zero():
    days, wspd, y = planted(2, 400)
    keep = [i for i, d in enumerate(days) if d.month != 3]
    x = design_numpy([days[i] for i in keep], wspd[keep])
    beta = M.newton_logit(x, y[keep].astype(float))
    assert beta[1 + M.DESIGN_FEATURES.index("month_string_March")] == pytest.approx(0.0, abs=1e-12)


def test_pooled_spark_ml_matches_newton(spark):
    days, wspd, y = planted(3, 1500)
    x = design_numpy(days, wspd)
    pdf_rows = [(int(l), *map(float, row)) for l, row in zip(y, x)]
    schema = "is_pollution int, " + ", ".join(f"{f} double" for f in M.DESIGN_FEATURES)
    df = spark.createDataFrame(pdf_rows, schema)
    terms, coefs, n = M.pooled_logit(df, M.DESIGN_FEATURES)
    want = M.newton_logit(x, y.astype(float))
    assert n == 1500 and terms[0] == "intercept"
    np.testing.assert_allclose(coefs, want, rtol=1e-4, atol=1e-5)


def test_least_squares_rules():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(100, 3))
    x[:, 1] = 2.0
    y = 1.0 + x @ np.array([0.5, 0.0, -2.0]) + rng.normal(scale=0.01, size=100)
    beta = M.least_squares(x, y)
    ref, *_ = np.linalg.lstsq(np.column_stack([np.ones(100), x[:, [0, 2]]]), y, rcond=None)
    np.testing.assert_allclose(beta[[0, 1, 3]], ref, rtol=1e-10)
    assert beta[2] == 0.0
    dup = np.column_stack([x[:, 0], x[:, 0] * 3])
    assert M.least_squares(dup, y) is None
    assert M.least_squares(x[:3], y[:3]) is None


def test_scoring_is_the_sigmoid(spark):
    coefs = spark.createDataFrame(
        [("A", "intercept", 0.5, 10), ("A", "wspd", -0.1, 10)] +
        [("A", f, 0.2, 10) for f in M.DESIGN_FEATURES[1:]],
        "city string, term string, coefficient double, n_rows bigint")
    df = spark.createDataFrame([("A", dt.date(2021, 1, 4), 0, 3.0), ("A", dt.date(2021, 1, 9), 1, 5.0)],
                               "city string, date date, is_pollution int, wspd double")
    dm = M.design_matrix(with_calendar(df))
    got = {r.date: r.prob for r in M.score(dm, coefs, M.DESIGN_FEATURES).collect()}
    assert got[dt.date(2021, 1, 4)] == pytest.approx(1 / (1 + np.exp(-(0.5 - 0.3))))
    assert got[dt.date(2021, 1, 9)] == pytest.approx(1 / (1 + np.exp(-(0.5 - 0.5 + 0.2))))


def test_two_january_weekdays_encode_to_the_training_width(spark):
    df = spark.createDataFrame([("A", dt.date(2022, 1, 4), 0, 3.0), ("A", dt.date(2022, 1, 5), 0, 4.0)],
                               "city string, date date, is_pollution int, wspd double")
    dm = M.design_matrix(with_calendar(df))
    assert dm.columns[3:] == M.DESIGN_FEATURES and len(M.DESIGN_FEATURES) == 13
    for r in dm.collect():
        assert all(r[f] == 0.0 for f in M.DESIGN_FEATURES[1:])


def test_forecast_rows_score_the_two_days_after(spark):
    from airlens.plans.modelling import forecast_rows
    coefs = spark.createDataFrame(
        [("A", t, (0.2 if t == "intercept" else -0.05 if t == "wspd" else 0.0), 10)
         for t in ["intercept"] + M.DESIGN_FEATURES],
        "city string, term string, coefficient double, n_rows bigint")
    # Made-up weather rows around the forecast date.
    weather = spark.createDataFrame(
        [("A", dt.date(2021, 9, 28), 5.0), ("A", dt.date(2021, 9, 29), 10.0),
         ("A", dt.date(2021, 9, 30), None), ("A", dt.date(2021, 10, 1), 3.0),
         ("B", dt.date(2021, 9, 29), 4.0)],
        "city string, date date, wspd double")
    rows = forecast_rows(weather, coefs, dt.date(2021, 9, 28), 2).collect()
    assert [(r.city, r.date) for r in rows] == [("A", dt.date(2021, 9, 29))]
    p = 1 / (1 + np.exp(-(0.2 - 0.5)))
    assert rows[0].prob == pytest.approx(p)
    assert rows[0].message == (
        f"On 2021-09-29 there is: {100 * p:.2f}% probability of dangerous pollution in A")


def test_in_event_flag(spark):
    from airlens.operators.analysis import in_event_flag
    from airlens.sources import schemas
    days = spark.createDataFrame(
        [("A", dt.date(2021, 7, d)) for d in (1, 2, 3, 9)] + [("a", dt.date(2021, 7, 2))],
        "city string, date date")
    events = spark.createDataFrame(
        [("A", "E", dt.date(2021, 7, 2), dt.date(2021, 7, 1), dt.date(2021, 7, 3)),
         ("A", "F", dt.date(2021, 7, 9), dt.date(2021, 7, 10), dt.date(2021, 7, 8))],
        schemas.CITY_EVENTS)
    got = {(r.city, r.date.day): r.in_event for r in in_event_flag(days, events).collect()}
    assert got == {("A", 1): 0.0, ("A", 2): 1.0, ("A", 3): 0.0, ("A", 9): 0.0, ("a", 2): 0.0}
