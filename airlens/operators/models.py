"""Feature encoding, per-city model fits and scoring.

Many small models, one per city: each city's training rows are its
city-days, at most one per calendar day, so a city's rows fit in one task.
Spark shuffles the rows by city and each task fits its cities with a
Newton solve in NumPy (``applyInPandas``).  The pooled model over all
cities, whose rows grow with the number of cities, is fitted with the
distributed ``pyspark.ml`` solver instead.

Scoring never leaves the JVM: the fitted coefficients (one row per city,
bounded by the number of cities) are broadcast and the linear predictor is a
column expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.calendar import MONTH_NAMES

# Fixed category levels; the first level of each is the dropped reference.
MONTH_DUMMIES = [f"month_string_{m}" for m in MONTH_NAMES[1:]]
WEEKEND_DUMMY = "is_weekend_1"

DESIGN_FEATURES = ["wspd", WEEKEND_DUMMY] + MONTH_DUMMIES
GUST_FEATURES = [WEEKEND_DUMMY, "wpgt"] + MONTH_DUMMIES + ["tavg"]
OLS_FEATURES = [WEEKEND_DUMMY, "wspd"] + MONTH_DUMMIES + ["tavg", "wpgt", "prcp"]

COEF_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def dummy_columns(month: Column, is_weekend: Column) -> dict:
    """Weekend and month indicators as doubles, with fixed levels."""
    cols = {WEEKEND_DUMMY: (is_weekend == 1).cast("double")}
    for k, name in enumerate(MONTH_DUMMIES, start=2):
        cols[name] = (month == k).cast("double")
    return cols


def encode(df: DataFrame, features, keep=("city", "date", "is_pollution")) -> DataFrame:
    """Select ``keep`` and the named features; dummies are derived from month and is_weekend."""
    dummies = dummy_columns(F.col("month"), F.col("is_weekend"))
    return df.select(
        *keep,
        *[(dummies[f] if f in dummies else F.col(f).cast("double")).alias(f) for f in features],
    )


def design_matrix(city_day: DataFrame) -> DataFrame:
    """The classifier's 13 features for every city-day with a wind speed."""
    return encode(city_day.where(F.col("wspd").isNotNull()), DESIGN_FEATURES)


# --- solvers run inside tasks, on one city's rows -------------------------

def newton_logit(x: np.ndarray, y: np.ndarray, c: float = 1.0, tol: float = 1e-12,
                 max_iter: int = 200) -> np.ndarray | None:
    """Minimise 0.5/c |b|^2 + sum log-loss with a free intercept; returns [b0, b...].

    Newton steps with step halving; the objective is strictly convex, so the
    minimiser is unique.  Returns None when y holds one class only.
    """
    if y.size == 0 or y.min() == y.max():
        return None
    n, k = x.shape
    x1 = np.hstack([np.ones((n, 1)), x])
    pen = np.full(k + 1, 1.0 / c)
    pen[0] = 0.0
    beta = np.zeros(k + 1)

    def objective(b):
        z = x1 @ b
        return 0.5 * np.sum(pen * b * b) + np.sum(np.logaddexp(0.0, z) - y * z)

    f = objective(beta)
    for _ in range(max_iter):
        z = x1 @ beta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = x1.T @ (p - y) + pen * beta
        hess = (x1.T * (p * (1.0 - p))) @ x1 + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while True:
            cand = beta - t * step
            fc = objective(cand)
            if fc <= f + 1e-14 * abs(f) or t < 1e-10:
                break
            t *= 0.5
        beta, f_old, f = cand, f, fc
        if np.max(np.abs(t * step)) < tol * (1.0 + np.max(np.abs(beta))) or abs(f_old - f) < 1e-15 * (1 + abs(f)):
            break
    return beta


def least_squares(x: np.ndarray, y: np.ndarray):
    """OLS with an intercept; constant columns are left out with coefficient 0.

    Returns [b0, b...] or None when the remaining system is singular or has
    no more rows than kept features plus one.
    """
    n, k = x.shape
    keep = [j for j in range(k) if n > 0 and np.ptp(x[:, j]) > 0]
    if n <= len(keep) + 1:
        return None
    x1 = np.hstack([np.ones((n, 1)), x[:, keep]])
    if np.linalg.matrix_rank(x1) < x1.shape[1]:
        return None
    sol, *_ = np.linalg.lstsq(x1, y, rcond=None)
    beta = np.zeros(k + 1)
    beta[0] = sol[0]
    for pos, j in enumerate(keep):
        beta[j + 1] = sol[pos + 1]
    return beta


def _fit_per_city(rows: DataFrame, features, label: str, solver) -> DataFrame:
    terms = ["intercept"] + list(features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(features)].to_numpy(dtype=float)
        y = pdf[label].to_numpy(dtype=float)
        beta = solver(x, y)
        if beta is None:
            return pd.DataFrame({
                "city": pd.Series([], dtype="object"), "term": pd.Series([], dtype="object"),
                "coefficient": pd.Series([], dtype="float64"),
                "n_rows": pd.Series([], dtype="int64"),
            })
        return pd.DataFrame({
            "city": pdf["city"].iloc[0],
            "term": terms,
            "coefficient": beta,
            "n_rows": len(pdf),
        })

    return rows.select("city", label, *features).groupBy("city").applyInPandas(fit, COEF_SCHEMA)


def logit_per_city(rows: DataFrame, features, label: str = "is_pollution", c: float = 1.0) -> DataFrame:
    """L2-penalised (C = ``c``) logistic fit per city; one-class cities are skipped."""
    return _fit_per_city(rows, features, label, lambda x, y: newton_logit(x, y, c=c))


def ols_per_city(rows: DataFrame, features, response: str = "y") -> DataFrame:
    """Ordinary least squares per city; singular or too small cities are skipped."""
    return _fit_per_city(rows, features, response, least_squares)


def monthly_backtest(rows: DataFrame, features, label: str = "is_pollution") -> DataFrame:
    """Each row scored by a classifier fitted to its city's rows before its month.

    Months before which only one label occurs have no model, and their rows are
    left out.  A group is one city, at most one row per calendar day.
    """
    names = list(features)

    def score_months(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", ignore_index=True)
        x, y = pdf[names].to_numpy(dtype=float), pdf[label].to_numpy(dtype=float)
        months = np.array([d.year * 12 + d.month for d in pdf["date"]])
        prob, n_train = np.full(len(pdf), np.nan), np.searchsorted(months, months)
        for n in np.unique(n_train):
            beta = newton_logit(x[:n], y[:n])
            if beta is not None:
                rated = n_train == n
                prob[rated] = 1.0 / (1.0 + np.exp(-(beta[0] + x[rated] @ beta[1:])))
        out = pdf[["city", "date", label]].assign(prob=prob, n_train=n_train)
        return out[~np.isnan(prob)]

    return rows.select("city", "date", label, *names).groupBy("city").applyInPandas(
        score_months, f"city STRING, date DATE, {label} INT, prob DOUBLE, n_train BIGINT")


def forecasts_as_of(rows: DataFrame, days: DataFrame, features, label: str = "is_pollution") -> DataFrame:
    """Forecasts for chosen cities and dates by classifiers that saw only days until then.

    ``rows`` are labelled city-days.  ``days`` has ``city``, ``as_of``, the forecast
    ``date`` and its features.  Returns these keys, ``n_train`` (the city's rows up to and
    including ``as_of``), ``has_model`` (both labels occur among them) and ``prob``, NULL
    without a model or if a feature is NULL.  A city's rows, at most one per calendar
    day, meet all its requests in one group, and each ``as_of`` is fitted once.
    """
    names = list(features)

    def forecast(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("date", ignore_index=True)
        x, y = known[names].to_numpy(dtype=float), known[label].to_numpy(dtype=float)
        asked = asked.sort_values(["as_of", "date"], ignore_index=True)
        n_train = known["date"].searchsorted(asked["as_of"], side="right")
        wanted, prob = asked[names].to_numpy(dtype=float), np.full(len(asked), np.nan)
        has_model = np.zeros(len(asked), dtype=bool)
        for n in np.unique(n_train):
            beta = newton_logit(x[:n], y[:n])
            if beta is not None:
                rated = n_train == n
                has_model[rated] = True
                prob[rated] = 1.0 / (1.0 + np.exp(-(beta[0] + wanted[rated] @ beta[1:])))
        return asked[["city", "as_of", "date"]].assign(n_train=n_train, has_model=has_model, prob=prob)

    found = rows.select("city", "date", label, *names).groupBy("city").cogroup(
        days.select("city", "as_of", "date", *names).groupBy("city")).applyInPandas(
        forecast, "city STRING, as_of DATE, date DATE, n_train BIGINT, has_model BOOLEAN, prob DOUBLE")
    return found.withColumn("prob", F.nanvl("prob", F.lit(None).cast("double")))


def event_weather_effect(city_day: DataFrame, events: DataFrame) -> DataFrame:
    """PM10 on the days after each event against what the city's weather lets expect.

    The expectation is a least-squares fit of log PM10 on wind, temperature and
    weekend over the city's other days.  Event days are those from the event on,
    strictly inside its window.  Events without such days or without a fit are left
    out.  ``change`` of -0.2 means 20 percent below the expectation.
    """
    key = ["city", "event", "event_date", "date_from", "date_to"]
    features = ["wspd", "tavg", "is_weekend"]
    days = city_day.where("pm10_mean > 0 AND wspd IS NOT NULL AND tavg IS NOT NULL").select(
        "city", "date", F.log("pm10_mean").alias("y"), *[F.col(f).cast("double") for f in features])
    after = "date >= event_date AND date > date_from AND date < date_to"
    rows = days.join(events.select(*key).where("date_to IS NOT NULL"), "city").withColumn(
        "after", F.expr(f"coalesce({after}, false)"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, after = pdf[features].to_numpy(dtype=float), pdf["y"].to_numpy(), pdf["after"].to_numpy(dtype=bool)
        beta = least_squares(x[~after], y[~after]) if after.any() else None
        if beta is None:
            return pdf[key].iloc[:0].assign(n_train=0, n_days=0, log_effect=0.0, change=0.0)
        effect = float(np.mean(y[after] - beta[0] - x[after] @ beta[1:]))
        return pdf[key].iloc[:1].assign(n_train=int((~after).sum()), n_days=int(after.sum()),
                                        log_effect=effect, change=float(np.expm1(effect)))

    return rows.groupBy(*key).applyInPandas(
        compare, "city STRING, event STRING, event_date DATE, date_from DATE, date_to DATE, "
                 "n_train BIGINT, n_days BIGINT, log_effect DOUBLE, change DOUBLE")


def pooled_logit(rows: DataFrame, features, label: str = "is_pollution", c: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-12):
    """One L2-penalised logistic fit over all rows with the distributed L-BFGS solver.

    ``pyspark.ml`` minimises mean log-loss + regParam/2 |b|^2 (intercept not
    penalised); with regParam = 1/(c n) and unstandardised features that is
    the target 0.5/c |b|^2 + summed log-loss divided by n, so the minimiser
    is the same.  Returns ``(terms, coefficients, n)``, or None when the
    rows are empty or hold one class only.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(label).alias("k")).first()
    if stats["n"] == 0 or stats["k"] < 2:
        return None
    n = stats["n"]
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    model = lr.fit(vec.select("_features", F.col(label).cast("double").alias("_label")))
    terms = ["intercept"] + list(features)
    coefs = [float(model.intercept)] + [float(v) for v in model.coefficients.toArray()]
    return terms, coefs, n


# --- scoring as column expressions ---------------------------------------

def wide_coefficients(coefs: DataFrame, features) -> DataFrame:
    """One row per city with ``b_intercept`` and ``b_<feature>`` columns."""
    terms = ["intercept"] + list(features)
    return coefs.groupBy("city").agg(
        *[F.max(F.when(F.col("term") == t, F.col("coefficient"))).alias(f"b_{t}") for t in terms]
    )


def linear_predictor(features) -> Column:
    expr = F.col("b_intercept")
    for f in features:
        expr = expr + F.col(f"b_{f}") * F.col(f)
    return expr


def score(rows: DataFrame, coefs: DataFrame, features, out: str = "prob",
          link: str = "logit") -> DataFrame:
    """Join each row to its city's coefficients and add the prediction."""
    wide = wide_coefficients(coefs, features)
    joined = rows.join(wide, "city", "inner")
    eta = linear_predictor(features)
    pred = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)) if link == "logit" else eta
    return joined.withColumn(out, pred).drop(*[c for c in joined.columns if c.startswith("b_")])
