"""Modelling jobs: design matrix, per-city classifiers and OLS, scores, ROC, forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.calendar import with_calendar
from airlens.functions.labels import forecast_message, safe_log
from airlens.operators import analysis as A
from airlens.operators import metrics as MT
from airlens.operators import models as M
from airlens.plans import common as C
from airlens.plans.demographics import demographics_by_year_df
from airlens.session import run_dir

AS_OF = dt.date(2021, 9, 28)
HORIZON = 2


def _city_day(t) -> DataFrame:
    return C.city_day_table(t)


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city-day with a wind speed as the classifier's 13 numeric features."""
    return M.design_matrix(_city_day(C.tables(spark, base_dir)))


def _fit_logit(t) -> tuple[DataFrame, DataFrame]:
    dm = M.design_matrix(_city_day(t))
    return dm, M.logit_per_city(dm, M.DESIGN_FEATURES)


def save_models(spark: SparkSession, coefs: DataFrame, path: str) -> DataFrame:
    """Write fitted coefficients and read them back for scoring."""
    coefs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def logit_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city polluted-day classifier on wind, weekend and month (L2, C = 1).

    The fitted coefficients are saved for scoring.
    """
    t = C.tables(spark, base_dir)
    _, coefs = _fit_logit(t)
    return save_models(spark, coefs, f"{run_dir(spark, 'logit_fit')}/models")


def logit_fit_gust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city draft classifier on weekend, gust, month and temperature."""
    cd = _city_day(C.tables(spark, base_dir))
    rows = M.encode(cd.where(F.col("wpgt").isNotNull() & F.col("tavg").isNotNull()),
                    M.GUST_FEATURES)
    return M.logit_per_city(rows, M.GUST_FEATURES)


def event_feature_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city classifier with an extra indicator for days inside a marked event window."""
    t = C.tables(spark, base_dir)
    dm = A.in_event_flag(M.design_matrix(_city_day(t)), t.city_events)
    return M.logit_per_city(dm, M.DESIGN_FEATURES + ["in_event"])


def _scores(t) -> DataFrame:
    dm, coefs = _fit_logit(t)
    return M.score(dm, coefs, M.DESIGN_FEATURES).select("city", "date", "is_pollution", "prob")


def logit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of a polluted day for each training city-day of a fitted city."""
    return _scores(C.tables(spark, base_dir))


def prob_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability per city and true label."""
    s = _scores(C.tables(spark, base_dir))
    return s.groupBy("city", "is_pollution").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("prob").alias("mean_prob")
    )


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample ROC points per city at every distinct score."""
    return MT.roc_curve(_scores(C.tables(spark, base_dir)))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample area under the ROC curve per city."""
    return MT.roc_auc(_scores(C.tables(spark, base_dir)))


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of all scored city-days pooled; exact, so within any error allowed."""
    root = run_dir(spark, "approx_roc_auc")
    return MT.pooled_roc_auc(_scores(C.tables(spark, base_dir)), f"{root}/counts")


def forecast_rows(weather: DataFrame, coefs: DataFrame, as_of: dt.date = AS_OF,
                  horizon: int = HORIZON) -> DataFrame:
    """Score the days after ``as_of`` from their weather and calendar features."""
    days = weather.where(
        F.col("date").between(F.lit(as_of + dt.timedelta(days=1)),
                              F.lit(as_of + dt.timedelta(days=horizon)))
        & F.col("wspd").isNotNull()
    )
    rows = M.encode(with_calendar(days.select("city", "date", "wspd")),
                    M.DESIGN_FEATURES, keep=("city", "date"))
    scored = M.score(rows, coefs, M.DESIGN_FEATURES)
    return scored.select(
        "city", "date", "wspd", "prob",
        forecast_message(F.col("date"), F.col("prob"), F.col("city")).alias("message"),
    )


def forecast_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polluted-day probability for the two days after 2021-09-28, per fitted city."""
    t = C.tables(spark, base_dir)
    _, coefs = _fit_logit(t)
    return forecast_rows(C.daily_weather(t), coefs)


def _ols_rows(t) -> DataFrame:
    cd = _city_day(t).where(
        (F.col("pm10_mean") > 0) & F.col("wspd").isNotNull() & F.col("tavg").isNotNull()
        & F.col("wpgt").isNotNull() & F.col("prcp").isNotNull()
    )
    enc = M.encode(cd, M.OLS_FEATURES, keep=("city", "date", "pm10_mean"))
    return enc.withColumn("y", safe_log(F.col("pm10_mean")))


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city least squares of log daily PM10 on weekend, wind, month, temperature, gust, rain."""
    return M.ols_per_city(_ols_rows(C.tables(spark, base_dir)), M.OLS_FEATURES, "y")


def ols_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted PM10 (exp of the log prediction) and residual for every row of the fit."""
    rows = _ols_rows(C.tables(spark, base_dir))
    coefs = M.ols_per_city(rows, M.OLS_FEATURES, "y")
    pred = M.score(rows, coefs, M.OLS_FEATURES, out="yhat", link="identity")
    return pred.select(
        "city", "date", "pm10_mean",
        F.exp("yhat").alias("fitted"),
        (F.col("pm10_mean") - F.exp("yhat")).alias("residual"),
    )


DEMOGRAPHIC_FEATURES = M.DESIGN_FEATURES + ["population_millions", "gdp_per_capita"]


def demographic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One classifier over all cities with weather, calendar and demographics (L2, C = 1).

    The pooled rows grow with the number of cities, so the fit runs on the
    distributed L-BFGS solver of ``pyspark.ml``.  Its objective
    mean log-loss + regParam/2 |b|^2 with regParam = 1/n and
    unstandardised features equals the target objective divided by n.
    """
    t = C.tables(spark, base_dir)
    dm = M.design_matrix(_city_day(t)).withColumn("year", F.year("date").cast("int"))
    demo = demographics_by_year_df(t).select("city", "year", "population_millions",
                                             "gdp_per_capita")
    rows = dm.join(demo, ["city", "year"], "inner").where(
        F.col("population_millions").isNotNull() & F.col("gdp_per_capita").isNotNull()
    )
    path = f"{run_dir(spark, 'demographic_model')}/rows"
    rows.write.mode("overwrite").parquet(path)
    fit = M.pooled_logit(spark.read.parquet(path), DEMOGRAPHIC_FEATURES)
    schema = "term string, coefficient double, n_rows bigint"
    if fit is None:
        return spark.createDataFrame([], schema)
    terms, coefs, n = fit
    return spark.createDataFrame([(a, b, n) for a, b in zip(terms, coefs)], schema)


def pollution_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling job end to end, per fitted city: size, in-sample AUC, two-day forecast.

    Writes the city-day table, the models, the training scores, the ROC
    points and the forecast to the work folder.
    """
    t = C.tables(spark, base_dir)
    root = run_dir(spark, "pollution_risk_report")
    cd_path = f"{root}/city_day"
    C.city_day_table(t).write.mode("overwrite").parquet(cd_path)
    cd = spark.read.parquet(cd_path)
    dm = M.design_matrix(cd)
    coefs = save_models(spark, M.logit_per_city(dm, M.DESIGN_FEATURES), f"{root}/models")
    scores = M.score(dm, coefs, M.DESIGN_FEATURES).select("city", "date", "is_pollution", "prob")
    scores.write.mode("overwrite").parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    MT.roc_curve(scores).write.mode("overwrite").parquet(f"{root}/roc")
    fc = forecast_rows(C.daily_weather(t), coefs)
    fc.write.mode("overwrite").parquet(f"{root}/forecast")
    fc = spark.read.parquet(f"{root}/forecast")
    auc = MT.roc_auc(scores)
    d1, d2 = AS_OF + dt.timedelta(days=1), AS_OF + dt.timedelta(days=2)
    probs = fc.groupBy("city").agg(
        F.max(F.when(F.col("date") == F.lit(d1), F.col("prob"))).alias("prob_day1"),
        F.max(F.when(F.col("date") == F.lit(d2), F.col("prob"))).alias("prob_day2"),
    )
    return (
        auc.join(probs, "city", "left")
        .select(
            "city", (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_rows"),
            "n_pos", "auc", "prob_day1", "prob_day2",
        )
    )


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the polluted-day forecast would have done: each month scored from earlier days only."""
    return M.monthly_backtest(M.design_matrix(_city_day(C.tables(spark, base_dir))), M.DESIGN_FEATURES)


def forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polluted-day probability on the two days after each event date, in the event's city.

    Each forecast comes from a model that saw only days until the event date, so it can be
    repeated later with the same result.  ``status`` says why a ``prob`` is missing:
    'unknown_city' (not in the registry), 'no_model' (too few kinds of days until then) or
    'no_weather' (no wind speed for the date).
    """
    t = C.tables(spark, base_dir)
    asked = t.city_events.select("city", F.col("event_date").alias("as_of")).dropna().distinct()
    return requested_forecasts(asked, M.design_matrix(_city_day(t)), C.daily_weather(t), t.cities)


def requested_forecasts(asked: DataFrame, training: DataFrame, weather: DataFrame, cities: DataFrame,
                        horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the ``horizon`` days after each requested (``city``, ``as_of``)."""
    days = asked.select("city", "as_of", F.explode(F.sequence(
        F.date_add("as_of", 1), F.date_add("as_of", horizon))).alias("date"))
    days = days.join(weather.select("city", "date", "wspd"), ["city", "date"], "left")
    days = M.encode(with_calendar(days), M.DESIGN_FEATURES, keep=("city", "as_of", "date"))
    key = ["city", "as_of", "date"]
    registry = cities.select("city").distinct().withColumn("registered", F.lit(True))
    found = (M.forecasts_as_of(training, days, M.DESIGN_FEATURES)
             .join(days.select(*key, "wspd"), key).join(registry, "city", "left"))
    status = (F.when(F.col("registered").isNull(), "unknown_city").when(~F.col("has_model"), "no_model")
              .when(F.col("wspd").isNull(), "no_weather").otherwise("ok"))
    return found.withColumn("status", status).select(
        *key, "wspd", F.when(F.col("status") == "ok", F.col("prob")).alias("prob"), "n_train", "status")


def event_weather_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each marked event's effect on PM10, apart from the weather's."""
    t = C.tables(spark, base_dir)
    return M.event_weather_effect(_city_day(t), t.city_events)


def warning_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What warning at each possible probability would have caught and falsely raised, all cities pooled.

    Every day is judged by a model that saw only earlier months.
    """
    root = run_dir(spark, "warning_thresholds")
    forecast_backtest(spark, base_dir).drop("n_train").write.parquet(f"{root}/scores")
    rated = MT.warning_rates(spark.read.parquet(f"{root}/scores"), f"{root}/counts")
    return rated.select("city", "date", "is_pollution", "prob", "warned", "tpr", "fpr", "precision")
