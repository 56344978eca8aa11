"""The comparative report: one long table of every comparison of the analysis.

city-day table -> outlier removal -> month, weekend, event, weather and
demographic comparisons, stacked as rows of
(section, city, grp, measure, n, value, ci_low, ci_high).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import analysis as A
from airlens.plans import common as C
from airlens.plans.demographics import demographics_by_year_df
from airlens.session import run_dir

REPORT_COLUMNS = ["section", "city", "grp", "measure", "n", "value", "ci_low", "ci_high"]


def _rows(df: DataFrame, section: str, grp, measure, n, value, low=None, high=None) -> DataFrame:
    none = F.lit(None).cast("double")
    return df.select(
        F.lit(section).alias("section"), "city", grp.cast("string").alias("grp"),
        F.lit(measure).alias("measure") if isinstance(measure, str) else measure.alias("measure"),
        n.cast("bigint").alias("n"), value.cast("double").alias("value"),
        (none if low is None else low).alias("ci_low"),
        (none if high is None else high).alias("ci_high"),
    )


def comparative_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month, weekend, event, weather and demographic comparisons after outlier removal."""
    t = C.tables(spark, base_dir)
    path = f"{run_dir(spark, 'comparative_report')}/city_day"
    A.filter_outliers(C.city_day_table(t), 500.0).write.mode("overwrite").parquet(path)
    cd = spark.read.parquet(path)
    col = F.col
    month = A.mean_with_ci(cd, ["city", "month", "month_string"])
    weekend = A.mean_with_ci(cd, ["city", "is_weekend"])
    events = A.event_effect(t.city_events, cd)
    trend = A.trend_lines(A.trend_points(cd))
    yearly = cd.where(col("pm10_mean").isNotNull()).groupBy(
        "city", F.year("date").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("n_days"), F.avg("pm10_mean").alias("mean_pm10"))
    demo = yearly.join(demographics_by_year_df(t), ["city", "year"])
    demo_long = demo.unpivot(
        ["city", "year", "n_days"],
        ["mean_pm10", "population_millions", "gdp_per_capita", "density"], "measure", "v",
    )
    parts = [
        _rows(month, "month", col("month_string"), "mean_pm10", col("n"), col("mean_pm10"),
              col("ci_low"), col("ci_high")),
        _rows(weekend, "weekend",
              F.when(col("is_weekend") == 1, "weekend").otherwise("weekday"),
              "mean_pm10", col("n"), col("mean_pm10"), col("ci_low"), col("ci_high")),
        _rows(events, "event", F.concat_ws(" ", col("event"), col("event_date").cast("string")),
              "pm10_change", col("n_before") + col("n_after"), col("change")),
        _rows(trend, "weather", col("model"), "slope", col("n"), col("slope")),
        _rows(demo_long, "demographics", col("year"), col("measure"), col("n_days"), col("v")),
    ]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)
