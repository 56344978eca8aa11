"""Labels, bands, logs and report strings as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of a polluted day (daily means, micrograms per cubic metre).
PM10_LIMIT = 40.0
PM25_LIMIT = 30.0

# PM10 band cut points and names, low to high.
BAND_CUTS = [50.0, 75.0, 100.0]
BAND_NAMES = ["low", "moderate", "high", "very high"]


def pollution_label(pm10_mean: Column, pm25_mean: Column,
                    pm10_limit: float = PM10_LIMIT, pm25_limit: float = PM25_LIMIT) -> Column:
    """1 when PM10 mean > limit or PM2.5 mean > limit (strict); a NULL side is false.

    The result is never NULL.  NaN is treated as missing, because in Spark
    ``NaN > x`` is true.
    """
    def over(c: Column, limit: float) -> Column:
        return F.coalesce(F.when(~F.isnan(c), c > F.lit(limit)), F.lit(False))

    return F.when(over(pm10_mean, pm10_limit) | over(pm25_mean, pm25_limit), 1).otherwise(0)


def pollution_label_sql(pm10_mean: str = "pm10_mean", pm25_mean: str = "pm25_mean",
                        pm10_limit: float = PM10_LIMIT, pm25_limit: float = PM25_LIMIT) -> str:
    """SQL text of ``pollution_label`` over the named columns."""
    def over(c: str, limit: float) -> str:
        return f"coalesce(CASE WHEN NOT isnan({c}) THEN {c} > {limit!r}D END, false)"

    return f"CASE WHEN {over(pm10_mean, pm10_limit)} OR {over(pm25_mean, pm25_limit)} THEN 1 ELSE 0 END"


def band(value: Column, cuts=BAND_CUTS, names=BAND_NAMES) -> Column:
    """Band name of ``value`` for ascending cut points; NULL stays NULL."""
    if len(names) != len(cuts) + 1:
        raise ValueError("need one more band name than cut points")
    expr = F.when(value < F.lit(cuts[0]), F.lit(names[0]))
    for cut, name in zip(cuts[1:], names[1:-1]):
        expr = expr.when(value < F.lit(cut), F.lit(name))
    return expr.when(value.isNotNull(), F.lit(names[-1]))


def safe_log(c: Column) -> Column:
    """Natural log, NULL for values <= 0 or NULL."""
    return F.when(c > 0, F.log(c))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def percent_text(p: Column) -> Column:
    """Probability as a percentage with exactly two decimals, e.g. ``12.34``."""
    return F.format_string("%.2f", p * F.lit(100.0))


def forecast_message(date: Column, prob: Column, city: Column) -> Column:
    return F.concat(
        F.lit("On "), F.date_format(date, "yyyy-MM-dd"), F.lit(" there is: "),
        percent_text(prob), F.lit("% probability of dangerous pollution in "), city,
    )
