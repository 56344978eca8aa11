"""Demographic jobs: wide yearly tables to long rows, and their join to pollution.

The demographic tables are tiny (a row per year, a column per place); the
unpivot is a narrow projection, and the place map is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.plans import common as C


def place_columns(wide: DataFrame) -> list[Column]:
    """All columns but ``year``; a place's name may hold any character."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in wide.columns if c != "year"]


def wide_to_long(wide: DataFrame, places: DataFrame, value: str) -> DataFrame:
    """One row per year, place column and matching map row; NULL cells skipped.

    A place absent from the map keeps one row with NULL city and kind.
    """
    long = wide.unpivot(["year"], place_columns(wide), "place", value).where(F.col(value).isNotNull())
    mapping = places.select("place", "city", "kind")
    return long.join(mapping, "place", "left").select(
        "year", "place", "city", "kind", value
    )


def gdp_long_df(t) -> DataFrame:
    return wide_to_long(t.gdp_per_capita, t.place_to_city, "gdp_per_capita")


def population_long_df(t) -> DataFrame:
    long = wide_to_long(t.population, t.place_to_city, "population")
    return long.withColumn("population", F.col("population").cast("bigint")).withColumn(
        "population_millions", F.col("population") / F.lit(1_000_000.0)
    )


def density_long_df(t) -> DataFrame:
    return wide_to_long(t.density, t.place_to_city, "density")


def gdp_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP per head as (year, place, city) rows."""
    return gdp_long_df(C.tables(spark, base_dir)).drop("kind")


def population_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population as (year, place, city) rows, also in millions."""
    return population_long_df(C.tables(spark, base_dir)).drop("kind")


def density_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population density as (year, place, city) rows."""
    return density_long_df(C.tables(spark, base_dir)).drop("kind")


def latest_years(spark: SparkSession, base_dir: str, n_years: int = 3) -> DataFrame:
    """Population of every place for the ``n_years`` most recent years, whatever the row order."""
    pop = C.tables(spark, base_dir).population
    top = pop.select("year").distinct().orderBy(F.desc("year")).limit(n_years)
    long = pop.join(F.broadcast(top), "year", "left_semi").unpivot(
        ["year"], place_columns(pop), "place", "population"
    )
    return long.where(F.col("population").isNotNull()).select(
        "year", "place", F.col("population").cast("bigint").alias("population")
    )


def demographics_by_year_df(t) -> DataFrame:
    """Per registry city and year: population (city places) and country GDP and density.

    The three long tables are stacked with a measure tag and reduced in one
    aggregation on (city, year); several qualifying places are averaged.
    """
    pop = population_long_df(t).where(F.col("kind") == "city").select(
        "year", "city", F.lit("population_millions").alias("m"),
        F.col("population_millions").alias("v"))
    gdp = gdp_long_df(t).where(F.col("kind") == "country").select(
        "year", "city", F.lit("gdp_per_capita").alias("m"), F.col("gdp_per_capita").alias("v"))
    den = density_long_df(t).where(F.col("kind") == "country").select(
        "year", "city", F.lit("density").alias("m"), F.col("density").alias("v"))
    stacked = pop.unionByName(gdp).unionByName(den).where(F.col("city").isNotNull())
    registry = t.cities.select("city")
    stacked = stacked.join(registry, "city", "left_semi")
    out = stacked.groupBy("year", "city").agg(
        *[F.avg(F.when(F.col("m") == m, F.col("v"))).alias(m)
          for m in ["population_millions", "gdp_per_capita", "density"]]
    )
    return out.select(F.col("year").cast("int").alias("year"), "city",
                      "population_millions", "gdp_per_capita", "density")


def demographics_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registry city and year: population in millions, country GDP per head and density."""
    return demographics_by_year_df(C.tables(spark, base_dir))


def pollution_vs_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean PM10 per city beside that year's population, GDP per head and density."""
    t = C.tables(spark, base_dir)
    cd = C.city_day_table(t)
    yearly = cd.where(F.col("pm10_mean").isNotNull()).groupBy(
        "city", F.year("date").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("n_days"), F.avg("pm10_mean").alias("mean_pm10"))
    demo = demographics_by_year_df(t)
    return yearly.join(demo, ["city", "year"], "inner").select(
        "city", "year", "n_days", "mean_pm10", "population_millions", "gdp_per_capita", "density"
    )
