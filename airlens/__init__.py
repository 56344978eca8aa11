"""airlens: urban air-quality analytics on Spark.

The package turns raw PM10 / PM2.5 sensor readings into daily city tables,
keeps them current incrementally, joins them with daily weather, compares
pollution by month, weekday, event and demographics, and fits per-city
models of a polluted day.  Every step is a DataFrame operator, so many
cities run in one plan.

Layout:

* ``sources``   - table readers with fixed schemas
* ``functions`` - column expressions (calendar, labels, distances, parsing)
* ``operators`` - DataFrame -> DataFrame steps (cleaning, joins, aggregates,
  models, metrics, stores)
* ``plans``     - end-to-end jobs over a folder of input tables
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
