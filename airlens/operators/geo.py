"""Geocoding, city resolution and radius joins.

The radius join never compares every point with every centre.  Each centre
(a small table: a city registry or station catalogue) is expanded to the
grid cells its circle can touch; each point lands in exactly one cell.  An
equi-join on the cell, followed by the exact great-circle filter, finds all
pairs.  The large side (readings, stations) is neither replicated nor
shuffled when the expanded centre table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import geo


def geocode_candidates(responses: DataFrame) -> DataFrame:
    """One row per returned candidate, with its 0-based position in the response."""
    exploded = responses.select(
        "query", "fetched_at", F.posexplode("results").alias("position", "r")
    )
    return exploded.select(
        "query",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"r.{c}").alias(c) for c in
          ["id", "name", "country_code", "admin1", "latitude", "longitude",
           "elevation", "population", "timezone"]],
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest stored response per query (copies of one fetch are identical)."""
    return responses.groupBy("query").agg(
        F.max_by(F.struct("fetched_at", "status", "results"), "fetched_at").alias("resp")
    ).select("query", "resp.fetched_at", "resp.status", "resp.results")


# The most populous candidate of the city's own country; a NULL population
# ranks as 0 and ties keep the earlier position (strictly larger replaces).
_PICK_CANDIDATE = """
CASE WHEN size(filter(results, c -> c.country_code = country_code)) > 0 THEN
  aggregate(
    slice(filter(results, c -> c.country_code = country_code), 2, size(results)),
    filter(results, c -> c.country_code = country_code)[0],
    (best, c) -> IF(coalesce(c.population, 0) > coalesce(best.population, 0), c, best))
END"""


def resolve_city_with_rejects(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Every registry city with its chosen candidate, or a NULL one and a reason."""
    latest = latest_responses(responses)
    joined = cities.select("city", "country_code").join(
        latest, F.col("city") == F.col("query"), "left"
    )
    best = F.expr(_PICK_CANDIDATE)
    return joined.select(
        "city",
        "country_code",
        best.alias("best"),
        F.when(F.col("query").isNull(), F.lit("no_response"))
        .when(F.col("results").isNull() | (F.size("results") == 0), F.lit("no_results"))
        .when(best.isNull(), F.lit("no_candidate_in_country"))
        .alias("reason"),
    )


def resolve_city(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Registry cities resolved to the most populous candidate in their own country."""
    return (
        resolve_city_with_rejects(cities, responses)
        .where(F.col("reason").isNull())
        .select(
            "city",
            "country_code",
            F.col("best.latitude").alias("latitude"),
            F.col("best.longitude").alias("longitude"),
            F.col("best.elevation").alias("elevation"),
            F.col("best.population").alias("population"),
            F.col("best.id").alias("candidate_id"),
        )
    )


def unresolved_cities(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Registry cities that could not be resolved, with the reason."""
    return (
        resolve_city_with_rejects(cities, responses)
        .where(F.col("reason").isNotNull())
        .select("city", "country_code", "reason")
    )


def within_radius(points: DataFrame, centers: DataFrame, radius_km: float,
                  point_lat: str = "latitude", point_lon: str = "longitude",
                  center_key: str = "city", center_lat: str = "latitude",
                  center_lon: str = "longitude", distance_col: str = "distance_km",
                  keep_center: tuple = ()) -> DataFrame:
    """Pair each point with every centre within ``radius_km`` (great-circle, inclusive).

    Points with a NULL coordinate match nothing.  The result holds the point
    columns, ``center_key``, any ``keep_center`` columns and the distance.
    """
    cell = geo.cell_size_for(radius_km)
    centre = centers.where(F.col(center_lat).isNotNull() & F.col(center_lon).isNotNull()).select(
        F.col(center_key).alias("_ckey"),
        F.col(center_lat).alias("_clat"),
        F.col(center_lon).alias("_clon"),
        *[F.col(c).alias(f"_c_{c}") for c in keep_center],
    )
    lat_cells, lon_cells = geo.circle_cells("_clat", "_clon", radius_km, cell)
    cells = centre.select(
        "*", F.explode(lat_cells).alias("_lat_cell"), lon_cells.alias("_lon_cells")
    ).select("*", F.explode("_lon_cells").alias("_lon_cell")).drop("_lon_cells")
    p_lat_cell, p_lon_cell = geo.point_cell(point_lat, point_lon, cell)
    pts = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()).withColumns(
        {"_lat_cell": p_lat_cell, "_lon_cell": p_lon_cell}
    )
    dist = geo.haversine_km(point_lat, point_lon, "_clat", "_clon")
    joined = (
        pts.join(cells, ["_lat_cell", "_lon_cell"], "inner")
        .withColumn(distance_col, dist)
        .where(F.col(distance_col) <= F.lit(float(radius_km)))
    )
    out = joined.drop("_lat_cell", "_lon_cell", "_clat", "_clon").withColumnRenamed(
        "_ckey", center_key
    )
    for c in keep_center:
        out = out.withColumnRenamed(f"_c_{c}", c)
    return out


def stations_within_radius(stations: DataFrame, centers: DataFrame, radius_km: float = 10.0,
                           inner_km: float = 5.0) -> DataFrame:
    """(city, station) pairs within ``radius_km``, with distance and an inner-radius flag."""
    pts = stations.select(
        "station_id",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
    )
    pairs = within_radius(pts, centers.select("city", "latitude", "longitude"), radius_km)
    return pairs.select(
        "city",
        "station_id",
        "distance_km",
        (F.col("distance_km") <= F.lit(float(inner_km))).alias("within_5km"),
    )


def clamp_start_date(stations: DataFrame, centers: DataFrame, requested_start,
                     radius_km: float = 10.0) -> DataFrame:
    """Per city with nearby stations: earliest first report and the clamped start."""
    pts = stations.select(
        "station_id",
        "first_updated",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
    )
    pairs = within_radius(pts, centers.select("city", "latitude", "longitude"), radius_km)
    start = F.lit(requested_start).cast("timestamp")
    return (
        pairs.groupBy("city")
        .agg(F.min("first_updated").alias("first_updated_min"),
             F.count_distinct("station_id").alias("n_stations"))
        .withColumn("start_ts", F.greatest(start, F.col("first_updated_min")))
    )


def lookup_city(names: DataFrame, cities: DataFrame, name_col: str = "city") -> DataFrame:
    """Exact-match lookup of city names in the registry; unknown names come back flagged."""
    distinct = names.select(F.col(name_col).alias("city")).distinct()
    reg = cities.select(F.col("city").alias("_reg_city"), "country_code")
    return (
        distinct.join(reg, F.col("city") == F.col("_reg_city"), "left")
        .select("city", "country_code", F.col("_reg_city").isNotNull().alias("known"))
    )


def city_prefix_search(cities: DataFrame, prefix: str) -> DataFrame:
    """Registry cities whose name starts with ``prefix`` (exact characters)."""
    return cities.where(F.col("city").startswith(prefix)).select("city", "country_code")
