"""Great-circle distance and the grid cells used to join points to circles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Grid cell sizes in degrees; each divides 360 so longitude cells wrap
# cleanly at the +/-180 meridian.
_CELL_SIZES = [0.05, 0.1, 0.2, 0.25, 0.5, 1.0, 2.0, 3.0, 5.0, 10.0, 15.0, 30.0]


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL text of the great-circle distance in km (sphere of radius 6371 km).

    The haversine form is exact across the +/-180 meridian and well
    conditioned for short distances.  Arguments are column names.
    """
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
         f"cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"{2 * EARTH_RADIUS_KM!r} * asin(sqrt(least(greatest({a}, 0.0), 1.0)))"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in km between the points in the named columns."""
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def cell_size_for(radius_km: float) -> float:
    """Smallest grid cell (degrees) whose latitude side is at least the radius."""
    need = radius_km / (EARTH_RADIUS_KM * math.pi / 180.0)
    for size in _CELL_SIZES:
        if size >= need:
            return size
    return _CELL_SIZES[-1]


def n_lon_cells(cell_deg: float) -> int:
    return int(round(360.0 / cell_deg))


def point_cell(lat: str, lon: str, cell_deg: float) -> tuple[Column, Column]:
    """The single grid cell of a point: (latitude row, wrapped longitude column)."""
    return (
        F.expr(f"CAST(floor({lat} / {cell_deg!r}) AS INT)"),
        F.expr(f"pmod(CAST(floor({lon} / {cell_deg!r}) AS INT), {n_lon_cells(cell_deg)})"),
    )


def circle_cells(lat: str, lon: str, radius_km: float, cell_deg: float) -> tuple[Column, Column]:
    """Array columns of every latitude row and longitude column a circle can touch.

    The latitude band is ``lat +/- rho`` with ``rho = radius / R``.  The
    longitude half-width of a spherical cap is ``asin(sin(rho) / cos(lat))``;
    when the cap reaches a pole every longitude column is returned.  A small
    margin keeps the cover conservative; the exact distance filter runs after
    the join.  Exploding both arrays gives the cells of the circle.
    """
    rho = radius_km / EARTH_RADIUS_KM * 1.000001 + 1e-9
    rho_deg = math.degrees(rho)
    n_lon = n_lon_cells(cell_deg)
    c = repr(cell_deg)
    lat_cells = (f"sequence(CAST(floor(greatest({lat} - {rho_deg!r}, -90.0) / {c}) AS INT), "
                 f"CAST(floor(least({lat} + {rho_deg!r}, 90.0) / {c}) AS INT))")
    half = f"degrees(asin(least({math.sin(rho)!r} / cos(radians({lat})), 1.0)))"
    wide = f"(abs({lat}) + {rho_deg!r} >= 90.0) OR ({half} * 2 + {c} >= 360.0)"
    lon_cells = (
        f"array_distinct(CASE WHEN {wide} THEN sequence(0, {n_lon - 1}) ELSE transform("
        f"sequence(CAST(floor(({lon} - {half}) / {c}) AS INT), "
        f"CAST(floor(({lon} + {half}) / {c}) AS INT)), x -> pmod(x, {n_lon})) END)"
    )
    return F.expr(lat_cells), F.expr(lon_cells)
