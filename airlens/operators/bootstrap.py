"""Bootstrap intervals of group means and of least-squares lines."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

INTERVALS = "city STRING, chart STRING, x DOUBLE, n BIGINT, estimate DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
_SHARE = (0.025, 0.975)


def _draws(n: int, times: int, *key: object) -> np.ndarray:
    """Row numbers of ``times`` samples with replacement; the same for the same key."""
    seed = zlib.crc32("\n".join(map(str, key)).encode())
    return np.random.default_rng(seed).integers(0, n, (times, n), dtype=np.int32)


def mean_interval(y: np.ndarray, times: int, *key: object) -> tuple[float, float, float]:
    """Mean of ``y`` (sorted) and the interval of the means of its resamples."""
    if y[0] == y[-1]:
        return y[0], y[0], y[0]
    low, high = np.quantile(y[_draws(len(y), times, *key)].mean(axis=1), _SHARE, method="inverted_cdf")
    return y.mean(), low, high


def line_band(x: np.ndarray, y: np.ndarray, at: np.ndarray, times: int, *key: object) -> np.ndarray | None:
    """Line through the points at each of ``at``, with the interval of the lines of resamples.

    None if ``x`` is constant; resamples of constant ``x`` don't count.
    """
    if len(x) < 2 or x.min() == x.max():
        return None

    def lines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        varied = x.min(axis=1) < x.max(axis=1)
        x, y = x[varied], y[varied]
        mean_x, mean_y = x.mean(axis=1, keepdims=True), y.mean(axis=1, keepdims=True)
        slope = ((x - mean_x) * (y - mean_y)).sum(axis=1, keepdims=True) / ((x - mean_x) ** 2).sum(axis=1, keepdims=True)
        return mean_y + slope * (at - mean_x)

    rows = _draws(len(x), times, *key)
    band = np.quantile(lines(x[rows], y[rows]), _SHARE, axis=0, method="inverted_cdf")
    return np.vstack([lines(x[None], y[None]), band])


def chart_intervals(points: DataFrame, lines: list[str], times: int = 2000) -> DataFrame:
    """95 percent bootstrap intervals for charts of ``points`` (city, chart, x, y).

    Charts named in ``lines`` show a least-squares line of y on x, the others a mean of y
    for each x.  Rows are drawn by a generator seeded with the names of city and chart, from
    points in order of their values; so a rerun or another order of rows gives the same
    intervals.  A group is one city's days, and cities are spread over the cluster.
    """
    def intervals(city_points: pd.DataFrame) -> pd.DataFrame:
        found = []
        city_points = city_points.sort_values(["chart", "x", "y"])
        for (city, chart), part in city_points.groupby(["city", "chart"]):
            x, y = part["x"].to_numpy(), part["y"].to_numpy()
            at, starts, counts = np.unique(x, return_index=True, return_counts=True)
            if chart in lines:
                band = line_band(x, y, at, times, city, chart)
                if band is not None:
                    found += [(city, chart, a, len(x), *b) for a, b in zip(at, band.T)]
            else:
                found += [(city, chart, a, n, *mean_interval(y[i:i + n], times, city, chart, a))
                          for a, i, n in zip(at, starts, counts)]
        return pd.DataFrame(found, columns=[c.split()[0] for c in INTERVALS.split(", ")])

    return points.groupBy("city").applyInPandas(intervals, INTERVALS)
