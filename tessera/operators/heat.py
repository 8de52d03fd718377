"""Smooth density of points on a regular map grid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import weigh_locations


@dataclass(frozen=True)
class HeatGrid:
    """Map points at (gx / per_degree, gy / per_degree), bounds inclusive; the defaults cover the study extent."""

    per_degree: int = 1000
    x_lo: int = -74500
    x_hi: int = -73700
    y_lo: int = 40500
    y_hi: int = 40900


def heat_map(points: DataFrame, reach: float = 0.005, least: float = 1e-6, grid: HeatGrid = HeatGrid()) -> DataFrame:
    """(gx, gy, heat) for every map point with a heat of at least ``least``.

    A point at distance r < ``reach`` adds (1 - (r / reach)^2)^2 (the quartic
    kernel). Repeated points add each time. Points are merged by location, and
    each location's shares are summed per map point before any shuffle, so what
    is shuffled is bounded by the map.
    """
    spots = weigh_locations(points, name="n")
    per = F.lit(float(grid.per_degree))
    for c, lo, hi in (("x", grid.x_lo, grid.x_hi), ("y", grid.y_lo, grid.y_hi)):
        # Bounds as doubles first: far-away points would not fit into whole numbers.
        first = F.greatest(F.lit(float(lo)), (F.col(c) - reach) * per - 1)
        last = F.least(F.lit(float(hi)), (F.col(c) + reach) * per + 1)
        spots = spots.withColumns({"_a": first, "_b": last}).filter("_a <= _b")
        spots = spots.withColumn(f"g{c}", F.explode(F.sequence(F.ceil("_a").cast("int"), F.greatest(F.ceil("_a"), F.floor("_b")).cast("int"))))
    dx, dy = F.col("x") - F.col("gx") / per, F.col("y") - F.col("gy") / per
    share = F.sqrt(dx * dx + dy * dy) / reach
    near = spots.select("gx", "gy", "n", share.alias("r")).filter("r < 1")
    fall = 1 - F.col("r") * F.col("r")
    return near.groupBy("gx", "gy").agg(F.sum(F.col("n") * fall * fall).alias("heat")).filter(F.col("heat") >= least)
