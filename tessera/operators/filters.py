"""Single-table spatial filters: range, distance and buffering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import distance, finite, within_box


@dataclass(frozen=True)
class Window:
    """Query rectangle from two opposite corners given in any order."""

    x1: float
    y1: float
    x2: float
    y2: float

    @property
    def bounds(self) -> tuple[float, float, float, float]:
        return (min(self.x1, self.x2), min(self.y1, self.y2), max(self.x1, self.x2), max(self.y1, self.y2))

    @classmethod
    def parse(cls, text: str) -> "Window":
        """From "x1,y1,x2,y2" text."""
        parts = [float(p) for p in text.split(",")]
        if len(parts) != 4:
            raise ValueError(f"a rectangle needs four numbers, got {text!r}")
        return cls(*parts)


def range_query(
    points: DataFrame, window: Window, *, x: str = "x", y: str = "y", boundary: bool = True
) -> DataFrame:
    """Points inside the window; ``boundary=False`` leaves out points on its edges.

    The bounds are literals on plain double columns, so on a Parquet table the
    test reaches the scan as pushed filters. Null and NaN coordinates never
    match.
    """
    xmin, ymin, xmax, ymax = window.bounds
    return points.filter(finite(x) & finite(y) & within_box(x, y, xmin, ymin, xmax, ymax, boundary=boundary))


def distance_query(
    points: DataFrame,
    cx: float,
    cy: float,
    d: float,
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = True,
    distance_col: str | None = "distance",
) -> DataFrame:
    """Points within distance ``d`` of (cx, cy), with that distance.

    A box test on the raw columns runs first so Parquet can skip row groups;
    the exact test compares sqrt(dx*dx + dy*dy) with d. A negative d matches
    nothing.
    """
    if d < 0:
        return points.filter(F.lit(False)).withColumn(distance_col or "_d", F.lit(None).cast("double"))
    pad = d * (1 + 1e-9) + 1e-12
    box = within_box(x, y, cx - pad, cy - pad, cx + pad, cy + pad)
    dist = distance(x, y, cx, cy)
    exact = dist <= F.lit(float(d)) if boundary else dist < F.lit(float(d))
    out = points.filter(finite(x) & finite(y) & box).withColumn("_d", dist).filter(exact)
    if distance_col:
        return out.withColumnRenamed("_d", distance_col)
    return out.drop("_d")


def buffer_points(points: DataFrame, radius: float, *, x: str = "x", y: str = "y") -> DataFrame:
    """Each point with finite coordinates as a circle: radius and bounding box."""
    r = F.lit(float(radius))
    return points.filter(finite(x) & finite(y)).withColumns(
        {
            "radius": r,
            "xmin": F.col(x) - r,
            "ymin": F.col(y) - r,
            "xmax": F.col(x) + r,
            "ymax": F.col(y) + r,
        }
    )
