"""Planar geometry predicates as column expressions.

Coordinates are planar degrees (x longitude, y latitude). Distances are
Euclidean in degrees and compared after the square root, so boundary cases
agree with a plain sqrt(dx*dx + dy*dy) <= d test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _c(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def finite(c: Column | str) -> Column:
    """True when the value is a number other than null, NaN or an infinity."""
    c = _c(c)
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance between two points, in doubles."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def within_box(x, y, xmin, ymin, xmax, ymax, *, boundary: bool = True) -> Column:
    """Point-in-rectangle test; ``boundary=False`` excludes points on the edges."""
    x, y = _c(x), _c(y)
    xmin, ymin, xmax, ymax = _c(xmin), _c(ymin), _c(xmax), _c(ymax)
    if boundary:
        return (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)
    return (x > xmin) & (x < xmax) & (y > ymin) & (y < ymax)
