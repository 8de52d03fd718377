"""Space-time cells of the hot-spot analysis.

A cell is (cx, cy, cz): cx = floor(x / step), cy = floor(y / step), dividing in
doubles, and cz the day of month (or day of year) of the event time. The study
extent holds integer cell bounds, all inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """Cell size and the inclusive cell bounds of the study extent.

    The defaults are a 0.01-degree grid over x -74.50..-73.70 and
    y 40.50..40.90 with day of month 1..31 as the time axis.
    """

    step: float = 0.01
    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    t_lo: int = 1
    t_hi: int = 31
    time_unit: str = "day_of_month"

    @property
    def cells(self) -> int:
        """Number of cells in the extent, empty ones included."""
        return (
            (self.x_hi - self.x_lo + 1)
            * (self.y_hi - self.y_lo + 1)
            * (self.t_hi - self.t_lo + 1)
        )

    @classmethod
    def day_of_year(cls) -> "GridSpec":
        """Default extent with day of year (1..366) as the time axis."""
        return cls(t_lo=1, t_hi=366, time_unit="day_of_year")


DEFAULT_GRID = GridSpec()


def cell_index(c: Column | str, step: float = 0.01) -> Column:
    """floor(c / step) as an int; null when it does not fit an int."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(float(step))).try_cast("int")


def time_index(ts: Column | str, time_unit: str = "day_of_month") -> Column:
    """Time-axis index of a timestamp: day of month or day of year."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if time_unit == "day_of_month":
        return F.dayofmonth(ts)
    if time_unit == "day_of_year":
        return F.dayofyear(ts)
    raise ValueError(f"unknown time unit {time_unit!r}")


def in_extent(cx, cy, cz, grid: GridSpec = DEFAULT_GRID) -> Column:
    """True when the cell lies inside the extent, all bounds inclusive."""
    cx = F.col(cx) if isinstance(cx, str) else cx
    cy = F.col(cy) if isinstance(cy, str) else cy
    cz = F.col(cz) if isinstance(cz, str) else cz
    return (
        cx.between(grid.x_lo, grid.x_hi)
        & cy.between(grid.y_lo, grid.y_hi)
        & cz.between(grid.t_lo, grid.t_hi)
    )
