"""Column expressions shared by the operators: parsing, geometry and cells."""

from tessera.functions.cells import GridSpec, cell_index, in_extent, time_index
from tessera.functions.geometry import (
    distance,
    finite,
    within_box,
)
from tessera.functions.parsing import (
    point_is_valid,
    point_xy,
    rect_bounds,
    rect_is_valid,
    wall_clock_is_valid,
    wall_clock_value,
)

__all__ = [
    "GridSpec",
    "cell_index",
    "distance",
    "finite",
    "in_extent",
    "point_is_valid",
    "point_xy",
    "rect_bounds",
    "rect_is_valid",
    "time_index",
    "wall_clock_is_valid",
    "wall_clock_value",
    "within_box",
]
