"""Spatial and cell functions for Spark SQL users.

``register_sql_functions`` creates temporary SQL functions whose bodies are
plain SQL expressions. Spark inlines them into the plan, so a query such as
``WHERE st_contains(-74.0, 40.74, -73.97, 40.77, x, y)`` is planned exactly
like the DataFrame form and its comparisons still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.functions.cells import DEFAULT_GRID, GridSpec

_FUNCTIONS = {
    # Closed rectangle given by two opposite corners in any order contains (px, py).
    "st_contains": """(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE, px DOUBLE, py DOUBLE)
        RETURNS BOOLEAN
        RETURN px >= least(x1, x2) AND px <= greatest(x1, x2)
           AND py >= least(y1, y2) AND py <= greatest(y1, y2)""",
    # Euclidean distance between two points.
    "st_distance": """(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)
        RETURNS DOUBLE
        RETURN sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))""",
    # Two points lie within distance d of each other, the edge included.
    "st_dwithin": """(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE, d DOUBLE)
        RETURNS BOOLEAN
        RETURN sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)) <= d""",
    # Cell number of a coordinate for cells of size step.
    "cell_index": """(v DOUBLE, step DOUBLE)
        RETURNS INT
        RETURN try_cast(floor(v / step) AS INT)""",
}


def register_sql_functions(spark: SparkSession, grid: GridSpec = DEFAULT_GRID) -> list[str]:
    """Create the temporary SQL functions in ``spark``; returns their names.

    Besides the fixed functions, ``in_extent(cx, cy, cz)`` tests a cell
    against the inclusive bounds of ``grid``.
    """
    bodies = dict(_FUNCTIONS)
    bodies["in_extent"] = f"""(cx INT, cy INT, cz INT)
        RETURNS BOOLEAN
        RETURN cx BETWEEN {grid.x_lo} AND {grid.x_hi}
           AND cy BETWEEN {grid.y_lo} AND {grid.y_hi}
           AND cz BETWEEN {grid.t_lo} AND {grid.t_hi}"""
    for name, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return sorted(bodies)
