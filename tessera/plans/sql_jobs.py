"""The spatial queries written in Spark SQL over registered functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.sql import register_sql_functions
from tessera.plans import inputs, jobs
from tessera.sources.tables import read_table


def sql_range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Downtown range query as SQL over ``st_contains``."""
    register_sql_functions(spark)
    read_table(spark, folder, "landmarks").createOrReplaceTempView("tessera_landmarks")
    w = jobs.DOWNTOWN
    return spark.sql(
        f"""SELECT landmark_id, x, y FROM tessera_landmarks
            WHERE st_contains({w.x1}D, {w.y1}D, {w.x2}D, {w.y2}D, x, y)"""
    )


def sql_distance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Downtown distance query as SQL over ``st_dwithin``.

    The ``st_contains`` box around the circle gives the scan a range filter
    it can push down; ``st_dwithin`` is the exact test.
    """
    register_sql_functions(spark)
    read_table(spark, folder, "landmarks").createOrReplaceTempView("tessera_landmarks")
    cx, cy, d = jobs.CENTRE_X, jobs.CENTRE_Y, jobs.CENTRE_D
    return spark.sql(
        f"""SELECT landmark_id, x, y, st_distance(x, y, {cx}D, {cy}D) AS distance
            FROM tessera_landmarks
            WHERE st_contains({cx - 2 * d}D, {cy - 2 * d}D, {cx + 2 * d}D, {cy + 2 * d}D, x, y)
              AND st_dwithin(x, y, {cx}D, {cy}D, {d}D)"""
    )


def sql_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per occupied cell as a SQL GROUP BY over ``cell_index`` and ``in_extent``."""
    register_sql_functions(spark)
    inputs.parsed_trips(spark, folder).createOrReplaceTempView("tessera_trips")
    return spark.sql(
        """SELECT cx, cy, cz, count(*) AS n
           FROM (SELECT cell_index(x, 0.01D) AS cx, cell_index(y, 0.01D) AS cy, dayofmonth(pickup_ts) AS cz
                 FROM tessera_trips)
           WHERE in_extent(cx, cy, cz)
           GROUP BY cx, cy, cz"""
    )
