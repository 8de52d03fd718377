"""Typed inputs derived from the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import finite
from tessera.sources.points import load_points
from tessera.sources.rectangles import load_rectangles
from tessera.sources.tables import read_table
from tessera.sources.trips import load_pickup_points, load_trips


def landmarks_of(table: DataFrame) -> DataFrame:
    """landmark_id, x, y of the rows with finite coordinates."""
    return table.select("landmark_id", "x", "y").filter(finite("x") & finite("y"))


def landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks with finite coordinates: landmark_id, x, y."""
    return landmarks_of(read_table(spark, folder, "landmarks"))


def all_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every landmark row, coordinates as stored."""
    return read_table(spark, folder, "landmarks")


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip feed."""
    return read_table(spark, folder, "trip_records")


def parsed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """trip_id, pickup_ts, x, y of rows with a valid pickup time and point."""
    return load_trips(trips(spark, folder).select("trip_id", "pickup_time", "pickup_point"))


def dropoff_trips(spark: SparkSession, folder: str) -> DataFrame:
    """trip_id, pickup_ts, x, y built from the drop-off time and point."""
    raw = trips(spark, folder).select("trip_id", "dropoff_time", "dropoff_point")
    return load_trips(raw, time="dropoff_time", point="dropoff_point")


def pickups(spark: SparkSession, folder: str) -> DataFrame:
    """trip_id, x, y of rows with a valid pickup point; times are not read."""
    return load_pickup_points(trips(spark, folder).select("trip_id", "pickup_point"))


def dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    """trip_id, x, y of rows with a valid drop-off point."""
    raw = trips(spark, folder).select("trip_id", "dropoff_point")
    return load_pickup_points(raw, point="dropoff_point")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """Valid zone rectangles: zone_id, rectangle, xmin, ymin, xmax, ymax."""
    return load_rectangles(read_table(spark, folder, "zone_rects").select("zone_id", "rect"))


def point_file(spark: SparkSession, folder: str, name: str = "point_lines") -> DataFrame:
    """Valid points of a point-file table: line_no, x, y."""
    return load_points(read_table(spark, folder, name).select("line_no", "line"))


def rectangle_file(spark: SparkSession, folder: str, name: str = "zone_rects") -> DataFrame:
    """Valid rectangles of a rectangle table."""
    return load_rectangles(read_table(spark, folder, name).select("zone_id", "rect"))


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns in one projection."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])
