"""Trip feeds: a pickup time "yyyy-MM-dd HH:mm:ss" and a point "(x,y)" per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import point_is_valid, point_xy, wall_clock_is_valid, wall_clock_value
from tessera.sources.policy import apply_policy


def _point_ok(point: str) -> Column:
    return point_is_valid(point, strip_parens=True, exact_fields=True)


def load_trips(
    trips: DataFrame,
    *,
    time: str = "pickup_time",
    point: str = "pickup_point",
    key: str = "trip_id",
    ts_name: str = "pickup_ts",
    on_error: str = "drop",
) -> DataFrame:
    """(key, ts, x, y) for rows with a valid time and a valid point.

    The time must read exactly yyyy-MM-dd HH:mm:ss (24-hour) and name a real
    date and time; it stays wall-clock time with no zone. The point is valid
    when, after deleting every parenthesis, it splits on ',' into exactly two
    finite decimal numbers. Points outside any study area stay. Repeated feed
    rows stay repeated.
    """
    ok = wall_clock_is_valid(time) & _point_ok(point)
    shown = F.concat_ws(" | ", F.col(time), F.col(point))
    t = apply_policy(trips, ok, on_error, "trip time or point", shown)
    x, y = point_xy(point, strip_parens=True)
    return t.select(key, wall_clock_value(time).alias(ts_name), x.alias("x"), y.alias("y"))


def load_pickup_points(
    trips: DataFrame, *, point: str = "pickup_point", key: str = "trip_id", on_error: str = "drop"
) -> DataFrame:
    """(key, x, y) for rows with a valid point; the time field is never read."""
    t = apply_policy(trips, _point_ok(point), on_error, "trip point", F.col(point))
    x, y = point_xy(point, strip_parens=True)
    return t.select(key, x.alias("x"), y.alias("y"))


def quarantine_trips(
    trips: DataFrame,
    *,
    time: str = "pickup_time",
    point: str = "pickup_point",
    key: str = "trip_id",
) -> DataFrame:
    """Rows ``load_trips`` drops, with reason 'time', 'point' or 'both'."""
    bad_t = ~wall_clock_is_valid(time)
    bad_p = ~_point_ok(point)
    reason = F.when(bad_t & bad_p, "both").when(bad_t, "time").otherwise("point")
    return trips.filter(bad_t | bad_p).select(key, time, point, reason.alias("reason"))


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ';'-separated trip files; field 2 is the time, field 6 the point.

    Fields beyond the sixth are dropped. Rows get ``trip_id`` from their
    position within the files read, which is stable for a given file set.
    """
    schema = ", ".join(f"_c{i} string" for i in range(6))
    raw = spark.read.schema(schema).csv(path, sep=";", header=False)
    return raw.select(
        F.monotonically_increasing_id().alias("trip_id"),
        F.col("_c1").alias("pickup_time"),
        F.col("_c5").alias("pickup_point"),
    )
