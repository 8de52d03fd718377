"""Jobs that relate both ends of trips to the zone map, and find stands without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, cell_index
from tessera.functions.parsing import point_is_valid, point_xy
from tessera.operators import heat, joins, stands, zones
from tessera.operators.tiling import overlapping_pairs
from tessera.plans import inputs
from tessera.sources.rectangles import load_rectangles
from tessera.sources.tables import read_table

# Pickups this close, in degrees, belong to one stand where so many lie around a spot.
STAND_REACH, STAND_PICKUPS = 0.0002, 10
# Pickups this close count as a pair.
PICKUP_PAIR_D = 0.00005


def _both_ends(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """x, y, to_x and to_y of every trip record, null where a point is invalid."""
    raw = inputs.trips(spark, folder).select(*keep, "pickup_point", "dropoff_point")
    ends = {}
    for point, names in (("pickup_point", ("x", "y")), ("dropoff_point", ("to_x", "to_y"))):
        valid = point_is_valid(point, strip_parens=True, exact_fields=True)
        ends |= {n: F.when(valid, v) for n, v in zip(names, point_xy(point, strip_parens=True), strict=True)}
    return raw.select(*keep, *[v.alias(n) for n, v in ends.items()])


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from every zone to every other, by the zones' texts."""
    trips = _both_ends(spark, folder).filter("x is not null and to_x is not null")
    return zones.zone_flows(trips, inputs.zones(spark, folder))


def unzoned_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups that no zone holds, counted per cell of the study extent."""
    grid = DEFAULT_GRID
    cells = inputs.pickups(spark, folder).select("x", "y", cell_index("x", grid.step).alias("cx"), cell_index("y", grid.step).alias("cy"))
    inside = F.col("cx").between(grid.x_lo, grid.x_hi) & F.col("cy").between(grid.y_lo, grid.y_hi)
    return zones.unzoned_counts(cells.filter(inside), inputs.zones(spark, folder), ["cx", "cy"])


def label_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip once, with the smallest zone that it started in and the one it ended in."""
    trips = _both_ends(spark, folder, "trip_id").dropDuplicates(["trip_id"])
    table = read_table(spark, folder, "zone_rects").select("zone_id", "borough")
    rects = load_rectangles(read_table(spark, folder, "zone_rects").select("zone_id", "rect"))
    return zones.label_ends(trips, rects.join(table, "zone_id"))


def pickup_stands(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi stands: dense groups of pickup locations, each with its size and name."""
    found = stands.dense_groups(inputs.pickups(spark, folder), STAND_REACH, STAND_PICKUPS)
    return found.withColumnsRenamed({"n": "pickups", "group_x": "stand_x", "group_y": "stand_y", "group_n": "stand_pickups"})


def zone_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of zones that share a place, with the pickups that a report per zone counts in both."""
    pairs = overlapping_pairs(inputs.zones(spark, folder), "zone_id").checkpoint()
    parts = ["xmin", "ymin", "xmax", "ymax"]
    held = joins.range_join_counts(inputs.pickups(spark, folder), pairs.select(*parts).distinct(), parts)
    counted = pairs.join(held, parts, "left").withColumnsRenamed({"zone_id_a": "zone_a", "zone_id_b": "zone_b"})
    return counted.select("zone_a", "zone_b", *parts, F.coalesce("count", F.lit(0)).cast("long").alias("pickups"))


def heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """A smooth map of all pickups that doesn't depend on where cells begin."""
    return heat.heat_map(inputs.pickups(spark, folder))


def distance_join_trips_self(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of pickups close to each other, counted per pair of locations."""
    spots = joins.weigh_locations(inputs.pickups(spark, folder), name="n").checkpoint()
    one, two = (spots.select(*[F.col(c).alias(f"{c}{i}") for c in "xyn"]) for i in (1, 2))
    pairs = joins.distance_join(one, two, PICKUP_PAIR_D, cx="x1", cy="y1", x="x2", y="y2")
    return pairs.select("x1", "y1", "x2", "y2", "distance", (F.col("n1") * F.col("n2")).alias("pairs"))
