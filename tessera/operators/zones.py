"""Which zones hold a point, as one list a point.

Zones are listed by tile once. A point then meets a single row, the list of
its own tile, so no point is copied for the zones that it lies in, and a place
with very many points is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import within_box
from tessera.operators.tiling import DEFAULT_TILES, TileOptions, join_by_tile, tile_lists, tile_of


class ZoneIndex:
    """Zones listed by tile, to ask for any number of point columns.

    ``zones`` has ordered bounds xmin, ymin, xmax, ymax and any further columns.
    """

    def __init__(self, zones: DataFrame, opts: TileOptions = DEFAULT_TILES):
        self.lists, self.opts = tile_lists(zones, opts=opts), opts
        self.array_type = self.lists[0][1].schema["boxes"].dataType

    def zones_at(self, points: DataFrame, name: str, *, x: str = "x", y: str = "y", of: Callable[[Column], Column] = lambda zone: zone) -> DataFrame:
        """``points`` with an array ``name`` of the zones that hold (x, y), edges included.

        ``of`` picks what to keep of a zone. Points without finite coordinates lie in none.
        """
        found = []
        for i, (size, tiles) in enumerate(self.lists):
            column = f"_{name}_{i}"
            tiles = tiles.withColumnRenamed("boxes", column)
            points = join_by_tile(points, tiles, tx=tile_of(x, size), ty=tile_of(y, size), how="left", opts=self.opts)
            found.append(F.coalesce(column, F.array().cast(self.array_type)))
        inside = F.filter(F.concat(*found), lambda z: within_box(x, y, z["xmin"], z["ymin"], z["xmax"], z["ymax"]))
        return points.withColumn(name, F.transform(inside, of)).drop(*[f"_{name}_{i}" for i in range(len(self.lists))])


def zone_flows(trips: DataFrame, zones: DataFrame, opts: TileOptions = DEFAULT_TILES) -> DataFrame:
    """(from_rectangle, to_rectangle, count): trips from each zone to each other.

    ``trips`` has x, y, to_x and to_y; ``zones`` zone_id, rectangle and its
    bounds. A trip counts for every zone that holds its start with every zone
    that holds its end, and a rectangle listed several times as often as that.
    Trips are first counted by the sets of zones at both ends; only these sets,
    far fewer than trips, are taken apart into pairs.
    """
    bounds = [F.first(c).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")]
    texts = zones.groupBy("rectangle").agg(F.min("zone_id").alias("zone"), F.count("*").alias("times"), *bounds).checkpoint()
    index = ZoneIndex(texts.drop("rectangle", "times"), opts)
    ends = index.zones_at(trips.select("x", "y", "to_x", "to_y"), "starts", of=lambda z: z["zone"]).filter(F.size("starts") > 0)
    ends = index.zones_at(ends, "stops", x="to_x", y="to_y", of=lambda z: z["zone"]).filter(F.size("stops") > 0)
    sets = ends.groupBy(F.sort_array("starts").alias("starts"), F.sort_array("stops").alias("stops")).count()
    pairs = sets.select(F.explode("starts").alias("start"), "stops", "count").select("start", F.explode("stops").alias("stop"), "count")
    flows = pairs.groupBy("start", "stop").agg(F.sum("count").alias("n"))
    start, stop = (texts.select(F.col("zone").alias(a), F.col("rectangle").alias(f"{b}_rectangle"), F.col("times").alias(f"{b}_times")) for a, b in (("start", "from"), ("stop", "to")))
    total = (F.col("n") * F.col("from_times") * F.col("to_times")).alias("count")
    return flows.join(start, "start").join(stop, "stop").select("from_rectangle", "to_rectangle", total)


def unzoned_counts(cells: DataFrame, zones: DataFrame, key: list[str], opts: TileOptions = DEFAULT_TILES) -> DataFrame:
    """(key, pickups, unzoned): points per ``key``, and those in no zone, where there are any.

    ``cells`` has x, y and the key columns.
    """
    held = ZoneIndex(zones.select("xmin", "ymin", "xmax", "ymax").distinct(), opts).zones_at(cells, "zones", of=lambda z: z["xmin"])
    counts = held.groupBy(*key).agg(F.count("*").alias("pickups"), F.count_if(F.size("zones") == 0).alias("unzoned"))
    return counts.filter("unzoned > 0")


def label_ends(trips: DataFrame, zones: DataFrame, opts: TileOptions = DEFAULT_TILES) -> DataFrame:
    """Each trip with the smallest zone around its start and its end: trip_id, from_zone, from_borough, to_zone, to_borough.

    ``trips`` has trip_id, x, y, to_x and to_y, null where a point is invalid.
    Zones of equal area are taken by zone_id. Both zones are null where none holds the point.
    """
    area = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    index = ZoneIndex(zones.select("zone_id", "borough", "xmin", "ymin", "xmax", "ymax", area.alias("area")), opts)

    def kept(zone: Column) -> Column:
        return F.struct(zone["area"].alias("area"), zone["zone_id"].alias("zone_id"), zone["borough"].alias("borough"))

    ends = index.zones_at(index.zones_at(trips, "starts", of=kept), "stops", x="to_x", y="to_y", of=kept)
    first = ends.select("trip_id", F.array_min("starts").alias("a"), F.array_min("stops").alias("b"))
    return first.select(
        "trip_id",
        F.col("a.zone_id").alias("from_zone"),
        F.col("a.borough").alias("from_borough"),
        F.col("b.zone_id").alias("to_zone"),
        F.col("b.borough").alias("to_borough"),
    )
