"""The k nearest of one point set for every point of another.

The searched points are summarised once in a pyramid of tiles: each tile of a
level covers 4 x 4 tiles of the level below and knows how many points it holds
and their bounding box. The asking points are taken together by tile as well.
The search starts at the few tiles that cover everything and goes down both
pyramids level by level. At each, the tiles that surely hold k points bound
the distance of the k-th neighbour, and tiles beyond that bound are left out.
So every asking tile ends with the short list of points that can be among the
k nearest anywhere in it, however far away they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import distance, finite
from tessera.operators.tiling import DEFAULT_TILES, TileOptions, join_by_tile

# Side of the finest tiles, in degrees. Each level above is four times as large.
FINEST = 0.01 / 64
# Tiles that the search starts with at most; the highest level has four.
FIRST_TILES = 64
_FAR_TILE = 2.0**52
_BOX = ["xmin", "ymin", "xmax", "ymax"]


def _tile(c: str, level: int = 0) -> Column:
    """Tile number of a coordinate; whatever lies beyond all tiles falls into the outermost."""
    at = F.greatest(F.least(F.col(c) / F.lit(FINEST), F.lit(_FAR_TILE)), F.lit(-_FAR_TILE))
    return F.shiftright(F.floor(at).cast("long"), 2 * level)


def tile_pyramid(points: DataFrame, *, x: str = "x", y: str = "y") -> DataFrame:
    """(level, tx, ty, n, xmin, ymin, xmax, ymax) for every occupied tile of every level.

    The highest level has four tiles at most. Two aggregations: points to finest
    tiles, and these to all levels at once.
    """
    box = [F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax")]
    finest = points.filter(finite(x) & finite(y)).groupBy(_tile(x).alias("tx"), _tile(y).alias("ty")).agg(F.count("*").alias("n"), *box)
    finest = finest.checkpoint()
    most = finest.agg(F.max(F.greatest(F.abs("tx"), F.abs("ty")))).first()[0] or 0
    levels = F.explode(F.sequence(F.lit(0), F.lit((most.bit_length() + 1) // 2))).alias("level")
    at = [F.expr(f"shiftright({c}, 2 * level)").alias(c) for c in ("tx", "ty")]
    whole = [F.sum("n").alias("n"), *[F.min(c).alias(c) for c in _BOX[:2]], *[F.max(c).alias(c) for c in _BOX[2:]]]
    return finest.select(levels, "*").select("level", *at, "n", *_BOX).groupBy("level", "tx", "ty").agg(*whole)


def _levels(tiles: DataFrame, k: int, crowd: int) -> tuple[int, int] | None:
    """The level to stop at, where a typical point shares its tile with few others, and the one to start from."""
    rows = tiles.groupBy("level").agg(F.count("*").alias("tiles"), (F.sum(F.col("n").cast("double") ** 2) / F.sum("n")).alias("shared")).collect()
    if not rows:
        return None
    last = max((r["level"] for r in rows if r["shared"] <= crowd * k), default=0)
    return last, min(r["level"] for r in rows if r["level"] >= last and r["tiles"] <= FIRST_TILES)


def _asking_at(asking: DataFrame, up: int) -> DataFrame:
    """The asking tiles taken together so many levels higher."""
    box = [F.min(f"q_{c}").alias(f"q_{c}") for c in _BOX[:2]] + [F.max(f"q_{c}").alias(f"q_{c}") for c in _BOX[2:]]
    return asking.groupBy(F.shiftright("qx", 2 * up).alias("qx"), F.shiftright("qy", 2 * up).alias("qy")).agg(*box) if up else asking


def _within_reach(found: DataFrame, k: int) -> DataFrame:
    """Drop what lies farther from every point of an asking tile than k points surely do.

    ``found`` pairs asking tiles (qx, qy, box q_*) with boxes of n points.
    """
    zero = F.lit(0.0)
    near = [F.greatest(zero, F.col(f"{c}min") - F.col(f"q_{c}max"), F.col(f"q_{c}min") - F.col(f"{c}max")) for c in "xy"]
    far = [F.greatest(F.abs(F.col(f"{c}max") - F.col(f"q_{c}min")), F.abs(F.col(f"q_{c}max") - F.col(f"{c}min"))) for c in "xy"]
    asking = Window.partitionBy("qx", "qy")
    sure = F.sum("n").over(asking.orderBy("_far", "xmin", "ymin").rowsBetween(Window.unboundedPreceding, 0))
    found = found.withColumns({"_near": F.sqrt(near[0] * near[0] + near[1] * near[1]), "_far": F.sqrt(far[0] * far[0] + far[1] * far[1])})
    found = found.withColumn("_sure", sure).withColumn("_reach", F.min(F.when(F.col("_sure") >= k, F.col("_far"))).over(asking))
    reached = F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach") * (1 + 1e-9) + 1e-12)
    return found.filter(reached).drop("_near", "_far", "_sure", "_reach")


def nearest_join(
    points: DataFrame,
    searched: DataFrame,
    tiles: DataFrame,
    k: int,
    *,
    key: str,
    crowd: int = 4,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Each row of ``points`` with its k nearest of ``searched``: rank, ``key`` and distance.

    Both have finite-or-not columns x and y; ``searched`` has the unique column
    ``key``, and ``tiles`` is its :func:`tile_pyramid`. Equal distances are
    ranked by key. There is no distance limit. With fewer than k points to find
    each point gets them all; points without finite coordinates get none.
    Repeated rows each get their own.

    Tiles are made small enough that ``crowd`` times k points share one where
    they lie close. Only lists of candidates are joined with the points, so the
    pairs that are compared grow with the points, not with points times points.
    """
    points = points.filter(finite("x") & finite("y"))
    found = _levels(tiles, k, crowd)
    if found is None:
        return points.select(*points.columns, F.lit(0).alias("rank"), F.lit(None).cast(searched.schema[key].dataType).alias(key), F.lit(0.0).alias("distance")).limit(0)
    last, first = found
    box = [F.min("x").alias("q_xmin"), F.min("y").alias("q_ymin"), F.max("x").alias("q_xmax"), F.max("y").alias("q_ymax")]
    asking = points.groupBy(_tile("x", last).alias("qx"), _tile("y", last).alias("qy")).agg(*box).checkpoint()
    top = [F.struct(F.lit(r["tx"]).alias("tx"), F.lit(r["ty"]).alias("ty")) for r in tiles.filter(F.col("level") == first).collect()]
    frontier = _asking_at(asking, first - last).select("*", F.inline(F.array(*top)))
    for level in reversed(range(last, first)):
        finer = _asking_at(asking, level - last).withColumns({"ox": F.shiftright("qx", 2), "oy": F.shiftright("qy", 2)})
        below = tiles.filter(F.col("level") == level).withColumns({"px": F.shiftright("tx", 2), "py": F.shiftright("ty", 2)}).drop("level")
        above = frontier.select(*[F.col(c).alias(n) for c, n in (("qx", "ox"), ("qy", "oy"), ("tx", "px"), ("ty", "py"))])
        frontier = _within_reach(above.join(finer, ["ox", "oy"]).join(below, ["px", "py"]), k)
    # Of the points at one location only the first k by key can be among the nearest k.
    place = F.row_number().over(Window.partitionBy("x", "y").orderBy(key))
    single = searched.filter(finite("x") & finite("y")).select(F.col(key).alias("_key"), "x", "y", place.alias("_place")).filter(F.col("_place") <= k)
    corners = {c: F.col(c[0]) for c in _BOX} | {"n": F.lit(1)}
    single = single.withColumns({"tx": _tile("x", last), "ty": _tile("y", last)}).withColumns(corners).drop("_place")
    close = _within_reach(frontier.select(*asking.columns, "tx", "ty").join(single, ["tx", "ty"]), k)
    near = F.collect_list(F.struct("_key", F.col("x").alias("_x"), F.col("y").alias("_y"))).alias("_near")
    lists = close.groupBy(F.col("qx").alias("tx"), F.col("qy").alias("ty")).agg(near).checkpoint()
    joined = join_by_tile(points, lists, tx=_tile("x", last), ty=_tile("y", last), opts=opts)
    ranked = F.sort_array(F.transform("_near", lambda c: F.struct(distance(c["_x"], c["_y"], "x", "y").alias("distance"), c["_key"].alias("key"))))
    out = joined.select(*points.columns, F.posexplode(F.slice(ranked, 1, k)).alias("_rank", "_hit"))
    return out.select(*points.columns, (F.col("_rank") + 1).alias("rank"), F.col("_hit.key").alias(key), F.col("_hit.distance").alias("distance"))
