"""Density-based groups of locations (DBSCAN) over any number of points.

Points are merged into locations with counts, and locations into cells so
small that all of a cell lie within reach of each other. So a cell that holds
enough points settles all its locations without a single distance, at most a
few points are left in every other cell, and core locations of one cell always
belong together: groups are connected components of cells, not of locations.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import distance
from tessera.operators.components import join_cells
from tessera.operators.graph import component_labels
from tessera.operators.joins import weigh_locations

# Cells within reach lie at most two away on either axis.
_AROUND = list(product((-2, -1, 0, 1, 2), repeat=2))
# Beyond this, neighbouring doubles are farther apart than any reach in degrees that makes sense.
_FAR = 1e12


def _cell_size(reach: float) -> float:
    return reach / math.sqrt(2) * (1 - 1e-6)


def _cell(c: str, size: float) -> Column:
    far = F.shiftright(F.xxhash64(c), 2)
    return F.when(F.abs(c) < _FAR, F.floor(F.least(F.greatest(F.col(c), F.lit(-_FAR)), F.lit(_FAR)) / F.lit(size))).otherwise(far)


def _moved(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each row once for every cell around its own, as tx and ty."""
    steps = F.inline(F.array(*[F.struct(F.lit(a).alias("_dx"), F.lit(b).alias("_dy")) for a, b in offsets]))
    return rows.select("*", steps).withColumns({"tx": F.col("cx") + F.col("_dx"), "ty": F.col("cy") + F.col("_dy")}).drop("_dx", "_dy")


def _cell_gap(c: str, reach: float) -> Column:
    """Square of how far cell t<c> lies from a location on one axis, never too large by rounding."""
    size = _cell_size(reach)
    low = F.col(f"t{c}") * F.lit(size)
    gap = F.greatest(low - F.col(c), F.col(c) - low - F.lit(size)) - F.abs(c) * F.lit(1e-14)
    gap = F.when(F.abs(c) < _FAR, F.greatest(gap, F.lit(0.0))).otherwise(0.0)
    return gap * gap


def _near(rows: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """Locations with all others within reach: columns of rows, and o_x, o_y, o_n, o_cell, away."""
    other = others.select(F.col("cx").alias("tx"), F.col("cy").alias("ty"), *[F.col(c).alias(f"o_{c}") for c in ("x", "y", "n")])
    moved = _moved(rows, _AROUND).filter(_cell_gap("x", reach) + _cell_gap("y", reach) <= reach * reach * (1 + 1e-6))
    pairs = moved.join(other, ["tx", "ty"]).withColumn("away", distance("x", "y", "o_x", "o_y"))
    return pairs.filter(F.col("away") <= reach).withColumn("o_cell", F.struct(F.col("tx").alias("cx"), F.col("ty").alias("cy")))


def _gap(x: Column, y: Column, box: str) -> Column:
    """Distance from a point to a box."""
    dx, dy = (F.greatest(F.lit(0.0), F.col(f"{box}.{c}min") - v, v - F.col(f"{box}.{c}max")) for c, v in (("x", x), ("y", y)))
    return F.sqrt(dx * dx + dy * dy)


def _cell_labels(cells: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): one label for all cells that ``links`` (a, b) connect.

    Links within a square of 64 by 64 cells are followed there, so that only
    the squares' groups are left for the search over the whole map.
    """
    links = links.checkpoint()
    square = {f"{n}{c}": F.shiftright(f"{n}.c{c}", 6) for n in "ab" for c in "xy"}
    ends = links.withColumns(square)
    within = (F.col("ax") == F.col("bx")) & (F.col("ay") == F.col("by"))
    inner = ends.filter(within).select("ax", "ay", *[F.col(f"{n}.c{c}").bitwiseAND(F.lit(63)).cast("int").alias(f"{n}_{c}") for n in "ab" for c in "xy"])
    joined = inner.groupBy("ax", "ay").applyInPandas(join_cells, "cx long, cy long, lx long, ly long")
    joined = joined.select(F.struct("cx", "cy").alias("node"), F.struct(F.col("lx").alias("cx"), F.col("ly").alias("cy")).alias("part"))
    parts = cells.select("node").distinct().join(joined, "node", "left").select("node", F.coalesce("part", "node").alias("part")).checkpoint()
    labels = component_labels(parts.select(F.col("part").alias("node")), _renamed(ends.filter(~within).select("a", "b"), parts, "part"))
    return parts.join(labels.withColumnRenamed("node", "part"), "part").select("node", "label").checkpoint()


def _renamed(links: DataFrame, names: DataFrame, name: str) -> DataFrame:
    """``links`` between what their cells belong to, without those inside one."""
    for end in "ab":
        links = links.join(names.select(F.col("node").alias(end), F.col(name).alias(f"_{end}")), end)
    return links.filter("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()


def _core_labels(core: DataFrame, reach: float) -> DataFrame:
    """(node, label): one label for all cells whose core locations are connected.

    Most neighbouring cells are linked by their outermost locations already.
    Others are compared location by location only if no chain of such links
    connects them, and then only by locations that face the other cell's box.
    """
    first = {"west": ("x", "y", F.min), "east": ("x", "y", F.max), "south": ("y", "x", F.min), "north": ("y", "x", F.max)}
    cells = core.groupBy("cx", "cy").agg(*[f(F.struct(a, b)).alias(n) for n, (a, b, f) in first.items()])
    bounds = {"xmin": "west.x", "xmax": "east.x", "ymin": "south.y", "ymax": "north.y"}
    box = F.struct(*[F.col(v).alias(n) for n, v in bounds.items()], *first).alias("box")
    cells = cells.select("cx", "cy", box).checkpoint()
    half = [o for o in _AROUND if o > (0, 0)]
    other = cells.select(F.col("cx").alias("tx"), F.col("cy").alias("ty"), F.col("box").alias("other"))
    pairs = _moved(cells, half).join(other, ["tx", "ty"])
    apart = [F.greatest(F.lit(0.0), F.col(f"box.{c}min") - F.col(f"other.{c}max"), F.col(f"other.{c}min") - F.col(f"box.{c}max")) for c in "xy"]
    wide = reach * (1 + 1e-9)
    a, b = F.struct("cx", "cy").alias("a"), F.struct(F.col("tx").alias("cx"), F.col("ty").alias("cy")).alias("b")
    outer = [distance(*[F.col(f"{e}.{c}") for e in (f"box.{m}", f"other.{n}") for c in "xy"]) for m in first for n in first]
    pairs = pairs.filter(F.sqrt(apart[0] * apart[0] + apart[1] * apart[1]) <= wide)
    pairs = pairs.select(a, b, "box", "other", (F.least(*outer) <= reach).alias("linked")).checkpoint()
    nodes = cells.select(F.struct("cx", "cy").alias("node"))
    sure = _cell_labels(nodes, pairs.filter("linked").select("a", "b"))
    for end in "ab":
        pairs = pairs.join(sure.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end)
    unsure = pairs.filter("a_label != b_label").select("a", "b", "box", "other").checkpoint()
    spots = core.select(F.struct("cx", "cy").alias("cell"), "x", "y")

    def facing(own: str, box: str) -> DataFrame:
        met = unsure.select("a", "b", F.col(own).alias("cell"), F.col(box).alias("_box")).join(spots, "cell")
        return met.filter(_gap(F.col("x"), F.col("y"), "_box") <= wide).select("a", "b", "x", "y")

    left, right = facing("a", "other"), facing("b", "box").withColumnsRenamed({"x": "o_x", "y": "o_y"})
    compared = left.join(right, ["a", "b"]).filter(distance("x", "y", "o_x", "o_y") <= reach).select("a", "b").distinct()
    labels = component_labels(sure.select(F.col("label").alias("node")), _renamed(compared, sure, "label"))
    return sure.withColumnRenamed("label", "part").join(labels.withColumnRenamed("node", "part"), "part").select("node", "label")


def dense_groups(points: DataFrame, reach: float, least: int) -> DataFrame:
    """(x, y, n, core, group_x, group_y, group_n) for every location in a dense group.

    n points lie at a location of ``points`` (x, y). It is core if at least
    ``least`` points lie within ``reach`` of it, itself included. Core locations
    within reach of each other, directly or by a chain of such, form a group;
    another location joins the group of its nearest core location within reach
    (equally near ones by x, then y). The group is named by its first core
    location by x, then y, and has group_n points. All other locations are left
    out. Points without finite coordinates are ignored; their order never matters.
    """
    size = _cell_size(reach)
    spots = weigh_locations(points, name="n").withColumns({"cx": _cell("x", size), "cy": _cell("y", size)}).checkpoint()
    held = spots.groupBy("cx", "cy").agg(F.sum("n").alias("held"))
    spots = spots.join(held, ["cx", "cy"]).select("x", "y", "n", "cx", "cy", (F.col("held") >= least).alias("full")).checkpoint()
    around = _near(spots.filter("not full"), spots, reach).groupBy("x", "y").agg(F.sum("o_n").alias("around"))
    core = F.col("full") | (F.coalesce("around", F.lit(0)) >= least)
    spots = spots.join(around, ["x", "y"], "left").select("x", "y", "n", "cx", "cy", core.alias("core")).checkpoint()
    cores = spots.filter("core")
    cell = F.struct("cx", "cy")
    labels = _core_labels(cores, reach)
    nearest = F.min(F.struct("away", "o_x", "o_y", "o_cell"))["o_cell"].alias("node")
    joined = _near(spots.filter("not core"), cores, reach).groupBy("x", "y").agg(F.first("n").alias("n"), nearest)
    members = cores.select("x", "y", "n", "core", cell.alias("node")).union(joined.select("x", "y", "n", F.lit(False), "node"))
    members = members.join(labels, "node").checkpoint()
    first = F.min(F.when(F.col("core"), F.struct("x", "y"))).alias("first")
    groups = members.groupBy("label").agg(first, F.sum("n").alias("group_n"))
    return members.join(groups, "label").select("x", "y", "n", "core", F.col("first.x").alias("group_x"), F.col("first.y").alias("group_y"), "group_n")
