"""Containment and distance joins, pair lists and grouped sets.

All joins plan the box side with :func:`tessera.operators.tiling.plan_boxes`
and join it by tile, which turns the spatial test into an equi-join. Pair
outputs keep duplicates: a rectangle listed twice, or a repeated point row,
pairs once per row. Counting and grouped forms merge points at equal
coordinates into one weighted row when the join shuffles, so a location
shared by a large share of the rows costs one row in the join; against a
broadcast box side the points never shuffle and stay as they are.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import distance, finite, within_box
from tessera.operators.tiling import DEFAULT_TILES, BoxPlan, TileOptions, join_planned, plan_boxes

_W = "_weight"


def _check_disjoint(a: DataFrame, b: DataFrame) -> None:
    common = set(a.columns) & set(b.columns)
    if common:
        raise ValueError(f"inputs share column names {sorted(common)}; rename one side first")


def _range_plan(rects: DataFrame, opts: TileOptions) -> BoxPlan:
    return plan_boxes(rects, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", opts=opts)


def _range_pairs(points: DataFrame, plan: BoxPlan, x: str, y: str, boundary: bool, opts: TileOptions) -> DataFrame:
    _check_disjoint(points, plan.exploded)
    cond = within_box(x, y, "xmin", "ymin", "xmax", "ymax", boundary=boundary)
    return join_planned(points, plan, x=x, y=y, condition=cond, opts=opts)


def range_join(
    points: DataFrame,
    rects: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = True,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Every (rectangle row, point row) with the point inside the rectangle.

    ``rects`` carries ordered bounds ``xmin, ymin, xmax, ymax``. With
    ``boundary=False`` points on an edge do not count, so zero-width rectangles
    match nothing.
    """
    _check_disjoint(points, rects)
    return _range_pairs(points, _range_plan(rects, opts), x, y, boundary, opts)


def _circles(centres: DataFrame, cx: str, cy: str, d: float) -> DataFrame:
    pad = d * (1 + 1e-9) + 1e-12
    c = centres.filter(finite(cx) & finite(cy))
    return c.withColumns(
        {
            "_cxmin": F.col(cx) - F.lit(pad),
            "_cymin": F.col(cy) - F.lit(pad),
            "_cxmax": F.col(cx) + F.lit(pad),
            "_cymax": F.col(cy) + F.lit(pad),
        }
    )


def _circle_plan(centres: DataFrame, d: float, cx: str, cy: str, opts: TileOptions) -> BoxPlan:
    tile = opts if opts.tile_size is not None else replace(opts, tile_size=max(2 * d, opts.min_tile_size))
    return plan_boxes(_circles(centres, cx, cy, d), xmin="_cxmin", ymin="_cymin", xmax="_cxmax", ymax="_cymax", opts=tile)


def _distance_pairs(
    points: DataFrame, plan: BoxPlan, d: float, cx: str, cy: str, x: str, y: str, boundary: bool, distance_col: str, opts
) -> DataFrame:
    _check_disjoint(points, plan.exploded)
    dist = distance(cx, cy, x, y)
    cond = dist <= F.lit(float(d)) if boundary else dist < F.lit(float(d))
    pairs = join_planned(points, plan, x=x, y=y, condition=cond, opts=opts)
    return pairs.drop("_cxmin", "_cymin", "_cxmax", "_cymax").withColumn(distance_col, dist)


def _no_pairs(centres: DataFrame, points: DataFrame, distance_col: str) -> DataFrame:
    fields = centres.schema.fields + points.schema.fields + [T.StructField(distance_col, T.DoubleType())]
    return centres.sparkSession.createDataFrame([], T.StructType(fields))


def distance_join(
    centres: DataFrame,
    points: DataFrame,
    d: float,
    *,
    cx: str,
    cy: str,
    x: str,
    y: str,
    boundary: bool = True,
    distance_col: str = "distance",
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Every (centre row, point row) with Euclidean distance <= d (< d if strict).

    The centres become boxes of half-side d (padded a hair so rounding never
    loses a pair) and join the points by tile; the exact test compares the
    square root with d. A negative d matches nothing.
    """
    _check_disjoint(centres, points)
    if d < 0:
        return _no_pairs(centres, points, distance_col)
    plan = _circle_plan(centres, d, cx, cy, opts)
    return _distance_pairs(points, plan, d, cx, cy, x, y, boundary, distance_col, opts)


def weigh_locations(points: DataFrame, *, x: str = "x", y: str = "y", name: str = _W) -> DataFrame:
    """One row per distinct finite (x, y) with the number of rows there, as column ``name``.

    Partial aggregation merges repeats map-side, so a location holding a large
    share of the rows is collapsed before any shuffle.
    """
    return points.filter(finite(x) & finite(y)).groupBy(x, y).agg(F.count(F.lit(1)).alias(name))


def _weighted(points: DataFrame, plan: BoxPlan, x: str, y: str, weight: str | None = None) -> DataFrame:
    """Point rows as (x, y, weight) for counting and set forms.

    With a ``weight`` column the points have been merged before and stay as they are.

    When the box side is broadcast the points never shuffle for the join, so
    they stay one row each (weight 1) and merging would only add a shuffle.
    When both sides shuffle, rows at equal coordinates are merged first, so a
    location holding a large share of the rows is one row in the join (a
    stream is never merged: an aggregation ahead of the join would be a
    second stateful step). Adding 0.0 turns -0.0 into 0.0, as grouping by
    location does.
    """
    if weight:
        return points.select(x, y, F.col(weight).alias(_W))
    if plan.broadcast or points.isStreaming:
        pts = points.filter(finite(x) & finite(y))
        return pts.select((F.col(x) + F.lit(0.0)).alias(x), (F.col(y) + F.lit(0.0)).alias(y), F.lit(1).cast("long").alias(_W))
    return weigh_locations(points, x=x, y=y)


def _location_set(x: str, y: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))


def range_join_counts(
    points: DataFrame,
    rects: DataFrame,
    key: list[str],
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = True,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Number of (rectangle row, point row) pairs per rectangle ``key``.

    Keys with no pair are absent. Rectangle rows sharing a key each count.
    """
    plan = _range_plan(rects.select(*key, "xmin", "ymin", "xmax", "ymax"), opts)
    pairs = _range_pairs(_weighted(points, plan, x, y), plan, x, y, boundary, opts)
    return pairs.groupBy(*key).agg(F.sum(_W).alias("count"))


def range_join_sets(
    points: DataFrame,
    rects: DataFrame,
    key: list[str],
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = False,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Per rectangle key, the sorted set of distinct point locations inside it.

    ``n_points`` counts the point rows inside, repeats included. Rectangles
    without points are absent.
    """
    plan = _range_plan(rects.select(*key, "xmin", "ymin", "xmax", "ymax"), opts)
    pairs = _range_pairs(_weighted(points, plan, x, y), plan, x, y, boundary, opts)
    return pairs.groupBy(*key).agg(_location_set(x, y).alias("points"), F.sum(_W).alias("n_points"))


def distance_join_sets(
    centres: DataFrame,
    points: DataFrame,
    d: float,
    key: list[str],
    *,
    cx: str,
    cy: str,
    x: str = "x",
    y: str = "y",
    boundary: bool = False,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Per centre key, the sorted set of distinct point locations within d.

    ``n_points`` counts the point rows paired, repeats included.
    """
    located = centres.select(*key, cx, cy)
    if d < 0:
        return _no_pairs(located, points.select(x, y), "distance").groupBy(*key).agg(
            _location_set(x, y).alias("points"), F.lit(0).cast("long").alias("n_points")
        )
    plan = _circle_plan(located, d, cx, cy, opts)
    pairs = _distance_pairs(_weighted(points, plan, x, y), plan, d, cx, cy, x, y, boundary, "distance", opts)
    return pairs.groupBy(*key).agg(_location_set(x, y).alias("points"), F.sum(_W).alias("n_points"))


def distance_join_count(
    left: DataFrame,
    right: DataFrame,
    d: float,
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = True,
    weight: str | None = None,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """One row ``n``: the number of (left row, right row) pairs within d.

    The left side (the circles) is merged by location and pairs are weighted
    by the product of their counts; the right side is merged too when the
    join shuffles. Rows sharing one spot never expand into all their pairs.
    ``weight`` names the count column of sides that :func:`weigh_locations`
    has merged already.
    """
    spark = left.sparkSession
    if d < 0:
        return spark.createDataFrame([(0,)], "n long")
    merged = left if weight else weigh_locations(left, x=x, y=y)
    lw = merged.select(F.col(x).alias("_lx"), F.col(y).alias("_ly"), F.col(weight or _W).alias("_lw"))
    plan = _circle_plan(lw, d, "_lx", "_ly", opts)
    rw = _weighted(right, plan, x, y, weight).select(F.col(x).alias("_rx"), F.col(y).alias("_ry"), F.col(_W).alias("_rw"))
    pairs = _distance_pairs(rw, plan, d, "_lx", "_ly", "_rx", "_ry", boundary, "distance", opts)
    return pairs.agg(F.coalesce(F.sum(F.col("_lw") * F.col("_rw")), F.lit(0)).cast("long").alias("n"))


def range_join_count(
    points: DataFrame,
    rects: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    boundary: bool = True,
    weight: str | None = None,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """One row ``n``: the number of (rectangle row, point row) pairs.

    ``weight`` names the count column of points that :func:`weigh_locations`
    has merged already.
    """
    plan = _range_plan(rects.select("xmin", "ymin", "xmax", "ymax"), opts)
    pairs = _range_pairs(_weighted(points, plan, x, y, weight), plan, x, y, boundary, opts)
    return pairs.agg(F.coalesce(F.sum(_W), F.lit(0)).cast("long").alias("n"))
