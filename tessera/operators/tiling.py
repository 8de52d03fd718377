"""Spatial joins as tile equi-joins.

Catalyst plans a join whose condition is a spatial predicate as a nested loop
that tests every pair. Here each point gets exactly one tile key,
``(floor(x / size), floor(y / size))``, and each box (a rectangle, or the
bounding box of a circle) is copied to every tile it covers. An equi-join on
the tile key then brings every candidate pair together exactly once, and the
exact predicate runs on those candidates only. Floor of a division is
monotone, so a box always covers the tile of any point inside it.

Scale rules:

* The box side is exploded and counted once (one aggregation over the smaller
  input). When its rows and bytes are within bounds it is broadcast and the
  point side is never shuffled; otherwise both sides are shuffled on the tile
  key, and tiles that hold a large share of the points are salted so one hot
  tile is spread over several tasks.
* Boxes that would cover more than ``max_copies`` tiles go to a coarser level
  (tile size times ``coarsen``), so one huge rectangle cannot explode into
  millions of rows. Points then carry one key per level in use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import finite

_LEVEL, _TX, _TY, _SALT = "_tile_level", "_tile_x", "_tile_y", "_tile_salt"
_KEYS = [_LEVEL, _TX, _TY]


@dataclass(frozen=True)
class TileOptions:
    """Knobs of the tile join; the defaults suit city-scale data in degrees."""

    tile_size: float | None = None  # None: median box side of the box input
    min_tile_size: float = 1e-5
    broadcast_rows: int = 2_000_000  # exploded boxes sent to every executor,
    broadcast_bytes: int = 128 << 20  # and their size
    max_copies: int = 1024  # tiles one box may cover before going coarser
    coarsen: int = 32
    salt_buckets: int | None = None  # None: one for every four shuffle partitions, 16 at least
    hot_share: float | None = None  # share of sampled points that makes a tile hot; None: one partition's
    hot_sample: float = 0.01
    seed: int = 7


DEFAULT_TILES = TileOptions()


def _tile(c: Column, size: Column | float) -> Column:
    size = size if isinstance(size, Column) else F.lit(float(size))
    return F.floor(c / size).cast("long")


def choose_tile_sizes(
    boxes: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, opts: TileOptions
) -> list[float]:
    """Tile sizes from the median box side up to one that bounds the copies of the largest box.

    One aggregation over the box input; a typical box covers a handful of
    tiles of the first size.
    """
    side = F.greatest(F.col(xmax) - F.col(xmin), F.col(ymax) - F.col(ymin))
    sides = boxes.select(side.alias("s")).filter(finite("s"))
    row = sides.agg(F.percentile_approx("s", 0.5, 1000).alias("m"), F.max("s").alias("most")).first()
    median, most = row["m"], row["most"] or 0.0
    size = opts.tile_size or (1.0 if median is None else median)
    sizes = [max(float(size), opts.min_tile_size)]
    while (most / sizes[-1] + 2) ** 2 > opts.max_copies:
        sizes.append(sizes[-1] * opts.coarsen)
    return sizes


def _explode_boxes(
    boxes: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, sizes: list[float], opts
) -> DataFrame:
    """One row per (box, covered tile) at the finest level that keeps copies bounded.

    Each stage is its own projection so the generated code stays small.
    """
    ok = finite(xmin) & finite(ymin) & finite(xmax) & finite(ymax)
    ok = ok & (F.col(xmin) <= F.col(xmax)) & (F.col(ymin) <= F.col(ymax))
    b = boxes.filter(ok).withColumns({"_bw": F.col(xmax) - F.col(xmin), "_bh": F.col(ymax) - F.col(ymin)})
    # (w / s + 2) * (h / s + 2) bounds the tiles a box covers at tile size s.
    level = F.lit(len(sizes) - 1)
    for lv in reversed(range(len(sizes) - 1)):
        s = F.lit(sizes[lv])
        copies = (F.col("_bw") / s + 2) * (F.col("_bh") / s + 2)
        level = F.when(copies <= opts.max_copies, F.lit(lv)).otherwise(level)
    b = b.withColumn(_LEVEL, level).drop("_bw", "_bh")
    b = b.withColumn("_bsize", F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col(_LEVEL) + 1))
    size = F.col("_bsize")
    b = b.withColumns(
        {
            "_bx0": _tile(F.col(xmin), size),
            "_bx1": _tile(F.col(xmax), size),
            "_by0": _tile(F.col(ymin), size),
            "_by1": _tile(F.col(ymax), size),
        }
    )
    b = b.withColumn(_TX, F.explode(F.sequence(F.col("_bx0"), F.col("_bx1"))))
    b = b.withColumn(_TY, F.explode(F.sequence(F.col("_by0"), F.col("_by1"))))
    return b.drop("_bsize", "_bx0", "_bx1", "_by0", "_by1")


def _tile_points(points: DataFrame, x: str, y: str, sizes: list[float], levels: list[int]) -> DataFrame:
    p = points.filter(finite(x) & finite(y))
    if len(levels) == 1:
        p = p.withColumn(_LEVEL, F.lit(levels[0]))
    else:
        p = p.withColumn(_LEVEL, F.explode(F.array(*[F.lit(lv) for lv in levels])))
    size = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col(_LEVEL) + 1)
    return p.withColumn(_TX, _tile(F.col(x), size)).withColumn(_TY, _tile(F.col(y), size))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_tiles(points: DataFrame, opts: TileOptions) -> list[tuple[int, int, int]]:
    """Tiles holding at least ``hot_share`` of a sample of the point side.

    At most 1 / hot_share tiles can qualify, so the list has a proven bound.
    """
    share = opts.hot_share or min(0.02, 1 / _partitions(points))
    sample = points.select(*_KEYS).sample(fraction=opts.hot_sample, seed=opts.seed)
    groups = sample.groupBy(*_KEYS).count()
    total = groups.select(F.sum("count")).scalar()
    hot = groups.filter(F.col("count") >= F.lit(share) * total)
    return [tuple(r[k] for k in _KEYS) for r in hot.collect()]


def _salted_join(pts: DataFrame, exploded: DataFrame, opts: TileOptions, how: str = "inner") -> DataFrame:
    hot = _hot_tiles(pts, opts)
    if not hot:
        return pts.join(exploded, _KEYS, how)
    spark = pts.sparkSession
    schema = T.StructType([T.StructField(k, T.LongType() if k != _LEVEL else T.IntegerType()) for k in _KEYS])
    hot_df = spark.createDataFrame(hot, schema).withColumn("_tile_hot", F.lit(True))
    n = opts.salt_buckets or max(16, _partitions(pts) // 4)
    # Rows of a hot tile spread over n buckets by a hash of the whole row, so
    # the assignment is deterministic and survives task retries.
    row_hash = F.xxhash64(*[F.col(c) for c in pts.columns])
    pts = pts.join(F.broadcast(hot_df), _KEYS, "left").withColumn(
        _SALT, F.when(F.col("_tile_hot"), F.pmod(row_hash, F.lit(n))).otherwise(F.lit(0)).cast("int")
    ).drop("_tile_hot")
    exploded = exploded.join(F.broadcast(hot_df), _KEYS, "left").withColumn(
        _SALT,
        F.explode(F.when(F.col("_tile_hot"), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_tile_hot")
    return pts.join(exploded, _KEYS + [_SALT], how).drop(_SALT)


@dataclass(frozen=True)
class BoxPlan:
    """The box side of a tile join, exploded, with the join strategy chosen."""

    exploded: DataFrame
    sizes: list[float]
    levels: list[int]
    broadcast: bool


def plan_boxes(
    boxes: DataFrame, *, xmin: str, ymin: str, xmax: str, ymax: str, opts: TileOptions = DEFAULT_TILES
) -> BoxPlan:
    """Explode the boxes to their tiles and decide between broadcast and shuffle.

    The exploded rows are counted per level (one aggregation over the box
    side; a handful of rows reach the driver). Within ``broadcast_rows`` and
    ``broadcast_bytes`` the exploded side is broadcast.
    """
    sizes = choose_tile_sizes(boxes, xmin, ymin, xmax, ymax, opts)
    exploded = _explode_boxes(boxes, xmin, ymin, xmax, ymax, sizes, opts)
    held = exploded.groupBy(_LEVEL).agg(F.count("*").alias("n"), F.sum(_row_bytes(exploded)).alias("bytes")).collect()
    rows, size = sum(r["n"] for r in held), sum(r["bytes"] for r in held)
    levels = sorted(r[_LEVEL] for r in held) or [0]
    return BoxPlan(exploded, sizes, levels, rows <= opts.broadcast_rows and size <= opts.broadcast_bytes)


def _row_bytes(df: DataFrame) -> Column:
    """Size of a row: eight bytes a column, and the text of those without a fixed size."""
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    wide = [F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)) for f in df.schema if not isinstance(f.dataType, fixed)]
    return reduce(add, wide, F.lit(8 * len(df.columns))).cast("long")


def join_planned(
    points: DataFrame, plan: BoxPlan, *, x: str, y: str, condition: Column, opts: TileOptions = DEFAULT_TILES
) -> DataFrame:
    """Join ``points`` with a planned box side by tile, then apply ``condition``."""
    pts = _tile_points(points, x, y, plan.sizes, plan.levels)
    if plan.broadcast:
        joined = pts.join(F.broadcast(plan.exploded), _KEYS)
    elif pts.isStreaming:
        # A stream can't be sampled ahead of time, so every tile is spread over
        # a few tasks, with a copy of its boxes for each.
        n = max(2, _partitions(pts) // 8)
        pts = pts.withColumn(_SALT, F.pmod(F.xxhash64(*pts.columns), F.lit(n)).cast("int"))
        copies = plan.exploded.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        joined = pts.join(copies, [*_KEYS, _SALT]).drop(_SALT)
    else:
        joined = _salted_join(pts, plan.exploded, opts)
    return joined.filter(condition).drop(*_KEYS)


def box_join(
    points: DataFrame,
    boxes: DataFrame,
    *,
    x: str,
    y: str,
    xmin: str,
    ymin: str,
    xmax: str,
    ymax: str,
    condition: Column,
    opts: TileOptions = DEFAULT_TILES,
) -> DataFrame:
    """Inner join of points with the boxes that may hold them, then ``condition``.

    ``points`` and ``boxes`` must have disjoint column names. The result has the
    columns of both inputs. Points with a null or non-finite coordinate and
    boxes with a non-finite or inverted bound never match. A point inside
    several boxes pairs with each; repeated rows pair separately.
    """
    plan = plan_boxes(boxes, xmin=xmin, ymin=ymin, xmax=xmax, ymax=ymax, opts=opts)
    return join_planned(points, plan, x=x, y=y, condition=condition, opts=opts)


def join_by_tile(
    points: DataFrame, tiles: DataFrame, *, tx: Column, ty: Column, how: str = "inner", opts: TileOptions = DEFAULT_TILES
) -> DataFrame:
    """Join each point with the one row of ``tiles`` (tx, ty, payload) for its tile.

    ``tx`` and ``ty`` give the tile of a point. ``tiles`` should be a stored
    table: its size is measured first. Small enough, it is broadcast; otherwise
    both sides are shuffled by tile, and tiles with very many points are salted.
    With ``how="left"`` points without a tile row stay.
    """
    keyed = tiles.withColumn(_LEVEL, F.lit(0)).withColumnsRenamed({"tx": _TX, "ty": _TY})
    held = keyed.agg(F.count("*").alias("n"), F.coalesce(F.sum(_row_bytes(keyed)), F.lit(0)).alias("bytes")).first()
    pts = points.withColumns({_LEVEL: F.lit(0), _TX: tx, _TY: ty})
    small = held["n"] <= opts.broadcast_rows and held["bytes"] <= opts.broadcast_bytes
    joined = pts.join(F.broadcast(keyed), _KEYS, how) if small else _salted_join(pts, keyed, opts, how)
    return joined.drop(*_KEYS)


def tile_lists(boxes: DataFrame, *, opts: TileOptions = DEFAULT_TILES) -> list[tuple[float, DataFrame]]:
    """For each tile size in use, (tx, ty, boxes): every box that meets a tile, as one array of rows.

    ``boxes`` has ordered bounds xmin, ymin, xmax, ymax. A box is listed at one size only.
    """
    plan = plan_boxes(boxes, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", opts=opts)
    rows = plan.exploded.groupBy(*_KEYS).agg(F.collect_list(F.struct(*boxes.columns)).alias("boxes")).checkpoint()
    at = rows.withColumnsRenamed({_TX: "tx", _TY: "ty"})
    return [(plan.sizes[level], at.filter(F.col(_LEVEL) == level).drop(_LEVEL)) for level in plan.levels]


def tile_of(c: str, size: float) -> Column:
    """The tile number of a coordinate, null where it isn't finite."""
    return F.when(finite(c), _tile(F.col(c), size))


def overlapping_pairs(boxes: DataFrame, key: str, *, opts: TileOptions = DEFAULT_TILES) -> DataFrame:
    """Every two boxes that share a point, once: key_a < key_b, and the bounds of what they share.

    ``boxes`` has a unique ``key`` and ordered bounds xmin, ymin, xmax, ymax. A
    box is listed at the tile size that suits it and at all larger ones, so two
    boxes of any sizes meet at the larger one's. Of the tiles that both cover,
    only the one with the lower corner of the shared part counts the pair.
    """
    bounds = {"xmin": "xmin", "ymin": "ymin", "xmax": "xmax", "ymax": "ymax"}
    sizes = choose_tile_sizes(boxes, *bounds, opts)
    own = plan_boxes(boxes, **bounds, opts=opts).exploded.select(key, F.col(_LEVEL).alias("own")).distinct()
    placed = boxes.select(key, *bounds).join(own, key)
    size = F.array(*map(F.lit, sizes))[F.col(_LEVEL)]
    listed = placed.select("*", F.explode(F.sequence("own", F.lit(len(sizes) - 1))).alias(_LEVEL))
    listed = listed.select("*", F.explode(F.sequence(_tile(F.col("xmin"), size), _tile(F.col("xmax"), size))).alias(_TX))
    listed = listed.select("*", F.explode(F.sequence(_tile(F.col("ymin"), size), _tile(F.col("ymax"), size))).alias(_TY)).checkpoint()
    a, b = (listed.select(*_KEYS, *[F.col(c).alias(f"{side}_{c}") for c in (key, "own", *bounds)]) for side in "ab")
    shared = [F.greatest(f"a_{c}", f"b_{c}").alias(c) for c in ("xmin", "ymin")] + [F.least(f"a_{c}", f"b_{c}").alias(c) for c in ("xmax", "ymax")]
    met = a.join(b, _KEYS).filter((F.col(f"a_{key}") < F.col(f"b_{key}")) & (F.col(_LEVEL) == F.greatest("a_own", "b_own")))
    met = met.select(F.col(f"a_{key}").alias(f"{key}_a"), F.col(f"b_{key}").alias(f"{key}_b"), *shared, *_KEYS)
    here = (_tile(F.col("xmin"), size) == F.col(_TX)) & (_tile(F.col("ymin"), size) == F.col(_TY))
    return met.filter((F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax")) & here).drop(*_KEYS)
