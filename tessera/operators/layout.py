"""Storage layouts that let queries skip data, and population-balanced tiles.

``cluster_points`` writes a point table partitioned by location tile plus a
per-tile summary (count and bounding box). Range and nearest-neighbour
queries then turn the query shape into literal tile bounds, which Spark
applies as partition filters, so tiles that cannot hold an answer are never
listed or read.

``balanced_tiles`` cuts the plane into nx x ny tiles of about equal
population from a histogram, so a skewed point set can be split into even
work units; ``assign_to_tiles`` copies each rectangle to every tile it meets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cells import cell_index
from tessera.functions.geometry import finite, within_box
from tessera.operators.filters import Window, range_query
from tessera.operators.nearest import knn
from tessera.operators.tiling import DEFAULT_TILES, TileOptions, box_join

POINTS_DIR, TILES_DIR = "points", "tiles"
# Tiles per side of one storage block: the table is partitioned by block and
# sorted by tile within it, so there is one folder per 16 x 16 tiles.
BLOCK_TILES = 16


def _tile_cols(x: str, y: str, size: float) -> dict[str, Column]:
    ok = finite(x) & finite(y)
    return {"tx": F.when(ok, cell_index(x, size)), "ty": F.when(ok, cell_index(y, size))}


def _block_cols() -> dict[str, Column]:
    return {
        "bx": F.floor(F.col("tx") / F.lit(BLOCK_TILES)).cast("int"),
        "by": F.floor(F.col("ty") / F.lit(BLOCK_TILES)).cast("int"),
    }


def cluster_points(points: DataFrame, path: str, *, tile_size: float = 0.01, x: str = "x", y: str = "y") -> DataFrame:
    """Write ``points`` clustered by tile under ``path`` and return the tile summary.

    Every input row is stored exactly once with its tile (tx, ty). Rows are
    partitioned by block of 16 x 16 tiles (bx, by) and sorted by tile inside
    each file, so a query prunes whole blocks by folder and single tiles by
    Parquet row-group statistics; rows without finite coordinates go to the
    null partition. The REBALANCE hint lets adaptive execution split a
    crowded block over several files and merge sparse ones, so one hot tile
    does not become one huge task. The summary (tx, ty, n, xmin, ymin, xmax,
    ymax) is written beside the points and read back from the stored table.
    """
    spark = points.sparkSession
    tiled = points.withColumns(_tile_cols(x, y, tile_size)).withColumns(_block_cols())
    (
        tiled.hint("rebalance", "bx", "by")
        .sortWithinPartitions("bx", "by", "tx", "ty", x, y)
        .write.mode("overwrite")
        .partitionBy("bx", "by")
        .parquet(f"{path}/{POINTS_DIR}")
    )
    stored = spark.read.parquet(f"{path}/{POINTS_DIR}")
    summary = (
        stored.filter(F.col("tx").isNotNull() & finite(x) & finite(y))
        .groupBy("tx", "ty")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(x).alias("xmin"),
            F.min(y).alias("ymin"),
            F.max(x).alias("xmax"),
            F.max(y).alias("ymax"),
        )
        .withColumn("tile_size", F.lit(float(tile_size)))
    )
    summary.write.mode("overwrite").parquet(f"{path}/{TILES_DIR}")
    return read_tile_summary(spark, path)


def read_tile_summary(spark: SparkSession, path: str) -> DataFrame:
    """The per-tile summary of a table written by :func:`cluster_points`."""
    t = spark.read.parquet(f"{path}/{TILES_DIR}")
    return t.select(
        F.col("tx").cast("int"), F.col("ty").cast("int"), F.col("n").cast("long"), "xmin", "ymin", "xmax", "ymax"
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The points of a table written by :func:`cluster_points`, with their tile columns."""
    return spark.read.parquet(f"{path}/{POINTS_DIR}")


def _tile_size(spark: SparkSession, path: str) -> float | None:
    row = spark.read.parquet(f"{path}/{TILES_DIR}").select("tile_size").limit(1).first()
    return None if row is None else float(row[0])


def _tile_range(lo: float, hi: float, size: float) -> tuple[int, int]:
    return math.floor(lo / size) - 1, math.floor(hi / size) + 1


def _in_tiles(tx: tuple[int, int], ty: tuple[int, int]) -> Column:
    # Block bounds prune folders; tile bounds skip row groups. The null
    # partition holds rows whose tile index does not exist; it is read too,
    # so an answer can never be missed.
    blocks = F.col("bx").between(tx[0] // BLOCK_TILES, tx[1] // BLOCK_TILES) & F.col("by").between(
        ty[0] // BLOCK_TILES, ty[1] // BLOCK_TILES
    )
    missing = F.col("bx").isNull() | F.col("by").isNull()
    # Conditions on partition columns and on stored columns apart, so that the latter reach Parquet.
    tiles = [F.col(c).between(*bounds) | F.col(c).isNull() for c, bounds in (("tx", tx), ("ty", ty))]
    return (blocks | missing) & tiles[0] & tiles[1]


def range_query_clustered(
    spark: SparkSession, path: str, window: Window, *, x: str = "x", y: str = "y", boundary: bool = True
) -> DataFrame:
    """Range query over a clustered table, reading only tiles that meet the window.

    The tile bounds are literals on the partition columns, so the scan lists
    only matching partitions; the exact test then runs as in
    :func:`range_query`. Results equal the unclustered query for any tile size.
    """
    stored = spark.read.parquet(f"{path}/{POINTS_DIR}")
    size = _tile_size(spark, path)
    if size is not None:
        xmin, ymin, xmax, ymax = window.bounds
        stored = stored.filter(_in_tiles(_tile_range(xmin, xmax, size), _tile_range(ymin, ymax, size)))
    return range_query(stored.drop("tx", "ty", "bx", "by"), window, x=x, y=y, boundary=boundary)


def knn_clustered(
    spark: SparkSession, path: str, qx: float, qy: float, k: int, *, key: str, x: str = "x", y: str = "y"
) -> DataFrame:
    """k nearest neighbours over a clustered table, skipping tiles beyond a bound.

    The summary gives each tile's farthest possible distance (to the far
    corner of its bounding box). Taking tiles in that order until they hold k
    points gives a radius R that contains at least k points, so the k-th
    neighbour lies within R. Only tiles within R of the query are read, and
    the exact kNN runs on them. Fetching R reads at most k summary rows.
    """
    tiles = spark.read.parquet(f"{path}/{TILES_DIR}")
    dx = F.greatest(F.abs(F.lit(qx) - F.col("xmin")), F.abs(F.lit(qx) - F.col("xmax")))
    dy = F.greatest(F.abs(F.lit(qy) - F.col("ymin")), F.abs(F.lit(qy) - F.col("ymax")))
    nearest_tiles = tiles.select(F.sqrt(dx * dx + dy * dy).alias("far"), "n").orderBy("far").limit(k).collect()
    radius, held = None, 0
    for row in nearest_tiles:
        held += row["n"]
        if held >= k:
            radius = row["far"]
            break
    stored = spark.read.parquet(f"{path}/{POINTS_DIR}")
    size = _tile_size(spark, path)
    if radius is not None and size is not None:
        r = radius * (1 + 1e-9) + 1e-12
        stored = stored.filter(_in_tiles(_tile_range(qx - r, qx + r, size), _tile_range(qy - r, qy + r, size)))
    return knn(stored.drop("tx", "ty", "bx", "by"), qx, qy, k, key=key, x=x, y=y)


def by_day_and_tile(trips: DataFrame, *, tile_size: float = 0.05, ts: str = "pickup_ts") -> DataFrame:
    """Trips with day, tx and ty, dealt out and sorted by these, ready to be stored by day."""
    tiled = trips.withColumn("day", F.to_date(F.col(ts))).withColumns(_tile_cols("x", "y", tile_size))
    return tiled.repartitionByRange("day", "tx", "ty").sortWithinPartitions("day", "tx", "ty")


def cluster_trips(trips: DataFrame, path: str, *, tile_size: float = 0.05, ts: str = "pickup_ts") -> DataFrame:
    """Write parsed trips clustered by pickup day and location tile; return daily tile counts.

    The table is partitioned by day and dealt out by ranges of day and tile, so a
    task writes few days. It is sorted by tile within each file, so
    Parquet statistics skip row groups of other tiles. A rerun replaces it.
    The summary (day, tx, ty, n) is computed from the stored table.
    """
    spark = trips.sparkSession
    by_day_and_tile(trips, tile_size=tile_size, ts=ts).write.mode("overwrite").partitionBy("day").parquet(f"{path}/{POINTS_DIR}")
    stored = spark.read.parquet(f"{path}/{POINTS_DIR}")
    summary = stored.groupBy("day", "tx", "ty").agg(F.count(F.lit(1)).alias("n"))
    summary.write.mode("overwrite").parquet(f"{path}/{TILES_DIR}")
    out = spark.read.parquet(f"{path}/{TILES_DIR}")
    return out.select(F.col("day").cast("date"), F.col("tx").cast("int"), F.col("ty").cast("int"), F.col("n").cast("long"))


# Balanced tiles -------------------------------------------------------------------


@dataclass(frozen=True)
class Tiles:
    """nx strips of ny rows: cut bins per strip, bin size, and per-tile bounds."""

    bin_size: float
    x_cuts: list[int]  # nx - 1 bin numbers; strip i holds bins in (cut[i-1], cut[i]]
    y_cuts: list[list[int]]  # per strip, ny - 1 bin numbers

    @property
    def nx(self) -> int:
        return len(self.x_cuts) + 1

    @property
    def ny(self) -> int:
        return len(self.y_cuts[0]) + 1 if self.y_cuts else 1

    def bounds(self) -> list[tuple[int, float | None, float | None, float | None, float | None]]:
        """(tile_id, x_lo, x_hi, y_lo, y_hi) in degrees; None where unbounded."""

        def edge(cut):
            return (cut + 1) * self.bin_size

        out = []
        for s in range(self.nx):
            x_lo = edge(self.x_cuts[s - 1]) if s > 0 else None
            x_hi = edge(self.x_cuts[s]) if s < self.nx - 1 else None
            for r in range(self.ny):
                cuts = self.y_cuts[s]
                y_lo = edge(cuts[r - 1]) if r > 0 else None
                y_hi = edge(cuts[r]) if r < self.ny - 1 else None
                out.append((self.ny * s + r, x_lo, x_hi, y_lo, y_hi))
        return out


def _bin(c: str, size: float) -> Column:
    """The k with k * size <= value < (k + 1) * size, in doubles as the tile bounds state them.

    The quotient alone can be one off for a value on a bound.
    """
    v, s = F.col(c), F.lit(float(size))
    k = F.floor(v / s).cast("long")
    return k - (k * s > v).cast("long") + ((k + 1) * s <= v).cast("long")


# Bins per block of the running counts over a histogram.
CUM_BLOCK = 1024


def _cut_bins(hist: DataFrame, group: str | None, parts: int) -> DataFrame:
    """For i = 1..parts-1, the smallest bin whose running count reaches i/parts of its group.

    Running counts are summed within blocks of ``CUM_BLOCK`` bins (one window
    partition per block) and shifted by the totals of the blocks before, a
    table ``CUM_BLOCK`` times smaller than the histogram, so no task holds a
    whole histogram.
    """
    part = [group] if group else []
    h = hist.withColumn("_blk", F.floor(F.col("b") / F.lit(CUM_BLOCK)))
    blocks = h.groupBy(*part, "_blk").agg(F.sum("c").alias("_bc"))
    earlier = W.partitionBy(*part).orderBy("_blk").rowsBetween(W.unboundedPreceding, -1)
    offsets = blocks.select(
        *part,
        "_blk",
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bc").over(W.partitionBy(*part)).alias("tot"),
    )
    within = W.partitionBy(*part, "_blk").orderBy("b").rowsBetween(W.unboundedPreceding, 0)
    ranked = h.join(offsets, [*part, "_blk"]).select(
        *part, "b", (F.col("_off") + F.sum("c").over(within)).alias("cum"), "tot"
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(parts - 1))).alias("i")
    reach = ranked.select(*part, "b", "cum", "tot", steps).filter(F.col("cum") * parts >= F.col("i") * F.col("tot"))
    return reach.groupBy(*part, "i").agg(F.min("b").alias("cut"))


def _strip_of(bins: Column, cuts: list[int]) -> Column:
    expr = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(bins <= F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return expr


def compute_tiles(points: DataFrame, *, nx: int = 4, ny: int = 4, bin_size: float = 0.001, x: str = "x", y: str = "y") -> Tiles:
    """Cut bins of population-balanced tiles from a histogram of ``points``.

    x is cut into nx strips by running count over bins of ``bin_size``; each
    strip is cut into ny rows the same way over its own points. Histograms
    have one row per occupied bin, and only the (nx - 1) * (ny + 1) cut
    numbers reach the driver. Without points to count, the cuts are at 0, so
    the tiles cover the plane without overlap all the same.
    """
    pts = points.filter(finite(x) & finite(y)).select(_bin(x, bin_size).alias("bx"), _bin(y, bin_size).alias("by"))
    xh = pts.groupBy(F.col("bx").alias("b")).agg(F.count(F.lit(1)).alias("c"))
    got = {r["i"]: r["cut"] for r in _cut_bins(xh, None, nx).collect()}
    x_cuts = [got.get(i, -1) for i in range(1, nx)]
    strips = pts.select(_strip_of(F.col("bx"), x_cuts).alias("strip"), "by")
    yh = strips.groupBy("strip", F.col("by").alias("b")).agg(F.count(F.lit(1)).alias("c"))
    ygot = {(r["strip"], r["i"]): r["cut"] for r in _cut_bins(yh, "strip", ny).collect()}
    y_cuts = [[ygot.get((s, i), -1) for i in range(1, ny)] for s in range(nx)]
    return Tiles(bin_size, x_cuts, y_cuts)


def tile_id_by_bins(tiles: Tiles, x: str = "x", y: str = "y") -> Column:
    """Tile of a point by its bins, as the cuts define the strips and rows."""
    strip = _strip_of(_bin(x, tiles.bin_size), tiles.x_cuts)
    by = _bin(y, tiles.bin_size)
    row = F.lit(0)
    for s in reversed(range(tiles.nx)):
        row = F.when(strip == s, _strip_of(by, tiles.y_cuts[s])).otherwise(row)
    return (strip * tiles.ny + row).cast("int")


def tiles_frame(spark: SparkSession, tiles: Tiles) -> DataFrame:
    """The tile bounds as a DataFrame of nx * ny rows."""
    schema = T.StructType(
        [T.StructField("tile_id", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in ("x_lo", "x_hi", "y_lo", "y_hi")]
    )
    return spark.createDataFrame(tiles.bounds(), schema)


def tile_counts(points: DataFrame, tiles: Tiles, *, x: str = "x", y: str = "y") -> DataFrame:
    """(tile_id, x_lo, x_hi, y_lo, y_hi, n): exact population of every tile, empty ones included."""
    spark = points.sparkSession
    counts = (
        points.filter(finite(x) & finite(y))
        .select(tile_id_by_bins(tiles, x, y).alias("tile_id"))
        .groupBy("tile_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = tiles_frame(spark, tiles)
    return frame.join(F.broadcast(counts), "tile_id", "left").select(
        "tile_id", "x_lo", "x_hi", "y_lo", "y_hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def balanced_tiles(points: DataFrame, *, nx: int = 4, ny: int = 4, bin_size: float = 0.001, x: str = "x", y: str = "y") -> DataFrame:
    """nx x ny tiles of about equal population, with exact counts."""
    return tile_counts(points, compute_tiles(points, nx=nx, ny=ny, bin_size=bin_size, x=x, y=y), x=x, y=y)


def balanced_tiles_sampled(
    points: DataFrame,
    *,
    nx: int = 4,
    ny: int = 4,
    bin_size: float = 0.001,
    sample_rows: int = 50_000,
    seed: int = 11,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Balanced tiles cut from a sample of about ``sample_rows`` points; counts are exact.

    The balance depends on the size of the sample, not on its share of the
    points, so only the sample is histogrammed however many there are. The
    tiles cover the plane without overlap, and n counts every point.
    """
    fraction = min(1.0, sample_rows / max(1, points.count()))
    tiles = compute_tiles(points.sample(fraction=fraction, seed=seed), nx=nx, ny=ny, bin_size=bin_size, x=x, y=y)
    return tile_counts(points, tiles, x=x, y=y)


def _overlaps(bounds, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    _, x_lo, x_hi, y_lo, y_hi = bounds
    cond = F.lit(True)
    if x_hi is not None:
        cond = cond & (xmin < F.lit(x_hi))
    if x_lo is not None:
        cond = cond & (xmax >= F.lit(x_lo))
    if y_hi is not None:
        cond = cond & (ymin < F.lit(y_hi))
    if y_lo is not None:
        cond = cond & (ymax >= F.lit(y_lo))
    return cond


def assign_to_tiles(rects: DataFrame, tiles: Tiles, *, keep: list[str] | None = None) -> DataFrame:
    """One row per (rectangle, tile) where the closed rectangle meets the half-open tile.

    Each rectangle is tested against the nx * ny tile bounds as literals and
    exploded into the tiles it meets, so no join is needed.
    """
    keep = keep or ["zone_id"]
    xmin, ymin, xmax, ymax = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    hits = F.array_compact(F.array(*[F.when(_overlaps(b, xmin, ymin, xmax, ymax), F.lit(b[0])) for b in tiles.bounds()]))
    return rects.select(*keep, F.explode(hits).alias("tile_id"))


def point_tile_by_bounds(tiles: Tiles, x: str = "x", y: str = "y") -> Column:
    """Tile of a point by the half-open degree bounds, consistent with :func:`assign_to_tiles`."""
    expr = F.lit(None).cast("int")
    for tile_id, x_lo, x_hi, y_lo, y_hi in reversed(tiles.bounds()):
        cond = F.lit(True)
        if x_lo is not None:
            cond = cond & (F.col(x) >= F.lit(x_lo))
        if x_hi is not None:
            cond = cond & (F.col(x) < F.lit(x_hi))
        if y_lo is not None:
            cond = cond & (F.col(y) >= F.lit(y_lo))
        if y_hi is not None:
            cond = cond & (F.col(y) < F.lit(y_hi))
        expr = F.when(cond, F.lit(tile_id)).otherwise(expr)
    return expr


def range_join_by_tiles(
    points: DataFrame, rects: DataFrame, tiles: Tiles, *, boundary: bool = True, opts: TileOptions = DEFAULT_TILES
) -> DataFrame:
    """Range join within balanced tiles: each point meets the rectangles of its own tile.

    Rectangles are copied to every tile they meet and a point belongs to one
    tile, so every pair is found exactly once. Inside a tile the candidates
    come from the same fine-tile equi-join as ``joins.range_join`` (the equal
    balanced tile becomes one more join key), so a tile never compares all
    of its points with all of its rectangles.
    """
    keyed_pts = points.filter(finite("x") & finite("y")).withColumn("_point_tile", point_tile_by_bounds(tiles))
    keyed_rects = assign_to_tiles(rects, tiles, keep=rects.columns).withColumnRenamed("tile_id", "_rect_tile")
    cond = within_box("x", "y", "xmin", "ymin", "xmax", "ymax", boundary=boundary) & (
        F.col("_point_tile") == F.col("_rect_tile")
    )
    pairs = box_join(
        keyed_pts, keyed_rects, x="x", y="y", xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", condition=cond, opts=opts
    )
    return pairs.drop("_point_tile", "_rect_tile")
