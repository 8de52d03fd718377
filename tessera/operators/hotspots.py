"""Space-time hot spots: cells, neighbourhood sums and Getis-Ord Gi*.

Events fall into cells of a :class:`GridSpec`. Only occupied cells are ever
materialised, and their number is bounded by the extent whatever the number
of events, so every step after the first aggregation works on a small table.

Gi* for an occupied cell, with N the cells of the extent, n the events per
cell, S the sum of n over the cell's 3x3x3 block and W the block's size, both
clipped to the extent::

    mean = sum(n) / N,   sd = sqrt(sum(n*n) / N - mean^2)
    standard:  z = (S - mean*W) / (sd * sqrt((N*W - W^2) / (N - 1)))
    compat:    z = (S - mean*W) / (sd * sqrt((N*W - W^2) / N - 1))

The compat form is the denominator some published outputs use; it scores
cells on the faces of the extent higher than the standard statistic does.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, GridSpec, cell_index, in_extent, time_index
from tessera.operators import components
from tessera.operators.graph import component_labels
from tessera.operators.ranking import top_k

CELL = ["cx", "cy", "cz"]

_OFFSETS = list(product((-1, 0, 1), repeat=3))


def assign_cells(
    events: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    *,
    ts: str = "pickup_ts",
    x: str = "x",
    y: str = "y",
    keep: list[str] | None = None,
) -> DataFrame:
    """Each event with its cell (cx, cy, cz); events outside the extent stay."""
    keep = ["trip_id"] if keep is None else keep
    return events.select(
        *keep,
        cell_index(x, grid.step).alias("cx"),
        cell_index(y, grid.step).alias("cy"),
        time_index(ts, grid.time_unit).alias("cz"),
    )


def clip_to_extent(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Events whose cell lies inside the extent, bounds inclusive."""
    return cells.filter(in_extent("cx", "cy", "cz", grid))


def cell_counts(events: DataFrame, grid: GridSpec = DEFAULT_GRID, *, ts: str = "pickup_ts") -> DataFrame:
    """(cx, cy, cz, n) for every occupied cell of the extent.

    One aggregation with map-side partial counts, so a cell holding a large
    share of the events is reduced inside each task before the shuffle.
    """
    cells = clip_to_extent(assign_cells(events, grid, ts=ts, keep=[]), grid)
    return cells.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"))


def grid_moments(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row: cells, total, sum_sq, mean and sd over every cell of the extent.

    Empty cells count as zeros, which is why mean and sd divide by the number
    of cells in the extent rather than using avg or stddev_pop. No row when no
    event falls inside the extent.
    """
    n_cells = grid.cells
    agg = counts.agg(
        F.count(F.lit(1)).alias("_occupied"),
        F.sum("n").cast("long").alias("total"),
        F.try_sum(F.try_multiply(F.col("n"), F.col("n"))).alias("sum_sq"),
        F.sum(F.col("n").cast("double") * F.col("n").cast("double")).alias("_sum_sq_d"),
    ).filter(F.col("_occupied") > 0)
    mean = F.col("total").cast("double") / F.lit(float(n_cells))
    var = F.col("_sum_sq_d") / F.lit(float(n_cells)) - mean * mean
    return agg.select(
        F.lit(n_cells).cast("long").alias("cells"),
        "total",
        "sum_sq",
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
    )


def _axis_width(c: Column, lo: int, hi: int) -> Column:
    return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1


def neighbourhood_sums(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(cx, cy, cz, n, s, w) for each occupied cell.

    Every occupied cell sends its count to the 27 cells of its block that lie
    inside the extent; one aggregation per target cell then gives s, and the
    cell's own contribution tells occupied targets apart. w, the block size
    with empty cells counted, follows from the cell's position alone.
    """
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS])
    sent = counts.select(F.explode(offsets).alias("o"), *CELL, "n").select(
        (F.col("cx") + F.col("o.dx")).alias("tx"),
        (F.col("cy") + F.col("o.dy")).alias("ty"),
        (F.col("cz") + F.col("o.dz")).alias("tz"),
        "n",
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("own"),
    )
    sent = sent.filter(in_extent("tx", "ty", "tz", grid))
    sums = sent.groupBy("tx", "ty", "tz").agg(
        F.sum("n").cast("long").alias("s"),
        F.max(F.when(F.col("own"), F.col("n"))).alias("own_n"),
    )
    w = (
        _axis_width(F.col("tx"), grid.x_lo, grid.x_hi)
        * _axis_width(F.col("ty"), grid.y_lo, grid.y_hi)
        * _axis_width(F.col("tz"), grid.t_lo, grid.t_hi)
    )
    return sums.filter(F.col("own_n").isNotNull()).select(
        F.col("tx").alias("cx"),
        F.col("ty").alias("cy"),
        F.col("tz").alias("cz"),
        F.col("own_n").cast("long").alias("n"),
        "s",
        w.cast("int").alias("w"),
    )


def _spread(w: Column, grid: GridSpec) -> Column:
    """What the standard deviation is multiplied with for blocks of w cells, squared."""
    big_n = F.lit(float(grid.cells))
    return F.try_divide(big_n * w - w * w, big_n - F.lit(1.0))


def gi_star(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, *, variant: str = "standard") -> DataFrame:
    """(cx, cy, cz, z_score) for every occupied cell; null where undefined.

    The counts feed both the grid moments and the neighbourhood sums, so they
    are checkpointed first: the events are read and parsed once, and both
    branches read the small table of occupied cells, whose size the extent
    bounds. mean and sd then enter as scalar subqueries over that table, so
    no join, cross join or collect is needed.
    """
    if variant not in ("standard", "compat"):
        raise ValueError(f"variant must be 'standard' or 'compat', not {variant!r}")
    counts = counts.checkpoint()
    moments = grid_moments(counts, grid)
    mean = moments.select("mean").scalar()
    sd = moments.select("sd").scalar()
    big_n = F.lit(float(grid.cells))
    nb = neighbourhood_sums(counts, grid)
    w = F.col("w").cast("double")
    s = F.col("s").cast("double")
    if variant == "standard":
        inner = _spread(w, grid)
    else:
        inner = F.try_divide(big_n * w - w * w, big_n) - F.lit(1.0)
    denom = sd * F.sqrt(inner)
    z = F.when((inner > 0) & (sd > 0), F.try_divide(s - mean * w, denom))
    return nb.select(*CELL, z.alias("z_score"))


def emerging_cells(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, *, threshold: float = 1.96) -> DataFrame:
    """(cx, cy, hot_days, trend, trend_z): how the Gi* score of each location changes over time.

    One row per location (cx, cy) with any event. It has a score for every step
    of the time axis, those without events included. ``hot_days`` counts scores
    of at least ``threshold``. ``trend`` is the number of pairs of steps whose
    score rises less those whose score falls (Mann-Kendall), and ``trend_z`` its
    size against chance, corrected for steps with equal scores. No rows when
    all cells hold the same number of events.

    Only the sums around occupied cells are computed; the steps between them
    are filled in per location, whose number the extent bounds.
    """
    counts = counts.checkpoint()
    moments = grid_moments(counts, grid)
    mean, sd = moments.select("mean").scalar(), moments.select("sd").scalar()
    offsets = F.inline(F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(o, ("dx", "dy", "dz"))]) for o in _OFFSETS]))
    sent = counts.select(*CELL, "n", offsets)
    sent = sent.select(*[(F.col(c) + F.col(f"d{c[1]}")).alias(c) for c in CELL], "n", ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("own"))
    sums = sent.filter(in_extent(*CELL, grid)).groupBy(*CELL).agg(F.sum("n").alias("s"), F.max("own").alias("own"))
    held = F.map_from_entries(F.collect_list(F.struct("cz", "s")))
    places = sums.groupBy("cx", "cy").agg(held.alias("held"), F.max("own").alias("own")).filter("own")
    flat = (_axis_width(F.col("cx"), grid.x_lo, grid.x_hi) * _axis_width(F.col("cy"), grid.y_lo, grid.y_hi)).alias("flat")

    def score(t: Column) -> Column:
        w = (F.col("flat") * _axis_width(t, grid.t_lo, grid.t_hi)).cast("double")
        return (F.coalesce(F.try_element_at("held", t), F.lit(0)).cast("double") - F.col("mean") * w) / (F.col("sd") * F.sqrt(_spread(w, grid)))

    steps = F.sequence(F.lit(grid.t_lo), F.lit(grid.t_hi))
    places = places.select("cx", "cy", "held", flat, mean.alias("mean"), sd.alias("sd")).filter("sd > 0")
    scored = places.select("cx", "cy", F.transform(steps, score).alias("z"))
    n = grid.t_hi - grid.t_lo + 1
    # Sums over pairs of steps; a group of t equal scores adds (t - 1)(2t + 5) for each of its t members.
    scored = scored.select(
        "cx",
        "cy",
        F.size(F.filter("z", lambda v: v >= threshold)).alias("hot_days"),
        F.expr("aggregate(sequence(1, size(z)), 0, (sum, i) -> sum + aggregate(slice(z, i, size(z)), 0, (more, b) -> more + int(sign(b - z[i - 1]))))").alias("trend"),
        F.expr("aggregate(z, 0L, (sum, a) -> sum + (size(filter(z, b -> b = a)) - 1L) * (2 * size(filter(z, b -> b = a)) + 5))").alias("ties"),
    )
    chance = F.sqrt((F.lit(n * (n - 1) * (2 * n + 5)) - F.col("ties")) / F.lit(18.0))
    trend_z = F.when(F.col("trend") == 0, 0.0).otherwise((F.col("trend") - F.sign("trend")) / chance)
    return scored.select("cx", "cy", "hot_days", "trend", trend_z.alias("trend_z"))


def hot_cells(scores: DataFrame, k: int = 50, *, with_score: bool = False) -> DataFrame:
    """The k highest-scoring cells: rank, cx, cy, cz (and z_score).

    Ordered by score descending with nulls last, ties by cx, cy, cz.
    """
    order = [F.col("z_score").desc_nulls_last(), F.col("cx").asc(), F.col("cy").asc(), F.col("cz").asc()]
    ranked = top_k(scores, order, k)
    cols = [F.col("rank").cast("int"), *CELL] + (["z_score"] if with_score else [])
    return ranked.select(*cols)


_FORWARD = components.FORWARD


def _label(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}lx").alias("lx"), F.col(f"{prefix}ly").alias("ly"), F.col(f"{prefix}lz").alias("lz"))


def hot_cell_regions(scores: DataFrame, *, threshold: float = 1.96, block: int = 32) -> DataFrame:
    """Connected regions of cells scoring at least ``threshold``.

    Cells are adjacent when they differ by at most one on every axis. A region
    is named by its smallest cell in (cx, cy, cz) order.

    The extent is cut into blocks of ``block`` cells per axis. Inside each
    block a union-find (one ``applyInPandas`` group, at most block^3 cells)
    labels the local components. Components that touch across a block face
    form a much smaller graph, whose labels are merged by repeated min-label
    exchange with pointer jumping; the rounds needed grow with a region's
    extent in blocks, not in cells. Lineage is cut every round by
    checkpoint() into the session's checkpoint folder.
    """
    hot = scores.filter(F.col("z_score") >= F.lit(threshold)).select(*CELL, "z_score").checkpoint()
    blocks = [F.floor(F.col(c) / F.lit(block)).alias(f"b{c}") for c in CELL]
    local = (
        hot.select(*CELL, *blocks)
        .groupBy("bcx", "bcy", "bcz")
        .applyInPandas(components.label_block, components.LABEL_SCHEMA)
        .checkpoint()
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _FORWARD])
    moved = local.select(F.explode(offsets).alias("o"), *CELL, _label().alias("a")).select(
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cz") + F.col("o.dz")).alias("cz"), "a"
    )
    touching = moved.join(local.select(*CELL, _label().alias("b")), CELL).filter(F.col("a") != F.col("b"))
    edges = touching.select("a", "b")
    nodes = local.select(_label().alias("node")).distinct()
    labels = component_labels(nodes, edges)
    cells = local.select(*CELL, _label().alias("node")).join(labels, "node").select(*CELL, "label")
    sizes = cells.groupBy("label").agg(F.count(F.lit(1)).alias("region_size"))
    out = hot.join(cells, CELL).join(sizes, "label")
    return out.select(
        *CELL,
        "z_score",
        F.col("label.lx").alias("region_cx"),
        F.col("label.ly").alias("region_cy"),
        F.col("label.lz").alias("region_cz"),
        F.col("region_size").cast("long"),
    )
