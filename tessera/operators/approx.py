"""Estimates that read less than the exact jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import joins
from tessera.operators.hotspots import CELL


def approx_occupied_cells(cells: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """One row ``cells``: estimated number of distinct occupied cells.

    HyperLogLog++ sketches are built per task and merged, so the estimate
    needs no shuffle of cell keys; ``rsd`` is the target relative error.
    """
    est = F.approx_count_distinct(F.struct(*[F.col(c) for c in CELL]), rsd=rsd)
    return cells.agg(est.cast("double").alias("cells"))


def approx_hot_zones(sample: DataFrame, zones: DataFrame, *, fraction: float) -> DataFrame:
    """Estimated points per zone rectangle text from a Bernoulli sample of ``fraction`` of the points.

    The sample is joined like the full hot-zone job and each count is scaled
    by 1 / fraction. ``sample_count`` is the count seen in the sample and
    ``rel_error`` the standard error of the estimate relative to it,
    sqrt((1 - f) / (f * count)) under binomial sampling of rows.
    """
    counts = joins.range_join_counts(sample, zones, ["rectangle"])
    f = F.lit(float(fraction))
    return counts.select(
        "rectangle",
        (F.col("count") / f).alias("est_count"),
        F.col("count").cast("long").alias("sample_count"),
        F.sqrt((F.lit(1.0) - f) / (f * F.col("count"))).alias("rel_error"),
    )
