"""Approximate jobs: occupied cells by sketch, hot zones from a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import approx
from tessera.operators import hotspots as hs
from tessera.plans import inputs
from tessera.sources.trips import load_pickup_points

HOT_ZONE_SAMPLE = 0.1
SAMPLE_SEED = 5


def approx_occupied_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of occupied cells of the default extent."""
    cells = hs.clip_to_extent(hs.assign_cells(inputs.parsed_trips(spark, folder), keep=[]))
    return approx.approx_occupied_cells(cells)


def approx_hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone rectangle estimated from a 10% sample of the feed."""
    raw = inputs.trips(spark, folder).select("trip_id", "pickup_point").sample(fraction=HOT_ZONE_SAMPLE, seed=SAMPLE_SEED)
    return approx.approx_hot_zones(load_pickup_points(raw), inputs.zones(spark, folder), fraction=HOT_ZONE_SAMPLE)
