"""Jobs that build and use location-clustered copies and balanced tiles."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import wall_clock_is_valid, wall_clock_value
from tessera.operators import layout
from tessera.operators.nearest_join import nearest_join, tile_pyramid
from tessera.plans import inputs, jobs
from tessera.session import path_key, work_dir
from tessera.sources.trips import load_trips
from tessera.sources.versions import store, stored

# Tile size of the clustered landmark table and of the clustered trip table.
LANDMARK_TILE = 0.01
TRIP_TILE = 0.05


def clustered_landmarks(spark: SparkSession, folder: str) -> str:
    """Path of the clustered landmark table, built if the landmarks have changed since.

    Every state of the source has a folder of its own, so results of an earlier
    build stay readable.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/landmarks.parquet").select("path", "modificationTime", "length")
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    path = work_dir(spark, "clustered_landmarks", path_key(folder, *map(str, state)))
    try:
        layout.read_tile_summary(spark, path)  # written last
    except AnalysisException:
        layout.cluster_points(inputs.all_landmarks(spark, folder), path, tile_size=LANDMARK_TILE)
    return path


def cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    """Store every landmark clustered by 0.01-degree tile; return the tile summary."""
    return layout.read_tile_summary(spark, clustered_landmarks(spark, folder))


def range_query_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Downtown range query answered from the clustered landmark table."""
    return inputs.landmarks_of(layout.range_query_clustered(spark, clustered_landmarks(spark, folder), jobs.DOWNTOWN))


def knn_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest landmarks answered from the clustered landmark table."""
    path = clustered_landmarks(spark, folder)
    return layout.knn_clustered(spark, path, jobs.CENTRE_X, jobs.CENTRE_Y, jobs.KNN_K, key="landmark_id")


def landmark_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The tile pyramid over a clustered landmark table, stored beside it on first use."""
    where = f"{path}/pyramid"
    try:
        return spark.read.parquet(where)
    except AnalysisException:
        tile_pyramid(layout.read_clustered(spark, path)).write.parquet(where)
        return spark.read.parquet(where)


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """The five landmarks nearest to every pickup, found through the stored landmark index."""
    path = clustered_landmarks(spark, folder)
    near = nearest_join(
        inputs.pickups(spark, folder), layout.read_clustered(spark, path), landmark_tiles(spark, path), jobs.KNN_K, key="landmark_id"
    )
    return near.select("trip_id", "rank", "landmark_id", "distance")


def cluster_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store parsed trips clustered by day and 0.05-degree tile; return daily tile counts.

    Every run stores a version of its own, so results of earlier runs stay readable.
    """
    path = work_dir(spark, "clustered_trips", path_key(folder))
    store(layout.by_day_and_tile(inputs.parsed_trips(spark, folder), tile_size=TRIP_TILE), path, partition_by=["day"])
    return stored(spark, path).groupBy("day", "tx", "ty").agg(F.count("*").alias("n"))


def update_clustered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store all trips but the latest day's, add those, and return what each part of the table gained.

    The latest day is that of the last drop-off. Its trips are a delivery of
    their own: no file of the first one is touched, and the table as it was
    before stays readable.
    """
    raw = inputs.trips(spark, folder).select("pickup_time", "pickup_point", "trip_id", "dropoff_time")
    ended = F.when(wall_clock_is_valid("dropoff_time"), wall_clock_value("dropoff_time").cast("date"))
    parsed = load_trips(raw.withColumn("trip", F.struct("trip_id", ended.alias("ended"))), key="trip")
    trips = parsed.select("trip.trip_id", "trip.ended", "pickup_ts", "x", "y")
    latest = trips.agg(F.max("ended")).first()[0]
    is_latest = F.coalesce(F.col("ended") == F.lit(latest).cast("date"), F.lit(False))
    path = work_dir(spark, "updated_trips", path_key(folder))
    for part, add in ((~is_latest, False), (is_latest, True)):
        delivery = store(layout.by_day_and_tile(trips.filter(part).drop("ended"), tile_size=TRIP_TILE), path, add=add, partition_by=["day"])
    counts = F.count("*").alias("n"), F.count_if(F.col("delivery") == delivery).alias("added")
    return stored(spark, path, delivery).groupBy("day", "tx", "ty").agg(*counts)


def balanced_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """4 x 4 landmark tiles of about equal population, exact."""
    return layout.balanced_tiles(inputs.landmarks(spark, folder))


def balanced_tiles_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """4 x 4 landmark tiles cut from a sample, with exact counts."""
    return layout.balanced_tiles_sampled(inputs.landmarks(spark, folder))


def assign_to_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid zone with every balanced landmark tile it meets."""
    tiles = layout.compute_tiles(inputs.landmarks(spark, folder))
    return layout.assign_to_tiles(inputs.zones(spark, folder), tiles)


def range_join_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone, landmark) pair with the landmark inside, found within balanced landmark tiles.

    The same pairs as the plain range join. Zones are copied to the 4 x 4
    population-balanced tiles they meet and each landmark looks only at the
    zones of its own tile.
    """
    lm = inputs.landmarks(spark, folder)
    tiles = layout.compute_tiles(lm)
    pairs = layout.range_join_by_tiles(lm, inputs.zones(spark, folder), tiles)
    return pairs.select("zone_id", "rectangle", "landmark_id", "x", "y")
