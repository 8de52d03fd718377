"""Trip feeds read as a stream: loading, hot-zone counts, cell counts, hot cells.

Every job reads new Parquet files of the feed as they arrive, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes
through ``foreachBatch`` so that each micro-batch lands idempotently: a batch
replayed after a stop overwrites its own output instead of adding to it.
Late rows are ordinary rows; no watermark drops them, and the state of the
counting jobs is bounded by the number of zones or extent cells, not by time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, GridSpec
from tessera.operators import hotspots as hs
from tessera.operators import joins
from tessera.sources.trips import load_pickup_points, load_trips, quarantine_trips

TRIP_COLUMNS = "trip_id BIGINT, vendor_code STRING, pickup_time STRING, dropoff_time STRING, passenger_count INT, " \
    "trip_distance DOUBLE, pickup_point STRING, dropoff_point STRING, payment_type STRING, fare_amount DOUBLE"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output tables."""

    checkpoint: str
    output: str

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def read_trip_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None) -> DataFrame:
    """The trip feed as a stream of the Parquet data at ``source``, one file or a folder of files.

    A batch takes all files that have arrived; ``files_per_batch`` splits a
    large backlog over several.
    """
    reader = spark.readStream.schema(TRIP_COLUMNS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    # One folder per batch id, overwritten when a batch is replayed.
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def _run(writer, paths: StreamPaths, name: str) -> None:
    query = writer.option("checkpointLocation", f"{paths.checkpoint.rstrip('/')}/{name}").trigger(availableNow=True).start()
    query.awaitTermination()


def _read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema + ", batch_id BIGINT").parquet(table).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


LOADED_SCHEMA = "trip_id BIGINT, pickup_ts TIMESTAMP_NTZ, x DOUBLE, y DOUBLE"
QUARANTINE_SCHEMA = "trip_id BIGINT, pickup_time STRING, pickup_point STRING, reason STRING"


def stream_load_trips(stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append parsed trips to ``trips`` and rejected rows to ``quarantine``; return the trips table.

    Runs until every available file is consumed. Both tables are written from
    the same micro-batch, so they always cover the same rows.
    """
    spark = stream.sparkSession
    trips_table, bad_table = paths.table("trips"), paths.table("quarantine")
    raw = stream.select("trip_id", "pickup_time", "pickup_point")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(load_trips(batch), trips_table, batch_id)
        _write_batch(quarantine_trips(batch), bad_table, batch_id)
        batch.unpersist()

    _run(raw.writeStream.foreachBatch(each_batch), paths, "load_trips")
    return _read_appended(spark, trips_table, LOADED_SCHEMA)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The quarantine table written by :func:`stream_load_trips`."""
    return _read_appended(spark, paths.table("quarantine"), QUARANTINE_SCHEMA)


def _publish(df: DataFrame, table: str, batch_id: int) -> None:
    # A new version beside the earlier ones, so readers always find a whole table.
    _write_batch(df, table, batch_id)


def stream_hot_zones(stream: DataFrame, zones: DataFrame, paths: StreamPaths) -> DataFrame:
    """Keep pickups per zone rectangle text up to date; return the latest table.

    Pickups join the static zones by tile; a stateful count per rectangle
    text is kept in the checkpoint and the complete table is republished
    after every batch.
    """
    spark = stream.sparkSession
    pick = load_pickup_points(stream.select("trip_id", "pickup_point"))
    counts = joins.range_join_counts(pick, zones, ["rectangle"])
    table = paths.table("hot_zones")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _publish(batch.select("rectangle", F.col("count").cast("long")), table, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch), paths, "hot_zones")
    return _read_latest(spark, table, "rectangle STRING, count BIGINT")


def _read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    try:
        versions = spark.read.schema(schema + ", batch_id BIGINT").parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def _stream_counts(stream: DataFrame, grid: GridSpec) -> DataFrame:
    trips = load_trips(stream.select("trip_id", "pickup_time", "pickup_point"))
    return hs.cell_counts(trips, grid)


def stream_cell_counts(stream: DataFrame, paths: StreamPaths, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Keep trips per occupied cell up to date; return the latest table."""
    spark = stream.sparkSession
    table = paths.table("cell_counts")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _publish(batch.select(*hs.CELL, F.col("n").cast("long")), table, batch_id)

    _run(_stream_counts(stream, grid).writeStream.outputMode("complete").foreachBatch(each_batch), paths, "cell_counts")
    return _read_latest(spark, table, "cx INT, cy INT, cz INT, n BIGINT")


def stream_hot_cells(stream: DataFrame, paths: StreamPaths, grid: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Republish the k hottest cells by standard Gi* after every batch; return the latest.

    The stateful cell counts arrive complete in each batch; Gi* and the top k
    are computed from them as an ordinary batch job.
    """
    spark = stream.sparkSession
    table = paths.table("hot_cells")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(*hs.CELL, F.col("n").cast("long"))
        _publish(hs.hot_cells(hs.gi_star(counts, grid), k, with_score=True), table, batch_id)

    _run(_stream_counts(stream, grid).writeStream.outputMode("complete").foreachBatch(each_batch), paths, "hot_cells")
    return _read_latest(spark, table, "rank INT, cx INT, cy INT, cz INT, z_score DOUBLE")
