"""Streaming jobs over the trip feed of one folder.

The feed is the folder's ``trip_records`` table, one file or a folder of part
files, read as a file stream; progress and outputs live under the session's work folder, keyed by
the source path, so a rerun resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import inputs
from tessera.session import path_key, work_dir
from tessera.streaming import trips as st


def _paths(spark: SparkSession, job: str, folder: str) -> st.StreamPaths:
    base = work_dir(spark, job, path_key(folder))
    return st.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/tables")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    # Written as a pattern, because a plain path of a stream has to be a folder.
    return st.read_trip_stream(spark, folder + "/{trip_records.parquet}")


def stream_load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed trips appended from the stream; rejects go to a quarantine table."""
    return st.stream_load_trips(_feed(spark, folder), _paths(spark, "stream_load_trips", folder))


def stream_hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts kept up to date from the stream."""
    return st.stream_hot_zones(_feed(spark, folder), inputs.zones(spark, folder), _paths(spark, "stream_hot_zones", folder))


def stream_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per occupied cell kept up to date from the stream."""
    return st.stream_cell_counts(_feed(spark, folder), _paths(spark, "stream_cell_counts", folder))


def stream_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest cells republished after every batch of the stream."""
    return st.stream_hot_cells(_feed(spark, folder), _paths(spark, "stream_hot_cells", folder))
