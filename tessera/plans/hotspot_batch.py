"""A batch of hot-spot analyses over headerless text files, one output folder each."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import hotspots as hs
from tessera.operators import joins
from tessera.operators.ranking import add_rank
from tessera.plans import inputs, jobs
from tessera.session import path_key, work_dir
from tessera.sources.rectangles import load_rectangles
from tessera.sources.tables import read_table
from tessera.sources.trips import load_pickup_points, load_trips
from tessera.sources.writers import csv_line, read_back_lines, read_back_rows, write_csv

# Fields of a trip file, in order.
TRIP_FIELDS = ["vendor_code", "pickup_time", "dropoff_time", "passenger_count", "trip_distance", "pickup_point"]


def write_records(table: DataFrame, path: str, fields: list[str]) -> None:
    """Write rows as headerless text with ``;`` between the fields; fields keep every character."""
    table.select(csv_line(*fields, sep=";").alias("value")).write.mode("overwrite").text(path)


def read_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The rows of such a text, all fields as text; null and empty fields come back as null."""
    return read_back_rows(spark, path, ", ".join(f"{f} STRING" for f in fields), sep=";").withColumnRenamed("line_no", "trip_id")


def _hot_cells(spark: SparkSession, out: str, trips: str) -> DataFrame:
    events = load_trips(read_records(spark, trips, TRIP_FIELDS))
    top = hs.hot_cells(hs.gi_star(hs.cell_counts(events), variant="compat"), jobs.HOT_CELLS_K)
    write_csv(top, out, hs.CELL, order_by=["rank"])
    return read_back_lines(spark, out)


def _hot_zones(spark: SparkSession, out: str, trips: str, rects: str) -> DataFrame:
    points = load_pickup_points(read_records(spark, trips, TRIP_FIELDS))
    found = read_records(spark, rects, ["rect"]).withColumnRenamed("trip_id", "zone_id")
    counts = joins.range_join_counts(points, load_rectangles(found), ["rectangle"])
    write_csv(add_rank(counts, [F.col("rectangle")], "rank"), out, ["rectangle", "count"], order_by=["rank"])
    rows = read_back_rows(spark, out, "rectangle STRING, count BIGINT")
    return rows.select("line_no", csv_line("rectangle", "count").alias("line"))


# Each analysis by its name, with the number of files that it reads.
ANALYSES: dict[str, tuple[int, Callable[..., DataFrame]]] = {"hotcellanalysis": (1, _hot_cells), "hotzoneanalysis": (2, _hot_zones)}


def run_analyses(spark: SparkSession, batch: list[tuple[str, list[str]]], out: str) -> DataFrame:
    """Run each (analysis, files) of a batch and return every written line: output, line_no, line.

    Names are compared without case. An unknown name or a wrong number of files
    fails the batch before anything runs. The i-th analysis writes the folder
    ``out``/i and replaces what an earlier batch left there; malformed records
    are skipped.
    """
    chosen = []
    for name, files in batch:
        if name.lower() not in ANALYSES:
            raise ValueError(f"unknown analysis {name!r}")
        count, run = ANALYSES[name.lower()]
        if len(files) != count:
            raise ValueError(f"{name} takes {count} files, got {len(files)}")
        chosen.append((run, files))
    lines = [run(spark, f"{out}/{i}", *files).select(F.lit(i).alias("output"), F.col("line_no").cast("int"), "line") for i, (run, files) in enumerate(chosen)]
    # The next batch replaces the folders, so the result must not depend on them.
    return reduce(DataFrame.union, lines).checkpoint()


def hotspot_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The trip feed and the zones written as text files, then a hot-cell and a hot-zone analysis of these."""
    base = work_dir(spark, "hotspot_batch", path_key(folder))
    trips, rects = f"{base}/trips", f"{base}/zones"
    write_records(inputs.trips(spark, folder), trips, TRIP_FIELDS)
    write_records(read_table(spark, folder, "zone_rects"), rects, ["rect"])
    return run_analyses(spark, [("hotcellanalysis", [trips]), ("hotzoneanalysis", [trips, rects])], f"{base}/output")
