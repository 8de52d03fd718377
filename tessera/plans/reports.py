"""Jobs that write their result as CSV files and return what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import hotspots as hs
from tessera.plans import jobs
from tessera.session import path_key, work_dir
from tessera.sources.writers import csv_line, read_back_lines, read_back_rows, write_csv


def _out(spark: SparkSession, job: str, folder: str) -> str:
    return work_dir(spark, job, path_key(folder))


def write_hot_zone_report(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the hot-zone report at ``path`` in rectangle-text order and return its rows with their line_no.

    Each line is the quoted rectangle text, a comma and the count. A rerun
    replaces the folder.
    """
    ranked = jobs.hot_zones_sorted(spark, folder)
    write_csv(ranked, path, ["rectangle", "count"], order_by=[F.col("rank")])
    return read_back_rows(spark, path, "rectangle STRING, count BIGINT")


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-zone report written as CSV, returned as (line_no, line)."""
    lines = write_hot_zone_report(spark, folder, _out(spark, "hot_zone_report", folder))
    return lines.select(F.col("line_no").cast("int"), csv_line("rectangle", "count").alias("line"))


def hot_zone_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Hot zones written as a report; returns (rectangle, count, rank) parsed from it."""
    rows = write_hot_zone_report(spark, folder, _out(spark, "hot_zone_analysis", folder))
    return rows.select("rectangle", "count", F.col("line_no").cast("int").alias("rank"))


def _write_hot_cells(spark: SparkSession, folder: str, job: str, with_score: bool) -> DataFrame:
    top = hs.hot_cells(jobs.gi_star_compat(spark, folder), jobs.HOT_CELLS_K, with_score=True)
    cols = ["cx", "cy", "cz"] + (["z_score"] if with_score else [])
    path = _out(spark, job, folder)
    write_csv(top, path, cols, order_by=[F.col("rank")])
    schema = ", ".join(f"{c} INT" for c in ("cx", "cy", "cz")) + (", z_score DOUBLE" if with_score else "")
    parsed = read_back_lines(spark, path).select("line_no", F.from_csv("line", schema).alias("r"))
    return parsed.select(F.col("line_no").cast("int").alias("rank"), *[F.col(f"r.{c}").alias(c) for c in cols])


def hot_cell_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest cells by compat Gi*, written as 'cx,cy,cz' lines and read back."""
    return _write_hot_cells(spark, folder, "hot_cell_analysis", with_score=False)


def hot_cell_analysis_scored(spark: SparkSession, folder: str) -> DataFrame:
    """As hot_cell_analysis, each line with its compat Gi* score."""
    return _write_hot_cells(spark, folder, "hot_cell_analysis_scored", with_score=True)
