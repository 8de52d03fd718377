"""Readers and writers: raw tables and text files in, typed DataFrames out."""
from tessera.sources.rectangles import load_rectangles, quarantine_rectangles, read_rectangle_file
from tessera.sources.tables import read_table
from tessera.sources.trips import (
    load_pickup_points,
    load_trips,
    quarantine_trips,
    read_trip_file,
)
from tessera.sources.writers import csv_line, read_back_lines, write_csv

__all__ = [
    "csv_line",
    "load_pickup_points",
    "load_rectangles",
    "load_trips",
    "quarantine_rectangles",
    "quarantine_trips",
    "read_back_lines",
    "read_rectangle_file",
    "read_table",
    "read_trip_file",
    "write_csv",
]
