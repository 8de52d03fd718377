"""Rectangle files: "x1,y1,x2,y2", two opposite corners in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import rect_bounds, rect_is_valid
from tessera.sources.policy import apply_policy


def load_rectangles(
    zones: DataFrame, *, text: str = "rect", key: str = "zone_id", on_error: str = "drop"
) -> DataFrame:
    """(key, rectangle, xmin, ymin, xmax, ymax) with corners put in order.

    ``rectangle`` is the text exactly as stored, spaces included; it is the
    zone's key in reports. The same text under several keys gives several rows.
    """
    z = apply_policy(zones, rect_is_valid(text), on_error, "rectangle", F.col(text))
    bounds = rect_bounds(text)
    return z.select(
        key,
        F.col(text).alias("rectangle"),
        *[c.alias(n) for c, n in zip(bounds, ("xmin", "ymin", "xmax", "ymax"))],
    )


def quarantine_rectangles(zones: DataFrame, *, text: str = "rect", key: str = "zone_id") -> DataFrame:
    """The zone rows ``load_rectangles`` drops, text unchanged."""
    return zones.filter(~rect_is_valid(text)).select(key, text)


def read_rectangle_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw rectangle lines of headerless files as a ``rect`` column."""
    return spark.read.schema("rect string").csv(path, sep="\t", quote="", header=False)
