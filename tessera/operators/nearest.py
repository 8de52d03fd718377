"""k nearest neighbours of one location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import distance, finite
from tessera.operators.ranking import top_k


def knn(
    points: DataFrame,
    qx: float,
    qy: float,
    k: int,
    *,
    key: str,
    x: str = "x",
    y: str = "y",
    keep: list[str] | None = None,
) -> DataFrame:
    """The k points nearest (qx, qy): rank, key, distance and ``keep`` columns.

    Ties in distance are broken by ``key`` ascending. Points with a null or
    non-finite coordinate are left out. Each task keeps only its own k best
    candidates, so a location shared by many rows costs nothing extra.
    """
    cols = [key, *(keep or [])]
    cand = points.filter(finite(x) & finite(y)).select(*cols, distance(x, y, qx, qy).alias("distance"))
    ranked = top_k(cand, [F.col("distance").asc(), F.col(key).asc()], k)
    return ranked.select(F.col("rank").cast("int"), key, "distance", *(keep or []))
