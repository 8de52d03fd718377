"""Stored tables that take in deliveries and never change what readers already have.

Every delivery is a folder of its own, and every version of a table is a short
list of the deliveries that belong to it. A new version repeats no data: adding
rows writes only these, replacing a table writes only the new one. Results that
were read from an earlier version stay readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DELIVERY = "delivery"


def _versions(spark: SparkSession, path: str) -> dict[int, list[int]]:
    try:
        rows = spark.read.schema(f"{DELIVERY} int, version int").parquet(f"{path}/versions").collect()
    except AnalysisException:  # nothing stored yet
        return {}
    found: dict[int, list[int]] = {}
    for row in rows:
        found.setdefault(row["version"], []).append(row[DELIVERY])
    return found


def store(df: DataFrame, path: str, *, add: bool = False, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version of the table at ``path``, or with ``add`` as a further delivery to it.

    Returns the version's number. Of two writers at the same time the later one
    fails, since a version is never written twice.
    """
    spark = df.sparkSession
    known = _versions(spark, path)
    last = max(known, default=0)
    df.write.partitionBy(*partition_by or []).parquet(f"{path}/data/{DELIVERY}={last + 1}")
    listed = sorted(known.get(last, [])) if add else []
    members = spark.createDataFrame([(d,) for d in [*listed, last + 1]], f"{DELIVERY} int")
    members.coalesce(1).write.parquet(f"{path}/versions/version={last + 1}")
    return last + 1


def stored(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path``, its latest version by default, with the number of each row's delivery."""
    known = _versions(spark, path)
    if not known:
        raise FileNotFoundError(f"no table was stored at {path}")
    folders = [f"{path}/data/{DELIVERY}={d}" for d in sorted(known[version or max(known)])]
    return spark.read.option("basePath", f"{path}/data").parquet(*folders)
