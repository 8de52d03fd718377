"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings a deployment should carry; the library never relies on them for
# correctness. AQE re-plans joins at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Written tables, stream checkpoints and reports that outlive one action go
    here. The folder comes from ``spark.checkpoint.dir``; the library never
    picks a machine-local path itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3 or a network mount) before running jobs that write"
        )
    return "/".join([base.rstrip("/"), "tessera", *parts])


def path_key(*values: str) -> str:
    """Short stable key for folder names derived from input paths."""
    digest = hashlib.sha1("|".join(values).encode()).hexdigest()
    return digest[:12]
