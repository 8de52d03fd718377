"""Positions in a total order without moving every row to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their 1-based position.

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: every task
    keeps its own k best rows and only those meet in the last step, so the
    ranking window below sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(W.orderBy(*order)))


def add_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in ``order``.

    Rows are range-partitioned by the order key, numbered within each
    partition, and shifted by the sizes of the partitions before them, which
    form a table of one row per partition. No step gathers all rows in one
    task. Rows that tie in ``order`` get distinct positions in an arbitrary
    order.

    The input is checkpointed first: range partitioning samples its input in
    a job of its own, so without the checkpoint everything upstream (a join,
    say) would run once for the sample and again for the numbering. The
    numbered rows are checkpointed too, so the partition sizes and the rows
    they offset come from one evaluation: two evaluations of a range shuffle
    need not cut or number partitions alike.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.checkpoint().repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(W.partitionBy("_part").orderBy(*order))).checkpoint()
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
