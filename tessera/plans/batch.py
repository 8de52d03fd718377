"""Batches of queries: a listed query batch, match counts and the indexed suite."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import joins, layout
from tessera.operators.filters import Window, distance_query, range_query
from tessera.operators.nearest import knn
from tessera.plans import inputs, jobs, layout_jobs
from tessera.session import path_key, work_dir
from tessera.sources.points import load_points
from tessera.sources.rectangles import load_rectangles
from tessera.sources.tables import read_table

# Query names a batch may list, with the number of arguments each takes.
BATCH_QUERIES = {"rangequery": 2, "rangejoinquery": 2, "distancequery": 3, "distancejoinquery": 3}

_TABLE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class BatchQuery:
    query_id: int
    query_name: str
    args: list[str]


def parse_batch(rows) -> list[BatchQuery]:
    """Validate the whole batch before anything runs.

    An unknown query name (compared without case) or a wrong argument count
    fails the run.
    """
    out = []
    for r in rows:
        name = r["query_name"]
        args = r["params"].split(" ")
        want = BATCH_QUERIES.get(name.lower())
        if want is None:
            raise ValueError(f"query {r['query_id']}: unknown query name {name!r}")
        if len(args) != want:
            raise ValueError(f"query {r['query_id']}: {name} takes {want} arguments, got {len(args)}")
        out.append(BatchQuery(int(r["query_id"]), name, args))
    return sorted(out, key=lambda q: q.query_id)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"not a table name: {name!r}")
    return read_table(spark, folder, name)


class ParsedTables:
    """Point and rectangle tables of one batch, each parsed once.

    A batch names the same few tables in many queries and only counts matches.
    So points are merged into one row per location, with the number ``rows``
    of points there. Each table is parsed on first use and persisted (memory, spilling to disk); a lost block is
    recomputed from its short lineage (scan and parse). ``release`` drops
    them when the batch ends.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self._held = spark, folder, {}

    def _get(self, kind: str, name: str, build) -> DataFrame:
        if (kind, name) not in self._held:
            self._held[(kind, name)] = build(_table(self.spark, self.folder, name)).persist(StorageLevel.MEMORY_AND_DISK)
        return self._held[(kind, name)]

    def points(self, name: str) -> DataFrame:
        return self._get("points", name, lambda t: joins.weigh_locations(load_points(t.select("line_no", "line")), name="rows"))

    def rects(self, name: str) -> DataFrame:
        return self._get("rects", name, lambda t: load_rectangles(t.select("zone_id", "rect")))

    def release(self) -> None:
        for df in self._held.values():
            df.unpersist()
        self._held.clear()


def _point_arg(text: str) -> tuple[float, float]:
    parts = [float(p) for p in text.split(",")]
    if len(parts) != 2:
        raise ValueError(f"a point needs two numbers, got {text!r}")
    return parts[0], parts[1]


def _rows(locations: DataFrame) -> DataFrame:
    """One row ``n``: how many points the merged locations stand for."""
    return locations.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n"))


def batch_query_count(tables: ParsedTables, q: BatchQuery) -> DataFrame:
    """One-row DataFrame ``n`` with the match count of one batch query."""
    kind = q.query_name.lower()
    a = q.args
    if kind == "rangequery":
        return _rows(range_query(tables.points(a[0]), Window.parse(a[1])))
    if kind == "rangejoinquery":
        return joins.range_join_count(tables.points(a[0]), tables.rects(a[1]), weight="rows")
    if kind == "distancequery":
        x, y = _point_arg(a[1])
        return _rows(distance_query(tables.points(a[0]), x, y, float(a[2])))
    if kind == "distancejoinquery":
        return joins.distance_join_count(tables.points(a[0]), tables.points(a[1]), float(a[2]), weight="rows")
    raise ValueError(f"unknown query name {q.query_name!r}")


def run_query_batch(spark: SparkSession, folder: str, out_dir: str, batch: str = "query_batch") -> DataFrame:
    """Run every query of the batch table in query_id order; return (query_id, query_name, n).

    Each query's count is a Spark job; its folder ``out_dir/query_<id>`` gets
    two lines, the query name as given and the count, replacing earlier
    output. The batch list itself is a handful of rows read once.
    """
    rows = _table(spark, folder, batch).select("query_id", "query_name", "params").collect()
    queries = parse_batch(rows)
    results = []
    tables = ParsedTables(spark, folder)
    try:
        for q in queries:
            n = int(batch_query_count(tables, q).first()["n"])
            lines = spark.createDataFrame([(q.query_name,), (str(n),)], "value string")
            lines.coalesce(1).write.mode("overwrite").text(f"{out_dir.rstrip('/')}/query_{q.query_id}")
            results.append((q.query_id, q.query_name, n))
    finally:
        tables.release()
    schema = T.StructType(
        [T.StructField("query_id", T.LongType()), T.StructField("query_name", T.StringType()), T.StructField("n", T.LongType())]
    )
    return spark.createDataFrame(results, schema)


def spatial_query_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's query batch, with outputs under the session's work folder."""
    return run_query_batch(spark, folder, work_dir(spark, "query_batch", path_key(folder)))


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(query, n): row counts of the standard spatial queries, joins as pair counts.

    Landmarks and pickups are each read once and merged into one row per
    location; every count reads the checkpointed locations and weighs them by
    their rows, so a spot shared by many rows is one row in each join.
    """
    lm = joins.weigh_locations(inputs.landmarks(spark, folder), name="rows").checkpoint()
    pick = joins.weigh_locations(inputs.pickups(spark, folder), name="rows").checkpoint()
    zones = inputs.zones(spark, folder)
    counts = {
        "range_query": _rows(range_query(lm, jobs.DOWNTOWN)),
        "range_query_interior": _rows(range_query(lm, jobs.DOWNTOWN, boundary=False)),
        "distance_query": _rows(distance_query(lm, jobs.CENTRE_X, jobs.CENTRE_Y, jobs.CENTRE_D)),
        "range_join": joins.range_join_count(lm, zones, weight="rows"),
        "distance_join": joins.distance_join_count(lm, pick, jobs.LANDMARK_PICKUP_D, weight="rows"),
        "distance_self_join": joins.distance_join_count(lm, lm, jobs.LANDMARK_PAIR_D, weight="rows"),
        "range_query_trips": _rows(range_query(pick, jobs.DOWNTOWN)),
        "range_join_trips": joins.range_join_count(pick, zones, weight="rows"),
    }
    return reduce(DataFrame.unionByName, [n.select(F.lit(query).alias("query"), "n") for query, n in counts.items()])


INDEX_BLOCKS = ("range", "knn", "range_join", "distance_join")
SUITE_PAIR_D = 0.001


def _suite_counts(spark: SparkSession, points: DataFrame, zones: DataFrame, indexed_path: str | None) -> list[DataFrame]:
    def row(block, df):
        return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(
            F.lit(block).alias("block"), F.lit(indexed_path is not None).alias("indexed"), "n"
        )

    if indexed_path is None:
        rng = range_query(points, jobs.DOWNTOWN, boundary=False)
        near = knn(points, jobs.CENTRE_X, jobs.CENTRE_Y, jobs.KNN_K, key="landmark_id")
    else:
        rng = layout.range_query_clustered(spark, indexed_path, jobs.DOWNTOWN, boundary=False)
        near = layout.knn_clustered(spark, indexed_path, jobs.CENTRE_X, jobs.CENTRE_Y, jobs.KNN_K, key="landmark_id")
    grouped = joins.range_join_sets(points, zones, ["zone_id"], boundary=False)
    centres = inputs.rename(points, {"landmark_id": "landmark_id", "x": "lx", "y": "ly"})
    near_pairs = joins.distance_join_sets(centres, points, SUITE_PAIR_D, ["landmark_id"], cx="lx", cy="ly", boundary=False)
    return [row("range", rng), row("knn", near), row("range_join", grouped), row("distance_join", near_pairs)]


def indexed_query_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Range, kNN, grouped range join and grouped distance join, without and with an index.

    The indexed runs read the stored copy of the landmarks clustered by tile,
    which is built only when the landmarks have changed; counts must agree.
    """
    path = layout_jobs.clustered_landmarks(spark, folder)
    zones = inputs.zones(spark, folder)
    plain = inputs.landmarks(spark, folder)
    stored = spark.read.parquet(f"{path}/{layout.POINTS_DIR}").drop("tx", "ty", "bx", "by")
    clustered = inputs.landmarks_of(stored)
    parts = _suite_counts(spark, plain, zones, None) + _suite_counts(spark, clustered, zones, path)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
