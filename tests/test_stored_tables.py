"""Stored tables, strict loaders, streams of part files, and boxes and rows of unusual size."""

from __future__ import annotations

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalise
from tessera.operators import layout, tiling
from tessera.plans import jobs, layout_jobs, reports, stream_jobs
from tessera.session import path_key, work_dir
from tessera.sources.versions import store, stored

SMALL = "sf0.001"


@pytest.mark.parametrize("layout_of", ["file", "folder"])
def test_streams_read_a_feed_stored_as_file_or_folder(spark, tmp_path, layout_of):
    source = f"{data_dir(SMALL)}/trip_records.parquet"
    target = str(tmp_path / "trip_records.parquet")
    if layout_of == "folder":
        spark.read.parquet(source).repartition(5).write.parquet(target)
    else:
        shutil.copyfile(source, target)
    shutil.copyfile(f"{data_dir(SMALL)}/zone_rects.parquet", tmp_path / "zone_rects.parquet")
    folder = str(tmp_path)
    assert normalise(stream_jobs.stream_load_trips(spark, folder).collect()) == normalise(jobs.load_trips(spark, folder).collect())
    assert normalise(stream_jobs.stream_hot_zones(spark, folder).collect()) == normalise(jobs.hot_zones(spark, folder).collect())
    assert normalise(stream_jobs.stream_cell_counts(spark, folder).collect()) == normalise(jobs.cell_counts(spark, folder).collect())
    assert stream_jobs.stream_hot_cells(spark, folder).count() == jobs.hot_cells(spark, folder).count()


def test_a_very_wide_box_joins_beside_tiny_ones(spark):
    boxes = spark.createDataFrame([(i, i * 0.01, 0.0, i * 0.01 + 0.01, 0.01) for i in range(20)] + [(99, -1e12, -1e12, 1e12, 1e12)], "b int, x0 double, y0 double, x1 double, y1 double")
    points = spark.createDataFrame([(i, i * 0.01 + 0.005, 0.005) for i in range(20)] + [(50, 5e11, -5e11)], "p int, x double, y double")
    inside = (F.col("x") >= F.col("x0")) & (F.col("x") <= F.col("x1")) & (F.col("y") >= F.col("y0")) & (F.col("y") <= F.col("y1"))
    got = tiling.box_join(points, boxes, x="x", y="y", xmin="x0", ymin="y0", xmax="x1", ymax="y1", condition=inside)
    assert sorted((r.p, r.b) for r in got.collect()) == sorted([(i, i) for i in range(20)] + [(i, 99) for i in [*range(20), 50]])


def test_wide_rows_are_not_broadcast(spark):
    boxes = spark.range(100).select(F.lit(0.0).alias("x0"), F.lit(0.0).alias("y0"), F.lit(1.0).alias("x1"), F.lit(1.0).alias("y1"), F.repeat(F.lit("n"), 5000).alias("note"))
    bounds = {"xmin": "x0", "ymin": "y0", "xmax": "x1", "ymax": "y1"}
    assert tiling.plan_boxes(boxes, **bounds).broadcast
    assert not tiling.plan_boxes(boxes, **bounds, opts=tiling.TileOptions(broadcast_bytes=1 << 20)).broadcast


@pytest.mark.parametrize(
    "job, table, load",
    [
        (jobs.quarantine_point_lines, "point_lines", jobs.load_points),
        (jobs.quarantine_rectangles, "zone_rects", jobs.load_rectangles),
        (jobs.quarantine_trips, "trip_records", jobs.load_trips),
    ],
)
def test_quarantine_tables_hold_the_rejects_of_the_last_run(spark, job, table, load):
    folder = data_dir("odd")
    earlier = job(spark, folder)
    job(spark, folder)
    last = stored(spark, work_dir(spark, "quarantine", table, path_key(folder)))
    rows = spark.read.parquet(f"{folder}/{table}.parquet").count()
    assert last.count() == earlier.count() == rows - load(spark, folder).count() > 0


@pytest.mark.parametrize("load", [jobs.load_points_strict, jobs.load_rectangles_strict, jobs.load_trips_strict])
@pytest.mark.parametrize("use", [lambda d: d.limit(3).collect(), lambda d: d.filter("xmin > 0" if "xmin" in d.columns else "x > 0").collect(), lambda d: d.count()])
def test_strict_loaders_fail_before_any_row(spark, load, use):
    with pytest.raises(Exception, match="invalid"):
        use(load(spark, data_dir("odd")))


def test_clustered_landmarks_are_built_once_for_each_state(spark, tmp_path):
    source = str(tmp_path / "landmarks.parquet")
    shutil.copyfile(f"{data_dir(SMALL)}/landmarks.parquet", source)
    first = layout_jobs.range_query_clustered(spark, str(tmp_path))
    path = layout_jobs.clustered_landmarks(spark, str(tmp_path))
    files = set(glob.glob(path.removeprefix("file:") + "/**", recursive=True))
    layout_jobs.knn_clustered(spark, str(tmp_path)).collect()
    assert files and files == set(glob.glob(path.removeprefix("file:") + "/**", recursive=True))
    before = first.count()
    shutil.copyfile(f"{data_dir('sf0.01')}/landmarks.parquet", source)
    assert layout_jobs.clustered_landmarks(spark, str(tmp_path)) != path
    assert layout_jobs.range_query_clustered(spark, str(tmp_path)).count() > before == first.count()


def test_clustered_trips_write_few_files(spark, tmp_path):
    trips = jobs.load_trips(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        layout.cluster_trips(trips, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = spark.read.parquet(f"{tmp_path}/{layout.POINTS_DIR}")
    assert len(stored.inputFiles()) <= 64 + stored.select("day").distinct().count()
    assert normalise(stored.select("trip_id", "pickup_ts", "x", "y").collect()) == normalise(trips.collect())


def test_deliveries_add_to_a_table_without_rewriting_it(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    assert store(rows, path, partition_by=["part"]) == 1
    before, files = stored(spark, path), {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert store(rows.filter("part = 'b'"), path, add=True, partition_by=["part"]) == 2
    assert sorted((r.n, r.part, r.delivery) for r in stored(spark, path).collect()) == [(1, "a", 1), (2, "b", 1), (2, "b", 2)]
    assert before.count() == stored(spark, path, 1).count() == 2
    assert store(rows.limit(0), path) == 3 and all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert before.count() == 2 and stored(spark, path, 2).count() == 3
    with pytest.raises(FileNotFoundError):
        stored(spark, str(tmp_path / "nothing"))


def test_results_of_earlier_runs_stay_readable(spark):
    folder = data_dir(SMALL)
    for job in (layout_jobs.cluster_trips, layout_jobs.update_clustered_trips):
        first, second = job(spark, folder), job(spark, folder)
        assert normalise(first.collect()) == normalise(second.collect())


def test_clustered_queries_push_tile_bounds_to_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = layout_jobs.knn_clustered(spark, data_dir(SMALL))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(tx" in line and "LessThanOrEqual(ty" in line for line in pushed)


def test_zone_texts_with_line_breaks_survive_the_report(spark, tmp_path):
    rows = [(1, "0,0,1,1\n"), (2, "0,0,\r\n1,1"), (3, "0,0,1,1")]
    spark.createDataFrame(rows, "zone_id long, rect string").write.parquet(f"{tmp_path}/zone_rects.parquet")
    trips = spark.createDataFrame([(1, "(0.5,0.5)")], "trip_id long, pickup_point string")
    trips.write.parquet(f"{tmp_path}/trip_records.parquet")
    got = reports.hot_zone_analysis(spark, str(tmp_path)).collect()
    assert [r.rectangle for r in sorted(got, key=lambda r: r["rank"])] == sorted(t for _, t in rows)
    lines = reports.write_results(spark, str(tmp_path)).collect()
    assert [r.line for r in sorted(lines, key=lambda r: r.line_no)] == [f'"{t}",1' for t in sorted(t for _, t in rows)]
