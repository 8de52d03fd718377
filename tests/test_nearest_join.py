"""Nearest neighbours of every point against all distances, on points that lie in odd places."""

from __future__ import annotations

import random

import pytest

from tessera.operators.nearest_join import nearest_join, tile_pyramid
from tessera.operators.tiling import TileOptions
from tessera.plans import layout_jobs
from tests.conftest import data_dir

NAN, INF = float("nan"), float("inf")


def expected(points, searched, k):
    out = []
    for i, x, y in points:
        if x is not None and abs(x) < INF and abs(y) < INF:
            near = sorted((((lx - x) ** 2 + (ly - y) ** 2) ** 0.5, j) for j, lx, ly in searched if lx is not None and abs(lx) < INF)
            out += [(i, r, j, pytest.approx(d, rel=1e-12)) for r, (d, j) in enumerate(near[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


def sides(seed: int):
    r = random.Random(seed)

    def spot():
        if r.random() < 0.5:
            return round(r.gauss(-73.98, 0.002), 6), round(r.gauss(40.75, 0.002), 6)
        return round(r.uniform(-74.5, -73.5), 3), round(r.uniform(40.4, 41), 3)

    searched = [(j, *spot()) for j in range(400)] + [(1000 + j, -73.98, 40.75) for j in range(12)]
    searched += [(2000, 151.2, -33.9), (2001, 1e100, -5.0), (2002, None, None), (2003, NAN, 1.0)]
    points = [(i, *spot()) for i in range(300)] + [(900, 0.0, 0.0), (901, -1e9, 3.0), (902, -73.98, 40.75), (902, -73.98, 40.75), (903, NAN, 0.0), (904, None, None)]
    return points, searched


@pytest.mark.parametrize("k, opts", [(1, TileOptions()), (5, TileOptions()), (7, TileOptions(broadcast_rows=0, hot_share=0.01, hot_sample=1.0))])
def test_equals_all_distances(spark, k, opts):
    points, searched = sides(k)
    frames = spark.createDataFrame(points, "trip_id long, x double, y double"), spark.createDataFrame(searched, "place long, x double, y double")
    got = nearest_join(frames[0], frames[1], tile_pyramid(frames[1]), k, key="place", opts=opts)
    rows = sorted(((r.trip_id, r["rank"], r.place, r.distance) for r in got.collect()), key=lambda r: r[:2])
    assert rows == expected(points, searched, k)


def test_few_or_no_points_to_find(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "trip_id long, x double, y double")
    searched = spark.createDataFrame([(7, 3.0, 4.0), (8, 0.0, 1.0)], "place long, x double, y double")
    got = nearest_join(points, searched, tile_pyramid(searched), 5, key="place").collect()
    assert [(r["rank"], r.place, r.distance) for r in got] == [(1, 8, 1.0), (2, 7, 5.0)]
    none = searched.limit(0)
    empty = nearest_join(points, none, tile_pyramid(none), 5, key="place")
    assert empty.columns == ["trip_id", "x", "y", "rank", "place", "distance"] and empty.count() == 0


def test_landmark_index_is_reused_and_rebuilt(spark, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(f"{data_dir('sf0.001')}/trip_records.parquet").write.parquet(f"{folder}/trip_records.parquet")
    landmarks = spark.read.parquet(f"{data_dir('sf0.001')}/landmarks.parquet")
    landmarks.write.parquet(f"{folder}/landmarks.parquet")
    first = layout_jobs.knn_join(spark, folder)
    path = layout_jobs.clustered_landmarks(spark, folder)
    written = {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).collect()}
    want = sorted(first.collect())
    assert sorted(layout_jobs.knn_join(spark, folder).collect()) == want
    assert {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).collect()} == written
    landmarks.limit(3).write.mode("append").parquet(f"{folder}/landmarks.parquet")
    assert layout_jobs.clustered_landmarks(spark, folder) != path
    assert sorted(layout_jobs.knn_join(spark, folder).collect()) != want and sorted(first.collect()) == want
