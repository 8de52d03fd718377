"""Small hand-built inputs for the boundary rules of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.functions.cells import GridSpec, cell_index
from tessera.operators import hotspots as hs
from tessera.operators import joins
from tessera.operators.filters import Window, distance_query, range_query
from tessera.operators.nearest import knn
from tessera.sources.rectangles import load_rectangles
from tessera.sources.trips import load_trips, quarantine_trips

POINTS = [(1, 0.0, 0.0), (2, 2.0, 2.0), (3, 1.0, 1.0), (4, 1.0, 1.0), (5, 2.0, 1.0), (6, 3.0, 4.0), (7, -1.0, -1.0)]
RECTS = ["0,0,2,2", "0,0,2,2", "2,2,0,0", "1,1,1,1", "10,10,11,11"]


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(POINTS, "id long, x double, y double")


@pytest.fixture()
def rects(spark):
    raw = spark.createDataFrame([(i, r) for i, r in enumerate(RECTS)], "zone_id long, rect string")
    return load_rectangles(raw)


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_range_edges_and_interior(points):
    assert ids(range_query(points, Window(0, 0, 2, 2))) == [1, 2, 3, 4, 5]
    assert ids(range_query(points, Window(2, 2, 0, 0))) == [1, 2, 3, 4, 5]
    assert ids(range_query(points, Window(0, 0, 2, 2), boundary=False)) == [3, 4]


def test_distance_includes_circle_edge(points):
    assert ids(distance_query(points, 0.0, 0.0, 5.0)) == [1, 2, 3, 4, 5, 6, 7]
    assert ids(distance_query(points, 0.0, 0.0, 5.0, boundary=False)) == [1, 2, 3, 4, 5, 7]
    assert ids(distance_query(points, 0.0, 0.0, -1.0)) == []


def test_knn_ties_broken_by_key(points):
    got = knn(points, 0.0, 0.0, 3, key="id").collect()
    assert [r["id"] for r in got] == [1, 3, 4]
    assert [r["rank"] for r in got] == [1, 2, 3]


def test_range_join_keeps_duplicates(points, rects):
    pairs = joins.range_join(points, rects)
    assert pairs.count() == 17
    counts = {r["rectangle"]: r["count"] for r in joins.range_join_counts(points, rects, ["rectangle"]).collect()}
    assert counts == {"0,0,2,2": 10, "1,1,1,1": 2, "2,2,0,0": 5}


def test_self_distance_join_pairs(spark, points):
    right = points.select(F.col("id").alias("rid"), F.col("x").alias("rx"), F.col("y").alias("ry"))
    pairs = joins.distance_join(points, right, 1.0, cx="x", cy="y", x="rx", y="ry").collect()
    assert len(pairs) == 15
    assert sum(1 for r in pairs if r["id"] == r["rid"]) == 7
    count = joins.distance_join_count(points, points, 1.0).first()["n"]
    assert count == 15


def test_zero_distance_join_pairs_equal_locations(points):
    assert joins.distance_join_count(points, points, 0.0).first()["n"] == 7 + 2


def test_cell_index_divides_in_doubles(spark):
    df = spark.createDataFrame([(40.76,), (-73.93,)], "v double")
    got = [r[0] for r in df.select(cell_index("v", 0.01)).collect()]
    assert got == [4075, -7394]


def test_trip_times_and_points(spark):
    # Made-up trip rows for the test, covering each kind of bad field.
    rows = [
        (1, "2009-01-04 15:00:00", "(-73.9,40.7)"),
        (2, "2024-02-01 00:00:00", "( -73.9 , 40.7 )"),
        (3, "2009-02-30 15:00:00", "(-73.9,40.7)"),
        (4, "2025-01-05 25:00:00", "(-73.9,40.7)"),
        (5, "2025-1-05 10:00:00", "(NaN,40.7)"),
        (6, None, "-73.9,40.7"),
        (7, "2025-01-05 10:00:00", "(-73.9)"),
        (8, "2025-01-05 10:00:00", "(-73.9,40.7N)"),
        (9, "2025-01-05 10:00:00", "(0.000000,0.000000)"),
    ]
    raw = spark.createDataFrame(rows, "trip_id long, pickup_time string, pickup_point string")
    good = {r["trip_id"]: r for r in load_trips(raw).collect()}
    assert sorted(good) == [1, 2, 9]
    assert good[1]["pickup_ts"] == dt.datetime(2009, 1, 4, 15, 0, 0)
    cells = {r["trip_id"]: r["cz"] for r in hs.assign_cells(load_trips(raw)).collect()}
    assert cells[1] == 4 and cells[2] == 1
    doy = {r["trip_id"]: r["cz"] for r in hs.assign_cells(load_trips(raw), GridSpec.day_of_year()).collect()}
    assert doy[2] == 32
    reasons = {r["trip_id"]: r["reason"] for r in quarantine_trips(raw).collect()}
    assert reasons == {3: "time", 4: "time", 5: "both", 6: "time", 7: "point", 8: "point"}
    with pytest.raises(PySparkException):
        load_trips(raw, on_error="fail").count()


def test_rectangle_validity(spark):
    texts = ["0,0,2,2", " 2 , 2 , 0 , 0 ", "1,1,1,1", "NaN,1,2,3", "1,2,3", "1;2;3;4", None, "", "a,b,c,d", "1,2,3,4,5"]
    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_id long, rect string")
    got = {r["zone_id"]: (r["rectangle"], r["xmin"], r["ymin"], r["xmax"], r["ymax"]) for r in load_rectangles(raw).collect()}
    assert got == {0: ("0,0,2,2", 0, 0, 2, 2), 1: (" 2 , 2 , 0 , 0 ", 0, 0, 2, 2), 2: ("1,1,1,1", 1, 1, 1, 1)}


def _counts(spark, cells):
    return spark.createDataFrame(cells, "cx int, cy int, cz int, n long")


def test_gi_star_on_small_grid(spark):
    grid = GridSpec(step=1.0, x_lo=0, x_hi=3, y_lo=0, y_hi=3, t_lo=0, t_hi=3)
    counts = _counts(spark, [(0, 0, 0, 2), (1, 1, 1, 4), (3, 3, 3, 1)])
    mom = hs.grid_moments(counts, grid).first()
    assert mom["cells"] == 64 and mom["total"] == 7
    assert mom["mean"] == pytest.approx(0.109375)
    assert mom["sd"] == pytest.approx(0.562283, rel=1e-5)
    nb = {(r.cx, r.cy, r.cz): (r.s, r.w) for r in hs.neighbourhood_sums(counts, grid).collect()}
    assert nb == {(0, 0, 0): (6, 8), (1, 1, 1): (6, 27), (3, 3, 3): (1, 8)}
    std = {(r.cx, r.cy, r.cz): r.z_score for r in hs.gi_star(counts, grid).collect()}
    compat = {(r.cx, r.cy, r.cz): r.z_score for r in hs.gi_star(counts, grid, variant="compat").collect()}
    assert std[(0, 0, 0)] == pytest.approx(3.417986, rel=1e-6)
    assert std[(1, 1, 1)] == pytest.approx(1.360778, rel=1e-6)
    assert std[(3, 3, 3)] == pytest.approx(0.083366, rel=1e-5)
    assert compat[(0, 0, 0)] == pytest.approx(3.721031, rel=1e-6)
    assert compat[(1, 1, 1)] == pytest.approx(1.417699, rel=1e-6)
    assert compat[(3, 3, 3)] == pytest.approx(0.090757, rel=1e-5)
    assert (0, 0, 1) not in std


def test_gi_star_zero_variance_and_empty_extent(spark):
    grid = GridSpec(step=1.0, x_lo=0, x_hi=0, y_lo=0, y_hi=0, t_lo=0, t_hi=0)
    counts = _counts(spark, [(0, 0, 0, 3)])
    assert hs.gi_star(counts, grid).first()["z_score"] is None
    empty = _counts(spark, [])
    assert hs.grid_moments(empty, grid).count() == 0
    assert hs.gi_star(empty, grid).count() == 0


def test_hot_cells_rank_ties_by_cell(spark):
    scores = spark.createDataFrame(
        [(2, 0, 0, 1.0), (1, 0, 0, 1.0), (0, 0, 0, None), (5, 5, 5, 3.0)], "cx int, cy int, cz int, z_score double"
    )
    got = [(r.rank, r.cx) for r in hs.hot_cells(scores, 10).collect()]
    assert got == [(1, 5), (2, 1), (3, 2), (4, 0)]
