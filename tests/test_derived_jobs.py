"""Jobs whose result no single SQL statement states: each against a brute-force
version, an exact round trip, or its law."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID
from tessera.operators import hotspots as hs
from tessera.operators import joins, layout
from tessera.plans import batch, estimates, inputs, jobs
from tessera.sources.rectangles import load_rectangles
from tessera.sources.trips import load_pickup_points, load_trips
from tessera.streaming import trips as st
from tests.conftest import data_dir

# ---------------------------------------------------------------- regions


def _regions_brute(cells: dict[tuple[int, int, int], float], threshold: float):
    hot = sorted(c for c, z in cells.items() if z is not None and z >= threshold)
    parent = {c: c for c in hot}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c in hot:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    n = (c[0] + dx, c[1] + dy, c[2] + dz)
                    if n in parent:
                        a, b = find(c), find(n)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    members: dict = {}
    for c in hot:
        members.setdefault(find(c), []).append(c)
    out = set()
    for group in members.values():
        name = min(group)
        for c in group:
            out.add((*c, name[0], name[1], name[2], len(group)))
    return out


def _region_rows(df):
    return {(r.cx, r.cy, r.cz, r.region_cx, r.region_cy, r.region_cz, r.region_size) for r in df.collect()}


def _scores(spark, cells):
    return spark.createDataFrame([(*c, z) for c, z in cells.items()], "cx int, cy int, cz int, z_score double")


def test_regions_shapes_across_blocks(spark):
    cells = {}
    for i in range(21):  # a diagonal chain through many 2-cell blocks
        cells[(i, i % 2, 0)] = 3.0
    for i in range(-3, 4):  # a chain crossing zero on every block axis
        cells[(i, -1, -1)] = 2.5
    for a in range(100, 103):  # a full 3x3x3 cube
        for b in range(100, 103):
            for c in range(5, 8):
                cells[(a, b, c)] = 4.0
    cells[(50, 50, 50)] = 9.0  # alone
    cells[(200, 200, 1)] = 1.96  # exactly the threshold: hot
    cells[(202, 200, 1)] = 2.0  # two apart: not adjacent
    cells[(201, 201, 1)] = 1.9599  # would join them, but is not hot
    cells[(300, 300, 3)] = None  # undefined score: never hot
    cells[(-7399, 4075, 15)] = 5.0
    cells[(-7398, 4076, 16)] = 5.0  # diagonal neighbour in all three axes
    got = _region_rows(hs.hot_cell_regions(_scores(spark, cells), block=2))
    assert got == _regions_brute(cells, 1.96)


def test_regions_random_grid(spark):
    rng = random.Random(3)
    cells = {(rng.randrange(12), rng.randrange(12), rng.randrange(12)): rng.uniform(0, 4) for _ in range(600)}
    got = _region_rows(hs.hot_cell_regions(_scores(spark, cells), block=4))
    assert got == _regions_brute(cells, 1.96)


def test_regions_of_trip_scores(spark):
    scores = jobs.gi_star(spark, data_dir("sf0.001"))
    cells = {(r.cx, r.cy, r.cz): r.z_score for r in scores.collect()}
    got = _region_rows(jobs.hot_cell_regions(spark, data_dir("sf0.001")))
    assert got == _regions_brute(cells, 1.96)


def test_regions_of_compat_scores(spark):
    scores = jobs.gi_star_compat(spark, data_dir("sf0.001"))
    cells = {(r.cx, r.cy, r.cz): r.z_score for r in scores.collect()}
    got = _region_rows(jobs.hot_cell_regions_compat(spark, data_dir("sf0.001")))
    assert got == _regions_brute(cells, 1.96)


def test_regions_of_no_hot_cells(spark):
    cells = {(1, 1, 1): 0.5, (2, 2, 2): None}
    assert hs.hot_cell_regions(_scores(spark, cells)).count() == 0


# ---------------------------------------------------------------- query batch


@pytest.mark.parametrize(
    "rows",
    [
        [("rangequery", "point_lines 0,0,1,1"), ("nearestquery", "point_lines 0,0 3")],
        [("rangequery", "point_lines 0,0,1,1"), ("distancequery", "point_lines 0,0")],
    ],
)
def test_query_batch_fails_before_running(spark, tmp_path, rows):
    src = tmp_path / "tables"
    src.mkdir()
    pd.DataFrame({"line_no": [0, 1], "line": ["0.5,0.5", "2,2"]}).to_parquet(src / "point_lines.parquet")
    pd.DataFrame({"query_id": range(len(rows)), "query_name": [r[0] for r in rows], "params": [r[1] for r in rows]}).to_parquet(
        src / "query_batch.parquet"
    )
    out_dir = tmp_path / "out"
    with pytest.raises(ValueError):
        batch.run_query_batch(spark, str(src), str(out_dir))
    assert not out_dir.exists()


# ---------------------------------------------------------------- balanced tiles


def _tile_of(bounds, x, y):
    hits = [
        t
        for t, x_lo, x_hi, y_lo, y_hi in bounds
        if (x_lo is None or x >= x_lo) and (x_hi is None or x < x_hi) and (y_lo is None or y >= y_lo) and (y_hi is None or y < y_hi)
    ]
    assert len(hits) == 1, (x, y, hits)
    return hits[0]


@pytest.mark.parametrize("sampled", [False, True])
def test_balanced_tiles_cover_and_count(spark, sampled):
    lm = inputs.all_landmarks(spark, data_dir("sf0.01"))
    make = layout.balanced_tiles_sampled if sampled else layout.balanced_tiles
    tiles = make(lm).collect()
    assert sorted(t.tile_id for t in tiles) == list(range(16))
    bounds = [(t.tile_id, t.x_lo, t.x_hi, t.y_lo, t.y_hi) for t in tiles]
    pts = [(r.x, r.y) for r in lm.collect() if r.x is not None and r.y is not None and math.isfinite(r.x) and math.isfinite(r.y)]
    want = {t: 0 for t in range(16)}
    for x, y in pts:
        want[_tile_of(bounds, x, y)] += 1
    assert {t.tile_id: t.n for t in tiles} == want


def test_range_join_by_tiles_equals_range_join(spark):
    folder = data_dir("sf0.01")
    lm = inputs.landmarks(spark, folder)
    tiles = layout.compute_tiles(lm)
    # Points placed exactly on tile edges, where the half-open rule decides.
    edges = [(b[1], b[3]) for b in tiles.bounds() if b[1] is not None and b[3] is not None]
    extra = spark.createDataFrame([(10_000_000 + i, x, y) for i, (x, y) in enumerate(edges)], "landmark_id long, x double, y double")
    pts = lm.unionByName(extra)
    zones = inputs.zones(spark, folder).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    edge_zones = spark.createDataFrame(
        [(90_000 + i, x, y, x, y) for i, (x, y) in enumerate(edges)], "zone_id long, xmin double, ymin double, xmax double, ymax double"
    )
    zones = zones.unionByName(edge_zones)
    by_tiles = layout.range_join_by_tiles(pts, zones, tiles).select("zone_id", "landmark_id")
    plain = joins.range_join(pts, zones).select("zone_id", "landmark_id")
    assert sorted(by_tiles.collect()) == sorted(plain.collect())
    assigned = layout.assign_to_tiles(zones, tiles).groupBy("zone_id").count()
    assert assigned.filter("count < 1").count() == 0
    assert assigned.count() == zones.count()


# ---------------------------------------------------------------- estimates


def test_approx_occupied_cells_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = jobs.cell_counts(spark, folder).count()
    est = estimates.approx_occupied_cells(spark, folder).first()["cells"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_hot_zones_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = {r.rectangle: r["count"] for r in jobs.hot_zones(spark, folder).collect()}
    est = estimates.approx_hot_zones(spark, folder).collect()
    assert est
    for r in est:
        assert r.rectangle in exact
        if r.sample_count >= 100:
            assert abs(r.est_count - exact[r.rectangle]) <= 5 * r.rel_error * exact[r.rectangle]


# ---------------------------------------------------------------- indexed suite


def test_indexed_suite_agrees(spark):
    rows = batch.indexed_query_suite(spark, data_dir("sf0.001")).collect()
    by = {(r.block, r.indexed): r.n for r in rows}
    assert len(by) == 8
    for block in batch.INDEX_BLOCKS:
        assert by[(block, True)] == by[(block, False)]
    assert by[("knn", False)] == jobs.knn_landmarks(spark, data_dir("sf0.001")).count()
    assert by[("range_join", False)] == jobs.range_join_grouped(spark, data_dir("sf0.001")).count()


# ---------------------------------------------------------------- streams


def _split_feed(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "trip_records.parquet")).toPandas()
    half = len(raw) // 2
    src = tmp_path / "feed"
    src.mkdir()
    return raw, half, src


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_cell_counts_survive_restart(spark, tmp_path):
    raw, half, src = _split_feed(spark, tmp_path)
    paths = st.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))

    def batch_counts(frame):
        trips = load_trips(spark.createDataFrame(frame).select("trip_id", "pickup_time", "pickup_point"))
        return _rows(hs.cell_counts(trips, DEFAULT_GRID))

    raw.iloc[:half].to_parquet(src / "part-0.parquet")
    first = st.stream_cell_counts(st.read_trip_stream(spark, str(src)), paths)
    assert _rows(first) == batch_counts(raw.iloc[:half])
    raw.iloc[half:].to_parquet(src / "part-1.parquet")
    second = st.stream_cell_counts(st.read_trip_stream(spark, str(src)), paths)
    assert _rows(second) == batch_counts(raw)
    # A restart with no new files changes nothing.
    third = st.stream_cell_counts(st.read_trip_stream(spark, str(src)), paths)
    assert _rows(third) == batch_counts(raw)


def test_stream_load_trips_appends_each_row_once(spark, tmp_path):
    raw, half, src = _split_feed(spark, tmp_path)
    paths = st.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))
    want = _rows(load_trips(spark.createDataFrame(raw).select("trip_id", "pickup_time", "pickup_point")))
    raw.iloc[:half].to_parquet(src / "part-0.parquet")
    st.stream_load_trips(st.read_trip_stream(spark, str(src)), paths)
    raw.iloc[half:].to_parquet(src / "part-1.parquet")
    st.stream_load_trips(st.read_trip_stream(spark, str(src)), paths)
    again = st.stream_load_trips(st.read_trip_stream(spark, str(src)), paths)
    assert _rows(again) == want


# ---------------------------------------------------------------- join strategies


def _hot_points(spark):
    rows = [(i, 0.5, 0.5) for i in range(300)]  # a third of the rows at one spot
    rows += [(1000 + i, (i % 30) * 0.1, (i // 30) * 0.1) for i in range(600)]
    rows += [(5000, -0.0, 0.0), (5001, 0.0, -0.0), (5002, None, 1.0), (5003, float("nan"), 1.0), (5004, float("inf"), 0.0)]
    return spark.createDataFrame(rows, "pid long, x double, y double")


def _zones(spark):
    rows = [(1, 0.0, 0.0, 1.0, 1.0), (2, 0.0, 0.0, 1.0, 1.0), (3, 0.45, 0.45, 0.55, 0.55), (4, 2.0, 2.0, 2.0, 2.0), (5, -5.0, -5.0, 50.0, 50.0)]
    return spark.createDataFrame(rows, "zone_id long, xmin double, ymin double, xmax double, ymax double")


SHUFFLED = joins.TileOptions(broadcast_rows=0, hot_sample=1.0, hot_share=0.05)


def _finite_points(spark):
    return [(r.pid, r.x, r.y) for r in _hot_points(spark).collect() if r.x is not None and math.isfinite(r.x) and math.isfinite(r.y)]


@pytest.mark.parametrize("opts", [joins.DEFAULT_TILES, SHUFFLED], ids=["broadcast", "shuffled"])
def test_range_forms_on_a_hot_spot(spark, opts):
    pts, zones = _hot_points(spark), _zones(spark)
    brute = {}
    for z in zones.collect():
        brute[z.zone_id] = [(p[1], p[2]) for p in _finite_points(spark) if z.xmin <= p[1] <= z.xmax and z.ymin <= p[2] <= z.ymax]
    counts = {r.zone_id: r["count"] for r in joins.range_join_counts(pts, zones, ["zone_id"], boundary=True, opts=opts).collect()}
    assert counts == {k: len(v) for k, v in brute.items() if v}
    total = joins.range_join_count(pts, zones, opts=opts).first()["n"]
    assert total == sum(len(v) for v in brute.values())
    sets = {r.zone_id: ([(p.x, p.y) for p in r.points], r.n_points) for r in joins.range_join_sets(pts, zones, ["zone_id"], boundary=True, opts=opts).collect()}
    want = {k: (sorted({(x + 0.0, y + 0.0) for x, y in v}), len(v)) for k, v in brute.items() if v}
    assert sets == want
    pairs = joins.range_join(pts, zones, opts=opts).select("zone_id", "pid").collect()
    assert len(pairs) == total


@pytest.mark.parametrize("opts", [joins.DEFAULT_TILES, SHUFFLED], ids=["broadcast", "shuffled"])
def test_distance_forms_on_a_hot_spot(spark, opts):
    pts = _hot_points(spark)
    fin = _finite_points(spark)
    d = 0.1
    want = sum(1 for a in fin for b in fin if math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) <= d)
    assert joins.distance_join_count(pts, pts, d, opts=opts).first()["n"] == want
    centres = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.0, 0.0), (3, 9.0, 9.0)], "cid long, cx double, cy double")
    sets = joins.distance_join_sets(centres, pts, d, ["cid"], cx="cx", cy="cy", boundary=False, opts=opts).collect()
    got = {r.cid: ([(p.x, p.y) for p in r.points], r.n_points) for r in sets}
    expect = {}
    for c in centres.collect():
        near = [(p[1], p[2]) for p in fin if math.sqrt((p[1] - c.cx) ** 2 + (p[2] - c.cy) ** 2) < d]
        if near:
            expect[c.cid] = (sorted({(x + 0.0, y + 0.0) for x, y in near}), len(near))
    assert got == expect
    assert joins.distance_join_count(pts, pts, -1.0, opts=opts).first()["n"] == 0


def _brute_cuts(values, parts):
    counts: dict[int, int] = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    tot, cum, cuts = sum(counts.values()), 0, {}
    for b in sorted(counts):
        cum += counts[b]
        for i in range(1, parts):
            if i not in cuts and cum * parts >= i * tot:
                cuts[i] = b
    return [cuts.get(i) for i in range(1, parts)]


def test_tile_cuts_over_many_blocks(spark):
    lm = inputs.landmarks(spark, data_dir("sf0.01"))
    size = 1e-5  # fine bins, so the histogram spans many blocks of running counts
    tiles = layout.compute_tiles(lm, nx=4, ny=4, bin_size=size)
    pts = [(r.x, r.y) for r in lm.collect() if r.x is not None and math.isfinite(r.x) and math.isfinite(r.y)]
    xb = [math.floor(x / size) for x, _ in pts]
    assert max(xb) // layout.CUM_BLOCK - min(xb) // layout.CUM_BLOCK > 10
    assert tiles.x_cuts == _brute_cuts(xb, 4)
    for s in range(4):
        lo = tiles.x_cuts[s - 1] if s > 0 else None
        hi = tiles.x_cuts[s] if s < 3 else None
        ys = [math.floor(y / size) for (x, y), b in zip(pts, xb) if (lo is None or b > lo) and (hi is None or b <= hi)]
        assert tiles.y_cuts[s] == _brute_cuts(ys, 4)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tile_join_matches_all_pairs(spark, seed):
    rng = random.Random(seed)
    grid = [round(rng.uniform(-2, 2), 1) for _ in range(12)]  # coarse values, so edges and repeats are common
    pts = [(i, rng.choice(grid), rng.choice(grid)) for i in range(150)]
    pts += [(900, None, 0.0), (901, float("nan"), 0.0), (902, float("-inf"), 1.0)]
    rects = []
    for j in range(25):
        a, b = rng.choice(grid), rng.choice(grid)
        w, h = rng.choice([0.0, 0.1, 0.5, 3.0]), rng.choice([0.0, 0.2, 1.0])
        rects.append((j, a, b, a + w, b + h))
    rects.append((99, 1.0, 1.0, 0.0, 0.0))  # inverted bounds never match
    p_df = spark.createDataFrame(pts, "pid long, x double, y double")
    r_df = spark.createDataFrame(rects, "rid long, xmin double, ymin double, xmax double, ymax double")
    opts = [
        joins.DEFAULT_TILES,
        joins.TileOptions(tile_size=0.07, max_copies=16, coarsen=4),
        joins.TileOptions(tile_size=0.3, broadcast_rows=0, hot_sample=1.0, hot_share=0.01),
    ]
    for boundary in (True, False):
        want = sorted(
            (r[0], p[0])
            for r in rects
            for p in pts
            if p[1] is not None
            and math.isfinite(p[1])
            and math.isfinite(p[2])
            and r[1] <= r[3]
            and r[2] <= r[4]
            and ((r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4]) if boundary else (r[1] < p[1] < r[3] and r[2] < p[2] < r[4]))
        )
        for o in opts:
            got = joins.range_join(p_df, r_df, boundary=boundary, opts=o).select("rid", "pid").collect()
            assert sorted(tuple(r) for r in got) == want, (boundary, o)
    d = 0.35
    want_d = sorted(
        (a[0], b[0])
        for a in pts
        for b in pts
        if a[1] is not None and b[1] is not None and all(map(math.isfinite, (a[1], a[2], b[1], b[2])))
        and math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) <= d
    )
    left = p_df.withColumnsRenamed({"pid": "lid", "x": "lx", "y": "ly"})
    for o in opts[::2]:
        got = joins.distance_join(left, p_df, d, cx="lx", cy="ly", x="x", y="y", opts=o).select("lid", "pid").collect()
        assert sorted(tuple(r) for r in got) == want_d


def test_stream_hot_zones_survive_restart(spark, tmp_path):
    raw, half, src = _split_feed(spark, tmp_path)
    zones = inputs.zones(spark, data_dir("sf0.001"))
    paths = st.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))

    def batch_counts(frame):
        pick = load_pickup_points(spark.createDataFrame(frame).select("trip_id", "pickup_point"))
        return _rows(joins.range_join_counts(pick, zones, ["rectangle"]).select("rectangle", F.col("count").cast("long")))

    raw.iloc[:half].to_parquet(src / "part-0.parquet")
    first = st.stream_hot_zones(st.read_trip_stream(spark, str(src)), zones, paths)
    assert _rows(first) == batch_counts(raw.iloc[:half])
    raw.iloc[half:].to_parquet(src / "part-1.parquet")
    st.stream_hot_zones(st.read_trip_stream(spark, str(src)), zones, paths)
    again = st.stream_hot_zones(st.read_trip_stream(spark, str(src)), zones, paths)
    assert _rows(again) == batch_counts(raw)


def test_read_back_lines_across_splits(spark, tmp_path):
    from tessera.sources.writers import read_back_lines

    path = str(tmp_path / "lines")
    lines = [f"line {i:05d}" for i in range(3000)]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many splits of the one part file
    try:
        got = read_back_lines(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line_no for r in got] == list(range(1, 3001))
    assert [r.line for r in got] == lines


def test_add_rank_over_many_partitions(spark):
    from tessera.operators.ranking import add_rank

    rng = random.Random(9)
    keys = rng.sample(range(1_000_000), 20_000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string").repartition(13)
    got = add_rank(df, [F.col("k").asc()], partitions=11).select("rank", "k").collect()
    assert sorted((r["rank"], r.k) for r in got) == list(enumerate(sorted(keys), start=1))


def test_stream_hot_cells_survive_restart(spark, tmp_path):
    raw, half, src = _split_feed(spark, tmp_path)
    paths = st.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))

    def batch_top(frame):
        trips = load_trips(spark.createDataFrame(frame).select("trip_id", "pickup_time", "pickup_point"))
        top = hs.hot_cells(hs.gi_star(hs.cell_counts(trips, DEFAULT_GRID), DEFAULT_GRID), 50, with_score=True)
        return [(r["rank"], r.cx, r.cy, r.cz, round(r.z_score, 9)) for r in top.orderBy("rank").collect()]

    def stream_top():
        got = st.stream_hot_cells(st.read_trip_stream(spark, str(src)), paths)
        return [(r["rank"], r.cx, r.cy, r.cz, round(r.z_score, 9)) for r in got.orderBy("rank").collect()]

    raw.iloc[:half].to_parquet(src / "part-0.parquet")
    assert stream_top() == batch_top(raw.iloc[:half])
    raw.iloc[half:].to_parquet(src / "part-1.parquet")
    assert stream_top() == batch_top(raw)
    assert stream_top() == batch_top(raw)
