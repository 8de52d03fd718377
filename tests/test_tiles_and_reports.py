"""Tiles of small and large samples, and the lines of the written reports."""

from __future__ import annotations

import random

import pytest

from tests.conftest import data_dir
from tessera.operators import layout
from tessera.operators.tiling import TileOptions, overlapping_pairs
from tessera.plans import hotspot_batch, reports
from tessera.session import path_key, work_dir


def _holds(tile, x: float, y: float) -> bool:
    above = (tile.x_lo is None or tile.x_lo <= x) and (tile.y_lo is None or tile.y_lo <= y)
    return above and (tile.x_hi is None or x < tile.x_hi) and (tile.y_hi is None or y < tile.y_hi)


@pytest.mark.parametrize("make", [layout.balanced_tiles, layout.balanced_tiles_sampled])
@pytest.mark.parametrize("n", [0, 1, 2, 8, 50])
def test_tiles_hold_every_place_once(spark, make, n):
    r = random.Random(n)
    spots = [(round(r.uniform(-74, -73), 3), round(r.uniform(40, 41), 3)) for _ in range(n)]
    tiles = make(spark.createDataFrame(spots, "x double, y double")).collect()
    others = [(r.uniform(-75, 1), r.uniform(-1, 42)) for _ in range(200)]
    assert len(tiles) == 16
    assert all(sum(_holds(t, *s) for t in tiles) == 1 for s in spots + others)
    assert [t.n for t in tiles] == [sum(_holds(t, *s) for s in spots) for t in tiles]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tiles_of_a_sample_are_balanced(spark, seed):
    r = random.Random(seed)
    spots = [(r.gauss(-73.9, 0.1), r.gauss(40.7, 0.1)) for _ in range(10_000)]
    tiles = layout.balanced_tiles_sampled(spark.createDataFrame(spots, "x double, y double"), sample_rows=5000, seed=seed).collect()
    assert all(0.5 * 625 <= t.n <= 1.5 * 625 for t in tiles)


@pytest.fixture
def few_trips(spark, tmp_path) -> str:
    """A folder with six trips and three zones, made up for the test."""
    points = ["(-73.9905,40.7205)"] * 4 + ["(-73.7555,40.6555)", "(nowhere)"]
    zones = ["-74.1,40.5,-73.5,40.9", "-73.995,40.715,-73.985,40.725", "1,1,2,2"]
    for table, column, values in (("trip_records", "pickup_point", points), ("zone_rects", "rect", zones)):
        like = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows = [r.asDict() | {column: v} for r, v in zip(like.take(len(values)), values, strict=True)]
        if table == "trip_records":
            rows = [r | {"pickup_time": "2009-01-04 02:52:00"} for r in rows]
        spark.createDataFrame(rows, like.schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def test_reports_are_plain_lines_in_order_and_replaced(spark, few_trips, tmp_path):
    path = str(tmp_path / "report")
    for _ in range(2):
        reports.write_hot_zone_report(spark, few_trips, path)
        assert sorted(r.value for r in spark.read.text(path).collect()) == ['"-73.995,40.715,-73.985,40.725",4', '"-74.1,40.5,-73.5,40.9",5']
    assert [r.line for r in reports.write_results(spark, few_trips).orderBy("line_no").collect()] == ['"-73.995,40.715,-73.985,40.725",4', '"-74.1,40.5,-73.5,40.9",5']
    for _ in range(2):
        cells = reports.hot_cell_analysis(spark, few_trips)
        assert [tuple(r) for r in cells.orderBy("rank").collect()] == [(1, -7400, 4072, 4), (2, -7376, 4065, 4)]
        written = spark.read.text(work_dir(spark, "hot_cell_analysis", path_key(few_trips)))
        assert sorted(r.value for r in written.collect()) == ["-7376,4065,4", "-7400,4072,4"]


def test_batch_over_text_files_equals_the_direct_analyses(spark):
    folder = data_dir("odd")
    got = hotspot_batch.hotspot_batch(spark, folder)
    again = hotspot_batch.hotspot_batch(spark, folder)
    lines = sorted(map(tuple, got.collect()))
    cells = [f"{r.cx},{r.cy},{r.cz}" for r in sorted(reports.hot_cell_analysis(spark, folder).collect(), key=lambda r: r["rank"])]
    zones = [r.line for r in sorted(reports.write_results(spark, folder).collect(), key=lambda r: r.line_no)]
    assert lines == [(o, n, line) for o, found in enumerate((cells, zones)) for n, line in enumerate(found, 1)]
    assert sorted(map(tuple, again.collect())) == lines


def test_fields_of_text_files_keep_every_character(spark, tmp_path):
    texts = ["a;b", 'say "no"', "two\nlines", "cr\r\nlf", " padded ", ",", "\\", '\\"', "é🙂", "'", '"']
    table = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "rect string, n string")
    hotspot_batch.write_records(table, str(tmp_path / "f"), ["rect", "n"])
    got = hotspot_batch.read_records(spark, str(tmp_path / "f"), ["rect", "n"]).collect()
    assert sorted((int(r.n), r.rect) for r in got) == list(enumerate(texts))


@pytest.mark.parametrize("batch", [[("hotcells", ["a"])], [("hotcellanalysis", ["a"]), ("HotZoneAnalysis", ["a"])]])
def test_bad_batches_fail_before_they_run(spark, tmp_path, batch):
    with pytest.raises(ValueError):
        hotspot_batch.run_analyses(spark, batch, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("opts", [TileOptions(), TileOptions(max_copies=8, coarsen=2)])
def test_boxes_of_any_size_meet_once(spark, opts):
    r = random.Random(6)
    boxes = []
    for i in range(150):
        x, y, w, h = r.uniform(-5, 5), r.uniform(-5, 5), r.choice([0, 0.1, 0.5, 7]), r.choice([0, 0.1, 0.5, 7])
        boxes.append((i, round(x, 1), round(y, 1), round(round(x, 1) + w, 1), round(round(y, 1) + h, 1)))
    boxes += [(200, *boxes[0][1:]), (201, -900.0, -900.0, 900.0, 900.0)]
    want = []
    for a in boxes:
        for b in boxes:
            part = max(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3]), min(a[4], b[4])
            want += [(a[0], b[0], *part)] if a[0] < b[0] and part[0] <= part[2] and part[1] <= part[3] else []
    frame = spark.createDataFrame(boxes, "zone long, xmin double, ymin double, xmax double, ymax double")
    assert sorted(map(tuple, overlapping_pairs(frame, "zone", opts=opts).collect())) == sorted(want)
