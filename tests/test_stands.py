"""Dense groups against a plain DBSCAN over all pairs of locations."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tessera.operators import stands
from tessera.operators.graph import component_labels
from tessera.operators.stands import dense_groups


def plain_groups(points, reach, least):
    spots = Counter((x, y) for x, y in points if x is not None and abs(x) < math.inf and abs(y) < math.inf)
    near = {p: [q for q in spots if math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) <= reach] for p in spots}
    core = {p for p in spots if sum(spots[q] for q in near[p]) >= least}
    group: dict = {}
    for p in sorted(core):
        todo = [] if p in group else [p]
        while todo:
            q = todo.pop()
            if q not in group:
                group[q] = p
                todo += [r for r in near[q] if r in core]
    for p in spots.keys() - core:
        close = [(math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2), q) for q in near[p] if q in core]
        if close:
            group[p] = group[min(close)[1]]
    total = Counter()
    for p, g in group.items():
        total[g] += spots[p]
    return sorted((*p, spots[p], p in core, *g, total[g]) for p, g in group.items())


@pytest.mark.parametrize("seed, reach, least", [(1, 0.0002, 10), (2, 0.00031, 3)])
def test_groups_equal_plain_search(spark, seed, reach, least):
    r = random.Random(seed)
    points = []
    for _ in range(25):
        x, y, wide = r.uniform(-74, -73.99), r.uniform(40.7, 40.71), r.choice([0.00005, 0.0003, 0.001])
        points += [(round(r.gauss(x, wide), r.choice([4, 5, 6])), round(r.gauss(y, wide), r.choice([4, 5, 6]))) for _ in range(60)]
    points += [(-73.5 + i * 0.0001, 40.0) for i in range(120)] * 2  # a long chain
    points += [(1.0, 1.0)] * 40 + [(1e13, 0.0)] * 12 + [(1e13 + 0.002, 0.0)] * 12 + [(None, 1.0), (float("nan"), 1.0), (float("inf"), 2.0)]
    want = plain_groups(points, reach, least)
    assert len({w[4:6] for w in want}) > 5
    for _ in range(2):
        r.shuffle(points)
        got = dense_groups(spark.createDataFrame(points, "x double, y double").repartition(3), reach, least)
        assert sorted(map(tuple, got.collect())) == want


def test_no_points_no_groups(spark):
    assert dense_groups(spark.createDataFrame([], "x double, y double"), 0.1, 1).count() == 0


def test_long_chains_are_followed_inside_squares_first(spark, monkeypatch):
    """The search over the whole map gets a few parts of a chain of 1,500 cells, not every cell."""
    searched = []

    def counted(nodes, edges):
        searched.append(nodes.distinct().count())
        return component_labels(nodes, edges)

    monkeypatch.setattr(stands, "component_labels", counted)
    points = [(i * 0.00015, 40.0 + 0.00005 * (i % 2)) for i in range(1500)]
    got = dense_groups(spark.createDataFrame(points, "x double, y double"), 0.0002, 2)
    assert got.select("group_x", "group_y", "group_n").distinct().collect() == [(0.0, 40.0, 1500)]
    assert max(searched) < 60
