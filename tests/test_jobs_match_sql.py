"""Every job against its plain DuckDB definition, on small and odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import expected_sql as E
from tessera.plans import batch, jobs, layout_jobs, sql_jobs, zone_jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "load_points": (jobs.load_points, E.LOAD_POINTS),
    "quarantine_point_lines": (jobs.quarantine_point_lines, E.QUARANTINE_POINT_LINES),
    "load_rectangles": (jobs.load_rectangles, E.LOAD_RECTANGLES),
    "quarantine_rectangles": (jobs.quarantine_rectangles, E.QUARANTINE_RECTANGLES),
    "load_trips": (jobs.load_trips, E.LOAD_TRIPS),
    "load_pickup_points": (jobs.load_pickup_points, E.LOAD_PICKUP_POINTS),
    "quarantine_trips": (jobs.quarantine_trips, E.QUARANTINE_TRIPS),
    "range_query": (jobs.range_query_landmarks, E.RANGE_QUERY),
    "range_query_interior": (jobs.range_query_interior, E.RANGE_QUERY_INTERIOR),
    "range_query_trips": (jobs.range_query_trips, E.RANGE_QUERY_TRIPS),
    "distance_query": (jobs.distance_query_landmarks, E.DISTANCE_QUERY),
    "distance_query_interior": (jobs.distance_query_interior, E.DISTANCE_QUERY_INTERIOR),
    "distance_query_trips": (jobs.distance_query_trips, E.DISTANCE_QUERY_TRIPS),
    "buffer_points": (jobs.buffer_landmarks, E.BUFFER_POINTS),
    "knn": (jobs.knn_landmarks, E.KNN),
    "knn_trips": (jobs.knn_trips, E.KNN_TRIPS),
    "range_join": (jobs.range_join_landmarks, E.RANGE_JOIN),
    "range_join_interior": (jobs.range_join_interior, E.RANGE_JOIN_INTERIOR),
    "range_join_trips": (jobs.range_join_trips, E.RANGE_JOIN_TRIPS),
    "distance_join": (jobs.distance_join_landmarks, E.DISTANCE_JOIN),
    "distance_join_interior": (jobs.distance_join_interior, E.DISTANCE_JOIN_INTERIOR),
    "distance_self_join": (jobs.distance_self_join, E.DISTANCE_SELF_JOIN),
    "range_join_grouped": (jobs.range_join_grouped, E.RANGE_JOIN_GROUPED),
    "distance_join_grouped": (jobs.distance_join_grouped, E.DISTANCE_JOIN_GROUPED),
    "hot_zones": (jobs.hot_zones, E.HOT_ZONES),
    "hot_zones_sorted": (jobs.hot_zones_sorted, E.HOT_ZONES_SORTED),
    "hot_zones_distinct": (jobs.hot_zones_distinct, E.HOT_ZONES_DISTINCT),
    "hot_zones_dropoff": (jobs.hot_zones_dropoff, E.HOT_ZONES_DROPOFF),
    "assign_cells": (jobs.assign_cells, E.ASSIGN_CELLS),
    "assign_cells_day_of_year": (jobs.assign_cells_day_of_year, E.ASSIGN_CELLS_DAY_OF_YEAR),
    "clip_to_extent": (jobs.clip_to_extent, E.CLIP_TO_EXTENT),
    "cell_counts": (jobs.cell_counts, E.CELL_COUNTS),
    "cell_counts_day_of_year": (jobs.cell_counts_day_of_year, E.CELL_COUNTS_DAY_OF_YEAR),
    "grid_moments": (jobs.grid_moments, E.GRID_MOMENTS),
    "neighbourhood_sums": (jobs.neighbourhood_sums, E.NEIGHBOURHOOD_SUMS),
    "gi_star": (jobs.gi_star, E.GI_STAR),
    "gi_star_compat": (jobs.gi_star_compat, E.GI_STAR_COMPAT),
    "hot_cells": (jobs.hot_cells, E.HOT_CELLS),
    "hot_cells_scored": (jobs.hot_cells_scored, E.HOT_CELLS_SCORED),
    "hot_cells_compat": (jobs.hot_cells_compat, E.HOT_CELLS_COMPAT),
    "hot_cells_day_of_year": (jobs.hot_cells_day_of_year, E.HOT_CELLS_DAY_OF_YEAR),
    "hot_cells_dropoff": (jobs.hot_cells_dropoff, E.HOT_CELLS_DROPOFF),
    "range_join_balanced": (layout_jobs.range_join_balanced, E.RANGE_JOIN),
    "knn_join": (layout_jobs.knn_join, E.KNN_JOIN),
    "emerging_hot_cells": (jobs.emerging_hot_cells, E.EMERGING_HOT_CELLS),
    "update_clustered_trips": (layout_jobs.update_clustered_trips, E.UPDATE_CLUSTERED_TRIPS),
    "zone_overlaps": (zone_jobs.zone_overlaps, E.ZONE_OVERLAPS),
    "heat_map": (zone_jobs.heat_map, E.HEAT_MAP),
    "distance_join_trips_self": (zone_jobs.distance_join_trips_self, E.DISTANCE_JOIN_TRIPS_SELF),
    "zone_flows": (zone_jobs.zone_flows, E.ZONE_FLOWS),
    "unzoned_pickups": (zone_jobs.unzoned_pickups, E.UNZONED_PICKUPS),
    "label_trip_zones": (zone_jobs.label_trip_zones, E.LABEL_TRIP_ZONES),
    "match_counts": (batch.match_counts, E.MATCH_COUNTS),
    "sql_range_query": (sql_jobs.sql_range_query, E.SQL_RANGE_QUERY),
    "sql_distance_query": (sql_jobs.sql_distance_query, E.SQL_DISTANCE_QUERY),
    "sql_cell_counts": (sql_jobs.sql_cell_counts, E.SQL_CELL_COUNTS),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)
