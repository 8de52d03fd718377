"""Jobs over the trip feed, zone rectangles and landmarks of one folder.

The query parameters below are part of each job's definition: the downtown
window and centre, the busy taxi stand and the join distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, GridSpec
from tessera.operators import hotspots as hs
from tessera.operators import joins
from tessera.operators.filters import Window, buffer_points, distance_query, range_query
from tessera.operators.nearest import knn
from tessera.operators.ranking import add_rank
from tessera.plans import inputs
from tessera.sources import points as point_src
from tessera.sources import rectangles as rect_src
from tessera.sources import trips as trip_src
from tessera.session import path_key, work_dir
from tessera.sources.tables import read_table
from tessera.sources.versions import store, stored

# Downtown query window, x -74.00..-73.97 and y 40.74..40.77.
DOWNTOWN = Window(-74.00, 40.74, -73.97, 40.77)
# Centre and radius of the downtown distance query and the nearest-landmark query.
CENTRE_X, CENTRE_Y, CENTRE_D = -73.985, 40.755, 0.02
KNN_K = 5
# The busy taxi stand and the radius searched around it.
STAND_X, STAND_Y, STAND_D = -73.8127, 40.6612, 0.01
# Location of the nearest-pickup query.
PICKUP_QX, PICKUP_QY = -73.98, 40.75
# Landmark-to-pickup join distance and landmark self-join distance.
LANDMARK_PICKUP_D = 0.0002
LANDMARK_PAIR_D = 0.001
# Radius of the landmark buffers.
BUFFER_RADIUS = 0.1
HOT_CELLS_K = 50


# Loaders and quarantine -------------------------------------------------------


def load_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points of the point-file table; invalid lines are skipped."""
    return inputs.point_file(spark, folder)


def load_points_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As load_points, but any invalid line fails the job."""
    raw = read_table(spark, folder, "point_lines").select("line_no", "line")
    return point_src.load_points(raw, on_error="fail")


def _quarantined(rejected: DataFrame, folder: str, table: str) -> DataFrame:
    """Write rejected rows as the next version of the table's quarantine; earlier results stay readable."""
    spark = rejected.sparkSession
    path = work_dir(spark, "quarantine", table, path_key(folder))
    store(rejected, path)
    return stored(spark, path).select(*rejected.columns)


def quarantine_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside point-file lines the loader rejects, text unchanged; returns the stored table."""
    raw = read_table(spark, folder, "point_lines").select("line_no", "line")
    return _quarantined(point_src.quarantine_point_lines(raw), folder, "point_lines")


def load_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid zone rectangles with ordered bounds; invalid rows are skipped."""
    return inputs.zones(spark, folder)


def load_rectangles_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As load_rectangles, but any invalid row fails the job."""
    raw = read_table(spark, folder, "zone_rects").select("zone_id", "rect")
    return rect_src.load_rectangles(raw, on_error="fail")


def quarantine_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside zone rows whose rectangle text the loader rejects; returns the stored table."""
    raw = read_table(spark, folder, "zone_rects").select("zone_id", "rect")
    return _quarantined(rect_src.quarantine_rectangles(raw), folder, "zone_rects")


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup time and point of every valid trip row."""
    return inputs.parsed_trips(spark, folder)


def load_trips_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As load_trips, but any invalid time or point fails the job."""
    raw = inputs.trips(spark, folder).select("trip_id", "pickup_time", "pickup_point")
    return trip_src.load_trips(raw, on_error="fail")


def load_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup location of every trip row with a valid point."""
    return inputs.pickups(spark, folder)


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside trip rows the trip loader rejects, with the reason; returns the stored table."""
    raw = inputs.trips(spark, folder).select("trip_id", "pickup_time", "pickup_point")
    return _quarantined(trip_src.quarantine_trips(raw), folder, "trip_records")


# Filters ------------------------------------------------------------------------


def range_query_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks inside the downtown window, edges included."""
    return range_query(inputs.landmarks(spark, folder), DOWNTOWN)


def range_query_interior(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks strictly inside the downtown window."""
    return range_query(inputs.landmarks(spark, folder), DOWNTOWN, boundary=False)


def range_query_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups inside the downtown window over the whole feed."""
    return range_query(inputs.pickups(spark, folder), DOWNTOWN)


def distance_query_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks within 0.02 of the downtown centre, with their distance."""
    return distance_query(inputs.landmarks(spark, folder), CENTRE_X, CENTRE_Y, CENTRE_D)


def distance_query_interior(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks strictly closer than 0.02 to the downtown centre."""
    return distance_query(inputs.landmarks(spark, folder), CENTRE_X, CENTRE_Y, CENTRE_D, boundary=False)


def distance_query_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups within 0.01 of the busy stand."""
    return distance_query(inputs.pickups(spark, folder), STAND_X, STAND_Y, STAND_D)


def buffer_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every landmark as a circle of radius 0.1 with its bounding box."""
    return buffer_points(inputs.landmarks(spark, folder), BUFFER_RADIUS)


# Nearest neighbours ---------------------------------------------------------------


def knn_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The five landmarks nearest the downtown centre."""
    return knn(inputs.landmarks(spark, folder), CENTRE_X, CENTRE_Y, KNN_K, key="landmark_id")


def knn_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickups nearest one downtown location over the whole feed."""
    return knn(inputs.pickups(spark, folder), PICKUP_QX, PICKUP_QY, KNN_K, key="trip_id")


# Joins ------------------------------------------------------------------------------


def _zone_boxes(spark, folder):
    return inputs.zones(spark, folder)


def range_join_landmarks(spark: SparkSession, folder: str, *, boundary: bool = True) -> DataFrame:
    """Every (zone, landmark) pair with the landmark inside the zone."""
    pairs = joins.range_join(inputs.landmarks(spark, folder), _zone_boxes(spark, folder), boundary=boundary)
    return pairs.select("zone_id", "rectangle", "landmark_id", "x", "y")


def range_join_interior(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone, landmark) pair with the landmark strictly inside."""
    return range_join_landmarks(spark, folder, boundary=False)


def range_join_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone, pickup row) pair with the pickup inside the zone."""
    pairs = joins.range_join(inputs.pickups(spark, folder), _zone_boxes(spark, folder).drop("rectangle"))
    return pairs.select("zone_id", "trip_id", "x", "y")


def _landmark_centres(spark, folder):
    return inputs.rename(inputs.landmarks(spark, folder), {"landmark_id": "landmark_id", "x": "lx", "y": "ly"})


def distance_join_landmarks(spark: SparkSession, folder: str, *, boundary: bool = True) -> DataFrame:
    """Every (landmark, pickup row) pair within 0.0002."""
    pairs = joins.distance_join(
        _landmark_centres(spark, folder), inputs.pickups(spark, folder), LANDMARK_PICKUP_D, cx="lx", cy="ly", x="x", y="y", boundary=boundary
    )
    return pairs.select("landmark_id", "trip_id", "distance")


def distance_join_interior(spark: SparkSession, folder: str) -> DataFrame:
    """Every (landmark, pickup row) pair strictly closer than 0.0002."""
    return distance_join_landmarks(spark, folder, boundary=False)


def distance_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered landmark pairs within 0.001, each landmark paired with itself too."""
    lm = inputs.landmarks(spark, folder)
    left = inputs.rename(lm, {"landmark_id": "left_id", "x": "lx", "y": "ly"})
    right = inputs.rename(lm, {"landmark_id": "right_id", "x": "rx", "y": "ry"})
    pairs = joins.distance_join(left, right, LANDMARK_PAIR_D, cx="lx", cy="ly", x="rx", y="ry")
    return pairs.select("left_id", "right_id", "distance")


def range_join_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone, the sorted set of landmark locations strictly inside it."""
    sets = joins.range_join_sets(inputs.landmarks(spark, folder), _zone_boxes(spark, folder), ["zone_id", "rectangle"], boundary=False)
    return sets.select("zone_id", "rectangle", "points")


def distance_join_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Per landmark, the sorted set of pickup locations strictly within 0.0002."""
    sets = joins.distance_join_sets(
        _landmark_centres(spark, folder), inputs.pickups(spark, folder), LANDMARK_PICKUP_D, ["landmark_id"], cx="lx", cy="ly", boundary=False
    )
    return sets.select("landmark_id", F.col("n_points").cast("long").alias("n_pickups"), "points")


# Hot zones --------------------------------------------------------------------------


def _hot_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    return joins.range_join_counts(points, zones, ["rectangle"]).select("rectangle", F.col("count").cast("long"))


def hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone rectangle text; a text listed k times counts k times."""
    return _hot_zones(inputs.pickups(spark, folder), _zone_boxes(spark, folder))


def hot_zones_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-zone counts with their position in rectangle-text order."""
    return add_rank(hot_zones(spark, folder), [F.col("rectangle").asc()])


def hot_zones_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per distinct rectangle text, each text counted once."""
    distinct = _zone_boxes(spark, folder).dropDuplicates(["rectangle"])
    return _hot_zones(inputs.pickups(spark, folder), distinct)


def hot_zones_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-offs per zone rectangle text."""
    return _hot_zones(inputs.dropoffs(spark, folder), _zone_boxes(spark, folder))


# Hot cells ----------------------------------------------------------------------------


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed trip with its cell: 0.01-degree x, y and day of month."""
    return hs.assign_cells(inputs.parsed_trips(spark, folder))


def assign_cells_day_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed trip with its cell, day of year as the time axis."""
    return hs.assign_cells(inputs.parsed_trips(spark, folder), GridSpec.day_of_year())


def clip_to_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose cell lies inside the default study extent."""
    return hs.clip_to_extent(assign_cells(spark, folder))


def cell_counts(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Trips per occupied cell of the extent."""
    return hs.cell_counts(inputs.parsed_trips(spark, folder), grid)


def cell_counts_day_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per occupied cell, day of year as the time axis."""
    return cell_counts(spark, folder, GridSpec.day_of_year())


def grid_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population sd of trips per cell over the whole extent."""
    return hs.grid_moments(cell_counts(spark, folder))


def neighbourhood_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Block sum and block size of every occupied cell."""
    return hs.neighbourhood_sums(cell_counts(spark, folder))


def gi_star(spark: SparkSession, folder: str) -> DataFrame:
    """Standard Gi* z-score of every occupied cell."""
    return hs.gi_star(cell_counts(spark, folder))


def gi_star_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* with the compat denominator, for comparison with published outputs."""
    return hs.gi_star(cell_counts(spark, folder), variant="compat")


def hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty cells with the highest standard Gi*."""
    return hs.hot_cells(gi_star(spark, folder), HOT_CELLS_K)


def hot_cells_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest cells by standard Gi*, with scores."""
    return hs.hot_cells(gi_star(spark, folder), HOT_CELLS_K, with_score=True)


def hot_cells_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest cells by compat Gi*, with scores."""
    return hs.hot_cells(gi_star_compat(spark, folder), HOT_CELLS_K, with_score=True)


def hot_cells_day_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest cells by standard Gi*, day of year as the time axis."""
    grid = GridSpec.day_of_year()
    return hs.hot_cells(hs.gi_star(cell_counts(spark, folder, grid), grid), HOT_CELLS_K, with_score=True)


def hot_cells_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty hottest drop-off cells by standard Gi*, with scores."""
    counts = hs.cell_counts(inputs.dropoff_trips(spark, folder))
    return hs.hot_cells(hs.gi_star(counts), HOT_CELLS_K, with_score=True)


def emerging_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with the trend of their daily Gi* score over the month."""
    return hs.emerging_cells(hs.cell_counts(inputs.parsed_trips(spark, folder)))


def hot_cell_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Connected space-time regions of cells with standard Gi* >= 1.96."""
    return hs.hot_cell_regions(gi_star(spark, folder))


def hot_cell_regions_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Connected space-time regions of cells with compat Gi* >= 1.96.

    The compat score is the one some published hot-cell outputs use, so
    these regions line up with maps drawn from such outputs.
    """
    return hs.hot_cell_regions(gi_star_compat(spark, folder))
