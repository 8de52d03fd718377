"""DuckDB statements stating what the jobs in :mod:`tessera.plans.jobs` return.

They read the raw tables as views named after them and are written as plain
definitions: every join tests all pairs and no tiling, salting or ranking
helper is shared with the Spark code, so they check it independently. Doubles
are written as ``1e-2``-style literals or cast explicitly, because a bare
``0.01`` is a DECIMAL in DuckDB.
"""

from __future__ import annotations

# Text patterns; the same rules as tessera.functions.parsing.
_NUM = r"[+-]?(?:[0-9]{1,300}(?:\.[0-9]*)?|\.[0-9]+)"
_FIELD = rf"\s*{_NUM}\s*"
_POINT_LINE = rf"^{_FIELD},{_FIELD}(?:,[\s\S]*)?\z"
_POINT_PAIR = rf"^{_FIELD},{_FIELD}\z"
_RECT = rf"^{_FIELD},{_FIELD},{_FIELD},{_FIELD}\z"
_WALL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _num(field: str) -> str:
    return f"TRY_CAST(regexp_replace({field}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"


def _ok(text: str, pattern: str) -> str:
    return f"coalesce(regexp_matches({text}, '{pattern}'), false)"


def _trip_point(col: str) -> str:
    return f"replace(replace({col}, '(', ''), ')', '')"


def _ts(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{_WALL}') THEN TRY_CAST({col} AS TIMESTAMP) END"


_PT = _trip_point("pickup_point")
_DT = _trip_point("dropoff_point")

# Parsed views shared by the statements below.
POINTS_CTE = f"""points AS (
  SELECT line_no, {_num("split_part(line, ',', 1)")} AS x, {_num("split_part(line, ',', 2)")} AS y
  FROM point_lines WHERE {_ok("line", _POINT_LINE)})"""

ZONES_CTE = f"""zraw AS (
  SELECT zone_id, rect,
         {_num("split_part(rect, ',', 1)")} AS x1, {_num("split_part(rect, ',', 2)")} AS y1,
         {_num("split_part(rect, ',', 3)")} AS x2, {_num("split_part(rect, ',', 4)")} AS y2
  FROM zone_rects WHERE {_ok("rect", _RECT)}),
zones AS (
  SELECT zone_id, rect AS rectangle, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax FROM zraw)"""

PICKUPS_CTE = f"""pickups AS (
  SELECT trip_id, {_num(f"split_part({_PT}, ',', 1)")} AS x, {_num(f"split_part({_PT}, ',', 2)")} AS y
  FROM trip_records WHERE {_ok(_PT, _POINT_PAIR)})"""

DROPOFFS_CTE = f"""dropoffs AS (
  SELECT trip_id, {_num(f"split_part({_DT}, ',', 1)")} AS x, {_num(f"split_part({_DT}, ',', 2)")} AS y
  FROM trip_records WHERE {_ok(_DT, _POINT_PAIR)})"""

TRIPS_CTE = f"""trips AS (
  SELECT trip_id, {_ts("pickup_time")} AS pickup_ts,
         {_num(f"split_part({_PT}, ',', 1)")} AS x, {_num(f"split_part({_PT}, ',', 2)")} AS y
  FROM trip_records
  WHERE {_ok(_PT, _POINT_PAIR)} AND {_ts("pickup_time")} IS NOT NULL)"""

DROPOFF_TRIPS_CTE = f"""trips AS (
  SELECT trip_id, {_ts("dropoff_time")} AS pickup_ts,
         {_num(f"split_part({_DT}, ',', 1)")} AS x, {_num(f"split_part({_DT}, ',', 2)")} AS y
  FROM trip_records
  WHERE {_ok(_DT, _POINT_PAIR)} AND {_ts("dropoff_time")} IS NOT NULL)"""

LANDMARKS_CTE = """lm AS (
  SELECT landmark_id, x, y FROM landmarks
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
    AND NOT isinf(x) AND NOT isinf(y))"""

LOAD_POINTS = f"WITH {POINTS_CTE} SELECT line_no, x, y FROM points"

QUARANTINE_POINT_LINES = f"SELECT line_no, line FROM point_lines WHERE NOT {_ok('line', _POINT_LINE)}"

LOAD_RECTANGLES = f"WITH {ZONES_CTE} SELECT zone_id, rectangle, xmin, ymin, xmax, ymax FROM zones"

QUARANTINE_RECTANGLES = f"SELECT zone_id, rect FROM zone_rects WHERE NOT {_ok('rect', _RECT)}"

LOAD_TRIPS = f"WITH {TRIPS_CTE} SELECT trip_id, CAST(pickup_ts AS TIMESTAMP) AS pickup_ts, x, y FROM trips"

LOAD_PICKUP_POINTS = f"WITH {PICKUPS_CTE} SELECT trip_id, x, y FROM pickups"

QUARANTINE_TRIPS = f"""
SELECT trip_id, pickup_time, pickup_point,
       CASE WHEN t_bad AND p_bad THEN 'both' WHEN t_bad THEN 'time' ELSE 'point' END AS reason
FROM (SELECT trip_id, pickup_time, pickup_point,
             ({_ts("pickup_time")}) IS NULL AS t_bad, NOT {_ok(_PT, _POINT_PAIR)} AS p_bad
      FROM trip_records)
WHERE t_bad OR p_bad"""

_WINDOW = "x >= CAST(-74.00 AS DOUBLE) AND x <= CAST(-73.97 AS DOUBLE) AND y >= CAST(40.74 AS DOUBLE) AND y <= CAST(40.77 AS DOUBLE)"
_WINDOW_STRICT = "x > CAST(-74.00 AS DOUBLE) AND x < CAST(-73.97 AS DOUBLE) AND y > CAST(40.74 AS DOUBLE) AND y < CAST(40.77 AS DOUBLE)"

RANGE_QUERY = f"WITH {LANDMARKS_CTE} SELECT landmark_id, x, y FROM lm WHERE {_WINDOW}"
RANGE_QUERY_INTERIOR = f"WITH {LANDMARKS_CTE} SELECT landmark_id, x, y FROM lm WHERE {_WINDOW_STRICT}"
RANGE_QUERY_TRIPS = f"WITH {PICKUPS_CTE} SELECT trip_id, x, y FROM pickups WHERE {_WINDOW}"


def _dist(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


_CENTRE_DIST = _dist("x", "y", "CAST(-73.985 AS DOUBLE)", "CAST(40.755 AS DOUBLE)")

DISTANCE_QUERY = f"""WITH {LANDMARKS_CTE}
SELECT landmark_id, x, y, {_CENTRE_DIST} AS distance FROM lm WHERE {_CENTRE_DIST} <= CAST(0.02 AS DOUBLE)"""
DISTANCE_QUERY_INTERIOR = f"""WITH {LANDMARKS_CTE}
SELECT landmark_id, x, y, {_CENTRE_DIST} AS distance FROM lm WHERE {_CENTRE_DIST} < CAST(0.02 AS DOUBLE)"""

_STAND_DIST = _dist("x", "y", "CAST(-73.8127 AS DOUBLE)", "CAST(40.6612 AS DOUBLE)")
DISTANCE_QUERY_TRIPS = f"""WITH {PICKUPS_CTE}
SELECT trip_id, x, y, {_STAND_DIST} AS distance FROM pickups WHERE {_STAND_DIST} <= CAST(0.01 AS DOUBLE)"""

BUFFER_POINTS = f"""WITH {LANDMARKS_CTE}
SELECT landmark_id, x, y, CAST(0.1 AS DOUBLE) AS radius,
       x - CAST(0.1 AS DOUBLE) AS xmin, y - CAST(0.1 AS DOUBLE) AS ymin,
       x + CAST(0.1 AS DOUBLE) AS xmax, y + CAST(0.1 AS DOUBLE) AS ymax FROM lm"""

KNN = f"""WITH {LANDMARKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY d, landmark_id) AS INTEGER) AS rank, landmark_id, d AS distance
FROM (SELECT landmark_id, {_CENTRE_DIST} AS d FROM lm) ORDER BY d, landmark_id LIMIT 5"""

_PICKUP_Q = _dist("x", "y", "CAST(-73.98 AS DOUBLE)", "CAST(40.75 AS DOUBLE)")
KNN_TRIPS = f"""WITH {PICKUPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY d, trip_id) AS INTEGER) AS rank, trip_id, d AS distance
FROM (SELECT trip_id, {_PICKUP_Q} AS d FROM pickups) ORDER BY d, trip_id LIMIT 5"""

_IN_ZONE = "p.x >= z.xmin AND p.x <= z.xmax AND p.y >= z.ymin AND p.y <= z.ymax"
_IN_ZONE_STRICT = "p.x > z.xmin AND p.x < z.xmax AND p.y > z.ymin AND p.y < z.ymax"

RANGE_JOIN = f"""WITH {ZONES_CTE}, {LANDMARKS_CTE}
SELECT z.zone_id, z.rectangle, p.landmark_id, p.x, p.y FROM zones z JOIN lm p ON {_IN_ZONE}"""
RANGE_JOIN_INTERIOR = f"""WITH {ZONES_CTE}, {LANDMARKS_CTE}
SELECT z.zone_id, z.rectangle, p.landmark_id, p.x, p.y FROM zones z JOIN lm p ON {_IN_ZONE_STRICT}"""
RANGE_JOIN_TRIPS = f"""WITH {ZONES_CTE}, {PICKUPS_CTE}
SELECT z.zone_id, p.trip_id, p.x, p.y FROM zones z JOIN pickups p ON {_IN_ZONE}"""

_LP = _dist("l.x", "l.y", "p.x", "p.y")
DISTANCE_JOIN = f"""WITH {LANDMARKS_CTE}, {PICKUPS_CTE}
SELECT l.landmark_id, p.trip_id, {_LP} AS distance FROM lm l JOIN pickups p ON {_LP} <= CAST(0.0002 AS DOUBLE)"""
DISTANCE_JOIN_INTERIOR = f"""WITH {LANDMARKS_CTE}, {PICKUPS_CTE}
SELECT l.landmark_id, p.trip_id, {_LP} AS distance FROM lm l JOIN pickups p ON {_LP} < CAST(0.0002 AS DOUBLE)"""

_LR = _dist("l.x", "l.y", "r.x", "r.y")
DISTANCE_SELF_JOIN = f"""WITH {LANDMARKS_CTE}
SELECT l.landmark_id AS left_id, r.landmark_id AS right_id, {_LR} AS distance
FROM lm l JOIN lm r ON {_LR} <= CAST(0.001 AS DOUBLE)"""

RANGE_JOIN_GROUPED = f"""WITH {ZONES_CTE}, {LANDMARKS_CTE}
SELECT zone_id, rectangle, list_sort(list(DISTINCT {{'x': x, 'y': y}})) AS points
FROM (SELECT z.zone_id, z.rectangle, p.x, p.y FROM zones z JOIN lm p ON {_IN_ZONE_STRICT})
GROUP BY zone_id, rectangle"""

DISTANCE_JOIN_GROUPED = f"""WITH {LANDMARKS_CTE}, {PICKUPS_CTE}
SELECT landmark_id, count(*) AS n_pickups, list_sort(list(DISTINCT {{'x': x, 'y': y}})) AS points
FROM (SELECT l.landmark_id, p.x, p.y FROM lm l JOIN pickups p ON {_LP} < CAST(0.0002 AS DOUBLE))
GROUP BY landmark_id"""


def _hot_zones(points_cte: str, points: str, zones: str = "zones") -> str:
    return f"""WITH {ZONES_CTE}, {points_cte}
SELECT z.rectangle, count(*) AS count FROM {zones} z JOIN {points} p ON {_IN_ZONE} GROUP BY z.rectangle"""


HOT_ZONES = _hot_zones(PICKUPS_CTE, "pickups")
HOT_ZONES_DISTINCT = _hot_zones(PICKUPS_CTE, "pickups", "(SELECT DISTINCT rectangle, xmin, ymin, xmax, ymax FROM zones)")
HOT_ZONES_DROPOFF = _hot_zones(DROPOFFS_CTE, "dropoffs")
HOT_ZONES_SORTED = f"""SELECT rectangle, count, CAST(row_number() OVER (ORDER BY rectangle COLLATE "C") AS INTEGER) AS rank
FROM ({HOT_ZONES})"""
HOT_ZONE_ANALYSIS = HOT_ZONES_SORTED
WRITE_RESULTS = f"""SELECT CAST(rank AS INTEGER) AS line_no, '"' || rectangle || '",' || CAST(count AS VARCHAR) AS line
FROM ({HOT_ZONES_SORTED})"""


def _cells(trips_cte: str, time_fn: str) -> str:
    return f"""WITH {trips_cte}
SELECT trip_id, CAST(floor(x / 1e-2) AS INTEGER) AS cx, CAST(floor(y / 1e-2) AS INTEGER) AS cy,
       CAST({time_fn}(pickup_ts) AS INTEGER) AS cz FROM trips"""


ASSIGN_CELLS = _cells(TRIPS_CTE, "day")
ASSIGN_CELLS_DAY_OF_YEAR = _cells(TRIPS_CTE, "dayofyear")


def _clip(cells_sql: str, t_hi: int) -> str:
    return f"""SELECT * FROM ({cells_sql})
WHERE cx BETWEEN -7450 AND -7370 AND cy BETWEEN 4050 AND 4090 AND cz BETWEEN 1 AND {t_hi}"""


CLIP_TO_EXTENT = _clip(ASSIGN_CELLS, 31)


def _counts(cells_sql: str, t_hi: int) -> str:
    return f"SELECT cx, cy, cz, count(*) AS n FROM ({_clip(cells_sql, t_hi)}) GROUP BY cx, cy, cz"


CELL_COUNTS = _counts(ASSIGN_CELLS, 31)
CELL_COUNTS_DAY_OF_YEAR = _counts(ASSIGN_CELLS_DAY_OF_YEAR, 366)


def _moments(counts_sql: str, n_cells: int) -> str:
    return f"""SELECT CAST({n_cells} AS BIGINT) AS cells, CAST(sum(n) AS BIGINT) AS total,
       CAST(sum(n * n) AS BIGINT) AS sum_sq,
       sum(n) / CAST({n_cells} AS DOUBLE) AS mean,
       sqrt(greatest(sum(CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) / CAST({n_cells} AS DOUBLE)
                     - (sum(n) / CAST({n_cells} AS DOUBLE)) * (sum(n) / CAST({n_cells} AS DOUBLE)), 0)) AS sd
FROM ({counts_sql}) HAVING count(*) > 0"""


N_DAY_OF_MONTH = 81 * 41 * 31
N_DAY_OF_YEAR = 81 * 41 * 366
GRID_MOMENTS = _moments(CELL_COUNTS, N_DAY_OF_MONTH)


def _neighbourhood(counts_sql: str, t_hi: int) -> str:
    width = "(least({c} + 1, {hi}) - greatest({c} - 1, {lo}) + 1)"
    w = " * ".join(
        [
            width.format(c="a.cx", lo=-7450, hi=-7370),
            width.format(c="a.cy", lo=4050, hi=4090),
            width.format(c="a.cz", lo=1, hi=t_hi),
        ]
    )
    return f"""SELECT a.cx, a.cy, a.cz, a.n, CAST(sum(b.n) AS BIGINT) AS s, CAST({w} AS INTEGER) AS w
FROM ({counts_sql}) a JOIN ({counts_sql}) b
  ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AND abs(a.cz - b.cz) <= 1
GROUP BY a.cx, a.cy, a.cz, a.n"""


NEIGHBOURHOOD_SUMS = _neighbourhood(CELL_COUNTS, 31)


def _gi(counts_sql: str, t_hi: int, n_cells: int, compat: bool) -> str:
    big_n = f"CAST({n_cells} AS DOUBLE)"
    inner = (
        f"(({big_n} * w - w * w) / {big_n} - 1.0)" if compat else f"(({big_n} * w - w * w) / ({big_n} - 1.0))"
    )
    return f"""SELECT cx, cy, cz,
       CASE WHEN {inner} > 0 AND m.sd > 0 THEN (s - m.mean * w) / (m.sd * sqrt({inner})) END AS z_score
FROM (SELECT cx, cy, cz, CAST(s AS DOUBLE) AS s, CAST(w AS DOUBLE) AS w FROM ({_neighbourhood(counts_sql, t_hi)})) nb,
     ({_moments(counts_sql, n_cells)}) m"""


GI_STAR = _gi(CELL_COUNTS, 31, N_DAY_OF_MONTH, False)
GI_STAR_COMPAT = _gi(CELL_COUNTS, 31, N_DAY_OF_MONTH, True)


def _top(scores_sql: str, with_score: bool, k: int = 50) -> str:
    order = "z_score DESC NULLS LAST, cx, cy, cz"
    score = ", z_score" if with_score else ""
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, cx, cy, cz{score}
FROM ({scores_sql}) ORDER BY {order} LIMIT {k}"""


HOT_CELLS = _top(GI_STAR, False)
HOT_CELLS_SCORED = _top(GI_STAR, True)
HOT_CELLS_COMPAT = _top(GI_STAR_COMPAT, True)
HOT_CELLS_DAY_OF_YEAR = _top(_gi(CELL_COUNTS_DAY_OF_YEAR, 366, N_DAY_OF_YEAR, False), True)
HOT_CELLS_DROPOFF = _top(_gi(_counts(_cells(DROPOFF_TRIPS_CTE, "day"), 31), 31, N_DAY_OF_MONTH, False), True)
HOT_CELL_ANALYSIS = _top(GI_STAR_COMPAT, False)
HOT_CELL_ANALYSIS_SCORED = HOT_CELLS_COMPAT

MATCH_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS query, CAST(count(*) AS BIGINT) AS n FROM ({sql})"
    for name, sql in [
        ("range_query", RANGE_QUERY),
        ("range_query_interior", RANGE_QUERY_INTERIOR),
        ("distance_query", DISTANCE_QUERY),
        ("range_join", RANGE_JOIN),
        ("distance_join", DISTANCE_JOIN),
        ("distance_self_join", DISTANCE_SELF_JOIN),
        ("range_query_trips", RANGE_QUERY_TRIPS),
        ("range_join_trips", RANGE_JOIN_TRIPS),
    ]
)

CLUSTER_POINTS = f"""WITH {LANDMARKS_CTE}
SELECT CAST(floor(x / 1e-2) AS INTEGER) AS tx, CAST(floor(y / 1e-2) AS INTEGER) AS ty, count(*) AS n,
       min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM lm GROUP BY 1, 2"""

CLUSTER_TRIPS = f"""WITH {TRIPS_CTE}
SELECT CAST(pickup_ts AS DATE) AS day, CAST(floor(x / 5e-2) AS INTEGER) AS tx,
       CAST(floor(y / 5e-2) AS INTEGER) AS ty, count(*) AS n
FROM trips GROUP BY 1, 2, 3"""

KNN_JOIN = f"""WITH {PICKUPS_CTE}, {LANDMARKS_CTE},
spots AS (SELECT DISTINCT x, y FROM pickups),
ranked AS (SELECT p.x, p.y, l.landmark_id, {_LP} AS distance,
                  row_number() OVER (PARTITION BY p.x, p.y ORDER BY {_LP}, l.landmark_id) AS rank
           FROM spots p, lm l)
SELECT trip_id, CAST(rank AS INTEGER) AS rank, landmark_id, distance FROM pickups JOIN ranked USING (x, y) WHERE rank <= 5"""
RANGE_QUERY_CLUSTERED = RANGE_QUERY
KNN_CLUSTERED = KNN
SQL_RANGE_QUERY = RANGE_QUERY
SQL_DISTANCE_QUERY = DISTANCE_QUERY
SQL_CELL_COUNTS = CELL_COUNTS
STREAM_LOAD_TRIPS = LOAD_TRIPS
STREAM_HOT_ZONES = HOT_ZONES
STREAM_CELL_COUNTS = CELL_COUNTS
STREAM_HOT_CELLS = HOT_CELLS_SCORED


def _cuts(values_sql: str, group: str) -> str:
    """Cut bins: smallest bin whose running count reaches i/4 of its group."""
    part = f"PARTITION BY {group}" if group else ""
    return f"""SELECT {group + ',' if group else ''} i,
       min(b) FILTER (WHERE cum * 4 >= i * tot) AS cut
FROM (SELECT {group + ',' if group else ''} b, sum(c) OVER ({part} ORDER BY b) AS cum,
             sum(c) OVER ({part}) AS tot
      FROM (SELECT {group + ',' if group else ''} b, count(*) AS c FROM ({values_sql}) GROUP BY ALL)),
     (SELECT unnest([1, 2, 3]) AS i)
GROUP BY ALL"""


BALANCED_TILES = f"""WITH {LANDMARKS_CTE},
bins AS (SELECT CAST(floor(x / 1e-3) AS BIGINT) AS bx, CAST(floor(y / 1e-3) AS BIGINT) AS yb FROM lm),
xc AS ({_cuts("SELECT bx AS b FROM bins", "")}),
xcuts AS (SELECT (SELECT cut FROM xc WHERE i = 1) AS c1, (SELECT cut FROM xc WHERE i = 2) AS c2,
                 (SELECT cut FROM xc WHERE i = 3) AS c3),
strips AS (SELECT CASE WHEN bx <= c1 THEN 0 WHEN bx <= c2 THEN 1 WHEN bx <= c3 THEN 2 ELSE 3 END AS strip, yb
           FROM bins, xcuts),
yc AS ({_cuts("SELECT strip, yb AS b FROM strips", "strip")}),
ycuts AS (SELECT strip, max(cut) FILTER (WHERE i = 1) AS r1, max(cut) FILTER (WHERE i = 2) AS r2,
                 max(cut) FILTER (WHERE i = 3) AS r3 FROM yc GROUP BY strip),
grid AS (SELECT s.strip, r.row FROM (SELECT unnest([0, 1, 2, 3]) AS strip) s, (SELECT unnest([0, 1, 2, 3]) AS row) r),
bounds AS (
  SELECT g.strip, g.row,
         CASE g.strip WHEN 0 THEN NULL WHEN 1 THEN coalesce((c1 + 1) * 1e-3, 0) WHEN 2 THEN coalesce((c2 + 1) * 1e-3, 0) ELSE coalesce((c3 + 1) * 1e-3, 0) END AS x_lo,
         CASE g.strip WHEN 0 THEN coalesce((c1 + 1) * 1e-3, 0) WHEN 1 THEN coalesce((c2 + 1) * 1e-3, 0) WHEN 2 THEN coalesce((c3 + 1) * 1e-3, 0) ELSE NULL END AS x_hi,
         CASE g.row WHEN 0 THEN NULL WHEN 1 THEN coalesce((r1 + 1) * 1e-3, 0) WHEN 2 THEN coalesce((r2 + 1) * 1e-3, 0) ELSE coalesce((r3 + 1) * 1e-3, 0) END AS y_lo,
         CASE g.row WHEN 0 THEN coalesce((r1 + 1) * 1e-3, 0) WHEN 1 THEN coalesce((r2 + 1) * 1e-3, 0) WHEN 2 THEN coalesce((r3 + 1) * 1e-3, 0) ELSE NULL END AS y_hi
  FROM grid g CROSS JOIN xcuts LEFT JOIN ycuts y ON y.strip = g.strip),
counted AS (
  SELECT s.strip, CASE WHEN s.yb <= y.r1 THEN 0 WHEN s.yb <= y.r2 THEN 1 WHEN s.yb <= y.r3 THEN 2 ELSE 3 END AS row
  FROM strips s JOIN ycuts y ON y.strip = s.strip)
SELECT CAST(4 * b.strip + b.row AS INTEGER) AS tile_id, b.x_lo, b.x_hi, b.y_lo, b.y_hi,
       CAST(count(c.strip) AS BIGINT) AS n
FROM bounds b LEFT JOIN counted c ON c.strip = b.strip AND c.row = b.row
GROUP BY ALL"""

_ENDS_CTE = f"""ends AS (
  SELECT {_num(f"split_part({_PT}, ',', 1)")} AS x, {_num(f"split_part({_PT}, ',', 2)")} AS y,
         {_num(f"split_part({_DT}, ',', 1)")} AS to_x, {_num(f"split_part({_DT}, ',', 2)")} AS to_y
  FROM trip_records WHERE {_ok(_PT, _POINT_PAIR)} AND {_ok(_DT, _POINT_PAIR)})"""
ZONE_FLOWS = f"""WITH {ZONES_CTE}, {_ENDS_CTE}
SELECT a.rectangle AS from_rectangle, b.rectangle AS to_rectangle, count(*) AS count
FROM ends t JOIN zones a ON t.x BETWEEN a.xmin AND a.xmax AND t.y BETWEEN a.ymin AND a.ymax
JOIN zones b ON t.to_x BETWEEN b.xmin AND b.xmax AND t.to_y BETWEEN b.ymin AND b.ymax
GROUP BY a.rectangle, b.rectangle"""
UNZONED_PICKUPS = f"""WITH {ZONES_CTE}, {PICKUPS_CTE}, cells AS (
  SELECT CAST(floor(x / 1e-2) AS INTEGER) AS cx, CAST(floor(y / 1e-2) AS INTEGER) AS cy,
         EXISTS (SELECT 1 FROM zones z WHERE p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax) AS zoned
  FROM pickups p WHERE abs(x) < 1e5 AND abs(y) < 1e5)
SELECT cx, cy, count(*) AS pickups, count(*) FILTER (NOT zoned) AS unzoned FROM cells
WHERE cx BETWEEN -7450 AND -7370 AND cy BETWEEN 4050 AND 4090 GROUP BY cx, cy HAVING unzoned > 0"""
LABEL_TRIP_ZONES = f"""WITH {ZONES_CTE}, {PICKUPS_CTE}, {DROPOFFS_CTE},
area AS (SELECT z.*, r.borough, (xmax - xmin) * (ymax - ymin) AS area FROM zones z JOIN zone_rects r USING (zone_id)),
a AS (SELECT trip_id, arg_min({{'z': zone_id, 'b': borough}}, (area, zone_id)) AS zone FROM (SELECT DISTINCT * FROM pickups) p
      JOIN area z ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax GROUP BY trip_id),
b AS (SELECT trip_id, arg_min({{'z': zone_id, 'b': borough}}, (area, zone_id)) AS zone FROM (SELECT DISTINCT * FROM dropoffs) p
      JOIN area z ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax GROUP BY trip_id)
SELECT t.trip_id, a.zone.z AS from_zone, a.zone.b AS from_borough, b.zone.z AS to_zone, b.zone.b AS to_borough
FROM (SELECT DISTINCT trip_id FROM trip_records) t LEFT JOIN a USING (trip_id) LEFT JOIN b USING (trip_id)"""

EMERGING_HOT_CELLS = f"""WITH c AS ({CELL_COUNTS}), days AS (SELECT CAST(range AS INTEGER) AS cz FROM range(1, 32)),
m AS (SELECT mean, sqrt(greatest(sq - mean * mean, 0)) AS sd FROM (
  SELECT sum(n) / CAST({N_DAY_OF_MONTH} AS DOUBLE) AS mean, sum(CAST(n AS DOUBLE) * n) / CAST({N_DAY_OF_MONTH} AS DOUBLE) AS sq FROM c)),
s AS (SELECT p.cx, p.cy, d.cz, coalesce(sum(c.n), 0) AS s,
        (least(p.cx + 1, -7370) - greatest(p.cx - 1, -7450) + 1) * (least(p.cy + 1, 4090) - greatest(p.cy - 1, 4050) + 1)
        * (least(d.cz + 1, 31) - greatest(d.cz - 1, 1) + 1) AS w
      FROM (SELECT DISTINCT cx, cy FROM c) p CROSS JOIN days d
      LEFT JOIN c ON abs(c.cx - p.cx) <= 1 AND abs(c.cy - p.cy) <= 1 AND abs(c.cz - d.cz) <= 1 GROUP BY p.cx, p.cy, d.cz),
z AS (SELECT cx, cy, cz, (s - mean * w) / (sd * sqrt((CAST({N_DAY_OF_MONTH} AS DOUBLE) * w - w * w) / CAST({N_DAY_OF_MONTH - 1} AS DOUBLE))) AS z
      FROM s, m WHERE sd > 0),
pairs AS (SELECT a.cx, a.cy, sum(sign(b.z - a.z)) AS trend FROM z a JOIN z b ON a.cx = b.cx AND a.cy = b.cy AND a.cz < b.cz GROUP BY a.cx, a.cy),
ties AS (SELECT cx, cy, sum(t * (t - 1) * (2 * t + 5)) AS ties, sum(hot) AS hot FROM (
  SELECT cx, cy, count(*) AS t, count(*) FILTER (z >= 1.96) AS hot FROM z GROUP BY cx, cy, z) GROUP BY cx, cy)
SELECT cx, cy, CAST(hot AS INTEGER) AS hot_days, CAST(trend AS INTEGER) AS trend,
       CASE WHEN trend = 0 THEN CAST(0 AS DOUBLE) ELSE (trend - sign(trend)) / sqrt((31 * 30 * 67 - ties) / CAST(18 AS DOUBLE)) END AS trend_z
FROM pairs JOIN ties USING (cx, cy)"""

UPDATE_CLUSTERED_TRIPS = f"""WITH trips AS (
  SELECT CAST(({_ts("pickup_time")}) AS DATE) AS day, CAST(({_ts("dropoff_time")}) AS DATE) AS ended,
         {_num(f"split_part({_PT}, ',', 1)")} AS x, {_num(f"split_part({_PT}, ',', 2)")} AS y
  FROM trip_records WHERE {_ok(_PT, _POINT_PAIR)} AND ({_ts("pickup_time")}) IS NOT NULL)
SELECT day, CAST(floor(x / 5e-2) AS INTEGER) AS tx, CAST(floor(y / 5e-2) AS INTEGER) AS ty, count(*) AS n,
       count(*) FILTER (ended = (SELECT max(ended) FROM trips)) AS added
FROM trips GROUP BY 1, 2, 3"""

ZONE_OVERLAPS = f"""WITH {ZONES_CTE}, {PICKUPS_CTE}, pairs AS (
  SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, greatest(a.xmin, b.xmin) AS xmin, greatest(a.ymin, b.ymin) AS ymin,
         least(a.xmax, b.xmax) AS xmax, least(a.ymax, b.ymax) AS ymax
  FROM zones a JOIN zones b ON a.zone_id < b.zone_id AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax)
SELECT z.*, (SELECT count(*) FROM pickups p WHERE p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax) AS pickups FROM pairs z"""

HEAT_MAP = f"""WITH {PICKUPS_CTE}, spots AS (SELECT x, y, count(*) AS n FROM pickups GROUP BY x, y),
gx AS (SELECT CAST(range AS INTEGER) AS gx FROM range(-74500, -73699)), gy AS (SELECT CAST(range AS INTEGER) AS gy FROM range(40500, 40901)),
near AS (SELECT gx, gy, n, {_dist("x", "y", "(gx / 1e3)", "(gy / 1e3)")} / 5e-3 AS r
  FROM spots JOIN gx ON abs(x - gx / 1e3) < 6e-3 JOIN gy ON abs(y - gy / 1e3) < 6e-3)
SELECT gx, gy, sum(n * (1 - r * r) * (1 - r * r)) AS heat FROM near WHERE r < 1 GROUP BY gx, gy HAVING heat >= 1e-6"""

_PAIR = _dist("a.x", "a.y", "b.x", "b.y")
DISTANCE_JOIN_TRIPS_SELF = f"""WITH {PICKUPS_CTE}, spots AS (SELECT x, y, count(*) AS n FROM pickups GROUP BY x, y)
SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, {_PAIR} AS distance, a.n * b.n AS pairs
FROM spots a JOIN spots b ON {_PAIR} <= 5e-5"""
