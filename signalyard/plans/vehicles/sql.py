"""Independent DuckDB SQL reference implementations of the vehicle queries."""

_VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
_VALID_REPORTS_CTE = f"""
counted AS (
    SELECT *, epoch_us(ts) // 900000000 * 900000 AS time_id FROM vehicle_reports
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND {_VALID_COORDINATES}
    QUALIFY report_id = max(report_id) OVER (PARTITION BY vehicle_id, ts)
)"""


def _longitude_to_tile_x(longitude: str) -> str:
    return f"least(floor(({longitude} + 180) / 360 * 32768)::INT, 32767)"


def _latitude_to_tile_y(latitude: str) -> str:
    return f"least(floor((90 - {latitude}) / 180 * 32768)::INT, 32767)"


_TILE_ID = f"""array_to_string(list_transform(generate_series(14, 0, -1), lambda place:
    (({_longitude_to_tile_x("longitude")} >> place) & 1) + 2 * (({_latitude_to_tile_y("latitude")} >> place) & 1)), '')"""

_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""

TILED_POSITIONS = f"""
WITH {_VALID_REPORTS_CTE}
SELECT vehicle_id, ts, {_TILE_ID} AS tile_id, time_id, longitude, latitude, heading, route_id,
    run_id, seconds_since_report
FROM counted
"""

VIEWPORT_POSITIONS = f"""
WITH {_VALID_REPORTS_CTE}
SELECT vehicle_id, ts, tile_id, time_id,
    (row_number() OVER (PARTITION BY tile_id, time_id ORDER BY ts DESC, vehicle_id))::INT AS rank,
    longitude, latitude, route_id
FROM (SELECT *, {_TILE_ID} AS tile_id FROM counted)
WHERE {_longitude_to_tile_x("longitude")} BETWEEN {_longitude_to_tile_x("-0.05e0")} AND {_longitude_to_tile_x("0.07e0")}
    AND {_latitude_to_tile_y("latitude")} BETWEEN {_latitude_to_tile_y("45.03e0")} AND {_latitude_to_tile_y("44.95e0")}
    AND time_id > (SELECT max(time_id) FROM counted) - 8 * 900000
"""

RECENT_TRACKS = f"""
WITH {_VALID_REPORTS_CTE}
SELECT vehicle_id, ts,
    (row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC))::INT AS recency,
    count(*) OVER (PARTITION BY vehicle_id) AS track_length, longitude, latitude, heading, route_id
FROM counted QUALIFY recency <= 10
"""

CLUSTER_MEMBERS = f"""
WITH RECURSIVE {_VALID_REPORTS_CTE},
points AS MATERIALIZED (
    SELECT epoch_us(ts) // 60000000 * 60000 AS time_stamp, vehicle_id, longitude, latitude
    FROM counted QUALIFY ts = max(ts) OVER (PARTITION BY vehicle_id, time_stamp)
),
pairs AS MATERIALIZED (
    SELECT time_stamp, a.vehicle_id, b.vehicle_id AS other
    FROM points AS a JOIN points AS b USING (time_stamp) WHERE {_HAVERSINE_DISTANCE_M} <= 200
),
sizes AS MATERIALIZED (
    SELECT time_stamp, vehicle_id, count(*)::INT AS neighbours FROM pairs GROUP BY ALL
),
cores AS MATERIALIZED (SELECT time_stamp, vehicle_id AS other FROM sizes WHERE neighbours >= 3),
linked (time_stamp, core, vehicle_id) AS (
    SELECT time_stamp, other, other FROM cores
    UNION
    SELECT time_stamp, core, other
    FROM linked JOIN pairs USING (time_stamp, vehicle_id) JOIN cores USING (time_stamp, other)
),
numbered AS (
    SELECT time_stamp, core AS other,
        (dense_rank() OVER (PARTITION BY time_stamp ORDER BY min(vehicle_id)))::INT AS number
    FROM linked GROUP BY time_stamp, core
)
SELECT time_stamp, vehicle_id, min(number) AS cluster_id,
    CASE WHEN neighbours >= 3 THEN 'core' WHEN count(number) > 0 THEN 'border' ELSE 'noise' END
        AS role,
    neighbours, longitude, latitude
FROM points JOIN sizes USING (time_stamp, vehicle_id) JOIN pairs USING (time_stamp, vehicle_id)
LEFT JOIN numbered USING (time_stamp, other)
GROUP BY time_stamp, vehicle_id, neighbours, longitude, latitude
"""

CLUSTERS_BY_TILE = f"""
SELECT *, {_TILE_ID} AS tile_id FROM (
    SELECT time_stamp, cluster_id, avg(longitude) AS longitude, avg(latitude) AS latitude,
        count(*)::INT AS amount
    FROM ({CLUSTER_MEMBERS}) WHERE cluster_id IS NOT NULL GROUP BY ALL
)
"""

POSITIONS_IN_TOWN = f"""
WITH {_VALID_REPORTS_CTE}, stops AS (SELECT * FROM route_stops WHERE {_VALID_COORDINATES})
SELECT longitude, latitude FROM counted
WHERE longitude BETWEEN (SELECT min(longitude) FROM stops) AND (SELECT max(longitude) FROM stops)
    AND latitude BETWEEN (SELECT min(latitude) FROM stops) AND (SELECT max(latitude) FROM stops)
"""

STOP_VISITS = f"""
WITH {_VALID_REPORTS_CTE},
located AS (
    SELECT a.vehicle_id, a.ts, a.route_id,
        first(b.stop_id ORDER BY {_HAVERSINE_DISTANCE_M}, b.stop_id)
            FILTER ({_HAVERSINE_DISTANCE_M} <= 50) AS stop_id
    FROM counted AS a
    LEFT JOIN (SELECT * FROM route_stops WHERE {_VALID_COORDINATES}) AS b ON a.route_id = b.route_id
    GROUP BY ALL
),
visits AS (
    SELECT vehicle_id, min(ts) AS arrival, route_id, stop_id, max(ts) AS departure,
        count(*)::INT AS reports
    FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts)
            - row_number() OVER (PARTITION BY vehicle_id, route_id, stop_id ORDER BY ts) AS run
        FROM located
    )
    WHERE stop_id IS NOT NULL GROUP BY vehicle_id, route_id, stop_id, run
)
SELECT *, (epoch_us(arrival) - lag(epoch_us(arrival))
    OVER (PARTITION BY route_id, stop_id ORDER BY arrival, vehicle_id)) // 1000000 AS headway_s
FROM visits
"""

ROUTE_CATALOG = """
SELECT route_id, order_id, stop_id,
    (row_number() OVER (PARTITION BY route_id ORDER BY order_id, stop_id))::INT AS position,
    stops.display_name AS stop_name, longitude, latitude, route_infos.display_name AS route_name
FROM (SELECT DISTINCT * FROM route_stops) AS stops LEFT JOIN route_infos USING (route_id)
"""

DECODED_REPORTS = "SELECT * FROM vehicle_reports"
