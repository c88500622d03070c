"""Independent DuckDB SQL reference implementations of the table queries."""

VEHICLES_BY_ROUTE = """
SELECT route_id, vehicle_id, count(*) OVER (PARTITION BY route_id) AS route_vehicles
FROM (
    SELECT * FROM vehicle_reports QUALIFY report_id = max(report_id) OVER (PARTITION BY vehicle_id)
)
WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL
"""

EXPORTED_RECORDS = "SELECT record_id, tag, ts, record FROM tagged_records"

STOPS_STARTING_WITH_J = """
SELECT route_id, order_id, stop_id, display_name FROM route_stops WHERE display_name LIKE 'J%'
"""
