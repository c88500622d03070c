"""Independent DuckDB SQL reference implementations of the Graphite-style series queries."""

_NOW = "(SELECT epoch_us(max(arrived_at)) FROM path_points)"
_ROLLUP_METHOD = """CASE WHEN ends_with(path, '.min') THEN 'min'
    WHEN ends_with(path, '.max') OR ends_with(path, '.count') THEN 'max' ELSE 'average' END"""
_MIN_COVERAGE_TENTHS = """CASE WHEN ends_with(path, '.min') OR ends_with(path, '.max') THEN 1
    WHEN ends_with(path, '.count') THEN 0 ELSE 5 END"""


def _floor_timestamp(ts: str, step_s: int) -> str:
    return f"to_timestamp(epoch_us({ts}) // {step_s}000000 * {step_s})"


def _build_slots_query(step_s: int, condition: str = "true") -> str:
    return f"""
    SELECT path, {_floor_timestamp("ts", step_s)} AS slot, last(value ORDER BY ts, point_id) AS value
    FROM path_points WHERE isfinite(value) AND {condition} GROUP BY ALL
    """


def _build_rollup_query(source_table: str, step_s: int, expected_slots: int) -> str:
    return f"""
    SELECT path, {_floor_timestamp("slot", step_s)} AS slot, {_ROLLUP_METHOD} AS method, count(*)::INT AS known,
        CASE {_ROLLUP_METHOD} WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) ELSE avg(value) END
            AS value
    FROM {source_table} GROUP BY 1, 2 HAVING count(*) * 10 >= {expected_slots} * {_MIN_COVERAGE_TENTHS}
    """


STORAGE_POLICIES = f"""
SELECT path, IF(starts_with(path, 'carbon.'), 'carbon', 'default') AS rule, 60 AS step_s,
    IF(starts_with(path, 'carbon.'), 90, 1) AS retention_days,
    starts_with(path, 'stats') AS shadowed, {_ROLLUP_METHOD} AS method,
    {_MIN_COVERAGE_TENTHS} / 10 AS min_share, count(*) AS points
FROM path_points GROUP BY path
"""

MINUTE_ROLLUP = f"""
WITH slots AS ({_build_slots_query(10)})
SELECT path, slot AS minute, method, known, value FROM ({_build_rollup_query("slots", 60, 6)})
"""

STORED_SLOTS = f"""
SELECT *, IF(starts_with(path, 'carbon.'), 90, 1) AS retention_days
FROM ({_build_slots_query(60, f"epoch_us(ts) <= {_NOW}")})
WHERE epoch_us(slot) > {_NOW} - retention_days * 86400000000
"""

STORED_TIERS = f"""
WITH fine AS ({_build_slots_query(10, f"starts_with(path, 'stats') AND epoch_us(ts) <= {_NOW}")}),
middle AS ({_build_rollup_query("fine", 60, 6)}),
coarse AS ({_build_rollup_query("middle", 600, 10)})
SELECT path, step_s, slot, value FROM (
    SELECT path, 10 AS step_s, slot, value, 1 AS days FROM fine
    UNION ALL SELECT path, 60, slot, value, 7 FROM middle
    UNION ALL SELECT path, 600, slot, value, 365 FROM coarse
)
WHERE epoch_us(slot) > {_NOW} - days * 86400000000
"""

LATENCY_GRAPHS = rf"""
WITH ranges (hours, step_s) AS (VALUES (24, 10), (72, 60), (720, 600)),
slots AS (
    SELECT hours, step_s, to_timestamp(step_s * unnest(generate_series(
        ({_NOW} - hours * 3600000000) // (step_s * 1000000) + 1, {_NOW} // (step_s * 1000000)
    ))) AS slot
    FROM ranges
)
SELECT hours, step_s, slot, count(value) AS series, avg(value) AS mean, max(value) AS highest
FROM slots LEFT JOIN (
    SELECT * FROM ({STORED_TIERS}) WHERE regexp_full_match(path, 'stats\.[^.]*\.latency\.max')
) USING (step_s, slot)
GROUP BY ALL
"""

_REQUESTS_CTE = rf"""
requests AS (
    SELECT path, value, {_floor_timestamp("ts", 10)} AS bucket,
        epoch({_floor_timestamp("arrived_at", 10)}) - epoch(bucket) > 50 AS late
    FROM path_points WHERE isfinite(value) AND regexp_full_match(path, '[^.]+\.requests')
)"""

REQUEST_SUMS = f"""
WITH {_REQUESTS_CTE}
SELECT split_part(path, '.', 1) AS env, bucket, sum(value) AS total, count(*) AS points,
    coalesce(sum(value) FILTER (late), 0) AS late_total
FROM requests GROUP BY ALL
"""

ON_TIME_REQUEST_SUMS = f"""
WITH {_REQUESTS_CTE}
SELECT path, bucket, sum(value) AS total, count(*) AS points FROM requests WHERE NOT late
GROUP BY ALL
"""
