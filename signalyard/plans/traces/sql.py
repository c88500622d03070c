"""Independent DuckDB SQL reference implementations of the trace queries."""

_CALLS_CTES = """
spans AS MATERIALIZED (
    SELECT trace_id, span_id, min(parent_id) AS parent_id, min(service) AS service,
        min(operation) AS operation, min(ts) AS ts, max(duration_us) AS duration_us,
        coalesce(bool_or(is_error), false) AS is_error
    FROM trace_spans GROUP BY ALL
),
calls AS (
    SELECT make_timestamp(epoch_us(child.ts))::DATE AS day, parent.service AS parent_service,
        child.service AS child_service, child.is_error, child.duration_us
    FROM spans AS child
    JOIN spans AS parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
    WHERE parent.service <> child.service
)"""

DAILY_LINKS = f"""
WITH {_CALLS_CTES}
SELECT day, parent_service, child_service, count(*) AS calls, count(*) FILTER (is_error) AS errors
FROM calls WHERE day IS NOT NULL GROUP BY ALL
"""

LINKS_WITH_DAYS_TOUCHED = f"""
WITH stored AS (
    SELECT DISTINCT trace_id, make_timestamp(epoch_us(ts))::DATE AS day FROM trace_spans
),
touched AS (
    SELECT stored.day, count(DISTINCT other.day)::INT AS days_touched
    FROM stored JOIN stored AS other USING (trace_id) GROUP BY ALL
)
SELECT * FROM ({DAILY_LINKS}) JOIN touched USING (day)
"""

MATCHING_TRACES = f"""
WITH {_CALLS_CTES},
tested AS (
    SELECT 1 AS search_id, *, coalesce(service = 'gateway' AND operation = 'get'
        AND duration_us >= 100000 AND make_timestamp(epoch_us(ts))::DATE = '2025-01-19', false) AS matched
    FROM spans
    UNION ALL
    SELECT 2, *, coalesce(service = 'auth' AND is_error, false) FROM spans
)
SELECT * FROM tested QUALIFY bool_or(matched) OVER (PARTITION BY search_id, trace_id)
"""

SORTED_LINK_DURATIONS = f"""
WITH {_CALLS_CTES}
SELECT day, parent_service, child_service, list(duration_us ORDER BY duration_us) AS durations
FROM calls WHERE day IS NOT NULL AND duration_us IS NOT NULL GROUP BY ALL
"""

LINKS_VIA_UNNAMED_SPANS = f"""
WITH RECURSIVE {_CALLS_CTES},
climbs AS (
    SELECT trace_id, span_id, service, is_error, parent_id, false AS bridged
    FROM spans WHERE service IS NOT NULL
    UNION
    SELECT climbs.trace_id, climbs.span_id, climbs.service, climbs.is_error, spans.parent_id, true
    FROM climbs JOIN spans ON spans.trace_id = climbs.trace_id AND spans.span_id = climbs.parent_id
    WHERE spans.service IS NULL
)
SELECT spans.service AS parent_service, climbs.service AS child_service, count(*) AS calls,
    count(*) FILTER (bridged) AS bridged, count(*) FILTER (climbs.is_error) AS errors
FROM climbs JOIN spans ON spans.trace_id = climbs.trace_id AND spans.span_id = climbs.parent_id
WHERE spans.service <> climbs.service GROUP BY ALL
"""

DEPENDENCIES = f"""
WITH RECURSIVE {_CALLS_CTES},
links AS MATERIALIZED (SELECT DISTINCT parent_service, child_service FROM calls),
reached (service, dependency, hops) USING KEY (service, dependency) AS (
    SELECT parent_service, child_service, 1 FROM links
    UNION ALL
    SELECT DISTINCT reached.service, child_service, reached.hops + 1
    FROM reached JOIN links ON parent_service = reached.dependency
    LEFT JOIN recurring.reached AS seen
        ON seen.service = reached.service AND seen.dependency = child_service
    WHERE seen.hops IS NULL
)
SELECT * FROM reached WHERE service <> dependency
"""

TRACE_SHAPES = f"""
WITH RECURSIVE {_CALLS_CTES},
depths AS (
    SELECT child.trace_id, child.span_id, 1 AS depth FROM spans AS child
    ANTI JOIN spans AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
    UNION ALL
    SELECT spans.trace_id, spans.span_id, depth + 1
    FROM depths JOIN spans ON spans.trace_id = depths.trace_id AND spans.parent_id = depths.span_id
)
SELECT trace_id, count(*) AS spans, count(*) FILTER (parent_id IS NULL) AS roots,
    count(parent_id) FILTER (depth = 1) AS orphans, count(*) FILTER (depth IS NULL) AS cyclic,
    count(*) FILTER (is_error) AS errors, count(DISTINCT service) AS services,
    max(depth) AS max_depth
FROM spans LEFT JOIN depths USING (trace_id, span_id) GROUP BY trace_id
"""
