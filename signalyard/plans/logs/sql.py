"""Independent DuckDB SQL reference implementations of the log queries."""

from signalyard.plans.metrics.sql import SERIES, build_instants_cte

_LINES_CTE = "lines AS (SELECT DISTINCT * FROM log_lines)"
_STACK_TRACE_HOSTS = "('zookeeper', 'cassandra', 'kafka-connector')"
_DAY = "make_timestamp(epoch_us(read_at))::DATE"
_INDEX_NAME = f"host || '-' || strftime({_DAY}, '%m.%d.%Y')"
_TIME_PATTERN = r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:[.,]\d+)?(?:Z|[+-]\d\d:?\d\d)?)"
_LEVEL_PATTERN = "([A-Za-z]+)"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"


def _build_events_ctes(condition: str = "true") -> str:
    return rf"""{_LINES_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (NOT coalesce(
            log_host IN {_STACK_TRACE_HOSTS}
                AND regexp_matches(message, '^([ \t\n\v\f\r]|Caused by:)')
            OR log_host = 'rabbitmq' AND NOT starts_with(message, '='), false)
        ) OVER (PARTITION BY host, source ORDER BY byte_offset) AS event
        FROM lines WHERE {condition}
    ),
    events AS (
        SELECT host, source, min(byte_offset) AS byte_offset,
            first(log_host ORDER BY byte_offset) AS log_host,
            first(read_at ORDER BY byte_offset) AS read_at,
            count(*)::INT AS lines,
            string_agg(message, chr(10) ORDER BY byte_offset) AS message,
            list(byte_offset ORDER BY byte_offset) AS offsets,
            last(message ORDER BY byte_offset) FILTER (starts_with(message, 'Caused by:'))
                AS cause_line
        FROM numbered GROUP BY host, source, event
    )"""


def _build_capture_ctes(*format_specs: tuple[str, str, str]) -> str:
    """Build the CTEs that parse events using ``(format, pattern, group names)`` specs.

    The ``captured`` CTE contains the events in those formats, with a map ``c`` of the capture
    groups from the first matching spec.
    """
    cases = "".join(f"""
        WHEN log_host = '{name}' AND regexp_matches(message, '(?s){pattern}') THEN map(
            {fields.split()},
            [{", ".join(
                f"regexp_extract(message, '(?s){pattern}', {group + 1})"
                for group in range(len(fields.split()))
            )}])""" for name, pattern, fields in format_specs)
    events_ctes = _build_events_ctes(
        f"log_host IN {[name for name, _, _ in format_specs]}"
    )
    return f"{events_ctes}, captured AS (SELECT *, CASE {cases} END AS c FROM events)"


MULTILINE_EVENTS = (
    f"WITH {_build_events_ctes()} SELECT * EXCLUDE (offsets, cause_line) FROM events"
)

STORED_EVENTS = f"""
WITH {_build_events_ctes()}
SELECT host AS received_from, source AS file, byte_offset, {_INDEX_NAME} AS index_name, lines,
    message AS raw_message
FROM events
"""

INDEX_SUMMARIES = f"""
WITH {_build_events_ctes()}
SELECT host AS received_from, {_DAY} AS day, {_INDEX_NAME} AS index_name, count(*) AS events,
    sum(lines)::BIGINT AS lines, min(read_at) AS first_at, max(read_at) AS last_at
FROM events GROUP BY ALL
"""

_STACK_TRACE_CTES = _build_capture_ctes(
    (
        "kafka-connector",
        rf"\[{_TIME_PATTERN}\] {_LEVEL_PATTERN} (.*)",
        "time level text",
    ),
    (
        "zookeeper",
        rf"{_TIME_PATTERN} \[myid:(\d+)\] - {_LEVEL_PATTERN} +\[(.*)\] - (.*)",
        "time myid level thread text",
    ),
    (
        "cassandra",
        rf"{_LEVEL_PATTERN}  ?\[(.*)\] {_TIME_PATTERN} (.*)",
        "level thread time text",
    ),
)
STRUCTURED_STACK_TRACES = f"""
WITH {_STACK_TRACE_CTES}
SELECT host, source, byte_offset, log_host, c['time'] AS message_time, c['level'] AS log_level,
    c['myid'] AS myid, c['thread'] AS thread, coalesce(c['text'], message) AS message,
    c IS NOT NULL OR log_host <> 'cassandra' AS parsed
FROM captured
"""

_COMPUTE_LOG_CTES = _build_capture_ctes(
    (
        "kafka",
        rf"\[{_TIME_PATTERN}\] {_LEVEL_PATTERN} \[(.*)\]: (.*) \((.*)\)",
        "time level source text class",
    ),
    (
        "zeppelin",
        rf"{_LEVEL_PATTERN} \[{_TIME_PATTERN}\] \(\{{(.*)\}} (.*)\) - (.*)",
        "trace time thread source text",
    ),
    ("spark", rf"\[{_LEVEL_PATTERN}\] {_TIME_PATTERN} (.*)", "trace time text"),
)
STRUCTURED_COMPUTE_LOGS = f"""
WITH {_COMPUTE_LOG_CTES}
SELECT host, source AS file, byte_offset, log_host, c['time'] AS message_time,
    c['level'] AS log_level, c['trace'] AS trace_level, c['thread'] AS thread,
    coalesce(c['source'], source) AS source, c['class'] AS class,
    coalesce(c['text'], message) AS message, c IS NOT NULL OR log_host <> 'spark' AS parsed
FROM captured
"""

_BROKER_LOG_CTES = _build_capture_ctes(
    (
        "rabbitmq",
        rf"={_LEVEL_PATTERN} REPORT=+ \d\d?-{_MONTH_PATTERN}-\d\d\d\d::\d\d:\d\d:\d\d ===(.*)",
        "level text",
    ),
    ("redis", rf"\d\d? {_MONTH_PATTERN} \d\d:\d\d:\d\d(?:[.,]\d+)? \* (.*)", "text"),
    ("vernemq", rf"{_TIME_PATTERN} \[{_LEVEL_PATTERN}\] (.*)", "time level text"),
)
STRUCTURED_BROKER_LOGS = f"""
WITH {_BROKER_LOG_CTES}
SELECT host, source, byte_offset, log_host, c['time'] AS message_time, c['level'] AS log_level,
    coalesce(c['text'], message) AS message
FROM captured
"""

_QUOTED_LOG_CTES = _build_capture_ctes(
    (
        "grafana",
        f't={_TIME_PATTERN} lvl={_LEVEL_PATTERN} msg="(.*)"',
        "time level text",
    ),
    (
        "prometheus",
        f'time="{_TIME_PATTERN}" level={_LEVEL_PATTERN} msg="(.*)"',
        "time level text",
    ),
    (
        "fission",
        rf'\{{"log": "(.*)", "stream": "(\w+)", "time": "{_TIME_PATTERN}"\}}',
        "text stream time",
    ),
)
STRUCTURED_QUOTED_LOGS = f"""
WITH {_QUOTED_LOG_CTES}
SELECT host, source, byte_offset, log_host, c['time'] AS message_time, c['level'] AS log_level,
    c['stream'] AS stream, coalesce(c['text'], message) AS message,
    c IS NOT NULL OR log_host <> 'fission' AS parsed
FROM captured
"""

_DATABASE_LOG_CTES = _build_capture_ctes(
    ("mariadb", r"^(\d+)\s+(\S+)\s+(.*)", "date clock text"),
    ("mariadb", r"\[(\S+)\] (.*)", "severity text"),
    ("mariadb", r"\s+(\S+) (.*)", "severity text"),
    (
        "mongodb",
        rf"{_TIME_PATTERN} (\w) (\w+|-)\s*(\[.*?\])? (.*)",
        "time severity component context text",
    ),
)
STRUCTURED_DATABASE_LOGS = f"""
WITH {_DATABASE_LOG_CTES}
SELECT host, source, byte_offset, log_host, c['date'] AS log_date, c['clock'] AS log_time,
    c['time'] AS message_time, c['severity'] AS severity, c['component'] AS component,
    nullif(c['context'], '')[2:-2] AS context, coalesce(c['text'], message) AS message,
    c IS NOT NULL OR log_host <> 'mongodb' AS parsed
FROM captured
"""

ENRICHED_LINES = f"""
WITH {_LINES_CTE},
sorted AS (
    SELECT *,
        coalesce(log_host IN ('kafka-connector', 'rabbitmq', 'redis', 'zookeeper', 'grafana',
            'prometheus', 'cassandra', 'mongodb', 'vernemq'), false) AS is_app,
        is_app OR coalesce(log_host IN ('kafka', 'zeppelin', 'spark', 'mariadb', 'fission'), false)
            AS known
    FROM lines
)
SELECT host AS received_from, source, byte_offset, CASE WHEN known THEN read_at END AS received_at,
    CASE WHEN is_app THEN log_host END AS app, CASE WHEN NOT known THEN host END AS host,
    CASE WHEN NOT known THEN log_host END AS log_host, {_INDEX_NAME} AS index_name, message
FROM sorted
"""

SEARCH_HITS = rf"""
WITH {_LINES_CTE}
SELECT host, source, byte_offset, read_at, message, count(*) OVER () AS total_hits
FROM lines
WHERE list_has_any(
    list_transform(regexp_extract_all(message, '[\pL\p{{Nd}}_]+'), lambda token: lower(token)),
    ['timeout', 'refused'])
"""


def _tokenize(text_expr: str) -> str:
    return rf"list_transform(regexp_extract_all({text_expr}, '[\pL\p{{Nd}}_]+'), lambda token: lower(token))"


INDEX_AND_DAY_HITS = f"""
WITH stored AS (
    SELECT index_name, received_from, file, byte_offset, raw_message FROM ({STORED_EVENTS})
)
SELECT 1 AS search_id, *, count(*) OVER () AS total_hits FROM stored
WHERE index_name = (SELECT index_name FROM stored GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AND list_has_any({_tokenize("received_from")}, {_tokenize("index_name")})
UNION ALL
SELECT 2, *, count(*) OVER () FROM stored
WHERE index_name LIKE '%01.19.2025' AND list_has_any({_tokenize("raw_message")}, ['timeout', 'refused'])
"""

_ON_TIME_PREDICATE = "byte_offset % 7 <> 0"


def _build_events_subquery(condition: str) -> str:
    return f"(WITH {_build_events_ctes(condition)} FROM events)"


EVENTS_AFTER_RERUNS = f"""
SELECT host, source, byte_offset, {_DAY} AS day, lines, message AS raw_message,
    CASE WHEN after_second IS NULL THEN 3 WHEN after_first IS NULL THEN 2 ELSE 1 END AS last_run
FROM {_build_events_subquery("true")}
LEFT JOIN (SELECT host, source, offsets, true AS after_second FROM {_build_events_subquery(_ON_TIME_PREDICATE)})
    USING (host, source, offsets)
LEFT JOIN (
    SELECT host, source, offsets, true AS after_first
    FROM {_build_events_subquery(f"{_ON_TIME_PREDICATE} AND {_DAY} < '2025-01-20'")}
) USING (host, source, offsets)
"""

HITS_AFTER_EACH_RUN = f"""
SELECT run, search_id, host, source, byte_offset, message AS raw_message,
    count(*) OVER (PARTITION BY run, search_id) AS total_hits
FROM (
    SELECT *, unnest([1, 2, 3]) AS search_id
    FROM (SELECT 1 AS run, * FROM {_build_events_subquery(_ON_TIME_PREDICATE)} UNION ALL SELECT 2, * FROM {_build_events_subquery("true")})
)
WHERE list_has_any(
    {_tokenize("IF(search_id = 3, host, message)")},
    [['timeout', 'refused'], ['quotaexception', 'blöcke'], ['zk']][search_id])
"""

HITS_AFTER_EXPIRY = f"""
SELECT {_INDEX_NAME} AS index_name, host, source, byte_offset, message AS raw_message,
    count(*) OVER () AS total_hits
FROM {_build_events_subquery("true")}
WHERE list_has_any({_tokenize("message")}, ['timeout', 'refused'])
    AND epoch_us({_DAY} + IF(starts_with(host || '-', 'connect-'), 7, 30))
        >= (SELECT epoch_us(max(read_at)) FROM log_lines)
"""

ROOT_CAUSES = f"""
WITH {_build_events_ctes(f"log_host IN {_STACK_TRACE_HOSTS}")}
SELECT {_DAY} AS day, log_host, trim(split_part(cause_line, ':', 2), ' ') AS cause,
    count(*) AS events, count(DISTINCT host) AS hosts, min(read_at) AS first_at
FROM events WHERE cause_line IS NOT NULL GROUP BY ALL
"""

ERRORS_WITH_READINESS = f"""
WITH {_LINES_CTE}, {SERIES}, {build_instants_cte(60)},
errors AS (
    SELECT host, to_timestamp(epoch_us(read_at) // 60000000 * 60 + 60) AS t, count(*) AS lines,
        count(*) FILTER (contains(message, 'ERROR')) AS error_lines
    FROM lines GROUP BY ALL
)
SELECT *,
    (SELECT min(value) FROM instants WHERE metric = 'kube_pod_container_status_ready'
        AND labels['pod'] = errors.host AND t = errors.t) AS ready,
    (SELECT sum(value) FROM instants WHERE metric = 'container_memory_usage_bytes'
        AND labels['pod_name'] = errors.host AND t = errors.t) AS memory_bytes
FROM errors WHERE error_lines > 0
"""

ROUTED_RECORDS = """
SELECT record_id,
    CASE WHEN tag = 'docker' OR starts_with(tag, 'docker.') THEN 'docker' ELSE 'data' END AS route,
    strftime(utc, '%Y%m%d') AS slice, strftime(utc, '%Y%m%dT%H%M%S+0000') AS time_text, tag, record,
    epoch_us(arrived_at) > epoch_us(utc::DATE + 1) + IF(route = 'docker', 1, 10) * 60000000 AS late
FROM (SELECT *, make_timestamp(epoch_us(ts)) AS utc FROM tagged_records)
"""
