"""Independent DuckDB SQL reference implementations of the metric queries."""

SERIES = """
series AS (
    SELECT metric, entries, map_from_entries(entries) AS labels, ts, max(value) AS value,
        coalesce(array_to_string(list_transform(entries, lambda e: e.key || '=' || e.value), ','),
            '') AS label_key
    FROM (
        SELECT *, list_sort(list_filter(map_entries(labels), lambda e: e.value <> '')) AS entries
        FROM metric_samples WHERE isfinite(value)
    )
    GROUP BY metric, entries, ts
)"""


def _build_lookback_grid(step_s: int) -> str:
    """Build SQL yielding one row per multiple of ``step_s``, in epoch seconds, from ``ts`` to
    five minutes later."""
    return f"""unnest(generate_series(
        (epoch_us(ts) + {step_s}000000 - 1) // {step_s}000000 * {step_s},
        epoch_us(ts) // 1000000 + 300, {step_s}))"""


def build_instants_cte(step_s: int, condition: str = "true") -> str:
    """Build the ``instants`` CTE, which resamples ``series`` at every multiple of ``step_s``."""
    return f"""
    instants AS (
        SELECT *, to_timestamp(second) AS t
        FROM (SELECT *, {_build_lookback_grid(step_s)} AS second FROM series WHERE {condition})
        QUALIFY ts = max(ts) OVER (PARTITION BY metric, entries, second)
    )"""


def build_rates_cte(step_s: int, condition: str) -> str:
    """Build the ``rates`` CTE: five-minute rates of ``series`` at every multiple of ``step_s``."""
    return f"""
    in_range AS (
        SELECT *, lag(value) OVER (PARTITION BY metric, entries, second ORDER BY ts) AS earlier
        FROM (SELECT *, {_build_lookback_grid(step_s)} AS second FROM series WHERE {condition})
    ),
    ranges AS (
        SELECT metric, label_key, any_value(labels) AS labels, to_timestamp(second) AS t,
            count(*)::INT AS samples, arg_min(value, ts) AS oldest,
            arg_max(value, ts) - arg_min(value, ts)
                + coalesce(sum(earlier) FILTER (value < earlier), 0) AS increase,
            nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) / 1e6 AS span,
            (epoch_us(min(ts)) - (second - 300) * 1000000) / 1e6 AS head,
            (second * 1000000 - epoch_us(max(ts))) / 1e6 AS tail
        FROM in_range GROUP BY metric, entries, label_key, second
    ),
    rates AS (
        SELECT *, span / (samples - 1) AS gap,
            IF(increase > 0 AND oldest >= 0, least(head, span * oldest / increase), head) AS back,
            increase * (span + IF(back >= 1.1 * gap, gap / 2, back)
                + IF(tail >= 1.1 * gap, gap / 2, tail)) / span / 300 AS rate
        FROM ranges
    )"""


def _build_panel_ctes(metric: str) -> str:
    return f"""{SERIES}, {build_instants_cte(10, f"metric = '{metric}'")}"""


def _extract_app_name(pod_expr: str) -> str:
    return f"nullif(regexp_extract({pod_expr}, '(?s)^(.*)-', 1), '')"


_CPU_RATES_CTES = f"""{SERIES}, {build_rates_cte(10, "metric = 'container_cpu_usage_seconds_total'")}"""

SELECTED_SERIES = f"""
WITH {SERIES}
SELECT label_key, ts, value FROM series
WHERE metric = 'kube_pod_container_status_ready' AND labels['zone'] IS NULL
    AND labels['release'] IS DISTINCT FROM 'prom'
    AND regexp_full_match(labels['pod'], '(?s)(kafka|zk|worker)-.*')
"""

INSTANT_VALUES = f"""
WITH {SERIES}, {build_instants_cte(60)}
SELECT metric, label_key, t, ts AS sample_ts, value FROM instants
"""

AGGREGATED_SERIES = f"""
WITH {SERIES}, {build_instants_cte(60)}
SELECT metric, coalesce(labels['namespace'], '') AS namespace, t, count(*) AS series,
    sum(value) AS total, avg(value) AS mean,
    sum(sum(value)) OVER (PARTITION BY metric, t) AS metric_total
FROM instants GROUP BY 1, 2, 3
"""

_MEMORY_AND_LIMITS_CTES = f"""{SERIES}, {build_instants_cte(60, "metric LIKE 'container%memory%'")},
used AS (SELECT * FROM instants WHERE metric = 'container_memory_usage_bytes'),
limits AS (SELECT * FROM instants WHERE metric = 'container_spec_memory_limit_bytes')"""

NEAR_MEMORY_LIMIT = f"""
WITH {_MEMORY_AND_LIMITS_CTES}
SELECT used.label_key, t, used.value AS usage_bytes, limits.value AS limit_bytes,
    used.value / limits.value * 100 AS percent
FROM used JOIN limits USING (entries, t)
WHERE limits.value <> 0 AND used.value / limits.value * 100 > 80
"""

LIMIT_OR_USAGE = f"""
WITH {_MEMORY_AND_LIMITS_CTES}
SELECT label_key, t, metric, value FROM limits WHERE value > 0
UNION ALL
SELECT label_key, t, metric, value
FROM used ANTI JOIN (SELECT entries, t FROM limits WHERE value > 0) USING (entries, t)
"""

COUNTER_RATES = f"""
WITH {SERIES}, {build_rates_cte(60, "ends_with(metric, '_total')")}
SELECT metric, label_key, t, samples, increase, rate FROM rates WHERE samples > 1
"""

CPU_RATES = (
    f"WITH {_CPU_RATES_CTES} SELECT label_key, t, rate FROM rates WHERE samples > 1"
)

SERIES_SUMMARIES = f"""
WITH {SERIES}, {build_instants_cte(10)}
SELECT metric, label_key, count(*) AS instants, max(t) AS last_t,
    arg_max(value, t) AS current_value, avg(value) AS avg_value, max(value) AS max_value
FROM instants WHERE t <= (SELECT max(ts) FROM metric_samples) GROUP BY metric, entries, label_key
"""

DISK_USAGE_FORECAST = f"""
WITH {SERIES}
SELECT label_key, count(*) AS samples, max(ts) AS last_ts, regr_slope(value, x) AS bytes_per_s,
    regr_intercept(value, x) + regr_slope(value, x) * 86400 AS forecast_bytes
FROM (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY entries)) / 1e6 AS x
    FROM series WHERE metric = 'container_fs_usage_bytes'
)
GROUP BY entries, label_key HAVING count(*) > 1
"""

EXACT_LABEL_CARDINALITY = """
SELECT metric, entry.key AS label, count(*) AS samples, count(DISTINCT entry.value) AS label_values,
    count(DISTINCT entries) AS series
FROM (
    SELECT metric, entries, unnest(entries) AS entry
    FROM (
        SELECT *, list_sort(list_filter(map_entries(labels), lambda e: e.value <> '')) AS entries
        FROM metric_samples
    )
)
GROUP BY ALL
"""

MENU_ENTRIES = """
WITH jvms AS (
    SELECT labels['kubernetes_namespace'] AS namespace, labels['app'] AS app,
        labels['release'] AS release
    FROM metric_samples WHERE metric = 'jvm_info' AND labels['kubernetes_namespace'] <> ''
)
SELECT * FROM (
    SELECT 'namespace' AS variable, '' AS namespace, labels['namespace'] AS value
    FROM metric_samples
    UNION SELECT 'kafka_app', namespace, app FROM jvms WHERE app LIKE 'kafka-%'
    UNION SELECT 'cassandra_app', namespace, app FROM jvms WHERE app LIKE 'cassandra-%'
    UNION SELECT 'spark_release', namespace, release FROM jvms WHERE app LIKE 'spark-%'
    UNION SELECT 'zookeeper_release', namespace, release FROM jvms WHERE app LIKE 'zk-%'
)
WHERE value <> ''
"""

_READINESS_GROUP_COLUMNS = f"""labels['namespace'] AS namespace, {_extract_app_name("labels['pod']")} AS app,
    labels['container'] AS container"""


def _build_availability_query(until: str) -> str:
    return f"""
WITH {_build_panel_ctes("kube_pod_container_status_ready")},
grid AS (
    SELECT namespace, app, container, to_timestamp(unnest(generate_series(
        (epoch_us(first_ts) + 9999999) // 10000000 * 10, epoch_us({until}) // 1000000, 10))) AS t
    FROM (SELECT {_READINESS_GROUP_COLUMNS}, min(ts) AS first_ts, max(ts) AS last_ts FROM series GROUP BY ALL)
    WHERE namespace || app || container IS NOT NULL
)
SELECT namespace, app, container, t, count(value) AS ready,
    CASE WHEN ready = 0 THEN 'DOWN' WHEN ready <= 100 THEN 'UP' END AS status
FROM grid LEFT JOIN (SELECT {_READINESS_GROUP_COLUMNS}, t, value FROM instants WHERE value = 1)
    USING (namespace, app, container, t)
GROUP BY namespace, app, container, t
"""


AVAILABILITY = _build_availability_query(until="last_ts")

RUNNING_CONTAINERS = f"""
WITH {_build_panel_ctes("kube_pod_container_status_ready")}
SELECT {_READINESS_GROUP_COLUMNS}, t, count(*) AS running FROM instants
WHERE value = 1 AND labels['release'] IS DISTINCT FROM 'prom'
    AND namespace || app || container IS NOT NULL
GROUP BY ALL
"""

MEMORY_TOTALS = f"""
WITH {_build_panel_ctes("container_memory_usage_bytes")}
SELECT labels['namespace'] AS namespace, {_extract_app_name("labels['pod_name']")} AS app,
    labels['container_name'] AS container_name, t, sum(value) AS memory_bytes
FROM instants WHERE namespace || app || container_name IS NOT NULL GROUP BY ALL
"""

CPU_BY_POD = f"""
WITH {_CPU_RATES_CTES}
SELECT labels['namespace'] AS namespace, labels['pod_name'] AS pod_name,
    labels['container_name'] AS container_name, t, sum(rate) / (300 * count(*)) * 100 AS cpu
FROM rates WHERE namespace || pod_name || container_name IS NOT NULL
GROUP BY ALL HAVING count(rate) > 0
"""

CPU_TOTALS = f"""
SELECT namespace, {_extract_app_name("pod_name")} AS app, container_name, t, sum(cpu) AS cpu
FROM ({CPU_BY_POD}) WHERE app IS NOT NULL GROUP BY ALL
"""

CONTAINER_USAGE = f"""
WITH {SERIES},
{build_instants_cte(10, "metric IN ('container_memory_usage_bytes', 'container_fs_usage_bytes')")}
SELECT split_part(metric, '_', 2) AS resource, label_key, t, labels['namespace'] AS namespace,
    labels['pod_name'] AS pod_name, labels['container_name'] AS container_name, value AS bytes
FROM instants WHERE namespace || pod_name || container_name IS NOT NULL
"""

REQUEST_TIMEOUTS = f"""
WITH {_build_panel_ctes("cassandra_clientrequest_timeouts")}
SELECT labels['kubernetes_namespace'] AS namespace, labels['app'] AS app,
    coalesce(labels['kubernetes_pod_name'], '') AS pod,
    coalesce(labels['clientrequest'], '') AS request_type, t, avg(value) AS timeouts
FROM instants WHERE namespace || app IS NOT NULL GROUP BY ALL
"""

TOPIC_BYTES_IN = f"""
WITH {_build_panel_ctes("kafka_server_brokertopicmetrics_bytesin_total")}
SELECT labels['kubernetes_namespace'] AS namespace, labels['kubernetes_pod_name'] AS pod, t,
    sum(value) AS bytes_in
FROM instants WHERE namespace || pod || labels['topic'] IS NOT NULL GROUP BY ALL
"""

ALIVE_WORKERS = f"""
WITH {_build_panel_ctes("spark_master_aliveWorkers")}
SELECT label_key, t, labels['kubernetes_namespace'] AS namespace, labels['release'] AS release,
    labels['kubernetes_pod_name'] AS pod, value AS workers
FROM instants WHERE namespace IS NOT NULL AND contains(pod, '-' || release || '-')
"""

_MENU_SELECTION_CTE = """
chosen AS (
    SELECT *, IF(dashboard = 'spark', ['spark-master', 'worker'], [dashboard]) AS containers
    FROM (
        SELECT replace(split_part(labels['app'], '-', 1), 'zk', 'zookeeper') AS dashboard,
            labels['kubernetes_namespace'] AS namespace,
            labels[IF(dashboard IN ('kafka', 'cassandra'), 'app', 'release')] AS selection,
            min(epoch_us(ts)) AS first_us
        FROM series WHERE metric = 'jvm_info' AND namespace || selection IS NOT NULL
            AND regexp_matches(labels['app'], '^(kafka|cassandra|spark|zk)-')
        GROUP BY ALL
    )
)"""
_DASHBOARD_END_TS = """(
    SELECT max(ts) FROM metric_samples WHERE metric IN ('jvm_info', 'kube_pod_container_status_ready',
        'container_memory_usage_bytes', 'container_fs_usage_bytes', 'container_cpu_usage_seconds_total',
        'cassandra_clientrequest_timeouts', 'kafka_server_brokertopicmetrics_bytesin_total',
        'spark_master_aliveWorkers')
)"""


def _build_menu_grid_cte(until: str) -> str:
    """Build the ``offered`` CTE: one row per dashboard selection and time step, from the
    selection's first sample to ``until``."""
    return f"""{_MENU_SELECTION_CTE},
    offered AS (
        SELECT *, to_timestamp(unnest(generate_series(
            (first_us + 9999999) // 10000000 * 10, epoch_us({until}) // 1000000, 10))) AS t
        FROM chosen
    )"""


DASHBOARD_LINES = f"""
WITH {_CPU_RATES_CTES}, {build_instants_cte(10, "metric NOT LIKE 'jvm%' AND metric NOT LIKE '%cpu%'")},
{_build_menu_grid_cte(_DASHBOARD_END_TS)},
scoped AS (
    SELECT *,
        CASE WHEN metric LIKE 'kube%' THEN labels['pod']
            WHEN metric LIKE 'container%' THEN labels['pod_name']
            ELSE labels['kubernetes_pod_name'] END AS pod,
        CASE dashboard WHEN 'spark' THEN contains(pod, '-' || selection || '-')
            WHEN 'zookeeper' THEN starts_with(pod, 'zk-' || selection || '-')
            ELSE starts_with(pod, selection || '-') END AS own_pod,
        own_pod AND labels['container_name'] IN containers AS own_container,
        own_pod AND labels['container'] = containers[1] AND value = 1
            AND metric = 'kube_pod_container_status_ready' AS is_ready
    FROM chosen JOIN (
        SELECT metric, labels, label_key, t, value FROM instants
        UNION ALL SELECT metric, labels, label_key, t, rate FROM rates
    ) ON namespace = labels[
        IF(metric LIKE 'kube%' OR metric LIKE 'container%', 'namespace', 'kubernetes_namespace')]
),
ready AS (
    SELECT dashboard, namespace, selection, t, sum(one)::DOUBLE AS value
    FROM (
        SELECT dashboard, namespace, selection, t, 1 AS one FROM scoped WHERE is_ready
        UNION ALL
        SELECT dashboard, namespace, selection, t, 0 FROM offered
    )
    GROUP BY ALL
),
cpu AS (
    SELECT dashboard, namespace, selection, pod, t, arg_min(figure, container) AS value
    FROM (
        SELECT dashboard, namespace, selection, pod, labels['container_name'] AS container, t,
            sum(value) / (300 * count(*)) * 100 AS figure
        FROM scoped WHERE metric = 'container_cpu_usage_seconds_total' AND own_container
        GROUP BY ALL
    )
    WHERE figure IS NOT NULL GROUP BY ALL
),
lines (dashboard, panel, namespace, selection, line, t, value) AS (
    SELECT dashboard, 'Availability', namespace, selection, '', t, value FROM ready
    UNION ALL
    SELECT dashboard, 'Running containers', namespace, selection, '', t, count(*) FROM scoped
    WHERE is_ready AND labels['release'] IS DISTINCT FROM 'prom' GROUP BY ALL
    UNION ALL
    SELECT dashboard, 'Total memory usage', namespace, selection, '', t, sum(value) FROM scoped
    WHERE metric = 'container_memory_usage_bytes' AND own_container GROUP BY ALL
    UNION ALL
    SELECT dashboard, 'Total CPU usage', namespace, selection, '', t, sum(value) FROM cpu
    GROUP BY ALL
    UNION ALL
    SELECT dashboard, 'CPU usage', namespace, selection, 'pod_name=' || pod, t, value FROM cpu
    UNION ALL
    SELECT dashboard, 'Memory usage', namespace, selection, label_key, t, value FROM scoped
    WHERE metric = 'container_memory_usage_bytes' AND own_container
    UNION ALL
    SELECT dashboard, 'File system usage', namespace, selection, label_key, t, value FROM scoped
    WHERE metric = 'container_fs_usage_bytes' AND own_container
    UNION ALL
    SELECT dashboard, 'Request timeouts', namespace, selection,
        concat_ws(',', 'clientrequest=' || labels['clientrequest'], 'kubernetes_pod_name=' || pod),
        t, avg(value)
    FROM scoped WHERE dashboard = 'cassandra' AND metric = 'cassandra_clientrequest_timeouts'
        AND labels['app'] = selection
    GROUP BY ALL
    UNION ALL
    SELECT dashboard, 'Topic bytes in', namespace, selection, 'kubernetes_pod_name=' || pod, t,
        sum(value)
    FROM scoped WHERE dashboard = 'kafka' AND own_pod AND labels['topic'] IS NOT NULL
        AND metric = 'kafka_server_brokertopicmetrics_bytesin_total'
    GROUP BY ALL
    UNION ALL
    SELECT dashboard, 'Alive workers', namespace, selection, label_key, t, value FROM scoped
    WHERE dashboard = 'spark' AND metric = 'spark_master_aliveWorkers' AND own_pod
        AND labels['release'] = selection
)
SELECT *,
    CASE WHEN panel <> 'Availability' THEN NULL WHEN value = 0 THEN 'DOWN'
        WHEN value <= 100 THEN 'UP' END AS status
FROM lines WHERE t <= {_DASHBOARD_END_TS}
"""

_NOW = "(SELECT max(ts) FROM metric_samples)"
_PANEL_LINES = " UNION ALL ".join(
    f"SELECT 'panel_{name}' AS panel, concat_ws('|', {key_columns}) AS line, t, {value_column}::DOUBLE AS value "
    f"FROM ({query}) WHERE t <= {_NOW}"
    for name, query, key_columns, value_column in (
        (
            "availability",
            _build_availability_query(until=_NOW),
            "namespace, app, container",
            "ready",
        ),
        (
            "running_containers",
            RUNNING_CONTAINERS,
            "namespace, app, container",
            "running",
        ),
        (
            "memory_total",
            MEMORY_TOTALS,
            "namespace, app, container_name",
            "memory_bytes",
        ),
        ("cpu_by_pod", CPU_BY_POD, "namespace, pod_name, container_name", "cpu"),
        ("cpu_total", CPU_TOTALS, "namespace, app, container_name", "cpu"),
        ("container_usage", CONTAINER_USAGE, "resource, label_key", "bytes"),
        (
            "request_timeouts",
            REQUEST_TIMEOUTS,
            "namespace, app, pod, request_type",
            "timeouts",
        ),
        ("topic_bytes_in", TOPIC_BYTES_IN, "namespace, pod", "bytes_in"),
        ("alive_workers", ALIVE_WORKERS, "label_key", "workers"),
    )
)

OUTAGES = f"""
WITH {_build_panel_ctes("kube_pod_container_status_ready")}, {_build_menu_grid_cte(_NOW)},
down AS (
    SELECT dashboard, namespace, selection, t,
        epoch(t) - 10 * row_number() OVER (PARTITION BY dashboard, namespace, selection ORDER BY t)
            AS outage
    FROM offered ANTI JOIN instants
        ON instants.t = offered.t AND labels['namespace'] = namespace
        AND labels['container'] = containers[1] AND value = 1
        AND CASE dashboard WHEN 'spark' THEN contains(labels['pod'], '-' || selection || '-')
            WHEN 'zookeeper' THEN starts_with(labels['pod'], 'zk-' || selection || '-')
            ELSE starts_with(labels['pod'], selection || '-') END
)
SELECT dashboard, namespace, selection AS name, min(t) AS first_t, max(t) AS last_t,
    count(*) AS instants, epoch_us(max(t)) + 10000000 > epoch_us({_NOW}) AS ongoing
FROM down GROUP BY dashboard, namespace, selection, outage
"""

REFRESHED_PANEL_LINES = f"""
SELECT *, IF(epoch_us(t) >= epoch_us({_NOW}) - 300000000, 2, 1) AS refresh FROM ({_PANEL_LINES})
"""

PANEL_LEGENDS = f"""
SELECT panel, line, count(*) AS instants, max(t) AS last_t, arg_max(value, t) AS current_value,
    avg(value) AS avg_value, max(value) AS max_value
FROM ({_PANEL_LINES}) GROUP BY ALL
"""

TOPIC_TRAFFIC = f"""
WITH series AS (
    SELECT bean AS metric, target_id AS entries, ts, max(value) AS value,
        labels['__meta_kubernetes_namespace'] AS namespace,
        labels['__meta_kubernetes_pod_name'] AS pod
    FROM mbean_readings JOIN scrape_targets USING (target_id)
    WHERE component = 'kafka' AND isfinite(value) AND job = 'kubernetes-pods'
        AND bean LIKE 'kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=_%><>Count'
        AND labels['__meta_kubernetes_pod_annotation_prometheus_io_scrape'] = 'true'
    GROUP BY ALL
),
{build_instants_cte(10, "namespace <> '' AND pod <> ''")}
SELECT namespace, pod, t, count(*) AS series, sum(value) AS bytes_in FROM instants GROUP BY ALL
"""


def _build_bean_mapping_query(
    component: str, pattern_template: str, *rules: tuple[str, str, str]
) -> str:
    """Build a query that maps each MBean reading to a metric using the first matching rule.

    Each rule is ``(pattern, metric, labels)``. The last two are SQL expressions over ``g``, which
    holds the pattern's capture groups ``a`` to ``e``; ``labels`` is a list of name-value pairs.
    """
    matches = " UNION ALL ".join(f"""
        SELECT reading_id, ts, value, {rule_index} AS place, {metric} AS name,
            {labels}::VARCHAR[][] AS pairs
        FROM (
            SELECT *, regexp_extract(bean, '{pattern_template.format(pattern)}()()()()',
                ['a', 'b', 'c', 'd', 'e']) AS g
            FROM readings WHERE regexp_matches(bean, '{pattern_template.format(pattern)}')
        )""" for rule_index, (pattern, metric, labels) in enumerate(rules))
    return f"""
    WITH readings AS (
        SELECT * FROM mbean_readings WHERE component = '{component}' AND isfinite(value)
    )
    SELECT reading_id, {_sanitize_name("name")} AS metric,
        coalesce(array_to_string(list_transform(
            list_sort(list_filter(pairs, lambda p: p[1] <> '' AND p[2] <> '')),
            lambda p: p[1] || '=' || p[2]), ','), '') AS label_key,
        ts, value
    FROM ({matches}) QUALIFY place = min(place) OVER (PARTITION BY reading_id)
    """


def _sanitize_name(name_expr: str) -> str:
    return f"regexp_replace({name_expr}, '[^A-Za-z0-9:_]', '_', 'g')"


COMPUTE_SERIES = _build_bean_mapping_query(
    "spark",
    "metrics<name={}><>Value",
    ("master.(.*)", "'spark_master_' || g.a", "[]"),
    ("worker.(.*)", "'spark_worker_' || g.a", "[]"),
    (
        "(.*).driver.(DAGScheduler|BlockManager).(.*)",
        "'spark_driver_' || g.b || '_' || g.c",
        "[['app_id', g.a]]",
    ),
    (
        "(.*).driver.(.*).StreamingMetrics.streaming.(.*)",
        "'spark_streaming_driver_' || g.c",
        "[['app_id', g.a], ['app_name', g.b]]",
    ),
    (
        r"(.*)\.(.*).executor.(.*)",
        "'spark_executor_' || g.c",
        "[['app_id', g.a], ['executor_id', g.b]]",
    ),
    (
        r"application.(.*)\.([0-9]+)\.(.*)",
        "'spark_application_' || g.c",
        "[['app_name', g.a], ['app_start_epoch', g.b]]",
    ),
)

COORDINATOR_SERIES = _build_bean_mapping_query(
    "zookeeper",
    r"org.apache.ZooKeeperService<name0=ReplicatedServer_id\d{}",
    (
        r"(?:, name1=replica.(\d)(?:, name2=(\w+)(?:, name3=(\w+))?)?)?><>(\w+)",
        "concat_ws('_', 'zookeeper', nullif(g.c, ''), g.d)",
        "[['replicaId', g.a], ['memberType', g.b]]",
    ),
)

# DuckDB has no regex lookahead, so use alternation to match any word not starting with "scope".
_NOT_SCOPE_PATTERN = (
    r"(?:[^s\s]|s[^c\s]|sc[^o\s]|sco[^p\s]|scop[^e\s])\S*|scop|sco|sc|s|"
)
_TYPE_LABEL = f"lower({_sanitize_name('g.a')})"
_EXTRA_LABEL = f"lower({_sanitize_name('g.b')})"

DATASTORE_SERIES = _build_bean_mapping_query(
    "cassandra",
    "org.apache.cassandra.metrics<type={}><>(?:Count|Value)",
    (
        r"(Connection|Streaming), scope=(\S*), name=(\S*)",
        f"'cassandra_' || {_TYPE_LABEL} || '_' || lower({_sanitize_name('g.c')})",
        "[['address', g.b]]",
    ),
    (
        rf"(\S*)(?:, ({_NOT_SCOPE_PATTERN})=(\S*))?(?:, scope=(\S*))?, name=(\S*)",
        f"'cassandra_' || {_TYPE_LABEL} || '_' || lower({_sanitize_name('g.e')})",
        f"[[{_TYPE_LABEL}, IF({_TYPE_LABEL} = {_EXTRA_LABEL} AND g.c <> '', '', g.d)], "
        f"[{_EXTRA_LABEL}, g.c]]",
    ),
)


def _get_meta_label(name: str) -> str:
    return f"coalesce(labels['__meta_kubernetes_{name}'], '')"


def _build_relabel_query(
    condition: str,
    labels_before: dict[str, str],
    resource_kind: str,
    labels_after: dict[str, str],
    extra_columns: str = "",
) -> str:
    """Build a query that relabels the scrape targets matching ``condition``.

    It sets ``labels_before``, copies the Kubernetes labels of ``resource_kind``, then sets
    ``labels_after``. A null expression leaves its label unchanged."""

    def format_entries(labels: dict[str, str]) -> str:
        return ", ".join(
            f"{{'key': '{name}', 'value': {value}}}" for name, value in labels.items()
        )

    prefix = f"__meta_kubernetes_{resource_kind}_label_"
    return f"""
    WITH histories AS (
        SELECT target_id, job, map_entries(labels) || [{format_entries(labels_before)}] || list_transform(
            list_filter(map_entries(labels), lambda e: regexp_matches(e.key, '(?s)^{prefix}.')
                AND job <> 'kubernetes-apiservers'),
            lambda e: {{'key': e.key[{len(prefix) + 1}:], 'value': coalesce(e.value, '')}}
        ) || [{format_entries(labels_after)}] AS history
        FROM scrape_targets WHERE {condition}
    ),
    final AS (
        SELECT target_id, job, e.key AS name, nullif(arg_max(e.value, step), '') AS value
        FROM (
            SELECT *, unnest(history) AS e, generate_subscripts(history, 1) AS step FROM histories
        )
        GROUP BY ALL
    )
    SELECT target_id, max(value) FILTER (name = '__address__') AS address,
        max(value) FILTER (name = '__scheme__') AS scheme,
        max(value) FILTER (name = '__metrics_path__') AS metrics_path,
        coalesce(string_agg(name || '=' || value, ',' ORDER BY name)
            FILTER (NOT starts_with(name, '__')), '') AS label_key {extra_columns}
    FROM final GROUP BY target_id, job
    """


def _build_endpoint_overrides(resource_kind: str) -> dict[str, str]:
    path, port = (
        _get_meta_label(f"{resource_kind}_annotation_prometheus_io_{name}")
        for name in ("path", "port")
    )
    host = r"nullif(regexp_extract(labels['__address__'], '(?s)^(.+):\d+$', 1), '')"
    return {
        "__metrics_path__": f"nullif({path}, '')",
        "__address__": rf"IF(regexp_full_match({port}, '\d+'), {host} || ':' || {port}, NULL)",
    }


_SERVICE_LABELS = {
    "kubernetes_namespace": _get_meta_label("namespace"),
    "kubernetes_name": _get_meta_label("service_name"),
}
_SERVICE_SCHEME = _get_meta_label("service_annotation_prometheus_io_scheme")

POD_TARGETS = _build_relabel_query(
    f"job = 'kubernetes-pods' AND {_get_meta_label('pod_annotation_prometheus_io_scrape')} = 'true'",
    _build_endpoint_overrides("pod"),
    "pod",
    {
        "kubernetes_namespace": _get_meta_label("namespace"),
        "kubernetes_pod_name": _get_meta_label("pod_name"),
    },
)

ENDPOINT_TARGETS = _build_relabel_query(
    "job = 'kubernetes-service-endpoints' "
    f"AND {_get_meta_label('service_annotation_prometheus_io_scrape')} = 'true'",
    {
        "__scheme__": f"IF({_SERVICE_SCHEME} IN ('http', 'https'), {_SERVICE_SCHEME}, NULL)"
    }
    | _build_endpoint_overrides("service"),
    "service",
    _SERVICE_LABELS,
)

PROBE_TARGETS = _build_relabel_query(
    f"job = 'kubernetes-services' AND {_get_meta_label('service_annotation_prometheus_io_probe')} = 'true'",
    {
        "__param_target": "coalesce(labels['__address__'], '')",
        "__address__": "'blackbox'",
        "instance": "coalesce(labels['__address__'], '')",
    },
    "service",
    _SERVICE_LABELS,
    ", max(value) FILTER (name = '__param_target') AS probe_target",
)

CLUSTER_TARGETS = _build_relabel_query(
    "job IN ('kubernetes-nodes', 'kubernetes-cadvisor') OR job = 'kubernetes-apiservers' "
    f"AND {_get_meta_label('namespace')} = 'default' AND {_get_meta_label('service_name')} = 'kubernetes' "
    f"AND {_get_meta_label('endpoint_port_name')} = 'https'",
    {},
    "node",
    {
        "__address__": "IF(job = 'kubernetes-cadvisor', 'kubernetes.default.svc:443', NULL)",
        "__metrics_path__": "IF(job = 'kubernetes-cadvisor', '/api/v1/nodes/' || "
        f"nullif({_get_meta_label('node_name')}, '') || '/proxy/metrics/cadvisor', NULL)",
    },
    ", job",
)
