"""Independent DuckDB SQL reference implementations of the scaling queries."""

from signalyard.plans.metrics.sql import SERIES, build_instants_cte, build_rates_cte

_REPLICA_BOUNDS = r"""
    SELECT workload_id, replicas,
        coalesce(TRY_CAST(regexp_extract(annotations['autoscale/minReplicas'], '^[+-]?\d+$')
            AS DOUBLE), 0) AS minimum,
        coalesce(TRY_CAST(regexp_extract(annotations['autoscale/maxReplicas'], '^[+-]?\d+$')
            AS DOUBLE), 0) AS maximum
    FROM workloads"""

_CONDITIONS_CTES = f"bounds AS ({_REPLICA_BOUNDS})," + r"""
conditions AS (
    SELECT workload_id, e.key[11:] AS direction,
        coalesce(regexp_full_match(e.value,
            '[A-Za-z_:][\w:]*\{[A-Za-z_]\w*="[^"]*"(,[A-Za-z_]\w*="[^"]*")*\} [<>] -?\d+(\.\d+)?'
        ), false) AS readable,
        split_part(e.value, '{', 1) AS metric,
        list_transform(regexp_extract_all(e.value, '\w+="[^"]*"'),
            lambda pair: [split_part(pair, '=', 1), split_part(pair, '"', 2)]) AS wanted,
        split_part(e.value, ' ', -2) AS comparison,
        TRY_CAST(split_part(e.value, ' ', -1) AS DOUBLE) AS threshold
    FROM (SELECT workload_id, unnest(map_entries(annotations)) AS e FROM workloads)
    WHERE e.key IN ('autoscale/up', 'autoscale/down')
),
firings AS (
    SELECT DISTINCT workload_id, direction, t
    FROM (
        SELECT * FROM conditions
        JOIN (SELECT metric, entries, any_value(labels) AS labels FROM series GROUP BY ALL)
            USING (metric)
        WHERE readable AND list_bool_and(
            list_transform(wanted, lambda pair: coalesce(labels[pair[1]], '') = pair[2]))
    )
    JOIN instants USING (metric, entries)
    WHERE IF(comparison = '>', value > threshold, value < threshold)
),
policies AS (SELECT * FROM bounds SEMI JOIN conditions USING (workload_id)),
polled AS (
    SELECT policies.*, polls.t, coalesce(bool_or(direction = 'up'), false) AS up_fires,
        coalesce(bool_or(direction = 'down'), false) AS down_fires
    FROM policies JOIN polls ON true
    LEFT JOIN firings ON firings.workload_id = policies.workload_id AND firings.t = polls.t
    GROUP BY ALL
)"""

_POLLS_CTE = """
polls AS (
    SELECT to_timestamp(unnest(generate_series((epoch_us(min(ts)) + 29999999) // 30000000 * 30,
        epoch_us(max(ts)) // 1000000, 30))) AS t
    FROM metric_samples
)"""
_POLL_HISTORY_CTES = (
    f"{SERIES}, {build_instants_cte(30)}, {_POLLS_CTE}, {_CONDITIONS_CTES}"
)


def _build_replica_delta(replicas: str) -> str:
    return f"""CASE WHEN up_fires AND (maximum = 0 OR {replicas} < maximum) THEN 1
        WHEN down_fires AND {replicas} > minimum THEN -1 ELSE 0 END"""


CONDITION_HISTORY = f"""
WITH {_POLL_HISTORY_CTES}
SELECT workload_id, direction, readable, count(t) AS fired, min(t) AS first_fired,
    max(t) AS last_fired
FROM conditions LEFT JOIN (firings SEMI JOIN polls USING (t)) USING (workload_id, direction)
GROUP BY ALL
"""

POLL_DECISIONS = f"""
WITH {SERIES},
polls AS (SELECT max(ts) AS t FROM metric_samples),
instants AS (
    SELECT metric, entries, t, arg_max(value, ts) AS value
    FROM series JOIN polls ON epoch_us(t) - epoch_us(ts) BETWEEN 0 AND 300000000 GROUP BY ALL
),
{_CONDITIONS_CTES}
SELECT workload_id, up_fires, down_fires, ['down', 'hold', 'up'][change + 2] AS decision,
    replicas AS replicas_before, replicas + change AS replicas_after
FROM (SELECT *, {_build_replica_delta("replicas")} AS change FROM polled)
"""

_DECISION_STEPS_CTES = f"""
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY workload_id ORDER BY t) AS step FROM polled
),
history (workload_id, step, t, change, replicas) AS (
    SELECT workload_id, 0::BIGINT, NULL::TIMESTAMPTZ, 0, replicas FROM policies
    UNION ALL
    SELECT steps.workload_id, steps.step, steps.t, {_build_replica_delta("history.replicas")},
        history.replicas + {_build_replica_delta("history.replicas")}
    FROM history
    JOIN steps ON steps.workload_id = history.workload_id AND steps.step = history.step + 1
),
decisions AS (
    SELECT workload_id, t, ['down', 'hold', 'up'][change + 2] AS decision, replicas
    FROM history WHERE step > 0
)"""

DECISION_HISTORY = f"WITH RECURSIVE {_POLL_HISTORY_CTES}, {_DECISION_STEPS_CTES} SELECT * FROM decisions"

DECISIONS_ON_CPU_RATE = f"""
WITH RECURSIVE {SERIES}, {build_rates_cte(30, "metric = 'container_cpu_usage_seconds_total'")}, {_POLLS_CTE},
loads AS (
    SELECT workload_id, t, sum(rate) / count(DISTINCT labels['pod_name']) AS cpu
    FROM rates SEMI JOIN polls USING (t) JOIN workloads
        ON namespace = labels['namespace']
        AND name = regexp_extract(labels['pod_name'], '(?s)^(.*)-', 1)
    WHERE rate IS NOT NULL GROUP BY ALL
),
policies AS ({_REPLICA_BOUNDS} SEMI JOIN loads USING (workload_id)),
polled AS (
    SELECT *, round(cpu, 6) > 1 AS up_fires, round(cpu, 6) < 0.5 AS down_fires
    FROM policies JOIN polls ON true LEFT JOIN loads USING (workload_id, t)
),
{_DECISION_STEPS_CTES}
SELECT workload_id, t, cpu, decision, replicas FROM decisions LEFT JOIN loads USING (workload_id, t)
"""
