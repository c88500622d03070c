"""Built-in retention, rollup and aggregation rules for Graphite-style series."""

from signalyard.operators.points import (
    ANY_PATH,
    RetentionRule,
    RollupRule,
    SumRule,
    Tier,
)

_CARBON_RETENTION = RetentionRule("carbon", r"^carbon\.", (Tier(60, 90),))
_DEFAULT_RETENTION = RetentionRule("default", ANY_PATH, (Tier(60, 1),))
_STATS_RETENTION = RetentionRule(
    "stats", "^stats", (Tier(10, 1), Tier(60, 7), Tier(600, 365))
)

# In the default order the catch-all shadows the stats rule; the tiered order lets it match.
RETENTION_RULES = (_CARBON_RETENTION, _DEFAULT_RETENTION, _STATS_RETENTION)
TIERED_RETENTION_RULES = (_CARBON_RETENTION, _STATS_RETENTION, _DEFAULT_RETENTION)

_MIN_ROLLUP = RollupRule(r"\.min\z", "min", 0.1)
_MAX_ROLLUP = RollupRule(r"\.max\z", "max", 0.1)
_AVERAGE_ROLLUP = RollupRule(ANY_PATH, "average", 0.5)

# The default rules roll up ".count" series with max; the summing rules use sum.
ROLLUP_RULES = (
    _MIN_ROLLUP,
    _MAX_ROLLUP,
    RollupRule(r"\.count\z", "max", 0.0),
    _AVERAGE_ROLLUP,
)
SUMMING_ROLLUP_RULES = (
    _MIN_ROLLUP,
    _MAX_ROLLUP,
    RollupRule(r"\.count\z", "sum", 0.0),
    _AVERAGE_ROLLUP,
)

REQUEST_SUM_RULE = SumRule(r"\A([^.]+)\.requests\z", bucket_s=10, open_buckets=5)
