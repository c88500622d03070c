"""Mapping of JMX MBean readings to labelled metric series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    lower,
    map_from_entries,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from signalyard.functions.json_values import typed_literal
from signalyard.functions.labels import label_key
from signalyard.functions.numbers import is_finite
from signalyard.functions.text import case_when
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize

_RULE_TYPE = (
    "struct<regex:string, metric:string, labels:array<array<string>>, "
    "lower_metric:boolean, lower_labels:boolean>"
)


@dataclass(frozen=True)
class BeanRule:
    """Maps beans matching the unanchored regex ``pattern`` to a metric. The metric name, label names
    and label values can reference its capture groups as ``$1``, ``$2`` and so on."""

    pattern: str
    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class BeanNaming:
    """Ordered naming rules for one component. The first matching rule is applied."""

    component: str
    rules: Sequence[BeanRule]
    lower_metric_names: bool = False
    lower_label_names: bool = False


def map_readings_to_metrics(
    readings: DataFrame, configs: Sequence[BeanNaming]
) -> DataFrame:
    """Add ``metric``, ``labels`` and ``label_key`` to the finite readings that match a rule.

    Every scrape reads the same beans, so the rules are evaluated once per distinct bean. If the
    resulting lookup table is small enough to broadcast, the readings are not shuffled.
    """
    components = [config.component for config in configs]
    valid_readings = readings.filter(
        col("component").isin(components) & is_finite("value")
    )
    lookup = materialize(
        map_beans_to_metrics(
            valid_readings.select("component", "bean").distinct(), configs
        )
    )
    return skew_join(valid_readings, lookup, ["component", "bean"])


def map_beans_to_metrics(beans: DataFrame, configs: Sequence[BeanNaming]) -> DataFrame:
    """Return ``(component, bean, metric, labels, label_key)`` for the beans that match a rule."""
    rules = [(config, rule) for config in configs for rule in config.rules]
    rule_index = case_when(
        (
            (col("component") == config.component) & col("bean").rlike(rule.pattern),
            index,
        )
        for index, (config, rule) in enumerate(rules)
    )
    rule_table = typed_literal(
        [_rule_row(*pair) for pair in rules], f"array<{_RULE_TYPE}>"
    )
    rule = col("rule")

    def render(template: Column) -> Column:
        return regexp_replace("bean", rule["regex"], template)

    def build_label(pair: Column) -> Column:
        name = _sanitize_name(render(pair[0]), rule["lower_labels"])
        return struct(name.alias("key"), render(pair[1]).alias("value"))

    entries = F.filter(
        transform(rule["labels"], build_label),
        lambda x: (x["key"] != "") & (x["value"] != ""),
    )
    return (
        beans.withColumn("rule", explode(F.slice(rule_table, rule_index + 1, 1)))
        .withColumn("entries", entries)
        .select(
            "component",
            "bean",
            _sanitize_name(render(rule["metric"]), rule["lower_metric"]).alias(
                "metric"
            ),
            map_from_entries(_deduplicate_labels(col("entries"))).alias("labels"),
        )
        .withColumn("label_key", label_key("labels"))
    )


def _rule_row(config: BeanNaming, rule: BeanRule) -> dict:
    return {
        # Match the entire bean name so that regexp_replace returns only the rendered template.
        "regex": rf"\A(?s:.*?)(?:{rule.pattern})(?s:.*)",
        "metric": rule.metric,
        "labels": list(rule.labels.items()),
        "lower_metric": config.lower_metric_names,
        "lower_labels": config.lower_label_names,
    }


def _sanitize_name(name: Column, lowercase: Column) -> Column:
    sanitized = regexp_replace(name, "[^A-Za-z0-9:_]", "_")
    return when(lowercase, lower(sanitized)).otherwise(sanitized)


def _deduplicate_labels(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(entries["key"], index + 2, size(entries)), entry["key"]
        )

    return F.filter(entries, is_last_occurrence)
