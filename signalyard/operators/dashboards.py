"""Single-pass evaluation of dashboards for every entry of their variables.

Series are mapped to panel lines using the catalogue of distinct series, which is much smaller than
the samples. Each series is then aligned once, regardless of how many panels use it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_filter,
    map_from_entries,
    min_by,
    posexplode,
    regexp_like,
    size,
    split,
    struct,
    transform,
    when,
)

from signalyard.functions.json_values import typed_literal
from signalyard.functions.labels import label, label_entries, label_key
from signalyard.functions.numbers import is_finite
from signalyard.functions.text import case_when, anchor_regex
from signalyard.functions.times import TimeRange, timestamp_literal
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import latest_time
from signalyard.operators.panels import (
    PANEL_STEP_S,
    aggregate_cpu_percent,
    readiness_status,
)
from signalyard.operators.rates import counter_rates
from signalyard.operators.series import (
    LABEL_SET,
    Matcher,
    as_series,
    expand_intervals,
    to_validity_intervals,
    is_selected,
    time_grid,
    filter_to_lookback_range,
    with_label_set,
)
from signalyard.scratch import materialize

SERIES_KEY = (*LABEL_SET, "metric")
ENTRY_KEY = ("variable", "namespace", "selection")
_LINE_KEY = ("panel_no", "namespace", "selection", "line")


@dataclass(frozen=True)
class DashboardVariable:
    """A dashboard variable: the values of ``label`` per namespace among the selected samples."""

    name: str
    label: str
    metric: str | None = None
    matchers: tuple[Matcher, ...] = ()
    namespace_label: str | None = None


@dataclass(frozen=True)
class Panel:
    """A single dashboard query.

    Attributes:
        title: The panel's display name.
        metric: The metric to query.
        combine: How to aggregate the series of one line: ``sum``, ``mean``, ``ready`` (the count of
            series equal to 1), or ``cpu`` (CPU usage summed over pods).
        namespace_label: The label that must equal the selected namespace.
        pod_label: Optional label that must name a pod of the selected variable entry.
        selection_label: Optional label that must equal the selected variable entry.
        container_label: Optional label that must be one of ``containers``.
        containers: Allowed containers. For ``cpu``, each pod uses the first one listed that it has.
        matchers: Additional label filters.
        lines_by: The labels to group lines by, or None for one line per series.
        default_zero: Whether to fill missing time steps with 0 and add a status to every value.
    """

    title: str
    metric: str
    combine: Literal["sum", "mean", "ready", "cpu"]
    namespace_label: str
    pod_label: str | None = None
    selection_label: str | None = None
    container_label: str | None = None
    containers: tuple[str, ...] = ()
    matchers: tuple[Matcher, ...] = ()
    lines_by: tuple[str, ...] | None = ()
    default_zero: bool = False

    def reads(self) -> Column:
        """Return a predicate for the series this panel can use, for any namespace and entry."""
        selected = is_selected(self.metric, self.matchers)
        if self.container_label is None:
            return selected
        return selected & label(self.container_label).isin(list(self.containers))


@dataclass(frozen=True)
class Dashboard:
    """A set of panels parameterized by the selected entry of the ``menu`` variable.

    A pod belongs to an entry if its name consists of a prefix matching ``pod_lead`` (a regex that
    is empty or ends in a hyphen), the entry, a hyphen and any suffix.
    """

    name: str
    menu: DashboardVariable
    pod_lead: str
    panels: tuple[Panel, ...]


def distinct_variable_entries(
    samples: DataFrame, variables: Sequence[DashboardVariable]
) -> DataFrame:
    """Return the distinct ``(variable, namespace, value)`` rows of all ``variables`` in one scan."""
    return _extract_variable_entries(samples, variables).drop("ts").distinct()


def first_seen_entries(
    samples: DataFrame, dashboards: Sequence[Dashboard]
) -> DataFrame:
    """Return one row per ``ENTRY_KEY`` with ``first_ts``, the timestamp of its first finite sample."""
    variables = [dashboard.menu for dashboard in dashboards]
    entries = _extract_variable_entries(
        filter_to_used_metrics(samples, variables).filter(is_finite("value")), variables
    )
    return (
        entries.toDF(*ENTRY_KEY, "ts")
        .groupBy(*ENTRY_KEY)
        .agg(F.min("ts").alias("first_ts"))
    )


def _extract_variable_entries(
    samples: DataFrame, variables: Sequence[DashboardVariable]
) -> DataFrame:
    def build_entry(variable: DashboardVariable) -> Column:
        namespace = (
            label(variable.namespace_label) if variable.namespace_label else lit("")
        )
        is_match = label(variable.label) != ""
        if variable.metric:
            is_match = is_selected(variable.metric, variable.matchers) & is_match
        if variable.namespace_label:
            is_match &= namespace != ""
        fields = {
            "variable": lit(variable.name),
            "namespace": namespace,
            "value": label(variable.label),
        }
        return when(
            is_match, struct(*(value.alias(name) for name, value in fields.items()))
        )

    entries = samples.select(inline(array(*map(build_entry, variables))), "ts")
    return entries.filter(col("variable").isNotNull())


def evaluate_dashboards(
    samples: DataFrame,
    dashboards: Sequence[Dashboard],
    time_range: TimeRange = TimeRange(),
    entries: DataFrame | None = None,
) -> DataFrame:
    """Evaluate all panels over ``time_range``, or up to the latest sample read if it has no end.

    Panels are evaluated for each row of ``entries``, which defaults to ``first_seen_entries`` over
    all samples. Entries are kept after they stop reporting, so a terminated app shows 0 and DOWN
    until the end of the range. Evaluating a range gives the same result as filtering the full
    history to that range, but reads only the required time span of the panels' metrics.

    Returns ``(dashboard, panel, namespace, selection, line, t, value, status)``, where ``line``
    holds the labels that identify a line within its panel.
    """
    panels = _panel_table(dashboards)
    variables = [dashboard.menu for dashboard in dashboards]
    panel = get(panels, col("panel_no"))
    all_panels = [p for dashboard in dashboards for p in dashboard.panels]
    if entries is None:
        entries = materialize(first_seen_entries(samples, dashboards))
    if time_range.end is None:
        time_range = replace(
            time_range,
            end=latest_time(
                filter_to_used_metrics(samples, [*variables, *all_panels]), "ts"
            ),
        )
    samples = filter_to_lookback_range(samples, time_range)
    panel_mapping = materialize(
        map_series_to_panels(
            filter_to_used_metrics(samples, all_panels), entries, dashboards
        )
    )

    gauges = as_series(
        filter_to_used_metrics(samples, [p for p in all_panels if p.combine != "cpu"])
    )
    counters = as_series(
        filter_to_used_metrics(samples, [p for p in all_panels if p.combine == "cpu"])
    )
    intervals = to_validity_intervals(gauges, PANEL_STEP_S)
    is_cpu = panel["combine"] == "cpu"
    is_per_series = panel["lines_by"].isNull()
    agg_expr = when(panel["combine"] == "mean", avg("value")).otherwise(F.sum("value"))
    lines = (
        _gauge_values(intervals, panel_mapping.filter(~is_cpu & ~is_per_series), panel)
        .unionByName(_cpu_values(counters, panel_mapping.filter(is_cpu)))
        .unionByName(
            _instants_to_fill(entries, panels, time_range), allowMissingColumns=True
        )
        .groupBy(*_LINE_KEY, "t")
        .agg(coalesce(agg_expr, lit(0.0)).alias("value"))
        # Most rows belong to single-series lines, which can skip the aggregation.
        .unionByName(
            _gauge_values(
                intervals, panel_mapping.filter(~is_cpu & is_per_series), panel
            )
        )
        .filter(time_range.holds("t"))
    )
    return lines.select(
        panel["dashboard"].alias("dashboard"),
        panel["title"].alias("panel"),
        "namespace",
        "selection",
        "line",
        "t",
        "value",
        when(panel["default_zero"], readiness_status(col("value"))).alias("status"),
    )


def filter_to_used_metrics(
    samples: DataFrame, queries: Sequence[DashboardVariable | Panel]
) -> DataFrame:
    metrics = {query.metric for query in queries}
    return samples if None in metrics else samples.filter(col("metric").isin(metrics))


def _panel_table(dashboards: Sequence[Dashboard]) -> Column:
    """Return all panels as an array literal indexed by ``panel_no``."""
    panel_fields = {
        "title": "string",
        "combine": "string",
        "namespace_label": "string",
        "pod_label": "string",
        "selection_label": "string",
        "container_label": "string",
        "containers": "array<string>",
        "lines_by": "array<string>",
        "default_zero": "boolean",
    }
    rows = [
        {
            "dashboard": dashboard.name,
            "variable": dashboard.menu.name,
            "pod_lead": anchor_regex(dashboard.pod_lead),
        }
        | {name: getattr(panel, name) for name in panel_fields}
        for dashboard in dashboards
        for panel in dashboard.panels
    ]
    fields = {
        "dashboard": "string",
        "variable": "string",
        "pod_lead": "string",
    } | panel_fields
    return typed_literal(
        rows, f"array<struct<{','.join(map(':'.join, fields.items()))}>>"
    )


def _series_catalogue(samples: DataFrame) -> DataFrame:
    distinct_series = samples.select(
        "metric", label_entries("labels").alias("labels")
    ).distinct()
    return with_label_set(
        distinct_series.withColumn("labels", map_from_entries("labels"))
    )


def _entries_in_pod_name(pod: Column, prefix_regex: Column) -> Column:
    """Return every substring of ``pod`` between a prefix matching ``prefix_regex`` and a hyphen.

    Enumerating these candidates lets pods be matched to variable entries with an equi-join.
    """
    parts = split(pod, "-")

    def join_parts(start: Column, length: Column) -> Column:
        return array_join(F.slice(parts, start + 1, length), "-")

    def list_candidates(_: Column, start: Column) -> Column:
        prefix = when(start > 0, concat(join_parts(lit(0), start), lit("-"))).otherwise(
            ""
        )
        max_parts = when(
            regexp_like(prefix, prefix_regex), size(parts) - start - 1
        ).otherwise(0)
        return transform(
            F.slice(parts, 1, max_parts), lambda _, i: join_parts(start, i + 1)
        )

    return array_distinct(flatten(transform(parts, list_candidates)))


def map_series_to_panels(
    samples: DataFrame, entries: DataFrame, dashboards: Sequence[Dashboard]
) -> DataFrame:
    """Return one row per ``SERIES_KEY`` and panel line it contributes to, limited to ``entries``."""
    catalogue = _series_catalogue(samples)
    panels = _panel_table(dashboards)
    panel_filters = array(
        *(panel.reads() for dashboard in dashboards for panel in dashboard.panels)
    )
    panel = col("panel")
    pod_entries = _entries_in_pod_name(label(panel["pod_label"]), panel["pod_lead"])
    selection_entries = array(label(panel["selection_label"]))
    candidates = case_when(
        [
            (panel["pod_label"].isNull(), selection_entries),
            (panel["selection_label"].isNull(), pod_entries),
        ],
        default=array_intersect(pod_entries, selection_entries),
    )
    line_labels = map_filter(
        "labels", lambda name, _: array_contains(panel["lines_by"], name)
    )
    line = when(panel["lines_by"].isNull(), col("label_key")).otherwise(
        label_key(line_labels)
    )
    return (
        catalogue.select("*", posexplode(panel_filters).alias("panel_no", "is_read"))
        .filter("is_read")
        .withColumn("panel", get(panels, col("panel_no")))
        .select(
            *SERIES_KEY,
            "panel_no",
            panel["variable"].alias("variable"),
            label(panel["namespace_label"]).alias("namespace"),
            explode(candidates).alias("selection"),
            line.alias("line"),
            label(panel["pod_label"]).alias("pod"),
            array_position(panel["containers"], label(panel["container_label"])).alias(
                "choice"
            ),
        )
        .join(entries, list(ENTRY_KEY), "left_semi")
    )


def _gauge_values(
    intervals: DataFrame, panel_mapping: DataFrame, panel: Column
) -> DataFrame:
    joined = skew_join(intervals, panel_mapping, SERIES_KEY)
    filtered = joined.filter((panel["combine"] != "ready") | (col("value") == 1))
    return expand_intervals(filtered, PANEL_STEP_S).select(*_LINE_KEY, "t", "value")


def _cpu_values(series: DataFrame, panel_mapping: DataFrame) -> DataFrame:
    rates = counter_rates(
        series.join(panel_mapping, list(SERIES_KEY), "left_semi"), PANEL_STEP_S
    )
    return (
        aggregate_cpu_percent(
            skew_join(rates, panel_mapping, SERIES_KEY), [*_LINE_KEY, "pod", "choice"]
        )
        .groupBy(*_LINE_KEY, "pod", "t")
        .agg(min_by("cpu", "choice").alias("value"))
        .drop("pod")
    )


def _instants_to_fill(
    entries: DataFrame, panels: Column, time_range: TimeRange
) -> DataFrame:
    """Build the time grid for each ``default_zero`` panel, from when its entry was first seen."""
    first_ts = col("first_ts")
    last_ts = timestamp_literal(time_range.end)
    if time_range.start is not None:
        first_ts = greatest(first_ts, timestamp_literal(time_range.start))
    spans = (
        entries.select("*", posexplode(panels).alias("panel_no", "panel"))
        .filter("panel.default_zero AND panel.variable = variable")
        .withColumn("line", lit(""))
        .select(*_LINE_KEY, first_ts.alias("first_ts"), last_ts.alias("last_ts"))
    )
    return time_grid(spans, PANEL_STEP_S)
