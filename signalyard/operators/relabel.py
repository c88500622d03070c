"""Relabelling: ordered rules that drop rows or rewrite their ``labels`` map.

A missing label is treated as empty, and setting a label to empty removes it. Patterns are fully
anchored. Every rule is a filter or a projection, so a rule chain requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    regexp_extract,
    regexp_replace,
    transform_keys,
    when,
)

from signalyard.functions.labels import label, overwrite_labels, public_labels
from signalyard.functions.text import anchor_regex
from signalyard.operators.joins import skew_join

ADDRESS = "__address__"
COLLISION_PREFIX = "exported_"


def _concat_source_labels(sources: Sequence[str]) -> Column:
    return concat_ws(";", *map(label, sources)) if sources else lit("")


@dataclass(frozen=True)
class Keep:
    """Keeps the rows whose ``sources``, joined by semicolons, match ``pattern``."""

    sources: Sequence[str]
    pattern: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(
            _concat_source_labels(self.sources).rlike(anchor_regex(self.pattern))
        )


@dataclass(frozen=True)
class Replace:
    """Sets ``target`` to ``replacement``, where ``$1`` and so on refer to the capture groups of
    ``pattern``. Has no effect unless ``sources``, joined by semicolons, match."""

    target: str
    sources: Sequence[str] = ()
    pattern: str = "(.*)"
    replacement: str = "$1"

    def apply(self, df: DataFrame) -> DataFrame:
        source_text = _concat_source_labels(self.sources)
        regex = anchor_regex(self.pattern)
        other_labels = map_filter("labels", lambda name, _: name != self.target)
        new_label = create_map(
            lit(self.target), regexp_replace(source_text, regex, self.replacement)
        )
        updated_labels = when(
            source_text.rlike(regex), map_concat(other_labels, new_label)
        ).otherwise(col("labels"))
        return df.withColumn("labels", updated_labels)


@dataclass(frozen=True)
class CopyLabels:
    """Copies each label whose name matches ``pattern`` to the name in the first capture group.
    The captured names must be unique."""

    pattern: str

    def apply(self, df: DataFrame) -> DataFrame:
        regex = anchor_regex(self.pattern)
        copied_labels = transform_keys(
            map_filter("labels", lambda name, _: name.rlike(regex)),
            lambda name, _: regexp_extract(name, regex, 1),
        )
        return (
            df.withColumn("_copies", copied_labels)
            .withColumn("labels", overwrite_labels("labels", col("_copies")))
            .drop("_copies")
        )


Rule = Keep | Replace | CopyLabels


def relabel(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order, then drop the empty labels."""
    for rule in rules:
        df = rule.apply(df)
    return df.withColumn("labels", map_filter("labels", lambda _, value: value != ""))


def relabel_targets(
    targets: DataFrame, rules_by_job: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Relabel each target using the rules for its ``job``. Targets of unlisted jobs are dropped."""
    relabelled_dfs = (
        relabel(targets.filter(col("job") == job), rules)
        for job, rules in rules_by_job.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), relabelled_dfs)


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each relabelled target's public labels to its samples, dropping unmatched samples.

    A target's ``instance`` label defaults to its address. On a label name collision, the target's
    label takes precedence and the sample's label is prefixed with ``exported_``.
    """
    targets_with_instance = Replace("instance", ["instance", ADDRESS], ";(.*)").apply(
        targets
    )
    target_labels = targets_with_instance.select(
        "target_id", public_labels("labels").alias("_theirs")
    )

    def has_collision(name: Column, _: Column) -> Column:
        return map_contains_key("_theirs", name)

    exported_labels = transform_keys(
        map_filter("labels", has_collision),
        lambda name, _: concat(lit(COLLISION_PREFIX), name),
    )
    sample_labels = overwrite_labels("labels", col("_moved"))
    return (
        skew_join(samples, target_labels, ["target_id"])
        .withColumn("_moved", exported_labels)
        .withColumn("labels", overwrite_labels(sample_labels, col("_theirs")))
        .drop("_theirs", "_moved")
    )
