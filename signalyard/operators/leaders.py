"""Compute the top-k hashtags by running total at each step.

Totals never decrease, so a hashtag can be in the top ``k`` only if, at its last update, it ranked in
the top ``k`` of the hashtags updated in that step. This leaves ``k`` candidates per step regardless
of hashtag cardinality. Each candidate is propagated to the later steps of its block. Candidates from
earlier blocks are computed recursively, treating each block as a step. The cost is linear in the
number of steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, floor

from signalyard.operators.hashtags import top_hashtags

BLOCK_STEPS = 128


def top_hashtags_by_step(
    totals: DataFrame, k: int, steps: int, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Return ``(step, rank, hashtag, count)`` for every step that occurs in ``totals``.

    Args:
        totals: ``(step, hashtag, count)``: a hashtag's running total at each step where it changed.
        k: The number of hashtags to keep per step.
        steps: The exclusive upper bound on ``step``. All steps must be in ``range(steps)``.
        block_steps: The block size: the maximum number of steps a candidate is propagated across.
    """
    if k < 1:
        raise ValueError("a running ranking needs a positive length")
    return _rank_running_totals(
        _top_totals(totals, k), k, steps, block_steps, own_step=True
    )


def _top_totals(totals: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    max_totals = totals.groupBy(*extra_keys, "step", "hashtag").agg(
        F.max("count").alias("count")
    )
    return top_hashtags(max_totals, k, by=[*extra_keys, "step"])


def _rank_running_totals(
    updates: DataFrame, k: int, steps: int, block_steps: int, own_step: bool
) -> DataFrame:
    """For each step in ``updates``, rank the totals from earlier steps, plus its own if ``own_step``."""
    updates = updates.withColumn("block", floor(col("step") / block_steps))
    valid_from = col("step") if own_step else col("step") + 1
    candidates = updates.select(
        "block", "step", valid_from.alias("since"), "hashtag", "count"
    )
    if steps > block_steps:
        block_top_k = _top_totals(
            updates.select(col("block").alias("step"), "hashtag", "count"), k
        )
        prior_top_k = _rank_running_totals(
            block_top_k, k, -(-steps // block_steps), block_steps, own_step=False
        )
        candidates = candidates.union(
            prior_top_k.selectExpr("step", "NULL", "0", "hashtag", "count")
        )
    # Each block has at most k candidates per step, so the remaining work needs only this shuffle.
    propagated = (
        candidates.withColumn(
            "steps", collect_set("step").over(Window.partitionBy("block"))
        )
        .withColumn("step", explode("steps"))
        .filter("since <= step")
    )
    return _top_totals(propagated, k, "block").drop("block")
