"""Exact Jaccard links inside buckets of any size, without listing a bucket's pairs.

Sets are nodes, and nodes known to be connected form a group. Only links between different groups
matter, and of those only as many as connect them. Each bucket has a hub, and all buckets with one hub
make its circle, so near copies that share many buckets are handled once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from signalyard.operators.graphs import connected_components
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import rank_rows
from signalyard.scratch import materialize, materialize_with_count

BLOCK_SETS = 250
# A set takes one place in a block for each so many shingles.
_SHINGLES_PER_SLOT = 512
_PIVOT_GROWTH = 4
_COLUMNS_PER_BATCH = 2048


def group_by_hub(members: DataFrame) -> DataFrame:
    """``(hub, node, weight)`` from ``(bucket, node, weight)``. A bucket's heaviest node is its hub."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("weight", "node"))["node"].alias("hub")
    )
    spokes = skew_join(members, hubs, ["bucket"]).groupBy("hub", "node")
    return spokes.agg(F.max("weight").alias("weight"))


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, group)`` after joining the groups that ``links`` (``a``, ``b``) connect."""
    merged = connected_components(links.selectExpr("stack(2, a, b, b, a) AS (a, b)"))
    renamed = skew_join(groups, merged.toDF("group", "merged"), ["group"], "left")
    return materialize(
        renamed.select("node", coalesce("merged", "group").alias("group"))
    )


def meets_jaccard_threshold(overlap, one_size, other_size, percent: int):
    """Whether sets of these sizes and overlap are similar enough; for columns and arrays alike."""
    return (100 + percent) * overlap >= percent * (one_size + other_size)


def merge_similar_groups(
    sets: DataFrame, groups: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Merge ``groups`` by every link among ``sets`` (``node``, ``size``, ``shingles``).

    Similar sets share one of their rarest shingles (Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection", 2008), so those are the buckets. Documents that merely share
    a passage are in none. In each pass a circle's most promising sets are compared with all its sets
    and then leave it. That usually joins or rules out the rest; if not, the next pass takes more.
    """
    sets, count = materialize_with_count(
        _keep_cross_group_shingles(sets.join(groups, "node"), percent)
    )
    if not count:
        return groups
    held = size("shingles")
    rarest = F.slice(
        "shingles", 1, (held + 1 - ceil(col("size") * percent / 100)).cast("int")
    )
    places = sets.select(
        "node", held.alias("held"), posexplode(rarest).alias("place", "bucket")
    )
    # Two sets overlap in no more than either has left from the first shingle that they share.
    members = places.selectExpr(
        "bucket", "node", "CAST(held - place AS bigint) AS weight"
    )
    sizes = sets.select("node", "size", ceil(held / _SHINGLES_PER_SLOT).alias("places"))
    waiting = materialize(group_by_hub(members).join(sizes, "node"))
    pivot_count = block_sets
    while True:
        waiting, count = materialize_with_count(
            _find_link_candidates(waiting, groups, percent)
        )
        if not count:
            return groups
        promise = [col("follows"), _scaled_size_bound(percent).desc(), col("node")]
        pivots = materialize(
            rank_rows(waiting, promise, ["hub"]).filter(col("rank") <= pivot_count)
        )
        groups = merge_groups(
            groups, _compare(pivots, waiting, sets, percent, block_sets)
        )
        waiting = waiting.join(pivots, ["hub", "node"], "left_anti").drop(
            "group", "follows"
        )
        pivot_count *= _PIVOT_GROWTH


def _keep_cross_group_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The sets cut down to the shingles that another group has too, rarest first, if enough remain."""
    held = sets.select("node", "group", "size", explode("shingles").alias("shingle"))
    bridging = (
        held.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("bridges"),
        )
        .filter("bridges")
    )
    by_rarity = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    return (
        skew_join(held, bridging, ["shingle"])
        .groupBy("node", "size")
        .agg(by_rarity.alias("shingles"))
        .filter(size("shingles").cast("bigint") * 100 >= percent * col("size"))
    )


def _scaled_size_bound(percent: int) -> Column:
    """``percent`` times the size of the largest set that a member of a circle could be linked to."""
    return (100 + percent) * col("weight") - percent * col("size")


def _find_link_candidates(
    members: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """The members that could still be linked to another group in their circle, with their group.

    ``follows`` marks those of the circle's largest group, but for the most promising one.
    """
    members = members.join(groups, "node")
    slack = _scaled_size_bound(percent)
    bounds = (
        members.groupBy("hub", "group")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.max(struct(slack.alias("slack"), "group", "node")).alias("best"),
        )
        .groupBy("hub")
        .agg(
            F.count("*").alias("groups"),
            F.min("least_size").alias("least_size"),
            F.max("best.slack").alias("most_slack"),
            max_by("best", "members").alias("leader"),
        )
        .filter("groups > 1")
    )
    follows = expr("`group` = leader.`group` AND node != leader.node")
    return (
        skew_join(members, bounds, ["hub"])
        .filter(slack >= percent * col("least_size"))
        .filter(col("most_slack") >= percent * col("size"))
        .select(*members.columns, follows.alias("follows"))
    )


def _compare(
    pivots: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    block_sets: int,
) -> DataFrame:
    """Links ``(a, b)`` between groups, from meeting each block of pivots with each block of members."""
    is_pivot = col("pivot")
    sides = pivots.withColumn("pivot", lit(True)).drop("rank")
    sides = sides.unionByName(members.withColumn("pivot", lit(False)))

    def blocks(side: Column) -> Column:
        return ceil(F.sum(when(side, col("places"))) / block_sets)

    counts = sides.groupBy("hub").agg(
        blocks(is_pivot).alias("down"), blocks(~is_pivot).alias("across")
    )
    own = pmod(xxhash64("node"), expr("IF(pivot, down, across)"))
    met = explode(expr("sequence(0, IF(pivot, across, down) - 1)"))

    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, percent)

    return (
        skew_join(sides, counts, ["hub"])
        .select("hub", "node", "group", "pivot", own.alias("own"), met.alias("met"))
        .join(sets, "node")
        .withColumns(
            {"row": expr("IF(pivot, own, met)"), "column": expr("IF(pivot, met, own)")}
        )
        .groupBy("hub", "row", "column")
        .applyInArrow(link, "a bigint, b bigint")
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the groups that the tile's pivots and members link."""
    is_pivot = tile["pivot"].to_numpy()
    sizes = tile["size"].to_numpy()
    overlaps = _compute_intersection_sizes(
        *(tile["shingles"].filter(side) for side in (is_pivot, ~is_pivot))
    )
    linked = meets_jaccard_threshold(
        overlaps, sizes[is_pivot, None], sizes[~is_pivot], percent
    )
    groups, numbers = np.unique(tile["group"].to_numpy(), return_inverse=True)
    roots = np.arange(len(groups))
    of_members = numbers[~is_pivot]
    for own, partners in zip(numbers[is_pivot], linked, strict=True):
        met = roots[of_members[partners]]
        if (met != roots[own]).any():
            roots[np.isin(roots, met)] = roots[own]
    moved = np.flatnonzero(roots != np.arange(len(groups)))
    return pa.table({"a": groups[moved], "b": groups[roots[moved]]})


def _compute_intersection_sizes(
    ones: pa.ChunkedArray, others: pa.ChunkedArray
) -> np.ndarray:
    """The size of every intersection, as a product of incidence matrices, some columns at a time."""
    known = pc.list_flatten(ones).unique()

    def incidences(sets: pa.ChunkedArray):
        rows = pc.list_parent_indices(sets).to_numpy()
        columns = pc.index_in(pc.list_flatten(sets), known).fill_null(-1).to_numpy()
        for first in range(0, len(known), _COLUMNS_PER_BATCH):
            matrix = np.zeros(
                (len(sets), min(_COLUMNS_PER_BATCH, len(known) - first)), np.float32
            )
            inside = (columns >= first) & (columns < first + _COLUMNS_PER_BATCH)
            matrix[rows[inside], columns[inside] - first] = 1
            yield matrix

    overlaps = np.zeros((len(ones), len(others)), np.int64)
    for left, right in zip(incidences(ones), incidences(others), strict=True):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps
