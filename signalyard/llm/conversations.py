"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

A conversation is well formed if it is empty, or has an optional system turn followed by pairs of user
and assistant turns. Roles are compared by their initial. Turns are grouped into bounded-size blocks
and encoded as (role, fault) symbols; only the symbols are passed to the ``role_edits`` grammar, which
is shared by the blocks in a task. Nearly every conversation fits in one block. Longer ones are solved
block by block, using a tree of transfer matrices to determine each block's start and end states.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    inline,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_subtract,
    when,
    zeroifnull,
    zip_with,
)

from signalyard.llm.batches import (
    apply_arrow_kernel,
    group_by_row,
    slices,
    sanitize_text,
)
from signalyard.llm.role_edits import (
    DONE,
    END_SYMBOL,
    FAULTS,
    ROLE_INITIALS,
    START,
    NUM_STATES,
    EditCosts,
    TransferMatrices,
    build_single_turn_edits,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import rank_rows, add_preceding_sums
from signalyard.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BLOCK_LOAD = 1024
# Each turn adds one unit to its block's load, plus one unit per this many bytes of text.
_BYTES_PER_LOAD = 4096
_GRAMMAR_BYTES = 256 << 10
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_EDIT_SCRIPT_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "role": pa.string(), "cost": pa.int64()})
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Find the minimum-cost repair of each conversation in ``(conv_id, turn, role, text)``.

    Each turn is assigned the first fault that applies: blank, duplicate (same role and text as an
    earlier turn), or truncated (not ending in ``.``, ``!`` or ``?``). A turn is kept, relabeled with
    the expected role, or deleted; blanks and duplicates are always deleted. Empty turns may be inserted
    anywhere. Cost ties are broken by the lexicographic order of the edits' initials.

    Returns blocks ``(conversation, block, whole, steps)`` for ``explode_edits`` and ``audit_repairs``.

    Turns are ordered by turn number (nulls first), then role and text. A null role or text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates.
    Texts and conversations of any length are processed in full, other columns are ignored, and empty
    input produces empty output.
    """
    if block_load < 2:
        raise ValueError("a block must hold at least two turns")
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        sanitize_text("role"),
        sanitize_text(),
    ).withColumn("load", 1 + floor(octet_length("text") / _BYTES_PER_LOAD))
    sizes = rows.groupBy("conversation").agg(
        count("*").alias("rows"), F.sum("load").alias("load")
    )
    long_convs, num_long = materialize_with_count(
        sizes.filter(col("load") > block_load).drop("load")
    )
    if not num_long:
        return _apply_edit_scripts(_build_single_blocks(rows), costs)
    single_blocks = _build_single_blocks(
        skew_join(rows, long_convs, ["conversation"], "left_anti")
    )
    split_blocks = _add_boundary_states(
        _split_long_conversations(
            skew_join(rows, long_convs, ["conversation"]), block_load
        ),
        costs,
        block_load,
    )
    return _apply_edit_scripts(single_blocks, costs).unionByName(
        materialize(_apply_edit_scripts(split_blocks, costs))
    )


def explode_edits(blocks: DataFrame) -> DataFrame:
    """Return one ``(conv_id, block, step, edit, cost, turn, fault, was, role, text)`` row per edit.

    Ordered by block and step, the rows other than deletions (``D``) form the repaired conversation.
    ``was`` is the turn's original role.
    """
    steps = blocks.select(
        "conversation.conv_id", "block", posexplode("steps").alias("step", "made")
    )
    return steps.select("conv_id", "block", "step", "made.*")


def audit_repairs(blocks: DataFrame) -> DataFrame:
    """Summarize the faults found and the edits applied, with one row per conversation.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults; and
    ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` holds the edits'
    initials, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    input_steps = F.filter("steps", lambda step: step["edit"] != "I")
    summaries = blocks.select(
        "conversation",
        "block",
        input_steps["fault"].alias("faults"),
        array_distinct(array_compact(input_steps["turn"])).alias("numbers"),
        transform(input_steps["was"], lambda role: role.substr(1, 1)).alias("initials"),
        aggregate("steps.cost", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "cost"
        ),
        array_join("steps.edit", "").alias("audit"),
        when(col("whole"), sha2(_format_transcript(), 256)).alias("sha256"),
    )
    block_window = Window.partitionBy("conversation").orderBy("block")
    last_initial, last_number = (
        lag(try_element_at(name, lit(-1))).over(block_window)
        for name in ("initials", "numbers")
    )
    with_previous = summaries.withColumns(
        {"last_initial": last_initial, "last_number": last_number}
    )
    previous_initials = array_prepend("initials", col("last_initial"))
    role_pairs = zip_with(
        previous_initials, "initials", lambda prev, curr: concat(prev, curr)
    )
    distinct_turn_count = F.sum(size(array_except("numbers", array("last_number"))))
    turn_span = try_subtract(F.max(array_max("numbers")), F.min(array_min("numbers")))
    reports = with_previous.groupBy("conversation").agg(
        zeroifnull(turn_span - distinct_turn_count + 1).alias("gaps"),
        *(_count_fault(fault).alias(fault) for fault in FAULTS[1:]),
        F.sum(
            size(F.filter(role_pairs, lambda pair: ~pair.isin(*_VALID_ROLE_PAIRS)))
        ).alias("illegal"),
        F.sum("cost").alias("cost"),
        expr("listagg(audit) WITHIN GROUP (ORDER BY block)").alias("audit"),
        F.max("sha256").alias("sha256"),
    )
    return reports.join(
        _compute_chained_digests(blocks.filter("NOT whole")), "conversation", "left"
    ).select(
        "conversation.conv_id",
        *reports.drop("conversation", "sha256").columns,
        coalesce("sha256", "chained").alias("repaired_sha256"),
    )


def _count_fault(fault: str) -> Column:
    return F.sum(size(F.filter("faults", lambda turn_fault: turn_fault == fault)))


def _format_transcript() -> Column:
    output_steps = F.filter("steps", lambda step: step["edit"] != "D")
    lines = transform(
        output_steps, lambda step: concat_ws(":", step["role"], step["text"])
    )
    return array_join(lines, "\n")


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    turn = struct("turn", "role", "text", lit(False).alias("seen"))
    blocks = rows.groupBy("conversation").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    constants = {
        "block": 0,
        "whole": True,
        "closes": True,
        "before": START,
        "after": DONE,
    }
    return _detect_faults(
        blocks.withColumns({name: lit(value) for name, value in constants.items()})
    )


def _split_long_conversations(rows: DataFrame, block_load: int) -> DataFrame:
    """Split long conversations into blocks without sorting or collecting any of them in one task."""
    # Unique row ids let range partitioning distribute even a run of identical rows.
    with_row_ids = materialize(rows.withColumn("number", monotonically_increasing_id()))
    sort_keys = [col(name) for name in ("turn", "role", "text", "number")]
    content_hash = sha2(concat_ws(":", length("role"), "role", "text"), 256)
    ranked = rank_rows(with_row_ids, sort_keys, ["conversation"], "place").withColumn(
        "content", content_hash
    )
    first_ranks = ranked.groupBy("conversation", "content").agg(
        F.min("place").alias("first")
    )
    rank = col("place")
    with_first_rank = skew_join(ranked, first_ranks, ["conversation", "content"])
    with_preceding_load = add_preceding_sums(
        with_first_rank,
        ["conversation"],
        rank,
        floor(rank / block_load),
        earlier=col("load"),
    )
    turn = struct("turn", "role", "text", (rank > col("first")).alias("seen"))
    blocks = with_preceding_load.groupBy(
        "conversation", floor(col("earlier") / block_load).alias("block")
    ).agg(
        sort_array(collect_list(turn)).alias("turns"),
        bool_or(rank == col("rows")).alias("closes"),
    )
    return materialize(_detect_faults(blocks.withColumn("whole", lit(False))))


def _detect_faults(blocks: DataFrame) -> DataFrame:
    """Add a ``fault`` field to each element of ``turns`` and encode the turns as ``symbols``."""

    def with_fault(turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(_WHITE_SPACE)), lit(1))
        is_duplicate = array_position("said", col("said")[index]) <= index
        fault = (
            when(~turn["text"].rlike(f"[^{_WHITE_SPACE}]"), "blank")
            .when(turn["seen"] | is_duplicate, "duplicate")
            .when(~last_char.isin(*".!?"), "truncated")
        )
        return turn.withField("fault", fault)

    def encode_turn(turn: Column) -> Column:
        role_index = array_position(
            lit(list(ROLE_INITIALS[1:])), turn["role"].substr(1, 1)
        )
        fault_index = zeroifnull(array_position(lit(list(FAULTS[1:])), turn["fault"]))
        return role_index * len(FAULTS) + fault_index

    symbols = transform("turns", encode_turn)
    terminated_symbols = when(
        col("closes"), array_append(symbols, END_SYMBOL)
    ).otherwise(symbols)
    return (
        blocks.withColumn("said", arrays_zip("turns.role", "turns.text"))
        .withColumn("turns", transform("turns", with_fault))
        .withColumn("symbols", terminated_symbols.cast("array<tinyint>"))
        .drop("said", "closes")
    )


def _add_boundary_states(blocks: DataFrame, costs: EditCosts, fan_in: int) -> DataFrame:
    """Add each block's ``before`` and ``after`` states on its conversation's minimum-cost path."""
    kernel = partial(_compute_block_matrices, build_single_turn_edits(costs)[0])
    block_symbols = blocks.select("conversation", "block", "symbols")
    matrices = apply_arrow_kernel(
        block_symbols, "symbols", kernel, "matrix array<bigint>", _GRAMMAR_BYTES
    )
    return blocks.join(
        _compute_boundary_states(matrices, fan_in), ["conversation", "block"]
    )


def _compute_boundary_states(matrices: DataFrame, fan_in: int) -> DataFrame:
    """Tree-reduce each conversation's matrices, ``fan_in`` at a time, then propagate states down."""
    sorted_matrices = sort_array(collect_list(struct("block", "matrix"))).alias("parts")
    parents = matrices.groupBy(
        "conversation", floor(col("block") / fan_in).alias("parent")
    )
    parents, metrics = materialize_with_metrics(
        parents.agg(sorted_matrices).withColumnRenamed("parent", "block"),
        block=F.max("block"),
    )
    if metrics["block"]:
        product = arrow_udf(_multiply_chains, "array<bigint>")("parts.matrix").alias(
            "matrix"
        )
        parent_states = _compute_boundary_states(
            parents.select("conversation", "block", product), fan_in
        )
        parents = parents.join(parent_states, ["conversation", "block"])
    else:
        parents = parents.withColumns({"before": lit(START), "after": lit(DONE)})
    states = arrow_udf(_backtrack_states, "array<array<int>>")(
        "parts.matrix", "before", "after"
    )
    children = arrays_zip(col("parts.block").alias("block"), states.alias("states"))
    return parents.select("conversation", inline(children)).selectExpr(
        "conversation", "block", "states[0] AS before", "states[1] AS after"
    )


def _compute_block_matrices(leaves: np.ndarray, symbols: pa.Array) -> list[list]:
    return [
        TransferMatrices(leaves, symbols.to_pylist())
        .matrices()
        .reshape(len(symbols), -1)
        .tolist()
    ]


def _build_transfer_chain(matrices: list[list[int]]) -> TransferMatrices:
    return TransferMatrices(
        np.reshape(matrices, (-1, NUM_STATES, NUM_STATES)), [range(len(matrices))]
    )


def _multiply_chains(matrices: pa.Array) -> pa.Array:
    products = [
        _build_transfer_chain(row.as_py()).matrices().ravel() for row in matrices
    ]
    return pa.array(products, pa.list_(pa.int64()))


def _backtrack_states(
    matrices: pa.Array, before: pa.Array, after: pa.Array
) -> pa.Array:
    rows = zip(matrices, before.to_pylist(), after.to_pylist(), strict=True)
    paths = [
        [step[1:] for step in _build_transfer_chain(row.as_py()).path(0, *endpoints)]
        for row, *endpoints in rows
    ]
    return pa.array(paths, pa.list_(pa.list_(pa.int32())))


def _apply_edit_scripts(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply to each block the minimum-cost edit script between its boundary states."""
    leaves, scripts = build_single_turn_edits(costs)
    script_ids = {step: index for index, step in enumerate(scripts)}
    script_table = pa.array(list(scripts.values()), _EDIT_SCRIPT_TYPE)

    def solve_chunk(chunk: pa.RecordBatch) -> pa.Array:
        sequences = list(map(bytes, chunk["symbols"].to_pylist()))
        sequence_ids = {
            sequence: index for index, sequence in enumerate(dict.fromkeys(sequences))
        }
        transfers = TransferMatrices(leaves, list(sequence_ids))
        endpoints = (chunk[name].to_pylist() for name in ("before", "after"))
        path_keys = list(zip(map(sequence_ids.get, sequences), *endpoints, strict=True))
        paths = {
            key: [script_ids[step] for step in transfers.path(*key)]
            for key in set(path_keys)
        }
        selected_scripts = script_table.take(
            [script_id for key in path_keys for script_id in paths[key]]
        )
        return group_by_row(
            selected_scripts,
            np.repeat(range(len(chunk)), [*map(len, sequences)]),
            len(chunk),
        )

    def find_best_scripts(
        symbols: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch({"symbols": symbols, "before": before, "after": after})
        return pa.concat_arrays(
            [solve_chunk(chunk) for chunk in slices([batch], _GRAMMAR_BYTES)]
        )

    def apply_script(turn: Column, script: Column) -> Column:
        return transform(
            script, lambda edit: _build_edit_step(when(edit["edit"] != "I", turn), edit)
        )

    scripts_udf = arrow_udf(
        find_best_scripts, "array<array<struct<edit string, role string, cost bigint>>>"
    )
    steps = flatten(
        zip_with("turns", scripts_udf("symbols", "before", "after"), apply_script)
    )
    return blocks.select(
        "conversation", col("block").cast("bigint"), "whole", steps.alias("steps")
    )


def _build_edit_step(turn: Column, edit: Column) -> Column:
    fields = {
        "edit": edit["edit"],
        "cost": edit["cost"],
        "turn": turn["turn"],
        "fault": turn["fault"],
        "was": turn["role"],
        "role": coalesce(edit["role"], turn["role"]),
        "text": coalesce(turn["text"], lit("")),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _compute_chained_digests(split_blocks: DataFrame) -> DataFrame:
    """Return ``(conversation, chained)`` digests. SHA-256 is sequential, so blocks are hashed in order."""

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for conversation, blocks in groupby(rows, itemgetter(0)):
            digest, separator = hashlib.sha256(), b""
            for lines in filter(len, (lines.as_buffer() for _, lines in blocks)):
                digest.update(separator)
                digest.update(lines)
                separator = b"\n"
            yield pa.record_batch(
                {
                    "conversation": pa.repeat(conversation, 1),
                    "chained": [digest.hexdigest()],
                }
            )

    transcripts = split_blocks.select(
        "conversation", "block", _format_transcript().alias("chained")
    )
    ordered = transcripts.repartition("conversation").sortWithinPartitions(
        "conversation", "block"
    )
    return ordered.drop("block").mapInArrow(
        hash_conversations, transcripts.drop("block").schema
    )
