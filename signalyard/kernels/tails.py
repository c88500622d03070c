"""Track the last event of each log file (its tail) in keyed streaming state."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "known_from bigint, offsets array<bigint>, lines array<string>"
TAILS_SCHEMA = (
    "host string, source string, known_from bigint, tail string, suffices boolean"
)
_START_OF_FILE = -(2**63)


def last_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file in each batch, keep the first line and all lines from the last event start onward."""
    for batch in batches:
        hosts, sources = (
            batch[name].dictionary_encode().indices for name in ("host", "source")
        )
        file_keys = hosts.to_numpy().astype(np.int64) << 32 | sources.to_numpy()
        file_ids = np.unique(file_keys, return_inverse=True)[1]
        offsets = batch["byte_offset"].to_numpy()
        is_event_start = batch["starts"].to_numpy(zero_copy_only=False)
        first_offset, last_event_offset = np.full(
            (2, len(batch)), [[~_START_OF_FILE], [_START_OF_FILE]]
        )
        np.minimum.at(first_offset, file_ids, offsets)
        np.maximum.at(
            last_event_offset, file_ids[is_event_start], offsets[is_event_start]
        )
        yield batch.filter(
            (offsets == first_offset[file_ids])
            | (offsets >= last_event_offset[file_ids])
        )


def swap_tail(
    idle_ms: int,
    file: tuple[str, str],
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit the previous tail of ``file`` and update the state with the new lines in ``arrivals``.

    ``suffices`` indicates whether the emitted tail is enough to assign the new lines to events. It
    is false if the tail was evicted or a new line precedes it.

    The state holds every line of the file from offset ``known_from`` onward. Once the file has been
    idle for ``idle_ms``, the lines are evicted and only the offset just past them is kept.
    """
    known_from, offsets, stored_lines = (
        state.get if state.exists else (_START_OF_FILE, [], [])
    )
    if state.hasTimedOut:
        state.update((offsets[-1] + 1, [], []))
        return

    previous_tail = *file, known_from, f"[{','.join(stored_lines)}]"
    lines_by_offset = dict(zip(offsets, stored_lines, strict=True))
    has_event_start = bool(offsets) or not state.exists
    is_sufficient = has_event_start
    tail_start = known_from
    conflicting_offsets = set()
    for pdf in arrivals:
        is_sufficient &= bool(pdf["byte_offset"].ge(tail_start).all())
        for offset, is_event_start, line in pdf[
            ["byte_offset", "starts", "line"]
        ].itertuples(index=False):
            if (
                offset >= known_from
                and lines_by_offset.setdefault(offset, line) != line
            ):
                conflicting_offsets.add(offset)
            if offset >= known_from and is_event_start:
                known_from, has_event_start = offset, True
    if state.exists:
        columns = ["host", "source", "known_from", "tail", "suffices"]
        yield pd.DataFrame([(*previous_tail, is_sufficient)], columns=columns)

    offsets = sorted(offset for offset in lines_by_offset if offset >= known_from)
    if has_event_start and conflicting_offsets.isdisjoint(offsets):
        state.update(
            (known_from, offsets, [lines_by_offset[offset] for offset in offsets])
        )
        state.setTimeoutDuration(idle_ms)
    elif offsets:
        # Evict the tail: only the store has this event's start or the accepted version of a conflicting line.
        state.update((offsets[-1] + 1, [], []))
