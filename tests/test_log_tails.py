"""Test the log stream's per-file state with synthetic lines arriving in arbitrary order."""

import random
from dataclasses import dataclass

import pyarrow as pa
import pytest

from signalyard.kernels.tails import last_lines, swap_tail


@dataclass
class FakeGroupState:
    """Test double for the subset of Spark's ``GroupState`` that ``swap_tail`` uses."""

    get: tuple | None = None
    exists: bool = False
    hasTimedOut: bool = False
    timer: bool = False

    def update(self, value: tuple) -> None:
        self.get, self.exists = value, True

    def setTimeoutDuration(self, duration_ms: int) -> None:
        self.timer = True


def make_record_batch(
    offsets: list[int], event_starts: set[int], hosts: list[str] | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": hosts or ["h"] * len(offsets),
            "source": ["f"] * len(offsets),
            "byte_offset": offsets,
            "starts": [offset in event_starts for offset in offsets],
            "line": list(map(str, offsets)),
        }
    )


def run_swap_tail(state: FakeGroupState, batches: list[pa.RecordBatch]) -> list:
    state.hasTimedOut, state.timer = not batches, False
    input_pdfs = (batch.to_pandas() for batch in last_lines(batches))
    return [pdf.iloc[0] for pdf in swap_tail(1, ("h", "f"), input_pdfs, state)]


def test_hot_file_sends_only_first_line_and_last_event_to_state():
    hosts = ["hot"] * 10_000 + ["headless"] * 2
    (filtered_batch,) = last_lines(
        [make_record_batch([*range(10_000), 7, 3], set(range(0, 10_000, 4)), hosts)]
    )
    assert filtered_batch["byte_offset"].to_pylist() == [
        0,
        9996,
        9997,
        9998,
        9999,
        7,
        3,
    ]


@pytest.mark.parametrize("seed", range(5))
def test_tail_holds_latest_event_or_is_evicted(seed):
    rng = random.Random(seed)
    state = FakeGroupState()
    seen_offsets = set()
    outcomes = set()
    event_starts = set(rng.sample(range(10, 700), 150))
    for base_offset in range(0, 600, 4):
        offset_range = range(base_offset - rng.choice([0, 0, 20]), base_offset + 5)
        task_offsets = [
            rng.choices(offset_range, k=rng.randint(1, 6))
            for _ in range(rng.randint(1, 3))
        ]
        emitted_tails = run_swap_tail(
            state,
            [make_record_batch(offsets, event_starts) for offsets in task_offsets],
        )
        assert len(emitted_tails) == bool(seen_offsets)
        for tail in emitted_tails:
            last_start = max(seen_offsets & event_starts, default=-100)
            last_event = ",".join(
                str(offset) for offset in sorted(seen_offsets) if offset >= last_start
            )
            assert tail["tail"] in ("[]", f"[{last_event}]")
            assert tail["suffices"] == (
                tail["tail"] != "[]" and min(map(min, task_offsets)) >= last_start
            )
            outcomes.add((tail["tail"] == "[]", tail["suffices"]))
        seen_offsets.update(*task_offsets)
        if state.timer and rng.random() < 0.2:
            assert run_swap_tail(state, []) == []
    assert outcomes == {(False, True), (False, False), (True, False)}
