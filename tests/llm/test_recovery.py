"""Test that operators writing their own files recover when tasks fail midway and are retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext

from signalyard.llm import token_store, warc
from signalyard.llm.batches import slices
from signalyard.llm.queries import orc_token_ids, warc_capture_index
from tests.support import data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    ("writer", "query"),
    [(warc, warc_capture_index), (token_store, orc_token_ids)],
    ids=["warc", "orc"],
)
def test_task_retry_does_not_change_result(spark, monkeypatch, tmp_path, writer, query):
    def slice_with_injected_failure(
        batches, max_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(slices(batches, 1)):
            if index == 5 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "failed").touch()
                raise OSError("injected failure")
            yield batch

    expected = collect_sorted_rows(query(spark, data_dir("sf0.001")))
    monkeypatch.setattr(writer, "slices", slice_with_injected_failure)
    assert collect_sorted_rows(query(spark, data_dir("sf0.001"))) == expected
    assert (tmp_path / "failed").exists()
