"""Fixtures shared by all tests."""

from contextlib import contextmanager
from itertools import count

import pyarrow.parquet as pq
import pytest

from signalyard.session import build_session
from signalyard.sources.keyed import KeyedTable, Namespace
from signalyard.sources.topics import FolderTopic
from signalyard.streaming.runs import StreamRun
from tests.support import create_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "tables"))


@pytest.fixture
def feed(tmp_path, failing):
    """Return a function that publishes rows to a topic and restarts a streaming job to process them.

    If ``failing_table`` is set, the job fails just before upserting into that table and is retried.
    """
    topic = FolderTopic(str(tmp_path / "feed"))
    run = StreamRun(str(tmp_path / "checkpoint"))
    (tmp_path / "feed").mkdir()
    file_ids = count()

    def publish_and_process(
        job, schema: str, rows: list[tuple], failing_table: str | None = None
    ) -> None:
        pq.write_table(
            create_arrow_table(rows, schema), f"{topic.path}/{next(file_ids)}.parquet"
        )
        if failing_table:
            with failing(failing_table):
                job(topic, run).awaitTermination()
        job(topic, run).awaitTermination()

    return publish_and_process


@pytest.fixture
def scanned(monkeypatch):
    """Return a list that records the input files of every subsequent keyed table scan."""
    input_files, original_scan = [], KeyedTable.scan

    def scan_and_record(table, *args, **kwargs):
        df = original_scan(table, *args, **kwargs)
        input_files.extend(path for path in df.inputFiles() if table.path in path)
        return df

    monkeypatch.setattr(KeyedTable, "scan", scan_and_record)
    return input_files


@pytest.fixture
def failing(monkeypatch):
    """Provide a context manager that injects and expects a failure before a named table's upsert."""
    original_upsert = KeyedTable.upsert

    @contextmanager
    def inject_failure(table_name: str):
        def upsert_or_fail(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                raise OSError("injected failure")
            return original_upsert(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="injected failure"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_or_fail)
            yield

    return inject_failure
