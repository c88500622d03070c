"""Spark session creation and configuration."""

import sys
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# None of these affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed events are expensive to process per byte, so split even small files across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Micro-batches and iterative operators repeat their plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes large rule sets slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file it creates.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
}

_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    app_name: str = "signalyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=_LOCAL_LINUX_SETTINGS)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings for the duration of the ``with`` block.

    Jobs that share a session may have overlapping blocks; the last to exit restores the original value.
    """
    with _settings_lock:
        for name, value in settings.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                _release_setting(spark, name)


def _release_setting(spark: SparkSession, name: str) -> None:
    _setting_ref_counts[spark, name] -= 1
    if _setting_ref_counts[spark, name]:
        return
    del _setting_ref_counts[spark, name]
    if (value := _original_settings.pop((spark, name))) is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def partitioned_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for a partitioned write."""
    settings = {
        # Opening files dominates a small write to many partitions, so spread it across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return session_settings(spark, settings)


@contextmanager
def small_tasks(*sessions: SparkSession, tasks: int = 0) -> Iterator[None]:
    """Temporarily use smaller partitions for data that is much larger in memory than compressed.

    Spark sizes tasks by compressed bytes. By default, a task that sorts or groups log events or
    time series points holds gigabytes. A micro-batch has its own session, so pass that one too.

    Shuffles start with at least eight partitions per core, or ``tasks`` if the job needs more.
    AQE coalesces small partitions but does not split one that is too large to sort.
    """
    with ExitStack() as stack:
        for spark in sessions:
            shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
            cores = spark.sparkContext.defaultParallelism
            settings = {
                "spark.sql.files.maxPartitionBytes": "8m",
                "spark.sql.files.openCostInBytes": "512k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                _INITIAL_PARTITION_NUM_KEY: str(
                    max(
                        int(
                            spark.conf.get(
                                _INITIAL_PARTITION_NUM_KEY, shuffle_partitions
                            )
                        ),
                        8 * cores,
                        tasks,
                    )
                ),
            }
            stack.enter_context(session_settings(spark, settings))
        yield


def file_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism, as Spark otherwise runs one task per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    return session_settings(spark, settings)


def create_file_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the settings of ``spark``, tuned for streaming many small files.

    A file source lists files using the settings of the session that created it, long after any
    ``with`` block has exited, and by default runs one task per file.
    """
    stream_session = spark.newSession()
    with file_listing_settings(spark):
        for name, value in (
            spark.conf.getAll.items() - stream_session.conf.getAll.items()
        ):
            # Static, application-wide settings cannot be set on a session.
            with suppress(AnalysisException):
                stream_session.conf.set(name, value)
    stream_session.conf.set("spark.sql.files.openCostInBytes", "64k")
    return stream_session


def rocksdb_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for starting a stream whose keyed state may exceed the heap.

    State is stored in RocksDB with bounded memory per executor, and each micro-batch checkpoints
    only the keys it changed. State timeouts do not fire until the next micro-batch with data.
    """
    conf_prefix = "spark.sql.streaming.stateStore"
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = {
        f"{conf_prefix}.providerClass": provider,
        f"{conf_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{conf_prefix}.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    return session_settings(spark, settings)
