"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

from signalyard.session import is_single_jvm
from signalyard.sources.files import FileSystem

_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_jvm(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _create_run_dir(context: SparkContext, parent: str) -> str:
    """Create a per-application directory under ``parent`` that is deleted on exit."""
    run_dir = f"{parent.rstrip('/')}/signalyard-{uuid.uuid4().hex}"
    FileSystem(context, run_dir).make_temporary_folder(run_dir)
    return run_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid until its step or the application ends."""
    base_dir = _step_dir.get() or _create_run_dir(
        spark.sparkContext, get_shared_dir(spark)
    )
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch files created inside the ``with`` block when it exits."""
    step_dir = scratch_path(spark, "step")
    fs = FileSystem(spark.sparkContext, step_dir)
    fs.claim(step_dir)
    token = _step_dir.set(step_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        fs.discard(step_dir)


@contextmanager
def outlasting_step() -> Iterator[None]:
    """Retain scratch files created inside the ``with`` block until the application ends."""
    token = _step_dir.set(None)
    try:
        yield
    finally:
        _step_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics, so it broadcasts the data only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them (only those matching ``where``, if given) in one pass."""
    count_expr = count("*") if where is None else count(when(where, 1))
    materialized_df, metrics = materialize_with_metrics(rows, tally=count_expr)
    return materialized_df, metrics["tally"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
