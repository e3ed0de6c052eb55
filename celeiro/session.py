"""Session settings, shared scratch space and concurrent submission of independent jobs."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from celeiro.filesystem import StoragePath

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    # One concurrent writer per tracked crop avoids a sort when writing the largest fact table.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Raw feeds cost far more to parse than to read, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site of every column expression doubles the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("celeiro").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> StoragePath:
    """Return a new path in the shared checkpoint folder, valid until its ``scratch_scope`` or the application ends."""
    if scope_folder := _scope.get():
        return scope_folder.new_folder() / label
    return new_application_folder(spark) / label


def new_application_folder(spark: SparkSession) -> StoragePath:
    """Return a new temporary folder under the shared checkpoint folder, valid until the application ends."""
    return _get_checkpoint_root(spark).temporary_folder("celeiro-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch data this thread creates inside the block, so it does not accumulate in long-running jobs."""
    with _get_checkpoint_root(spark).working_folder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_checkpoint_root(spark: SparkSession) -> StoragePath:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return StoragePath(spark, checkpoint_dir or _local_scratch_dir())


@functools.cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="celeiro-")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int,
) -> list[Result]:
    """Run ``job`` on every item, up to ``concurrency`` at a time, so small jobs do not leave the cluster idle."""
    if concurrency <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
