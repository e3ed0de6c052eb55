"""Stream Parquet files from a landing directory in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celeiro.lakehouse.star import StoredStar
from celeiro.session import scratch_scope
from celeiro.sources.feeds import Feed


@dataclass(frozen=True)
class MicroBatch:
    """The raw rows of one micro-batch. A batch keeps the same name when replayed after a restart."""

    rows: DataFrame
    name: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``apply`` must be idempotent for each batch."""

    name: str
    feed: Feed
    apply: Callable[[StoredStar, MicroBatch], None]


def start_stream(
    star: StoredStar,
    job: StreamJob,
    input_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the job on the files in ``input_dir``. The dimension tables must already be loaded.

    By default the query processes the available files and stops. If ``every`` is set to a trigger interval
    (such as "5 minutes"), it keeps polling.
    """
    checkpoint_dir = star.lake.run_log / "streams" / job.name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(star.spark):
            job.apply(star, MicroBatch(batch_df, f"{job.name}-{batch_id}"))

    reader = star.spark.readStream.schema(job.feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    writer = reader.parquet(str(input_dir)).writeStream.option(
        "checkpointLocation", str(checkpoint_dir)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
