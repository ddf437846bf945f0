"""Helpers for running streaming queries that keep their state in the warehouse.

Corrections may arrive years late, so there is no watermark and state never expires. Spark may
replay a micro-batch after a restart, so each batch is written under a tag that makes its writes
to every table idempotent.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lendmart.model import FeedSpec
from lendmart.sources.csv_files import TEXT_OPTIONS, with_file_metadata
from lendmart.sources.versions import PASSING
from lendmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the trigger interval in seconds.

    Without an interval, the stream processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: int | None = None


def read_feed_stream(
    spark: SparkSession, folder: str, feed: FeedSpec, trigger: Pace
) -> DataFrame:
    """Read a folder of Parquet files as a stream of feed records."""
    return (
        _build_stream_reader(spark, trigger).schema(feed.stored_schema).parquet(folder)
    )


def read_line_stream(spark: SparkSession, folder: str, trigger: Pace) -> DataFrame:
    """Read a folder of text files as a stream of lines, with the metadata `number_lines` needs."""
    return with_file_metadata(
        _build_stream_reader(spark, trigger).options(**TEXT_OPTIONS).text(folder)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    trigger: Pace,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its tag, resuming from the checkpoint for `name`."""
    checkpoint = warehouse.folder / "checkpoints" / name

    # Batch IDs restart at 0 with a new checkpoint, so tags also include a checkpoint ID.
    if checkpoint.note("identity") is None:
        checkpoint.leave_note("identity", uuid.uuid4().hex)
    checkpoint_id = checkpoint.note("identity")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{PASSING}{checkpoint_id}.{batch_id}")

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", checkpoint.path)
    if trigger.interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger.interval} seconds").start()


def _build_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    if trigger.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader
