"""Shared streaming helpers: the file source, triggers and ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from yearbook.sources.scratch import new_scratch_path


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 8 << 30,
) -> DataFrame:
    """Stream Parquet files from a landing directory, processing any backlog in micro-batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, progress: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, such as '1 minute'; without one, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch of a stateless stream.

    Spark replays the last batch after a failure, so ``handler`` must be idempotent.
    """
    return stream_df.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))


def for_each_update(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Like ``for_each_batch``, but pass the rows of a streaming aggregation that each micro-batch updated.

    The rows are materialized once and read back in the session that started the job. This stops
    repeated actions from updating the state again, and lets ``handler`` use adaptive query execution,
    which Spark disables inside stateful streams.
    """
    spark = stream_df.sparkSession
    changes_path = new_scratch_path(spark, "changes")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.mode("overwrite").parquet(changes_path)
        handler(spark.read.schema(batch_df.schema).parquet(changes_path))

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
