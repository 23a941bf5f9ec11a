"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardcast.sources.scratch import materialize, short_lived_scratch
from wardcast.sources.tables import StoredTable
from wardcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        max_files_per_batch: maximum files per micro-batch; defaults to all available files.
        interval: processing-time trigger interval, such as ``"1 minute"``, to keep the query
            running. By default the job processes all available data and returns.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    partition_by: str | None = None,
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch of new or updated rows and its batch ID.

    Each batch is materialized and read back in the job's own session, so it is computed once and
    its joins use accurate size statistics and adaptive query execution, which stateful streams do
    not support. An interrupted batch is replayed on restart, so ``batch_fn`` must be idempotent.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            batch_fn(
                materialize(batch_df, "batch", partition_by, reader=spark), batch_id
            )

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def merge_into(
    df: DataFrame, table: StoredTable, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Upsert each micro-batch of new or updated rows into a table."""
    writer = df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: table.merge(batch_df, key_cols))


def run_stream(
    name: str, writer: DataStreamWriter, output: Warehouse, config: Pace
) -> None:
    """Run a streaming query until it terminates, checkpointing under ``name``."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = output.home / "checkpoints" / name
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
