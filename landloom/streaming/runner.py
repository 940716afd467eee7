"""Helpers for starting streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landloom.session import settings_for_now
from landloom.storage import Folder

# Lines can be redelivered at any time, so streaming state is unbounded and must be kept off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def create_checkpointed_writer(
    stream_df: DataFrame, output: Folder, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under `output` so it can resume after a restart.

    It polls for new files every `trigger_interval`. If unset, it processes all available files
    and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = (output / "progress").path_of(name)
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Folder,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`, which must be idempotent."""
    with settings_for_now(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return (
            create_checkpointed_writer(stream_df, output, name, trigger_interval)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def append_batch(
    output: Folder, table: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch as its own partition, which is overwritten if the batch is replayed."""
    (output / table).write_table(f"batch_no={batch_id}", batch_df)


def read_batches(output: Folder, table: str) -> DataFrame:
    """Read all micro-batches appended to a table."""
    return output.spark.read.parquet(output.path_of(table)).drop("batch_no")


def publish_table(output: Folder, table: str, df: DataFrame) -> None:
    """Atomically replace a table by writing the inactive version, then pointing `current` to it."""
    folder = output / table
    next_version = (
        1 - folder.read_document("current") if folder.has_document("current") else 0
    )
    folder.write_table(f"version_{next_version}", df)
    folder.write_document("current", next_version)


def read_published(output: Folder, table: str) -> DataFrame:
    """Read the latest successfully published version of a table."""
    folder = output / table
    return folder.read_table(f"version_{folder.read_document('current')}")
