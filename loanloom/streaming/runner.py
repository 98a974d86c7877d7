"""Run a streaming query that writes to a table through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.settings import unless_configured

FILES_PER_BATCH = 1000

_POLL_INTERVAL = "5 seconds"

# State grows with the number of applicants, so store it in RocksDB instead of on the heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_STATE_STORE_ON_DISK = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    follow: bool,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each new micro-batch and its label, checkpointing in ``folder``.

    Returns once all available input is processed or, with ``follow``, when the query is stopped.
    After a failure, Spark replays the incomplete batch with the same rows and label. Table writes
    are idempotent per label, which gives exactly-once semantics.
    """
    trigger = {"processingTime": _POLL_INTERVAL} if follow else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, batch_id: process_batch(batch, f"batch-{batch_id}"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
    )
    with unless_configured(
        stream.sparkSession, _STATE_STORE_SETTING, _STATE_STORE_ON_DISK
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
