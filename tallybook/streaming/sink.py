"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.sinks.store import Store, Transaction


def start_micro_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` (e.g. ``"1 minute"``). If unset, process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def write_to_store(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch inside a transaction on the store at ``target``.

    Spark can replay a micro-batch after a restart. The batch ID is committed with the batch's changes, so replays
    are detected and skipped. The streaming checkpoint is kept inside the store.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with Store(batch_df.sparkSession, target).transaction() as txn:
            if txn.claim_batch(query_id, batch_id):
                process_batch(batch_df, txn)

    return start_micro_batches(
        stream_df, f"{target}/_progress", commit_batch, trigger_interval
    )
