"""Apply streaming micro-batches to a store with exactly-once semantics.

Spark may replay the last batch after a restart. Each batch ID is committed atomically with the
batch's writes, so a replayed batch is detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.storage.filesystem import list_names
from tallyshelf.storage.scratch import scratch_scope
from tallyshelf.storage.store import Store, Transaction


def start_micro_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` in one transaction per batch, resuming after the last committed batch.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new input.
    Otherwise it processes the available input and stops. ``stream_df`` must be stateless: state
    belongs in the store.
    """
    checkpoint_dir = f"{store.root}/checkpoint"
    if "batch_id" in store.progress and not list_names(store.spark, checkpoint_dir):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so it is unknown which input the store holds"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress.get("batch_id", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"{checkpoint_dir} is behind batch {last_committed_id}")
        if batch_id > last_committed_id:
            with scratch_scope(), store.transaction(batch_id=batch_id) as txn:
                apply_batch(batch_df, txn)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
