"""Exactly-once delivery of a stream's micro-batches to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewlake.plans.upkeep import merge_small_folders
from reviewlake.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark may replay a batch after a restart. The batch ID is committed atomically with the batch's
    changes, so replays are detected and skipped. The checkpoint is stored inside the warehouse to
    keep it in sync with the committed IDs. The job compacts small folders between batches, because
    another application cannot run compaction while this one is writing.

    Attributes:
        name: Identifies the job's checkpoint and committed batches within a warehouse.
        rows: The streaming DataFrame.
        apply: Writes one batch within a transaction.
        aggregates: Whether `rows` is a streaming aggregation; if so, batches hold updated groups.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    aggregates: bool = False

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(warehouse, availableNow=True).awaitTermination()

    def start(self, warehouse: Warehouse, **trigger: str | bool) -> StreamingQuery:
        """Start the query with any Spark trigger, such as `processingTime="1 minute"`."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with warehouse.transaction() as tx:
                if tx.claim_batch(f"stream:{self.name}", batch_id):
                    self.apply(tx, batch_df)
                elif self.aggregates:
                    # Spark updates its state store only if the replayed batch is evaluated.
                    batch_df.write.format("noop").mode("append").save()
            merge_small_folders(warehouse)

        return (
            self.rows.writeStream.foreachBatch(commit_batch)
            .outputMode("update" if self.aggregates else "append")
            .option("checkpointLocation", f"{warehouse.location}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )
