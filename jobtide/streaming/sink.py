"""An exactly-once streaming sink for the table store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from jobtide.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class Sink:
    """A named handler that applies each micro-batch in a transaction."""

    name: str
    apply_batch: Callable[[Transaction, DataFrame], object]

    def writer(
        self,
        stream: DataFrame,
        store: TableStore,
        record_progress: Callable[[Transaction], None] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that commits each micro-batch once. Set a trigger and start it to run.

        Spark replays a batch if the query stopped before checkpointing it as complete. The batch ID
        is committed atomically with the data, so replays are detected and skipped. Batch IDs are
        tracked per query ID because they restart from zero if the checkpoint is lost. Callers that
        track their own offsets can pass ``record_progress`` to commit those instead.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            query_key = f"{self.name}/{query_id}"
            transaction = store.transaction()
            if batch_id > transaction.position.get(query_key, -1):
                with transaction as txn:
                    self.apply_batch(txn, batch_df)
                    if record_progress:
                        record_progress(txn)
                    else:
                        txn.position[query_key] = batch_id

        writer = stream.writeStream.foreachBatch(commit_batch)
        return writer.option("checkpointLocation", f"{store.root}/_streams/{self.name}")
