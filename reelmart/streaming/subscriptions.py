"""Deliver the revenue change feed to subscribers with independent checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators.changes import DELETE, INSERT, change_sign
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.warehouse import Warehouse


class Subscription:
    """Tracks a subscriber's checkpoint in the revenue change feed and the rows it has received."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.received = warehouse.append_table(
            f"subscribers/{name}", f"{schemas.REVENUE_CHANGES}, after_delivery int"
        )

    def pull(self, handler: Callable[[DataFrame], None] | None = None) -> bool:
        """Consume unread changes, recording the feed's current batch count as ``after_delivery``.

        If ``handler`` raises, the batch is not written and the checkpoint does not advance.
        """
        changes = self.warehouse.revenue_changes
        batch_count = len(changes.tags())

        def process_batch(batch: DataFrame, tag: str) -> None:
            if handler:
                handler(batch)
            self.received.write(
                tag, batch.withColumn("after_delivery", F.lit(batch_count))
            )

        job_name = f"subscriber_{self.name}"
        return MicroBatchConsumer(
            self.warehouse, job_name, changes.stream(), process_batch
        ).catch_up()

    def receipts(self) -> DataFrame:
        """Summarize the received changes per refresh, for reconciliation across subscribers."""
        action = F.col("change_action")
        received = self.received.read().withColumn("consumer", F.lit(self.name))
        return received.groupBy("consumer", "refreshed_at").agg(
            F.max("after_delivery").alias("after_delivery"),
            F.count_if(action == INSERT).alias("inserts"),
            F.count_if(action == DELETE).alias("deletes"),
            F.sum(change_sign() * F.col("revenue")).alias("net_revenue"),
        )
