"""Named stream consumers, each with its own checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.runtime.callbacks import make_callback_closer
from reelmart.runtime.session import STREAM_DEFAULTS, set_defaults
from reelmart.warehouse import Warehouse

_FEED_COLUMN = "_feed"


@dataclass(frozen=True)
class MicroBatchConsumer:
    """Processes ``source`` by calling ``handle`` with each micro-batch and its tag.

    The checkpoint advances only after ``handle`` returns, and a failed batch is replayed with the
    same rows and tag. Table writes are idempotent per tag, which gives exactly-once semantics.
    ``handle`` is only called when there are new files.
    """

    warehouse: Warehouse
    name: str
    source: DataFrame
    handle: Callable[[DataFrame, str], None]
    interval: str = "1 minute"

    def _writer(self, handler: Callable[[DataFrame, str], None]) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            set_defaults(batch_df.sparkSession, STREAM_DEFAULTS)
            with self.warehouse.listings.during_batch():
                handler(batch_df, f"{self.name}-{batch_id}")

        checkpoint = self.warehouse.checkpoint(self.name)
        writer = self.source.writeStream.option("checkpointLocation", checkpoint)
        return writer.foreachBatch(process_batch)

    def catch_up(self) -> bool:
        """Process all available data and stop. Return whether any batch was processed."""
        close_callback = None

        def handle_batch(batch_df: DataFrame, tag: str) -> None:
            nonlocal close_callback
            close_callback = make_callback_closer(self.warehouse.spark)
            self.handle(batch_df, tag)

        query = self._writer(handle_batch).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
            if close_callback:
                close_callback()
        return close_callback is not None

    def start(self) -> StreamingQuery:
        """Start a background query that processes new rows every ``interval``."""
        return self._writer(self.handle).trigger(processingTime=self.interval).start()


class StreamUnion:
    """Unions several streams so that a job is triggered when any of them has new rows."""

    def __init__(self, **streams: DataFrame):
        self._columns = {name: df.columns for name, df in streams.items()}
        union_df, *other_dfs = (
            df.withColumn(_FEED_COLUMN, F.lit(name)) for name, df in streams.items()
        )
        for other_df in other_dfs:
            union_df = union_df.unionByName(other_df, allowMissingColumns=True)
        self.stream = union_df

    def separate(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Split a micro-batch into one DataFrame per source stream, keyed by stream name."""
        return {
            name: batch_df.filter(F.col(_FEED_COLUMN) == name).select(*columns)
            for name, columns in self._columns.items()
        }
