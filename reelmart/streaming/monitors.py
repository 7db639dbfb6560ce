"""Running totals over streams. Sums are order-independent, so late rows are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import window_start
from reelmart.operators.changes import change_sign
from reelmart.operators.merge import add_stored_totals
from reelmart.plans.revenues import RECORD_SCHEMA
from reelmart.sources.csv_feed import parse_file_texts
from reelmart.sources.tables import KeyedTable
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.warehouse import Warehouse

MONITOR_WINDOW_MINUTES = 15

_DAILY_TOTALS_SCHEMA = (
    "revenue_date date, distributor string, runs bigint, total_revenue bigint, "
    "total_theaters bigint"
)
_FEED_HEALTH_SCHEMA = (
    "window_start timestamp_ntz, files bigint, records bigint, rejected bigint"
)


def apply_deltas(totals: KeyedTable, deltas: DataFrame, tag: str) -> None:
    """Add one delta per key to a totals table, deleting keys whose measures are all zero."""
    measures = [column for column in totals.columns if column not in totals.key]
    sums = add_stored_totals(totals.match(deltas, measures, before=tag), measures)
    totals.write(
        tag, sums, delete_when=F.expr(" AND ".join(f"{name} = 0" for name in measures))
    )
    totals.compact()


class DailyTotals:
    """Run, revenue and theater totals per day and distributor, over the latest records only."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.keyed_table(
            "monitors/daily_totals",
            _DAILY_TOTALS_SCHEMA,
            ["revenue_date", "distributor"],
        )

    def consumer(self) -> MicroBatchConsumer:
        """Build a consumer of the revenue change feed that adds inserts and subtracts deletes."""
        signed_changes = self.warehouse.revenue_changes.stream(
            into=[self.table]
        ).select(*self.table.key, "revenue", "theaters", change_sign().alias("sign"))
        return MicroBatchConsumer(
            self.warehouse, "daily_totals", signed_changes, self._add
        )

    def _add(self, signed_changes: DataFrame, tag: str) -> None:
        sign = F.col("sign")
        deltas = signed_changes.groupBy(*self.table.key).agg(
            F.sum(sign).alias("runs"),
            F.sum(sign * F.col("revenue")).alias("total_revenue"),
            F.sum(sign * F.col("theaters")).alias("total_theaters"),
        )
        apply_deltas(self.table, deltas, tag)


class FeedHealth:
    """File, record and reject counts for the revenue feed per 15-minute window."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.keyed_table(
            "monitors/feed_health", _FEED_HEALTH_SCHEMA, ["window_start"]
        )

    def consumer(self, files: DataFrame) -> MicroBatchConsumer:
        """Build a consumer of files with ``arrived_at`` and ``file_text``. Empty files count too."""
        records = parse_file_texts(files, RECORD_SCHEMA).select(
            window_start(F.col("arrived_at"), MONITOR_WINDOW_MINUTES).alias(
                "window_start"
            ),
            "row_number",
            "error",
        )
        return MicroBatchConsumer(self.warehouse, "feed_health", records, self._add)

    def _add(self, records: DataFrame, tag: str) -> None:
        row_number = F.col("row_number")
        deltas = records.groupBy("window_start").agg(
            F.count_if(row_number.isNull() | (row_number == 1)).alias("files"),
            F.count(row_number).alias("records"),
            F.count_if(row_number.isNotNull() & F.isnotnull("error")).alias("rejected"),
        )
        apply_deltas(self.table, deltas, tag)

    def figures(self) -> DataFrame:
        return self.table.read().withColumn(
            "reject_rate", F.try_divide("rejected", "records")
        )
