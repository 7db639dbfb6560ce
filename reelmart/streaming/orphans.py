"""Buffer orphaned revenue rows until their late-arriving film is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators.changes import filter_upserts
from reelmart.operators.keys import replay_orphans
from reelmart.plans.revenues import FACT_KEY, FACT_VERSION, fact_candidates
from reelmart.runtime.caching import cached
from reelmart.sources.tables import Commit, KeyedTable, write_concurrently
from reelmart.streaming.consumer import MicroBatchConsumer, StreamUnion
from reelmart.warehouse import Warehouse

# Films from the initial star schema are known from the start, so their known_at is null.
_KNOWN_TITLES_SCHEMA = "title string, known_at timestamp_ntz"


def resolve_orphans(
    pending: KeyedTable,
    tag: str,
    revenues: DataFrame,
    new_titles: DataFrame,
    known_titles: DataFrame,
    is_final: bool = False,
) -> DataFrame:
    """Run ``replay_orphans`` for each title and date with incoming rows or a newly known title.

    The highest version among a key's incoming and pending rows is kept, so the result does not
    depend on batch boundaries. With ``is_final``, incoming rows always replace the pending row,
    and a null ``id`` is a tombstone: no record remains for that key.
    """
    version = F.when(F.isnotnull("id"), F.struct(*FACT_VERSION)).alias("arrival")
    incoming = revenues.select(*FACT_KEY, version, F.lit(is_final).alias("is_final"))
    replay_keys = pending.having(new_titles, before=tag).select(*FACT_KEY)
    by_key = incoming.unionByName(replay_keys, allowMissingColumns=True).groupBy(
        *FACT_KEY
    )
    latest = by_key.agg(
        F.max("arrival").alias("arrival"), F.max("is_final").alias("is_final")
    )
    resolved_version = F.expr("if(is_final, arrival, greatest(arrival, stored))")
    matched = pending.match(latest, FACT_VERSION, before=tag)
    return replay_orphans(matched, resolved_version, known_titles, "title").drop(
        "arrival", "is_final"
    )


def stage_pending_revenues(
    pending: KeyedTable, tag: str, resolved: DataFrame
) -> Commit:
    return pending.draft(tag, resolved.filter("moves"), delete_when=~F.col("waits"))


class RevenueRouter:
    """Routes revenue changes to a ``ready`` or a ``parked`` table for consumers of staging.

    A row is ready as soon as any document exists for its title. Pending rows never expire.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        keyed = warehouse.keyed_table
        self.known = keyed(
            "gate/known_titles",
            _KNOWN_TITLES_SCHEMA,
            ["title"],
            warehouse.movies.opening,
        )
        self.parked = keyed("gate/parked", schemas.PENDING_REVENUES, FACT_KEY)
        self.ready = keyed("gate/ready", schemas.PENDING_REVENUES, FACT_KEY)

    def consumer(self) -> MicroBatchConsumer:
        warehouse = self.warehouse
        feeds = StreamUnion(
            revenues=fact_candidates(warehouse.revenue_changes.stream()),
            details=filter_upserts(warehouse.detail_changes.stream()).select(
                "title", "refreshed_at"
            ),
        )

        def process_batch(batch: DataFrame, tag: str) -> None:
            changes = feeds.separate(batch)
            self._learn_titles(changes["details"], tag)
            self._sort(changes["revenues"], tag)
            for table in (self.known, self.ready, self.parked):
                table.compact()

        return MicroBatchConsumer(
            warehouse, "revenue_gate", feeds.stream, process_batch
        )

    def _learn_titles(self, details: DataFrame, tag: str) -> None:
        first_seen = (
            details.dropna()
            .groupBy("title")
            .agg(F.min("refreshed_at").alias("known_at"))
        )
        matched = self.known.match(first_seen, ["known_at"], before=tag)
        self.known.write(
            tag, matched.filter("stored IS NULL OR known_at < stored.known_at")
        )

    def _sort(self, revenues: DataFrame, tag: str) -> None:
        new_titles = self.known.written_by(tag).select("title")
        known_titles = self.known.versions().select("title").distinct()
        with cached(
            resolve_orphans(self.parked, tag, revenues, new_titles, known_titles)
        ) as resolved:
            released = self.ready.match(
                resolved.filter("is_ready"), FACT_VERSION, before=tag
            )
            is_newer = F.isnull("stored") | (F.struct(*FACT_VERSION) > F.col("stored"))
            write_concurrently(
                self.warehouse.spark,
                lambda: self.ready.draft(tag, released.filter(is_newer)),
                lambda: stage_pending_revenues(self.parked, tag, resolved),
            )

    def statuses(self) -> DataFrame:
        """Return the revenue, routing status and release time for each title and date."""
        released = (
            self.ready.read()
            .join(self.known.read().distinct(), "title")
            .selectExpr(
                "*",
                "if(known_at > refreshed_at, 'replayed', 'direct') AS status",
                "greatest(known_at, refreshed_at) AS released_at",
            )
        )
        pending = self.parked.read().withColumn("status", F.lit("parked"))
        combined = released.unionByName(pending, allowMissingColumns=True)
        return combined.select(*FACT_KEY, "revenue", "status", "released_at")
