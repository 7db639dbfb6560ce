"""Load the star schema incrementally from the change tables.

Rows are never deleted from the star schema: only the insert side of a change is loaded. Date keys
hold the date itself, and each load inserts its dates into the dimension first, so they need no
lookup. Each row stores the version of the change that produced it, so the result does not depend
on batch boundaries or arrival order.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import Clock, timestamp_ntz_literal, utc_now
from reelmart.operators.changes import INSERT
from reelmart.operators.keys import lookup_keys, build_key_lookup
from reelmart.operators.merge import insert_missing, supersedes, upsert
from reelmart.operators.sieve import prefilter_by_keys
from reelmart.plans import star
from reelmart.plans.films import changed_films, find_film_violations, filter_valid_films
from reelmart.plans.revenues import FACT_KEY, FACT_VERSION, fact_candidates
from reelmart.runtime.caching import cached
from reelmart.sources.tables import (
    AppendTable,
    Commit,
    KeyedTable,
    stage_concurrently,
    write_concurrently,
)
from reelmart.streaming.consumer import MicroBatchConsumer, StreamUnion
from reelmart.streaming.orphans import stage_pending_revenues, resolve_orphans
from reelmart.warehouse import Warehouse


class StarBatch(ExitStack):
    """A micro-batch of changes and the operations that merge it into the star schema.

    Each merge reads its target as of before this batch and writes under the batch's tag, so a
    partially committed batch is safe to retry. ``loaded_titles`` holds the titles of films
    written by another job.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tag: str,
        run_at: datetime,
        over_staging: bool = False,
        revenue_changes: DataFrame | None = None,
        detail_changes: DataFrame | None = None,
        loaded_titles: DataFrame | None = None,
    ):
        super().__init__()
        self.warehouse = warehouse
        self.tag = tag
        self.run_at = run_at
        self.over_staging = over_staging
        self.detail_changes = detail_changes
        self.loaded_titles = loaded_titles or warehouse.movies.empty().select("title")
        self.films = None if detail_changes is None else changed_films(detail_changes)
        get_candidates = self._staged_winners if over_staging else fact_candidates
        self.revenues = (
            None if revenue_changes is None else get_candidates(revenue_changes)
        )

    def keep(self, df: DataFrame, eager: bool = False) -> DataFrame:
        """Cache a DataFrame for the lifetime of this batch, so merges can reuse it."""
        return self.enter_context(cached(df, eager))

    def run(self, *merges: Callable[[], Commit]) -> None:
        """Stage the merges concurrently, then commit them in the given order."""
        write_concurrently(self.warehouse.spark, *merges)

    def _staged_winners(self, changes: DataFrame) -> DataFrame:
        """Return the top-ranked staged record per changed title and date, or nulls if none exists.

        Adopted changes bypassed staging, so they are the fallback for keys with no staged record.
        """
        warehouse = self.warehouse
        changed_keys = changes.select(*FACT_KEY)
        # Safe to broadcast: there is at most one row per calendar day.
        changed_dates = F.broadcast(changed_keys.select("revenue_date").distinct())
        staged = warehouse.revenues.having(changed_dates).withColumns(
            {
                "refreshed_at": timestamp_ntz_literal(self.run_at),
                "is_staged": F.lit(True),
            }
        )
        adopted = fact_candidates(warehouse.revenue_changes.opening_rows())
        records = staged.unionByName(adopted, allowMissingColumns=True).dropna(
            subset=FACT_KEY
        )
        version = F.struct("is_staged", *FACT_VERSION).alias("version")
        candidates = prefilter_by_keys(records, changed_keys).select(*FACT_KEY, version)
        max_versions = (
            changed_keys.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*FACT_KEY)
            .agg(
                F.max("version").alias("winner"),
                F.max(F.isnull("version")).alias("is_touched"),
            )
        )
        top_records = (
            max_versions.filter("is_touched")
            .select(*FACT_KEY, "winner.*")
            .drop("is_staged")
        )
        return self.keep(
            warehouse.parked_revenues.bucketing.deal(top_records), eager=True
        )

    def _add_members(self, dimension: AppendTable, members: DataFrame) -> Commit:
        stored = dimension.read(before=self.tag)
        id_offset = self.warehouse.last_id(dimension, before=self.tag)
        new_members = insert_missing(
            stored, members, members.columns, self.run_at, id_offset
        )
        return dimension.draft(self.tag, new_members)

    def add_dates(self) -> Commit:
        dates = star.extract_dates(self.films, self.revenues)
        return self._add_members(self.warehouse.dates, dates)

    def add_distributors(self) -> Commit:
        distributors = star.extract_distributors(self.revenues)
        return self._add_members(self.warehouse.distributors, distributors)

    def add_reviewers(self, scores: DataFrame | None = None) -> Commit:
        """Insert missing reviewers from the batch's films and any ``scores`` about to be loaded."""
        reviewers = star.extract_reviewers(self.films)
        if scores is not None:
            reviewers = reviewers.union(scores.select("reviewer"))
        return self._add_members(self.warehouse.reviewers, reviewers)

    def quarantine(self, condition: str = "true") -> Commit:
        return self.warehouse.quarantine.draft(
            self.tag, find_film_violations(self.films).filter(condition)
        )

    def _upserted(
        self,
        table: KeyedTable,
        source: DataFrame,
        update_when: Column | None,
        remember: Sequence[str] = (),
    ) -> DataFrame:
        matched = table.match(
            source, ["id", "created_date", "decided_by", *remember], self.tag
        )
        id_offset = self.warehouse.last_id(table, self.tag)
        num_buckets = table.bucketing.count
        return upsert(
            matched, table.key, num_buckets, self.run_at, id_offset, update_when
        )

    def _upsert_documented(self, table: KeyedTable, changes: DataFrame) -> Commit:
        source = changes.withColumn("decided_by", F.struct("refreshed_at", "is_update"))
        update_when = supersedes(
            F.col("decided_by"), F.col("stored.decided_by"), "refreshed_at"
        )
        return table.draft(self.tag, self._upserted(table, source, update_when))

    def _film_ids(self) -> DataFrame:
        return build_key_lookup(self.warehouse.movies.versions(), "title", "movie_id")

    def upsert_films(self) -> Commit:
        updates = star.film_updates(filter_valid_films(self.films))
        return self._upsert_documented(self.warehouse.movies, updates)

    def upsert_scores(self, scores: DataFrame) -> Commit:
        matched = scores.join(self._film_ids(), "title")
        updates = lookup_keys(
            matched, self.warehouse.reviewers.read(), "reviewer", "reviewer_id"
        )
        return self._upsert_documented(self.warehouse.scores, updates)

    def held_scores(self) -> DataFrame:
        """Return previously unmatched scores for titles with a newly loaded film or new changes."""
        titles = self.loaded_titles.union(self.films.select("title"))
        return self.warehouse.unmatched_scores.having(titles, before=self.tag)

    def set_aside_scores(self, scores: DataFrame, pending_scores: DataFrame) -> Commit:
        """Buffer scores with no matching film, and release those whose film has been loaded."""
        unmatched = scores.join(self._film_ids(), "title", "left_anti")
        released = pending_scores.join(self.loaded_titles, "title", "left_semi")
        changes = unmatched.withColumn("leaves", F.lit(False)).unionByName(
            released.withColumn("leaves", F.lit(True))
        )
        return self.warehouse.unmatched_scores.draft(self.tag, changes, F.col("leaves"))

    def settled_revenues(self) -> DataFrame:
        """Resolve film ids for the batch's revenues and any pending rows eligible for replay."""
        pending = self.warehouse.parked_revenues
        incoming = self.revenues
        film_ids = self._film_ids()
        return resolve_orphans(
            pending, self.tag, incoming, self.loaded_titles, film_ids, self.over_staging
        )

    def merged_facts(self, ready_revenues: DataFrame) -> DataFrame:
        """Return the fact rows to upsert for revenues that have a ``movie_id``."""
        updates = star.fact_updates(ready_revenues, self.warehouse.distributors.read())
        is_newer = F.expr("stored.decided_by IS NULL OR decided_by > stored.decided_by")
        update_when = None if self.over_staging else is_newer
        merged = self._upserted(
            self.warehouse.facts, updates, update_when, remember=["revenue"]
        )
        return merged.withColumn("former_revenue", F.col("stored.revenue"))

    def upsert_facts(self) -> Commit:
        """Buffer revenues with no matching film, and upsert the rest into the fact table.

        The pending table commits first, so no rows are lost if a film arrives between retries.
        """
        warehouse = self.warehouse
        resolved = self.keep(self.settled_revenues())
        return stage_concurrently(
            warehouse.spark,
            lambda: stage_pending_revenues(
                warehouse.parked_revenues, self.tag, resolved
            ),
            lambda: warehouse.facts.draft(
                self.tag, self.merged_facts(resolved.filter("is_ready"))
            ),
        )

    def announce_changes(self) -> Commit:
        """Notify the marts of films whose totals changed or whose labels may have changed."""
        warehouse = self.warehouse
        new_dates = warehouse.dates.written_by(self.tag).selectExpr(
            "date_value AS release_date_id"
        )
        newly_dated = warehouse.movies.versions().join(
            new_dates, "release_date_id", "left_semi"
        )
        affected_films = warehouse.movies.written_by(self.tag).unionByName(newly_dated)
        changes = affected_films.selectExpr(
            "id AS movie_id", "0L AS revenue", "0L AS fact_rows"
        )
        deltas = star.revenue_deltas(warehouse.facts.written_by(self.tag))
        return warehouse.film_changes.draft(
            self.tag, changes.unionByName(deltas).hint("rebalance")
        )


def _load_star(batch: StarBatch) -> None:
    warehouse = batch.warehouse
    if batch.detail_changes.isEmpty():
        batch.films = None
        _load_facts(batch)
        return
    batch.loaded_titles = batch.keep(batch.films).select("title")
    scores = batch.keep(
        star.score_updates(star.score_changes(filter_valid_films(batch.films)))
    )
    batch.run(
        batch.add_dates,
        batch.add_distributors,
        lambda: batch.add_reviewers(scores),
        batch.quarantine,
        batch.upsert_films,
        warehouse.scores.draft_opening,
        warehouse.facts.draft_opening,
    )
    batch.run(lambda: batch.upsert_scores(scores), batch.upsert_facts)
    batch.run(batch.announce_changes)


def _load_dates(batch: StarBatch) -> None:
    batch.run(batch.add_dates)
    batch.run(batch.announce_changes)


def _load_films(batch: StarBatch) -> None:
    batch.keep(batch.films)
    batch.run(batch.add_dates, batch.quarantine, batch.upsert_films)
    batch.run(batch.announce_changes)


def _load_scores(batch: StarBatch) -> None:
    incoming_scores = star.filter_valid_reviewers(
        star.score_changes(batch.keep(batch.films))
    )
    pending_scores = batch.keep(batch.held_scores())
    scores = batch.keep(star.score_updates(incoming_scores.unionByName(pending_scores)))
    batch.run(
        lambda: batch.add_reviewers(scores),
        lambda: batch.quarantine("column_name = 'reviewer' AND problem = 'too_long'"),
        lambda: batch.set_aside_scores(scores, pending_scores),
    )
    batch.run(lambda: batch.upsert_scores(scores))


def _load_facts(batch: StarBatch, with_dates: bool = True) -> None:
    date_merges = [batch.add_dates] if with_dates else []
    batch.run(*date_merges, batch.add_distributors, batch.warehouse.facts.draft_opening)
    batch.run(batch.upsert_facts)
    batch.run(batch.announce_changes)


_REVENUES = "revenue_changes"
_DETAILS = "detail_changes"
_TITLES = "loaded_titles"

# Maps each part of the star schema to its load function and input streams.
LOADERS = {
    "star": (_load_star, [_REVENUES, _DETAILS]),
    "dates": (_load_dates, [_REVENUES, _DETAILS]),
    "distributors": (lambda batch: batch.run(batch.add_distributors), [_REVENUES]),
    "reviewers": (lambda batch: batch.run(batch.add_reviewers), [_DETAILS]),
    "quarantine": (lambda batch: batch.run(batch.quarantine), [_DETAILS]),
    "films": (_load_films, [_DETAILS]),
    "scores": (_load_scores, [_DETAILS, _TITLES]),
    "facts": (_load_facts, [_REVENUES, _TITLES]),
    "facts_without_dates": (
        lambda batch: _load_facts(batch, False),
        [_REVENUES, _TITLES],
    ),
}


def build_star_consumer(
    warehouse: Warehouse,
    part: str = "star",
    clock: Clock = utc_now,
    over_staging: bool = False,
) -> MicroBatchConsumer:
    """Build a consumer that merges changes into the star schema, or one part and its dependencies.

    When several runs share a title and date, the latest change determines the fact row. With
    ``over_staging``, the top-ranked staged record is used instead, regardless of arrival time.

    Each part has its own checkpoint. Use ``facts_without_dates`` when the date dimension is
    maintained elsewhere.
    """
    if part not in LOADERS:
        raise ValueError(f"unknown part {part!r}; choose from {', '.join(LOADERS)}")
    load, stream_names = LOADERS[part]
    revenue_targets = warehouse.facts, warehouse.parked_revenues
    stream_factories = {
        _REVENUES: lambda: warehouse.revenue_changes.stream(into=revenue_targets),
        _DETAILS: warehouse.detail_changes.stream,
        _TITLES: lambda: warehouse.movies.stream_of("load_*").select("title"),
    }
    feeds = StreamUnion(**{name: stream_factories[name]() for name in stream_names})

    def process_batch(changes: DataFrame, tag: str) -> None:
        with StarBatch(
            warehouse, tag, clock(), over_staging, **feeds.separate(changes)
        ) as batch:
            load(batch)

    return MicroBatchConsumer(warehouse, f"load_{part}", feeds.stream, process_batch)


def load_latest_films(warehouse: Warehouse, tag: str, clock: Clock = utc_now) -> None:
    """Load films directly from the current staged documents, bypassing the change feed."""
    run_at = clock()
    change_columns = {"change_action": F.lit(INSERT), "is_update": F.lit(True)}
    documents = warehouse.details.read().withColumns(
        {**change_columns, "refreshed_at": timestamp_ntz_literal(run_at)}
    )
    with StarBatch(warehouse, tag, run_at, detail_changes=documents) as batch:
        _load_films(batch)
