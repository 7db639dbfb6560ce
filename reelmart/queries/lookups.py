"""Queries that find titles missing details and fetch them from recorded service responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.enrichment import HIT, SKIPPED
from reelmart.operators.keys import find_missing_keys
from reelmart.plans.documents import flatten_documents, with_document_fields
from reelmart.plans.lookups import known_titles, lookup_queue
from reelmart.queries.trial import land_detail_archive, replay, create_scratch_warehouse
from reelmart.sources.inputs import InputTables
from reelmart.sources.lineage import Feed
from reelmart.sources.lookup_service import RecordedLookupService
from reelmart.sources.replay import iter_period_filters
from reelmart.streaming.lookups import DetailFetcher, LookupSettings
from reelmart.streaming.outbox import LookupRequestPublisher
from reelmart.warehouse import CHANGE_TABLES, Warehouse

SECOND_DELIVERY_FROM = datetime(2024, 7, 1)

_IDENTITY_FIELDS = {"full_title": "Title", "imdb_id": "imdbID"}


def _create_fetcher(
    inputs: InputTables, warehouse: Warehouse, settings: LookupSettings
) -> DetailFetcher:
    service = RecordedLookupService(inputs["lookup_responses"])
    return DetailFetcher(
        warehouse, Feed(warehouse.root / "inbox/details"), service, settings
    )


def next_lookup_titles(
    spark: SparkSession, data_dir: str, limit: int | None = 100
) -> DataFrame:
    """Return the next titles to look up within the service quota; a 0 or None limit returns all."""
    inputs = InputTables(spark, data_dir)
    existing_titles = known_titles(inputs["detail_changes"], inputs["dim_movies"])
    return lookup_queue(inputs["revenue_changes"], existing_titles, limit)


def fetch_details_delta(
    spark: SparkSession,
    data_dir: str,
    settings: LookupSettings = LookupSettings(faults_allowed=None),
) -> DataFrame:
    """Fetch missing details for unread revenue changes and return each title's lookup outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *CHANGE_TABLES, "dim_movies")
    _create_fetcher(inputs, warehouse, settings).run()
    staged = with_document_fields(warehouse.details.read(), **_IDENTITY_FIELDS).select(
        "title", *_IDENTITY_FIELDS
    )
    status = (
        F.when(F.col("status") == HIT, "loaded")
        .otherwise(F.col("status"))
        .alias("status")
    )
    outcomes = warehouse.lookup_log.read().join(staged, "title", "left")
    return outcomes.select("title", status, *_IDENTITY_FIELDS, "error")


def backfill_details_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing details for all staged revenues and return the updated details table."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "raw_revenues_per_day")
    land_detail_archive(inputs, warehouse)
    _create_fetcher(
        inputs, warehouse, LookupSettings(delta=False, faults_allowed=None)
    ).run()
    fetched = warehouse.lookup_log.read().select(
        "title", F.lit("fetched").alias("origin")
    )
    details = with_document_fields(warehouse.details.read(), **_IDENTITY_FIELDS)
    origin = F.coalesce("origin", F.lit("stored")).alias("origin")
    return details.join(fetched, "title", "left").select(
        "title", origin, *_IDENTITY_FIELDS
    )


def _process_backlog(
    spark: SparkSession, data_dir: str, settings: LookupSettings
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    documents = flatten_documents(inputs["movie_detail_files"])
    backlog = find_missing_keys(inputs["raw_revenues_per_day"], documents, "title")
    _create_fetcher(inputs, warehouse, settings).fetch(backlog, "backlog")
    attempted = warehouse.lookup_log.read().filter(F.col("status") != SKIPPED)
    pending = warehouse.pending_titles.read().withColumn("status", F.lit(SKIPPED))
    outcomes = attempted.unionByName(pending, allowMissingColumns=True)
    return with_document_fields(outcomes, imdb_id="imdbID")


def lookup_with_fault_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing titles in order until the sixth failure; the rest stay pending."""
    outcomes = _process_backlog(spark, data_dir, LookupSettings(workers=1))
    return outcomes.select("title", "status", "imdb_id")


def lookup_titles_in_parallel(
    spark: SparkSession, data_dir: str, workers: int | None = None
) -> DataFrame:
    """Look up missing titles in parallel; each worker stops at its sixth failure."""
    outcomes = _process_backlog(spark, data_dir, LookupSettings(workers=workers))
    return outcomes.select("title", "status", "imdb_id", "error")


def stream_enrichment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw revenues, publish a lookup request per batch and return the hourly log."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "dim_movies")
    publisher = LookupRequestPublisher(warehouse)
    history = {warehouse.raw_revenues: inputs["raw_revenues_per_day"]}
    replay(history, "stg_created_date", publisher.sender())
    return publisher.log()


def serve_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Process a request for each of two deliveries, then a full backfill, and return the outcomes.

    The first two try titles in order and stop at their sixth failure; the third has no such limit.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    land_detail_archive(inputs, warehouse)
    publisher = LookupRequestPublisher(warehouse, LookupSettings(workers=1))
    receiver = publisher.receiver(
        _create_fetcher(inputs, warehouse, publisher.settings)
    )
    request_numbers: dict[str, int] = {}

    def process_requests(number: int) -> None:
        receiver.catch_up()
        request_numbers.update(
            {
                name: number
                for name in publisher.outbox.names()
                if name not in request_numbers
            }
        )

    for index, (name, in_period) in enumerate(
        iter_period_filters("stg_created_date", [second_delivery_from])
    ):
        warehouse.raw_revenues.write(
            name, inputs["raw_revenues_per_day"].filter(in_period)
        )
        publisher.sender().catch_up()
        process_requests(index + 1)
    LookupRequestPublisher(
        warehouse, LookupSettings(delta=False, faults_allowed=None)
    ).send("full")
    process_requests(3)

    request_number = F.coalesce(
        *(F.when(F.col("run_name") == name, n) for name, n in request_numbers.items())
    )
    outcomes = with_document_fields(publisher.outcomes(), imdb_id="imdbID")
    return outcomes.select(
        request_number.alias("request_number"), "title", "status", "imdb_id"
    )
