"""Publish detail lookup requests to an outbox, so lookups can run as a separate job."""

import json
import re
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import window_start
from reelmart.operators.enrichment import SKIPPED
from reelmart.runtime.files import UNLIMITED_FILE_AGE, Draft
from reelmart.sources.tables import write_concurrently
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.streaming.lookups import DetailFetcher, LookupSettings
from reelmart.warehouse import Warehouse

_LANDINGS_SCHEMA = "hour_start timestamp_ntz, source_name string, landed_rows bigint"
_SEEN_TITLES_SCHEMA = "title string, hour_start timestamp_ntz"
_REQUEST_SCHEMA = (
    "name string, delta boolean, limit int, faults_allowed int, workers int, file_prefix string, "
    "remove_files boolean"
)
_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]*"


class LookupRequestPublisher:
    """Publishes one JSON request to the outbox for each non-empty batch of landed revenues."""

    def __init__(
        self, warehouse: Warehouse, settings: LookupSettings = LookupSettings()
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.outbox = warehouse.root / "lookups/outbox"
        self.landings = warehouse.append_table("lookups/landings", _LANDINGS_SCHEMA)
        self.sightings = warehouse.append_table(
            "lookups/unknown_titles", _SEEN_TITLES_SCHEMA
        )

    def sender(self) -> MicroBatchConsumer:
        """Build a consumer of the raw table that publishes requests, one for an entire backlog."""
        hour_start = window_start(F.col("stg_created_date"), 60).alias("hour_start")
        landed = self.warehouse.raw_revenues.stream(bounded=False)
        landed = landed.select(hour_start, "source_name", "title")
        return MicroBatchConsumer(self.warehouse, "lookup_requests", landed, self._send)

    def _send(self, landed: DataFrame, tag: str) -> None:
        if landed.isEmpty():
            return
        row_counts = landed.groupBy("hour_start", "source_name").agg(
            F.count("*").alias("landed_rows")
        )
        titles = landed.groupBy("title").agg(F.min("hour_start").alias("hour_start"))
        unknown_titles = titles.join(
            self.warehouse.movies.versions(), "title", "left_anti"
        )
        write_concurrently(
            self.warehouse.spark,
            lambda: self.landings.draft(tag, row_counts),
            lambda: self.sightings.draft(tag, unknown_titles),
        )
        self.send(tag)

    def send(self, name: str) -> None:
        """Publish a request with the configured settings, unless ``name`` already exists."""
        if not re.fullmatch(_NAME_PATTERN, name):
            raise ValueError(f"a request needs a plain name: {name!r}")
        if not (self.outbox / name).exists():
            request = Draft(self.outbox)
            request.write_note(
                "request.json", json.dumps({"name": name, **asdict(self.settings)})
            )
            request.publish_as(name)

    def receiver(self, fetcher: DetailFetcher) -> MicroBatchConsumer:
        """Build a consumer that runs outbox requests sequentially, each with its own settings.

        A request is complete once its responses have landed. Files that are not valid requests
        are skipped.
        """

        def process_request(requests: DataFrame, tag: str) -> None:
            for name, *settings in requests.filter(
                F.col("name").rlike(rf"\A{_NAME_PATTERN}\z")
            ).take(1):
                replace(
                    fetcher, settings=LookupSettings(*settings), run_name=name
                ).run()

        reader = self.warehouse.spark.readStream.schema(_REQUEST_SCHEMA)
        reader = reader.options(maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=1)
        requests = reader.json(
            self.outbox.make().path, multiLine=True, recursiveFileLookup=True
        )
        return MicroBatchConsumer(
            self.warehouse, "lookup_receiver", requests, process_request
        )

    def outcomes(self) -> DataFrame:
        """Return the lookup status of each requested title, per request (``run_name``)."""
        pending = self.warehouse.pending_titles
        skipped = pending.written_by(*pending.tags()).withColumn(
            "status", F.lit(SKIPPED)
        )
        attempted = self.warehouse.lookup_log.read().filter(F.col("status") != SKIPPED)
        return attempted.unionByName(skipped, allowMissingColumns=True).filter(
            "run_name IS NOT NULL"
        )

    def log(self) -> DataFrame:
        """Count rows, files and first-seen unknown titles for each hour in which data landed."""
        hourly_totals = (
            self.landings.read()
            .groupBy("hour_start")
            .agg(
                F.sum("landed_rows").alias("landed_rows"),
                F.count_distinct("source_name").alias("files"),
            )
        )
        first_seen = (
            self.sightings.read()
            .groupBy("title")
            .agg(F.min("hour_start").alias("hour"))
        )
        new_title_counts = first_seen.groupBy(F.col("hour").alias("hour_start")).count()
        return hourly_totals.join(new_title_counts, "hour_start", "left").select(
            "hour_start",
            "landed_rows",
            "files",
            F.zeroifnull("count").alias("new_titles"),
        )
