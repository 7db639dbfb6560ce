"""Enrich titles by calling a remote service from the executors, with a limit on failures."""

import json
import math
import sys
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIT = "hit"
FAILED = "failed"
SKIPPED = "skipped"

# The document key that records the requested title.
REQUESTED_TITLE_KEY = "APICallTitle"

OUTCOME_COLUMNS = ("title", "status", "response", "error")

RequestSender = Callable[[str | None], str]


class LookupService(Protocol):
    """Interface for a service that looks up documents by title."""

    def requests(self, titles: DataFrame) -> DataFrame:
        """Build one row with ``title`` and ``request`` for each title."""

    def sender(self) -> RequestSender:
        """Return a picklable function that sends a request and returns the response body or raises."""


def _fetch_document(
    send_request: RequestSender, title: str, request: str | None
) -> dict[str, str]:
    try:
        response = json.loads(send_request(request))
        if not isinstance(response, dict):
            raise LookupError("the answer is not a JSON object")
        if response.get("Response") != "True":
            raise LookupError(
                ascii(response.get("Error", "the answer confirms no hit"))
            )
        document = json.dumps({**response, REQUESTED_TITLE_KEY: title}, allow_nan=False)
    except Exception as error:
        return {
            "title": title,
            "status": FAILED,
            "error": f"{type(error).__name__}: {error}",
        }
    return {"title": title, "status": HIT, "response": document}


def fetch_documents(
    titles: DataFrame,
    service: LookupService,
    num_partitions: int,
    max_failures: int | None,
) -> DataFrame:
    """Look up each title and return its ``status`` with the title-tagged ``response`` or ``error``.

    Each partition processes its titles in ascending order. Once it exceeds ``max_failures``, it
    stops sending requests and marks its remaining titles as skipped. Every evaluation of the
    result calls the service again, so write it once and read it back.
    """
    send_request = service.sender()
    failure_limit = math.inf if max_failures is None else max_failures
    schema = pa.schema([(column, pa.string()) for column in OUTCOME_COLUMNS])

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_failures = 0
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                if num_failures > failure_limit:
                    results.append({"title": row["title"], "status": SKIPPED})
                else:
                    results.append(
                        _fetch_document(send_request, row["title"], row["request"])
                    )
                    num_failures += results[-1]["status"] == FAILED
            yield pa.RecordBatch.from_pylist(results, schema)

    requests = (
        service.requests(titles)
        .repartition(num_partitions, "title")
        .sortWithinPartitions("title")
    )
    return requests.mapInArrow(
        fetch_partition, ", ".join(f"{column} string" for column in OUTCOME_COLUMNS)
    )
