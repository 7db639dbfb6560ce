"""Test movie detail lookups. The services, their responses and the API key are fake."""

import io
import json
from dataclasses import replace
from datetime import datetime

import pytest

from reelmart.queries import lookups
from reelmart.queries.shared_sql import DOCUMENTS, LOOKUP_HITS
from tests.support import collect_rows, run_sql

MODIFIED = datetime(2024, 1, 1)


class CountingService:
    """Fake lookup service that logs each call to a file. Only titles ending in "?" are not found."""

    def __init__(self, calls_file):
        self.calls_file = calls_file
        calls_file.touch()

    def calls(self) -> list[str]:
        return self.calls_file.read_text().split()

    def requests(self, titles):
        return titles.selectExpr("title", "title AS request")

    def sender(self):
        calls_file = self.calls_file

        def send(title):
            with calls_file.open("a") as call_log:
                call_log.write(f"{title}\n")
            return json.dumps(
                {"Title": title.upper(), "Response": str(not title.endswith("?"))}
            )

        return send


@pytest.fixture
def service(tmp_path):
    return CountingService(tmp_path / "calls")


def collect_titles(table) -> list[str]:
    return [title for (title,) in collect_rows(table.read(), "title")]


@pytest.mark.parametrize("workers", [2, 8])
def test_failure_limit_applies_per_worker(spark, large_dir, workers):
    expected_sql = f"""
        WITH {DOCUMENTS}, {LOOKUP_HITS}
        SELECT DISTINCT title, if(doc IS NULL, 'failed', 'hit')
        FROM raw_revenues_per_day ANTI JOIN documents USING (title) LEFT JOIN hits USING (title)
    """
    expected = dict(run_sql(large_dir, expected_sql)[1])
    results = lookups.lookup_titles_in_parallel(spark, large_dir, workers)
    rows = collect_rows(
        results.selectExpr("title", "status", f"pmod(hash(title), {workers})")
    )
    assert [title for title, _, _ in rows] == sorted(expected)
    failures = [0] * workers
    for title, status, worker in rows:
        assert status == ("skipped" if failures[worker] > 5 else expected[title])
        failures[worker] += status == "failed"
    assert failures == [6] * workers


@pytest.mark.parametrize("no_limit", [0, None])
def test_limited_queue_is_prefix_of_full_queue(spark, small_dir, no_limit):
    full_queue = collect_rows(lookups.next_lookup_titles(spark, small_dir, no_limit))
    assert [position for position, _ in full_queue] == list(
        range(1, len(full_queue) + 1)
    )
    assert (
        collect_rows(lookups.next_lookup_titles(spark, small_dir, 3))
        == full_queue[:3]
        != full_queue
    )
