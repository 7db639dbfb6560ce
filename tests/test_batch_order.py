"""Table contents must not depend on batch boundaries, batch order or mid-batch interruptions.

The movies and figures are synthetic test data.
"""

import json
from collections import Counter
from datetime import date, datetime

import pytest

from reelmart import schemas
from reelmart.plans.runs import with_titles
from reelmart.runtime.files import Folder
from reelmart.streaming.monitors import FeedHealth
from reelmart.streaming.orphans import RevenueRouter
from reelmart.streaming.star import build_star_consumer
from tests.support import (
    as_dict,
    collect_rows,
    run_with_interruptions,
    create_df,
)

DAY = date(2020, 3, 6)
EARLIER = datetime(2022, 12, 10)
LATER = datetime(2022, 12, 20)
# Each title gets two conflicting revenue rows. For each movie arrival case, the higher-priority
# row is in the first batch for one title and in the second batch for the other.
TITLES = [
    f"{arrival} {index}"
    for arrival in ("known", "late", "later", "never")
    for index in (0, 1)
]


def make_revenue_change(title: str, has_priority: bool) -> tuple:
    run, amount, modified_at = ("a", 100, LATER) if has_priority else ("b", 7, EARLIER)
    lineage = LATER, run, modified_at
    return (
        f"{run} {title}",
        DAY,
        title,
        amount,
        1,
        "N",
        *lineage,
        LATER,
        "INSERT",
        False,
    )


def document(
    title: str, rating: int = 5, timestamp: datetime = LATER, is_update: bool = False
) -> tuple:
    response = json.dumps({"Title": f"version {rating}", "imdbRating": str(rating)})
    return title, response, timestamp, "file", timestamp, timestamp, "INSERT", is_update


def deliver(warehouse, revenues: list[tuple] = (), documents: list[tuple] = ()) -> None:
    tables = warehouse.revenue_changes, warehouse.detail_changes
    for table, rows in zip(tables, (revenues, documents)):
        if rows:
            table.write(
                f"delivery-{len(table.tags())}",
                create_df(table.spark, rows, table.schema),
            )


def load_refresh_in_batches(warehouse, load_batch) -> None:
    for batch, arrival in enumerate(["known", "late", "later"]):
        revenue_changes = [
            make_revenue_change(title, title.endswith(str(batch)))
            for title in TITLES
            if batch < 2
        ]
        deliver(
            warehouse,
            revenue_changes,
            [document(f"{arrival} {index}") for index in (0, 1)],
        )
        load_batch()


def test_facts_keep_higher_priority_row_regardless_of_batch_split(warehouse):
    load_refresh_in_batches(warehouse, build_star_consumer(warehouse).catch_up)
    facts = with_titles(warehouse.facts.read(), warehouse.movies.read())
    parked = warehouse.parked_revenues.read()
    assert as_dict(facts, "title", "revenue") == dict.fromkeys(TITLES[:6], 100)
    assert as_dict(parked, "title", "revenue") == dict.fromkeys(TITLES[6:], 100)


def test_router_keeps_higher_priority_row_when_interrupted_after_every_commit(
    warehouse,
):
    router = RevenueRouter(warehouse)
    load_refresh_in_batches(
        warehouse, lambda: run_with_interruptions(router.consumer().catch_up)
    )
    expected = [
        (title, 100, "parked" if "never" in title else "direct") for title in TITLES
    ]
    assert collect_rows(router.statuses(), "title", "revenue", "status") == expected


def test_unmatched_scores_and_revenues_load_after_another_job_adds_their_movie(
    warehouse,
):
    deliver(
        warehouse,
        [make_revenue_change("A", True)],
        [document("A", 5), document("B", 6, is_update=True)],
    )
    for target in ("scores", "facts"):
        build_star_consumer(warehouse, target).catch_up()
    assert (
        warehouse.scores.read().isEmpty()
        and warehouse.unmatched_scores.read().count() == 2
    )

    build_star_consumer(warehouse, "films").catch_up()
    deliver(
        warehouse,
        documents=[document("A", 7, EARLIER), document("B", 8, EARLIER, True)],
    )
    for target in ("films", "scores", "facts"):
        build_star_consumer(warehouse, target).catch_up()
    movies = warehouse.movies.read()
    scores = with_titles(warehouse.scores.read(), movies)
    assert as_dict(movies, "title", "full_title") == {
        "A": "version 7",
        "B": "version 6",
    }
    assert as_dict(scores, "title", "score_percent") == {"A": 70, "B": 60}
    assert collect_rows(warehouse.facts.read(), "revenue") == [(100,)]
    assert warehouse.unmatched_scores.read().isEmpty()
    assert warehouse.parked_revenues.read().isEmpty()


def test_revenue_only_batch_lists_tables_once_and_skips_movie_merge(
    warehouse, monkeypatch
):
    deliver(warehouse, [make_revenue_change("A", True)])
    listing_counts = Counter()
    original_names = Folder.names

    def names_spy(folder):
        listing_counts[folder.path] += 1
        return original_names(folder)

    monkeypatch.setattr(Folder, "names", names_spy)
    build_star_consumer(warehouse).catch_up()
    assert set(listing_counts.values()) == {1}
    assert warehouse.movies.tags() == warehouse.scores.tags() == []


def test_feed_monitor_does_not_double_count_after_restart(spark, warehouse):
    files = warehouse.append_table("inbox", schemas.FILE_ARCHIVE)
    monitor = FeedHealth(warehouse)
    for name in ("first", "second"):
        row = name, LATER, LATER, "head\na,2020-03-06,A,1,1,N\nbroken"
        files.write(name, create_df(spark, [row], files.schema))
        assert run_with_interruptions(monitor.consumer(files.stream()).catch_up) == 1
    assert collect_rows(monitor.figures()) == [(LATER, 2, 4, 2, pytest.approx(0.5))]
