"""Incremental processing must produce the same results as a full recompute."""

import threading
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.operators.changes import net_changes
from reelmart.plans.marts import build_marts
from reelmart.plans.runs import with_titles
from reelmart.plans.star import with_distributor, with_reviewer
from reelmart.queries import (
    changes,
    changes_sql,
    lookups,
    lookups_sql,
    staging,
    staging_sql,
    star,
    star_sql,
)
from reelmart.queries.catalog import all_queries
from reelmart.queries.trial import create_scratch_warehouse
from reelmart.runtime.session import BUCKET_COUNT_KEY
from reelmart.sources.inputs import InputTables
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.streaming.star import build_star_consumer
from reelmart.streaming.subscriptions import Subscription
from reelmart.warehouse import CHANGE_TABLES, STAR_TABLES, Warehouse
from tests.awkward_data import write_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
    wait_until,
)

RUN_AT = datetime(2023, 7, 1)
MART_COLUMNS = ("factor", "label", "total_revenue")


def collect_star_by_natural_keys(warehouse: Warehouse) -> list[list[str]]:
    """Collect the star schema tables, with natural keys in place of surrogate keys."""
    movies = warehouse.movies.read()
    facts = with_distributor(warehouse.facts.read(), warehouse.distributors.read())
    scores = with_reviewer(warehouse.scores.read(), warehouse.reviewers.read())
    other_tables = (
        warehouse.dates,
        warehouse.distributors,
        warehouse.reviewers,
        warehouse.parked_revenues,
    )
    dfs = [movies, with_titles(facts, movies), with_titles(scores, movies)]
    dfs += [table.read() for table in other_tables]
    ignored_columns = (
        "id",
        "movie_id",
        "distributor_id",
        "reviewer_id",
        "former_revenue",
    )
    return [sorted(map(repr, df.drop(*ignored_columns).collect())) for df in dfs]


def assert_marts_match_star(warehouse: Warehouse) -> None:
    expected = build_marts(
        warehouse.facts.read(), warehouse.movies.read(), warehouse.dates.read()
    )
    assert_same_rows(
        collect_rows(warehouse.marts.read(), *MART_COLUMNS),
        collect_rows(expected, *MART_COLUMNS),
    )


def test_input_tables_support_multi_file_directories(spark, awkward_dir, tmp_path):
    inputs = InputTables(spark, awkward_dir)
    for table in (*STAR_TABLES, *CHANGE_TABLES):
        inputs[table].repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    expected = run_sql(awkward_dir, star_sql.FILM_SUMMARIES)[1]
    assert_same_rows(
        collect_rows(star.load_star_schema(spark, str(tmp_path))), expected
    )


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(spark, tmp_path):
    change = {
        "refreshed_at": RUN_AT,
        "change_action": "INSERT",
        "is_update": False,
        "title": "New",
    }
    day = date(2020, 1, 1)
    record = {
        "id": "r",
        "revenue_date": day,
        "revenue": 5,
        "theaters": 1,
        "distributor": "North",
    }
    orphans = [
        {"id": n, "movie_id": n, "distributor_id": n, "reviewer_id": n}
        for n in range(999)
    ]
    rows_by_table = {
        "fact_revenues": [
            {**orphan, "date_id": day, "revenue": 1} for orphan in orphans
        ],
        "dim_reviews_results": orphans,
        "revenue_changes": [{**change, **record}],
        "detail_changes": [
            {**change, "response": '{"Title": "New", "imdbRating": "7"}'}
        ],
    }
    write_tables(tmp_path, rows_by_table)
    warehouse = create_scratch_warehouse(
        InputTables(spark, tmp_path), *STAR_TABLES, *CHANGE_TABLES
    )
    build_star_consumer(warehouse).catch_up()
    for dimension in (warehouse.movies, warehouse.distributors, warehouse.reviewers):
        assert dimension.read().first().id >= 999


def test_repeated_job_restarts_do_not_leak_threads(spark, warehouse):
    numbers = warehouse.append_table("numbers", "id bigint")
    initial_thread_count = threading.active_count()
    for run in range(5):
        numbers.write(f"run-{run}", spark.range(1, numPartitions=1))
        assert MicroBatchConsumer(
            warehouse, "idle", numbers.stream(), lambda batch_df, tag: None
        ).catch_up()
    wait_until(lambda: threading.active_count() <= initial_thread_count + 1, seconds=10)


@pytest.mark.parametrize(
    "query, sql",
    [
        (changes.stream_orphan_replay, changes_sql.RELEASE_STATUSES),
        (staging.stream_daily_totals, staging_sql.DAILY_TOTALS),
        (lookups.fetch_details_delta, lookups_sql.FETCHED_TITLES),
    ],
    ids=["gate", "daily totals", "lookups"],
)
def test_results_match_sql_with_large_table_config(spark, awkward_dir, query, sql):
    columns, expected = run_sql(awkward_dir, sql)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKET_COUNT_KEY: "8"}
    ):
        assert_same_rows(collect_rows(query(spark, awkward_dir), *columns), expected)


def test_failed_subscriber_does_not_commit_offsets(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    subscription = Subscription(
        create_scratch_warehouse(inputs, "revenue_changes"), "shaky"
    )
    with pytest.raises(StreamingQueryException):
        subscription.pull(lambda batch_df: 1 / 0)
    assert subscription.received.read().isEmpty()
    assert subscription.pull() and not subscription.pull()
    assert subscription.received.read().count() == inputs["revenue_changes"].count()


@pytest.mark.parametrize(
    "name, tables",
    [
        ("genre_revenues", []),
        ("rank_top_factors", []),
        ("stream_mart_refresh", ["dim_dates", "revenue_changes"]),
    ],
)
def test_marts_read_only_required_tables(spark, awkward_dir, tmp_path, name, tables):
    for table in ("fact_revenues", "dim_movies", *tables):
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")
    assert not all_queries()[name](spark, str(tmp_path)).isEmpty()
