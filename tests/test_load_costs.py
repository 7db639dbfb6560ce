"""Test the shuffle and disk usage of load jobs. All records are synthetic."""

import re
from datetime import date, datetime
from pathlib import Path

from reelmart.operators import sieve
from reelmart.runtime.session import BUCKET_COUNT_KEY
from reelmart.sources import tables
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.streaming.monitors import DailyTotals
from reelmart.streaming.rollback import roll_back
from reelmart.streaming.star import build_star_consumer
from tests.support import as_dict, collect_rows, session_settings, create_df, wait_until

DAY = date(2020, 3, 6)
JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)
LARGE_TABLE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKET_COUNT_KEY: "8"}


def write_raw_revenues(
    warehouse, loaded_at: datetime, *records: tuple[str, str, int]
) -> None:
    raw = warehouse.raw_revenues
    rows = [
        (run_id, DAY, *fields, 1, "N", loaded_at, "f", loaded_at)
        for run_id, *fields in records
    ]
    raw.write(f"load-{len(raw.tags())}", create_df(raw.spark, rows, raw.schema))


def backlog_in_many_buckets(spark, warehouse, monkeypatch):
    """Write two change files and return a context manager that raises the bucket count.

    Together, the files exceed a batch sized by core count but fit in one sized by bucket count.
    """
    changes = warehouse.revenue_changes
    num_cores = spark.sparkContext.defaultParallelism
    for run_id in "ab":
        row = run_id, DAY, run_id, 1, 1, "N", JAN, "f", JAN, JAN, "INSERT", False
        changes.write(run_id, create_df(spark, [row], changes.schema))
    file_size = next(Path(changes.folder.path).rglob("*.parquet")).stat().st_size
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_TASK", file_size // num_cores)
    return session_settings(spark, {BUCKET_COUNT_KEY: str(3 * num_cores)})


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "string(id % 7) AS name")
    filtered = sieve.prefilter_by_keys(df, df.filter("id % 50 = 0"))
    assert filtered.filter("id % 50 = 0").count() == 1000 and filtered.count() < 1020


def test_star_load_batch_size_scales_with_bucket_count(spark, warehouse, monkeypatch):
    with backlog_in_many_buckets(spark, warehouse, monkeypatch):
        build_star_consumer(warehouse, "facts").catch_up()
    assert len(warehouse.parked_revenues.tags()) == 1
    assert collect_rows(warehouse.parked_revenues.read(), "title") == [("a",), ("b",)]


def test_shuffle_files_are_removed_after_batch_write(warehouse):
    counts = warehouse.keyed_table("counts", "title string, count bigint", ["title"])
    disk_manager = (
        warehouse.spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    block_dir = Path(disk_manager.localDirs()[0].getPath())

    def write_counts(batch_df, tag):
        existing_files = set(block_dir.glob("*/shuffle_*.data"))
        counts.write(tag, batch_df.groupBy("title").count())
        wait_until(
            lambda: set(block_dir.glob("*/shuffle_*.data")) <= existing_files,
            seconds=10,
        )

    write_raw_revenues(warehouse, JAN, ("a", "X", 1), ("b", "X", 2))
    MicroBatchConsumer(
        warehouse, "counts", warehouse.raw_revenues.stream(), write_counts
    ).catch_up()
    assert collect_rows(counts.read()) == [("X", 2)]


def test_daily_totals_batch_size_scales_with_bucket_count(
    spark, warehouse, monkeypatch
):
    totals = DailyTotals(warehouse)
    with backlog_in_many_buckets(spark, warehouse, monkeypatch):
        totals.consumer().catch_up()
    assert len(totals.table.tags()) == 1
    assert collect_rows(totals.table.read()) == [(DAY, "N", 2, 2, 2)]


def test_rollback_prefilters_raw_rows_before_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    original_write = warehouse.revenues.write

    def explain_and_write(tag, df, **options):
        df.explain()
        original_write(tag, df, **options)

    monkeypatch.setattr(sieve, "CELLS", 1)
    monkeypatch.setattr(warehouse.revenues, "write", explain_and_write)
    write_raw_revenues(warehouse, JAN, *((f"run {n}", "X", n) for n in range(300)))
    write_raw_revenues(warehouse, FEB, ("run 7", "X", -1), ("new", "X", -1))
    with session_settings(spark, LARGE_TABLE_CONF):
        roll_back(warehouse, FEB, datetime(2024, 3, 1))
    assert re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out) == [
        "BroadcastHashJoin"
    ]
    staging = warehouse.revenues
    assert collect_rows(staging.written_by(staging.tags()[-1]), "id") == [("run 7",)]
    assert as_dict(staging.read(), "id", "revenue") == {
        f"run {n}": n for n in range(300)
    }
