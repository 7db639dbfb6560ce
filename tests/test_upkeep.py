"""Test load rollback and star schema repair. All records are synthetic."""

from datetime import date, datetime

import pytest

from reelmart.cli import main
from reelmart.repair import repair_star
from reelmart.runtime.files import Folder
from reelmart.sources.inputs import InputTables
from reelmart.streaming.rollback import roll_back
from reelmart.warehouse import STAR_TABLES, Warehouse
from tests.support import collect_rows, run_with_interruptions, create_df

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))


def write_raw_revenues(
    warehouse, loaded_at: datetime, *records: tuple[str, str, int]
) -> None:
    raw_table = warehouse.raw_revenues
    revenue_date = date(2020, 3, 6)
    rows = [
        (run_id, revenue_date, *values, 1, "N", loaded_at, "f", loaded_at)
        for run_id, *values in records
    ]
    raw_table.write(
        f"load-{len(raw_table.tags())}",
        create_df(raw_table.spark, rows, raw_table.schema),
    )


def test_rollback_rejects_empty_time_range(warehouse):
    with pytest.raises(ValueError):
        roll_back(warehouse, MAR, FEB)


def test_interrupted_repair_preserves_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def read_star_tables(data_dir) -> dict:
        return {table: InputTables(spark, data_dir)[table] for table in STAR_TABLES}

    corrupt_tables = read_star_tables(awkward_dir)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    assert (
        run_with_interruptions(
            lambda: repair_star(corrupt_tables, Folder(spark, str(first_dir)), MAR)
        )
        >= 3
    )
    repaired_df, quarantined_df = (
        InputTables(spark, first_dir / path)["fact_revenues"]
        for path in ("", "quarantine")
    )
    columns = ("id", "created_date", "movie_id", "date_id", "revenue")
    assert not quarantined_df.isEmpty()
    assert collect_rows(repaired_df.union(quarantined_df), *columns) == collect_rows(
        corrupt_tables["fact_revenues"], *columns
    )

    Warehouse.adopt(
        spark, tmp_path / "root", InputTables(spark, first_dir).paths(*STAR_TABLES)
    )
    main(["repair-star", str(tmp_path / "root"), str(second_dir)])
    for before_df, after_df in zip(
        read_star_tables(first_dir).values(), read_star_tables(second_dir).values()
    ):
        assert collect_rows(before_df) == collect_rows(after_df)
