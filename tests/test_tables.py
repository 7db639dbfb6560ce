from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmart.runtime.files import Draft, Folder
from reelmart.runtime.scratch import materialize
from reelmart.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    write_concurrently,
)
from reelmart.warehouse import Warehouse
from tests.support import as_dict, collect_rows

SCHEMA = "id bigint, day date, value string"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "it's with space"))


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory. Rows share one value, and each id also sets the month of `day`."""

    def make_df(value: str, *ids: int):
        return spark.createDataFrame(
            [(i, date(2020, i, 28), value) for i in ids], SCHEMA
        )

    return make_df


@pytest.fixture
def keyed(folder, rows):
    rows("opening", 1, 2, 3, 9).write.parquet((folder / "opening").path)
    table = KeyedTable(
        folder / "table", SCHEMA, ["id"], opening=(folder / "opening").path
    )
    table.write("first", rows("first", 2, 4, 5))
    table.write("second", rows("second", 3, 4, 5), delete_when=F.col("id").isin(3, 5))
    return table


def test_writes_are_idempotent_per_tag(folder, rows):
    table = AppendTable(folder, SCHEMA)
    assert table.read().isEmpty()
    for tag, value in [("job-1", "a"), ("job-11", "b"), ("job-1", "again")]:
        table.write(tag, rows(value, 1))
    assert collect_rows(table.read(), "value") == [("a",), ("b",)]
    assert collect_rows(table.read(before="job-11"), "value") == [("a",)]


def test_nothing_is_committed_if_one_draft_fails(spark, folder, rows):
    valid_table = AppendTable(folder / "sound", SCHEMA)
    failing_table = AppendTable(folder / "broken", SCHEMA)
    failing_df = rows("b", 1).withColumn(
        "value", F.raise_error("out of luck").cast("string")
    )
    with pytest.raises(Exception, match="out of luck"):
        write_concurrently(
            spark,
            lambda: valid_table.draft("t", rows("a", 1)),
            lambda: failing_table.draft("t", failing_df),
        )
    assert valid_table.tags() == failing_table.tags() == []
    assert valid_table.read().isEmpty()


def test_snapshot_replaces_previous_version(folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    table.write("first", rows("a", 1, 2))
    table.write("second", rows("b", 3))
    assert as_dict(table.read(), "id", "value") == {3: "b"}
    assert as_dict(table.read(before="second"), "id", "value") == {1: "a", 2: "a"}


def test_batches_merge_with_base_and_survive_compaction(keyed, rows):
    expected_current = {1: "opening", 2: "first", 4: "second", 9: "opening"}
    expected_previous = {**expected_current, 3: "opening", 4: "first", 5: "first"}
    for _ in range(2):
        assert as_dict(keyed.read(), "id", "value") == expected_current
        assert as_dict(keyed.read(before="second"), "id", "value") == expected_previous
        assert (keyed.next_number(before="second"), keyed.next_number()) == (2, 3)
        keyed.compact(after_batches=1)
    keyed.write("second", rows("repeated", 1))
    keyed.write("third", rows("third", 3, 12))
    assert as_dict(keyed.read(), "id", "value") == {
        **expected_current,
        3: "third",
        12: "third",
    }
    assert not any(
        "opening" in file or "first" in file for file in keyed.read().inputFiles()
    )


def test_batch_written_during_compaction_is_not_lost(keyed, rows, monkeypatch):
    original_publish_as = Draft.publish_as

    def publish_with_concurrent_write(draft, name):
        if name.endswith("compacted"):
            keyed.write("a-latecomer", rows("late", 1))
        return original_publish_as(draft, name)

    monkeypatch.setattr(Draft, "publish_as", publish_with_concurrent_write)
    keyed.compact(after_batches=1)
    assert keyed.tags() == ["compacted", "first", "second", "compacted", "a-latecomer"]
    assert as_dict(keyed.read(), "id", "value")[1] == "late"


def test_compaction_triggers_at_batch_threshold(keyed):
    keyed.compact(after_batches=3)
    assert keyed.tags()[-1] == "second"
    keyed.compact(after_batches=2)
    assert keyed.tags()[-1] == "compacted"


@pytest.mark.parametrize("compacted", [False, True])
def test_lookups_by_key_or_value_return_only_current_rows(
    spark, keyed, rows, compacted
):
    if compacted:
        keyed.compact(after_batches=1)
    lookup_df = rows("first", 2, 3, 5, 9, 11)
    matched_df = keyed.match(lookup_df, ["value"], before=None)
    expected_unmatched = dict.fromkeys([3, 5, 11])
    assert as_dict(matched_df, "id", "stored.value") == {
        2: "first",
        9: "opening",
        **expected_unmatched,
    }
    assert as_dict(keyed.having(lookup_df.select("id")), "id", "value") == {
        2: "first",
        9: "opening",
    }
    assert as_dict(keyed.having(lookup_df.select("value")), "id", "value") == {
        2: "first"
    }
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_scratch_tables_are_stored_in_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows("a", 1), "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Folder(spark, checkpoint_dir).absolute_path() in materialized_df.inputFiles()[0]
    )


def test_adopt_requires_known_tables_and_new_warehouse_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot adopt"):
        Warehouse.adopt(spark, tmp_path, {"orders": "elsewhere"})
    Warehouse.adopt(spark, tmp_path, {"dim_dates": "/data/dates"})
    assert Warehouse(spark, tmp_path).dates.opening == "file:/data/dates"
    with pytest.raises(FileExistsError):
        Warehouse.adopt(spark, tmp_path, {})
