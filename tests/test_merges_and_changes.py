from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelmart.operators import changes, keys, merge
from reelmart.operators.validation import Rule, validate
from tests.support import as_dict, collect_rows

THEN = datetime(2020, 1, 1)
NOW = datetime(2024, 1, 1)


@pytest.fixture
def target(spark):
    rows = [(1, "a", "old"), (2, "a", "old"), (7, "b", "old"), (9, "c", "old")]
    return spark.createDataFrame(
        [(*row, THEN, THEN) for row in rows],
        "id long, key string, value string, created_date timestamp_ntz, updated_date timestamp_ntz",
    )


def run_upsert(target, source, update_condition=None):
    existing = target.select(
        "key", F.struct("id", "created_date", "value").alias("stored")
    )
    return merge.upsert(
        source.join(existing, "key", "left"),
        ["key"],
        4,
        NOW,
        F.lit(9),
        update_condition,
    )


def test_insert_missing_adds_each_new_key_once(spark, target):
    source = spark.createDataFrame(
        [("a",), ("d",), ("d",), ("D",), (None,)], "key string"
    )
    inserted_ids = as_dict(
        merge.insert_missing(target, source, ["key"], NOW), "key", "id"
    )
    assert set(inserted_ids) == {"d", "D"} and min(inserted_ids.values()) > 9


def test_upsert_updates_all_matches_only_when_condition_holds(spark, target):
    source = spark.createDataFrame(
        [("a", None, True), ("b", "new", False), ("d", "new", False)],
        "key string, value string, is_update boolean",
    )
    upserted = run_upsert(target, source, F.col("is_update"))
    assert collect_rows(
        upserted, "key", "value", "stored.value", "created_date", "updated_date"
    ) == [
        ("a", None, "old", THEN, NOW),
        ("a", None, "old", THEN, NOW),
        ("d", "new", None, NOW, NOW),
    ]
    assert collect_rows(upserted.filter("id <= 9"), "id") == [(1,), (2,)]


@pytest.mark.parametrize("key", ["b", "unknown"])
def test_upsert_rejects_duplicate_source_keys(spark, target, key):
    source = spark.createDataFrame([(key, "x"), (key, "y")], "key string, value string")
    with pytest.raises(SparkRuntimeException, match="repeats a key"):
        run_upsert(target, source).collect()


@pytest.mark.parametrize("by_upsert", [False, True])
def test_ids_are_unique_nearly_dense_and_independent_of_partitioning(
    spark, target, by_upsert
):
    def with_ids(df):
        return (
            run_upsert(target, df)
            if by_upsert
            else merge.assign_ids(df, ["key"], F.lit(9))
        )

    source = spark.range(50_000).selectExpr("string(id) AS key")
    ids, repartitioned_ids = (
        as_dict(with_ids(source.repartition(n)), "key", "id") for n in (1, 13)
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 50_000
    assert 9 < min(ids.values()) and max(ids.values()) < 56_000


def test_effective_change_prefers_latest_update_then_earliest_insert(spark):
    history = [("a", 1, False), ("a", 2, True), ("a", 3, True), ("a", 4, False)]
    history += [("b", 2, False), ("b", 3, False)]
    df = spark.createDataFrame(
        [
            (key, day, datetime(2024, 1, day), is_update)
            for key, day, is_update in history
        ],
        "key string, day int, at timestamp_ntz, is_update boolean",
    )
    assert as_dict(merge.get_effective_changes(df, ["key"], "at"), "key", "day") == {
        "a": 3,
        "b": 2,
    }


STATES = st.dictionaries(st.integers(0, 7), st.sampled_from(["x", "y", None]))


@settings(max_examples=8, deadline=None, database=None)
@given(STATES, STATES, STATES)
def test_snapshot_diff_captures_all_changes_and_matches_net_changes(
    spark, first, second, third
):
    def diff_states(before: dict, after: dict):
        schema = "key int, value string"
        snapshots = (
            spark.createDataFrame(state.items(), schema) for state in (before, after)
        )
        return changes.diff_snapshots(*snapshots, ["key"])

    direct_diff = collect_rows(diff_states(first, third))
    deleted = {
        (key, value) for key, value, action, _ in direct_diff if action == "DELETE"
    }
    inserted = {
        (key, value) for key, value, action, _ in direct_diff if action == "INSERT"
    }
    assert (deleted, inserted) == (
        first.items() - third.items(),
        third.items() - first.items(),
    )
    assert all(
        is_update == (key in first and key in third)
        for key, _, _, is_update in direct_diff
    )

    change_log = diff_states(first, second).withColumn("step", F.lit(1))
    change_log = change_log.union(
        diff_states(second, third).withColumn("step", F.lit(2))
    )
    assert (
        collect_rows(changes.net_changes(change_log, ["key"], ["value"], "step"))
        == direct_diff
    )


@pytest.mark.parametrize(
    "limit, expected", [(None, "Bac"), (0, "Bac"), (2, "Ba"), (1, "B"), (9, "Bac")]
)
def test_missing_keys_limit_applies_to_distinct_keys(spark, limit, expected):
    source = spark.createDataFrame([(key,) for key in "BBBcaab"], "key string")
    existing = spark.createDataFrame([("b",), (None,)], "key string")
    missing = collect_rows(keys.find_missing_keys(source, existing, "key", limit))
    assert "".join(key for (key,) in missing) == expected


def test_validation_reports_first_failing_column(spark):
    rules = [
        Rule("name", max_length=2),
        Rule("day", "date"),
        Rule("n", "bigint", required=False),
    ]
    df = spark.createDataFrame(
        [(1, "🎬🎬", "2020-01-02", None), (2, "abc", "x", "1"), (3, "", None, "x")],
        "row int, name string, day string, n string",
    )
    validated = validate(df, rules)
    assert as_dict(validated, "row", "column_name") == {1: None, 2: "name", 3: "day"}
    assert collect_rows(validated.filter("error IS NULL"), "day", "n") == [
        (date(2020, 1, 2), None)
    ]
