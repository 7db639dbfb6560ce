"""Test physical plan properties that timings on small datasets would not reveal."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelmart.operators import centrality, components
from reelmart.operators.keys import lookup_keys
from reelmart.operators.skew import (
    join_by_salt_bucket,
    salt_counts,
    with_group_aggregates,
)
from reelmart.plans.marts import build_marts
from reelmart.plans.revenues import latest_revenues
from reelmart.queries import marts
from reelmart.queries.catalog import all_queries
from reelmart.queries.trial import create_scratch_warehouse
from reelmart.runtime.scratch import materialize
from reelmart.sources.inputs import InputTables, read_inputs
from reelmart.streaming.star import StarBatch
from reelmart.warehouse import STAR_TABLES
from tests.awkward_data import write_tables
from tests.support import as_dict, session_settings

# Lower the adaptive query execution (AQE) thresholds so a partition of a few KB counts as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return str(data_dir)


@pytest.fixture
def hot_table(spark):
    columns = "id", "if(id % 10 > 0, 0, id) AS key", "localtimestamp() AS created_date"
    return spark.range(60_000, numPartitions=8).selectExpr(*columns)


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables_give_empty_results(ahead, empty_dir, plan_of, name):
    result = ahead(lambda spark, name: all_queries()[name](spark, empty_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan_of(result))
    assert result.count() == (name == "load_dim_reviewers")


def test_marts_prune_fact_columns_and_aggregate_before_join(spark, small_dir, plan_of):
    star_tables = read_inputs(
        spark, small_dir, "fact_revenues", "dim_movies", "dim_dates"
    )
    plan = plan_of(build_marts(*star_tables))
    assert plan.count("ReadSchema: struct<movie_id:bigint,revenue:bigint>") == 1
    assert re.search(
        r"partial_sum\(revenue.*\n.*Filter.*\n.*FileScan parquet \[movie_id", plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    latest = latest_revenues(*read_inputs(spark, small_dir, "raw_revenues_per_day"))
    for df in (latest, marts.rank_top_factors(spark, small_dir)):
        assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(df))


def get_operators_above_scan(plan: str, column: str) -> list[str]:
    """Return the operators above the scan of `column`, from its parent to the plan root.

    Asserts that the plan has exactly one such scan and that it is bucketed.
    """
    lines = [line for line in plan.splitlines() if not line.startswith("==")]
    (scan_index,) = (
        i
        for i, line in enumerate(lines)
        if re.search(rf"FileScan \S+ \S*{column}#", line)
    )
    assert "Bucketed: true" in lines[scan_index]
    depth, ancestors = len(lines[scan_index]), []
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            ancestors = [*ancestors, line[indent:].split()[0]]
    return ancestors[1:]


@pytest.mark.parametrize("partitions", ["2", "3", "8"])
def test_stored_facts_are_scanned_once_and_never_shuffled(
    spark, awkward_dir, plan_of, partitions
):
    inputs = InputTables(spark, awkward_dir)
    warehouse = create_scratch_warehouse(inputs, *STAR_TABLES)
    changes = inputs["revenue_changes"]
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        for tag in ("first", "second"):
            batch = StarBatch(
                warehouse, tag, datetime(2024, 1, 1), revenue_changes=changes
            )
            merged = batch.merged_facts(batch.settled_revenues().filter("is_ready"))
            operators = get_operators_above_scan(plan_of(merged), "date_id")
            assert "Exchange" not in operators and operators.index(
                "ShuffledHashJoin"
            ) < operators.index("Sort")
            warehouse.facts.write(tag, merged)
        assert "Exchange" not in get_operators_above_scan(
            plan_of(warehouse.facts.read()), "date_id"
        )


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark):
    df = spark.range(20_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN -1 ELSE id % 200 END AS key"
    )
    counts = as_dict(
        df.distinct().withColumn("salts", salt_counts(df, "key")), "key", "salts"
    )
    assert counts.pop(-1) == 16 and set(counts.values()) == {1}


def test_salted_joins_distribute_hot_key_across_partitions(spark, hot_table):
    lookup = spark.range(60_000).selectExpr("id AS key", "id AS value")
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = join_by_salt_bucket(hot_table, lookup, "key", spread_by="id")
        aggregated = with_group_aggregates(
            hot_table, "key", "id", "true", value=F.min("key")
        )
        for df in (joined, aggregated):
            partition_ids = (
                df.filter("key = value").select(F.spark_partition_id()).collect()
            )
            assert len(partition_ids) == 60_000 and max(
                Counter(partition_ids).values()
            ) < 0.4 * len(partition_ids)


def test_graph_jobs_use_salted_joins(spark, monkeypatch, plan_of):
    join_keys = []

    def materialize_spy(df, purpose):
        join_keys.extend(re.findall(r"SortMergeJoin \[(.*?)\]", plan_of(df)))
        return materialize(df, purpose)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    monkeypatch.setattr(centrality, "materialize", materialize_spy)
    edges = spark.range(1, 50).selectExpr("0L AS a", "id AS b", "array(0L, id) AS cast")
    with session_settings(spark, LARGE_TABLE_CONF):
        components.connected_components(edges)
        centrality.page_rank(
            centrality.explode_memberships(edges, "b", "cast"), iterations=1
        )
    assert len(join_keys) >= 8 and sum(
        "_lane" in keys for keys in join_keys
    ) * 2 >= len(join_keys)


def test_key_lookup_uses_skew_join_for_hot_key(spark, hot_table, plan_of):
    dimension = spark.range(100).selectExpr("id", "id div 2 AS key")
    with session_settings(spark, LARGE_TABLE_CONF):
        resolved = lookup_keys(hot_table, dimension, "key", "member_id")
        assert len(resolved.collect()) == 60_000
        assert "skew=true" in plan_of(resolved)
