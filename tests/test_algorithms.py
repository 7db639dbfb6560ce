"""Test the skew-resistant and iterative operators against brute-force implementations."""

import random
import re
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import centrality, skew
from reelmart.operators.clustering import fit_clusters
from reelmart.operators.components import connected_components
from reelmart.operators.edit_distance import find_nearest_matches
from reelmart.operators.ranking import exact_median, number_rows
from reelmart.queries import analytics, quality
from reelmart.queries.shared_sql import DOCUMENTS
from tests import brute_force
from tests.support import (
    as_dict,
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id div 3 END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "id * 7919 % 50 AS value")


def test_number_rows_splits_hot_key_and_matches_window_function(spark, lopsided):
    order_by = [F.desc("value"), "id"]
    with session_settings(spark, NO_COALESCING):
        numbered = number_rows(lopsided, ["key"], order_by)
    window = Window.partitionBy("key")
    expected = lopsided.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert len(numbered.inputFiles()) == 8
    assert collect_rows(numbered) == collect_rows(expected)


def test_exact_median(spark):
    groups = {"one": [4], "even": [9, 1, 2, 100], "odd": [5, -5, 5, 7, 0]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    numbered = number_rows(
        spark.createDataFrame(rows, "name string, n long"), ["name"], ["n"]
    )
    medians = numbered.groupBy("name").agg(exact_median("n").alias("median"))
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert as_dict(medians, "name", "median") == expected


def test_salted_join_distributes_hot_key_and_matches_inner_join(spark, lopsided):
    lookup = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS found")
    with session_settings(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = skew.salted_join(lopsided, lookup, ["key"], spread_by="id")
        assert collect_rows(joined) == collect_rows(lopsided.join(lookup, "key"))
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_find_duplicate_key_rows(lopsided):
    with_counts = lopsided.dropna().withColumn(
        "rows", F.count("*").over(Window.partitionBy("key"))
    )
    duplicates = skew.find_duplicate_key_rows(lopsided, ["key"], "id")
    assert collect_rows(duplicates, "id") == collect_rows(
        with_counts.filter("rows > 1"), "id"
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(600)] + [(5000, 5000)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(320)
    ]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    groups = (
        components.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert {
        frozenset(group.nodes) for group in groups
    } == brute_force.find_connected_components(edges)
    assert all(len(group.nodes) == len(set(group.nodes)) for group in groups)


@pytest.mark.parametrize("crowded_above", [0, 2, 1000])
def test_nearest_matches_equal_brute_force_at_any_skew_threshold(spark, crowded_above):
    rng = random.Random(crowded_above)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"ab🎬é"]) + text[pos + rng.randrange(2) :]
            )
        return text

    texts = ["".join(rng.choices("ab🎬", k=rng.randrange(26))) for _ in range(120)]
    candidates = {
        f"k{n}": text
        for n, text in enumerate(texts + [apply_random_edits(t) for t in texts])
    }
    probes = {f"p{n}": apply_random_edits(text) for n, text in enumerate(texts * 4)}
    dfs = (
        spark.createDataFrame(d.items(), "name string, text string")
        for d in (probes, candidates)
    )
    actual = find_nearest_matches(*dfs, crowded_above=crowded_above)
    assert_same_rows(
        collect_rows(actual), brute_force.nearest_matches(probes, candidates)
    )


def test_title_suggestions(spark, data_dir):
    def load_normalized_titles(sql: str) -> dict[str, str]:
        titles = run_sql(data_dir, f"WITH {DOCUMENTS} {sql}")[1]
        return {
            title: re.sub(" +", " ", title.lower().strip(" ")) for (title,) in titles
        }

    known = load_normalized_titles("SELECT title FROM documents")
    unmatched = load_normalized_titles(
        "SELECT title FROM raw_revenues_per_day ANTI JOIN documents USING (title)"
    )
    expected = brute_force.nearest_matches(unmatched, known)
    assert expected
    assert_same_rows(
        collect_rows(quality.suggest_title_matches(spark, data_dir)), expected
    )


@pytest.mark.parametrize("large", [1, 5, 100])
def test_centrality_with_high_degree_members_and_large_groups(spark, large):
    rng = random.Random(large)
    names = [f"actor {number}" for number in range(90)] + ["star"] * 20 + [None]
    casts = [rng.choices(names, k=rng.choice([0, 1, 2, 3, 4, 30])) for _ in range(50)]
    movies = spark.createDataFrame(
        enumerate([*casts, None]), "id long, actors array<string>"
    )
    memberships = centrality.explode_memberships(movies, "id", "actors")
    scores = centrality.page_rank(memberships, iterations=6, per_lane=4)
    actual = centrality.count_distinct_partners(memberships, large).join(
        scores, "member"
    )
    assert_same_rows(collect_rows(actual), brute_force.compute_centrality(casts, 6))


def test_actor_network(spark, data_dir):
    casts = [
        actors for (actors,) in run_sql(data_dir, "SELECT actors FROM dim_movies")[1]
    ]
    actual = analytics.actor_network_rank(spark, data_dir)
    assert_same_rows(collect_rows(actual), brute_force.compute_centrality(casts, 20))


@pytest.mark.parametrize(
    "points, expected",
    [
        ([], []),
        ([(0.1, 0.3)] * 7, [1]),
        ([(0.1, 0.3)] * 7 + [(0.9, 0.3)], [2, 1]),
        ([(0.5, 0.1)] * 2000 + [(0.5, 0.2), (0.5, 0.9)], [3, 2, 1]),
        ([(x, 0.0) for x in (0.1, 0.11, 0.12, 0.13, 0.5, 0.9)], [3] * 4 + [2, 1]),
    ],
)
def test_clusters_are_never_empty(spark, points, expected):
    df = spark.createDataFrame(points, "x double, y double")
    clustered = df.withColumn("cluster", fit_clusters(df, ["x", "y"], 3))
    assert [
        row.cluster for row in clustered.distinct().orderBy("x", "y").collect()
    ] == expected
