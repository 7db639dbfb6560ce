"""Reports on unmatched titles and their candidate matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import normalize_title
from reelmart.operators.components import connected_components
from reelmart.operators.edit_distance import find_nearest_matches
from reelmart.operators.keys import find_missing_keys
from reelmart.operators.skew import salted_join
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import get_shuffle_partitions

_RUN, _TITLE = "r", "t"


def find_unmatched_titles(latest_records: DataFrame, documents: DataFrame) -> DataFrame:
    """Find titles with no matching document and summarize the revenue excluded as a result."""
    title_totals = latest_records.groupBy("title").agg(
        F.count_distinct("id").alias("runs"),
        F.count("*").alias("revenue_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.min("revenue_date").alias("first_date"),
        F.max("revenue_date").alias("last_date"),
    )
    return title_totals.join(documents.select("title").distinct(), "title", "left_anti")


def title_suggestions(revenues: DataFrame, documents: DataFrame) -> DataFrame:
    """Fuzzy match each unmatched title to the nearest known title, ignoring case and spacing."""

    def prepare_titles(titles: DataFrame) -> DataFrame:
        # Each title fans out into many rows, so use all shuffle partitions even for small inputs.
        repartitioned = titles.repartition(
            get_shuffle_partitions(titles.sparkSession), F.xxhash64("title")
        )
        return repartitioned.select(
            F.col("title").alias("name"), normalize_title("title").alias("text")
        )

    known_titles = materialize(documents.select("title").distinct(), "known-titles")
    matches = find_nearest_matches(
        prepare_titles(find_missing_keys(revenues, known_titles, "title")),
        prepare_titles(known_titles),
    )
    return matches.toDF("title", "suggested_title", "distance")


def group_linked_titles(raw: DataFrame) -> DataFrame:
    """Group titles that are linked, directly or transitively, by a shared theatrical run id."""
    edges = raw.select(
        F.concat(F.lit(_RUN), "id").alias("a"),
        F.concat(F.lit(_TITLE), "title").alias("b"),
    )
    title = F.when(F.col("node").startswith(_TITLE), F.substr("node", F.lit(2))).alias(
        "title"
    )
    nodes = materialize(
        connected_components(edges).select("component", title), "title-groups"
    )
    groups = nodes.groupBy("component").agg(
        F.min("title").alias("group_title"),
        F.count("title").alias("group_titles"),
        F.count_if(F.isnull("title")).alias("group_runs"),
    )
    titles = nodes.filter("title IS NOT NULL")
    return salted_join(titles, groups, ["component"], spread_by="title").drop(
        "component"
    )
