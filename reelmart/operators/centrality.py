"""Centrality measures for co-membership graphs, such as actors linked by a shared cast.

An edge's weight is the number of groups its two members share. The graph is stored as membership
rows, so its size grows with the number of memberships rather than the number of member pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import join_by_salt_bucket
from reelmart.runtime.scratch import materialize

DAMPING = 0.85
MEMBERSHIPS_PER_BUCKET = 100_000
CHECKPOINT_INTERVAL = 5
LARGE_GROUP_THRESHOLD = 64


def explode_memberships(groups: DataFrame, group_id: str, members: str) -> DataFrame:
    """Return ``group``, ``member`` and group ``size`` per distinct member, skipping singletons."""
    deduplicated = groups.select(
        F.col(group_id).alias("group"),
        F.array_distinct(F.array_compact(members)).alias("members"),
    )
    return deduplicated.filter("size(members) > 1").select(
        "group", F.explode("members").alias("member"), F.size("members").alias("size")
    )


def page_rank(
    members: DataFrame, iterations: int, per_lane: int = MEMBERSHIPS_PER_BUCKET
) -> DataFrame:
    """Compute each ``member``'s weighted PageRank ``score``, initialized to 1 and with mean 1.

    A member contributes the same fraction of its score to each neighbor per shared group, so
    contributions are summed once per group (``pool``) and every member receives the full sum.
    Self-contributions are subtracted through an extra single-member pool with a negative weight.
    """
    nodes = members.groupBy("member").agg(
        F.count("*").alias("groups"), (1 / F.sum(F.col("size") - 1)).alias("paid")
    )
    # Split members of very many groups into salt buckets (lanes) to spread the join across tasks.
    nodes = nodes.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "lanes": F.ceil(F.col("groups") / per_lane),
        }
    )
    nodes = materialize(nodes, "nodes")
    group_links = join_by_salt_bucket(
        members, nodes, "member", spread_by="group"
    ).selectExpr(
        "node", "lanes", "paid", "false AS is_own", "group AS pool", "1D AS drawn"
    )
    self_links = nodes.selectExpr(
        "node", "lanes", "paid", "true", "node", "double(-groups)"
    )
    links = group_links.union(self_links).withColumn(
        "lane", F.pmod(F.xxhash64("pool"), "lanes")
    )
    links = materialize(links, "links")

    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    contribution_sum = F.sum(F.col("score") * F.col("paid")).alias("pooled")
    score = (1 - DAMPING + DAMPING * F.sum(F.col("pooled") * F.col("drawn"))).alias(
        "score"
    )
    num_salts = F.max("lanes").alias("lanes")
    scores = nodes.withColumn("score", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        contributions = scores.select("node", salt, "score").join(
            links, ["node", "lane"]
        )
        pool_totals = contributions.groupBy("is_own", "pool").agg(contribution_sum)
        scores = (
            pool_totals.join(links, ["is_own", "pool"])
            .groupBy("node")
            .agg(score, num_salts)
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
    return scores.select("node", "score").join(nodes, "node").select("member", "score")


def count_distinct_partners(
    members: DataFrame, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Compute each ``member``'s exact degree: its number of distinct ``partners``.

    Members with identical sets of large groups form a cohort (``circle``), and cohorts that share
    a group are counted in aggregate. A large group's cost is thus quadratic in its cohort count,
    which reaches its member count only if no two members have the same large groups. Pairs in
    small groups are enumerated, adding fewer than ``size_threshold`` rows per membership. Partners
    found by both methods are subtracted to avoid double counting.
    """
    is_large = F.col("size") > size_threshold
    large_groups = F.sort_array(F.collect_list("group")).alias("groups")
    cohort_members = members.filter(is_large).groupBy("member").agg(large_groups)
    cohort_members = materialize(
        cohort_members.withColumn("circle", F.sha2(F.to_json("groups"), 256)), "circles"
    )

    cohorts = cohort_members.groupBy("circle", "groups").count()
    group_cohorts = cohorts.select(
        F.explode("groups").alias("group"), "circle", "count"
    )
    other_cohorts = group_cohorts.toDF("group", "other_circle", "count")
    cohort_pairs = (
        group_cohorts.select("group", "circle")
        .join(other_cohorts, "group")
        .drop("group")
        .distinct()
    )
    cohort_degrees = cohort_pairs.groupBy("circle").agg(
        (F.sum("count") - 1).alias("partners")
    )
    large_group_counts = join_by_salt_bucket(
        cohort_members, cohort_degrees, "circle", spread_by="member"
    )

    def build_pairs(df: DataFrame) -> DataFrame:
        partners = df.withColumnsRenamed(
            {"member": "partner", "circle": "other_circle"}
        )
        return df.join(partners, "group").filter("member <> partner")

    def count_partners(pairs: DataFrame, sign: int) -> DataFrame:
        return pairs.groupBy("member").agg(
            (sign * F.count_distinct("partner")).alias("partners")
        )

    small_groups = members.filter(~is_large).select("group", "member")
    cohort_lookup = cohort_members.select("member", "circle")
    pairs_with_cohorts = build_pairs(
        join_by_salt_bucket(small_groups, cohort_lookup, "member", spread_by="group")
    )
    double_counted = pairs_with_cohorts.join(
        cohort_pairs, ["circle", "other_circle"], "left_semi"
    )
    partial_counts = count_partners(build_pairs(small_groups), 1).union(
        count_partners(double_counted, -1)
    )
    partial_counts = partial_counts.union(
        large_group_counts.select("member", "partners")
    )
    return partial_counts.groupBy("member").agg(F.sum("partners").alias("partners"))
