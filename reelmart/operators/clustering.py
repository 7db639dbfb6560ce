"""K-means clustering with a quantile-based initialization that needs no random seed."""

import warnings
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]

CONVERGENCE_THRESHOLD = 0.002
MAX_ITERATIONS = 100
INIT_QUANTILES = 200


def fit_clusters(points: DataFrame, columns: Sequence[str], k: int) -> Column:
    """Fit ``k`` non-empty clusters and return an expression for each point's cluster number.

    Clusters are numbered from 1 by descending mean of the first column; there are fewer than ``k``
    only if there are fewer distinct points. Each iteration runs one aggregation over ``points``,
    which should be cached or materialized. Stops when the fraction of reassigned points is at most
    ``CONVERGENCE_THRESHOLD``, or with a warning after ``MAX_ITERATIONS``.
    """
    bounds = _natural_breaks(points, columns[0], k)
    assignment = sum(
        ((F.col(columns[0]) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    means, _ = _cluster_means(points, columns, assignment, assignment)

    for _ in range(MAX_ITERATIONS if means else 0):
        centroids = dict(means)
        if len(centroids) < k and (
            farthest := _farthest_point(points, columns, centroids)
        ):
            centroids[max(centroids) + 1] = farthest
        new_assignment = _nearest_centroid(columns, centroids)["cluster"]
        new_means, reassigned_fraction = _cluster_means(
            points, columns, new_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(new_means) <= len(
            means
        ):
            break
        assignment, means = new_assignment, new_means
    else:
        if means:
            warnings.warn("the clusters have not settled", RuntimeWarning, stacklevel=2)

    sorted_ids = sorted(means, key=means.get, reverse=True)
    return F.array_position(F.lit(sorted_ids).cast("array<int>"), assignment).cast(
        "int"
    )


def _natural_breaks(points: DataFrame, column: str, k: int) -> list[float]:
    """Find breakpoints that split a column into ``k`` groups, using Ward's method on quantiles."""
    probabilities = [(i + 0.5) / INIT_QUANTILES for i in range(INIT_QUANTILES)]
    groups = [[value] for value in points.approxQuantile(column, probabilities, 0.001)]

    def merge_cost(index: int) -> float:
        left, right = groups[index], groups[index + 1]
        return (fmean(left) - fmean(right)) ** 2 / (1 / len(left) + 1 / len(right))

    while len(groups) > k:
        merge_index = min(range(len(groups) - 1), key=merge_cost)
        groups[merge_index] += groups.pop(merge_index + 1)
    return [group[-1] for group in groups[:-1]]


def _nearest_centroid(columns: Sequence[str], centroids: dict[int, Centroid]) -> Column:
    def build_distance_sql(cluster_id: int, centroid: Centroid) -> str:
        diffs = (
            f"(`{column}` - double('{value!r}'))"
            for column, value in zip(columns, centroid)
        )
        squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"named_struct('distance', {squared_distance}, 'cluster', {cluster_id})"

    return F.expr(
        f"array_min(array({', '.join(build_distance_sql(*item) for item in centroids.items())}))"
    )


def _cluster_means(
    points: DataFrame,
    columns: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[dict[int, Centroid], float]:
    """Return the mean of each non-empty cluster and the fraction of points reassigned."""
    cluster_stats = points.groupBy(assignment.alias("cluster")).agg(
        F.array(*map(F.avg, columns)).alias("mean"),
        F.count("*").alias("size"),
        F.count_if(assignment != previous_assignment).alias("moved"),
    )
    rows = cluster_stats.collect()
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.size for row in rows), 1
    )
    return {row.cluster: tuple(row.mean) for row in rows}, reassigned_fraction


def _farthest_point(
    points: DataFrame, columns: Sequence[str], centroids: dict[int, Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if within rounding error."""
    distance = _nearest_centroid(columns, centroids)["distance"].alias("distance")
    farthest = points.agg(F.max(F.struct(distance, *columns))).first()[0]
    return tuple(farthest[1:]) if farthest.distance > 1e-24 else None
