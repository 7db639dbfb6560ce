"""Connected components of linked documents, each identified by its minimum ``doc_id``.

Components are stored as one ``doc_id`` and ``class_id`` row per member, excluding the root (the
minimum id). Edges share this schema, so existing components can be merged with new edges.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.components import connected_components
from reelmart.operators.skew import with_group_aggregates
from reelmart.runtime.scratch import materialize

EDGES_SCHEMA = "doc_id long, class_id long"
EDGES_PER_TASK = 500_000


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, emitting one edge from each non-root document to its root."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = ids != ids[roots]
    yield pa.record_batch(
        {"doc_id": ids[is_non_root], "class_id": ids[roots][is_non_root]}
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, class_id, false) AS (id, is_member)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("uses")
    )
    return degrees.filter("is_member AND uses > 1").count() == 0


def find_connected_components(
    edges: DataFrame, per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the connected components of a materialized edge list.

    Edges are repartitioned evenly and contracted within each partition. Joins then merge any
    components that span partitions.
    """
    partitioned = edges.repartition(max(1, math.ceil(edges.count() / per_task)))
    edges = materialize(
        partitioned.mapInArrow(_contract_edges, EDGES_SCHEMA), "classes"
    )
    if _has_converged(edges):
        return edges
    nodes = connected_components(edges.toDF("a", "b"))
    labeled = with_group_aggregates(
        nodes, "component", "node", "true", class_id=F.min("node")
    )
    members = labeled.filter("node <> class_id").selectExpr(
        "node AS doc_id", "class_id"
    )
    return materialize(members, "classes")


def with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Set each row's ``class_id`` from ``components``, defaulting to its own ``doc_id``."""
    joined = df.drop("class_id").join(components, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))
