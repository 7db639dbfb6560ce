"""Near-duplicate document clustering using Order MinHash, verified by sequence alignment.

Two texts are similar if their word shingle sequences have an alignment whose fraction of matching
columns is at least the threshold. This equals their Jaccard similarity when the shingles are in
the same order, and is lower otherwise. Clusters are the connected components of similar pairs.

Buckets are never truncated, collected into a single task or expanded into all pairs:

1. Exact duplicates are linked by digest, and only one representative is processed further.
2. Each bucket member is aligned with the bucket's pivot, which resolves most buckets.
3. An oversized bucket that still spans several clusters, e.g. due to a common passage, is split
   by its members' rarest shingles. This prefix filtering loses no similar pairs: see Xiao et al.,
   "Efficient similarity joins for near duplicate detection" (2008).
4. More pivots are selected until no bucket has a candidate pair from different clusters.

Bucket rows contain ``key``, ``doc_id``, the document's ``size`` in shingles, and its ``reach``:
the maximum size of a document it can still match in that bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.alignment import TOLERANCE, are_similar
from reelmart.llm.classes import EDGES_SCHEMA, find_connected_components, with_class_id
from reelmart.llm.key_filter import KeyFilter
from reelmart.llm.order_minhash import OrderMinHash
from reelmart.llm.text import iter_chunks, hash_words, select_id_and_text, unpack_words
from reelmart.operators.skew import join_by_salt_bucket, with_group_aggregates
from reelmart.runtime.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
PIVOT_GROWTH = 16
MAX_PIVOTS_PER_PASS = 256

_MEMBER_COLUMNS = ("key", "doc_id", "size", "reach", "class_id")

Batches = Iterable[pa.RecordBatch]


def _compute_sketches(texts: DataFrame, hasher: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            sizes, keys = hasher.sketch(hash_words(texts))
            digests = [xxhash.xxh3_128_digest(text.encode()) for text in texts]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": digests,
                    "size": sizes,
                    "keys": [*keys],
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, size long, keys array<long>"
    )


def _find_candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the LSH buckets that contain more than one distinct text."""
    first = F.min(F.struct("doc_id", "size", "keys")).alias("first")
    deduplicated = (
        sketches.filter("size > 0").groupBy("digest").agg(first).select("first.*")
    )
    exploded = deduplicated.select(F.explode("keys").alias("key"), "doc_id", "size")
    collisions = with_group_aggregates(
        exploded, "key", "doc_id", "members > 1", members=F.count("*")
    )
    max_match_size = F.floor(F.col("size") / threshold + TOLERANCE).alias("reach")
    return collisions.select(
        "key", "doc_id", "size", max_match_size, F.col("doc_id").alias("class_id")
    )


def _links(
    pairs: DataFrame, words: DataFrame, threshold: float, hasher: OrderMinHash
) -> DataFrame:
    """Verify ``doc_id`` and ``pivot`` pairs by alignment and return the similar ones as edges."""

    def to_shingles(packed: pa.Scalar) -> np.ndarray:
        return hasher.shingles(unpack_words(packed.as_py()))

    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_pairs = zip(
                map(to_shingles, batch["words"]), map(to_shingles, batch["pivot_words"])
            )
            is_similar = pa.array(
                [are_similar(a, b, threshold) for a, b in shingle_pairs], pa.bool_()
            )
            edges = pa.record_batch(
                {"doc_id": batch["doc_id"], "class_id": batch["pivot"]}
            )
            yield edges.filter(is_similar)

    pairs = join_by_salt_bucket(
        pairs, words.toDF("pivot", "pivot_words"), "pivot", "doc_id"
    )
    return pairs.join(words, "doc_id").mapInArrow(verify_pairs, EDGES_SCHEMA)


def _bucket_by_rare_shingles(
    words: DataFrame, threshold: float, hasher: OrderMinHash
) -> DataFrame:
    """Bucket each text by its rarest shingles, at least one of which any similar text must share.

    Two texts can match only on their rarest shared shingle and the more frequent ones. That count
    (``rest``) bounds ``reach``. Shingles that occur in exactly the same texts, such as adjacent
    shingles in a passage, are merged into one bucket.
    """

    def extract_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            word_hashes = map(unpack_words, chunk["text"].to_pylist())
            keys = [
                hasher.labelled_shingles(hashes).view(np.int64)
                for hashes in word_hashes
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "keys": keys})

    doc_shingles = words.toDF("doc_id", "text").mapInArrow(
        extract_shingles, "doc_id long, keys array<long>"
    )
    with_size = doc_shingles.withColumn("size", F.size("keys").cast("long"))
    exploded = with_size.select(F.explode("keys").alias("shingle"), "doc_id", "size")
    shingle_aggs = {
        "texts": F.count("*"),
        "key": F.bit_xor(F.xxhash64("doc_id", "size")),
    }
    shared = with_group_aggregates(
        exploded, "shingle", "doc_id", "texts > 1", **shingle_aggs
    )
    shared = shared.groupBy("doc_id", "size", "texts", "key").count()
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("texts"), "key"
    )
    ranked = shared.withColumn("rest", F.sum("count").over(frequency_window))
    max_overlap = F.col("rest") + TOLERANCE
    size = F.col("size")
    max_match_size = F.floor(max_overlap * (1 + 1 / threshold) - size).alias("reach")
    return ranked.filter(max_overlap >= size * threshold).select(
        "key", "doc_id", "size", max_match_size
    )


def _split_oversized_buckets(
    buckets: DataFrame, words: DataFrame, threshold: float, hasher: OrderMinHash
) -> DataFrame:
    """Split buckets whose ``members`` count exceeds the number of pivots in the next pass."""
    counted = materialize(buckets, "buckets")
    is_oversized = F.col("members") > PIVOT_GROWTH
    oversized_members = words.join(counted.filter(is_oversized), "doc_id", "left_semi")
    split_buckets = materialize(
        _bucket_by_rare_shingles(oversized_members, threshold, hasher), "buckets"
    )
    return split_buckets.union(
        counted.filter(~is_oversized).select(split_buckets.columns)
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "digest")
    digest_aggs = {"class_id": F.min("doc_id"), "last": F.max("doc_id")}
    duplicates = with_group_aggregates(
        digests, "digest", "doc_id", "class_id < last", **digest_aggs
    )
    return duplicates.filter("doc_id <> class_id").select("doc_id", "class_id")


def _get_packed_words(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return packed word hashes for ``doc_ids`` without shuffling the other texts."""
    id_filter = KeyFilter(doc_ids)

    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        prefiltered = (
            batch.take(id_filter.passes(batch["doc_id"].to_numpy()))
            for batch in batches
        )
        for chunk in iter_chunks(prefiltered):
            words = hash_words(chunk["text"].to_pylist()).packed(range(len(chunk)))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "words": words})

    packed = texts.mapInArrow(pack, "doc_id long, words binary")
    return packed.join(doc_ids.distinct(), "doc_id", "left_semi").distinct()


def _filter_unresolved(buckets: DataFrame) -> DataFrame:
    """Keep rows that could match another cluster, and add their bucket's ``members`` count."""
    size = F.col("size")
    max_match_size = F.col("reach")
    bucket_aggs = {
        "leader": F.max(F.struct("reach", "class_id")),
        "least_size": F.min(size),
        "is_mixed": F.min("class_id") < F.max("class_id"),
    }
    multi_cluster = with_group_aggregates(
        buckets, "key", "doc_id", "is_mixed", **bucket_aggs
    )
    candidates = multi_cluster.filter("reach >= least_size AND size <= leader.reach")
    flagged = candidates.selectExpr(
        *_MEMBER_COLUMNS, "class_id <> leader.class_id AS is_rival"
    )
    candidate_aggs = {
        "members": F.count("*"),
        "rival_size": F.min(F.when(F.col("is_rival"), size)),
        "rival_reach": F.max(F.when(F.col("is_rival"), max_match_size)),
    }
    unresolved = with_group_aggregates(
        flagged, "key", "doc_id", "rival_size IS NOT NULL", **candidate_aggs
    )
    can_match_other_cluster = (max_match_size >= F.col("rival_size")) & (
        size <= F.col("rival_reach")
    )
    return unresolved.filter(F.col("is_rival") | can_match_other_cluster).select(
        *_MEMBER_COLUMNS, "members"
    )


def _select_pivots(buckets: DataFrame, num_pivots: int) -> DataFrame:
    """Select each bucket's top ``num_pivots`` rows by ``reach - size``, round-robin by cluster.

    Spark also applies both rank limits before their shuffles.
    """
    sort_order = F.desc(F.col("reach") - F.col("size")), "doc_id", "size"
    cluster_window = Window.partitionBy("key", "class_id").orderBy(*sort_order)
    bucket_window = Window.partitionBy("key").orderBy("turn", *sort_order)
    top_per_cluster = buckets.withColumn(
        "turn", F.row_number().over(cluster_window)
    ).filter(f"turn <= {num_pivots}")
    pivots = top_per_cluster.withColumn(
        "place", F.row_number().over(bucket_window)
    ).filter(f"place <= {num_pivots}")
    return pivots.select(*_MEMBER_COLUMNS)


def _generate_candidate_pairs(buckets: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return distinct pairs of pivots and size-compatible bucket members from other clusters."""
    pivots = pivots.toDF("key", "pivot", "pivot_size", "pivot_reach", "pivot_class")
    joined = join_by_salt_bucket(buckets, pivots, "key", "doc_id")
    joined = joined.filter(
        "class_id <> pivot_class AND size <= pivot_reach AND pivot_size <= reach"
    )
    pair_key = F.least("doc_id", "pivot").alias("low"), F.greatest(
        "doc_id", "pivot"
    ).alias("high")
    pairs = joined.groupBy(*pair_key).agg(F.min("pivot").alias("pivot"))
    return pairs.selectExpr("if(pivot = low, high, low) AS doc_id", "pivot")


def _find_duplicate_clusters(
    docs: DataFrame, threshold: float, hasher: OrderMinHash
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, hasher), "sketches")
    clusters = find_connected_components(
        materialize(_find_exact_duplicates(sketches), "copies")
    )
    buckets = materialize(_find_candidate_buckets(sketches, threshold), "buckets")
    words = materialize(_get_packed_words(texts, buckets.select("doc_id")), "words")

    num_pivots = 1
    while num_members := buckets.count():
        pivots = materialize(_select_pivots(buckets, num_pivots), "pivots")
        edges = materialize(
            _links(
                _generate_candidate_pairs(buckets, pivots), words, threshold, hasher
            ),
            "links",
        )
        if edges.count():
            clusters = find_connected_components(clusters.union(edges))
        if pivots.count() == num_members:
            break
        non_pivots = buckets.join(pivots, ["key", "doc_id", "size"], "left_anti")
        buckets = _filter_unresolved(with_class_id(non_pivots, clusters))
        if num_pivots == 1:
            split_buckets = _split_oversized_buckets(buckets, words, threshold, hasher)
            buckets = _filter_unresolved(with_class_id(split_buckets, clusters))
        buckets = materialize(buckets, "buckets")
        num_pivots = min(num_pivots * PIVOT_GROWTH, MAX_PIVOTS_PER_PASS)
    return clusters


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the cluster's minimum id) and ``is_duplicate``.

    Case, whitespace and punctuation are ignored. Texts without words match only identical texts,
    and null is treated as empty. Rows that share an id count as one document, which can match on
    any of its texts. Rows with a null id cannot be identified and are omitted.
    """
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    clustered = with_class_id(
        doc_ids, _find_duplicate_clusters(docs, threshold, hasher)
    )
    return clustered.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep the first row of each cluster, ordered by id and then by text.

    Remaining ties are broken by a hash of the row, so the result is deterministic. Rows with a
    null id belong to no cluster and are all kept. Only rows with repeated ids are ranked; the
    other texts are shuffled only if the set of ids to drop is too large for Spark to broadcast.
    """
    duplicate_ids = _find_duplicate_clusters(docs, threshold, hasher).select("doc_id")
    keyed_rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    repeated_ids = (
        keyed_rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    repeated_ids = materialize(
        repeated_ids.join(duplicate_ids, "doc_id", "left_anti"), "repeated-ids"
    )
    unique_rows = keyed_rows.join(
        duplicate_ids.union(repeated_ids), "doc_id", "left_anti"
    )
    sort_order = "row.text", F.xxhash64(F.to_json("row"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_order))
    first_rows = (
        keyed_rows.join(repeated_ids, "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return (
        unique_rows.select("row.*")
        .union(first_rows.select("row.*"))
        .union(docs.filter("doc_id IS NULL"))
    )
