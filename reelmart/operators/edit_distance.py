"""An exact nearest-match join within edit distance 2, without comparing all pairs.

Each reference text is split into segments. Two edits affect at most two segments, so a match
agrees on all the others. Masking each pair of segments yields blocking keys, at least one of which
both texts must share (the pigeonhole filter of Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).

Similar texts produce large buckets. In those, the masked substring is indexed by its variants
with up to two deletions (Bocek, Hunt and Stiller, "FastSS", 2007). Texts that differ only at the
deleted positions are equally near, so only the one with the smallest name is kept. In both cases
a lookup compares a bounded number of candidates, and no match is missed.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 6
LARGE_BUCKET_THRESHOLD = 32


def find_nearest_matches(
    queries: DataFrame,
    reference: DataFrame,
    crowded_above: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``name``, ``match`` and ``distance`` for each query with a match within two edits.

    Both inputs have a ``name`` and the ``text`` to compare. The match is the name of the nearest
    reference text, with ties broken by smallest name. ``reference`` is scanned twice.
    """
    reference_buckets = _build_blocking_keys(reference, growths=[0])
    large_buckets = (
        reference_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > crowded_above)
    )
    large_buckets = materialize(
        large_buckets.select("bucket", F.lit(True).alias("crowded")), "crowded"
    )

    dedup_key = F.when(F.isnull("crowded"), F.col("text"))
    candidates = (
        _split_large_buckets(reference_buckets, large_buckets)
        .groupBy("bucket", "rest", "deleted_1", "deleted_2", dedup_key)
        .agg(F.min(F.struct("name", "text")).alias("known"))
        .select("bucket", "rest", "known")
    )
    query_buckets = _split_large_buckets(
        _build_blocking_keys(queries, growths=[-1, 0, 1]), large_buckets
    )
    distance = F.levenshtein("text", "known.text", MAX_EDITS).alias("distance")
    return (
        query_buckets.join(candidates, ["bucket", "rest"])
        .select("name", distance, F.col("known.name").alias("match"))
        .filter("distance >= 0")
        .groupBy("name")
        .agg(F.min(F.struct("distance", "match")).alias("nearest"))
        .select("name", "nearest.match", "nearest.distance")
    )


def _build_blocking_keys(texts: DataFrame, growths: Sequence[int]) -> DataFrame:
    """Emit a hash of the unmasked text (``bucket``) and the masked text (``rest``) for each mask.

    A mask covers two segments. ``growths`` lists the allowed length differences between a masked
    segment and the same segment of the reference text.
    """
    masks = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'growth_i', {growth_i}, 'growth_j', {growth_j})"
        for i, j in combinations(range(SEGMENTS), 2)
        for growth_i, growth_j in product(growths, repeat=2)
    )

    def build_offset_sql(segment: str) -> str:
        return f"int(known_length * ({segment}) div {SEGMENTS})"

    return (
        texts.selectExpr(
            "name", "text", "length(text) AS length", f"inline(array({masks}))"
        )
        .withColumn("known_length", F.expr("length - growth_i - growth_j"))
        .selectExpr(
            "*",
            f"{build_offset_sql('i')} AS start_i",
            f"{build_offset_sql('i + 1')} + growth_i AS end_i",
            f"{build_offset_sql('j')} + growth_i AS start_j",
            f"{build_offset_sql('j + 1')} + growth_i + growth_j AS end_j",
        )
        .filter("known_length >= 0 AND start_i <= end_i AND start_j <= end_j")
        .selectExpr(
            "name",
            "text",
            """xxhash64(known_length, i, j, substr(text, 1, start_i),
                substr(text, end_i + 1, start_j - end_i), substr(text, end_j + 1)) AS bucket""",
            """concat(substr(text, start_i + 1, end_i - start_i),
                substr(text, start_j + 1, end_j - start_j)) AS rest""",
        )
    )


def _split_large_buckets(buckets: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Expand ``rest`` to all variants with up to two deletions in large buckets; else blank it.

    ``deleted_1`` and ``deleted_2`` are the deleted positions, highest first, or 0 for no deletion.
    """
    df = buckets.join(large_buckets, "bucket", "left")
    df = df.withColumn("rest", F.when(F.col("crowded"), F.col("rest")).otherwise(""))
    for pos_col, max_pos in (
        ("deleted_1", "length(rest)"),
        ("deleted_2", "greatest(deleted_1 - 1, 0)"),
    ):
        df = df.withColumn(pos_col, F.explode(F.expr(f"sequence(0, {max_pos})")))
        deletion_expr = (
            f"concat(substr(rest, 1, {pos_col} - 1), substr(rest, {pos_col} + 1))"
        )
        df = df.withColumn("rest", F.expr(deletion_expr))
    return df
