"""Detect benchmark contamination in training documents, including edited or reworded items.

At each word position in an item, the seed is the shortest n-gram unlikely to occur by chance.
Passages are joined to items on these seeds, then scored by word-level Smith-Waterman alignment.
Rarity is estimated from the corpus frequencies of a seed's words, because every leaked copy would
inflate the frequency of the n-gram itself.

Only documents with a seed hit are materialized and shuffled, and the benchmark may be of any size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.alignment import MATCH, smith_waterman
from reelmart.llm.key_filter import KeyFilter
from reelmart.llm.text import (
    WORD_BYTES,
    iter_chunks,
    hash_words,
    select_id_and_text,
    unpack_words,
    sanitize_text,
    hash_ngrams,
)
from reelmart.llm.word_counts import count_ngrams, find_ngrams
from reelmart.operators.skew import join_by_salt_bucket
from reelmart.runtime.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_HITS_SCHEMA = (
    "doc_id long, text_key long, words binary, places array<long>, seeds array<long>"
)
_MATCHES_SCHEMA = "doc_id long, text_key long, item_id long, item_size long, score long, start long, end long"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    The alignment score must be at least that of exactly matching a ``share`` fraction of the item's
    words. That word count is clamped between ``least_words`` and ``enough_words``, and capped at
    the item's length. ``seed_sizes`` lists the n-gram sizes in ascending order. An n-gram is rare
    if its probability under a unigram model is at most ``rare_chance``. An n-gram of the largest
    size, or one that spans a whole item, qualifies as a seed regardless of rarity.
    """

    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    seed_sizes: tuple[int, ...] = (3, 4, 5, 6)
    rare_chance: float = 1e-7

    def least_score(self, item_size: Column) -> Column:
        required_words = F.greatest(F.lit(self.least_words), item_size * self.share)
        return F.ceil(
            MATCH * F.least(required_words, item_size, F.lit(self.enough_words))
        )


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each ``item`` with its packed ``words`` and n-gram hashes by position (``grams``)."""
    ngram_columns = {size: f"of_{size}" for size in (1, *rule.seed_sizes)}

    def tokenize_items(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            packed = hash_words(chunk["text"].to_pylist()).packed(range(len(chunk)))
            item_words = [*map(unpack_words, packed.to_pylist())]
            columns = {"item_id": chunk["item_id"], "words": packed}
            for size, name in ngram_columns.items():
                columns[name] = [
                    hash_ngrams(words, size).view(np.int64) for words in item_words
                ]
            yield pa.record_batch(columns)

    texts = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitize_text()
    )
    ngram_schema = ", ".join(f"{name} array<long>" for name in ngram_columns.values())
    items = texts.mapInArrow(
        tokenize_items, f"item_id long, words binary, {ngram_schema}"
    )
    item_key = F.xxhash64("item_id", "words")
    ngrams = F.arrays_zip(*ngram_columns.values())
    items = items.select(
        item_key.alias("item"), "item_id", "words", ngrams.alias("grams")
    )
    return items.dropDuplicates(["item"])


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each rare ``seed`` with its ``item``, offset (``item_place``) and ``item_size``."""
    words = items.selectExpr(
        "item",
        "bigint(size(grams)) AS item_size",
        "posexplode(grams) AS (item_place, gram)",
    ).withColumn("key", F.col("gram.of_1"))
    word_counts = materialize(
        count_ngrams(texts, words.select("key"), sizes=[1]), "word-counts"
    )
    total_words = (
        word_counts.filter("key IS NULL").agg(F.zeroifnull(F.sum("count"))).first()[0]
    )
    log_prob = F.log((F.zeroifnull("count") + 1) / (total_words + 1))

    def get_seed_candidate(size: int) -> Column:
        ngram_window = (
            Window.partitionBy("item").orderBy("item_place").rowsBetween(0, size - 1)
        )
        is_rare = F.sum(log_prob).over(ngram_window) <= math.log(rule.rare_chance)
        is_longest = (F.col("item_size") == size) | (size == rule.seed_sizes[-1])
        return F.when(is_rare | is_longest, F.col(f"gram.of_{size}"))

    seed = F.coalesce(*map(get_seed_candidate, rule.seed_sizes)).alias("seed")
    words_with_counts = join_by_salt_bucket(words, word_counts, "key", "item", "left")
    return words_with_counts.select(seed, "item", "item_place", "item_size").dropna()


def _find_candidate_documents(
    texts: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return documents that may contain seeds, with their words, seed hits and hit positions."""
    seed_filter = KeyFilter(seeds.select("seed"))

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = hash_words(chunk["text"].to_pylist())
            rows, positions, keys = find_ngrams(words, seed_filter, rule.seed_sizes)
            hit_rows, starts = np.unique(rows, return_index=True)
            offsets = np.append(starts, len(rows))
            columns = {
                name: chunk[name].take(hit_rows) for name in ("doc_id", "text_key")
            }
            columns["words"] = words.packed(hit_rows)
            columns["places"] = pa.ListArray.from_arrays(
                offsets, positions - words.bounds[rows]
            )
            columns["seeds"] = pa.ListArray.from_arrays(offsets, keys)
            yield pa.record_batch(columns)

    hits = texts.withColumn("text_key", F.xxhash64("doc_id", "text")).mapInArrow(
        scan_partition, _HITS_SCHEMA
    )
    return hits.dropDuplicates(["text_key"])


def _extract_candidate_passages(
    candidates: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Extract the passage around each cluster of seed hits, padded by half an item on each side."""
    hits = candidates.select("text_key", F.inline(F.arrays_zip("places", "seeds")))
    hits = join_by_salt_bucket(
        hits.toDF("text_key", "place", "seed"), seeds, "seed", "text_key"
    )
    hits = hits.withColumn("diagonal", F.col("place") - F.col("item_place"))
    clusters = hits.groupBy(
        "text_key", "item", "item_size", F.expr("diagonal div item_size")
    ).agg(
        F.expr("greatest(0, min(diagonal) - item_size div 2)").alias("first"),
        F.expr("max(diagonal) + item_size + item_size div 2").alias("last"),
    )
    item_words = items.selectExpr("item", "item_id", "words AS item_words")
    clusters = join_by_salt_bucket(clusters, item_words, "item", "text_key")
    passage = f"substring(words, int(first * {WORD_BYTES} + 1), int((last - first) * {WORD_BYTES}))"
    return clusters.join(
        candidates.select("doc_id", "text_key", "words"), "text_key"
    ).selectExpr(
        "doc_id",
        "text_key",
        "item_id",
        "item_size",
        "item_words",
        "first",
        f"{passage} AS passage",
    )


def _align_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alignments = []
        columns = (
            batch[name].to_pylist()
            for name in ("item_words", "passage", "first", "least")
        )
        for row, (item, passage, offset, min_score) in enumerate(zip(*columns)):
            item = unpack_words(item)
            passage = unpack_words(passage)
            if MATCH * np.isin(item, passage).sum() >= min_score:
                score, start, end = smith_waterman(item, passage)
                alignments += (
                    [(row, score, offset + start, offset + end)]
                    if score >= min_score
                    else []
                )
        rows, *alignment_columns = np.array(alignments, np.int64).reshape(-1, 4).T
        matches = batch.select(["doc_id", "text_key", "item_id", "item_size"]).take(
            rows
        )
        names = [*matches.column_names, "score", "start", "end"]
        yield pa.record_batch([*matches.columns, *alignment_columns], names=names)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = select_id_and_text(docs)
    items = materialize(_prepare_benchmark_items(benchmark, rule), "items")
    seeds = materialize(_select_rare_seeds(items, texts, rule), "seeds")
    candidates = materialize(_find_candidate_documents(texts, seeds, rule), "seeded")
    passages = _extract_candidate_passages(candidates, seeds, items)
    passages = passages.withColumn("least", rule.least_score(F.col("item_size")))
    return materialize(passages.mapInArrow(_align_passages, _MATCHES_SCHEMA), "leaks")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the highest-scoring passage for each matching ``doc_id`` and ``item_id`` pair.

    Each row has the alignment ``score``, its ``similarity`` (1 for a complete, exact copy), and the
    passage's word offsets, ``start`` and ``end`` (exclusive). Ties go to the earliest passage. Case
    and punctuation are ignored. Items that are null or shorter than a seed never match. Rows that
    share an id, including null, are treated as one document or item.
    """
    similarity = (F.col("score") / (MATCH * F.col("item_size"))).alias("similarity")
    sort_key = F.struct(
        (-F.col("score")).alias("loss"), "score", similarity, "start", "end"
    )
    pairs = _find_matches(docs, benchmark, rule).groupBy("doc_id", "item_id")
    return (
        pairs.agg(F.min(sort_key).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .drop("loss")
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each ``doc_id`` with its ``contaminated`` flag, ``n_items`` and most similar item."""
    matches = find_contamination(docs, benchmark, rule)
    combined = (
        select_id_and_text(docs)
        .select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
    )
    similarity = F.col("similarity")
    best_match = F.min(F.when(similarity.isNotNull(), F.struct(-similarity, "item_id")))
    return combined.groupBy("doc_id").agg(
        (F.count("score") > 0).alias("contaminated"),
        F.count("score").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.zeroifnull(F.max(similarity)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows, checking each row's own text even if its id is null or duplicated."""
    contaminated_keys = (
        _find_matches(docs, benchmark, rule).select("text_key").distinct()
    )
    text_key = F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias(
        "text_key"
    )
    keyed_docs = docs.select(text_key, F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "text_key", "left_anti").select("row.*")
