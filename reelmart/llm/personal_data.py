"""PII detection using rule-based seeds and bootstrapped patterns.

Emails, IP addresses, card numbers and phone numbers that pass strict rules are the seeds. Their
context words and token shapes are the patterns. Patterns and instances are scored iteratively, as
in Agichtein and Gravano, "Snowball: extracting relations from large plain-text collections" (2000):
"call me on" is learned from international numbers and matches local ones, whose shape then matches
more of them elsewhere. A final pass searches all texts for the trusted contexts and proposes
adjacent tokens that don't look like identifiers, such as spelled-out addresses.

The graph has one edge per distinct (pattern, instance) pair, so duplicate documents add no weight.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.key_filter import KeyFilter
from reelmart.llm.mentions import (
    KINDS,
    TRIGGER,
    find_mentions,
    find_non_mention_tokens,
    get_token_shape,
)
from reelmart.llm.text import (
    iter_chunks,
    hash_words,
    select_id_and_text,
    sanitize_text,
    hash_ngrams,
)
from reelmart.llm.word_counts import count_ngrams, find_ngrams
from reelmart.operators.skew import join_by_salt_bucket, with_group_aggregates
from reelmart.runtime.scratch import materialize

CONTEXT_WORDS = (1, 2, 3)
CONTEXT_CHARS = 80
# Cap pattern confidence so that no single pattern makes an instance certain.
_MAX_CONFIDENCE = 0.999

_CONTEXT_TYPE = pa.struct([("is_before", pa.bool_()), ("key", pa.int64())])
_MENTION_COLUMNS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "instance": pa.string(),
    "shape": pa.string(),
    "contexts": pa.list_(_CONTEXT_TYPE),
}
_MENTIONS_SCHEMA = """text_key long, start long, end long, kind string, instance string, shape string,
    contexts array<struct<is_before boolean, key long>>"""
_NEIGHBOUR_COLUMNS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "is_word": pa.bool_(),
    "plain_key": pa.int64(),
    "is_before": pa.bool_(),
    "key": pa.int64(),
}
_NEIGHBOURS_SCHEMA = """text_key long, start long, end long, is_word boolean, plain_key long,
    is_before boolean, key long"""
_PLAIN_WORD = regex.compile(r"[\p{L}\p{M}]++(?:[-./:][\p{L}\p{M}]++)*+")
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, is_seed boolean, confidence double>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and weights for pattern bootstrapping.

    A pattern's confidence for a kind is the weight of its instances of that kind divided by (total
    instance weight + 1). Unlabelled instances contribute only ``unknown_weight``, as they may be
    undiscovered positives. Patterns and instances must reach ``least_confidence``, and a pattern
    needs a support of ``least_instances``. A context n-gram qualifies as a pattern only if at least
    ``least_specificity`` of its occurrences in the corpus are adjacent to an identifier.
    """

    iterations: int = 4
    least_confidence: float = 0.7
    least_instances: int = 3
    least_specificity: float = 0.2
    unknown_weight: float = 0.25


def _hash_contexts(context_texts: list[str]) -> list[list[tuple[bool, int]]]:
    """Hash the n-grams adjacent to each mention, given alternating left and right context texts."""
    words = hash_words(context_texts)
    contexts = [[] for _ in context_texts[::2]]
    bounds = words.bounds.tolist()
    for size in CONTEXT_WORDS:
        keys = hash_ngrams(words.hashes, size).view(np.int64).tolist()
        for mention_contexts, start, middle, end in zip(
            contexts, bounds[::2], bounds[1::2], bounds[2::2]
        ):
            mention_contexts += (
                [(True, keys[middle - size])] if middle - start >= size else []
            )
            mention_contexts += [(False, keys[middle])] if end - middle >= size else []
    return contexts


def _extract_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_indices, mentions, context_texts = [], [], []
        for row_index, text in enumerate(chunk["text"].to_pylist()):
            for start, end, kind, is_rejected in find_mentions(text):
                value = text[start:end]
                row_indices.append(row_index)
                mentions.append(
                    (
                        start,
                        end,
                        kind,
                        value,
                        None if is_rejected else get_token_shape(value),
                    )
                )
                context_texts.append(text[max(start - CONTEXT_CHARS, 0) : start])
                context_texts.append(text[end : end + CONTEXT_CHARS])
        if row_indices:
            values = map(
                pa.array,
                [*zip(*mentions), _hash_contexts(context_texts)],
                _MENTION_COLUMNS.values(),
            )
            columns = [chunk["text_key"].take(row_indices), *values]
            yield pa.record_batch(columns, names=["text_key", *_MENTION_COLUMNS])


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return distinct (``pattern``, ``instance``) edges for patterns eligible to become trusted.

    ``key`` is the n-gram hash for context patterns and null for shape patterns.
    """

    def filter_by_support(edges: DataFrame, **extra_aggregates: Column) -> DataFrame:
        having = f"instances >= {settings.least_instances}"
        aggregates = {"instances": F.count("*"), **extra_aggregates}
        return with_group_aggregates(edges, "pattern", "instance", having, **aggregates)

    context_edges = mentions.select("instance", "rows", F.inline("contexts"))
    context_edges = context_edges.groupBy(
        F.xxhash64("is_before", "key").alias("pattern"), "key", "instance"
    )
    context_edges = filter_by_support(
        context_edges.agg(F.sum("rows").alias("rows")), uses=F.sum("rows")
    )
    context_edges = materialize(context_edges, "contexts")
    ngram_counts = count_ngrams(texts, context_edges.select("key"), CONTEXT_WORDS)
    specific_edges = join_by_salt_bucket(
        context_edges, ngram_counts, "key", "instance"
    ).filter(F.col("uses") >= F.col("count") * settings.least_specificity)
    shape_edges = mentions.dropna(subset="shape").selectExpr(
        "xxhash64(shape) AS pattern", "instance"
    )
    shape_edges = filter_by_support(shape_edges.distinct())
    return specific_edges.select("pattern", "instance", "key").unionByName(
        shape_edges.select("pattern", "instance"), allowMissingColumns=True
    )


def _score_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the trusted patterns for each ``kind``, with their ``confidence``."""
    labelled_edges = join_by_salt_bucket(
        edges, known_instances, "instance", "pattern", "left"
    )
    kind_stats = labelled_edges.groupBy("pattern", "key", "kind").agg(
        F.count("*").alias("instances"),
        F.sum(F.coalesce("confidence", F.lit(settings.unknown_weight))).alias("weight"),
    )
    confidence = F.col("weight") / (
        F.sum("weight").over(Window.partitionBy("pattern")) + 1
    )
    scored = kind_stats.withColumn("confidence", F.round(confidence, 9)).filter(
        "kind IS NOT NULL"
    )
    is_trusted = F.col("confidence") >= settings.least_confidence
    return scored.filter(is_trusted & (F.col("instances") >= settings.least_instances))


def _classify_instances(edges: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Assign the most likely kind to each instance that matches a trusted pattern."""
    patterns = trusted_patterns.select("pattern", "kind", "confidence")
    log_error_prob = F.sum(F.log(1 - F.least("confidence", F.lit(_MAX_CONFIDENCE))))
    kind_scores = join_by_salt_bucket(edges, patterns, "pattern", "instance").groupBy(
        "instance", "kind"
    )
    kind_scores = kind_scores.agg(
        F.round(1 - F.exp(log_error_prob), 9).alias("confidence")
    )
    best_kinds = kind_scores.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best_kinds.select("instance", "best.kind", "best.confidence")


def _discover_instances(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return new instances that match trusted patterns, each with its most likely kind."""
    classified = _classify_instances(
        edges, _score_patterns(edges, known_instances, settings)
    )
    return classified.join(known_instances, "instance", "left_anti")


def _find_neighbours(text: str, context_filter: KeyFilter) -> Iterator[tuple]:
    """Yield ``_NEIGHBOUR_COLUMNS`` for each non-mention token adjacent to a matching context.

    Plain words and numbers get a ``plain_key``, used to count their occurrences in the corpus.
    """
    tokens = [*find_non_mention_tokens(text)]
    boundaries = [0, *(offset for token in tokens for offset in token), len(text)]
    words = hash_words([text[start:end] for start, end in pairwise(boundaries)])
    word_starts = words.bounds[1:-1:2]
    word_ends = words.bounds[2::2]
    keys = {
        size: hash_ngrams(words.hashes, size).view(np.int64) for size in CONTEXT_WORDS
    }
    for size in CONTEXT_WORDS:
        matched_positions = context_filter.passes(keys[size])
        for is_before, positions in (True, word_starts - size), (False, word_ends):
            for index in np.flatnonzero(np.isin(positions, matched_positions)):
                (start, end), word_count = (
                    tokens[index],
                    word_ends[index] - word_starts[index],
                )
                is_word = bool(_PLAIN_WORD.fullmatch(text, start, end))
                is_plain = (
                    is_word or text[start:end].isdecimal()
                ) and word_count in keys
                plain_key = keys[word_count][word_starts[index]] if is_plain else None
                yield start, end, is_word, plain_key, is_before, keys[size][
                    positions[index]
                ]


def _build_neighbour_edges(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Build edges from each context ``pattern`` to its adjacent token spans (``instance``)."""
    context_filter = KeyFilter(contexts.select("key"))

    def extract_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            strings = chunk["text"].to_pylist()
            hits = np.unique(
                find_ngrams(hash_words(strings), context_filter, CONTEXT_WORDS)[0]
            ).tolist()
            if records := [
                (row, *token)
                for row in hits
                for token in _find_neighbours(strings[row], context_filter)
            ]:
                row_indices, *fields = zip(*records)
                values = map(pa.array, fields, _NEIGHBOUR_COLUMNS.values())
                columns = [chunk["text_key"].take([*row_indices]), *values]
                yield pa.record_batch(columns, names=["text_key", *_NEIGHBOUR_COLUMNS])

    neighbours = texts.mapInArrow(extract_neighbours, _NEIGHBOURS_SCHEMA)
    neighbours = neighbours.groupBy(neighbours.columns).agg(F.count("*").alias("rows"))
    token_span = F.struct("text_key", "start", "end", "is_word", "plain_key", "rows")
    return neighbours.select(
        F.xxhash64("is_before", "key").alias("pattern"), token_span.alias("instance")
    )


def _find_context_spans(
    texts: DataFrame, contexts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the spans of non-mention tokens adjacent to trusted contexts.

    To avoid false positives like "call me on Monday", a word never gets a numeric kind, and a plain
    word or number must be next to the contexts in at least ``least_specificity`` of its occurrences.
    """
    candidates = _classify_instances(
        materialize(_build_neighbour_edges(texts, contexts), "neighbours"), contexts
    )
    candidates = candidates.select("instance.*", "kind", "confidence").filter(
        "kind = 'email' OR NOT is_word"
    )
    candidates = materialize(
        candidates.withColumnRenamed("plain_key", "key"), "proposals"
    )
    match_counts = candidates.groupBy("key").agg(F.sum("rows").alias("uses"))
    key_stats = match_counts.join(
        count_ngrams(texts, match_counts.select("key"), CONTEXT_WORDS), "key"
    )
    is_specific = F.col("uses") >= F.col("count") * settings.least_specificity
    candidates_with_stats = join_by_salt_bucket(
        candidates, key_stats, "key", "text_key", "left"
    )
    accepted_spans = candidates_with_stats.filter(F.isnull("key") | is_specific)
    return accepted_spans.select("text_key", "start", "end", "kind", "confidence")


def _find_spans(texts: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Collect ``spans`` for each ``text_key`` that has any; no group exceeds one document."""
    extracted = texts.filter(F.col("text").rlike(TRIGGER)).mapInArrow(
        _extract_mentions, _MENTIONS_SCHEMA
    )
    extracted = extracted.withColumn("instance", F.xxhash64(F.lower("instance")))
    mentions = materialize(
        extracted.groupBy(extracted.columns).agg(F.count("*").alias("rows")), "mentions"
    )
    edges = materialize(_build_pattern_graph(mentions, texts, settings), "patterns")

    seed_confidence = F.lit(1.0).alias("confidence")
    seeds = mentions.filter("kind IS NOT NULL").select("*", seed_confidence)
    known_instances = seeds.groupBy("instance").agg(
        F.min("kind").alias("kind"), seed_confidence
    )
    for _ in range(settings.iterations):
        new_instances = materialize(
            _discover_instances(edges, known_instances, settings), "instances"
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.union(new_instances)

    unlabelled_mentions = mentions.filter("kind IS NULL").select(
        "text_key", "start", "end", "instance"
    )
    learned_spans = join_by_salt_bucket(
        unlabelled_mentions, known_instances, "instance", "text_key"
    )
    contexts = materialize(
        _score_patterns(edges.dropna(subset="key"), known_instances, settings),
        "trusted",
    )
    if not contexts.isEmpty():
        learned_spans = learned_spans.drop("instance").unionByName(
            _find_context_spans(texts, contexts, settings)
        )
    spans = seeds.withColumn("is_seed", F.lit(True)).unionByName(
        learned_spans.withColumn("is_seed", F.lit(False)), allowMissingColumns=True
    )
    span = F.struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    sortable_span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
    sorted_spans = F.sort_array(F.collect_list(sortable_span))["span"]
    return spans.groupBy("text_key").agg(sorted_spans.alias("spans"))


def _with_spans(
    docs: DataFrame, passthrough_col: Column, settings: BootstrapSettings
) -> DataFrame:
    text_key = F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias(
        "text_key"
    )
    spans = materialize(
        _find_spans(select_id_and_text(docs).select(text_key, "text"), settings),
        "spans",
    )
    rows = docs.select(text_key, passthrough_col).join(spans, "text_key", "left")
    return rows.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    ).drop("text_key")


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind and then by start offset.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_seed`` and a
    ``confidence``. Seeds of different kinds may overlap; learned spans never overlap another span.
    Null or empty text has no spans. Rows with null or duplicate ids get the spans of their own text.
    """
    return _with_spans(docs, F.col("doc_id"), settings)


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:] if spans else text


def mask_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``, merging overlapping spans."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    rows = _with_spans(docs, F.struct("*").alias("row"), settings)
    masked_row = F.col("row").withField(
        "text", mask(F.make_valid_utf8("row.text"), "spans")
    )
    return rows.select(masked_row.alias("row")).select("row.*")
