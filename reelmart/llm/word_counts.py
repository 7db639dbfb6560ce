"""Locate and count selected word n-grams in a corpus."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.key_filter import KeyFilter
from reelmart.llm.text import Words, iter_chunks, hash_words, hash_ngrams

KEYS_PER_FLUSH = 200_000


def find_ngrams(
    words: Words, key_filter: KeyFilter, sizes: Sequence[int]
) -> np.ndarray:
    """Return row indices, positions and keys of n-grams passing the filter, sorted by position."""
    matches_by_size = []
    for size in sizes:
        keys = hash_ngrams(words.hashes, size).view(np.int64)
        positions = key_filter.passes(keys)
        row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + size <= words.bounds[row_indices + 1]
        matches_by_size.append(
            np.stack([row_indices, positions, keys[positions]])[:, in_bounds]
        )
    matches = np.hstack(matches_by_size)
    return matches[:, np.argsort(matches[1], kind="stable")]


def _to_record_batch(counts: Counter) -> pa.RecordBatch:
    columns = (
        pa.array(values, pa.int64()) for values in (counts.keys(), counts.values())
    )
    return pa.record_batch([*columns], names=["key", "count"])


def count_ngrams(
    texts: DataFrame, target_keys: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return the ``count`` of each target ``key`` among the word n-grams (see ``hash_ngrams``).

    The result may include a few false-positive keys. The null key holds the total word count.
    """
    key_filter = KeyFilter(target_keys)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in iter_chunks(batches):
            words = hash_words(chunk["text"].to_pylist())
            counts[None] += len(words.hashes)
            *_, keys = find_ngrams(words, key_filter, sizes)
            unique_keys, key_counts = np.unique(keys, return_counts=True)
            counts.update(dict(zip(unique_keys.tolist(), key_counts.tolist())))
            if len(counts) > KEYS_PER_FLUSH:
                yield _to_record_batch(counts)
                counts.clear()
        yield _to_record_batch(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
