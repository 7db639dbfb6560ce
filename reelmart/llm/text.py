"""Vectorized helpers that convert text to code point and word hash arrays on executors."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default size limit for Arrow batches sent to Python workers, unless set on the session.
BATCH_BYTES = 2**23
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small enough that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**17
_ROW_BYTES = 64
# Kana and ideographs are written without spaces, so each counts as a word.
_CJK_RANGE = (0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, and set the session's Arrow batch size if unset."""
    conf = docs.sparkSession.conf
    conf.set(
        _BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``chunk_bytes`` of ``text`` each, to bound task memory."""
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def is_mark(character: str) -> bool:
    """Return whether a character is a Unicode combining mark, such as an accent or vowel sign."""
    return unicodedata.category(character).startswith("M")


def to_lowercase_code_points(
    texts: Sequence[str], char_filter: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and the start offset of each text.

    Characters rejected by ``char_filter`` become 0, and every text is delimited by 0 on both sides.
    """
    encoded = "\n".join(["", *texts, ""]).encode("utf-32-le")
    codes = np.frombuffer(encoded, np.uint32).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(unique_codes[-1] + 1, np.uint64)
    lookup[unique_codes] = [
        ord(char.lower()[0]) if char_filter(char) else 0
        for char in map(chr, unique_codes)
    ]
    return lookup[codes], np.cumsum([1, *(len(text) + 1 for text in texts)])


class Words(NamedTuple):
    """Word hashes for a batch of texts; text *i* spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def packed(self, row_indices: Iterable[int]) -> pa.Array:
        """Serialize each selected text's word hashes to binary, using ``WORD_BYTES`` per word."""
        row_hashes = (
            self.hashes[self.bounds[i] : self.bounds[i + 1]] for i in row_indices
        )
        return pa.array([hashes.tobytes() for hashes in row_hashes], pa.binary())


WORD_BYTES = 4


def unpack_words(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u4")


def in_word(character: str) -> bool:
    return character.isalnum() or is_mark(character)


def hash_words(texts: Sequence[str]) -> Words:
    """Hash each alphanumeric word, ignoring case, whitespace and punctuation."""
    codes, text_starts = to_lowercase_code_points(texts, in_word)
    is_word_char = codes != 0
    is_joinable = is_word_char & ((codes < _CJK_RANGE[0]) | (codes >= _CJK_RANGE[1]))
    word_starts = (
        np.flatnonzero(is_word_char[1:] & ~(is_joinable[1:] & is_joinable[:-1])) + 1
    )
    # Compute polynomial hash terms for the whole chunk, then divide each word's sum by its first
    # power so that the hash is independent of position.
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    inverses = powers[len(codes) - 1 - word_starts] * np.uint64(
        pow(_HASH_BASE, -len(codes), 2**64)
    )
    hashes = mix64(np.add.reduceat(codes * powers, word_starts) * inverses)
    return Words(hashes.astype("<u4"), np.searchsorted(word_starts, text_starts))


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``n`` values."""
    num_ngrams = max(len(values) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[offset : offset + num_ngrams]
    return mix64(hashes)
