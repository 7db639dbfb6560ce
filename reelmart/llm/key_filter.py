"""A fixed-size broadcast bitmap for prefiltering keys before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**26


class KeyFilter:
    """A single-hash Bloom filter over the 64-bit keys of a one-column DataFrame.

    The broadcast is 8 MiB regardless of the key count. There are no false negatives, but the false
    positive rate grows with the key count, so an exact join must always follow.
    """

    def __init__(self, keys: DataFrame):
        slots = (
            keys.toDF("key")
            .dropna()
            .select(F.pmod("key", F.lit(FILTER_BITS)).alias("slot"))
        )
        bitmap_words = slots.groupBy(F.expr("slot div 64").alias("cell")).agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
        )
        bitmap_words = bitmap_words.toArrow()
        bitmap = np.zeros(FILTER_BITS // 64, "<i8")
        bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the source DataFrame."""
        slots = keys.view(np.int64) & (FILTER_BITS - 1)
        bitmap_bytes = self._bitmap.value[slots >> 3]
        candidates = np.flatnonzero(bitmap_bytes)
        return candidates[bitmap_bytes[candidates] >> (slots[candidates] & 7) & 1 == 1]
