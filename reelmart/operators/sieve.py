"""Bloom-style prefiltering of a large table by a batch's keys, before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the bitmap. This caps the broadcast size regardless of the key count.
CELLS = 2**19


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, plus some false positives.

    The false positive rate grows with the number of keys, so always follow this with an exact
    join or filter. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(CELLS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_cell")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")
