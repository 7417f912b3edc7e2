"""Prefilter a large table to the rows that may match a small table, without shuffling the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Maximum number of 64-bit words in the bitmap. This bounds the broadcast size regardless of the table sizes.
BITMAP_WORDS = 1 << 22


def bitmap_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    hash_col: str,
    num_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return all rows of ``probe_df`` whose 64-bit ``hash_col`` occurs in ``build_df``, plus some false positives.

    Each hash in ``build_df`` sets one bit in a bitmap. With a million hashes, the false positive rate is 0.4%.
    """
    word_index = pmod(shiftright(hash_col, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col(hash_col).bitwiseAND(63).cast("int")
    )
    bitmap = build_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (word_index == col("bitmap_word")) & (
        bit_mask.bitwiseAND(col("bitmap_bits")) != 0
    )
    return probe_df.join(broadcast(bitmap), is_set, "left_semi")
