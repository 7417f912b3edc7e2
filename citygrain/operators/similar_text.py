"""Find all pairs of texts within an edit distance of two, without comparing every pair.

If a text is split into three segments, two edits leave at least one unchanged (Li, Deng, Wang and Feng, 2011). Texts in
small blocks are shuffled once, and their segments are matched in the join. Texts in large blocks are hashed into a few
buckets each, by segment, and compared within each bucket. Non-matching pairs are not shuffled any further.

Names with a common stem create a hot bucket, which is then split further. Similar texts become equal after deleting at
most two characters from each (Mor and Fraenkel, 1982), so only texts that share a deletion variant are compared.
Variants keep all but two characters, so they distinguish names with the same stem, but each name has hundreds of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    contains,
    endswith,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    startswith,
    substring,
    when,
    xxhash64,
)

from citygrain.operators.crowds import HotKeys
from citygrain.operators.ranking import top_k
from citygrain.runtime import materialize, run_concurrently, spread

MAX_EDIT_DISTANCE = 2

# Deletion variants use this many characters from each end of a text. This bounds their count without missing matches.
END_CHARS = 32

# Above this many texts per bucket, pairwise comparison may cost more than generating deletion variants.
BUCKET_SIZE = 512

# Above this many texts per block, pairwise comparison may cost more than bucketing by segment.
BLOCK_SIZE = 2048


def fuzzy_join_texts(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    end_chars: int = END_CHARS,
    bucket_size: int = BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the distinct (``left_text``, ``right_text``) pairs in each block that are at most two ``edits`` apart.

    Both inputs have the ``block_keys`` columns and ``text``, and are read several times. An edit inserts, deletes or
    replaces one code point. The result does not depend on ``end_chars``, ``bucket_size`` or ``block_size``.
    """
    block_keys = list(block_keys)
    hot_keys = HotKeys(
        left.select(*block_keys).union(right.select(*block_keys)),
        block_keys,
        block_size,
    )
    small_block_pairs = _pairs_by_block(
        hot_keys.outside(left), hot_keys.outside(right), block_keys
    )
    large_block_pairs = _pairs_by_bucket(
        hot_keys.inside(left),
        hot_keys.inside(right),
        block_keys,
        end_chars,
        bucket_size,
    )
    return _filter_by_edit_distance(small_block_pairs).unionByName(
        _filter_by_edit_distance(large_block_pairs).distinct()
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    edit_distance = levenshtein("left_text", "right_text", MAX_EDIT_DISTANCE)
    return pairs.withColumn("edits", edit_distance).where(col("edits") >= 0)


def _pairs_by_block(
    left: DataFrame, right: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Return distinct pairs of similar length per block where ``left_text`` contains a segment of ``right_text``."""
    # Unlike ``distinct``, this deduplicates using the sort that the join already requires.
    left, right = (
        top_k(spread(side, *block_keys), [*block_keys, "text"], ["text"], 1)
        for side in (left, right)
    )
    text, length = col("text"), F.length("text")
    segment_length = _segment_length(length)
    left = left.select(
        *block_keys, text.alias("left_text"), length.alias("left_length")
    )
    right = right.select(
        *block_keys,
        text.alias("right_text"),
        length.alias("right_length"),
        F.left(text, segment_length).alias("first_third"),
        substring(text, segment_length + 1, segment_length).alias("middle_third"),
        F.right(text, segment_length).alias("last_third"),
    )
    has_similar_length = (
        F.abs(col("left_length") - col("right_length")) <= MAX_EDIT_DISTANCE
    )
    has_matching_segment = (
        startswith("left_text", "first_third")
        | endswith("left_text", "last_third")
        | contains("left_text", "middle_third")
    )
    pairs = left.join(right.hint("merge"), block_keys).where(
        has_similar_length & has_matching_segment
    )
    return pairs.select(*block_keys, "left_text", "right_text")


def _pairs_by_bucket(
    left: DataFrame,
    right: DataFrame,
    block_keys: list[str],
    end_chars: int,
    bucket_size: int,
) -> DataFrame:
    """Return the pairs in each block that share a bucket, matching texts in hot buckets by deletion variant."""
    spark = left.sparkSession
    sides = [
        _bucket_by_candidate_thirds(left, block_keys),
        _bucket_by_thirds(right, block_keys),
    ]
    bucket_counts = (
        sides[0]
        .select("bucket")
        .union(sides[1].select("bucket"))
        .groupBy("bucket")
        .count()
    )
    hot_buckets = materialize(
        bucket_counts.where(col("count") > bucket_size).select("bucket")
    )

    left, right = (side.join(hot_buckets, "bucket", "left_anti") for side in sides)
    left = left.withColumnRenamed("text", "left_text")
    right = right.withColumnRenamed("text", "right_text")
    # Force a sort-merge join: Spark would decide whether to broadcast from the input size, not the exploded size.
    pairs = left.join(right.hint("merge"), ["bucket", *block_keys]).drop("bucket")

    hot_sides = [
        side.join(hot_buckets, "bucket", "left_semi").drop("bucket").distinct()
        for side in sides
    ]
    hot_sides = run_concurrently(
        spark, [partial(materialize, hot_side) for hot_side in hot_sides]
    )
    return pairs.unionByName(candidate_pairs(*hot_sides, block_keys, end_chars))


def _bucket_by_thirds(texts: DataFrame, block_keys: list[str]) -> DataFrame:
    """Assign each text to one ``bucket`` for each of its first, middle and last segments."""
    return _explode_buckets(
        texts, block_keys, _segment_length(F.length("text")), shifts=[0]
    )


def _bucket_by_candidate_thirds(texts: DataFrame, block_keys: list[str]) -> DataFrame:
    """Assign each text to the ``bucket`` of every segment it could share with a similar text of any length.

    If neither end segment matches, each contains one edit, so the middle segment is shifted by at most one character.
    """
    length = F.length("text")
    segment_lengths = sequence(
        _segment_length(greatest(length - MAX_EDIT_DISTANCE, lit(0))),
        _segment_length(length + MAX_EDIT_DISTANCE),
    )
    return _explode_buckets(
        texts, block_keys, explode(segment_lengths), shifts=[-1, 0, 1]
    )


def _segment_length(length: Column) -> Column:
    return floor(length / 3).cast("int")


def _explode_buckets(
    texts: DataFrame,
    block_keys: list[str],
    segment_lengths: Column,
    shifts: Sequence[int],
) -> DataFrame:
    """Emit a row per end segment and shifted middle segment, hashing the segment and block keys into ``bucket``."""
    text = col("text")
    segment_length = col("width")
    middle_segments = [
        ("middle", substring(text, segment_length + 1 + shift, segment_length))
        for shift in shifts
    ]
    segments = [
        ("first", F.left(text, segment_length)),
        *middle_segments,
        ("last", F.right(text, segment_length)),
    ]
    buckets = array_distinct(
        array(
            *[xxhash64(*block_keys, lit(label), segment) for label, segment in segments]
        )
    )
    with_lengths = texts.select(*block_keys, "text", segment_lengths.alias("width"))
    return with_lengths.select(*block_keys, "text", explode(buckets).alias("bucket"))


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    end_chars: int = END_CHARS,
) -> DataFrame:
    """Return the distinct (``left_text``, ``right_text``) pairs in each block that share a deletion variant."""
    block_keys = list(block_keys)
    sides = [
        _prefilter_by_length(texts, other_texts, block_keys)
        for texts, other_texts in ((left, right), (right, left))
    ]
    left, right = run_concurrently(
        left.sparkSession, [partial(materialize, side) for side in sides]
    )

    def build_variants(texts: DataFrame, id_col: str) -> DataFrame:
        return _deletion_variants(texts, block_keys, end_chars).toDF(id_col, "variant")

    # Force a sort-merge join: variants far outnumber the materialized rows Spark uses to decide whether to broadcast.
    pairs = (
        build_variants(left, "left_no")
        .join(build_variants(right, "right_no").hint("merge"), "variant")
        .drop("variant")
        .distinct()
    )
    pairs = pairs.join(left.toDF(*block_keys, "left_text", "left_no"), "left_no")
    pairs = pairs.join(
        right.toDF(*block_keys, "right_text", "right_no"), [*block_keys, "right_no"]
    )
    return pairs.select(*block_keys, "left_text", "right_text")


def _prefilter_by_length(
    texts: DataFrame, other_texts: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Return the distinct texts, with unique IDs, whose block has a text of similar length in ``other_texts``."""
    length = F.length("text")
    allowed_lengths = other_texts.select(
        *block_keys,
        explode(sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)).alias(
            "length"
        ),
    )
    distinct_texts = texts.select(
        *block_keys, "text", length.alias("length")
    ).distinct()
    candidates = distinct_texts.join(
        allowed_lengths.distinct().hint("rebalance"),
        [*block_keys, "length"],
        "left_semi",
    )
    return candidates.select(
        *block_keys, "text", monotonically_increasing_id().alias("text_no")
    )


def _deletion_variants(
    texts: DataFrame, block_keys: list[str], end_chars: int
) -> DataFrame:
    """Return ``text_no`` with a hash of its block and each deletion variant. Deleting past the end is a no-op."""
    text, end_length = col("text"), lit(end_chars)
    truncated_text = when(
        F.length(text) > 2 * end_length,
        concat(F.left(text, end_length), F.right(text, end_length)),
    ).otherwise(text)
    variants = spread(texts, "text_no").select(
        "text_no", xxhash64(*block_keys).alias("block"), truncated_text.alias("text")
    )
    variants = variants.withColumn("from", lit(1))

    def char_at(position: Column) -> Column:
        return substring(text, position, 1)

    position, start = col("at"), col("from")
    for _ in range(MAX_EDIT_DISTANCE):
        variants = variants.withColumn(
            "at", explode(sequence(start, F.length(text) + 1))
        )
        # Skip duplicates: deleting any character in a run of identical characters gives the same variant.
        variants = variants.where(
            (position == start) | (char_at(position) != char_at(position - 1))
        )
        variants = variants.withColumns(
            {"text": overlay(text, lit(""), position, 1), "from": position}
        )
    return variants.select("text_no", xxhash64("block", "text"))
