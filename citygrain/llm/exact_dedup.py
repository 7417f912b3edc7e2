"""Find exact duplicates with the Karp-Miller-Rosenberg algorithm (1972).

Each text is split into fixed-size blocks, which are sorted to assign a unique integer ID to each distinct block.
Pairs of adjacent IDs are then assigned IDs the same way, level by level, until each document has a single content ID.
Equality never depends on a hash, and sort keys are at most one block long, regardless of the text length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    explode,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from citygrain.llm.columns import WHITE_SPACE
from citygrain.operators.columns import union_by_name
from citygrain.runtime import materialize

BLOCK_CHARS = 1024
SORT_BUCKETS = 1 << 24

# As in a sample sort, sampling detects hot keys that would skew a bucket. It affects partitioning, never results.
_SAMPLE_FRACTION = 1 / 32
_MAX_HOT_KEYS = 4096


def remove_white_space(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace and treating null as empty."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, coalesce(text, lit(""))
    )


def find_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing whitespace. Each group keeps the row whose original text
    has the most code points, with ties broken by the smallest ``doc_id``. The digest covers the normalized text.

    Edge cases: null, empty and blank texts form one group. A null ``doc_id`` sorts last in ties. Duplicate rows are
    all counted and returned, but exactly one row per group is marked as kept. Empty input returns no rows. Other
    columns are ignored.
    """
    content_ids = _compute_content_ids(documents, block_chars, buckets)
    groups = content_ids.groupBy("level", "name").agg(
        F.min("document").alias("keeper"), F.sum("rows").alias("group_size")
    )
    # Materialize so that adaptive query execution (AQE) can split a skewed group in the join.
    groups = materialize(groups.where("group_size > 1"))
    members = content_ids.join(groups, ["level", "name"], "left").withColumn(
        "keeper", coalesce("keeper", "document")
    )
    return members.withColumn("repeat", explode(sequence(lit(1), "rows"))).select(
        "document.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        ((col("document") == col("keeper")) & (col("repeat") == 1)).alias("kept"),
        lower(F.hex("document.digest")).alias("text_sha256"),
    )


def _compute_content_ids(
    documents: DataFrame, block_chars: int, buckets: int
) -> DataFrame:
    """Return each ``document`` with its final ID (``name``), that ID's ``level`` and its row count (``rows``)."""
    texts = documents.select("doc_id", "text")
    blocks = _blocks(texts, block_chars)
    sample = _blocks(texts.sample(_SAMPLE_FRACTION, seed=0), block_chars)
    levels = [
        materialize(_pair_adjacent_ids(_assign_symbol_ids(blocks, sample, buckets)))
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        pairs = (
            levels[-1]
            .where("width > 1")
            .withColumn("width", shiftright(col("width") + 1, 1))
        )
        levels.append(
            materialize(
                _pair_adjacent_ids(
                    _assign_symbol_ids(
                        pairs, pairs.sample(_SAMPLE_FRACTION, seed=0), buckets
                    )
                )
            )
        )
    return union_by_name(
        pairs.where("width = 1").select(
            "document", "rows", lit(level).alias("level"), pairs.symbol[0].alias("name")
        )
        for level, pairs in enumerate(levels)
    )


def _blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per block (``symbol``) with its ``position`` among the ``width`` blocks of its ``document``.

    The field order of the ``document`` struct determines which duplicate is kept.
    """
    normalized = texts.withColumn("compared", remove_white_space(col("text")))
    document = struct(
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        unhex(sha2("compared", 256)).alias("digest"),
    )
    blocks = regexp_extract_all("compared", lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0)
    split_df = normalized.select(
        document.alias("document"), blocks.alias("blocks")
    ).withColumn("width", size("blocks"))
    exploded_blocks = posexplode_outer("blocks").alias("position", "symbol")
    return split_df.select("document", "width", lit(1).alias("rows"), exploded_blocks)


def _assign_symbol_ids(
    symbols: DataFrame, sample: DataFrame, buckets: int
) -> DataFrame:
    """Add ``name``, a long ID that two rows share if and only if they have the same ``symbol``.

    An ID encodes the symbol's bucket and its rank within it. Hot keys get negative IDs up front, so their rows can be
    spread across buckets. A hot key must make up a minimum fraction of the sample, which bounds the broadcast size.
    """

    def hash_to_bucket(*keys: str) -> Column:
        return pmod(xxhash64(*keys), lit(buckets))

    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("symbol"))
    symbol_id = rank.cast("long") * buckets + col("bucket")

    repeated = sample.groupBy("symbol").count().where("count > 1")
    hot_keys = repeated.where(
        col("count") * _MAX_HOT_KEYS >= repeated.agg(F.sum("count")).scalar()
    )
    hot_keys = hot_keys.withColumn("bucket", hash_to_bucket("symbol")).select(
        "symbol", (-symbol_id).alias("given")
    )

    needs_id = col("given").isNull()
    bucketed = symbols.join(broadcast(hot_keys), "symbol", "left").withColumns(
        {
            "bucket": when(needs_id, hash_to_bucket("symbol")).otherwise(
                hash_to_bucket("document", "position")
            ),
            "symbol": when(needs_id, col("symbol")),
        }
    )
    return bucketed.withColumn("name", coalesce("given", symbol_id))


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into a new symbol. An unpaired trailing ID is padded with null."""
    is_left = col("position") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(~is_left, col("name")))
    return symbol_ids.groupBy(
        "document", "width", shiftright("position", 1).alias("position")
    ).agg(
        array(left, right).alias("symbol"),
        F.sum(when(is_left, col("rows"))).alias("rows"),
    )
