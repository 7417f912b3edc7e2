"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Pieces longer than a third of the capacity are paired by greedy matching, and smaller pieces fill the remaining space
by best fit. Packing is global: Spark builds a length histogram with at most ``capacity`` entries, ``bin_plan`` converts
it to slot ranges, and each piece is joined to its slot on its length and its index among pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citygrain.llm.batches import repeat_indices
from citygrain.llm.bin_plan import BinAssignment, plan_bins
from citygrain.llm.columns import with_results
from citygrain.llm.tokenizing import pack_token_ids, load_vocabulary
from citygrain.runtime import materialize, runs_in_tasks

CAPACITY = 2048

# Number of salt buckets used to index same-length pieces in parallel. Lengths are heavily skewed toward full sequences.
_LANES = 512


@runs_in_tasks
def cut_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids`` (32-bit
    token ids as binary). ``end_id`` is appended to each document. Only its first piece may be shorter than ``capacity``.

    Edge cases: null or empty text yields only ``end_id``. Each row is a separate document, even if its ``doc_id``
    is null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    vocabulary = load_vocabulary(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in vocabulary.encoder().encode(
                batch["text"], end_id
            ):
                doc_lengths = np.diff(offsets)
                row_indices, piece_indices = repeat_indices(-(-doc_lengths // capacity))
                starts = np.maximum(
                    piece_indices * capacity - (-doc_lengths % capacity)[row_indices], 0
                )
                piece_offsets = np.append(offsets[row_indices] + starts, offsets[-1])
                columns = {
                    "doc_id": batch["doc_id"][rows].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": pack_token_ids(ids, piece_offsets),
                }
                yield pa.record_batch(columns)

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. The result is independent of partitioning. Sequence ids
    are ordered by sequence composition, so shuffle the sequences before training.

    Edge cases: duplicate rows each get a slot. Pieces with a null length or one outside ``[1, capacity]`` get nulls.
    Empty input returns no rows. Other columns pass through unless a result column overwrites them.
    """
    length = col("length").cast("long")
    salt = pmod(xxhash64("doc_id", "piece"), lit(_LANES))
    salted = materialize(pieces).select(
        struct("*").alias("row"),
        when(length.between(1, capacity), length).otherwise(0).alias("length"),
        salt.alias("lane"),
    )
    histogram = dict(salted.where("length > 0").groupBy("length").count().collect())
    # Each length splits at most a few bin groups, so the plan size is O(capacity).
    plan = np.array(plan_bins(histogram, capacity), np.int64).reshape(
        -1, len(BinAssignment._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(BinAssignment._fields, plan.T)))
    )

    slot = col("item") - col("first_item")
    join_condition = (col("length") == col("fill_length")) & slot.between(
        0, col("bins") * col("per_bin") - 1
    )
    joined = _with_item_index(salted).join(
        broadcast(plan.withColumnRenamed("length", "fill_length")),
        join_condition,
        "left",
    )
    # Assign round-robin so that consecutive items, such as duplicates of a document, go to different sequences.
    results = {
        "sequence_id": col("first_bin") + slot % col("bins"),
        "offset": col("offset") + call_function("div", slot, "bins") * col("length"),
    }
    return with_results(joined, pieces.columns, results)


def _with_item_index(df: DataFrame) -> DataFrame:
    """Add ``item``, a zero-based index among rows of the same length."""
    bucket_counts = df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    df = df.join(
        bucket_counts.select("length", "lane", bucket_offset.alias("before")),
        ["length", "lane"],
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    return df.withColumn("item", col("before") + rank_in_bucket - 1)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )
